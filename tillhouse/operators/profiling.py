"""Column profiling for input data. Each profile takes one scan, regardless of column count."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    when,
)

from tillhouse.contracts import LINE_NO, Contract, parse_columns
from tillhouse.functions.money import exceeds_percentage, percentage
from tillhouse.functions.parsing import as_text

# HyperLogLog sketches use 2^14 registers, for a standard error of about 0.8 percent.
SKETCH_BITS = 14


def compute_null_rates(
    df: DataFrame, columns: Sequence[str], max_pct: float
) -> DataFrame:
    """Compute each column's null rate and whether it is at most ``max_pct`` percent."""
    counts = _aggregate_per_column(
        df, columns, lambda value: [count_if(value.isNull()).alias("null_rows")]
    )
    null_rows = col("null_rows")
    input_rows = col("input_rows")
    return counts.withColumns(
        {
            "null_pct": percentage(null_rows, input_rows),
            "passed": ~exceeds_percentage(null_rows, input_rows, max_pct),
        }
    )


def profile_text_columns(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each text column's missing count, maximum length and approximate distinct count."""
    return _aggregate_per_column(
        parse_columns(lines),
        columns,
        lambda value: [
            count_if(value.isNull()).alias("missing_rows"),
            F.max(length(value)).alias("max_length"),
            hll_sketch_estimate(hll_sketch_agg(value, SKETCH_BITS)).alias(
                "distinct_values"
            ),
        ],
    )


def unreadable_values(lines: DataFrame, contract: Contract) -> DataFrame:
    """Return non-missing raw values that parse to null, with their line counts."""
    parse_failures = [
        struct(
            lit(name).alias("column_name"),
            when(parser(col(name)).isNull(), as_text(col(name))).alias("raw_value"),
        )
        for name, parser in contract.readers.items()
        if parser is not as_text
    ]
    return (
        lines.select(LINE_NO, inline(array(*parse_failures)))
        .filter(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("line_count"), F.min(LINE_NO).alias("first_line_no"))
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], build_aggs: Callable[[Column], list[Column]]
) -> DataFrame:
    input_rows = count("*").alias("input_rows")
    profiles = [
        struct(lit(name).alias("column_name"), input_rows, *build_aggs(col(name)))
        for name in columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
