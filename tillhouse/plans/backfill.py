"""Backfill the status and KPIs that each nightly run of the strict job would have published.

Sales are the same for every run; only the parent datasets change. Instead of revalidating all sales
per night, each parent key gets a bitmask of the nights on which it is valid. A sale counts as a
fact on the nights set in both its customer and product masks, so one pass covers 64 nights.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import any_of
from tillhouse.functions.money import MONEY_TYPE, line_revenue, round_to_cents
from tillhouse.operators.dedup import KEY_COUNT
from tillhouse.operators.joins import lookup, union_labelled
from tillhouse.operators.validation import passes_value_rules
from tillhouse.plans.history import SNAPSHOT_AT
from tillhouse.plans.silver import PARENT_DATASETS
from tillhouse.retail import CONTRACTS, SALES, STRICT
from tillhouse.sources.scratch import materialize

_NIGHTS_PER_MASK = 64


def compute_nightly_kpis(
    snapshots: Mapping[str, DataFrame], sales: DataFrame
) -> DataFrame:
    """Return the ``status`` and three KPIs for each night with a customer or product snapshot.

    Each night uses the latest snapshot of each dataset as of that night. If those snapshots or the
    sales contain a row with a missing key, the night is marked as failed and its KPIs are null.
    """
    validated = {
        name: _validate_snapshot_keys(name, snapshots[name]) for name in PARENT_DATASETS
    }
    validation_df = materialize(union_labelled(validated, "dataset"))
    nights = materialize(_build_night_index(validation_df))
    masks = {
        name: _build_validity_masks(name, validation_df, nights)
        for name in PARENT_DATASETS
    }
    sales_count, missing_key_count = sales.agg(
        count("*"), count_if(SALES.lacks_key())
    ).first()

    failed = lit(missing_key_count > 0) | any_of(
        col(f"{name}.refused").eqNullSafe(True) for name in PARENT_DATASETS
    )
    orders = zeroifnull("orders")
    rejected_parents = sum(
        zeroifnull(f"{name}.rejected_rows") for name in PARENT_DATASETS
    )
    kpis = {
        "total_revenue": round_to_cents(zeroifnull("revenue")).cast(MONEY_TYPE),
        "total_orders": orders,
        "rejected_rows": rejected_parents + sales_count - orders,
    }
    return nights.join(
        _aggregate_facts_by_night(sales, masks), ["word", "bit"], "left"
    ).select(
        SNAPSHOT_AT,
        when(failed, "FAILED").otherwise("SUCCESS").alias("status"),
        *[when(~failed, kpi).alias(name) for name, kpi in kpis.items()],
    )


def _validate_snapshot_keys(dataset: str, snapshots: DataFrame) -> DataFrame:
    cleaner = STRICT[dataset]
    return cleaner.counted_winners(snapshots, within=[SNAPSHOT_AT]).select(
        SNAPSHOT_AT,
        col(cleaner.contract.key).alias("key"),
        passes_value_rules(cleaner.rules).alias("is_kept"),
        KEY_COUNT,
    )


def _build_night_index(validation_df: DataFrame) -> DataFrame:
    """Return one row per night with its ``word``, ``bit`` and a struct per effective snapshot."""
    summary = struct(
        SNAPSHOT_AT,
        bool_or(col("key").isNull()).alias("refused"),
        (F.sum(KEY_COUNT) - count_if("is_kept")).alias("rejected_rows"),
    )
    file_summaries = validation_df.groupBy("dataset", SNAPSHOT_AT).agg(
        summary.alias("summary")
    )
    # An unpartitioned window is safe here because there is only one row per input file.
    window = Window.orderBy(SNAPSHOT_AT)
    night_index = dense_rank().over(window) - 1
    return file_summaries.select(
        SNAPSHOT_AT,
        floor(night_index / _NIGHTS_PER_MASK).alias("word"),
        (night_index % _NIGHTS_PER_MASK).alias("bit"),
        *[
            F.max(when(col("dataset") == name, col("summary"))).over(window).alias(name)
            for name in PARENT_DATASETS
        ],
    ).distinct()


def _build_validity_masks(
    dataset: str, validation_df: DataFrame, nights: DataFrame
) -> DataFrame:
    """Build a bitmask of valid nights per parent key and word, aliased to the dataset name."""
    snapshot_masks = nights.groupBy(
        col(dataset)[SNAPSHOT_AT].alias(SNAPSHOT_AT), "word"
    ).agg(bit_or(expr("shiftleft(1L, bit)")).alias("mask"))
    valid_df = validation_df.filter((col("dataset") == dataset) & col("is_kept"))
    return (
        lookup(valid_df, snapshot_masks, [SNAPSHOT_AT])
        .groupBy(col("key").alias(CONTRACTS[dataset].key), "word")
        .agg(bit_or("mask").alias(dataset))
    )


def _aggregate_facts_by_night(
    sales: DataFrame, masks: Mapping[str, DataFrame]
) -> DataFrame:
    joined_df = lookup(
        STRICT["sales"].candidates(sales), masks["customers"], ["customer_id"]
    )
    joined_df = lookup(joined_df, masks["products"], ["product_id", "word"])
    return (
        joined_df.groupBy(
            "word", col("customers").bitwiseAND(col("products")).alias("mask")
        )
        .agg(count("*").alias("orders"), F.sum(line_revenue()).alias("revenue"))
        .withColumn("bit", explode(sequence(lit(0), lit(_NIGHTS_PER_MASK - 1))))
        .filter(bit_get("mask", "bit") == 1)
        .groupBy("word", "bit")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
