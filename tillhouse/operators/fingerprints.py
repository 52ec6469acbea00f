"""Content fingerprints for detecting changes between large deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, bit_xor, col, count, lag, lit, xxhash64

from tillhouse.operators.ordered import OrderedGroups


def compute_content_digests(
    lines_df: DataFrame, delivery_col: str, position_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the ``line_count`` and an order-sensitive 128-bit ``digest`` for each delivery.

    Lines are hashed before the shuffle, so only hashes are sorted. Each hash is then rehashed with
    its row number, so the digest depends on line order but not on the values of ``position_col``.
    """
    # xxhash64 skips nulls, so add null flags to detect a value moving to an adjacent column.
    hash_inputs = [expr for name in columns for expr in (col(name).isNull(), col(name))]
    hash_cols = {f"_hash_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)}
    hashed_df = lines_df.withColumns(hash_cols).select(
        delivery_col, position_col, *hash_cols
    )
    ranked_df = (
        OrderedGroups.of(hashed_df, [delivery_col], [position_col])
        .with_row_number("_rank")
        .rows()
    )
    digest = array(*[bit_xor(xxhash64("_rank", hash_col)) for hash_col in hash_cols])
    return ranked_df.groupBy(delivery_col).agg(
        count("*").alias("line_count"), digest.alias("digest")
    )


def flag_changes(
    digests_df: DataFrame, source_col: str, delivery_col: str
) -> DataFrame:
    """Replace ``digest`` with ``changed``, true if it differs from the source's previous digest."""
    previous_digest = lag("digest").over(
        Window.partitionBy(source_col).orderBy(delivery_col)
    )
    return digests_df.withColumn(
        "changed", ~col("digest").eqNullSafe(previous_digest)
    ).drop("digest")
