"""Staging tables on shared storage, which truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, zeroifnull

from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.scratch import create_scratch_folder, temporary_folder

Store = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # Otherwise Spark keeps every step's shuffle files until garbage collection happens to run.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit batch size, since several copies are held off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame and returns a copy valid until context exit."""
    with temporary_folder(spark, purpose) as folder:
        table_ids = count()
        yield lambda df: write_table(df, f"{folder}/{next(table_ids)}")


def keep(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a lazy result depends on. It lasts until the application ends."""
    return write_table(df, f"{create_scratch_folder(df.sparkSession, 'table')}/rows")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory and read it back. Shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    with _step_settings(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed_table(
    spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
) -> Iterator[str]:
    """Create a table at ``path``, bucketed by ``key`` for shuffle-free reads, and yield its name.

    The table is external: it is dropped when the context exits, but its files remain. It is meant
    for already compressed values, so compression and dictionary encoding are disabled.
    """
    table_name = f"tillhouse_{uuid.uuid4().hex}"
    options = "compression 'uncompressed', parquet.enable.dictionary 'false'"
    layout = f"OPTIONS ({options}) CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS"
    sql_args = {"path": FileSystem(spark).qualified(path)}
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet {layout} LOCATION :path",
        sql_args,
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def append_to_table(df: DataFrame, table_name: str) -> None:
    """Append ``df`` to a named table. Shuffle files are cleaned up immediately."""
    with _step_settings(df.sparkSession):
        df.write.insertInto(table_name)


def with_prefix_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
    store: Store,
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows without moving them to a single partition.

    The rows are range-partitioned and materialized so that the sampled boundaries stay fixed. Only
    the totals, one row per shuffle partition, are accumulated in a single task and broadcast.
    """
    partitioned_df = store(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(F.sum(value).alias("_total"))
        .select(
            "_range",
            zeroifnull(F.sum("_total").over(preceding_ranges)).alias("_carried"),
        )
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .withColumn(
            output_col, col("_carried") + zeroifnull(F.sum(value).over(preceding_rows))
        )
        .drop("_range", "_carried")
    )


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    changed_keys = [
        key for key, value in _STEP_SETTINGS.items() if original_conf[key] != value
    ]
    for key in changed_keys:
        spark.conf.set(key, _STEP_SETTINGS[key])
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_conf[key])
