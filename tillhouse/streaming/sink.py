"""A streaming sink that applies each micro-batch to a table store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.sources.table_store import TableStore, Transaction

ApplyBatch = Callable[[Transaction, DataFrame], object]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


def start(
    stream_df: DataFrame,
    store: TableStore,
    apply_batch: ApplyBatch,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``apply_batch`` on each micro-batch, with one commit per batch.

    Without an ``interval``, the query processes all available data and stops. Its checkpoint is
    kept in the store's folder. If the query fails between the store commit and the checkpoint
    commit, Spark replays the batch and the sink skips it. Batch IDs are scoped to the checkpoint's
    query ID, so losing the checkpoint reprocesses all input instead of skipping new batches.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        prefix = f"{query_id}-batch-"
        if batch_id <= _get_last_batch_id(store, prefix):
            # Stateful operators only save their state when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction(f"{prefix}{batch_id}") as transaction:
            apply_batch(transaction, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/stream_checkpoint")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )


def _get_last_batch_id(store: TableStore, prefix: str) -> int:
    query_labels = (label for label in store.labels() if label.startswith(prefix))
    return int(next(query_labels, f"{prefix}-1").removeprefix(prefix))
