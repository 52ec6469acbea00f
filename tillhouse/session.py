"""SparkSession setup and helpers for configuration, concurrency and caching."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# These settings affect performance and scalability, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE size partitions, choose broadcast joins and handle skew from shuffle statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark otherwise averages block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # One run has more stages than the default cache holds, so reruns and batches would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state has no watermark to bound it, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Spark otherwise keeps a completed write's shuffle files until garbage collection runs.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SETTINGS_LOCK = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings and any overrides in ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` applied, leaving the original session unchanged."""
    new_session = spark.newSession()
    inherited_settings = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_settings.get(key) != value:
            # Static configs can't be set at runtime, and apply to every session anyway.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a cloned session, so ``settings`` apply only to its actions."""
    # A session with its own class loader would recompile all generated code.
    isolation_settings = {"spark.sql.artifact.isolation.enabled": "false"}
    new_session = clone_session(df.sparkSession, {**isolation_settings, **settings})
    return empty_dataframe(new_session, df.schema).union(df)


@contextmanager
def in_background(
    spark: SparkSession, *actions: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Submit independent actions concurrently, so small jobs don't leave cores idle.

    Actions inherit the caller's job group and tags. Exiting the context waits for all of them.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently and return their results, or raise the first error in order."""
    with in_background(spark, *actions) as futures:
        return [future.result() for future in futures]


def for_each_table(
    tables: Mapping[str, DataFrame], action: Callable[[str, DataFrame], Result]
) -> dict[str, Result]:
    """Run an action on each table concurrently and return the results by table name."""
    spark = next(iter(tables.values())).sparkSession
    results = run_concurrently(
        spark, *[partial(action, *table) for table in tables.items()]
    )
    return dict(zip(tables, results, strict=True))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Lost cache blocks are recomputed."""
    _persist_with_adaptive_partitions(df)
    try:
        yield df
    finally:
        df.unpersist()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    estimated_bytes = (
        df.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= get_broadcast_threshold(df.sparkSession)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _persist_with_adaptive_partitions(df: DataFrame) -> None:
    """Persist ``df``, allowing AQE to coalesce its partitions.

    By default a cached plan keeps every shuffle partition, which would produce many small files.
    """
    conf = df.sparkSession.conf
    with _SETTINGS_LOCK:
        previous_value = conf.get(_CACHED_PLAN_PARTITIONING_KEY)
        conf.set(_CACHED_PLAN_PARTITIONING_KEY, "true")
        try:
            df.persist()
        finally:
            conf.set(_CACHED_PLAN_PARTITIONING_KEY, previous_value)
