"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import for_each_table
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.formats import PARQUET

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty, application-scoped folder under the session's checkpoint directory."""
    root = _get_scratch_root(spark)
    return FileSystem(spark).create_temporary_folder(root, f"tillhouse-{purpose}")


def temporary_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Like ``create_scratch_folder``, but delete the folder when the context exits."""
    root = _get_scratch_root(spark)
    return FileSystem(spark).temporary_folder(root, f"tillhouse-{purpose}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to scratch storage and read it back to truncate its lineage."""
    return _stored(df, create_scratch_folder(df.sparkSession, "table"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the context exits."""
    with temporary_folder(df.sparkSession, "table") as folder:
        yield _stored(df, folder)


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Run ``materialize`` on several tables concurrently."""
    return for_each_table(tables, lambda _, df: materialize(df))


def _stored(df: DataFrame, folder: str) -> DataFrame:
    PARQUET.writer(df).save(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
