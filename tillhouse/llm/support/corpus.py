"""Input normalization and edge-case handling for the operators.

* Rows with a null id can't be referenced and are dropped.
* Rows are deduplicated by id, keeping the row whose text sorts last.
* Null texts become empty strings. Texts are never truncated.
* Other columns are ignored, so their names can't collide with an operator's own columns.
* Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    octet_length,
    regexp_extract_all,
    struct,
    zeroifnull,
)

from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.scratch import create_scratch_folder

SPACE = r"\x20\x09-\x0D"

_MIN_BYTES_PER_TASK = 1 << 20
_SMALL_BYTES_PER_CORE = 8 << 20
_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique ``doc_id`` and non-null ``text``, and their total size in bytes."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, passthrough_columns: Sequence[str] = ()) -> Corpus:
        """Normalize ``docs`` and measure it for partition sizing, retaining ``passthrough_columns``."""
        normalized_df = docs.select(
            col("doc_id").cast("long"),
            coalesce(col("text").cast("string"), lit("")).alias("text"),
            *passthrough_columns,
        ).filter(col("doc_id").isNotNull())
        n_rows, n_ids, n_bytes = normalized_df.agg(
            count("*"),
            count_distinct("doc_id"),
            zeroifnull(F.sum(octet_length("text"))),
        ).first()
        if n_ids < n_rows:
            normalized_df = deduplicate_by_id(normalized_df, "doc_id", "text")
        ship_library(docs.sparkSession)
        return cls(_repartition_if_small(normalized_df, n_bytes), n_bytes + n_rows)

    @property
    def estimated_words(self) -> int:
        return self.n_bytes // 6


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Keep the row with the maximum content per non-null id. Skip the row shuffle if ids are unique."""
    df = df.filter(col(id_column).isNotNull())
    if (
        df.groupBy(id_column)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .isEmpty()
    ):
        return df
    row = struct("*")
    max_row = max_by(row, struct(content_column, row.cast("string"))).alias("_row")
    return df.groupBy(id_column).agg(max_row).select("_row.*")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that scales with the corpus, as compression hides its size."""
    return df.hint("merge")


def split_words(text: Column) -> Column:
    """Split text into an array of words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"[^{SPACE}]+"), 0)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the session's Python workers, even if not installed there."""
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_modules(archive, resources.files("tillhouse"), "tillhouse")
    path = f"{create_scratch_folder(spark, 'library')}/tillhouse-workers.zip"
    fs = FileSystem(spark)
    fs.create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(path))
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def _add_modules(archive: zipfile.ZipFile, package: Traversable, prefix: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def _repartition_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Repartition small tables, which often have a single row group and would use only one core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if _MIN_BYTES_PER_TASK < n_bytes < n_cores * _SMALL_BYTES_PER_CORE:
        return df.repartition(min(n_cores, n_bytes // _MIN_BYTES_PER_TASK + 1))
    return df
