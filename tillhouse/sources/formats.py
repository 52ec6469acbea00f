"""Table file formats and basic write helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tillhouse.session import for_each_table


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format and the options needed for a lossless write/read round trip."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.options)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        """Read with an explicit schema to avoid type inference on text and partition values."""
        return (
            spark.read.format(self.name)
            .options(**self.options)
            .schema(schema)
            .load(list(paths))
        )


# Every run's layers are retained, so use zstd, which compresses better than Spark's default codec.
PARQUET = FileFormat("parquet", {"compression": "zstd"})

# RFC 4180 CSV with a header and UTC timestamps. Preserves surrounding whitespace and line breaks.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
        # Multiline CSV is not splittable, so each file is read by a single task.
        "maxRecordsPerFile": "100000",
    },
)

FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV)}


def overwrite_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    file_format: FileFormat = PARQUET,
    spark: SparkSession | None = None,
) -> dict[str, DataFrame]:
    """Overwrite each table at ``<name>.<format>`` in ``folder`` and return the written tables.

    The tables are read back with ``spark`` if given, otherwise with the session that wrote them.
    """

    def overwrite_table(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/{name}.{file_format.name}"
        file_format.writer(df).mode("overwrite").save(path)
        return file_format.read(spark or df.sparkSession, [path], df.schema)

    return for_each_table(tables, overwrite_table)


def write_with_row_count(
    df: DataFrame, path: str, file_format: FileFormat = PARQUET
) -> int:
    """Write a new table and return its row count, computed in the same pass."""
    return write_with_metrics(df, path, {"rows": count("*")}, file_format)["rows"]


def write_with_metrics(
    df: DataFrame,
    path: str,
    aggregates: Mapping[str, Column],
    file_format: FileFormat = PARQUET,
    partition_by: Sequence[str] = (),
) -> dict[str, Any]:
    """Write a new table and return aggregate metrics over exactly the rows written."""
    observation = Observation()
    observed_df = df.observe(
        observation, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    file_format.writer(observed_df).partitionBy(*partition_by).save(path)
    return observation.get
