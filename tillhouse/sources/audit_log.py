"""The audit log: one JSON line for each run, dataset and stage."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, json_array_length, lit, when

from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.formats import FileFormat

BRONZE = "bronze"
SILVER = "silver"

SUCCESS = "SUCCESS"
SKIPPED = "SKIPPED"
FAILED = "FAILED"

RECORD_KEY = ("batch_id", "dataset", "stage")

DETAILS_SCHEMA = (
    "source_path string, output_path string, reused_bronze_path string, quarantine_path string, "
    "reason string, quality_validation string, invalid_rows bigint, duplicate_rows bigint, "
    "errors array<string>, bronze_batch_id string"
)
SCHEMA = (
    "batch_id string, job_name string, dataset string, stage string, status string, "
    "input_rows bigint, output_rows bigint, rejected_rows bigint, "
    f"started_at timestamp, completed_at timestamp, details struct<{DETAILS_SCHEMA}>"
)

JSON_LINES = FileFormat(
    "json", {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
)


@dataclass(frozen=True)
class AuditRecord:
    """The outcome of one stage of a run for one dataset."""

    batch_id: str
    job_name: str
    dataset: str
    stage: str
    status: str
    input_rows: int
    output_rows: int
    rejected_rows: int
    started_at: datetime
    completed_at: datetime
    details: dict[str, Any]


class AuditLog:
    """An append-only audit log stored as a folder of JSON Lines files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._files = FileSystem(spark)
        self._folder = folder

    def write(self, record: AuditRecord) -> None:
        """Write a record as soon as its stage ends, so it is retained if the run later crashes."""
        line = json.dumps(asdict(record), default=_format_iso_timestamp)
        path = self._path(record.batch_id, record.dataset, record.stage)
        self._files.create_text(path, line + "\n")

    def details_of(self, batch_id: str, dataset: str, stage: str) -> dict[str, Any]:
        """Return the details of a record saved by ``write``; empty if the stage never finished."""
        path = self._path(batch_id, dataset, stage)
        if not self._files.exists(path):
            return {}
        return json.loads(self._files.read_text(path))["details"]

    def append(self, audit_df: DataFrame) -> None:
        """Append a DataFrame of audit records, such as logs from other installations."""
        JSON_LINES.writer(with_parsed_details(audit_df)).mode("append").save(
            self._folder
        )

    def read(self) -> DataFrame:
        """Read all records into a typed DataFrame, with ``details`` as a struct."""
        return JSON_LINES.read(self._spark, [self._folder], SCHEMA)

    def _path(self, batch_id: str, dataset: str, stage: str) -> str:
        return f"{self._folder}/{batch_id}.{stage}.{dataset}.jsonl"


def with_parsed_details(audit_df: DataFrame) -> DataFrame:
    """Parse the ``details`` column into a struct if it is a JSON string."""
    if dict(audit_df.dtypes)["details"] != "string":
        return audit_df
    return audit_df.withColumn("details", parse_details(col("details")))


def parse_details(json_col: Column) -> Column:
    """Parse JSON details into a struct; null unless the input is exactly one complete object."""
    # from_json stops at the first closing brace, so trailing content must be rejected here.
    is_single_value = json_array_length(concat(lit("["), json_col, lit(",0]"))) == 2
    return when(
        is_single_value,
        from_json(json_col, DETAILS_SCHEMA, {"allowSingleQuotes": "false"}),
    )


def _format_iso_timestamp(at: datetime) -> str:
    return at.astimezone(UTC).isoformat(timespec="microseconds")
