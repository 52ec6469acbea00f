"""Small CSV files from individual stores, loaded as a DataFrame with one row per file observation.

The columns are ``file_id``, ``file_path``, ``dataset``, ``seen_at`` and ``file_text``.
Each file has its own header, so fields are resolved by name for each file.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    get,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.contracts import MISSING_COLUMNS, NULL_PRIMARY_KEY, Contract
from tillhouse.functions import csv_text
from tillhouse.functions.columns import any_of, join_with_commas
from tillhouse.functions.instants import timestamp_literal
from tillhouse.functions.parsing import as_text, fold_ascii
from tillhouse.operators.ordered import OrderedGroups

FILE_COLUMNS = ("file_id", "file_path", "dataset", "seen_at")

# Stores overwrite their files in place, so these identify a source and order its observations.
SOURCE_KEY = ("dataset", "file_path")
OBSERVATION_ORDER = ("seen_at", "file_id")


def scan_files(spark: SparkSession, folder: str, seen_at: datetime) -> DataFrame:
    """Load the CSV files under ``folder``, stamped with ``seen_at``. File names give the dataset."""
    binary_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    nonempty_files = binary_df.select(
        "_metadata.file_path", col("content").cast("string").alias("file_text")
    )
    # Spark lists empty files but doesn't scan them. Add them back so an emptied file is detected.
    listed_files = spark.createDataFrame(
        pa.table({"uri": pa.array(binary_df.inputFiles(), pa.string())})
    )
    path = regexp_replace("uri", "^([a-z]+):///", "$1:/")
    empty_files = listed_files.select(path.alias("file_path")).join(
        nonempty_files, "file_path", "left_anti"
    )
    return nonempty_files.unionByName(
        empty_files.withColumn("file_text", lit(""))
    ).select(
        xxhash64("file_path", timestamp_literal(seen_at)).alias("file_id"),
        "file_path",
        regexp_extract("file_path", r"([^/]*)\.csv\z", 1).alias("dataset"),
        timestamp_literal(seen_at).alias("seen_at"),
        "file_text",
    )


def with_fingerprint(files: DataFrame) -> DataFrame:
    """Add ``sha256`` and ``size_bytes``, computed from each file's raw, unnormalized bytes."""
    return files.withColumns(
        {
            "sha256": sha2("file_text", 256),
            "size_bytes": octet_length("file_text").cast("bigint"),
        }
    )


def detect_changes(files: DataFrame) -> DataFrame:
    """Return each observation's fingerprint and whether it ``changed`` since the previous one."""
    observations = OrderedGroups.of(
        with_fingerprint(files).drop("file_text"), SOURCE_KEY, OBSERVATION_ORDER
    )
    return (
        observations.with_previous("previous", struct("file_id", "sha256"))
        .rows()
        .withColumns(
            {
                "previous_file_id": col("previous.file_id"),
                "changed": ~col("sha256").eqNullSafe(col("previous.sha256")),
            }
        )
        .drop("previous")
    )


@dataclass(frozen=True)
class FileContracts:
    """A versioned set of data contracts for parsing and validating store files.

    With ``lenient_headers``, header matching ignores surrounding spaces and ASCII case.
    With ``refuses_malformed``, files must follow the same CSV grammar as in the nightly jobs.
    Otherwise extra fields are ignored, unclosed quotes are tolerated, and a lone CR is plain text.
    """

    contracts: Mapping[str, Contract]
    version: int = 1
    lenient_headers: bool = False
    refuses_malformed: bool = False

    @property
    def columns(self) -> list[str]:
        """The distinct required columns across all datasets."""
        required = (
            name for contract in self.contracts.values() for name in contract.columns
        )
        return list(dict.fromkeys(required))

    def governed(self, files: DataFrame) -> DataFrame:
        """Return the files whose dataset has a contract."""
        return files.filter(col("dataset").isin(*self.contracts))

    def records(self, files: DataFrame) -> DataFrame:
        """Return one row per data record: file metadata, ``record_no`` and ``columns`` as strings.

        Columns missing from the file or record are null. Values under any other header names are
        collected in ``other_fields``.
        """
        header = col("_header")
        fields = col("_fields")
        field_indices = {
            f"_place_{name}": _get_field_index(header, lit(name))
            for name in self.columns
        }
        all_indices = transform(header, lambda _, index: index.cast("bigint"))
        other_indices = array_except(all_indices, array(*field_indices))
        file_columns = [name for name in files.columns if name != "file_text"]
        return (
            files.withColumn("_header", self._header())
            .withColumns(field_indices)
            .withColumn("_other_places", other_indices)
            .select("*", self._numbered_records())
            .filter(col("record_no") > 0)
            .withColumn("_fields", csv_text.split_fields(col("_record")))
            .select(
                *file_columns,
                col("record_no").cast("bigint"),
                *[
                    _get_field_value(fields, col(f"_place_{name}")).alias(name)
                    for name in self.columns
                ],
                transform(
                    "_other_places",
                    lambda index: struct(
                        get(header, index).alias("name"),
                        _get_field_value(fields, index).alias("value"),
                    ),
                ).alias("other_fields"),
            )
        )

    def check(self, files: DataFrame) -> DataFrame:
        """Validate each file with a contract. Return its metadata, ``record_count`` and result.

        ``error`` is null for a valid file. Checks run in order: CSV syntax, required columns, then
        primary keys. For a surplus fields error, ``bad_record_no`` is the first offending record.
        """
        header = col("_header")
        record = col("_record")
        record_no = col("record_no")
        fields = col("_fields")
        keys = self._by_dataset(lambda contract: lit(list(contract.keys)))
        max_key_columns = max(
            len(contract.keys) for contract in self.contracts.values()
        )
        key_indices = [get("_key_places", i) for i in range(max_key_columns)]
        has_null_key = any_of(
            index.isNotNull() & _get_field_value(fields, index).isNull()
            for index in key_indices
        )
        strict = lit(self.refuses_malformed)
        first_surplus_record_no = F.min(
            when(strict & (size(fields) > size(header)), record_no)
        )
        error = (
            when(
                bool_or(strict & csv_text.has_unclosed_quote(record)),
                csv_text.UNCLOSED_QUOTE,
            )
            .when(first_surplus_record_no.isNotNull(), csv_text.SURPLUS_FIELDS)
            .when(col("missing_columns").isNotNull(), MISSING_COLUMNS)
            .when(bool_or((record_no > 0) & has_null_key), NULL_PRIMARY_KEY)
        )
        bad_record_no = when(
            error == csv_text.SURPLUS_FIELDS, first_surplus_record_no
        ).cast("bigint")
        return (
            self.governed(files)
            .withColumn("_header", self._header())
            .withColumn(
                "missing_columns",
                join_with_commas(array_except(self._required(), header)),
            )
            .withColumn(
                "_key_places",
                transform(keys, lambda key: _get_field_index(header, key)),
            )
            .select("*", self._numbered_records())
            .withColumn("_fields", csv_text.split_fields(record))
            .groupBy(
                *[name for name in files.columns if name != "file_text"],
                "missing_columns",
            )
            .agg(
                count_if(record_no > 0).alias("record_count"),
                error.alias("error"),
                bad_record_no.alias("bad_record_no"),
            )
        )

    def header_drift(self, files: DataFrame) -> DataFrame:
        """Report missing and extra columns per dataset, with file counts and first/last seen times."""
        header = array_remove("_header", "")
        required = self._required()
        columns_by_drift_type = create_map(
            lit("missing"),
            array_except(required, header),
            lit("extra"),
            array_except(header, required),
        )
        return (
            self.governed(files)
            .withColumn("_header", self._header())
            .select(
                *FILE_COLUMNS, explode(columns_by_drift_type).alias("drift", "_names")
            )
            .withColumn("column_name", explode("_names"))
            .groupBy("dataset", "column_name", "drift")
            .agg(
                count("*").alias("files"),
                count_distinct("file_path").alias("paths"),
                F.min("seen_at").alias("first_seen_at"),
                F.max("seen_at").alias("last_seen_at"),
            )
        )

    def _header(self) -> Column:
        names = csv_text.header(
            col("file_text"), lone_cr_is_text=not self.refuses_malformed
        )
        return transform(names, fold_ascii) if self.lenient_headers else names

    def _numbered_records(self) -> Column:
        """Explode a file into records, with the header as record 0. Empty files yield a null row."""
        records = csv_text.records(
            col("file_text"), lone_cr_is_text=not self.refuses_malformed
        )
        return posexplode_outer(records).alias("record_no", "_record")

    def _required(self) -> Column:
        return self._by_dataset(lambda contract: lit(sorted(contract.columns)))

    def _by_dataset(self, build_expr: Callable[[Contract], Column]) -> Column:
        dataset = col("dataset")
        cases = [
            when(dataset == name, build_expr(contract))
            for name, contract in self.contracts.items()
        ]
        return coalesce(*cases)


def _get_field_index(header: Column, name: Column) -> Column:
    return array_position(header, name) - 1


def _get_field_value(fields: Column, index: Column) -> Column:
    return as_text(csv_text.unquote(get(fields, index)))
