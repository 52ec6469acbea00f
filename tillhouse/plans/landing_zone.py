"""Bulk ingestion of files from many stores and dates in a single job.

Applies the strict job's single-delivery ingestion logic to all files at once. A bad file from one
source never blocks another source. A landing zone has four tables, which are committed atomically:

``bronze``       records from loaded files, with their order, partitioned by dataset and night
``dead_letter``  the full content of rejected files, with their errors
``audit``        the ingestion outcome of each file
``manifest``     the hash of each loaded file; a source's latest entry is its checkpoint
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    datediff,
    lit,
    struct,
    when,
)

from tillhouse.functions.instants import utc_date
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import union_all, with_match
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.retail import CONTRACTS
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.audit_log import FAILED, SKIPPED, SUCCESS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store_files import (
    FILE_COLUMNS,
    OBSERVATION_ORDER,
    SOURCE_KEY,
    FileContracts,
    with_fingerprint,
)
from tillhouse.sources.table_store import StoreSnapshot, TableStore, Transaction

EXACT_HEADERS = FileContracts(CONTRACTS, version=1)
LENIENT_HEADERS = FileContracts(CONTRACTS, version=2, lenient_headers=True)
WELL_FORMED = FileContracts(CONTRACTS, version=3, refuses_malformed=True)

_FILE_SCHEMA = "file_id bigint, file_path string, dataset string, seen_at timestamp"
_MAX_FOLDERS = 30
_NIGHT = "night"


class LandingZone:
    """Manages the ingestion tables stored under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, contracts: FileContracts = EXACT_HEADERS
    ) -> None:
        self.store = TableStore(spark, root)
        self._contracts = contracts

    def ingest(self, files: DataFrame, batch_id: str) -> DataFrame:
        """Skip, reject or load each new file, and return the audit rows.

        A file is skipped if its content matches the last file loaded from its source. ``files`` may
        span any number of dates: the result is the same as ingesting them sequentially.
        """
        with self.store.transaction(batch_id) as zone:
            new_files = _filter_new_files(zone, files)
            with cached(
                self._contracts.check(with_fingerprint(new_files))
            ) as checked_files:
                resolved_files = _resolve_bronze_file_id(
                    checked_files, _checkpoints(zone)
                )
                return _store(zone, new_files, resolved_files, self._contracts)

    def load(self, zone: Transaction, files: DataFrame) -> DataFrame:
        """Reject or load each new file within a transaction, without skipping unchanged content."""
        new_files = _filter_new_files(zone, files)
        return _store(
            zone,
            new_files,
            _with_own_bronze_file_id(new_files, self._contracts),
            self._contracts,
        )

    def replay_dead_letters(self, contracts: FileContracts, batch_id: str) -> DataFrame:
        """Retry dead-lettered files against ``contracts``. Files that fail again stay dead-lettered.

        Returns the new audit rows, with each file's earlier rejection reason in ``first_error``.
        """
        with self.store.transaction(batch_id) as zone:
            dead_letters = zone.read("dead_letter")
            files = dead_letters.select(*FILE_COLUMNS, "file_text")
            zone.clear("dead_letter")
            audit = _store(
                zone, files, _with_own_bronze_file_id(files, contracts), contracts
            )
        return audit.join(
            dead_letters.select("file_id", col("error").alias("first_error")), "file_id"
        )

    def latest_snapshots(self, dataset: str) -> DataFrame:
        """Return the bronze records of the latest file loaded from each of a dataset's sources.

        The read is pruned to the partitions for those files' arrival dates.
        """
        latest_files = self.latest_files(dataset)
        arrival_dates = latest_files.select(
            collect_set(utc_date(col("seen_at")))
        ).first()[0]
        partition_filter = (col("dataset") == dataset) & col(_NIGHT).isin(arrival_dates)
        records = (
            self.store.current().read("bronze").filter(partition_filter).drop(_NIGHT)
        )
        return with_match(records, latest_files, ["file_id"])

    def latest_files(self, dataset: str) -> DataFrame:
        """Return the latest file loaded from each of a dataset's sources, even if it has no records."""
        return _checkpoints(self.store.current()).filter(col("dataset") == dataset)

    def freshness(self) -> DataFrame:
        """Return each source's checkpoint and how far its last valid file lags the zone's newest file.

        This exposes stores whose files stop arriving or keep being rejected, which is easy to miss
        because their stale snapshot is still served. Sources with no valid file have nulls.
        """
        audit = self.store.current().read("audit")
        is_valid = col("status") != FAILED
        last_valid = F.max(
            when(is_valid, struct(*OBSERVATION_ORDER, "bronze_file_id", "sha256"))
        )
        latest_date = audit.agg(utc_date(F.max("seen_at"))).scalar()
        return (
            audit.groupBy(*SOURCE_KEY)
            .agg(
                last_valid["bronze_file_id"].alias("bronze_file_id"),
                last_valid["sha256"].alias("sha256"),
                last_valid["seen_at"].alias("last_good_at"),
                F.max("seen_at").alias("last_seen_at"),
            )
            .withColumn(
                "days_behind", datediff(latest_date, utc_date(col("last_good_at")))
            )
        )

    def source_totals(self) -> DataFrame:
        """Return counts of loaded files, rejected files and bronze records per source."""
        zone = self.store.current()
        combined = union_all(
            zone.read_or_empty(table, _FILE_SCHEMA).select(
                *FILE_COLUMNS, lit(1).alias(table)
            )
            for table in ("manifest", "dead_letter", "bronze")
        )
        return combined.groupBy(*SOURCE_KEY).agg(
            sum_or_zero("manifest").alias("loaded_files"),
            sum_or_zero("dead_letter").alias("failed_files"),
            sum_or_zero("bronze").alias("bronze_rows"),
            F.max(when(col("manifest").isNotNull(), col("seen_at"))).alias(
                "last_loaded_at"
            ),
        )


def _filter_new_files(zone: StoreSnapshot, files: DataFrame) -> DataFrame:
    """Drop already audited files (usually none), using a single ID-only scan of the audit table."""
    if "audit" not in zone:
        return files
    file_ids = files.select("file_id")
    seen_ids = materialize(
        zone.read("audit").select("file_id").join(file_ids, "file_id", "left_semi")
    )
    return files if seen_ids.isEmpty() else files.join(seen_ids, "file_id", "left_anti")


def _checkpoints(zone: StoreSnapshot) -> DataFrame:
    manifest = zone.read_or_empty("manifest", f"{_FILE_SCHEMA}, sha256 string")
    return keep_last(
        manifest.select(*FILE_COLUMNS, "sha256"), SOURCE_KEY, struct(*OBSERVATION_ORDER)
    )


def _with_own_bronze_file_id(files: DataFrame, contracts: FileContracts) -> DataFrame:
    checked_files = contracts.check(with_fingerprint(files))
    return checked_files.withColumn(
        "bronze_file_id", when(col("error").isNull(), col("file_id"))
    )


def _resolve_bronze_file_id(
    checked_files: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Add ``bronze_file_id``, the loaded file holding each file's content, or null if rejected.

    A rejected file never advances the checkpoint, so a source's checkpoint always has the same
    content as its previous valid file. Comparing the hashes of consecutive valid files is therefore
    equivalent to checking each file against the checkpoint sequentially.
    """
    is_valid = col("error").isNull()
    valid_files = union_all(
        [
            checked_files.filter(is_valid).withColumn("_is_new", lit(True)),
            checkpoints.withColumn("_is_new", lit(False)),
        ]
    )
    loaded_id = when(~col("sha256").eqNullSafe(col("_previous_sha256")), col("file_id"))
    resolved_files = (
        OrderedGroups.of(valid_files, SOURCE_KEY, ["_is_new", *OBSERVATION_ORDER])
        .with_previous("_previous_sha256", col("sha256"))
        .with_previous("_last_loaded_id", loaded_id)
        .rows()
        .filter("_is_new")
        .select(
            *checked_files.columns,
            coalesce(loaded_id, "_last_loaded_id").alias("bronze_file_id"),
        )
    )
    return union_all([resolved_files, checked_files.filter(~is_valid)])


def _store(
    zone: Transaction,
    files: DataFrame,
    resolved_files: DataFrame,
    contracts: FileContracts,
) -> DataFrame:
    """Write the resolved files to the four landing zone tables and return their audit rows."""
    batch_id = lit(zone.label).alias("batch_id")
    bronze_file_id = col("bronze_file_id")
    record_count = col("record_count")
    is_rejected = bronze_file_id.isNull()
    is_loaded = bronze_file_id == col("file_id")
    audit = zone.append(
        "audit",
        resolved_files.select(
            batch_id,
            lit(contracts.version).alias("contract_version"),
            *FILE_COLUMNS,
            "sha256",
            when(is_rejected, FAILED)
            .when(is_loaded, SUCCESS)
            .otherwise(SKIPPED)
            .alias("status"),
            record_count.alias("input_rows"),
            when(is_rejected, 0).otherwise(record_count).alias("output_rows"),
            when(is_rejected, record_count).otherwise(0).alias("rejected_rows"),
            bronze_file_id,
            "error",
            "missing_columns",
            "bad_record_no",
        ),
    )
    file_contents = files.select(*FILE_COLUMNS, batch_id, "file_text")
    bronze = contracts.records(
        file_contents.join(audit.filter(is_loaded), "file_id", "left_semi")
    )
    bronze = bronze.withColumn(_NIGHT, utc_date(col("seen_at")))
    errors = audit.filter(is_rejected).select(
        "file_id", "error", "missing_columns", "bad_record_no"
    )
    manifest = audit.filter(is_loaded).select(*FILE_COLUMNS, "sha256", "batch_id")
    run_concurrently(
        zone.spark,
        partial(zone.append, "bronze", bronze, partition_by=("dataset", _NIGHT)),
        partial(zone.append, "dead_letter", file_contents.join(errors, "file_id")),
        partial(zone.append, "manifest", manifest),
    )
    for table in zone.names():
        zone.compact(table, _MAX_FOLDERS)
    return audit
