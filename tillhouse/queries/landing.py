"""Landing zone queries: read, fingerprint, validate and ingest source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, zeroifnull

from tillhouse.contracts import LINE_NO, Contract, parse_columns
from tillhouse.operators import fingerprints
from tillhouse.operators.joins import union_labelled
from tillhouse.plans.folders import StoragePaths
from tillhouse.plans.history import SNAPSHOT_AT
from tillhouse.plans.landing_zone import (
    EXACT_HEADERS,
    LENIENT_HEADERS,
    WELL_FORMED,
    LandingZone,
)
from tillhouse.plans.run import new_batch_id
from tillhouse.plans.silver import clean_parents
from tillhouse.plans.store_sales import StoreSalesJob
from tillhouse.plans.table_ingest import TableIngest
from tillhouse.queries.workspace import resolve_output_folder
from tillhouse.retail import CUSTOMERS, PRODUCTS, SALES
from tillhouse.sources import store_files
from tillhouse.sources.extracts import read_delivery, read_extract, read_snapshots
from tillhouse.sources.table_store import TableStore


def landing_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all store files into one table of string values, using each file's own header."""
    columns = dict.fromkeys([*SALES.columns, *CUSTOMERS.columns, *PRODUCTS.columns])
    return EXACT_HEADERS.records(_files(spark, data_dir)).select(
        "file_id", "record_no", *columns
    )


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's SHA-256 and size, and whether it changed since it was last seen."""
    return store_files.detect_changes(_files(spark, data_dir)).select(
        "file_id", "file_path", "sha256", "size_bytes", "previous_file_id", "changed"
    )


def file_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file has its dataset's required columns and a key on every record."""
    files = _files(spark, data_dir).select("file_id", "dataset", "file_text")
    return EXACT_HEADERS.check(files).select(
        "file_id",
        "dataset",
        col("error").isNull().alias("passed"),
        "error",
        "missing_columns",
        "record_count",
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra or misspelled columns, with file counts and first occurrence."""
    return EXACT_HEADERS.header_drift(_files(spark, data_dir))


def landing_zone_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Skip, dead-letter or load each file, and return its status and row counts."""
    zone = LandingZone(spark, resolve_output_folder(spark, output))
    return zone.ingest(_files(spark, data_dir), new_batch_id("ingest")).select(
        "file_id",
        "file_path",
        "status",
        "input_rows",
        "output_rows",
        "rejected_rows",
        "bronze_file_id",
    )


def latest_bronze_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the files, then read each store's latest sales from bronze with their lineage."""
    return (
        _ingest_files(spark, data_dir, output)
        .latest_snapshots(SALES.dataset)
        .select(
            "file_path",
            "record_no",
            *SALES.columns,
            col("file_id").alias("bronze_file_id"),
            col("seen_at").alias("ingested_at"),
        )
    )


def source_freshness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the files, then return each source's checkpoint and lag in days."""
    return _ingest_files(spark, data_dir, output).freshness()


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the files, then replay dead-lettered files ignoring header case and padding."""
    zone = _ingest_files(spark, data_dir, output)
    return zone.replay_dead_letters(LENIENT_HEADERS, new_batch_id("replay")).select(
        "file_id",
        "dataset",
        "first_error",
        col("error").alias("replay_error"),
        "status",
        col("output_rows").alias("loaded_rows"),
    )


def malformed_file_refusal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load or reject each file in full; return its error, bronze row count and dead-letter hash."""
    zone = LandingZone(spark, resolve_output_folder(spark, output), WELL_FORMED)
    with zone.store.transaction(new_batch_id("ingest")) as txn:
        audit = zone.load(txn, _files(spark, data_dir))
    bronze_counts = txn.read("bronze").groupBy("file_id").count()
    dead_letters = txn.read("dead_letter").select(
        "file_id", sha2("file_text", 256).alias("hash")
    )
    return (
        audit.join(bronze_counts, "file_id", "left")
        .join(dead_letters, "file_id", "left")
        .select(
            "file_id",
            "dataset",
            "error",
            "bad_record_no",
            zeroifnull("count").alias("bronze_rows"),
            col("hash").alias("dead_letter_sha256"),
        )
    )


def store_sales_consolidation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build chain-wide facts and marts from each store's latest valid sales file; return the facts."""
    job = StoreSalesJob(spark, StoragePaths.under(resolve_output_folder(spark, output)))
    parents = clean_parents(read_delivery(spark, data_dir))
    return job.run(_files(spark, data_dir), parents)["fact_sales"]


def composite_key_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest order lines and nightly snapshots with composite keys and return their outcomes."""
    order_lines = Contract("order_lines", (SALES.key, PRODUCTS.key), SALES.readers)
    deliveries = [(order_lines, read_extract(spark, data_dir, "raw_sales"))]
    for dataset, base_contract in (
        ("customer_snapshots", CUSTOMERS),
        ("product_snapshots", PRODUCTS),
    ):
        readers = {SNAPSHOT_AT: lambda timestamp: timestamp, **base_contract.readers}
        contract = Contract(dataset, (SNAPSHOT_AT, base_contract.key), readers)
        deliveries.append((contract, read_extract(spark, data_dir, dataset)))
    job = TableIngest(spark, StoragePaths.under(resolve_output_folder(spark, output)))
    return job.outcomes(job.run(deliveries))


def snapshot_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag nightly snapshots that differ from the previous one in content or row order."""
    digests = {
        dataset: fingerprints.compute_content_digests(
            snapshots,
            SNAPSHOT_AT,
            LINE_NO,
            snapshots.drop(SNAPSHOT_AT, LINE_NO).columns,
        )
        for dataset, snapshots in read_snapshots(spark, data_dir).items()
    }
    return fingerprints.flag_changes(
        union_labelled(digests, "dataset"), "dataset", SNAPSHOT_AT
    )


def evolving_schema_union(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append two sales deliveries with different schemas to bronze and read them as one table."""
    bronze = TableStore(spark, resolve_output_folder(spark, output))
    for delivery, extract in (("main", "raw_sales"), ("faulty", "raw_sales_faulty")):
        if delivery not in bronze.labels():
            sales = parse_columns(read_extract(spark, data_dir, extract))
            with bronze.transaction(delivery) as txn:
                txn.append("sales", sales.select(lit(delivery).alias("delivery"), "*"))
    return bronze.current().read("sales")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "landing_files")


def _ingest_files(
    spark: SparkSession, data_dir: str, output: str | None
) -> LandingZone:
    zone = LandingZone(spark, resolve_output_folder(spark, output))
    zone.ingest(_files(spark, data_dir), new_batch_id("ingest"))
    return zone
