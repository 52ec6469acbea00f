"""Test store file ingestion across multiple runs, using synthetic valid and malformed files."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql, utc
from tillhouse.plans.folders import StoragePaths
from tillhouse.plans.landing_zone import LENIENT_HEADERS, LandingZone
from tillhouse.plans.silver import clean_parents
from tillhouse.plans.store_sales import StoreSalesJob
from tillhouse.queries.statements import load_statement
from tillhouse.sources.extracts import SCHEMAS, read_delivery, read_extract

HEADER = "product_id,product_name,category,unit_price"
BASIC_CSV = f"{HEADER}\nP1,Pen,Office,1\n"
EXTRA_COLUMN_CSV = f'shelf,{HEADER}\n"7,b",P2,Ink,NA,2\n8,P1,Pen,Office,1\n'
NULL_KEY_CSV = f"{HEADER}\n,Pen,Office,1\n"
UPPERCASE_HEADER_CSV = f"{HEADER.upper()}\nP3,Pad,Office,3\n"


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path))


def make_landing_files_df(spark, *file_contents):
    rows = [
        (
            file_id,
            "store/products.csv",
            "products",
            utc("2026-07-01") + timedelta(days=file_id),
            text,
        )
        for file_id, text in enumerate(file_contents)
    ]
    return make_df(spark, SCHEMAS["landing_files"], rows)


def test_failed_file_does_not_advance_checkpoint(spark, zone):
    audit_df = zone.ingest(
        make_landing_files_df(
            spark,
            BASIC_CSV,
            NULL_KEY_CSV,
            NULL_KEY_CSV,
            BASIC_CSV,
            EXTRA_COLUMN_CSV,
            BASIC_CSV,
        ),
        "first",
    )
    assert collect_sorted_rows(
        audit_df.select("file_id", "status", "bronze_file_id")
    ) == [
        (0, "SUCCESS", 0),
        (1, "FAILED", None),
        (2, "FAILED", None),
        (3, "SKIPPED", 0),
        (4, "SUCCESS", 4),
        (5, "SUCCESS", 5),
    ]
    tables = zone.store.current()
    assert collect_sorted_rows(tables.read("manifest").select("file_id")) == [
        (0,),
        (4,),
        (5,),
    ]
    dead_letter_df = tables.read("dead_letter").select("file_text", "error")
    assert (
        collect_sorted_rows(dead_letter_df) == [(NULL_KEY_CSV, "null_primary_key")] * 2
    )


def test_bronze_preserves_lineage_order_and_extra_columns(spark, zone):
    zone.ingest(
        make_landing_files_df(
            spark, BASIC_CSV, EXTRA_COLUMN_CSV, EXTRA_COLUMN_CSV, NULL_KEY_CSV
        ),
        "first",
    )
    columns = ["file_id", "batch_id", "record_no", "category", "other_fields"]
    assert collect_sorted_rows(zone.latest_snapshots("products").select(*columns)) == [
        (1, "first", 1, None, [{"name": "shelf", "value": "7,b"}]),
        (1, "first", 2, "Office", [{"name": "shelf", "value": "8"}]),
    ]


def test_incremental_ingestion_matches_single_batch(spark, zone, awkward_dir):
    files_df = read_extract(spark, awkward_dir, "landing_files")
    for cutoff_date in ("2026-07-03", "2026-07-05", "2026-07-09", "2026-07-09"):
        zone.ingest(files_df.filter(col("seen_at") < utc(cutoff_date)), cutoff_date)
    expected = run_sql(load_statement("landing_zone_ingest"), awkward_dir)
    assert_same_rows(
        zone.store.current().read("audit").select(*expected.column_names), expected
    )


def test_replay_loads_recoverable_files_once_without_superseding_newer_files(
    spark, zone
):
    zone.ingest(
        make_landing_files_df(spark, UPPERCASE_HEADER_CSV, NULL_KEY_CSV, BASIC_CSV),
        "first",
    )
    for batch_id in ("replay", "again"):
        zone.replay_dead_letters(LENIENT_HEADERS, batch_id)

    tables = zone.store.current()
    bronze_df = tables.read("bronze").select("batch_id", "product_id")
    assert collect_sorted_rows(bronze_df) == [("first", "P1"), ("replay", "P3")]
    assert collect_sorted_rows(tables.read("dead_letter").select("file_id")) == [(1,)]
    replay_audit_df = tables.read("audit").filter("contract_version = 2")
    assert collect_sorted_rows(replay_audit_df.select("batch_id", "status")) == [
        ("again", "FAILED"),
        ("replay", "FAILED"),
        ("replay", "SUCCESS"),
    ]
    assert collect_sorted_rows(
        zone.latest_snapshots("products").select("product_id")
    ) == [("P1",)]


def test_every_store_record_reaches_fact_table_or_quarantine(
    spark, sample_dir, tmp_path
):
    job = StoreSalesJob(spark, StoragePaths.under(str(tmp_path)))
    files_df = read_extract(spark, sample_dir, "landing_files")
    gold = job.run(files_df, clean_parents(read_delivery(spark, sample_dir)))

    lineage_columns = ["file_path", "record_no"]
    quarantine_df = job.silver.quarantine(next(job.gold.labels()), "sales")
    processed_df = (
        gold["fact_sales"]
        .select(lineage_columns)
        .union(quarantine_df.select(lineage_columns))
    )
    assert_same_rows(
        processed_df, job.zone.latest_snapshots("sales").select(lineage_columns)
    )
    audit_totals_df = job.audit_log.read().selectExpr(
        "count(*)",
        "sum(output_rows)",
        "sum(details.invalid_rows + details.duplicate_rows)",
    )
    stored_dfs = (job.zone.latest_files("sales"), gold["fact_sales"], quarantine_df)
    assert list(audit_totals_df.first()) == [df.count() for df in stored_dfs]
    total_revenue = F.sum("revenue")
    assert (
        gold["daily_revenue"].agg(total_revenue).first()
        == gold["fact_sales"].agg(total_revenue).first()
    )
