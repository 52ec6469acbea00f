"""Tests that streaming and batch results match regardless of micro-batch boundaries or crashes."""

from contextlib import contextmanager
from functools import partial
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql, utc
from tillhouse.operators.joins import with_match
from tillhouse.plans.incremental import IncrementalGold
from tillhouse.plans.landing_zone import LandingZone
from tillhouse.plans.orders import OrderStore
from tillhouse.plans.silver import clean_parents
from tillhouse.queries.statements import load_statement
from tillhouse.retail import BASIC
from tillhouse.session import RECOMMENDED_SETTINGS
from tillhouse.sources import keyed_table
from tillhouse.sources.extracts import SCHEMAS, read_delivery, read_extract
from tillhouse.sources.table_store import TableStore
from tillhouse.streaming import feeds, sink
from tillhouse.streaming.audit_alerts import AuditAlertStream
from tillhouse.streaming.customer_history import CustomerHistoryStream
from tillhouse.streaming.daily_revenue import DailyRevenueStream
from tillhouse.streaming.silver_sales import SilverSalesStream

ORIGINAL_TRANSACTION = TableStore.transaction


@contextmanager
def crash_before_commit(store, label):
    with ORIGINAL_TRANSACTION(store, label) as txn:
        yield txn
        raise RuntimeError("crash")


@contextmanager
def crash_after_commit(store, label):
    with ORIGINAL_TRANSACTION(store, label) as txn:
        yield txn
    raise RuntimeError("crash")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def expected(awkward_dir):
    return lambda query_name: run_sql(load_statement(query_name), awkward_dir)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that appends input rows and runs a stream, optionally after a crashed run."""
    input_dir = str(tmp_path / "inbox")

    def run_stream(start_stream, df, failing_transaction=None):
        df.write.mode("append").parquet(input_dir)
        if failing_transaction:
            expect_crash = pytest.raises(StreamingQueryException, match="crash")
            with monkeypatch.context() as patch, expect_crash:
                patch.setattr(TableStore, "transaction", failing_transaction)
                start_stream(
                    sink.read_parquet_stream(spark, input_dir, df.schema)
                ).awaitTermination()
        start_stream(
            sink.read_parquet_stream(spark, input_dir, df.schema)
        ).awaitTermination()

    return run_stream


@pytest.fixture
def deliver_with_crashes(deliver):
    """Return a helper that streams rows in three batches, crashing and retrying the first two."""

    def run_batches(start_stream, df, batch_id_col):
        for batch_id, failing_transaction in enumerate(
            [crash_before_commit, crash_after_commit, None]
        ):
            deliver(
                start_stream, df.filter(batch_id_col == batch_id), failing_transaction
            )

    return run_batches


def hash_bucket(column):
    return pmod(xxhash64(column), 3)


def test_file_ingest(spark, root, awkward_dir, expected, deliver, deliver_with_crashes):
    zone = LandingZone(spark, root)
    files_df = read_extract(spark, awkward_dir, "landing_files")
    start_stream = partial(feeds.ingest_files, zone=zone)
    deliver_with_crashes(start_stream, files_df, hash_bucket("file_id"))
    deliver(start_stream, files_df)

    check_results = expected("file_contract_check").to_pylist()
    totals_df = zone.source_totals().agg(
        *map(F.sum, ["loaded_files", "failed_files", "bronze_rows"])
    )
    row_counts = [
        result["record_count"] for result in check_results if result["passed"]
    ]
    assert collect_sorted_rows(totals_df) == [
        (len(row_counts), len(check_results) - len(row_counts), sum(row_counts))
    ]


def test_customer_history(
    spark, root, awkward_dir, expected, deliver, deliver_with_crashes
):
    job = CustomerHistoryStream(spark, root)
    snapshot_at = col("snapshot_at")
    snapshots_df = read_extract(spark, awkward_dir, "customer_snapshots")
    batch_id_col = (
        when(snapshot_at < utc("2026-07-03"), 0)
        .when(snapshot_at < utc("2026-07-06"), 1)
        .otherwise(2)
    )
    deliver_with_crashes(job.start, snapshots_df, batch_id_col)
    deliver(job.start, snapshots_df.filter(batch_id_col == 0))

    assert_same_rows(job.dimension(), expected("scd2_history_backfill"))
    assert collect_sorted_rows(
        job.dead_letters().groupBy("snapshot_at", "error").count()
    ) == [
        (utc("2026-07-02 02:00"), "out_of_order", 40),
        (utc("2026-07-05 02:00"), "null_primary_key", 40),
    ]


def test_audit_alerts(
    spark, configure, root, awkward_dir, expected, deliver, deliver_with_crashes
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    configure({provider_key: RECOMMENDED_SETTINGS[provider_key]})
    job = AuditAlertStream(spark, root)
    audit_df = read_extract(spark, awkward_dir, "audit_records")
    deliver_with_crashes(job.start, audit_df, hash_bucket("batch_id"))
    deliver(job.start, audit_df)
    assert_same_rows(job.alerts(), expected("audit_alerts"))


def test_alert_clears_when_daily_rate_drops_below_threshold(spark, root, deliver):
    job = AuditAlertStream(spark, root)
    event_time = utc("2026-07-01")
    for batch_id, invalid_rows, alert_count in (("a", 20, 1), ("b", 0, 0)):
        details = f'{{"invalid_rows": {invalid_rows}}}'
        record = (
            batch_id,
            "north",
            "sales",
            "silver",
            "SUCCESS",
            100,
            80,
            20,
            event_time,
            event_time,
            details,
        )
        deliver(job.start, make_df(spark, SCHEMAS["audit_records"], [record]))
        assert job.alerts().count() == alert_count
        health_df = spark.read.parquet(job.store.current().folders("daily_health")[-1])
        assert collect_sorted_rows(health_df.select("over_limit", "is_alert")) == [
            (bool(alert_count), bool(alert_count))
        ]


def test_running_stream_respects_max_bytes_per_batch(spark, root, tmp_path):
    order_store = OrderStore(spark, root)
    input_dir = tmp_path / "inbox"
    event_time = utc("2026-07-01")
    input_dir.mkdir()
    schema = SCHEMAS["order_changes"]
    changes_df = sink.read_parquet_stream(
        spark, str(input_dir), schema, max_bytes_per_batch=1
    )
    query = feeds.apply_order_changes(
        changes_df, order_store, interval="100 milliseconds"
    )
    try:
        inserts_df = make_df(
            spark,
            schema,
            [(n, "I", event_time, event_time, f"O{n}", *[None] * 5) for n in range(2)],
        )
        inserts_df.write.option("maxRecordsPerFile", 1).mode("append").parquet(
            str(input_dir)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert list(order_store.store.labels()) == [
        f"{query.id}-batch-1",
        f"{query.id}-batch-0",
    ]
    assert collect_sorted_rows(order_store.orders().select("order_id")) == [
        ("O0",),
        ("O1",),
    ]


def test_new_batches_are_not_skipped_after_checkpoint_loss(spark, root, deliver):
    order_store = OrderStore(spark, root)
    event_time = utc("2026-07-01")
    old_change, new_change = [
        (n, "I", event_time, event_time, f"O{n}", *[None] * 5) for n in range(2)
    ]
    order_store.merge(
        make_df(spark, SCHEMAS["order_changes"], [old_change]),
        label=f"{uuid4()}-batch-7",
    )
    start_stream = partial(feeds.apply_order_changes, target=order_store)
    deliver(
        start_stream, make_df(spark, SCHEMAS["order_changes"], [old_change, new_change])
    )
    assert collect_sorted_rows(order_store.orders().select("order_id")) == [
        ("O0",),
        ("O1",),
    ]


def test_correcting_36_digit_sale_amount_leaves_no_rounding_error(spark, tmp_path):
    large_value = "99999999999999.9999"
    event_time = utc("2026-07-01")
    sale = ("O1", "2026-06-01", "C1", "P1")
    rows = {
        "customers": (1, "C1", "Ada", "ada@shop.example", "TX", "2025-01-01"),
        "products": (1, "P1", "Pen", "Office", "1"),
        "sales": (1, *sale, large_value, large_value),
    }
    delivery = {
        name: make_df(spark, SCHEMAS[f"raw_{name}"], [row])
        for name, row in rows.items()
    }
    correction_df = make_df(
        spark,
        SCHEMAS["order_changes"],
        [(1, "U", event_time, event_time, *sale, "1", "5")],
    )

    def run_stream(start_stream, dir_name, df):
        df.write.mode("append").parquet(str(tmp_path / dir_name))
        start_stream(
            sink.read_parquet_stream(spark, str(tmp_path / dir_name), df.schema)
        ).awaitTermination()

    batch_gold, streaming_gold = (
        IncrementalGold(spark, str(tmp_path / name)) for name in "ab"
    )
    batch_gold.build(delivery)
    batch_gold.refresh(correction_df)
    streaming_gold.build(delivery)
    run_stream(
        partial(feeds.apply_order_changes, target=streaming_gold),
        "changes",
        correction_df,
    )
    daily_revenue = DailyRevenueStream(spark, str(tmp_path / "c"))
    for sales_df in (
        delivery["sales"],
        make_df(spark, SCHEMAS["raw_sales"], [(2, *sale, "1", "5")]),
    ):
        run_stream(
            partial(daily_revenue.start, parents=clean_parents(delivery, BASIC)),
            "lines",
            sales_df,
        )
    assert {
        str(job.mart().first().revenue)
        for job in (batch_gold, streaming_gold, daily_revenue)
    } == {"5.00000000"}


def test_batch_keys_are_deduplicated_before_joining_stored_rows(
    spark, root, awkward_dir, deliver, monkeypatch
):
    job = SilverSalesStream(spark, root)
    joined_keys = []
    start_stream = partial(
        job.start, parents=clean_parents(read_delivery(spark, awkward_dir))
    )

    def record_join_keys(stored_df, keys_df, key_columns):
        joined_keys.append(collect_sorted_rows(keys_df))
        return with_match(stored_df, keys_df, key_columns)

    monkeypatch.setattr(keyed_table, "with_match", record_join_keys)
    rows = [(n, ["O0", "NA", None][n % 3], *[None] * 5) for n in range(300)]
    for batch in (rows[:1], rows[1:]):
        deliver(start_stream, make_df(spark, SCHEMAS["raw_sales"], batch))
    assert joined_keys == [[(None,), ("O0",)]]
