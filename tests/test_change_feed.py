"""Test applying the order change feed (CDC) to the orders table and the gold layer."""

from datetime import date, timedelta
from decimal import Decimal

from tests import shop
from tests.support import make_df, collect_sorted_rows, utc
from tillhouse.plans.incremental import IncrementalGold
from tillhouse.plans.orders import OrderStore
from tillhouse.retail import CONTRACTS
from tillhouse.sources.exports import CsvExport
from tillhouse.sources.extracts import SCHEMAS


def make_change(change_id, operation, offset_seconds, order_id, *values):
    timestamp = utc("2026-08-01") + timedelta(seconds=offset_seconds)
    return (
        change_id,
        operation,
        timestamp,
        timestamp,
        order_id,
        *(values or [None] * 5),
    )


def make_change_feed(spark, *changes):
    return make_df(spark, SCHEMAS["order_changes"], list(changes))


def delivery(spark, root):
    paths = shop.set_up_shop(root)
    return {
        name: CsvExport.open(spark, paths.delivery(name)).read() for name in CONTRACTS
    }


def test_deleted_order_ignores_stale_update_but_is_restored_by_newer_update(
    spark, tmp_path
):
    store = OrderStore(spark, str(tmp_path / "book"))
    store.load(delivery(spark, tmp_path)["sales"])
    initial_orders_df = store.orders()
    missing_key_change = make_change(9, "U", 0, "NA")
    deletes = [make_change(5, "D", 10, "O1001"), make_change(6, "D", 10, "O1002")]
    store.merge(
        make_change_feed(spark, *deletes, missing_key_change, missing_key_change)
    )
    store.merge(
        make_change_feed(
            spark,
            make_change(8, "U", 9, "O1001"),
            make_change(7, "U", 10, "O1002"),
            missing_key_change,
        )
    )

    orders_df = store.orders().select("order_id", "quantity", "last_change_id")
    assert collect_sorted_rows(orders_df.filter("order_id <= 'O1003'")) == [
        ("O1002", None, 7),
        ("O1003", 3, None),
    ]
    assert collect_sorted_rows(store.quarantine().select("change_id", "order_id")) == [
        (9, "NA")
    ]
    assert initial_orders_df.filter("last_change_id IS NULL").count() == 6


def test_refresh_writes_only_changed_rows_and_is_idempotent(spark, tmp_path):
    gold = IncrementalGold(spark, str(tmp_path / "refresh"))
    gold.build(delivery(spark, tmp_path))
    initial_mtimes = shop.get_file_mtimes(gold.store.root)
    changes_df = make_change_feed(
        spark,
        make_change(1, "D", 0, "O1003"),
        make_change(2, "U", 0, "O1004", "2026-07-28", "C001", "P103", "1", "10"),
        make_change(3, "U", 0, "O1005", "2026-07-28", "C002", "P100", "1", "5"),
        make_change(4, "I", 0, "O1007", "2026-07-29", "C004", "P100", "1", "5"),
    )
    for expected_rows_written in (3, 0):
        gold.refresh(changes_df)
        assert collect_sorted_rows(gold.mart()) == [
            (date(2026, 7, 25), "Electronics", 1, Decimal("89.50")),
            (date(2026, 7, 25), "Office", 1, Decimal("99.98")),
            (date(2026, 7, 28), "Office", 2, Decimal("15")),
        ]
        snapshot = gold.store.current()
        mart_name = "revenue_by_date_and_category"
        assert (
            snapshot.read(mart_name, snapshot.folders(mart_name)[-1:]).count()
            == expected_rows_written
        )

    assert dict(collect_sorted_rows(gold.facts().select("order_id", "state"))) == {
        "O1001": "TX",
        "O1002": "CA",
        "O1004": "TX",
        "O1005": "CA",
    }
    assert initial_mtimes.items() < shop.get_file_mtimes(gold.store.root).items()
