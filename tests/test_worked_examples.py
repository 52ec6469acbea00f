"""Tests for report queries on small synthetic datasets with hand-calculated expected results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests import awkward
from tests.support import collect_sorted_rows, utc
from tillhouse.queries.catalog import discover_queries

T0 = utc("2026-07-01")
SALES_HEADER = "order_id,order_date,customer_id,product_id,quantity,unit_price\n"
PRODUCTS_HEADER = "product_id,product_name,category,unit_price\n"


def at(seconds=0, days=0):
    return T0 + timedelta(days, seconds)


def add_line_numbers(*rows):
    return [(line_no, *row) for line_no, row in enumerate(rows)]


def make_audit_record(
    batch_id, status, start_seconds, duration_seconds, row_count, **details
):
    rejected = row_count if status == "FAILED" else 0
    counts = (row_count, row_count - rejected, rejected)
    times = (at(start_seconds), at(start_seconds + duration_seconds))
    return (
        batch_id,
        "north",
        "sales",
        "bronze",
        status,
        *counts,
        *times,
        json.dumps(details),
    )


def version(customer_id, state, from_day, to_day, is_current):
    effective_from, effective_to = (
        day and f"2026-07-{day:02}" for day in (from_day, to_day)
    )
    return (
        customer_id,
        "N",
        "n@shop.example",
        state,
        "2025-01-01",
        effective_from,
        effective_to,
        is_current,
    )


def make_landing_file_rows(*files):
    return add_line_numbers(
        *[(path, path[2:], at(days=day), content) for path, day, content in files]
    )


AUDIT_RECORDS = [
    make_audit_record("a", "SUCCESS", 0, 2, 1000, output_path="/a"),
    make_audit_record("a", "SUCCESS", 0, 2, 1000, output_path="/a"),
    make_audit_record("b", "FAILED", 100, 0.5, 300),
    make_audit_record("c", "FAILED", 200, -1, 200),
    make_audit_record("d", "SKIPPED", 300, 0.25, 1000, reused_bronze_path="/a"),
    make_audit_record("e", "SUCCESS", 400, 1.5, 500, output_path="/e"),
    make_audit_record("f", "SKIPPED", 500, 11, 1000, reused_bronze_path="/a"),
    make_audit_record("g", "SUCCESS", 600, 1.4, 400, output_path="/g"),
    make_audit_record("h", "FAILED", 700, 0, 600),
]
SHOP_EXTRACTS = {
    "raw_customers": add_line_numbers(
        ("C1", "Ada", "a@shop.example", "TX", "2025-01-01"),
        ("C2", "Ben", "b@shop.example", "TX", "2025-01-01"),
        ("C3", "Cy", "c@shop.example", "NA", "2025-01-01"),
    ),
    "raw_products": add_line_numbers(
        ("P1", "Pen", "Office", "1"), ("P2", "Ink", "", "1")
    ),
    "raw_sales": add_line_numbers(
        ("O1", "2026-01-30", "C1", "P1", "2", "5"),
        ("O1", "2026-01-30", "C1", "P1", "9", "5"),
        ("O2", "2026-01-30", "C2", "P2", "1", "30"),
        ("O3", "2026-02-01", "C1", "P1", "1", "20"),
        ("O4", "2026-02-06", "C3", "P1", "1", "30.01"),
        ("O5", "soon", "C3", "P1", "1", "7"),
        ("O6", "2026-06-28", "C9", "P1", "1", "1"),
    ),
}
CUSTOMER_HISTORY = add_line_numbers(
    version("C1", "TX", 1, 3, "False"),
    version("C1", "AZ", 3, None, "True"),
    version("C2", "TX", 1, 2, "False"),
    version("C2", "TX", 3, None, "True"),
    version("C2", "NV", 5, 4, "True"),
)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, **tables):
        return collect_sorted_rows(
            discover_queries()[query_name](spark, awkward.write(tmp_path, tables))
        )

    return run_query


def test_stage_metrics(answer):
    [row] = answer("stage_metrics", audit_records=AUDIT_RECORDS)
    assert row == pytest.approx(
        ("sales", "bronze", 8, 3, 2, 3, 5000, 1100, 22.0, 15.65, 11.0)
    )


def test_stage_duration_histogram(answer):
    counts = {
        row[2]: row[3]
        for row in answer("stage_duration_histogram", audit_records=AUDIT_RECORDS)
    }
    assert [counts[bound] for bound in sorted(counts, key=float)] == (
        [2, 2, 2, 2, 2, 2, 3, 4, 4, 4, 7, 7, 7, 7, 8]
    )


def test_stage_runtime_model(answer):
    [row] = answer("stage_runtime_model", audit_records=AUDIT_RECORDS)
    assert row == pytest.approx(("sales", "bronze", 3, 1.0, 1000.0, 1.0))


def test_failure_episodes(answer):
    assert answer("failure_episodes", audit_records=AUDIT_RECORDS) == [
        ("north", "sales", "b", at(100), 2, at(300.25), 200.25),
        ("north", "sales", "h", at(700), 1, None, None),
    ]


def test_bronze_reuse_lineage(answer):
    assert answer("bronze_reuse_lineage", audit_records=AUDIT_RECORDS) == [
        ("d", "north", "sales", "/a", "a", "a", False),
        ("f", "north", "sales", "/a", "a", "e", True),
    ]


def test_delivery_volume_drops(answer):
    drops = answer("delivery_volume_drops", audit_records=AUDIT_RECORDS)
    assert drops == [("e", "north", "sales", 500, "a", 1000, 50.0)]


def test_revenue_drilldown(answer):
    assert answer("revenue_drilldown", **SHOP_EXTRACTS) == [
        ("customer", None, "C3", 1, Decimal("30.01")),
        ("customer", "TX", "C1", 2, 30),
        ("customer", "TX", "C2", 1, 30),
        ("state", None, None, 1, Decimal("30.01")),
        ("state", "TX", None, 3, 60),
        ("total", None, None, 4, Decimal("90.01")),
    ]


def test_daily_revenue_trend(answer):
    days, revenues, running_totals, moving_averages = zip(
        *answer("daily_revenue_trend", **SHOP_EXTRACTS), strict=True
    )
    assert (days[0], days[-1]) == (date(2026, 1, 30), date(2026, 2, 6))
    assert revenues == (40, 0, 20, 0, 0, 0, 0, Decimal("30.01"))
    assert running_totals == (40, 40, 60, 60, 60, 60, 60, Decimal("90.01"))
    assert moving_averages == pytest.approx((40, 20, 20, 15, 12, 10, 60 / 7, 50.01 / 7))


def test_monthly_kpi_cards(answer):
    assert answer("monthly_kpi_cards", **SHOP_EXTRACTS) == [
        (date(2026, 1, 1), 40, 2, 2, 20.0, None),
        (date(2026, 2, 1), Decimal("50.01"), 2, 2, 25.01, pytest.approx(25.025)),
    ]


def test_top_customers_by_state(answer):
    assert answer("top_customers_by_state", **SHOP_EXTRACTS) == [
        (None, 1, "C3", "Cy", 1, Decimal("30.01")),
        ("TX", 1, "C1", "Ada", 2, 30),
        ("TX", 2, "C2", "Ben", 1, 30),
    ]


def test_mart_reconciliation(answer):
    assert answer("mart_reconciliation", **SHOP_EXTRACTS) == [
        ("basic", 5, Decimal("132.01"), Decimal("125.01"), 7, Decimal("102.01"), 30),
        ("strict", 4, Decimal("90.01"), Decimal("90.01"), 0, Decimal("60.01"), 30),
    ]


def test_parent_arrival_order(answer):
    snapshots = add_line_numbers(
        (at(days=0), "C9", "Eve", None, "NV", "2026-01-01", None),
        (at(days=1), "C9", "Eve", "e@shop.example", "NV", "2026-01-01", None),
        (at(days=1), "NULL", "Nobody", None, None, None, None),
        (at(days=2), "C9", "Eve", "e@shop.example", "NV", "2026-01-01", None),
    )
    arrivals = answer(
        "parent_arrival_order", **SHOP_EXTRACTS, customer_snapshots=snapshots
    )
    assert [row[1:] for row in arrivals] == [("C9", 1, at(days=2), 5)]


def test_nightly_kpi_backfill_over_seventy_days(answer):
    """C1 appears daily and C2 every third day. P2 is removed on day 67; a null key fails day 65."""
    ada, ben, _ = (row[1:] for row in SHOP_EXTRACTS["raw_customers"])
    pen, ink = (row[1:] for row in SHOP_EXTRACTS["raw_products"])
    customers = [(at(days=day), *ada, None) for day in range(70)]
    customers += [(at(days=day), *ben, None) for day in range(0, 70, 3)]
    customers.append((at(days=65), *[None] * 6))
    products = add_line_numbers((at(), *pen), (at(), *ink), (at(days=67), *pen))
    expected = [(at(days=day), "SUCCESS", 30, 2, 5) for day in range(70)]
    expected[:67:3] = [(at(days=day), "SUCCESS", 60, 3, 4) for day in range(0, 67, 3)]
    expected[65] = (at(days=65), "FAILED", None, None, None)
    tables = SHOP_EXTRACTS | {
        "customer_snapshots": add_line_numbers(*customers),
        "product_snapshots": products,
    }
    assert answer("nightly_kpi_backfill", **tables) == expected


def test_scd2_integrity_check(answer):
    assert answer("scd2_integrity_check", prior_dim_customer=CUSTOMER_HISTORY) == [
        ("C2", 3, 2, 1, 1, 1, 1)
    ]


def test_scd2_repair(answer):
    repaired = answer("scd2_repair", prior_dim_customer=CUSTOMER_HISTORY)
    assert [(row[1], row[4], *row[6:]) for row in repaired] == [
        ("C1", "TX", at(), at(days=2), False),
        ("C1", "AZ", at(days=2), None, True),
        ("C2", "TX", at(), at(days=4), False),
        ("C2", "NV", at(days=4), None, True),
    ]


def test_header_drift_report(answer):
    drifted_header = PRODUCTS_HEADER.replace("category", "CATEGORY")
    files = make_landing_file_rows(
        ("a/products", 0, drifted_header),
        ("a/products", 2, drifted_header),
        ("b/products", 1, PRODUCTS_HEADER),
    )
    assert answer("header_drift_report", landing_files=files) == [
        ("products", "CATEGORY", "extra", 2, 1, at(), at(days=2)),
        ("products", "category", "missing", 2, 1, at(), at(days=2)),
    ]


def test_source_freshness(answer):
    files = make_landing_file_rows(
        ("a/products", 0, PRODUCTS_HEADER),
        ("a/products", 1, PRODUCTS_HEADER),
        ("a/products", 4, ""),
        ("b/products", 3, ""),
    )
    assert [
        (*row[1:3], *row[4:]) for row in answer("source_freshness", landing_files=files)
    ] == [
        ("a/products", 0, at(days=1), at(days=4), 3),
        ("b/products", None, None, at(days=3), None),
    ]


def test_malformed_file_refusal(answer):
    csv_bodies = [
        'P1,"a"b\rP2\n \t\n',
        "P1\nP2,a,b,1,\n,a,b,1,x",
        'P1,a,b,1,x\nP2,"a',
        "P1\r,a",
        '1,5"',
    ]
    files = make_landing_file_rows(
        *[("a/products", 0, PRODUCTS_HEADER + body) for body in csv_bodies]
    )
    check_results = answer("malformed_file_refusal", landing_files=files)
    assert [(*row[2:5], bool(row[5])) for row in check_results] == [
        (None, None, 2, False),
        ("surplus_fields", 2, 0, True),
        ("unclosed_quote", None, 0, True),
        ("null_primary_key", None, 0, True),
        (None, None, 1, False),
    ]


def test_store_sales_consolidation(answer):
    sales_csv = SALES_HEADER + "O1,2026-06-01,C1,P1,2,3\n"
    files = make_landing_file_rows(
        ("a/sales", 0, sales_csv + "O2,soon,C1,P1,1,1\nO2,2026-06-01,C1,P1,1,1\n"),
        ("a/sales", 1, sales_csv + ",2026-06-01,C1,P1,1,1\n"),
        ("b/sales", 0, sales_csv),
        ("b/sales", 1, sales_csv.replace("C1", "C2").replace(",3", ",4")),
    )
    facts = answer("store_sales_consolidation", **SHOP_EXTRACTS, landing_files=files)
    assert [(*row[:4], row[9], row[-1]) for row in facts] == [
        ("a/sales", 0, 1, "O1", "Ada", 6),
        ("b/sales", 3, 1, "O1", "Ben", 8),
    ]


def test_composite_key_ingest(answer):
    keys = [("O1", "P1"), ("O1", "P2"), ("O2", "P1"), ("O1", "P1")]
    sales = add_line_numbers(
        *[
            (order_id, None, None, product_id, None, None)
            for order_id, product_id in keys
        ]
    )
    products = add_line_numbers(
        *[(at(), key, None, None, None) for key in ("P1", "NA", None)]
    )
    assert answer(
        "composite_key_ingest", raw_sales=sales, product_snapshots=products
    ) == [
        ("customer_snapshots", "SUCCESS", 0, 0, 0, 0),
        ("order_lines", "SUCCESS", 4, 0, 1, 3),
        ("product_snapshots", "FAILED", 3, 2, 1, 0),
    ]
