"""Test publishing to partitioned files, the catalog, the SQL warehouse and the audit log."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from tests.support import make_df, utc
from tillhouse.sources.audit_log import AuditLog
from tillhouse.sources.extracts import SCHEMAS

SCHEMA = "id string, day date, amount decimal(38,8)"
MONDAY = date(2026, 7, 6)
TUESDAY = date(2026, 7, 7)
OLD_ROWS = [("a", MONDAY, Decimal("0.00000001")), ("a ", TUESDAY, None)]
NEW_ROWS = [(None, TUESDAY, Decimal("2.5"))]


@pytest.fixture(params=["catalog", "warehouse", "warehouse_by_inserts"])
def publisher(request):
    return request.getfixturevalue(request.param)


def test_audit_log_writes_json_lines_with_nested_details_and_utc_timestamps(
    spark, tmp_path
):
    timestamp = utc("2026-07-01 02:00:00.000001")
    record = (
        "b",
        "north",
        "sales",
        "bronze",
        "FAILED",
        1,
        0,
        1,
        timestamp,
        timestamp,
        '{"errors": ["x"]}',
    )
    AuditLog(spark, str(tmp_path)).append(
        make_df(spark, SCHEMAS["audit_records"], [record])
    )
    [line] = [
        line
        for file in tmp_path.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    written_record = json.loads(line)
    assert written_record["details"] == {"errors": ["x"]}
    assert written_record["started_at"] == "2026-07-01T02:00:00.000001+00:00"
