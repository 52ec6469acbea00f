"""Tests for SCD Type 2 merges and history backfills."""

from datetime import timedelta
from random import Random

import pytest

from tests.support import assert_same_rows, make_df, collect_sorted_rows, sort_key, utc
from tillhouse.operators import scd2
from tillhouse.sources.scratch import materialize

T1, T2, T3 = (utc(f"2026-07-{day} 10:00") for day in (29, 30, 31))
INCOMING_SCHEMA = "id string, state string, note string"
SCD2_SCHEMA = f"{INCOMING_SCHEMA}, effective_from timestamp, effective_to timestamp, is_current boolean"

CASES = {
    "a change closes one version and opens the next": (
        [("a", "TX", "old", T1, None, True)],
        [("a", "AZ", "new")],
        [("a", "TX", "old", T1, T3, False), ("a", "AZ", "new", T3, None, True)],
    ),
    "an untracked change is ignored": (
        [("a", "TX", "old", T1, None, True)],
        [("a", "TX", "new")],
        [("a", "TX", "old", T1, None, True)],
    ),
    "null equals null": (
        [("a", None, "old", T1, None, True)],
        [("a", None, "new")],
        [("a", None, "old", T1, None, True)],
    ),
    "becoming null is a change": (
        [("a", "TX", None, T1, None, True)],
        [("a", None, None)],
        [("a", "TX", None, T1, T3, False), ("a", None, None, T3, None, True)],
    ),
    "absent and keyless rows stay as they are": (
        [("a", "TX", None, T1, None, True)] * 2 + [(None, "CA", None, T1, None, True)],
        [],
        [("a", "TX", None, T1, None, True)] * 2 + [(None, "CA", None, T1, None, True)],
    ),
    "a key with only closed versions opens again": (
        [("a", "TX", None, T1, T2, False), ("a", "TX", None, T1, T2, None)],
        [("a", "TX", None)],
        [
            ("a", "TX", None, T1, T2, False),
            ("a", "TX", None, T1, T2, None),
            ("a", "TX", None, T3, None, True),
        ],
    ),
    "of surplus current rows the oldest counts": (
        [("a", "CA", None, T2, None, True), ("a", "TX", None, T1, None, True)],
        [("a", "TX", None)],
        [("a", "TX", None, T1, None, True)],
    ),
}


def merge(dimension_df, incoming_df, effective_at=T3):
    return scd2.merge(dimension_df, incoming_df, "id", ["state"], effective_at)


@pytest.mark.parametrize(("before", "incoming", "after"), CASES.values(), ids=CASES)
def test_merge_returns_expected_versions_and_is_idempotent(
    spark, before, incoming, after
):
    snapshot_df = make_df(spark, INCOMING_SCHEMA, incoming)
    merged_df = merge(make_df(spark, SCD2_SCHEMA, before), snapshot_df)
    assert collect_sorted_rows(merged_df) == sorted(after, key=sort_key)
    assert_same_rows(merge(merged_df, snapshot_df, T3 + timedelta(days=1)), merged_df)


def test_merge_keeps_lowest_line_no_and_handles_null_line_no_on_rerun(spark):
    rows = [("a", "CA", None, T2, None, True, 1), ("a", "TX", None, T1, None, True, 2)]
    incoming_df = make_df(spark, INCOMING_SCHEMA, [("a", "TX", None)])
    merged_df = merge(
        merge(make_df(spark, f"{SCD2_SCHEMA}, line_no bigint", rows), incoming_df),
        incoming_df,
    )
    assert collect_sorted_rows(merged_df) == [
        ("a", "CA", None, T2, T3, False, 1),
        ("a", "TX", None, T3, None, True, None),
    ]


def test_initial_load_is_same_for_missing_and_empty_dimension(spark):
    snapshot_df = make_df(spark, INCOMING_SCHEMA, [("a", "TX", None)])
    for dimension_df in (None, make_df(spark, SCD2_SCHEMA, [])):
        assert collect_sorted_rows(merge(dimension_df, snapshot_df)) == [
            ("a", "TX", None, T3, None, True)
        ]


def test_merge_adds_scd2_columns_to_unversioned_dimension(spark):
    unversioned_df = make_df(spark, INCOMING_SCHEMA, [("a", "TX", None)])
    assert collect_sorted_rows(
        merge(unversioned_df, make_df(spark, INCOMING_SCHEMA, [("a", "AZ", None)]))
    ) == [
        ("a", "AZ", None, T3, None, True),
        ("a", "TX", None, T3, T3, False),
    ]


def test_ensure_versioned_preserves_existing_is_current_flag(spark):
    flag_only_df = make_df(spark, "id string, is_current boolean", [("a", False)])
    assert collect_sorted_rows(scd2.ensure_versioned(flag_only_df, T3)) == [
        ("a", False, T3, None)
    ]


def test_merge_handles_added_and_missing_columns(spark):
    existing_rows = [
        ("a", "TX", "kept", T1, None, True),
        ("b", "TX", "kept", T1, None, True),
    ]
    incoming_rows = [("1", "a", "TX"), ("2", "b", "AZ")]
    incoming_df = make_df(spark, "tier string, id string, state string", incoming_rows)
    merged_df = merge(make_df(spark, SCD2_SCHEMA, existing_rows), incoming_df)
    assert merged_df.columns[-1] == "tier"
    assert collect_sorted_rows(
        merged_df.select("id", "is_current", "note", "tier")
    ) == [
        ("a", True, "kept", None),
        ("b", False, "kept", None),
        ("b", True, None, "2"),
    ]


@pytest.mark.parametrize("column", ["id", "state"])
def test_merge_rejects_snapshot_missing_key_or_tracked_column(spark, column):
    with pytest.raises(ValueError, match=column):
        merge(None, make_df(spark, INCOMING_SCHEMA, []).drop(column))


@pytest.mark.parametrize("keys", [["a", "a"], [None]])
def test_merge_rejects_snapshot_with_duplicate_or_null_keys(spark, keys):
    incoming_df = make_df(spark, INCOMING_SCHEMA, [(key, "TX", None) for key in keys])
    with pytest.raises(Exception, match="null or repeated"):
        merge(
            make_df(spark, SCD2_SCHEMA, [("a", "TX", None, T1, None, True)]),
            incoming_df,
        ).collect()


def test_build_history_matches_incremental_merges(spark):
    rng = Random(4)
    dimension_df = None
    snapshot_rows = []
    for day in range(5):
        snapshot_at = T1 + timedelta(days=day)
        keys = rng.sample("abcdefgh", 6)
        rows = [(key, rng.choice(["TX", "AZ", None]), str(day)) for key in keys]
        dimension_df = materialize(
            merge(dimension_df, make_df(spark, INCOMING_SCHEMA, rows), snapshot_at)
        )
        snapshot_rows += [(*row, snapshot_at) for row in rows]
    snapshots_df = make_df(spark, f"{INCOMING_SCHEMA}, at timestamp", snapshot_rows)
    assert_same_rows(
        scd2.build_history(snapshots_df, "id", ["state"], "at"), dimension_df
    )
