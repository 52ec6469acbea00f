"""Test the generic operators on handwritten cases and against brute-force implementations."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.support import make_df, collect_sorted_rows
from tillhouse.operators import dedup, fingerprints, intervals, joins
from tillhouse.operators.components import cluster_by_shared_value
from tillhouse.operators.ordered import HOT_KEY_MIN_ROWS_SETTING, OrderedGroups


@pytest.fixture
def copies(spark):
    rows = [
        ("a", 7, "last"),
        ("a", -1, None),
        ("a", 3, "mid"),
        (None, 4, "x"),
        (None, 5, "y"),
    ]
    return make_df(
        spark, "key string, place bigint, `odd.name` string", rows
    ).repartition(3)


def test_dedup_selects_by_order_column_and_groups_null_keys(copies):
    assert collect_sorted_rows(dedup.keep_first(copies, ["key"], "place")) == [
        (None, 4, "x"),
        ("a", -1, None),
    ]
    assert collect_sorted_rows(dedup.keep_last(copies, ["key"], "place")) == [
        (None, 5, "y"),
        ("a", 7, "last"),
    ]


def test_flag_duplicates_marks_all_but_the_retained_row(copies):
    flagged_df = dedup.flag_duplicates(copies, ["key"], "place", dedup.Keep.LAST)
    assert dict(
        collect_sorted_rows(flagged_df.select("place", dedup.IS_DUPLICATE))
    ) == {
        -1: True,
        3: True,
        4: True,
        5: False,
        7: False,
    }


def test_conflict_in_middle_row_does_not_flag_first_and_last_as_different(spark):
    rows = [("a", 1, None), ("a", 2, "x"), ("a", 3, None)]
    rows += [("b", 4, "x"), ("b", 5, "y"), ("c", 6, "x")]
    df = make_df(spark, "key string, place bigint, value string", rows)
    assert collect_sorted_rows(
        dedup.find_key_conflicts(df, "key", ["value"], "place")
    ) == [
        ("a", 3, 2, 1, 3, False),
        ("b", 2, 2, 4, 5, True),
    ]


def test_joins_are_null_safe_and_do_not_fan_out_on_duplicate_parents(spark):
    child_df = make_df(spark, "key string", [("a",), ("",), (None,)])
    parent_df = make_df(spark, "key string", [("a",), ("a",), (None,)])
    assert collect_sorted_rows(joins.with_match(child_df, parent_df, ["key"])) == [
        (None,),
        ("a",),
    ]
    assert collect_sorted_rows(
        joins.anti_join(child_df, parent_df.dropna(), ["key"])
    ) == [(None,), ("",)]
    flagged_df = joins.flag_match(child_df, parent_df, ["key"], "known")
    assert collect_sorted_rows(flagged_df) == [(None, True), ("", False), ("a", True)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key_rows", ["1", "1000"], ids=["cut", "whole"])
def test_ordered_groups_compute_previous_non_null_value_and_row_number(
    spark, configure, hot_key_rows
):
    configure(
        {HOT_KEY_MIN_ROWS_SETTING: hot_key_rows, "spark.sql.shuffle.partitions": "23"}
    )
    rng = Random(1)
    keys = ["hot"] * 6 + ["a", "z", None]
    rows = [
        (rng.choice(keys), position, position if rng.random() < 0.05 else None)
        for position in range(500)
    ]
    expected = []
    last_value_by_key = {}
    counts = Counter()
    for key, position, value in rows:
        counts[key] += 1
        expected.append((position, last_value_by_key.get(key), counts[key]))
        if value is not None:
            last_value_by_key[key] = value

    df = make_df(spark, "key string, place int, value int", rows)
    groups = OrderedGroups.of(df, ["key"], ["place"])
    result_df = (
        groups.with_previous("previous", col("value")).with_row_number("number").rows()
    )
    assert result_df.columns == ["key", "place", "value", "previous", "number"]
    assert (
        collect_sorted_rows(result_df.select("place", "previous", "number")) == expected
    )


def test_as_of_lookup_returns_max_value_of_covering_intervals(spark):
    rng = Random(2)
    interval_rows = [
        ("tidy", 0, 10, 1),
        ("tidy", 10, 20, 2),
        ("tidy", 30, None, 3),
        ("tidy", None, 5, 9),
    ]
    for key in ["few"] * 4 + ["many"] * 80:
        start = rng.randint(-70, 70)
        end = rng.choice([None, *[start + rng.randint(-2, 40)] * 20])
        interval_rows.append((key, start, end, rng.randrange(1000)))
    probe_rows = [
        (key, day) for key in ("tidy", "few", "many", "none") for day in range(-80, 130)
    ]

    def expected_value_as_of(key, day):
        covering_values = [
            value
            for interval_key, start, end, value in interval_rows
            if interval_key == key
            and start is not None
            and start <= day
            and (end is None or day < end)
        ]
        return max(covering_values, default=None)

    schema = (
        f"key string, {intervals.START} int, {intervals.END} int, {intervals.VALUE} int"
    )
    result_df = intervals.with_value_as_of(
        make_df(spark, "key string, day int", probe_rows),
        make_df(spark, schema, interval_rows),
        "key",
        col("day"),
    )
    assert collect_sorted_rows(result_df) == sorted(
        (key, day, expected_value_as_of(key, day)) for key, day in probe_rows
    )


def test_clustering_handles_long_chains_and_high_degree_values(spark):
    rng = Random(3)
    chain = rng.sample(range(1000), 300)
    edges = [
        (item, position + offset)
        for position, item in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(item, -1) for item in range(1000, 1400)]
    edges += [(rng.randrange(1390, 1700), rng.randrange(400, 700)) for _ in range(330)]
    edges += [(1800, None), (1801, None), (None, 0), (None, -1)]

    labels = {item: item for item, _ in edges if item is not None}
    first_item_by_value = {}
    for item, value in edges:
        if item is not None and value is not None:
            min_label, max_label = sorted(
                (labels[item], labels[first_item_by_value.setdefault(value, item)])
            )
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    cluster_sizes = Counter(labels.values())

    result_df = cluster_by_shared_value(
        make_df(spark, "item int, value int", edges), "item", "value"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (item, label, cluster_sizes[label]) for item, label in labels.items()
    )


@pytest.mark.usefixtures("as_if_large")
def test_digests_depend_on_order_and_nulls_but_not_line_numbers(spark):
    a, b = ("a", None), ("b", None)
    files = [
        [a, b, b, a],
        [a, b, b, a],
        [b, a, a, b],
        [a],
        [(None, "a")],
        [("", "a")],
        [("a", "")],
    ]
    rows = [
        (night, 100 * night + position * (night + 1), *line)
        for night, lines in enumerate(files)
        for position, line in enumerate(lines)
    ]
    lines_df = make_df(spark, "night int, place int, x string, y string", rows)
    digests_df = fingerprints.compute_content_digests(
        lines_df, "night", "place", ["x", "y"]
    )
    changes_df = fingerprints.flag_changes(
        digests_df.withColumn("source", lit("s")), "source", "night"
    )
    assert collect_sorted_rows(
        changes_df.filter("NOT changed").select("night", "line_count")
    ) == [(1, 4)]
