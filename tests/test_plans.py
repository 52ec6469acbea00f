"""Test the physical plan properties that matter at scale: scans, shuffles and skew handling."""

import re

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when, xxhash64

from tests.support import collect_sorted_rows
from tillhouse.operators import dedup, intervals
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.plans import star
from tillhouse.queries import landing, marts
from tillhouse.retail import CUSTOMERS
from tillhouse.sources.extracts import read_delivery
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.table_store import TableStore

ROW_COUNT = 120_000


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark, configure, as_if_large):
    """Return a DataFrame with key 0 in a third of its rows, scaling AQE thresholds down to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "25k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(ROW_COUNT, numPartitions=12).withColumns(
        {"key": key, "load": xxhash64("id")}
    )


def largest_partition_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / ROW_COUNT


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_splits_hot_key_even_directly_after_deduplication(spark, skewed, how):
    duplicates_df = spark.range(10_000).selectExpr("id % 5000 AS key", "id AS place")
    lookup_df = dedup.keep_first(duplicates_df, ["key"], "place").filter("place >= 0")
    assert largest_partition_share(skewed.join(lookup_df, "key", how)) > 0.3
    assert largest_partition_share(lookup(skewed, lookup_df, ["key"], how)) < 0.1


def test_flag_duplicates_avoids_partition_skew(skewed):
    assert (
        largest_partition_share(
            dedup.flag_duplicates(skewed, ["key"], "id", dedup.Keep.FIRST)
        )
        < 0.05
    )


def test_deduplication_partially_aggregates_before_its_only_shuffle(skewed, plan_of):
    post_shuffle, pre_shuffle = plan_of(dedup.keep_first(skewed, ["key"], "id")).split(
        "Exchange hash"
    )
    assert "partial_min_by" in pre_shuffle and "Window" not in post_shuffle


def test_with_previous_avoids_partition_skew(skewed):
    groups = OrderedGroups.of(skewed, ["key"], ["id"])
    assert (
        largest_partition_share(groups.with_previous("previous", col("load")).rows())
        < 0.15
    )


def test_mart_scans_each_dataset_once_with_column_pruning(spark, sample_dir, plan_of):
    plan = re.sub(r"#\d+L?", "", plan_of(marts.revenue_by_category(spark, sample_dir)))
    assert sorted(re.findall(r"FileScan parquet \[(.*?)\]", plan)) == [
        "line_no,customer_id,email,signup_date",
        "line_no,order_id,order_date,customer_id,product_id,quantity,unit_price",
        "line_no,product_id,category,unit_price",
    ]


def test_mart_results_are_sorted(spark, sample_dir):
    order_dates = [
        row.order_date for row in marts.daily_revenue(spark, sample_dir).collect()
    ]
    revenues = [
        row.revenue for row in marts.revenue_by_category(spark, sample_dir).collect()
    ]
    assert order_dates == sorted(order_dates) and revenues == sorted(
        revenues, reverse=True
    )


def test_top_customers_by_state_applies_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(marts.top_customers_by_state(spark, sample_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.usefixtures("as_if_large")
def test_customer_totals_join_customers_without_extra_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        star.aggregate_delivery_by_parent(read_delivery(spark, sample_dir), CUSTOMERS)
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\(.*?([a-z]+_id)#", plan)
    assert (shuffle_keys.count("order_id"), shuffle_keys.count("customer_id")) == (1, 2)


def test_keyed_table_read_does_not_shuffle_base_after_small_upsert(
    spark, configure, tmp_path, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    store = TableStore(spark, str(tmp_path))
    table = KeyedTable("t", ("id",), "id bigint")
    for label, n_rows in (("base", ROW_COUNT), ("changes", 10)):
        with store.transaction(label) as txn:
            table.upsert(txn, spark.range(n_rows))
    assert "Exchange hash" not in plan_of(table.read(store.current()))


def test_small_key_lookup_does_not_shuffle_stored_rows_after_large_upsert(
    spark, configure, tmp_path, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    store = TableStore(spark, str(tmp_path))
    table = KeyedTable("t", ("id",), "id bigint, origin string")
    for label, n_rows in (("base", ROW_COUNT), ("changes", ROW_COUNT // 5)):
        with store.transaction(label) as txn:
            keys_df = spark.range(n_rows).select(nullif("id", lit(0)).alias("id"))
            table.upsert(txn, keys_df.withColumn("origin", lit(label)))
    matched_df = table.matching(
        store.current(), spark.sql("VALUES 7L, 7L, 99999L, NULL").toDF("id")
    )
    plan = plan_of(matched_df)

    assert collect_sorted_rows(matched_df) == [
        (None, "changes"),
        (7, "changes"),
        (99_999, "base"),
    ]
    join_to_scan_segments = re.findall(
        r"BroadcastHashJoin.*LeftSemi(?s:(.*?))FileScan", plan
    )
    assert len(join_to_scan_segments) == plan.count("FileScan") == 2
    assert all(
        "Exchange" not in segment and "<= 99999" in segment
        for segment in join_to_scan_segments
    )


def test_latest_bronze_snapshot_uses_partition_pruning(
    spark, configure, sample_dir, plan_of
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = plan_of(landing.latest_bronze_snapshot(spark, sample_dir))
    assert re.search(
        r"PartitionFilters: \[.*dataset#\d+ = sales.*night#\d+ (IN|=)", plan
    )


def test_as_of_lookup_uses_equi_join_for_hot_key_with_many_versions(
    spark, skewed, plan_of
):
    intervals_df = spark.range(3000).selectExpr(
        "0L AS key",
        f"int(2 * id) AS {intervals.START}",
        f"int(2 * id + 1) AS {intervals.END}",
        f"id AS {intervals.VALUE}",
    )
    day = (col("id") % 7000).cast("int")
    result_df = intervals.with_value_as_of(skewed, intervals_df, "key", day)
    expected = when((col("key") == 0) & (day < 6000) & (day % 2 == 0), day / 2)
    assert result_df.filter(~col(intervals.VALUE).eqNullSafe(expected)).isEmpty()
    assert not re.search(r"Join.* [<>]=? |NestedLoop", plan_of(result_df))
