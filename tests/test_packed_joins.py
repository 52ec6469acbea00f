"""Test joins that shuffle compressed blocks instead of rows. Sales and corrupt text are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows
from tests.workload import measured
from tillhouse.operators import packed_joins
from tillhouse.operators.joins import lookup
from tillhouse.operators.packed_joins import lookup_packed
from tillhouse.plans import star
from tillhouse.queries import workspace
from tillhouse.sources.scratch import materialize_all

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("n_rows", [0, 500])
def test_packed_lookup_matches_regular_lookup(spark, n_rows):
    df = spark.range(n_rows, numPartitions=2).selectExpr(
        "CAST(id / 7 AS decimal(38,8)) AS `net. price`",
        "'k' || nullif(id % 60, 0) || repeat(' ', id % 2) AS key",
        "timestamp_micros(id * 999999999 - 60000000000000000) AS bucket",
        "CAST(unhex('FF00') AS string) AS damaged",
    )
    lookup_df = spark.range(50, numPartitions=1).selectExpr("nullif(id, 4) AS c0")
    lookup_df = lookup_df.selectExpr("c0", "'k' || nullif(coalesce(c0, 4), 0) AS key")
    packed_df = lookup_packed(df, {"key": lookup_df})
    expected_df = lookup(df, lookup_df, ["key"])

    assert packed_df.dtypes == expected_df.dtypes
    assert_same_rows(
        packed_df.selectExpr("xxhash64(*) AS h"),
        expected_df.selectExpr("xxhash64(*) AS h"),
    )


def test_hot_key_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(packed_joins, "BUCKET_ROWS", 1000)
    df = spark.range(8000, numPartitions=2).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 900) AS key"
    )
    lookup_df = spark.range(900, numPartitions=1).selectExpr(
        "id AS key", "-id AS value"
    )
    joined_df = lookup_packed(df, {"key": lookup_df}).filter("value = -key")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 1500


def test_publishing_gold_does_not_shuffle_individual_sales_rows(spark, tmp_path):
    n_sales = 20_000
    customers_df = spark.range(50, numPartitions=1).selectExpr(
        "'C' || id AS customer_id",
        "'Ada ' || id AS customer_name",
        "'ada@shop.example' AS email",
        "'TX' AS state",
        "DATE'2025-01-10' AS signup_date",
    )
    products_df = spark.range(20, numPartitions=1).selectExpr(
        "'P' || id AS product_id",
        "'Tray ' || id AS product_name",
        "'Office' AS category",
    )
    sales_df = spark.range(n_sales, numPartitions=2).selectExpr(
        "'O' || id AS order_id",
        "DATE'2026-07-25' AS order_date",
        "'C' || id % 50 AS customer_id",
        "'P' || id % 20 AS product_id",
        "CAST(id AS decimal(18,4)) AS quantity",
        "CAST(5 AS decimal(18,4)) AS unit_price",
        "'shipped' AS state",
    )
    silver = materialize_all(
        {"customers": customers_df, "products": products_df, "sales": sales_df}
    )
    job = workspace.create_strict_job(spark, str(tmp_path))
    with measured(spark) as metrics:
        job.gold.publish(job.new_run(), silver, 0, None)

    assert_same_rows(
        job.gold.tables()["fact_sales"],
        star.fact_sales(sales_df, customers_df, products_df),
    )
    assert metrics.shuffled_rows < n_sales / 20
