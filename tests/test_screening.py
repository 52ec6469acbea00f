"""Tests that screening shuffles only potential duplicates and orphans. Sales data is synthetic."""

import pytest
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, nullif, sha2, when

from tests.support import assert_same_rows, collect_sorted_rows
from tests.workload import measured
from tillhouse.operators import screening
from tillhouse.operators.screening import BloomFilter, split_by_bloom_filters
from tillhouse.plans.incremental import IncrementalGold
from tillhouse.plans.silver import clean_parents
from tillhouse.queries import workspace
from tillhouse.retail import BASIC, STRICT
from tillhouse.sources.extracts import read_delivery
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize_all
from tillhouse.sources.table_store import TableStore
from tillhouse.streaming import sink
from tillhouse.streaming.silver_sales import SilverSalesStream

SALES_COUNT = 10_000
PADDING_BYTES = 640
TOTAL_PADDING_BYTES = SALES_COUNT * PADDING_BYTES


def incompressible_padding():
    """Return an incompressible string column so full-row shuffles show up in shuffle bytes."""
    hashes = [
        sha2(concat_ws("-", "id", lit(n)), 512) for n in range(PADDING_BYTES // 128)
    ]
    return concat(*hashes)


@pytest.fixture(scope="module")
def delivery(spark):
    """Build a delivery where 1% of sales have a duplicate order ID and 1% an unknown customer."""
    customers_df = spark.range(50).selectExpr(
        "id AS line_no",
        "'C' || id AS customer_id",
        "'Ada' AS customer_name",
        "'ada@shop.example' AS email",
        "'TX' AS state",
        "'2025-01-10' AS signup_date",
    )
    products_df = spark.range(20).selectExpr(
        "id AS line_no",
        "'P' || id AS product_id",
        "'Tray' AS product_name",
        "'Office' AS category",
        "'5' AS unit_price",
    )
    sales_df = spark.range(SALES_COUNT, numPartitions=2).withColumn(
        "remark", incompressible_padding()
    )
    sales_df = sales_df.selectExpr(
        "id AS line_no",
        "'O' || if(id % 100 = 1, id - 1, id) AS order_id",
        "'2026-07-25 ' || remark AS order_date",
        "'C' || if(id % 100 = 2, 999, id % 50) AS customer_id",
        "'P' || id % 20 AS product_id",
        "'1' AS quantity",
        "'5' AS unit_price",
        "reverse(remark) AS remark",
    )
    return materialize_all(
        {"customers": customers_df, "products": products_df, "sales": sales_df}
    )


@pytest.fixture(scope="module")
def awkward_sales(spark, awkward_dir):
    """Return the edge-case sales and their cleaned parent tables."""
    delivery = read_delivery(spark, awkward_dir)
    return delivery["sales"], materialize_all(clean_parents(delivery))


@pytest.fixture
def remarks(spark, tmp_path):
    """Return a store and its keyed table of long remarks, including one row with a null key."""
    store = TableStore(spark, str(tmp_path))
    table = KeyedTable("remarks", ("id",), "id bigint, remark string")
    df = spark.range(SALES_COUNT).withColumns(
        {"id": nullif("id", lit(0)), "remark": incompressible_padding()}
    )
    with store.transaction("base") as txn:
        table.replace(txn, df)
    return store, table


@pytest.mark.parametrize("words", [2, screening.FILTER_WORDS])
@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_bloom_filter_split_has_no_false_negatives_or_lost_rows(
    spark, monkeypatch, words, kind
):
    monkeypatch.setattr(screening, "FILTER_WORDS", words)
    df = spark.range(300).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key % 10 = 0").select(col("key").cast(kind))
    candidates_df, unmatched_df = split_by_bloom_filters(
        df, [BloomFilter(["key"], keys_df)]
    )
    assert set(collect_sorted_rows(keys_df)) <= set(collect_sorted_rows(candidates_df))
    assert_same_rows(candidates_df.union(unmatched_df), df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("provisional", [False, True])
def test_screening_preserves_classification(awkward_sales, provisional):
    cleaner = STRICT["sales"]
    assert_same_rows(
        cleaner.screening().classify(*awkward_sales, provisional),
        cleaner.classify(*awkward_sales, provisional),
    )


@pytest.mark.usefixtures("as_if_large")
def test_strict_silver_shuffles_only_candidate_rows(spark, delivery, tmp_path):
    job = workspace.create_strict_job(spark, str(tmp_path))
    with measured(spark) as metrics:
        sales = job.silver.build(job.new_run(), delivery)["sales"]
    assert (sales.rows.count(), sales.duplicate_rows, sales.invalid_rows) == (
        9800,
        100,
        100,
    )
    assert metrics.shuffled_bytes < TOTAL_PADDING_BYTES / 4


def test_rejected_rows_are_staged_without_typed_values(spark, tmp_path):
    names_df = spark.range(2000, numPartitions=1).withColumn(
        "customer_name", incompressible_padding()
    )
    raw_df = names_df.selectExpr(
        "id AS line_no",
        "'C' || id AS customer_id",
        "customer_name",
        "'ada@shop.example' AS email",
        "'TX' AS state",
        "'someday' AS signup_date",
    )
    job = workspace.create_strict_job(spark, str(tmp_path))
    with measured(spark) as metrics:
        table = job.silver.build_dataset(job.new_run(), STRICT["customers"], raw_df, {})

    assert_same_rows(table.quarantine.select(raw_df.columns), raw_df)
    stored_bytes = sum(
        part_file.stat().st_size for part_file in tmp_path.rglob("part-*.parquet")
    )
    assert metrics.written_bytes < 2.5 * stored_bytes


@pytest.mark.usefixtures("as_if_large")
def test_non_broadcast_key_lookup_shuffles_only_matching_rows(spark, remarks):
    store, table = remarks
    keys_df = spark.range(0, SALES_COUNT, 50).select(nullif("id", lit(0)).alias("id"))
    with measured(spark) as metrics:
        matched_rows = collect_sorted_rows(
            table.matching(store.current(), keys_df.union(keys_df))
        )
    assert matched_rows == collect_sorted_rows(
        table.read(store.current()).filter("id IS NULL OR id % 50 = 0")
    )
    assert metrics.shuffled_bytes < TOTAL_PADDING_BYTES / 4


@pytest.mark.usefixtures("as_if_large")
def test_screening_preserves_deduplication_results(awkward_sales):
    sales_df, parents = awkward_sales
    cleaner = BASIC["sales"]
    assert_same_rows(
        cleaner.screening().counted_winners(sales_df), cleaner.counted_winners(sales_df)
    )
    assert_same_rows(
        cleaner.screening().valid(cleaner.winners(sales_df), parents),
        cleaner.clean(sales_df, parents),
    )


@pytest.mark.usefixtures("as_if_large")
def test_basic_silver_and_quality_checks_shuffle_only_candidate_rows(
    spark, delivery, tmp_path
):
    with measured(spark) as metrics:
        silver, report_df = workspace.create_basic_job(
            spark, str(tmp_path)
        ).build_silver(delivery)
    assert silver["sales"].count() == 9800
    failed_checks_df = report_df.filter(~col("passed")).select("details", "failed_rows")
    assert collect_sorted_rows(failed_checks_df) == [("customer_id->customer_id", 100)]
    assert metrics.shuffled_bytes < TOTAL_PADDING_BYTES / 4
    # Order IDs are shuffled twice: once to find duplicates and once for the uniqueness check.
    assert metrics.shuffled_rows < 2.5 * SALES_COUNT


@pytest.mark.usefixtures("as_if_large")
def test_initial_fact_load_deduplicates_without_shuffling_full_rows(
    spark, delivery, tmp_path
):
    is_return = col("line_no") >= 100
    return_overrides = {"quantity": lit("-1"), "product_id": col("remark")}
    sales_df = delivery["sales"].withColumns(
        {
            name: when(is_return, value).otherwise(col(name))
            for name, value in return_overrides.items()
        }
    )
    gold = IncrementalGold(spark, str(tmp_path))
    with measured(spark) as metrics:
        gold.build({**delivery, "sales": sales_df})
    assert collect_sorted_rows(gold.mart().select("orders", "revenue")) == [(98, 490)]
    assert metrics.shuffled_bytes < TOTAL_PADDING_BYTES / 4


@pytest.mark.usefixtures("as_if_large")
def test_silver_stream_shuffles_only_candidate_rows(spark, delivery, tmp_path):
    sales_df = delivery["sales"]
    input_dir = str(tmp_path / "inbox")
    parents = materialize_all(clean_parents(delivery))
    job = SilverSalesStream(spark, str(tmp_path / "silver"))
    with measured(spark) as metrics:
        for batch_filter in ("line_no % 2 = 1", "line_no % 2 = 0"):
            sales_df.filter(batch_filter).write.mode("append").parquet(input_dir)
            job.start(
                sink.read_parquet_stream(spark, input_dir, sales_df.schema), parents
            ).awaitTermination()
    assert_same_rows(
        job.silver(), STRICT["sales"].clean(sales_df.drop("remark"), parents)
    )
    assert job.quarantine().count() == 200
    assert metrics.shuffled_bytes < TOTAL_PADDING_BYTES / 4


@pytest.mark.usefixtures("as_if_large")
def test_non_broadcast_merge_on_read_does_not_shuffle_unchanged_rows(spark, remarks):
    store, table = remarks
    base_df = table.read(store.current())
    is_changed = expr("id IS NULL OR id % 50 = 0")
    expected_df = base_df.withColumn(
        "remark", when(is_changed, "new").otherwise(col("remark"))
    )
    with store.transaction("changes") as txn:
        table.upsert(txn, expected_df.filter(is_changed))
    with measured(spark) as metrics:
        merged_rows = collect_sorted_rows(table.read(store.current()))
    assert merged_rows == collect_sorted_rows(expected_df)
    assert metrics.shuffled_bytes < TOTAL_PADDING_BYTES / 4


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("profile", [STRICT, BASIC], ids=["strict", "basic"])
def test_screening_preserves_cleaned_sales_and_shuffles_only_candidate_rows(
    spark, delivery, awkward_sales, profile
):
    cleaner = profile["sales"]
    assert_same_rows(
        cleaner.screening().clean(*awkward_sales), cleaner.clean(*awkward_sales)
    )
    with measured(spark) as metrics:
        valid_sales = (
            cleaner.screening()
            .clean(delivery["sales"], clean_parents(delivery))
            .toArrow()
        )
    assert len(valid_sales) == 9800 and metrics.shuffled_bytes < TOTAL_PADDING_BYTES / 4
