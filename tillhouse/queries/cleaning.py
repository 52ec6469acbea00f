"""Raw-to-silver queries: type casting, deduplication, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.contracts import LINE_NO
from tillhouse.functions.columns import join_with_commas
from tillhouse.functions.money import line_revenue
from tillhouse.functions.parsing import as_text
from tillhouse.operators import diff
from tillhouse.operators.cleaning import REJECT_KIND
from tillhouse.operators.dedup import (
    KEY_COUNT,
    IS_DUPLICATE,
    Keep,
    flag_duplicates,
    find_key_conflicts,
)
from tillhouse.operators.joins import lookup, union_labelled
from tillhouse.operators.validation import REJECT_REASONS, passes_value_rules
from tillhouse.plans import late_parents, silver
from tillhouse.plans.history import get_latest_snapshot
from tillhouse.queries.workspace import (
    as_bronze,
    create_basic_job,
    resolve_output_folder,
    create_strict_job,
)
from tillhouse.retail import (
    BASIC,
    CONTRACTS,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    STRICT,
    CleaningProfile,
)
from tillhouse.sources.extracts import read_delivery, read_extract, read_snapshots


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all sales rows to the contract types. Missing or unparseable values become null."""
    return SALES.typed(read_extract(spark, data_dir, "raw_sales"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per order, typed but not validated. Null ids count as one key."""
    return STRICT["sales"].winners(read_extract(spark, data_dir, "raw_sales"))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last row per order, typed but not validated. Null ids count as one key."""
    return BASIC["sales"].winners(read_extract(spark, data_dir, "raw_sales"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw duplicate sales rows, excluding the first occurrence of each order."""
    raw_df = read_extract(spark, data_dir, "raw_sales")
    flagged_df = flag_duplicates(raw_df, [SALES.value(SALES.key)], LINE_NO, Keep.FIRST)
    return flagged_df.filter(IS_DUPLICATE).drop(IS_DUPLICATE)


def strict_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per customer, if it has an email and a parseable signup date."""
    return STRICT["customers"].clean(read_extract(spark, data_dir, "raw_customers"))


def strict_silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per product, if its price is positive."""
    return STRICT["products"].clean(read_extract(spark, data_dir, "raw_products"))


def strict_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per order, if it is valid and references a valid customer and product."""
    return silver.clean_delivery(read_delivery(spark, data_dir))["sales"]


def strict_silver_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write silver and quarantine for all three datasets and return the audited row counts."""
    job = create_strict_job(spark, output)
    run = job.new_run()
    job.silver.build(run, as_bronze(read_delivery(spark, data_dir), run))
    return (
        job.audit_log.read()
        .filter(col("batch_id") == run.batch_id)
        .select(
            "dataset",
            "input_rows",
            "details.duplicate_rows",
            "details.invalid_rows",
            "output_rows",
            "rejected_rows",
        )
    )


def strict_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows that fail strict cleaning and return each with its reject kind and reasons."""
    job = create_strict_job(spark, output)
    run = job.new_run()
    silver_tables = job.silver.build(
        run, as_bronze(read_delivery(spark, data_dir), run)
    )
    rejects_by_dataset = {
        dataset: table.quarantine.select(
            LINE_NO,
            as_text(col(CONTRACTS[dataset].key)).alias("record_id"),
            col(REJECT_KIND).alias("reject_kind"),
            join_with_commas(col(REJECT_REASONS)).alias("reasons"),
        )
        for dataset, table in silver_tables.items()
    }
    return union_labelled(rejects_by_dataset, "dataset")


def basic_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last row per customer, if it has a name and an email."""
    raw_df = read_extract(spark, data_dir, "raw_customers")
    return BASIC["customers"].clean(raw_df).select(*CUSTOMERS.columns)


def basic_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last row per product, if it has a name and a parseable price."""
    raw_df = read_extract(spark, data_dir, "raw_products")
    return BASIC["products"].clean(raw_df).select(*PRODUCTS.columns)


def basic_silver_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the basic job's quality report and three silver tables, and return silver sales."""
    silver_tables, _ = create_basic_job(spark, output).build_silver(
        read_delivery(spark, data_dir)
    )
    return silver_tables["sales"]


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate key and whether its first and last rows have different values."""
    conflicts = {}
    for dataset, raw_df in read_delivery(spark, data_dir).items():
        contract = CONTRACTS[dataset]
        conflicts_df = find_key_conflicts(
            contract.typed(raw_df), contract.key, contract.attributes, LINE_NO
        )
        conflicts[dataset] = conflicts_df.withColumnRenamed(contract.key, "record_id")
    return union_labelled(conflicts, "dataset")


def sales_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders added, removed or changed between the original and corrected deliveries."""

    def read_orders(extract: str) -> DataFrame:
        raw_df = read_extract(spark, data_dir, extract).select(LINE_NO, *SALES.columns)
        return STRICT["sales"].winners(raw_df.filter(~SALES.lacks_key()))

    old_df = read_orders("raw_sales_faulty")
    new_df = read_orders("raw_sales")
    diff_status = diff.label_diff_status(
        only_old="removed", only_new="added", changed="changed"
    )
    return (
        diff.diff_tables(old_df, new_df, SALES.key, SALES.attributes)
        .select(
            SALES.key,
            diff_status.alias("difference"),
            "changed_columns",
            col("old")[LINE_NO].alias("old_line_no"),
            col("new")[LINE_NO].alias("new_line_no"),
        )
        .filter(col("difference").isNotNull())
    )


def strict_basic_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two jobs' totals: list orders that only one retains or whose values differ."""
    delivery = read_delivery(spark, data_dir)

    def clean_sales(profile: CleaningProfile) -> DataFrame:
        sales = silver.clean_delivery(delivery, profile)["sales"]
        return sales.withColumn("revenue", line_revenue())

    diff_status = diff.label_diff_status(
        only_old="only_strict", only_new="only_basic", changed="values"
    )
    return (
        diff.diff_tables(
            clean_sales(STRICT), clean_sales(BASIC), SALES.key, SALES.attributes
        )
        .select(
            SALES.key,
            diff_status.alias("difference"),
            col("old.revenue").alias("strict_revenue"),
            col("new.revenue").alias("basic_revenue"),
        )
        .filter(col("difference").isNotNull())
    )


def fact_lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strict fact's three source line numbers and its count of dropped duplicates."""
    delivery = read_delivery(spark, data_dir)
    parents = silver.clean_parents(delivery)
    cleaner = STRICT["sales"]
    lineage_df = cleaner.counted_winners(delivery["sales"]).filter(
        passes_value_rules(cleaner.rules)
    )
    for contract, name in (
        (CUSTOMERS, "customer_line_no"),
        (PRODUCTS, "product_line_no"),
    ):
        parent_df = parents[contract.dataset].select(
            contract.key, col(LINE_NO).alias(name)
        )
        lineage_df = lookup(lineage_df, parent_df, [contract.key])
    return lineage_df.select(
        SALES.key,
        col(LINE_NO).alias("sales_line_no"),
        "customer_line_no",
        "product_line_no",
        (col(KEY_COUNT) - 1).alias("dropped_copies"),
    )


def missing_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and product keys referenced by sales but missing from silver, with the cause."""
    return late_parents.find_missing_parents(read_delivery(spark, data_dir))


def parent_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first nightly snapshot with a valid row for each missing customer or product."""
    missing_parents = missing_parent_keys(spark, data_dir)
    return late_parents.with_first_arrival(
        missing_parents, read_snapshots(spark, data_dir)
    ).select("parent", "parent_key", "sale_rows", "first_valid_at", "days_late")


def late_dimension_reprocess(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Release quarantined sales that pass validation against the latest customers and products."""
    delivery = read_delivery(spark, data_dir)
    cleaner = STRICT["sales"]
    classified = cleaner.classify(delivery["sales"], silver.clean_parents(delivery))
    latest_parents = {
        dataset: get_latest_snapshot(snapshots)[0]
        for dataset, snapshots in read_snapshots(spark, data_dir).items()
    }
    release = late_parents.QuarantineRelease(
        spark, resolve_output_folder(spark, output)
    )
    release.hold(cleaner.rejected(classified))
    release.reprocess(latest_parents)
    return release.released()
