"""Data quality checks, gates and profiling for a nightly delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.contracts import Contract
from tillhouse.functions.columns import join_with_commas
from tillhouse.operators import checks, profiling
from tillhouse.operators.joins import union_labelled
from tillhouse.operators.validation import REJECT_REASONS, InParent, with_reject_reasons
from tillhouse.plans import silver
from tillhouse.queries.workspace import create_basic_job
from tillhouse.retail import (
    BASIC,
    CONTRACTS,
    MAX_INVALID_PCT,
    MAX_NULL_PCT,
    QUALITY_CHECKS,
)
from tillhouse.sources.extracts import read_delivery


def quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the results of the basic job's nine checks on the latest record per ID."""
    return create_basic_job(spark, output).report_quality(
        _load_latest_records(spark, data_dir)
    )


def quality_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the quality report as failed checks and a pass rate, per dataset and overall."""
    return checks.pass_rates(
        checks.check_datasets(_load_latest_records(spark, data_dir), QUALITY_CHECKS)
    )


def landing_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine checks before deduplication, so uniqueness checks can also fail."""
    delivery = read_delivery(spark, data_dir)
    typed_dfs = {
        dataset: CONTRACTS[dataset].typed(raw_df)
        for dataset, raw_df in delivery.items()
    }
    return checks.check_datasets(typed_dfs, QUALITY_CHECKS)


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that fail the referential integrity checks, with their unmatched keys."""
    latest_dfs = _load_latest_records(spark, data_dir)
    rules = [rule for rule in BASIC["sales"].rules if isinstance(rule, InParent)]
    validated_df = with_reject_reasons(latest_dfs["sales"], rules, latest_dfs)
    flagged_df = validated_df.withColumn(
        "unknown_keys", join_with_commas(col(REJECT_REASONS))
    )
    return flagged_df.filter(col("unknown_keys").isNotNull()).drop(REJECT_REASONS)


def invalid_rate_gate(
    spark: SparkSession, data_dir: str, max_pct: float = MAX_INVALID_PCT
) -> DataFrame:
    """Return each dataset's invalid row percentage and whether it is within ``max_pct``.

    The strict job applies the same gate before gold, and stops there if ``fail_on_error`` is set.
    """
    return silver.compute_invalid_rates(
        silver.line_counts(read_delivery(spark, data_dir)), max_pct
    )


def null_rate_gate(
    spark: SparkSession, data_dir: str, max_pct: float = MAX_NULL_PCT
) -> DataFrame:
    """Check each column's percentage of missing or unparseable values against ``max_pct``."""

    def report_null_rates(raw_df: DataFrame, contract: Contract) -> DataFrame:
        return profiling.compute_null_rates(
            contract.typed(raw_df), contract.columns, max_pct
        )

    return _report_per_dataset(spark, data_dir, report_null_rates)


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strict cleaning's rejected rows by reason, showing what each fix would recover."""
    return silver.reason_counts(read_delivery(spark, data_dir))


def unreadable_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw dates and numbers that parse to null, so they can be fixed upstream."""
    return _report_per_dataset(spark, data_dir, profiling.unreadable_values)


def approx_landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's missing values, longest value and approximate distinct count."""
    return _report_per_dataset(
        spark,
        data_dir,
        lambda raw_df, contract: profiling.profile_text_columns(
            raw_df, contract.columns
        ),
    )


def _load_latest_records(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    delivery = read_delivery(spark, data_dir)
    return {
        dataset: BASIC[dataset].winners(raw_df) for dataset, raw_df in delivery.items()
    }


def _report_per_dataset(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, Contract], DataFrame],
) -> DataFrame:
    delivery = read_delivery(spark, data_dir)
    reports = {
        dataset: report_fn(raw_df, CONTRACTS[dataset])
        for dataset, raw_df in delivery.items()
    }
    return union_labelled(reports, "dataset")
