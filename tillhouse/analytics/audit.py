"""Reports on the audit trail: metrics, consistency, outages and lineage.

Every report expects audit records that have been processed by ``deduplicate_records``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from tillhouse.functions.instants import MICROS_PER_SECOND, micros_between, utc_date
from tillhouse.functions.money import exceeds_percentage, percentage, sum_or_zero
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.retail import CONTRACTS, MAX_INVALID_PCT
from tillhouse.sources.audit_log import (
    BRONZE,
    FAILED,
    RECORD_KEY,
    SILVER,
    SKIPPED,
    SUCCESS,
    with_parsed_details,
)

# The default bucket bounds of a Prometheus histogram, in seconds.
DURATION_BOUNDS = (
    "0.005",
    "0.01",
    "0.025",
    "0.05",
    "0.075",
    "0.1",
    "0.25",
    "0.5",
    "0.75",
    "1.0",
    "2.5",
    "5.0",
    "7.5",
    "10.0",
    "+Inf",
)

# Keys that identify a feed (one store's dataset), and the sort order of its runs.
_FEED_KEYS = ("job_name", "dataset")
_RUN_ORDER = ("started_at", "batch_id")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate audit records by key and parse their details into a struct."""
    return with_parsed_details(records.dropDuplicates(list(RECORD_KEY)))


def stage_metrics(records: DataFrame) -> DataFrame:
    """Aggregate status counts, processed and rejected rows, and runtime per dataset and stage."""
    return records.groupBy("dataset", "stage").agg(
        count("*").alias("records"),
        count_if(_has_status(SUCCESS)).alias("succeeded"),
        count_if(_has_status(SKIPPED)).alias("skipped"),
        count_if(_has_status(FAILED)).alias("failed"),
        F.sum("input_rows").alias("rows_processed"),
        F.sum("rejected_rows").alias("rows_rejected"),
        percentage(F.sum("rejected_rows"), F.sum("input_rows")).alias("rejected_pct"),
        (F.sum(_duration_micros()) / MICROS_PER_SECOND).alias("total_seconds"),
        (F.max(_duration_micros()) / MICROS_PER_SECOND).alias("max_seconds"),
    )


def compute_duration_histogram(records: DataFrame) -> DataFrame:
    """Compute a cumulative duration histogram per dataset and stage, with inclusive bounds."""

    def bucket_count(upper_bound: str) -> Column:
        seconds = Decimal(upper_bound)
        if seconds.is_infinite():
            return count("*")
        return count_if(col("micros") <= int(seconds * MICROS_PER_SECOND))

    bounds = list(DURATION_BOUNDS)
    buckets = map_from_arrays(lit(bounds), array(*map(bucket_count, bounds)))
    return (
        records.withColumn("micros", _duration_micros())
        .groupBy("dataset", "stage")
        .agg(buckets.alias("buckets"))
        .select("dataset", "stage", explode("buckets").alias("upper_bound", "records"))
    )


def fit_runtime_model(records: DataFrame) -> DataFrame:
    """Fit a linear regression of successful runtimes on input rows, per dataset and stage."""
    seconds = _duration_micros() / MICROS_PER_SECOND
    input_rows = col("input_rows")
    sizes_vary = F.min(input_rows) < F.max(input_rows)
    times_vary = F.min(seconds) < F.max(seconds)
    slope = regr_slope(seconds, input_rows) * 1_000_000
    return (
        records.filter(_has_status(SUCCESS) & (seconds >= 0))
        .groupBy("dataset", "stage")
        .agg(
            count("*").alias("records"),
            when(sizes_vary, regr_intercept(seconds, input_rows)).alias("base_seconds"),
            when(sizes_vary, slope).alias("seconds_per_million_rows"),
            when(sizes_vary & times_vary, regr_r2(seconds, input_rows)).alias(
                "r_squared"
            ),
        )
    )


def find_count_violations(records: DataFrame) -> DataFrame:
    """Return one row per audit record and violated row count reconciliation rule.

    ``balance``       input rows equal output rows plus rejected rows
    ``reject_split``  silver rejected rows equal invalid rows plus duplicate rows
    ``handover``      silver input rows equal the bronze output rows of the same run
    """

    def build_check(rule_name: str, expected: Column, actual: Column) -> Column:
        return struct(
            lit(rule_name).alias("rule_name"),
            expected.alias("expected"),
            actual.alias("actual"),
        )

    rejected = col("rejected_rows")
    expected_rejected = col("details.invalid_rows") + col("details.duplicate_rows")
    checks = array(
        build_check("balance", col("input_rows"), col("output_rows") + rejected),
        build_check(
            "reject_split", when(_in_stage(SILVER), expected_rejected), rejected
        ),
    )
    record_violations = records.select(*RECORD_KEY, inline(checks)).filter(
        "expected != actual"
    )
    cross_stage_violations = (
        records.groupBy("batch_id", "dataset")
        .agg(
            F.max(when(_in_stage(BRONZE), col("output_rows"))).alias("expected"),
            F.max(when(_in_stage(SILVER), col("input_rows"))).alias("actual"),
        )
        .filter(col("actual").isNotNull() & ~col("expected").eqNullSafe(col("actual")))
        .withColumns({"stage": lit(SILVER), "rule_name": lit("handover")})
    )
    return record_violations.unionByName(cross_stage_violations)


def get_run_outcomes(records: DataFrame) -> DataFrame:
    """Summarize each run as ``failed``, ``complete`` (through silver) or otherwise ``stopped``."""
    silver_succeeded = (
        _in_stage(SILVER) & _has_status(SUCCESS) & col("dataset").isin(*CONTRACTS)
    )
    outcome = (
        when(bool_or(_has_status(FAILED)), "failed")
        .when(count_if(silver_succeeded) == len(CONTRACTS), "complete")
        .otherwise("stopped")
    )
    return records.groupBy("batch_id").agg(
        F.min("job_name").alias("job_name"),
        F.min("started_at").alias("started_at"),
        F.max("completed_at").alias("completed_at"),
        count("*").alias("records"),
        count_if(_has_status(SKIPPED)).alias("skipped_datasets"),
        F.sum("rejected_rows").alias("rejected_rows"),
        outcome.alias("outcome"),
    )


def failure_episodes(records: DataFrame) -> DataFrame:
    """Return one row per sequence of consecutive failed ingests of a store's dataset.

    An episode's failures and its recovery record all share the same preceding non-failed record,
    so that record's batch id serves as the grouping key.
    """
    is_failed = _has_status(FAILED)
    ingests = records.filter(_in_stage(BRONZE)).select(
        *_FEED_KEYS, *_RUN_ORDER, "status", "completed_at"
    )
    first_failure = F.min(when(is_failed, struct(*_RUN_ORDER)))
    outage_seconds = micros_between("failed_at", "recovered_at") / MICROS_PER_SECOND
    return (
        OrderedGroups.of(ingests, _FEED_KEYS, _RUN_ORDER)
        .with_previous("last_sound_batch_id", when(~is_failed, col("batch_id")))
        .rows()
        .groupBy(*_FEED_KEYS, "last_sound_batch_id")
        .agg(
            first_failure["batch_id"].alias("first_batch_id"),
            first_failure["started_at"].alias("failed_at"),
            count_if(is_failed).alias("attempts"),
            F.max(when(~is_failed, col("completed_at"))).alias("recovered_at"),
        )
        .filter(col("attempts") > 0)
        .withColumn("outage_seconds", outage_seconds)
        .drop("last_sound_batch_id")
    )


def find_bronze_reuse(records: DataFrame) -> DataFrame:
    """Trace each skipped ingest to the bronze batch it reused, and flag if a newer one existed."""
    is_loaded, path = col("loaded"), col("path")
    ingests = records.filter(
        _in_stage(BRONZE) & col("status").isin(SUCCESS, SKIPPED)
    ).select(
        *_FEED_KEYS,
        *_RUN_ORDER,
        _has_status(SUCCESS).alias("loaded"),
        when(_has_status(SUCCESS), col("details.output_path"))
        .otherwise(col("details.reused_bronze_path"))
        .alias("path"),
    )
    # On timestamp ties, sort skips before loads so that a skip only sees strictly earlier loads.
    order_by = ("started_at", "loaded", "batch_id")
    with_latest = (
        OrderedGroups.of(ingests, _FEED_KEYS, order_by)
        .with_previous("latest_batch_id", when(is_loaded, col("batch_id")))
        .rows()
    )
    with_origin = (
        OrderedGroups.of(with_latest, [*_FEED_KEYS, "path"], order_by)
        .with_previous(
            "origin_batch_id", when(is_loaded & path.isNotNull(), col("batch_id"))
        )
        .rows()
    )
    return with_origin.filter(~is_loaded).select(
        "batch_id",
        *_FEED_KEYS,
        path.alias("reused_bronze_path"),
        "origin_batch_id",
        "latest_batch_id",
        (col("origin_batch_id") != col("latest_batch_id")).alias("stale"),
    )


def detect_volume_drops(records: DataFrame, max_drop_pct: float) -> DataFrame:
    """Return loads whose row count fell more than ``max_drop_pct`` percent from the previous load.

    Each delivery is a full export, so a truncated one passes contract validation and silently
    replaces the whole dataset.
    """
    loads = records.filter(_in_stage(BRONZE) & _has_status(SUCCESS))
    previous_rows = col("previous.input_rows")
    row_count_drop = previous_rows - col("input_rows")
    return (
        OrderedGroups.of(
            loads.select(*_FEED_KEYS, *_RUN_ORDER, "input_rows"), _FEED_KEYS, _RUN_ORDER
        )
        .with_previous("previous", struct("batch_id", "input_rows"))
        .rows()
        .filter(exceeds_percentage(row_count_drop, previous_rows, max_drop_pct))
        .select(
            "batch_id",
            *_FEED_KEYS,
            "input_rows",
            col("previous.batch_id").alias("previous_batch_id"),
            previous_rows.alias("previous_rows"),
            percentage(row_count_drop, previous_rows).alias("drop_pct"),
        )
    )


def daily_health(records: DataFrame) -> DataFrame:
    """Count failures, checked and invalid rows per store, dataset and UTC day. Supports streams."""
    invalid_rows = when(_in_stage(SILVER), col("details.invalid_rows"))
    return records.groupBy(
        *_FEED_KEYS, utc_date(col("completed_at")).alias("alert_date")
    ).agg(
        count_if(_has_status(FAILED)).alias("failed_records"),
        sum_or_zero(when(invalid_rows.isNotNull(), col("input_rows"))).alias(
            "checked_rows"
        ),
        sum_or_zero(invalid_rows).alias("invalid_rows"),
    )


def flag_alerts(
    health_metrics: DataFrame, max_invalid_pct: float = MAX_INVALID_PCT
) -> DataFrame:
    """Set ``is_alert`` on ``daily_health`` rows with a failure or an excessive invalid row rate."""
    over_limit = exceeds_percentage(
        col("invalid_rows"), col("checked_rows"), max_invalid_pct
    )
    is_alert = over_limit | (col("failed_records") > 0)
    return health_metrics.withColumns({"over_limit": over_limit, "is_alert": is_alert})


def _has_status(status: str) -> Column:
    return col("status") == status


def _in_stage(stage: str) -> Column:
    return col("stage") == stage


def _duration_micros() -> Column:
    return micros_between("started_at", "completed_at")
