"""Type 2 slowly changing dimensions.

A version is valid from ``effective_from`` up to, but not at, ``effective_to``. History is only ever
added to: a key that stops being delivered stays current, and a change in an untracked column
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    assert_true,
    bitwise_not,
    col,
    count,
    count_if,
    format_string,
    inline,
    lag,
    lead,
    lit,
    size,
    struct,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from tillhouse.contracts import LINE_NO, Contract, read_values
from tillhouse.functions.columns import any_of, differing_fields, quoted
from tillhouse.functions.instants import first_midnight_from, instant
from tillhouse.functions.parsing import as_flag, as_instant
from tillhouse.operators import diff, intervals
from tillhouse.operators.dedup import COPIES, Keep, deduplicate, keep_first
from tillhouse.operators.joins import union_all, without_match
from tillhouse.operators.ordered import OrderedGroups

EFFECTIVE_FROM = "effective_from"
EFFECTIVE_TO = "effective_to"
IS_CURRENT = "is_current"
VERSION_COLUMNS = (EFFECTIVE_FROM, EFFECTIVE_TO, IS_CURRENT)


def read_dimension(published: DataFrame, contract: Contract) -> DataFrame:
    """Type a dimension that was published as text. Nothing is dropped or repaired."""
    versions = {
        EFFECTIVE_FROM: as_instant,
        EFFECTIVE_TO: as_instant,
        IS_CURRENT: as_flag,
    }
    return read_values(published, {**contract.readers, **versions})


def open_versions(rows: DataFrame, at: datetime) -> DataFrame:
    """Every row as a current version that starts at ``at``."""
    return rows.withColumns(_opened(at))


def ensure_versioned(dimension: DataFrame, at: datetime) -> DataFrame:
    """Add the version columns that a dimension lacks.

    Without the current flag any validity columns mean nothing, so all three start afresh.
    """
    if IS_CURRENT not in dimension.columns:
        return open_versions(dimension, at)
    lacking = {
        name: value
        for name, value in _opened(at).items()
        if name not in dimension.columns
    }
    return dimension.withColumns(lacking) if lacking else dimension


def current_versions(dimension: DataFrame, key: str) -> DataFrame:
    """One current version per key.

    A damaged history may have several. Then the one on the earliest line counts or, in a dimension
    without ``line_no``, the one that opened first.
    """
    current = dimension.filter(col(IS_CURRENT) & col(key).isNotNull())
    if LINE_NO in dimension.columns:
        return keep_first(current, [key], struct(LINE_NO))
    tie_break = xxhash64(*map(quoted, dimension.columns))
    return keep_first(current, [key], struct(EFFECTIVE_FROM, tie_break))


def classify(
    dimension: DataFrame, incoming: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """What a merge would find for each key: ``new``, ``changed``, ``unchanged`` or ``absent``."""
    pairs = diff.compare(
        current_versions(dimension, key), _checked(incoming, key, tracked), key, tracked
    )
    outcome = diff.outcome(
        only_old="absent", only_new="new", changed="changed", same="unchanged"
    )
    return pairs.select(key, outcome.alias("outcome"), "changed_columns")


def merge(
    dimension: DataFrame | None,
    incoming: DataFrame,
    key: str,
    tracked: Sequence[str],
    at: datetime,
) -> DataFrame:
    """The dimension after a snapshot taken at ``at``. Pass None if there is no dimension yet.

    A new key opens a version. A key whose ``tracked`` values changed closes its version and opens
    another at the same instant. Each incoming key ends with exactly one current version, so its
    surplus current rows are dropped. A column that only one side has is null on the other's rows.
    Merging the same snapshot again changes nothing.

    ``incoming`` must have the key and the tracked columns, and one row per non-null key. Closed
    versions, which are most of an old dimension, are not shuffled.
    """
    opened = open_versions(_checked(incoming, key, tracked), at)
    if dimension is None:
        return opened
    dimension = _with_columns_of(ensure_versioned(dimension, at), opened)
    version = struct(*map(quoted, dimension.columns))
    pairs = (
        _with_columns_of(opened, dimension)
        .select(key, version.alias("new"))
        .join(
            current_versions(dimension, key).select(key, version.alias("old")),
            key,
            "left",
        )
    )
    old, new = col("old"), col("new")
    closed = old.withField(EFFECTIVE_TO, instant(at)).withField(IS_CURRENT, lit(False))
    versions = (
        when(old.isNull(), array(new))
        .when(size(differing_fields(old, new, tracked)) > 0, array(closed, new))
        .otherwise(array(old))
    )
    is_current = col(IS_CURRENT).eqNullSafe(True)
    absent = without_match(dimension.filter(is_current), incoming, [key])
    return union_all(
        [dimension.filter(~is_current), absent, pairs.select(inline(versions))]
    )


def build_history(
    sightings: DataFrame, key: str, tracked: Sequence[str], at: str
) -> DataFrame:
    """The dimension that merging a series of snapshots one by one would give, in a single pass.

    ``sightings`` has one row per key and snapshot, whose instant is in the column ``at``. A key's
    window is therefore no longer than the series.
    """
    in_time = Window.partitionBy(key).orderBy(at)
    values = struct(*tracked)
    openings = sightings.withColumn(
        "_opens", ~values.eqNullSafe(lag(values).over(in_time))
    )
    return (
        openings.filter("_opens")
        .withColumns({EFFECTIVE_FROM: col(at), EFFECTIVE_TO: lead(at).over(in_time)})
        .withColumn(IS_CURRENT, col(EFFECTIVE_TO).isNull())
        .drop("_opens", at)
    )


def with_version_on(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    date: str,
    columns: Sequence[str],
    asked: DataFrame | None = None,
) -> DataFrame:
    """Add the struct ``version``: the ``columns`` of the version valid as a row's UTC day began.

    It is null where the history has no such version. Of overlapping versions the one that opened
    last wins, then the one on the earliest line. No row is lost or doubled. ``asked`` may be a
    cheaper table that has all the rows' keys and dates.
    """
    earliest_line = bitwise_not(LINE_NO).alias("earliest_line")
    spans = dimension.filter(col(key).isNotNull()).select(
        key,
        unix_date(first_midnight_from(col(EFFECTIVE_FROM))).alias(intervals.START),
        unix_date(first_midnight_from(col(EFFECTIVE_TO))).alias(intervals.END),
        struct(EFFECTIVE_FROM, earliest_line, struct(*columns).alias("version")).alias(
            intervals.VALUE
        ),
    )
    found = intervals.with_value_on(rows, spans, key, unix_date(date), asked)
    return found.withColumn("version", col(intervals.VALUE)["version"]).drop(
        intervals.VALUE
    )


def broken_histories(dimension: DataFrame, key: str) -> DataFrame:
    """The keys without exactly one current row, or with a bad interval, flag, gap or overlap."""
    start, end, is_current = (col(name) for name in VERSION_COLUMNS)
    versions = dimension.filter(col(key).isNotNull()).select(
        key, LINE_NO, *VERSION_COLUMNS, end.isNull().alias("_is_open")
    )
    ordered = OrderedGroups.of(
        versions, [key], [EFFECTIVE_FROM, "_is_open", EFFECTIVE_TO, LINE_NO]
    )
    linked = ordered.with_previous(
        "_before", when(start.isNotNull(), struct(end))
    ).rows()
    previous_end = col("_before")[EFFECTIVE_TO]
    overlaps = col("_before").isNotNull() & (
        previous_end.isNull() | (previous_end > start)
    )
    defects = {
        "bad_intervals": start.isNull() | (start > end),
        "flag_mismatches": is_current != col("_is_open"),
        "gaps": previous_end < start,
        "overlap_pairs": overlaps,
    }
    report = linked.groupBy(key).agg(
        count("*").alias("versions"),
        count_if(is_current).alias("current_rows"),
        *[count_if(found).alias(name) for name, found in defects.items()],
    )
    return report.filter(
        (col("current_rows") != 1) | any_of(col(name) > 0 for name in defects)
    )


def repair(dimension: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """A sound history made from nothing but the instants at which versions opened.

    Each version lasts until the next one opens and the last is current, so gaps, overlaps and
    wrong flags are gone. Of versions that open together the one on the earliest line counts, and
    one that changes no tracked value is absorbed by the one before. Rows without a key or a start
    cannot be placed and are left out.
    """
    placed = dimension.dropna(subset=[key, EFFECTIVE_FROM]).drop(
        EFFECTIVE_TO, IS_CURRENT
    )
    versions = keep_first(placed, [key, EFFECTIVE_FROM], LINE_NO)
    values = struct(*tracked)
    openings = (
        OrderedGroups.of(versions, [key], [EFFECTIVE_FROM])
        .with_previous("_before", values)
        .rows()
        .filter(~values.eqNullSafe(col("_before")))
        .withColumn("_latest_first", -unix_micros(EFFECTIVE_FROM))
    )
    return (
        OrderedGroups.of(openings, [key], ["_latest_first"])
        .with_previous(EFFECTIVE_TO, col(EFFECTIVE_FROM))
        .rows()
        .withColumn(IS_CURRENT, col(EFFECTIVE_TO).isNull())
        .drop("_before", "_latest_first")
    )


def _opened(at: datetime) -> dict[str, Column]:
    return {
        EFFECTIVE_FROM: instant(at),
        EFFECTIVE_TO: lit(None).cast("timestamp_ltz"),
        IS_CURRENT: lit(True),
    }


def _with_columns_of(rows: DataFrame, other: DataFrame) -> DataFrame:
    lacking = [field for field in other.schema if field.name not in rows.columns]
    return rows.select(
        "*", *[lit(None).cast(f.dataType).alias(f.name) for f in lacking]
    )


def _checked(incoming: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """``incoming``, refused now if it lacks a column and when it is read if a key is ambiguous."""
    missing = [name for name in (key, *tracked) if name not in incoming.columns]
    if missing:
        raise ValueError(f"the incoming snapshot lacks the columns {missing}")
    message = format_string(
        f"incoming {key} is null or repeated: %s", col(key).cast("string")
    )
    is_sound = assert_true(col(key).isNotNull() & (col(COPIES) == 1), message).isNull()
    return (
        deduplicate(incoming, [key], lit(0), Keep.FIRST).filter(is_sound).drop(COPIES)
    )
