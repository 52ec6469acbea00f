"""Column expressions that parse raw strings into typed values.

Unparseable values become null and never raise, so a malformed record is handled by validation
instead of failing the job. Each parser checks the format first because Spark's casts accept more
than producers are allowed to send (``2026-1``, non-ASCII digits, ``yes``). Results are independent
of ANSI mode and the session time zone.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    ltrim,
    substring,
    translate,
    trim,
    when,
)

# Strings that represent null in source files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

NUMBER_TYPE = "decimal(18,4)"

# Matches years 1678 to 2261. Other years are sentinel values such as 0000-00-00 and 9999-12-31.
_YEAR = r"(?:2[01][0-9]{2}|1[7-9][0-9]{2}|167[89]|16[89][0-9]|22[0-5][0-9]|226[01])"
_DAY = _YEAR + r"-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_OFFSET = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def as_text(value: Column) -> Column:
    """Return the string unchanged, or null if it is in ``MISSING_TOKENS``."""
    return when(~value.isin(*MISSING_TOKENS), value)


def as_date(value: Column) -> Column:
    """Parse a ``yyyy-mm-dd`` date, ignoring any suffix that starts with a space or ``T``."""
    date_str = substring(ltrim(value), 1, 10)
    return when(value.rlike(rf"^ *+{_DAY}(?:[ T]|\z)"), date_str.try_cast("date"))


def as_number(value: Column) -> Column:
    """Parse a number in plain or scientific notation with a magnitude below 1e14.

    The result is rounded to four decimal places, with ties away from zero.
    """
    number = value.try_cast(NUMBER_TYPE)
    # Rescaling 1e-999999999 or 1e999999999 as a decimal would stall or fail the task.
    magnitude = F.abs(value.try_cast("double"))
    scientific = when(magnitude < 1e-5, lit(0).cast(NUMBER_TYPE)).when(
        magnitude < 1e15, number
    )
    return when(value.rlike(rf"^ *+{_DIGITS} *+\z"), number).when(
        value.rlike(rf"^ *+{_DIGITS}[eE][+-]?[0-9]++ *+\z"), scientific
    )


def as_instant(value: Column) -> Column:
    """Parse an ISO date or datetime as a timestamp. The offset is optional and defaults to UTC."""
    text = trim(value)
    well_formed = text.rlike(rf"^{_DAY}(?:[ T]{_TIME}{_OFFSET}?)?\z")
    default_suffix = (
        when(length(text) == 10, "T00:00:00Z")
        .when(text.rlike(rf"{_OFFSET}\z"), "")
        .otherwise("Z")
    )
    return when(well_formed, concat(text, default_suffix).try_cast("timestamp_ltz"))


def as_flag(value: Column) -> Column:
    """Return true for ``true`` (case-insensitive) or ``1``, and false otherwise, even for null."""
    return coalesce(lower(value).isin("true", "1"), lit(False))


def fold_ascii(value: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving non-ASCII characters unchanged."""
    return translate(trim(value), string.ascii_uppercase, string.ascii_lowercase)
