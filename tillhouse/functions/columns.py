"""Helpers for naming, combining and comparing columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, array_remove, lit, size, when


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier. Source headers may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    # Avoid array_compact: it uses a lambda, which would disable codegen for the whole projection.
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names), "")


def differing_fields(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Return an array of the ``fields`` that differ between two structs (null-safe comparison)."""
    return matching_condition_names(
        {field: ~old[field].eqNullSafe(new[field]) for field in fields}
    )


def join_with_commas(names: Column) -> Column:
    """Join an array of names into a comma-separated string, or return null if it is empty."""
    return when(size(names) > 0, array_join(names, ","))
