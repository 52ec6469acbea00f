"""Data contracts: a dataset's required columns, primary key and column parsers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.columns import any_of, quoted
from tillhouse.functions.parsing import as_text

# A row's position in its delivery: unique and increasing, but not necessarily consecutive.
LINE_NO = "line_no"

# The two contract violations that reject an entire delivery.
MISSING_COLUMNS = "missing_columns"
NULL_PRIMARY_KEY = "null_primary_key"

ColumnParser = Callable[[Column], Column]


class ContractViolation(ValueError):
    """Raised when an entire delivery is rejected for violating its contract."""

    def __init__(self, dataset: str, errors: list[str]) -> None:
        super().__init__(f"{dataset} breaks its contract: {'; '.join(errors)}")
        self.dataset = dataset
        self.errors = errors


@dataclass(frozen=True)
class Contract:
    """The schema a dataset's producer must supply. Allows extra columns and any column order."""

    dataset: str
    keys: tuple[str, ...]
    readers: Mapping[str, ColumnParser]

    @property
    def key(self) -> str:
        """The primary key column. Only valid for single-column keys."""
        [key] = self.keys
        return key

    @property
    def columns(self) -> list[str]:
        """The required columns, in their declared order."""
        return list(self.readers)

    @property
    def attributes(self) -> list[str]:
        """The required non-key columns."""
        return [name for name in self.readers if name not in self.keys]

    def typed(self, df: DataFrame) -> DataFrame:
        """Parse the raw string columns of ``df`` into their contract types."""
        return parse_columns(df, self.readers)

    def value(self, column: str) -> Column:
        """Return an expression that parses a raw column into its contract type."""
        return self.readers[column](col(column))

    def lacks_key(self) -> Column:
        """Return whether any primary key column of a raw row parses to null."""
        return any_of(self.value(key).isNull() for key in self.keys)

    def missing_columns(self, header: Iterable[str]) -> list[str]:
        """Return the required columns missing from ``header``, sorted. Case and spaces matter."""
        return sorted(set(self.readers) - set(header))

    def header_violations(self, header: Iterable[str]) -> list[str]:
        """Return the header's contract violations; an empty list means key validation can proceed.

        Duplicate keys are never a violation because the cleaning step handles them.
        """
        missing = self.missing_columns(header)
        return [f"{MISSING_COLUMNS}={missing}"] if missing else []


def parse_columns(
    df: DataFrame, parsers: Mapping[str, ColumnParser] | None = None
) -> DataFrame:
    """Apply ``parsers`` to their string columns, and set missing-value tokens to null in the rest.

    Non-string columns are left unchanged, as are metadata columns, whose names start with an
    underscore.
    """
    parsers = parsers or {}
    return df.withColumns(
        {
            name: parsers.get(name, as_text)(col(quoted(name)))
            for name, data_type in df.dtypes
            if data_type == "string" and not name.startswith("_")
        }
    )
