"""Row-level validation rules, used to filter rows or to label them with reject reasons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.columns import all_of, matching_condition_names
from tillhouse.operators.joins import flag_match, with_match

REJECT_REASONS = "_reject_reasons"


@dataclass(frozen=True)
class Required:
    """The column must be non-null."""

    column: str

    def holds(self) -> Column:
        return col(self.column).isNotNull()


@dataclass(frozen=True)
class Positive:
    """The column must be non-null and greater than zero."""

    column: str

    def holds(self) -> Column:
        return col(self.column).isNotNull() & (col(self.column) > 0)


@dataclass(frozen=True)
class InParent:
    """Foreign key rule: the value must exist in the same-named column of the ``parent`` dataset."""

    column: str
    parent: str

    @property
    def flag(self) -> str:
        return f"_{self.column}_in_{self.parent}"

    def holds(self) -> Column:
        return col(self.flag)


Rule = Required | Positive | InParent
Parents = Mapping[str, DataFrame]


def passes_value_rules(rules: Sequence[Rule]) -> Column:
    """Build a predicate that checks all rules except foreign key rules."""
    return all_of(rule.holds() for rule in rules if not isinstance(rule, InParent))


def filter_valid(df: DataFrame, rules: Sequence[Rule], parents: Parents) -> DataFrame:
    """Return the rows that pass every rule. Value rules run first to reduce the join input."""
    valid_df = df.filter(passes_value_rules(rules))
    for rule in get_parent_rules(rules):
        valid_df = with_match(valid_df, parents[rule.parent], [rule.column])
    return valid_df


def with_reject_reasons(
    df: DataFrame, rules: Sequence[Rule], parents: Parents
) -> DataFrame:
    """Add ``REJECT_REASONS`` to every row, listing its failing columns in rule order."""
    return label_failed_rules(look_up_parents(df, rules, parents), rules)


def look_up_parents(
    df: DataFrame, rules: Sequence[Rule], parents: Parents
) -> DataFrame:
    """Add the parent match flags for ``with_reject_reasons``. Needs only foreign key columns."""
    for rule in get_parent_rules(rules):
        df = flag_match(df, parents[rule.parent], [rule.column], rule.flag)
    return df


def label_failed_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``REJECT_REASONS`` to typed rows flagged by ``look_up_parents``, then drop the flags."""
    failure_conditions = {
        column: ~all_of(rule.holds() for rule in rules if rule.column == column)
        for column in dict.fromkeys(rule.column for rule in rules)
    }
    flags = [rule.flag for rule in get_parent_rules(rules)]
    return df.withColumn(
        REJECT_REASONS, matching_condition_names(failure_conditions)
    ).drop(*flags)


def get_parent_rules(rules: Sequence[Rule]) -> list[InParent]:
    return [rule for rule in rules if isinstance(rule, InParent)]
