"""Dataset cleaning: cast to the contract's types, deduplicate by key, then validate.

The order matters. Deduplication runs before validation, so if the surviving row is invalid, a valid
duplicate never replaces it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from tillhouse.contracts import LINE_NO, Contract
from tillhouse.functions.money import percentage, sum_or_zero
from tillhouse.operators.dedup import (
    KEY_COUNT,
    IS_DUPLICATE,
    Keep,
    deduplicate,
    join_survivors,
)
from tillhouse.operators.joins import anti_join
from tillhouse.operators.screening import BloomFilter, split_by_bloom_filters
from tillhouse.operators.validation import (
    REJECT_REASONS,
    InParent,
    Parents,
    Rule,
    filter_valid,
    look_up_parents,
    label_failed_rules,
    get_parent_rules,
    passes_value_rules,
    with_reject_reasons,
)
from tillhouse.session import is_broadcastable

REJECT_KIND = "_reject_kind"
DELIVERED = "_delivered"

DUPLICATE = "duplicate"
INVALID = "invalid"


@dataclass(frozen=True)
class DatasetCleaner:
    """Casts, deduplicates and validates a dataset.

    ``raw_df`` holds the raw input rows and must include ``line_no``. ``parents`` holds the
    already cleaned datasets that the rules reference.
    """

    contract: Contract
    keep: Keep
    rules: tuple[Rule, ...]

    def screening(self) -> BloomFilterCleaner:
        """Return a Bloom filter variant, for materialized input that is cheap to rescan."""
        return BloomFilterCleaner(self.contract, self.keep, self.rules)

    def winners(self, raw_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Cast the rows and deduplicate them by key, without validating them.

        If ``raw_df`` holds several deliveries, ``within`` names the columns that identify each one.
        """
        return self.counted_winners(raw_df, within).drop(KEY_COUNT)

    def counted_winners(
        self, raw_df: DataFrame, within: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate like ``winners``, adding each key's input row count as ``KEY_COUNT``."""
        keys = [*self.contract.keys, *within]
        rule_cols = [rule.column for rule in self.rules]
        return deduplicate(
            self.contract.typed(raw_df), keys, LINE_NO, self.keep, always_read=rule_cols
        )

    def candidates(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate and apply only value rules, for callers that join the parents themselves."""
        return self.winners(raw_df).filter(passes_value_rules(self.rules))

    def clean(
        self,
        raw_df: DataFrame,
        parents: Parents | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Return the typed, deduplicated rows that pass every rule."""
        return filter_valid(self.winners(raw_df, within), self.rules, parents or {})

    def classify(
        self,
        raw_df: DataFrame,
        parents: Parents | None = None,
        provisional: bool = False,
    ) -> DataFrame:
        """Label every row with its rejection status, to be split by ``kept`` and ``rejected``.

        Rejected rows also retain their raw values. If ``provisional`` is true, all rows do.

        Deduplication and parent lookups use only the key columns. Full rows are shuffled once,
        without skew, to join those results, and are cast only after the join.
        """
        contract = self.contract
        keys = dict.fromkeys(
            [*contract.keys, *(rule.column for rule in get_parent_rules(self.rules))]
        )
        deduped_df = self.winners(raw_df.select(LINE_NO, *keys))
        parent_flags_df = look_up_parents(deduped_df, self.rules, parents or {}).drop(
            *keys
        )
        return self._judged(
            join_survivors(raw_df, parent_flags_df, LINE_NO), provisional
        )

    def _judged(self, flagged_df: DataFrame, provisional: bool) -> DataFrame:
        """Cast and classify rows that already have duplicate and parent lookup flags."""
        contract = self.contract
        typed_df = contract.typed(
            flagged_df.withColumn(DELIVERED, struct(*contract.columns))
        )
        is_duplicate = col(IS_DUPLICATE)
        reasons = col(REJECT_REASONS)
        is_invalid = ~is_duplicate & (size(reasons) > 0)
        status_cols = {
            REJECT_KIND: when(is_duplicate, DUPLICATE).when(is_invalid, INVALID),
            REJECT_REASONS: when(is_invalid, reasons),
            DELIVERED: when(is_duplicate | is_invalid | provisional, col(DELIVERED)),
        }
        return (
            label_failed_rules(typed_df, self.rules)
            .withColumns(status_cols)
            .drop(IS_DUPLICATE)
        )

    def kept(self, classified_df: DataFrame) -> DataFrame:
        """Return the accepted rows with their typed values."""
        valid_df = classified_df.filter(col(REJECT_KIND).isNull())
        return valid_df.drop(REJECT_KIND, REJECT_REASONS, DELIVERED)

    def rejected(self, classified_df: DataFrame) -> DataFrame:
        """Return the rejected rows with their raw values, rejection kind and reasons."""
        return self.as_delivered(classified_df.filter(col(REJECT_KIND).isNotNull()))

    def as_delivered(self, classified_df: DataFrame) -> DataFrame:
        """Replace the typed values of classified rows with their raw values."""
        raw_cols = {name: col(DELIVERED)[name] for name in self.contract.columns}
        return classified_df.withColumns(raw_cols).drop(DELIVERED)

    def line_counts(
        self, raw_df: DataFrame, parents: Parents | None = None
    ) -> DataFrame:
        """Return a one-row summary of input, duplicate, invalid, output and rejected row counts."""
        validated_df = with_reject_reasons(
            self.counted_winners(raw_df), self.rules, parents or {}
        )
        is_valid = size(REJECT_REASONS) == 0
        return validated_df.agg(
            sum_or_zero(KEY_COUNT).alias("input_rows"),
            sum_or_zero(col(KEY_COUNT) - 1).alias("duplicate_rows"),
            count_if(~is_valid).alias("invalid_rows"),
            count_if(is_valid).alias("output_rows"),
        ).withColumn("rejected_rows", col("duplicate_rows") + col("invalid_rows"))

    def reason_counts(
        self, raw_df: DataFrame, parents: Parents | None = None
    ) -> DataFrame:
        """Count the rows rejected for each reason, and those rejected for that reason alone."""
        validated_df = with_reject_reasons(
            self.counted_winners(raw_df), self.rules, parents or {}
        )
        reasons = col(REJECT_REASONS)
        duplicate_count = sum_or_zero(col(KEY_COUNT) - 1)
        counts = {DUPLICATE: (duplicate_count, duplicate_count)}
        for rule in self.rules:
            fails_rule = array_contains(reasons, rule.column)
            counts[rule.column] = (
                count_if(fails_rule),
                count_if(fails_rule & (size(reasons) == 1)),
            )
        reason_structs = [
            struct(
                lit(reason).alias("reason"),
                rejected_count.alias("rejected_rows"),
                sole_reason_count.alias("sole_reason_rows"),
                percentage(rejected_count, sum_or_zero(KEY_COUNT)).alias(
                    "rejected_pct"
                ),
            )
            for reason, (rejected_count, sole_reason_count) in counts.items()
        ]
        report_df = validated_df.agg(array(*reason_structs).alias("report")).select(
            inline("report")
        )
        return report_df.filter(col("rejected_rows") > 0)


@dataclass(frozen=True)
class BloomFilterCleaner(DatasetCleaner):
    """Produces the same results as ``DatasetCleaner``, using Bloom filters to shuffle fewer rows.

    The key columns are scanned first to find duplicate keys and orphaned foreign keys. Rows that
    may have either go through the base cleaner. All other rows are validated without a shuffle.
    """

    def counted_winners(
        self, raw_df: DataFrame, within: Sequence[str] = ()
    ) -> DataFrame:
        if is_broadcastable(raw_df):
            return self._usual.counted_winners(raw_df, within)
        matched_df, unmatched_df = split_by_bloom_filters(
            raw_df, [self._repeated(raw_df)]
        )
        unique_df = self.contract.typed(unmatched_df).withColumn(
            KEY_COUNT, lit(1).cast("bigint")
        )
        return self._usual.counted_winners(matched_df, within).unionByName(unique_df)

    def clean(
        self,
        raw_df: DataFrame,
        parents: Parents | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        if is_broadcastable(raw_df):
            return self._usual.clean(raw_df, parents, within)
        matched_df, unmatched_df = split_by_bloom_filters(
            raw_df, [self._repeated(raw_df), *self._orphaned(raw_df, parents)]
        )
        valid_df = self.contract.typed(unmatched_df).filter(
            passes_value_rules(self.rules)
        )
        return self._usual.clean(matched_df, parents, within).unionByName(valid_df)

    def valid(self, deduped_df: DataFrame, parents: Parents) -> DataFrame:
        """Return the rows of the materialized ``deduped_df`` that pass every rule."""
        if not get_parent_rules(self.rules) or is_broadcastable(deduped_df):
            return filter_valid(deduped_df, self.rules, parents)
        orphan_filters = [
            BloomFilter([rule.column], _find_orphan_keys(deduped_df, rule, parents))
            for rule in get_parent_rules(self.rules)
        ]
        matched_df, unmatched_df = split_by_bloom_filters(deduped_df, orphan_filters)
        valid_df = unmatched_df.filter(passes_value_rules(self.rules))
        return filter_valid(matched_df, self.rules, parents).unionByName(valid_df)

    def classify(
        self,
        raw_df: DataFrame,
        parents: Parents | None = None,
        provisional: bool = False,
    ) -> DataFrame:
        if is_broadcastable(raw_df):
            return self._usual.classify(raw_df, parents, provisional)
        matched_df, unmatched_df = split_by_bloom_filters(
            raw_df, [self._repeated(raw_df), *self._orphaned(raw_df, parents)]
        )
        parent_flags = {rule.flag: lit(True) for rule in get_parent_rules(self.rules)}
        flagged_df = unmatched_df.withColumns(
            {**parent_flags, IS_DUPLICATE: lit(False)}
        )
        classified_df = self._usual.classify(matched_df, parents, provisional)
        return classified_df.unionByName(self._judged(flagged_df, provisional))

    @property
    def _usual(self) -> DatasetCleaner:
        return DatasetCleaner(self.contract, self.keep, self.rules)

    def _repeated(self, raw_df: DataFrame) -> BloomFilter:
        keys = self.contract.keys
        key_counts_df = (
            self.contract.typed(raw_df).groupBy(*keys).agg(count("*").alias(KEY_COUNT))
        )
        return BloomFilter(
            self._values(raw_df, keys),
            key_counts_df.filter(col(KEY_COUNT) > 1).drop(KEY_COUNT),
        )

    def _orphaned(
        self, raw_df: DataFrame, parents: Parents | None
    ) -> list[BloomFilter]:
        typed_df = self.contract.typed(raw_df)
        return [
            BloomFilter(
                self._values(raw_df, [rule.column]),
                _find_orphan_keys(typed_df, rule, parents or {}),
            )
            for rule in get_parent_rules(self.rules)
        ]

    def _values(self, raw_df: DataFrame, columns: Sequence[str]) -> list[Column]:
        string_cols = {name for name, dtype in raw_df.dtypes if dtype == "string"}
        return [
            self.contract.value(name) if name in string_cols else col(name)
            for name in columns
        ]


def _find_orphan_keys(
    typed_df: DataFrame, rule: InParent, parents: Parents
) -> DataFrame:
    return anti_join(
        typed_df.select(rule.column).distinct(), parents[rule.parent], [rule.column]
    )
