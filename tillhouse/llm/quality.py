"""Quality filtering with weak supervision, using only built-in Spark functions.

Each labeling rule votes good or bad on a document, or abstains. No labels or rule weights are
needed: expectation-maximisation (EM) estimates each rule's vote distribution per class from the
agreement between rules (Dawid and Skene, 1979). Documents are classified by their posterior
probability of being good, so unlike in all-must-pass filtering, an unreliable rule can be outvoted.

The model is fitted on the full corpus, aggregated to a count per vote pattern. There are at most
``3 ** n_rules`` patterns, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.llm.support.corpus import SPACE, Corpus, split_words
from tillhouse.llm.support.staging import keep

GOOD, ABSTAIN, BAD = VOTES = (1, 0, -1)
MAX_RULES = 12
REPEAT_WINDOW = 8

# Prior vote distributions for each class. The prior is weighted as a fixed fraction of the corpus,
# so that mild outliers in an otherwise clean corpus aren't classified as bad.
_GOOD_VOTE_PRIOR = {GOOD: 0.85, ABSTAIN: 0.14, BAD: 0.01}
_BAD_VOTE_PRIOR = {GOOD: 0.5, ABSTAIN: 0.15, BAD: 0.35}
_PRIOR_WEIGHT = 0.005

VoteRates = Mapping[int, float]


@dataclass(frozen=True)
class LabelingRule:
    """Two SQL predicates on ``compute_text_statistics`` columns. Abstains if neither matches."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    LabelingRule(
        "symbols", bad="n_symbols > 0.25 * n_words", good="n_symbols < 0.05 * n_words"
    ),
    LabelingRule(
        "letters",
        bad="n_letters < 0.75 * word_chars",
        good="n_letters > 0.85 * word_chars",
    ),
    LabelingRule(
        "capitals",
        bad="n_capitals > 0.5 * n_letters",
        good="n_capitals < 0.15 * n_letters",
    ),
    LabelingRule(
        "real_words",
        bad="n_letterless_words > 0.2 * n_words",
        good="n_letterless_words < 0.1 * n_words",
    ),
    # Short words are a proxy for function words in most languages.
    LabelingRule(
        "function_words",
        bad="n_short_words < 0.05 * n_words",
        good="n_short_words > 0.12 * n_words",
    ),
    LabelingRule(
        "word_length",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        good="word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
    ),
    LabelingRule(
        "variety",
        bad="n_distinct_words < pow(n_words, 0.7)",
        good="n_distinct_words > pow(n_words, 0.8)",
    ),
    LabelingRule(
        "sentence_length",
        bad="n_words < 3 * n_sentences OR n_words > 100 * (n_sentences + 1)",
        good="n_words > 5 * n_sentences AND n_words < 50 * n_sentences",
    ),
    LabelingRule(
        "line_ends",
        bad="n_closed_lines < 0.25 * n_lines",
        good="n_closed_lines > 0.5 * n_lines",
    ),
    LabelingRule(
        "repeated_lines",
        bad="n_dup_lines > 0.3 * n_lines",
        good="n_dup_lines < 0.1 * n_lines",
    ),
    LabelingRule(
        "repeated_phrases",
        bad="n_repeat_words > 0.25 * n_words",
        good="n_repeat_words < 0.1 * n_words",
    ),
)

# Hard filter for documents that are too short to evaluate or too repetitive to keep.
UNUSABLE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's vote distribution per class."""

    good_share: float
    if_good: Sequence[VoteRates]
    if_bad: Sequence[VoteRates]

    @classmethod
    def fit(
        cls, votes_df: DataFrame, n_rules: int, max_iterations: int = 200
    ) -> LabelModel:
        """Fit the model to the ``votes`` array column using EM, without labels."""
        if not 0 < n_rules <= MAX_RULES:
            raise ValueError(f"between 1 and {MAX_RULES} rules can be weighed")
        counts = {
            tuple(votes): n for votes, n in votes_df.groupBy("votes").count().collect()
        }
        n_docs = sum(counts.values())
        pattern_freqs = {votes: counts[votes] / n_docs for votes in sorted(counts)}

        model = cls(0.5, [_GOOD_VOTE_PRIOR] * n_rules, [_BAD_VOTE_PRIOR] * n_rules)
        good_weights = dict.fromkeys(pattern_freqs, 0.0)
        for _ in range(max_iterations):
            prev_weights = good_weights
            good_weights = {
                votes: freq * model.posterior(votes)
                for votes, freq in pattern_freqs.items()
            }
            bad_weights = {
                votes: freq - good_weights[votes]
                for votes, freq in pattern_freqs.items()
            }
            model = cls(
                (sum(good_weights.values()) + _PRIOR_WEIGHT) / (1 + 2 * _PRIOR_WEIGHT),
                [
                    _estimate_vote_rates(good_weights, i, _GOOD_VOTE_PRIOR)
                    for i in range(n_rules)
                ],
                [
                    _estimate_vote_rates(bad_weights, i, _BAD_VOTE_PRIOR)
                    for i in range(n_rules)
                ],
            )
            if (
                sum(
                    abs(good_weights[votes] - prev_weights[votes])
                    for votes in pattern_freqs
                )
                < 1e-9
            ):
                break
        return model

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        accuracies = []
        for good_rates, bad_rates in zip(self.if_good, self.if_bad, strict=True):
            p_correct = (
                self.good_share * good_rates[GOOD]
                + (1 - self.good_share) * bad_rates[BAD]
            )
            p_incorrect = (
                self.good_share * good_rates[BAD]
                + (1 - self.good_share) * bad_rates[GOOD]
            )
            accuracies.append(p_correct / (p_correct + p_incorrect))
        return accuracies

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document is good, given its votes."""
        log_likelihood_ratio = sum(
            self._evidence(i, vote) for i, vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-self._prior_log_odds - log_likelihood_ratio))

    def posterior_of(self, votes: Column) -> Column:
        """Return ``posterior`` as a column expression."""
        log_odds = lit(self._prior_log_odds)
        for rule_idx in range(len(self.if_good)):
            log_odds += coalesce(
                *[
                    when(votes[rule_idx] == vote, self._evidence(rule_idx, vote))
                    for vote in VOTES
                ]
            )
        return 1 / (1 + exp(-log_odds))

    @property
    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule_idx: int, vote: int) -> float:
        return math.log(self.if_good[rule_idx][vote] / self.if_bad[rule_idx][vote])


def classify_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    min_probability: float = 0.5,
    unusable_condition: str = UNUSABLE_CONDITION,
) -> tuple[DataFrame, LabelModel]:
    """Classify each document and return the predictions with the fitted label model.

    Output columns: those of ``compute_text_statistics``, votes (one per rule), quality (the
    posterior), unusable, and kept (true if usable and quality is at least ``min_probability``).

    Null or empty texts have no words and are unusable. Identical texts get identical predictions.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the text that
    sorts last. Other columns are ignored, and empty input produces an empty result.
    """
    stats_df = keep(compute_text_statistics(docs))
    votes_df = stats_df.withColumn("votes", array(*[rule.vote() for rule in rules]))
    model = LabelModel.fit(votes_df, len(rules))
    predictions = votes_df.withColumns(
        {
            "quality": model.posterior_of(col("votes")),
            "unusable": expr(unusable_condition),
        }
    )
    passes_filter = ~col("unusable") & (col("quality") >= min_probability)
    return predictions.withColumn("kept", passes_filter), model


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the labeling rules over each full text, without a shuffle.

    Blank lines are ignored. ``n_repeat_words`` counts the words covered by an n-gram of length
    ``REPEAT_WINDOW`` that occurs more than once in the text, including its first occurrence.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = Corpus.of(docs).rows.select(
        "doc_id",
        "text",
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias(
            "lines"
        ),
    )
    tokenized_df = tokenized_df.withColumns(
        {
            "windows": _sliding_word_windows(words),
            "word_chars": length(array_join(words, "")),
            "spaced": concat_ws(" ", lit(""), words, lit("")),
            # Most text is lowercase, so stripping it first makes the character counts cheap.
            "unusual": regexp_replace(text, rf"[\p{{Ll}}{SPACE}]+", ""),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": col("word_chars"),
        "n_symbols": _count_matches("unusual", "[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
        "n_letters": col("word_chars") - _count_matches("unusual", r"[^\p{L}\p{M}]"),
        "n_capitals": _count_matches("unusual", r"\p{Lu}"),
        "n_distinct_words": size(array_distinct(words)),
        "n_letterless_words": _count_word_matches(r"[^\p{L} ]++"),
        "n_short_words": _count_word_matches(r"\p{L}{1,3}+"),
        "n_sentences": _count_matches("spaced", "[.!?] "),
        "n_lines": size(lines),
        "n_closed_lines": size(F.filter(lines, _has_terminal_punctuation)),
    }
    return tokenized_df.select(
        "doc_id", *[n.cast("long").alias(name) for name, n in counts.items()]
    )


def _estimate_vote_rates(
    weights: Mapping[tuple, float], rule_idx: int, prior: VoteRates
) -> VoteRates:
    totals = {vote: _PRIOR_WEIGHT * rate for vote, rate in prior.items()}
    for votes, weight in weights.items():
        totals[votes[rule_idx]] += weight
    return {vote: total / sum(totals.values()) for vote, total in totals.items()}


def _count_matches(column: str, pattern: str) -> Column:
    return regexp_count(column, lit(pattern))


def _count_word_matches(pattern: str) -> Column:
    return _count_matches("spaced", f" {pattern}(?= )")


def _has_terminal_punctuation(line: Column) -> Column:
    last_char = substring(rtrim(line, lit(" \t\r")), -1, 1)
    return last_char.isin(*".!?:\"')”»。")


def _sliding_word_windows(words: Column) -> Column:
    n_windows = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    return transform(
        F.slice(words, 1, n_windows),
        lambda _, start: array_join(F.slice(words, start + 1, REPEAT_WINDOW), " "),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count words in duplicate windows, skipping the sort in the common case of no duplicates."""

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            prev_entry = get(sorted_windows, idx - 1)
            next_entry = get(sorted_windows, idx + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        def accumulate_coverage(acc: Column, start: Column) -> Column:
            end = start + REPEAT_WINDOW
            n_words = acc["n_words"] + end - greatest(start, acc["end"])
            return struct(n_words.alias("n_words"), end.alias("end"))

        starts = sort_array(F.filter(sorted_windows, is_duplicate)["start"])
        initial_acc = struct(lit(0).alias("n_words"), lit(0).alias("end"))
        return aggregate(starts, initial_acc, accumulate_coverage)["n_words"]

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    # Wrap the sorted windows in a single-element array so that the sort is evaluated only once.
    return when(all_distinct, 0).otherwise(
        transform(array(sort_array(indexed)), count_covered_words)[0]
    )
