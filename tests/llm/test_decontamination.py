"""Test decontamination against a brute-force sliding-window comparison on synthetic data."""

import re
import string
from itertools import combinations
from random import Random

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm.decontamination import (
    SpacedSeedConfig,
    find_benchmark_overlaps,
    flag_contamination,
)


def tokens(text):
    return split_words(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
    )


def expected_overlap_positions(doc_tokens, item_tokens):
    covered = set()
    for doc_start in range(len(doc_tokens) - 12):
        for item_start in range(len(item_tokens) - 12):
            matches = [
                doc_start + n
                for n in range(13)
                if doc_tokens[doc_start + n] == item_tokens[item_start + n]
            ]
            if len(matches) >= 11:
                covered.update(range(matches[0], matches[-1] + 1))
    return covered


def make_benchmark_df(spark, items):
    df = make_df(spark, "item_id long, text string", items)
    return df.selectExpr("*", "0 AS seed", "0 AS doc_id")


@pytest.mark.usefixtures("as_if_large")
def test_overlaps_match_sliding_window_reference(spark, make_docs):
    rng = Random(10)
    items = [generate_words(rng, length) for length in (13, 14, 25, 40)]
    passages = [
        apply_random_edits(rng, rng.choice(items), rng.randrange(9)) for _ in range(120)
    ]
    texts = {
        n: " ".join(
            generate_words(rng, rng.randrange(3) * 7)
            + passage
            + generate_words(rng, n % 3 * 5)
        )
        for n, passage in enumerate(
            [*passages, items[0] + items[3], items[0][:12], items[0][1:]]
        )
    } | EDGE_CASE_TEXTS
    expected = []
    for doc_id in sorted(texts):
        overlaps = [
            expected_overlap_positions(tokens(texts[doc_id]), item) for item in items
        ]
        item_ids = [n for n, covered in enumerate(overlaps) if covered]
        expected.append((doc_id, bool(item_ids), len(set().union(*overlaps)), item_ids))
    assert 30 < sum(row[1] for row in expected) < 110

    benchmark = make_benchmark_df(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    assert (
        collect_sorted_rows(flag_contamination(make_docs(texts), benchmark)) == expected
    )


def test_matches_with_two_substitutions_but_not_three(spark):
    item = [f"t{pos}" for pos in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if n in positions else item[n] for n in range(13))
        for positions in substitutions
    ]
    docs = documents(spark, dict(enumerate(texts)))
    overlaps = find_benchmark_overlaps(
        docs, make_benchmark_df(spark, [(1, " ".join(item))])
    ).collect()
    assert {substitutions[row.doc_id] for row in overlaps} == set(
        combinations(range(13), 2)
    )


@pytest.mark.parametrize(
    ("seeds", "allowed"),
    [
        (SpacedSeedConfig(), [0, 0, 0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 2]),
        (SpacedSeedConfig(8, 3, ("11",)), [0, 0, 1, 1, 1, 2, 2, 3]),
    ],
)
def test_allowed_substitutions_scale_with_item_length(spark, seeds, allowed):
    # The items and their corrupted copies are synthetic.
    items, cases = [], []
    for length, max_substitutions in enumerate(allowed, 1):
        item = [f"i{length}t{pos}" for pos in range(length)]
        items.append((length, " ".join(item)))
        cases += [(item[1:], (False, 0, [])), (item[:-1], (False, 0, []))]
        for n_substitutions in range(max_substitutions + 2):
            for matches in combinations(range(length), length - n_substitutions):
                variant = [item[n] if n in matches else "x" for n in range(length)]
                is_contaminated = n_substitutions <= max_substitutions
                flags = (
                    (True, matches[-1] - matches[0] + 1, [length])
                    if is_contaminated
                    else (False, 0, [])
                )
                cases += [(variant, flags), (["y"] * 9 + variant + ["y"] * 15, flags)]

    docs = documents(spark, {n: " ".join(words) for n, (words, _) in enumerate(cases)})
    actual = flag_contamination(docs, make_benchmark_df(spark, items), seeds)
    assert collect_sorted_rows(actual) == [
        (n, *flags) for n, (_, flags) in enumerate(cases)
    ]


def test_handles_case_punctuation_short_items_and_dirty_benchmark_rows(spark):
    # The question and its variants are synthetic.
    question = "Which of the élan rivers runs north of the old mill"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, "yes"),
        (None, "a b c d e f g h"),
    ]
    texts = {
        1: 'Quiz:\n"WHICH of the ÉLAN rivers, runs north-of the old mill?" Answer: yes',
        2: question.replace("mill", "well"),
        3: "z a b c d e f g h",
        4: question.replace("old mill", "new well"),
    }
    assert collect_sorted_rows(
        flag_contamination(documents(spark, texts), make_benchmark_df(spark, items))
    ) == [
        (1, True, 12, [1, 3]),
        (2, True, 10, [1]),
        (3, True, 8, []),
        (4, False, 0, []),
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        SpacedSeedConfig(masks=("11110111",))


def test_handles_empty_corpus_or_benchmark(spark, no_docs):
    assert (
        flag_contamination(
            no_docs, make_benchmark_df(spark, [(1, "a " * 20)])
        ).collect()
        == []
    )
    flags = flag_contamination(
        documents(spark, {1: "a " * 20, 2: None}), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(flags) == [(1, False, 0, []), (2, False, 0, [])]
