"""Test substring deduplication against a brute-force reference on synthetic text."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.substring_dedup import (
    factorize,
    find_long_factors,
    remove_repeated_passages,
)


def expected_deduplicated_words(texts, window_size):
    seen, words_by_doc = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        words_by_doc[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return words_by_doc


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    long_text = generate_words(rng, 3000)
    passage = generate_words(rng, 55)
    word_lists = [
        long_text,
        ["echo"] * 900,
        ["ping", "pong"] * 300,
        generate_words(rng, 2000, vocabulary=3),
        *[apply_random_edits(rng, long_text, 40) for _ in range(4)],
        *[
            long_text[start : start + length]
            for start in (236, 237, 255)
            for length in (19, 20, 21)
        ],
        *[
            generate_words(rng, rng.randrange(600)) + passage + generate_words(rng, 9)
            for _ in range(30)
        ],
        *[passage] * 20,
    ]
    rng.shuffle(word_lists)
    generated_texts = [
        "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in words)
        for words in word_lists
    ]
    return {**EDGE_CASE_TEXTS, **dict(enumerate(generated_texts))}


@pytest.mark.usefixtures("many_buckets", "as_if_large")
def test_removes_exactly_the_words_in_duplicate_windows(make_docs, texts):
    cleaned_rows = remove_repeated_passages(make_docs(texts)).collect()
    assert len(cleaned_rows) == len(texts)
    assert {
        row.doc_id: split_words(row.text) for row in cleaned_rows
    } == expected_deduplicated_words(texts, 20)
    for row in cleaned_rows:
        assert (
            row.n_words
            == len(split_words(texts[row.doc_id]))
            == len(split_words(row.text)) + row.n_removed
        )
        assert row.n_removed or row.text == (texts[row.doc_id] or "")


def test_every_factor_references_an_earlier_occurrence(spark, texts):
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    factors = collect_sorted_rows(
        find_long_factors(documents(spark, texts), min_words=7)
    )
    assert len(factors) > 100
    for doc_id, start, length, source_id, source_start in factors:
        assert length >= 7 and (source_id, source_start) < (doc_id, start)
        assert (
            words_by_doc[doc_id][start:][:length]
            == words_by_doc[source_id][source_start:][:length]
        )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = {1: "a b c", 2: " x\n\na  b\tc y\r\nz ", 3: "w\na b c\n", 4: "a b c"}
    cleaned_df = remove_repeated_passages(documents(spark, texts), min_words=3)
    assert collect_sorted_rows(
        cleaned_df.selectExpr("doc_id", "text", "spans.start", "spans.length")
    ) == [
        (1, "a b c", [], []),
        (2, " x\n\ny\r\nz ", [1], [3]),
        (3, "w", [1], [3]),
        (4, "", [0], [3]),
    ]


def test_finds_duplicate_spanning_factor_boundary():
    text = b" a b c d  c d e  a b c d e "
    assert list(factorize(text, 16, 3)) == [(0, 4, 0), (2, 3, 9)]


@given(
    st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=40),
    st.integers(1, 6),
)
def test_factors_are_greedy_and_cover_all_duplicates(words, window_size):
    def get_longest_match_length(start):
        match_lengths = (
            length
            for source in range(start)
            for length in range(len(words) - start + 1)
            if words[source : source + length] == words[start : start + length]
        )
        return max(match_lengths, default=0)

    factors = list(factorize(f" {' '.join(words)} ".encode(), 0, window_size))
    assert all(
        length == get_longest_match_length(start) for start, length, _ in factors
    )
    covered = {
        start + offset for start, length, _ in factors for offset in range(length)
    }
    remaining_words = [word for pos, word in enumerate(words) if pos not in covered]
    assert (
        remaining_words
        == expected_deduplicated_words({0: " ".join(words)}, window_size)[0]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
