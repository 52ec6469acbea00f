"""Test the Jaccard join against a brute-force all-pairs comparison on synthetic text."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    split_lowercase_words,
    generate_words,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import jaccard_join
from tillhouse.llm.jaccard_join import find_near_duplicate_components, find_similar_sets
from tillhouse.llm.support.arrays import lengths_to_offsets
from tillhouse.llm.support.skip_index import SkipIndex


def get_shingles(text):
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def is_similar(left, right, threshold_pct=80):
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


def find_similar_pairs(sets):
    return [
        (a, b) for a, b in combinations(sorted(sets), 2) if is_similar(sets[a], sets[b])
    ]


def build_skip_index(sets):
    sizes = np.array([len(items) for items in sets])
    return SkipIndex(
        sizes,
        lengths_to_offsets(sizes),
        np.array([item for items in sets for item in items]),
    )


@pytest.fixture(scope="module")
def texts():
    rng = Random(2)
    light_edit_base, heavy_edit_base, chain, footer = (
        generate_words(rng, n, 10**6) for n in (200, 200, 400, 90)
    )
    unique_words = [f"u{i}" for i in range(40)]
    word_lists = [
        *[apply_random_edits(rng, light_edit_base, 1) for _ in range(40)],
        *[apply_random_edits(rng, heavy_edit_base, 4) for _ in range(60)],
        *[chain[start : start + 100] for start in range(0, 300, 8)],
        *[generate_words(rng, rng.randrange(40)) + footer for _ in range(50)],
        *[light_edit_base] * 30,
        [word.upper() for word in light_edit_base],
        *[unique_words[:length] for length in (3, 3, 4, 5, 12, 14, 23, 28)],
        ["echo"] * 5,
        ["echo"] * 3000,
    ]
    rng.shuffle(word_lists)
    return {
        **EDGE_CASE_TEXTS,
        **{doc_id: " ".join(words) for doc_id, words in enumerate(word_lists)},
    }


@pytest.mark.usefixtures("many_buckets", "as_if_large")
@pytest.mark.parametrize("part_shingles", [1500, 250_000])
def test_connected_components_match_all_pairs_reference(
    make_docs, texts, monkeypatch, part_shingles
):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", part_shingles)
    sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in sets}
    for left, right in find_similar_pairs(sets):
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sorted(sets)
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicate_components(make_docs(texts)).drop("set_id")
        )
        == expected
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 3000)
    min_ids = {
        get_shingles(texts[doc_id]): doc_id for doc_id in sorted(texts, reverse=True)
    }
    edges, members = find_similar_sets(documents(spark, texts))
    assert collect_sorted_rows(edges) == find_similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_ids.items()}
    )
    assert dict(collect_sorted_rows(members.select("doc_id", "set_id"))) == {
        doc_id: min_ids[get_shingles(text)] if get_shingles(text) else doc_id
        for doc_id, text in texts.items()
    }


@given(
    st.lists(st.sets(st.integers(0, 24), max_size=7), min_size=1, max_size=25),
    st.sampled_from([1, 50, 80, 93, 100]),
)
def test_probed_and_derived_matches_are_exact(omissions, threshold_pct):
    sets = [set(range(25)) - omitted for omitted in omissions]
    actual = dict(
        build_skip_index(sets).answers(threshold_pct, np.ones(len(sets), bool))
    )
    assert {set_id: matches.tolist() for set_id, matches in actual.items()} == {
        set_id: [
            n
            for n, other in enumerate(sets)
            if n != set_id and is_similar(query, other, threshold_pct)
        ]
        for set_id, query in enumerate(sets)
    }


def test_cluster_of_similar_sets_probes_index_once(monkeypatch):
    index = build_skip_index([set(range(100)) - {omitted} for omitted in range(50)])
    probes = []
    probe = index.candidates
    monkeypatch.setattr(
        index, "candidates", lambda *args: probes.append(args) or probe(*args)
    )
    assert [len(matches) for _, matches in index.answers(80, np.ones(50, bool))] == [
        49
    ] * 50
    assert len(probes) == 1


def test_position_filter_skips_late_index_entries():
    sets = [{*range(8), 100 + i, 200 + i} for i in range(30)]
    assert build_skip_index(sets).candidates(0, 80).tolist() == [0]


def test_handles_empty_input_and_no_similar_pairs(spark, no_docs):
    assert find_near_duplicate_components(no_docs).collect() == []
    singletons = find_near_duplicate_components(
        documents(spark, {1: "a", 2: None, 3: None})
    )
    assert collect_sorted_rows(singletons.select("component_id")) == [(1,), (2,), (3,)]
