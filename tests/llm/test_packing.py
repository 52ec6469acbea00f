"""Test packing for exact round trips of synthetic text and efficiency against sequential best fit."""

from bisect import bisect_left, insort
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, generate_words
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from tillhouse.llm.support.tokenizer import resolve_tokenizer_path

TOKENIZER = resolve_tokenizer_path("byte_bpe_50k.json")


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_contiguous_placements(placements, capacity):
    """Check (sequence_id, offset, length) placements are contiguous and fit; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packed_documents_round_trip(make_docs):
    rng = Random(12)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {
        **EDGE_CASE_TEXTS,
        **{n: " ".join(generate_words(rng, n)) for n in range(30)},
    }
    texts |= {100 + n: " a" * n for n in (14, 15, 16, 31)}
    packed = pack_documents(make_docs(texts), TOKENIZER, 2, 16)
    pieces = packed.orderBy("doc_id", "piece").collect()
    assert_contiguous_placements(
        [(p.sequence_id, p.offset, p.length) for p in pieces], 16
    )

    sequences = {s.sequence_id: s.ids for s in assemble_sequences(packed).collect()}
    restored = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id])
        assert piece.length == 16 or piece.piece == 0
        token_ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        restored[piece.doc_id] += token_ids[piece.offset :][: piece.length].tolist()
    assert restored == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 1024),
        lambda rng: min(int(rng.lognormvariate(5.7, 0.7)) + 1, 1024),
        lambda rng: rng.choice([1] * 200 + [600]),
        lambda rng: 300,
        lambda rng: rng.randint(5, 70),
    ],
    ids=["uniform", "natural", "mostly empty", "all equal", "all short"],
)
def test_packing_efficiency_matches_sequential_best_fit(spark, draw):
    rng = Random(13)
    lengths = [draw(rng) for _ in range(4000)]
    placements = pack_best_fit(
        make_df(spark, "id int, length int", list(enumerate(lengths))), ["id"], 1024
    )
    rows = collect_sorted_rows(placements)
    assert [row[0] for row in rows] == list(range(len(lengths)))
    n_sequences = assert_contiguous_placements(
        [(*placement, lengths[n]) for n, *placement in rows], 1024
    )
    assert n_sequences <= 1.005 * sequential_best_fit(lengths, 1024)


def test_picks_smallest_fitting_gap_and_breaks_ties_by_rank(spark):
    pieces = make_df(spark, "id int, length int", list(enumerate([6, 8, 7, 3, 3, 2])))
    expected = [(0, 2, 0), (1, 0, 0), (2, 1, 0), (3, 1, 7), (4, 2, 6), (5, 0, 8)]
    for n_partitions in (1, 4):
        rows = collect_sorted_rows(
            pack_best_fit(pieces.repartition(n_partitions), ["id"], 10)
        )
        assert [
            (n, 2 - sequence_id, offset) for n, sequence_id, offset in rows
        ] == expected


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_best_fit(make_df(spark, "id int, length int", [(1, 11)]), ["id"], 10)


def test_handles_empty_input(no_docs):
    assert pack_documents(no_docs, TOKENIZER, 2, 16).collect() == []
