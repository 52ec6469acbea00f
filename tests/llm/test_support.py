"""Test the helpers shared by the LLM operators, using synthetic text."""

from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc
from tokenizers import Tokenizer, models

from tests.llm.samples import EDGE_CASE_TEXTS, split_words
from tests.support import collect_sorted_rows
from tillhouse.llm.support import arrays, parcels, repeats, tokenizer
from tillhouse.llm.support.parcels import BlockShuffle, RoutedRecords
from tillhouse.llm.support.staging import staging, with_prefix_sum
from tillhouse.llm.support.words import Words

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r.,'aZs1é\u0301\u00a0\u2003\u3000\x85\x1c\x00",
    "'ll",
    "<|endoftext|>",
    "x" * 45,
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(), min_size=1)


@given(TEXTS)
def test_words_map_one_to_one_to_fingerprints(texts):
    words = Words.of(pa.array(["skipped", *texts]).slice(1))
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    keys = words.fingerprints().tolist()
    assert (
        len(set(keys))
        == len(set(expected))
        == len(set(zip(keys, expected, strict=True)))
    )


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)))
def test_fingerprint_sort_is_stable_even_for_close_values(keys):
    order, sorted_keys = arrays.sort_fingerprints(np.array(keys, np.int64))
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert sorted_keys.tolist() == sorted(keys)


def test_stream_duplicates_yields_all_but_first_occurrence_for_unordered_input(
    monkeypatch,
):
    monkeypatch.setattr(parcels, "BUCKET_RECORDS", 10)
    rng = np.random.default_rng(1)
    occurrences = np.stack([rng.integers(0, 30, 500), rng.permutation(500)])
    duplicate_batches = list(
        repeats.stream_duplicates(np.array_split(occurrences, 50, axis=1))
    )
    later, earlier = (np.hstack(side) for side in zip(*duplicate_batches, strict=True))
    first_positions = {occurrences[1, occurrences[0] == key].min() for key in range(30)}
    assert len(duplicate_batches) > 10 and sorted(later[1]) == sorted(
        set(range(500)) - first_positions
    )
    assert (earlier[0] == later[0]).all() and (earlier[1] < later[1]).all()


@pytest.mark.parametrize("bits", [0, 3, 12, 23])
def test_block_shuffle_colocates_equal_keys_for_any_number_of_rounds(
    spark, monkeypatch, bits
):
    # The size estimate below is inflated, so a few tasks can handle all the nearly empty buckets.
    monkeypatch.setattr(parcels, "_MAX_BUCKETS_PER_TASK", 1 << bits)

    def route_records(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield RoutedRecords(0, arrays.hash64(ids % 50), np.stack([ids % 50, -ids]))

    def sum_by_key(blocks):
        sums = Counter()
        for block in blocks:
            for key, value in block.open().T.tolist():
                sums[key] += value
        yield pa.record_batch({"key": list(sums), "total": list(sums.values())})

    estimated_records = parcels.BUCKET_RECORDS * ((1 << bits) - 1)
    shuffle = BlockShuffle.send(
        spark.range(1000, numPartitions=3), route_records, estimated_records
    )
    totals_df = shuffle.resend(lambda blocks: blocks).receive(
        sum_by_key, "key long, total long"
    )
    assert shuffle.bits == bits
    assert collect_sorted_rows(totals_df) == [
        (key, -sum(range(key, 1000, 50))) for key in range(50)
    ]


@pytest.mark.parametrize("random_bytes", [0, 6, 8, 100])
@pytest.mark.parametrize("n_records", [1, 5, 3000])
def test_packed_records_round_trip_for_any_uncompressed_byte_count(
    random_bytes, n_records
):
    ids = np.arange(n_records)
    fields = np.stack([arrays.hash64(ids), -ids, ids // 1000])
    batches = parcels._pack(
        [RoutedRecords(0, fields[0], fields, random_bytes)], bits=3, origin=0
    )
    blocks = list(parcels.iter_blocks(batches))
    unpacked = np.hstack([block.open() for block in blocks])
    assert len({block.bucket for block in blocks}) == len(blocks)
    assert sorted(unpacked.T.tolist()) == sorted(fields.T.tolist())


@pytest.mark.usefixtures("as_if_large")
def test_prefix_sum_spans_partitions_and_staged_tables_are_deleted_on_exit(spark):
    with staging(spark, "test") as store:
        totals_df = with_prefix_sum(
            spark.range(200), [desc("id")], col("id"), "sum", store
        )
        expected = zip(
            range(199, -1, -1), accumulate(range(199, 0, -1), initial=0), strict=True
        )
        assert collect_sorted_rows(totals_df) == sorted(expected)
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        totals_df.count()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_segment_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "_SLOTS", 64)
    monkeypatch.setattr(tokenizer, "_REMEMBERED_IDS", 500)
    ref_tokenizer = Tokenizer.from_file(tokenizer.resolve_tokenizer_path(name))
    encoder = tokenizer.Encoder(ref_tokenizer)
    assert len(encoder.segment(pa.array(["cut in three"])).starts) == 3

    @settings(max_examples=300, deadline=None)
    @given(TEXTS | st.just([text or "" for text in EDGE_CASE_TEXTS.values()]))
    def assert_ids_match(texts):
        offsets, ids = encoder.encode(pa.array(texts), end_id=2)
        expected = [
            [*ref_tokenizer.encode(text, add_special_tokens=False).ids, 2]
            for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match()


def test_skips_segmentation_when_tokenizer_merges_across_spaces():
    vocabulary = {"a": 0, " ": 1, "a ": 2}
    encoder = tokenizer.Encoder(Tokenizer(models.BPE(vocabulary, [("a", " ")])))
    assert encoder.encode(pa.array(["a a"]))[1].tolist() == [2, 0]


FINGERPRINTS = st.lists(
    st.integers(-(2**63), 2**63 - 1) | st.integers(-20, 20), max_size=40
)


@given(FINGERPRINTS)
def test_values_are_summed_by_fingerprint(keys):
    values = np.arange(2 * len(keys)).reshape(2, len(keys))
    first_indices, sums = arrays.sum_by_fingerprint(np.array(keys, np.int64), values)
    distinct_keys = sorted(set(keys))
    assert first_indices.tolist() == [keys.index(key) for key in distinct_keys]
    assert sums.T.tolist() == [
        values[:, np.equal(keys, key)].sum(1).tolist() for key in distinct_keys
    ]


@given(FINGERPRINTS.filter(bool), FINGERPRINTS)
def test_fingerprint_index_lookup_is_exact_for_any_key_distribution(
    indexed_keys, other_keys
):
    keys = sorted(set(indexed_keys))
    lookup_keys = [*other_keys, *indexed_keys]
    match_positions, index_positions = arrays.FingerprintIndex(np.array(keys)).find(
        np.array(lookup_keys)
    )
    expected = [
        (pos, keys.index(key)) for pos, key in enumerate(lookup_keys) if key in keys
    ]
    assert list(zip(match_positions, index_positions, strict=True)) == expected
