"""Substring deduplication using relative Lempel-Ziv parsing.

Documents are split into blocks, and each block can serve as reference text for any later block.

1. Index every ``min_words``-word n-gram of every block, partitioned by fingerprint. For each
   block, the index identifies earlier blocks that together contain all of its long factors, so
   parsing against those few blocks is equivalent to parsing against the whole corpus.
2. Greedily factorize the block against its reference blocks and its own prefix.
3. A duplicate can cross the end of a greedy factor, so resume parsing just far enough before
   each factor boundary to detect it.
4. Merge the factors of at least ``min_words`` words into the spans to remove.

Fingerprints are only used to select references. Factors are matched on the actual words.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct
from pyspark.sql.types import StructType

from tillhouse.llm.support.arrays import (
    hash64,
    hash_pair,
    is_run_start,
    concat_ranges,
    sort_fingerprints,
)
from tillhouse.llm.support.corpus import Corpus, disable_broadcast
from tillhouse.llm.support.parcels import (
    OutgoingRecords,
    ShuffleBlock,
    BlockShuffle,
    RoutedRecords,
    coalesce_matrices,
    unpack_blocks_of_kind,
)
from tillhouse.llm.support.repeats import (
    Duplicates,
    split_first_occurrences,
    stream_duplicates,
)
from tillhouse.llm.support.staging import keep, staging
from tillhouse.llm.support.words import Words, iter_text_chunks, get_utf8_buffers

# Number of n-gram start positions per block. Blocks overlap so that each n-gram fits in its block.
# Each n-gram needs at most one reference block, so this also bounds the input size of one parse.
BLOCK_WORDS = 256

_SEQUENCES, _REFERENCES = range(2)
_REFERENCE_COLUMNS = ("doc_id", "block", "source_doc_id", "source_block")
_FACTOR_COLUMNS = ("doc_id", "start", "length", "source_doc_id", "source_start")
_REMOVAL_SCHEMA = (
    "n_words long, n_removed long, spans array<struct<start: long, length: long>>"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def find_long_factors(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Return factors of at least ``min_words`` words, each with the location of an earlier match.

    Output columns: doc_id, start, length, source_doc_id, source_start (zero-based, in words).
    Earlier means a smaller id, or a smaller offset in the same document. Factors may overlap. The
    words they cover are deterministic, but the choice among several earlier matches is not.
    """
    return _find_long_factors(Corpus.of(docs), min_words)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that duplicate earlier text.

    Output columns: doc_id, text, n_words, n_removed, and spans (start and length, in words).
    Duplicates are detected on the original input and may overlap their source. Whitespace in the
    remaining text is preserved.

    Nothing is removed from null, empty or short texts. Among identical texts, the one with the
    smallest id is the original. Rows with a null id are dropped, and the rest are deduplicated by
    id, keeping the text that sorts last. Other columns are dropped unless listed in ``carry``.
    Empty input produces an empty result.
    """
    corpus = Corpus.of(docs, carry)
    factors = (
        _find_long_factors(corpus, min_words)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "length"))).alias("factors"))
    )
    schema = StructType([*corpus.rows.schema, *StructType.fromDDL(_REMOVAL_SCHEMA)])
    with_factors = corpus.rows.join(disable_broadcast(factors), "doc_id", "left")
    return with_factors.mapInArrow(_remove_spans, schema)


def factorize(
    text: bytes, start_offset: int, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily factorize the words of ``text`` from ``start_offset`` against earlier occurrences.

    Words must be enclosed by single spaces, the first at ``start_offset``. Yields (first word
    index, word count, source byte offset) for each factor of at least ``min_words`` words.
    """
    space_offsets = list(
        accumulate(
            (len(word) + 1 for word in text[start_offset:].split()),
            initial=start_offset,
        )
    )
    n_words = len(space_offsets) - 1
    half_window = min_words // 2

    def find_match(start: int, end: int, after: int = -1) -> int:
        return text.find(
            text[space_offsets[start] : space_offsets[end] + 1],
            after + 1,
            space_offsets[end],
        )

    def has_mismatch(start: int, source_offset: int, end: int) -> bool:
        return not text.startswith(
            text[space_offsets[start] : space_offsets[end] + 1], source_offset
        )

    start = 0
    while (end := start + min_words) <= n_words:
        if find_match(start + half_window, end) < 0:
            # Any long factor starting here or in the next ``half_window`` words would contain this suffix.
            start += half_window + 1
        elif (match_offset := find_match(start, end)) < 0:
            start += 1
        else:
            while match_offset >= 0:
                source_offset = match_offset
                mismatch_key = partial(has_mismatch, start, source_offset)
                end = bisect_left(range(n_words + 1), True, end, key=mismatch_key) - 1
                match_offset = (
                    find_match(start, end + 1, source_offset) if end < n_words else -1
                )
            yield start, end - start, source_offset
            start = end - min_words + 1


def _find_long_factors(corpus: Corpus, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    blocks = corpus.rows.mapInArrow(
        partial(_split_into_blocks, min_words),
        "source_doc_id long, source_block long, words binary",
    )
    with staging(corpus.rows.sparkSession, "factors") as materialize:
        sources = sort_array(
            collect_list(struct("source_doc_id", "source_block", "words"))
        )
        return keep(
            disable_broadcast(materialize(_find_block_references(corpus, min_words)))
            .join(blocks, ["source_doc_id", "source_block"])
            .groupBy("doc_id", "block")
            .agg(sources.alias("sources"))
            .mapInArrow(
                partial(_factorize_batches, min_words),
                _long_columns_schema(_FACTOR_COLUMNS),
            )
        )


def _find_block_references(corpus: Corpus, min_words: int) -> DataFrame:
    """Pair each block that has a long factor with itself and with its reference blocks."""
    sorted_docs = corpus.rows.sortWithinPartitions("doc_id")
    index = BlockShuffle.send(
        sorted_docs, partial(_index_blocks, min_words), corpus.estimated_words
    )
    return index.resend(_resolve_references).receive(
        _deduplicate_references, _long_columns_schema(_REFERENCE_COLUMNS)
    )


def _index_blocks(min_words: int, batches: Iterator[pa.RecordBatch]) -> OutgoingRecords:
    """Index n-grams, resolving duplicates within each batch to reduce skew from common passages."""
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        ngram_counts = np.maximum(words.counts - min_words + 1, 0)
        keys = words.sequence_fingerprints(
            concat_ranges(words.offsets[:-1], ngram_counts), min_words
        )
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), ngram_counts)
        block_ids = concat_ranges(0, ngram_counts) // BLOCK_WORDS
        first_occurrences, duplicates = split_first_occurrences(
            np.stack([keys, doc_ids, block_ids])
        )
        yield RoutedRecords(_SEQUENCES, first_occurrences[0], first_occurrences)
        yield _build_block_pairs(duplicates)


def _resolve_references(shuffle_blocks: Iterator[ShuffleBlock]) -> OutgoingRecords:
    resolved: list[ShuffleBlock] = []
    yield from map(
        _build_block_pairs,
        stream_duplicates(unpack_blocks_of_kind(shuffle_blocks, _SEQUENCES, resolved)),
    )
    yield from resolved


def _build_block_pairs(duplicates: Duplicates) -> RoutedRecords:
    pairs = _deduplicate_pairs(
        np.vstack([duplicates.later[1:], duplicates.earlier[1:]])
    )
    return RoutedRecords(_REFERENCES, hash_pair(hash64(pairs[0]), pairs[1]), pairs)


def _deduplicate_references(
    shuffle_blocks: Iterator[ShuffleBlock],
) -> Iterator[pa.RecordBatch]:
    pairs = np.empty((4, 0), np.int64)
    for batch in coalesce_matrices(block.open() for block in shuffle_blocks):
        pairs = _deduplicate_pairs(np.hstack([pairs, batch]))
    pairs = np.unique(np.hstack([pairs, pairs[[0, 1, 0, 1]]]), axis=1)
    yield pa.record_batch(list(pairs), names=_REFERENCE_COLUMNS)


def _deduplicate_pairs(pairs: np.ndarray) -> np.ndarray:
    order, _ = sort_fingerprints(
        hash_pair(hash64(pairs[0]) + pairs[1], hash64(pairs[2]) + pairs[3])
    )
    pairs = pairs.take(order, axis=1)
    return pairs.compress(is_run_start(*pairs), axis=1)


def _split_into_blocks(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        block_counts = (
            np.maximum(words.counts - min_words + BLOCK_WORDS, 0) // BLOCK_WORDS
        )
        block_ids = concat_ranges(0, block_counts)
        first_word_idx = (
            np.repeat(words.offsets[:-1], block_counts) + block_ids * BLOCK_WORDS
        )
        text_ends = np.repeat(words.offsets[1:], block_counts)
        last_word_idx = (
            np.minimum(first_word_idx + BLOCK_WORDS + min_words - 1, text_ends) - 1
        )
        data = words.data.tobytes()
        texts = [
            data[span]
            for span in map(
                slice, words.starts[first_word_idx], words.ends[last_word_idx]
            )
        ]
        yield pa.record_batch(
            {
                "source_doc_id": np.repeat(chunk["doc_id"].to_numpy(), block_counts),
                "source_block": block_ids,
                "words": pa.array(texts, pa.binary()),
            }
        )


def _factorize_batches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        factors = [
            factor
            for sources in batch["sources"]
            for factor in _factorize_last_block(sources.as_py(), min_words)
        ]
        columns = np.array(factors, np.int64).reshape(-1, len(_FACTOR_COLUMNS)).T
        yield pa.record_batch(list(columns), names=_FACTOR_COLUMNS)


def _factorize_last_block(
    blocks: list[dict], min_words: int
) -> Iterator[tuple[int, ...]]:
    """Factorize the last block. Blocks are separated by two spaces so factors can't span them."""
    parts = [b" %b " % b" ".join(block["words"].split()) for block in blocks]
    block_offsets = list(accumulate(map(len, parts[:-1]), initial=0))
    text = b"".join(parts)

    def locate_word(block_idx: int, word_idx: int) -> tuple[int, int]:
        return (
            blocks[block_idx]["source_doc_id"],
            blocks[block_idx]["source_block"] * BLOCK_WORDS + word_idx,
        )

    for start, length, source_offset in factorize(text, block_offsets[-1], min_words):
        block_idx = bisect_right(block_offsets, source_offset) - 1
        yield *locate_word(-1, start), length, *locate_word(
            block_idx, text.count(b" ", block_offsets[block_idx], source_offset)
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        _, text_offsets = get_utf8_buffers(chunk["text"])
        spans = [_merged(factors or []) for factors in chunk["factors"].to_pylist()]
        texts = [
            _remove_spans_from_text(words, text_offsets, i, doc_spans)
            for i, doc_spans in enumerate(spans)
        ]
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in chunk.column_names[:-1]},
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "n_removed": [
                    sum(length for _, length in doc_spans) for doc_spans in spans
                ],
                "spans": pa.array(spans, _SPANS_TYPE),
            }
        )


def _merged(factors: list[dict]) -> list[tuple[int, int]]:
    """Merge sorted factors that overlap or are adjacent into (start, length) spans."""
    spans: list[list[int]] = []
    for factor in factors:
        start, end = factor["start"], factor["start"] + factor["length"]
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return [(start, end - start) for start, end in spans]


def _remove_spans_from_text(
    words: Words, text_offsets: np.ndarray, row_idx: int, spans: list[tuple[int, int]]
) -> bytes:
    """Remove each span and its trailing whitespace, plus its leading whitespace if it ends the text."""
    parts, position = [], text_offsets[row_idx]
    for start, length in spans:
        first_word_idx = words.offsets[row_idx] + start
        parts.append(words.data[position : words.starts[first_word_idx]])
        if first_word_idx + length == words.offsets[row_idx + 1]:
            return b"".join(parts).rstrip()
        position = words.starts[first_word_idx + length]
    return b"".join([*parts, words.data[position : text_offsets[row_idx + 1]]])


def _long_columns_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} long" for name in names)
