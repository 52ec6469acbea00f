"""A distributed Katz backoff language model.

Training counts every n-gram in the corpus, applies Good-Turing discounting to low counts, and gives
each context the backoff weight that makes its probabilities sum to one. The result is one table,
bucketed by n-gram fingerprint. Each entry holds the n-gram's count and the two masses that define
its backoff weight as a context. The masses are integers, which take far less space than the weight.

An initial pass over the fingerprints computes the count statistics for the discounts. The table is
then built in passes, sharded by each context's last word, so every pass writes only final entries.

Scoring groups documents into bundles and looks up each bundle's distinct n-grams in their buckets,
so a frequent n-gram costs one request per bundle. Each token is then evaluated as

    P(w | h) = discounted(count(h w)) / count(h)      if h w is in the table
             = backoff(h) * P(w | h without its first word)   otherwise

Tokens are the ASCII-lowercased words plus an end token, which also serves as the context of a
text's first word. Out-of-vocabulary words form one class, which gets the leftover unigram mass.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, shiftright, xxhash64

from tillhouse.llm.support.arrays import (
    FingerprintIndex,
    distinct_fingerprints,
    hash64,
    hash_pair,
    lengths_to_offsets,
    is_run_start,
    argsort_by_leading_bits,
    sum_by_fingerprint,
    to_list_array,
)
from tillhouse.llm.support.corpus import Corpus, ship_library
from tillhouse.llm.support.parcels import (
    HOP_BITS,
    SCHEMA,
    OutgoingRecords,
    ShuffleBlock,
    BlockShuffle,
    RoutedRecords,
    LocalRecords,
    bucket_bits,
    coalesce_matrices,
    unpack_blocks_of_kind,
    iter_blocks,
)
from tillhouse.llm.support.staging import append_to_table, bucketed_table, keep, staging
from tillhouse.llm.support.words import Words, iter_text_chunks
from tillhouse.operators.joins import union_all
from tillhouse.sources.filesystem import FileSystem

# Highest count that gets a Good-Turing discount. Following Katz, higher counts are considered reliable.
GOOD_TURING_RANGE = 5

# Discounted counts are fixed-point integers, so their sums are exact in any order.
_FIXED_POINT_SCALE = 1 << 16
# Nominal discount for reliable counts, so that every context has some mass left for backoff.
_TOKEN_DISCOUNT = _FIXED_POINT_SCALE // 256

# Large inputs are processed in passes, each of which frees its shuffle space for the next.
_MAX_PASSES = 6
_BYTES_WORTH_A_PASS = 32 << 20
_MIN_BYTES_PER_TASK = 64 << 20

# Training passes use the space the table has not filled yet, so each is smaller than the last.
_MAX_TRAINING_PASSES, _NEXT_PASS_SIZE = 4, 0.8
_NUM_WORD_SHARDS = 1 << 16
# Batch across text chunks: in one pass, a single chunk would yield blocks that are mostly overhead.
_RECORDS_WORTH_SENDING = 1 << 18
_TOKENS_WORTH_TALLYING = 1 << 19
# Text chunk size whose working arrays fit in the CPU cache.
_CACHED_TEXT_BYTES = 1 << 18
# Sorting fingerprints makes only their leading bytes compressible.
_RANDOM_KEY_BYTES = 6

# Table buckets are written and read one block at a time, so they can be this many times the usual size.
_TABLE_BUCKET_SIZE = 8
_BUCKETS_PER_PARTITION = 4
_MAX_PARTITIONS = 1 << 16

# To limit skew, n-grams ending in one of the most frequent words are partitioned by their last two words.
_FREQUENT_COUNT = 1 << 14
_MAX_FREQUENT_WORDS = 1 << 16
# The low bits of a routing key, which do not affect the record's next shuffle hop.
_NON_ROUTING_MASK = (1 << (64 - HOP_BITS)) - 1

_NO_WORD, _END = 0, int(hash64(np.array([1]))[0])
_WORDS, _CONTEXTS, _LEAVES, _SPECTRUM, _FREQUENT, _COUNTS, _REQUESTS, _TOKENS = range(8)
_REPLY_KINDS = _FULL_REPLIES, _COUNT_REPLIES = 8, 9
_ENTRY_FIELDS = ("keys", "counts", "left_overs", "lower_masses")
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata. ``discounts`` are by order and count, scaled by ``_FIXED_POINT_SCALE``."""

    n_tokens: int
    n_distinct_tokens: int
    n_entries: int
    unknown_probability: float
    discounts: list[list[int]]
    bucket_bits: int
    n_partitions: int

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * _FIXED_POINT_SCALE - np.take(
            self.discounts[order - 1], counts, mode="clip"
        )


class KatzModel:
    """A trained Katz backoff model, loaded from ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.summary = ModelSummary(
            **json.loads(FileSystem(spark).read_text(f"{folder}/summary.json"))
        )
        self._folder = folder
        self._stored = spark.read.schema(SCHEMA).parquet(f"{folder}/ngrams")

    @property
    def table(self) -> DataFrame:
        """All entries, as rows of parallel arrays sorted by ``keys``, the n-gram fingerprints.

        For a context, ``left_overs`` is the mass reserved for backoff and ``lower_masses`` is the
        mass of its continuations at the next lower order. Both are discounted counts scaled by
        ``_FIXED_POINT_SCALE``.
        """
        ship_library(self._stored.sparkSession)
        schema = ", ".join(f"{name} array<long>" for name in _ENTRY_FIELDS)
        return self._stored.mapInArrow(_to_entry_batches, schema)

    @classmethod
    def train(
        cls, docs: DataFrame, folder: str, order: int = 3, min_count: int = 1
    ) -> KatzModel:
        """Train a model on ``docs`` and write it to ``folder``, which must not already contain one.

        Every n-gram is stored by default. Raising ``min_count`` prunes rarer multi-word n-grams:
        they still contribute to the discounts, but all of their mass goes to backoff.

        A null or empty text yields only the end token. Rows with a null id are dropped, and rows
        are deduplicated by id, keeping the greatest text. Other columns are ignored. A model
        trained on empty input treats every token as out of vocabulary, with probability one.
        """
        if order < 2 or not 1 <= min_count <= GOOD_TURING_RANGE:
            raise ValueError(
                f"order must be 2 or more, and min_count 1 to {GOOD_TURING_RANGE}"
            )
        spark, corpus = docs.sparkSession, Corpus.of(docs)
        if FileSystem(spark).exists(f"{folder}/ngrams"):
            raise FileExistsError(f"{folder} holds a model already")
        bits = bucket_bits(order * corpus.estimated_words // _TABLE_BUCKET_SIZE)
        texts = _read_coalesced_texts(corpus)
        n_tasks = _tasks_per_pass(corpus)
        with staging(spark, "ngrams") as store:
            ngram_counts = BlockShuffle.send_to(
                texts, partial(_emit_ngram_counts, order), bits
            )
            stats = store(
                ngram_counts.settle(
                    partial(_compute_count_statistics, _FREQUENT_COUNT)
                ).rows
            )
            summary = _build_model_summary(stats, order, min_count, bits, n_tasks)
            frequent_words = _get_frequent_words(stats)
            word_counts = _partition_word_counts(stats, bits)
            emit_contributions = partial(
                _emit_context_contributions, summary, min_count, frequent_words
            )
            with _open_table(spark, folder, summary) as table:
                for shard_range in _training_shard_ranges(_num_passes(corpus)):
                    emit_counts = partial(
                        _emit_partial_counts, order, shard_range, frequent_words[0]
                    )
                    counts = BlockShuffle.send_to(
                        texts, emit_counts, word_counts.bits
                    ).in_tasks(n_tasks)
                    contributions = counts.union(word_counts).resend_to(
                        emit_contributions, bits
                    )
                    append_to_table(
                        contributions.settle(partial(_entries, min_count)).rows, table
                    )
        FileSystem(spark).create_text(
            f"{folder}/summary.json", json.dumps(asdict(summary))
        )
        return cls(spark, folder)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's log10 probability as ``score``, with a ``unigram_score`` baseline.

        The baseline is a unigram model with add-one smoothing. The result also includes n_tokens
        and n_known, the in-vocabulary token count. Nulls and duplicates are handled as in ``train``.
        """
        corpus = Corpus.of(docs)
        n_passes = _num_passes(corpus)
        n_tasks = _tasks_per_pass(corpus)
        n_requests = self.summary.order * corpus.estimated_words // n_passes
        emit = partial(_emit_lookup_requests, self.summary.order)
        bits = self.summary.bucket_bits

        def fetch_entries(texts: DataFrame, table_df: DataFrame) -> BlockShuffle:
            if bucket_bits(n_requests) <= bits + 1:
                requests = BlockShuffle.send_to(texts, emit, bits).in_tasks(n_tasks)
                return requests.resend_beside(table_df, _emit_lookup_replies)
            # The model has too few buckets for this many requests, so reshuffle its entries too.
            entries = BlockShuffle.send(table_df, _emit_table_entries, n_requests)
            return (
                BlockShuffle.send(texts, emit, n_requests)
                .in_tasks(n_tasks)
                .union(entries)
                .resend(_emit_lookup_replies)
            )

        def score_pass(pass_index: int, table_df: DataFrame) -> DataFrame:
            texts = _read_coalesced_texts(corpus).filter(
                pmod(xxhash64("doc_id"), n_passes) == pass_index
            )
            replies = fetch_entries(texts.sortWithinPartitions("doc_id"), table_df)
            return keep(
                replies.receive(partial(_score_bundles, self.summary), _SCORES_SCHEMA)
            )

        with _open_table(docs.sparkSession, self._folder, self.summary) as table:
            table_df = docs.sparkSession.table(table)
            return union_all(
                score_pass(pass_index, table_df) for pass_index in range(n_passes)
            )


def compute_good_turing_discounts(n_ngrams: Mapping[int, int]) -> list[int]:
    """Return the fixed-point discount for each count, given the number of n-grams by count.

    The last discount applies to all higher counts. If the corpus is too small or irregular to give
    a valid estimate for a count, its discount falls back to 0.5.
    """
    n = [n_ngrams.get(count, 0) for count in range(GOOD_TURING_RANGE + 2)]
    cutoff_ratio = (GOOD_TURING_RANGE + 1) * n[-1] / n[1] if n[1] else 1
    discounts = [0]
    for count in range(1, GOOD_TURING_RANGE + 1):
        adjusted_count = 0.0
        if n[count] and cutoff_ratio < 1:
            estimate = (count + 1) * n[count + 1] / n[count]
            adjusted_count = (estimate - count * cutoff_ratio) / (1 - cutoff_ratio)
        discount = round((count - adjusted_count) * _FIXED_POINT_SCALE)
        discounts.append(
            discount
            if 0 < discount < count * _FIXED_POINT_SCALE
            else _FIXED_POINT_SCALE // 2
        )
    return [*discounts, _TOKEN_DISCOUNT]


def _num_passes(corpus: Corpus) -> int:
    return min(corpus.n_bytes // _BYTES_WORTH_A_PASS + 1, _MAX_PASSES)


def _tasks_per_pass(corpus: Corpus) -> int:
    """Divide the shuffle partitions among the passes, leaving enough tasks to keep all cores busy."""
    spark = corpus.rows.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        n_partitions,
        max(
            n_partitions // _num_passes(corpus),
            2 * spark.sparkContext.defaultParallelism,
        ),
    )


def _read_coalesced_texts(corpus: Corpus) -> DataFrame:
    """Coalesce small input splits to reduce the task and shuffle block overhead of each pass."""
    n_tasks = max(_tasks_per_pass(corpus), corpus.n_bytes // _MIN_BYTES_PER_TASK)
    return corpus.rows.coalesce(n_tasks)


def _training_shard_ranges(n_even_passes: int) -> list[range]:
    """Return the shard range for each training pass. Contexts are sharded by their last word."""
    sizes = _NEXT_PASS_SIZE ** np.arange(min(n_even_passes, _MAX_TRAINING_PASSES))
    ends = (
        np.rint(np.cumsum(sizes) / sizes.sum() * _NUM_WORD_SHARDS).astype(int).tolist()
    )
    return [range(start, end) for start, end in pairwise([0, *ends])]


def _open_table(
    spark: SparkSession, folder: str, summary: ModelSummary
) -> AbstractContextManager[str]:
    return bucketed_table(
        spark, f"{folder}/ngrams", SCHEMA, "bucket", summary.n_partitions
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token fingerprints, with each text wrapped in end tokens, and the start offsets."""
    words = Words.of(pc.ascii_lower(texts))
    tokens = np.insert(words.fingerprints(), np.repeat(words.offsets, 2)[1:-1], _END)
    return tokens, lengths_to_offsets(words.counts + 2)[:-1]


def _fingerprint_ngrams(records: np.ndarray) -> np.ndarray:
    """Compute n-gram fingerprints from those of their contexts (longest first) and last word."""
    return reduce(
        lambda suffixes, contexts: hash_pair(contexts, suffixes), records[::-1]
    )


def _summed(counts: np.ndarray) -> np.ndarray:
    """Sum counts by n-gram over records of (contexts..., last word, count)."""
    first_indices, sums = sum_by_fingerprint(
        _fingerprint_ngrams(counts[:-1]), counts[-1]
    )
    return np.vstack([counts[:-1].take(first_indices, axis=1), sums])


def _sum_by_key(records: np.ndarray) -> np.ndarray:
    """Group and sort records by their first field, summing the other fields."""
    first_indices, sums = sum_by_fingerprint(records[0], records[1:])
    return np.vstack([records[0][first_indices], sums])


def _sum_bucket_records(blocks: Iterator[ShuffleBlock]) -> LocalRecords:
    """Sum a bucket's records by key, separately for each record kind."""
    blocks_by_kind = defaultdict(list)
    for block in blocks:
        blocks_by_kind[block.kind].append(block)
    for kind, kind_blocks in blocks_by_kind.items():
        matrices = coalesce_matrices(map(ShuffleBlock.open, kind_blocks))
        totals = _sum_by_key(next(matrices))
        for matrix in matrices:
            totals = _sum_by_key(np.hstack([totals, matrix]))
        yield kind, totals


def _ngram_keys(order: int, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token, if any, by length, and the text offsets."""
    tokens, starts = _tokens(chunk["text"])
    ngrams = np.empty((order, len(tokens)), np.int64)
    ngrams[0] = tokens
    for context_length, (shorter, longer) in enumerate(pairwise(ngrams), 1):
        longer[1:] = hash_pair(shorter[:-1], shorter[1:])
        longer.put(starts[:, None] + np.arange(context_length), _NO_WORD, mode="clip")
    return ngrams, starts


def _emit_ngram_counts(
    order: int, batches: Iterator[pa.RecordBatch]
) -> OutgoingRecords:
    """Emit the fingerprint and count of every n-gram, using its length as the record kind."""

    def extract_ngrams(chunk: pa.RecordBatch) -> np.ndarray:
        ngrams, starts = _ngram_keys(order, chunk)
        ngrams[0, starts] = _NO_WORD
        return ngrams

    chunks = iter_text_chunks(batches, _CACHED_TEXT_BYTES)
    for matrix in coalesce_matrices(
        map(extract_ngrams, chunks), _TOKENS_WORTH_TALLYING
    ):
        for length, ngrams in enumerate(matrix, 1):
            keys, counts = np.unique(ngrams[ngrams != _NO_WORD], return_counts=True)
            yield RoutedRecords(
                length, keys, np.stack([keys, counts]), _RANDOM_KEY_BYTES
            )


def _compute_count_statistics(
    frequency_threshold: int, blocks: Iterator[ShuffleBlock]
) -> LocalRecords:
    """Yield a histogram of counts for each n-gram length, the word counts and the frequent words."""
    for length, totals in _sum_bucket_records(blocks):
        capped_counts = np.minimum(totals[1], GOOD_TURING_RANGE + 2)
        n_ngrams = np.bincount(capped_counts)
        sums = np.bincount(capped_counts, totals[1]).astype(np.int64)
        yield _SPECTRUM, np.stack(
            np.broadcast_arrays(length, np.arange(len(sums)), n_ngrams, sums)
        )
        if length == 1:
            yield _WORDS, totals
            yield _FREQUENT, totals.compress(totals[1] >= frequency_threshold, axis=1)


def _statistics_to_df(stats: DataFrame, kind: int, *names: str) -> DataFrame:
    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield pa.record_batch(list(block.open()), names=names)

    schema = ", ".join(f"{name} long" for name in names)
    return stats.filter(col("kind") == kind).mapInArrow(decode_blocks, schema)


def _build_model_summary(
    stats: DataFrame, order: int, min_count: int, bits: int, n_tasks: int
) -> ModelSummary:
    histograms = _statistics_to_df(
        stats, _SPECTRUM, "order", "level", "n_ngrams", "count"
    )
    totals = (
        histograms.groupBy("order", "level")
        .agg(F.sum("n_ngrams"), F.sum("count"))
        .collect()
    )
    spectra = [
        {row[1]: row[2] for row in totals if row[0] == n} for n in range(1, order + 1)
    ]
    discounts = [compute_good_turing_discounts(spectrum) for spectrum in spectra]
    n_tokens = sum(row[3] for row in totals if row[0] == 1)
    leftover_mass = sum(
        n * discounts[0][min(c, GOOD_TURING_RANGE + 1)] for c, n in spectra[0].items()
    )
    n_partitions = max(min(n_tasks, 1 << bits), (1 << bits) // _BUCKETS_PER_PARTITION)
    return ModelSummary(
        n_tokens=n_tokens,
        n_distinct_tokens=sum(spectra[0].values()),
        n_entries=sum(row[2] for row in totals if row[0] == 1 or row[1] >= min_count),
        unknown_probability=(
            leftover_mass / (n_tokens * _FIXED_POINT_SCALE) if n_tokens else 1.0
        ),
        discounts=discounts,
        bucket_bits=bits,
        n_partitions=min(n_partitions, _MAX_PARTITIONS),
    )


def _get_frequent_words(stats: DataFrame) -> np.ndarray:
    """Collect the fingerprints and counts of the top ``_MAX_FREQUENT_WORDS``, in fingerprint order."""
    words = _statistics_to_df(stats, _FREQUENT, "word", "count").orderBy(
        desc("count"), "word"
    )
    top_words = sorted(map(tuple, words.limit(_MAX_FREQUENT_WORDS).collect()))
    return np.array(top_words, np.int64).reshape(-1, 2).T.copy()


def _partition_word_counts(stats: DataFrame, bits: int) -> BlockShuffle:
    """Assign word counts to the buckets of a training pass, each of which spans two table buckets."""
    word_counts = stats.filter(col("kind") == _WORDS)
    return BlockShuffle(
        word_counts.withColumn("bucket", shiftright("bucket", 1)), max(bits - 1, 0)
    )


def _emit_partial_counts(
    order: int,
    shard_range: range,
    frequent_words: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> OutgoingRecords:
    """Emit a pass's highest-order n-gram counts, colocated with their suffixes and last word's count."""
    # The index needs at least one key, so add a sentinel in case no word is frequent.
    frequent_index = FingerprintIndex(np.union1d(frequent_words, _NO_WORD))

    def extract_ngrams(chunk: pa.RecordBatch) -> np.ndarray:
        contexts, starts = _ngram_keys(order - 1, chunk)
        shard_ids = contexts[0].astype(np.uint16)
        is_selected = (shard_ids >= shard_range[0]) & (shard_ids <= shard_range[-1])
        is_selected[starts - 1] = False
        positions = np.flatnonzero(is_selected)
        records = np.vstack(
            [contexts.take(positions, axis=1)[::-1], contexts[0, 1:][positions]]
        )
        routing_keys = records[-1].copy()
        skewed_indices = frequent_index.find(records[-1])[0]
        routing_keys[skewed_indices] = _fingerprint_ngrams(
            records[-2:].take(skewed_indices, axis=1)
        )
        return np.vstack([routing_keys, _fingerprint_ngrams(records), records])

    chunks = iter_text_chunks(batches, _CACHED_TEXT_BYTES)
    for matrix in coalesce_matrices(
        map(extract_ngrams, chunks), _RECORDS_WORTH_SENDING
    ):
        routing_keys, keys = matrix[:2]
        # One sort groups by bucket and makes nearly all duplicates adjacent. The reducer merges the rest.
        sort_indices = argsort_by_leading_bits(
            routing_keys ^ (keys & _NON_ROUTING_MASK)
        )
        run_starts = np.flatnonzero(is_run_start(keys[sort_indices]))
        first_indices = sort_indices[run_starts]
        counts = np.vstack(
            [
                matrix[2:].take(first_indices, axis=1),
                np.diff(run_starts, append=len(keys)),
            ]
        )
        yield RoutedRecords(_COUNTS, routing_keys[first_indices], counts, 8 * order)


def _emit_context_contributions(
    summary: ModelSummary,
    min_count: int,
    frequent_words: np.ndarray,
    blocks: Iterator[ShuffleBlock],
) -> OutgoingRecords:
    """Aggregate n-gram counts and emit each n-gram's contribution to its context's entry.

    A context's count is the sum over its continuations. Only leaves (n-grams with no continuation)
    emit their own entry, which has no mass fields.
    """
    vocab_blocks: list[ShuffleBlock] = []
    records = np.empty((summary.order + 1, 0), np.int64)
    for matrix in coalesce_matrices(
        unpack_blocks_of_kind(blocks, _COUNTS, vocab_blocks)
    ):
        records = np.hstack([_summed(records), matrix]) if records.size else matrix
    if not records.size:
        return
    suffixes = records[-2]
    is_text_end = records[-2] == _END
    words, inverse = distinct_fingerprints(suffixes)
    [totals] = _look_up(
        words, [frequent_words, *map(ShuffleBlock.open, vocab_blocks)], 1
    )

    for order, contexts in enumerate(records[-3::-1], 2):
        suffix_counts = totals[inverse]
        ngrams = hash_pair(contexts, suffixes)
        keys, inverse = distinct_fingerprints(ngrams)
        totals = np.bincount(inverse, records[-1]).astype(np.int64)
        record_indices = np.empty(len(keys), np.int64)
        record_indices[inverse] = np.arange(len(inverse))
        has_context = (contexts != _NO_WORD)[record_indices]
        keys, counts, record_indices = (
            field[has_context] for field in (keys, totals, record_indices)
        )

        is_leaf = is_text_end[record_indices] | (order == summary.order)
        leaves = np.stack([keys[is_leaf], counts[is_leaf]])
        yield RoutedRecords(_LEAVES, leaves[0], leaves, _RANDOM_KEY_BYTES)

        meets_min_count = counts >= min_count
        leftover_masses = (
            counts * _FIXED_POINT_SCALE
            - meets_min_count * summary.discounted(order, counts)
        )
        lower_masses = meets_min_count * summary.discounted(
            order - 1, suffix_counts[record_indices]
        )
        contributions = _sum_by_key(
            np.stack([contexts[record_indices], counts, leftover_masses, lower_masses])
        )
        yield RoutedRecords(
            _WORDS if order == 2 else _CONTEXTS,
            contributions[0],
            contributions,
            _RANDOM_KEY_BYTES,
        )
        suffixes = ngrams


def _entries(min_count: int, blocks: Iterator[ShuffleBlock]) -> LocalRecords:
    for kind, entries in _sum_bucket_records(blocks):
        keep_mask = (entries[1] >= min_count) | (kind == _WORDS)
        # Most n-grams are singletons. Storing them separately leaves little to decode but their keys.
        for count_mask in (entries[1] == 1, entries[1] > 1):
            yield kind, entries.compress(keep_mask & count_mask, axis=1)


def _look_up(
    keys: np.ndarray, tables: Iterable[np.ndarray], n_values: int
) -> np.ndarray:
    """Look up the values of sorted, distinct ``keys`` in ``tables``. Missing values default to zero."""
    values = np.zeros((n_values, len(keys)), np.int64)
    index = FingerprintIndex(keys)
    for records in tables:
        record_indices, key_indices = index.find(records[0])
        for target, field in zip(values, records[1:], strict=False):
            target[key_indices] = field[record_indices]
    return values


def _to_entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        records = block.open()
        entries = np.pad(records, [(0, len(_ENTRY_FIELDS) - len(records)), (0, 0)])
        columns = [
            to_list_array(np.array([0, len(values)]), values) for values in entries
        ]
        yield pa.record_batch(columns, names=_ENTRY_FIELDS)


def _emit_table_entries(batches: Iterator[pa.RecordBatch]) -> OutgoingRecords:
    for block in iter_blocks(batches):
        entries = block.open()
        yield RoutedRecords(block.kind, entries[0], entries, _RANDOM_KEY_BYTES)


def _emit_lookup_requests(
    order: int, batches: Iterator[pa.RecordBatch]
) -> OutgoingRecords:
    """Index and request each bundle's distinct n-grams, and route its tokens to the reply bucket."""
    for chunk in iter_text_chunks(batches):
        subchunk_ngrams = [
            _ngram_keys(order, subchunk)
            for subchunk in iter_text_chunks([chunk], _CACHED_TEXT_BYTES)
        ]
        lengths = np.hstack(
            [np.diff(starts, append=keys.shape[1]) for keys, starts in subchunk_ngrams]
        )
        doc_ids = chunk["doc_id"].to_numpy()
        bundle_id = hash64(doc_ids[:1])

        token_records = np.empty((2 + order, lengths.sum()), np.int64)
        token_records[0], token_records[1] = bundle_id, np.repeat(doc_ids, lengths)
        np.concatenate(
            [keys for keys, _ in subchunk_ngrams], axis=1, out=token_records[2:]
        )
        # N-grams of the same length have similar entries, so their replies compress best when adjacent.
        keys_by_length: list[np.ndarray] = []
        for ngrams in token_records[2:]:
            keys, inverse = distinct_fingerprints(ngrams)
            np.add(inverse, sum(map(len, keys_by_length)), out=ngrams)
            keys_by_length.append(keys)
        keys = np.concatenate(keys_by_length)
        requests = np.stack(np.broadcast_arrays(keys, bundle_id, np.arange(len(keys))))
        yield RoutedRecords(_REQUESTS, keys, requests, _RANDOM_KEY_BYTES)
        yield RoutedRecords(_TOKENS, token_records[0], token_records)


def _emit_lookup_replies(blocks: Iterator[ShuffleBlock]) -> OutgoingRecords:
    all_blocks = list(blocks)
    yield from (block for block in all_blocks if block.kind == _TOKENS)
    table_blocks = [
        block for block in all_blocks if block.kind in (_WORDS, _CONTEXTS, _LEAVES)
    ]
    request_matrices = (block.open() for block in all_blocks if block.kind == _REQUESTS)
    # Process requests in bundle order so the replies are already sorted for the return shuffle.
    for requests in coalesce_matrices(
        sorted(request_matrices, key=lambda records: records[1, 0])
    ):
        keys, inverse = distinct_fingerprints(requests[0])
        entries = _look_up(keys, map(ShuffleBlock.open, table_blocks), 3)
        is_seen, has_masses = entries[:2] > 0
        for kind, kind_mask, values in (
            (_FULL_REPLIES, has_masses, entries),
            (_COUNT_REPLIES, is_seen & ~has_masses, entries[:1]),
        ):
            indices = np.flatnonzero(kind_mask[inverse])
            replies = np.vstack(
                [
                    requests[1:].take(indices, axis=1),
                    values.take(inverse[indices], axis=1),
                ]
            )
            yield RoutedRecords(kind, replies[0], replies)


def _score_bundles(
    summary: ModelSummary, blocks: Iterator[ShuffleBlock]
) -> Iterator[pa.RecordBatch]:
    all_blocks = list(blocks)
    token_matrices = (block.open() for block in all_blocks if block.kind == _TOKENS)
    bundles = [
        bundle for records in token_matrices for bundle in _split_by_bundle(records)
    ]
    entries = {
        bundle[0, 0]: np.zeros((3, bundle[2:].max() + 1), np.int64)
        for bundle in bundles
    }
    for records in (block.open() for block in all_blocks if block.kind in _REPLY_KINDS):
        for replies in _split_by_bundle(records):
            for target, field in zip(entries[replies[0, 0]], replies[2:], strict=False):
                target[replies[1]] = field
    for bundle in bundles:
        yield _score_documents(
            summary, bundle[1], bundle[2:], entries.pop(bundle[0, 0])
        )


def _split_by_bundle(records: np.ndarray) -> list[np.ndarray]:
    starts = np.flatnonzero(is_run_start(records[0])).tolist()
    return [records[:, start:end] for start, end in pairwise([*starts, None])]


def _compute_token_probabilities(
    summary: ModelSummary, numbers: np.ndarray, entries: np.ndarray, at: np.ndarray
) -> np.ndarray:
    """Return the probabilities of the tokens at positions ``at``, using order ``len(numbers)``."""
    order, (counts, leftover_masses, lower_masses) = len(numbers), entries

    def get_context_mass(order: int, at: np.ndarray) -> np.ndarray:
        context_counts = (
            counts[numbers[order - 2][at - 1]] if order > 1 else summary.n_tokens
        )
        return np.maximum(context_counts, 1) * _FIXED_POINT_SCALE

    def compute_backoff_probabilities(at: np.ndarray) -> np.ndarray | float:
        """Back off one order, weighting by the context's leftover mass over its suffix's remaining mass."""
        if order == 1:
            return summary.unknown_probability
        contexts = numbers[order - 2][at - 1]
        leftover = leftover_masses[contexts]
        lower_mass = lower_masses[contexts]
        total = get_context_mass(order, at)
        lower_total = get_context_mass(order - 1, at)
        weights = (leftover / total) / ((lower_total - lower_mass) / lower_total)
        return np.where(leftover > 0, weights, 1.0) * _compute_token_probabilities(
            summary, numbers[:-1], entries, at
        )

    ngram_counts = counts[numbers[-1][at]]
    probabilities = summary.discounted(order, ngram_counts) / get_context_mass(
        order, at
    )
    unseen_indices = np.flatnonzero(ngram_counts == 0)
    probabilities[unseen_indices] = compute_backoff_probabilities(at[unseen_indices])
    return probabilities


def _score_documents(
    summary: ModelSummary, doc_ids: np.ndarray, numbers: np.ndarray, entries: np.ndarray
) -> pa.RecordBatch:
    """Score each document. ``numbers[n - 1]`` indexes the entry of the n-gram ending at each token."""
    probabilities = _compute_token_probabilities(
        summary, numbers, entries, np.arange(len(doc_ids))
    )
    is_start = is_run_start(doc_ids)
    word_counts = entries[0][numbers[0]]
    unigram_probabilities = (word_counts + 1) / (
        summary.n_tokens + summary.n_distinct_tokens + 1
    )

    def sum_by_document(values: np.ndarray | int) -> np.ndarray:
        return np.add.reduceat(np.where(is_start, 0, values), np.flatnonzero(is_start))

    return pa.record_batch(
        {
            "doc_id": doc_ids[is_start],
            "n_tokens": sum_by_document(1),
            "n_known": sum_by_document(word_counts > 0),
            "unigram_score": sum_by_document(np.log10(unigram_probabilities)),
            "score": sum_by_document(np.log10(probabilities)),
        }
    )
