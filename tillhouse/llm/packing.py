"""Pack documents into training sequences with bulk-synchronous best-fit bin packing.

Each superstep range-sorts the pending pieces together with the gaps (free space) of the open
sequences, largest first. Assignment then reduces to bracket matching: a gap is an opening bracket,
a piece is a closing one, and each piece matches the smallest gap that fits it and is not taken by a
higher-ranked piece. A distributed prefix sum gives the nesting depths, and adjacent brackets at the
same depth match.

The gaps are then updated, new sequences are opened for the longest unmatched pieces, and the process
repeats. The driver collects only length histograms, at most one row per length, to plan each superstep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.llm.support.arrays import lengths_to_offsets, concat_ranges
from tillhouse.llm.support.corpus import Corpus
from tillhouse.llm.support.staging import Store, keep, staging, with_prefix_sum
from tillhouse.llm.support.tokenizer import load_encoder
from tillhouse.llm.support.words import iter_text_chunks
from tillhouse.operators.joins import union_all

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)

Histogram = Mapping[int, int]


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Encode each text with the tokenizer file, append ``end_id``, and pack the pieces into sequences.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full length. Output columns: doc_id, piece, start (within the document), length, ids
    (little-endian 32-bit integers), ids_crc32, sequence_id and offset (within the sequence).

    A null or empty text yields only ``end_id``. Ties on length are broken by id, so the packing
    doesn't depend on partitioning. Rows with a null id are dropped, and rows are deduplicated by id,
    keeping the greatest text. Other columns are ignored, and empty input gives an empty result.
    """
    tokenize = partial(_tokenize_and_split, tokenizer, end_id, capacity)
    pieces = keep(Corpus.of(docs).rows.mapInArrow(tokenize, _PIECES_SCHEMA))
    keys = ["doc_id", "piece"]
    return pieces.join(pack_best_fit(pieces, keys, capacity), keys)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ids and its pieces' doc_ids and lengths in order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def pack_best_fit(pieces: DataFrame, keys: Sequence[str], capacity: int) -> DataFrame:
    """Assign pieces to sequences by best fit, returning their ``keys``, sequence_id and offset.

    Each ``length`` must be between 1 and ``capacity``. Sequences are numbered from 0 and filled
    contiguously from offset 0.
    """
    # State rows with a null sequence_id are pending pieces. All other rows are gaps.
    state = pieces.select(
        *keys, col("length").cast("long"), lit(None).cast("long").alias("sequence_id")
    )
    assignments, n_sequences = [state.limit(0)], 0
    with staging(pieces.sparkSession, "packing") as store:
        while (histograms := _compute_length_histograms(state))[0]:
            piece_histogram, gap_histogram = histograms
            if min(piece_histogram) < 1 or max(piece_histogram) > capacity:
                raise ValueError(f"lengths must lie between 1 and {capacity}")
            counts_by_slot_size = _plan_new_sequences(
                piece_histogram, gap_histogram, capacity
            )
            new_sequences = _create_empty_sequences(
                pieces.sparkSession, n_sequences, counts_by_slot_size, capacity
            )
            n_sequences += sum(counts_by_slot_size.values())
            usable = state.filter(col("length") >= min(piece_histogram))
            candidates = _split_gaps_into_slots(
                union_all(
                    [
                        usable.withColumn("slot", lit(max(piece_histogram))),
                        new_sequences,
                    ]
                )
            )
            match_results = store(_match_pieces_to_slots(candidates, keys, store))
            assignments.append(
                match_results.filter("is_piece AND sequence_id IS NOT NULL")
            )
            state = _build_next_state(match_results)

        offset_window = (
            Window.partitionBy("sequence_id")
            .orderBy(desc("length"), *keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset = zeroifnull(F.sum("length").over(offset_window))
        return keep(
            union_all(assignments).select(*keys, "sequence_id", offset.alias("offset"))
        )


def _compute_length_histograms(state: DataFrame) -> tuple[Histogram, Histogram]:
    """Count the pending pieces and the gaps by length."""
    counts = state.groupBy(col("sequence_id").isNull(), "length").count().collect()
    return (
        {length: n for is_piece, length, n in counts if is_piece},
        {length: n for is_piece, length, n in counts if not is_piece},
    )


def _plan_new_sequences(
    piece_histogram: Histogram, gap_histogram: Histogram, capacity: int
) -> Histogram:
    """Return how many sequences to open, by slot size, for the longest pieces the gaps can't hold.

    A piece's size class is the number of such pieces that fit in an empty sequence. Later classes
    are deferred so they can fill the gaps left by the first, as in sequential best fit. Short pieces
    leave little free space, so several of their classes are planned together, which keeps the number
    of supersteps logarithmic in the capacity.
    """
    max_length = max(piece_histogram)
    first_class = capacity // max_length
    last_class = max(first_class, 2 * first_class - 3)
    lengths = range(capacity, capacity // (last_class + 1), -1)
    counts_by_slot_size, shortfall = {}, 0
    for n_slots, class_lengths in groupby(
        lengths, lambda n: max(capacity // n, first_class)
    ):
        max_shortfall = 0
        for length in class_lengths:
            shortfall += piece_histogram.get(length, 0) - gap_histogram.get(
                length, 0
            ) * max(length // max_length, 1)
            max_shortfall = max(max_shortfall, shortfall)
        # Only the first class may leave slots empty. Later classes round down and defer the remainder.
        n_new = (
            -(-max_shortfall // n_slots)
            if n_slots == first_class
            else max_shortfall // n_slots
        )
        counts_by_slot_size[min(capacity // n_slots, max_length)] = n_new
        shortfall -= n_new * n_slots
    return counts_by_slot_size


def _create_empty_sequences(
    spark: SparkSession, first_id: int, counts_by_slot_size: Histogram, capacity: int
) -> DataFrame:
    _, *ends = accumulate(counts_by_slot_size.values(), initial=first_id)
    slot_sizes = [
        when(col("id") < end, size)
        for size, end in zip(counts_by_slot_size, ends, strict=True)
    ]
    return spark.range(first_id, ends[-1]).select(
        col("id").alias("sequence_id"),
        lit(capacity).cast("long").alias("length"),
        coalesce(*slot_sizes).alias("slot"),
    )


def _split_gaps_into_slots(state: DataFrame) -> DataFrame:
    """Split each large gap into slots so that it can hold several pieces in one superstep."""
    length = col("length")
    slot_size = col("slot").cast("long")
    n_extra_slots = greatest(floor(length / slot_size) - 1, lit(0)).cast("int")
    slots = array_append(
        array_repeat(slot_size, n_extra_slots), length - n_extra_slots * slot_size
    )
    flagged_state = state.withColumn("is_piece", col("sequence_id").isNull())
    return flagged_state.withColumn("length", explode(slots)).drop("slot")


def _match_pieces_to_slots(
    candidates: DataFrame, keys: Sequence[str], store: Store
) -> DataFrame:
    """Assign each piece the sequence_id of the smallest available slot that fits it, if any.

    Each depth is crossed at most twice per length, so a window has at most ``2 * capacity`` rows.
    """
    sort_cols = [desc("length"), "is_piece", "sequence_id", *keys]
    is_piece = col("is_piece")
    with_depth = with_prefix_sum(
        candidates, sort_cols, when(is_piece, -1).otherwise(1), "depth", store
    )
    depth_window = Window.partitionBy(col("depth") - is_piece.cast("long")).orderBy(
        *sort_cols
    )
    matched_sequence_id = lag("sequence_id").over(depth_window)
    return with_depth.withColumn(
        "sequence_id", coalesce("sequence_id", matched_sequence_id)
    ).drop("depth")


def _build_next_state(match_results: DataFrame) -> DataFrame:
    """Return the unmatched pieces, plus one gap per sequence for the space remaining in its slots."""
    signed_length = when(col("is_piece"), -col("length")).otherwise(col("length"))
    gaps = (
        match_results.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum(signed_length).alias("length"))
    )
    return union_all(
        [match_results.filter(col("sequence_id").isNull()).drop("is_piece"), gaps]
    )


def _tokenize_and_split(
    tokenizer: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        doc_offsets, token_ids = load_encoder(tokenizer).encode(chunk["text"], end_id)
        n_extra_pieces, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
        piece_counts = n_extra_pieces + 1
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.where(
            piece_indices == 0, np.repeat(remainder + 1, piece_counts), capacity
        )
        offsets = lengths_to_offsets(lengths)
        payloads = [
            token_ids[start:end].astype("<u4").tobytes()
            for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": np.repeat(chunk["doc_id"].to_numpy(), piece_counts),
                "piece": piece_indices.astype(np.int32),
                "start": offsets[:-1] - np.repeat(doc_offsets[:-1], piece_counts),
                "length": lengths,
                "ids_crc32": [zlib.crc32(payload) for payload in payloads],
                "ids": payloads,
            }
        )
