"""Detect benchmark contamination in training text using spaced seeds, allowing word substitutions.

A seed is the fingerprint of the tokens at a mask's 1 positions. Tokens at its 0 positions are
ignored, so substitutions there do not change the seed. Document seeds are joined with benchmark
seeds, and each hit is then verified by comparing the surrounding tokens one by one.

The masks are lossless: for any placement of the allowed substitutions in a window, at least one
mask avoids them all. An item shorter than the window is treated as a single window, with masks
that are lossless for its length. A bounded-size Bloom filter drops nearly all non-matching seeds
before the join.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    make_valid_utf8,
    sequence,
    shiftright,
    size,
    sort_array,
    zeroifnull,
)

from tillhouse.llm.support.arrays import (
    GOLDEN_RATIO,
    from_list_array,
    hash64,
    segment_ids,
    to_list_array,
)
from tillhouse.llm.support.corpus import Corpus
from tillhouse.llm.support.staging import keep, staging
from tillhouse.llm.support.words import WHITESPACE, Words, iter_text_chunks

_SEPARATORS = WHITESPACE + string.punctuation.encode()
_NO_TOKEN = 0

# The Bloom filter uses 64 bits per seed, up to 16 MiB. Beyond that, more false positives reach
# the join.
_MAX_FILTER_WORDS = 1 << 21
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class SpacedSeedConfig:
    """Settings for spaced-seed matching.

    An overlap is ``window`` consecutive tokens with at most ``substitutions`` mismatches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "11111101", "11001001111")

    def __post_init__(self) -> None:
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("a mask must begin and end with 1 and fit into the window")
        for mismatches in combinations(range(self.window), self.substitutions):
            if not _can_avoid_substitutions(self.masks, self.window, mismatches):
                raise ValueError(f"no mask avoids substitutions at {mismatches}")

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed within the same window."""
        return self.window - min(map(len, self.masks))

    def substitutions_in(self, length: np.ndarray | int) -> np.ndarray | int:
        """Return the per-window substitution limit scaled to ``length`` tokens, rounded down."""
        return length * self.substitutions // self.window

    def masks_for(self, length: int) -> list[str]:
        """Return the masks that fit in ``length`` tokens, plus any needed to make them lossless."""
        masks = [mask for mask in self.masks if len(mask) <= length]
        for mismatches in combinations(range(length), self.substitutions_in(length)):
            if not _can_avoid_substitutions(masks, length, mismatches):
                digits = ("0" if pos in mismatches else "1" for pos in range(length))
                masks.append("".join(digits).strip("0"))
        return masks

    def lengths_by_mask(self) -> dict[str, list[int]]:
        """Map each mask to the item lengths it applies to. ``window`` also covers longer items."""
        lengths: dict[str, list[int]] = {}
        for length in range(1, self.window + 1):
            for mask in self.masks_for(length):
                lengths.setdefault(mask, []).append(length)
        return lengths


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeedConfig | None = None
) -> DataFrame:
    """Return the verified spans where a document matches a benchmark item. Spans may overlap.

    Output columns are doc_id, item_id, and the start and end (exclusive) token offsets in the
    document. Text is tokenized by lowercasing and splitting on ASCII whitespace and punctuation.
    """
    return _overlaps(Corpus.of(docs), benchmark, seeds or SpacedSeedConfig())


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeedConfig | None = None
) -> DataFrame:
    """Return doc_id, contaminated, n_overlap_tokens and sorted matching item_ids for each document.

    All benchmark rows are checked, including those with a duplicate or null item_id, but nulls are
    omitted from item_ids. Items shorter than the window are compared in full, with proportionally
    fewer substitutions allowed: by default one for 7 to 12 tokens and none below that. An item
    consisting of one common word therefore flags every document containing that word. Items with
    null text or no tokens match nothing.

    Null or empty documents are never flagged. Rows with a null doc_id are dropped, and the rest are
    deduplicated by doc_id, keeping the maximum text. Other columns are ignored. Empty input returns
    no rows, and an empty benchmark flags no documents.
    """
    corpus = Corpus.of(docs)
    overlap_stats = (
        _overlaps(corpus, benchmark, seeds or SpacedSeedConfig())
        .withColumn("tokens", sequence("start", col("end") - 1))
        .groupBy("doc_id")
        .agg(
            size(array_distinct(flatten(collect_set("tokens")))).alias("n_tokens"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        corpus.rows.select("doc_id")
        .join(overlap_stats, "doc_id", "left")
        .select(
            "doc_id",
            col("n_tokens").isNotNull().alias("contaminated"),
            zeroifnull("n_tokens").cast("long").alias("n_overlap_tokens"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def _overlaps(
    corpus: Corpus, benchmark: DataFrame, seeds: SpacedSeedConfig
) -> DataFrame:
    items = benchmark.select("item_id", col("text").cast("string")).dropna(
        subset="text"
    )
    spark = corpus.rows.sparkSession
    with staging(spark, "seeds") as store:
        item_seeds = _extract_seeds(items, "item_id", seeds, seeds.lengths_by_mask())
        seed_index = store(item_seeds.drop("position").distinct())
        bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(seed_index))
        # Search documents of any length, but only with masks used by at least one benchmark item.
        used_masks = seed_index.select("mask").distinct().collect()
        masks = {row.mask: range(seeds.window + 1) for row in used_masks}
        hits = _extract_seeds(corpus.rows, "doc_id", seeds, masks, bloom_filter).join(
            seed_index.withColumnRenamed("context", "item_context"), ["seed", "mask"]
        )
        schema = f"doc_id long, item_id {dict(items.dtypes)['item_id']}, start long, end long"
        return keep(
            hits.mapInArrow(partial(_verify_seed_hits, seeds), schema).distinct()
        )


def _extract_seeds(
    texts: DataFrame,
    id_col: str,
    seeds: SpacedSeedConfig,
    lengths_by_mask: Mapping[str, Sequence[int]],
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Return one row per seed with its mask, position and surrounding token fingerprints.

    ``lengths_by_mask`` maps each mask to the text lengths it applies to, capped at the window size.
    """

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = seeds.lead + seeds.window
        for chunk in iter_text_chunks(batches):
            words = Words.of(pc.utf8_lower(chunk["text"]), _SEPARATORS)
            rows = segment_ids(words.counts)
            # Pad each text with a window on both sides so seeds and contexts never span two texts.
            positions = np.arange(len(rows)) + (rows + 1) * seeds.window
            tokens = np.full(len(rows) + (chunk.num_rows + 1) * seeds.window, _NO_TOKEN)
            tokens[positions] = words.fingerprints()
            for mask, lengths in lengths_by_mask.items():
                mask_applies = np.isin(np.minimum(words.counts, seeds.window), lengths)
                keys = _masked_fingerprints(tokens, mask)[positions]
                in_bounds = tokens[positions + len(mask) - 1] != _NO_TOKEN
                selected = np.flatnonzero(in_bounds & mask_applies[rows])
                for shift in _PROBE_SHIFTS if bloom_filter else ():
                    selected = selected[
                        _has_bit(bloom_filter.value, keys[selected] >> shift)
                    ]
                contexts = sliding_window_view(tokens, width)[
                    positions[selected] - seeds.lead
                ]
                yield pa.record_batch(
                    {
                        id_col: chunk[id_col].take(rows[selected]),
                        "seed": keys[selected],
                        "mask": pa.repeat(mask, len(selected)),
                        "position": selected - words.offsets[rows[selected]],
                        "context": to_list_array(
                            np.arange(len(selected) + 1) * width, contexts.ravel()
                        ),
                    }
                )

    columns = "seed long, mask string, position long, context array<long>"
    schema = f"{id_col} {dict(texts.dtypes)[id_col]}, {columns}"
    return texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        find_seeds, schema
    )


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, digit in enumerate(mask) if digit == "1"]


def _can_avoid_substitutions(
    masks: Sequence[str], length: int, mismatches: Sequence[int]
) -> bool:
    """Return whether any mask fits in ``length`` tokens with no 1 at a mismatched position."""
    return any(
        all(shift + pos not in mismatches for pos in _mask_positions(mask))
        for mask in masks
        for shift in range(length - len(mask) + 1)
    )


def _masked_fingerprints(tokens: np.ndarray, mask: str) -> np.ndarray:
    keys = np.full(len(tokens) - len(mask) + 1, int(mask, 2) % (1 << 64), np.uint64)
    for pos in _mask_positions(mask):
        keys *= GOLDEN_RATIO
        keys += tokens[pos : pos + len(keys)].view(np.uint64)
    return hash64(keys)


def _build_bloom_filter(seed_index: DataFrame) -> np.ndarray:
    """Return the Bloom filter as bytes. Bits are set in Spark, so only the filter is collected."""
    n_words = min(1 << seed_index.count().bit_length(), _MAX_FILTER_WORDS)
    probes = [
        shiftright("seed", shift).bitwiseAND(64 * n_words - 1)
        for shift in _PROBE_SHIFTS
    ]
    nonzero_words = (
        seed_index.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)


def _has_bit(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    shifted = bitmap[(hashes >> 3) & (len(bitmap) - 1)] >> (hashes.astype(np.uint8) & 7)
    return (shifted & 1).view(bool)


def _verify_seed_hits(
    seeds: SpacedSeedConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep hits in windows within the substitution limit and yield the span of matching tokens."""
    width = seeds.lead + seeds.window
    for hits in batches:
        doc_tokens = from_list_array(hits["context"])[1].reshape(-1, width)
        item_tokens = from_list_array(hits["item_context"])[1].reshape(-1, width)
        in_item = item_tokens != _NO_TOKEN
        in_both = in_item & (doc_tokens != _NO_TOKEN)
        equal = in_item & (doc_tokens == item_tokens)

        lengths = in_item.sum(axis=1)
        is_whole_item = (lengths < seeds.window) & (in_both == in_item).all(axis=1)
        within_limit = equal.sum(axis=1) >= lengths - seeds.substitutions_in(lengths)
        matched = equal & (is_whole_item & within_limit)[:, None]
        for start in range(seeds.lead + 1):
            window = np.s_[:, start : start + seeds.window]
            within_limit = (
                equal[window].sum(axis=1) >= seeds.window - seeds.substitutions
            )
            matched[window] |= (
                equal[window] & (within_limit & in_both[window].all(axis=1))[:, None]
            )

        context_start = hits["position"].to_numpy() - seeds.lead
        spans = {
            "doc_id": hits["doc_id"],
            "item_id": hits["item_id"],
            "start": context_start + matched.argmax(axis=1),
            "end": context_start + width - matched[:, ::-1].argmax(axis=1),
        }
        yield pa.record_batch(spans).filter(matched.any(axis=1))
