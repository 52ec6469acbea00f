"""An exact Jaccard similarity self-join on word shingles, with set-relation skipping.

1. Find the shingles each document shares with any other. Documents with too few shared shingles
   to match are pruned, and identical sets are deduplicated to their minimum document ID.
2. Apply prefix filtering: two similar sets must share one of their rarest shingles (the prefix).
   Inverted lists of prefix shingles with mostly the same members are merged into a candidate group
   (the ``family`` column), so each set is shuffled once or twice rather than once per shingle.
3. Split candidate groups into tiles of bounded size and self-join each tile with a ``SkipIndex``,
   which skips inverted-list blocks by position and derives a set's matches from those of a very
   similar set.

When computing connected components, a large group is first joined within each of its partitions.
Only sets outside its largest component are then compared across partitions, so the cost of a large
cluster of near duplicates is linear in its size. Shingles are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.support.arrays import (
    from_list_array,
    hash64,
    lengths_to_offsets,
    is_run_start,
    segment_ids,
    concat_ranges,
    sort_fingerprints,
    to_list_array,
)
from tillhouse.llm.support.corpus import Corpus, disable_broadcast
from tillhouse.llm.support.parcels import (
    OutgoingRecords,
    ShuffleBlock,
    BlockShuffle,
    RoutedRecords,
    unpack_blocks_of_kind,
)
from tillhouse.llm.support.repeats import (
    Duplicates,
    split_first_occurrences,
    stream_duplicates,
)
from tillhouse.llm.support.skip_index import SkipIndex
from tillhouse.llm.support.staging import Store, keep, staging
from tillhouse.llm.support.words import Words, iter_text_chunks
from tillhouse.operators.components import contract_to_stars
from tillhouse.operators.joins import lookup

# Target number of shingles per candidate group partition. A tile holds one or two partitions.
PART_SHINGLES = 250_000

_SIGHTINGS, _SHARED, _SIZES = range(3)


def find_near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Assign each document a ``component_id``, the minimum doc_id in its connected component.

    Each document is represented by its set of distinct shingles, with ASCII letters lowercased.
    Two documents share an edge when their Jaccard similarity is at least ``min_percent`` percent.
    The output also includes n_shingles and set_id, the minimum doc_id with an identical set.

    Text shorter than a shingle counts as one shingle. Text that is null or has no words has no
    shingles and matches nothing, including other such texts. Rows with a null doc_id are dropped,
    and the rest are deduplicated by doc_id, keeping the maximum text. Other columns are ignored.
    Empty input returns no rows.
    """
    with staging(docs.sparkSession, "jaccard") as store:
        members, sets = _build_distinct_sets(docs, shingle_words, min_percent, store)
        groups = _build_candidate_groups(sets, min_percent, store)

        def find_edges(tiles: DataFrame) -> DataFrame:
            tiled = (
                disable_broadcast(tiles).join(sets, "set_id").groupBy("family", "tile")
            )
            return tiled.applyInArrow(
                lambda tile: _find_spanning_edges(tile, min_percent),
                "high long, low long",
            )

        partitioned = store(_partition_groups(groups.withColumn("settled", lit(False))))
        stars = contract_to_stars(find_edges(_build_diagonal_tiles(partitioned)))
        large_groups = partitioned.filter(col("n_parts") > 1).select(groups.columns)
        if not large_groups.isEmpty():
            extra_edges = find_edges(
                _build_unresolved_tiles(
                    _partition_groups(
                        store(_mark_largest_component(large_groups, stars))
                    )
                )
            )
            stars = contract_to_stars(stars.unionByName(extra_edges))
        components = _with_component(members, stars).withColumnRenamed(
            "component", "component_id"
        )
        return keep(components.select("doc_id", "n_shingles", "component_id", "set_id"))


def find_similar_sets(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between distinct shingle sets, and the document-to-set mapping.

    Edges have columns (set_id, other_set_id), with the smaller ID first. The mapping has columns
    (doc_id, set_id, n_shingles). The edge count is quadratic in the size of a near-duplicate
    cluster. See ``find_near_duplicate_components`` for shingling and edge-case handling.
    """
    with staging(docs.sparkSession, "jaccard") as store:
        members, sets = _build_distinct_sets(docs, shingle_words, min_percent, store)
        groups = _build_candidate_groups(sets, min_percent, store).withColumn(
            "settled", lit(False)
        )

        def find_tile_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _find_all_edges(pa.Table.from_batches(batches), min_percent)

        tiled = _build_unresolved_tiles(_partition_groups(groups)).join(sets, "set_id")
        edges = tiled.groupBy("family", "tile").applyInArrow(
            find_tile_edges, "set_id long, other_set_id long"
        )
        return keep(edges.distinct()), keep(members)


def _build_distinct_sets(
    docs: DataFrame, shingle_words: int, min_percent: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and the shared shingles of sets with enough to match."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    corpus = Corpus.of(docs)
    sorted_docs = corpus.rows.sortWithinPartitions("doc_id")
    summaries = store(
        BlockShuffle.send(
            sorted_docs, partial(_emit_shingles, shingle_words), corpus.estimated_words
        )
        .resend(_emit_shared_shingles)
        .receive(
            partial(_summarize_sets, min_percent),
            "doc_id long, n_shingles long, shingles array<long>, digest binary",
        )
    )
    digests = summaries.filter(col("digest").isNotNull()).select("doc_id", "digest")
    canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
    duplicates = store(
        lookup(digests, canonical_ids, ["digest"])
        .filter("doc_id <> set_id")
        .drop("digest")
    )
    members = summaries.join(duplicates, "doc_id", "left").select(
        "doc_id", coalesce("set_id", "doc_id").alias("set_id"), "n_shingles"
    )
    sets = summaries.filter(F.size("shingles") > 0).join(
        duplicates, "doc_id", "left_anti"
    )
    return members, store(
        sets.select(col("doc_id").alias("set_id"), "n_shingles", "shingles")
    )


def _emit_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> OutgoingRecords:
    for chunk in iter_text_chunks(batches):
        doc_ids = chunk["doc_id"].to_numpy()
        words = Words.of(pc.ascii_lower(chunk["text"]))
        widths = np.clip(words.counts, 1, shingle_words)
        counts = words.counts - widths + 1
        rows = segment_ids(counts)
        keys = words.sequence_fingerprints(
            concat_ranges(words.offsets[:-1], counts), widths[rows]
        )

        order, keys = sort_fingerprints(keys)
        distinct = is_run_start(keys, rows[order])
        keys, rows = keys[distinct], rows[order[distinct]]
        sizes = np.bincount(rows, minlength=len(doc_ids))
        first_occurrences, duplicates = split_first_occurrences(
            np.stack([keys, doc_ids[rows]])
        )
        yield RoutedRecords(_SIZES, hash64(doc_ids), np.stack([doc_ids, sizes]))
        yield RoutedRecords(_SIGHTINGS, first_occurrences[0], first_occurrences)
        yield _route_to_documents(duplicates)


def _emit_shared_shingles(blocks: Iterator[ShuffleBlock]) -> OutgoingRecords:
    passthrough: list[ShuffleBlock] = []
    yield from map(
        _route_to_documents,
        stream_duplicates(unpack_blocks_of_kind(blocks, _SIGHTINGS, passthrough)),
    )
    yield from passthrough


def _route_to_documents(duplicates: Duplicates) -> RoutedRecords:
    first_occurrences = duplicates.earlier.compress(
        is_run_start(duplicates.earlier[0]), axis=1
    )
    shared = np.hstack([first_occurrences, duplicates.later])
    return RoutedRecords(_SHARED, hash64(shared[1]), shared)


def _summarize_sets(
    min_percent: int, blocks: Iterator[ShuffleBlock]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, shared shingles and set digest.

    A set can only have an exact duplicate if all its shingles are shared, so other sets get a null
    digest.
    """
    size_blocks: list[ShuffleBlock] = []
    shingles, shingle_doc_ids = np.hstack(
        [np.empty((2, 0), int), *unpack_blocks_of_kind(blocks, _SHARED, size_blocks)]
    )
    doc_ids, sizes = np.unique(
        np.hstack([block.open() for block in size_blocks]), axis=1
    )
    order, shingles = sort_fingerprints(shingles)
    rows = np.searchsorted(doc_ids, shingle_doc_ids[order])
    order = np.argsort(rows.astype(np.min_scalar_type(len(doc_ids))), kind="stable")
    order = order[is_run_start(rows[order], shingles[order])]
    rows, shingles = rows[order], shingles[order]

    n_shared = np.bincount(rows, minlength=len(doc_ids))
    n_shared[100 * n_shared < min_percent * sizes] = 0
    offsets, shingles = lengths_to_offsets(n_shared), shingles[n_shared[rows] > 0]
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) if 0 < size == end - start else None
        for size, (start, end) in zip(sizes, pairwise(offsets), strict=True)
    ]
    yield pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "shingles": to_list_array(offsets, shingles),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _build_candidate_groups(
    sets: DataFrame, min_percent: int, store: Store
) -> DataFrame:
    """Return (family, set_id, weight) rows such that any two similar sets share a group."""
    weight = F.size("shingles")
    size = col("n_shingles")
    # Unshared shingles are the rarest, so they occupy the first positions of the prefix.
    prefix_length = weight - ceil(size * min_percent / 100) + 1
    postings = sets.select(
        "set_id",
        prefix_length.alias("prefix_length"),
        explode("shingles").alias("shingle"),
    )
    frequencies = postings.groupBy("shingle").agg(count("*").alias("frequency"))
    frequency_window = Window.partitionBy("set_id").orderBy("frequency", "shingle")
    prefixes = store(
        lookup(postings, frequencies, ["shingle"])
        .withColumn("position", row_number().over(frequency_window))
        .filter("position <= prefix_length AND frequency > 1")
        .select("set_id", col("shingle").alias("family"), col("set_id").alias("name"))
    )
    initial_groups = store(_merge_groups_by_min_label(prefixes))
    min_group_id = F.min("family").over(Window.partitionBy("set_id"))
    merged = _merge_groups_by_min_label(initial_groups.withColumn("name", min_group_id))
    return store(merged.join(sets.select("set_id", weight.alias("weight")), "set_id"))


def _merge_groups_by_min_label(members: DataFrame) -> DataFrame:
    """Drop singleton groups, relabel the rest by their minimum ``name`` and merge equal labels."""
    labels = (
        members.groupBy("family")
        .agg(F.min("name").alias("new_name"), count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    relabelled = lookup(members, labels, ["family"])
    return relabelled.select(col("new_name").alias("family"), "set_id").distinct()


def _partition_groups(members: DataFrame) -> DataFrame:
    """Hash-partition each group into ``n_parts``, with unresolved sets in the first ``n_open``."""

    def count_partitions(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / PART_SHINGLES)

    is_resolved = col("settled")
    set_hash = xxhash64("set_id")
    counts = members.groupBy("family").agg(
        count_partitions(~is_resolved).alias("n_open"),
        count_partitions(is_resolved).alias("n_settled"),
    )
    n_open = col("n_open")
    n_settled = col("n_settled")
    partition_id = when(is_resolved, n_open + pmod(set_hash, n_settled)).otherwise(
        pmod(set_hash, n_open)
    )
    return lookup(members, counts, ["family"]).withColumns(
        {"part": partition_id, "n_parts": n_open + n_settled}
    )


def _build_diagonal_tiles(partitioned: DataFrame) -> DataFrame:
    """Build one tile per partition, adding the group's representative set to each to link them."""
    tiles = partitioned.select("family", col("part").alias("tile"), "set_id")
    representatives = partitioned.filter(col("n_parts") > 1).select(
        "family", "part", "family"
    )
    return (
        tiles.union(representatives).distinct().withColumn("component", col("set_id"))
    )


def _mark_largest_component(members: DataFrame, stars: DataFrame) -> DataFrame:
    """Mark the members of each group's largest component as resolved (``settled``).

    They are already connected, so further edges between them are redundant.
    """
    labelled = _with_component(members, stars)
    largest = (
        labelled.groupBy("family", "component")
        .count()
        .groupBy("family")
        .agg(F.max(struct("count", "component"))["component"].alias("largest"))
    )
    return lookup(labelled, largest, ["family"]).withColumn(
        "settled", col("component") == col("largest")
    )


def _build_unresolved_tiles(partitioned: DataFrame) -> DataFrame:
    """Build tiles that pair each unresolved partition once with every partition in its group."""
    n_pairs = when(col("settled"), col("n_open")).otherwise(col("n_parts"))
    pairs = partitioned.withColumn("met", explode(sequence(lit(0), n_pairs - 1)))
    tile = least("part", "met") * col("n_parts") + greatest("part", "met")
    return pairs.withColumn("tile", tile)


def _with_component(rows: DataFrame, stars: DataFrame) -> DataFrame:
    joined = lookup(rows, stars.withColumnRenamed("high", "set_id"), ["set_id"], "left")
    return joined.withColumn("component", coalesce("low", "set_id")).drop("low")


def _build_skip_index(tile: pa.Table) -> SkipIndex:
    return SkipIndex(
        tile["n_shingles"].to_numpy(),
        *from_list_array(tile["shingles"].combine_chunks()),
    )


def _find_spanning_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return at most one edge per known component, with the same connectivity as the full edge set.

    Once a component covers most of the tile, its sets are no longer queried, because queries from
    the remaining sets will find any edges to them.
    """
    tile = tile.sort_by("set_id")
    component_ids, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
    roots = np.arange(len(component_ids))
    pending = 2 * np.bincount(labels)[labels] <= len(labels)
    for query_idx, matches in _build_skip_index(tile).answers(min_percent, pending):
        roots_to_merge = roots[labels[np.append(matches, query_idx)]]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        in_component = roots[labels] == roots_to_merge.min()
        if 2 * in_component.sum() > len(labels):
            pending[in_component] = False
    is_merged = roots != np.arange(len(component_ids))
    return pa.table(
        {"high": component_ids[is_merged], "low": component_ids[roots[is_merged]]}
    )


def _find_all_edges(tile: pa.Table, min_percent: int) -> Iterator[pa.RecordBatch]:
    ids = tile["set_id"].to_numpy()
    for query_idx, matches in _build_skip_index(tile).answers(
        min_percent, np.ones(len(ids), bool)
    ):
        other_ids = ids[matches][ids[matches] > ids[query_idx]]
        yield pa.record_batch(
            {
                "set_id": np.full(len(other_ids), ids[query_idx]),
                "other_set_id": other_ids,
            }
        )
