"""Update token counts incrementally after edits, without re-encoding the whole document.

A text is split at pre-token boundaries into leaves of about ``LEAF_BYTES``, which can be encoded
independently. A segment tree over the leaves sums their character and token counts. The leaves an
edit affects are found by descending the character sums. Only those are re-encoded, along with the
leaves holding the character on either side, since an edit can shift a pre-token boundary there.
The changes then propagate up to the root, which holds the document's token count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tillhouse.llm.support.arrays import is_run_start
from tillhouse.llm.support.corpus import Corpus, ship_library
from tillhouse.llm.support.tokenizer import load_encoder
from tillhouse.llm.support.words import CHUNK_BYTES, iter_text_chunks
from tillhouse.operators.joins import union_all

LEAF_BYTES = 256

_INDEX_SCHEMA = "doc_id long, text string, n_tokens long, char_sums array<int>, token_sums array<int>"
_EDIT_STATS_SCHEMA = "n_tokens_before long, n_edits long, reencoded_chars long"
_SUMS_TYPE = pa.list_(pa.int32())

Leaves = tuple[list[int], list[int]]


def index_token_counts(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each document with n_tokens and its segment tree (char_sums, token_sums in heap order).

    Null or empty texts have zero tokens. Rows with a null id are dropped, and duplicate ids keep
    only the maximum text. Other columns are ignored. Empty input produces an empty result.
    """
    texts_df = Corpus.of(docs_df).rows.withColumn("text", make_valid_utf8("text"))
    return texts_df.mapInArrow(partial(_build_trees, tokenizer_path), _INDEX_SCHEMA)


def apply_edits(
    index_df: DataFrame, edits_df: DataFrame, tokenizer_path: str
) -> DataFrame:
    """Apply edits to the index, adding n_tokens_before, n_edits and reencoded_chars per document.

    Each edit (doc_id, edit_no, position, n_deleted, inserted) replaces characters in the text left
    by earlier edits. Edits are ordered by edit_no, nulls first, with ties broken by the other
    columns. Duplicate rows are each applied. Ranges are clamped to the text. A null position means
    the end of the text, and a null n_deleted or inserted deletes or inserts nothing, respectively.
    Edits to unknown documents are ignored.

    A document's edits are streamed, so memory use does not depend on how many there are.
    """
    ship_library(index_df.sparkSession)
    typed_edits_df = edits_df.select(
        *[
            col(name).cast("long")
            for name in ("doc_id", "edit_no", "position", "n_deleted")
        ],
        make_valid_utf8(col("inserted").cast("string")).alias("inserted"),
    )
    return (
        union_all(
            [
                index_df.select("doc_id", "text", "char_sums", "token_sums"),
                typed_edits_df,
            ]
        )
        .dropna(subset="doc_id")
        .repartition("doc_id")
        .sortWithinPartitions(
            "doc_id", col("text").isNull(), *typed_edits_df.columns[1:]
        )
        .mapInArrow(
            partial(_edit_trees, tokenizer_path),
            f"{_INDEX_SCHEMA}, {_EDIT_STATS_SCHEMA}",
        )
    )


@dataclass
class SegmentTree:
    """Character and token sums in heap order: node 1 is the root, and leaves fill the second half."""

    leaves: list[str]
    chars: list[int]
    tokens: list[int]
    stale: set[int] = field(default_factory=set)

    @classmethod
    def over(cls, text: str, chars: list[int], tokens: list[int]) -> SegmentTree:
        return cls(_split_by_lengths(text, chars[len(chars) // 2 :]), chars, tokens)

    def edit(self, position: int | None, n_deleted: int, inserted: str) -> None:
        """Apply an edit, merging the affected leaves and their context and marking them stale."""
        length = self.chars[1]
        start = length if position is None else min(max(position, 0), length)
        end = min(start + max(n_deleted, 0), length)
        first_leaf, first_offset = self._locate(max(start - 1, 0))
        last_leaf, last_offset = (
            self._locate(min(end, length - 1)) if length else (first_leaf, 0)
        )
        head = self.leaves[first_leaf][: start - first_offset]
        tail = self.leaves[last_leaf][end - last_offset :]
        for leaf in range(first_leaf, last_leaf + 1):
            self.leaves[leaf] = head + inserted + tail if leaf == first_leaf else ""
            _set_leaf(self.chars, leaf, len(self.leaves[leaf]))
            self.stale.add(leaf)

    def refresh(self, encoded: dict[int, Leaves]) -> None:
        """Update the stale leaves' token counts. Rebuild the tree if a leaf has grown too large."""
        for leaf, (_, tokens) in encoded.items():
            _set_leaf(self.tokens, leaf, sum(tokens))
        self.stale.clear()
        if any(len(chars) > 4 for chars, _ in encoded.values()):
            n_leaves = len(self.leaves)
            leaf_counts = [
                encoded.get(leaf, ([len(text)], [self.tokens[n_leaves + leaf]]))
                for leaf, text in enumerate(self.leaves)
                if text
            ]
            self.chars = _build_sum_heap([n for chars, _ in leaf_counts for n in chars])
            self.tokens = _build_sum_heap(
                [n for _, tokens in leaf_counts for n in tokens]
            )
            self.leaves = _split_by_lengths(
                "".join(self.leaves), self.chars[len(self.chars) // 2 :]
            )

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the index and starting character offset of the leaf containing ``position``."""
        node, offset = 1, 0
        while node < len(self.leaves):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node - len(self.leaves), offset


def _split_by_lengths(text: str, lengths: Sequence[int]) -> list[str]:
    return [text[start:end] for start, end in pairwise(accumulate(lengths, initial=0))]


def _build_sum_heap(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    heap = level = leaves + [0] * (width - len(leaves))
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        heap = level + heap
    return [0, *heap]


def _set_leaf(sums: list[int], leaf: int, value: int) -> None:
    node = len(sums) // 2 + leaf
    delta = value - sums[node]
    while node:
        sums[node] += delta
        node //= 2


def _encode_leaves(tokenizer_path: str, texts: pa.Array) -> Iterator[Leaves]:
    """Yield the per-leaf character and token counts of each text."""
    segments = load_encoder(tokenizer_path).segment(texts)
    segment_counts = np.diff(segments.offsets)
    text_starts = segments.starts[np.repeat(segments.offsets[:-1], segment_counts)]
    leaf_starts = np.flatnonzero(
        is_run_start(text_starts, (segments.starts - text_starts) // LEAF_BYTES)
    )
    is_char_start = segments.data & 0xC0 != 0x80
    chars = np.add.reduceat(
        is_char_start, segments.starts[leaf_starts], dtype=np.int32
    ).tolist()
    tokens = np.add.reduceat(segments.n_tokens, leaf_starts).tolist()
    for start, end in pairwise(np.searchsorted(leaf_starts, segments.offsets)):
        yield chars[start:end], tokens[start:end]


def _build_trees(
    tokenizer_path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        leaves = list(_encode_leaves(tokenizer_path, chunk["text"]))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": chunk["text"],
                "n_tokens": [sum(tokens) for _, tokens in leaves],
                "char_sums": pa.array(
                    [_build_sum_heap(chars) for chars, _ in leaves], _SUMS_TYPE
                ),
                "token_sums": pa.array(
                    [_build_sum_heap(tokens) for _, tokens in leaves], _SUMS_TYPE
                ),
            }
        )


def _edit_trees(
    tokenizer_path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(offset, 1024)
        for batch in batches
        for offset in range(0, len(batch), 1024)
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    edited_docs, n_chars = [], 0
    for doc_id, doc_rows in groupby(rows, itemgetter("doc_id")):
        doc = next(doc_rows)
        if doc["text"] is None:
            continue
        tree = SegmentTree.over(doc["text"], doc["char_sums"], doc["token_sums"])
        n_edits = 0
        for edit in (row for row in doc_rows if row["text"] is None):
            tree.edit(edit["position"], edit["n_deleted"] or 0, edit["inserted"] or "")
            n_edits += 1
        edited_docs.append((doc_id, tree, n_edits))
        n_chars += tree.chars[1] + LEAF_BYTES
        if n_chars >= CHUNK_BYTES:
            yield _recount_tokens(tokenizer_path, *zip(*edited_docs, strict=True))
            edited_docs, n_chars = [], 0
    if edited_docs:
        yield _recount_tokens(tokenizer_path, *zip(*edited_docs, strict=True))


def _recount_tokens(
    tokenizer_path: str,
    doc_ids: Sequence[int],
    trees: Sequence[SegmentTree],
    n_edits: Sequence[int],
) -> pa.RecordBatch:
    """Re-encode the stale leaves of multiple documents in one call and return the updated rows."""
    stale_texts = [[tree.leaves[leaf] for leaf in sorted(tree.stale)] for tree in trees]
    n_tokens_before = [tree.tokens[1] for tree in trees]
    texts = pa.array(
        [text for leaf_texts in stale_texts for text in leaf_texts], pa.large_string()
    )
    encoded = _encode_leaves(tokenizer_path, texts)
    for tree in trees:
        tree.refresh({leaf: next(encoded) for leaf in sorted(tree.stale)})
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": ["".join(tree.leaves) for tree in trees],
            "n_tokens": [tree.tokens[1] for tree in trees],
            "char_sums": pa.array([tree.chars for tree in trees], _SUMS_TYPE),
            "token_sums": pa.array([tree.tokens for tree in trees], _SUMS_TYPE),
            "n_tokens_before": n_tokens_before,
            "n_edits": n_edits,
            "reencoded_chars": [
                sum(map(len, leaf_texts)) for leaf_texts in stale_texts
            ],
        }
    )
