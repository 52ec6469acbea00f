"""Encode batches of texts with a ``tokenizers`` file, caching the token ids of each distinct word.

A tokenizer splits text into pre-tokens and encodes each independently. This module splits texts at
guaranteed pre-token boundaries and caches the ids of the resulting segments in a fixed-size hash
table. Most segments are common words, which then hit the cache and bypass the tokenizer.
"""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.support.arrays import lengths_to_offsets, concat_ranges
from tillhouse.llm.support.words import (
    WHITESPACE,
    hash_byte_ranges,
    is_any_of,
    get_utf8_buffers,
)

_SLOTS = 1 << 22
_REMEMBERED_IDS = 1 << 23
_SEGMENTS_PER_CALL = 4096

# Lead bytes of the two-byte and three-byte UTF-8 sequences that can be whitespace.
_TWO_BYTE_SPACES = b"\xc2"
_THREE_BYTE_SPACES = b"\xe1\xe2\xe3"

_PROBE_TEXT = "It's  a trial, e.g.\n\n of 12,5 words .\t\u00a0 É\u0301tat ,\r\nend. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in ``folder`` or $TOKENIZER_DIR. Executors must be able to read it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Return this Python worker's encoder, whose cache is reused across tasks."""
    return Encoder(Tokenizer.from_file(path))


@dataclass(frozen=True)
class Segments:
    """Independently encoded byte ranges. ``offsets`` gives each text's first segment."""

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray
    n_tokens: np.ndarray
    ids_at: np.ndarray


class Encoder:
    """Produces the ids of ``tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    If a probe text shows that the tokenizer merges across whitespace, texts are encoded unsplit.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._forget()
        self._cuts_texts = True
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe_text = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        _, ids = self.encode(pa.array([probe_text]))
        self._cuts_texts = (
            ids.tolist() == tokenizer.encode(probe_text, add_special_tokens=False).ids
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and flat token ids, appending ``end_id`` to each text if given."""
        segments = self.segment(texts)
        ids = self._ids[concat_ranges(segments.ids_at, segments.n_tokens)]
        offsets = lengths_to_offsets(segments.n_tokens)[segments.offsets]
        if end_id is None:
            return offsets, ids
        return offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)

    def segment(self, texts: pa.Array) -> Segments:
        """Split texts into segments and count the tokens in each."""
        if self._n_ids > _REMEMBERED_IDS:
            self._forget()
        data, text_offsets = get_utf8_buffers(texts)
        is_boundary = (
            _find_pre_token_ends(data)
            if self._cuts_texts
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)

        keys = hash_byte_ranges(data, starts, lengths)
        entries = self._table.take(keys & (_SLOTS - 1))
        misses = np.flatnonzero(entries["key"] != keys)
        new_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_entries = self._learn(
            new_keys,
            data.tobytes(),
            starts[unique_misses],
            boundaries[unique_misses + 1],
        )
        entries[misses] = new_entries[inverse]
        return Segments(
            data,
            starts,
            np.searchsorted(starts, text_offsets),
            entries["n_tokens"],
            entries["ids_at"],
        )

    def _forget(self) -> None:
        self._table = np.zeros(
            _SLOTS, [("key", "i8"), ("ids_at", "i4"), ("n_tokens", "i4")]
        )
        self._ids = np.empty(_REMEMBERED_IDS, np.int32)
        self._n_ids = 0

    def _learn(
        self, keys: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Encode and cache new segments, evicting any entries that occupy the same slots."""
        spans = map(slice, starts.tolist(), ends.tolist())
        texts = [data[span].decode(errors="replace") for span in spans]
        entries = np.empty(len(keys), self._table.dtype)
        entries["key"] = keys
        for offset in range(0, len(texts), _SEGMENTS_PER_CALL):
            batch = texts[offset : offset + _SEGMENTS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            n_tokens = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            entries["n_tokens"][offset : offset + len(batch)] = n_tokens
            entries["ids_at"][offset : offset + len(batch)] = (
                self._n_ids + lengths_to_offsets(n_tokens)[:-1]
            )
            self._append(encoded.ids)
        self._table[keys & (_SLOTS - 1)] = entries
        return entries

    def _append(self, ids: list[int]) -> None:
        end = self._n_ids + len(ids)
        if end > len(self._ids):
            self._ids = np.concatenate(
                [self._ids[: self._n_ids], np.empty(end, np.int32)]
            )
        self._ids[self._n_ids : end] = ids
        self._n_ids = end


def _find_pre_token_ends(data: np.ndarray) -> np.ndarray:
    """Mark positions where whitespace begins or a period or comma follows an ASCII letter.

    Whether a pre-token ends at these positions depends only on the adjacent characters.
    """
    may_end_space = data <= ord(" ")
    may_end_space[1:] |= is_any_of(data, _TWO_BYTE_SPACES)[:-1]
    may_end_space[2:] |= is_any_of(data, _THREE_BYTE_SPACES)[:-2]
    is_letter = is_any_of(data, string.ascii_letters.encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_any_of(data, WHITESPACE)[1:] & ~may_end_space[:-1]
    is_boundary[1:-1] |= is_any_of(data, b".,")[1:] & is_letter[:-1]
    return is_boundary
