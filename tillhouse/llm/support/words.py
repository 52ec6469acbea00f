"""Vectorized word splitting and fingerprinting over the bytes of an Arrow batch."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.support.arrays import GOLDEN_RATIO, hash64, is_run_start

WHITESPACE = string.whitespace.encode()

# Intermediate arrays use tens of bytes per byte of text, so this bounds a task's memory.
CHUNK_BYTES = 2 << 20

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64).view(np.int64)
_MAX_VECTORIZED_LENGTH = 40
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``chunk_bytes`` (default ``CHUNK_BYTES``) of text each."""
    for batch in batches:
        _, offsets = get_utf8_buffers(batch["text"])
        starts = np.flatnonzero(
            is_run_start(offsets[:-1] // (chunk_bytes or CHUNK_BYTES))
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and each text's offset into it."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_any_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_values``."""
    if byte_values == WHITESPACE:
        return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    lookup_table = bytes(value in byte_values for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as byte ranges. ``offsets`` gives each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
        data, text_offsets = get_utf8_buffers(texts)
        in_word = ~is_any_of(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        return hash_byte_ranges(self.data, self.starts, self.ends - self.starts)

    def sequence_fingerprints(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return fingerprints of the sequences of ``lengths`` words beginning at ``start_indices``.

        Uses a polynomial rolling hash over prefix sums, so cost is independent of sequence length.
        """
        n_words = len(self.starts)
        powers = np.cumprod(np.full(n_words, GOLDEN_RATIO))
        inverse_powers = np.cumprod(np.full(n_words, _GOLDEN_RATIO_INVERSE))
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(self.fingerprints().view(np.uint64) * powers, out=prefix_sums[1:])
        return hash64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit fingerprint of each byte range, hashed in vectorized eight-byte steps."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_windows = np.ndarray(len(data) + 1, "<i8", padded, strides=1)

    def update_hash(
        state: np.ndarray, positions: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return hash64(
            state ^ (int64_windows[positions] & _LOW_BYTES[np.minimum(remaining, 8)])
        )

    hashes = update_hash(lengths * GOLDEN_RATIO.view(np.int64), starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_LENGTH, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = update_hash(
            hashes[pending], starts[pending] + offset, remaining
        )
        pending = pending[remaining > 8]
    hashes.view(np.uint64)[pending] = [
        xxhash.xxh3_64_intdigest(data[start : start + length])
        for start, length in zip(starts[pending], lengths[pending], strict=True)
    ]
    return hashes
