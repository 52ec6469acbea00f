"""Jaccard similarity self-join over one bounded tile of sets, with set-relation skipping.

This follows Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity
Join" (2017). Thresholds are integer percentages, so that every comparison is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.support.arrays import (
    distinct_fingerprints,
    lengths_to_offsets,
    is_run_start,
    segment_ids,
    concat_ranges,
    segment_sums,
)


class SkipIndex:
    """An inverted index with posting lists split into blocks by set size, each sorted by position.

    Set ``i`` has ``sizes[i]`` elements. Only those that may occur in another set need to be passed,
    as ``elements[offsets[i]:offsets[i + 1]]``. Positions count from a set's rarest element.
    """

    def __init__(
        self, sizes: np.ndarray, offsets: np.ndarray, elements: np.ndarray
    ) -> None:
        self._sizes, self._offsets = sizes, offsets
        self._stride = int(sizes.max()) + 1
        set_ids = segment_ids(np.diff(offsets))

        _, codes = distinct_fingerprints(elements)
        frequencies = np.bincount(codes)
        ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        self._tokens = np.sort(set_ids * len(ranks) + ranks[codes]) % len(ranks)
        self._list_offsets = lengths_to_offsets(np.sort(frequencies))
        self._positions = (sizes - offsets[1:])[set_ids] + np.arange(len(set_ids))

        block_keys = self._tokens * self._stride + sizes[set_ids]
        order = np.lexsort((self._positions, block_keys))
        is_block_start = is_run_start(block_keys[order])
        self._entries = set_ids[order]
        self._entry_keys = (
            np.cumsum(is_block_start) - 1
        ) * self._stride + self._positions[order]
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_keys = block_keys[order[is_block_start]]

    def answers(
        self, threshold_pct: int, pending: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each pending set with the other sets whose similarity is at least ``threshold_pct``.

        The caller may clear ``pending`` flags during iteration. Only some sets probe the index.
        They lower the threshold by ``slack``, which by the triangle inequality covers the matches
        of all sets within ``slack`` of them. Those matches are then derived without another probe.
        """
        slack = min(10, threshold_pct // 2)
        for probe in range(len(pending)):
            if not pending[probe]:
                continue
            pending[probe] = False
            candidate_ids = np.union1d(
                self.candidates(probe, threshold_pct - slack), probe
            )
            overlaps = self._overlaps(probe, candidate_ids)
            yield probe, self._similar(probe, candidate_ids, overlaps, threshold_pct)
            for neighbor in self._similar(probe, candidate_ids, overlaps, 100 - slack):
                if pending[neighbor]:
                    pending[neighbor] = False
                    neighbor_overlaps = (
                        overlaps + self._overlap_changes(probe, neighbor)[candidate_ids]
                    )
                    yield neighbor, self._similar(
                        neighbor, candidate_ids, neighbor_overlaps, threshold_pct
                    )

    def candidates(self, probe: int, threshold_pct: int) -> np.ndarray:
        """Return the sets that pass the length, prefix and positional filters for ``probe``.

        All sets in a block need the same minimum overlap, so the scan stops at the first entry
        positioned too late to reach it. If the probe element is too late, the block is skipped.
        """
        size = self._sizes[probe]
        probe_slice = slice(*self._offsets[probe : probe + 2])
        min_size = -(-size * threshold_pct // 100)
        max_size = min(size * 100 // threshold_pct, self._stride - 1)
        in_prefix = self._positions[probe_slice] <= size - min_size
        list_keys = self._tokens[probe_slice][in_prefix] * self._stride
        first_blocks = np.searchsorted(self._block_keys, list_keys + min_size)
        n_blocks = (
            np.searchsorted(self._block_keys, list_keys + max_size, "right")
            - first_blocks
        )

        blocks = concat_ranges(first_blocks, n_blocks)
        set_sizes = self._block_keys[blocks] % self._stride
        min_overlaps = -(-(size + set_sizes) * threshold_pct // (100 + threshold_pct))
        can_match = (
            size - np.repeat(self._positions[probe_slice][in_prefix], n_blocks)
            >= min_overlaps
        )
        blocks = blocks[can_match]
        last_positions = (set_sizes - min_overlaps)[can_match]
        ends = np.searchsorted(
            self._entry_keys, blocks * self._stride + last_positions, "right"
        )
        return np.flatnonzero(self._count_entries(self._block_starts[blocks], ends))

    def _overlaps(self, probe: int, candidate_ids: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(len(self._list_offsets), bool)
        in_probe[self._set(probe)] = True
        lengths = self._offsets[candidate_ids + 1] - self._offsets[candidate_ids]
        is_shared = in_probe[
            self._tokens[concat_ranges(self._offsets[candidate_ids], lengths)]
        ]
        return segment_sums(is_shared, lengths_to_offsets(lengths))

    def _overlap_changes(self, probe: int, neighbor: int) -> np.ndarray:
        """Return each set's overlap with ``neighbor`` minus its overlap with ``probe``."""

        def count_difference_overlaps(left: int, right: int) -> np.ndarray:
            tokens = np.setdiff1d(self._set(left), self._set(right), assume_unique=True)
            return self._count_entries(
                self._list_offsets[tokens], self._list_offsets[tokens + 1]
            )

        return count_difference_overlaps(neighbor, probe) - count_difference_overlaps(
            probe, neighbor
        )

    def _similar(
        self,
        set_id: int,
        candidate_ids: np.ndarray,
        overlaps: np.ndarray,
        threshold_pct: int,
    ) -> np.ndarray:
        union_sizes = self._sizes[set_id] + self._sizes[candidate_ids] - overlaps
        return candidate_ids[
            (100 * overlaps >= threshold_pct * union_sizes) & (candidate_ids != set_id)
        ]

    def _count_entries(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        entries = self._entries[concat_ranges(starts, ends - starts)]
        return np.bincount(entries, minlength=len(self._sizes))

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]
