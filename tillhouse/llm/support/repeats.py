"""Separate the first occurrence of each fingerprint from its duplicates.

An occurrence is a record holding a fingerprint followed by location fields, such as a document id.
Deduplicating each batch before the shuffle reduces a frequent fingerprint to one record per batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.support.arrays import is_run_start, sort_fingerprints
from tillhouse.llm.support.parcels import coalesce_matrices


class Duplicates(NamedTuple):
    """Duplicate occurrences, each paired with an earlier occurrence of the same fingerprint."""

    later: np.ndarray
    earlier: np.ndarray


def split_first_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, Duplicates]:
    """Return the first occurrence of each fingerprint and the remaining duplicates."""
    order, keys = sort_fingerprints(occurrences[0])
    is_first = is_run_start(keys)
    tie_positions = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    record_indices = order[tie_positions]
    order[tie_positions] = record_indices[
        np.lexsort((*occurrences[:0:-1, record_indices], keys[tie_positions]))
    ]

    first_indices = order[is_first]
    earlier_indices = first_indices[np.cumsum(is_first)[~is_first] - 1]
    duplicates = Duplicates(
        occurrences.take(order[~is_first], axis=1),
        occurrences.take(earlier_indices, axis=1),
    )
    return occurrences.take(first_indices, axis=1), duplicates


def stream_duplicates(occurrences: Iterable[np.ndarray]) -> Iterator[Duplicates]:
    """Yield a bucket's duplicates, retaining only one record per distinct fingerprint in memory."""
    first_occurrences: list[np.ndarray] = []
    for chunk in coalesce_matrices(occurrences):
        *first_occurrences, duplicates = split_first_occurrences(
            np.hstack([*first_occurrences, chunk])
        )
        yield duplicates
