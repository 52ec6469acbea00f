"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Whether a line starts inside quotes depends on all preceding lines, but only through one bit of
state. Each line preserves that quote state, toggles it, or resets it to a fixed value. The state is
therefore determined by the last reset and the number of toggles since, both of which are cumulative
aggregates over the lines.

The first scan computes each split's state transition, which determines the start state of every
split. The second concatenates lines one batch at a time, so no task holds a whole split in memory.
Only fragments of records that cross a batch boundary are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.csv_text import has_unclosed_quote, records
from tillhouse.sources.scratch import materialize

# Pickle this module's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The parser state between lines is the open record's starting line number, or one of these sentinels.
_CLOSED, _BEGUN_EARLIER = -2, -1

_END_STATES_SCHEMA = "split long, if_outside long, if_inside long"
_FRAGMENTS_SCHEMA = "file long, number long, piece long, text binary"

Batches = Iterator[pa.RecordBatch]


def records_from_lines(
    lines_df: DataFrame, splits_by_file: Sequence[Sequence[int]]
) -> DataFrame:
    """Assemble lines into CSV records and materialize the result.

    Returns each ``record`` with its ``file``, starting line ``number`` and ``index`` among the
    records that share that number.

    ``lines_df`` must be a scan that reads each split's lines in order within one task. It has a
    ``text`` column and the integer columns ``file``, ``split`` and ``number`` (non-negative).
    ``splits_by_file`` lists the splits of each file in order.

    If a file ends with an unclosed quote, so does one of its records.
    """
    text = col("text")
    fragment_start = col("piece")
    stays_in_quotes = ~text.contains('"') | has_unclosed_quote(concat(lit('"'), text))
    transitions_df = lines_df.withColumns(
        {
            "if_outside": has_unclosed_quote(text),
            "if_inside": stays_in_quotes,
            "text": text.cast("binary"),
        }
    )
    fragments_df = transitions_df.mapInArrow(
        partial(
            _assemble_fragments, _resolve_start_states(transitions_df, splits_by_file)
        ),
        _FRAGMENTS_SCHEMA,
    )

    fragment_text = text.cast("string")
    record_array = when(
        fragment_start.isNull(), records(fragment_text, starts_file=False)
    ).otherwise(array(fragment_text))
    materialized_df = materialize(
        fragments_df.select(
            "file", "number", fragment_start, _index_records(record_array)
        )
    )
    sorted_fragments = sort_array(collect_list(struct(fragment_start, "record")))[
        "record"
    ]
    reassembled_df = (
        materialized_df.filter(fragment_start.isNotNull())
        .groupBy("file", "number")
        .agg(array_join(sorted_fragments, "\n").alias("text"))
        .select("file", "number", _index_records(records(text, starts_file=False)))
    )
    return (
        materialized_df.filter(fragment_start.isNull())
        .drop("piece")
        .unionByName(materialize(reassembled_df))
    )


def _index_records(record_array: Column) -> Column:
    """Explode records with an index, since bare carriage returns can put several in one line group."""
    return posexplode(record_array).alias("index", "record")


def _resolve_start_states(
    transitions_df: DataFrame, splits_by_file: Sequence[Sequence[int]]
) -> dict[int, int]:
    """Map each split that starts inside quotes to the starting line number of its open record."""
    if all(len(file_splits) == 1 for file_splits in splits_by_file):
        return {}
    state_changes_df = transitions_df.filter(
        col("if_outside") | ~col("if_inside")
    ).drop("text")
    end_states = {
        row["split"]: row[1:]
        for row in state_changes_df.mapInArrow(
            _compute_end_states, _END_STATES_SCHEMA
        ).collect()
    }
    start_states = {}
    for file_splits in splits_by_file:
        state = _CLOSED
        for split in file_splits:
            if_outside, if_inside = end_states.get(split, (_CLOSED, _BEGUN_EARLIER))
            if state == _CLOSED:
                state = if_outside
            else:
                start_states[split] = state
                state = state if if_inside == _BEGUN_EARLIER else if_inside
    return start_states


def _compute_end_states(batches: Batches) -> Batches:
    """Yield each split's end state for both possible start states: outside and inside quotes."""
    for split, split_batches in _group_by_split(batches):
        states = [_CLOSED, _BEGUN_EARLIER]
        for batch in split_batches:
            states = [_find_record_start_lines(batch, state)[1] for state in states]
        yield pa.record_batch(
            {"split": [split], "if_outside": states[:1], "if_inside": states[1:]}
        )


def _assemble_fragments(start_states: Mapping[int, int], batches: Batches) -> Batches:
    """Concatenate the lines of each record within a batch.

    ``piece`` is null for a complete record, or the fragment's first line number for a partial one.
    """
    for split, split_batches in _group_by_split(batches):
        state = start_states.get(split, _CLOSED)
        for batch in split_batches:
            record_starts, state = _find_record_start_lines(batch, state)
            boundaries = _find_run_boundaries(record_starts)
            start_indices = boundaries[:-1]
            fragment_starts = batch["number"].to_numpy()[start_indices]
            is_complete = record_starts[start_indices] == fragment_starts
            is_complete[-1] &= state == _CLOSED
            grouped_lines = pa.ListArray.from_arrays(
                boundaries.astype(np.int32), batch["text"]
            )
            yield pa.record_batch(
                {
                    "file": batch["file"].take(start_indices),
                    "number": record_starts[start_indices],
                    "piece": pa.array(fragment_starts, mask=is_complete),
                    "text": pc.binary_join(
                        grouped_lines, pa.scalar(b"\n", batch["text"].type)
                    ),
                }
            )


def _find_record_start_lines(
    batch: pa.RecordBatch, state: int
) -> tuple[np.ndarray, int]:
    """Return the starting line number of each line's record, and the state after the batch."""
    if_outside, if_inside = (
        np.array(batch[name]) for name in ("if_outside", "if_inside")
    )
    was_in_quotes = state != _CLOSED
    toggle_counts = np.cumsum(if_outside & ~if_inside)
    last_reset = np.maximum.accumulate(
        np.where(if_outside == if_inside, np.arange(len(batch)), -1)
    )
    parity_offset = np.where(
        last_reset < 0, was_in_quotes, (if_outside - toggle_counts)[last_reset]
    )
    ends_in_quotes = (parity_offset + toggle_counts) % 2 == 1
    starts_in_quotes = np.append(was_in_quotes, ends_in_quotes[:-1])
    record_starts = np.maximum.accumulate(
        np.where(starts_in_quotes, state, batch["number"].to_numpy())
    )
    return record_starts, int(record_starts[-1]) if ends_in_quotes[-1] else _CLOSED


def _group_by_split(batches: Batches) -> Iterator[tuple[int, Batches]]:
    batch_slices = (
        batch[start:end]
        for batch in batches
        if len(batch)
        for start, end in pairwise(_find_run_boundaries(batch["split"].to_numpy()))
    )
    return groupby(batch_slices, lambda batch: batch["split"][0].as_py())


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the last run's end index."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
