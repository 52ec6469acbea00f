"""Bloom filter pruning, to avoid shuffling rows that cannot match a join.

Join keys are hashed into a Bloom filter, stored as a table of 64-bit words. Its row count is
bounded, so it can always be broadcast. There are no false negatives. False positives increase as
the key count reaches tens of millions, but only add work for the exact join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from tillhouse.functions.columns import any_of, quoted

FILTER_WORDS = 1 << 20

# Offsets into a key's hash that supply its bit positions. The low bits select the word.
_HASH_BIT_OFFSETS = (40, 46, 52)


class BloomFilter(NamedTuple):
    """A membership test of a row's ``values`` against ``keys``, which has the same column types."""

    values: Sequence[Column | str]
    keys: DataFrame


def split_by_bloom_filters(
    rows: DataFrame, filters: Sequence[BloomFilter]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for any filter and definite non-matches. Null matches null.

    Both outputs scan ``rows``, which must be deterministic and should be cheap to read.
    """
    joined_df, conditions, temp_cols = rows, [], []
    for index, (values, keys) in enumerate(filters):
        if _get_column_types(rows.select(*values)) != _get_column_types(keys):
            # Equal values of different types hash differently, so no rows can be pruned.
            return rows, rows.limit(0)
        word, bits = f"_word_{index}", f"_bits_{index}"
        key_hash = xxhash64(*map(quoted, keys.columns))
        row_hash = xxhash64(*values)
        words = keys.groupBy(_word_index(key_hash).alias(word)).agg(
            bit_or(_bit_mask(key_hash)).alias(bits)
        )
        joined_df = joined_df.join(
            broadcast(words), _word_index(row_hash) == col(word), "left"
        )
        conditions.append(
            col(bits).bitwiseAND(_bit_mask(row_hash)).eqNullSafe(_bit_mask(row_hash))
        )
        temp_cols += [word, bits]
    may_match = any_of(conditions)
    return joined_df.filter(may_match).drop(*temp_cols), joined_df.filter(
        ~may_match
    ).drop(*temp_cols)


def _get_column_types(rows: DataFrame) -> list[str]:
    return [dtype for _, dtype in rows.dtypes]


def _word_index(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(FILTER_WORDS - 1)


def _bit_mask(key_hash: Column) -> Column:
    positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _HASH_BIT_OFFSETS
    ]
    bits = [call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
