"""Joins that reduce shuffle size when lookup tables are too large to broadcast.

Spark's row-based shuffle takes several times the space of the stored data. Here each task packs
its rows for a bucket into one compressed, columnar block. Spark shuffles the blocks, and each
bucket's rows (the probe side) are streamed against its part of the lookup table (the build side).
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, pmod, sequence, when, xxhash64
from pyspark.sql.types import StructType

from tillhouse.functions.columns import quoted
from tillhouse.operators.joins import lookup
from tillhouse.session import is_broadcastable

# Pickle task functions by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKET_ROWS = 1 << 20

# With more buckets than this, blocks would hold too few rows to compress.
_MAX_BUCKETS = 1 << 10
_CHUNK_BYTES = 32 << 20
_BATCH_ROWS = 10_000
_BLOCK_SCHEMA = "bucket int, content binary"

Batches = Iterator[pa.RecordBatch]


def lookup_packed(rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run an inner ``lookup`` against each of ``tables``, a mapping of join key to lookup table.

    All inputs are read more than once, so they should be materialized. To handle skew, a hot key's
    rows are spread across all buckets and its lookup row is replicated to every bucket.
    """
    packed_keys = [
        key for key, lookup_df in tables.items() if _should_pack(rows, lookup_df, key)
    ]
    hot_hashes = {}
    n_buckets = rows.sparkSession.sparkContext.defaultParallelism
    if packed_keys:
        n_rows = rows.count() + max(tables[key].count() for key in packed_keys)
        n_buckets = max(min(n_buckets, _MAX_BUCKETS), n_rows // BUCKET_ROWS + 1)
        if n_buckets <= _MAX_BUCKETS:
            hashes = rows.select(*[xxhash64(key).alias(key) for key in packed_keys])
            frequent_items = hashes.freqItems(packed_keys, 1 / (2 * n_buckets)).first()
            hot_hashes = dict(zip(packed_keys, frequent_items, strict=True))
    for key, lookup_df in tables.items():
        if key in hot_hashes:
            rows = _lookup_in_blocks(rows, lookup_df, key, hot_hashes[key], n_buckets)
        else:
            rows = lookup(rows, lookup_df, [key])
    return rows


def _should_pack(rows: DataFrame, table: DataFrame, key: str) -> bool:
    """Check that the join key types match and ``table`` is too large to broadcast.

    Equal keys of different types hash differently and would fail to match.
    """
    return rows.schema[key].dataType == table.schema[
        key
    ].dataType and not is_broadcastable(table)


def _lookup_in_blocks(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_hashes: list[int],
    n_buckets: int,
) -> DataFrame:
    def hash_bucket(*columns: str) -> Column:
        return pmod(xxhash64(*map(quoted, columns)), n_buckets).cast("int")

    is_hot = xxhash64(key).isin(hot_hashes)
    key_bucket = hash_bucket(key)
    row_bucket = hash_bucket(*rows.columns)
    all_buckets = sequence(lit(0), lit(n_buckets - 1))
    attributes = lookup_df.drop(key)
    build_df = lookup_df.select(key, *map(quoted, attributes.columns))
    build_blocks = _to_blocks(
        build_df, explode(when(is_hot, all_buckets).otherwise(array(key_bucket)))
    )
    probe_blocks = _to_blocks(rows, when(is_hot, row_bucket).otherwise(key_bucket))
    schema = StructType([*rows.schema, *attributes.schema]).toNullable()
    return (
        build_blocks.withColumn("is_streamed", lit(False))
        .union(probe_blocks.withColumn("is_streamed", lit(True)))
        .repartitionById(n_buckets, "bucket")
        .sortWithinPartitions("bucket", "is_streamed")
        .mapInArrow(
            partial(_join_buckets, rows.columns.index(key)),
            _to_positional_schema(schema),
        )
        .toDF(*schema.names)
    )


def _to_positional_schema(schema: StructType) -> StructType:
    """Rename fields by position so that tasks can handle arbitrary column names."""
    positional_schema = StructType()
    for index, field in enumerate(schema):
        positional_schema.add(f"c{index}", field.dataType)
    return positional_schema


def _to_blocks(rows: DataFrame, bucket: Column) -> DataFrame:
    bucketed_df = rows.select("*", bucket).toDF(
        *_to_positional_schema(rows.schema).names, "bucket"
    )
    return bucketed_df.mapInArrow(_pack, _BLOCK_SCHEMA)


def _pack(batches: Batches) -> Batches:
    for chunk in _coalesce_tables(pa.table(batch) for batch in batches):
        sorted_chunk = chunk.sort_by("bucket")
        runs = np.unique(
            sorted_chunk["bucket"].to_numpy(), return_index=True, return_counts=True
        )
        for bucket, start, n_rows in zip(*runs, strict=True):
            sink = pa.BufferOutputStream()
            rows = sorted_chunk.slice(start, n_rows).drop("bucket")
            pq.write_table(
                rows,
                sink,
                compression="zstd",
                use_dictionary=False,
                write_statistics=False,
            )
            content = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {"bucket": pa.array([bucket], pa.int32()), "content": [content]}
            )


def _join_buckets(key_index: int, batches: Batches) -> Batches:
    """Join each bucket. Build-side blocks must come first, with the join key in column 0."""
    blocks = (block for batch in batches for block in batch.to_pylist())
    for _, bucket_blocks in groupby(blocks, itemgetter("bucket")):
        table = None
        for is_streamed, side_blocks in groupby(
            bucket_blocks, itemgetter("is_streamed")
        ):
            unpacked = (_unpack(block["content"]) for block in side_blocks)
            if not is_streamed:
                table = pa.concat_tables(unpacked).combine_chunks()
            elif table is not None:
                for chunk in _coalesce_tables(unpacked):
                    yield from _join_chunk(chunk, key_index, table).to_batches(
                        _BATCH_ROWS
                    )


def _unpack(content: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)


def _join_chunk(rows: pa.Table, key_index: int, table: pa.Table) -> pa.Table:
    """Inner join a chunk to ``table``, clustering output by lookup row for better compression."""
    indices = pc.index_in(rows[key_index], table[0])
    matched = pc.sort_indices(indices)[: len(indices) - indices.null_count]
    columns = [
        *rows.take(matched).columns,
        *table.remove_column(0).take(indices.take(matched)).columns,
    ]
    return pa.table({f"c{index}": column for index, column in enumerate(columns)})


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for table in tables:
        buffer.append(table)
        n_bytes += table.nbytes
        if n_bytes >= _CHUNK_BYTES:
            yield pa.concat_tables(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)
