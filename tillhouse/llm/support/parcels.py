"""Shuffle a few integers per word of a corpus without creating a Spark row for each word.

Records are the columns of an int64 matrix. Each task partitions its records into buckets by
fingerprint and emits one compressed row, a shuffle block, per bucket. Spark groups the blocks by
bucket, and the next stage reads each bucket's records back as matrices. The number of buckets
scales with the input, so bucket size stays bounded.

With very many buckets, each block would hold only a record or two. The shuffle then runs in
multiple hops, each resolving ``HOP_BITS`` more bits of the bucket id, as in a radix sort.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillhouse.llm.support.arrays import is_run_start
from tillhouse.llm.support.corpus import ship_library

BUCKET_RECORDS = 1 << 19
HOP_BITS = 10
SCHEMA = "bucket int, kind int, content binary"

_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "kind": pa.int32(), "content": pa.binary()}
)
_MAX_BUCKETS_PER_TASK = 64
_BATCH_BYTES = 4 << 20
_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


class RoutedRecords(NamedTuple):
    """Records of one kind to shuffle. Records with equal ``routes`` go to the same bucket.

    All records of a kind have the same fields. Their first ``random_bytes`` bytes, such as those
    of a fingerprint, are treated as incompressible and skip compression to save time.
    """

    kind: int
    routes: np.ndarray
    fields: np.ndarray
    random_bytes: int = 0


class ShuffleBlock(NamedTuple):
    """Serialized records for one bucket. A stage can emit a block as is to forward it to the next."""

    bucket: int
    kind: int
    content: bytes

    def open(self) -> np.ndarray:
        # The random bytes are stored uncompressed after the compressed frame.
        decompressed = _DECOMPRESSOR.decompress(self.content, allow_extra_data=True)
        data = np.frombuffer(decompressed, np.uint8)
        n_fields, n_records = data[:16].view(np.int64)
        first_record, varying_bits = (
            data[16 : 16 + 16 * n_fields].view(np.int64).reshape(2, n_fields, 1)
        )
        fields = np.repeat(first_record, n_records, axis=1)
        planes = data[16 + 16 * n_fields :]
        is_stored = varying_bits.view(np.uint8) != 0
        if n_random := np.count_nonzero(is_stored) * n_records - len(planes):
            planes = np.concatenate(
                [np.frombuffer(self.content, np.uint8)[-n_random:], planes]
            )
        _byte_planes(fields)[is_stored] = planes.reshape(-1, n_records)
        return fields


OutgoingRecords = Iterable[RoutedRecords | ShuffleBlock]
LocalRecords = Iterable[tuple[int, np.ndarray]]
BucketStep = Callable[[int, Iterator[ShuffleBlock]], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class BlockShuffle:
    """A DataFrame of blocks to be shuffled into ``2 ** bits`` buckets."""

    rows: DataFrame
    bits: int
    n_tasks: int | None = None

    @classmethod
    def send(
        cls,
        rows: DataFrame,
        map_func: Callable[[Iterator[pa.RecordBatch]], OutgoingRecords],
        size: int,
    ) -> BlockShuffle:
        """Shuffle the output of ``map_func`` on each partition, about ``size`` records in total.

        A task may be retried after some of its blocks have been read. If the records depend on
        row order, that order must therefore be deterministic.
        """
        return cls.send_to(rows, map_func, bucket_bits(size))

    @classmethod
    def send_to(
        cls,
        rows: DataFrame,
        map_func: Callable[[Iterator[pa.RecordBatch]], OutgoingRecords],
        bits: int,
    ) -> BlockShuffle:
        """Like ``send``, but shuffle into ``2 ** bits`` buckets."""
        ship_library(rows.sparkSession)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _pack(
                map_func(batches), bits, origin=TaskContext.get().partitionId()
            )

        return cls(rows.mapInArrow(pack_partition, SCHEMA), bits)

    def in_tasks(self, n_tasks: int) -> BlockShuffle:
        """Return a copy that uses ``n_tasks`` instead of the session's shuffle partition count."""
        return replace(self, n_tasks=n_tasks)

    def union(self, other: BlockShuffle) -> BlockShuffle:
        """Union the blocks of two shuffles, which must have been created with the same ``size``."""
        return replace(self, rows=self.rows.union(other.rows))

    def resend(
        self, func: Callable[[Iterator[ShuffleBlock]], OutgoingRecords]
    ) -> BlockShuffle:
        """Apply ``func`` to each bucket and reshuffle the resulting records."""
        return self.resend_to(func, self.bits)

    def resend_to(
        self, func: Callable[[Iterator[ShuffleBlock]], OutgoingRecords], bits: int
    ) -> BlockShuffle:
        """Like ``resend``, but shuffle into ``2 ** bits`` buckets."""
        rows = self._delivered()._each_bucket(
            lambda bucket, blocks: _pack(func(blocks), bits, bucket)
        )
        return replace(self, rows=rows, bits=bits)

    def resend_beside(
        self,
        bucketed_df: DataFrame,
        func: Callable[[Iterator[ShuffleBlock]], OutgoingRecords],
    ) -> BlockShuffle:
        """Like ``resend``, but cogroup with ``bucketed_df``, which is not shuffled if stored by bucket."""
        bits = self.bits

        def process_cogroup(
            key: tuple[pa.Scalar, ...], incoming: pa.Table, existing: pa.Table
        ) -> pa.Table:
            blocks = iter_blocks([*incoming.to_batches(), *existing.to_batches()])
            return pa.Table.from_batches(
                _pack(func(blocks), bits, key[0].as_py()), _ARROW_SCHEMA
            )

        cogrouped = (
            self._delivered()
            .rows.groupBy("bucket")
            .cogroup(bucketed_df.groupBy("bucket"))
        )
        return replace(self, rows=cogrouped.applyInArrow(process_cogroup, SCHEMA))

    def settle(
        self, func: Callable[[Iterator[ShuffleBlock]], LocalRecords]
    ) -> BlockShuffle:
        """Apply ``func`` to each bucket and pack its output, by kind, into blocks of the same bucket."""

        def pack_locally(
            bucket: int, blocks: Iterator[ShuffleBlock]
        ) -> Iterator[pa.RecordBatch]:
            for kind, fields in func(blocks):
                yield from _to_record_batches(
                    _route_next_hop(
                        kind, fields, np.full(fields.shape[1], bucket), 0, bucket
                    )
                )

        return replace(self, rows=self._delivered()._each_bucket(pack_locally))

    def receive(
        self,
        func: Callable[[Iterator[ShuffleBlock]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each bucket and return the resulting rows as a DataFrame."""
        return self._delivered()._each_bucket(lambda _, blocks: func(blocks), schema)

    def _delivered(self) -> BlockShuffle:
        shuffle = self
        for remaining_bits in range(self.bits - HOP_BITS, 0, -HOP_BITS):
            forwarded_df = shuffle._each_bucket(
                partial(_forward_blocks, max(remaining_bits - HOP_BITS, 0))
            )
            shuffle = replace(self, rows=forwarded_df)
        return shuffle

    def _each_bucket(self, func: BucketStep, schema: str = SCHEMA) -> DataFrame:
        """Apply ``func`` per bucket. Round-robin assignment balances tasks better than hashing."""

        def process_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from func(key[0].as_py(), iter_blocks(batches))

        n_buckets = 1 << self.bits
        shuffle_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_tasks = max(
            min(self.n_tasks or shuffle_partitions, n_buckets),
            n_buckets // _MAX_BUCKETS_PER_TASK,
        )
        partitioned_df = self.rows.repartitionById(n_tasks, "bucket")
        return partitioned_df.groupBy("bucket").applyInArrow(process_bucket, schema)


def bucket_bits(size: int) -> int:
    """Return the number of bucket id bits needed for about ``size`` records."""
    return (size // BUCKET_RECORDS).bit_length()


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[ShuffleBlock]:
    """Yield each row of the batches as a ``ShuffleBlock``."""
    for batch in batches:
        yield from map(ShuffleBlock, *batch.to_pydict().values())


def coalesce_matrices(
    matrices: Iterable[np.ndarray], size: int | None = None
) -> Iterator[np.ndarray]:
    """Concatenate matrices into chunks of about ``size`` records, so a skewed bucket is streamed.

    ``size`` defaults to twice the target bucket size.
    """
    buffer, n_records = [], 0
    for fields in matrices:
        buffer.append(fields)
        n_records += fields.shape[1]
        if n_records >= (size or 2 * BUCKET_RECORDS):
            yield np.hstack(buffer)
            buffer, n_records = [], 0
    if buffer:
        yield np.hstack(buffer)


def unpack_blocks_of_kind(
    blocks: Iterable[ShuffleBlock], kind: int, other_blocks: list[ShuffleBlock]
) -> Iterator[np.ndarray]:
    """Yield the records of one kind. Append the rest, still serialized, to ``other_blocks``."""
    for block in blocks:
        if block.kind == kind:
            yield block.open()
        else:
            other_blocks.append(block)


def _pack(
    outgoing: OutgoingRecords, bits: int, origin: int
) -> Iterator[pa.RecordBatch]:
    def generate_blocks() -> Iterator[ShuffleBlock]:
        for item in outgoing:
            if isinstance(item, ShuffleBlock):
                yield item
            else:
                kind, routes, fields, random_bytes = item
                buckets = (routes >> (64 - bits)) & ((1 << bits) - 1)
                remaining_bits = max(bits - HOP_BITS, 0)
                yield from _route_next_hop(
                    kind, fields, buckets, remaining_bits, origin, random_bytes
                )

    return _to_record_batches(generate_blocks())


def _forward_blocks(
    remaining_bits: int, origin: int, incoming: Iterator[ShuffleBlock]
) -> Iterator[pa.RecordBatch]:
    """Route in-transit blocks, marked by a negative kind, to their next hop."""

    def generate_blocks() -> Iterator[ShuffleBlock]:
        for chunk in _chunk_by_bytes(incoming):
            yield from (block for block in chunk if block.kind >= 0)
            for kind in {block.kind for block in chunk if block.kind < 0}:
                fields = np.hstack(
                    [block.open() for block in chunk if block.kind == kind]
                )
                yield from _route_next_hop(
                    ~kind, fields[:-1], fields[-1], remaining_bits, origin
                )

    return _to_record_batches(generate_blocks())


def _route_next_hop(
    kind: int,
    fields: np.ndarray,
    buckets: np.ndarray,
    remaining_bits: int,
    origin: int,
    random_bytes: int = 0,
) -> Iterator[ShuffleBlock]:
    """Serialize one block per next-hop bucket, taking its low ``remaining_bits`` from ``origin``."""
    if not len(buckets):
        return
    if remaining_bits:
        kind, fields = ~kind, np.vstack([fields, buckets])
    prefixes = buckets >> remaining_bits
    starts = np.flatnonzero(is_run_start(prefixes))
    # Records already ordered by route need no sorting, even though negative routes come first.
    if len(starts) > 1 << HOP_BITS or len(np.unique(prefixes[starts])) < len(starts):
        order = np.argsort(prefixes.astype(np.uint16), kind="stable")
        prefixes = prefixes[order]
        fields = fields.take(order, axis=1)
        starts = np.flatnonzero(is_run_start(prefixes))
    fields = np.ascontiguousarray(fields)

    # Ids and counts compress well when split into byte planes, and constant planes can be omitted.
    varying_bits = np.bitwise_or.reduceat(fields, starts, 1) ^ np.bitwise_and.reduceat(
        fields, starts, 1
    )
    varying_bits = varying_bits.T.copy()
    first_records = fields[:, starts].T.copy()
    is_stored = varying_bits.view(np.uint8).reshape(len(starts), -1, 8) != 0
    all_planes = _byte_planes(fields)
    for i, (start, end) in enumerate(pairwise([*starts.tolist(), len(prefixes)])):
        shape = np.array([len(fields), end - start], np.int64)
        planes = np.ascontiguousarray(all_planes[is_stored[i], start:end])
        compressible = b"".join(
            [shape, first_records[i], varying_bits[i], planes[random_bytes:]]
        )
        content = b"".join([_COMPRESSOR.compress(compressible), planes[:random_bytes]])
        yield ShuffleBlock(
            int(prefixes[start]) << remaining_bits | origin % (1 << remaining_bits),
            kind,
            content,
        )


def _byte_planes(fields: np.ndarray) -> np.ndarray:
    """Return a view of the matrix indexed by field, byte and record."""
    return fields.view(np.uint8).reshape(*fields.shape, 8).transpose(0, 2, 1)


def _to_record_batches(blocks: Iterable[ShuffleBlock]) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_by_bytes(blocks):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=_ARROW_SCHEMA)


def _chunk_by_bytes(blocks: Iterable[ShuffleBlock]) -> Iterator[list[ShuffleBlock]]:
    chunk, n_bytes = [], 0
    for block in blocks:
        chunk.append(block)
        n_bytes += len(block.content)
        if n_bytes >= _BATCH_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk
