"""ORC storage for a tokenized corpus, sorted by ascending document id.

``tokens/`` has one row per document. ORC run-length encodes its integer streams, and each stripe
carries a row index and a Bloom filter on ``doc_id``. Stripes are read in parallel, and a filter on
ids skips files, stripes and row groups using only that metadata.

``parts/`` has one row per file: its id range and its starting token offset. It is written last, so
a store without it is incomplete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    spark_partition_id,
    zeroifnull,
)

from tillhouse.llm.support.arrays import from_list_array, to_list_array
from tillhouse.llm.support.corpus import Corpus, ship_library
from tillhouse.llm.support.tokenizer import load_encoder
from tillhouse.llm.support.words import iter_text_chunks

_ENCODED_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
_TOKENS_SCHEMA = f"{_ENCODED_SCHEMA}, part int"
_PARTS_SCHEMA = (
    "part int, first_doc_id long, last_doc_id long, n_tokens long, start long"
)


class TokenStore:
    """Reads and writes the token ids of a corpus under ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.tokens_path = f"{base_path}/tokens"
        self.parts_path = f"{base_path}/parts"
        ship_library(spark)

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_path: str,
        end_id: int,
        stripe_bytes: int = 16 << 20,
        rows_per_index_entry: int = 1000,
    ) -> None:
        """Tokenize each document, append ``end_id``, and write the token ids.

        Writes at most one file per shuffle partition and never overwrites an existing store.

        Null or empty text is stored as just ``end_id``, and long text is not truncated. Rows with
        a null id are dropped, and the rest are deduplicated by id, keeping the maximum text value.
        Other columns are ignored. Empty input produces an empty store.
        """
        options = {
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": rows_per_index_entry,
            "orc.row.index.stride": rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
        }
        # Sort first, or the range partitioner's sampling pass would tokenize everything again.
        sorted_df = (
            Corpus.of(docs_df)
            .rows.repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        encoded_df = sorted_df.mapInArrow(
            partial(_encode, tokenizer_path, end_id), _ENCODED_SCHEMA
        )
        encoded_df.withColumn("part", spark_partition_id()).write.options(
            **options
        ).orc(self.tokens_path, compression="zstd")

        preceding_window = Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1
        )
        parts_df = (
            self._tokens()
            .groupBy("part")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
        parts_df = parts_df.withColumn(
            "start", zeroifnull(F.sum("n_tokens").over(preceding_window))
        )
        parts_df.write.orc(self.parts_path)

    def parts(self) -> DataFrame:
        """Return one row per file: part, first_doc_id, last_doc_id, n_tokens and start."""
        return self.spark.read.schema(_PARTS_SCHEMA).orc(self.parts_path)

    def read(self) -> DataFrame:
        """Return one row per document: doc_id, start (global token offset), n_tokens and ids.

        Filters on ``doc_id`` are pushed down to the ORC indexes.
        """
        part_offsets_df = self.parts().select("part", col("start").alias("part_start"))
        return (
            self._tokens()
            .join(broadcast(part_offsets_df), "part")
            .withColumn("start", col("part_start") + col("offset"))
            .select("doc_id", "start", "n_tokens", "ids")
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).orc(self.tokens_path)


def ids_crc32(token_ids: Column | str) -> Column:
    """Compute the CRC-32 of an array of token ids, encoded as little-endian 32-bit integers."""
    return arrow_udf(_ids_crc32, "long")(token_ids)


def _ids_crc32(id_lists: pa.Array) -> pa.Array:
    offsets, token_ids = from_list_array(id_lists)
    token_ids = token_ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)],
        pa.int64(),
    )


def _encode(
    tokenizer_path: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for chunk in iter_text_chunks(batches):
        offsets, token_ids = load_encoder(tokenizer_path).encode(chunk["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(offsets, token_ids),
            }
        )
        tokens_written += len(token_ids)
