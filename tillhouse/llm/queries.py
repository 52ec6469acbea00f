"""Predefined queries that run each operator on a full table with production parameters.

The input directory contains the Parquet tables ``documents`` (doc_id, text), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Texts, token ids and payloads are returned as
digests. The files in ``sql/`` contain equivalent DuckDB queries for testing.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from tillhouse.llm import (
    decontamination,
    jaccard_join,
    packing,
    quality,
    substring_dedup,
    warc,
)
from tillhouse.llm.katz import KatzModel
from tillhouse.llm.support.corpus import split_words
from tillhouse.llm.support.tokenizer import resolve_tokenizer_path
from tillhouse.llm.token_store import TokenStore, ids_crc32
from tillhouse.sources.scratch import create_scratch_folder

END_ID = 2
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the query ``name``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def repeated_passage_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 20 or more words that duplicate earlier text, and hash the remainder."""
    deduped_df = substring_dedup.remove_repeated_passages(
        read_table(spark, input_dir, "documents")
    )
    digest = sha2(array_join(split_words(col("text")), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def language_model_scores(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on a 6/7 split."""
    docs = read_table(spark, input_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    model = KatzModel.train(
        docs.filter(~is_held_out), output or create_scratch_folder(spark, "model")
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's main statistics, probability of being good, and filter decision."""
    predictions, _ = quality.classify_quality(read_table(spark, input_dir, "documents"))
    return predictions.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        col("unusable").alias("base_failed"),
        "kept",
        "quality",
    )


def stored_token_ids(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Write all token ids as ORC, and read back each document's offset, length and checksum."""
    store = TokenStore(spark, output or create_scratch_folder(spark, "tokens"))
    store.write(
        read_table(spark, input_dir, "documents"),
        resolve_tokenizer_path("word_bpe_49k.json"),
        END_ID,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that match a 13-token benchmark sequence with at most two substitutions."""
    flags = decontamination.flag_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return flags.withColumn("n_items", size("item_ids")).drop("item_ids")


def archived_pages(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages as WARC, and read back each page's record."""
    output = output or create_scratch_folder(spark, "archive")
    warc.write_warc(read_table(spark, input_dir, "pages"), output)
    return warc.read_warc(spark, output).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens, and return each chunk's position."""
    docs = read_table(spark, input_dir, "documents")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer_path, END_ID, SEQUENCE_TOKENS).drop(
        "ids"
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    components = jaccard_join.find_near_duplicate_components(
        read_table(spark, input_dir, "documents")
    )
    return components.select("doc_id", "n_shingles", "component_id")
