"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last preserve the input schema, including extra columns. Rows with a null id are dropped, and
the rest are deduplicated by id, keeping the row whose text sorts last. Other null values pass
through, and empty input produces empty output.

    spark-submit corpus_pipeline.py <input table directory> <new output directory>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.jaccard_join import find_near_duplicate_components
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.quality import classify_quality
from tillhouse.llm.queries import END_ID, SEQUENCE_TOKENS, read_table
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.support.corpus import disable_broadcast, deduplicate_by_id
from tillhouse.llm.support.staging import staging
from tillhouse.llm.support.tokenizer import resolve_tokenizer_path
from tillhouse.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a weighted vote of the quality rules."""
    classified, _ = classify_quality(docs)
    return _exclude_rejected(docs, classified.filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return _exclude_rejected(
        docs, find_near_duplicate_components(docs).filter("doc_id <> component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages of 20+ words, dropping documents that lose every word."""
    passthrough = struct(
        *[docs[f"`{name}`"] for name in docs.columns if name != "text"]
    )
    nested_docs = docs.select("doc_id", "text", passthrough.alias("others"))
    cleaned = remove_repeated_passages(nested_docs, carry=["others"])
    has_removals = col("n_removed") > 0
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(has_removals, length("text")).otherwise(
            columns["n_chars"]
        )
    remaining = cleaned.filter(~has_removals | (col("n_removed") < col("n_words")))
    return remaining.select(*[column.alias(name) for name, column in columns.items()])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap any item in the benchmark table under ``sf_dir``."""
    flags = flag_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_rejected(docs, flags.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids and sequence position."""
    return pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing results between stages."""
    *filters, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark, "pipeline") as materialize:
        for _, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir))
        return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that doesn't exist yet")
    args = parser.parse_args()
    pieces = run(build_session("corpus_pipeline"), args.tables)
    assemble_sequences(pieces).write.parquet(args.output)


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    docs = deduplicate_by_id(docs, "doc_id", "text")
    rejected_ids = disable_broadcast(
        rejected.select(col("doc_id").alias("rejected_id"))
    )
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["rejected_id"], "left_anti"
    )


if __name__ == "__main__":
    main()
