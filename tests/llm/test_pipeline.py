"""Test the pipeline and predefined queries on sample tables and targeted synthetic cases."""

from random import Random

import duckdb
import pytest

import corpus_pipeline
from tests.llm.samples import awkward_documents, split_words
from tests.llm.test_quality import generate_sentences
from tests.support import assert_same_rows, make_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.support.staging import keep


@pytest.mark.parametrize("name", ["repeated_passage_removal", "near_duplicate_groups"])
def test_queries_match_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.get_query_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = Random(17)
    texts = {n: generate_sentences(rng, 30) for n in range(20)}
    passage = generate_sentences(rng, 6)
    question = generate_sentences(rng, 2)
    unique_text = generate_sentences(rng, 20)
    texts |= {
        20: "$$$ ".join(split_words(texts[0])),
        21: None,
        22: texts[1],
        23: texts[2] + " One more.",
        24: f"{passage}\n{generate_sentences(rng, 20)}",
        25: f"{unique_text}\n{passage}",
        26: passage,
        27: f"{generate_sentences(rng, 20)} {question}",
    }
    benchmark = make_df(spark, "item_id long, text string", [(1, question)])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = awkward_documents(spark, texts).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [{20, 21}, {22, 23}, {26}, {27}], strict=True
    ):
        input_docs, docs = docs, keep(stage(spark, docs, str(tmp_path)))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert docs.dtypes == input_docs.dtypes
        assert collect_sorted_rows(docs.select("doc_id")) == [
            (doc_id,) for doc_id in texts
        ]
    assert collect_sorted_rows(docs.select("doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text))
        for doc_id, text in (texts | {25: unique_text}).items()
    ]
    assert {row.doc_id for row in pack(spark, docs, str(tmp_path)).collect()} == set(
        texts
    )


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "benchmark"):
        empty_df = queries.read_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
