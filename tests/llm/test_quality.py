"""Test quality statistics against a Python reference and the label model against ground truth.

Both the clean and the low-quality texts are synthetic.
"""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.samples import EDGE_CASE_TEXTS, documents, split_words
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm.quality import (
    BAD,
    LabelModel,
    classify_quality,
    compute_text_statistics,
)
from tillhouse.llm.queries import read_table


def reference_text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def generate_sentences(rng, count):
    def generate_word():
        return "".join(rng.choices("aeioulnrst", k=rng.randint(2, 8)))

    return " ".join(
        " ".join(generate_word() for _ in range(10)).capitalize() + "."
        for _ in range(count)
    )


def test_statistics_match_python_reference(make_docs):
    rng = Random(5)
    fragments = ["a ", "a ", "a\t", "b ", "#é\U0001f33f| ", "\n", "\r\n", " \n"]
    texts = {
        n: "".join(rng.choices(fragments, k=rng.randrange(150))) for n in range(150)
    }
    texts |= {**EDGE_CASE_TEXTS, 200: "a " * 8, 201: "a " * 9, 202: "a b c " * 40_000}
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert collect_sorted_rows(
        compute_text_statistics(make_docs(texts)).select(columns)
    ) == [
        (doc_id, *reference_text_statistics(texts[doc_id])) for doc_id in sorted(texts)
    ]


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = Random(6)
    accuracies = [0.95, 0.9, 0.85, 0.7, 0.55]

    def generate_votes_row(true_label):
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        return ([vote if rng.random() < 0.8 else 0 for vote in votes],)

    rows = [generate_votes_row(1 if rng.random() < 0.7 else -1) for _ in range(20_000)]
    model = LabelModel.fit(make_df(spark, "votes array<int>", rows), len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert model.posterior([1, 0, 0, -1, -1]) > 0.5 > model.posterior([-1, 0, 0, 1, 0])


@pytest.mark.parametrize("n_junk", [0, 10, 60])
def test_rejects_low_quality_documents_but_tolerates_one_bad_vote(spark, n_junk):
    rng = Random(7)
    clean = [generate_sentences(rng, 12) for _ in range(150)]
    truncated = [generate_sentences(rng, 12) + " and then" for _ in range(15)]
    junk = [
        separator.join(split_words(generate_sentences(rng, 12))).replace(".", "")
        for separator in (" | ", "$$$ ")
        for _ in range(n_junk)
    ]
    texts = dict(
        enumerate([*clean, *truncated, *junk, "Too short.", None, "echo " * 100])
    )
    predictions = (
        classify_quality(documents(spark, texts))[0].orderBy("doc_id").collect()
    )
    assert [row.doc_id for row in predictions if row.kept] == list(range(165))
    assert all(BAD in row.votes for row in predictions[150:165])
    assert all(row.unusable for row in predictions[-3:])


def test_predictions_match_held_out_labels(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    predictions_df, _ = classify_quality(read_table(spark, data_dir, "documents"))
    labelled_df = predictions_df.filter("n_words >= 20").drop("quality")
    labelled_df = labelled_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    retention_rate = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rate[1] > 0.98 and retention_rate[0] < 0.05


def test_statistics_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    compute_text_statistics(read_table(spark, sample_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_empty_input_returns_no_rows(no_docs):
    assert classify_quality(no_docs)[0].collect() == []
