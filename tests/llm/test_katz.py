"""Test the Katz backoff model against a textbook reference implementation on synthetic text."""

import math
from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest
import zstandard

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_words,
)
from tests.workload import measured
from tillhouse.llm import katz, queries
from tillhouse.llm.katz import KatzModel
from tillhouse.llm.support import parcels

END = None


def build_reference_model(texts, order, min_count):
    counts = Counter()
    for text in texts:
        tokens = (END, *split_lowercase_words(text), END)
        for end in range(2, len(tokens) + 1):
            counts.update(
                tokens[start:end] for start in range(max(end - order, 0), end)
            )
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())
    counts[()] = sum(count for ngram, count in counts.items() if len(ngram) == 1)

    def discount_count(n, count):
        if count > 5:
            return count - 1 / 256
        cutoff_ratio = 6 * count_of_counts[n, 6] / count_of_counts[n, 1]
        estimate = (
            (count + 1) * count_of_counts[n, count + 1] / count_of_counts[n, count]
        )
        discounted = (
            (estimate - count * cutoff_ratio) / (1 - cutoff_ratio)
            if cutoff_ratio < 1
            else 0
        )
        return discounted if 0 < discounted < count else count - 0.5

    seen_probs = defaultdict(dict)
    for ngram, count in counts.items():
        if len(ngram) == 1 or (ngram and count >= min_count):
            seen_probs[ngram[:-1]][ngram[-1]] = (
                discount_count(len(ngram), count) / counts[ngram[:-1]]
            )

    @cache
    def get_backoff_weight(context):
        lower_order_mass = sum(
            get_probability(context[1:], word) for word in seen_probs[context]
        )
        return (1 - sum(seen_probs[context].values())) / (1 - lower_order_mass)

    def get_probability(context, word):
        if word in seen_probs[context]:
            return seen_probs[context][word]
        if not context:
            return 1 - sum(seen_probs[()].values())
        return get_backoff_weight(context) * get_probability(context[1:], word)

    def score(text):
        tokens = (END, *split_lowercase_words(text), END)
        contexts = [
            tokens[max(pos - order + 1, 0) : pos] for pos in range(1, len(tokens))
        ]
        return sum(map(math.log10, map(get_probability, contexts, tokens[1:])))

    return counts, score


def generate_predictable_texts(rng, n_texts):
    """Generate texts from fixed phrases, so that a word strongly predicts the next."""
    phrases = [" ".join(generate_words(Random(seed), 3, 3000)) for seed in range(400)]
    samples = (rng.choices(phrases, k=rng.randrange(25)) for _ in range(n_texts))
    return [" ".join([*sample, *generate_words(rng, 4, 10**5)]) for sample in samples]


@pytest.mark.usefixtures("many_buckets")
@pytest.mark.parametrize(("order", "min_count"), [(3, 2), (2, 1), (4, 1)])
def test_scores_match_reference_model(
    make_docs, tmp_path, monkeypatch, order, min_count
):
    monkeypatch.setattr(katz, "_BYTES_WORTH_A_PASS", 25_000)
    rng = Random(3)
    train_texts = {
        **EDGE_CASE_TEXTS,
        **dict(enumerate(generate_predictable_texts(rng, 150))),
    }
    eval_texts = {
        **train_texts,
        **dict(enumerate(generate_predictable_texts(rng, 30), 1000)),
    }
    counts, score = build_reference_model(train_texts.values(), order, min_count)
    smoothed_total = counts[()] + sum(len(ngram) == 1 for ngram in counts) + 1

    docs = make_docs(train_texts)
    KatzModel.train(docs, str(tmp_path), order, min_count)
    rows = (
        KatzModel(docs.sparkSession, str(tmp_path))
        .score(make_docs(eval_texts))
        .collect()
    )

    assert sorted(row.doc_id for row in rows) == sorted(eval_texts)
    for row in rows:
        token_counts = [
            counts[token,]
            for token in (*split_lowercase_words(eval_texts[row.doc_id]), END)
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.unigram_score == pytest.approx(
            sum(math.log10((n + 1) / smoothed_total) for n in token_counts)
        )
        assert row.score == pytest.approx(score(eval_texts[row.doc_id]), rel=1e-4)
    held_out = [row for row in rows if row.doc_id not in train_texts]
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.unigram_score for row in held_out
    )


def test_language_model_query_keeps_singleton_ngrams(spark, tmp_path):
    texts = dict(enumerate(generate_predictable_texts(Random(5), 60)))
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    model_dir = str(tmp_path / "model")
    rows = queries.language_model_scores(spark, str(tmp_path), model_dir).collect()
    counts, score = build_reference_model(
        [texts[row.doc_id] for row in rows if not row.held_out], 3, 1
    )

    n_stored_ngrams = sum(
        len(row["keys"]) for row in KatzModel(spark, model_dir).table.collect()
    )
    assert n_stored_ngrams == sum(map(bool, counts))
    expected = {doc_id: score(text) for doc_id, text in texts.items()}
    assert {row.doc_id: row.score for row in rows} == pytest.approx(expected, rel=1e-4)


def test_model_table_is_compact_and_not_shuffled_during_scoring(spark, tmp_path):
    rng = Random(6)
    texts = {doc_id: " ".join(generate_words(rng, 1000, 10**5)) for doc_id in range(60)}
    model = KatzModel.train(documents(spark, texts), str(tmp_path))
    with measured(spark) as metrics:
        [row] = model.score(documents(spark, {0: texts[0][:200]})).collect()

    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert row.score > row.unigram_score
    assert metrics.shuffled_bytes < stored_bytes / 20
    assert stored_bytes < 9 * model.summary.n_entries


@pytest.mark.usefixtures("many_buckets")
@pytest.mark.parametrize("n_scored", [10, 400])
def test_frequent_word_skew_handling_preserves_scores(
    spark, tmp_path, monkeypatch, n_scored
):
    monkeypatch.setattr(katz, "_BYTES_WORTH_A_PASS", 25_000)
    monkeypatch.setattr(katz, "_FREQUENT_COUNT", 3)
    monkeypatch.setattr(katz, "_MAX_FREQUENT_WORDS", 20)
    rng = Random(7)
    model_dir = str(tmp_path / "the shop's model")
    train_texts = generate_predictable_texts(rng, 150)
    eval_texts = dict(enumerate(generate_predictable_texts(rng, n_scored)))
    tables_before = spark.catalog.listTables()
    model = KatzModel.train(documents(spark, dict(enumerate(train_texts))), model_dir)
    rows = model.score(documents(spark, eval_texts)).collect()

    _, score = build_reference_model(train_texts, 3, 1)
    expected = {doc_id: score(text) for doc_id, text in eval_texts.items()}
    assert {row.doc_id: row.score for row in rows} == pytest.approx(expected, rel=1e-4)
    assert spark.catalog.listTables() == tables_before
    with pytest.raises(FileExistsError):
        KatzModel.train(documents(spark, eval_texts), model_dir)


@pytest.mark.usefixtures("many_buckets")
def test_shuffle_partitions_are_divided_across_passes(
    spark, configure, tmp_path, monkeypatch
):
    n_partitions = 30
    configure({"spark.sql.shuffle.partitions": str(n_partitions)})
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(katz, "_BYTES_WORTH_A_PASS", 1000)
    rng = Random(8)
    docs = documents(
        spark,
        {doc_id: " ".join(generate_words(rng, 1000, 10**5)) for doc_id in range(60)},
    )
    model = KatzModel.train(docs, str(tmp_path))
    with measured(spark) as metrics:
        rows = model.score(docs).collect()

    assert [row.n_known for row in rows] == [1001] * 60
    assert 1 << model.summary.bucket_bits >= n_partitions
    assert metrics.tasks < katz._MAX_PASSES * n_partitions


def test_small_input_splits_do_not_each_launch_a_task_per_pass(
    spark, tmp_path, monkeypatch
):
    n_splits = 100
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(katz, "_BYTES_WORTH_A_PASS", 20_000)
    texts = dict(enumerate(generate_predictable_texts(Random(9), 150)))
    rdd = spark.sparkContext.parallelize(texts.items(), n_splits)
    docs = spark.createDataFrame(rdd, "doc_id long, text string").localCheckpoint()
    with measured(spark) as training_metrics:
        model = KatzModel.train(docs, str(tmp_path / "many splits"))
    with measured(spark) as scoring_metrics:
        scores = model.score(docs).collect()

    baseline_docs = documents(spark, texts)
    expected = KatzModel.train(baseline_docs, str(tmp_path / "few splits")).score(
        baseline_docs
    )
    assert sorted(scores) == sorted(expected.collect())
    assert training_metrics.tasks < 2 * n_splits
    assert scoring_metrics.tasks < 2 * n_splits


def test_singleton_ngrams_decompress_to_little_more_than_key_size(spark, tmp_path):
    rng = Random(10)
    texts = {doc_id: " ".join(generate_words(rng, 1000, 10**5)) for doc_id in range(60)}
    model = KatzModel.train(documents(spark, texts), str(tmp_path))
    stored_rows = spark.read.parquet(str(tmp_path / "ngrams")).collect()

    decompressed_bytes = sum(
        len(zstandard.decompress(row.content)) for row in stored_rows
    )
    assert decompressed_bytes < 12 * model.summary.n_entries


def test_multi_hop_shuffle_preserves_scores(spark, tmp_path, monkeypatch):
    rng = Random(11)
    long_words = [word * 35 for word in generate_words(rng, 40, 30)]
    texts = {
        n_words: " ".join(rng.choices(long_words, k=n_words)) for n_words in range(35)
    }
    docs = documents(spark, texts)
    single_hop_scores = KatzModel.train(
        docs.filter("doc_id != 20"), str(tmp_path / "direct")
    ).score(docs)
    monkeypatch.setattr(parcels, "BUCKET_RECORDS", 1)
    monkeypatch.setattr(parcels, "_MAX_BUCKETS_PER_TASK", 1 << 14)
    monkeypatch.setattr(katz, "_BUCKETS_PER_PARTITION", 1 << 14)
    model = KatzModel.train(docs.filter("doc_id != 20"), str(tmp_path / "in hops"))

    assert model.summary.bucket_bits > parcels.HOP_BITS + 1
    assert sorted(model.score(docs).collect()) == sorted(single_hop_scores.collect())


def test_conditional_probabilities_sum_to_one(spark, tmp_path):
    rng = Random(4)
    texts = [" ".join(generate_words(rng, rng.randrange(12), 30)) for _ in range(300)]
    model = KatzModel.train(
        documents(spark, dict(enumerate(texts))), str(tmp_path), 2, 1
    )
    vocabulary = [*{word for text in texts for word in text.split()}, "unseen"]
    eval_texts = [
        *vocabulary,
        *[f"{a} {b}" for a in vocabulary for b in vocabulary],
        "",
    ]
    scores = model.score(documents(spark, dict(enumerate(eval_texts)))).collect()
    p = {eval_texts[row.doc_id]: 10**row.score for row in scores}

    # Prepending a to a text that starts with b multiplies its probability by P(a b) / P(b).
    mass_by_first_word, total = {word: p[word] for word in vocabulary}, p[""]
    for _ in range(400):
        total += sum(mass_by_first_word.values())
        mass_by_first_word = {
            a: sum(
                p[f"{a} {b}"] / p[b] * mass for b, mass in mass_by_first_word.items()
            )
            for a in vocabulary
        }
    assert total == pytest.approx(1, abs=1e-10)


def test_good_turing_discounts_match_hand_computed_values():
    discounts = katz.compute_good_turing_discounts(
        {1: 120, 2: 40, 3: 20, 4: 10, 5: 6, 6: 4}
    )
    discounted = [count - discount / 65536 for count, discount in enumerate(discounts)]
    assert discounted[1:6] == pytest.approx(
        [7 / 12, 11 / 8, 7 / 4, 11 / 4, 15 / 4], abs=1e-4
    )


def test_handles_empty_training_and_scoring_input(spark, no_docs, tmp_path):
    model = KatzModel.train(no_docs, str(tmp_path))
    assert model.score(no_docs).collect() == []
    assert model.score(documents(spark, {1: "a b"})).collect() == [(1, 3, 0, 0.0, 0.0)]
