"""Test reply tree path selection and the chat template, using synthetic messages."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit, sequence, struct, transform

from tests.support import make_df, collect_sorted_rows
from tillhouse.llm import chat_template, reply_trees
from tillhouse.llm.reply_trees import format_best_paths, convert_threads_to_trees

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CLASHING_COLUMN_EXPRS = (
    "*",
    "0 AS height",
    "0 AS rank",
    "0 AS leaf_id",
    "0 AS ancestor",
    "0 AS content",
)


def make_messages_df(spark, rows):
    return make_df(spark, MESSAGES_SCHEMA, rows).selectExpr(*CLASHING_COLUMN_EXPRS)


def parse_conversations(formatted_df):
    text = col("text")
    turns = chat_template.parse_turns(text)
    loss_texts = chat_template.extract_loss_texts(text, col("loss_spans"))
    return formatted_df.withColumns(
        {"roles": turns["role"], "texts": turns["text"], "loss": loss_texts}
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("large_bytes", [reply_trees.LARGE_TREE_BYTES, 1000])
def test_best_paths_match_brute_force_traversal(spark, monkeypatch, large_bytes):
    monkeypatch.setattr(reply_trees, "LARGE_TREE_BYTES", large_bytes)
    rng, rows, expected = Random(15), [], []
    for tree_id, (size, max_parent_gap) in enumerate(
        [(1, 1), (9, 1), (60, 60), (60, 4), (70, 2)]
    ):
        parents = {
            n: rng.randrange(max(n - max_parent_gap, 0), n) if n else None
            for n in range(size)
        }
        scores = {n: float(rng.randrange(4)) for n in parents}
        rows += [(tree_id, n, parents[n], "user", f"m{n}", scores[n]) for n in parents]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (tree_id, rank, [f"m{m}" for m in path])
            for rank, path in enumerate(paths[:3], 1)
        ]
    best_paths_df = parse_conversations(
        format_best_paths(make_messages_df(spark, rows), paths_per_tree=3)
    )
    assert (
        collect_sorted_rows(best_paths_df.select("tree_id", "rank", "texts"))
        == expected
    )


def test_formats_expected_text_and_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "Hi", None),
        (1, 2, 1, "assistant", "worse", 0.1),
        (1, 3, 1, "assistant", "\U0001f33f</turn>", 0.9),
    ]
    [row] = format_best_paths(make_messages_df(spark, rows)).collect()
    assert (
        row.text == "### user: Hi</turn>\n### assistant: \U0001f33f<\\/turn></turn>\n"
    )
    assert (row.leaf_id, row.score, row.n_turns, row.loss_spans) == (
        3,
        0.9,
        2,
        [(35, 9)],
    )


def test_template_escapes_delimiters_in_text_and_roles(spark):
    rng = Random(16)
    fragments = [
        "\\",
        "#",
        "### ",
        "</turn>",
        "<",
        "/turn>",
        "\n",
        ": ",
        ":",
        " ",
        "$1",
        "é",
    ]
    fragments += ["\u2028", "\ufeff", "\ufffe", "\x00", "\U0001f33f"]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    conversations.append([("assistant", "\\### " * 100_000)])
    rows = [
        (n, turn, *message)
        for n, conv in enumerate(conversations)
        for turn, message in enumerate(conv)
    ]
    parsed_df = parse_conversations(
        format_best_paths(convert_threads_to_trees(make_df(spark, TURNS_SCHEMA, rows)))
    )
    assert collect_sorted_rows(
        parsed_df.select("tree_id", "roles", "texts", "loss")
    ) == [
        (
            n,
            *map(list, zip(*conv, strict=True)),
            [text for role, text in conv if role == "assistant"],
        )
        for n, conv in enumerate(conversations)
    ]


def test_extracts_loss_texts_from_very_long_conversation(spark):
    n_spans, span_text = 100_000, "é" * 99
    starts = sequence(lit(1), lit(100 * n_spans), lit(100))
    spans = transform(
        starts, lambda pos: struct(pos.alias("start"), lit(99).alias("length"))
    )
    conversation_df = make_df(spark, "text string", [(f">{span_text}" * n_spans,)])
    [[loss_texts]] = conversation_df.select(
        chat_template.extract_loss_texts(col("text"), spans)
    ).collect()
    assert loss_texts == [span_text] * n_spans


def test_flat_conversations_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "z", "last"),
        (1, 5, None, None),
        (1, 5, "a", "twice"),
        (1, -1, "b", ""),
    ]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [*rows, rows[2], (None, 0, "a", "no id")]
    ).selectExpr(*CLASHING_COLUMN_EXPRS)
    [row] = parse_conversations(
        format_best_paths(convert_threads_to_trees(turns_df))
    ).collect()
    assert (row.roles, row.texts) == (
        ["b", "a", "a", "", "z"],
        ["", "twice", "twice", "", "last"],
    )
    assert row.loss == []


def test_handles_cycles_orphans_and_duplicate_ids(spark):
    edges = [(1, 2), (2, 3), (3, 1), (4, 3), (5, 4), (6, 6), (7, 99), (8, 7), (None, 8)]
    rows = [(1, child, parent, "user", f"m{child}", 0.0) for child, parent in edges]
    rows += [rows[-2], (1, 8, 7, "user", "better", 1.0)]
    parsed_df = parse_conversations(
        format_best_paths(make_messages_df(spark, rows), paths_per_tree=9)
    )
    assert collect_sorted_rows(parsed_df.select("texts")) == [(["m7", "better"],)]


def test_deduplication_takes_parent_and_text_from_same_row(spark):
    rows = [(1, 1, None, "user", "one", 0.0), (1, 2, None, "user", "two", 0.0)]
    rows += [
        (1, 3, 1, "user", "z, under one", 1.0),
        (1, 3, 2, "user", "a, under two", 1.0),
    ]
    parsed_df = parse_conversations(format_best_paths(make_messages_df(spark, rows)))
    assert collect_sorted_rows(parsed_df.select("texts")) == [
        (["two", "a, under two"],)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_flat_conversation_texts_are_shuffled_once(spark, capsys):
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(n // 3, n, "user", f"m{n}") for n in range(9)]
    )
    format_best_paths(convert_threads_to_trees(turns_df)).explain()
    # One exchange shuffles the texts; the other is for the IDs of the selected paths.
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert format_best_paths(make_messages_df(spark, [])).collect() == []
