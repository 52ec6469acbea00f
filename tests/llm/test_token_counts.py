"""Test incremental token counts against full re-encoding, using synthetic texts and edits."""

from random import Random

from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm.support.tokenizer import resolve_tokenizer_path
from tillhouse.llm.token_counts import LEAF_BYTES, apply_edits, index_token_counts

TOKENIZER = resolve_tokenizer_path("byte_bpe_50k.json")
INSERTIONS = [
    "",
    " ",
    "\n\n",
    "'s",
    "x",
    ".",
    "\u00a0",
    "é\U0001f33f",
    " long insertion" * 300,
]


def make_edits_df(spark, rows):
    schema = "doc_id long, edit_no int, position int, n_deleted int, inserted string"
    return make_df(spark, schema, rows).selectExpr(
        "*", "'clash' AS text", "0 AS char_sums"
    )


def test_counts_stay_correct_across_successive_edit_batches(spark, make_docs):
    rng = Random(14)
    ref_tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {
        n: rng.choice([" ", "  ", ",\n"]).join(generate_words(rng, 20 * n))
        for n in range(60)
    }
    index_df = index_token_counts(make_docs(texts | EDGE_CASE_TEXTS), TOKENIZER)
    texts = {doc_id: text or "" for doc_id, text in (texts | EDGE_CASE_TEXTS).items()}

    for n_edits in (0, 1, 40):
        edits = []
        for doc_id, text in texts.items():
            for edit_no in range(n_edits):
                pos = rng.randint(0, len(text))
                inserted = rng.choice(INSERTIONS)
                n_deleted = rng.choice([0, 1, 1, 5, 700])
                text = text[:pos] + inserted + text[pos + n_deleted :]
                edits.append((doc_id, edit_no, pos, n_deleted, inserted))
            texts[doc_id] = text
        rng.shuffle(edits)
        updated = apply_edits(
            index_df, make_edits_df(spark, edits), TOKENIZER
        ).toArrow()
        index_df = spark.createDataFrame(updated)
        assert collect_sorted_rows(
            updated.select(["doc_id", "text", "n_tokens", "n_edits"])
        ) == [
            (
                doc_id,
                text,
                len(ref_tokenizer.encode(text, add_special_tokens=False)),
                n_edits,
            )
            for doc_id, text in sorted(texts.items())
        ]
        for sums in (
            updated["char_sums"].to_pylist() + updated["token_sums"].to_pylist()
        ):
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_counts_are_correct_for_edits_at_every_position(spark):
    ref_tokenizer = Tokenizer.from_file(TOKENIZER)
    text = "in to,  the re\n\nview. it 's " * 25
    edits = [
        (pos, *edit)
        for pos in range(len(text))
        for edit in ((1, ""), (0, " "), (0, "x"))
    ]
    texts = dict.fromkeys(range(len(edits)), text)
    index_df = index_token_counts(documents(spark, texts), TOKENIZER)
    edits_df = make_edits_df(spark, [(n, 0, *edit) for n, edit in enumerate(edits)])
    assert collect_sorted_rows(
        apply_edits(index_df, edits_df, TOKENIZER).select("doc_id", "n_tokens")
    ) == [
        (
            n,
            len(
                ref_tokenizer.encode(
                    text[:pos] + inserted + text[pos + n_deleted :],
                    add_special_tokens=False,
                )
            ),
        )
        for n, (pos, n_deleted, inserted) in enumerate(edits)
    ]


def test_small_edit_to_long_text_reencodes_bounded_region(spark):
    index_df = index_token_counts(
        documents(spark, {1: " ".join(generate_words(Random(1), 50_000))}), TOKENIZER
    )
    row = apply_edits(
        index_df, make_edits_df(spark, [(1, 0, 99_999, 3, "new")]), TOKENIZER
    ).first()
    assert 0 < row.reencoded_chars < 3 * LEAF_BYTES


def test_handles_null_duplicate_out_of_range_and_unmatched_edits(spark):
    index_df = index_token_counts(
        documents(spark, {1: "abc", 2: None, 3: "abc"}), TOKENIZER
    )
    edits = [
        (1, None, -4, 1, "X"),
        (1, 1, None, None, "!"),
        (1, 1, None, None, "!"),
        (2, 0, 9, 9, "new"),
        (3, 0, 0, 99, None),
        (4, 0, 0, 0, "unknown"),
        (None, 0, 0, 0, "no id"),
    ]
    edited_df = apply_edits(index_df, make_edits_df(spark, edits), TOKENIZER)
    assert collect_sorted_rows(edited_df.select("doc_id", "text")) == [
        (1, "Xbc!!"),
        (2, "new"),
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark, no_docs):
    index_df = index_token_counts(no_docs, TOKENIZER)
    assert (
        apply_edits(
            index_df, make_edits_df(spark, [(1, 0, 0, 0, "a")]), TOKENIZER
        ).collect()
        == []
    )
