"""Small synthetic corpora for tests."""

from __future__ import annotations

import re
from collections.abc import Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

Texts = Mapping[int, str | None]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "bucket block words windows start length count score kept votes seed position set_id family "
    "n_words n_tokens ids part offset piece factors others rejected_id _row _rows"
).split()

EDGE_CASE_TEXTS: Texts = {
    -(2**63): "The least id comes first.",
    -5: None,
    -4: "",
    -3: " \t\r\n\x0b\x0c ",
    -2: "one",
    -1: "ONE",
    2
    ** 40: "a\u00a0b \u2028 \x85 \x00 \x1c \U0001f33f É é e\u0301 İ ΣΑΣ <|endoftext|> it's",
    2**40 + 1: "x" * 5000 + " y" * 3 + " " + "x" * 4999 + "z",
    2**63 - 1: "  The greatest id\r\n\r\ncomes last.  \n",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_words(rng: Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(n_words)]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1), 10**6
        )
    return edited


def documents(spark: SparkSession, texts: Texts) -> DataFrame:
    return make_df(spark, "doc_id long, text string", list(texts.items())).repartition(
        3
    )


def awkward_documents(spark: SparkSession, texts: Texts) -> DataFrame:
    """Build a documents DataFrame with added duplicates, null ids and conflicting column names."""
    duplicates = list(texts.items())[::7]
    rows = [
        *texts.items(),
        *duplicates,
        *[(doc_id, None) for doc_id, _ in duplicates],
        (None, "no id"),
    ]
    df = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, create_map(lit("k"), lit(1))))
