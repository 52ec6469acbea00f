"""Predict a product's category from the words in its name.

Each word votes for its most frequent category, weighted by the cube of that category's share. A
discriminative noun therefore outweighs brands and adjectives, which are spread across all
categories. The model consists only of counts, so a leave-one-out prediction for a labelled product
just subtracts its own label from those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import lookup, union_all

# Votes are summed as integers, so the result doesn't depend on row order.
_VOTE_SCALE = 1e12


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return ``category``, ``predicted_category`` and ``confidence`` for each named product.

    Confidence is the predicted category's share among other products that contain this product's
    most discriminative word. Both outputs are null only if no other product has a category.
    """
    tokens = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    named_products = products.filter(col("product_name").isNotNull())
    word = explode(array_distinct(tokens)).alias("word")
    words = named_products.select("product_id", "category", word)
    # The class prior votes as an extra word, so names with no known words still get a prediction.
    prior = _count_word_labels(named_products.withColumn("word", lit(""))).select(
        struct("leaders", "uses")
    )
    fallback = named_products.select(
        "product_id", "category", inline_outer(array(prior.scalar()))
    )
    with_counts = union_all(
        [lookup(words, _count_word_labels(words), ["word"], "left"), fallback]
    )
    votes = with_counts.withColumn("vote", _leave_one_out_vote())
    label = col("vote.label")
    share = col("vote.share")
    scores = votes.groupBy(
        "product_id", "category", label.alias("predicted_category")
    ).agg(
        F.sum(ceil(F.pow(share, 3) * _VOTE_SCALE)).alias("votes"),
        F.max(share).alias("confidence"),
    )
    sort_key = struct((-zeroifnull("votes")).alias("rank"), "predicted_category")
    return keep_first(scores, ["product_id"], sort_key).drop("votes")


def _count_word_labels(words: DataFrame) -> DataFrame:
    """Return each word's labelled occurrence count (``uses``) and top two labels (``leaders``).

    Leaving one label out can only promote the runner-up, so a third category is never needed.
    """
    counts = (
        words.filter(col("category").isNotNull())
        .groupBy("word", col("category").alias("label"))
        .agg(F.count("*").alias("uses"))
    )
    rank = row_number().over(Window.partitionBy("word").orderBy(desc("uses"), "label"))
    top_labels = (
        counts.withColumn("place", rank)
        .filter(col("place") <= 2)
        .groupBy("word")
        .agg(collect_list(struct("label", "uses")).alias("leaders"))
    )
    return top_labels.join(
        counts.groupBy("word").agg(F.sum("uses").alias("uses")), "word"
    )


def _leave_one_out_vote() -> Column:
    """Return a word's top ``label`` and its smoothed ``share``, excluding the current product."""

    def exclude_own_label(candidate: Column) -> Column:
        count = candidate["uses"] - candidate["label"].eqNullSafe(col("category")).cast(
            "int"
        )
        return struct((-count).alias("rank"), candidate["label"].alias("label"))

    best = array_min(transform("leaders", exclude_own_label))
    adjusted_total = col("uses") - col("category").isNotNull().cast("int")
    share = -best["rank"] / (adjusted_total + 1)
    return when(
        best["rank"] < 0, struct(best["label"].alias("label"), share.alias("share"))
    )
