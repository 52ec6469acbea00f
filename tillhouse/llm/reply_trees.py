"""Build training conversations from reply trees, using only built-in Spark functions.

Each message has a tree_id, a message_id that is unique within its tree, a parent_id, a role, a text
and a score. Every root-to-leaf path is a candidate conversation. Paths are enumerated by pointer
jumping: each self-join doubles their length, so the number of joins is logarithmic in the depth.
These joins carry only ids and scores. Texts are shuffled once, by tree, to join the selected paths.
Large trees are first pruned, across many tasks, to the messages on those paths.

A message with a null or missing parent is a root. Messages with a null tree_id or message_id are
dropped, as are those whose ancestors form a cycle. Duplicate ids are resolved by keeping the
highest-scoring row. Null roles and texts become empty strings, and null scores are excluded from
the mean. Texts are not truncated, other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    desc_nulls_last,
    inline,
    length,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    nullif,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.llm import chat_template
from tillhouse.llm.support.corpus import disable_broadcast
from tillhouse.llm.support.staging import Store, keep, staging
from tillhouse.operators.joins import union_all

# Trees above this size are pruned before being aggregated in a single task.
LARGE_TREE_BYTES = 4 << 20

_BYTES_PER_ROW = 64
_MESSAGE_KEY = ["tree_id", "message_id"]


def convert_threads_to_trees(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (conv_id, turn, role, text) to linear reply trees.

    Duplicate rows are kept as separate messages. Null turns sort last; role and text break ties.
    """
    turn_window = Window.partitionBy("tree_id").orderBy(
        *map(asc_nulls_last, ("turn", "role", "text"))
    )
    row_number = F.row_number().over(turn_window)
    return turns.select(col("conv_id").alias("tree_id"), "turn", "role", "text").select(
        "tree_id",
        row_number.alias("message_id"),
        nullif(row_number - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def format_best_paths(
    messages: DataFrame,
    paths_per_tree: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Select the top root-to-leaf paths of each tree and format each as a conversation.

    Paths are ranked by mean message score (descending, nulls last), then length (descending), then
    leaf id. Output columns: tree_id, leaf_id, rank, score, n_turns, text, and loss_spans (the
    character offset and length of each text from ``trained_roles``). See the module docstring for
    edge cases. The result is lazy, and reads its texts from ``messages`` when evaluated.
    """
    messages = _with_defaults(messages)
    with staging(messages.sparkSession, "replies") as materialize:
        nodes = materialize(_build_nodes(messages))
        paths = _build_root_to_leaf_paths(nodes, materialize)
        top_paths = _select_top_paths(paths, paths_per_tree)
        selected_paths = keep(
            paths.drop("score").join(
                disable_broadcast(top_paths), ["tree_id", "leaf_id"]
            )
        )
        tree_sizes = nodes.groupBy("tree_id").agg(F.sum("n_bytes").alias("n_bytes"))
        large_trees = keep(
            tree_sizes.filter(col("n_bytes") > LARGE_TREE_BYTES).select("tree_id")
        )
    texts = _group_texts_by_tree(
        _prune_large_trees(messages, large_trees, selected_paths)
    )
    return _format_conversations(_join_path_turns(selected_paths, texts), trained_roles)


def _with_defaults(messages: DataFrame) -> DataFrame:
    return messages.dropna(subset=_MESSAGE_KEY).select(
        *_MESSAGE_KEY,
        col("score").cast("double").alias("score"),
        "parent_id",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _build_nodes(messages: DataFrame) -> DataFrame:
    """Return the score and parent ``_deduplicate_messages`` keeps, and total bytes, per message id."""
    n_bytes = octet_length("text").cast("long") + octet_length("role") + _BYTES_PER_ROW
    best_row = F.max(struct("score", "parent_id")).alias("best")
    nodes = messages.groupBy(_MESSAGE_KEY).agg(
        best_row, F.sum(n_bytes).alias("n_bytes")
    )
    return nodes.select(*_MESSAGE_KEY, "best.*", "n_bytes")


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    best_row = F.max(struct("score", "parent_id", "role", "text")).alias("best")
    return messages.groupBy(_MESSAGE_KEY).agg(best_row).select(*_MESSAGE_KEY, "best.*")


def _build_root_to_leaf_paths(nodes: DataFrame, materialize: Store) -> DataFrame:
    """Return one row per message on each path: tree_id, leaf_id, message_id, height and score.

    Loop invariant: each path holds up to ``stride`` messages, counting from its leaf, and ``jumps``
    maps each message to its ancestor ``stride`` levels up, if it has one.
    """
    ancestors = nodes.select("tree_id", col("message_id").alias("ancestor"))
    edges = materialize(
        nodes.select(*_MESSAGE_KEY, col("parent_id").alias("ancestor")).join(
            ancestors, ["tree_id", "ancestor"], "left_semi"
        )
    )
    parents = edges.select("tree_id", col("ancestor").alias("message_id")).distinct()
    leaves = nodes.join(parents, _MESSAGE_KEY, "left_anti").withColumn(
        "leaf_id", col("message_id")
    )
    segments = [
        materialize(
            leaves.select(*_MESSAGE_KEY, "leaf_id", lit(0).cast("long").alias("height"))
        )
    ]

    # The jump count decreases on every iteration, unless all remaining jumps lead into a cycle.
    jumps, stride, prev_n_jumps = edges, 1, None
    while (n_jumps := jumps.count()) not in (0, prev_n_jumps):
        with_ancestors = union_all(segments).join(jumps, _MESSAGE_KEY)
        ancestor_columns = {
            "message_id": col("ancestor"),
            "height": col("height") + stride,
        }
        segments.append(
            materialize(with_ancestors.withColumns(ancestor_columns).drop("ancestor"))
        )
        first_hop = jumps.withColumnRenamed("ancestor", "halfway")
        second_hop = jumps.withColumnRenamed("message_id", "halfway")
        jumps = materialize(
            first_hop.join(second_hop, ["tree_id", "halfway"]).drop("halfway")
        )
        stride, prev_n_jumps = 2 * stride, n_jumps

    cyclic_paths = jumps.select("tree_id", col("message_id").alias("leaf_id"))
    paths = union_all(segments).join(cyclic_paths, ["tree_id", "leaf_id"], "left_anti")
    return materialize(paths.join(nodes.select(*_MESSAGE_KEY, "score"), _MESSAGE_KEY))


def _select_top_paths(paths: DataFrame, paths_per_tree: int) -> DataFrame:
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc_nulls_last("score"), desc("n_turns"), "leaf_id"
    )
    return (
        paths.groupBy("tree_id", "leaf_id")
        .agg(F.round(avg("score"), 9).alias("score"), count("*").alias("n_turns"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(col("rank") <= paths_per_tree)
    )


def _prune_large_trees(
    messages: DataFrame, large_trees: DataFrame, selected_paths: DataFrame
) -> DataFrame:
    """Reduce large trees to one row per message on a selected path. Other trees are unchanged."""
    if large_trees.isEmpty():
        return messages
    large_tree_messages = _deduplicate_messages(
        messages.join(large_trees, "tree_id", "left_semi")
    )
    selected_messages = large_tree_messages.join(
        disable_broadcast(selected_paths), _MESSAGE_KEY, "left_semi"
    )
    return messages.join(large_trees, "tree_id", "left_anti").unionByName(
        selected_messages
    )


def _group_texts_by_tree(messages: DataFrame) -> DataFrame:
    """Map message ids to role and text per tree. Input partitioned by tree is not reshuffled."""
    entry = struct("message_id", struct("role", "text"))
    trees = _deduplicate_messages(messages.repartition("tree_id")).groupBy("tree_id")
    return trees.agg(map_from_entries(collect_list(entry)).alias("texts"))


def _join_path_turns(selected_paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach role and text to each turn of the selected paths, joining by tree to save a shuffle."""
    path_columns = ["tree_id", "leaf_id", "rank", "score", "n_turns"]
    heights = map_from_entries(collect_list(struct("message_id", "height"))).alias(
        "heights"
    )
    paths = selected_paths.repartition("tree_id").groupBy(path_columns).agg(heights)
    turns_by_id = map_zip_with(
        "heights", "texts", lambda _, height, turn: turn.withField("height", height)
    )
    turns = F.filter(map_values(turns_by_id), lambda turn: turn["height"].isNotNull())
    return (
        disable_broadcast(paths)
        .join(texts, "tree_id")
        .select(*path_columns, inline(turns))
    )


def _format_conversations(turns: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    turns = turns.withColumns(
        {
            "head": chat_template.format_turn_prefix(col("role")),
            "body": chat_template.format_turn_body(col("text")),
        }
    ).withColumn("turn", concat("head", "body", lit(chat_template.TURN_SUFFIX)))
    preceding_window = (
        Window.partitionBy("tree_id", "leaf_id")
        .orderBy(desc("height"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turns = turns.withColumns({"head": length("head"), "body": length("body")})
    turns = turns.withColumn(
        "start", zeroifnull(F.sum(length("turn")).over(preceding_window))
    )
    span = struct(
        (col("start") + col("head")).cast("int").alias("start"),
        col("body").alias("length"),
    )
    sorted_turns = sort_array(collect_list(struct("start", "turn")))["turn"]
    loss_spans = sort_array(collect_list(when(col("role").isin(*trained_roles), span)))
    return turns.groupBy("tree_id", "leaf_id", "rank", "score", "n_turns").agg(
        array_join(sorted_turns, "").alias("text"), loss_spans.alias("loss_spans")
    )
