"""Conversations for chat training, from trees of replies.

Self-joins that double the distance each time lead from every message towards its
root and add up the scores on the way. They rank the leaves, list the messages on
the chosen paths alone, and each such path becomes one text: turns between markers, with a mask of what the
assistant says. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wageline.session import shared_dir

TURN, END = "<|turn|>", "<|end|>"
#: Strings that a tokenizer may read as control tokens: this template's and those of others in use.
CONTROL = (TURN, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>",
           "<|im_end|>", "<|endoftext|>")

_REST = "(?=" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"


def escape(text: Column) -> Column:
    """Puts one more backslash behind the first character of every control string."""
    return F.regexp_replace(text, r"(?<=[<\[])(\\*)" + _REST, r"$1\\")


def unescape(text: Column) -> Column:
    """Undoes ``escape``."""
    return F.regexp_replace(text, r"(?<=[<\[])(\\*)\\" + _REST, "$1")


def _one_line(role: Column) -> Column:
    coded = F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    return F.replace(coded, F.lit("|"), F.lit("%7C"))


def _any_lines(role: Column) -> Column:
    lines = F.replace(F.replace(role, F.lit("%7C"), F.lit("|")), F.lit("%0A"), F.lit("\n"))
    return F.replace(lines, F.lit("%25"), F.lit("%"))


def ancestors(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Who stands 1, 2, 4, ... messages above each message, and the messages without a root.

    ``nodes`` has node, parent and score. Each table has node, above and total,
    the scores from the node up to the one below ``above``. A parent that is
    missing or unknown makes a root. Messages on or under a circle have none.
    """
    known = nodes.select(F.col("node").alias("parent"))
    up = nodes.join(known, "parent", "left_semi").select(
        "node", F.col("parent").alias("above"), F.col("score").alias("total")).checkpoint()
    tables, n = [], nodes.count()
    while not up.isEmpty() and 2 ** len(tables) <= n:
        tables.append(up)
        higher = up.select(F.col("node").alias("above"), F.col("above").alias("top"), F.col("total").alias("more"))
        up = up.join(higher, "above").select(
            "node", F.col("top").alias("above"), (F.col("total") + F.col("more")).alias("total")).checkpoint()
    return tables, up.select("node")


def leaf_scores(nodes: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """(leaf, score): the mean score from each leaf up to its root, added up by the longest steps first."""
    answered = nodes.select(F.col("parent").alias("node"))
    at = nodes.join(answered, "node", "left_anti").select(
        F.col("node").alias("leaf"), "node", F.lit(0.0).alias("sum"), F.lit(1).cast("long").alias("n"))
    for power in reversed(range(len(tables))):
        at = at.join(tables[power], "node", "left").select(
            "leaf", F.coalesce("above", "node").alias("node"), (F.col("sum") + F.coalesce("total", F.lit(0.0))).alias("sum"),
            (F.col("n") + F.when(F.col("above").isNotNull(), 2 ** power).otherwise(0)).alias("n"))
    return at.join(nodes.select("node", "score"), "node").select(
        "leaf", ((F.col("sum") + F.col("score")) / F.col("n")).alias("score"))


def paths_from(leaves: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """(leaf, node, distance) for every message from each of ``leaves`` up to its root."""
    paths = leaves.select("leaf", F.col("leaf").alias("node"), F.lit(0).cast("long").alias("distance"))
    for power, up in enumerate(tables):
        higher = paths.join(up, "node").select("leaf", F.col("above").alias("node"),
                                               (F.col("distance") + 2 ** power).alias("distance"))
        paths = paths.unionByName(higher).checkpoint()
    return paths


def format_conversations(messages: DataFrame, *, branches: int = 1) -> DataFrame:
    """One row per chosen path: tree_id, branch, formatted, loss_spans.

    ``messages`` has tree_id, message_id, parent_id, role, text and score. Of
    each tree the ``branches`` paths with the highest mean score are kept, ties
    by the leaf's message_id; null scores count as 0. ``loss_spans`` are (start,
    length) in characters of what the assistant says in ``formatted``. Null
    texts and roles are empty. A message_id that a tree repeats counts once.
    """
    shared_dir(messages.sparkSession)
    key = lambda m: F.xxhash64(F.isnull("tree_id"), "tree_id", m)
    numbered = messages.select(
        "tree_id", "message_id", key("message_id").alias("node"),
        F.when(F.col("parent_id").isNotNull(), key("parent_id")).alias("parent"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    once = numbered.groupBy("node").agg(F.min(F.struct(
        "tree_id", "message_id", "parent", "role", "text", "score")).alias("m")).select("node", "m.*").checkpoint()

    nodes = once.select("node", "parent", "score")
    tables, rootless = ancestors(nodes)
    scored = leaf_scores(nodes, tables).join(rootless.withColumnRenamed("node", "leaf"), "leaf", "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "message_id")
    chosen = scored.join(once.select(F.col("node").alias("leaf"), "tree_id", "message_id"), "leaf") \
        .withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches) \
        .select("leaf", "tree_id", "branch").checkpoint()

    turns = paths_from(chosen, tables).join(chosen, "leaf").join(once.select("node", "role", "text"), "node") \
        .select("leaf", "tree_id", "branch", F.struct(
            (-F.col("distance")).alias("place"),
            F.concat(F.lit(TURN), _one_line(F.col("role")), F.lit("\n")).alias("head"),
            escape(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("learned")).alias("turn"))
    whole = turns.groupBy("leaf", "tree_id", "branch").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    close = F.lit(f"{END}\n")
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END) + 1).alias("at"),
            F.when(t["learned"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return whole.select("tree_id", "branch", F.array_join(F.transform(
        "turns", lambda t: F.concat(t["head"], t["body"], close)), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.split(formatted, re.escape(f"{END}\n"), -1)
    rest = lambda p: F.substring(p, F.lit(len(TURN) + 1), F.length(p))
    head = lambda p: F.substring_index(rest(p), "\n", 1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.struct(
        _any_lines(head(p)).alias("role"),
        unescape(F.substring(rest(p), F.length(head(p)) + 2, F.length(p))).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of conversations that have no branches: each row replies to the one before it by turn.

    Rows with the same turn follow each other by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"),
        F.when(place > 1, place - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats every conversation and reads turns and learned text back from the result.

    Null roles and texts are empty, rows that share a turn follow each other by
    role and text, and repeated rows are turns of their own.
    """
    done = format_conversations(threads(conversations))
    read = done.select("tree_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
