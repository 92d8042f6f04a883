"""Training conversations from trees of replies.

Every message names the message it replies to. A path from a first message to
an unanswered one is a conversation. Paths are ranked by the scores of their
messages, and the best of each tree are written out with turn marks and a loss
mask over the assistant's texts. Ancestors are found by joining the table with
itself: each round doubles the distance, so a path of a thousand turns takes ten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellnet.llm.documents import stored

START, BODY, END = "<|start|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` with a backslash after every character that could begin a control string.

    Neither the turn marks nor strings like ``</s>`` or ``[INST]`` survive in
    the result; ``unescaped`` restores the text.
    """
    for character in ("\\", "<", "["):
        text = F.replace(text, F.lit(character), F.lit(character + "\\"))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def _steps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Ancestors at distances 1, 2, 4 and so on, and each message's depth and total score.

    Messages on a circle of replies have no first message and get no depth.
    """
    known = messages.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    reach = stored(
        messages.join(known, F.col("tree").eqNullSafe(F.col("t")) & (F.col("parent") == F.col("n")), "left")
        .select("tree", "node", F.col("n").alias("up"), F.lit(1).alias("depth"), "score"),
        "replies",
    )
    steps, distance, size = [reach], 1, reach.count()
    while distance < size and not reach.where("up is not null").isEmpty():
        further = reach.select(*(F.col(c).alias(f"{c}_") for c in reach.columns))
        reach = stored(
            reach.join(
                further, F.col("tree").eqNullSafe(F.col("tree_")) & (F.col("up") == F.col("node_")), "left"
            )
            .select(
                "tree",
                "node",
                F.col("up_").alias("up"),
                (F.col("depth") + F.coalesce("depth_", F.lit(0))).alias("depth"),
                (F.col("score") + F.coalesce("score_", F.lit(0.0))).alias("score"),
            ),
            "replies",
        )
        steps.append(reach)
        distance *= 2
    return steps, reach.where("up is null")


def reply_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The ``keep`` best root-to-leaf paths of each tree, one row per path.

    ``messages`` has tree, node, parent, role, text and score; nodes are unique
    in their tree. A parent that is null or missing makes a message the first
    of its tree. Null scores count as 0, null roles and texts as empty. Paths
    rank by the sum of their scores; of equal ones, the smaller last node
    wins. Returns tree, path (its rank from 1) and turns, an array of
    (depth, role, text) from the first message on.
    """
    messages = messages.select(
        "tree", "node", "parent",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    steps, placed = _steps(messages)
    answered = steps[0].where("up is not null").select(F.col("tree").alias("t"), "up").distinct()
    best = Window.partitionBy("tree").orderBy(F.col("score").desc(), "node")
    members = (
        placed.drop("up")
        .join(answered, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("up")), "left_anti")
        .withColumn("path", F.row_number().over(best))
        .where(F.col("path") <= keep)
        .select("tree", "path", "node")
    )
    for step in reversed(steps):
        jump = step.where("up is not null").select(F.col("tree").alias("t"), F.col("node").alias("n"), "up")
        members = members.join(
            jump, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")), "left"
        ).select("tree", "path", F.explode(F.array_compact(F.array("node", "up"))).alias("node"))
    texts = messages.select(F.col("tree").alias("t"), F.col("node").alias("n"), "role", "text")
    depths = placed.select(F.col("tree").alias("t_"), F.col("node").alias("n_"), "depth")
    return (
        members.join(texts, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")))
        .join(depths, F.col("tree").eqNullSafe(F.col("t_")) & (F.col("node") == F.col("n_")))
        .groupBy("tree", "path")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
    )


def formatted(paths: DataFrame) -> DataFrame:
    """Add ``formatted``, the conversation with turn marks, and ``loss``, its loss mask.

    ``loss`` lists the (start, length) of the assistant's texts in characters
    of ``formatted``, counted from 1.
    """
    marked = paths.withColumn(
        "marked",
        F.transform(
            "turns",
            lambda t: F.struct(
                F.concat(F.lit(START), escaped(t["role"]), F.lit(BODY)).alias("head"),
                escaped(t["text"]).alias("body"),
                (t["role"] == TRAINED_ROLE).alias("trained"),
            ),
        ),
    )
    nothing = F.struct(
        F.lit(1).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("loss")
    )

    def extend(done: Column, turn: Column) -> Column:
        start, length = done["at"] + F.length(turn["head"]), F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END)).alias("at"),
            F.when(turn["trained"], F.concat(done["loss"], span)).otherwise(done["loss"]).alias("loss"),
        )

    return marked.select(
        *paths.columns,
        F.array_join(F.transform("marked", lambda m: F.concat(m["head"], m["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("marked", nothing, extend, lambda done: done["loss"]).alias("loss"),
    )


def turns_of(text: Column) -> Column:
    """The (role, text) pairs that a formatted conversation holds."""
    parts = F.split(text, r"<\|end\|>")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            unescaped(F.substring_index(F.substring(p, len(START) + 1, 2**31 - 1), BODY, 1)).alias("role"),
            unescaped(F.substring_index(p, BODY, -1)).alias("text"),
        ),
    )


def trained_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask of a formatted conversation, as it was before formatting."""
    return F.array_join(
        F.transform(loss, lambda s: unescaped(F.substring(text, s["start"], s["length"]))), ""
    )
