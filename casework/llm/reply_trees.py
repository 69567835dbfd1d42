"""Chat formatting from reply trees: the best branches of each tree as conversations.

Messages name the message they answer. Paths from the root to a leaf are enumerated by
self-joins that double the distance with each round, so a thread of a thousand replies
takes ten joins. Branches are ranked by their mean score before any text is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.session import materialize

MARKED = r"([\\<>])"
# One turn: role and text, in which every backslash, < and > follows a backslash.
TURN = r"(?s)<turn ((?:[^\\<>]++|\\.)*+)>((?:[^\\<>]++|\\.)*+)</turn>\n"


def escape(text: Column) -> Column:
    """Put a backslash before each character that could form a marker."""
    return F.regexp_replace(text, MARKED, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def thread(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees of one branch.

    Each row answers the one before it by turn. Rows of the same turn, repeated ones too,
    follow each other by role and text; rows without a turn come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message"))
    parent = F.when(F.col("message") > 1, F.col("message") - 1)
    return rows.select(F.col("conv_id").alias("tree"), "message", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the `branches` best root-to-leaf paths of each tree →
    tree, rank, message, depth (from the leaf, 0).

    `messages` holds tree, message (unique within the tree), parent (null at a root) and
    score. A branch ranks by the mean score of its messages, a null score counting as 0; on
    a tie the smaller leaf comes first. A message whose parent is missing is a root.
    Messages in a cycle reach no root and have no path. Messages without a tree form one.
    """
    # In a struct, a null tree equals itself in joins.
    nodes = messages.select(F.struct("tree").alias("tree"), "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known"))
    start = nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "message", F.when(F.col("known"), F.col("parent")).alias("up"), F.lit(1).cast("long").alias("length"), F.col("score").alias("total")
    )
    jumps = [materialize(start, "replies")]  # jumps[k]: each message and the one 2 ** k above it
    most = jumps[0].count()
    while 2 ** (len(jumps) - 1) <= most and jumps[-1].filter("up IS NOT NULL").limit(1).count():
        above = jumps[-1].select("tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("length").alias("more"), F.col("total").alias("extra"))
        further = jumps[-1].join(above, ["tree", "up"], "left").select(
            "tree",
            "message",
            F.col("next").alias("up"),
            (F.col("length") + F.coalesce("more", F.lit(0))).alias("length"),
            (F.col("total") + F.coalesce("extra", F.lit(0.0))).alias("total"),
        )
        jumps.append(materialize(further, "replies"))
    answered = jumps[0].select("tree", F.col("up").alias("message")).distinct()
    leaves = jumps[-1].filter("up IS NULL").join(answered, ["tree", "message"], "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), "message")
    paths = leaves.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= branches)
    paths = paths.select("tree", "rank", "message", F.lit(0).cast("long").alias("depth"))
    for k in range(len(jumps) - 1, -1, -1):
        higher = paths.join(jumps[k].filter("up IS NOT NULL").select("tree", "message", "up"), ["tree", "message"])
        paths = paths.unionByName(higher.select("tree", "rank", F.col("up").alias("message"), (F.col("depth") + 2**k).alias("depth")))
        paths = materialize(paths, "paths")
    return paths.select("tree.tree", "rank", "message", "depth")


def format_conversations(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """Format the best branches of each reply tree → tree, rank, `formatted`, `loss`.

    Each turn is `<turn ROLE>TEXT</turn>` and a line break, with markers inside roles and
    texts escaped, so `read_turns` gives back exactly what went in. `loss` lists the start
    and length, in characters of `formatted`, of the texts to learn from: those of the role
    `learn_from`. Null roles and texts are empty. See `best_paths` for the choice of branches.
    """
    texts = messages.select(F.struct("tree").alias("tree"), "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (
        best_paths(messages, branches)
        .withColumn("tree", F.struct("tree"))
        .join(texts, ["tree", "message"])
        .groupBy("tree", "rank")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("depth")).alias("place"), "role", "text"))).alias("turns"))
    )
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit("<turn "), escape(t["role"]), F.lit(">")).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == learn_from).alias("learn"),
        ),
    )
    tail = "</turn>\n"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def add(acc: Column, p: Column) -> Column:
        body = acc["at"] + F.length(p["head"])
        span = F.struct(body.alias("start"), F.length(p["body"]).alias("length"))
        loss = F.when(p["learn"], F.concat(acc["loss"], F.array(span))).otherwise(acc["loss"])
        return F.struct((body + F.length(p["body"]) + len(tail)).alias("at"), loss.alias("loss"))

    return turns.select("tree.tree", "rank", parts.alias("parts")).select(
        "tree",
        "rank",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(tail))), "").alias("formatted"),
        F.aggregate("parts", start, add, lambda acc: acc["loss"]).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of structs of role and text."""
    roles = F.regexp_extract_all(formatted, F.lit(TURN), 1)
    texts = F.regexp_extract_all(formatted, F.lit(TURN), 2)
    return F.transform(F.arrays_zip(roles.alias("role"), texts.alias("text")), lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation holds, read back from it → tree, rank, `n_turns`,
    `turns_sha256`, `loss_chars`, `loss_sha256`, `formatted_chars`."""
    read = formatted.select("tree", "rank", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "tree",
        "rank",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
