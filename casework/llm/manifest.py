"""A Merkle manifest: one digest for a whole dataset, and for each row a proof that it belongs to it.

Every row is a leaf. Within a group (such as a language) leaves are ordered and ranked; every
`FANOUT` consecutive nodes are hashed to one, level by level, until one is left: the group's
subroot. The subroots, in order of their groups, are hashed to the root in the same way.

A rank is a number with digits of base `FANOUT`. `LEVELS` digits span a block of bounded size.
Within each block the digits are grouped away one after another, the last first: every step
nests the child nodes in an array of their parent, so a block becomes one row that holds its
whole tree. Blocks are the leaves of the next, much shorter table, until one node is left for
each group. On the way back, transforms walk down the nested nodes and give each one its siblings,
and one `explode` emits the rows of a block. Only the path above a block is joined, once per
block and not per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.session import WorkTables

FANOUT = 2
LEVELS = 10
BLOCK = FANOUT**LEVELS


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: list[Column]) -> Column:
    """The leaf of a row: each value with its length in bytes before it, `-` if null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _ranked(rows: DataFrame, order: list[str], work: WorkTables, name: str) -> DataFrame:
    """Adds `rank`, from 0 within each `group` by `order`, and `n`, the rows of the group.

    Rows are dealt out by range, so a large group is sorted by many tasks.
    """
    keys = ["group", *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    placed = work.write(placed.withColumn("slice", F.shiftright("place", 33)), name)
    counts = placed.groupBy("group", "slice").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("group")
    before = F.sum("rows").over(whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")
    starts = counts.select("group", "slice", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("n"))
    return placed.join(starts, ["group", "slice"]).withColumn("rank", F.col("place") + F.col("shift")).drop("place", "slice", "shift")


def no_path() -> Column:
    return F.array().cast("array<struct<before:string,after:string>>")


def _hashed(level: int) -> Column:
    """Whether the group has several nodes at a level, so that they are hashed once more."""
    return F.col("n") > FANOUT**level


def _blocks(nodes: DataFrame) -> DataFrame:
    """Group, n, rank, hash and item of nodes → group, n, block, tree: the nested nodes of each block."""
    digits = [F.floor(F.col("rank") / FANOUT**i) % FANOUT for i in range(LEVELS)]
    rows = nodes.select(
        "group", "n", F.floor(F.col("rank") / BLOCK).alias("block"), *[d.alias(f"d{i}") for i, d in enumerate(digits)],
        F.struct("hash", "item").alias("tree"),
    ).repartition("group", "block")
    for i in range(LEVELS):
        left = [f"d{j}" for j in range(i + 1, LEVELS)]
        rows = rows.groupBy("group", "n", "block", *left).agg(F.sort_array(F.collect_list(F.struct(f"d{i}", "tree"))).alias("nodes"))
        rows = rows.withColumn("nodes", F.transform("nodes", lambda x: x["tree"]))
        hashes = F.array_join(F.transform("nodes", lambda x: x["hash"]), "")
        own = F.when(_hashed(i), digest(hashes)).otherwise(hashes)
        rows = rows.select("group", "n", "block", *left, F.struct(own.alias("hash"), "nodes").alias("tree"))
    return rows


def _children(level: int) -> Callable[[Column], Column]:
    """From a nested node to its children one level down, each with its siblings added to the path."""

    def children(parent: Column) -> Column:
        nodes = parent["tree"]["nodes"]

        def child(node: Column, at: Column) -> Column:
            hashes = F.transform(nodes, lambda x: x["hash"])
            step = F.struct(F.array_join(F.slice(hashes, 1, at), "").alias("before"), F.array_join(F.slice(hashes, at + 2, FANOUT), "").alias("after"))
            path = F.when(_hashed(level), F.concat(F.array(step), parent["path"])).otherwise(parent["path"])
            return F.struct(node.alias("tree"), path.alias("path"), (parent["rank"] * FANOUT + at).alias("rank"))

        return F.transform(nodes, child)

    return children


def _emitted(blocks: DataFrame) -> DataFrame:
    """The nodes of each block, with the siblings on their way up → group, block, rank, hash, item, path.

    A step of the path holds the hashes `before` and `after` a node in its run.
    """
    found = F.array(F.struct(F.col("tree"), no_path().alias("path"), F.col("block").alias("rank")))
    for level in reversed(range(LEVELS)):
        found = F.flatten(F.transform(found, _children(level)))
    rows = blocks.select("group", "block", F.explode(found).alias("node"))
    return rows.select("group", "block", "node.rank", "node.tree.hash", "node.tree.item", "node.path")


def _roll_up(nodes: DataFrame, work: WorkTables, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The tables of nested blocks from the leaves up, and the one node left for each group."""
    tables = []
    most = nodes.agg(F.max("n")).first()[0] or 0
    while True:
        tables.append(work.write(_blocks(nodes), f"{name}-{len(tables)}"))
        tops = tables[-1].select("group", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("rank"), "tree.hash", F.lit(None).cast("string").alias("item"))
        most = -(-most // BLOCK)
        if most <= 1:
            return tables, tops
        nodes = tops


def _walk_down(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf below the nodes `above` (group, block, subroot, root, upper path), with its whole path."""
    for table in reversed(tables):
        found = _emitted(table).join(above, ["group", "block"])
        leaves = found.select("group", "rank", "hash", "item", "subroot", "root", F.concat("path", "upper").alias("path"))
        above = leaves.select("group", F.col("rank").alias("block"), "subroot", "root", F.col("path").alias("upper"))
    return leaves


def merkle_manifest(rows: DataFrame, columns: list[str], group_col: str, id_col: str, received: dict[str, str] | None = None) -> DataFrame:
    """A manifest of the rows → id, `leaf`, `subroot`, `root`, `path`, `received_leaf`.

    `columns` are what a leaf vouches for. `path` holds, from the leaf up, the hashes before and
    after each node in its run; `folded` computes a root from it. `received` names columns that
    hold later values of some of `columns`, such as those of a copy to be checked against the
    manifest; `received_leaf` is the leaf of a row with these.

    Within a group, rows ascend by id, a null id first, and by leaf where ids are equal. Groups
    ascend bytewise, a null group first. An empty table gives no rows. Other columns are not read.
    """
    work = WorkTables(rows.sparkSession, "manifest")
    received = received or {}
    leaf = row_digest([F.col(c) for c in columns])
    now = row_digest([F.col(received.get(c, c)) for c in columns])
    changed = F.lit(False)
    for old, new in received.items():
        changed = changed | ~F.col(old).eqNullSafe(F.col(new))
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    leaves = rows.select(group.alias("group"), F.col(id_col).alias("id"), leaf.alias("hash"), F.when(changed, now).alias("received"))
    ranked = _ranked(leaves, ["id", "hash"], work, "leaves")
    tables, subroots = _roll_up(ranked.withColumn("item", F.struct("id", "received")), work, "blocks")
    tops = subroots.select(F.lit("").alias("group"), F.col("group").alias("of"), "hash")
    tops = _ranked(tops, ["of"], work, "subroots").withColumn("item", F.struct("of"))
    upper, root = _roll_up(tops, work, "groups")
    start = root.select("group", F.lit(0).cast("long").alias("block"), F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"), no_path().alias("upper"))
    above = _walk_down(upper, start)
    above = work.write(above.select(F.col("item.of").alias("group"), F.lit(0).cast("long").alias("block"), F.col("hash").alias("subroot"), "root", F.col("path").alias("upper")), "group-paths")
    found = _walk_down(tables, above)
    return found.select(F.col("item.id").alias(id_col), F.col("hash").alias("leaf"), "subroot", "root", "path", F.coalesce("item.received", "hash").alias("received_leaf"))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings of a path, from the leaf up."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda h, s: digest(s["before"], h, s["after"]))
