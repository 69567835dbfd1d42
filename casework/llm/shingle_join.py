"""Near-duplicate documents: a Jaccard join of word-shingle sets over signature trees.

The join finds documents whose shingle sets overlap enough, in three steps:

1. *Candidate groups.* Documents are grouped when any of their signatures agrees. From a
   threshold of `EXACT_PERCENT` on, two similar sets differ in few shingles: dealing each set
   into one more part than they may differ by leaves at least one part equal, which loses no
   pair. Below, such parts get so small that one shared passage would group unrelated
   documents, so the signatures are MinHash bands: they miss fewer than one in a million of
   the pairs right at the threshold, and far fewer above it.
2. *Leaves.* The sets of a group are dealt into leaf nodes of bounded size, by ranges of
   set size; small groups share a leaf. Only leaves whose size ranges can hold a pair meet.
3. *Signature trees.* Within each pair of leaves, a tree of nodes with OR-combined token
   bitmaps and size ranges is traversed in pairs, dropping every pair of nodes whose
   largest possible overlap is too small. The sets that remain are intersected exactly.

Only links that join two components are returned, so a large group of near copies gives
as many links as documents, not one for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.words import mix, shingle_set
from casework.operators.graph import linked_components
from casework.session import WorkTables

# Shingles in one leaf: 8 bytes each, so a task holds a few MB besides its longest texts.
LEAF_SHINGLES = 1 << 18
# Ratio between the set sizes of neighbouring size classes for candidate signatures.
CLASS_RATIO = 1.2
# 64-bit words of a node's bitmap.
BITMAP_WORDS = 64
# Lowest threshold for candidate signatures by parts.
EXACT_PERCENT = 90
# MinHash bands of a set. Each agrees for at least a quarter of the pairs at the threshold.
BANDS = 50
# Hashes of shingles under different functions that are held at once.
HASHED = 1 << 18


def _band_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One hash per MinHash band of the set; none for an empty set."""
    if not len(shingles):
        return shingles
    rows = max(1, int(math.log(0.25) / math.log(percent / 100)))
    factors = mix(np.arange(1, BANDS * rows + 1, dtype=np.uint64)) | np.uint64(1)
    minima = np.full(len(factors), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), HASHED // len(factors)):
        some = shingles[at : at + HASHED // len(factors)]
        np.minimum(minima, (factors[:, None] * some).min(axis=1), out=minima)
    out = np.arange(BANDS, dtype=np.uint64)
    for row in minima.reshape(BANDS, rows).T:
        out = mix(out ^ row)
    return out


def _part_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One hash per part of the set, for every size class that a partner may fall in.

    A pair is matched in the class of its smaller set. Sets of at most `hi` shingles that
    reach the threshold differ in at most hi * (100 - percent) / percent shingles, and so in
    at most as many parts. Of the other parts, more than a set has empty ones must hold
    shingles, so empty parts, which many sets share, count only for a set that has too many.
    """
    n = len(shingles)
    if not n:
        return shingles
    smallest = -(-n * percent // 100)
    out = []
    for size_class in range(_size_class(smallest), _size_class(n) + 1):
        hi = math.ceil(CLASS_RATIO ** (size_class + 1))
        most = hi * (100 - percent) // percent  # shingles that partners may differ by
        if not most:
            continue  # only an equal set is a partner
        parts = most + most // 8 + 2
        part = (shingles % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles[order]), dtype=np.uint64)])
        ends = np.searchsorted(part[order], np.arange(parts + 1))
        label = np.arange(parts, dtype=np.uint64) + np.uint64(size_class << 40)
        signatures = mix((sums[ends[1:]] - sums[ends[:-1]]) ^ mix(label))
        full = ends[1:] > ends[:-1]
        out.append(signatures[full] if parts - most > np.count_nonzero(~full) else signatures)
    return np.concatenate(out) if out else shingles[:0]


def _size_class(n: int) -> int:
    c = int(math.log(n) / math.log(CLASS_RATIO))
    while math.ceil(CLASS_RATIO ** (c + 1)) < n:  # rounding of the logarithm
        c += 1
    return c


def _describe(width: int, percent: int):
    signatures = _part_signatures if percent >= EXACT_PERCENT else _band_signatures

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingle_set(text, width)
                key = xxhash.xxh3_128(s.tobytes())
                rows.append((len(s), key.digest(), key.intdigest() % (1 << 63), signatures(s, percent).view(np.int64)))
            made = pd.DataFrame(rows, columns=["n", "set_key", "node", "parts"], index=batch.index)
            yield pd.concat([batch[["id", "text_key"]], made], axis=1)

    return run


def _sets(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, width).view(np.int64) for t in batch["text"]]
            yield batch.drop(columns="text").assign(shingles=sets)

    return run


def _tree(bits: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of a binary tree from the sets up: OR-combined bitmap, smallest size and the
    largest number of tokens that share a bit with another one of their own set."""
    spare = sizes - np.bitwise_count(bits).sum(axis=1)
    levels = [(bits, sizes, spare)]
    while len(levels[-1][1]) > 1:
        bits, low, spare = levels[-1]
        at = np.arange(0, len(low), 2)
        levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(spare, at)))
    return levels


def _surviving_pairs(bits: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs a < b of sets that dual traversal of their signature tree can't rule out.

    Tokens in common set bits in common; only tokens that share a bit within their set can
    add to that. A pair needs an overlap of percent / (100 + percent) of both sizes together.
    """
    levels = _tree(bits, sizes)
    a = b = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        bits, low, spare = levels[depth]
        kept = []
        for i in range(0, len(a), 1 << 14):
            x, y = a[i : i + (1 << 14)], b[i : i + (1 << 14)]
            most = np.bitwise_count(bits[x] & bits[y]).sum(axis=1) + np.minimum(spare[x], spare[y])
            kept.append(most * (100 + percent) >= percent * (low[x] + low[y]))
        kept = np.concatenate(kept) if kept else np.zeros(0, bool)
        a, b = a[kept], b[kept]
        if depth:
            a, b = (np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]), np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1]))
            real = (a <= b) & (b < len(levels[depth - 1][1]))
            a, b = a[real], b[real]
    return a[a < b], b[a < b]


def joined_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links a-b between distinct sets with 100 * overlap >= percent * union, enough to
    connect all sets that such links connect."""
    sizes = np.array([len(s) for s in sets], np.int64)
    tokens, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    bits = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    at = (mix(tokens) % np.uint64(64 * BITMAP_WORDS)).astype(np.int64)[ids]
    np.bitwise_or.at(bits, (np.repeat(np.arange(len(sets)), sizes), at // 64), np.uint64(1) << (at % 64).astype(np.uint64))
    first, second = _surviving_pairs(bits, sizes, percent)
    order = np.argsort(first, kind="stable")
    first, second = first[order], second[order]
    component, marked, links = np.arange(len(sets)), np.zeros(len(tokens), bool), []
    for lo, hi in zip(*_runs(first), strict=True):
        a = first[lo]
        others = second[lo:hi]
        others = others[component[others] != component[a]]
        if not len(others):
            continue
        own = ids[ends[a] : ends[a + 1]]
        marked[own] = True
        common = np.array([np.count_nonzero(marked[ids[ends[b] : ends[b + 1]]]) for b in others])
        marked[own] = False
        for b in others[100 * common >= percent * (sizes[a] + sizes[others] - common)]:
            if component[b] != component[a]:
                links.append((int(a), int(b)))
                component[component == component[b]] = component[a]
    return links


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins and ends."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return starts, np.append(starts[1:], len(values)) if len(starts) else starts


def _join_leaves(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["group", "n", "set_key"], ignore_index=True)
        links = joined_sets([s.view(np.uint64) for s in rows["shingles"]], percent) if len(rows) > 1 else []
        keys = rows["set_key"]
        return pd.DataFrame({"a": [keys[a] for a, _ in links], "b": [keys[b] for _, b in links]})

    return run


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each row to the one before it if they have the same part. Rows come in the order
    of their parts. The first and last rows also come out, with their part, as the rows of
    one part may go on in the next task."""
    last = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([last, batch[["part", "node"]].to_numpy(np.int64).T], axis=1)
        if not last.size and len(batch):
            yield pd.DataFrame({"a": rows[1, :1], "b": rows[1, :1], "part": rows[0, :1]})
        linked = np.flatnonzero((rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] != rows[1, :-1]))
        yield pd.DataFrame({"a": rows[1, linked], "b": rows[1, linked + 1]}).assign(part=None)
        last = rows[:, -1:]
    if last.size:
        yield pd.DataFrame({"a": last[1], "b": last[1], "part": last[0]})


def _candidate_groups(described: DataFrame, work: WorkTables) -> DataFrame:
    """Sets that agree on a part with another set, transitively → node, group.

    Rows are dealt out by ranges of part, node and row, which also splits a part that a
    third of all rows have.
    """
    parts = described.select(F.explode("parts").alias("part"), "node", F.hash("id").alias("row"))
    dealt = parts.repartitionByRange("part", "node", "row").sortWithinPartitions("part", "node")
    found = work.write(dealt.mapInPandas(_neighbours, "a bigint, b bigint, part bigint"), "shared-parts")
    ends = found.filter("part IS NOT NULL").select("part", "a")  # two rows per task
    across = ends.join(ends.groupBy("part").agg(F.min("a").alias("b")), "part").select("a", "b")
    links = found.filter("part IS NULL").select("a", "b").unionByName(across)
    return linked_components(links).select("node", F.col("component").alias("group"))


def _leaves(members: DataFrame, work: WorkTables, percent: int) -> DataFrame:
    """Deal the sets of each group into leaves → members with `leaf` and `meets`.

    A group that fits one leaf shares a bundle with others. The sets of a larger one go to
    leaves by size band and hash; `meets` lists the pairs of leaves that each set takes part
    in: all of its own band and the next, as a partner's size is within one band.
    """
    band = F.floor(F.log(F.col("n").cast("double")) / F.lit(math.log(100 / percent)) + 1e-9).cast("int")
    members = members.withColumn("band", band)
    groups = members.groupBy("group").agg(F.sum("n").alias("total"))
    bundles = groups.filter(F.col("total") <= LEAF_SHINGLES).agg(F.sum("total")).first()[0] or 0
    bundles = F.lit(max(1, math.ceil(2 * bundles / LEAF_SHINGLES)))
    bands = members.groupBy("group", "band").agg(F.sum("n").alias("in_band"))
    slots = bands.join(groups, "group").select(
        "group", "band", (F.col("total") <= LEAF_SHINGLES).alias("fits"), F.ceil(F.col("in_band") / LEAF_SHINGLES).alias("slots")
    )
    after = slots.select("group", (F.col("band") - 1).alias("band"), F.col("slots").alias("next_slots"))
    before = slots.select("group", (F.col("band") + 1).alias("band"), F.col("slots").alias("last_slots"))
    plan = work.write(slots.join(after, ["group", "band"], "left").join(before, ["group", "band"], "left"), "leaves")
    slot = F.pmod(F.xxhash64("set_key"), F.col("slots"))

    def others(count: str):
        return F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<bigint>"))

    def pair(band, x, next_band, y):
        return F.concat_ws("/", F.col("group"), band, x, next_band, y)

    own = F.transform(others("slots"), lambda s: pair(F.col("band"), F.least(s, slot), F.col("band"), F.greatest(s, slot)))
    up = F.transform(others("next_slots"), lambda s: pair(F.col("band"), slot, F.col("band") + 1, s))
    down = F.transform(others("last_slots"), lambda s: pair(F.col("band") - 1, s, F.col("band"), slot))
    bundle = F.array(F.concat(F.lit("bundle "), F.pmod(F.xxhash64("group"), bundles)))
    return members.join(plan, ["group", "band"]).select(
        "group", "set_key", "n", "id", "text_key", F.when(F.col("fits"), bundle).otherwise(F.concat(own, up, down)).alias("meets")
    )


def _classes(docs: DataFrame, work: WorkTables, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """The group of near duplicates of each row → id, text_key, n, class. Rows without words have no class."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = rows.withColumn("text_key", F.md5("text"))
    kind = rows.schema["id"].dataType.simpleString()
    described = work.write(
        keyed.mapInPandas(_describe(width, percent), f"id {kind}, text_key string, n bigint, set_key binary, node bigint, parts array<bigint>"),
        "shingles",
    )
    groups = work.write(_candidate_groups(described, work), "candidates")
    described = work.write(described.drop("parts"), "sets")
    work.drop("shingles", "shared-parts")
    members = (
        described.filter("n > 0")
        .groupBy("node", "set_key", "n")
        .agg(F.min(F.struct("id", "text_key")).alias("first"))
        .join(groups, "node")
        .select("group", "set_key", "n", "first.*")
    )
    members = work.write(_leaves(members, work, percent), "members")
    same_row = keyed["id"].eqNullSafe(members["id"]) & (keyed["text_key"] == members["text_key"])
    texts = keyed.join(members, same_row).select("group", "set_key", "n", "meets", "text").dropDuplicates(["set_key"])
    sets = texts.mapInPandas(_sets(width), "group bigint, set_key binary, n bigint, meets array<string>, shingles array<bigint>")
    links = (
        sets.withColumn("meet", F.explode(F.array_distinct("meets")))
        .drop("meets")
        .groupBy("meet")
        .applyInPandas(_join_leaves(percent), "a binary, b binary")
    )
    linked = work.write(linked_components(work.write(links, "set-links")), "linked-sets")
    return described.join(linked, described["set_key"] == linked["node"], "left").select(
        "id", "text_key", "n", F.when(F.col("n") > 0, F.coalesce("component", "set_key")).alias("class")
    )


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard similarity of at
    least `percent` / 100 → one row per input row: id, `n_shingles`, `component_id`.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text
    of fewer words is one shingle. `component_id` is the smallest id reachable by links, the
    row's own included. Rows without words, null texts included, link with nothing and keep
    their own id. Rows with equal sets link whatever their ids; a null id is never the
    smallest while another is there. Other columns are not read or returned.

    Sets are told apart by 128-bit hashes, shingles by 64-bit ones. Pairs of leaves grow with
    the square of a group's size only among differing texts too many for one leaf.
    """
    work = WorkTables(docs.sparkSession, "near-duplicates")
    rows = _classes(docs, work, width, percent, id_col, text_col)
    smallest = rows.filter("n > 0").groupBy("class").agg(F.min("id").alias("component_id"), F.count(F.lit(1)).alias("rows"))
    of_class = work.write(smallest, "classes").filter("rows > 1")
    return rows.join(of_class, "class", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def _row_key(row_id: Column, text_key: Column) -> Column:
    """A hash of a row's id and text that also tells a null id from all others."""
    return F.md5(F.concat_ws("/", row_id.isNull().cast("string"), F.coalesce(row_id.cast("string"), F.lit("")), text_key))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` with one row of each group of near duplicates: the one of the
    smallest id, a null id coming last. Of rows that repeat both id and text, one stays.
    Documents without words all stay."""
    work = WorkTables(docs.sparkSession, "near-copies")
    rows = _classes(docs, work, width, percent, id_col, text_col).filter("n > 0")
    rows = rows.select("class", F.struct(F.col("id").isNull().alias("last"), "id", "text_key").alias("row"))
    rows = work.write(rows.groupBy("class", "row").agg(F.count(F.lit(1)).alias("times")), "rows")
    firsts = rows.groupBy("class").agg(F.min("row").alias("first"), F.sum("times").alias("n")).filter("n > 1")
    # Written first, so that the join can split the rows of a large group.
    firsts = work.write(firsts, "firsts")
    kept = F.col("row") == F.col("first")
    marked = rows.join(firsts, "class").filter(~kept | (F.col("times") > 1))
    marked = work.write(marked.select(_row_key(F.col("row.id"), F.col("row.text_key")).alias("key"), kept.alias("kept")), "marked")
    keyed = docs.select(F.struct("*").alias("doc"), _row_key(F.col(id_col), F.md5(F.coalesce(F.col(text_col), F.lit("")))).alias("key"))
    single = keyed.join(marked, "key", "left_anti").select("doc.*")
    repeated = marked.filter("kept").select("key")
    if repeated.isEmpty():
        return single
    return single.unionByName(keyed.join(repeated, "key").dropDuplicates(["key"]).select("doc.*"))
