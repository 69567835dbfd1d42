"""Exact top-k search by inner product, in three phases with one cutoff for all blocks of rows.

1. Every block of candidates names the scores of its own best few for each query.
2. The k-th best score named so far is a safe cutoff: k candidates reach it, so no lower one can be
   among the top k. All blocks get the same cutoff.
3. Every block sends the candidates that reach the cutoff. Their scores are then resolved exactly.

Blocks are scored as matrix products of 32-bit floats, whose largest possible error is added to or
taken off each score; what is sent on is scored again in whole numbers. The lists are short: their
total length grows with the number of queries, not with that of query-candidate pairs.

Equal vectors are searched once. Of a group of them only the smallest ids can be in a top-k list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.session import WorkTables

# Candidates and queries of one matrix product.
CANDIDATES = 8192
QUERIES = 2048
# Queries whose scores are held at once.
HELD = 256
# Parts into which the ids of equal vectors are dealt before the smallest are found.
SALTS = 32


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times `scale`, rounded down; null for a vector that is null or holds a null
    or an infinite or undefined component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(block: pd.DataFrame) -> np.ndarray:
    return np.asarray(block["vectors"].iloc[0], np.int64).reshape(len(block["nodes"].iloc[0]), int(block["dims"].iloc[0]))


def _scored(candidates: np.ndarray, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some queries at a time: the first one's place, their scores of all candidates, and how
    far these may be off."""
    rows = candidates.astype(np.float32)
    widest = np.sqrt((rows.astype(np.float64) ** 2).sum(1).max())
    for start in range(0, len(queries), HELD):
        asked = queries[start : start + HELD]
        # Sums of whole numbers up to 2**24 are exact.
        bound = np.sqrt((asked.astype(np.float64) ** 2).sum(1)) * widest
        error = np.where(bound < 2**24, 0, bound * (asked.shape[1] + 3) * 2.0**-23)
        yield start, asked.astype(np.float32) @ rows.T, error


def _best_few(few: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def lists(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The least that the best few scores of each query can be."""
        if candidates.empty or queries.empty:
            return pd.DataFrame({"query": np.array([], np.int64), "score": np.array([], np.float64)})
        rows, nodes = _matrix(candidates), np.asarray(queries["nodes"].iloc[0])
        n = min(few, len(rows))
        found = [np.partition(scores, len(rows) - n, axis=1)[:, len(rows) - n :] - error[:, None] for _, scores, error in _scored(rows, _matrix(queries))]
        return pd.DataFrame({"query": np.repeat(nodes, n), "score": np.concatenate(found).ravel().astype(np.float64)})

    return lists


def _sufficient(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """The candidates of each query that may reach its cutoff, with their exact scores."""
    parts = [pd.DataFrame({"query": np.array([], np.int64), "node": np.array([], np.int64), "score": np.array([], np.int64)})]
    if len(candidates) and len(queries):
        rows, asked = _matrix(candidates), _matrix(queries)
        nodes, names = np.asarray(candidates["nodes"].iloc[0]), np.asarray(queries["nodes"].iloc[0])
        cutoffs = np.asarray(queries["cutoffs"].iloc[0], np.float64)
        for start, scores, error in _scored(rows, asked):
            q, c = np.nonzero(scores >= (cutoffs[start : start + len(scores)] - error)[:, None])
            exact = np.einsum("ij,ij->i", asked[start + q], rows[c])
            reached = exact >= cutoffs[start + q]
            parts.append(pd.DataFrame({"query": names[start + q], "node": nodes[c], "score": exact})[reached])
    return pd.concat(parts, ignore_index=True)


def _blocks(rows: DataFrame, size: int, n: int, block: str) -> tuple[DataFrame, int]:
    """Packs `n` rows of dims, node, cutoff and vector into one row for about every `size` of them."""
    blocks = max(1, -(-n // size))
    packed = rows.groupBy("dims", F.pmod(F.xxhash64("node"), F.lit(blocks)).alias(block)).agg(F.sort_array(F.collect_list(F.struct("node", "cutoff", "vector"))).alias("rows"))
    return packed.select("dims", block, F.col("rows.node").alias("nodes"), F.col("rows.cutoff").alias("cutoffs"), F.flatten("rows.vector").alias("vectors")), blocks


def top_scores(vectors: DataFrame, asked: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k candidates with the highest inner product for each query → query_id, rank (from 1), id, score.

    Queries are the rows for which `asked` holds; candidates are all rows but the query's own.
    Components count as whole numbers, `scale` times as large and rounded down, so scores are exact
    as long as they fit 64 bits. Ties go to the smaller id; a query with fewer candidates gets them all.

    Rows without an id take no part, nor do vectors that are null or hold a null or a component that is
    not finite. Vectors of different lengths aren't compared. Rows that repeat id and vector count
    once; if an id has several vectors, each is a candidate, but none of its own id's queries.
    """
    work = WorkTables(vectors.sparkSession, "top-scores")
    rows = vectors.select(F.col(id_col).alias("id"), F.coalesce(asked, F.lit(False)).alias("asked"), whole_numbers(F.col(vector_col), scale).alias("vector"))
    rows = rows.filter("id IS NOT NULL AND vector IS NOT NULL").withColumn("key", F.md5(F.array_join("vector", ",")))
    # Of equal vectors, k + 1 ids are enough: one of them may be the query.
    smallest = rows.select("key", "id").distinct()
    for part in ([F.pmod(F.hash("id"), F.lit(SALTS))], []):
        smallest = smallest.withColumn("place", F.row_number().over(Window.partitionBy("key", *part).orderBy("id"))).filter(F.col("place") <= k + 1)
    ids = smallest.groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = rows.groupBy("key").agg(F.any_value("vector").alias("vector"), F.max("asked").alias("asked"))
    distinct = distinct.join(ids, "key").select(F.monotonically_increasing_id().alias("node"), "key", "asked", "ids", F.size("vector").alias("dims"), "vector")
    distinct = work.write(distinct, "vectors")
    n, n_asked = distinct.agg(F.count(F.lit(1)), F.count_if("asked")).first()

    no_cutoff = F.lit(None).cast("double").alias("cutoff")
    candidates, n_blocks = _blocks(distinct.withColumn("cutoff", no_cutoff), CANDIDATES, n, "block")
    queries = distinct.filter("asked")

    def against_all(queries: DataFrame, compare: Callable, schema: str) -> DataFrame:
        """Each block of queries with each block of candidates; both are rows of bounded size."""
        packed, n_parts = _blocks(queries, QUERIES, n_asked, "part")
        left = candidates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)).cast("array<bigint>")))
        right = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<bigint>")))
        keys = ["dims", "block", "part"]
        # Both come from one table; new column names set them apart.
        right = right.toDF(*right.columns)
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, schema)

    # Each block names its share of k + 1 and a few more, as the best are not spread evenly.
    few = -(-(k + 1) // n_blocks) + (2 if n_blocks > 1 else 0)
    named = against_all(queries.withColumn("cutoff", no_cutoff), _best_few(few), "query bigint, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    cutoffs = work.write(named.withColumn("place", place).filter(F.col("place") == k + 1).select(F.col("query").alias("node"), F.col("score").alias("cutoff")), "cutoffs")
    # A query for which all blocks together name fewer than k + 1 gets whatever they hold.
    queries = queries.join(cutoffs, "node", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(float("-inf"))))
    found = work.write(against_all(queries, _sufficient, "query bigint, node bigint, score bigint"), "scores")

    scored = found.join(distinct.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("id"))
    best = scored.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).filter(F.col("place") <= k + 1)
    best = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("best"))
    answers = work.write(best.join(distinct.select(F.col("node").alias("query"), "key"), "query").select("key", "best"), "answers")
    others = F.slice(F.filter("best", lambda x: x["id"] != F.col("query_id")), 1, k)
    found = rows.filter("asked").select("key", F.col("id").alias("query_id")).distinct().join(answers, "key").select("query_id", F.posexplode(others).alias("place", "other"))
    return found.select("query_id", (F.col("place") + 1).alias("rank"), F.col("other.id").alias(id_col), F.col("other.score").alias("score"))
