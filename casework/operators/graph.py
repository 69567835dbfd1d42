"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.session import discard, materialize_at, work_folder


def linked_components(links: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 100) -> DataFrame:
    """Connected components of the graph whose edges are `links` → (node, component).

    `component` is the smallest node reachable. Nodes without a link to another node are
    not returned. Each round rewires every node's larger neighbours, then its smaller
    ones, to the smallest node next to it (alternating large-star and small-star), which
    turns each component into a star within a logarithmic number of rounds and never adds
    edges. A node with very many links costs one row per link: its smallest neighbour is
    found with partial aggregation and joined back by a shuffle that can be split.
    """
    spark = links.sparkSession
    run = work_folder(spark, "links")
    written: list[str] = []

    def write(df: DataFrame) -> DataFrame:
        out, path = materialize_at(df.distinct(), f"{run}/{len(written)}")
        written.append(path)
        for old in written[-3:-2]:
            discard(spark, old)
        return out

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    def with_smallest(edges: DataFrame) -> DataFrame:
        """Each edge u-v with `low`, the smallest node next to u."""
        low = edges.groupBy("u").agg(F.min("v").alias("low")).select(F.col("u").alias("of"), F.hash("u").alias("h"), "low")
        # The second key makes Spark deal out both sides anew, so that it can split a hot node.
        return edges.join(low, (edges["u"] == low["of"]) & (F.hash(edges["u"]) == low["h"])).select("u", "v", "low")

    edges = write(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v"))
    before = state(edges)
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        edges = write(large)
        small = with_smallest(edges)
        edges = write(small.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v")).filter("u != v"))
        after = state(edges)
        if after == before:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        before = after
    raise RuntimeError(f"connected components did not converge within {max_rounds} rounds")
