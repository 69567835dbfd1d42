"""Mixing sources to target weights by repeating documents a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.session import materialize

# A Poisson mean above this is drawn as the sum of several smaller ones, which has the
# same distribution and keeps exp(-mean) within a double.
LARGEST_MEAN = 200.0


def tempered_weights(docs: DataFrame, exponent: float = 0.7, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Target weight of each source: its characters to the power `exponent` → source, characters, weight.

    1 keeps the natural shares, 0 gives every source the same share. Documents without a
    source form a source of their own.
    """
    size = F.sum(F.length(F.coalesce(F.col(text_col), F.lit("")))).cast("double")
    return docs.groupBy(F.col(source_col).alias("source")).agg(size.alias("characters")).withColumn(
        "weight", F.pow("characters", F.lit(exponent))
    )


def repetition_rates(targets: DataFrame, epochs: float = 1.0) -> DataFrame:
    """Mean number of copies of each document per source → source, rate.

    `targets` holds source, characters and weight. The rates make the expected characters
    of the sources proportional to their weights, and their sum `epochs` times the corpus.
    A source without characters gets the rate `epochs`.
    """
    total = targets.agg(F.sum("characters").alias("all_characters"), F.sum("weight").alias("all_weight"))
    share = F.col("weight") / F.col("all_weight") * F.col("all_characters") / F.col("characters")
    return targets.join(F.broadcast(total)).select(  # one row on the right
        "source", F.when(F.col("characters") > 0, share * epochs).otherwise(F.lit(epochs)).alias("rate")
    )


def _uniform(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends on nothing but the seed and the values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) * F.lit(2.0**-53)


def _poisson_steps(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, ..., up to where the rest is below a double's precision."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        steps = acc["steps"]
        return F.struct(p.alias("p"), F.concat(steps, F.array(F.element_at(steps, -1) + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Repeat each document a Poisson number of times with its source's mean, in random order.

    `rates` holds source and rate, as from `repetition_rates`. The count inverts the Poisson
    distribution at a number hashed from seed and id (from the text where the id is null),
    so a rerun or a recomputed task draws the same copies. Returns the input's columns; a
    document appears as often as drawn, at times not at all. Rows that repeat an id draw the
    same count. A source that `rates` lacks has no target weight and is left out; a null
    source matches a null one.

    The copies are dealt to the partitions by a hash and ordered by another one, which
    shuffles them over the whole output without sampling or sorting it globally.
    """
    key = [F.col(f"doc.`{id_col}`"), F.when(F.col(f"doc.`{id_col}`").isNull(), F.col(f"doc.`{text_col}`"))]
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    steps = rates.withColumn("parts", parts).select(
        F.col("source").alias("rate_source"), "parts", _poisson_steps(F.col("rate") / F.col("parts")).alias("steps")
    )
    steps = materialize(steps, "source-rates")
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")),
        F.lit(0),
        lambda n, part: n + F.size(F.filter("steps", lambda p: p <= _uniform(seed, part, *key))),
    )
    drawn = (
        docs.select(F.struct("*").alias("doc"))
        .join(steps, F.col(f"doc.`{source_col}`").eqNullSafe(F.col("rate_source")))
        .select("doc", count.alias("copies"))
        .filter("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    )
    return (
        drawn.withColumn("place", F.xxhash64(F.lit(seed + 1), *key, "copy"))
        .repartition(F.xxhash64(F.lit(seed + 2), "place"))
        .sortWithinPartitions("place")
        .select("doc.*")
    )
