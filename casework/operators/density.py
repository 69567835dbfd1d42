"""Grouped Gaussian kernel density estimates over a whole-number value, such as age.

Instead of evaluating every input row at every grid point, the rows are first
counted per (group, value). For whole-number values that histogram has at most a
few hundred rows per group at any input size, and the weighted kernel sum over it
is exactly the per-row sum. The only distributed step is that one aggregation
(partial aggregates before the shuffle, so hot groups cost nothing extra); the
bandwidths, shared grid and kernel sums then run over the small histogram with
windows and a generated grid index, with no join and nothing collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def value_histogram(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows per (group, value) with a non-null value → (group, value, w)."""
    return (
        df.filter(F.col(value).isNotNull() & F.col(group).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("w"))
    )


def _with_group_moments(hist: DataFrame, group: str, value: str) -> DataFrame:
    """Adds n, mean, sample sd (null if n < 2) and Scott's bandwidth h = sd · n^(-1/5) per group."""
    g = Window.partitionBy(group)
    v = F.col(value).cast("double")
    with_mean = hist.withColumn("n", F.sum("w").over(g)).withColumn(
        "mean", F.sum(F.col("w") * v).over(g) / F.col("n")
    )
    ss = F.sum(F.col("w") * F.pow(v - F.col("mean"), 2)).over(g)
    sd = F.when(F.col("n") >= 2, F.sqrt(ss / (F.col("n") - 1)))
    return with_mean.withColumn("sd", sd).withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), -0.2))


def kde_bandwidth(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group with at least one value: n, mean, sample sd and Scott's-rule bandwidth."""
    hist = value_histogram(df, group, value)
    m = _with_group_moments(hist, group, value)
    return m.groupBy(group).agg(
        F.first("n").alias("n"),
        F.first("mean").alias("mean"),
        F.first("sd").alias("sd"),
        F.first("h").alias("bandwidth"),
    )


def kde_density(
    df: DataFrame,
    group: str,
    value: str,
    points: int = 100,
    grid_alias: str | None = None,
) -> DataFrame:
    """Gaussian KDE per group on one shared grid of `points` evenly spaced values from the
    least to the greatest value of all groups together, ends included.

    density(x) = Σ exp(-((x - v)/h)² / 2) / (n · h · √(2π)). Groups with fewer than two
    values or no spread give no rows. Output: (group, grid_index, <value or grid_alias>, density).
    """
    out_name = grid_alias or value
    hist = value_histogram(df, group, value)
    m = _with_group_moments(hist, group, value)
    whole = Window.partitionBy()
    m = m.withColumn("lo", F.min(value).over(whole).cast("double")).withColumn(
        "hi", F.max(value).over(whole).cast("double")
    )
    usable = m.filter(F.col("h").isNotNull() & (F.col("h") > 0))
    grid = linear_grid(usable, "lo", "hi", points)
    z = (F.col("x") - F.col(value).cast("double")) / F.col("h")
    kernel = F.col("w") * F.exp(-0.5 * z * z) / (F.col("n") * F.col("h") * F.lit(_SQRT_2PI))
    return (
        grid.groupBy(group, "grid_index", "x")
        .agg(F.sum(kernel).alias("density"))
        .select(group, F.col("grid_index").cast("int").alias("grid_index"), F.col("x").alias(out_name), "density")
    )


def linear_grid(df: DataFrame, lo: str, hi: str, points: int = 100) -> DataFrame:
    """Explode each row's [lo, hi] into `points` evenly spaced values, ends included → (grid_index, x)."""
    step = (F.col(hi) - F.col(lo)) / F.lit(float(points - 1))
    g = df.withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    return g.withColumn(
        "x",
        F.when(F.col("grid_index") == points - 1, F.col(hi).cast("double")).otherwise(
            F.col("grid_index").cast("double") * step + F.col(lo)
        ),
    )
