"""Shares, orderings and set-style combinators over aggregated rows.

The shares use window functions. A share of the grand total needs a window with
no partition key, which Spark runs in one task; it is only ever applied to
aggregated rows (one per category), never to raw records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.formatting import percent, round_scaled


def _whole() -> Window:
    return Window.partitionBy()


def share_of_total(df: DataFrame, measure: str = "n", alias: str = "pct", decimals: int | None = 1) -> DataFrame:
    """measure × 100 / total measure over all rows, rounded (half to even after scaling) unless decimals is None."""
    p = percent(F.col(measure), F.sum(measure).over(_whole()))
    return df.withColumn(alias, p if decimals is None else round_scaled(p, decimals))


def share_within_group(df: DataFrame, group: Sequence[str] | str, measure: str = "n", alias: str = "pct") -> DataFrame:
    """measure × 100 / the group's total measure, unrounded."""
    group = [group] if isinstance(group, str) else list(group)
    return df.withColumn(alias, percent(F.col(measure), F.sum(measure).over(Window.partitionBy(*group))))


def measure_share(df: DataFrame, measure: str, alias: str, group: Sequence[str] = ()) -> DataFrame:
    """measure × 100 / its total (within `group` if given), unrounded; null when the total is 0."""
    w = Window.partitionBy(*group) if group else _whole()
    return df.withColumn(alias, percent(F.col(measure), F.sum(measure).over(w)))


def order_by_frequency(df: DataFrame, key: str, group: Sequence[str] = (), measure: str = "n") -> DataFrame:
    """1-based `position`: largest measure first, ties by key ascending (within `group`)."""
    w = Window.partitionBy(*group).orderBy(F.desc(measure), F.asc(key))
    return df.withColumn("position", F.row_number().over(w))


def order_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """1-based `position` by ascending keys."""
    return df.withColumn("position", F.row_number().over(Window.partitionBy().orderBy(*keys)))


def order_by_category_total(df: DataFrame, category: str, measure: str, alias: str) -> DataFrame:
    """Dense rank of each category by its measure summed over all rows, descending, then category ascending."""
    total = F.sum(measure).over(Window.partitionBy(category))
    ranked = df.withColumn("_category_total", total)
    w = Window.partitionBy().orderBy(F.desc("_category_total"), F.asc(category))
    return ranked.withColumn(alias, F.dense_rank().over(w)).drop("_category_total")


def label_summary(summary: DataFrame, key: str, rule, label: str) -> DataFrame:
    """Classify an aggregate's key with a rule (a function from column to column) and put the label first."""
    return summary.select(rule(F.col(key)).alias(label), *summary.columns)


def align_on_key(frames: Sequence[DataFrame], key: str | Sequence[str]) -> DataFrame:
    """Put per-key results side by side: full outer equi-join on the key."""
    return reduce(lambda a, b: a.join(b, on=key, how="full"), frames)


def labelled_union(frames: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Tag each frame with its name in `label_col` and stack them, keeping duplicates."""
    tagged = [df.withColumn(label_col, F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def optional_filter(df: DataFrame, col: str | Column, choice: str | None) -> DataFrame:
    """Equality filter on a label; `All` (or None) keeps every row, null labels included."""
    if choice is None or choice == "All":
        return df
    c = F.col(col) if isinstance(col, str) else col
    return df.filter(c == F.lit(choice))


def keyword_filter(df: DataFrame, cols: Sequence[str], keywords: Sequence[str]) -> DataFrame:
    """Rows where any column contains any keyword, ignoring case; null never matches."""
    from casework.functions.rules import any_keyword_match

    return df.filter(any_keyword_match(cols, keywords))
