"""Generic grouped and ungrouped aggregates.

Every grouped aggregate here is a single `groupBy().agg()`, so Spark computes
partial aggregates before the shuffle and a hot key costs one row per map task,
not one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.formatting import percent, round_exact, round_scaled

SUM_TYPE = "decimal(28,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(value: Column | str) -> Column:
    """Null-skipping sum as decimal(28,2); 0 when every value is null."""
    return F.coalesce(F.sum(_col(value)), F.lit(0)).cast(SUM_TYPE)


def money_mean(value: Column | str) -> Column:
    """Mean of the non-null values as a double; null when there are none."""
    v = _col(value)
    return F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double"))


def frequency(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-null key value → (key, n)."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def group_sum(df: DataFrame, key: str, value: str, alias: str = "total_amount") -> DataFrame:
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(money_sum(value).alias(alias))


def group_mean(df: DataFrame, key: str, value: str, alias: str = "avg_amount") -> DataFrame:
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(money_mean(value).alias(alias))


def group_stats(df: DataFrame, key: str, value: str, prefix: str) -> DataFrame:
    """Minimum, mean (two decimals, half to even) and maximum per non-null key."""
    v = F.col(value)
    return (
        df.filter(F.col(key).isNotNull() & v.isNotNull())
        .groupBy(key)
        .agg(
            F.min(v).alias(f"min_{prefix}"),
            round_scaled(F.avg(v), 2).alias(f"mean_{prefix}"),
            F.max(v).alias(f"max_{prefix}"),
        )
    )


def cross_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per observed key combination, in long form; absent pairs get no row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def cohort_rate(df: DataFrame, predicate: Column, base: Column | None = None) -> DataFrame:
    """One row: n matching base rows, n_base base rows and pct = n × 100 / n_base
    rounded to two decimals on the exact double (null when n_base is 0)."""
    base = F.lit(True) if base is None else base
    return (
        df.agg(
            F.count_if(base & predicate).alias("n"),
            F.count_if(base).alias("n_base"),
        )
        .withColumn("pct", round_exact(percent("n", "n_base"), 2))
    )


def cohort_total_columns(predicate: Column, value: Column | str) -> list[Column]:
    """Aggregates for a cohort's money: total_amount (null if any amount is missing,
    0 for no rows), known_amount (null-skipping, 0 if none) and n_missing_amount."""
    v = _col(value)
    n_missing = F.count_if(predicate & v.isNull())
    known = F.coalesce(F.sum(F.when(predicate, v)), F.lit(0)).cast(SUM_TYPE)
    return [
        F.when(n_missing == 0, known).alias("total_amount"),
        known.alias("known_amount"),
        n_missing.alias("n_missing_amount"),
    ]


def cohort_total(df: DataFrame, predicate: Column, value: Column | str) -> DataFrame:
    """One row: the cohort's summed value (null if any is missing, 0 for no rows),
    the null-skipping sum and the count of missing values."""
    return df.agg(*cohort_total_columns(predicate, value))


def cohort_rate_and_total(df: DataFrame, predicate: Column, base: Column, value: Column | str) -> DataFrame:
    """One row for a rate with its money: n, n_base, pct, total_amount, known_amount, n_missing_amount."""
    hit = base & predicate
    return df.agg(
        F.count_if(hit).alias("n"),
        F.count_if(base).alias("n_base"),
        *cohort_total_columns(hit, value),
    ).select(
        "n",
        "n_base",
        round_exact(percent("n", "n_base"), 2).alias("pct"),
        "total_amount",
        "known_amount",
        "n_missing_amount",
    )


def pooled_range(df: DataFrame, value: str) -> DataFrame:
    """Minimum and maximum of a value over all rows together."""
    return df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
