"""Joining each row to the next event of its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, events: DataFrame, key: str, at: str, event_at: str) -> DataFrame:
    """Adds `next` to each row: its key's first event at or after the time `at`, null if there is none.

    Rows and events of a key are put in one order, so each row looks just ahead of it instead of
    meeting all events. A key's rows share a task: `events` should have one row per key and time.
    """
    ahead = rows.select(key, F.col(at).alias("_at"), F.lit(0).alias("_kind"), F.struct("*").alias("_row"))
    event = F.struct(*[c for c in events.columns if c != key])
    later = events.select(key, F.col(event_at).alias("_at"), F.lit(1).alias("_kind"), event.alias("next"))
    order = Window.partitionBy(key).orderBy("_at", "_kind").rowsBetween(1, Window.unboundedFollowing)
    both = ahead.unionByName(later, allowMissingColumns=True)
    return both.withColumn("next", F.first("next", ignorenulls=True).over(order)).filter("_kind = 0").select("_row.*", "next")
