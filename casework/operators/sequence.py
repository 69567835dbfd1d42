"""Consecutive pairs within ordered groups, without putting a large group on one task.

A plain `lag` over `Window.partitionBy(key).orderBy(order)` sends every row of a key to
one task. Here rows are range-partitioned on (key, order) instead, so Spark's sampled
range boundaries split a key holding a large share of the rows across many tasks
(slices). Pairs inside a slice come from `lag` within (slice, key). The pair that
crosses from one slice to the next joins the last row of a slice to the first row of
the following one; a second window brings together only those boundary rows of a key
(at most two per slice) while the other rows stay grouped by slice.

Everything is one chain of operators over a single range exchange, so every row sees
the same slice boundaries (the range partitioner is built once per exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, key: str, order: str, value: str, partitions: int | None = None) -> DataFrame:
    """For each key, every pair of consecutive rows by `order` → (key, prev_value, value).

    Rows should be distinct in (key, order).
    """
    spread = df.select(key, order, value)
    spread = (
        spread.repartitionByRange(partitions, key, order) if partitions else spread.repartitionByRange(key, order)
    )
    in_slice = Window.partitionBy("_slice", key).orderBy(order)
    rows = (
        spread.withColumn("_slice", F.spark_partition_id())
        .withColumn("_prev_in", F.lag(value).over(in_slice))
        .withColumn("_rn", F.row_number().over(in_slice))
        .withColumn("_is_last", F.lead(order).over(in_slice).isNull())
    )
    boundary = (F.col("_rn") == 1) | F.col("_is_last")
    # Boundary rows of a key share group -1; the other rows keep their slice as group.
    rows = rows.withColumn("_group", F.when(boundary, F.lit(-1)).otherwise(F.col("_slice")))
    across = Window.partitionBy(key, "_group").orderBy(order)
    rows = rows.withColumn("_prev_b", F.lag(value).over(across)).withColumn(
        "_has_prev_b", F.lag(order).over(across).isNotNull()
    )
    first_of_slice = F.col("_rn") == 1
    return rows.filter(~first_of_slice | F.col("_has_prev_b")).select(
        key,
        F.when(first_of_slice, F.col("_prev_b")).otherwise(F.col("_prev_in")).alias("prev_value"),
        value,
    )
