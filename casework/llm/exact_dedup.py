"""Exact duplicates: documents whose whole texts are the same bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.session import materialize


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Find documents with equal texts → one row per input row:
    id, `keep_id`, `group_size`, `kept`, `text_sha256`.

    Texts are grouped by a 128-bit content hash together with their bytes, so two texts
    that share a hash stay apart. `keep` names the id that stays, `smallest` or `largest`.

    A null text counts as empty, and all empty texts are equal. An id that is null never
    stays while another id has the text; rows that repeat both id and text are the same
    document, so they report the same `kept`. Other columns are not read or returned.

    Copies are counted within each task before the shuffle, so a text on a third of all
    rows costs one row per task. Only groups of two or more are joined back, by hash.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    keys = [content_hash(F.col("text")).alias("h"), F.sha2("text", 256).alias("sha")]
    groups = (
        rows.groupBy(content_hash(F.col("text")).alias("h"), "text")
        .agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("h", F.sha2("text", 256).alias("sha"), "keep_id", "n")
    )
    # Written first, so that the join below can split the rows of one hot hash.
    groups = materialize(groups, "equal-texts")
    return (
        rows.select("id", *keys)
        .join(groups, ["h", "sha"], "left")
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
            (F.col("n").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            F.col("sha").alias("text_sha256"),
        )
    )
