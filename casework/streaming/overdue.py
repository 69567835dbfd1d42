"""Alerts for posted cases whose court date passed a week ago without a newer export.

The exports taken so far are kept beside the stream's checkpoint, one folder per micro-batch. A micro-batch
looks only at requests that it exports itself or that have a case falling due by the stream's time, the
greatest export time so far. What stands now is compared with what stood before, so that each alert is
raised once, and withdrawn if a late row disproves it. All of this runs as joins and windows over
narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casework.functions.cleaning import parse_us_date
from casework.streaming.streams import run_stream, source_stream

GRACE_DAYS = 7
_EXPORTS = "document_id string, exported_at timestamp_ntz, court_date date, batch_id bigint"


def _changes(exports: DataFrame, batch_id: int) -> DataFrame:
    """The alerts that micro-batch `batch_id` raises or withdraws, given all exports up to it."""
    old = F.col("batch_id") < batch_id
    # As text, which no time zone can shift on its way through Python.
    before, now = exports.agg(F.max(F.when(old, F.col("exported_at"))).cast("string"), F.max("exported_at").cast("string")).first()
    before, now = F.lit(before).cast("timestamp_ntz"), F.lit(now).cast("timestamp_ntz")
    due = F.greatest(F.date_add("court_date", GRACE_DAYS).cast("timestamp_ntz"), F.col("exported_at"))
    exports = exports.withColumn("due_at", F.when(F.col("court_date").isNotNull(), due))
    if batch_id > 0:
        concerned = exports.filter(~old | ((F.col("due_at") > before) & (F.col("due_at") <= now)))
        concerned = concerned.select(F.col("document_id").alias("id")).distinct()
        exports = exports.join(concerned, F.col("document_id").eqNullSafe(F.col("id")), "left_semi")
    # An export that is delivered again counts as it first came.
    first = F.min(F.struct("batch_id", "court_date", "due_at")).alias("first")
    exports = exports.groupBy("document_id", "exported_at").agg(first).select("document_id", "exported_at", "first.*")
    newest_first = Window.partitionBy("document_id").orderBy(F.col("exported_at").desc())
    following = F.lag("exported_at").over(newest_first)
    known = F.last(F.when(old, F.col("exported_at")), True).over(newest_first.rowsBetween(Window.unboundedPreceding, -1))

    def stands(time: Column, newer: Column) -> Column:
        return F.coalesce((F.col("due_at") <= time) & (newer.isNull() | (newer > F.col("due_at"))), F.lit(False))

    exports = exports.withColumns({"following": following, "known": known}).filter("court_date IS NOT NULL")
    exports = exports.withColumns({"raised": stands(now, F.col("following")), "stood": old & stands(before, F.col("known"))})
    return exports.filter("raised != stood").select("document_id", "exported_at", "court_date", "due_at", "raised")


def overdue_court_dates_stream(
    spark: SparkSession, source: str, checkpoint: str, output: str, trigger_once: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Write each micro-batch's raised and withdrawn alerts to `<output>/batch_id=<n>` (replaced on
    replay): document_id, exported_at, court_date, due_at, raised. `standing_alerts` combines them.

    `<checkpoint>/exports` keeps the exports taken in; it belongs to the checkpoint and must stay with it."""
    taken = f"{checkpoint.rstrip('/')}/exports"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{taken}/batch_id={batch_id}")
        exports = session.read.schema(_EXPORTS).parquet(taken).filter(F.col("batch_id") <= batch_id)
        _changes(exports, batch_id).write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    court_date = F.when(F.col("bail_status") == "Posted", parse_us_date("next_court_date")).alias("court_date")
    rows = source_stream(spark, source, max_files_per_trigger).select("document_id", "exported_at", court_date)
    return run_stream(rows.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger_once)


def standing_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alerts that no later row has withdrawn → document_id, exported_at, court_date, due_at."""
    latest = F.max_by(F.struct("court_date", "due_at", "raised"), "batch_id").alias("latest")
    alerts = spark.read.parquet(output).groupBy("document_id", "exported_at").agg(latest)
    return alerts.filter("latest.raised").select("document_id", "exported_at", "latest.court_date", "latest.due_at")
