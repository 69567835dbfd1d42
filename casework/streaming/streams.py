"""Structured Streaming jobs that keep results current as files land.

Each job reads a folder of Parquet files (or one named file) as a file stream, keeps its
state in the checkpoint folder, and writes through `foreachBatch` in a way that is
safe to repeat: a micro-batch that is replayed after a stop overwrites exactly what
its first attempt wrote, so a restart neither loses nor double-counts rows.

`trigger_once=True` processes everything available and stops (Trigger.AvailableNow),
which is how scheduled runs and the tests drive them; leave it False for a
continuously running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casework.functions import rules
from casework.functions.cleaning import null_if_token, parse_amount
from casework.functions.formatting import percent, round_scaled
from casework.operators.shares import measure_share, order_by_frequency
from casework.plans import ingest
from casework.plans.updates import UPDATE_FIELDS, clean_updates
from casework.session import is_directory, path_exists


def source_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over a folder of Parquet files, or over one named file (watched in its folder)."""
    folder, pattern = path, None
    if not is_directory(spark, path):
        folder, pattern = path.rstrip("/").rsplit("/", 1)
    batch_reader = spark.read
    reader = spark.readStream
    if pattern:
        batch_reader = batch_reader.option("pathGlobFilter", pattern)
        reader = reader.option("pathGlobFilter", pattern)
    reader = reader.schema(batch_reader.parquet(folder).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_stream(writer, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


# Request summary, kept current.


def summary_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per merged request status: rows, summed and counted amounts."""
    status = rules.request_status_merge(null_if_token("request_status"))
    amount = parse_amount(null_if_token("total_bail_amount"))
    return (
        stream.select(status.alias("request_status"), amount.alias("amount"))
        .filter(F.col("request_status").isNotNull())
        .groupBy("request_status")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("amount_sum"),
            F.count("amount").alias("amount_n"),
        )
    )


def finish_summary(state: DataFrame) -> DataFrame:
    """Shares, mean and position over the (small) aggregated state."""
    s = state.select(
        "request_status",
        F.col("n").cast("bigint").alias("n"),
        F.coalesce(F.col("amount_sum"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        F.try_divide(F.col("amount_sum").cast("double"), F.col("amount_n").cast("double")).alias("avg_amount"),
    )
    from pyspark.sql import Window

    s = s.withColumn("pct", round_scaled(percent("n", F.sum("n").over(Window.partitionBy())), 1))
    s = measure_share(s, "total_amount", "amount_pct")
    s = order_by_frequency(s, "request_status")
    return s.select(
        "request_status", "n", "pct", "total_amount", "avg_amount", "amount_pct",
        F.col("position").cast("int").alias("position"),
    )


def request_summary_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the request summary of every export row seen so far in `output` (Parquet, replaced per batch)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        finish_summary(batch).coalesce(1).write.mode("overwrite").parquet(output)

    state = summary_state(source_stream(spark, source, max_files_per_trigger))
    writer = state.writeStream.outputMode("complete").foreachBatch(write)
    return run_stream(writer, checkpoint, trigger_once)


# Latest state per request from re-export rows arriving in any order.


def latest_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per document_id: the row with the greatest exported_at and the set of export times.

    A late row can never replace a newer one because the state keeps the maximum by
    exported_at; repeated rows add nothing to the set of export times.
    """
    u = clean_updates(stream)
    latest = F.max(F.struct("exported_at", *UPDATE_FIELDS)).alias("latest")
    return u.groupBy("document_id").agg(latest, F.collect_set("exported_at").alias("export_times"))


def latest_request_state_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write each micro-batch's changed request states to `<output>/batch_id=<n>` (replaced on replay).

    `read_latest_state` combines them into the current state table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "document_id",
            "latest.*",
            F.size("export_times").cast("bigint").alias("n_exports"),
        )
        rows.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    state = latest_state(source_stream(spark, source, max_files_per_trigger))
    writer = state.writeStream.outputMode("update").foreachBatch(write)
    return run_stream(writer, checkpoint, trigger_once)


def _snapshots(output: str) -> str:
    return f"{output.rstrip('/')}.compacted"


def _latest_snapshot(spark: SparkSession, output: str) -> int | None:
    """The newest compaction point (a micro-batch id), or None when there is none."""
    folder = _snapshots(output)
    if not path_exists(spark, folder):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    points = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(p)
        if st.isDirectory() and st.getPath().getName().startswith("upto=")
        and path_exists(spark, f"{st.getPath().toString()}/_SUCCESS")
    ]
    return max(points) if points else None


def _state(spark: SparkSession, output: str, top: int | None = None) -> DataFrame:
    """Latest row per document_id over the newest snapshot and the micro-batches after it
    (up to `top` when given)."""
    fields = ["exported_at", *UPDATE_FIELDS, "n_exports"]
    changes = spark.read.parquet(output)
    if top is not None:
        changes = changes.filter(F.col("batch_id") <= top)
    upto = _latest_snapshot(spark, output)
    if upto is not None:
        snapshot = spark.read.parquet(f"{_snapshots(output)}/upto={upto}").withColumn("batch_id", F.lit(upto))
        changes = snapshot.unionByName(changes.filter(F.col("batch_id") > upto).select(*snapshot.columns))
    latest = F.max_by(F.struct(*fields), F.col("batch_id")).alias("s")
    return changes.groupBy("document_id").agg(latest).select("document_id", "s.*")


def read_latest_state(spark: SparkSession, output: str) -> DataFrame:
    """The current state table: for each document_id, its row from the latest micro-batch
    that changed it. When a compacted snapshot exists, only the snapshot and the
    micro-batches after it are read (the rest is pruned by batch_id)."""
    return _state(spark, output)


def compact_latest_state(spark: SparkSession, output: str) -> int | None:
    """Write the current state as a snapshot beside the change log, so later reads skip the
    micro-batches it covers. Returns the last micro-batch id it covers (None if no data).
    Earlier folders are left in place."""
    top = spark.read.parquet(output).agg(F.max("batch_id").alias("m")).collect()[0]["m"]
    if top is None:
        return None
    # Only changes up to `top` go into the snapshot, even if a micro-batch lands meanwhile.
    _state(spark, output, int(top)).write.mode("overwrite").parquet(f"{_snapshots(output)}/upto={top}")
    return int(top)


# Export files, ingested exactly once as they land.


def csv_file_stream_ingest(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    target: str,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the records of each newly landed, accepted and first-delivered export file to
    `<target>/records`, logging every file in `<target>/file_log`. Replayed batches are
    skipped file by file, so each record is written once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ingest.ingest_new_files(spark, batch, target)
        finally:
            batch.unpersist()

    writer = source_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write)
    return run_stream(writer, checkpoint, trigger_once)
