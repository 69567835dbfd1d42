"""Ingesting CSV export files received from partner offices (`export_files`).

Each row of `export_files` holds one whole file. Rows with the same file_id are
copies. A file re-delivered under a new file_id with the same name and content is
read only once: the earliest received (then smallest file_id) copy counts. A file
whose header lacks a required column is rejected and yields no records.

Redelivery detection works on a small metadata row per file (ids, name, SHA-256 of
the content, header checks) and grouped minimums that combine map-side, so neither
many copies of one file_id nor many re-deliveries of one file land on one task.
The content itself crosses the network once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.schema import COLUMN_TO_HEADER, REQUIRED_HEADERS
from casework.session import discard, materialize_at, path_exists, work_folder
from casework.sources.csv_text import explode_records, with_records

def _digest(files: DataFrame) -> DataFrame:
    return files.withColumn("content_sha256", F.sha2(F.col("content"), 256))


def _checks(header: str = "header") -> list:
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    return [
        F.array_sort(F.filter(required, lambda h: ~F.array_contains(F.col(header), h))).alias("missing_columns"),
        F.array_sort(F.array_distinct(F.filter(header, lambda h: ~F.array_contains(required, h)))).alias(
            "extra_columns"
        ),
    ]


def file_metadata(files: DataFrame) -> DataFrame:
    """One row per distinct file_id: file_id, file_name, received_at, content_sha256,
    n_records, missing_columns and extra_columns (both sorted ascending).

    Each row is reduced to this small summary where it is read; copies of a file_id are
    then combined map-side, so a file copied many times costs one row per map task.
    """
    parsed = with_records(_digest(files).select("file_id", "file_name", "received_at", "content_sha256", "content"),
                          "content")
    meta = parsed.select(
        "file_id",
        "file_name",
        "received_at",
        "content_sha256",
        F.size("body").cast("bigint").alias("n_records"),
        *_checks(),
    )
    return meta.dropDuplicates(["file_id"])


def first_deliveries(meta: DataFrame) -> DataFrame:
    """Per (file_name, content_sha256): the earliest (received_at, file_id) as `first`.

    A grouped minimum, combined map-side, so even one file re-delivered very many
    times is reduced before the shuffle."""
    return meta.groupBy("file_name", "content_sha256").agg(F.min(F.struct("received_at", "file_id")).alias("first"))


def _with_status(meta: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Adds `status`: redelivered (an earlier file had the same name and content),
    else rejected (missing required columns), else accepted. `seen` holds
    (file_name, content_sha256) of files handled by earlier runs."""
    firsts = first_deliveries(meta)
    m = meta.join(firsts, ["file_name", "content_sha256"])
    is_first = (F.col("first.received_at") == F.col("received_at")) & (F.col("first.file_id") == F.col("file_id"))
    if seen is not None:
        prior = seen.select("file_name", "content_sha256").distinct().withColumn("_seen", F.lit(True))
        m = m.join(prior, ["file_name", "content_sha256"], "left")
        is_first = is_first & F.col("_seen").isNull()
    status = (
        F.when(~is_first, F.lit("redelivered"))
        .when(F.size("missing_columns") > 0, F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    return m.withColumn("status", status).drop("first", "_seen")


def export_file_audit(files: DataFrame) -> DataFrame:
    """One status line per received file: record count, missing and extra columns, status."""
    return _with_status(file_metadata(files)).select(
        "file_id", "file_name", "n_records", "missing_columns", "extra_columns", "status"
    )


def parse_files(files: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Records of the files listed in `file_ids`: file_id, record_no, then the 52 columns as text."""
    chosen = files.join(file_ids.select("file_id").distinct(), "file_id", "left_semi").dropDuplicates(["file_id"])
    parsed = with_records(chosen.select("file_id", "content"), "content")
    return explode_records(parsed, ["file_id"], COLUMN_TO_HEADER)


def csv_file_ingest(files: DataFrame) -> DataFrame:
    """Request rows of every accepted, first-delivered file.

    One shuffle: per (file_name, content digest) a grouped minimum of
    (received_at, file_id, content) keeps the first delivery (copies and
    re-deliveries are combined map-side), then each kept file is checked and parsed
    once, inside the task that holds it.
    """
    firsts = (
        _digest(files)
        .groupBy("file_name", "content_sha256")
        .agg(F.min(F.struct("received_at", "file_id", "content")).alias("f"))
        .select(F.col("f.file_id").alias("file_id"), F.col("f.content").alias("content"))
    )
    parsed = with_records(firsts, "content")
    # A rejected file keeps no body, so it yields no records (no filter above the split).
    missing = F.size(_checks()[0])
    accepted = parsed.withColumn("body", F.when(missing == 0, F.col("body")))
    return explode_records(accepted, ["file_id"], COLUMN_TO_HEADER)


def ingest_new_files(spark: SparkSession, files: DataFrame, target_dir: str) -> dict[str, int]:
    """Append the records of newly received files to `<target_dir>/records` and log every
    file in `<target_dir>/file_log` (status and missing columns included).

    Safe to rerun after a stop at any point: files already in the log are skipped, a
    re-delivery of a logged file is logged as such, and records of a file already in
    the records table (written before a stop cut off the log write) are not written
    again. Records are written before the log, so a stop never loses records.
    """
    records_path = f"{target_dir.rstrip('/')}/records"
    log_path = f"{target_dir.rstrip('/')}/file_log"
    log = spark.read.parquet(log_path) if path_exists(spark, log_path) else None
    meta = file_metadata(files)
    if log is not None:
        meta = meta.join(log.select("file_id"), "file_id", "left_anti")
    meta = _with_status(meta, seen=log)
    meta, meta_path = materialize_at(meta, work_folder(spark, "ingest-file-status"))
    accepted = meta.filter(F.col("status") == "accepted").select("file_id")
    if path_exists(spark, records_path):
        # Files of this run already in the records table (a stop between the two writes).
        # The semi join keeps the big side unshuffled: only this run's few ids are hashed.
        done = spark.read.parquet(records_path).select("file_id").join(accepted, "file_id", "left_semi").distinct()
        accepted = accepted.join(done, "file_id", "left_anti")
    new_records = parse_files(files, accepted)
    new_records.write.mode("append").parquet(records_path)
    meta.select(
        "file_id", "file_name", "received_at", "content_sha256", "n_records", "missing_columns",
        "extra_columns", "status",
    ).write.mode("append").parquet(log_path)
    counts = {r["status"]: r["n"] for r in meta.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    discard(spark, meta_path)
    return counts


def ingested_records(spark: SparkSession, target_dir: str) -> DataFrame:
    """The records that `ingest_new_files` wrote, each under the file it counts for.

    Of files with the same name and content, the one received first counts. If it arrived in a
    later run than a copy of it, the copy's records, which are the same, take its id here.
    """
    records = spark.read.parquet(f"{target_dir.rstrip('/')}/records")
    log = spark.read.parquet(f"{target_dir.rstrip('/')}/file_log")
    files = log.groupBy("file_name", "content_sha256").agg(
        F.min(F.struct("received_at", "file_id")).alias("first"),
        F.min(F.when(F.col("status") == "accepted", F.col("file_id"))).alias("written"),
    )
    late = files.filter("first.file_id != written").select(F.col("written").alias("file_id"), F.col("first.file_id").alias("counts_for"))
    named = records.join(late, "file_id", "left").withColumn("file_id", F.coalesce("counts_for", "file_id"))
    return named.select(*records.columns)
