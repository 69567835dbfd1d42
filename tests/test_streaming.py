"""Streaming jobs: results after a stop and restart equal the batch results over the whole table."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from casework.plans import ingest, reports
from casework.plans.prepare import prepare
from casework.plans.sql import reference_sql
from casework.streaming import streams
from compare import assert_same


def _land(df, folder, parts, order_col):
    """Write `df` into `folder` as `parts` Parquet files in arrival order; returns the file folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        p = f"{folder}/part-{i}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _move_into(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst)


def test_request_summary_stream_survives_restart(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/odd/bail_requests.parquet")
    staged = _land(raw, f"{scratch}/staged", 3, "created_at")
    source = f"{scratch}/source"
    _move_into(spark, staged[0], source)
    _move_into(spark, staged[1], source)
    streams.request_summary_stream(spark, source, f"{scratch}/ckpt", f"{scratch}/out")
    _move_into(spark, staged[2], source)
    streams.request_summary_stream(spark, source, f"{scratch}/ckpt", f"{scratch}/out")
    got = spark.read.parquet(f"{scratch}/out")
    want = reports.request_summary(prepare(raw))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_latest_state_stream_with_late_and_repeated_rows(spark, data_dir, scratch):
    updates = spark.read.parquet(f"{data_dir}/odd/request_updates.parquet")
    # Arrival order: newest exports first, so every later file holds late rows.
    staged = _land(updates, f"{scratch}/staged", 3, F.desc("exported_at"))
    source = f"{scratch}/source"
    _move_into(spark, staged[0], source)
    streams.latest_request_state_stream(spark, source, f"{scratch}/ckpt", f"{scratch}/changes", max_files_per_trigger=1)
    _move_into(spark, staged[1], source)
    _move_into(spark, staged[2], source)
    _move_into(spark, staged[0], source)  # the first delivery again: repeated rows
    streams.latest_request_state_stream(spark, source, f"{scratch}/ckpt", f"{scratch}/changes", max_files_per_trigger=1)
    got = streams.read_latest_state(spark, f"{scratch}/changes")
    assert_same(got, f"{data_dir}/odd", reference_sql("latest_request_state_stream"))


def test_csv_file_stream_ingest_exactly_once(spark, data_dir, scratch):
    files = spark.read.parquet(f"{data_dir}/odd/export_files.parquet")
    staged = _land(files, f"{scratch}/staged", 2, "received_at")
    source = f"{scratch}/source"
    _move_into(spark, staged[0], source)
    streams.csv_file_stream_ingest(spark, source, f"{scratch}/ckpt", f"{scratch}/target")
    _move_into(spark, staged[1], source)
    streams.csv_file_stream_ingest(spark, source, f"{scratch}/ckpt", f"{scratch}/target")
    got = spark.read.parquet(f"{scratch}/target/records")
    want = ingest.csv_file_ingest(files)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    log = spark.read.parquet(f"{scratch}/target/file_log")
    assert log.filter("status = 'rejected'").filter(F.size("missing_columns") == 0).count() == 0


def test_compacted_state_reads_the_same(spark, data_dir, scratch):
    updates = spark.read.parquet(f"{data_dir}/odd/request_updates.parquet")
    staged = _land(updates, f"{scratch}/staged", 3, "exported_at")
    source = f"{scratch}/source"
    _move_into(spark, staged[0], source)
    streams.latest_request_state_stream(spark, source, f"{scratch}/ckpt", f"{scratch}/changes")
    assert streams.compact_latest_state(spark, f"{scratch}/changes") == 0
    _move_into(spark, staged[1], source)
    _move_into(spark, staged[2], source)
    streams.latest_request_state_stream(spark, source, f"{scratch}/ckpt", f"{scratch}/changes", max_files_per_trigger=1)
    before = sorted(map(tuple, streams.read_latest_state(spark, f"{scratch}/changes").collect()), key=repr)
    top = streams.compact_latest_state(spark, f"{scratch}/changes")
    assert top is not None and top >= 1
    after = sorted(map(tuple, streams.read_latest_state(spark, f"{scratch}/changes").collect()), key=repr)
    assert after == before
    assert_same(streams.read_latest_state(spark, f"{scratch}/changes"), f"{data_dir}/odd",
                reference_sql("latest_request_state_stream"))
