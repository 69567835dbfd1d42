"""Jobs that write: a second run on the same folder loses, repeats and appends nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casework import jobs
from casework.plans import ingest, updates
from casework.schema import COLUMN_TO_HEADER, REQUIRED_HEADERS

WRITING_JOBS = [
    jobs.export_typing,
    jobs.export_quarantine,
    jobs.prepared_requests,
    jobs.request_upsert,
    jobs.request_state_as_of,
    jobs.csv_file_ingest,
    jobs.request_summary_stream,
    jobs.latest_request_state_stream,
    jobs.csv_file_stream_ingest,
    jobs.dashboard_refresh,
]


@pytest.mark.parametrize("job", WRITING_JOBS, ids=lambda job: job.__name__)
def test_second_run_on_the_same_folder_changes_nothing(spark, data_dir, scratch, job):
    tables = f"{data_dir}/sf0.001"

    def content():
        rows = job(spark, tables, output_dir=scratch)
        return rows.groupBy(F.xxhash64(*rows.columns).alias("row")).count().orderBy("row").collect()

    first = content()
    assert first
    assert content() == first


def test_earlier_copy_that_arrives_late_counts(spark, scratch):
    header = ",".join(f'"{h}"' for h in REQUIRED_HEADERS)
    content = f"{header}\n" + ",".join(["x"] * len(REQUIRED_HEADERS)) + "\n"
    schema = "file_id bigint, file_name string, received_at timestamp_ntz, content string"

    def receive(file_id, day):
        files = spark.createDataFrame([(file_id, "a.csv", dt.datetime(2025, 1, day), content)], schema)
        ingest.ingest_new_files(spark, files, scratch)

    receive(5, 9)
    receive(3, 2)
    rows = ingest.ingested_records(spark, scratch).select("file_id", next(iter(COLUMN_TO_HEADER))).collect()
    assert [tuple(r) for r in rows] == [(3, "x")]


def test_update_join_splits_a_hot_request(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    fields = [F.sha2(F.col("id").cast("string"), 256).alias(c) for c in updates.UPDATE_FIELDS]
    request = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("document_id")
    base = spark.range(0, 20000, 1, 8).select(request, *fields)
    later = spark.range(0, 2000, 1, 8).select(request, F.lit(dt.datetime(2025, 1, 2)).cast("timestamp_ntz").alias("exported_at"), *fields)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        merged = updates.request_upsert(base, later)
        assert len(merged.collect()) == 20000
        assert "skew=true" in merged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
