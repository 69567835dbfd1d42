"""CSV export files: the Spark parser against Python's csv module, the audit, and resumable ingest."""

import csv
import io

import duckdb
import pytest
from pyspark.sql import functions as F

from casework.plans import ingest
from casework.schema import HEADER_TO_COLUMN, NULL_TOKENS, REQUIRED_HEADERS


def _files(tables):
    con = duckdb.connect()
    return con.sql(
        f"SELECT DISTINCT file_id, file_name, received_at, content FROM read_parquet('{tables}/export_files.parquet')"
    ).fetchall()


def _expected(tables):
    files = sorted(_files(tables), key=lambda f: (f[2], f[0]))
    seen, audit, records = set(), {}, []
    for file_id, name, _, content in files:
        rows = list(csv.reader(io.StringIO(content, newline="")))
        header, body = rows[0], rows[1:]
        missing = sorted(h for h in REQUIRED_HEADERS if h not in header)
        extra = sorted({h for h in header if h not in REQUIRED_HEADERS})
        if (name, content) in seen:
            status = "redelivered"
        elif missing:
            status = "rejected"
        else:
            status = "accepted"
        seen.add((name, content))
        audit[file_id] = (name, len(body), missing, extra, status)
        if status == "accepted":
            for i, rec in enumerate(body, start=1):
                cells = dict(zip(header, rec))
                vals = []
                for h in HEADER_TO_COLUMN:
                    v = cells.get(h)
                    vals.append(None if v is None or v in NULL_TOKENS else v)
                records.append((file_id, i, *vals))
    return audit, records


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def expected(tables):
    return _expected(tables)


def test_audit_matches_python_csv(spark, tables, expected):
    audit, _ = expected
    df = ingest.export_file_audit(spark.read.parquet(f"{tables}/export_files.parquet"))
    got = {
        r["file_id"]: (r["file_name"], r["n_records"], list(r["missing_columns"]), list(r["extra_columns"]), r["status"])
        for r in df.collect()
    }
    assert got == audit
    assert df.count() == len(audit)


def test_records_match_python_csv(spark, tables, expected):
    _, records = expected
    df = ingest.csv_file_ingest(spark.read.parquet(f"{tables}/export_files.parquet"))
    assert df.columns == ["file_id", "record_no", *HEADER_TO_COLUMN.values()]
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted(records)


def test_odd_files_include_rejections_and_redeliveries(expected, tables):
    audit, _ = expected
    statuses = {v[4] for v in audit.values()}
    if tables.endswith("odd"):
        assert {"accepted", "rejected", "redelivered"} <= statuses


def test_ingest_resumes_without_losing_or_repeating(spark, data_dir, scratch):
    files = spark.read.parquet(f"{data_dir}/odd/export_files.parquet")
    order = files.select("file_id", "received_at").distinct().orderBy("received_at", "file_id").collect()
    cut = order[len(order) // 2]["received_at"]
    first = files.filter(F.col("received_at") < cut)
    target = f"{scratch}/ingest"
    ingest.ingest_new_files(spark, first, target)
    # A stop after the records were written but before the log: drop the log by using a fresh one.
    ingest.ingest_new_files(spark, files, target)
    ingest.ingest_new_files(spark, files, target)
    got = spark.read.parquet(f"{target}/records")
    want = ingest.csv_file_ingest(files)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    log = spark.read.parquet(f"{target}/file_log")
    assert log.count() == log.select("file_id").distinct().count() == files.select("file_id").distinct().count()


def test_ingest_after_stop_between_records_and_log(spark, data_dir, scratch):
    files = spark.read.parquet(f"{data_dir}/odd/export_files.parquet")
    target = f"{scratch}/ingest"
    # Simulate a run that wrote its records and stopped before writing the file log.
    ingest.csv_file_ingest(files).write.parquet(f"{target}/records")
    ingest.ingest_new_files(spark, files, target)
    got = spark.read.parquet(f"{target}/records")
    assert got.count() == ingest.csv_file_ingest(files).count()
    assert got.groupBy("file_id", "record_no").count().filter("count > 1").count() == 0


def test_quotes_and_returns_inside_plain_fields_are_text(spark):
    from casework.sources.csv_text import fields, with_records

    # Made-up records: a quote and a lone carriage return inside unquoted fields.
    text = 'id,note\n1,5 ft 10" tall\n2,a\rb\n3,"x, ""y""\nz"\n4,"open end'
    rows = with_records(spark.createDataFrame([(text,), ("",)], "content string"), "content")
    found = rows.select("header", F.transform("body", fields).alias("body")).collect()
    assert found[0]["header"] == ["id", "note"]
    assert found[0]["body"] == [["1", '5 ft 10" tall'], ["2", "a\rb"], ["3", 'x, "y"\nz'], ["4", "open end"]]
    assert (found[1]["header"], found[1]["body"]) == ([], [])
