"""The whole refresh job, CSV file reading, the report sink and the KDE."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from casework.operators.density import kde_density
from casework.plans import reports
from casework.plans.prepare import prepare
from casework.plans.refresh import dashboard_refresh
from casework.schema import COLUMN_TO_HEADER, REQUIRED_COLUMNS
from casework.sources.export import MissingColumnsError, csv_scan, typed_export
from casework.sources.sink import report_sink


def test_refresh_writes_every_report_and_replaces_on_rerun(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/bail_requests.parquet")
    out = f"{scratch}/refresh"
    first = {r["report"]: r["n_rows"] for r in dashboard_refresh(spark, raw, out, "2025-01-01").collect()}
    assert set(first) == set(reports.REPORTS)
    prepared = prepare(raw, "2025-01-01")
    for name, build in reports.REPORTS.items():
        assert first[name] == build(prepared).count(), name
    second = {r["report"]: r["n_rows"] for r in dashboard_refresh(spark, raw, out, "2025-01-01").collect()}
    assert second == first
    assert spark.read.parquet(f"{out}/prepared_requests").count() == raw.count()


def test_refresh_names_every_missing_column_and_writes_nothing(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/bail_requests.parquet").drop("facility", "case3_charges")
    out = f"{scratch}/refresh"
    with pytest.raises(MissingColumnsError) as err:
        dashboard_refresh(spark, raw, out, "2025-01-01")
    assert err.value.missing == ["facility", "case3_charges"]
    assert not os.path.exists(out)


def _write_csv(path, header, rows):
    def q(v):
        if v is None:
            return ""
        if any(ch in v for ch in ',"\n\r'):
            return '"' + v.replace('"', '""') + '"'
        return v

    with open(path, "w", newline="") as f:
        f.write(",".join(q(h) for h in header) + "\r\n")
        for r in rows:
            f.write(",".join(q(v) for v in r) + "\r\n")


def test_csv_scan_reads_reordered_quoted_files(spark, scratch):
    # Made-up records: a reordered header, an extra column, quoted commas, doubled quotes and a line break.
    header = list(reversed([COLUMN_TO_HEADER[c] for c in REQUIRED_COLUMNS])) + ["[#5] Charges"]
    base = {c: None for c in REQUIRED_COLUMNS}
    r1 = dict(base, document_id="x1", case1_bail_disposition="Not Guilty, Trial", case1_charges='Said "hi"\nthen left',
              total_bail_amount="1500", date_of_birth="1/5/1990", request_status="Completed")
    r2 = dict(base, document_id="x2", total_bail_amount="$1,000", date_of_birth="2/30/1990", request_status="NA")
    rows = [[r[c] for c in reversed(REQUIRED_COLUMNS)] + ["extra"] for r in (r1, r2)]
    path = f"{scratch}/export.csv"
    _write_csv(path, header, rows)
    df = csv_scan(spark, path)
    assert set(REQUIRED_COLUMNS) <= set(df.columns)
    got = {r["document_id"]: r for r in typed_export(df).collect()}
    assert got["x1"]["case1_bail_disposition"] == "Not Guilty, Trial"
    assert got["x1"]["case1_charges"] == 'Said "hi"\nthen left'
    assert str(got["x1"]["total_bail_amount"]) == "1500.00" and str(got["x1"]["date_of_birth"]) == "1990-01-05"
    assert got["x2"]["total_bail_amount"] is None and got["x2"]["date_of_birth"] is None
    assert got["x2"]["request_status"] is None


def test_csv_scan_names_missing_headers(spark, scratch):
    header = [COLUMN_TO_HEADER[c] for c in REQUIRED_COLUMNS if c not in ("race", "gender")]
    path = f"{scratch}/short.csv"
    _write_csv(path, header, [["v"] * len(header)])
    with pytest.raises(MissingColumnsError) as err:
        csv_scan(spark, path)
    assert err.value.missing == ["Race", "Gender"]


def test_report_sink_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    paths = report_sink({"one": df}, f"{scratch}/sink", "csv")
    back = spark.read.option("header", True).csv(paths["one"]).select("k", F.col("n").cast("bigint"))
    assert sorted(map(tuple, back.collect())) == [("a", 1), ("b", 2)]
    report_sink({"one": df.limit(1)}, f"{scratch}/sink", "csv")
    assert spark.read.option("header", True).csv(paths["one"]).count() == 1


def test_kde_matches_numpy_brute_force(spark):
    rng = np.random.default_rng(7)
    a = rng.integers(16, 80, 300)
    b = rng.integers(18, 60, 40)
    rows = [("A", int(v)) for v in a] + [("B", int(v)) for v in b] + [("C", 30)] + [("B", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {(r["g"], r["grid_index"]): (r["v"], r["density"]) for r in kde_density(df, "g", "v", points=100).collect()}
    pooled = np.concatenate([a, b, [30]]).astype(float)
    grid = np.linspace(pooled.min(), pooled.max(), 100)
    for name, vals in (("A", a), ("B", b)):
        v = vals.astype(float)
        h = v.std(ddof=1) * len(v) ** (-0.2)
        dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        for i in range(100):
            x, d = got[(name, i)]
            assert x == pytest.approx(grid[i], rel=1e-12)
            assert d == pytest.approx(dens[i], rel=1e-9)
    assert not any(k[0] == "C" for k in got)


def test_read_csv_files_with_different_column_orders(spark, scratch):
    from casework.sources.export import read_csv_files

    # Made-up records in two files: one in export order, one reversed with an extra column.
    base = {c: None for c in REQUIRED_COLUMNS}
    a = dict(base, document_id="a1", request_status="Completed", case1_charges='Theft, "petty"\nsecond line',
             total_bail_amount="100")
    b = dict(base, document_id="b1", request_status="New", total_bail_amount="NA", facility="Big Jail")
    folder = f"{scratch}/files"
    os.makedirs(folder)
    header_a = [COLUMN_TO_HEADER[c] for c in REQUIRED_COLUMNS]
    _write_csv(f"{folder}/a.csv", header_a, [[a[c] for c in REQUIRED_COLUMNS]])
    cols_b = list(reversed(REQUIRED_COLUMNS))
    _write_csv(f"{folder}/b.csv", [COLUMN_TO_HEADER[c] for c in cols_b] + ["Intake Notes"],
               [[b[c] for c in cols_b] + ["notes, with a comma"]])
    df = read_csv_files(spark, folder)
    assert df.columns[:2] == ["source_file", "record_no"] and df.columns[2:] == REQUIRED_COLUMNS
    got = {r["document_id"]: r for r in df.collect()}
    assert got["a1"]["case1_charges"] == 'Theft, "petty"\nsecond line'
    assert got["a1"]["record_no"] == 1 and got["b1"]["facility"] == "Big Jail"
    assert got["b1"]["total_bail_amount"] is None and got["b1"]["request_status"] == "New"
    typed = typed_export(df)
    assert {r["document_id"]: str(r["total_bail_amount"]) for r in typed.collect()} == {"a1": "100.00", "b1": "None"}


def test_read_csv_files_names_missing_headers(spark, scratch):
    from casework.sources.export import read_csv_files

    folder = f"{scratch}/short"
    os.makedirs(folder)
    header = [COLUMN_TO_HEADER[c] for c in REQUIRED_COLUMNS if c != "gender"]
    _write_csv(f"{folder}/x.csv", header, [["v"] * len(header)])
    with pytest.raises(MissingColumnsError) as err:
        read_csv_files(spark, folder)
    assert err.value.missing[0] == "Gender"
