"""The current request table and what follows from it, on rows made up here."""

import datetime as dt

import pytest

from casework import jobs
from casework.plans import current
from casework.schema import REQUIRED_COLUMNS

OPEN = {"request_status": "New", "bail_status": "Posted", "next_court_date": "4/2/2025", "total_bail_amount": "5"}


def at(day):
    return dt.datetime(2025, 3, day, 12)


@pytest.fixture(scope="module")
def exports(spark):
    def table(rows, columns, stamped=True):
        kinds = ", ".join(f"{c} string" for c in columns) + ", exported_at timestamp_ntz" * stamped
        return spark.createDataFrame([tuple(r.get(c) for c in [*columns, *["exported_at"] * stamped]) for r in rows], kinds)

    base = [{"document_id": d, **OPEN} for d in ("a", "b", "b", "c")]
    full = [
        {"document_id": "a", "exported_at": at(9), **OPEN, "facility": "North"},
        {"document_id": "a", "exported_at": at(2), **OPEN, "facility": "N/A", "race": "X"},
        {"document_id": "new", "exported_at": at(9), **OPEN},
        {"document_id": "new", "exported_at": at(9), **OPEN},
    ]
    status = [
        {"document_id": "a", "exported_at": at(9), "bail_status": "tie"},
        {"document_id": "b", "exported_at": at(20), "request_status": "New", "bail_status": "FTA"},
        {"document_id": "nobody", "exported_at": at(21), "bail_status": "FTA"},
    ]
    return table(base, REQUIRED_COLUMNS, False), table(full, REQUIRED_COLUMNS), table(status, ["document_id", *current.UPDATE_FIELDS])


def test_latest_export_wins_and_ties_go_to_the_full_row(exports):
    rows = current.current_requests(*exports)
    assert rows.columns == [*REQUIRED_COLUMNS, "last_exported_at"]
    found = sorted((r.document_id, r.bail_status, r.total_bail_amount, r.facility, r.last_exported_at) for r in rows.collect())
    assert found == [
        ("a", "Posted", "5", "North", at(9)), ("b", "FTA", None, None, at(20)), ("b", "FTA", None, None, at(20)),
        ("c", "Posted", "5", None, None), ("new", "Posted", "5", None, at(9)),
    ]
    assert [r.document_id for r in current.unknown_updates(*exports).collect()] == ["nobody"]


def test_requests_that_no_export_names_are_told_without_a_join(spark):
    base = spark.range(20_000).selectExpr("if(id = 0, null, concat('r', id)) AS document_id", "id AS row")
    named, unnamed = current.split_by_ids(base, spark.range(1, 40_000, 10).selectExpr("concat('r', id) AS document_id"))
    rows = {r.row for r in named.collect()}
    assert set(range(1, 20_000, 10)) <= rows and len(rows) < 2_050
    assert sorted(rows | {r.row for r in unnamed.collect()}) == list(range(20_000)) and named.count() + unnamed.count() == 20_000


def test_reminders_once_per_request_within_seven_days(exports):
    found = {(r.facility, r.document_id, r.n_cases) for r in current.court_reminders(*exports, "2025-03-26").collect()}
    assert found == {("North", "a", 1), (None, "c", 2), (None, "new", 2)}
    assert current.court_reminders(*exports, "2025-04-02").count() == 0
    assert current.court_reminders(*exports, "2025-03-25").count() == 0


def test_change_log_follows_export_times(exports):
    found = sorted(tuple(r) for r in current.request_change_log(*exports[:2]).collect())
    assert found == [("a", at(2), "race", None, "X"), ("a", at(9), "facility", None, "North"), ("a", at(9), "race", "X", None)]


def test_writing_the_current_table_again_changes_nothing(spark, data_dir, scratch):
    first = sorted(map(str, jobs.current_requests(spark, f"{data_dir}/odd", scratch).collect()))
    assert first == sorted(map(str, jobs.current_requests(spark, f"{data_dir}/odd", scratch).collect()))


@pytest.mark.parametrize("job", [jobs.csv_dashboard, jobs.current_dashboard])
def test_dashboards_replace_their_reports(spark, data_dir, scratch, job):
    first = {r.report: tuple(r) for r in job(spark, f"{data_dir}/sf0.001", scratch).collect()}
    assert len(first) == 15 and first["request_summary"][2] > 0 and first["age_stats"][3] is None
    assert first == {r.report: tuple(r) for r in job(spark, f"{data_dir}/sf0.001", scratch).collect()}
