"""Plan shape of every job, empty exports, and strict typing."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from casework import jobs
from casework.plans import reports
from casework.plans.prepare import prepare
from casework.schema import REQUIRED_COLUMNS
from casework.sources.export import typed_export

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BATCH_JOBS = [
    "request_summary", "request_summary_display", "bail_status_summary", "outcome_summary", "charge_type_all",
    "charge_type_closed", "dv_rate", "dv_dispositions", "fta_rate", "fta_roster", "forfeit_rate", "forfeit_roster",
    "age_stats", "gender_distribution", "race_distribution", "rate_statements", "cohort_sizes", "value_frequencies",
    "export_quarantine", "duplicate_requests", "facility_name_variants", "distinct_people", "repeat_clients",
    "new_people_monthly", "request_upsert", "status_transitions", "csv_file_ingest", "export_file_audit",
    "age_density", "money_flow_by_bail_status", "days_to_bail_return", "attorney_outcomes",
    "forfeit_amount_by_month", "court_date_status", "request_state_as_of", "orphan_updates",
    "open_cases_roster", "monthly_requests",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation_in_any_job(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_each_report_scans_the_export_once(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    assert _plan(df).count("Scan parquet") == 1


def _empty_export(spark):
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in REQUIRED_COLUMNS))


def test_empty_export_gives_empty_tables_and_null_rates(spark):
    prep = prepare(_empty_export(spark), "2025-01-01")
    assert reports.request_summary(prep).count() == 0
    assert reports.age_density(prep).count() == 0
    r = reports.fta_rate(prep).collect()
    assert len(r) == 1 and (r[0]["n"], r[0]["n_base"], r[0]["pct"]) == (0, 0, None)
    assert str(r[0]["total_amount"]) == "0.00"
    sizes = {x["cohort"]: x["n"] for x in reports.cohort_sizes(prep).collect()}
    assert len(sizes) == 8 and set(sizes.values()) == {0}


def test_repeated_rows_count_twice(spark):
    # Made-up request, delivered twice.
    row = {c: None for c in REQUIRED_COLUMNS}
    row.update(document_id="r1", request_status="Completed", total_bail_amount="100")
    raw = spark.createDataFrame([tuple(row[c] for c in REQUIRED_COLUMNS)] * 2,
                                ", ".join(f"{c} string" for c in REQUIRED_COLUMNS))
    r = reports.request_summary(prepare(raw, "2025-01-01")).collect()[0]
    assert (r["n"], str(r["total_amount"])) == (2, "200.00")


@pytest.mark.parametrize("column,value", [("total_bail_amount", "$1,000"), ("date_of_birth", "2/30/1990"),
                                          ("date_of_birth", "1/5/90")])
def test_strict_typing_stops_on_bad_cells(spark, column, value):
    row = {c: None for c in REQUIRED_COLUMNS}
    row.update(document_id="r1", **{column: value})
    raw = spark.createDataFrame([tuple(row[c] for c in REQUIRED_COLUMNS)],
                                ", ".join(f"{c} string" for c in REQUIRED_COLUMNS))
    assert typed_export(raw).collect()[0][column] is None
    with pytest.raises((PySparkException, AnalysisException, Exception)):
        typed_export(raw, strict=True).collect()
