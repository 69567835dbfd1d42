"""Runnable jobs: each takes a session and the folder holding the Parquet tables
(`bail_requests`, `request_reexports`, `request_updates`, `export_files`) and returns a lazy DataFrame.

These are the entry points a scheduler or notebook calls. They read whole tables
and leave all planning to Spark; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from casework.plans import charges, cohorts, current, history, ingest, labels, money, people, profiling, refresh, reports, updates
from casework.plans import prepare as P
from casework.plans.prepare import prepare
from casework.session import work_folder
from casework.sources.export import read_table, typed_export
from casework.streaming import overdue, streams

# The moment the bail_requests export snapshot was taken; ages are measured at this date.
EXPORT_AS_OF = "2025-01-01"
# Default moment for the point-in-time request state.
STATE_AS_OF = "2025-03-01 00:00:00"
# Default day on which court reminders are drawn up.
REMINDER_DAY = "2025-03-31"
# The day after the last re-export; ages in the current dashboard are measured at this date.
CURRENT_AS_OF = "2025-07-01"


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def bail_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bail_requests")


def prepared(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = EXPORT_AS_OF,
    where: Column | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """The prepared request table, or the `columns` of it that a report reads; `where` is a
    raw-text cohort predicate applied at the scan."""
    raw = bail_requests(spark, tables_dir)
    return prepare(raw if where is None else raw.filter(where), as_of, columns=columns)


def _written(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Write `df` to `<output_dir>/<name>`, replacing what an earlier run wrote there, and read it
    back. Without `output_dir`, a new work folder takes it."""
    path = f"{(output_dir or work_folder(df.sparkSession, name)).rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Per-row views. Jobs with an `output_dir` write their table there; running them again on the same
# folder replaces it, or goes on where the last run stopped.


def export_typing(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return _written(typed_export(bail_requests(spark, tables_dir)), "typed_export", output_dir)


def request_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.request_labels(bail_requests(spark, tables_dir))


def demographic_labels(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    return labels.demographic_labels(bail_requests(spark, tables_dir), as_of)


def outcome_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.outcome_labels(bail_requests(spark, tables_dir))


def highest_offense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.highest_offense(bail_requests(spark, tables_dir))


def slot_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.slot_sums(bail_requests(spark, tables_dir))


def dv_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.dv_matches(bail_requests(spark, tables_dir))


def prepared_requests(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF, output_dir: str | None = None) -> DataFrame:
    return _written(prepared(spark, tables_dir, as_of), "prepared_requests", output_dir)


# Dashboard reports.


def request_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.request_summary(prepared(spark, tables_dir, columns=["request_status", "total_bail_amount"]))


def request_summary_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.request_summary_display(prepared(spark, tables_dir, columns=["request_status", "total_bail_amount"]))


def bail_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["bail_status", "total_bail_amount", "bail_request_status", "case_status"]
    return reports.bail_status_summary(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_posted(), columns=columns))


def outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["total_bail_amount", "bail_request_status", "case_status", "disposition"]
    return reports.outcome_summary(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_closed(), columns=columns))


def charge_type_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.charge_type_all(prepared(spark, tables_dir, columns=["highest_offense"]))


def charge_type_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["bail_request_status", "case_status", "highest_offense"]
    return reports.charge_type_closed(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_closed(), columns=columns))


def dv_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["case1_charges", "case2_charges", "case3_charges", "case4_charges", "bail_request_status", "case_status"]
    return reports.dv_rate(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_closed(), columns=columns))


def dv_dispositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["total_bail_amount", "bail_request_status", "case_status", "disposition"]
    return reports.dv_dispositions(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_closed(), columns=columns))


def fta_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["bail_status", "total_bail_amount", "bail_request_status"]
    return reports.fta_rate(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_posted(), columns=columns))


def fta_roster(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    columns = [*P.ROSTER_COLUMNS, "bail_request_status"]
    return reports.fta_roster(prepared(spark, tables_dir, as_of, where=P.raw_fta(), columns=columns))


def forfeit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["request_status", "bail_status", "total_bail_amount", "bail_request_status", "case_status"]
    return reports.forfeit_rate(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_closed(), columns=columns))


def forfeit_roster(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    columns = [*P.ROSTER_COLUMNS, "bail_request_status", "case_status"]
    return reports.forfeit_roster(prepared(spark, tables_dir, as_of, where=P.raw_forfeit(), columns=columns))


def age_density(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    columns = ["age", "bail_request_status"]
    return reports.age_density(prepared(spark, tables_dir, as_of, where=P.raw_demographic_cohorts(), columns=columns))


def age_bandwidth(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    columns = ["age", "bail_request_status"]
    return reports.age_bandwidth(prepared(spark, tables_dir, as_of, where=P.raw_demographic_cohorts(), columns=columns))


def age_histogram(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    return reports.age_histogram(prepared(spark, tables_dir, as_of, columns=["age", "bail_request_status"]))


def age_stats(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    return reports.age_stats(prepared(spark, tables_dir, as_of, columns=["age", "bail_request_status"]))


def gender_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["gender", "bail_request_status"]
    return reports.gender_distribution(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_demographic_cohorts(), columns=columns))


def race_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["race", "bail_request_status"]
    return reports.race_distribution(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_demographic_cohorts(), columns=columns))


def rate_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["request_status", "bail_status", "total_bail_amount", "case1_charges", "case2_charges", "case3_charges", "case4_charges", "bail_request_status", "case_status"]
    return reports.rate_statements(prepared(spark, tables_dir, columns=columns))


def cohort_sizes(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    columns = ["request_status", "bail_status", "age", "bail_request_status", "case_status"]
    return reports.cohort_sizes(prepared(spark, tables_dir, as_of, columns=columns))


# Data quality and breakdowns.


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.value_frequencies(bail_requests(spark, tables_dir))


def export_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """With the `output_dir` of `export_typing`, the quarantined cells lie beside the typed table."""
    return _written(profiling.export_quarantine(bail_requests(spark, tables_dir)), "export_quarantine", output_dir)


def money_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.money_reconciliation(bail_requests(spark, tables_dir))


def duplicate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_requests(bail_requests(spark, tables_dir))


def facility_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.facility_name_variants(bail_requests(spark, tables_dir))


def money_flow_by_bail_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["bail_status", "bail_amount_posted_summed", "amount_returned_summed", "bail_request_status"]
    return profiling.money_flow_by_bail_status(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_posted(), columns=columns))


def fta_rate_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["bail_status", "facility", "bail_request_status"]
    return profiling.fta_rate_by_facility(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_posted(), columns=columns))


def fta_rate_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["race", "bail_status", "bail_request_status"]
    return profiling.fta_rate_by_race(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_posted(), columns=columns))


def request_summary_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["request_status", "total_bail_amount", "facility"]
    return profiling.request_summary_by_facility(prepared(spark, tables_dir, columns=columns))


def monthly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["created_at", "total_bail_amount", "bail_request_status"]
    return profiling.monthly_requests(prepared(spark, tables_dir, columns=columns))


def open_cases_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.open_cases_roster(bail_requests(spark, tables_dir))


def outcome_by_charge_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["bail_request_status", "case_status", "outcome", "highest_offense"]
    return profiling.outcome_by_charge_type(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_closed(), columns=columns))


def outcome_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["race", "bail_request_status", "case_status", "outcome"]
    return profiling.outcome_by_race(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_closed(), columns=columns))


# People.


def distinct_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.distinct_people(bail_requests(spark, tables_dir))


def distinct_people_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.distinct_people_approx(bail_requests(spark, tables_dir))


def repeat_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.repeat_clients(bail_requests(spark, tables_dir))


def new_people_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.new_people_monthly(bail_requests(spark, tables_dir))


def person_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.person_clusters(bail_requests(spark, tables_dir))


# Re-exports.


def request_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_updates")


def request_upsert(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Also sets aside, in `unknown_updates`, the updates of requests that the base export lacks."""
    out = output_dir or work_folder(spark, "request_upsert")
    _written(orphan_updates(spark, tables_dir), "unknown_updates", out)
    merged = updates.request_upsert(bail_requests(spark, tables_dir), request_updates(spark, tables_dir))
    return _written(merged, "merged_requests", out)


def request_state_as_of(spark: SparkSession, tables_dir: str, as_of: str = STATE_AS_OF, output_dir: str | None = None) -> DataFrame:
    state = updates.request_state_as_of(bail_requests(spark, tables_dir), request_updates(spark, tables_dir), as_of)
    return _written(state, "request_state", output_dir)


def orphan_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.orphan_updates(bail_requests(spark, tables_dir), request_updates(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.status_transitions(request_updates(spark, tables_dir))


def request_summary_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = updates.current_requests(bail_requests(spark, tables_dir), request_updates(spark, tables_dir))
    return reports.request_summary(prepare(current, EXPORT_AS_OF, columns=["request_status", "total_bail_amount"]))


# Received CSV export files.


def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_files")


def csv_file_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Appends the records of files not ingested before and logs every file, rejected ones included."""
    target = output_dir or work_folder(spark, "csv_file_ingest")
    ingest.ingest_new_files(spark, export_files(spark, tables_dir), target)
    return ingest.ingested_records(spark, target)


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.export_file_audit(export_files(spark, tables_dir))


def all_sources_request_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from casework.schema import REQUIRED_COLUMNS

    base = bail_requests(spark, tables_dir).select(*REQUIRED_COLUMNS)
    received = ingest.csv_file_ingest(export_files(spark, tables_dir)).select(*REQUIRED_COLUMNS)
    columns = ["request_status", "total_bail_amount"]
    s = reports.request_summary(prepare(base.unionByName(received), EXPORT_AS_OF, columns=columns))
    return s.select("request_status", "n", "pct", "total_amount", "position")


# Streaming jobs, run over everything available and stopped. State and output live in `output_dir`,
# from which the next run goes on; without one, in a new work folder.


def request_summary_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    run = output_dir or work_folder(spark, "request_summary_stream")
    streams.request_summary_stream(spark, _table_path(tables_dir, "bail_requests"), f"{run}/checkpoint", f"{run}/out")
    return spark.read.parquet(f"{run}/out")


def latest_request_state_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    run = output_dir or work_folder(spark, "latest_request_state_stream")
    streams.latest_request_state_stream(
        spark, _table_path(tables_dir, "request_updates"), f"{run}/checkpoint", f"{run}/changes"
    )
    return _written(streams.read_latest_state(spark, f"{run}/changes"), "request_state", run)


def csv_file_stream_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    run = output_dir or work_folder(spark, "csv_file_stream_ingest")
    streams.csv_file_stream_ingest(spark, _table_path(tables_dir, "export_files"), f"{run}/checkpoint", f"{run}/target")
    return ingest.ingested_records(spark, f"{run}/target")


def overdue_court_dates_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    run = output_dir or work_folder(spark, "overdue_court_dates_stream")
    overdue.overdue_court_dates_stream(spark, _table_path(tables_dir, "request_updates"), f"{run}/checkpoint", f"{run}/alerts")
    return overdue.standing_alerts(spark, f"{run}/alerts")


def dashboard_refresh(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF, output_dir: str | None = None) -> DataFrame:
    run = output_dir or work_folder(spark, "dashboard_refresh")
    return refresh.dashboard_refresh(spark, bail_requests(spark, tables_dir), run, as_of)


# Money over time and per attorney.


def days_to_bail_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return money.days_to_bail_return(bail_requests(spark, tables_dir))


def attorney_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["attorney_name", "bail_request_status", "case_status", "outcome"]
    return money.attorney_outcomes(prepared(spark, tables_dir, EXPORT_AS_OF, where=P.raw_closed(), columns=columns))


def forfeit_amount_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return money.forfeit_amount_by_month(bail_requests(spark, tables_dir))


def court_date_status(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    return money.court_date_status(bail_requests(spark, tables_dir), as_of)


def csv_dashboard(spark: SparkSession, tables_dir: str, output_dir: str | None = None, as_of: str = EXPORT_AS_OF) -> DataFrame:
    """Received CSV files in, the dashboard's reports out; rejected files are listed in `rejected_files`."""
    out = output_dir or work_folder(spark, "csv_dashboard")
    files = export_files(spark, tables_dir)
    ingest.export_file_audit(files).filter("status = 'rejected'").write.mode("overwrite").parquet(f"{out}/rejected_files")
    ingest.csv_file_ingest(files).write.mode("overwrite").parquet(f"{out}/records")
    return refresh.dashboard_refresh(spark, spark.read.parquet(f"{out}/records"), out, as_of, totals=True)


# The current state of the requests, from all exports.


def _exports(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return bail_requests(spark, tables_dir), read_table(spark, tables_dir, "request_reexports"), request_updates(spark, tables_dir)


def current_requests(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the current request table to `output_dir` (default: a new work folder) and reads it back."""
    path = current.write_current_requests(*_exports(spark, tables_dir), output_dir or work_folder(spark, "current_requests"))
    return spark.read.parquet(path)


def current_dashboard(spark: SparkSession, tables_dir: str, output_dir: str | None = None, as_of: str = CURRENT_AS_OF) -> DataFrame:
    """Writes the current requests and the dashboard's reports over them."""
    out = output_dir or work_folder(spark, "current_dashboard")
    return refresh.dashboard_refresh(spark, current_requests(spark, tables_dir, out), out, as_of, totals=True)


def court_reminders(spark: SparkSession, tables_dir: str, day: str = REMINDER_DAY) -> DataFrame:
    return current.court_reminders(*_exports(spark, tables_dir), day)


def open_bail_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current.open_bail_daily(*_exports(spark, tables_dir))


def request_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current.request_change_log(*_exports(spark, tables_dir)[:2])


def charge_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charges.charge_catalogue(bail_requests(spark, tables_dir))


def shared_case_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charges.shared_case_numbers(bail_requests(spark, tables_dir))


# How requests and reports stood over time.


def request_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keeps the history in `output_dir`; a later run takes in only exports not applied yet."""
    base, reexports, updated = _exports(spark, tables_dir)
    out = output_dir or work_folder(spark, "request_history")
    return history.update_request_history(base, history.all_exports(reexports, updated), out)


def dashboard_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keeps the history in `output_dir`; a later run takes in only exports not applied yet."""
    base, reexports, updated = _exports(spark, tables_dir)
    out = output_dir or work_folder(spark, "dashboard_history")
    return history.update_dashboard_history(base, history.all_exports(reexports, updated), out)


def hearing_outcomes(spark: SparkSession, tables_dir: str, first_day: str = EXPORT_AS_OF, last_day: str = "2025-06-30") -> DataFrame:
    base, reexports, updated = _exports(spark, tables_dir)
    exports = history.all_exports(reexports, updated)
    return history.hearing_outcomes(history.request_history(base, exports), exports, first_day, last_day)


def bail_return_curve(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    return money.bail_return_curve(bail_requests(spark, tables_dir), as_of)


def charge_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charges.charge_combinations(bail_requests(spark, tables_dir))


def cohort_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_comparison(bail_requests(spark, tables_dir))


def facility_percentiles(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the sketches per month, which answer any span of months, and returns the whole span."""
    return cohorts.facility_percentiles(_written(cohorts.facility_sketches(bail_requests(spark, tables_dir)), "facility_sketches", output_dir))
