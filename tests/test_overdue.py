"""Alerts for court dates that passed, as export files arrive; all rows are made up here."""

import datetime as dt

from casework.streaming.overdue import overdue_court_dates_stream, standing_alerts


def at(month, day):
    return dt.datetime(2025, month, day, 3, 0, 0, 123456)


def test_late_rows_withdraw_alerts_and_restarts_repeat_none(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/alerts"

    def arrive(*rows):
        schema = "document_id string, exported_at timestamp_ntz, bail_status string, next_court_date string"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        overdue_court_dates_stream(spark, source, f"{scratch}/checkpoint", out)
        return {(r.document_id, r.exported_at, r.due_at) for r in standing_alerts(spark, out).collect()}

    due = dt.datetime(2025, 1, 17)
    assert arrive(("a", at(1, 2), "Posted", "1/10/2025"), ("b", at(1, 2), "Posted", "01/10/2025"), ("c", at(1, 2), "FTA", "1/10/2025")) == set()
    # Another request's export moves the time on; one posted after its court date is due at once.
    found = arrive(("d", at(1, 20), "Posted", "1/1/2025"), ("d", at(1, 20), "Posted", "1/1/2025"))
    assert found == {("a", at(1, 2), due), ("b", at(1, 2), due), ("d", at(1, 20), at(1, 20))}
    # An export of the time before it was due comes late.
    assert arrive(("a", at(1, 12), "Returned", None), ("b", at(1, 18), "Posted", "3/1/2025")) == found - {("a", at(1, 2), due)}
    assert arrive(("e", at(3, 9), None, None)) == found - {("a", at(1, 2), due)} | {("b", at(1, 18), dt.datetime(2025, 3, 8))}
    changes = [(r.document_id, r.exported_at, r.raised) for r in spark.read.parquet(out).collect()]
    assert len(changes) == len(set(changes)) == 5


def test_alerts_keep_no_state_per_request_in_python(spark, scratch):
    """Many requests with a few exports each: joins and windows decide, in one micro-batch or several."""
    rows = spark.range(3000).selectExpr(
        "concat('r', id % 1000) AS document_id",
        "timestamp_ntz'2025-01-02 03:00:00' + make_dt_interval(cast(id div 1000 as int) * 9) AS exported_at",
        "if(id % 3 = 0, 'Posted', 'FTA') AS bail_status",
        "'1/8/2025' AS next_court_date",
    )
    rows.repartition(3, "exported_at", "document_id").write.parquet(f"{scratch}/in")
    found = []
    for files in (None, 1):
        out = f"{scratch}/alerts-{files}"
        query = overdue_court_dates_stream(spark, f"{scratch}/in", f"{scratch}/checkpoint-{files}", out, max_files_per_trigger=files)
        assert not any(progress["stateOperators"] for progress in query.recentProgress)
        found.append({(r.document_id, r.exported_at) for r in standing_alerts(spark, out).collect()})
    # Due on 15 January: the first export is followed on the 11th, the second on the 20th; the last is at the end of the data.
    second = {(f"r{i - 1000}", dt.datetime(2025, 1, 11, 3)) for i in range(1000, 2000) if i % 3 == 0}
    last = {(f"r{i - 2000}", dt.datetime(2025, 1, 20, 3)) for i in range(2000, 3000) if i % 3 == 0}
    assert found[0] == found[1] == second | last
