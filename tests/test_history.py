"""Request and dashboard histories against plain Python, on rows made up here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from casework.functions import rules
from casework.plans import current, history, reports
from casework.plans.prepare import prepare
from casework.plans.updates import UPDATE_FIELDS
from casework.schema import REQUIRED_COLUMNS

START = dt.datetime(2025, 1, 1, 6)
TIMES = [START + dt.timedelta(hours=9 * i) for i in range(12)]


def some_rows(seed, columns, ids, n, stamped):
    r = random.Random(seed)
    rows = {}
    for i in range(n):
        row = dict.fromkeys(columns)
        row |= {
            "document_id": r.choice(ids), "request_status": r.choice(["Completed", "New", "Withdrawn"]), "bail_status": r.choice(["Posted", "FTA", "Returned", "N/A"]),
            "total_bail_amount": r.choice(["100", "250.50", "$5"]), "case1_bail_disposition": r.choice(["Dismissed", "Guilty", None]), "next_court_date": r.choice(["1/3/2025", "01/04/2025", "?", None]),
        }
        if "case1_charges" in columns:
            row |= {"case1_charges": r.choice(["Domestic Assault", "Theft"]), "case1_charge_type": r.choice(["Felony", "Misdemeanor", None])}
        row["exported_at"] = r.choice(TIMES)
        # Rows equal in id and time are copies.
        rows.setdefault((row["document_id"], row["exported_at"] if stamped else i), row)
    return [*rows.values(), *list(rows.values())[:5]]


def table(spark, rows, columns, stamped=True):
    kinds = ", ".join(f"{c} string" for c in columns) + ", exported_at timestamp_ntz" * stamped
    return spark.createDataFrame([tuple(r[c] for c in [*columns, *["exported_at"] * stamped]) for r in rows], kinds)


@pytest.fixture(scope="module")
def given(spark):
    status = ["document_id", *UPDATE_FIELDS]
    base = some_rows(1, REQUIRED_COLUMNS, [*"abcdefgh"], 12, False)
    full = some_rows(2, REQUIRED_COLUMNS, [*"abcdxy"], 14, True)
    updates = some_rows(3, status, [*"abefgxyz"], 40, True)
    return base, full, updates, table(spark, base, REQUIRED_COLUMNS, False), table(spark, full, REQUIRED_COLUMNS), table(spark, updates, status)


def state_at(doc, moment, base, full, updates):
    """The six values at a moment, or None while there are none."""
    clean = lambda r: tuple(None if r[c] == "N/A" else r[c] for c in UPDATE_FIELDS)
    latest = lambda rows: max((r for r in rows if r["document_id"] == doc and r["exported_at"] <= moment), key=lambda r: r["exported_at"], default=None)
    row, update = latest(full), latest(updates)
    states = {clean(row)} if row else {clean(r) for r in base if r["document_id"] == doc}
    if states and update and (row is None or update["exported_at"] > row["exported_at"]):
        states = {clean(update)}
    return states.pop() if len(states) == 1 else None


def periods(base, full, updates):
    found = set()
    for doc in {r["document_id"] for r in base + full + updates}:
        states = [(None, state_at(doc, dt.datetime.min, base, full, updates)), *[(t, state_at(doc, t, base, full, updates)) for t in TIMES]]
        starts = [(t, s) for (t, s), before in zip(states, [(None, None), *states]) if s != before[1]]
        ends = [t for t, _ in starts[1:]] + [None]
        found |= {(doc, t, end, *s) for (t, s), end in zip(starts, ends) if s is not None}
    return found


def test_request_history_equals_the_state_at_every_moment(given):
    *rows, base, full, updates = given
    found = history.request_history(base, history.all_exports(full, updates)).collect()
    assert len(found) > 20 and set(map(tuple, found)) == periods(*rows) and len(found) == len(periods(*rows))


def test_hearings_follow_the_history(given):
    *rows, base, full, updates = given
    exports = history.all_exports(full, updates)
    expected = set()
    for doc, start, end, *state in periods(*rows):
        day = {"1/3/2025": dt.date(2025, 1, 3), "01/04/2025": dt.date(2025, 1, 4)}.get(state[UPDATE_FIELDS.index("next_court_date")])
        if day and (start or dt.datetime.min) <= dt.datetime.combine(day, dt.time()) < (end or dt.datetime.max):
            later = [(r["exported_at"], kind, r["bail_status"]) for kind, rows_ in enumerate((rows[2], rows[1])) for r in rows_ if r["document_id"] == doc and r["exported_at"].date() > day]
            first = min((t for t, *_ in later), default=None)
            after = max((k, s) for t, k, s in later if t == first)[1] if later else None
            after = None if after == "N/A" else after
            expected.add((doc, day, state[1], first, after, after == rules.FTA != state[1]))
    found = history.hearing_outcomes(history.request_history(base, exports), exports, "2025-01-01", "2025-06-30").collect()
    assert expected and sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


@pytest.mark.parametrize("update", [history.update_request_history, history.update_dashboard_history])
def test_late_exports_give_the_same_history_as_timely_ones(given, scratch, update):
    _, _, _, base, full, updates = given
    exports = history.all_exports(full, updates)
    rows = lambda df: sorted(map(str, df.collect()))
    whole = rows(update(base, exports, f"{scratch}/whole"))
    late = F.pmod(F.xxhash64("document_id", "exported_at"), F.lit(3)) == 0
    assert rows(update(base, exports.filter(~late), f"{scratch}/parts")) != whole
    assert rows(update(base, exports, f"{scratch}/parts").select(*update(base, exports, f"{scratch}/whole").columns)) == whole
    assert rows(update(base, exports, f"{scratch}/parts")) == whole


def test_dashboard_history_equals_the_reports_of_each_day(given, scratch):
    _, _, _, base, full, updates = given
    found = history.update_dashboard_history(base, history.all_exports(full, updates), scratch).collect()
    keys = {"request_summary": "request_status", "bail_status_summary": "bail_status", "outcome_summary": "disposition", "charge_type_all": "charge_type", "charge_type_closed": "charge_type", "dv_dispositions": "disposition"}
    for day in (dt.date(2025, 1, 1), dt.date(2025, 1, 3)):
        rows = prepare(current.current_requests(base, full, updates, str(day)), "2025-01-01").cache()
        for name, key in keys.items():
            report = getattr(reports, name)(rows)
            shown = [r for r in report.collect() if report.columns[0] not in ("status_filter", "outcome_filter") or r[0] == "All"]
            expected = {(r[key], r.n, r.pct, r.asDict().get("total_amount")) for r in shown}
            assert {(r.category, r.n, r.pct, r.total_amount) for r in found if r.day == day and r.report == name} == expected
