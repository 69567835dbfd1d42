"""Rules, cohorts and reports on the hand-made edge rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casework.functions import rules
from casework.functions.cleaning import age_years, null_if_token, parse_amount, parse_us_date
from casework.plans import prepare as P
from casework.plans import reports
from edge_rows import AS_OF, edge_frame


@pytest.fixture(scope="module")
def prep(spark):
    return P.prepare(edge_frame(spark), AS_OF).cache()


def by_id(df, col):
    return {r["document_id"]: r[col] for r in df.select("document_id", col).collect()}


def test_ages_cover_leap_day_birthday_boundary_and_future(prep):
    ages = by_id(prep, "age")
    expected = [22, 33, 32, 43, None, 52, 27, 16, 15, 38, 48, -1, 63, 23]
    assert [ages[f"e{i:02d}"] for i in range(1, 15)] == expected


def test_cohort_sizes(prep):
    sizes = {r["cohort"]: r["n"] for r in reports.cohort_sizes(prep).collect()}
    assert (sizes["posted"], sizes["not_posted"], sizes["posted_open"], sizes["posted_closed"], sizes["closed"]) == (
        10, 2, 3, 6, 5)
    assert sizes["fta"] == 2 and sizes["forfeit"] == 1


def test_request_summary(prep):
    rows = {r["request_status"]: r for r in reports.request_summary(prep).collect()}
    c = rows["Completed"]
    assert (c["n"], c["pct"], c["total_amount"], round(c["avg_amount"], 6)) == (8, 61.5, Decimal("4234.50"), 604.928571)
    assert rows["Bail Not Made"]["pct"] == 15.4 and rows["Bail Not Made"]["total_amount"] == Decimal("12001.00")
    assert rows["New or In Process"]["n"] == 2
    w = rows["Withdrawn"]
    assert (w["n"], w["pct"], w["total_amount"], w["avg_amount"]) == (1, 7.7, Decimal("0.00"), None)
    assert [r["request_status"] for r in sorted(rows.values(), key=lambda r: r["position"])] == [
        "Completed", "Bail Not Made", "New or In Process", "Withdrawn"]


def test_request_summary_display_rounds_ties_to_even(prep):
    rows = {r["request_status"]: r for r in reports.request_summary_display(prep).collect()}
    assert rows["Completed"]["total_amount"] == "$4,234"
    assert rows["Completed"]["average_amount"] == "$605"
    assert rows["Completed"]["percentage"] == "61.5%"
    assert rows["Withdrawn"]["average_amount"] is None


def test_outcome_summary_all(prep):
    rows = [r for r in reports.outcome_summary(prep).collect() if r["outcome_filter"] == "All"]
    assert sorted((r["disposition"], r["n"], r["pct"]) for r in rows) == [
        ("Abated By Death", 1, 25.0), ("Bond Surrendered", 1, 25.0), ("Dismissed", 1, 25.0), ("Guilty", 1, 25.0)]
    unsuccessful = [r for r in reports.outcome_summary(prep).collect() if r["outcome_filter"] == "Unsuccessful"]
    assert [(r["disposition"], r["pct"]) for r in unsuccessful] == [("Bond Surrendered", 100.0)]


def test_charge_types(prep):
    rows = {r["charge_type"]: r["n"] for r in reports.charge_type_all(prep).collect()}
    assert rows == {"Felony": 6, "Misdemeanor": 5}


def test_dv_rate_and_dispositions(prep):
    r = reports.dv_rate(prep).collect()[0]
    assert (r["n"], r["n_base"], r["pct"]) == (3, 5, 60.0)
    assert sum(x["n"] for x in reports.dv_dispositions(prep).collect()) == 2


def test_fta_and_forfeit_rates(prep):
    f = reports.fta_rate(prep).collect()[0]
    assert (f["n"], f["n_base"], f["pct"], f["total_amount"], f["known_amount"], f["n_missing_amount"]) == (
        2, 10, 20.0, None, Decimal("750.00"), 1)
    ff = reports.forfeit_rate(prep).collect()[0]
    assert (ff["n"], ff["n_base"], ff["pct"], ff["total_amount"]) == (1, 5, 20.0, Decimal("2000.00"))


def test_age_grid_and_stats(prep):
    dens = reports.age_density(prep).collect()
    ages = sorted({r["age"] for r in dens})
    assert ages[0] == 16 and ages[-1] == 52 and len(ages) == 100
    stats = {r["bail_request_status"]: (r["min_age"], r["mean_age"], r["max_age"]) for r in reports.age_stats(prep).collect()}
    assert stats == {"Completed": (16, 31.0, 52), "Bail Not Made": (38, 43.0, 48), "Withdrawn": (63, 63.0, 63)}


def test_rate_statements_text(prep):
    rows = {r["statement"]: r for r in reports.rate_statements(prep).collect()}
    assert rows["dv"]["rate_text"] == "60.0%" and rows["dv"]["amount_text"] is None
    assert rows["fta"]["rate_text"] == "20.0%" and rows["fta"]["amount_text"] is None
    assert rows["forfeit"]["amount_text"] == "$2,000"


def test_rules_compare_exactly(spark):
    df = spark.createDataFrame(
        [("Male",), ("male",), ("Cis Man",), ("Female ",), (None,), ("Cis Woman",)], "g string")
    got = [r[0] for r in df.select(rules.gender_bucket("g")).collect()]
    assert got == ["Male", "Unknown/Other", "Male", "Unknown/Other", "Unknown/Other", "Female"]


def test_highest_offense_uses_slot_one_without_felony(spark):
    df = spark.createDataFrame(
        [(None, "Misdemeanor", None, None), ("felony", "Felony", None, None), ("Misdemeanor", None, None, "Felony & Misdemeanor")],
        "a string, b string, c string, d string")
    got = [r[0] for r in df.select(rules.highest_offense(["a", "b", "c", "d"])).collect()]
    assert got == [None, "Felony", "Felony"]


def test_amount_and_date_parsing(spark):
    df = spark.createDataFrame(
        [(" 1500 ", "2/30/1990"), ("$1,000", "1/5/90"), ("262.50", "02/08/1990"), ("1.234", "1990-04-12"),
         ("-5", "13/1/1990"), ("NaN", "N/A"), ("12.", "2/29/2000")],
        "a string, d string")
    got = df.select(parse_amount(null_if_token("a")).alias("a"), parse_us_date(null_if_token("d")).alias("d")).collect()
    assert [r["a"] for r in got] == [Decimal("1500.00"), None, Decimal("262.50"), None, Decimal("-5.00"), None, None]
    assert [str(r["d"]) if r["d"] else None for r in got] == [None, None, "1990-02-08", None, None, None, "2000-02-29"]


def test_age_years_boundaries(spark):
    df = spark.createDataFrame([("2000-02-29",), ("2000-03-01",), ("2023-06-01",)], "b string")
    got = [r[0] for r in df.select(age_years(F.col("b").cast("date"), "2023-02-28")).collect()]
    assert got == [22, 22, -1]
