"""Generic operators on small made-up frames with nulls and repeated rows, plus property checks."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casework.functions.formatting import format_currency, format_percent, round_exact, round_scaled
from casework.operators import aggregates as A
from casework.operators import shares as S
from casework.operators.density import linear_grid
from casework.plans import prepare as P
from edge_rows import AS_OF, edge_frame

ROWS = [("a", Decimal("10.00")), ("a", None), ("b", Decimal("5.50")), ("b", Decimal("5.50")), (None, Decimal("1.00")),
        ("c", None)]


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, "k string, v decimal(18,2)")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_frequency_sum_mean_drop_null_keys(df):
    assert rows(A.frequency(df, "k"), "k", "n") == [("a", 2), ("b", 2), ("c", 1)]
    assert rows(A.group_sum(df, "k", "v"), "k", "total_amount") == [
        ("a", Decimal("10.00")), ("b", Decimal("11.00")), ("c", Decimal("0.00"))]
    assert rows(A.group_mean(df, "k", "v"), "k", "avg_amount") == [("a", 10.0), ("b", 5.5), ("c", None)]


def test_group_stats_and_pooled_range(spark):
    d = spark.createDataFrame([("x", 1), ("x", 2), ("x", 2), ("y", None), ("y", 7)], "g string, v int")
    assert rows(A.group_stats(d, "g", "v", "v"), "g", "min_v", "mean_v", "max_v") == [("x", 1, 1.67, 2), ("y", 7, 7.0, 7)]
    r = A.pooled_range(d, "v").collect()[0]
    assert (r["lo"], r["hi"]) == (1, 7)


def test_cross_count_and_shares(spark):
    d = spark.createDataFrame([("m", "s1"), ("m", "s1"), ("f", "s1"), ("f", "s2")], "g string, s string")
    c = A.cross_count(d, ["g", "s"])
    assert rows(c, "g", "s", "n") == [("f", "s1", 1), ("f", "s2", 1), ("m", "s1", 2)]
    w = S.share_within_group(c, "s", "n", "pct")
    assert rows(w, "g", "s", "pct") == [("f", "s1", pytest.approx(100 / 3)), ("f", "s2", 100.0),
                                        ("m", "s1", pytest.approx(200 / 3))]
    t = S.share_of_total(c, "n", "pct", 1)
    assert rows(t, "g", "s", "pct") == [("f", "s1", 25.0), ("f", "s2", 25.0), ("m", "s1", 50.0)]


def test_measure_share_is_null_when_total_is_zero(spark):
    d = spark.createDataFrame([("a", Decimal("0.00")), ("b", Decimal("0.00"))], "k string, m decimal(28,2)")
    assert rows(S.measure_share(d, "m", "p"), "k", "p") == [("a", None), ("b", None)]


def test_cohort_rate_and_total(df):
    r = A.cohort_rate(df, F.col("k") == "a").collect()[0]
    assert (r["n"], r["n_base"], r["pct"]) == (2, 6, 33.33)
    t = A.cohort_total(df, F.col("k") == "a", "v").collect()[0]
    assert (t["total_amount"], t["known_amount"], t["n_missing_amount"]) == (None, Decimal("10.00"), 1)
    t = A.cohort_total(df, F.col("k") == "b", "v").collect()[0]
    assert t["total_amount"] == Decimal("11.00")
    e = A.cohort_rate(df.filter("false"), F.lit(True)).collect()[0]
    assert (e["n"], e["n_base"], e["pct"]) == (0, 0, None)


def test_orderings(spark):
    d = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "k string, n bigint")
    assert rows(S.order_by_frequency(d, "k"), "k", "position") == [("a", 2), ("b", 3), ("c", 1)]
    assert rows(S.order_by_key(d, ["k"]), "k", "position") == [("a", 1), ("b", 2), ("c", 3)]
    d2 = spark.createDataFrame([("x", "s1", 1), ("x", "s2", 5), ("y", "s1", 4)], "g string, s string, n bigint")
    assert rows(S.order_by_category_total(d2, "g", "n", "pos"), "g", "s", "pos") == [
        ("x", "s1", 1), ("x", "s2", 1), ("y", "s1", 2)]


def test_align_union_filters_and_labels(spark, df):
    a = A.frequency(df, "k")
    b = A.group_sum(df.filter(F.col("k") != "c"), "k", "v")
    aligned = S.align_on_key([a, b], "k")
    assert rows(aligned, "k", "n", "total_amount") == [
        ("a", 2, Decimal("10.00")), ("b", 2, Decimal("11.00")), ("c", 1, None)]
    u = S.labelled_union({"one": a, "two": a}, "src")
    assert u.count() == 6 and rows(u.filter("src = 'two'"), "k") == [("a",), ("b",), ("c",)]
    assert S.optional_filter(df, "k", "All").count() == 6
    assert S.optional_filter(df, "k", "b").count() == 2
    t = spark.createDataFrame([("Random",), ("D.V.",), (None,), ("ADVICE",)], "c string")
    assert rows(S.keyword_filter(t, ["c"], ["dom", "dv"]), "c") == [("ADVICE",), ("Random",)]
    lab = S.label_summary(a, "k", lambda c: F.upper(c), "K")
    assert lab.columns == ["K", "k", "n"]


def test_linear_grid_ends_exactly(spark):
    d = spark.createDataFrame([(16.0, 52.0)], "lo double, hi double")
    xs = [r["x"] for r in linear_grid(d, "lo", "hi", 100).orderBy("grid_index").collect()]
    assert len(xs) == 100 and xs[0] == 16.0 and xs[-1] == 52.0


def test_formats(spark):
    d = spark.createDataFrame([(Decimal("4234.50"), 6.25, 0.125, -1234.4)], "a decimal(28,2), p double, r double, n double")
    r = d.select(format_currency("a").alias("c"), round_scaled("p", 1).alias("s"), round_exact("r", 2).alias("e"),
                 format_currency("n").alias("neg"), format_percent(F.lit(8.0)).alias("pc")).collect()[0]
    assert (r["c"], r["s"], r["e"], r["neg"], r["pc"]) == ("$4,234", 6.2, 0.12, "$-1,234", "8.0%")


def test_projections_and_cohort_frames(spark):
    prep = P.prepare(edge_frame(spark), AS_OF)
    assert P.roster_projection(prep).columns == P.ROSTER_COLUMNS
    assert len(P.working_projection(prep).columns) == 40
    sizes = [f(prep).count() for f in (P.cohort_posted, P.cohort_not_posted, P.cohort_posted_open,
                                         P.cohort_posted_closed, P.cohort_closed, P.cohort_fta, P.cohort_forfeit)]
    assert sizes == [10, 2, 3, 6, 5, 2, 1]
    assert P.cohort_age(prep).count() == 11
    assert P.cohort_age(prep, statuses=["Bail Not Made"]).count() == 2


statuses = st.sampled_from(["Completed", "New", "In Process", "Bail Not Made", "Withdrawn", "completed", None, "NA"])
bails = st.sampled_from(["Returned", "Partial Return", "Eligible for Return", "Final Forfeit", "Posted", "FTA",
                         "Pending", None, ""])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(statuses, bails), min_size=1, max_size=40))
def test_cohort_nesting_and_shares_sum_to_100(spark, pairs):
    from casework.plans import reports
    from casework.schema import REQUIRED_COLUMNS

    base = {c: None for c in REQUIRED_COLUMNS}
    data = [tuple(dict(base, document_id=f"d{i}", request_status=s, bail_status=b)[c] for c in REQUIRED_COLUMNS)
            for i, (s, b) in enumerate(pairs)]
    raw = spark.createDataFrame(data, ", ".join(f"{c} string" for c in REQUIRED_COLUMNS))
    prep = P.prepare(raw, AS_OF)
    ids = {name: {r[0] for r in prep.filter(pred).select("document_id").collect()}
           for name, pred in (("f1", P.posted()), ("f3", P.posted_open()), ("f4", P.posted_closed()), ("f5", P.closed()))}
    assert ids["f5"] <= ids["f4"] <= ids["f1"] and not (ids["f3"] & ids["f4"])
    raw_ids = {r[0] for r in raw.filter(P.raw_closed()).select("document_id").collect()}
    assert raw_ids == ids["f5"]
    summary = reports.request_summary(prep)
    unrounded = S.share_of_total(A.frequency(prep, "request_status"), "n", "p", None)
    total = sum(r["p"] for r in unrounded.collect())
    assert total == pytest.approx(100.0) or summary.count() == 0
    again = reports.request_summary(P.prepare(raw.repartition(3), AS_OF))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, summary.collect()))


def test_rate_text_and_share_rounding_match_python_for_every_ratio(spark):
    import numpy as np

    from casework.functions.formatting import percent, shortest_percent

    # Every n/base with 0 <= n <= base <= 120.
    bases = spark.range(1, 121).withColumnRenamed("id", "base")
    ratios = bases.withColumn("n", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("base"))))
    got = ratios.select(
        "n", "base",
        shortest_percent(round_exact(percent("n", "base"), 2)).alias("text"),
        round_scaled(percent("n", "base"), 1).alias("share"),
    ).collect()
    assert len(got) == 120 * 121 // 2 + 120
    for r in got:
        p = r["n"] * 100 / r["base"]
        assert r["text"] == f"{round(p, 2)}%", (r["n"], r["base"])
        assert r["share"] == float(np.round(p, 1)), (r["n"], r["base"])
