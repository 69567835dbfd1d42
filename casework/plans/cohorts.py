"""Comparing cohorts and facilities: two groups of requests side by side, and typical and extreme values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import rules
from casework.functions.cleaning import facility_key, month_start, null_if_token, parse_amount, parse_created_at, parse_us_date
from casework.operators.shares import align_on_key, order_by_key
from casework.plans.current import POSTED
from casework.schema import CHARGE_TYPE_COLUMNS

# Items a quantile sketch keeps on each level. Ranks are then off by about 0.3% at most, for merged ones too.
SKETCH_SIZE = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def cohort_comparison(raw: DataFrame) -> DataFrame:
    """Requests with posted bail beside those whose bail was not made → characteristic, value, and each
    cohort's rows and percentage with that value, in order of characteristic and value."""
    characteristics = {
        "gender": rules.gender_bucket(null_if_token("gender")),
        "race": rules.race_bucket(null_if_token("race")),
        "highest_offense": rules.highest_offense([null_if_token(c) for c in CHARGE_TYPE_COLUMNS]),
        **{c: null_if_token(c) for c in ("employment_status", "homelessness", "facility")},
    }
    cells = F.array(*[F.struct(F.lit(name).alias("characteristic"), value.alias("value")) for name, value in characteristics.items()])
    key = ["characteristic", "value"]

    def counts(cohort: Column, name: str) -> DataFrame:
        found = raw.filter(cohort).select(F.inline(cells)).filter("value IS NOT NULL").groupBy(*key).agg(F.count(F.lit(1)).alias(f"n_{name}"))
        return found

    sides = {"completed": F.col("request_status").isin(*POSTED), "not_made": F.col("request_status") == rules.NOT_POSTED_REQUEST_STATUS}
    both = align_on_key([counts(cohort, name) for name, cohort in sides.items()], key)
    whole = Window.partitionBy("characteristic")
    columns = []
    for name in sides:
        n = F.coalesce(f"n_{name}", F.lit(0))
        columns += [n.alias(f"n_{name}"), F.try_divide((n * 100).cast("double"), F.sum(n).over(whole)).alias(f"pct_{name}")]
    ordered = order_by_key(both.select(*key, *columns), key)
    return ordered.withColumn("position", F.col("position").cast("int"))


def facility_sketches(raw: DataFrame) -> DataFrame:
    """Quantile sketches of bail amounts and days from arrest to posting → facility_key, measure, month
    (of creation), n, sketch. Sketches of any months can be merged."""
    days = F.datediff(parse_us_date(null_if_token("case1_date_posted")), parse_us_date(null_if_token("arrest_date")))
    measures = {"bail_amount": parse_amount(null_if_token("total_bail_amount")).cast("double"), "days_to_post": days.cast("double")}
    cells = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])
    month = month_start(parse_created_at(null_if_token("created_at"))).alias("month")
    values = raw.select(facility_key(null_if_token("facility")).alias("facility_key"), month, F.inline(cells)).filter("value IS NOT NULL")
    return values.groupBy("facility_key", "measure", "month").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def facility_percentiles(sketches: DataFrame, first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """The 10th, 50th and 90th percentile of each measure per facility over a span of months (default: all)
    → facility_key, measure, n, p10, p50, p90, within one percent in rank."""
    if first_month is not None:
        sketches = sketches.filter(F.col("month") >= F.lit(first_month).cast("date"))
    if last_month is not None:
        sketches = sketches.filter(F.col("month") <= F.lit(last_month).cast("date"))
    merged = sketches.groupBy("facility_key", "measure").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("facility_key", "measure", "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(p) for p, q in QUANTILES.items()])
