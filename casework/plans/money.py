"""How long bail money stays out, what each attorney's closed cases came to, forfeits
over time, and whether open cases' court dates are current.

These follow the dashboard's rules (cohorts, disposition groups, success outcome)
and, like the reports, aggregate before any shuffle. The median of whole-day spans
is exact without sorting the rows: spans are counted per (group, days) first, and a
running sum over those few rows finds the middle value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import rules
from casework.functions.cleaning import month_start, null_if_token, parse_amount, parse_us_date
from casework.functions.formatting import percent, round_scaled
from casework.operators.aggregates import money_sum
from casework.plans import prepare as P
from casework.plans.current import POSTED


def days_to_bail_return(raw: DataFrame) -> DataFrame:
    """Posted requests per grouped disposition (null where the first case has none): n, the
    number with both a posted and a returned date n_returned, and over those min_days, median_days (the lower median), mean_days (two decimals,
    half to even) and max_days. Days are the date returned minus the date posted
    (negative when the dates are reversed)."""
    posted_on = parse_us_date(null_if_token("case1_date_posted"))
    returned_on = parse_us_date(null_if_token("case1_date_returned"))
    spans = (
        raw.filter(P.raw_posted())
        .select(
            rules.disposition_group(null_if_token("case1_bail_disposition")).alias("disposition"),
            F.datediff(returned_on, posted_on).alias("days"),
        )
    )
    hist = spans.groupBy("disposition", "days").agg(F.count(F.lit(1)).alias("w"))
    running = Window.partitionBy("disposition").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col("days").isNotNull(), F.col("w")).otherwise(0)
    ranked = hist.withColumn("n_returned", F.sum(known).over(Window.partitionBy("disposition"))).withColumn(
        "upto", F.sum(known).over(running)
    )
    return ranked.groupBy("disposition").agg(
        F.sum("w").cast("bigint").alias("n"),
        F.first("n_returned").cast("bigint").alias("n_returned"),
        F.min("days").alias("min_days"),
        F.min(F.when(F.col("upto") * 2 >= F.col("n_returned"), F.col("days"))).alias("median_days"),
        round_scaled(F.try_divide(F.sum(F.col("w") * F.col("days")), F.first("n_returned")), 2).alias("mean_days"),
        F.max("days").alias("max_days"),
    )


def attorney_outcomes(prep: DataFrame) -> DataFrame:
    """Closed posted cases per attorney name (exact text; null where none is named): n, successful and unsuccessful
    counts, and the successful share, unrounded."""
    return (
        prep.filter(P.closed())
        .groupBy("attorney_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("outcome") == "Successful").alias("n_successful"),
            F.count_if(F.col("outcome") == "Unsuccessful").alias("n_unsuccessful"),
        )
        .withColumn("success_pct", percent("n_successful", "n"))
    )


def forfeit_amount_by_month(raw: DataFrame) -> DataFrame:
    """Final forfeits of closed cases per month of the first case's bail disposition date
    (null month when that date is missing or does not parse): n, total_amount
    (null-skipping, 0 if none) and n_missing_amount."""
    rows = raw.filter(P.raw_forfeit()).select(
        month_start(parse_us_date(null_if_token("case1_bail_disposition_date"))).alias("month"),
        parse_amount(null_if_token("total_bail_amount")).alias("amount"),
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        money_sum("amount").alias("total_amount"),
        F.count_if(F.col("amount").isNull()).alias("n_missing_amount"),
    )


def court_date_status(raw: DataFrame, as_of: str) -> DataFrame:
    """Open posted cases (bail posted or failure to appear) per facility (exact text, null
    kept as its own row): n_open, n_upcoming (next court date on or after `as_of`), n_past
    (before it: the record likely needs an update) and n_no_date (missing or unreadable)."""
    keep = F.col("request_status").isin(*rules.POSTED_REQUEST_STATUSES) & F.col("bail_status").isin(
        *rules.OPEN_BAIL_STATUSES
    )
    d = parse_us_date(null_if_token("next_court_date"))
    ref = F.lit(as_of).cast("date")
    return (
        raw.filter(keep)
        .select(null_if_token("facility").alias("facility"), d.alias("next_court_date"))
        .groupBy("facility")
        .agg(
            F.count(F.lit(1)).alias("n_open"),
            F.count_if(F.col("next_court_date") >= ref).alias("n_upcoming"),
            F.count_if(F.col("next_court_date") < ref).alias("n_past"),
            F.count_if(F.col("next_court_date").isNull()).alias("n_no_date"),
        )
    )


def bail_return_curve(raw: DataFrame, as_of: str) -> DataFrame:
    """How long bail money stays out, open cases included → day, n_at_risk, n_returned, n_forfeited,
    still_out, returned_share, forfeited_share.

    A case runs from the day bail was posted until it is returned or forfeited, or else until `as_of`.
    Open cases count among those at risk for as long as they are known to have run, so recent ones
    don't make returns look slower or faster than they are (a Kaplan-Meier curve with two kinds of end).
    Cases are counted by length first; the curve is drawn over at most one row per day.
    """
    status = null_if_token("bail_status")
    posted, returned = parse_us_date(null_if_token("case1_date_posted")), parse_us_date(null_if_token("case1_date_returned"))
    forfeited = F.when(status == rules.FINAL_FORFEIT, parse_us_date(null_if_token("case1_bail_disposition_date")))
    end_of_data = F.lit(as_of).cast("date")
    unknown_end = F.coalesce(status.isin("Returned", "Partial Return", rules.FINAL_FORFEIT), F.lit(False)) & returned.isNull() & forfeited.isNull()
    cases = raw.filter(F.col("request_status").isin(*POSTED)).select(posted.alias("posted"), returned.alias("returned"), forfeited.alias("forfeited"), unknown_end.alias("unknown_end"))
    cases = cases.filter((F.col("posted") <= end_of_data) & ~F.col("unknown_end"))
    known = [F.when(F.col(c) <= end_of_data, F.col(c)) for c in ("returned", "forfeited")]
    end = F.least(*known)
    lengths = cases.select(F.datediff(F.coalesce(end, end_of_data), "posted").alias("day"), end.isNotNull().alias("ended"), (known[0] == end).alias("was_returned")).filter("day >= 0")
    by_day = lengths.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.count_if("was_returned").alias("n_returned"), F.count_if("ended").alias("n_ended"))
    longer = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    ends = by_day.withColumn("n_at_risk", F.sum("n").over(longer)).filter("n_ended > 0").withColumn("n_forfeited", F.col("n_ended") - F.col("n_returned"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    curve = ends.withColumn("still_out", F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(upto))
    before = F.coalesce(F.lag("still_out").over(Window.orderBy("day")), F.lit(1.0))
    shares = [(before * F.col(f"n_{c}") / F.col("n_at_risk")).alias(c) for c in ("returned", "forfeited")]
    return curve.select("*", *shares).select(
        "day", "n_at_risk", "n_returned", "n_forfeited", "still_out", F.sum("returned").over(upto).alias("returned_share"), F.sum("forfeited").over(upto).alias("forfeited_share")
    )
