"""The dashboard's fifteen reports, each a lazy plan over the prepared request table.

Each report is one grouped aggregation (partial aggregates before the shuffle) over
the cohort it is cut from, followed by window functions over the few aggregated
rows for shares and ordering. Outputs stay numeric; `request_summary_display` and
`rate_statements` add display text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions import rules
from casework.functions.formatting import (
    format_currency,
    format_percent,
    percent,
    round_exact,
    round_scaled,
    shortest_percent,
)
from casework.operators.aggregates import cohort_rate_and_total, group_stats, money_mean, money_sum
from casework.operators.density import kde_bandwidth, kde_density, value_histogram
from casework.operators.shares import (
    measure_share,
    order_by_category_total,
    order_by_frequency,
    share_of_total,
    share_within_group,
)
from casework.plans import prepare as P

ROSTER_COLUMNS = P.ROSTER_COLUMNS

AMOUNT = "total_bail_amount"


def _count_sum(df: DataFrame, keys: Sequence[str], with_mean: bool = False) -> DataFrame:
    """Rows, summed amount (and mean amount) per key; rows whose first key is null are dropped."""
    aggs = [F.count(F.lit(1)).alias("n"), money_sum(AMOUNT).alias("total_amount")]
    if with_mean:
        aggs.append(money_mean(AMOUNT).alias("avg_amount"))
    return df.filter(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(*aggs)


def request_summary(prep: DataFrame) -> DataFrame:
    """All requests by merged request status: n, pct, total and mean amount, share of all money, position."""
    agg = _count_sum(prep, ["request_status"], with_mean=True)
    agg = share_of_total(agg, "n", "pct", 1)
    agg = measure_share(agg, "total_amount", "amount_pct")
    agg = order_by_frequency(agg, "request_status")
    return agg.select(
        "request_status",
        "n",
        "pct",
        "total_amount",
        "avg_amount",
        "amount_pct",
        F.col("position").cast("int").alias("position"),
    )


def request_summary_display(prep: DataFrame) -> DataFrame:
    """The request summary as display text: count, `61.5%`, `$4,234`, `$605`."""
    s = request_summary(prep)
    return s.select(
        "request_status",
        F.col("n").cast("string").alias("count"),
        format_percent("pct", 1).alias("percentage"),
        format_currency("total_amount").alias("total_amount"),
        format_currency("avg_amount").alias("average_amount"),
        "position",
    )


def bail_status_summary(prep: DataFrame, case_status: str | None = None) -> DataFrame:
    """Posted requests by merged bail status under the case-status filters All, Open and Closed.

    case_status is a function of bail_status, so one aggregation per bail status
    serves all three filters: each aggregated row is repeated under `All` and under
    its own case status, and shares and positions are taken within each filter.
    Pass `case_status` to keep one filter only.
    """
    agg = _count_sum(prep.filter(P.posted()), ["bail_status", "case_status"])
    filters = F.array(F.lit("All"), F.col("case_status"))
    agg = agg.withColumn("status_filter", F.explode(filters)).filter(F.col("status_filter").isNotNull())
    if case_status is not None:
        agg = agg.filter(F.col("status_filter") == case_status)
    agg = share_within_group(agg, "status_filter", "n", "pct_raw")
    agg = agg.withColumn("pct", round_scaled("pct_raw", 1))
    agg = measure_share(agg, "total_amount", "amount_pct", group=["status_filter"])
    agg = order_by_frequency(agg, "bail_status", group=["status_filter"])
    return agg.select(
        "status_filter",
        "case_status",
        "bail_status",
        "n",
        "pct",
        "total_amount",
        "amount_pct",
        F.col("position").cast("int").alias("position"),
    )


def outcome_summary(prep: DataFrame, outcome: str | None = None) -> DataFrame:
    """Closed cases by grouped disposition under the outcome filters All, Successful and Unsuccessful.

    The outcome of a raw disposition equals the outcome of its group, so one
    aggregation per group serves all filters; `Abated By Death` shows only under All.
    """
    agg = _count_sum(prep.filter(P.closed()), ["disposition"])
    agg = agg.withColumn("outcome", rules.case_outcome("disposition"))
    filters = F.array(
        F.lit("All"), F.when(F.col("outcome").isin("Successful", "Unsuccessful"), F.col("outcome"))
    )
    agg = agg.withColumn("outcome_filter", F.explode(filters)).filter(F.col("outcome_filter").isNotNull())
    if outcome is not None:
        agg = agg.filter(F.col("outcome_filter") == outcome)
    agg = share_within_group(agg, "outcome_filter", "n", "pct_raw")
    agg = agg.withColumn("pct", round_scaled("pct_raw", 1))
    agg = order_by_frequency(agg, "disposition", group=["outcome_filter"])
    return agg.select(
        "outcome_filter",
        "outcome",
        "disposition",
        "n",
        "pct",
        "total_amount",
        F.col("position").cast("int").alias("position"),
    )


def _charge_type_counts(df: DataFrame) -> DataFrame:
    agg = (
        df.filter(F.col("highest_offense").isNotNull())
        .groupBy(F.col("highest_offense").alias("charge_type"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agg = share_of_total(agg, "n", "pct", 1)
    agg = order_by_frequency(agg, "charge_type")
    return agg.select("charge_type", "n", "pct", F.col("position").cast("int").alias("position"))


def charge_type_all(prep: DataFrame) -> DataFrame:
    """All requests by highest charge type across the four court-case slots."""
    return _charge_type_counts(prep)


def charge_type_closed(prep: DataFrame) -> DataFrame:
    """Closed cases by highest charge type."""
    return _charge_type_counts(prep.filter(P.closed()))


def dv_rate(prep: DataFrame, keywords: Sequence[str] = rules.DV_KEYWORDS) -> DataFrame:
    """Share of closed cases whose charge text in any slot contains a domestic-violence keyword."""
    hit = rules.any_keyword_match(keywords=keywords)
    return (
        prep.filter(P.closed())
        .agg(F.count_if(hit).alias("n"), F.count(F.lit(1)).alias("n_base"))
        .withColumn("pct", round_exact(percent("n", "n_base"), 2))
    )


def dv_dispositions(prep: DataFrame, keywords: Sequence[str] = rules.DV_KEYWORDS) -> DataFrame:
    """Closed cases matching the domestic-violence keywords, by grouped disposition."""
    hit = rules.any_keyword_match(keywords=keywords)
    agg = _count_sum(prep.filter(P.closed() & hit), ["disposition"])
    agg = share_of_total(agg, "n", "pct", 1)
    agg = order_by_frequency(agg, "disposition")
    return agg.select("disposition", "n", "pct", "total_amount", F.col("position").cast("int").alias("position"))


def fta_rate(prep: DataFrame) -> DataFrame:
    """Failures to appear among posted requests, with the bail money at stake."""
    return cohort_rate_and_total(prep, F.col("bail_status") == rules.FTA, P.posted(), AMOUNT)


def forfeit_rate(prep: DataFrame) -> DataFrame:
    """Final forfeits (by bail status) among closed cases, with the bail money lost."""
    return cohort_rate_and_total(prep, F.col("bail_status") == rules.FINAL_FORFEIT, P.closed(), AMOUNT)


def roster(prep: DataFrame, predicate) -> DataFrame:
    return prep.filter(predicate).select(*ROSTER_COLUMNS)


def fta_roster(prep: DataFrame) -> DataFrame:
    """Every posted request whose person failed to appear."""
    return roster(prep, P.fta())


def forfeit_roster(prep: DataFrame) -> DataFrame:
    """Every closed case that ended in final forfeit."""
    return roster(prep, P.forfeit())


def _age_cohorts(prep: DataFrame) -> DataFrame:
    return prep.filter(P.demographic_cohorts() & P.over_age(15)).select("bail_request_status", "age")


def age_density(prep: DataFrame, points: int = 100) -> DataFrame:
    """Gaussian KDE of ages above 15 for posted and not-made requests on one shared grid."""
    return kde_density(_age_cohorts(prep), "bail_request_status", "age", points=points)


def age_bandwidth(prep: DataFrame) -> DataFrame:
    """Per age cohort: n, mean age, sample standard deviation and Scott's-rule bandwidth."""
    b = kde_bandwidth(_age_cohorts(prep), "bail_request_status", "age")
    return b.select(
        "bail_request_status",
        F.col("n").cast("bigint").alias("n"),
        F.col("mean").alias("mean_age"),
        "sd",
        "bandwidth",
    )


def age_histogram(prep: DataFrame) -> DataFrame:
    """Rows per whole age above 15 and bail request status."""
    h = value_histogram(prep.filter(P.over_age(15)), "bail_request_status", "age")
    return h.select("bail_request_status", "age", F.col("w").alias("n"))


def age_stats(prep: DataFrame) -> DataFrame:
    """Minimum, mean (two decimals) and maximum age above 15 per bail request status, every status included."""
    return group_stats(prep.filter(P.over_age(15)), "bail_request_status", "age", "age")


def _distribution(prep: DataFrame, category: str) -> DataFrame:
    agg = (
        prep.filter(F.col("bail_request_status").isNotNull())
        .groupBy(category, "bail_request_status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agg = share_within_group(agg, "bail_request_status", "n", "pct")
    agg = agg.filter(P.demographic_cohorts())
    agg = order_by_category_total(agg, category, "n", "position_by_n")
    agg = order_by_category_total(agg, category, "pct", "position_by_pct")
    return agg.select(
        category,
        "bail_request_status",
        "n",
        "pct",
        F.col("position_by_n").cast("int").alias("position_by_n"),
        F.col("position_by_pct").cast("int").alias("position_by_pct"),
    )


def gender_distribution(prep: DataFrame) -> DataFrame:
    """Gender groups of posted and not-made requests: counts, shares within status, bar order."""
    return _distribution(prep, "gender")


def race_distribution(prep: DataFrame) -> DataFrame:
    """Race groups of posted and not-made requests: counts, shares within status, bar order."""
    return _distribution(prep, "race")


def rate_statements(prep: DataFrame, keywords: Sequence[str] = rules.DV_KEYWORDS) -> DataFrame:
    """The three rate sentences as text parts, computed in one pass over the table.

    statement, n, n_base, rate_text (`20.0%`, `3.33%`) and amount_text (`$12,345`;
    null for the domestic-violence share and when any summed amount is missing).
    """
    dv_hit = P.closed() & rules.any_keyword_match(keywords=keywords)
    fta_hit = P.fta()
    ff_hit = P.forfeit()
    amt = F.col(AMOUNT)

    def total(hit):
        return F.when(
            F.count_if(hit & amt.isNull()) == 0,
            F.coalesce(F.sum(F.when(hit, amt)), F.lit(0)).cast("decimal(28,2)"),
        )

    one = prep.agg(
        F.count_if(dv_hit).alias("dv_n"),
        F.count_if(P.closed()).alias("closed_n"),
        F.count_if(fta_hit).alias("fta_n"),
        F.count_if(P.posted()).alias("posted_n"),
        F.count_if(ff_hit).alias("ff_n"),
        total(fta_hit).alias("fta_total"),
        total(ff_hit).alias("ff_total"),
    )
    rows = F.array(
        F.struct(F.lit("dv").alias("statement"), F.col("dv_n").alias("n"), F.col("closed_n").alias("n_base"),
                 F.lit(None).cast("decimal(28,2)").alias("total")),
        F.struct(F.lit("fta").alias("statement"), F.col("fta_n").alias("n"), F.col("posted_n").alias("n_base"),
                 F.col("fta_total").alias("total")),
        F.struct(F.lit("forfeit").alias("statement"), F.col("ff_n").alias("n"), F.col("closed_n").alias("n_base"),
                 F.col("ff_total").alias("total")),
    )
    long = one.select(F.inline(rows))
    return long.select(
        "statement",
        "n",
        "n_base",
        shortest_percent(round_exact(percent("n", "n_base"), 2)).alias("rate_text"),
        format_currency("total").alias("amount_text"),
    )


REPORTS = {
    "request_summary": request_summary,
    "bail_status_summary": bail_status_summary,
    "outcome_summary": outcome_summary,
    "charge_type_all": charge_type_all,
    "charge_type_closed": charge_type_closed,
    "dv_rate": dv_rate,
    "dv_dispositions": dv_dispositions,
    "fta_rate": fta_rate,
    "fta_roster": fta_roster,
    "forfeit_rate": forfeit_rate,
    "forfeit_roster": forfeit_roster,
    "age_density": age_density,
    "age_stats": age_stats,
    "gender_distribution": gender_distribution,
    "race_distribution": race_distribution,
}


def cohort_sizes(prep: DataFrame) -> DataFrame:
    """Row counts of the eight named cohorts, in one pass; empty cohorts show n = 0."""
    cohorts = {
        "posted": P.posted(),
        "not_posted": P.not_posted(),
        "posted_open": P.posted_open(),
        "posted_closed": P.posted_closed(),
        "closed": P.closed(),
        "fta": P.fta(),
        "forfeit": P.forfeit(),
        "over_15": P.over_age(15),
    }
    counts = prep.agg(*[F.count_if(pred).alias(name) for name, pred in cohorts.items()])
    pairs = F.array(*[F.struct(F.lit(name).alias("cohort"), F.col(name).alias("n")) for name in cohorts])
    return counts.select(F.inline(pairs))
