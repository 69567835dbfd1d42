"""Data-quality and breakdown jobs over the export.

Everything here is a projection or a grouped aggregation with partial aggregates
before the shuffle, so a facility holding a large share of rows (or one record id
repeated many times) is combined map-side instead of landing on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions import rules
from casework.functions.cleaning import (
    amount_is_bad,
    date_is_bad,
    facility_key,
    month_start,
    null_if_token,
    parse_amount,
    parse_created_at,
    parse_us_date,
)
from casework.functions.formatting import percent
from casework.operators.aggregates import money_sum
from casework.operators.shares import share_within_group
from casework.plans import prepare as P
from casework.schema import AMOUNT_COLUMNS, slot_columns

# Category columns profiled by `value_frequencies`.
PROFILED_COLUMNS = [
    "race",
    "gender",
    "request_status",
    "bail_status",
    "case1_charge_type",
    "case2_charge_type",
    "case3_charge_type",
    "case4_charge_type",
    "case1_bail_disposition",
    "facility",
    "attorney_name",
    "employment_status",
    "homelessness",
    "case1_case_disposition",
    "case1_bail_refunded",
    "case1_disposition",
]


def _long_form(df: DataFrame, columns: list[str], id_cols: list[str], values) -> DataFrame:
    """One row per input row and listed column: (*id_cols, column_name, value)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), values(c).alias("value")) for c in columns])
    return df.select(*id_cols, F.inline(pairs))


def value_frequencies(raw: DataFrame, columns: list[str] = PROFILED_COLUMNS) -> DataFrame:
    """Rows per raw value (null being one value) of each profiled category column."""
    long = _long_form(raw, columns, [], null_if_token)
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def export_quarantine(raw: DataFrame) -> DataFrame:
    """Every present amount or birth-date cell that does not parse: (document_id, column_name, value)."""
    checked = AMOUNT_COLUMNS + ["date_of_birth"]
    flags = F.array(
        *[
            F.when(
                date_is_bad(c) if c == "date_of_birth" else amount_is_bad(c),
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
            )
            for c in checked
        ]
    )
    bad = F.filter(flags, lambda x: x.isNotNull())
    return (
        raw.select(null_if_token("document_id").alias("document_id"), bad.alias("bad"))
        .filter(F.size("bad") > 0)
        .select("document_id", F.inline("bad"))
    )


def money_reconciliation(raw: DataFrame) -> DataFrame:
    """Rows whose parsed total bail amount differs from the sum of their slot bail amounts."""
    total = parse_amount(null_if_token("total_bail_amount"))
    summed = P.slot_sum([parse_amount(null_if_token(c)) for c in slot_columns("bail_amount")])
    return (
        raw.select(
            null_if_token("document_id").alias("document_id"),
            total.alias("total_amount"),
            summed.alias("bail_amount_summed"),
        )
        .filter(F.col("total_amount").isNotNull() & (F.col("total_amount") != F.col("bail_amount_summed")))
        .withColumn("difference", (F.col("total_amount") - F.col("bail_amount_summed")).cast("decimal(22,2)"))
    )


def duplicate_requests(raw: DataFrame) -> DataFrame:
    """Record ids on two or more rows: n_rows and n_versions (distinct rows over every column, null equal to null).

    Rows are reduced to (id, SHA-256 of the whole row as JSON) before the shuffle, so
    the heavy text columns never cross the network and a hot id is combined map-side.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in raw.columns])), 256)
    per_version = raw.select("document_id", digest.alias("row_digest")).groupBy("document_id", "row_digest").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_version.groupBy("document_id")
        .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .filter(F.col("n_rows") >= 2)
    )


def facility_name_variants(raw: DataFrame) -> DataFrame:
    """Facility keys (trimmed, spaces collapsed, lower-cased) that two or more distinct raw spellings share."""
    fac = null_if_token("facility")
    per_spelling = (
        raw.select(fac.alias("facility"))
        .filter(F.col("facility").isNotNull())
        .groupBy("facility")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("facility_key", facility_key("facility"))
    )
    return (
        per_spelling.groupBy("facility_key")
        .agg(F.array_sort(F.collect_list("facility")).alias("variants"), F.sum("n").cast("bigint").alias("n"))
        .filter(F.size("variants") >= 2)
    )


def money_flow_by_bail_status(prep: DataFrame) -> DataFrame:
    """Posted requests per merged bail status: bail posted, amount returned and what is still out."""
    return (
        prep.filter(P.posted() & F.col("bail_status").isNotNull())
        .groupBy("bail_status")
        .agg(
            F.count(F.lit(1)).alias("n"),
            money_sum("bail_amount_posted_summed").alias("bail_posted"),
            money_sum("amount_returned_summed").alias("amount_returned"),
        )
        .withColumn("outstanding", (F.col("bail_posted") - F.col("amount_returned")).cast("decimal(29,2)"))
    )


def fta_rate_by_facility(prep: DataFrame) -> DataFrame:
    """Failure-to-appear rate among posted requests per raw facility name."""
    return (
        prep.filter(P.posted() & F.col("facility").isNotNull())
        .groupBy("facility")
        .agg(F.count(F.lit(1)).alias("n_base"), F.count_if(F.col("bail_status") == rules.FTA).alias("n"))
        .withColumn("pct", percent("n", "n_base"))
    )


def fta_rate_by_race(prep: DataFrame) -> DataFrame:
    """Failure-to-appear rate among posted requests per grouped race."""
    return (
        prep.filter(P.posted())
        .groupBy("race")
        .agg(F.count(F.lit(1)).alias("n_base"), F.count_if(F.col("bail_status") == rules.FTA).alias("n"))
        .withColumn("pct", percent("n", "n_base"))
    )


def request_summary_by_facility(prep: DataFrame) -> DataFrame:
    """Requests and bail money per raw facility and merged request status."""
    return (
        prep.filter(F.col("facility").isNotNull() & F.col("request_status").isNotNull())
        .groupBy("facility", "request_status")
        .agg(F.count(F.lit(1)).alias("n"), money_sum("total_bail_amount").alias("total_amount"))
    )


def monthly_requests(prep: DataFrame) -> DataFrame:
    """Requests and amounts per month of creation and bail request status."""
    month = month_start(parse_created_at("created_at"))
    return (
        prep.withColumn("month", month)
        .filter(F.col("month").isNotNull() & F.col("bail_request_status").isNotNull())
        .groupBy("month", "bail_request_status")
        .agg(F.count(F.lit(1)).alias("n"), money_sum("total_bail_amount").alias("total_amount"))
    )


def open_cases_roster(raw: DataFrame) -> DataFrame:
    """Posted requests whose case is open (bail posted or failure to appear), with the next court date."""
    # Raw-text predicates (tokens never equal these values), so the filter reaches the scan.
    keep = F.col("request_status").isin(*rules.POSTED_REQUEST_STATUSES) & F.col("bail_status").isin(
        *rules.OPEN_BAIL_STATUSES
    )
    bs = null_if_token("bail_status")
    return raw.filter(keep).select(
        null_if_token("document_id").alias("document_id"),
        null_if_token("first_name").alias("first_name"),
        null_if_token("last_name").alias("last_name"),
        bs.alias("bail_status"),
        parse_amount(null_if_token("total_bail_amount")).alias("total_bail_amount"),
        null_if_token("facility").alias("facility"),
        null_if_token("attorney_name").alias("attorney_name"),
        parse_us_date(null_if_token("next_court_date")).alias("next_court_date"),
        null_if_token("case1_case_number").alias("case1_case_number"),
    )


def _outcome_breakdown(prep: DataFrame, group: str, alias: str) -> DataFrame:
    agg = (
        prep.filter(P.closed() & F.col(group).isNotNull())
        .groupBy(F.col(group).alias(alias), "outcome")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return share_within_group(agg, alias, "n", "pct")


def outcome_by_charge_type(prep: DataFrame) -> DataFrame:
    """Success outcome of closed cases by highest charge type, with shares within each charge type."""
    return _outcome_breakdown(prep, "highest_offense", "charge_type")


def outcome_by_race(prep: DataFrame) -> DataFrame:
    """Success outcome of closed cases by grouped race, with shares within each race."""
    return _outcome_breakdown(prep, "race", "race")
