"""Per-row views of the export: typed columns, labels, slot sums and keyword matches.

All of these are single projections (plus a filter for the keyword matches), so
they run as one narrow stage with no shuffle at any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions import rules
from casework.functions.cleaning import age_years, null_if_token, parse_us_date
from casework.plans.prepare import slot_sum_columns
from casework.schema import CHARGE_TEXT_COLUMNS, slot_columns
from casework.sources.export import check_columns


def request_labels(raw: DataFrame) -> DataFrame:
    """Merged request and bail statuses, bail request status and case status per row."""
    rs = rules.request_status_merge(null_if_token("request_status"))
    bs = rules.bail_status_merge(null_if_token("bail_status"))
    return raw.select(
        null_if_token("document_id").alias("document_id"),
        rs.alias("request_status"),
        bs.alias("bail_status"),
        rules.bail_request_status(rs).alias("bail_request_status"),
        rules.case_status(bs).alias("case_status"),
    )


def demographic_labels(raw: DataFrame, as_of=None) -> DataFrame:
    """Age at `as_of` and the grouped gender and race per row."""
    return raw.select(
        null_if_token("document_id").alias("document_id"),
        age_years(parse_us_date(null_if_token("date_of_birth")), as_of).alias("age"),
        rules.gender_bucket(null_if_token("gender")).alias("gender"),
        rules.race_bucket(null_if_token("race")).alias("race"),
    )


def outcome_labels(raw: DataFrame) -> DataFrame:
    """Success outcome and grouped disposition of slot 1's bail disposition per row."""
    d = null_if_token("case1_bail_disposition")
    return raw.select(
        null_if_token("document_id").alias("document_id"),
        rules.case_outcome(d).alias("outcome"),
        rules.disposition_group(d).alias("disposition"),
    )


def highest_offense(raw: DataFrame) -> DataFrame:
    """The highest charge type across the four slots per row."""
    cols = [null_if_token(c) for c in slot_columns("charge_type")]
    return raw.select(null_if_token("document_id").alias("document_id"), rules.highest_offense(cols).alias("highest_offense"))


def slot_sums(raw: DataFrame) -> DataFrame:
    """Bail, initial bail, posted and returned amounts summed over the four slots per row."""
    check_columns(raw)
    return raw.select(null_if_token("document_id").alias("document_id"), *slot_sum_columns())


def dv_matches(raw: DataFrame, keywords: Sequence[str] = rules.DV_KEYWORDS) -> DataFrame:
    """Rows whose charge text in any slot contains a keyword, with the matching slot numbers ascending."""
    flags = [
        F.when(rules.keyword_match(null_if_token(c), keywords), F.lit(n))
        for n, c in enumerate(CHARGE_TEXT_COLUMNS, start=1)
    ]
    slots = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return raw.select(null_if_token("document_id").alias("document_id"), slots.alias("matched_slots")).filter(F.size("matched_slots") > 0)
