"""The prepared request table shared by every report, and the cohorts cut from it.

`prepare` is one projection over the export (no shuffle): the working columns
typed, age, slot sums and every classification label. Reports filter it with the
cohort predicates below; Spark prunes the columns each report does not use.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions import rules
from casework.functions.cleaning import age_years, null_if_token, parse_amount, parse_us_date
from casework.schema import (
    AMOUNT_COLUMNS,
    REQUIRED_COLUMNS,
    SLOT_MONEY_MEASURES,
    slot_columns,
)
from casework.sources.export import check_columns

# Money columns of slots 2-4 are only needed for the slot sums, so they are not kept.
_DROPPED = {f"case{n}_{m}" for n in (2, 3, 4) for m in SLOT_MONEY_MEASURES.values()}
WORKING_COLUMNS: list[str] = [c for c in REQUIRED_COLUMNS if c not in _DROPPED]

LABEL_COLUMNS = ["bail_request_status", "case_status", "outcome", "disposition", "highest_offense"]

ROSTER_COLUMNS = [
    "document_id",
    "first_name",
    "last_name",
    "age",
    "gender",
    "race",
    "request_status",
    "bail_status",
    "total_bail_amount",
    "arrest_date",
    "case1_case_number",
    "case1_charges",
    "case1_charge_type",
]


def slot_sum(df_cols: list[Column]) -> Column:
    """Row-wise sum of slot amounts with null counted as 0; never null."""
    total = None
    for c in df_cols:
        term = F.coalesce(c, F.lit(0).cast("decimal(18,2)"))
        total = term if total is None else total + term
    return total.cast("decimal(21,2)")


def _slot_sum_of(measure: str, strict: bool = False) -> Column:
    return slot_sum([parse_amount(null_if_token(c), strict=strict) for c in slot_columns(measure)])


def slot_sum_columns(strict: bool = False) -> list[Column]:
    """The four slot sums over cleaned, parsed slot amounts."""
    return [_slot_sum_of(m, strict).alias(f"{m}_summed") for m in SLOT_MONEY_MEASURES]


def working_projection(df: DataFrame) -> DataFrame:
    """The 40 working columns of a typed export; fails naming every missing column."""
    check_columns(df, WORKING_COLUMNS)
    return df.select(*WORKING_COLUMNS)


def roster_projection(df: DataFrame) -> DataFrame:
    """The 13 roster columns of the prepared table: identity, demographics, statuses, amount and first case."""
    return df.select(*ROSTER_COLUMNS)


def _working_column(name: str, strict: bool) -> Column:
    cleaned = null_if_token(name)
    if name in AMOUNT_COLUMNS:
        return parse_amount(cleaned, strict=strict)
    return parse_us_date(cleaned, strict=strict) if name == "date_of_birth" else cleaned


def prepare(raw: DataFrame, as_of=None, strict: bool = False, columns: list[str] | None = None) -> DataFrame:
    """The prepared request table.

    Columns: the 40 working columns (amounts decimal, birth date a date, other text
    with missing-value tokens as null; gender and race replaced by their groups,
    request and bail status merged), `age` at `as_of`, the four slot sums, and the
    labels bail_request_status, case_status, outcome, disposition, highest_offense.
    One row per export row; nothing is deduplicated.

    With `columns`, only those are built: Spark would drop the others anyway, but planning
    them takes longer than many reports do.
    """
    check_columns(raw)
    clean = null_if_token
    build: dict[str, Callable[[], Column]] = {c: partial(_working_column, c, strict) for c in WORKING_COLUMNS}
    build |= {
        "gender": lambda: rules.gender_bucket(clean("gender")),
        "race": lambda: rules.race_bucket(clean("race")),
        "request_status": lambda: rules.request_status_merge(clean("request_status")),
        "bail_status": lambda: rules.bail_status_merge(clean("bail_status")),
        "age": lambda: age_years(_working_column("date_of_birth", strict), as_of),
    }
    build |= {f"{m}_summed": partial(_slot_sum_of, m, strict) for m in SLOT_MONEY_MEASURES}
    build |= {
        "bail_request_status": lambda: rules.bail_request_status_of_raw(clean("request_status")),
        "case_status": lambda: rules.case_status(rules.bail_status_merge(clean("bail_status"))),
        "outcome": lambda: rules.case_outcome(clean("case1_bail_disposition")),
        "disposition": lambda: rules.disposition_group(clean("case1_bail_disposition")),
        "highest_offense": lambda: rules.highest_offense([clean(c) for c in slot_columns("charge_type")]),
    }
    return raw.select(*[build[c]().alias(c) for c in (build if columns is None else columns)])


# Cohorts of the prepared table.


def posted() -> Column:
    """Bail posted: request completed, new or in process."""
    return F.col("bail_request_status") == rules.COMPLETED


def not_posted() -> Column:
    return F.col("bail_request_status") == rules.NOT_POSTED_REQUEST_STATUS


def posted_open() -> Column:
    return posted() & (F.col("case_status") == "Open")


def posted_closed() -> Column:
    return posted() & (F.col("case_status") == "Closed")


def closed() -> Column:
    """Closed case of a completed request. Narrower than `posted_closed`, which admits new and in-process requests.

    The bail_request_status term is implied by the others; it lets a prepared table
    stored in folders per bail_request_status skip the other folders.
    """
    return (
        (F.col("bail_request_status") == rules.COMPLETED)
        & (F.col("request_status") == rules.COMPLETED)
        & (F.col("case_status") == "Closed")
    )


def fta() -> Column:
    return posted() & (F.col("bail_status") == rules.FTA)


def forfeit() -> Column:
    return closed() & (F.col("bail_status") == rules.FINAL_FORFEIT)


def over_age(above: int = 15) -> Column:
    return F.coalesce(F.col("age") > above, F.lit(False))


def demographic_cohorts() -> Column:
    """The two cohorts the demographic charts compare: posted and bail not made."""
    return F.col("bail_request_status").isin(rules.COMPLETED, rules.NOT_POSTED_REQUEST_STATUS)


def cohort(df: DataFrame, predicate: Column) -> DataFrame:
    return df.filter(predicate)


def cohort_posted(df: DataFrame) -> DataFrame:
    return df.filter(posted())


def cohort_not_posted(df: DataFrame) -> DataFrame:
    return df.filter(not_posted())


def cohort_posted_open(df: DataFrame) -> DataFrame:
    return df.filter(posted_open())


def cohort_posted_closed(df: DataFrame) -> DataFrame:
    return df.filter(posted_closed())


def cohort_closed(df: DataFrame) -> DataFrame:
    return df.filter(closed())


def cohort_fta(df: DataFrame) -> DataFrame:
    return df.filter(fta())


def cohort_forfeit(df: DataFrame) -> DataFrame:
    return df.filter(forfeit())


def cohort_age(df: DataFrame, above: int = 15, statuses: list[str] | None = None) -> DataFrame:
    """Rows with age strictly above `above` (null ages drop), optionally only the given bail request statuses."""
    pred = over_age(above)
    if statuses is not None:
        pred = pred & F.col("bail_request_status").isin(*statuses)
    return df.filter(pred)


# The same cohorts over the raw export text. Missing-value tokens never equal a
# vocabulary value, so these hold on the unclean columns and Spark pushes them into
# the Parquet scan. Filtering the export with one of them before `prepare` gives
# the same rows as filtering the prepared table with the matching cohort above.


def raw_posted() -> Column:
    return F.col("request_status").isin(*rules.POSTED_REQUEST_STATUSES)


def raw_closed() -> Column:
    return (F.col("request_status") == rules.COMPLETED) & F.col("bail_status").isin(*rules.CLOSED_BAIL_STATUSES)


def raw_fta() -> Column:
    return raw_posted() & (F.col("bail_status") == rules.FTA)


def raw_forfeit() -> Column:
    return (F.col("request_status") == rules.COMPLETED) & (F.col("bail_status") == rules.FINAL_FORFEIT)


def raw_demographic_cohorts() -> Column:
    return F.col("request_status").isin(*rules.POSTED_REQUEST_STATUSES, rules.NOT_POSTED_REQUEST_STATUS)
