"""The bail fund's classification rules and cohorts, as Spark column expressions.

Every rule compares text exactly: no trimming and no case folding, so `male`
or `White ` fall into the catch-all group. The vocabularies are data, held in the
dicts and lists below, and `recode` turns one into a `CASE WHEN` expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.schema import CHARGE_TEXT_COLUMNS, CHARGE_TYPE_COLUMNS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_KEEP = object()


def recode(c: Column | str, groups: Mapping[str, Sequence[str]], default: object = _KEEP) -> Column:
    """Map each listed raw value to its group label.

    `default` is the label for every other value, null included; leave it out to
    keep other values (and null) unchanged, or pass None to give them null.
    """
    c = _col(c)
    expr = None
    for label, values in groups.items():
        cond = c.isin(*values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if default is _KEEP:
        return expr.otherwise(c)
    if default is None:
        return expr
    return expr.otherwise(F.lit(default))


# Gender groups shown in the demographic charts; everything else is Unknown/Other.
GENDER_GROUPS = {"Male": ["Cis Man", "Male"], "Female": ["Cis Woman", "Female"]}
# Race groups shown in the demographic charts; everything else is Unknown/Other.
RACE_GROUPS = {"Black": ["Black"], "White": ["White"], "Hispanic/Latinx": ["Hispanic/Latinx"]}
UNKNOWN_OTHER = "Unknown/Other"

# Bail statuses merged for reporting.
BAIL_STATUS_MERGES = {"Returned": ["Partial Return"]}
# Request statuses merged for reporting.
REQUEST_STATUS_MERGES = {"New or In Process": ["New", "In Process"]}
# Request statuses whose bail counts as posted (bail_request_status 'Completed').
BAIL_REQUEST_STATUS_GROUPS = {"Completed": ["New or In Process"]}

# Merged bail statuses of a posted request whose case is closed or still open.
CASE_STATUS_GROUPS = {
    "Closed": ["Returned", "Eligible for Return", "Final Forfeit"],
    "Open": ["Posted", "FTA"],
}
# Slot-1 bail dispositions that make a closed case unsuccessful; Abated By Death keeps its own label.
OUTCOME_GROUPS = {
    "Unsuccessful": ["Bond Surrendered", "Bond Relieved", "Bond Revoked", "Capias Served", "Final Forfeit"],
    "Abated By Death": ["Abated By Death"],
}
SUCCESSFUL = "Successful"
# Slot-1 bail dispositions grouped for the outcome tables.
DISPOSITION_GROUPS = {
    "Guilty": ["Guilty of Lesser"],
    "Dismissed": ["Judgement Deferred", "No True Bill", "Not Guilty, Trial"],
    "Bond Surrendered": ["Bond Surrendered", "Bond Relieved", "Bond Revoked"],
}
# Charge types that make a request a felony case.
FELONY_CHARGE_TYPES = ["Felony", "Felony & Misdemeanor"]
# Case-insensitive substrings of the charge text that suggest domestic violence.
DV_KEYWORDS = ["dom", "dv"]

# Raw request statuses of the posted cohort, and of the cohort whose bail was not made.
POSTED_REQUEST_STATUSES = ["Completed", "New", "In Process"]
NOT_POSTED_REQUEST_STATUS = "Bail Not Made"
# Raw bail statuses of a closed case and of an open one (before merging Partial Return).
CLOSED_BAIL_STATUSES = ["Returned", "Partial Return", "Eligible for Return", "Final Forfeit"]
OPEN_BAIL_STATUSES = ["Posted", "FTA"]
FTA = "FTA"
FINAL_FORFEIT = "Final Forfeit"
COMPLETED = "Completed"


def gender_bucket(c: Column | str = "gender") -> Column:
    """'Male' or 'Female' for the listed values; anything else, null included, 'Unknown/Other'."""
    return recode(c, GENDER_GROUPS, UNKNOWN_OTHER)


def race_bucket(c: Column | str = "race") -> Column:
    """'Black', 'White' or 'Hispanic/Latinx' kept; anything else, null included, 'Unknown/Other'."""
    return recode(c, RACE_GROUPS, UNKNOWN_OTHER)


def bail_status_merge(c: Column | str = "bail_status") -> Column:
    return recode(c, BAIL_STATUS_MERGES)


def request_status_merge(c: Column | str = "request_status") -> Column:
    return recode(c, REQUEST_STATUS_MERGES)


def bail_request_status(merged_request_status: Column | str) -> Column:
    """From the merged request status: 'Completed' for 'New or In Process', else unchanged."""
    return recode(merged_request_status, BAIL_REQUEST_STATUS_GROUPS)


def bail_request_status_of_raw(request_status: Column | str) -> Column:
    """From the raw request status: 'Completed' for 'Completed', 'New' or 'In Process' (bail posted), else unchanged."""
    return recode(request_status, {COMPLETED: POSTED_REQUEST_STATUSES})


def case_status(merged_bail_status: Column | str) -> Column:
    """'Closed' or 'Open' from the merged bail status; null for anything else."""
    return recode(merged_bail_status, CASE_STATUS_GROUPS, None)


def case_outcome(disposition: Column | str = "case1_bail_disposition") -> Column:
    """Success outcome of a bail disposition; unknown and null count as 'Successful'."""
    return recode(disposition, OUTCOME_GROUPS, SUCCESSFUL)


def disposition_group(disposition: Column | str = "case1_bail_disposition") -> Column:
    return recode(disposition, DISPOSITION_GROUPS)


def highest_offense(cols: Sequence[Column | str] = CHARGE_TYPE_COLUMNS) -> Column:
    """'Felony' if any slot is a felony type; otherwise slot 1's charge type, null included."""
    cols = [_col(c) for c in cols]
    any_felony = F.lit(False)
    for c in cols:
        any_felony = any_felony | F.coalesce(c.isin(*FELONY_CHARGE_TYPES), F.lit(False))
    return F.when(any_felony, F.lit("Felony")).otherwise(cols[0])


def keyword_match(c: Column | str, keywords: Sequence[str] = DV_KEYWORDS) -> Column:
    """True if the text contains any keyword as a substring, ignoring case; null text is False."""
    lowered = F.lower(_col(c))
    hit = F.lit(False)
    for k in keywords:
        hit = hit | F.coalesce(F.contains(lowered, F.lit(k.lower())), F.lit(False))
    return hit


def any_keyword_match(cols: Sequence[str] = CHARGE_TEXT_COLUMNS, keywords: Sequence[str] = DV_KEYWORDS) -> Column:
    hit = F.lit(False)
    for c in cols:
        hit = hit | keyword_match(c, keywords)
    return hit
