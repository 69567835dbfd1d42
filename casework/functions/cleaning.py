"""Column expressions that clean and type raw export text.

All of these are native Spark expressions, so they stay inside whole-stage codegen
and are evaluated column-wise on the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.schema import AMOUNT_PATTERN, CREATED_AT_FORMAT, MONEY_TYPE, NULL_TOKENS, US_DATE_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str) -> Column:
    """The cell text, or null when it equals one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def parse_amount(c: Column | str, strict: bool = False) -> Column:
    """Money text -> decimal(18,2).

    The text, trimmed of spaces, must be a plain decimal number (optional minus,
    digits, optional point with one or two digits). Anything else, such as `$1,000`,
    gives null; with `strict=True` it stops the job instead, naming the bad text.
    Null stays null (clean missing-value tokens first with `null_if_token`).
    """
    t = F.trim(_col(c))
    parsed = F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(MONEY_TYPE))
    if strict:
        bad = F.raise_error(F.concat(F.lit("amount is not a plain decimal number: "), _col(c)))
        return F.when(_col(c).isNull(), F.lit(None).cast(MONEY_TYPE)).when(parsed.isNull(), bad.cast(MONEY_TYPE)).otherwise(parsed)
    return parsed


def amount_is_bad(c: Column | str) -> Column:
    """True for a present, non-token cell that `parse_amount` cannot read."""
    c = _col(c)
    return null_if_token(c).isNotNull() & parse_amount(c).isNull()


def parse_us_date(c: Column | str, strict: bool = False) -> Column:
    """`M/d/yyyy` text (zero padding optional) -> date.

    Impossible calendar dates (`2/30/1990`) and other forms (`1/5/90`,
    `1990-04-12`) give null. With `strict=True` they raise instead, so one bad
    cell stops the job.
    """
    c = _col(c)
    parsed = F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))
    if strict:
        bad = F.raise_error(F.concat(F.lit("birth date is not a real M/d/yyyy date: "), c))
        return (
            F.when(c.isNull() | c.isin(*NULL_TOKENS), F.lit(None).cast("date"))
            .when(parsed.isNull(), bad.cast("date"))
            .otherwise(parsed)
        )
    return parsed


def date_is_bad(c: Column | str) -> Column:
    """True for a present, non-token cell that `parse_us_date` cannot read."""
    c = _col(c)
    return null_if_token(c).isNotNull() & parse_us_date(c).isNull()


def as_date(as_of: str | _dt.date | Column | None) -> Column:
    """A date literal, a date column, or today's date when `as_of` is None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)


def age_years(born: Column | str, as_of: str | _dt.date | Column | None = None) -> Column:
    """Whole years from `born` to `as_of`: the year difference, one less if the
    birthday is still to come in `as_of`'s year. Negative for future birth dates."""
    b = _col(born)
    a = as_date(as_of)
    before_birthday = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def parse_created_at(c: Column | str) -> Column:
    """`M/d/yyyy h:mm:ss AM|PM` creation text -> timestamp, null when it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(CREATED_AT_FORMAT))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(_col(ts), "month")


def name_key(c: Column | str) -> Column:
    """A name part for matching people: trimmed of spaces and lower-cased."""
    return F.lower(F.trim(_col(c)))


def client_name_key(c: Column | str) -> Column:
    """`Last, First` and `First Last` to one key: lower-cased, commas removed,
    split on white space and the words sorted, joined by one space. Null when no word remains."""
    words = F.filter(
        F.split(F.regexp_replace(F.lower(_col(c)), ",", ""), r"(?U)\s+"),
        lambda w: w != "",
    )
    return F.when(F.size(words) > 0, F.array_join(F.array_sort(words), " "))


def facility_key(c: Column | str) -> Column:
    """Facility name key: trimmed, inner white-space runs reduced to one space, lower-cased."""
    collapsed = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))
