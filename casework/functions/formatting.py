"""Rounding and display-text expressions for report values.

Two rounding rules appear in the reports:

* table shares and mean ages round half to even *after scaling*
  (`rint(x * 10) / 10`), the way array libraries round;
* rates round half to even on the double's exact binary value, the way
  Python's `round(x, 2)` does. `format_number` rounds that way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_scaled(c: Column | str, decimals: int) -> Column:
    """Round half to even on `c * 10**decimals` (array-library rounding)."""
    scale = float(10**decimals)
    return F.rint(_col(c).cast("double") * scale) / scale


def round_exact(c: Column | str, decimals: int) -> Column:
    """Round half to even on the exact binary value of a double (like Python's round).

    Valid for values below 1000, which need no thousands separator; rates are at most 100.
    """
    return F.format_number(_col(c).cast("double"), decimals).cast("double")


def percent(n: Column | str, base: Column | str) -> Column:
    """n × 100 / base as a double; null when base is 0 or null."""
    return F.try_divide(_col(n).cast("double") * 100.0, _col(base).cast("double"))


def format_currency(c: Column | str) -> Column:
    """`$` and whole dollars with thousands separators, ties to even: `$4,234`, `$-1,234`. Null stays null."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 0))


def format_percent(c: Column | str, decimals: int = 1) -> Column:
    """A rounded share as fixed-point text with `%`: `61.5%`, `8.0%`."""
    return F.concat(F.format_number(_col(c).cast("double"), decimals), F.lit("%"))


def shortest_percent(c: Column | str) -> Column:
    """A rounded rate in its shortest decimal form with at least one decimal, then `%`: `20.0%`, `3.33%`."""
    return F.concat(_col(c).cast("double").cast("string"), F.lit("%"))
