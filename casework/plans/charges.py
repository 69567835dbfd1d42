"""The single charges behind the free-text charge fields, and case numbers that several requests share."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions import rules
from casework.functions.cleaning import name_key, null_if_token, parse_us_date
from casework.functions.formatting import percent
from casework.plans.current import POSTED
from casework.plans.prepare import raw_closed
from casework.schema import CHARGE_TEXT_COLUMNS
from casework.session import materialize

# What separates charges in one field. A comma inside an amount has no space after it.
CHARGE_SEPARATORS = "; |, |\n"


def single_charges() -> Column:
    """The charges of all slots, lower-cased; repeats and empty ones included."""
    text = F.concat_ws("\n", *[null_if_token(c) for c in CHARGE_TEXT_COLUMNS])
    return F.transform(F.split(text, CHARGE_SEPARATORS), lambda c: F.lower(F.btrim(c, F.lit(" \t\r\n"))))


def charge_catalogue(raw: DataFrame) -> DataFrame:
    """Each distinct charge, lower-cased → charge, n_requests naming it, n_closed of them with a
    closed posted case, is_dv (caught by the domestic-violence keywords)."""
    rows = raw.select(F.coalesce(raw_closed(), F.lit(False)).alias("closed"), F.explode(F.array_distinct(single_charges())).alias("charge"))
    counts = rows.filter("charge != ''").groupBy("charge").agg(F.count(F.lit(1)).alias("n_requests"), F.count_if("closed").alias("n_closed"))
    return counts.withColumn("is_dv", rules.keyword_match("charge"))


def shared_case_numbers(raw: DataFrame) -> DataFrame:
    """Case numbers on two or more requests → case1_case_number, n_documents, n_people (distinct
    name and birth date, rows lacking a part left out), n_posted requests."""
    first, last = name_key(null_if_token("first_name")), name_key(null_if_token("last_name"))
    born = parse_us_date(null_if_token("date_of_birth"))
    person = F.when(first.isNotNull() & last.isNotNull() & born.isNotNull(), F.struct(first.alias("first"), last.alias("last"), born.alias("born")))
    rows = raw.select(
        null_if_token("case1_case_number").alias("case1_case_number"),
        "document_id",
        person.alias("person"),
        F.when(F.col("request_status").isin(*POSTED), F.col("document_id")).alias("posted"),
    )
    found = rows.filter("case1_case_number IS NOT NULL").groupBy("case1_case_number").agg(
        F.count_distinct("document_id").alias("n_documents"), F.count_distinct("person").alias("n_people"), F.count_distinct("posted").alias("n_posted")
    )
    return found.filter("n_documents >= 2")


def charge_combinations(raw: DataFrame, min_share: float = 0.002, min_rows: int = 20) -> DataFrame:
    """Sets of two or more charges that often stand on one request → charges, size, n, pct, lift.

    A set is listed if it is on at least `min_rows` rows and `min_share` of those with any charge; `lift` is
    how much more often it occurs than if its charges came independently. Sets of all sizes are
    found by FP-growth, which spreads the search over the charges and never lists rare sets.
    """
    rows = materialize(raw.select(F.filter(F.array_distinct(single_charges()), lambda c: c != "").alias("items")).filter("size(items) > 0"), "charges")
    total = rows.count()
    needed = max(min_rows, math.ceil(Fraction(str(min_share)) * total), 1)
    if needed > total:
        return rows.sparkSession.createDataFrame([], "charges string, size int, n bigint, pct double, lift double")
    # Half a row less, so that no rounding of the share moves the limit.
    found = materialize(FPGrowth(minSupport=(needed - 0.5) / total, itemsCol="items").fit(rows).freqItemsets, "charge-sets")
    sets = found.filter("size(items) > 1").select(F.array_sort("items").alias("items"), F.col("freq").alias("n"))
    # Single charges this frequent are few: each is on a fixed share of the rows.
    single = found.filter("size(items) = 1").select(F.col("items")[0].alias("charge"), (F.col("freq") / total).alias("share"))
    chance = sets.select("items", F.explode("items").alias("charge")).join(single, "charge").groupBy("items").agg(F.product("share").alias("chance"))
    share = F.col("n") / F.lit(total)
    return sets.join(chance, "items").select(F.array_join("items", "; ").alias("charges"), F.size("items").alias("size"), "n", percent("n", F.lit(total)).alias("pct"), (share / F.col("chance")).alias("lift"))
