"""Finding records of one person despite misspelt names or mistyped birth dates.

Two lists of people are compared by a probabilistic match (Fellegi and Sunter): every field of a pair is
equal, nearly equal or different, and each of these outcomes has a weight, the log ratio of how often
it occurs between records of one person and between those of two. How often it occurs between two
people follows from how common the values are; how often within one is learnt by expectation
maximisation from the pairs themselves, without any labels.

Only pairs that share most of their fields are compared, each found by one equi-join, so the work
grows with the number of people that have a name or birth date in common. Learning needs just the
count of each combination of outcomes, at most 27 rows.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.cleaning import name_key, null_if_token, parse_us_date
from casework.session import materialize

FIELDS = ["first_name", "last_name", "date_of_birth"]
EQUAL, NEAR, DIFFERENT = range(3)
OUTCOMES = ["equal", "near", "different"]
# Random pairs from which the share of nearly equal values between two people is taken, at least.
RANDOM_PAIRS = 200_000


def people(raw: DataFrame) -> DataFrame:
    """The distinct people of an export: trimmed, lower-cased names and birth date, none missing."""
    names = [name_key(null_if_token(c)).alias(c) for c in FIELDS[:2]]
    found = raw.select(*names, parse_us_date(null_if_token("date_of_birth")).alias("date_of_birth"))
    return found.filter("first_name != '' AND last_name != '' AND date_of_birth IS NOT NULL").distinct()


def _name_outcome(a: Column, b: Column) -> Column:
    """Nearly equal names differ by one letter or by two swapped ones."""
    letters = [F.array_sort(F.split(x, "")) for x in (a, b)]
    swapped = (F.levenshtein(a, b, 2) == 2) & (F.length(a) == F.length(b)) & (letters[0] == letters[1])
    return F.when(a == b, EQUAL).when((F.levenshtein(a, b, 1) == 1) | swapped, NEAR).otherwise(DIFFERENT)


def _date_outcome(a: Column, b: Column) -> Column:
    """Nearly equal dates differ by one digit or have day and month swapped."""
    swapped = (F.year(a) == F.year(b)) & (F.month(a) == F.dayofmonth(b)) & (F.dayofmonth(a) == F.month(b))
    digit = F.levenshtein(a.cast("string"), b.cast("string"), 1) == 1
    return F.when(a == b, EQUAL).when(swapped | digit, NEAR).otherwise(DIFFERENT)


def outcomes() -> list[Column]:
    """How each field compares between the records `a` and `b`."""
    compare = {"date_of_birth": _date_outcome}
    return [compare.get(f, _name_outcome)(F.col(f"a.{f}"), F.col(f"b.{f}")).alias(f) for f in FIELDS]


def candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of records with two equal fields, or equal names and part of the birth date → a, b and an
    outcome per field. No pair comes twice."""
    a, b = left.select(F.struct(*FIELDS).alias("a")), right.select(F.struct(*FIELDS).alias("b"))

    def same(*fields: str) -> Column:
        found = F.lit(True)
        for f in fields:
            found = found & (F.col(f"a.{f}") == F.col(f"b.{f}"))
        return found

    def same_part(part) -> Column:
        return part(F.col("a.date_of_birth")) == part(F.col("b.date_of_birth"))

    month_and_day = lambda d: F.date_format(d, "MM-dd")
    first, last, born = FIELDS
    pairs = (
        a.join(b, same(first, born))
        .unionByName(a.join(b, same(last, born)).filter(~same(first)))
        .unionByName(a.join(b, same(first, last) & same_part(F.year)).filter(~same(born)))
        .unionByName(a.join(b, same(first, last) & same_part(month_and_day)).filter(~same_part(F.year)))
    )
    return pairs.select("a", "b", *outcomes())


def chance_outcomes(left: DataFrame, right: DataFrame, n_left: int, n_right: int) -> dict[str, list[float]]:
    """How often each field is equal, near and different between a record of each list at random."""
    rounds = max(1, -(-RANDOM_PAIRS // max(1, n_left)))
    draws = F.explode(F.sequence(F.lit(1), F.lit(rounds)))
    picks = left.select(F.struct(*FIELDS).alias("a"), draws.alias("draw")).withColumn("slot", F.pmod(F.xxhash64("a", "draw"), F.lit(n_right)))
    slots = right.select(F.struct(*FIELDS).alias("b"), F.pmod(F.xxhash64(*FIELDS), F.lit(n_right)).alias("slot"))
    drawn = picks.join(slots, "slot").select(*outcomes())
    near = drawn.agg(F.count(F.lit(1)), *[F.count_if(F.col(f) == NEAR) for f in FIELDS]).first()
    found = {}
    for f, n_near in zip(FIELDS, near[1:]):
        counts = left.groupBy(f).agg(F.count(F.lit(1)).alias("n")).join(right.groupBy(f).agg(F.count(F.lit(1)).alias("m")), f)
        equal = (counts.agg(F.sum(F.col("n").cast("double") * F.col("m"))).first()[0] or 0.5) / (n_left * n_right)
        nearly = (n_near + 0.5) / (near[0] + 1)
        found[f] = [equal, nearly, max(1e-9, 1 - equal - nearly)]
    return found


def learn_matches(counts: dict[tuple[int, ...], int], n_pairs: int, chance: dict[str, list[float]], rounds: int = 200) -> tuple[float, dict[str, list[float]]]:
    """Expectation maximisation over the counts of compared pairs per combination of outcomes.

    Of `n_pairs` possible pairs, those not compared count as two people. Returns the share of pairs that
    are one person, and how often each field's outcomes occur among these.
    """
    share = 0.5 * sum(counts.values()) / n_pairs
    within = {f: [0.9, 0.08, 0.02] for f in FIELDS}
    for _ in range(rounds):
        expected = {c: n * match_probability(c, share, within, chance) for c, n in counts.items()}
        total = sum(expected.values())
        share = min(0.999, max(1e-15, total / n_pairs))
        for i, f in enumerate(FIELDS):
            within[f] = [(sum(e for c, e in expected.items() if c[i] == o) + 0.01) / (total + 0.03) for o in range(3)]
    return share, within


def match_probability(combination: tuple[int, ...], share: float, within: dict[str, list[float]], chance: dict[str, list[float]]) -> float:
    """How likely a pair with these outcomes is one person."""
    odds = share / (1 - share)
    for f, outcome in zip(FIELDS, combination):
        odds *= within[f][outcome] / chance[f][outcome]
    return odds / (1 + odds)


def match_people(left: DataFrame, right: DataFrame, output_dir: str, least: float = 0.5) -> DataFrame:
    """Records of two lists of distinct people that are judged the same human → the fields of the left
    record, those of the right one as `copy_...`, `probability` (at least `least`).

    A record matches one of the other list at most: each is the other's likeliest, ties going to the first
    in order. Writes the matches to `<output_dir>/matches`, the learnt weights to `match_weights`, and
    the likely matches within the left list to `likely_duplicates`, replacing earlier output.
    """
    out = output_dir.rstrip("/")
    spark = left.sparkSession
    left, right = materialize(left.select(*FIELDS), "left-people"), materialize(right.select(*FIELDS), "right-people")
    n_left, n_right = left.count(), right.count()
    pairs = materialize(candidate_pairs(left, right), "pairs")
    counts = {tuple(r[f] for f in FIELDS): r["count"] for r in pairs.groupBy(*FIELDS).count().collect()}
    if counts:
        chance = chance_outcomes(left, right, n_left, n_right)
        share, within = learn_matches(counts, n_left * n_right, chance)
    else:
        share, chance, within = 0.0, {}, {}
    weights = [(f, OUTCOMES[o], within[f][o], chance[f][o], math.log2(within[f][o] / chance[f][o])) for f in within for o in range(3)]
    weights = spark.createDataFrame(weights, "field string, outcome string, within_one_person double, between_two double, weight double")
    weights.coalesce(1).write.mode("overwrite").parquet(f"{out}/match_weights")

    # One probability for each combination of outcomes.
    likely = [(*c, match_probability(c, share, within, chance)) for c in product(range(3), repeat=3)] if counts else []
    likely = spark.createDataFrame(likely, ", ".join(f"{f} int" for f in FIELDS) + ", probability double").filter(F.col("probability") >= least)

    def flat(matches: DataFrame) -> DataFrame:
        return matches.select("a.*", *[F.col(f"b.{f}").alias(f"copy_{f}") for f in FIELDS], "probability")

    within_left = candidate_pairs(left, left).filter("a < b").join(likely, FIELDS)
    flat(within_left).write.mode("overwrite").parquet(f"{out}/likely_duplicates")
    best = [F.row_number().over(Window.partitionBy(x).orderBy(F.desc("probability"), y)).alias(f"place_{x}") for x, y in (("a", "b"), ("b", "a"))]
    matches = pairs.join(likely, FIELDS).select("a", "b", "probability", *best).filter("place_a = 1 AND place_b = 1")
    flat(matches).write.mode("overwrite").parquet(f"{out}/matches")
    return spark.read.parquet(f"{out}/matches")
