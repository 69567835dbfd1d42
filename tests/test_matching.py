"""Matching people whose names and birth dates are made up here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from casework.plans import matching as M


def made_up_people(n):
    r = random.Random(5)
    name = lambda k: "".join(r.choice(["ka", "lo", "mi", "ren", "tus", "vé"]) for _ in range(k))
    firsts, lasts = [name(2) for _ in range(40)], [name(3) for _ in range(150)]
    return sorted({(r.choice(firsts), r.choice(lasts), dt.date(1960, 1, 1) + dt.timedelta(r.randrange(15_000))) for _ in range(n)})


def one_letter(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def outcome(a, b):
    if a == b:
        return 0
    if isinstance(a, dt.date):
        return 1 if one_letter(str(a), str(b)) or (a.year, a.month, a.day) == (b.year, b.day, b.month) else 2
    differing = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
    swapped = len(a) == len(b) and len(differing) == 2 and sorted(a) == sorted(b)
    return 1 if one_letter(a, b) or swapped else 2


def test_candidate_pairs_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_people(250)
    rows += [(rows[0][0], rows[0][1], rows[0][2].replace(year=1999)), (rows[1][0], "other", rows[1][2]), (rows[2][0][1] + rows[2][0][0] + rows[2][0][2:], *rows[2][1:])]
    people = spark.createDataFrame(rows, "first_name string, last_name string, date_of_birth date")
    found = [(tuple(r.a), tuple(r.b), r.first_name, r.last_name, r.date_of_birth) for r in M.candidate_pairs(people, people).collect()]

    def is_candidate(a, b):
        same = [x == y for x, y in zip(a, b)]
        born = a[2].year == b[2].year or (a[2].month, a[2].day) == (b[2].month, b[2].day)
        return same[2] and (same[0] or same[1]) or same[0] and same[1] and born

    expected = {(a, b, *map(outcome, a, b)) for a in rows for b in rows if is_candidate(a, b)}
    assert set(found) == expected and len(found) == len(expected)


def test_misspelt_people_are_found_and_others_left_alone(spark, scratch):
    rows = made_up_people(900)
    altered = {r: (r[0], r[1][0] + r[1][2:], r[2]) if i % 2 else (*r[:2], r[2].replace(year=r[2].year + 1, day=1)) for i, r in enumerate(rows[:600])}
    schema = "first_name string, last_name string, date_of_birth date"
    left, right = spark.createDataFrame(rows, schema), spark.createDataFrame(sorted({v for k, v in altered.items() if rows.index(k) % 2}), schema)
    found = [tuple(r) for r in M.match_people(left, right, scratch).collect()]
    right_ones = [r for r in found if altered.get(r[:3]) == r[3:6]]
    assert len(right_ones) >= 0.95 * len(found) and len(right_ones) >= 0.9 * 300
    weights = {(r.field, r.outcome): r.weight for r in spark.read.parquet(f"{scratch}/match_weights").collect()}
    assert weights["last_name", "near"] > 0 > weights["last_name", "different"]


def test_empty_lists_have_no_matches(spark, scratch):
    nobody = M.people(spark.createDataFrame([("", "x", "1/1/1990"), ("a", None, "1/1/1990"), ("a", "b", "2/30/1990")], "first_name string, last_name string, date_of_birth string"))
    assert M.match_people(nobody, nobody.withColumn("first_name", F.lit("y")), scratch).count() == 0
