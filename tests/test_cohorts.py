"""Percentiles, charge combinations and reading folders of CSV files, on rows made up here."""

import csv
import itertools
import math
import random
from collections import Counter

import pytest

from casework.plans.charges import charge_combinations
from casework.plans.cohorts import facility_percentiles, facility_sketches
from casework.plans.refresh import folder_dashboard
from casework.schema import CHARGE_TEXT_COLUMNS, REQUIRED_HEADERS
from casework.sources.export import MissingColumnsError


def test_percentiles_of_any_months_are_within_one_percent(spark):
    r = random.Random(1)
    values = [(f" north  JAIL{' ' * (i % 2)}", str(int(r.paretovariate(0.7) * 100)), f"{1 + i % 3}/5/2024 1:00:00 PM") for i in range(30_000)]
    rows = [(f, v, m, "1/1/2024", "1/3/2024") for f, v, m in values] + [(None, "$5", "1/5/2024 1:00:00 PM", "1/9/2024", "1/3/2024")]
    sketches = facility_sketches(spark.createDataFrame(rows, "facility string, total_bail_amount string, created_at string, arrest_date string, case1_date_posted string")).cache()
    for months, span in (((None, None), "123"), (("2024-02-01", "2024-03-01"), "23")):
        kept = sorted(float(v) for _, v, m in values if m[0] in span)
        found = {(x.facility_key, x.measure): x for x in facility_percentiles(sketches, *months).collect()}
        amounts = found["north jail", "bail_amount"]
        assert amounts.n == len(kept) and found["north jail", "days_to_post"].p90 == 2
        for share, value in ((0.1, amounts.p10), (0.5, amounts.p50), (0.9, amounts.p90)):
            assert value in kept
            assert sum(v < value for v in kept) <= (share + 0.01) * len(kept) and sum(v <= value for v in kept) >= (share - 0.01) * len(kept)
    assert found.keys() == {("north jail", "bail_amount"), ("north jail", "days_to_post")}
    assert {x.p50 for x in facility_percentiles(sketches).collect() if x.facility_key is None} == {-6.0}


@pytest.mark.parametrize("n", [0, 1, 400])
def test_charge_combinations_equal_counting_all_sets(spark, n):
    r = random.Random(n)
    rows = [tuple("; ".join(r.sample(["Theft", "assault", "DUI", "Trespass", "theft"], r.randrange(4))) or None for _ in CHARGE_TEXT_COLUMNS) for _ in range(n)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CHARGE_TEXT_COLUMNS))
    sets = [s for s in ({c.lower() for cell in row if cell for c in cell.split("; ")} for row in rows) if s]
    counts = Counter(c for s in sets for k in range(1, len(s) + 1) for c in itertools.combinations(sorted(s), k))
    least = max(20, 0.1 * len(sets))
    expected = {"; ".join(c): (len(c), m, m * 100 / len(sets), m / len(sets) / math.prod(counts[x,] / len(sets) for x in c)) for c, m in counts.items() if len(c) > 1 and m >= least}
    found = {x.charges: tuple(x)[1:] for x in charge_combinations(raw, 0.1, 20).collect()}
    assert found.keys() == expected.keys() and all(found[c] == pytest.approx(expected[c]) for c in found)


def write_csv(path, header, rows):
    with open(path, "w", newline="") as f:
        csv.writer(f).writerows([header, *rows])


def test_a_folder_of_csv_files_gives_the_dashboard(spark, tmp_path):
    files, out = tmp_path / "in", tmp_path / "out"
    files.mkdir()
    cells = {"__document_id": "a", "Request Status": "Completed", "Bail Status": "FTA", "Total Bail Amount": "10.50", "[#1] Charges": 'a "quoted", text\nin two lines'}
    for name, header in (("a.csv", REQUIRED_HEADERS), ("b.csv", [*reversed(REQUIRED_HEADERS), "Extra"])):
        write_csv(files / name, header, [[cells.get(h, "") for h in header]] * 2)
    for _ in range(2):
        found = {r.report: tuple(r)[1:] for r in folder_dashboard(spark, str(files), str(out), "2025-01-01").collect()}
        assert len(found) == 15 and found["request_summary"][:2] == (1, 4) and float(found["request_summary"][2]) == 42 and found["fta_roster"][0] == 4
    assert {r.case1_charges for r in spark.read.parquet(f"{out}/prepared_requests").collect()} == {cells["[#1] Charges"]}


def test_missing_columns_are_named_with_their_files_before_anything_is_written(spark, tmp_path):
    files, out = tmp_path / "in", tmp_path / "out"
    files.mkdir()
    write_csv(files / "good.csv", REQUIRED_HEADERS, [])
    write_csv(files / "one.csv", REQUIRED_HEADERS[1:], [])
    write_csv(files / "two.csv", [h for h in REQUIRED_HEADERS if h not in ("Race", "Gender")], [])
    with pytest.raises(MissingColumnsError) as error:
        folder_dashboard(spark, str(files), str(out))
    named = [(m.split(" (in ")[0], m.rsplit("/", 1)[1]) for m in error.value.missing]
    assert named == [("__document_id", "one.csv)"), ("Race", "two.csv)"), ("Gender", "two.csv)")] and not out.exists()
