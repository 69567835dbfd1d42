"""Hot keys: one facility, one person key and one record id each cover a third of the rows.

All rows are made up for the test.
"""

import collections

import pytest

from casework.plans import people, profiling, updates
from casework.plans.prepare import prepare
from casework.schema import REQUIRED_COLUMNS
from test_people import _brute_clusters

N = 3000


def _rows():
    rows = []
    for i in range(N):
        hot = i % 3 == 0
        r = {c: None for c in REQUIRED_COLUMNS}
        r.update(
            document_id="HOT" if i % 3 == 1 else f"d{i}",
            created_at=f"{1 + i % 12}/1/2024 9:00:00 AM",
            first_name="Ana" if hot else f"F{i % 97}",
            last_name="Ruiz" if hot else f"L{i % 89}",
            client_name="Ruiz, Ana" if hot else f"L{i % 89}, F{i % 97}",
            date_of_birth="1/2/1990" if hot else f"{1 + i % 12}/{1 + i % 28}/19{50 + i % 40}",
            facility="Big Jail" if hot else f"Jail {i % 50}",
            request_status=["Completed", "New", "Bail Not Made"][i % 3 if not hot else 0],
            bail_status="FTA" if i % 5 == 0 else "Posted",
            total_bail_amount=str(100 + i % 7),
        )
        rows.append(tuple(r[c] for c in REQUIRED_COLUMNS))
    return rows


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(_rows(), ", ".join(f"{c} string" for c in REQUIRED_COLUMNS)).repartition(8)


def test_fta_by_facility_under_a_hot_facility(raw):
    got = {r["facility"]: (r["n_base"], r["n"]) for r in profiling.fta_rate_by_facility(prepare(raw)).collect()}
    want = collections.defaultdict(lambda: [0, 0])
    for row in _rows():
        d = dict(zip(REQUIRED_COLUMNS, row))
        if d["request_status"] in ("Completed", "New", "In Process"):
            want[d["facility"]][0] += 1
            want[d["facility"]][1] += d["bail_status"] == "FTA"
    assert got == {k: tuple(v) for k, v in want.items()}
    plan = profiling.fta_rate_by_facility(prepare(raw))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(facility")


def test_clusters_under_a_hot_key(raw):
    rows = [(r[0], r[3], r[4], r[2], r[5]) for r in _rows()]
    want = _brute_clusters(rows)
    got = {r["document_id"]: (r["cluster_id"], r["cluster_size"]) for r in people.person_clusters(raw).collect()}
    assert got == want


def test_hot_record_id_in_duplicates_and_upserts(spark, raw):
    dup = {r["document_id"]: (r["n_rows"], r["n_versions"]) for r in profiling.duplicate_requests(raw).collect()}
    assert dup["HOT"][0] == N // 3
    # Made-up re-exports: the hot id is re-exported many times, out of order.
    hot_rows = [(f"2025-02-{1 + (i * 11) % 28:02d} 00:00:00", f"S{(i * 11) % 28}") for i in range(200)]
    ups = spark.createDataFrame(
        [("HOT", t, "Completed", s) for t, s in hot_rows] + [("d3", "2025-03-01 00:00:00", "Withdrawn", "Returned")],
        "document_id string, exported_at string, request_status string, bail_status string",
    ).selectExpr(
        "document_id", "cast(exported_at as timestamp_ntz) as exported_at", "request_status", "bail_status",
        "cast(null as string) as total_bail_amount", "cast(null as string) as case1_bail_disposition",
        "cast(null as string) as case1_bail_disposition_date", "cast(null as string) as next_court_date",
    )
    merged = updates.request_upsert(raw, ups)
    hot = merged.filter("document_id = 'HOT'").select("bail_status").distinct().collect()
    latest = max(hot_rows)[1]
    assert [r[0] for r in hot] == [latest]
    assert merged.count() == N
    ordered = [s for _, s in sorted(set(hot_rows))]
    want = collections.Counter((a, b) for a, b in zip(ordered, ordered[1:]) if a != b)
    got = {(r[0], r[1]): r[2] for r in updates.status_transitions(ups).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_consecutive_pairs_match_a_sorted_scan(spark, partitions):
    from casework.operators.sequence import consecutive_pairs

    # Made-up ordered rows: one key with most rows, a few small keys, null values included.
    rows = [("big", i, None if i % 9 == 0 else f"v{i % 4}") for i in range(300)]
    rows += [(f"k{j}", i, f"w{(i + j) % 3}") for j in range(5) for i in range(j + 1)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = sorted(
        ((r["k"], r["prev_value"], r["v"]) for r in consecutive_pairs(df, "k", "t", "v", partitions).collect()),
        key=repr,
    )
    want = []
    by_key = collections.defaultdict(list)
    for k, t, v in rows:
        by_key[k].append((t, v))
    for k, items in by_key.items():
        items.sort()
        want += [(k, a[1], b[1]) for a, b in zip(items, items[1:])]
    assert got == sorted(want, key=repr)
