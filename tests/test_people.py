"""Person clusters against a union-find brute force, and the approximate distinct count's error bound."""

import duckdb
import pytest

from casework import jobs
from casework.operators.graph import linked_components
from casework.plans import people

TOKENS = ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A',
          'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')


def _clean(v):
    return None if v is None or v in TOKENS else v


def _dob(v):
    import datetime as dt
    import re

    v = _clean(v)
    if v is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", v):
        return None
    m, d, y = (int(x) for x in v.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _brute_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for doc, first, last, client, dob in rows:
        doc = _clean(doc)
        if doc is None:
            continue
        parent.setdefault(doc, doc)
        d = _dob(dob)
        first, last, client = _clean(first), _clean(last), _clean(client)
        keys = []
        if first is not None and last is not None and d is not None:
            keys.append(("K1", first.strip(" ").lower(), last.strip(" ").lower(), d))
        if client is not None and d is not None:
            words = [w for w in client.lower().replace(",", "").split() if w]
            if words:
                keys.append(("K2", " ".join(sorted(words)), d))
        for k in keys:
            if k in owner:
                union(doc, owner[k])
            else:
                owner[k] = doc
    roots = {d: find(d) for d in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {d: (r, sizes[r]) for d, r in roots.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_person_clusters_match_union_find(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    rows = duckdb.connect().sql(
        f"SELECT document_id, first_name, last_name, client_name, date_of_birth FROM read_parquet('{tables}/bail_requests.parquet')"
    ).fetchall()
    want = _brute_clusters(rows)
    got = {r["document_id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.person_clusters(spark, tables).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_components_of_a_chain_and_a_hub(spark):
    links = [("a", "b"), ("c", "b"), ("c", "d"), ("z", "z"), *[("h0", f"h{i}") for i in range(1, 5)]]
    got = {r["node"]: r["component"] for r in linked_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", **{f"h{i}": "h0" for i in range(5)}}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_distinct_people_within_two_percent(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    exact = {r["bail_request_status"]: r["n_people"] for r in jobs.distinct_people(spark, tables).collect()}
    approx = {r["bail_request_status"]: r["n_people_estimate"] for r in jobs.distinct_people_approx(spark, tables).collect()}
    assert set(approx) <= set(exact)
    for status, n in exact.items():
        if n == 0:
            assert approx.get(status, 0) == 0
            continue
        assert abs(approx[status] - n) <= 0.02 * n, (status, n, approx[status])


def test_repeat_clients_have_two_or_more_rows(spark, data_dir):
    df = people.repeat_clients(spark.read.parquet(f"{data_dir}/odd/bail_requests.parquet"))
    assert df.filter("n_requests < 2").count() == 0
    assert df.filter("n_documents > n_requests OR n_posted > n_requests").count() == 0


def _chain(spark, n):
    """A chain of made-up records, each linked with the next."""
    return spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n - 1)], "a string, b string")


def test_long_chain_converges_in_few_rounds(spark):
    got = linked_components(_chain(spark, 400), max_rounds=20).collect()
    assert {r["component"] for r in got} == {"n0000"} and len(got) == 400


def test_unconverged_components_raise(spark):
    with pytest.raises(RuntimeError):
        linked_components(_chain(spark, 50), max_rounds=1)
