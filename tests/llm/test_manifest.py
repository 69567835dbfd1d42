"""The Merkle manifest against plain Python, on rows made up here."""

import hashlib
import random

import pytest

from casework.llm.manifest import folded, merkle_manifest, proof_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root of some nodes, and for each the hashes before and after it on every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(places):
            paths[i].append((nodes[p - 1] if p % 2 else "", "" if p % 2 else "".join(nodes[p + 1 : p + 2])))
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        places = [p // 2 for p in places]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for i, text, lang, later in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, leaf(i, text, lang), leaf(i, later, lang), i))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([r[2] for r in sorted(groups[g])]) for g in order]
    root, above = tree([t[0] for t in trees])
    found = []
    for g, (subroot, paths), upper in zip(order, trees, above):
        for (_, _, own, received, i), path in zip(sorted(groups[g]), paths):
            end = received
            for before, after in path + upper:
                end = sha(before, end, after)
            found.append((i, own, subroot, root, sha(*[b + a for b, a in path + upper]), end))
    return sorted(map(str, found))


@pytest.mark.parametrize("n", [0, 1, 2500])
def test_manifest_equals_plain_python(spark, n):
    r = random.Random(n)
    # One group holds most rows and more than one block; ids are null or repeat, and so do whole rows.
    rows = [(i, r.choice(["", "a", "ä\n", None]), r.choice(["en"] * 8 + ["de", "é", "", None])) for i in range(n)]
    rows += [(None, "x", "en"), (None, "x", "en"), (7, "other", "en"), (8, "long " * 50_000, None)] * (n > 1)
    rows = [(*row, "changed" if i % 9 == 0 else row[1]) for i, row in enumerate(rows)]
    docs = spark.createDataFrame([(*row, "?", 1) for row in rows], "id bigint, text string, lang string, later string, hash string, n int")
    found = merkle_manifest(docs, ["id", "text", "lang"], "lang", "id", {"text": "later"})
    found = found.select("id", "leaf", "subroot", "root", proof_digest(found["path"]), folded(found["received_leaf"], found["path"]))
    assert sorted(str(tuple(x)) for x in found.collect()) == (expected(rows) if rows else [])
