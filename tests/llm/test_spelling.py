"""Spelling variants against brute force, on words made up here."""

import random
import re
from collections import Counter

import pytest

from casework.llm.spelling import spelling_variants, vocabulary


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        if top and counts[top] >= 2 * counts[w]:
            forms[w] = top
    found = set()
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        found.add((w, forms.get(w), root, counts[w], len(near[w]), counts.get(forms.get(w))))
    return found


def test_variants_equal_brute_force(spark):
    r = random.Random(2)
    counts = {}
    for _ in range(60):
        word = "".join(r.choice("abcdefghijklmnopqrstuvwxyzäéÿÉ") for _ in range(r.randrange(1, 12)))
        for _ in range(12):
            counts[word] = r.choice([3, 4, 9, 20, 41, 100])
            i = r.randrange(len(word) + 1)
            word = word[:i] + r.choice(["", "a", "é"]) + word[i + r.randrange(2) :] or "x"
    words = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n bigint, near int")
    assert set(map(tuple, spelling_variants(words).collect())) == variants(counts)


def test_a_chain_of_forms_leads_to_its_end(spark):
    counts = {"a" * n + "b" * (20 - n): 2**n for n in range(20)}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert {r.root for r in spelling_variants(words).collect()} == {"a" * 19 + "b"}


@pytest.mark.parametrize("texts", [[], [None, "", "Straße-straße, STRASSE 1st ÀB×ÿc ночь ÀB×ÿc\n", "word " * 70_000 + "end", "Straße straße"]])
def test_words_are_counted_in_whole_texts(spark, texts):
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = {r.word: r.n for r in vocabulary(docs, min_letters=4, min_count=2).collect()}
    assert found == {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    assert spelling_variants(vocabulary(docs)).count() == len([w for w, n in counts.items() if len(w) >= 5 and n >= 3])
