"""Groups spelling variants: words that differ by one letter, led to the far more frequent one.

1. Every letter is hashed to one of `SYMBOLS` symbols, which reduces words to a small alphabet.
2. The one-edit neighbourhood of each different reduced word is generated. Over few symbols it is
   small, where one over all letters would be large.
3. Neighbourhoods are joined to the reduced vocabulary. Words one edit apart always meet there, as an
   edit of a word is at most one edit of its reduced form.
4. Some words that meet are further apart, so the original words are compared.

A reduced word is held as a polynomial of its symbols modulo 2**64, from which those of its
neighbours follow by a few additions. Chance collisions are harmless, as step 4 removes them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.session import WorkTables

SYMBOLS = 8
# Different words that a task counts before it sends them on.
HELD = 1 << 17
# Keys that are computed at once.
AT_ONCE = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
# Latin-1 has one byte for each letter: A-Z become a-z, letters from À to ÿ stay, all else is a space.
_LETTERS = bytes(b if b >= 0xC0 or chr(b).isascii() and chr(b).isalpha() else 0x20 for b in range(256)).lower()
# The symbol of each letter, from 1, dealt out by a multiplicative hash.
_SYMBOLS = np.array([(b * 0x9E3779B1 % 2**32 >> 16) % SYMBOLS + 1 for b in range(256)], np.uint64)


def _texts(words: list[bytes]) -> pd.Series:
    return pd.Series([w.decode("latin-1") for w in words], dtype=object)


def letter_runs(text: str | None) -> list[bytes]:
    """The longest runs of letters A-Z, a-z and À to ÿ in a text, in Latin-1, with A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def vocabulary(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """How often each word of at least `min_letters` letters occurs, if at least `min_count` times → word, n."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            words = [w for w in found if len(w) >= min_letters]
            return pd.DataFrame({"word": _texts(words), "n": np.array([found[w] for w in words], np.int64)})

        for batch in batches:
            for text in batch["text"]:
                found.update(letter_runs(text))
                if len(found) > HELD:
                    yield rows()
                    found.clear()
        yield rows()

    words = docs.select(F.col(text_col).alias("text")).mapInPandas(counted, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _reduced(words: list[bytes], neighbours: bool) -> np.ndarray:
    """For words of one length: the keys of their reduced forms, or with `neighbours` those of the
    forms one edit away, one row for each word.

    Of two neighbours one leads to the other, which is enough: the longer one by a deletion, or the one
    with the lower symbol by a replacement.
    """
    symbols = _SYMBOLS[np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)]
    length = symbols.shape[1]
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(length - 1, np.uint64(_BASE))]), dtype=np.uint64)
    terms = symbols * powers
    before = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = before[:, -1:]
    if not neighbours:
        return whole[:, 0].view(np.int64)
    found = [before - terms + (whole - before) * np.uint64(_INVERSE)]
    for more in np.arange(1, SYMBOLS, dtype=np.uint64):
        found.append(np.where(symbols + more <= SYMBOLS, whole + more * powers, whole))
    return np.concatenate(found, axis=1).view(np.int64)


def _by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Words of the same length, not too many at once, with their places."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        for some in np.array_split(places, 1 + len(places) * int(length) * SYMBOLS // AT_ONCE):
            yield some, [w.encode("latin-1") for w in words.iloc[some]]


def _with_forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for places, words in _by_length(batch["word"]):
            yield batch.iloc[places].assign(reduced=_reduced(words, False))


def _neighbourhoods(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for places, words in _by_length(batch["word"]):
            own = batch["reduced"].to_numpy()[places]
            near = np.sort(_reduced(words, True), axis=1)
            # Deleting either of two equal symbols gives the same form.
            new = near != own[:, None]
            new[:, 1:] &= near[:, 1:] != near[:, :-1]
            row, column = np.nonzero(new)
            yield pd.DataFrame({"reduced": own[row], "near": near[row, column]})


def near_words(words: DataFrame, work: WorkTables) -> DataFrame:
    """Every two words exactly one inserted, deleted or replaced letter apart, both ways round → word, n, near, near_n."""
    words = work.write(words.select("word", "n").mapInPandas(_with_forms, "word string, n bigint, reduced bigint"), "reduced-words")
    forms = words.groupBy("reduced").agg(F.min("word").alias("word"))
    known = forms.select(F.col("reduced").alias("near"))
    pairs = forms.mapInPandas(_neighbourhoods, "reduced bigint, near bigint").join(known, "near")
    pairs = work.write(pairs.select("reduced", "near").unionByName(known.select(F.col("near").alias("reduced"), "near")), "reduced-pairs")
    others = words.select(F.col("reduced").alias("near"), F.struct("word", "n").alias("b"))
    met = pairs.join(words.select("reduced", F.struct("word", "n").alias("a")), "reduced").join(others, "near")
    once = (F.col("reduced") != F.col("near")) | (F.col("a.word") < F.col("b.word"))
    met = met.filter(once & (F.levenshtein("a.word", "b.word", 1) == 1))
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return met.select(F.explode(ways).alias("pair")).select("pair.a.word", "pair.a.n", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n"))


def _roots(forms: DataFrame, work: WorkTables) -> DataFrame:
    """Follows each word's form to the last one → word, root. Every round doubles the steps taken;
    a form is more frequent than its word, so there are no circles."""
    paths, rounds = work.write(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        rounds += 1
        longer = work.write(paths.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{rounds}")
        work.drop(f"roots-{rounds - 1}")
        paths = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return paths


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The usual spelling of each word → word, form, root, n, n_near, form_n.

    `words` holds distinct words of Latin-1 letters with their counts `n`. `form` is the most frequent
    word one letter away (ties: the smallest), if at least `ratio` times as frequent, else null;
    `root` is where following the forms ends, the word itself if it has none; `n_near` counts all
    words one letter away. Null and empty words aren't words. Memory grows with the longest word.
    """
    work = WorkTables(words.sparkSession, "spelling")
    words = work.write(words.select("word", "n").filter("word != ''"), "words")
    near = near_words(words, work).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    found = words.join(near, "word", "left").withColumn("is_form", F.coalesce(-F.col("best.rank") >= ratio * F.col("n"), F.lit(False)))
    best = F.when(F.col("is_form"), F.col("best"))
    found = work.write(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), best["near"].alias("form"), (-best["rank"]).alias("form_n")), "forms")
    work.drop("reduced-words", "reduced-pairs", "words")
    return found.join(_roots(found.filter("form IS NOT NULL"), work), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
