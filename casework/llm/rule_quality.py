"""A quality classifier of sparse rules over text statistics.

1. A forest of shallow trees is grown on the statistics of labelled documents.
2. Each path from a root becomes a rule: a conjunction of comparisons.
3. Logistic regression with an L1 penalty gives most rules the weight zero.
4. The rules left are compiled into one Spark column, which scores any table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.session import materialize

# Labelled documents used to fit trees and weights, taken by a hash of their ids.
TRAINING_DOCUMENTS = 50_000

# Statistics by word or character, so that they don't depend on a text's length.
RATIOS = {
    "words": ("n_words", None),
    "symbols_per_word": ("n_symbols", "n_words"),
    "bars_per_word": ("n_bars", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "distinct_per_word": ("n_distinct_words", "n_words"),
    "repeats_per_word": ("n_repeat_words", "n_words"),
    "capitals_per_char": ("n_capitals", "n_chars"),
    "digits_per_char": ("n_digits", "n_chars"),
    "dup_lines_per_line": ("n_dup_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """A conjunction of (feature, is at most, value); `is at most` false means above."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, at_most, value in self.conditions:
            out = out & ((F.col(name) <= value) if at_most else (F.col(name) > value))
        return out


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the chance that a document is of good quality."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(rule.column(), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def with_ratios(statistics: DataFrame) -> DataFrame:
    """Add the columns of `RATIOS`; a ratio to nothing is 0."""
    made = {
        name: F.col(a).cast("double") if b is None else F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
        for name, (a, b) in RATIOS.items()
    }
    return statistics.withColumns(made)


def _simplest(conditions: list[tuple[str, bool, float]]) -> Rule:
    """The conjunction with one bound per feature and side, in the order of their names."""
    tightest: dict[tuple[str, bool], float] = {}
    for name, at_most, value in conditions:
        old = tightest.get((name, at_most), value)
        tightest[name, at_most] = min(old, value) if at_most else max(old, value)
    return Rule(tuple((*key, value) for key, value in sorted(tightest.items())))


def tree_rules(tree: str, names: list[str]) -> set[Rule]:
    """A rule for each node below the root, from a fitted tree's `toDebugString`."""
    path: list[tuple[int, tuple[str, bool, float]]] = []
    rules = set()
    for line in tree.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if m:
            path = [p for p in path if p[0] < len(m[1])]
            path.append((len(m[1]), (names[int(m[2])], m[3] == "<=", float(m[4]))))
            rules.add(_simplest([condition for _, condition in path]))
    return rules


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.0005, seed: int = 7) -> RuleEnsemble:
    """Fit the ensemble on rows with the columns of `RATIOS` and `label` (0.0 or 1.0).

    With labels of one kind only, or none, there are no rules and every score is near that
    label (1 without any).
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble(-5.0 if 0.0 in counts else 5.0, ())
    names = list(RATIOS)
    rows = labelled.select("label", array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted({r for t in forest.trees for r in tree_rules(t.toDebugString, names)}, key=lambda r: r.conditions)
    marks = F.array(*[r.column().cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50, standardization=False)
    fitted = lasso.fit(labelled.select("label", array_to_vector(marks).alias("features")))
    weights = fitted.coefficients.toArray().tolist()
    return RuleEnsemble(fitted.intercept, tuple((w, r) for w, r in zip(weights, rules, strict=True) if w))


def train_rules(statistics: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCUMENTS, **options) -> RuleEnsemble:
    """Fit the ensemble on about `max_docs` of the documents that `labels` (id, quality) marks.

    `statistics` is from `with_statistics`. Rows with a null id or quality aren't used.
    """
    marked = labels.filter(F.col("id").isNotNull() & F.col("quality").isNotNull())
    share = min(1.0, max_docs / max(1, marked.count()))
    chosen = marked.filter(F.pmod(F.xxhash64(F.lit("rules"), "id"), F.lit(1_000_000)) < int(share * 1_000_000))
    label = F.when(F.col("quality") >= 1, 1.0).otherwise(0.0)
    rows = with_ratios(statistics.join(chosen.select("id", label.alias("label")), "id")).select("label", *RATIOS)
    return fit_rules(materialize(rows, "labelled-statistics"), **options)


def score_documents(statistics: DataFrame, model: RuleEnsemble, threshold: float = 0.7) -> DataFrame:
    """Score every row → id, `score` (0 to 1, higher: better) and `predicted` (1 from
    `threshold` on, else 0). Empty texts are scored by their statistics like others."""
    scored = with_ratios(statistics).select("id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
