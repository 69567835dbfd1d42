"""Quality rules by labelling lines: a linear-chain conditional random field marks each line
as content or boilerplate, and a document stays if enough of it is content.

The field is trained on documents marked good or bad as wholes. All lines of a good one count
as content. A bad one has boilerplate somewhere, but not everywhere: a first fit, of lines without
their neighbours, tells which of its lines look like those of good documents, and these count as
content too. The field then learns from lines whose labels change inside a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.text_stats import SPACES, SYMBOLS, byte_counts, code_points, duplicate_lines, repeat_words, total
from casework.llm.words import word_hashes

# Labelled documents used to fit the field, taken by a hash of their ids.
TRAINING_DOCUMENTS = 3000

LINE_FEATURES = ["constant", "symbols", "bars", "exclamations", "capitals", "digits", "repeated words", "few words", "open end", "seen before"]


def line_features(lines: list[bytes]) -> np.ndarray:
    """A row of `LINE_FEATURES`, each between 0 and 1, for every line (each with a word)."""
    out, seen = np.empty((len(lines), len(LINE_FEATURES))), set()
    for i, line in enumerate(lines):
        counts, words = byte_counts(line), line.split()
        n, chars = len(words), max(1, code_points(counts))
        out[i] = (
            1.0,
            min(1.0, total(counts, SYMBOLS) / n),
            min(1.0, counts[ord("|")] / n),
            min(1.0, counts[ord("!")] / n),
            counts[ord("A") : ord("Z") + 1].sum() / chars,
            counts[ord("0") : ord("9") + 1].sum() / chars,
            1 - len(set(words)) / n,
            n < 5,
            line.rstrip(SPACES)[-1:] not in (b".", b"?", b"!", b":", b'"'),
            line in seen,
        )
        seen.add(line)
    return out


@dataclass(frozen=True)
class LineModel:
    """Weights of the field: of a line's features for content, and of each step from one
    label to the next (0 boilerplate, 1 content)."""

    weights: np.ndarray
    steps: np.ndarray

    def label(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of a text's lines together (Viterbi); a tie is content."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        bad, good, back = 0.0, 0.0, []
        for i, x in enumerate((features @ self.weights).tolist()):
            if i:
                to_bad, to_good = good + s10 >= bad + s00, good + s11 >= bad + s01
                back.append((to_bad, to_good))
                bad, good = max(good + s10, bad + s00), max(good + s11, bad + s01)
            good += x
        labels = [good >= bad]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1][: len(features)], bool)


def fit_line_model(texts: list[np.ndarray], good: np.ndarray, rounds: int = 200, penalty: float = 1e-3) -> LineModel:
    """Fit the field on texts marked as wholes. `texts` has the features of each text's lines,
    `good` its mark.

    Every line of a good text is content. A line of a bad one is boilerplate if it looks more like
    the lines of bad texts, or is the one of its text that does so most. Without both kinds of
    texts, every line of the only kind gets that label.
    """
    order = np.argsort([-len(t) for t in texts], kind="stable")
    texts, good = [texts[i] for i in order if len(texts[i])], np.array([good[i] for i in order if len(texts[i])], int)
    if len(set(good.tolist())) < 2:
        return LineModel(np.eye(len(LINE_FEATURES))[0] * (1.0 if not len(good) or good[0] else -1.0), np.zeros((2, 2)))
    lengths = np.array([len(t) for t in texts])
    each = np.repeat((0.5 / np.bincount(good)[good]) / lengths, lengths)  # both kinds, and all texts of a kind, weigh the same
    x, marks = np.concatenate(texts), np.repeat(good, lengths)
    scores = x @ _fit(x, np.ones(len(x), int), marks, each, rounds, penalty).weights
    lowest = np.repeat(np.minimum.reduceat(scores, np.cumsum(lengths) - lengths), lengths)
    return _fit(x, lengths, np.where((scores > 0) & (scores > lowest), 1, marks), each, rounds, penalty)


def _fit(x: np.ndarray, lengths: np.ndarray, y: np.ndarray, each: np.ndarray, rounds: int, penalty: float) -> LineModel:
    """Maximise the likelihood of the labels `y` of all lines, weighed by `each`, less `penalty`
    times the squared weights. `lengths` has the lines of each text, the longest text first."""
    first, lines_of = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(lengths)), lengths)
    active = [int(np.count_nonzero(lengths > t)) for t in range(lengths[0])]
    later = np.flatnonzero(lines_of[1:] == lines_of[:-1]) + 1
    theta = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, rounds + 1):
        steps = theta[-4:].reshape(2, 2)
        score = np.stack([np.zeros(len(x)), x @ theta[:-4]], 1)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, lengths[0]):
            at = first[: active[t]] + t
            ahead[at] += np.logaddexp(ahead[at - 1, :1] + steps[0], ahead[at - 1, 1:] + steps[1])
        for t in range(lengths[0] - 1, 0, -1):
            at = first[: active[t]] + t
            after = score[at] + behind[at]
            behind[at - 1] = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
        whole = np.logaddexp(*(ahead + behind).T)
        chance = np.exp(ahead[:, 1] + behind[:, 1] - whole)
        slope = np.empty_like(theta)
        slope[:-4] = x.T @ ((y - chance) * each)
        pair = np.exp(ahead[later - 1][:, :, None] + steps + (score + behind)[later][:, None, :] - whole[later][:, None, None])
        slope[-4:] = np.bincount(2 * y[later - 1] + y[later], each[later], 4) - (pair * each[later][:, None, None]).sum(0).ravel()
        slope -= 2 * penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return LineModel(theta[:-4], theta[-4:].reshape(2, 2))


def _full_lines(text: str | None) -> tuple[bytes, list[bytes]]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return data, [x for x in data.split(b"\n") if x.strip(SPACES)]


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"good": batch["good"], "features": [line_features(_full_lines(t)[1]).ravel() for t in batch["text"]]})


def train_line_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text"
) -> LineModel:
    """Fit the field on about `max_docs` documents that `labels` (id, quality 0 or 1) marks.

    The documents are chosen by a hash of their ids, so the same rows give the same field.
    """
    marked = labels.filter(F.col(id_col).isNotNull() & F.col("quality").isNotNull())
    share = min(1.0, max_docs / max(1, marked.count()))
    chosen = marked.filter(F.pmod(F.xxhash64(F.lit("lines"), id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = chosen.select(F.col(id_col).alias("id"), (F.col("quality") >= 1).alias("good"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")  # max_docs rows
    found = rows.select("id", "good", "text").mapInPandas(_features, "good boolean, features array<double>").toPandas()
    return fit_line_model([np.array(f).reshape(-1, len(LINE_FEATURES)) for f in found["features"]], found["good"].to_numpy(bool))


def _judge(model: LineModel, min_content: float):
    def judge(text: str | None) -> tuple:
        data, lines = _full_lines(text)
        counts, hashes = byte_counts(data), word_hashes(data.split())
        repeated = repeat_words(hashes)
        failed = len(hashes) < 10 or 100 * repeated > 20 * len(hashes)
        sizes = np.array([len(x) for x in lines], np.int64)
        content = float(sizes[model.label(line_features(lines))].sum() / sizes.sum()) if lines else 0.0
        chars = code_points(counts) - total(counts, SPACES)
        return len(hashes), chars, total(counts, SYMBOLS), duplicate_lines(lines), repeated, failed, content, not failed and content >= min_content

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([judge(t) for t in batch["text"]], columns=JUDGED, index=batch.index)
            yield pd.concat([batch.drop(columns="text"), rows], axis=1)

    return run


JUDGED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "kept"]
_JUDGED_TYPES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, content_share double, kept boolean"


def judge_documents(docs: DataFrame, model: LineModel, min_content: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every whole text → one row per input row: id and the columns of `JUDGED`.

    A text fails at once with fewer than 10 words, or if more than a fifth of its words are
    inside five-word windows that repeat. Otherwise it is kept if lines marked as content
    hold at least `min_content` of its bytes in lines. Null and empty texts fail.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(_judge(model, min_content), f"id {kind}, {_JUDGED_TYPES}").withColumnRenamed("id", id_col)


def keep_good_documents(docs: DataFrame, model: LineModel, min_content: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text `judge_documents` keeps, unchanged."""
    judge = _judge(model, min_content)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            verdicts = next(judge(iter([batch[[text_col]].set_axis(["text"], axis=1)])))
            yield batch[verdicts["kept"].to_numpy(bool)]

    return docs.mapInPandas(run, docs.schema)
