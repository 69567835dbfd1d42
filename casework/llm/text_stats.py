"""Counts over whole texts that the quality operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.words import window_hashes, word_hashes

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

STATISTICS = [
    "n_chars", "n_words", "word_chars", "n_symbols", "n_bars", "n_exclamations", "n_capitals", "n_digits",
    "n_distinct_words", "n_repeat_words", "n_lines", "n_dup_lines",
]


def byte_counts(data: bytes) -> np.ndarray:
    """How often each byte value occurs in UTF-8 data."""
    return np.bincount(np.frombuffer(data, np.uint8), minlength=256)


def code_points(counts: np.ndarray) -> int:
    """Characters of UTF-8 data: its bytes that continue no other one."""
    return int(counts.sum() - counts[0x80:0xC0].sum())


def total(counts: np.ndarray, chars: bytes) -> int:
    return int(counts[list(chars)].sum())


def repeat_words(hashes: np.ndarray, width: int = 5) -> int:
    """Words inside windows of `width` words that occur twice or more, first ones included."""
    if len(hashes) <= width:
        return 0
    windows = window_hashes(hashes, width)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    change = np.zeros(len(hashes) + 1, np.int64)
    repeated = np.union1d(order[1:][same], order[:-1][same])
    change[repeated] += 1
    change[repeated + width] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def duplicate_lines(lines: list[bytes]) -> int:
    """Lines with a word that equal an earlier line."""
    full = [x for x in lines if x.strip(SPACES)]
    return len(full) - len(set(full))


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The numbers named in `STATISTICS`; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts, hashes, lines = byte_counts(data), word_hashes(data.split()), data.split(b"\n")
    chars = code_points(counts)
    return (
        chars,
        len(hashes),
        chars - total(counts, SPACES),
        total(counts, SYMBOLS),
        int(counts[ord("|")]),
        int(counts[ord("!")]),
        int(counts[ord("A") : ord("Z") + 1].sum()),
        int(counts[ord("0") : ord("9") + 1].sum()),
        len(set(hashes.tolist())),
        repeat_words(hashes),
        len(lines),
        duplicate_lines(lines),
    )


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = pd.DataFrame([text_statistics(t) for t in batch["text"]], columns=STATISTICS, index=batch.index)
        yield pd.concat([batch[["id"]], rows], axis=1)


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count every whole text → `id` and the columns of `STATISTICS`."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(_count, f"id {kind}, " + ", ".join(f"{s} bigint" for s in STATISTICS))
