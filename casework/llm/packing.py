"""Packing tokenized documents into training sequences with few gaps.

Documents are tokenized and cut into pieces where they stand; the pieces are dealt to
partitions at random and packed there, the longest first, by the sum-of-squares rule: each piece goes to the
open sequence, or a new one, for which the squared numbers of open sequences per gap sum
to the least. That keeps gaps of every size at hand, so nearly all sequences fill up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Tokens packed together: a partition leaves a few sequences part-filled, so it is large.
PARTITION_TOKENS = 1 << 25
# Words, and parts of words, kept with their ids between documents; beyond this each cache starts afresh.
CACHED_WORDS = 1 << 19
LONGEST_CACHED = 100
# ASCII words fall into runs of letters and the characters between them.
PARTS = re.compile("[a-z]+|[^a-z]+")


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that lower-cases, and never joins words across
    white space nor ASCII letters with other ASCII characters but the apostrophe.

    Ids are kept as little-endian unsigned 32-bit numbers. Each different word is put together
    once from its parts, and each different part is encoded once. The model itself encodes runs
    of letters, as normalising would leave them as they are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        normal = self.tokenizer.normalizer.normalize_str("Ab.,c d") if self.tokenizer.normalizer else ""
        if not normal or [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)] != ["ab", ".,", "c", "d"]:
            raise ValueError(f"{path} must lower-case texts and part letters from other characters")
        self.markers = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ids: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Add the ids of new words, A-Z lower-cased, to `ids`."""
        if len(self.parts) > CACHED_WORDS:
            self.parts.clear()
        split = [PARTS.findall(w.decode()) if w.isascii() and b"'" not in w else [w.decode()] for w in words]
        others = []
        for part in set().union(*split).difference(self.parts):
            if part.isascii() and part.isalpha():
                self.parts[part] = np.array([t.id for t in self.model.tokenize(part)], "<u4").tobytes()
            else:
                others.append(part)
        self.parts.update(zip(others, self._encode(others), strict=True))
        self.ids.update((w, b"".join(map(self.parts.__getitem__, parts))) for w, parts in zip(words, split, strict=True))
        for part in others:
            if len(part) > LONGEST_CACHED:
                del self.parts[part]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens around it. Texts that hold a marker of the
        tokenizer's own, in any case, are encoded as they are."""
        if len(self.ids) > CACHED_WORDS:
            self.ids.clear()
        lower = [(t or "").encode().lower() for t in texts]
        marked = {i for i, t in enumerate(lower) if any(m in t for m in self.markers)}
        texts_words = [[] if i in marked else t.split() for i, t in enumerate(lower)]
        new = list(set().union(*texts_words).difference(self.ids))
        for i in range(0, len(new), 10_000):
            self._learn(new[i : i + 10_000])
        out = [b"".join(map(self.ids.__getitem__, words)) for words in texts_words]
        for i in marked:
            out[i] = self._encode([texts[i]])[0]
        for w in new:
            if len(w) > LONGEST_CACHED:
                del self.ids[w]
        return out


_tokenizers: dict[str, WordTokenizer] = {}


def _pieces(path: str, length: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizers.get(path) or _tokenizers.setdefault(path, WordTokenizer(path))
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                rows = []
                for doc, key, ids in zip(part["id"], part["key"], tokenizer.encode(part["text"].tolist()), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        cut = ids[start : start + 4 * length]
                        rows.append((doc, key, piece, start // 4, len(cut) // 4, cut))
                yield pd.DataFrame(rows, columns=["id", "key", "piece", "start", "length", "ids"])

    return run


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize whole texts and cut those longer than `length` →
    id, `key`, `piece`, `start`, `length`, `ids`.

    A document is its ids followed by `end_id`; a null or empty text is `end_id` alone.
    `ids` holds unsigned 32-bit little-endian numbers. `key` is a hash of id and text that
    deals pieces out at random. The file at `tokenizer_path` must be readable on every
    executor, and suit `WordTokenizer`.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("key"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, key bigint, piece int, start bigint, length bigint, ids binary"
    return rows.mapInPandas(_pieces(tokenizer_path, length, end_id), schema).withColumnRenamed("id", id_col)


class SumOfSquares:
    """Open sequences by gap, and the rule that chooses one for the next piece."""

    def __init__(self, length: int):
        self.length = length
        self.count = np.zeros(length + 1, np.int64)  # open sequences per gap; gaps 0 and `length` stay 0
        self.open: list[list[int]] = [[] for _ in range(length + 1)]
        self.used = 0

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that takes a piece of `size` tokens, and the offset there.

        Moving a sequence from gap g to g - size changes the sum of squares by
        2 * (count[g - size] - count[g] + 1), less if it fills up. On a tie the smallest
        gap is taken.
        """
        after = self.count[: self.length - size + 1]
        change = 2 * (after - self.count[size:]) + 2
        change[0] -= 1  # a full sequence no longer counts; count[0] is 0
        change[self.count[size:] == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * after[-1] + 1 if size < self.length else 0  # a new sequence
        gap = int(change.argmin()) + size
        if gap == self.length:
            sequence, self.used = self.used, self.used + 1
        else:
            sequence = self.open[gap].pop()
            self.count[gap] -= 1
        if gap > size:
            self.open[gap - size].append(sequence)
            self.count[gap - size] += 1
        return sequence, self.length - gap


def _pack(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins = SumOfSquares(length)
        for batch in batches:
            placed = [bins.place(int(size)) for size in batch["length"]]
            first = batch["partition"].to_numpy(np.int64) << 40  # sequences of a partition count up from here
            yield batch.drop(columns="partition").assign(
                sequence_id=first + np.array([s for s, _ in placed], np.int64), offset=np.array([o for _, o in placed], np.int64)
            )

    return run


def pack_pieces(pieces: DataFrame, length: int = 2048, partition_tokens: int = PARTITION_TOKENS) -> DataFrame:
    """Place pieces of at most `length` tokens into sequences → the pieces with `sequence_id`
    and `offset`.

    `pieces` needs `key`, `piece` and `length` (1 or more), and should be written already,
    as it is read twice. Every piece is placed; pieces of one sequence follow each other
    without gaps. The order within a partition is fixed, so a recomputed task places alike.
    """
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    partitions = max(1, -(-tokens // partition_tokens))
    dealt = (
        pieces.repartition(partitions, F.xxhash64("key", "piece"))
        .sortWithinPartitions(F.desc("length"), "key", "piece")
        .withColumn("partition", F.spark_partition_id())
    )
    kept = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
    schema = StructType([*kept, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.select(*[f.name for f in kept], "partition").mapInPandas(_pack(length), schema)
