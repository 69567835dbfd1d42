"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it left, and the folder
holding the other tables. `run` writes each result as Parquet and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.llm.jobs import tokenizer_path
from casework.llm.line_dedup import drop_duplicate_lines
from casework.llm.line_quality import keep_good_documents, train_line_model
from casework.llm.mixing import mix_sources, repetition_rates, tempered_weights
from casework.llm.packing import pack_pieces, tokenize_pieces
from casework.llm.shingle_join import keep_one_of_each
from casework.session import materialize
from casework.sources.export import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    return keep_good_documents(docs, train_line_model(docs, read_table(spark, tables_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that nearly repeat lines elsewhere."""
    return drop_duplicate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mix_sources(docs, repetition_rates(tempered_weights(docs)))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each piece of a document, and its place in the training sequences."""
    return pack_pieces(materialize(tokenize_pieces(docs, tokenizer_path()), "pieces"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
