"""Corpus jobs: each takes a session and the folder holding the Parquet tables (`documents`,
`labels`, `pages`, `embeddings`) and returns a DataFrame over whole tables and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.exact_dedup import exact_duplicates
from casework.llm.licence_scan import scan_licences
from casework.llm.line_dedup import mark_duplicate_lines
from casework.llm.line_quality import judge_documents, train_line_model
from casework.llm.mixing import mix_sources, repetition_rates, tempered_weights
from casework.llm.packing import pack_pieces, tokenize_pieces
from casework.llm.page_text import extract_main_text
from casework.llm.rule_quality import score_documents, train_rules
from casework.llm.shingle_join import near_duplicates
from casework.llm.text_stats import with_statistics
from casework.llm.top_scores import top_scores
from casework.session import materialize
from casework.sources.export import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The packing tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One epoch of documents in which large sources weigh less than their size."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, repetition_rates(tempered_weights(docs)))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring quality scores: a quarter of them."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a rule ensemble fitted on the labels not held out."""
    statistics = materialize(with_statistics(read_table(spark, tables_dir, "documents")), "text-statistics")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    model = train_rules(statistics, labels.select(F.col("doc_id").alias("id"), "quality"))
    scored = score_documents(statistics, model)
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the newest, with the largest id, stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every document that nearly repeat lines elsewhere."""
    return mark_duplicate_lines(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str, length: int = 2048) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = tokenize_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path(), length)
    pieces = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack_pieces(pieces, length).drop("key")


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether its lines are mostly content."""
    docs = read_table(spark, tables_dir, "documents")
    return judge_documents(docs, train_line_model(docs, read_table(spark, tables_dir, "labels")))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty vectors most like each twentieth one."""
    return top_scores(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
