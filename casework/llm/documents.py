"""Expressions that the document operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """A 128-bit hash of id and text, which tells documents apart even where ids are null or repeat."""
    return F.md5(F.concat_ws("\n", F.coalesce(F.col(id_col).cast("string"), F.lit("null")), text_or_empty(text_col)))
