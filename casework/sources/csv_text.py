"""Parse CSV text held in a column (one whole file per row) into records and fields.

Parsing runs as native Spark expressions: a quote-aware regular expression splits
the text into records, a second one splits each record into fields, and quoted
fields are unquoted. Quoted fields may hold commas, doubled quotes and line breaks;
records end in `\\n` or `\\r\\n`. Each file is parsed inside the task that holds it,
so the work spreads with the number of files and nothing passes through the driver.

The expressions use possessive quantifiers, so matching never backtracks and long
quoted fields (free-text notes) do not grow the regex engine's stack.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.schema import NULL_TOKENS

# Unquoted text up to a comma or line break; a quote or a lone \r inside it is text.
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
# A field is quoted only if it starts with a quote. The quoted part may end with the text.
_FIELD = rf'(?:"(?:[^"]++|"")*+(?:"|\z){_PLAIN}|(?!"){_PLAIN})'
# One record, up to a line break or the end of the text.
RECORD_PATTERN = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
# One field after its leading comma (a comma is put in front of every record, so no
# match is ever empty).
FIELD_PATTERN = rf",({_FIELD})"


def records(text: Column) -> Column:
    """Array of record strings; the empty match at the end of the text is dropped."""
    return F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1), lambda r: r != "")


def fields(record: Column) -> Column:
    """Array of a record's field texts, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            # The quoted part with its doubled quotes undone, then any text after it.
            F.concat(
                F.replace(F.regexp_extract(f, r'(?s)^"((?:[^"]++|"")*+)', 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(f, r'(?s)^"(?:[^"]++|"")*+"?(.*)$', 1),
            ),
        ).otherwise(f),
    )


def header(text: Column) -> Column:
    """The header names of a CSV text: its first record's fields, without splitting the rest."""
    return fields(F.regexp_extract(text, "^" + RECORD_PATTERN, 1))


def with_records(df: DataFrame, text_col: str) -> DataFrame:
    """Adds `header` (array of header names) and `body` (array of record strings after the header)."""
    recs = records(F.col(text_col))
    return df.withColumn("_recs", recs).select(
        "*",
        F.coalesce(fields(F.try_element_at(F.col("_recs"), F.lit(1))), F.array().cast("array<string>")).alias("header"),
        F.slice(F.col("_recs"), 2, F.greatest(F.size("_recs") - 1, F.lit(0))).alias("body"),
    ).drop("_recs")


def explode_records(df: DataFrame, keep: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """One row per body record: `keep` columns, `record_no` (1-based) and one text column per
    entry of `columns` (output name -> header name), matched by header name in any order.
    Empty cells and missing-value tokens become null.

    Header positions are looked up once per file, before the records are exploded,
    so the per-record projection is a plain indexed read of the field array. A file
    whose `body` is null gives no rows. The explode is an outer one followed by a
    filter on the generated position: a filter that the optimizer could push below
    the explode would re-run the record split for every condition it holds.
    """
    names = list(columns)
    positions = [
        F.array_position(F.col("header"), F.lit(columns[n])).cast("int").alias(f"_i{k}") for k, n in enumerate(names)
    ]
    per_file = df.select(*keep, *positions, "body")
    exploded = (
        per_file.select(*keep, *[f"_i{k}" for k in range(len(names))], F.posexplode_outer("body").alias("_pos", "_rec"))
        .filter(F.col("_pos").isNotNull())
        .withColumn("_fields", fields(F.col("_rec")))
    )
    values = exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        *[
            F.when(F.col(f"_i{k}") > 0, F.try_element_at(F.col("_fields"), F.col(f"_i{k}"))).alias(n)
            for k, n in enumerate(names)
        ],
    )
    return values.select(*keep, "record_no", *[F.when(~F.col(n).isin(*NULL_TOKENS), F.col(n)).alias(n) for n in names])
