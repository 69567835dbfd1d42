"""Reading the bail-request export: tables, CSV files, validation and typing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.cleaning import null_if_token, parse_amount, parse_us_date
from casework.schema import (
    AMOUNT_COLUMNS,
    COLUMN_TO_HEADER,
    DATE_COLUMNS,
    HEADER_TO_COLUMN,
    OPTIONAL_HEADER_TO_COLUMN,
    REQUIRED_COLUMNS,
    REQUIRED_HEADERS,
)
from casework.sources.csv_text import explode_records, header, with_records


class MissingColumnsError(ValueError):
    """The export lacks required columns; `missing` names every one of them, `named` also its file if known."""

    def __init__(self, missing: list[str], files: list[str] | None = None):
        self.missing = missing
        self.named = missing if files is None else [f"{column} (in {file})" for column, file in zip(missing, files)]
        super().__init__("export is missing required columns: " + ", ".join(self.named))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def check_columns(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> None:
    """Raise `MissingColumnsError` naming every required column the frame lacks."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing)


def clean_export(raw: DataFrame) -> DataFrame:
    """The 52 required columns as text, missing-value tokens turned into null.

    Extra columns are dropped; a missing required column raises. No trimming or
    case change: categories are compared exactly downstream.
    """
    check_columns(raw)
    return raw.select(*[null_if_token(c).alias(c) for c in REQUIRED_COLUMNS])


def typed_export(raw: DataFrame, strict: bool = False) -> DataFrame:
    """The 52 required columns with amounts as decimal(18,2) and the birth date as a date.

    An amount is its trimmed text when that is a plain decimal number; a birth
    date is `M/d/yyyy` text that is a real calendar date. Anything else gives null,
    or with `strict=True` an amount or birth date that does not parse stops the job.
    """
    check_columns(raw)
    out = []
    for c in REQUIRED_COLUMNS:
        v = null_if_token(c)
        if c in AMOUNT_COLUMNS:
            out.append(parse_amount(v, strict=strict).alias(c))
        elif c in DATE_COLUMNS:
            out.append(parse_us_date(v, strict=strict).alias(c))
        else:
            out.append(v.alias(c))
    return raw.select(*out)


def rename_headers(df: DataFrame) -> DataFrame:
    """Rename CSV header names to column names; unknown headers are dropped."""
    mapping = {**HEADER_TO_COLUMN, **OPTIONAL_HEADER_TO_COLUMN}
    present = [h for h in df.columns if h in mapping]
    missing = [COLUMN_TO_HEADER[c] for c in REQUIRED_COLUMNS if COLUMN_TO_HEADER[c] not in df.columns]
    if missing:
        raise MissingColumnsError(missing)
    return df.select(*[F.col(f"`{h}`").alias(mapping[h]) for h in present])


def read_csv_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read many CSV export files whose column order may differ, one whole file per task row.

    Each file is read as one text value and parsed by header name (`csv_text`), so files
    with reordered or extra columns read correctly together. Output: source_file,
    record_no (1-based within the file), then the 52 columns as text, empty cells and
    missing-value tokens as null. Files lacking a required column raise
    `MissingColumnsError` naming every missing header and its file. Suited to many
    small-to-medium files; a single huge export is better read with `csv_scan`.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("source_file"), F.col("value").alias("content")
    )
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    # Header check first (parses only each file's first record); only faulty files come back.
    missing = F.array_except(required, header(F.col("content")))
    bad = files.select("source_file", missing.alias("missing")).filter(F.size("missing") > 0).collect()
    if bad:
        pairs = [(column, b["source_file"]) for b in sorted(bad) for column in b["missing"]]
        raise MissingColumnsError([column for column, _ in pairs], [file for _, file in pairs])
    return explode_records(with_records(files, "content"), ["source_file"], COLUMN_TO_HEADER)


def csv_scan(spark: SparkSession, path: str | list[str], multiline: bool = True) -> DataFrame:
    """Read CSV exports with a header line into text columns named like the table.

    Quoted fields may hold commas, doubled quotes and line breaks. Columns bind by
    header name, so a reordered file reads correctly; files read together in one call
    must share one column order (use `read_csv_files` for a mix). A file with quoted
    line breaks cannot be split, so large exports scale through many files (or
    Parquet) rather than one big file.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("quote", '"')
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("enforceSchema", False)
        .csv(path)
    )
    return rename_headers(df)
