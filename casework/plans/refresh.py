"""The dashboard's whole job: validate and type the export, write the prepared table,
the quarantined cells and every report, one folder each.

The prepared table is written once and read back, so the fifteen reports scan a
typed Parquet table (only the columns each one needs) instead of re-parsing the raw
export fifteen times, and each report's lineage starts at that table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.plans import reports
from casework.plans.prepare import prepare
from casework.plans.profiling import export_quarantine
from casework.sources.export import MissingColumnsError, check_columns, read_csv_files
from casework.sources.sink import report_sink

# The prepared table is deliberately not partitioned by cohort label: at scale every
# write task would emit one small file per label folder (millions of files), for at
# most a twofold saving on cohort reports, which already read only their columns.


def dashboard_refresh(spark: SparkSession, raw: DataFrame, output_dir: str, as_of=None, fmt: str = "parquet", totals: bool = False) -> DataFrame:
    """Write `<output_dir>/prepared_requests`, `<output_dir>/export_quarantine` and
    `<output_dir>/reports/<name>` for the fifteen reports, replacing earlier output.

    Fails before writing anything if a required column is missing, naming every
    missing one. Returns (report, n_rows) read back from what was written; with `totals`
    also the sums of each report's columns n and total_amount, null where it has none.
    """
    check_columns(raw)
    base = output_dir.rstrip("/")
    prepared_path = f"{base}/prepared_requests"
    prepared_df = prepare(raw, as_of)
    prepared_df.write.mode("overwrite").parquet(prepared_path)
    export_quarantine(raw).write.mode("overwrite").parquet(f"{base}/export_quarantine")
    # Read back with the known schema: partition values are never type-inferred.
    prepared = spark.read.schema(prepared_df.schema).parquet(prepared_path)
    built = {name: build(prepared) for name, build in reports.REPORTS.items()}
    written = report_sink(built, f"{base}/reports", fmt)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    counts = []
    for name, path in written.items():
        report = reader.load(path)
        sums = [F.count(F.lit(1)).alias("n_rows")]
        if totals:
            for column, total, kind in (("n", "total_n", "bigint"), ("total_amount", "total_amount", "decimal(38,2)")):
                sums.append(F.sum(column if column in report.columns else F.lit(None).cast(kind)).cast(kind).alias(total))
        counts.append(report.agg(*sums).select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, counts)


def folder_dashboard(spark: SparkSession, folder: str, output_dir: str, as_of=None) -> DataFrame:
    """A folder of CSV exports in, the dashboard's reports out; see `dashboard_refresh`.

    Files may differ in column order and carry more columns. Before anything is written, every file's
    header is checked; `MissingColumnsError` names each file that lacks required columns and these.
    The parsed records are kept in `<output_dir>/records`.
    """
    records = f"{output_dir.rstrip('/')}/records"
    try:
        rows = read_csv_files(spark, folder)
    except MissingColumnsError as error:
        raise MissingColumnsError(error.named) from None
    rows.write.mode("overwrite").parquet(records)
    return dashboard_refresh(spark, spark.read.parquet(records), output_dir, as_of, totals=True)
