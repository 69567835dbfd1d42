"""Writing report tables: one folder per report, replaced on every run."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def _write(df: DataFrame, target: str, fmt: str) -> None:
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(target)


def report_sink(
    reports: Mapping[str, DataFrame], path: str, fmt: str = "parquet", parallel_jobs: int = 4
) -> dict[str, str]:
    """Write each report to `<path>/<name>` in `fmt` (parquet or csv), replacing earlier output.

    Reports are small aggregates whose jobs spend most of their time in scheduling, so
    up to `parallel_jobs` of them are submitted at once from driver threads; Spark
    runs their tasks side by side. CSV output carries a header line. Returns the
    folder written for each report.
    """
    targets = {name: f"{path.rstrip('/')}/{name}" for name in reports}
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        futures = [pool.submit(_write, df, targets[name], fmt) for name, df in reports.items()]
        for f in futures:
            f.result()
    return targets
