"""How requests and the dashboard's tables stood at any time, from the base export and both later routes.

At any moment a request has the values of its latest export up to then, full re-exports and status
updates alike; at equal times the full one counts. Before its first export the base rows hold.
Updates of a request that no full export or base row has named yet say nothing.

Histories are kept in folders that later runs add to. A run takes in the exports that no run before
has applied, and computes anew only the requests that these name, so arrival order doesn't matter.
Exports are one row per request and export time before any window, which bounds a request's rows by
the number of exports taken, however often one was delivered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import rules
from casework.functions.cleaning import null_if_token, parse_amount, parse_us_date
from casework.functions.formatting import percent, round_scaled
from casework.operators.asof import with_next
from casework.plans.updates import UPDATE_FIELDS
from casework.schema import CHARGE_TEXT_COLUMNS, CHARGE_TYPE_COLUMNS
from casework.session import path_exists

EXPORT_KEY = ["document_id", "exported_at", "is_full"]
# What the reports with a history read besides the updated fields.
CHARGE_COLUMNS = [*CHARGE_TYPE_COLUMNS, *CHARGE_TEXT_COLUMNS]


def _fields(columns: list[str], name: str) -> Column:
    return F.struct(*[null_if_token(c).alias(c) for c in columns]).alias(name)


def all_exports(reexports: DataFrame, updates: DataFrame) -> DataFrame:
    """Both routes as one → document_id, exported_at, is_full, state (the six updated fields) and, from
    full exports, charges. Repeated deliveries are one row."""
    none = F.lit(None).cast("struct<" + ", ".join(f"{c}: string" for c in CHARGE_COLUMNS) + ">").alias("charges")
    full = reexports.select("document_id", "exported_at", F.lit(True).alias("is_full"), _fields(UPDATE_FIELDS, "state"), _fields(CHARGE_COLUMNS, "charges"))
    status = updates.select("document_id", "exported_at", F.lit(False).alias("is_full"), _fields(UPDATE_FIELDS, "state"), none)
    return full.unionByName(status).dropDuplicates(EXPORT_KEY)


def request_history(base: DataFrame, exports: DataFrame) -> DataFrame:
    """The longest periods in which a request kept the same six values → document_id, valid_from,
    valid_to and these. `valid_from` is null for what the base export said, `valid_to` for what still
    holds. Base rows that disagree give no period."""
    rows = base.select("document_id", _fields(UPDATE_FIELDS, "state")).groupBy("document_id").agg(F.min("state").alias("low"), F.max("state").alias("high"))
    start = rows.select("document_id", F.lit(None).cast("timestamp_ntz").alias("exported_at"), F.lit(True).alias("is_full"), F.when(F.col("low").eqNullSafe(F.col("high")), F.col("low")).alias("state"))
    latest = exports.groupBy("document_id", "exported_at").agg(F.max(F.struct("is_full", "state")).alias("latest")).select("document_id", "exported_at", "latest.*")
    history = Window.partitionBy("document_id").orderBy(F.col("exported_at").asc_nulls_first())
    known = start.unionByName(latest).withColumn("known", F.max("is_full").over(history)).filter("known")
    changed = known.withColumn("before", F.lag("state").over(history)).filter("state IS NOT NULL AND NOT (state <=> before)")
    periods = changed.withColumn("valid_to", F.lead("exported_at").over(history))
    return periods.select("document_id", F.col("exported_at").alias("valid_from"), "valid_to", "state.*")


def hearing_outcomes(history: DataFrame, exports: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Every court date that still stood when its day began, with the bail status before it and in the
    next export of a later day → document_id, court_date, status_before, next_exported_at,
    status_after, missed."""
    day = F.col("court_date").cast("timestamp_ntz")
    stood = (F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    hearings = history.withColumn("court_date", parse_us_date("next_court_date")).filter(F.col("court_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")) & stood)
    hearings = hearings.select("document_id", "court_date", F.col("bail_status").alias("status_before"), F.date_add("court_date", 1).cast("timestamp_ntz").alias("from"))
    latest = exports.groupBy("document_id", "exported_at").agg(F.max_by("state.bail_status", "is_full").alias("status_after"))
    found = with_next(hearings, latest, "document_id", "from", "exported_at")
    missed = F.col("next.status_after").eqNullSafe(rules.FTA) & ~F.col("status_before").eqNullSafe(rules.FTA)
    return found.select("document_id", "court_date", "status_before", F.col("next.exported_at").alias("next_exported_at"), "next.status_after", missed.alias("missed"))


# Keeping a history: `<folder>/<table>/run=<n>` holds what a run computed, and `<folder>/applied/run=<n>`,
# written last, the exports it took in. A run that stopped before is done again.


def _runs(exports: DataFrame, folder: str) -> tuple[DataFrame | None, int]:
    """The exports applied by earlier runs, if any, and the number of the next run."""
    spark, path = exports.sparkSession, f"{folder}/applied"
    if not path_exists(spark, path):
        return None, 0
    applied = spark.read.parquet(path)
    return applied, (applied.agg(F.max("run")).first()[0] or 0) + 1


def _apply(base: DataFrame, exports: DataFrame, folder: str, table: str, compute: Callable[[DataFrame, DataFrame, DataFrame | None], DataFrame]) -> DataFrame:
    """Runs `compute(base, exports, applied exports)` for the requests that exports not applied before
    name, all of them in the first run → the table, of all runs."""
    applied, run = _runs(exports, folder)
    before = None
    fresh = exports.select(*EXPORT_KEY)
    if applied is not None:
        fresh = fresh.join(applied.select(*EXPORT_KEY), EXPORT_KEY, "left_anti")
        named = fresh.select("document_id").distinct()
        before = exports.join(applied.select(*EXPORT_KEY), EXPORT_KEY, "left_semi").join(named, "document_id", "left_semi")
        base, exports = base.join(named, "document_id", "left_semi"), exports.join(named, "document_id", "left_semi")
    if run == 0 or not fresh.isEmpty():
        compute(base, exports, before).write.mode("overwrite").parquet(f"{folder}/{table}/run={run}")
        fresh.write.mode("overwrite").parquet(f"{folder}/applied/run={run}")
        run += 1
    return exports.sparkSession.read.parquet(f"{folder}/{table}").filter(F.col("run") < run)


def update_request_history(base: DataFrame, exports: DataFrame, folder: str) -> DataFrame:
    """Brings the request history in `folder` up to date and returns it."""
    written = _apply(base, exports, folder.rstrip("/"), "periods", lambda rows, later, _: request_history(rows, later))
    # A request's latest run holds its whole history.
    latest = written.groupBy("document_id").agg(F.max("run").alias("run"))
    return written.join(latest, ["document_id", "run"], "left_semi").drop("run")


def _report_rows() -> Column:
    """The rows of the dashboard's tables that a request counts in, as (report, category)."""
    state = {c: F.col(f"state.{c}") for c in UPDATE_FIELDS}
    posted = rules.bail_request_status_of_raw(state["request_status"]) == rules.COMPLETED
    closed = (state["request_status"] == rules.COMPLETED) & (rules.case_status(rules.bail_status_merge(state["bail_status"])) == "Closed")
    disposition = rules.disposition_group(state["case1_bail_disposition"])
    offense = rules.highest_offense([F.col(f"charges.{c}") for c in CHARGE_TYPE_COLUMNS])
    dv = rules.any_keyword_match([f"charges.{c}" for c in CHARGE_TEXT_COLUMNS])
    categories = {
        "request_summary": rules.request_status_merge(state["request_status"]),
        "bail_status_summary": F.when(posted, rules.bail_status_merge(state["bail_status"])),
        "outcome_summary": F.when(closed, disposition),
        "charge_type_all": offense,
        "charge_type_closed": F.when(closed, offense),
        "dv_dispositions": F.when(closed & dv, disposition),
    }
    return F.array(*[F.struct(F.lit(r).alias("report"), c.alias("category")) for r, c in categories.items()])


def dashboard_changes(base: DataFrame, exports: DataFrame) -> DataFrame:
    """What each day with exports added to the dashboard's tables → day (null: the base export),
    report, category, n, amount. Sums of these up to a day are the tables as they stood at its end."""
    rows = base.select("document_id", _fields(UPDATE_FIELDS, "state"), _fields(CHARGE_COLUMNS, "charges")).groupBy("document_id", "state", "charges").agg(F.count(F.lit(1)).alias("rows"))
    version = F.struct("exported_at", "is_full", "state")
    days = exports.groupBy("document_id", F.to_date("exported_at").alias("day")).agg(
        F.max(version).alias("latest"), F.max(F.when(F.col("is_full"), F.struct("exported_at", "charges"))).alias("full")
    )
    history = Window.partitionBy("document_id").orderBy("day")
    days = days.select("document_id", "day", "latest.state", F.last("full", True).over(history)["charges"].alias("charges"), F.lead("day").over(history).alias("until"))
    # Until its first full export a request has all its base rows, with the updated fields.
    own = days.filter("charges IS NOT NULL").withColumn("rows", F.lit(1).cast("bigint"))
    updated = days.filter("charges IS NULL").drop("charges").join(rows.select("document_id", "charges", "rows"), "document_id")
    first = exports.groupBy("document_id").agg(F.to_date(F.min("exported_at")).alias("until"))
    start = rows.join(first, "document_id", "left").withColumn("day", F.lit(None).cast("date"))
    states = own.unionByName(updated).unionByName(start)
    ends = F.array(F.struct("day", F.col("rows").alias("n")), F.struct(F.col("until").alias("day"), (-F.col("rows")).alias("n")))
    lasting = F.filter(ends, lambda e: (e["n"] > 0) | e["day"].isNotNull())
    counted = states.select(parse_amount("state.total_bail_amount").alias("amount"), F.explode(_report_rows()).alias("row"), lasting.alias("ends")).filter("row.category IS NOT NULL")
    changes = counted.select("row.*", "amount", F.explode("ends").alias("end"))
    amount = F.sum(F.coalesce("amount", F.lit(0)) * F.col("end.n").cast("decimal(9,0)")).cast("decimal(28,2)")
    return changes.groupBy("end.day", "report", "category").agg(F.sum("end.n").alias("n"), amount.alias("amount"))


def update_dashboard_history(base: DataFrame, exports: DataFrame, folder: str) -> DataFrame:
    """Brings the dashboard history in `folder` up to date → day, report, category, n, pct, total_amount,
    for each day with an export; also written to `<folder>/history`.

    A run adds the changes of the requests it takes in, less what they added before, so a late export
    corrects the days from its own on.
    """
    def compute(rows: DataFrame, later: DataFrame, before: DataFrame | None) -> DataFrame:
        changes = dashboard_changes(rows, later)
        if before is None:
            return changes
        old = dashboard_changes(rows, before)
        return changes.unionByName(old.withColumn("n", -F.col("n")).withColumn("amount", -F.col("amount")))

    folder = folder.rstrip("/")
    changes = _apply(base, exports, folder, "changes", compute)
    by_day = changes.groupBy("day", "report", "category").agg(F.sum("n").alias("n"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
    # One value for each day with an export, so that categories without a change have one too.
    days = [r.day for r in exports.select(F.to_date("exported_at").alias("day")).distinct().orderBy("day").collect()]
    listed = F.explode(F.lit(days) if days else F.array().cast("array<date>"))
    every = by_day.select("report", "category").distinct().select("report", "category", listed.alias("day"))
    added = every.withColumns({"n": F.lit(0).cast("bigint"), "amount": F.lit(0).cast("decimal(28,2)"), "shown": F.lit(True)})
    steps = by_day.withColumn("shown", F.lit(False)).unionByName(added).groupBy("day", "report", "category").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.max("shown").alias("shown"))
    upto = Window.partitionBy("report", "category").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    totals = steps.select("day", "report", "category", "shown", F.sum("n").over(upto).alias("n"), F.sum("amount").over(upto).cast("decimal(28,2)").alias("amount")).filter("shown AND n > 0")
    share = round_scaled(percent(F.col("n"), F.sum("n").over(Window.partitionBy("day", "report"))), 1)
    amount = F.when(~F.col("report").startswith("charge_type"), F.col("amount"))
    totals.select("day", "report", "category", "n", share.alias("pct"), amount.alias("total_amount")).write.mode("overwrite").parquet(f"{folder}/history")
    return exports.sparkSession.read.parquet(f"{folder}/history")
