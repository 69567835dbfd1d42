"""The requests as they stand now: the base export, later full-row exports and daily status updates
merged by export time, and what follows from that history.

The latest version of a request is one grouped `max` over a struct that leads with the export
time, so arrival order and repeated deliveries don't matter and each task sends one row per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import rules
from casework.functions.cleaning import null_if_token, parse_amount, parse_us_date
from casework.plans.updates import UPDATE_FIELDS
from casework.schema import REQUIRED_COLUMNS

# Request statuses, raw or already merged, whose bail is posted.
POSTED = [*rules.POSTED_REQUEST_STATUSES, "New or In Process"]
# Size of the filter that tells untouched requests. It is fixed, as every task holds the whole filter.
FILTER_BITS = 1 << 26
REMINDER_COLUMNS = ["facility", "attorney_name", "next_court_date", "document_id", "first_name", "last_name", "case1_case_number"]


def _cells(columns: list[str]) -> list[Column]:
    """The columns with missing-value tokens as null; ids are kept as they are."""
    return [F.col(c) if c == "document_id" else null_if_token(c).alias(c) for c in columns]


def _upto(exports: DataFrame, day: str | None) -> DataFrame:
    """The rows exported up to the end of `day`, if given."""
    if day is None:
        return exports
    return exports.filter(F.col("exported_at") < F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz"))


def _latest(exports: DataFrame, fields: list[str]) -> DataFrame:
    """The fields of each request's latest row."""
    latest = exports.groupBy("document_id").agg(F.max(F.struct("exported_at", *_cells(fields))).alias("latest"))
    return latest.select("document_id", "latest.*")


def split_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose `document_id` may be among `ids`, and those whose id surely isn't.

    Every id sets one of `FILTER_BITS` bits. Few rows land in the first part by chance as long as there are
    fewer ids than bits; with more, that part grows and stays right.
    """
    place = F.pmod(F.xxhash64("document_id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(63).cast("int")
    bits = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    words = F.broadcast(ids.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("bits")))
    found = rows.join(words, word == F.col("word"), "left").withColumn("found", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False)))
    return found.filter("found").select(*rows.columns), found.filter("NOT found").select(*rows.columns)


def current_requests(
    base: DataFrame, reexports: DataFrame, updates: DataFrame, day: str | None = None, columns: list[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """The request table now, or at the end of `day` → `columns`, `last_exported_at`.

    A request takes its latest full re-export, or else its base rows, repeated ones included. A
    status update later than that replaces the six updated fields, nulls included.
    `last_exported_at` is the export time of the newest row used, null for untouched base rows.

    What later exports say of a request is joined first, as it is narrow. Wide base rows are dealt out
    once, not sorted, and only if a later export may name their request; the others stay where they are.
    """
    fields = [c for c in columns if c != "document_id"]
    updated = [c for c in fields if c in UPDATE_FIELDS]
    reexports, updates = _upto(reexports, day), _upto(updates, day)
    latest = _latest(updates, updated).select("document_id", F.struct("exported_at", *updated).alias("update"))
    full = _latest(reexports, fields).join(latest, "document_id", "left")
    replaced = reexports.select("document_id", F.lit(True).alias("replaced")).distinct()
    later = replaced.join(latest, "document_id", "full").hint("shuffle_hash")
    named, unnamed = split_by_ids(base.select("document_id", *fields), reexports.select("document_id").unionByName(updates.select("document_id")))
    cells, never = _cells(["document_id", *fields]), F.lit(None).cast("timestamp_ntz").alias("exported_at")
    kept = named.select(*cells, never).join(later, "document_id", "left").filter("replaced IS NULL").drop("replaced")
    rows = full.unionByName(kept).unionByName(unnamed.select(*cells, never), allowMissingColumns=True)
    newer = F.col("update").isNotNull() & (F.col("exported_at").isNull() | (F.col("update.exported_at") > F.col("exported_at")))

    def now(c: str) -> Column:
        return F.when(newer, F.col(f"update.{c}")).otherwise(F.col(c))

    return rows.select(*[now(c).alias(c) if c in updated else c for c in columns], now("exported_at").alias("last_exported_at"))


def unknown_updates(base: DataFrame, reexports: DataFrame, updates: DataFrame) -> DataFrame:
    """Status updates that name a request in neither the base export nor a later one."""
    known = base.select("document_id").unionByName(reexports.select("document_id")).distinct()
    return updates.dropDuplicates(["document_id", "exported_at"]).join(known, "document_id", "left_anti")


def write_current_requests(base: DataFrame, reexports: DataFrame, updates: DataFrame, output_dir: str) -> str:
    """Write `<output_dir>/current_requests` and, set aside, `<output_dir>/unknown_updates`,
    replacing earlier output → the path of the request table."""
    path = f"{output_dir.rstrip('/')}/current_requests"
    unknown_updates(base, reexports, updates).write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/unknown_updates")
    current_requests(base, reexports, updates).write.mode("overwrite").parquet(path)
    return path


def court_reminders(base: DataFrame, reexports: DataFrame, updates: DataFrame, day: str) -> DataFrame:
    """Open posted cases, as known at the end of `day`, with a court date in the seven days after
    it; `n_cases` counts the requests to remind of at the same facility and attorney."""
    columns = [*REMINDER_COLUMNS, "request_status", "bail_status"]
    rows = current_requests(base, reexports, updates, day, columns)
    ahead = F.datediff("next_court_date", F.lit(day).cast("date"))
    due = (
        rows.filter(F.col("request_status").isin(*POSTED) & F.col("bail_status").isin(*rules.OPEN_BAIL_STATUSES))
        .withColumn("next_court_date", parse_us_date("next_court_date"))
        .filter(ahead.between(1, 7))
        .select(*REMINDER_COLUMNS)
        .distinct()
    )
    cases = due.groupBy(F.col("facility").alias("f"), F.col("attorney_name").alias("a")).agg(F.count_distinct("document_id").alias("n_cases"))
    same = F.col("facility").eqNullSafe(F.col("f")) & F.col("attorney_name").eqNullSafe(F.col("a"))
    return due.join(cases, same).select(*REMINDER_COLUMNS, "n_cases")


def _open_bail(rows: Column | int = 1) -> list[Column]:
    """Counts and money of `rows` open requests that have a row's statuses and amount."""
    is_open = F.coalesce(F.col("request_status").isin(*POSTED) & F.col("bail_status").isin(*rules.OPEN_BAIL_STATUSES), F.lit(False))
    amount = parse_amount("total_bail_amount")
    rows = F.lit(rows) if isinstance(rows, int) else rows

    def count(condition: Column) -> Column:
        return F.when(condition, rows).otherwise(0).cast("bigint")

    return [
        count(is_open).alias("n_open"),
        count(is_open & (F.col("bail_status") == rules.FTA)).alias("n_fta"),
        F.when(is_open & amount.isNotNull(), amount * rows.cast("decimal(9,0)")).otherwise(0).cast("decimal(28,2)").alias("open_amount"),
        count(is_open & amount.isNull()).alias("n_missing_amount"),
    ]


def open_bail_daily(base: DataFrame, reexports: DataFrame, updates: DataFrame) -> DataFrame:
    """Open posted requests, failures to appear and bail money tied up at the end of each day with
    an export → day, n_open, n_fta, open_amount, n_missing_amount.

    Only changes are summed: each request adds, on a day it was exported, what it counts for now
    less what it counted for before. Running totals over the days then start from the base export.
    """
    measures = ["n_open", "n_fta", "open_amount", "n_missing_amount"]
    fields = ["request_status", "bail_status", "total_bail_amount"]
    start = base.select(*_cells(["document_id", *fields])).select("document_id", *_open_bail())
    per_request = start.groupBy("document_id").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(m).alias(f"base_{m}") for m in measures])
    exports = reexports.select("document_id", "exported_at", F.lit(True).alias("full"), *_cells(fields)).unionByName(
        updates.select("document_id", "exported_at", F.lit(False).alias("full"), *_cells(fields))
    )
    days = exports.groupBy("document_id", F.to_date("exported_at").alias("day")).agg(
        F.max(F.struct("exported_at", "full", *fields)).alias("latest"), F.max("full").alias("full")
    )
    history = Window.partitionBy("document_id").orderBy("day")
    # A full re-export replaces all base rows of a request by one.
    rows = F.when(F.max("full").over(history), 1).otherwise(F.coalesce("rows", F.lit(0)))
    states = days.join(per_request, "document_id", "left").withColumn("rows", rows)
    bases = [F.coalesce(f"base_{m}", F.lit(0)).alias(f"base_{m}") for m in measures]
    states = states.select("document_id", "day", "rows", *bases, *[F.col(f"latest.{c}").alias(c) for c in fields])
    counted = states.select("document_id", "day", *[f"base_{m}" for m in measures], *_open_bail(F.col("rows")))
    changes = counted.select("day", *[(F.col(m) - F.coalesce(F.lag(m).over(history), f"base_{m}")).alias(m) for m in measures])
    first = per_request.select(F.lit(None).cast("date").alias("day"), *[F.col(f"base_{m}").alias(m) for m in measures])
    by_day = changes.unionByName(first).groupBy("day").agg(*[F.sum(m).alias(m) for m in measures])
    upto = Window.orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    totals = by_day.select("day", *[F.sum(m).over(upto).cast("decimal(28,2)" if m == "open_amount" else "bigint").alias(m) for m in measures])
    return totals.filter(F.col("day").isNotNull())


def request_change_log(base: DataFrame, reexports: DataFrame) -> DataFrame:
    """Every field that changed from one full export of a request to the next → document_id,
    exported_at, column_name, old_value, new_value.

    The first re-export is compared with the base row, unless the request has several base rows
    that differ. A request has one version per export, so its history stays short.
    """
    fields = [c for c in REQUIRED_COLUMNS if c != "document_id"]
    version = F.struct(*_cells(fields)).alias("version")
    # Dealt out by request before copies are dropped, so that the history needs no second shuffle.
    later = reexports.select("document_id", "exported_at", version).repartition("document_id").dropDuplicates(["document_id", "exported_at"])
    # Hashing the few ids spares sorting the wide base rows.
    first = (
        base.join(reexports.select("document_id").distinct().hint("shuffle_hash"), "document_id", "left_semi")
        .select("document_id", version)
        .groupBy("document_id")
        .agg(F.min("version").alias("version"), F.max("version").alias("other"))
        .filter(F.col("version").eqNullSafe(F.col("other")))
        .select("document_id", F.lit(None).cast("timestamp_ntz").alias("exported_at"), "version")
    )
    history = Window.partitionBy("document_id").orderBy(F.col("exported_at").asc_nulls_first())
    pairs = later.unionByName(first).withColumn("before", F.lag("version").over(history)).filter("before IS NOT NULL")
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"before.{c}").alias("old_value"), F.col(f"version.{c}").alias("new_value")) for c in fields]
    changed = F.filter(F.array(*cells), lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return pairs.select("document_id", "exported_at", F.inline(changed))
