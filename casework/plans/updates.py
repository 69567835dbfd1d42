"""Applying later daily re-exports (`request_updates`) to the base export.

The latest update of a request is found with one grouped `max` over a struct that
leads with `exported_at`: an aggregate that combines map-side, so repeated rows and
requests with very many re-exports cost one row per map task before the shuffle.
It is then joined to the base export on document_id as a many-to-one equi-join that
Spark plans as a sort-merge (or, when adaptive execution measures it small, a
broadcast) join. The joins also compare a hash of the id: an aggregate is already dealt out
by id, and only a second key makes Spark deal out both sides anew, which adaptive execution
needs to split a hot id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.cleaning import null_if_token
from casework.operators.sequence import consecutive_pairs

UPDATE_FIELDS = [
    "request_status",
    "bail_status",
    "total_bail_amount",
    "case1_bail_disposition",
    "case1_bail_disposition_date",
    "next_court_date",
]


def clean_updates(updates: DataFrame) -> DataFrame:
    """Update rows with missing-value tokens as null."""
    return updates.select(
        null_if_token("document_id").alias("document_id"),
        "exported_at",
        *[null_if_token(c).alias(c) for c in UPDATE_FIELDS],
    )


def latest_updates(updates: DataFrame, as_of=None, fields: list[str] = UPDATE_FIELDS) -> DataFrame:
    """One row per document_id: the fields of its update with the greatest exported_at
    (not after `as_of` when given), that exported_at, and the number of distinct exports.

    Rows equal in (document_id, exported_at) are copies, so ties carry equal values.
    """
    u = clean_updates(updates)
    if as_of is not None:
        u = u.filter(F.col("exported_at") <= F.lit(as_of).cast("timestamp_ntz"))
    latest = F.max(F.struct(F.col("exported_at"), *[F.col(c) for c in fields])).alias("latest")
    agg = u.groupBy("document_id").agg(latest, F.count_distinct("exported_at").alias("n_exports"))
    return agg.select("document_id", "latest.*", "n_exports")


def _apply(base: DataFrame, latest: DataFrame, ts_alias: str) -> DataFrame:
    b = base.select(
        null_if_token("document_id").alias("document_id"),
        *[null_if_token(c).alias(c) for c in UPDATE_FIELDS],
    )
    lat = latest.select(
        "document_id",
        F.hash("document_id").alias("_hash"),
        F.col("exported_at").alias("_ts"),
        *[F.col(c).alias(f"_u_{c}") for c in UPDATE_FIELDS],
    )
    joined = b.withColumn("_hash", F.hash("document_id")).join(lat, ["document_id", "_hash"], "left")
    has_update = F.col("_ts").isNotNull()
    return joined.select(
        "document_id",
        *[F.when(has_update, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in UPDATE_FIELDS],
        F.col("_ts").alias(ts_alias),
    )


def request_upsert(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Each base row with the field values of its request's latest re-export (nulls included), if any."""
    return _apply(base, latest_updates(updates), "last_exported_at")


def request_state_as_of(base: DataFrame, updates: DataFrame, as_of: str) -> DataFrame:
    """Each base row's status fields as they stood at `as_of`: the latest re-export not after it, else the base."""
    return _apply(base, latest_updates(updates, as_of=as_of), "state_exported_at")


def orphan_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct update rows whose document_id matches no base row (exact, case-sensitive)."""
    u = (
        clean_updates(updates)
        .select("document_id", "exported_at", "request_status", "bail_status")
        .dropDuplicates(["document_id", "exported_at"])
    )
    # Distinct ids first: combined map-side, so an id repeated on many base rows
    # becomes one row.
    known = base.select(null_if_token("document_id").alias("document_id")).distinct().withColumn("_hash", F.hash("document_id"))
    return u.withColumn("_hash", F.hash("document_id")).join(known, ["document_id", "_hash"], "left_anti").drop("_hash")


def current_requests(base: DataFrame, updates: DataFrame) -> DataFrame:
    """The full base export with request_status and total_bail_amount replaced by the latest re-export's."""
    latest = latest_updates(updates, fields=["request_status", "total_bail_amount"]).select(
        "document_id",
        F.hash("document_id").alias("_hash"),
        F.col("exported_at").alias("_ts"),
        F.col("request_status").alias("_u_request_status"),
        F.col("total_bail_amount").alias("_u_total_bail_amount"),
    )
    b = base.withColumn("_doc", null_if_token("document_id"))
    same = (b["_doc"] == latest["document_id"]) & (F.hash(b["_doc"]) == latest["_hash"])
    joined = b.join(latest, same, "left").drop(latest["document_id"])
    has_update = F.col("_ts").isNotNull()
    out = joined.withColumn(
        "request_status", F.when(has_update, F.col("_u_request_status")).otherwise(F.col("request_status"))
    ).withColumn(
        "total_bail_amount",
        F.when(has_update, F.col("_u_total_bail_amount")).otherwise(F.col("total_bail_amount")),
    )
    return out.select(*base.columns)


def status_transitions(updates: DataFrame) -> DataFrame:
    """Counts of bail-status changes between consecutive re-exports of the same request.

    Exports are ordered by exported_at, never by arrival. Consecutive pairs come from
    `consecutive_pairs`, which range-partitions on (request, exported_at), so even one
    request with a very large number of exports is spread over many tasks.
    """
    u = (
        clean_updates(updates)
        .select("document_id", "exported_at", "bail_status")
        .dropDuplicates(["document_id", "exported_at"])
    )
    pairs = consecutive_pairs(u, "document_id", "exported_at", "bail_status")
    changed = ~F.col("prev_value").eqNullSafe(F.col("bail_status"))
    return (
        pairs.filter(changed)
        .groupBy(F.col("prev_value").alias("from_status"), F.col("bail_status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
