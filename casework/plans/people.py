"""People behind the requests: distinct and repeat clients, first appearances and record clusters.

A person key is (first name, last name) trimmed and lower-cased plus the parsed
birth date; a row with any part missing has no key. Distinct counts are planned by
Spark as an aggregation on (group, key) first, so the shuffle is keyed by the person
and a group holding most rows (such as `Completed`) is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions import rules
from casework.functions.cleaning import (
    client_name_key,
    month_start,
    name_key,
    null_if_token,
    parse_created_at,
    parse_us_date,
)
from casework.operators.graph import linked_components


def person_columns(raw: DataFrame) -> DataFrame:
    """Adds first_key, last_key, dob, has_key, the raw-cleaned request_status and bail_request_status."""
    return raw.select(
        null_if_token("document_id").alias("document_id"),
        name_key(null_if_token("first_name")).alias("first_key"),
        name_key(null_if_token("last_name")).alias("last_key"),
        parse_us_date(null_if_token("date_of_birth")).alias("date_of_birth"),
        null_if_token("request_status").alias("request_status"),
        rules.bail_request_status_of_raw(null_if_token("request_status")).alias("bail_request_status"),
        null_if_token("created_at").alias("created_at"),
    ).withColumn(
        "has_key",
        F.col("first_key").isNotNull() & F.col("last_key").isNotNull() & F.col("date_of_birth").isNotNull(),
    )


def _person_key() -> Column:
    return F.when(F.col("has_key"), F.struct("first_key", "last_key", "date_of_birth"))


def distinct_people(raw: DataFrame) -> DataFrame:
    """Per bail request status: requests, distinct people, and rows without a person key."""
    p = person_columns(raw).filter(F.col("bail_request_status").isNotNull())
    return p.groupBy("bail_request_status").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct(_person_key()).alias("n_people"),
        F.count_if(~F.col("has_key")).alias("n_without_key"),
    )


def distinct_people_approx(raw: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per bail request status, an estimate of distinct people from a HyperLogLog sketch.

    With 2 ** 16 registers the standard error is about 0.4%, so a 2% error bound is more
    than four standard errors; each sketch is at most 64 KiB and merges map-side.
    """
    p = person_columns(raw).filter(F.col("bail_request_status").isNotNull())
    key = F.when(F.col("has_key"), F.xxhash64("first_key", "last_key", "date_of_birth"))
    return p.groupBy("bail_request_status").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)), F.lit(0)).cast("double").alias("n_people_estimate")
    )


def repeat_clients(raw: DataFrame) -> DataFrame:
    """People carrying two or more request rows, with distinct records and posted requests."""
    p = person_columns(raw).filter(F.col("has_key"))
    return (
        p.groupBy("first_key", "last_key", "date_of_birth")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_distinct("document_id").alias("n_documents"),
            F.count_if(F.col("request_status").isin(*rules.POSTED_REQUEST_STATUSES)).alias("n_posted"),
        )
        .filter(F.col("n_requests") >= 2)
    )


def new_people_monthly(raw: DataFrame) -> DataFrame:
    """Per creation month: requests, distinct people, and people whose first request month it is.

    Rows are reduced to one per (person, month) before anything else, so a person
    with many requests costs one row per month; each person's first month is then a
    window over those few rows.
    """
    from pyspark.sql import Window

    p = (
        person_columns(raw)
        .withColumn("month", month_start(parse_created_at("created_at")))
        .filter(F.col("has_key") & F.col("month").isNotNull())
    )
    per_person_month = p.groupBy("first_key", "last_key", "date_of_birth", "month").agg(
        F.count(F.lit(1)).alias("n")
    )
    first = F.min("month").over(Window.partitionBy("first_key", "last_key", "date_of_birth"))
    return (
        per_person_month.withColumn("first_month", first)
        .groupBy("month")
        .agg(
            F.sum("n").cast("bigint").alias("n_requests"),
            F.count(F.lit(1)).alias("n_people"),
            F.count_if(F.col("month") == F.col("first_month")).alias("n_new_people"),
        )
    )


def person_clusters(raw: DataFrame) -> DataFrame:
    """Group record ids into people: two ids are linked when rows of each share a
    name-and-birth-date key (K1: first and last name) or a client-name key (K2: the
    sorted words of the client name), directly or through a chain.

    Returns one row per distinct document_id: cluster_id (the smallest id in its
    cluster) and cluster_size (distinct ids in it). Each id is linked with the smallest id
    of its keys, so a key shared by very many records costs one link per record, never one
    per pair. The joins have a second, hashed key: Spark then deals out both sides anew and
    can split a key or cluster that holds a large part of all records.
    """
    dob = parse_us_date(null_if_token("date_of_birth"))
    fk = name_key(null_if_token("first_name"))
    lk = name_key(null_if_token("last_name"))
    ck = client_name_key(null_if_token("client_name"))
    base = raw.select(
        null_if_token("document_id").alias("document_id"),
        F.when(fk.isNotNull() & lk.isNotNull() & dob.isNotNull(),
               F.concat_ws("\u0001", F.lit("K1"), fk, lk, dob.cast("string"))).alias("k1"),
        F.when(ck.isNotNull() & dob.isNotNull(),
               F.concat_ws("\u0001", F.lit("K2"), ck, dob.cast("string"))).alias("k2"),
    ).filter(F.col("document_id").isNotNull())
    # Rows that repeat a key and id stay until the links are made, which drops them without a shuffle of all keys.
    edges = base.select("document_id", F.explode(F.array("k1", "k2")).alias("key")).filter(F.col("key").isNotNull())
    low = edges.groupBy("key").agg(F.min("document_id").alias("low"), F.max("document_id").alias("high")).filter("low < high")
    # Only shared keys are hashed; the long side need not be sorted.
    low = low.select("key", "low", F.hash("key").alias("h")).hint("shuffle_hash")
    links = edges.withColumn("h", F.hash("key")).join(low, ["key", "h"]).select(F.col("document_id").alias("a"), F.col("low").alias("b"))
    found = linked_components(links).withColumn("h", F.hash("component"))
    # Ids without a link are their own cluster, so only linked ones are counted.
    size = found.groupBy("component").agg(F.count(F.lit(1)).alias("size")).withColumn("h", F.hash("component"))
    found = found.join(size, ["component", "h"]).select(F.col("node").alias("document_id"), "component", "size")
    return (
        base.select("document_id").distinct()
        .join(found.hint("shuffle_hash"), "document_id", "left")
        .select("document_id", F.coalesce("component", "document_id").alias("cluster_id"), F.coalesce("size", F.lit(1)).cast("bigint").alias("cluster_size"))
    )
