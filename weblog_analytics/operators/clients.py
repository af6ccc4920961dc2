"""Who the clients are: distinct counts, first visits, users and behaviour profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblog_analytics.functions.timebuckets import utc_day, utc_minute
from weblog_analytics.operators.graph import connected_components
from weblog_analytics.operators.traffic import in_range, timed
from weblog_analytics.workspace import evaluated_once

ANONYMOUS_USER = "-"
REQUESTS_PER_TASK = 250_000  # whose different values one task holds


def distinct_clients_daily(records: DataFrame) -> DataFrame:
    r = timed(records).withColumn("day", utc_day(F.col("event_time")))
    return r.groupBy("day").agg(
        F.count_distinct("ip_address").alias("clients"),
        F.count_distinct(F.when(F.col("user_id") != ANONYMOUS_USER, F.col("user_id"))).alias("users"),
    )


def approx_distinct_clients_daily(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct addresses per day from mergeable HLL sketches (about 0.8% standard error at k=14).

    The sketch keeps exact coupons while a day has few addresses, so small
    days come out exact.
    """
    r = timed(records).withColumn("day", utc_day(F.col("event_time")))
    agg = r.groupBy("day").agg(F.hll_sketch_agg("ip_address", lg_config_k).alias("_sketch"))
    return agg.select("day", F.hll_sketch_estimate("_sketch").alias("clients"))


def new_clients_daily(records: DataFrame) -> DataFrame:
    """Per day, addresses seen for the first time ever versus returning ones.

    (address, day) pairs are pre-aggregated before the shuffle, so a hot
    address adds one row per day, not one per request.
    """
    days = timed(records).select("ip_address", utc_day(F.col("event_time")).alias("day"))
    active = days.distinct()
    first = F.min("day").over(Window.partitionBy("ip_address"))
    flagged = active.withColumn("_new", F.col("day") == first)
    return flagged.groupBy("day").agg(
        F.count_if(F.col("_new")).alias("new_clients"),
        F.count_if(~F.col("_new")).alias("returning_clients"),
    )


def authenticated_user_activity(records: DataFrame) -> DataFrame:
    r = records.where(F.col("user_id") != ANONYMOUS_USER)
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("ip_address").alias("addresses"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def _different_values(records: DataFrame, counted: Mapping[str, Column], requests: int) -> DataFrame:
    """Number of different values of each kind per address, null left out.

    Almost every request brings a value its address didn't have, so what a task must hold grows with
    its requests. More requests than one task should hold are therefore dealt to as many tasks as their
    number asks for before anything is held. A busy address is dealt over many of them by the minute,
    each of which keeps one of its equal values; those left are dealt once more, by value.
    """
    marked = [F.concat(F.lit(f"{i}:"), F.col(name).cast("string")) for i, name in enumerate(counted)]
    value = F.explode(F.array(*marked)).alias("value")
    named = [c.alias(name) for name, c in counted.items()]
    if requests <= REQUESTS_PER_TASK:
        seen = records.select("ip_address", *named).select("ip_address", value).distinct()
    else:
        tasks = max(records.sparkSession.sparkContext.defaultParallelism, ceil(requests / REQUESTS_PER_TASK))
        part = F.pmod(F.hash(utc_minute(F.col("event_time"))), F.lit(ceil(tasks / 4))).alias("part")
        dealt = records.select("ip_address", part, *named).repartition(tasks, "ip_address", "part")
        in_part = dealt.select("ip_address", "part", value).distinct()
        seen = in_part.select("ip_address", "value").repartition(tasks, "ip_address", "value").distinct()
    return seen.groupBy("ip_address").agg(
        *[F.count_if(F.col("value").startswith(f"{i}:")).alias(name) for i, name in enumerate(counted)])


def client_features(records: DataFrame, shares: Sequence[Column] = (), values: Mapping[str, Column] | None = None) -> DataFrame:
    """One behaviour profile per address: volume, variety, error and HEAD shares, size, activity and login.

    ``shares`` are further aggregates, ``values`` further texts of which the different ones are counted.
    The aggregates are evaluated at once, since their sum of requests tells how many tasks the values need.
    """
    counted = {"endpoints": F.col("endpoint"), "active_minutes": F.unix_seconds(utc_minute(F.col("event_time"))), **(values or {})}
    n = F.count(F.lit(1))
    measured = evaluated_once(records.groupBy("ip_address").agg(
        n.alias("requests"),
        (F.count_if(F.col("method") == "HEAD") / n).alias("head_share"),
        (F.count_if(in_range("response_code", 400, 599)) / n).alias("error_share"),
        (F.count_if(F.col("response_code") == 404) / n).alias("not_found_share"),
        F.avg(F.col("content_size").cast("double")).alias("avg_size"),
        F.max((F.col("user_id") != ANONYMOUS_USER).cast("int")).alias("has_user"),
        *shares,
    ))
    requests = measured.agg(F.sum("requests")).first()[0] or 0
    profiles = measured.join(_different_values(records, counted, requests), "ip_address")
    first = ["ip_address", "requests", "endpoints", "head_share", "error_share", "not_found_share", "avg_size", "active_minutes", "has_user"]
    return profiles.select(*first, *[c for c in profiles.columns if c not in first])


def visitor_groups(records: DataFrame) -> DataFrame:
    """Addresses joined into visitors through the users they share, directly or over a chain of addresses.

    Addresses and users are the nodes of a graph with a link for each user
    seen at an address, so a user shared by many addresses adds one link per
    address, not one per pair. Nodes carry their kind as first letter; ``a``
    sorts before ``u``, so the smallest node of a visitor is its smallest
    address. Every user is a node of one component, which makes the numbers of
    addresses and users plain counts of nodes.
    """
    seen = evaluated_once(records.groupBy("ip_address", "user_id").agg(F.count(F.lit(1)).alias("requests")))
    links = seen.where(F.col("user_id") != ANONYMOUS_USER).select(
        F.concat(F.lit("a"), "ip_address").alias("address"), F.concat(F.lit("u"), "user_id").alias("user"))
    members = connected_components(links)
    is_address = F.col("node").startswith("a")
    sizes = members.groupBy(F.substring("root", 2, 1 << 30).alias("visitor")).agg(
        (F.count_if(is_address) + 1).alias("addresses"), F.count_if(~is_address).alias("users"))
    joined = members.where(is_address).select(
        F.substring("node", 2, 1 << 30).alias("ip_address"), F.substring("root", 2, 1 << 30).alias("visitor"))
    return (
        seen.groupBy("ip_address").agg(F.sum("requests").alias("requests"))
        .join(joined, "ip_address", "left")
        .withColumn("visitor", F.coalesce("visitor", "ip_address"))
        .join(sizes, "visitor", "left")
        .select("ip_address", "visitor", F.coalesce("addresses", F.lit(1)).cast("bigint").alias("addresses"),
                F.coalesce("users", F.lit(0)).cast("bigint").alias("users"), "requests")
    )


def client_retention(records: DataFrame) -> DataFrame:
    """Of the addresses first seen in a week, how many are seen again in each week after.

    Weeks begin on Monday, 00:00 UTC. Records dated before 1971 come from
    clocks that were never set and would found a cohort of their own, so they
    are left out. Requests shrink to one row per address and week before any
    address is gathered.
    """
    day = F.datediff(utc_day(F.col("event_time")), F.lit("1969-12-29").cast("date"))
    dated = timed(records).where(F.unix_seconds("event_time") >= 365 * 86400)
    active = dated.select("ip_address", F.floor(day / 7).cast("int").alias("week")).distinct()
    cohorts = active.withColumn("cohort", F.min("week").over(Window.partitionBy("ip_address")))
    kept = cohorts.groupBy("cohort", (F.col("week") - F.col("cohort")).alias("weeks_later")).agg(F.count(F.lit(1)).alias("clients"))
    return kept.select(
        F.date_add(F.lit("1969-12-29").cast("date"), F.col("cohort") * 7).alias("cohort_week"), "weeks_later", "clients",
        (F.col("clients") / F.max("clients").over(Window.partitionBy("cohort"))).alias("share"))
