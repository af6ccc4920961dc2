"""Time series and breakdowns of traffic: per hour, day, minute, class and section.

Every series is keyed on UTC buckets computed from the instant itself, so
results do not depend on the session time zone. Look-back baselines and runs
of consecutive minutes are computed without a global window: the per-minute
table is spread to the minutes it influences and re-aggregated, which keeps
the work partitioned however long the observed span is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblog_analytics.functions.timebuckets import utc_day, utc_hour, utc_minute
from weblog_analytics.functions.urls import percent_decoded, query_value
from weblog_analytics.operators.counts import numbered
from weblog_analytics.operators.statistics import ranked


def timed(records: DataFrame) -> DataFrame:
    """Records whose date reads as a real time."""
    return records.where(F.col("event_time").isNotNull())


def in_range(col: str, low: int, high: int) -> Column:
    return (F.col(col) >= low) & (F.col(col) <= high)


def status_class(code: Column) -> Column:
    """First digit of the code followed by 'xx'; codes below 100 give '0xx'."""
    return F.concat((code / 100).cast("int").cast("string"), F.lit("xx"))


def path_of(endpoint: Column) -> Column:
    """The endpoint text before the first '?'."""
    return F.substring_index(endpoint, "?", 1)


def hourly_traffic(records: DataFrame) -> DataFrame:
    r = timed(records).withColumn("hour", utc_hour(F.col("event_time")))
    return r.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("content_size").alias("bytes"),
        F.count_distinct("ip_address").alias("clients"),
        F.count_if(in_range("response_code", 400, 499)).alias("client_errors"),
        F.count_if(in_range("response_code", 500, 599)).alias("server_errors"),
    )


def status_class_daily(records: DataFrame) -> DataFrame:
    r = timed(records).select(
        utc_day(F.col("event_time")).alias("day"), status_class(F.col("response_code")).alias("status_class")
    )
    per_class = r.groupBy("day", "status_class").agg(F.count(F.lit(1)).alias("requests"))
    per_day = per_class.groupBy("day").agg(F.sum("requests").alias("_day_total"))
    return per_class.join(per_day, "day").select(
        "day", "status_class", "requests", (F.col("requests") / F.col("_day_total")).alias("share")
    )


def error_rate_by_endpoint(records: DataFrame, min_hits: int = 100) -> DataFrame:
    r = records.select(path_of(F.col("endpoint")).alias("endpoint"), "response_code")
    agg = r.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(in_range("response_code", 400, 499)).alias("client_errors"),
        F.count_if(in_range("response_code", 500, 599)).alias("server_errors"),
    )
    return agg.where(F.col("hits") >= min_hits).withColumn(
        "error_share", (F.col("client_errors") + F.col("server_errors")) / F.col("hits")
    )


def top_endpoints_per_day(records: DataFrame, k: int = 10) -> DataFrame:
    r = timed(records).select(utc_day(F.col("event_time")).alias("day"), "endpoint")
    counts = r.groupBy("day", "endpoint").agg(F.count(F.lit(1)).alias("hits"))
    top = ranked(counts, ["day"], [F.col("hits").desc(), F.col("endpoint").asc()], k)
    return top.select("day", F.col("rank").cast("int"), "endpoint", "hits")


def not_found_endpoints(records: DataFrame, k: int = 50) -> DataFrame:
    r = records.where(F.col("response_code") == 404)
    agg = r.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip_address").alias("clients")
    )
    return numbered(agg, [F.col("hits").desc(), F.col("endpoint").asc()], k).select(
        "rank", "endpoint", "hits", "clients"
    )


def bandwidth_by_client(records: DataFrame, k: int = 100) -> DataFrame:
    agg = records.groupBy("ip_address").agg(
        F.sum("content_size").alias("bytes"), F.count(F.lit(1)).alias("requests")
    )
    return numbered(agg, [F.col("bytes").desc(), F.col("ip_address").asc()], k).select(
        "rank", "ip_address", "bytes", "requests"
    )


def method_protocol_cube(records: DataFrame) -> DataFrame:
    """Counts for every (method, protocol, status class) and all their subtotals.

    ``level`` is the number of totalled columns; the grand total (level 3)
    is present even for empty input.
    """
    r = records.select("method", "protocol", status_class(F.col("response_code")).alias("status_class"))
    cube = r.cube("method", "protocol", "status_class").agg(
        F.count(F.lit(1)).alias("requests"),
        (F.grouping("method") + F.grouping("protocol") + F.grouping("status_class")).cast("int").alias("level"),
    )
    zero = records.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("method"), F.lit(None).cast("string").alias("protocol"),
        F.lit(None).cast("string").alias("status_class"), F.lit(3).alias("level"),
        F.lit(0).cast("bigint").alias("requests"),
    )
    keys = ["method", "protocol", "status_class", "level"]
    both = cube.select(*keys, "requests").unionByName(zero)
    return both.groupBy(*keys).agg(F.max("requests").alias("requests"))


def endpoint_prefix_rollup(records: DataFrame) -> DataFrame:
    """Requests and bytes by first path segment and by first two segments.

    Segments are the non-empty pieces between '/' of the path before '?'.
    Level 0 rows are (prefix1, prefix2) pairs; level 1 rows total a prefix1.
    """
    path = path_of(F.col("endpoint"))
    seg1 = F.regexp_extract(path, r"^/*([^/]+)", 1)
    seg2 = F.regexp_extract(path, r"^/*[^/]+/+([^/]+)", 1)
    r = records.select(
        F.concat(F.lit("/"), seg1).alias("prefix1"),
        F.when(seg2 != "", F.concat(F.lit("/"), seg1, F.lit("/"), seg2)).alias("prefix2"),
        "content_size",
    )
    agg = r.groupingSets([["prefix1", "prefix2"], ["prefix1"]], "prefix1", "prefix2").agg(
        F.grouping("prefix2").cast("int").alias("level"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("content_size").alias("bytes"),
    )
    return agg.select("prefix1", "prefix2", "level", "requests", "bytes")


def minute_counts(records: DataFrame) -> DataFrame:
    r = timed(records).withColumn("minute", utc_minute(F.col("event_time")))
    return r.groupBy("minute").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(in_range("response_code", 500, 599)).alias("server_errors"),
    )


def traffic_spikes(records: DataFrame, factor: float = 3.0, min_requests: int = 20) -> DataFrame:
    """Minutes with at least ``min_requests`` and more than ``factor`` times the previous hour's mean.

    Each minute's count is spread to the 60 minutes that follow it and summed
    there, which is the previous-hour total of every minute (empty minutes
    count 0) without ordering the whole series in one task.
    """
    per_minute = minute_counts(records).select("minute", "requests")
    ahead = per_minute.select("minute", "requests", F.explode(F.sequence(F.lit(1), F.lit(60))).alias("_ahead"))
    spread = ahead.select(
        F.timestamp_seconds(F.unix_seconds("minute") + F.col("_ahead") * 60).alias("minute"),
        F.col("requests").alias("_before"),
    )
    window_sum = spread.groupBy("minute").agg(F.sum("_before").alias("_hour_total"))
    joined = per_minute.join(window_sum, "minute", "left")
    baseline = F.coalesce(F.col("_hour_total"), F.lit(0)) / 60.0
    return joined.select("minute", "requests", baseline.alias("baseline")).where(
        (F.col("requests") >= min_requests) & (F.col("requests") > factor * F.col("baseline"))
    )


def error_bursts(records: DataFrame, min_errors: int = 5, min_share: float = 0.2) -> DataFrame:
    """Minutes with many server errors; ``burst_start`` is the first minute of each consecutive run.

    Runs are found inside each day (at most 1,440 minutes). Those that touch
    midnight, at most two a day, are then joined to the run of the day before.
    """
    per_minute = minute_counts(records).withColumn(
        "error_share", F.col("server_errors") / F.col("requests")
    )
    hits = per_minute.where(
        (F.col("server_errors") >= min_errors) & (F.col("error_share") >= min_share)
    ).withColumn("_at", F.expr("unix_seconds(minute) div 60"))
    in_day = Window.partitionBy(F.floor(F.col("_at") / 1440)).orderBy("_at")
    begins = F.coalesce(F.lag("_at").over(in_day) != F.col("_at") - 1, F.lit(True))
    runs = hits.withColumn("_begin", F.when(begins, F.col("_at"))).withColumn(
        "_begin", F.last("_begin", ignorenulls=True).over(in_day))
    edges = runs.groupBy("_begin").agg(F.max("_at").alias("_end")).where(
        (F.pmod("_begin", F.lit(1440)) == 0) | (F.pmod("_end", F.lit(1440)) == 1439))
    by_time = Window.orderBy("_begin")
    opens = F.coalesce(F.lag("_end").over(by_time) != F.col("_begin") - 1, F.lit(True))
    joined = edges.withColumn("_first", F.when(opens, F.col("_begin"))).select(
        "_begin", F.last("_first", ignorenulls=True).over(by_time).alias("_first"))
    return runs.join(joined, "_begin", "left").withColumn(
        "burst_start", F.timestamp_seconds(F.coalesce("_first", "_begin") * 60)
    ).select(
        "minute", "requests", "server_errors", "error_share", "burst_start"
    )


def search_terms(records: DataFrame, name: str = "q") -> DataFrame:
    """What visitors searched for: searches and distinct clients per term.

    The term is the value of query parameter ``name``, decoded, in lower case
    and with single spaces. Values that can't be decoded or are empty are no
    searches.
    """
    decoded = F.lower(percent_decoded(query_value(F.col("endpoint"), name)))
    term = F.trim(F.regexp_replace(decoded, " +", " "))
    return records.select(term.alias("term"), "ip_address").where("term <> ''").groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("ip_address").alias("clients"))


def broken_link_sources(referred: DataFrame) -> DataFrame:
    """Pages that link to missing ones: hits, distinct clients and latest time per referrer and missing endpoint."""
    return referred.where(F.col("response_code") == 404).groupBy("referrer", "endpoint").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip_address").alias("clients"),
        F.max("event_time").alias("last_seen"))
