"""Visits (sessions) of a client and the page-to-page moves inside them.

A visit of a client is a run of its requests in which no two consecutive
requests are more than ``gap`` apart. A naive ``Window.partitionBy(client)``
over requests puts every request of a client in one task, and one uptime
probe can send a large share of all traffic. Time is therefore cut into units
no longer than the gap: a visit can only end between units, so its start is
found on one row per client and unit, whatever the number of requests or
pages, and then joined back to what happened inside the units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblog_analytics.functions.timebuckets import floor_to_seconds
from weblog_analytics.workspace import evaluated_once

MICROS = 1_000_000
SLICE_SECONDS = 60

_BY_CLIENT = ("ip_address", "_unit")


def with_visit_start(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Adds ``session_start`` to rows of one client and time unit each, whose requests span ``_first`` to ``_last``."""
    by_client = Window.partitionBy("ip_address").orderBy("_unit")
    idle = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_client))
    opening = spans.withColumn("_opens", F.when(idle.isNull() | (idle > gap_seconds * MICROS), F.col("_first")))
    return opening.withColumn("session_start", F.max("_opens").over(by_client)).drop("_opens")


def client_sessions(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per visit: client, first and last time, requests, distinct endpoints, bytes.

    Requests are aggregated once per (client, gap-long unit, endpoint), with
    map-side combining. That table is kept, as it is read twice: to find where
    visits start, and to sum up what belongs to each.
    """
    t = F.col("event_time")
    unit = F.unix_micros(floor_to_seconds(t, gap_seconds))
    per_page = evaluated_once(
        records.where(t.isNotNull())
        .groupBy("ip_address", unit.alias("_unit"), "endpoint")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("content_size").alias("_bytes"),
             F.min(t).alias("_first"), F.max(t).alias("_last"))
    )
    spans = per_page.groupBy(*_BY_CLIENT).agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    starts = with_visit_start(spans, gap_seconds).select(*_BY_CLIENT, "session_start")
    return per_page.join(starts, [*_BY_CLIENT]).groupBy("ip_address", "session_start").agg(
        F.max("_last").alias("session_end"),
        F.sum("_n").alias("requests"),
        F.count_distinct("endpoint").alias("endpoints"),
        F.sum("_bytes").alias("bytes"),
    )


def is_page_view() -> Column:
    """Successful GET requests: the moves a visitor makes between pages."""
    return (F.col("method") == "GET") & (F.col("response_code") >= 200) & (F.col("response_code") <= 399)


def visit_pages(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The distinct pages viewed in each visit: client, ``session_start`` and ``page`` (the endpoint before '?')."""
    t = F.col("event_time")
    page = F.when(is_page_view(), F.substring_index("endpoint", "?", 1))
    per_page = evaluated_once(
        records.where(t.isNotNull())
        .groupBy("ip_address", F.unix_micros(floor_to_seconds(t, gap_seconds)).alias("_unit"), page.alias("page"))
        .agg(F.min(t).alias("_first"), F.max(t).alias("_last"))
    )
    spans = per_page.groupBy(*_BY_CLIENT).agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    starts = with_visit_start(spans, gap_seconds).select(*_BY_CLIENT, "session_start")
    return per_page.where(F.col("page").isNotNull()).join(starts, [*_BY_CLIENT]).select(
        "ip_address", "session_start", "page").distinct()


def entry_exit_pages(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per page, the visits that begin there, end there, and see no other page (bounces).

    What a visit needs is mergeable: its earliest and latest view and the
    smallest and largest page name, equal only if all views are of one page.
    So requests are summed up per client and time unit before any window runs,
    and a busy client costs one row per unit.
    """
    t = F.col("event_time")
    page = F.substring_index("endpoint", "?", 1)
    view = F.when(is_page_view(), F.struct(t.alias("t"), "file_id", "line_no", page.alias("page")))
    spans = (
        records.where(t.isNotNull())
        .groupBy("ip_address", F.unix_micros(floor_to_seconds(t, gap_seconds)).alias("_unit"))
        .agg(F.min(t).alias("_first"), F.max(t).alias("_last"), F.min(view).alias("_entry"), F.max(view).alias("_exit"),
             F.min(F.when(is_page_view(), page)).alias("_least"), F.max(F.when(is_page_view(), page)).alias("_greatest"))
    )
    visits = with_visit_start(spans, gap_seconds).groupBy("ip_address", "session_start").agg(
        F.min("_entry").alias("entry"), F.max("_exit").alias("exit"),
        (F.min("_least") == F.max("_greatest")).cast("int").alias("bounce"))
    ends = F.array(
        F.struct(F.col("entry.page").alias("endpoint"), F.lit(1).alias("entry"), F.lit(0).alias("exit"), "bounce"),
        F.struct(F.col("exit.page").alias("endpoint"), F.lit(0).alias("entry"), F.lit(1).alias("exit"), F.lit(0).alias("bounce")))
    return visits.where(F.col("entry").isNotNull()).select(F.inline(ends)).groupBy("endpoint").agg(
        F.sum("entry").alias("entries"), F.sum("exit").alias("exits"), F.sum("bounce").alias("bounces"))


def conversion_by_page(records: DataFrame, goal: str, gap_seconds: int = 1800) -> DataFrame:
    """Per page, the visits that viewed it and how many of them went on to a successful POST to ``goal``.

    Views after the first such POST earn no credit for it. A page counts in a
    visit if its first view there is not later than the visit's goal, so the
    first views per client, time unit and page are all that is kept.
    """
    t, page = F.col("event_time"), F.substring_index("endpoint", "?", 1)
    reached = (F.col("method") == "POST") & (page == goal) & (F.col("response_code") >= 200) & (F.col("response_code") <= 299)
    per_page = evaluated_once(
        records.where(t.isNotNull())
        .groupBy("ip_address", F.unix_micros(floor_to_seconds(t, gap_seconds)).alias("_unit"), F.when(is_page_view(), page).alias("page"))
        .agg(F.min(t).alias("_first"), F.max(t).alias("_last"), F.min(F.when(reached, t)).alias("_goal"))
    )
    spans = per_page.groupBy(*_BY_CLIENT).agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.min("_goal").alias("_goal"))
    visits = with_visit_start(spans, gap_seconds).select(
        *_BY_CLIENT, "session_start", F.min("_goal").over(Window.partitionBy("ip_address", "session_start")).alias("goal_at"))
    seen = (
        per_page.where(F.col("page").isNotNull()).drop("_goal").join(visits, [*_BY_CLIENT])
        .groupBy("ip_address", "session_start", "page").agg(F.min("_first").alias("_seen"), F.min("goal_at").alias("goal_at"))
        .where(F.col("goal_at").isNull() | (F.col("_seen") <= F.col("goal_at")))
    )
    counted = seen.groupBy("page").agg(F.count(F.lit(1)).alias("visits"), F.count("goal_at").alias("conversions"))
    return counted.withColumn("share", F.col("conversions") / F.col("visits"))


def concurrent_visits(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per UTC hour, the visits open in it, the most open at one instant, and the first instant with that many.

    A visit adds a row to each hour it touches, with the instants in the hour
    at which it opens and closes. These are summed per instant before an hour
    is put in order, so an hour has as many rows as it has distinct times.
    """
    t = F.col("event_time")
    spans = records.where(t.isNotNull()).groupBy(
        "ip_address", F.unix_micros(floor_to_seconds(t, gap_seconds)).alias("_unit")).agg(F.min(t).alias("_first"), F.max(t).alias("_last"))
    visits = with_visit_start(spans, gap_seconds).groupBy("ip_address", "session_start").agg(
        F.unix_micros(F.max("_last")).alias("_end"), F.unix_micros("session_start").alias("_start"))
    hour = 3600 * MICROS
    begun = lambda c: F.col(c) - F.pmod(F.col(c), F.lit(hour))
    hours = visits.select("_start", "_end", F.explode(F.sequence(begun("_start"), begun("_end"), F.lit(hour))).alias("_hour"))
    ends = F.array(
        F.struct(F.greatest("_start", "_hour").alias("_at"), F.lit(1).alias("opens"), F.lit(0).alias("closes")),
        F.struct(F.least("_end", F.col("_hour") + hour - 1).alias("_at"), F.lit(0).alias("opens"), F.lit(1).alias("closes")))
    instants = hours.select("_hour", F.inline(ends)).groupBy("_hour", "_at").agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
    so_far = Window.partitionBy("_hour").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A visit is still open at the instant it closes.
    is_open = F.sum("opens").over(so_far) - F.sum("closes").over(so_far) + F.col("closes")
    busiest = F.max(F.struct("_open", (-F.col("_at")).alias("_earliest")))
    return instants.withColumn("_open", is_open).groupBy("_hour").agg(F.sum("opens").alias("visits"), busiest.alias("_peak")).select(
        F.timestamp_micros("_hour").alias("hour"), "visits", F.col("_peak._open").alias("peak"),
        F.timestamp_micros(-F.col("_peak._earliest")).alias("peak_at"))


def endpoint_transitions(records: DataFrame, gap_seconds: int = 1800, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Counts of consecutive page views (from differs from to) within visits, and visits holding each pair.

    Visits are those of ``client_sessions``, cut by all requests; inside a
    visit only successful GET requests count, with the endpoint taken before
    '?', in (time, file_id, line_no) order. Requests are dealt out by client
    and slice of time, so a task orders one minute of a client at a time. The
    first view of a slice has no predecessor there; its predecessor is the
    client's last view before the slice, if that lies in the same visit. Both
    the moves and the slices' summaries read the same shuffled rows.
    """
    t = F.col("event_time")
    slice_seconds = min(slice_seconds, gap_seconds)
    timed = records.where(t.isNotNull()).select(
        "ip_address", F.unix_micros(floor_to_seconds(t, slice_seconds)).alias("_unit"), t, "file_id", "line_no",
        F.when(is_page_view(), F.substring_index("endpoint", "?", 1)).alias("_page"),
    ).repartition(*_BY_CLIENT)

    earlier = Window.partitionBy(*_BY_CLIENT).orderBy(t, "file_id", "line_no").rowsBetween(Window.unboundedPreceding, -1)
    moves = (
        timed.withColumn("_from", F.last("_page", ignorenulls=True).over(earlier))
        .where(F.col("_page").isNotNull() & ~F.col("_from").eqNullSafe(F.col("_page")))
        .groupBy(*_BY_CLIENT, "_from", "_page").agg(F.count(F.lit(1)).alias("_n"))
    )
    view = F.when(F.col("_page").isNotNull(), F.struct(t.alias("t"), "file_id", "line_no", F.col("_page").alias("page")))
    spans = timed.groupBy(*_BY_CLIENT).agg(F.min(t).alias("_first"), F.max(t).alias("_last"), F.max(view).alias("_view"))
    before = Window.partitionBy("ip_address").orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    visits = with_visit_start(spans, gap_seconds).select(
        *_BY_CLIENT, "session_start", F.last("_view", ignorenulls=True).over(before).alias("_before"))
    carried = F.when(F.col("_before.t") >= F.col("session_start"), F.col("_before.page"))
    # Every move has a visit; an outer join adds no filter to one side that would keep the shuffle from being shared.
    return (
        moves.join(visits, [*_BY_CLIENT], "left")
        .select("ip_address", "session_start", F.coalesce("_from", carried).alias("from_endpoint"),
                F.col("_page").alias("to_endpoint"), "_n")
        .where("from_endpoint <> to_endpoint")
        .groupBy("from_endpoint", "to_endpoint")
        .agg(F.sum("_n").alias("transitions"), F.count_distinct("ip_address", "session_start").alias("sessions"))
    )
