"""Jobs with learned or iterative results: bot scores, segments, forecast, link ranking, heavy hitters.

Quality figures (held-out AUC, backtest error) are written beside the
results in the run folder, so every run leaves its own evidence.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from weblog_analytics.operators import graph, models, sessions, sketches
from weblog_analytics.plans.batch_reports import line_records
from weblog_analytics.sources import tables
from weblog_analytics.sources.records import parse_lines
from weblog_analytics.workspace import run_dir

# The history the forecast learns from, the day it predicts and the start of
# the seven-day backtest.
HISTORY_START = dt.datetime(2024, 3, 4)
FORECAST_DAY = dt.datetime(2024, 4, 1)
BACKTEST_START = dt.datetime(2024, 3, 25)


def _write_metrics(spark: SparkSession, job: str, **values: float) -> str:
    out = run_dir(spark, f"{job}-metrics")
    row = [(k, float(v)) for k, v in values.items()]
    spark.createDataFrame(row, "metric string, value double").coalesce(1).write.json(out)
    return out


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """p_bot for every address seen in valid lines; held-out AUC goes to the metrics folder."""
    lines = parse_lines(tables.access_lines(spark, data_dir), keep=["value"])
    scores, auc = models.bot_classifier(models.client_profiles(lines), tables.client_flags(spark, data_dir))
    _write_metrics(spark, "bot-classifier", heldout_auc=auc)
    return scores


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segment of each address (k-means over client and user-agent features, k by silhouette)."""
    lines = parse_lines(tables.access_lines(spark, data_dir), keep=["value"])
    return models.client_clusters(models.client_profiles(lines))


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: dt.datetime = HISTORY_START,
    forecast_day: dt.datetime = FORECAST_DAY,
    backtest_start: dt.datetime = BACKTEST_START,
) -> DataFrame:
    """Hourly requests predicted for ``forecast_day``; the seven-day backtest MAPE goes to the metrics folder."""
    records = line_records(spark, data_dir)
    history = models.hourly_series(records, history_start, forecast_day).cache()
    train = history.where(history["hour"] < backtest_start.replace(tzinfo=dt.timezone.utc))
    actual = history.where(history["hour"] >= backtest_start.replace(tzinfo=dt.timezone.utc))
    backtest = models.seasonal_forecast(train, actual.select("hour"))
    _write_metrics(spark, "traffic-forecast", backtest_mape=models.mape(backtest, actual))
    targets = models.hourly_series(records.limit(0), forecast_day, forecast_day + dt.timedelta(days=1))
    forecast = models.seasonal_forecast(history, targets.select("hour"))
    return forecast


def endpoint_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of endpoints over the visit transition graph."""
    return graph.endpoint_rank(sessions.endpoint_transitions(line_records(spark, data_dir)))


def approx_heavy_clients(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Addresses sending at least ``share`` of all requests, from Misra-Gries summaries."""
    return sketches.heavy_hitters(line_records(spark, data_dir), "ip_address", share)
