"""Learned views of the traffic: bot scores, client segments and an hourly forecast.

Models are trained with Spark ML on the per-client feature table, so
training reads a distributed DataFrame and scoring is a distributed
``transform``; no rows are collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblog_analytics.functions.timebuckets import MICROS_PER_SECOND, utc_hour
from weblog_analytics.operators.clients import client_features
from weblog_analytics.workspace import evaluated_once

AGENT_FEATURES = ("crawler_agent_share", "tool_agent_share", "no_agent_share", "log_agents")

# User-agent texts that announce automated clients: crawlers and monitors,
# and scripting tools and HTTP libraries.
CRAWLER_AGENT = r"(?i)(bot|crawl|spider|probe|monitor|slurp)"
TOOL_AGENT = r"(?i)(curl|wget|python|go-http|java|libwww|httpclient|okhttp|scrapy)"


def client_profiles(lines: DataFrame) -> DataFrame:
    """``client_features`` and, from the raw ``value``, each address's shares of crawler, tool and missing user agents.

    The agent is the last quoted text of a combined-format line; lines in
    common format carry none.
    """
    agent = F.regexp_extract(F.col("value"), r'"([^"]*)"\s*$', 1)
    profiles = client_features(
        lines.withColumn("agent", agent),
        shares=[
            F.avg(F.col("agent").rlike(CRAWLER_AGENT).cast("double")).alias("crawler_agent_share"),
            F.avg(F.col("agent").rlike(TOOL_AGENT).cast("double")).alias("tool_agent_share"),
            F.avg((F.col("agent") == "").cast("double")).alias("no_agent_share"),
        ],
        values={"agents": F.col("agent")},
    )
    return profiles.withColumn("log_agents", F.log1p("agents")).drop("agents")


HOLDOUT_BUCKETS = 5


def model_features(features: DataFrame) -> DataFrame:
    """Scale-free numeric inputs derived from ``client_profiles`` (or ``client_features``), kept for the fits that follow."""
    return evaluated_once(features.select(
        "ip_address",
        F.log1p("requests").alias("log_requests"),
        F.log1p("endpoints").alias("log_endpoints"),
        (F.col("endpoints") / F.col("requests")).alias("endpoint_ratio"),
        "head_share", "error_share", "not_found_share",
        F.log1p(F.coalesce(F.col("avg_size"), F.lit(0.0))).alias("log_avg_size"),
        F.log1p("active_minutes").alias("log_active_minutes"),
        (F.col("requests") / F.greatest(F.col("active_minutes"), F.lit(1))).alias("requests_per_minute"),
        F.col("has_user").cast("double").alias("has_user"),
        *[c for c in AGENT_FEATURES if c in features.columns],
    ))


def latest_labels(flags: DataFrame) -> DataFrame:
    """Each reviewed address's latest label (null review times count as oldest; a tie goes to 'bot')."""
    w = Window.partitionBy("ip_address").orderBy(
        F.col("reviewed_at").desc_nulls_last(), F.when(F.col("label") == "bot", 0).otherwise(1)
    )
    latest = flags.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1)
    return latest.select("ip_address", (F.col("label") == "bot").cast("double").alias("is_bot"))


def held_out(ip: str = "ip_address") -> F.Column:
    """A fixed fifth of addresses, chosen by a hash of the address text."""
    return F.pmod(F.xxhash64(F.col(ip)), F.lit(HOLDOUT_BUCKETS)) == 0


def bot_classifier(features: DataFrame, flags: DataFrame) -> tuple[DataFrame, float]:
    """p_bot for every address, and the area under the ROC curve on the held-out labelled fifth.

    Regularised logistic regression on the standardised feature table: with noisy labels on a few
    hundred addresses it generalises better than tree ensembles. Labelled
    addresses outside the held-out fifth train the model.
    """
    x = model_features(features)
    inputs = [c for c in x.columns if c != "ip_address"]
    labelled = x.join(latest_labels(flags), "ip_address")
    train = labelled.where(~held_out())
    test = labelled.where(held_out())
    assembler = VectorAssembler(inputCols=inputs, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(labelCol="is_bot", featuresCol="features", regParam=0.1)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="is_bot", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    auc = evaluator.evaluate(model.transform(test)) if test.limit(1).count() else float("nan")
    scored = model.transform(x).select("ip_address", vector_to_array("probability")[1].alias("p_bot"))
    return scored, auc


def client_clusters(features: DataFrame, ks: tuple[int, ...] = (3, 4, 5, 6), seed: int = 11) -> DataFrame:
    """Behaviour segments: k-means on standardised client features, cluster ids ordered by size.

    The number of segments is the k among ``ks`` with the best silhouette;
    every fit and score is a distributed Spark ML job over the feature table.
    """
    x = model_features(features)
    inputs = [c for c in x.columns if c != "ip_address"]
    scaling = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
    ])
    prepared = scaling.fit(x).transform(x).select("ip_address", "features")
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="segment")
    best = None
    for k in ks:
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(prepared)
        score = evaluator.evaluate(model.transform(prepared))
        if best is None or score > best[0]:
            best = (score, model)
    assigned = best[1].transform(prepared).select("ip_address", "segment")
    sizes = assigned.groupBy("segment").agg(F.count(F.lit(1)).alias("_size"))
    order = Window.orderBy(F.col("_size").desc(), F.col("segment").asc())
    ids = sizes.select("segment", (F.row_number().over(order) - 1).cast("int").alias("cluster"), "_size")
    return assigned.join(ids, "segment").select("ip_address", "cluster", F.col("_size").alias("cluster_size"))


def hourly_series(records: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Requests per UTC hour in [start, end), with hours without requests as 0."""
    spark = records.sparkSession
    start_us = int(start.replace(tzinfo=dt.timezone.utc).timestamp()) * MICROS_PER_SECOND
    hours = int((end - start).total_seconds() // 3600)
    grid = spark.range(hours).select(
        F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(3600 * MICROS_PER_SECOND)).alias("hour")
    )
    counts = (
        records.where(F.col("event_time").isNotNull())
        .groupBy(utc_hour(F.col("event_time")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return grid.join(counts, "hour", "left").select("hour", F.coalesce("requests", F.lit(0)).alias("requests"))


def _weekday_hour(ts: str) -> list[F.Column]:
    secs = F.unix_seconds(F.col(ts))
    days = F.floor(secs / 86400)
    return [F.pmod(days + 3, F.lit(7)).alias("weekday"), F.pmod(F.floor(secs / 3600), F.lit(24)).alias("hod")]


def seasonal_forecast(history: DataFrame, target_hours: DataFrame) -> DataFrame:
    """Forecast each target hour as the median of past counts at the same weekday and hour of day.

    The median of the weekly profile shrugs off a one-off incident in one of
    the past weeks.
    """
    profile = history.select(*_weekday_hour("hour"), "requests").groupBy("weekday", "hod").agg(
        F.median("requests").alias("predicted")
    )
    targets = target_hours.select("hour", *_weekday_hour("hour"))
    return targets.join(profile, ["weekday", "hod"], "left").select(
        "hour", F.coalesce(F.col("predicted"), F.lit(0.0)).cast("double").alias("predicted")
    )


def mape(forecast: DataFrame, actual: DataFrame, min_requests: int = 10) -> float:
    """Mean absolute percentage error over hours with at least ``min_requests`` actual requests."""
    joined = forecast.join(actual, "hour").where(F.col("requests") >= min_requests)
    err = F.abs(F.col("predicted") - F.col("requests")) / F.col("requests")
    value = joined.agg(F.avg(err)).first()[0]
    return float(value) if value is not None else float("nan")
