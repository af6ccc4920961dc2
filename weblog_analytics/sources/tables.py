"""Readers for the tables the log jobs start from.

Every reader takes the folder that holds the tables, so the same jobs run on
a laptop copy or on the cluster's shared storage. Parquet scans keep column
pruning and filter pushdown: a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw line tables and their companions, as described for the log collection.
LOG_FILES = "log_files"
ACCESS_LINES = "access_lines"
FEED_LINES = "feed_lines"
ACCESS_RECORDS = "access_records"
CLIENT_FLAGS = "client_flags"

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("value", T.StringType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_FILES)


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCESS_LINES)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)


def access_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCESS_RECORDS)


def client_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLIENT_FLAGS)
