"""Preparing a training corpus: toxic documents go, copies and near copies go, sources are mixed, sequences packed.

Every stage takes (spark, docs, data_dir) and returns a DataFrame that is written
as Parquet and read back as the next stage's ``docs``. All stages but the last
return the columns of ``documents``; the last returns one row per sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblog_analytics.llm.exact_copies import drop_copies
from weblog_analytics.llm.frames import stored
from weblog_analytics.llm.packing import pack_documents
from weblog_analytics.llm.simhash_groups import drop_near_copies
from weblog_analytics.llm.source_mix import mix_sources
from weblog_analytics.llm.toxicity import drop_toxic
from weblog_analytics.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each SimHash group."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares, in random order."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences that hold no document twice."""
    return pack_documents(docs)


STAGES = [
    ("toxicity filter", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
