"""Shares of the mix when some sources aren't named, and rows that are hard to tell apart."""

from __future__ import annotations

import pytest

from weblog_analytics.llm import source_mix


def _counts(mixed):
    return {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}


@pytest.fixture(scope="module")
def made(spark):
    """20,000 made-up documents, a tenth each of "few" and of no source, without an id."""
    return spark.range(20_000).selectExpr(
        "CAST(NULL AS bigint) AS doc_id", "concat('t', id) AS text",
        "CASE id % 10 WHEN 0 THEN 'few' WHEN 1 THEN NULL WHEN 2 THEN 'some' ELSE 'many' END AS source", "'x' AS COPY_NO")


def test_unnamed_sources_split_what_is_left(made):
    counts = _counts(source_mix.mix_sources(made, {"few": 0.5, "many": 0.25}))
    expected = {"few": 10_000, "many": 5_000, None: 2_500, "some": 2_500}
    assert all(abs(counts[source] - n) < 6 * (n * 5) ** 0.5 for source, n in expected.items())


def test_no_share_for_unnamed_sources_is_an_error(made):
    with pytest.raises(ValueError):
        source_mix.mix_sources(made, {"few": 0.5, "many": 0.5})
    named = made.where("source IN ('few', 'many')")
    counts = _counts(source_mix.mix_sources(named, {"few": 3, "many": 1, "absent": 4}))
    assert abs(counts["few"] / sum(counts.values()) - 0.75) < 0.03


def test_rows_without_id_are_spread_and_numbered(spark, made, scratch):
    mixed = source_mix.mix_sources(made, copy_column="copy_no")
    mixed.write.parquet(f"{scratch}/mixed")
    assert [c.lower() for c in mixed.columns].count("copy_no") == 1 and mixed.schema["copy_no"].dataType.typeName() == "integer"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in mixed.selectExpr("spark_partition_id() AS p").groupBy("p").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 0.5 * sum(sizes)
