"""Mixing sources to target weights by Poisson replication.

Every source gets a repetition rate: its target share of the mix divided by
its share of the documents. Each document's number of copies is a Poisson draw
with that mean, taken by inverting the distribution at a hash of the document
and the seed, so a rerun, a retried task or a single document looked at alone
gives the same copies. The copies are then dealt out and ordered by hash.

Sources not named in the weights, and null sources, share what the others
leave. Repeated rows draw the same number. Documents
with empty texts take part like others; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.llm.frames import small_side, stored, text_key
from weblog_analytics.sources.tables import read_table

# A rate is split into parts of at most this mean, each inverted over so many steps (tail below 1e-30).
PART_MEAN, STEPS = 8, 64


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.5) -> DataFrame:
    """The mean number of copies of a document of each source (``_mix_source``, ``_mix_rate``).

    ``weights`` are shares of the mix. Sources that aren't named, null among
    them, split what the named ones leave of 1: each weighs as many documents as
    it has to the power of ``temperature``, where 1 leaves them as they are and 0
    evens them out. If nothing is left for them, that is an error. Weights that
    add up to more than 1, or name every source, count relative to each other.
    """
    named = F.create_map(*[F.lit(x) for k, w in weights.items() for x in (k, float(w))])[F.col("_mix_source")] if weights else F.lit(None)
    sizes = docs.groupBy(F.col("source").cast("string").alias("_mix_source")).agg(F.count("*").alias("documents"))
    sizes = stored(sizes.select("*", named.cast("double").alias("named"), F.pow(F.col("documents").cast("double"), F.lit(float(temperature))).alias("own")),
                   "source-sizes")
    own = F.when(F.col("named").isNull(), F.col("own"))
    documents, asked, others = sizes.agg(F.sum("documents"), F.coalesce(F.sum("named"), F.lit(0.0)), F.sum(own)).first()
    left = 1.0 if not asked else 0.0 if others is None else 1.0 - sum(weights.values())
    if others is not None and left < 1e-9:
        raise ValueError("the weights leave no share for the sources that they don't name")
    share = F.coalesce(F.col("named") * F.lit((1 - left) / (asked or 1.0)), own * F.lit(left / (others or 1.0)))
    return sizes.select("_mix_source", (share * F.lit(documents) / F.col("documents")).alias("_mix_rate"))


def _with_distribution(rates: DataFrame) -> DataFrame:
    """Adds ``_mix_parts`` (how many draws are summed) and ``_mix_below``: P(X <= k) for k from 0, for one part's mean."""
    return rates.withColumn("_mix_parts", F.greatest(F.lit(1), F.ceil(F.col("_mix_rate") / PART_MEAN)).cast("int")).withColumn(
        "_mix_below",
        F.expr(f"""aggregate(
            sequence(1, {STEPS}),
            named_struct('p', exp(-_mix_rate / _mix_parts), 'below', array(exp(-_mix_rate / _mix_parts))),
            (s, k) -> named_struct('p', s.p * _mix_rate / _mix_parts / k,
                                   'below', concat(s.below, array(element_at(s.below, -1) + s.p * _mix_rate / _mix_parts / k))),
            s -> s.below)"""))


def _copies(seed: int) -> Column:
    """The Poisson draw of a row: for each part, the number of k whose P(X <= k) lies at or below a hashed uniform number."""
    row = F.xxhash64(F.lit(seed), F.col("doc_id"), text_key())

    def add(total: Column, part: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(row, part), 11) / F.lit(float(1 << 53))
        return total + F.size(F.filter("_mix_below", lambda p: p <= uniform))

    return F.aggregate(F.sequence(F.lit(1), F.col("_mix_parts")), F.lit(0), add)


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.5,
                seed: int = 17, copy_column: str | None = None) -> DataFrame:
    """Each document repeated by its draw and the whole put in random order; ``copy_column`` adds the copies' numbers from 1.

    A column of ``docs`` that already has this name gives way to it.
    """
    rates = small_side(stored(_with_distribution(source_rates(docs, weights, temperature)), "source-rates"))
    drawn = docs.join(rates, docs["source"].cast("string").eqNullSafe(rates["_mix_source"]), "left")
    dealt = (
        drawn.withColumn("_mix_copies", _copies(seed)).where("_mix_copies > 0")
        .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))).alias("_mix_copy"))
        .withColumn("_mix_place", F.xxhash64(F.lit(seed + 1), F.col("doc_id"), text_key(), F.col("_mix_copy")))
        .repartition("_mix_place").sortWithinPartitions("_mix_place").drop("_mix_place")
    )
    return dealt.drop(copy_column).withColumnRenamed("_mix_copy", copy_column) if copy_column else dealt.drop("_mix_copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed so that small sources are lifted towards large ones, whole rows in random order."""
    return mix_sources(read_table(spark, data_dir, "documents"), copy_column="copy_no")
