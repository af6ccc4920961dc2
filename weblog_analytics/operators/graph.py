"""Graphs held as tables of links: link ranking and connected components.

Both are written as DataFrame joins so the graph can be as large as the
cluster. PageRank joins the current scores to the normalised edge list and
sums the contributions per target; components are found by contracting every
path towards its smallest node. Lineage is cut with reliable checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblog_analytics.operators.counts import dense_global_rank
from weblog_analytics.workspace import evaluated_once


def pagerank(
    edges: DataFrame,
    src: str = "from_endpoint",
    dst: str = "to_endpoint",
    weight: str = "transitions",
    damping: float = 0.85,
    relative_tolerance: float = 1e-4,
    max_iterations: int = 500,
    checkpoint_every: int = 10,
) -> DataFrame:
    """Scores (``node``, ``score``) summing to 1: r(v) = (1-d)/N + d (sum of r(u) w(u,v)/out(u) + dangling/N).

    The score of nodes without out-links is spread evenly, so it only scales
    the result: the steps leave it out and the scores are brought to the sum
    of 1 at the end. Iteration stops once the L1 change over a block of steps
    is below ``relative_tolerance`` times the smallest possible score (1-d)/N;
    a graph that has not settled after ``max_iterations`` is an error.
    """
    e = evaluated_once(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w")))
    nodes = evaluated_once(e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return edges.sparkSession.createDataFrame([], "node string, score double")
    out = e.groupBy("src").agg(F.sum("w").alias("out"))
    links = evaluated_once(e.join(out, "src").select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out")).alias("q")))
    base = (1.0 - damping) / n
    own = nodes.select("node", F.lit(base).alias("score"))
    ranks = checked = nodes.select("node", F.lit(1.0 / n).alias("score"))
    for step in range(1, max_iterations + 1):
        passed = ranks.join(links, F.col("node") == F.col("src")).select(
            F.col("dst").alias("node"), (F.col("score") * F.col("q")).alias("score"))
        ranks = passed.unionByName(own).groupBy("node").agg(F.sum("score").alias("score"))
        if step % checkpoint_every == 0:
            ranks = evaluated_once(ranks)
            change = ranks.join(checked.withColumnRenamed("score", "old"), "node").agg(
                F.sum(F.abs(F.col("score") - F.col("old")))).first()[0]
            if change < relative_tolerance * base:
                total = ranks.agg(F.sum("score")).first()[0]
                return ranks.select("node", (F.col("score") / total).alias("score"))
            checked = ranks
    raise RuntimeError(f"the scores did not settle within {max_iterations} steps")


def endpoint_rank(transitions: DataFrame) -> DataFrame:
    """Endpoint importance in the transition graph, ranked by score then endpoint."""
    scores = pagerank(transitions).select(F.col("node").alias("endpoint"), "score")
    return dense_global_rank(scores, [F.col("score").desc(), F.col("endpoint").asc()])


def _large_star(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("low", "high"))
    least = both.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("least", "high").alias("least"))
    return both.join(least, F.col("high") == F.col("node")).where("low > high").select(
        F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "node")
    moved = links.join(least, F.col("high") == F.col("node")).where("low > least").select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("node", "least")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node that isn't the smallest of its component.

    ``links`` holds two columns of one ordered type. Each round contracts
    paths towards the smallest node, so the number of rounds grows with the
    logarithm of the longest path. Links are kept after every round and never
    gathered in one place.
    """
    a, b = links.columns
    links = evaluated_once(links.where(f"`{a}` <> `{b}`").select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = _state(links)
    while state[0]:
        links = evaluated_once(_small_star(_large_star(links)))
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
