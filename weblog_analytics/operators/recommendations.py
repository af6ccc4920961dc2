"""Pages seen in the same visits, for 'people also viewed' links.

The exact answer needs, for every page, the number of visits it shares with
every other page. Two ways of counting share the work:

* Usual visits hold few pages. Their pairs are counted with map-side combining.
* A crawler's visit may hold a hundred thousand pages, which is too many pairs
  to write down. Such visits are cut into blocks of pages in name order. Each
  task takes a pair of blocks, streams the visits that touch both and adds them
  to one count matrix of fixed size, from which it hands on only the best
  partners of each page.

Pages of a single visit can't be seen together twice and take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblog_analytics.operators.counts import dense_global_rank
from weblog_analytics.operators.statistics import ranked
from weblog_analytics.workspace import evaluated_once

VISIT = ("ip_address", "session_start")
LONG_VISIT = 200
BLOCK = 1024
LEAST_TOGETHER = 2


def _pair_counts(pages: DataFrame) -> DataFrame:
    """(``a``, ``b``, ``n``) with a < b: visits that hold both, over visits of a bounded number of pages."""
    listed = pages.groupBy(*VISIT).agg(F.array_sort(F.collect_list("page")).alias("pages"))
    firsts = listed.select("pages", F.posexplode("pages").alias("i", "a"))
    pairs = firsts.select("a", F.explode(F.slice("pages", F.col("i") + 2, F.size("pages"))).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def _best_of(counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of each row's ``k`` largest counts, ties to the smaller column."""
    best = np.argsort(-counts, axis=1, kind="stable")[:, :k]
    rows = np.repeat(np.arange(len(counts)), best.shape[1])
    columns = best.ravel()
    enough = counts[rows, columns] >= LEAST_TOGETHER
    return rows[enough], columns[enough]


def _block_partners(block: int, k: int):
    """Counts one pair of blocks and gives each page's best partners in the other block."""

    def count(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right = int(key[0]), int(key[1])
        counts = np.zeros((block, block), dtype=np.int64)
        for batch in batches:
            known = batch[batch["n"].notna()]
            i, j, n = (known[c].to_numpy(dtype=np.int64) for c in ("i", "j", "n"))
            np.add.at(counts, (i, j), n)
            if left == right:
                np.add.at(counts, (j, i), n)
            visits = batch[batch["n"].isna()]
            for rows, columns in zip(visits["rows"], visits["columns"]):
                counts[np.ix_(rows, columns)] += 1
        if left == right:
            np.fill_diagonal(counts, 0)
        for table, own, other in ((counts, left, right), (counts.T, right, left))[: 1 if left == right else 2]:
            rows, columns = _best_of(table, k)
            yield pd.DataFrame({"a": own * block + rows, "b": other * block + columns, "n": table[rows, columns]})

    return count


def _block_counts(long_pages: DataFrame, ids: DataFrame, pairs: DataFrame, k: int, block: int) -> DataFrame:
    """Best partners (``endpoint``, ``recommended``, ``together``) among the pages of long visits, usual visits included."""
    at, within = (F.col("id") / block).cast("int"), (F.col("id") % block).cast("int")
    cut = evaluated_once(long_pages.join(ids, "page").groupBy(*VISIT, at.alias("at")).agg(F.collect_list(within).alias("held")))
    met = cut.join(cut.select(*VISIT, F.col("at").alias("at2"), F.col("held").alias("held2")), [*VISIT]).where("at <= at2")
    no_number = F.lit(None).cast("bigint")
    visits = met.select("at", "at2", F.col("held").alias("rows"), F.col("held2").alias("columns"),
                        no_number.alias("i"), no_number.alias("j"), no_number.alias("n"))
    no_list = F.lit(None).cast("array<int>")
    known = pairs.select((F.col("a_id") / block).cast("int").alias("at"), (F.col("b_id") / block).cast("int").alias("at2"),
                         no_list.alias("rows"), no_list.alias("columns"), (F.col("a_id") % block).cast("bigint").alias("i"),
                         (F.col("b_id") % block).cast("bigint").alias("j"), "n")
    best = visits.unionByName(known).groupBy("at", "at2").applyInPandas(_block_partners(block, k), "a long, b long, n long")
    best = ranked(best, ["a"], [F.col("n").desc(), F.col("b").asc()], k)
    return (
        best.join(ids.select(F.col("id").alias("a"), F.col("page").alias("endpoint")), "a")
        .join(ids.select(F.col("id").alias("b"), F.col("page").alias("recommended")), "b")
        .select("endpoint", "recommended", F.col("n").alias("together"))
    )


def also_viewed(visit_pages: DataFrame, k: int = 5, long_visit: int = LONG_VISIT, block: int = BLOCK) -> DataFrame:
    """The ``k`` pages seen in most of the visits of each page, at least two: ``endpoint``, ``rank``, ``recommended``, ``together``.

    ``visit_pages`` holds each page once per visit. Ties go to the smaller
    name. ``long_visit`` and ``block`` decide how visits are counted, not what
    comes out.
    """
    visit_pages = evaluated_once(visit_pages)
    # Pages of one visit are taken out by visit and page, so that no much visited page gathers in one task.
    once = visit_pages.groupBy("page").agg(F.count("*").alias("n"), F.min(F.struct(*VISIT)).alias("visit")).where("n = 1")
    pages = evaluated_once(visit_pages.join(once.select("visit.*", "page"), [*VISIT, "page"], "left_anti"))
    long_visits = evaluated_once(pages.groupBy(*VISIT).count().where(F.col("count") > long_visit).select(*VISIT))
    pairs = _pair_counts(pages.join(long_visits, [*VISIT], "left_anti"))
    blocks = None
    if not long_visits.isEmpty():
        long_pages = pages.join(long_visits, [*VISIT], "left_semi")
        ids = dense_global_rank(long_pages.select("page").distinct(), [F.col("page").asc()]).select(
            "page", (F.col("rank") - 1).alias("id"))
        numbered = evaluated_once(
            pairs.join(ids.select(F.col("page").alias("a"), F.col("id").alias("a_id")), "a", "left")
            .join(ids.select(F.col("page").alias("b"), F.col("id").alias("b_id")), "b", "left"))
        crawled = F.col("a_id").isNotNull() & F.col("b_id").isNotNull()
        blocks = _block_counts(long_pages, ids, numbered.where(crawled), k, block)
        pairs = numbered.where(~crawled)
    both_ways = F.array(F.struct(F.col("a").alias("endpoint"), F.col("b").alias("recommended")),
                        F.struct(F.col("b").alias("endpoint"), F.col("a").alias("recommended")))
    together = pairs.where(F.col("n") >= LEAST_TOGETHER).select(F.inline(both_ways), F.col("n").alias("together"))
    if blocks is not None:
        together = together.unionByName(blocks)
    order = [F.col("together").desc(), F.col("recommended").asc()]
    return ranked(together, ["endpoint"], order, k).select("endpoint", F.col("rank").cast("int"), "recommended", "together")
