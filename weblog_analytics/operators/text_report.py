"""The four statistics as four labelled text lines, the small published form of the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Line labels of the published text.
SIZE_LINE = "Content Size Avg: %s, Min: %s, Max: %s"
CODES_LABEL = "Response code counts: "
IPS_LABEL = "IPAddresses > 10 times: "
ENDPOINTS_LABEL = "Top Endpoints: "


def _listed(label: str, dimension: str, item: Column) -> Column:
    """The dimension's items, in rank order, joined by ', ' in square brackets; an aggregate."""
    entry = F.when(F.col("dimension") == dimension, F.struct("rank", item.alias("text")))
    return F.concat(F.lit(label + "["), F.array_join(F.sort_array(F.collect_list(entry))["text"], ", "), F.lit("]"))


def statistics_lines(stats: DataFrame) -> DataFrame:
    """(section, line) rows from a statistics table, read once; caps bound every list to at most 1000 items."""
    size = lambda name: F.coalesce(F.max(F.when(F.col("dimension") == "all", F.col(name))).cast("string"), F.lit("-"))
    pair = F.concat(F.lit("("), F.col("key"), F.lit(","), F.col("hits").cast("string"), F.lit(")"))
    sections = {
        "content_size": F.format_string(SIZE_LINE, size("size_avg"), size("size_min"), size("size_max")),
        "response_codes": _listed(CODES_LABEL, "response_code", pair),
        "frequent_ips": _listed(IPS_LABEL, "ip_address", F.col("key")),
        "top_endpoints": _listed(ENDPOINTS_LABEL, "endpoint", pair),
    }
    lines = stats.agg(*[line.alias(name) for name, line in sections.items()])
    return lines.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("section"), F.col(name).alias("line")) for name in sections])))
