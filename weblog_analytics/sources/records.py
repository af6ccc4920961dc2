"""From raw lines to typed request records, and the lines that fail the grammar.

The parse is one ``select`` of built-in expressions. The validity filter is
placed after a one-element generator on purpose: Catalyst would otherwise push
the filter below the projection and run the regular expression once in the
filter and again in the projection. Behind the generator each line is matched
exactly once, whether it turns out valid or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblog_analytics.functions.grammar import (
    FIELDS,
    event_time_of,
    line_parts,
    reject_reason,
)

RECORD_COLUMNS = (*FIELDS, "event_time")


def _raw_groups(df: DataFrame, value_col: str, keep: Sequence[str], with_value: bool,
                with_referrer: bool = False) -> DataFrame:
    """Rows of ``keep`` columns plus the raw group texts g0..g8 of each line."""
    parts = F.col("_parts")
    carried = [*keep, value_col] if with_value else list(keep)
    staged = df.select(*carried, line_parts(value_col, with_referrer).alias("_parts"))
    groups = F.struct(*[parts[i].alias(f"_g{i}") for i in range(9)])
    return staged.select(*carried, F.inline(F.array(groups)))


def _typed(keep: Sequence[str]) -> list[Column]:
    # parts order: ip, identd, user, method, endpoint, protocol, code, size, date_time
    return [
        *[F.col(c) for c in keep],
        F.col("_g0").alias("ip_address"),
        F.col("_g1").alias("client_identd"),
        F.col("_g2").alias("user_id"),
        F.col("_g8").alias("date_time"),
        F.col("_g3").alias("method"),
        F.col("_g4").alias("endpoint"),
        F.col("_g5").alias("protocol"),
        F.col("_g6").try_cast("int").alias("response_code"),
        F.col("_g7").try_cast("bigint").alias("content_size"),
        event_time_of(F.col("_g8")).alias("event_time"),
    ]


def _valid() -> Column:
    return (F.col("_g0") != "") & F.col("_g7").try_cast("bigint").isNotNull()


def _default_keep(df: DataFrame, value_col: str) -> list[str]:
    return [c for c in df.columns if c != value_col]


def parse_lines(
    lines: DataFrame,
    value_col: str = "value",
    keep: Sequence[str] | None = None,
    on_error: str = "drop",
) -> DataFrame:
    """Valid lines as typed records: the ``keep`` columns, the nine fields and ``event_time``.

    ``on_error='drop'`` leaves invalid lines out; ``'fail'`` stops the job at
    the first invalid line it meets.
    """
    keep = _default_keep(lines, value_col) if keep is None else list(keep)
    groups = _raw_groups(lines, value_col, keep, with_value=False)
    if on_error == "fail":
        ok = F.assert_true(_valid(), F.lit("access log line does not match the grammar"))
        checked = groups.where(ok.isNull())
    elif on_error == "drop":
        checked = groups.where(_valid())
    else:
        raise ValueError("on_error must be 'drop' or 'fail'")
    return checked.select(*_typed(keep))


def referred_records(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Valid lines that name a referrer, as typed records with ``referrer``; an empty one and '-' name none."""
    groups = _raw_groups(lines, value_col, [], with_value=False, with_referrer=True).where(_valid())
    quote = F.locate('"', F.col("_g8"))
    named = groups.withColumn("referrer", F.col("_g8").substr(quote + 1, F.length("_g8"))).withColumn(
        "_g8", F.substring_index("_g8", '"', 1))
    return named.where(~F.col("referrer").isin("", "-")).select(*_typed(["referrer"]))


def reject_lines(lines: DataFrame, value_col: str = "value", keep: Sequence[str] | None = None) -> DataFrame:
    """Invalid lines: the ``keep`` columns, ``reason`` and the line unchanged as ``value``."""
    keep = _default_keep(lines, value_col) if keep is None else list(keep)
    groups = _raw_groups(lines, value_col, keep, with_value=True)
    reason = reject_reason(F.col("_g0") != "", F.col("_g7").try_cast("bigint"))
    return (
        groups.where(~_valid())
        .select(*keep, reason.alias("reason"), F.col(value_col).alias("value"))
    )


def classify_lines(lines: DataFrame, value_col: str = "value", keep: Sequence[str] | None = None) -> DataFrame:
    """Every line, valid or not: ``keep``, the record columns (null when invalid) and ``reason``."""
    keep = _default_keep(lines, value_col) if keep is None else list(keep)
    parts = line_parts(value_col)
    staged = lines.select(*keep, parts.alias("_parts"))
    p = F.col("_parts")
    size = p[7].try_cast("bigint")
    matched = p[0] != ""
    valid = matched & size.isNotNull()
    typed = [
        F.when(valid, p[0]).alias("ip_address"),
        F.when(valid, p[1]).alias("client_identd"),
        F.when(valid, p[2]).alias("user_id"),
        F.when(valid, p[8]).alias("date_time"),
        F.when(valid, p[3]).alias("method"),
        F.when(valid, p[4]).alias("endpoint"),
        F.when(valid, p[5]).alias("protocol"),
        F.when(valid, p[6].try_cast("int")).alias("response_code"),
        F.when(valid, size).alias("content_size"),
        F.when(valid, event_time_of(p[8])).alias("event_time"),
        reject_reason(matched, size).alias("reason"),
    ]
    return staged.select(*keep, *typed)


# The same parse written for DuckDB, used by tests as an independent statement
# of what the records are. ``{lines}`` is the line table; it must have
# ``value`` and may carry other columns through.
DUCKDB_RECORDS_CTE = r"""
_groups AS (
  SELECT *, regexp_extract(value,
      '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)',
      ['ip_address', 'client_identd', 'user_id', 'date_time', 'method', 'endpoint',
       'protocol', 'response_code', 'content_size']) AS _g
  FROM {lines}),
records AS (
  SELECT * EXCLUDE (_g, value),
    _g.ip_address AS ip_address, _g.client_identd AS client_identd, _g.user_id AS user_id,
    _g.date_time AS date_time, _g.method AS method, _g.endpoint AS endpoint,
    _g.protocol AS protocol, CAST(_g.response_code AS INTEGER) AS response_code,
    TRY_CAST(_g.content_size AS BIGINT) AS content_size,
    try_strptime(_g.date_time, '%d/%b/%Y:%H:%M:%S %z') AS event_time
  FROM _groups
  WHERE _g.ip_address <> '' AND TRY_CAST(_g.content_size AS BIGINT) IS NOT NULL)
"""
