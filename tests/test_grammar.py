"""The line grammar: edge cases of parsing, reasons for rejects and the format round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from weblog_analytics.functions.grammar import format_line
from weblog_analytics.sources.records import classify_lines, parse_lines, reject_lines

# A made-up request line; each case below changes one thing in it.
BASE = '192.0.2.1 - - [01/Jan/2024:00:00:00 +0000] "GET /a HTTP/1.1" 200 10'


def lines_df(spark, values):
    return spark.createDataFrame([Row(file_id=1, line_no=i + 1, value=v) for i, v in enumerate(values)])


def utc_micros(df, col="event_time"):
    return [r[0] for r in df.selectExpr(f"unix_micros({col})").collect()]


def parse_one(spark, value):
    rows = parse_lines(lines_df(spark, [value])).collect()
    return rows[0] if rows else None


def to_micros(*args):
    return int(dt.datetime(*args, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_plain_line(spark):
    r = parse_one(spark, BASE)
    assert (r.ip_address, r.client_identd, r.user_id, r.method, r.endpoint, r.protocol) == (
        "192.0.2.1", "-", "-", "GET", "/a", "HTTP/1.1")
    assert (r.response_code, r.content_size, r.date_time) == (200, 10, "01/Jan/2024:00:00:00 +0000")
    df = parse_lines(lines_df(spark, [BASE]))
    assert utc_micros(df) == [to_micros(2024, 1, 1)]


def test_one_digit_hour_and_offset(spark):
    df = parse_lines(lines_df(spark, [BASE.replace("01/Jan/2024:00:00:00 +0000", "01/Jan/2024:9:05:07 -0800")]))
    assert utc_micros(df) == [to_micros(2024, 1, 1, 17, 5, 7)]


def test_unreadable_date_is_valid_with_null_time(spark):
    r = parse_one(spark, BASE.replace("01/Jan/2024", "99/Foo/2024"))
    assert r is not None and r.event_time is None


@pytest.mark.parametrize("value, field, expected", [
    (BASE + ' "http://ref.example/" "agent/1.0"', "endpoint", "/a"),
    (BASE.replace("192.0.2.1", "2001:db8::1"), "ip_address", "2001:db8::1"),
    (BASE.replace("/a", "/a?q=<b>"), "endpoint", "/a?q=<b>"),
    (BASE.replace(" 10", " 12abc"), "content_size", 12),
    (BASE.replace(" 10", " 3000000000"), "content_size", 3000000000),
    (BASE.replace("200 10", "099 007"), "response_code", 99),
    (BASE + "\r", "content_size", 10),
])
def test_valid_variants(spark, value, field, expected):
    r = parse_one(spark, value)
    assert r is not None and r[field] == expected


@pytest.mark.parametrize("value, reason", [
    (BASE.replace(" 10", " 9223372036854775808"), "size_overflow"),
    (BASE.replace(" 10", " -"), "no_match"),
    (BASE.replace(" 10", " -5"), "no_match"),
    (BASE.replace("200", "2000"), "no_match"),
    (BASE.replace('"GET /a HTTP/1.1"', '"GET /a"'), "no_match"),
    (BASE.replace('"GET /a HTTP/1.1"', '"GET /a b HTTP/1.1"'), "no_match"),
    (BASE.replace(" +0000", ""), "no_match"),
    ("", "no_match"),
    (" " + BASE, "no_match"),
    # Made-up binary junk such as a TLS handshake sent to a plain port.
    ("\x16\x03\x01\x02\x00\x01\x00\x01\xfc\x03\x03", "no_match"),
])
def test_rejects(spark, value, reason):
    df = lines_df(spark, [value])
    assert parse_lines(df).count() == 0
    assert [r.reason for r in reject_lines(df).collect()] == [reason]
    assert [r.reason for r in classify_lines(df).collect()] == [reason]


def test_every_line_is_parsed_or_rejected(spark):
    values = [BASE, "", BASE.replace(" 10", " -"), BASE.replace(" 10", " 99999999999999999999"), BASE]
    df = lines_df(spark, values)
    good = {(r.file_id, r.line_no) for r in parse_lines(df).collect()}
    bad = {(r.file_id, r.line_no) for r in reject_lines(df).collect()}
    assert good.isdisjoint(bad) and len(good | bad) == len(values)


def test_strict_mode_fails_on_bad_line(spark):
    df = lines_df(spark, [BASE, "not a log line"])
    with pytest.raises(Exception):
        parse_lines(df, on_error="fail").count()


token = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=' \t\n\r\x0b\x0c"'),
                min_size=1, max_size=12)


@settings(max_examples=25, deadline=None)
@given(ip=token, user=token, method=token, endpoint=token, code=st.integers(0, 999),
       size=st.integers(0, 2**63 - 1))
def test_format_then_parse_round_trip(spark, ip, user, method, endpoint, code, size):
    row = Row(ip_address=ip, client_identd="-", user_id=user, date_time="05/Mar/2024:13:01:02 +0100",
              method=method, endpoint=endpoint, protocol="HTTP/1.1", response_code=code, content_size=size)
    df = spark.createDataFrame([row], "ip_address string, client_identd string, user_id string, "
                               "date_time string, method string, endpoint string, protocol string, "
                               "response_code int, content_size bigint")
    lines = df.select(format_line().alias("value"))
    back = parse_lines(lines).collect()
    assert len(back) == 1
    assert tuple(back[0][f] for f in row.asDict()) == tuple(row)
