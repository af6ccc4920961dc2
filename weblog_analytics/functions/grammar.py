"""The access-log line grammar, written as Spark column expressions.

A line is valid when it matches ``LINE_PATTERN`` from its first character and
its ninth field (the response size) fits a signed 64-bit integer. Text after
the match (referrer, agent, a trailing carriage return) is ignored. Every
expression here runs inside the JVM, so parsing never leaves whole-stage code
generation and no row is shipped to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common Log Format: address, identd, user, [date], "method endpoint protocol",
# three-digit code, size in digits. Anchored at the start only.
LINE_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'

# How the bracketed date reads: one- or two-digit day and hour, English month
# abbreviation, numeric offset such as -0800.
TIME_FORMAT = "d/MMM/yyyy:H:mm:ss Z"

# The nine fields in line order, and their types after parsing.
FIELDS = (
    "ip_address",
    "client_identd",
    "user_id",
    "date_time",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
)

# One regular-expression pass per line. On a match the line is rewritten to
# its nine groups joined by single spaces, with date_time moved last because
# it is the only group that may itself hold whitespace; a split with limit 9
# then recovers the groups. On no match the second alternative takes the
# whole line and every group is empty, so the first part is ''. The parts
# come out as: ip, identd, user, method, endpoint, protocol, code, size, date.
_REWRITE_PATTERN = "(?s)^(?:" + LINE_PATTERN[1:] + ".*|.*)$"
_REWRITE_TEMPLATE = "$1 $2 $3 $5 $6 $7 $8 $9 $4"

# Combined format goes on with the quoted referrer. It is read in the same pass
# and put behind the date and a quote, which neither of the two can hold.
_REFERRER_PATTERN = "(?s)^(?:" + LINE_PATTERN[1:] + '(?: "([^"]*)")?.*|.*)$'
_REFERRER_TEMPLATE = _REWRITE_TEMPLATE + '"$10'

REJECT_NO_MATCH = "no_match"
REJECT_SIZE_OVERFLOW = "size_overflow"


def line_parts(value: Column | str, with_referrer: bool = False) -> Column:
    """The nine raw group texts of a line as ``array<string>`` (all '' on no match).

    ``with_referrer`` adds a quote and the referrer ('' if the line names none) to the last part, the date.
    """
    value = F.col(value) if isinstance(value, str) else value
    pattern, template = (_REFERRER_PATTERN, _REFERRER_TEMPLATE) if with_referrer else (_REWRITE_PATTERN, _REWRITE_TEMPLATE)
    return F.split(F.regexp_replace(value, pattern, template), " ", 9)


def event_time_of(date_time: Column) -> Column:
    """The bracketed date as a UTC instant, null when it does not read as a real time."""
    return F.try_to_timestamp(date_time, F.lit(TIME_FORMAT))


def reject_reason(matched: Column, content_size: Column) -> Column:
    """Why a line is invalid, or null when it is valid."""
    return (
        F.when(~matched, F.lit(REJECT_NO_MATCH))
        .when(content_size.isNull(), F.lit(REJECT_SIZE_OVERFLOW))
    )


def format_line(
    ip_address: Column | str = "ip_address",
    client_identd: Column | str = "client_identd",
    user_id: Column | str = "user_id",
    date_time: Column | str = "date_time",
    method: Column | str = "method",
    endpoint: Column | str = "endpoint",
    protocol: Column | str = "protocol",
    response_code: Column | str = "response_code",
    content_size: Column | str = "content_size",
) -> Column:
    """A record written back as a Common Log Format line; the code is padded to three digits."""
    return F.format_string(
        '%s %s %s [%s] "%s %s %s" %03d %d',
        ip_address, client_identd, user_id, date_time, method, endpoint, protocol,
        response_code, content_size,
    )
