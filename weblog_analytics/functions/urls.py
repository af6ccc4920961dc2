"""Query strings of requested endpoints, read with built-in string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MALFORMED_ESCAPE = "%(?![0-9A-Fa-f]{2})"


def query_value(endpoint: Column, name: str) -> Column:
    """The raw value of the first query parameter called exactly ``name``, null without one."""
    query = F.substring_index(F.when(F.instr(endpoint, "?") > 0, endpoint.substr(F.instr(endpoint, "?") + 1, F.length(endpoint))), "#", 1)
    first = F.filter(F.split(query, "&"), lambda piece: piece.startswith(name + "="))
    return F.get(first, F.lit(0)).substr(F.lit(len(name) + 2), F.length(endpoint))


def percent_decoded(text: Column) -> Column:
    """``text`` with '+' read as a space and percent escapes as UTF-8 bytes.

    The text is null where an escape is malformed or the bytes aren't UTF-8;
    nothing is replaced. Each piece between percent signs starts with the two
    digits of its escape, so the text is put together as hexadecimal digits.
    """
    pieces = F.split(F.translate(text, "+", " "), "%")
    as_hex = F.transform(pieces, lambda piece, i: F.when(i == 0, F.hex(piece)).otherwise(
        F.concat(F.substring(piece, 1, 2), F.hex(F.substring(piece, 3, 1 << 30)))))
    decoded = F.unhex(F.array_join(as_hex, "")).cast("string")
    return F.when(~text.rlike(_MALFORMED_ESCAPE), F.try_validate_utf8(decoded))
