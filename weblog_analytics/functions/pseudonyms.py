"""Keyed pseudonyms: HMAC-SHA-256 put together from Spark's own hash function.

The two key blocks come from a one-row table that the plan reads as scalar
subqueries, so the key shows up in no plan text, event log or output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 64
PSEUDONYM_DIGITS = 40


def _sha256(data: Column) -> Column:
    return F.unhex(F.sha2(data, 256))


def pseudonyms(spark: SparkSession, key: bytes) -> Callable[[Column, str], Column]:
    """A function giving the pseudonym of a text within a domain, such as addresses or users.

    A pseudonym is the first 160 bits of the text's HMAC in hexadecimal digits:
    equal for equal texts under one key, different for different ones, and not
    to be guessed by trying all texts without the key.
    """
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")
    padded = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    pads = spark.createDataFrame(
        [(bytes(b ^ 0x36 for b in padded), bytes(b ^ 0x5C for b in padded))], "inner binary, outer binary")
    inner, outer = pads.select("inner").scalar(), pads.select("outer").scalar()

    def of(text: Column, domain: str) -> Column:
        message = F.encode(F.concat(F.lit(domain + ":"), text), "UTF-8")
        return F.substring(F.sha2(F.concat(outer, _sha256(F.concat(inner, message))), 256), 1, PSEUDONYM_DIGITS)

    return of
