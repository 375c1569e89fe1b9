"""Decoding of binary message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.split import as_column


def is_decodable(payload: str | Column) -> Column:
    """True when the bytes are valid UTF-8, NULL for a NULL payload."""
    return F.is_valid_utf8(as_column(payload).cast("string"))


def decode_utf8(payload: str | Column) -> Column:
    """The payload decoded as UTF-8, NULL when it is NULL or not valid UTF-8."""
    text = as_column(payload).cast("string")
    return F.when(F.is_valid_utf8(text), text)
