"""Text renderings of keys and values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.formats import LABEL_NAME_END, LABEL_PART_END, NULL_TEXT
from linetally.functions.split import as_column


def null_as_text(col: str | Column) -> Column:
    """The value as a string, with NULL written as ``null``."""
    return F.coalesce(as_column(col).cast("string"), F.lit(NULL_TEXT))


def key_label(fields: Sequence[tuple[str, str | Column]]) -> Column:
    """The ``name:value `` label of a key, one part per field in order.

    Every part ends with a space, so the label does too; no fields give the
    empty label. ``fields`` holds (display name, column) pairs.
    """
    parts: list[Column] = []
    for name, col in fields:
        parts += [F.lit(name + LABEL_NAME_END), null_as_text(col), F.lit(LABEL_PART_END)]
    if not parts:
        return F.lit("")
    return F.concat(*parts)
