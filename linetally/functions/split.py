"""Splitting with the rules of the JDK's one-argument ``String.split``.

``"a,b,".split(",")`` in Java drops trailing empty pieces, while Spark's
``split`` keeps them. The expressions here reproduce the Java result with
built-in functions only, so they stay inside whole-stage code generation:

====================  ====================
input                 pieces
====================  ====================
``"a,,c"``            ``["a", "", "c"]``
``",a"``              ``["", "a"]``
``"a,,"``             ``["a"]``
``",,"``              ``[]``
``""``                ``[""]``
NULL                  NULL
====================  ====================
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.formats import RECORD_SEPARATOR, WORD_SEPARATOR


def column(name: str) -> Column:
    """The column called ``name``, quoted so that dots in the name are not struct access."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_column(col: str | Column) -> Column:
    """A column from a name (quoted) or a column expression as it is."""
    return column(col) if isinstance(col, str) else col


def split_trailing(col: str | Column, sep: str) -> Column:
    """Split ``col`` at every ``sep`` and drop the trailing empty pieces.

    ``sep`` must be a single character: the trailing pieces are removed by
    trimming that character from the right, and a non-empty text made only of
    separators has no pieces at all.
    """
    if len(sep) != 1:
        raise ValueError(f"separator must be one character, got {sep!r}")
    c = as_column(col)
    trimmed = F.rtrim(c, F.lit(sep))
    only_separators = (c != F.lit("")) & (trimmed == F.lit(""))
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, re.escape(sep), -1)
    )


def split_fields(col: str | Column = "value", sep: str = RECORD_SEPARATOR) -> Column:
    """Pieces of a delimited record line; quotes have no meaning."""
    return split_trailing(col, sep)


def split_words(col: str | Column = "text") -> Column:
    """Words of a text line: pieces between single spaces.

    Tabs, newlines and carriage returns stay inside words; doubled and leading
    spaces give empty words; a line of spaces only gives none.
    """
    return split_trailing(col, WORD_SEPARATOR)


def field_at(pieces: str | Column, index: int) -> Column:
    """The piece at 0-based ``index``, NULL when the line is shorter."""
    return F.get(as_column(pieces), index)
