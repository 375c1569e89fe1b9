"""Writing results as plain text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.formats import COUNT_SEPARATOR, PAIR_CLOSE, PAIR_OPEN, PAIR_SEPARATOR, RECORD_SEPARATOR
from linetally.functions.labels import null_as_text
from linetally.functions.split import as_column


def pair_line(key: str | Column, n: str | Column) -> Column:
    """``(key,n)`` with no space and no escaping; a NULL key is written ``null``."""
    return F.concat(F.lit(PAIR_OPEN), null_as_text(key), F.lit(PAIR_SEPARATOR), as_column(n).cast("string"), F.lit(PAIR_CLOSE))


def count_line(key: str | Column, n: str | Column, prefix: str = "", sep: str = COUNT_SEPARATOR) -> Column:
    """``<prefix><key><sep><n>``, the printed form of one count."""
    return F.concat(F.lit(prefix), null_as_text(key), F.lit(sep), as_column(n).cast("string"))


def field_line(fields: Sequence[str | Column], sep: str = RECORD_SEPARATOR, prefix: str = "") -> Column:
    """``<prefix>`` followed by the fields joined with ``sep``; NULL fields are written ``null``."""
    return F.concat(F.lit(prefix), F.concat_ws(sep, *[null_as_text(f) for f in fields]))


def write_pairs(counts: DataFrame, path: str, key: str = "word", n: str = "n") -> None:
    """Save counts as ``(key,n)`` lines in the new folder ``path``."""
    write_lines(counts, path, pair_line(key, n))


def write_lines(df: DataFrame, path: str, line: str | Column | Sequence[str] = "value", sep: str = RECORD_SEPARATOR, prefix: str = "") -> None:
    """Write one text line per row to the new folder ``path``.

    ``line`` is a column (name or expression) holding the line, or a list of
    fields joined with ``sep`` after ``prefix`` (see ``field_line``). An
    existing folder is refused rather than replaced. A NULL line is written
    as an empty line.
    """
    if isinstance(line, (list, tuple)):
        line = field_line(line, sep, prefix)
    elif prefix:
        line = F.concat(F.lit(prefix), as_column(line))
    df.select(as_column(line).alias("value")).write.mode("errorifexists").text(path)


def write_tagged(df: DataFrame, path: str, tag: str = "tag", line: str = "line") -> None:
    """Write every tag's lines to its own folder ``<path>/<tag>=<value>``, in one job."""
    df.select(F.col(line).alias("value"), F.col(tag)).write.mode("errorifexists").partitionBy(tag).text(path)
