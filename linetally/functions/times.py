"""Times without a zone as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.split import as_column


def clock_micros(time: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a time without zone, whatever the session's zone.

    The fields of the wall clock are read as they are and added up as whole numbers.
    """
    col = as_column(time)
    days = F.datediff(col.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = days * 86_400 + F.hour(col).cast("long") * 3_600 + F.minute(col).cast("long") * 60 + F.second(col).cast("long")
    return seconds * 1_000_000 + F.date_format(col, "SSSSSS").cast("long")
