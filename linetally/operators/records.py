"""Record operators: parse delimited lines, label keys, keep or drop by values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linetally.functions.labels import key_label
from linetally.functions.formats import RECORD_SEPARATOR
from linetally.functions.split import column, field_at, split_trailing
from linetally.operators.layouts import Layout

PIECES = "_pieces"


def parse_records(
    df: DataFrame,
    layout: Layout,
    col: str = "value",
    sep: str = RECORD_SEPARATOR,
    fields: Sequence[str] | None = None,
    strict: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Parse each line into the string fields of ``layout``.

    Field ``i`` is piece ``i`` of the line, NULL when the line is shorter and
    for a NULL line; surplus pieces are ignored and nothing is trimmed or
    unquoted. ``fields`` limits the output to some of the layout's fields.
    ``keep`` lists the input columns carried along (all of them by default).
    With ``strict`` the job fails on the first line that lacks a field,
    naming that field, whichever of the columns are read.
    """
    wanted = list(fields) if fields is not None else list(layout.fields)
    positions = layout.positions(wanted)
    carried = list(keep) if keep is not None else list(df.columns)
    pieces = split_trailing(column(col), sep)
    raw = [column(col).alias("_raw")] if strict else []
    staged = df.select(*[column(c) for c in carried], *raw, pieces.alias(PIECES))
    if strict:
        # In a filter, the check runs even where no parsed column is used.
        complete = F.lit(True)
        for name, pos in sorted(zip(wanted, positions), key=lambda field: -field[1]):
            message = F.concat(F.lit(f"line lacks field {name!r} (piece {pos + 1}): "), F.coalesce(F.col("_raw"), F.lit("NULL line")))
            missing = F.col(PIECES).isNull() | (F.size(PIECES) <= pos)
            complete = F.when(missing, F.raise_error(message).cast("boolean")).otherwise(complete)
        staged = staged.filter(complete)
    out = [column(c) for c in carried]
    for name, pos in zip(wanted, positions):
        out.append(field_at(PIECES, pos).alias(layout.fields[pos] if fields is None else name))
    return staged.select(*out)


def _field(df: DataFrame, name: str):
    """The schema field of column ``name``, matched ignoring case as Spark resolves names."""
    hits = [f for f in df.schema.fields if f.name.lower() == name.lower()]
    if not hits:
        raise ValueError(f"condition names unknown column {name!r}; columns are {df.columns}")
    return hits[0]


def _as_text(df: DataFrame, name: str) -> Column:
    field = _field(df, name)
    col = column(field.name)
    if isinstance(field.dataType, StringType):
        return col
    return col.cast("string")


def match_all(df: DataFrame, conditions: Mapping[str, str | None]) -> Column:
    """True when every field equals its value; never NULL.

    Equality is whole-value, case-sensitive and untrimmed. A NULL field
    matches only a NULL value, so a condition on a missing field is written
    with None. Non-string columns are compared as text, as the values are.
    No conditions match every row.
    """
    terms = [_as_text(df, name).eqNullSafe(F.lit(wanted).cast("string")) for name, wanted in conditions.items()]
    return reduce(lambda a, b: a & b, terms, F.lit(True))


def keep_matching(df: DataFrame, conditions: Mapping[str, str | None]) -> DataFrame:
    """Rows on which every condition holds, duplicates kept."""
    return df.filter(match_all(df, conditions))


def drop_matching(df: DataFrame, conditions: Mapping[str, str | None]) -> DataFrame:
    """Rows on which not every condition holds.

    A row matching only some conditions stays; with no conditions nothing
    stays. Keep and drop with the same conditions partition the input.
    """
    return df.filter(~match_all(df, conditions))


def split_matching(df: DataFrame, conditions: Mapping[str, str | None], flag: str = "matched") -> DataFrame:
    """Every row, with ``flag`` true when all conditions hold."""
    return df.withColumn(flag, match_all(df, conditions))


def with_key_label(df: DataFrame, fields: Sequence[str], label: str = "key_label") -> DataFrame:
    """Add the ``name:value `` label of the chosen fields, NULL written ``null``."""
    return df.withColumn(label, key_label([(f, column(f)) for f in fields]))
