"""Counting operators: counts per key, per label, per word; lists and maps per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.labels import key_label
from linetally.functions.split import column


def count_by(df: DataFrame, fields: Sequence[str], n: str = "n") -> DataFrame:
    """Rows per distinct combination of ``fields``; NULL is a value of its own.

    Planned as a partial count before the shuffle and a final one after it,
    so a hot key costs one row per input partition in the exchange. No
    fields give one row with the total, and empty input gives no rows.
    """
    counts = df.groupBy(*[column(f) for f in fields]).agg(F.count(F.lit(1)).alias(n))
    if not fields:
        counts = counts.filter(F.col(n) > 0)
    return counts


def count_by_label(df: DataFrame, fields: Sequence[str], label: str = "label", n: str = "n") -> DataFrame:
    """Rows per ``name:value `` label text; keys whose labels coincide merge."""
    labelled = df.select(key_label([(f, column(f)) for f in fields]).alias(label))
    return count_by(labelled, [label], n)


def list_by(df: DataFrame, value: str, order_by: Sequence[str], by: Sequence[str], out: str = "items") -> DataFrame:
    """The values of every group, as one list ordered by ``order_by``.

    A group becomes one row, so it must fit in one task; there is no form
    without ``by`` that would gather a whole table into one row.
    """
    if not by:
        raise ValueError("list_by needs group columns; one list of a whole table does not scale")
    entries = F.sort_array(F.collect_list(F.struct(*[column(c) for c in order_by], column(value).alias("_v"))))
    return df.groupBy(*[column(b) for b in by]).agg(F.transform(entries, lambda e: e["_v"]).alias(out))


def count_map_by(df: DataFrame, key: str, by: Sequence[str], out: str = "counts") -> DataFrame:
    """A map from each non-NULL ``key`` to its count, for every group of ``by``.

    Counting first keeps the keys of the map distinct and shrinks the data
    before it is gathered. Groups whose keys are all NULL get an empty map.
    """
    if not by:
        raise ValueError("count_map_by needs group columns; one map of a whole table does not scale")
    counts = count_by(df, [*by, key], "_n")
    entry = F.when(column(key).isNotNull(), F.struct(column(key).alias("key"), F.col("_n").alias("value")))
    return counts.groupBy(*[column(b) for b in by]).agg(F.map_from_entries(F.collect_list(entry)).alias(out))
