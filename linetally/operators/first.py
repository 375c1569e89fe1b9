"""One record per key: the first in a given order, any, or one at random."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.split import column

_PICK = "_pick"


def _payload(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], payload: Sequence[str] | None) -> list[str]:
    cols = list(payload) if payload is not None else [c for c in df.columns if c not in keys]
    return [c for c in cols if c not in order_by and c not in keys]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None,
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """The whole first row of every key, by ``order_by`` ascending.

    Computed as the minimum of a struct that leads with the order columns.
    It is an aggregate, so each input partition reduces a key to one
    candidate before the shuffle: a key holding a third of all rows still
    sends one row per partition, unlike a window that sorts the whole group
    in one task. With no keys the result is the single first row.
    Output: the keys, then the order columns and the payload columns.
    ``order_by=None`` asks for any row per key instead (see ``any_per_key``).
    """
    if order_by is None:
        return any_per_key(df, keys, payload)
    rest = _payload(df, keys, order_by, payload)
    picked = F.struct(*[column(c) for c in [*order_by, *rest]])
    if not keys:
        return df.orderBy(*[column(c) for c in order_by]).limit(1).select(*[column(c) for c in [*order_by, *rest]])
    grouped = df.groupBy(*[column(k) for k in keys]).agg(F.min(picked).alias(_PICK))
    return grouped.select(*[column(k) for k in keys], f"{_PICK}.*")


def any_per_key(df: DataFrame, keys: Sequence[str], payload: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key, whichever is cheapest to keep."""
    rest = _payload(df, keys, [], payload)
    grouped = df.groupBy(*[column(k) for k in keys]).agg(F.any_value(F.struct(*[column(c) for c in rest])).alias(_PICK))
    return grouped.select(*[column(k) for k in keys], f"{_PICK}.*")


def random_per_key(df: DataFrame, keys: Sequence[str], seed: int, payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key drawn at random, every row of a key equally likely.

    A row's draw is a hash of the seed and its values, so the same seed and
    rows give the same picks however they are partitioned. Equal rows are
    counted first: the least of ``n`` draws is distributed as
    ``1 - (1 - u) ** (1 / n)``, which gives each copy its own chance.
    """
    rest = _payload(df, keys, [], payload)
    rows = df.groupBy(*[column(c) for c in [*keys, *rest]]).agg(F.count(F.lit(1)).alias("_copies"))
    hashed = F.xxhash64(F.lit(seed), *[column(c) for c in [*keys, *rest]])
    uniform = (F.pmod(hashed, F.lit(1 << 52)) + 0.5) / (1 << 52)
    drawn = rows.withColumn("_draw", 1 - F.pow(1 - uniform, 1 / F.col("_copies")))
    picked = F.min(F.struct(F.col("_draw"), *[column(c) for c in rest])).alias(_PICK)
    grouped = drawn.groupBy(*[column(k) for k in keys]).agg(picked)
    return grouped.select(*[column(k) for k in keys], *[F.col(_PICK).getField(c).alias(c) for c in rest])
