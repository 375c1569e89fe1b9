"""Running maxima over the rows of a key, in blocks that no single task has to hold together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_max_before(rows: DataFrame, keys: Sequence[str], block: str, order: Sequence[str | Column], value: str, out: str) -> DataFrame:
    """Add ``out``, the largest ``value`` among the rows of the same keys that come before the row.

    ``block`` cuts a key's rows into consecutive ranges of ``order``. Each block starts from the
    maximum of the blocks before it, found on one row per block, so a key with very many rows is
    sorted and scanned by as many tasks as it has blocks. NULL keys are keys like any other.
    """
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(*keys, block)
        .agg(F.max(value).alias(value))
        .select(*keys, block, F.max(value).over(earlier).alias(value), F.lit(False).alias("_is_row"))
    )
    both = rows.withColumn("_is_row", F.lit(True)).unionByName(carried, allowMissingColumns=True)
    within = Window.partitionBy(*keys, block).orderBy("_is_row", *order).rowsBetween(Window.unboundedPreceding, -1)
    return both.withColumn(out, F.max(value).over(within)).where("_is_row").drop("_is_row")
