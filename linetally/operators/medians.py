"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = (32, 16, 0)


def exact_medians(rows: DataFrame, key: str, value: str, out: str = "median") -> DataFrame:
    """Per non-NULL ``key``, the least ``value`` that at least half of its values don't exceed.

    Values are whole numbers from 0 to 2**48. A histogram over their leading bits shows which bar holds
    the median, and only that bar's values go into the next, finer histogram. No group is ever
    sorted: a window runs over the bars of a key, 65,536 at most.
    """
    left = rows.select(key, F.col(value).alias("_v"))
    ranks = left.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / 2).alias("_rank"))
    for shift in STEPS:
        bars = left.groupBy(key, F.shiftright("_v", shift).alias("_bar")).agg(F.count(F.lit(1)).alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(key).orderBy("_bar"))
        held = bars.withColumn("_upto", upto).join(ranks, key)
        held = held.where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_n") < F.col("_rank")))
        ranks = held.select(key, (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"))
        chosen = held.select(key, "_bar")
        left = left.withColumn("_bar", F.shiftright("_v", shift)).join(chosen, [key, "_bar"]).drop("_bar")
    return chosen.select(key, F.col("_bar").alias(out))
