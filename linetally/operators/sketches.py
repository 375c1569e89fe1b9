"""Small summaries of large columns: heavy hitters and count-min estimates.

Every task summarises its own rows and the summaries are merged by an aggregation, so no task or
driver holds more than a summary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.split import column


def heavy_hitters(words: DataFrame, col: str = "word", support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all rows, with estimated counts.

    N is the number of non-NULL rows. Spark's frequent-items sketch follows enough items for its
    estimates to exceed the true counts by at most ``error`` * N and never fall short of them, so
    every word with count >= support * N is reported. A task holds one sketch of fixed size.
    """
    most = math.ceil(2 / support)
    followed = max(most, math.ceil(4 / error))
    found = words.where(column(col).isNotNull()).agg(
        F.call_function("approx_top_k", column(col), F.lit(most), F.lit(followed)).alias("top"), F.count(F.lit(1)).alias("total")
    )
    items = found.select("total", F.inline("top").alias("word", "est_n"))
    return items.where(F.col("est_n") >= F.lit(support) * F.col("total")).select("word", "est_n")


def _cells(key: Column, depth: int, width: int, seed: int) -> Column:
    return F.array(
        *[F.struct(F.lit(i).alias("_row"), F.pmod(F.xxhash64(F.lit(seed + i), key), F.lit(width)).alias("_col")) for i in range(depth)]
    )


def count_min_estimates(df: DataFrame, key: str, eps: float = 0.001, delta: float = 0.01, seed: int = 7) -> DataFrame:
    """Estimated rows per distinct non-NULL ``key`` from a count-min sketch.

    The sketch has ceil(ln(1/delta)) rows of ceil(e/eps) cells; it is built
    by counting rows per cell with a partial aggregation, so it is never
    larger than rows x cells. Estimates never fall under the true count and
    exceed it by at most eps * N with probability 1 - delta. The sketch, of
    that fixed size, is broadcast to look up every distinct key.
    """
    width = math.ceil(math.e / eps)
    depth = math.ceil(math.log(1.0 / delta))
    keys = df.select(F.col(key)).filter(F.col(key).isNotNull())
    sketch = keys.select(F.inline(_cells(F.col(key), depth, width, seed))).groupBy("_row", "_col").agg(F.count(F.lit(1)).alias("_n"))
    probes = keys.distinct().select(F.col(key), F.inline(_cells(F.col(key), depth, width, seed)))
    hits = probes.join(F.broadcast(sketch), ["_row", "_col"])
    return hits.groupBy(key).agg(F.min("_n").alias("est_n"))
