"""Approximate answers over record lines from small summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.sketches import count_min_estimates
from linetally.plans.common import REC7, record_lines
from linetally.plans.record_jobs import parsed_lines

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_sites(spark: SparkSession, data_dir: str, rsd: float = 0.01, layout_name: str = REC7) -> DataFrame:
    """Estimated number of distinct non-NULL sites (HyperLogLog++, relative error ``rsd``)."""
    sites = parsed_lines(spark, data_dir, ["site"], layout_name).select("site")
    return sites.agg(F.approx_count_distinct("site", rsd).cast("double").alias("approx_distinct"))


def approx_site_count_estimates(spark: SparkSession, data_dir: str, eps: float = 0.001, delta: float = 0.001, layout_name: str = REC7) -> DataFrame:
    """Estimated lines per site from a count-min sketch; never under the true count.

    Each site's estimate exceeds its count by more than eps * N with
    probability at most ``delta``; 0.001 leaves a wide margin under the one
    site in a hundred that may overshoot.
    """
    sites = parsed_lines(spark, data_dir, ["site"], layout_name).select("site")
    return count_min_estimates(sites, "site", eps, delta)


def approx_line_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line length in characters (Greenwald-Khanna summaries)."""
    lengths = record_lines(spark, data_dir, ["value"]).select(F.char_length("value").cast("bigint").alias("len"))
    qs = F.percentile_approx("len", list(QUANTILES), accuracy).alias("_at")
    return lengths.agg(qs).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_at").alias("len_at")))
    )
