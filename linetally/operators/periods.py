"""Periods of contact: times of a key that are less than a given silence apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.times import clock_micros


def contact_hours(times: DataFrame, key: str = "site_key", at: str = "produced_at") -> DataFrame:
    """First and last time and number of rows of every key and hour: all that periods of a day or more need."""
    hours = times.groupBy(key, F.date_trunc("hour", at).alias("_hour"))
    return hours.agg(F.min(at).alias("first_at"), F.max(at).alias("last_at"), F.count(F.lit(1)).alias("n")).drop("_hour")


def joined_periods(periods: DataFrame, silence_hours: int = 24) -> DataFrame:
    """Periods of a site with less than ``silence_hours`` between them, made one."""
    before = Window.partitionBy("site_key").orderBy("first_at", "last_at").rowsBetween(Window.unboundedPreceding, -1)
    quiet = clock_micros("first_at") - F.max(clock_micros("last_at")).over(before)
    so_far = Window.partitionBy("site_key").orderBy("first_at", "last_at").rowsBetween(Window.unboundedPreceding, 0)
    marked = periods.withColumn("_new", F.when(quiet >= silence_hours * 3_600_000_000, 1).otherwise(0))
    numbered = marked.withColumn("_period", F.sum("_new").over(so_far))
    joined = numbered.groupBy("site_key", "_period").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n")
    )
    return joined.drop("_period")


def silences(periods: DataFrame) -> DataFrame:
    """``silent_from`` the end of every joined period of a site to ``silent_to`` the next, NULL after the last."""
    by_time = Window.partitionBy("site_key").orderBy("first_at")
    return periods.select("site_key", F.col("last_at").alias("silent_from"), F.lead("first_at").over(by_time).alias("silent_to"))
