"""Batch jobs over the message feed (``feed_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.codec import decode_utf8
from linetally.functions.split import field_at, split_fields
from linetally.functions.times import clock_micros
from linetally.operators.counts import count_by
from linetally.operators.running import with_max_before
from linetally.plans.common import record_lines
from linetally.sources.tables import read_table

MESSAGE_ID = ["topic_name", "part_no", "msg_offset"]

# Messages of a feed partition that one task puts in order.
BLOCK_OFFSETS = 1_000_000


def distinct_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct decodable message: its id and decoded line.

    Redelivered copies of a message are identical, so a plain ``distinct``
    over the id and the line removes them with a hash aggregation.
    """
    messages = read_table(spark, data_dir, "feed_messages", [*MESSAGE_ID, "payload"])
    lines = messages.select(*MESSAGE_ID, decode_utf8("payload").alias("line")).filter(F.col("line").isNotNull())
    return lines.distinct()


def feed_site_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per site (field 2) and status (field 4) of their record lines."""
    lines = distinct_feed_lines(spark, data_dir)
    pieces = split_fields("line")
    keyed = lines.select(field_at(pieces, 1).alias("site"), field_at(pieces, 3).alias("status"))
    return count_by(keyed, ["site", "status"])


def feed_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and reading day, the exported lines and the feed's messages, 0 where one has none.

    Shows readings that reached only one of the two. Redelivered lines and messages count once.
    Both sides are counted in one aggregation, so no join has to match NULL sites or days.
    """
    lines = record_lines(spark, data_dir).where("value is not null").distinct().select(F.col("value").alias("line"), F.lit(1).alias("exported"))
    messages = distinct_feed_lines(spark, data_dir).select("line", F.lit(0).alias("exported"))
    pieces = split_fields("line")
    keyed = lines.unionByName(messages).select(field_at(pieces, 1).alias("site"), field_at(pieces, 4).alias("day"), "exported")
    return keyed.groupBy("site", "day").agg(
        F.count_if(F.col("exported") == 1).alias("n_exported"), F.count_if(F.col("exported") == 0).alias("n_messages")
    )


def feed_lateness_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed partition, how many messages arrived late and by how much at most.

    A message is late by the time that the newest message before it in its partition was produced
    after it. The largest lateness is the delay that a windowed stream has to allow.
    """
    messages = read_table(spark, data_dir, "feed_messages", [*MESSAGE_ID, "produced_at"]).distinct()
    timed = messages.select(*MESSAGE_ID, clock_micros("produced_at").alias("at"), F.expr(f"msg_offset div {BLOCK_OFFSETS}").alias("block"))
    partition = ["topic_name", "part_no"]
    late_us = F.greatest(F.coalesce(F.col("newest") - F.col("at"), F.lit(0)), F.lit(0))
    late = with_max_before(timed, partition, "block", ["msg_offset"], "at", "newest").withColumn("late_us", late_us)
    return late.groupBy(*partition).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("late_us") > 0).alias("n_late"), F.max("late_us").alias("max_late_us")
    )


def feed_with_store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with the status that the store last held for its site and kind when it was produced.

    Store versions and messages of a site and kind are put in one order of time, in blocks of an
    hour, and each message takes the newest version before it. Deletions are left out; among
    versions of the same time, the smallest status counts.
    """
    messages = read_table(spark, data_dir, "feed_messages", [*MESSAGE_ID, "payload", "produced_at"])
    lines = messages.select(*MESSAGE_ID, decode_utf8("payload").alias("line"), F.col("produced_at").alias("at")).where("line is not null").distinct()
    pieces = split_fields("line")
    fields = [field_at(pieces, i).alias(name) for i, name in ((1, "site"), (2, "kind"), (3, "status"))]
    asked = lines.select(*MESSAGE_ID, *fields, "at", F.lit(True).alias("is_message"))
    versions = read_table(spark, data_dir, "store_rows", ["site", "kind", "status", "deleted", "version_at"])
    held = (
        versions.where("not deleted and site is not null and kind is not null and version_at is not null")
        .groupBy("site", "kind", F.col("version_at").alias("at"))
        .agg(F.min("status").alias("held"))
        .select("site", "kind", "at", F.struct("at", "held").alias("version"), F.lit(False).alias("is_message"))
    )
    timeline = asked.unionByName(held, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "at"))
    matched = with_max_before(timeline, ["site", "kind"], "hour", ["at", "is_message"], "version", "last").where("is_message")
    return matched.select(*MESSAGE_ID, "site", "kind", "status", F.col("last.at").alias("store_version_at"), F.col("last.held").alias("store_status"))
