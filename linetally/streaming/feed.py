"""Streaming jobs over the partitioned message feed (``feed_messages``).

A message is identified by (topic_name, part_no, msg_offset); a redelivered
copy is the same message. Every batch first saves the messages that no earlier
batch brought and works on those, so a message counts once, however late it or
a copy of it arrives and however often the job is stopped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.codec import decode_utf8
from linetally.functions.split import field_at, split_fields, split_words
from linetally.functions.times import clock_micros
from linetally.operators.counts import count_by
from linetally.operators.first import first_per_key
from linetally.operators.periods import contact_hours, joined_periods, silences
from linetally.operators.records import match_all
from linetally.plans.common import REC7, layout
from linetally.sinks.batches import read_batches, write_batch
from linetally.streaming.common import (
    FEED_SCHEMA,
    MESSAGE_ID,
    RECORD_SCHEMA,
    job_folders,
    land_new_messages,
    parquet_stream,
    run_batches,
)

EVENT_TIME = "event_time"
HOURS_SCHEMA = "site_key string, first_at timestamp_ntz, last_at timestamp_ntz, n bigint"


def feed_stream(spark: SparkSession, data_dir: str, glob: str | None = "feed_messages.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Feed message files landing in ``data_dir``, as a stream."""
    return parquet_stream(spark, data_dir, FEED_SCHEMA, glob, files_per_batch)


def ntz_to_instant(col):
    """A time without zone as the instant with the same UTC wall clock, whatever the session zone."""
    return F.timestamp_micros(clock_micros(col))


def instant_to_ntz(col):
    """The UTC wall clock of an instant, as a time without zone.

    Built from the epoch microseconds with date and integer arithmetic,
    which, unlike timestamp arithmetic, never consults the session zone.
    """
    micros_per_day = 86_400_000_000
    micros = F.unix_micros(col)
    days = F.floor(micros / F.lit(micros_per_day)).cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), days)
    in_day = micros - days.cast("long") * F.lit(micros_per_day)
    hour = (in_day / F.lit(3_600_000_000)).cast("int")
    minute = ((in_day / F.lit(60_000_000)).cast("long") % 60).cast("int")
    second = ((in_day % F.lit(60_000_000)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second)


def with_event_time(messages: DataFrame, lateness: str) -> DataFrame:
    """Add ``event_time``, the producer time as a TIMESTAMP, with a watermark ``lateness`` behind it.

    Watermarks need TIMESTAMP while the feed's times have no zone; they are
    read as UTC wall clock, so hour windows do not move with the session's
    time zone or its daylight saving changes.
    """
    return messages.withColumn(EVENT_TIME, ntz_to_instant(F.col("produced_at"))).withWatermark(EVENT_TIME, lateness)


def decoded_lines(messages: DataFrame) -> DataFrame:
    """Messages with their payload decoded; tombstones and undecodable payloads are left out."""
    return messages.withColumn("line", decode_utf8("payload")).filter(F.col("line").isNotNull())


def feed_ingest_exactly_once(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, glob: str | None = "feed_messages.parquet") -> DataFrame:
    """Land every distinct decodable message as a record line in a Parquet table.

    The saved messages are the table, so any number of stops and restarts
    gives the same one.
    """
    out, ckpt = job_folders(spark, out_dir, checkpoint, "feed_ingest")
    lines = decoded_lines(feed_stream(spark, data_dir, glob)).select(*MESSAGE_ID, "line", "produced_at")
    run_batches(lines, ckpt, lambda batch, name: land_new_messages(batch, name, f"{out}/table"))
    return read_batches(spark, f"{out}/table", lines.schema)


def feed_keep_stream(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, str | None] = {"status": "fail", "site": "s0042"},
    layout_name: str = REC7,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    glob: str | None = "feed_messages.parquet",
) -> DataFrame:
    """Pass on the distinct messages whose record fields equal every condition value."""
    lay = layout(spark, data_dir, layout_name)
    positions = dict(zip(conditions, lay.positions(list(conditions))))
    out, ckpt = job_folders(spark, out_dir, checkpoint, "feed_keep")
    lines = decoded_lines(feed_stream(spark, data_dir, glob))
    fields = lines.select(*MESSAGE_ID, "line", *[field_at(split_fields("line"), p).alias(f) for f, p in positions.items()])
    kept = fields.filter(match_all(fields, conditions)).select(*MESSAGE_ID, "line")
    run_batches(kept, ckpt, lambda batch, name: land_new_messages(batch, name, f"{out}/table"))
    return read_batches(spark, f"{out}/table", kept.schema)


def feed_word_count_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, glob: str | None = "feed_messages.parquet") -> DataFrame:
    """Word counts over the distinct messages' lines, saved for every batch and summed on reading."""
    out, ckpt = job_folders(spark, out_dir, checkpoint, "feed_word_count")
    lines = decoded_lines(feed_stream(spark, data_dir, glob)).select(*MESSAGE_ID, "line")

    def merge(batch: DataFrame, batch_id: str) -> None:
        words = land_new_messages(batch, batch_id, f"{out}/messages").select(F.explode(split_words("line")).alias("word"))
        write_batch(count_by(words, ["word"]), f"{out}/table", batch_id)

    run_batches(lines, ckpt, merge)
    saved = read_batches(spark, f"{out}/table", "word string, n bigint")
    return saved.groupBy("word").agg(F.sum("n").alias("n"))


def _site(line: str = "line"):
    return field_at(split_fields(line), 1)


def feed_window_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, glob: str | None = "feed_messages.parquet") -> DataFrame:
    """Distinct messages per site per producer hour; late messages count in their own hour.

    Each batch saves its own counts, which are summed on reading, so a late
    message updates an hour whenever it arrives.
    """
    out, ckpt = job_folders(spark, out_dir, checkpoint, "feed_window_counts")
    lines = decoded_lines(feed_stream(spark, data_dir, glob))
    keyed = lines.select(*MESSAGE_ID, F.window("produced_at", "1 hour").start.alias("window_start"), _site().alias("site"))

    def merge(batch: DataFrame, batch_id: str) -> None:
        new = land_new_messages(batch, batch_id, f"{out}/messages")
        write_batch(count_by(new, ["window_start", "site"]), f"{out}/table", batch_id)

    run_batches(keyed, ckpt, merge)
    saved = read_batches(spark, f"{out}/table", "window_start timestamp_ntz, site string, n bigint")
    return saved.groupBy("window_start", "site").agg(F.sum("n").alias("n"))


def feed_late_drop_stream(
    spark: SparkSession,
    data_dir: str,
    allowed_delay: str = "1 hour",
    out_dir: str | None = None,
    checkpoint: str | None = None,
    glob: str | None = "feed_messages.parquet",
) -> DataFrame:
    """Hourly site counts that ignore messages later than ``allowed_delay`` behind the newest time seen.

    A windowed streaming aggregation behind a watermark: rows older than the
    watermark are dropped by Spark. Every batch saves the windows it updated;
    as their counts only grow, the largest one of a window is the current one.
    """
    out, ckpt = job_folders(spark, out_dir, checkpoint, "feed_late_drop")
    messages = with_event_time(feed_stream(spark, data_dir, glob), allowed_delay).dropDuplicatesWithinWatermark(MESSAGE_ID)
    lines = decoded_lines(messages)
    counts = lines.groupBy(F.window(EVENT_TIME, "1 hour").alias("w"), _site().alias("site")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(instant_to_ntz(F.col("w.start")).alias("window_start"), "site", "n")

    run_batches(counts, ckpt, lambda batch, name: write_batch(batch, f"{out}/table", name), "update")
    return read_batches(spark, f"{out}/table", counts.schema).groupBy("window_start", "site").agg(F.max("n").alias("n"))


def feed_first_per_site_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, glob: str | None = "feed_messages.parquet") -> DataFrame:
    """The earliest produced message of every site key, kept in a table as messages arrive.

    Earliest is the smallest produced_at, then topic, partition and offset.
    Each batch saves its earliest message of every key; the earliest of
    these are taken on reading, so a replayed batch changes nothing.
    """
    out, ckpt = job_folders(spark, out_dir, checkpoint, "feed_first_per_site")
    keyed = feed_stream(spark, data_dir, glob).filter(F.col("msg_key").isNotNull()).select(
        F.col("msg_key").cast("string").alias("site_key"), "produced_at", *MESSAGE_ID
    )
    order = ["produced_at", *MESSAGE_ID]

    earliest = lambda messages: first_per_key(messages, ["site_key"], order, [])
    run_batches(keyed, ckpt, lambda batch, name: write_batch(earliest(batch), f"{out}/table", name))
    result = earliest(read_batches(spark, f"{out}/table", keyed.schema))
    return result.select("site_key", "topic_name", "part_no", "msg_offset", "produced_at")


def feed_validation_stream(
    spark: SparkSession,
    data_dir: str,
    layout_name: str = REC7,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    glob: str | None = "feed_messages.parquet",
) -> DataFrame:
    """Tag every distinct message valid, tombstone, bad_utf8 or short, and quarantine the bad ones.

    Each batch's new messages are saved below ``<out>/checked`` and the bad
    ones among them in ``<out>/quarantine/batch=<id>``, both overwritten when
    a batch is replayed.
    """
    width = len(layout(spark, data_dir, layout_name).fields)
    out, ckpt = job_folders(spark, out_dir, checkpoint, "feed_validation")
    messages = feed_stream(spark, data_dir, glob)
    text = F.col("payload").cast("string")
    reason = (
        F.when(F.col("payload").isNull(), F.lit("tombstone"))
        .when(~F.is_valid_utf8(text), F.lit("bad_utf8"))
        .when(F.size(split_fields(text)) < width, F.lit("short"))
    )
    checked = messages.select(*MESSAGE_ID, reason.alias("reason"))

    def write(batch: DataFrame, batch_id: str) -> None:
        new = land_new_messages(batch, batch_id, f"{out}/checked")
        bad = new.where("reason is not null").select(*MESSAGE_ID, "reason")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    run_batches(checked, ckpt, write)
    return read_batches(spark, f"{out}/checked", checked.schema)


def site_contact_periods_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, glob: str | None = "feed_messages.parquet") -> DataFrame:
    """When each site was in contact: periods of messages parted by a day or more of silence.

    A batch's new messages are gathered by site and hour and saved. Periods are put together from the
    hours of all batches, so a late message can lengthen a period or close the gap between two.
    """
    out, ckpt = job_folders(spark, out_dir, checkpoint, "site_contact_periods")
    keyed = feed_stream(spark, data_dir, glob).select(*MESSAGE_ID, decode_utf8("msg_key").alias("site_key"), "produced_at")
    keyed = keyed.where("site_key is not null")

    def merge(batch: DataFrame, batch_id: str) -> None:
        new = land_new_messages(batch, batch_id, f"{out}/messages")
        write_batch(contact_hours(new), f"{out}/table", batch_id)

    run_batches(keyed, ckpt, merge)
    return joined_periods(read_batches(spark, f"{out}/table", HOURS_SCHEMA))


def site_silence_alarms_stream(
    spark: SparkSession,
    data_dir: str,
    silence_hours: int = 24,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    glob: str | None = "feed_messages.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sites that fell silent: an alarm ``silence_hours`` after a message that no other one followed.

    The time is that of the newest message of the whole feed, so an alarm doesn't wait for the silent
    site. Every batch saves the hours in which it heard of each site. Alarms are read off the hours of
    all batches: a late message that fills a silence takes its alarm back, the next message of the
    site gives ``back_at``, and a copy or a repeated batch changes nothing.
    """
    out, ckpt = job_folders(spark, out_dir, checkpoint, "site_silence_alarms")
    heard = feed_stream(spark, data_dir, glob, files_per_batch).select(decode_utf8("msg_key").alias("site_key"), "produced_at")
    run_batches(heard, ckpt, lambda batch, name: write_batch(contact_hours(batch), f"{out}/table", name))
    hours = read_batches(spark, f"{out}/table", HOURS_SCHEMA)
    now = F.lit(hours.agg(F.max("last_at").cast("string")).first()[0]).cast("timestamp_ntz")
    quiet = silences(joined_periods(hours.where("site_key is not null"), silence_hours))
    alarm_at = F.col("silent_from") + F.make_dt_interval(hours=F.lit(silence_hours))
    alarms = quiet.select("site_key", F.col("silent_from").alias("silent_since"), alarm_at.alias("alarm_at"), F.col("silent_to").alias("back_at"))
    return alarms.where(F.col("alarm_at") <= now)


def feed_export_match_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    feed_glob: str | None = "feed_messages.parquet",
    lines_glob: str | None = "record_lines.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """When each reading of the feed was confirmed by an exported line, and each line by the feed.

    Messages and lines match on site, kind, status and day. Both streams save what they bring as it
    arrives. The earliest time of every reading on one side is found first and then looked up from the
    other, so a reading that very many messages and lines share never becomes pairs of them. Late
    arrivals count, copies don't. An unconfirmed message or line has a NULL ``confirmed_at``.
    """
    out, ckpt = job_folders(spark, out_dir, checkpoint, "feed_export_match")
    reading = ["site", "kind", "status", "day"]
    fields = [field_at(split_fields("line"), i + 1).alias(name) for i, name in enumerate(reading)]
    messages = decoded_lines(feed_stream(spark, data_dir, feed_glob, files_per_batch)).select(*MESSAGE_ID, F.col("produced_at").alias("at"), *fields)
    exported = parquet_stream(spark, data_dir, RECORD_SCHEMA, lines_glob, files_per_batch).withColumnRenamed("value", "line").where("line is not null")
    exported = exported.select("file_name", "line_no", F.col("loaded_at").alias("at"), *fields)
    sides = {}
    for source, stream, key in (("feed", messages, MESSAGE_ID), ("export", exported, ["file_name", "line_no"])):
        run_batches(stream, f"{ckpt}/{source}", lambda batch, name: write_batch(batch.dropDuplicates(key), f"{out}/{source}", name))
        sides[source] = read_batches(spark, f"{out}/{source}", stream.schema).dropDuplicates(key).withColumn("source", F.lit(source))

    def confirmed(side: DataFrame, other: DataFrame) -> DataFrame:
        first = other.dropna(subset=reading).groupBy(*reading).agg(F.min("at").alias("confirmed_at"))
        return side.drop("at").join(first, reading, "left").drop(*reading)

    both = confirmed(sides["feed"], sides["export"]).unionByName(confirmed(sides["export"], sides["feed"]), allowMissingColumns=True)
    return both.select("source", *MESSAGE_ID, "file_name", "line_no", "confirmed_at")
