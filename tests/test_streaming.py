"""Streaming jobs resume after a stop without losing or repeating input."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from linetally.streaming.feed import (
    feed_first_per_site_stream,
    feed_ingest_exactly_once,
    feed_late_drop_stream,
    feed_validation_stream,
    feed_window_counts_stream,
    feed_word_count_stream,
)
from linetally.streaming.files import record_count_stream_upsert, record_files_incremental_keep, text_word_count_stream
from tests.compare import multiset

FIELDS = pa.table({"list_name": ["rec7"] * 7, "pos": list(range(7)), "field_name": ["region", "site", "kind", "status", "day", "level", "note"]})


def _records(path, rows):
    table = pa.table(
        {
            "file_name": [r[0] for r in rows],
            "line_no": pa.array([r[1] for r in rows], pa.int64()),
            "value": [r[2] for r in rows],
            "loaded_at": pa.array([None] * len(rows), pa.timestamp("us")),
        }
    )
    pq.write_table(table, path)


def _landing(scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    pq.write_table(FIELDS, os.path.join(land, "field_lists.parquet"))
    return land


# Made-up record lines for the test, with a repeated row, a NULL line and wrong-case values.
BATCH_1 = [
    ("f1", 1, "north,s0042,pump,fail,2026-01-01,1,a b"),
    ("f1", 2, "north,s0042,pump,fail,2026-01-01,1,a b"),
    ("f1", 3, "south,s0001,fan,ok,2026-01-01,2,"),
]
BATCH_2 = [
    ("f2", 1, "east,s0042,pump,fail"),
    ("f2", 2, None),
    ("f2", 2, None),
    ("f2", 3, "east,S0042,PUMP,fail,2026-01-02,3,c"),
]


def test_incremental_keep_resumes_without_repeats(spark, scratch):
    land = _landing(scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _records(os.path.join(land, "rec-1.parquet"), BATCH_1)
    first = record_files_incremental_keep(spark, land, out_dir=out, checkpoint=ckpt, glob="rec-*.parquet").collect()
    assert len(first) == 2
    _records(os.path.join(land, "rec-2.parquet"), BATCH_2)
    again = record_files_incremental_keep(spark, land, out_dir=out, checkpoint=ckpt, glob="rec-*.parquet")
    assert multiset(again.collect()) == multiset([BATCH_1[0], BATCH_1[1], BATCH_2[0]])


def test_count_upsert_equals_batch_count_after_restart(spark, scratch):
    land = _landing(scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _records(os.path.join(land, "rec-1.parquet"), BATCH_1)
    record_count_stream_upsert(spark, land, out_dir=out, checkpoint=ckpt, glob="rec-*.parquet")
    _records(os.path.join(land, "rec-2.parquet"), BATCH_2)
    record_count_stream_upsert(spark, land, out_dir=out, checkpoint=ckpt, glob="rec-*.parquet")
    final = record_count_stream_upsert(spark, land, out_dir=out, checkpoint=ckpt, glob="rec-*.parquet")
    assert multiset(final.collect()) == multiset([("s0042", "fail", 3), ("s0001", "ok", 1), (None, None, 2), ("S0042", "fail", 1)])


def test_text_word_count_stream(spark, scratch):
    land = os.path.join(scratch, "text")
    os.makedirs(land)
    schema = pa.schema([("doc_name", pa.string()), ("line_no", pa.int64()), ("text", pa.string())])
    pq.write_table(pa.table({"doc_name": ["d", "d"], "line_no": [1, 2], "text": ["a b", "a  "]}, schema=schema), os.path.join(land, "t1.parquet"))
    pq.write_table(pa.table({"doc_name": ["e", "e"], "line_no": [1, 1], "text": ["", ""]}, schema=schema), os.path.join(land, "t2.parquet"))
    got = text_word_count_stream(spark, land, out_dir=os.path.join(scratch, "out"), glob="t*.parquet")
    assert multiset(got.collect()) == multiset([("a", 2), ("b", 1), ("", 2)])


def _feed(path, rows):
    table = pa.table(
        {
            "topic_name": [r[0] for r in rows],
            "part_no": pa.array([r[1] for r in rows], pa.int32()),
            "msg_offset": pa.array([r[2] for r in rows], pa.int64()),
            "msg_key": pa.array([r[3] for r in rows], pa.binary()),
            "payload": pa.array([r[4] for r in rows], pa.binary()),
            "produced_at": pa.array([r[5] for r in rows], pa.timestamp("us")),
        }
    )
    pq.write_table(table, path)


def _t(hour, minute=0):
    import datetime as dt

    return dt.datetime(2026, 1, 1, hour, minute)


# Made-up feed messages for the test: a redelivery, a tombstone, bytes that are not UTF-8, a short line.
FEED_1 = [
    ("t", 0, 1, b"s1", b"r,s1,k,ok,d,1,x", _t(5)),
    ("t", 0, 2, b"s2", b"r,s2,k,fail,d,1,y", _t(6)),
    ("t", 1, 1, None, None, _t(6)),
]
FEED_2 = [
    ("t", 0, 1, b"s1", b"r,s1,k,ok,d,1,x", _t(5)),
    ("t", 0, 3, b"s1", b"r,s1,k,ok,d,1,early", _t(2)),
    ("t", 1, 2, b"s3", b"\xff\xfe", _t(7)),
    ("t", 1, 3, b"s3", b"r,s3", _t(7)),
]


def test_feed_ingest_is_exactly_once_across_restarts(spark, scratch):
    land = os.path.join(scratch, "feed")
    os.makedirs(land)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _feed(os.path.join(land, "m-1.parquet"), FEED_1)
    feed_ingest_exactly_once(spark, land, out_dir=out, checkpoint=ckpt, glob="m-*.parquet")
    _feed(os.path.join(land, "m-2.parquet"), FEED_2)
    feed_ingest_exactly_once(spark, land, out_dir=out, checkpoint=ckpt, glob="m-*.parquet")
    final = feed_ingest_exactly_once(spark, land, out_dir=out, checkpoint=ckpt, glob="m-*.parquet")
    ids = sorted((r["part_no"], r["msg_offset"]) for r in final.collect())
    assert ids == [(0, 1), (0, 2), (0, 3), (1, 3)]


def test_feed_first_per_site_and_validation(spark, scratch):
    land = os.path.join(scratch, "feed")
    os.makedirs(land)
    pq.write_table(FIELDS, os.path.join(land, "field_lists.parquet"))
    _feed(os.path.join(land, "m-1.parquet"), FEED_1)
    _feed(os.path.join(land, "m-2.parquet"), FEED_2)
    firsts = feed_first_per_site_stream(spark, land, out_dir=os.path.join(scratch, "first"), glob="m-*.parquet")
    assert sorted((r["site_key"], r["msg_offset"]) for r in firsts.collect()) == [("s1", 3), ("s2", 2), ("s3", 2)]
    checked = feed_validation_stream(spark, land, out_dir=os.path.join(scratch, "valid"), glob="m-*.parquet")
    reasons = sorted(((r["part_no"], r["msg_offset"]), r["reason"] or "") for r in checked.collect())
    assert reasons == [((0, 1), ""), ((0, 2), ""), ((0, 3), ""), ((1, 1), "tombstone"), ((1, 2), "bad_utf8"), ((1, 3), "short")]


def test_late_drop_stream_drops_only_messages_behind_the_watermark(spark, scratch):
    land = os.path.join(scratch, "feed")
    os.makedirs(land)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    # Made-up messages: after the first batch the newest time is 10:30, so with a one-hour
    # delay anything produced before 9:30 that arrives later is dropped.
    _feed(os.path.join(land, "m-1.parquet"), [("t", 0, 1, b"a", b"r,a", _t(10)), ("t", 0, 2, b"b", b"r,b", _t(10, 30))])
    feed_late_drop_stream(spark, land, allowed_delay="1 hour", out_dir=out, checkpoint=ckpt, glob="m-*.parquet")
    _feed(
        os.path.join(land, "m-2.parquet"),
        [("t", 0, 3, b"a", b"r,a", _t(9)), ("t", 0, 4, b"c", b"r,c", _t(9, 45)), ("t", 0, 5, b"a", b"r,a", _t(11))],
    )
    final = feed_late_drop_stream(spark, land, allowed_delay="1 hour", out_dir=out, checkpoint=ckpt, glob="m-*.parquet")
    got = sorted((r["window_start"].hour, r["site"], r["n"]) for r in final.collect())
    assert got == [(9, "c", 1), (10, "a", 1), (10, "b", 1), (11, "a", 1)]


def test_feed_counts_across_restarts(spark, scratch):
    land = os.path.join(scratch, "feed")
    os.makedirs(land)
    words_out, words_ckpt = os.path.join(scratch, "words"), os.path.join(scratch, "words_ckpt")
    hours_out, hours_ckpt = os.path.join(scratch, "hours"), os.path.join(scratch, "hours_ckpt")
    _feed(os.path.join(land, "m-1.parquet"), FEED_1)
    feed_word_count_stream(spark, land, out_dir=words_out, checkpoint=words_ckpt, glob="m-*.parquet")
    feed_window_counts_stream(spark, land, out_dir=hours_out, checkpoint=hours_ckpt, glob="m-*.parquet")
    _feed(os.path.join(land, "m-2.parquet"), FEED_2)
    words = feed_word_count_stream(spark, land, out_dir=words_out, checkpoint=words_ckpt, glob="m-*.parquet")
    hours = feed_window_counts_stream(spark, land, out_dir=hours_out, checkpoint=hours_ckpt, glob="m-*.parquet")
    lines = ["r,s1,k,ok,d,1,x", "r,s2,k,fail,d,1,y", "r,s1,k,ok,d,1,early", "r,s3"]
    assert multiset(words.collect()) == multiset([(w, 1) for w in lines])
    got = sorted((r["window_start"].hour, r["site"], r["n"]) for r in hours.collect())
    assert got == [(2, "s1", 1), (5, "s1", 1), (6, "s2", 1), (7, "s3", 1)]


def test_event_time_ignores_the_session_time_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from linetally.streaming.feed import instant_to_ntz, ntz_to_instant

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Made-up time inside the hour skipped by the 2026 spring clock change in New York.
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30),)], "t timestamp_ntz")
        row = df.select(instant_to_ntz(F.window(ntz_to_instant(F.col("t")), "1 hour").start).alias("w")).head()
        assert row["w"] == dt.datetime(2026, 3, 8, 2, 0)
        # Made-up times around both 2026 clock changes and at the epoch, with microseconds.
        times = [dt.datetime(2026, 3, 8, 2, 59, 59, 999999), dt.datetime(2026, 11, 1, 1, 30, 0, 123456), dt.datetime(1970, 1, 1), dt.datetime(1969, 12, 31, 23, 0, 0, 1)]
        back = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(instant_to_ntz(ntz_to_instant(F.col("t"))).alias("t"))
        assert [r["t"] for r in back.collect()] == times
        utc = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(F.unix_micros(ntz_to_instant(F.col("t"))).alias("us"))
        epoch = dt.datetime(1970, 1, 1)
        assert [r["us"] for r in utc.collect()] == [(t - epoch) // dt.timedelta(microseconds=1) for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
