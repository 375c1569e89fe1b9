"""Feed streams stopped between files give what one run gives, on messages that stand days apart."""

import datetime as dt

import pytest

from linetally.plans.common import REC7
from linetally.streaming import feed, files

FIELDS = ("region", "site", "kind", "status", "day", "level", "note")
MESSAGES = "topic_name string, part_no int, msg_offset bigint, msg_key binary, payload binary, produced_at timestamp_ntz"


def message(part, offset, day, text):
    """A made-up message."""
    return "readings", part, offset, b"s1", text if text is None else text.encode(), dt.datetime(2026, 1, 1) + dt.timedelta(days=day)


# Part 1 is a month behind part 0, copies come in later files, and one message comes twice at once.
LANDED = [
    [message(0, 0, 60, "n,s0042,pump,fail,d,1,x"), message(0, 1, 61, "n,s2,pump,ok,d,1,x"), message(0, 1, 61, "n,s2,pump,ok,d,1,x")],
    [message(1, 0, 1, "n,s0042,pump,fail,d,1,y"), message(0, 0, 60, "n,s0042,pump,fail,d,1,x"), message(1, 1, 2, None)],
    [message(1, 2, 3, "short"), message(0, 2, 62, "n,s2,fan,ok,d,2,z"), message(1, 0, 1, "n,s0042,pump,fail,d,1,y")],
]
JOBS = {
    feed.feed_ingest_exactly_once: 5,
    feed.feed_keep_stream: 2,
    feed.feed_validation_stream: 6,
    feed.feed_window_counts_stream: 5,
    feed.feed_word_count_stream: 5,
}


@pytest.fixture
def landing(spark, tmp_path):
    spark.createDataFrame([(REC7, i, f) for i, f in enumerate(FIELDS)], "list_name string, pos int, field_name string").write.parquet(
        str(tmp_path / "field_lists.parquet")
    )
    return tmp_path


def land(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(str(folder / "feed_messages.parquet"))


@pytest.mark.parametrize("job", JOBS)
def test_stops_change_nothing(spark, landing, job):
    for rows in LANDED:
        land(spark, landing, rows)
        stopped = job(spark, str(landing), out_dir=str(landing / "stopped"))
    whole = job(spark, str(landing), out_dir=str(landing / "whole"))
    assert sorted(map(str, stopped.collect())) == sorted(map(str, whole.collect()))
    assert whole.count() == JOBS[job]


def test_a_run_without_input_returns_no_rows(spark, landing):
    land(spark, landing, [])
    assert feed.feed_ingest_exactly_once(spark, str(landing), out_dir=str(landing / "none")).count() == 0
    assert feed.feed_keep_stream(spark, str(landing), out_dir=str(landing / "none2")).count() == 0


def test_a_second_stream_adds_its_rows(spark, landing):
    lines = [("f", i, "n,s1,pump,ok,d,1,x", None) for i in range(4)]
    schema = "file_name string, line_no bigint, value string, loaded_at timestamp_ntz"
    spark.createDataFrame(lines, schema).write.parquet(str(landing / "record_lines.parquet"))
    run = lambda checkpoint: files.record_count_stream_upsert(
        spark, str(landing), out_dir=str(landing / "counts"), checkpoint=str(landing / checkpoint), files_per_batch=None
    )
    assert [r.n for r in run("first").collect()] == [4]
    assert [r.n for r in run("first").collect()] == [4]
    assert [r.n for r in run("second").collect()] == [8]
