"""Current state from row versions, and idempotent merges of counts and first lines."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from linetally.operators import count_by
from linetally.plans.merge_jobs import merge_counts, merge_first_lines
from linetally.plans.store_jobs import STORE_COLUMNS, store_version_history, upsert_versions

SCHEMA = "row_key string, region string, site string, kind string, status string, reading_day date, level int, note string, version_at timestamp_ntz, deleted boolean"


def version(key, hour, status, deleted=False):
    """A made-up store row version for the tests."""
    return (key, "r", key.split("|")[0], "k", status, dt.date(2026, 1, 1), 1, "n", dt.datetime(2026, 1, 1, hour), deleted)


def test_latest_version_wins_and_deletions_remove(spark, scratch):
    rows = [
        version("a|1|1", 1, "ok"),
        version("a|1|1", 2, "fail"),
        version("a|1|1", 2, "fail"),
        version("b|1|1", 1, "ok"),
        version("b|1|1", 3, "ok", deleted=True),
        version("c|1|1", 5, "warn"),
    ]
    table = os.path.join(scratch, "state")
    current = upsert_versions(table, spark.createDataFrame(rows, SCHEMA), "first")
    assert sorted((r["row_key"], r["status"]) for r in current.collect()) == [("a|1|1", "fail"), ("c|1|1", "warn")]
    assert current.columns == STORE_COLUMNS
    again = upsert_versions(table, spark.createDataFrame(rows, SCHEMA), "again")
    assert sorted(again.collect()) == sorted(current.collect())


def test_an_older_version_cannot_revive_a_deleted_key(spark, scratch):
    table = os.path.join(scratch, "state")
    upsert_versions(table, spark.createDataFrame([version("b|1|1", 3, "ok", deleted=True)], SCHEMA), "first")
    late = upsert_versions(table, spark.createDataFrame([version("b|1|1", 1, "ok")], SCHEMA), "late")
    assert late.count() == 0


def test_tied_versions_give_one_whole_row(spark, scratch):
    rows = [version("a|1|1", 2, "ok"), version("a|1|1", 2, "fail")]
    table = os.path.join(scratch, "state")
    (row,) = upsert_versions(table, spark.createDataFrame(rows, SCHEMA), "first").collect()
    assert row["status"] in ("ok", "fail")


def test_count_merge_adds_each_batch_once(spark, scratch):
    table = os.path.join(scratch, "counts")
    old = spark.createDataFrame([("s1", "ok"), ("s1", "ok"), (None, "ok")], "site string, status string")
    new = spark.createDataFrame([("s1", "ok"), (None, "ok"), ("s2", None)], "site string, status string")
    merge_counts(table, count_by(old, ["site", "status"]), ["site", "status"], "old")
    merge_counts(table, count_by(new, ["site", "status"]), ["site", "status"], "new")
    final = merge_counts(table, count_by(new, ["site", "status"]), ["site", "status"], "new")
    assert sorted(final.collect(), key=str) == sorted(count_by(old.unionByName(new), ["site", "status"]).collect(), key=str)


def test_first_line_merge_keeps_the_earliest(spark, scratch):
    table = os.path.join(scratch, "firsts")
    schema = "kind string, file_name string, line_no long, value string"
    old = spark.createDataFrame([("k", "f2", 1, "x"), (None, "f2", 2, "y")], schema)
    new = spark.createDataFrame([("k", "f1", 9, "z"), ("j", "f3", 1, "w")], schema)
    merge_first_lines(table, old, ["kind"], ["file_name", "line_no"], ["value"], "old")
    final = merge_first_lines(table, new, ["kind"], ["file_name", "line_no"], ["value"], "new")
    again = merge_first_lines(table, new, ["kind"], ["file_name", "line_no"], ["value"], "new")
    want = [("j", "f3", 1, "w"), ("k", "f1", 9, "z"), (None, "f2", 2, "y")]
    assert sorted((tuple(r) for r in final.collect()), key=str) == sorted((tuple(r) for r in again.collect()), key=str)
    assert sorted((tuple(r) for r in final.collect()), key=str) == sorted(want, key=str)


def test_merging_nothing_gives_an_empty_table(spark, scratch):
    table = os.path.join(scratch, "t")
    assert merge_counts(table, spark.createDataFrame([], "k string, n long"), ["k"], "none").collect() == []


def test_an_interrupted_batch_is_written_again(spark, scratch):
    table = os.path.join(scratch, "t")
    counts = spark.createDataFrame([("k", 2)], "k string, n long")
    merge_counts(table, counts, ["k"], "a b:1")
    (folder,) = [d for d in os.listdir(table) if d.startswith("batch=")]
    os.remove(os.path.join(table, folder, "_SUCCESS"))
    assert merge_counts(table, counts, ["k"], "a b:1").collect() == [("k", 2)]
    assert merge_counts(table, spark.createDataFrame([("k", 9)], "k string, n long"), ["k"], "a b:1").collect() == [("k", 2)]


def test_history_gives_each_version_its_period(spark, scratch):
    rows = [version("a", 1, "ok"), version("a", 1, "ok"), version("a", 3, "fail"), version("a", 3, "warn"), version("a", 9, "ok", True), version("b", 2, "ok")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(scratch, "store_rows.parquet"))
    found = sorted((r.row_key, r.status, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in store_version_history(spark, scratch).collect())
    assert found == [("a", "fail", 3, 9), ("a", "ok", 1, 3), ("a", "ok", 9, None), ("a", "warn", 3, 9), ("b", "ok", 2, None)]


def test_history_of_a_key_with_very_many_versions(spark, scratch):
    version_at = F.timestamp_seconds(F.col("id") + 1_760_000_000).cast("timestamp_ntz")
    same = {"row_key": "a", "region": "r", "site": "a", "kind": "k", "status": "ok", "level": 1, "note": "n", "deleted": False}
    rows = spark.range(60_000).select(*[F.lit(v).alias(k) for k, v in same.items()], F.lit("2026-01-01").cast("date").alias("reading_day"), version_at.alias("version_at"))
    rows.write.parquet(os.path.join(scratch, "store_rows.parquet"))
    began = time.monotonic()
    seconds = F.timestamp_diff("SECOND", "valid_from", "valid_to")
    assert store_version_history(spark, scratch).groupBy(seconds.alias("s")).count().orderBy("s").collect() == [(None, 1), (1, 59_999)]
    assert time.monotonic() - began < 30
