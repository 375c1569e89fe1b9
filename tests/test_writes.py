"""Files and tables written by the jobs."""

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import PySparkException

from linetally.operators import Layout, LayoutError
from linetally.plans import record_jobs, text_jobs

REC3 = Layout("rec3", ("site", "status", "note"))


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, value string, loaded_at timestamp_ntz")


def test_ranking_is_written_in_rank_order(spark, sf0001, scratch):
    out = os.path.join(scratch, "ranked")
    ranked = text_jobs.word_counts_sorted(spark, sf0001, out_dir=out)
    written = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8", newline="") as f:
            written.append(f.read())
    want = "".join(f"({r['word']},{r['n']})\n" for r in ranked.orderBy("rank_no").collect())
    assert "".join(written) == want


def test_split_job_writes_both_folders(spark, sf0001, scratch):
    out = os.path.join(scratch, "split")
    routed = record_jobs.record_split_job(spark, sf0001, out_dir=out)
    matched = spark.read.text(os.path.join(out, "output=matched")).count()
    unmatched = spark.read.text(os.path.join(out, "output=unmatched")).count()
    assert matched == routed.filter("matched").count()
    assert matched + unmatched == routed.count()


def test_keep_job_refuses_an_existing_folder(spark, sf0001, scratch):
    out = os.path.join(scratch, "kept")
    record_jobs.record_keep_job(spark, sf0001, out_dir=out)
    with pytest.raises(PySparkException):
        record_jobs.record_keep_job(spark, sf0001, out_dir=out)


def test_keep_job_fails_on_unknown_field_before_reading_lines(spark, sf0001, scratch):
    with pytest.raises(LayoutError):
        record_jobs.record_keep_job(spark, sf0001, conditions={"colour": "red"}, out_dir=os.path.join(scratch, "x"))
    assert not os.path.exists(os.path.join(scratch, "x"))


def test_quarantine_folders(spark, sf0001, scratch):
    out = os.path.join(scratch, "checked")
    checked = record_jobs.record_validation_quarantine(spark, sf0001, out_dir=out)
    bad = spark.read.parquet(os.path.join(out, "route=quarantine"))
    assert bad.count() == checked.filter("reason IS NOT NULL").count()
    assert {r["reason"] for r in bad.select("reason").distinct().collect()} <= {"short", "null_line"}
