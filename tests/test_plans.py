"""Physical plans: filters reach the scan, one exchange per aggregation, no Python in the hot path."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from linetally.operators import count_by, first_per_key, keep_matching, number_rows, parse_records
from linetally.plans import record_jobs, table_jobs, text_jobs
from linetally.plans.common import layout, record_lines
from linetally.sources import read_lines, read_table


def plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_conditions_are_pushed_to_parquet(spark, sf0001):
    orders = read_table(spark, sf0001, "orders")
    text = plan(keep_matching(orders, {"o_orderstatus": "F", "o_orderpriority": "1-URGENT"}).select("o_orderkey"))
    assert "EqualNullSafe(o_orderstatus,F)" in text
    assert "EqualNullSafe(o_orderpriority,1-URGENT)" in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(table_jobs.flagship_order_status_counts(spark, sf0001))
    assert "ReadSchema: struct<o_orderstatus:string,o_orderpriority:string>" in text


def test_count_and_first_have_one_exchange(spark, sf0001):
    parsed = parse_records(record_lines(spark, sf0001), layout(spark, sf0001), fields=["site", "kind"])
    for df in (count_by(parsed, ["site"]), first_per_key(parsed, ["site", "kind"], ["file_name", "line_no"], ["value"])):
        text = plan(df)
        assert text.count("Exchange hashpartitioning") == 1
        assert "partial_" in text


def test_no_python_evaluation_in_record_and_word_jobs(spark, sf0001):
    for df in (
        record_jobs.parse_records_lenient(spark, sf0001),
        record_jobs.field_value_profile(spark, sf0001),
        text_jobs.word_document_frequency(spark, sf0001),
    ):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_line_positions_broadcast_only_split_counts(spark, scratch):
    os.makedirs(os.path.join(scratch, "in"))
    with open(os.path.join(scratch, "in", "a.txt"), "w") as f:
        f.write("x\ny\n")
    text = plan(read_lines(spark, os.path.join(scratch, "in")))
    assert "BroadcastHashJoin" in text
    assert "BroadcastExchange" in text


def test_global_numbering_windows_only_partition_counts(spark, sf0001):
    numbered = number_rows(read_table(spark, sf0001, "orders", ["o_orderkey"]), [F.col("o_orderkey")])
    text = plan(numbered)
    window_lines = [line for line in text.splitlines() if "Window [" in line]
    assert window_lines and all("_n" in line for line in window_lines)
    assert "BroadcastHashJoin" in text
