"""Record reports agree with each other and with the row count."""

from pyspark.sql import functions as F

from linetally.plans import record_jobs
from linetally.plans.common import record_lines


def test_reports_account_for_every_row(spark, sf001):
    total = record_lines(spark, sf001).count()
    histogram = {r["n_fields"]: r["n"] for r in record_jobs.field_count_histogram(spark, sf001).collect()}
    assert sum(histogram.values()) == total
    files = record_jobs.lines_per_file(spark, sf001).agg(F.sum("n_rows").alias("rows"), F.sum("n_lines").alias("lines")).head()
    assert files["rows"] == total and files["lines"] <= total
    reasons = {r["reason"]: r["n"] for r in record_jobs.record_validation_quarantine(spark, sf001).groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert reasons.get("null_line", 0) == histogram.get(None, 0)
    assert reasons.get("short", 0) == sum(n for k, n in histogram.items() if k is not None and k < 7)
    profile = record_jobs.field_value_profile(spark, sf001).groupBy("field_name").agg(F.sum("n").alias("n")).collect()
    assert {r["n"] for r in profile} == {total}


def test_repeated_lines_have_no_more_positions_than_rows(spark, sf001):
    report = record_jobs.duplicate_lines_report(spark, sf001)
    assert report.filter((F.col("n_positions") > F.col("n_rows")) | (F.col("n_rows") < 2)).count() == 0
