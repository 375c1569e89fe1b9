"""Laws that hold on the record lines: partitions, sums, idempotence, repartition invariance."""

import pytest
from pyspark.sql import functions as F

from linetally.operators import count_by, drop_matching, first_per_key, keep_matching, parse_records
from linetally.plans.common import layout, record_lines


@pytest.fixture(scope="module")
def parsed(spark, sf001):
    return parse_records(record_lines(spark, sf001), layout(spark, sf001))


def rows(df):
    return sorted(df.collect(), key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_keep_and_drop_partition_the_input(parsed):
    cond = {"status": "fail", "kind": "pump"}
    kept, dropped = keep_matching(parsed, cond), drop_matching(parsed, cond)
    assert kept.count() + dropped.count() == parsed.count()
    assert rows(kept.unionByName(dropped)) == rows(parsed)


def test_counts_sum_to_rows(parsed):
    assert count_by(parsed, ["site", "status"]).agg(F.sum("n")).head()[0] == parsed.count()


def test_first_per_key_has_one_row_per_group(parsed):
    firsts = first_per_key(parsed, ["kind", "status"], ["file_name", "line_no"], ["value"])
    assert firsts.count() == count_by(parsed, ["kind", "status"]).count()
    assert firsts.join(parsed.select("file_name", "line_no", "value"), ["file_name", "line_no", "value"], "left_anti").count() == 0


def test_results_do_not_depend_on_partitioning(parsed):
    spread = parsed.repartition(13)
    assert rows(count_by(spread, ["site"])) == rows(count_by(parsed, ["site"]))
    assert rows(first_per_key(spread, ["kind"], ["file_name", "line_no"], ["value"])) == rows(
        first_per_key(parsed, ["kind"], ["file_name", "line_no"], ["value"])
    )
