"""Queries whose result leaves a choice open, checked against their laws by brute force."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from linetally.plans import record_jobs, store_jobs, table_jobs
from linetally.plans.common import layout, record_lines
from linetally.operators import count_by, parse_records, random_per_key
from linetally.sources import read_table


def _parsed(spark, sf):
    return parse_records(record_lines(spark, sf), layout(spark, sf))


def test_any_record_per_key_laws(spark, sf001):
    parsed = _parsed(spark, sf001)
    inputs = {(r["site"], r["status"], r["file_name"], r["line_no"], r["value"]) for r in parsed.collect()}
    got = [tuple(r) for r in record_jobs.any_record_per_key(spark, sf001).collect()]
    assert all(g in inputs for g in got)
    assert len(got) == len({g[:2] for g in got}) == count_by(parsed, ["site", "status"]).count()


def test_random_record_per_key_laws(spark, sf001):
    parsed = _parsed(spark, sf001)
    inputs = {(r["site"], r["file_name"], r["line_no"], r["value"]) for r in parsed.collect()}
    first = sorted(record_jobs.random_record_per_key(spark, sf001, seed=7).collect(), key=str)
    again = sorted(record_jobs.random_record_per_key(spark, sf001, seed=7).collect(), key=str)
    assert first == again
    assert all(tuple(r) in inputs for r in first)
    assert {r["site"] for r in first} == {r["site"] for r in parsed.select("site").distinct().collect()}


def test_random_record_per_key_is_roughly_uniform(spark):
    # Made-up lines: one key with four distinct lines, one of them repeated, so it has five chances in total.
    rows = [("k", "f", i, f"v{i}") for i in range(4)] + [("k", "f", 0, "v0")]
    df = spark.createDataFrame(rows, "site string, file_name string, line_no long, value string")
    picks = Counter(random_per_key(df, ["site"], seed, ["file_name", "line_no", "value"]).head()["value"] for seed in range(200))
    assert set(picks) == {"v0", "v1", "v2", "v3"}
    assert picks["v0"] > picks["v3"]


def test_first_event_per_user_type_laws(spark, sf001):
    events = read_table(spark, sf001, "events", ["event_id", "user_id", "event_type", "props"])
    smallest = {(r["user_id"], r["event_type"]): r["m"] for r in events.groupBy("user_id", "event_type").agg(F.min("event_id").alias("m")).collect()}
    inputs = {tuple(r) for r in events.collect()}
    got = table_jobs.first_event_per_user_type(spark, sf001).collect()
    assert len(got) == len(smallest)
    for r in got:
        assert tuple(r) in inputs and r["event_id"] == smallest[(r["user_id"], r["event_type"])]


def test_store_current_rows_against_brute_force(spark, sf001):
    versions = read_table(spark, sf001, "store_rows").collect()
    by_key = defaultdict(list)
    for v in versions:
        by_key[v["row_key"]].append(v)
    latest = {k: [v for v in vs if v["version_at"] == max(x["version_at"] for x in vs)] for k, vs in by_key.items()}
    got = {r["row_key"]: r for r in store_jobs.store_latest_upsert(spark, sf001).collect()}
    for key, tops in latest.items():
        live = [v for v in tops if not v["deleted"]]
        if len({tuple(v) for v in tops}) == 1:
            assert (key in got) == bool(live)
        if key in got:
            assert any(tuple(got[key]) == tuple(v[c] for c in store_jobs.STORE_COLUMNS) for v in live)
    lines = {r["row_key"]: r["value"] for r in store_jobs.store_rows_to_lines(spark, sf001).collect()}
    assert set(lines) == set(got)
    assert all(v.split(",")[1] == (got[k]["site"] or "null") for k, v in lines.items())
    counts = {r["status"]: r["n"] for r in store_jobs.store_status_counts_current(spark, sf001).collect()}
    assert sum(counts.values()) == len(got)
