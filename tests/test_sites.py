"""Alarms, confirmations, misspelt codes and periods on small hand-worked tables."""

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from linetally.operators.medians import exact_medians
from linetally.operators.sequences import frequent_sequences
from linetally.plans.site_jobs import level_periods, one_edit_apart, record_subtotal_report, site_day_gaps, site_failure_shifts, sites_per_period, store_values_during_silence
from linetally.streaming.common import FEED_SCHEMA, RECORD_SCHEMA
from linetally.streaming.feed import feed_export_match_stream, site_silence_alarms_stream


def hour(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=n)


def message(offset, site, at, line="r,s,k,ok,2026-01-01,1,n"):
    """A made-up feed message."""
    return ("t", 0, offset, site and site.encode(), line and line.encode(), hour(at))


def land(spark, folder, name, rows, schema=FEED_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_alarms_are_raised_taken_back_and_kept_over_restarts(spark, scratch):
    feed, out = os.path.join(scratch, "feed_messages.parquet"), os.path.join(scratch, "out")

    def alarms():
        found = site_silence_alarms_stream(spark, scratch, out_dir=out, files_per_batch=1)
        return sorted((r.site_key, r.silent_since, r.alarm_at, r.back_at) for r in found.collect())

    os.makedirs(feed)
    spark.createDataFrame([message(1, "a", 0), message(2, "b", 0), message(3, "b", 20)], FEED_SCHEMA).write.mode("append").parquet(feed)
    assert alarms() == []
    spark.createDataFrame([message(4, None, 24)], FEED_SCHEMA).write.mode("append").parquet(feed)
    assert alarms() == [("a", hour(0), hour(24), None)]
    spark.createDataFrame([message(5, "a", 30), message(1, "a", 0)], FEED_SCHEMA).write.mode("append").parquet(feed)
    assert alarms() == alarms() == [("a", hour(0), hour(24), hour(30))]
    spark.createDataFrame([message(6, "a", 10), message(7, "c", 60)], FEED_SCHEMA).write.mode("append").parquet(feed)
    assert alarms() == [("a", hour(30), hour(54), None), ("b", hour(20), hour(44), None)]


def test_messages_and_lines_confirm_each_other_as_they_arrive(spark, scratch):
    feed, lines, out = (os.path.join(scratch, n) for n in ("feed_messages.parquet", "record_lines.parquet", "out"))
    line = "r,s,k,ok,2026-01-01,1,other note"

    def confirmed():
        found = feed_export_match_stream(spark, scratch, out_dir=out, files_per_batch=1)
        return {(r.msg_offset if r.source == "feed" else r.line_no, r.source): r.confirmed_at for r in found.collect()}

    spark.createDataFrame([message(1, "s", 5), message(2, "s", 3), message(3, "s", 1, "r,s"), message(4, "s", 1, None)], FEED_SCHEMA).write.parquet(feed)
    spark.createDataFrame([("f", 1, "r,s", hour(9)), ("f", 2, None, hour(9))], RECORD_SCHEMA).write.parquet(lines)
    assert confirmed() == {(1, "feed"): None, (2, "feed"): None, (3, "feed"): None, (1, "export"): None}
    spark.createDataFrame([("g", 7, line, hour(9)), ("g", 7, line, hour(9)), ("e", 8, line, hour(8))], RECORD_SCHEMA).write.mode("append").parquet(lines)
    want = {(1, "feed"): hour(8), (2, "feed"): hour(8), (3, "feed"): None, (1, "export"): None, (7, "export"): hour(3), (8, "export"): hour(3)}
    assert confirmed() == confirmed() == want


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_codes_one_edit_apart_equal_brute_force(spark):
    every = ["".join(x) for n in range(4) for x in itertools.product("aé😀", repeat=n)]
    known, codes = every[::2], [*every[1::3], "aaé😀a" * 3]
    found = one_edit_apart(spark.createDataFrame([(c,) for c in codes], "code string"), spark.createDataFrame([(k,) for k in known], "known string"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == {(c, k) for c in codes for k in known if one_edit(c, k)}


@pytest.fixture
def exports(spark, scratch):
    """Made-up export lines in layout rec7."""
    layout = ["region", "site", "kind", "status", "day", "level", "note"]
    land(spark, scratch, "field_lists.parquet", [("rec7", i, f) for i, f in enumerate(layout)], "list_name string, pos int, field_name string")
    days = [("a", "01"), ("a", "03"), ("b", "02"), ("a", "03"), ("c", "99"), ("", "05")]
    rows = [("f", i, f"r,{site},k,ok,2026-01-{day},1,n", hour(0)) for i, (site, day) in enumerate(days)] + [("f", 9, None, hour(0)), ("f", 10, "r", hour(0))]
    land(spark, scratch, "record_lines.parquet", rows, RECORD_SCHEMA)
    return scratch


def test_sites_of_every_period_come_from_the_saved_gaps(spark, exports):
    found = {(r.first_day.day, r.last_day.day): r.n_sites for r in sites_per_period(site_day_gaps(spark, exports)).collect()}
    assert found == {(1, 1): 1, (1, 2): 2, (1, 3): 2, (1, 5): 3, (2, 2): 1, (2, 3): 2, (2, 5): 3, (3, 3): 1, (3, 5): 2, (5, 5): 1}


def test_subtotals_tell_missing_values_from_all_values(spark, exports):
    rows = {tuple(r[:6]): r.n for r in record_subtotal_report(spark, exports).collect()}
    assert rows[None, None, None, False, False, False] == 8 and rows[None, None, None, True, True, True] == 2
    assert rows["a", None, None, True, False, False] == 3 and rows[None, "k", None, False, True, False] == 6


def test_values_in_force_during_a_silence(spark, scratch):
    land(spark, scratch, "feed_messages.parquet", [message(1, "a", 0), message(2, "a", 30), message(3, "a", 40), message(4, "a", 90)])
    versions = [("a|1", 0, False), ("a|1", 30, False), ("a|1", 30, False), ("a|1", 35, True), ("a", 90, False), ("a|2", 29, False), ("b|1", 1, False)]
    land(spark, scratch, "store_rows.parquet", [(k, hour(at), gone) for k, at, gone in versions], "row_key string, version_at timestamp_ntz, deleted boolean")
    found = sorted((r.silent_from, r.row_key, r.version_at) for r in store_values_during_silence(spark, scratch).collect())
    assert found == [(hour(0), "a|1", hour(0)), (hour(0), "a|2", hour(29)), (hour(40), "a|2", hour(29))]


def test_medians_equal_sorting(spark):
    draw = random.Random(1)
    groups = {f"k{n}": [draw.choice([0, 7, draw.randrange(2**17), draw.randrange(2**47)]) for _ in range(n)] for n in range(1, 40)}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v long")
    assert dict(map(tuple, exact_medians(rows, "k", "v").collect())) == {k: sorted(vs)[(len(vs) - 1) // 2] for k, vs in groups.items()}


def test_frequent_sequences_equal_enumeration(spark):
    draw = random.Random(2)
    events = {k: [(draw.choice("abc"), draw.randrange(6)) for _ in range(draw.randrange(1, 6))] for k in range(30)}
    passed = Counter()
    for rows in events.values():
        ordered = sorted({(at, e) for e, at in rows})
        some = (c for n in range(1, 6) for c in itertools.combinations(ordered, n))
        passed.update({tuple(e for _, e in c) for c in some if all(x[0] < y[0] for x, y in zip(c, c[1:]))})
    table = spark.createDataFrame([(k, *e) for k, es in events.items() for e in es], "k long, e string, at long")
    found = {tuple(r.events): r.n_keys for r in frequent_sequences(table, "k", "e", "at", 4).collect()}
    assert found == {s: n for s, n in passed.items() if n >= 4} and max(map(len, found)) > 1
    assert frequent_sequences(table, "k", "e", "at", 31).count() == 0


def test_levels_cost_no_more_than_any_other_division():
    draw = random.Random(3)

    def price(lines, failed, starts):
        total = 0
        for a, b in zip(starts, [*starts[1:], len(lines)]):
            n, f = sum(lines[a:b]), sum(failed[a:b])
            total += 10 - 2 * sum(x * math.log(x / n) for x in (f, n - f) if x)
        return total

    for _ in range(60):
        lines = [draw.randrange(1, 40) for _ in range(8)]
        failed = [min(n, int(n * (0.1 if i < draw.randrange(3, 6) else 0.9))) for i, n in enumerate(lines)]
        cheapest = min(price(lines, failed, [0, *cuts]) for k in range(8) for cuts in itertools.combinations(range(1, 8), k))
        assert math.isclose(price(lines, failed, level_periods(np.array(lines), np.array(failed), 10.0)), cheapest)


def test_a_planted_shift_is_found(spark, exports):
    lines = [("g", 100 * day + i, f"r,x,k,{'fail' if i < (1 if day < 11 else 15) else 'ok'},2026-01-{day:02},1,n", hour(0)) for day in range(1, 21) for i in range(20)]
    spark.createDataFrame(lines + lines[:30], RECORD_SCHEMA).write.mode("append").parquet(os.path.join(exports, "record_lines.parquet"))
    found = [tuple(r) for r in site_failure_shifts(spark, exports).where("site = 'x'").orderBy("first_day").collect()]
    assert found == [("x", dt.date(2026, 1, 1), dt.date(2026, 1, 10), 200, 10, 0.05), ("x", dt.date(2026, 1, 11), dt.date(2026, 1, 20), 200, 150, 0.75)]
