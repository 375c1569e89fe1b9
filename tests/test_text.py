"""Word operators: tokens, counts, top-k, lists and maps per group."""

import os

import pytest
from pyspark.sql import functions as F

from linetally.operators import count_map_by, list_by, number_rows, sort_by_count, tokenize, top_by_count, word_count
from linetally.plans import text_jobs
from linetally.sources import from_lines


@pytest.fixture(scope="module")
def lines(spark):
    return from_lines(spark, ["ta ru ta", "ta  Ta", "", "   ", None, "ru ta."])


def test_tokens_and_positions(lines):
    got = sorted((r["seq"], r["pos"], r["word"]) for r in tokenize(lines, "value", keep=["seq"]).collect())
    assert got == [
        (0, 0, "ta"), (0, 1, "ru"), (0, 2, "ta"),
        (1, 0, "ta"), (1, 1, ""), (1, 2, "Ta"),
        (2, 0, ""),
        (5, 0, "ru"), (5, 1, "ta."),
    ]


def test_word_count_sums_to_token_count(lines):
    tokens = tokenize(lines, "value")
    counts = {r["word"]: r["n"] for r in word_count(tokens).collect()}
    assert counts == {"ta": 3, "ru": 2, "": 2, "Ta": 1, "ta.": 1}
    assert sum(counts.values()) == tokens.count()


def test_top_by_count_breaks_ties_by_word(lines):
    top = top_by_count(word_count(tokenize(lines, "value")), ["word"], 3).collect()
    assert [(r["rank_no"], r["word"], r["n"]) for r in top] == [(1, "ta", 3), (2, "", 2), (3, "ru", 2)]


def test_number_rows_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"))
    got = number_rows(df, [F.col("k").desc()], out="rank", start=1).collect()
    assert sorted((r["rank"], r["k"]) for r in got) == [(i + 1, 4999 - i) for i in range(5000)]


def test_list_by_orders_values(spark):
    df = spark.createDataFrame([("d", 2, "c"), ("d", 0, "a"), ("d", 1, "b"), ("e", 0, "z")], "doc string, pos int, w string")
    got = {r["doc"]: r["items"] for r in list_by(df, "w", ["pos"], ["doc"]).collect()}
    assert got == {"d": ["a", "b", "c"], "e": ["z"]}


def test_single_group_forms_are_refused(spark):
    df = spark.createDataFrame([("a",)], "w string")
    with pytest.raises(ValueError):
        list_by(df, "w", ["w"], [])
    with pytest.raises(ValueError):
        count_map_by(df, "w", [])


def test_count_map_leaves_out_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, None), (None, "b")], "u int, t string")
    got = {r["u"]: r["counts"] for r in count_map_by(df, "t", ["u"]).collect()}
    assert got == {1: {"a": 2}, 2: {}, None: {"b": 1}}


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "value string")
    tokens = tokenize(empty, "value")
    assert tokens.count() == 0
    assert word_count(tokens).count() == 0
    assert top_by_count(word_count(tokens), ["word"], 5).count() == 0


def test_sort_by_count_with_and_without_limit(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, n long")
    assert [r["word"] for r in sort_by_count(counts, ["word"]).collect()] == ["c", "a", "b", "d"]
    assert [r["word"] for r in sort_by_count(counts, ["word"], limit=2).collect()] == ["c", "a"]


def test_ranking_is_written_in_order_without_broadcasts(spark, sf0001, scratch):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = text_jobs.word_counts_sorted(spark, sf0001, out_dir=os.path.join(scratch, "ranked"))
        want = [f"({r['word']},{r['n']})" for r in ranked.orderBy("rank_no").collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    parts = sorted(f for f in os.listdir(os.path.join(scratch, "ranked")) if f.startswith("part-"))
    written = "".join(open(os.path.join(scratch, "ranked", f), encoding="utf-8", newline="").read() for f in parts)
    assert written == "".join(line + "\n" for line in want)
