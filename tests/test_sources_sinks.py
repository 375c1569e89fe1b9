"""Reading lines from files in order, and writing lines and pairs."""

import os

import pytest
from pyspark.errors import PySparkException

from linetally.operators import sort_by_count
from linetally.sinks import field_line, pair_line, write_lines, write_pairs
from linetally.sources import read_lines, read_pairs
from linetally.sources.pairs import split_pairs


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_read_lines_keeps_file_and_line_order(spark, scratch):
    root = os.path.join(scratch, "in")
    _write(os.path.join(root, "a.txt"), b"".join(f"a{i}\n".encode() for i in range(3)))
    _write(os.path.join(root, "sub", "b.txt"), b"".join(f"line {i:05d}\n".encode() for i in range(3000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = read_lines(spark, root).orderBy("file_name", "line_index").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["value"] for r in rows] == [f"a{i}" for i in range(3)] + [f"line {i:05d}" for i in range(3000)]
    assert [r["line_index"] for r in rows] == list(range(3)) + list(range(3000))
    assert {r["file_name"] for r in rows} == {"a.txt", "sub/b.txt"}


def test_read_lines_does_not_depend_on_how_files_are_cut(spark, scratch):
    _write(os.path.join(scratch, "in", "a.txt"), b"".join(f"line {i:05d}\n".encode() for i in range(3000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = read_lines(spark, os.path.join(scratch, "in"))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")  # as when executors join
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert all(r["value"] == f"line {r['line_index']:05d}" for r in rows) and len(rows) == 3000


def test_write_pairs_of_sorted_counts(spark, scratch):
    counts = spark.createDataFrame([("a", 1), (None, 7), ("b,c", 7)], "word string, n long")
    out = os.path.join(scratch, "pairs")
    write_pairs(sort_by_count(counts, ["word"]).coalesce(1), out)
    assert [r["value"] for r in spark.read.text(out).collect()] == ["(b,c,7)", "(null,7)", "(a,1)"]


def test_read_lines_terminators_and_byte_order_mark(spark, scratch):
    # Made-up file bytes: a byte-order mark and all three line terminators.
    root = os.path.join(scratch, "in")
    _write(os.path.join(root, "x.txt"), "\ufeffa\r\nb\rc\n\nd".encode("utf-8"))
    rows = read_lines(spark, root).orderBy("line_index").collect()
    assert [r["value"] for r in rows] == ["a", "b", "c", "", "d"]


def test_read_lines_gives_names_as_they_are(spark, scratch):
    # Made-up names with blanks, an accent, a plus and a percent sign, also in the folder's own name.
    root = os.path.join(scratch, "in put é")
    names = ["a b.txt", "été/c+d.txt", "50%20.txt"]
    for name in names:
        _write(os.path.join(root, name), "\ufeffx\n\ufeffy\n".encode())
    for ordered in (True, False):
        rows = read_lines(spark, root, ordered=ordered).collect()
        assert sorted((r["file_name"], r["value"]) for r in rows) == sorted((n, v) for n in names for v in ("x", "\ufeffy"))


def test_write_lines_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("x",), (None,)], "value string")
    out = os.path.join(scratch, "out")
    write_lines(df, out)
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == ["", "x"]
    with pytest.raises(PySparkException):
        write_lines(df, out)


def test_pairs_round_trip(spark, scratch):
    counts = spark.createDataFrame([("a", 3), ("b,c", 1), ("", 2), (None, 4)], "word string, n long")
    out = os.path.join(scratch, "pairs")
    write_lines(counts, out, pair_line("word", "n"))
    got = sorted(tuple(r) for r in read_pairs(spark, out).collect())
    assert got == [("", 2), ("a", 3), ("b,c", 1), ("null", 4)]


def test_malformed_pairs_are_rejected(spark):
    lines = spark.createDataFrame([("(a,1)",), ("(a,)",), ("a,1)",), ("(a,1",), ("(a,x)",), ("(,,7)",)], "value string")
    pairs, rejects = split_pairs(lines)
    assert sorted(tuple(r) for r in pairs.collect()) == [(",", 7), ("a", 1)]
    assert rejects.count() == 4


def test_field_lines_write_null_as_text(spark, scratch):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    out = os.path.join(scratch, "fields")
    write_lines(df, out, field_line(["x", "y", "z"], sep=" : ", prefix="tag: "))
    assert [r["value"] for r in spark.read.text(out).collect()] == ["tag: a : null : c"]


def test_write_lines_from_a_field_list(spark, scratch):
    df = spark.createDataFrame([("k", 3)], "key string, n long")
    out = os.path.join(scratch, "report")
    write_lines(df, out, ["key", "n"], sep=" : ", prefix="count: ")
    assert [r["value"] for r in spark.read.text(out).collect()] == ["count: k : 3"]
