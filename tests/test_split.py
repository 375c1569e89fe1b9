"""Splitting follows Java's String.split: trailing empty pieces are dropped."""

import pytest
from pyspark.sql import functions as F

from linetally.functions.split import split_fields, split_words

RECORD_CASES = [
    ("a,,a", ["a", "", "a"]),
    (",a", ["", "a"]),
    ("", [""]),
    ("a,,", ["a"]),
    (",,", []),
    ("a, ,", ["a", " "]),
    ('"x,y",z', ['"x', 'y"', "z"]),
    ("a，b", ["a，b"]),
    ("a,b\r", ["a", "b\r"]),
    (None, None),
]

WORD_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("  ", []),
    ("", [""]),
    ("a \n", ["a", "\n"]),
    ("A\ta a.", ["A\ta", "a."]),
    (None, None),
]


@pytest.mark.parametrize("cases,fn", [(RECORD_CASES, split_fields), (WORD_CASES, split_words)])
def test_split_matches_java(spark, cases, fn):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = {r["i"]: r["p"] for r in df.select("i", fn(F.col("v")).alias("p")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, cases[i]


def test_split_needs_one_character_separator():
    from linetally.functions.split import split_trailing

    with pytest.raises(ValueError):
        split_trailing("v", ", ")
