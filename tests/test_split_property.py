"""The split expressions against a direct emulation of Java's one-argument String.split."""

import itertools

from pyspark.sql import functions as F

from linetally.functions.split import split_trailing


def java_split(text: str, sep: str) -> list[str]:
    """String.split with a one-character literal separator: split, then drop trailing empty pieces."""
    pieces = text.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    if not pieces and text == "":
        return [""]
    return pieces


def test_every_short_string_splits_like_java(spark):
    alphabet = ["a", "é", "\n", ",", " "]
    texts = ["".join(p) for n in range(0, 6) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for sep in (",", " "):
        got = {r["i"]: r["p"] for r in df.select("i", split_trailing(F.col("t"), sep).alias("p")).collect()}
        wrong = [t for i, t in enumerate(texts) if got[i] != java_split(t, sep)]
        assert not wrong, wrong[:5]
