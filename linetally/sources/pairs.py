"""Reading saved ``(word,count)`` lines back into columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A saved pair: "(" + key + "," + decimal count + ")"; the key may hold commas,
# so the count is whatever follows the last comma.
PAIR_PATTERN = r"(?s)^\((.*),([0-9]+)\)$"


def split_pairs(lines: DataFrame, col: str = "value", key_col: str = "word", n_col: str = "n") -> tuple[DataFrame, DataFrame]:
    """Split lines into (well-formed pairs, rejected lines)."""
    line = F.col(col)
    ok = line.rlike(PAIR_PATTERN) & F.regexp_extract(line, PAIR_PATTERN, 2).try_cast("bigint").isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    pairs = lines.filter(ok).select(
        F.regexp_extract(line, PAIR_PATTERN, 1).alias(key_col),
        F.regexp_extract(line, PAIR_PATTERN, 2).cast("bigint").alias(n_col),
    )
    rejects = lines.filter(~ok).select(line.alias("line"))
    return pairs, rejects


def read_pairs(spark: SparkSession, path: str, rejects_path: str | None = None, key_col: str = "word", n_col: str = "n") -> DataFrame:
    """Read ``(key,count)`` text lines from ``path``; malformed lines go to ``rejects_path``."""
    lines = spark.read.text(path)
    pairs, rejects = split_pairs(lines, "value", key_col, n_col)
    if rejects_path is not None:
        rejects.write.mode("errorifexists").text(rejects_path)
    return pairs
