"""Tables of text lines: from a driver-side list, or read from text files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.session import broadcast_if_small, ensure_checkpoint_dir
from linetally.sources.paths import absolute_path, decoded_path


def from_lines(spark: SparkSession, lines: Iterable[str | None], seq_col: str = "seq", value_col: str = "value") -> DataFrame:
    """A distributed table of the given strings, keeping list order in ``seq``.

    ``seq`` is the 0-based list position, so ordering by it gives back the
    list. The list is already in the driver's memory; this is the way to hand
    it to the cluster, not a way to load large data.
    """
    rows = [(i, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, f"`{seq_col}` bigint, `{value_col}` string")


def read_lines(spark: SparkSession, path: str, ordered: bool = True) -> DataFrame:
    """One row per line of the text files below ``path``.

    Lines end at ``\\n``, ``\\r\\n`` or a lone ``\\r``; the terminator is not
    part of the line, nor is a byte-order mark at the start of a file.
    Columns: ``file_name`` (path relative to ``path``), ``line_index``
    (0-based position of the line in its file, when ``ordered``) and
    ``value``.

    Positions are computed without a per-file window, which would pull a
    whole file into one task: every file split is read as a contiguous run
    of row ids, so a line's position is its offset inside the split plus the
    line count of the earlier splits of the same file. Only the per-split
    counts, one row per split, go through a window. The lines are read once
    and checkpointed with their row ids, so that it doesn't matter if Spark
    would cut the files in another way the next time.
    """
    root = absolute_path(spark, path).rstrip("/") + "/"
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    full_name = decoded_path(F.col("_metadata.file_path"))
    name = F.when(F.startswith(full_name, F.lit(root)), F.substring(full_name, len(root) + 1, 1 << 30)).otherwise(full_name)
    if not ordered:
        return raw.select(name.alias("file_name"), "value")

    ensure_checkpoint_dir(spark)
    tagged = raw.select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"), "value"
    ).checkpoint()
    splits = tagged.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")
    splits = splits.select("file_name", "_block", offset.alias("_offset"))
    # One row per file split: at most one per input partition plus one per file.
    splits = broadcast_if_small(splits, tagged.rdd.getNumPartitions() + len(raw.inputFiles()))
    numbered = tagged.join(splits, ["file_name", "_block"])
    return numbered.select("file_name", (F.col("_offset") + F.col("_row")).alias("line_index"), "value")
