"""Record and word jobs over folders of text files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.first import first_per_key
from linetally.operators.layouts import Layout
from linetally.operators.records import keep_matching, parse_records
from linetally.operators.text import sort_by_count, tokenize, word_count
from linetally.plans.common import computed_once, output_folder
from linetally.plans.record_jobs import FAILED_PUMPS, record_counts
from linetally.sinks.text import count_line, write_lines, write_pairs
from linetally.sources.lines import read_lines


def record_folder_report(
    spark: SparkSession,
    folder: str,
    lay: Layout,
    conditions: Mapping[str, str | None] = FAILED_PUMPS,
    keys: Sequence[str] = ("kind", "status"),
    out_dir: str | None = None,
) -> DataFrame:
    """Keep, count and sample the record lines of all text files in ``folder``.

    The files are read once. ``<out>/kept``, ``<out>/count`` and ``<out>/first`` get the matching
    lines, the lines per key and the first line of each key, and the rows returned name theirs in
    ``result``. A field that the layout lacks fails the job before any line is read.
    """
    fields = list(dict.fromkeys([*keys, *conditions]))
    lay.positions(fields)
    out = output_folder(spark, out_dir, "record_folder_report")
    place = ["file_name", "line_index", "value"]
    lines = computed_once(parse_records(read_lines(spark, folder), lay, fields=fields, keep=place))
    kept = keep_matching(lines, conditions).select(*keys, *place)
    counts = computed_once(record_counts(lines, list(keys)))
    first = computed_once(first_per_key(lines, list(keys), place[:2], ["value"]))
    write_lines(kept, f"{out}/kept")
    write_lines(counts, f"{out}/count", count_line("label", "n"))
    write_lines(first, f"{out}/first")
    report = counts.drop("label").withColumn("result", F.lit("count"))
    for name, rows in (("kept", kept), ("first", first)):
        report = report.unionByName(rows.withColumn("result", F.lit(name)), allowMissingColumns=True)
    return report.select("result", *keys, "n", *place)


def word_folder_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Count every word of all text files in ``folder``; save ``(word,n)`` lines, most frequent first."""
    counts = computed_once(word_count(tokenize(read_lines(spark, folder, ordered=False), "value", keep=[])))
    write_pairs(sort_by_count(counts, ["word"]), output_folder(spark, out_dir, "word_folder_counts"))
    return counts
