"""Streaming jobs over landing files of record lines and text lines.

The file source remembers in its checkpoint which files were processed, so
after a restart every file is processed exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linetally.functions.split import split_words
from linetally.operators.counts import count_by
from linetally.operators.records import keep_matching, parse_records
from linetally.plans.common import REC7, RECORD_COLUMNS, layout
from linetally.sinks.batches import read_batches, write_batch
from linetally.streaming.common import RECORD_SCHEMA, TEXT_SCHEMA, job_folders, parquet_stream, run_batches, run_to_end


def record_files_incremental_keep(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, str | None] = {"status": "fail", "kind": "pump"},
    layout_name: str = REC7,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    glob: str | None = "record_lines.parquet",
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Keep matching lines of record files as they land, appending them to a Parquet folder."""
    lay = layout(spark, data_dir, layout_name)
    out, ckpt = job_folders(spark, out_dir, checkpoint, "record_files_keep")
    lines = parquet_stream(spark, data_dir, RECORD_SCHEMA, glob, files_per_batch)
    parsed = parse_records(lines, lay, fields=list(conditions), keep=RECORD_COLUMNS)
    kept = keep_matching(parsed, conditions).select(*RECORD_COLUMNS)
    run_to_end(kept.writeStream.format("parquet").option("path", f"{out}/table"), ckpt)
    return read_batches(spark, f"{out}/table", kept.schema)


def _counted(stream: DataFrame, keys: Sequence[str], out: str, checkpoint: str) -> DataFrame:
    """Rows per key of everything a stream brings. Every batch saves its own counts; they are summed on reading."""
    rows = stream.select(*keys)
    run_batches(rows, checkpoint, lambda batch, name: write_batch(count_by(batch, list(keys)), f"{out}/table", name))
    saved = read_batches(rows.sparkSession, f"{out}/table", StructType([*rows.schema.fields, StructField("n", LongType())]))
    return saved.groupBy(*keys).agg(F.sum("n").alias("n"))


def record_count_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("site", "status"),
    layout_name: str = REC7,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    glob: str | None = "record_lines.parquet",
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Line counts per key, merged into the count table after every batch of landed files."""
    lay = layout(spark, data_dir, layout_name)
    out, ckpt = job_folders(spark, out_dir, checkpoint, "record_count_upsert")
    lines = parquet_stream(spark, data_dir, RECORD_SCHEMA, glob, files_per_batch)
    parsed = parse_records(lines, lay, fields=list(keys), keep=[])

    return _counted(parsed, keys, out, ckpt)


def text_word_count_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    glob: str | None = "text_lines.parquet",
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Word counts over landed text files, merged into the count table after every batch."""
    out, ckpt = job_folders(spark, out_dir, checkpoint, "text_word_count")
    words = parquet_stream(spark, data_dir, TEXT_SCHEMA, glob, files_per_batch).select(F.explode(split_words("text")).alias("word"))

    return _counted(words, ["word"], out, ckpt)
