"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators.layouts import Layout, load_layout
from linetally.session import new_folder, saved_once
from linetally.sources.tables import read_table

RECORD_COLUMNS = ["file_name", "line_no", "value"]
FILE_ORDER = ["file_name", "line_no"]
REC7 = "rec7"


def record_lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The record lines, with their place and text unless other columns are asked for."""
    return read_table(spark, data_dir, "record_lines", columns or RECORD_COLUMNS)


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the text files with their place."""
    return read_table(spark, data_dir, "text_lines", ["doc_name", "line_no", "text"])


def layout(spark: SparkSession, data_dir: str, name: str = REC7) -> Layout:
    """A layout from the folder's ``field_lists`` table."""
    return load_layout(read_table(spark, data_dir, "field_lists"), name)


def output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir``, or a new folder below the shared work folder."""
    return out_dir if out_dir is not None else new_folder(spark, name)


def saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet to the new folder ``path`` and read back from there."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` saved in the shared work folder.

    A job that writes its result as text and also returns it would otherwise read and compute
    everything twice; a lost executor does not send it back to the input either.
    """
    return saved_once(df)
