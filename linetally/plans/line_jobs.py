"""Tables of numbered lines from driver-side lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators.layouts import collect_config
from linetally.sources.lines import from_lines
from linetally.sources.tables import read_table


def lines_from_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The field names of all layouts, as an in-memory list handed to the cluster.

    The list is every ``field_lists`` name ordered by layout, then position;
    ``seq`` is the 0-based list position.
    """
    rows = collect_config(read_table(spark, data_dir, "field_lists").orderBy("list_name", "pos").select("field_name"))
    return from_lines(spark, [r["field_name"] for r in rows])
