"""Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` is stored in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table; naming ``columns`` keeps the scan to those columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
