"""Rows saved batch by batch, each batch in a folder of its own, and combined when they are read.

A batch that comes again under its name, as after a restart, is known by its finished folder and changes
nothing. Only what an interrupted write left is replaced, so readers and writers can't disturb each other.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linetally.functions.split import column
from linetally.sources.paths import exists


def write_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Save the rows of the batch named ``batch`` below ``path``, unless it has been saved before."""
    folder = f"{path}/batch={quote(batch, safe='')}"
    if not exists(rows.sparkSession, f"{folder}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(folder)


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows of all batches saved below ``path``; none before the first batch."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*[column(c) for c in schema.names])
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
