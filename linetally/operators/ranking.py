"""Numbering the rows of a whole table in sort order, without one-task windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import broadcast_if_small, ensure_checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "seq", start: int = 0) -> DataFrame:
    """Add ``out``, the position of each row in ``order`` counted from ``start``.

    ``Window.orderBy`` without a partition would move the whole table into
    one task. Here the table is range-partitioned and sorted by ``order``,
    every row is tagged with its partition and its row id inside it, and the
    tagged rows are checkpointed to the shared folder so the ids are fixed.
    A row's number is then the count of rows in earlier partitions, from a
    table of one row per partition, plus its offset inside its partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = tagged.join(broadcast_if_small(offsets, tagged.rdd.getNumPartitions()), "_part")
    position = F.col("_before") + F.col("_row") - F.col("_first") + F.lit(start)
    cols = [c for c in df.columns]
    return numbered.select(position.alias(out), *cols)
