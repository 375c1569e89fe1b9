"""Tables of counts and first lines that grow by batches.

Every batch saves its own counts or first lines; the table is what all batches give together. A batch
merged again under its name changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.first import first_per_key
from linetally.sinks.batches import read_batches, write_batch


def merge_counts(path: str, batch_counts: DataFrame, keys: Sequence[str], batch: str, n: str = "n") -> DataFrame:
    """Add a batch's counts per key to the table below ``path`` and return the table."""
    counts = batch_counts.select(*keys, n)
    write_batch(counts, path, batch)
    return read_batches(counts.sparkSession, path, counts.schema).groupBy(*keys).agg(F.sum(n).alias(n))


def merge_first_lines(path: str, batch_lines: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str], batch: str) -> DataFrame:
    """Add a batch's lines to the table below ``path``, which keeps the earliest of every key, and return it."""
    firsts = first_per_key(batch_lines, list(keys), list(order), list(payload))
    write_batch(firsts, path, batch)
    return first_per_key(read_batches(firsts.sparkSession, path, firsts.schema), list(keys), list(order), list(payload))
