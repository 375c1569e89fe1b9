"""Running array code over the columns of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linetally.session import new_folder

#: For jobs whose result is saved: shuffle files go when the job ends, and texts reach Python in batches of a few MB.
SAVING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for results that take much more room than their input."""
    for batch in batches:
        for row in range(0, len(batch), rows):
            yield batch.slice(row, rows)


def with_computed(
    df: DataFrame, keep: Sequence[str], column: str, fields: str, compute: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """The columns ``keep`` followed by ``fields``, computed from ``column`` batch by batch.

    ``compute`` takes an Arrow array and returns one array for each field. A computed field
    takes the place of a kept column of the same name. No rows move between tasks.
    """
    added = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in added}
    keep = [c for c in keep if c.lower() not in taken]
    source = df.select(*[F.col(quoted(c)) for c in keep], *([] if column in keep else [F.col(quoted(column)).alias(spare_name(df, "_input"))]))
    at = keep.index(column) if column in keep else len(keep)
    schema = StructType([*source.schema.fields[: len(keep)], *added.fields])
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array(x) for x in compute(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *new], names=names)

    return source.mapInArrow(run, schema)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows at most, chosen by a hash of ``key``, the same ones in each run."""
    total = df.count()
    if total <= max_rows:
        return df
    share = int(max_rows / total * (1 << 30))
    return df.where(F.pmod(F.xxhash64(F.col(quoted(key)), F.lit(17)), F.lit(1 << 30)) < share)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings of the session that hold inside the ``with`` block; then the former ones are back."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` saved as Parquet in the shared work folder and read again.

    What is computed from it survives lost executors without going back to the input, so the
    shuffle files behind it are freed at once.
    """
    path = new_folder(df.sparkSession, name)
    with settings(df.sparkSession, SAVING):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
