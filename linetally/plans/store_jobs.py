"""Jobs over the operational store's upsert log (``store_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.labels import null_as_text
from linetally.functions.times import clock_micros
from linetally.operators.counts import count_by
from linetally.operators.versions import current_rows, latest_versions
from linetally.plans.common import output_folder, saved
from linetally.sinks.batches import read_batches, write_batch
from linetally.sources.tables import read_table

STORE_COLUMNS = ["row_key", "region", "site", "kind", "status", "reading_day", "level", "note", "version_at"]


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_rows", [*STORE_COLUMNS, "deleted"])


def upsert_versions(path: str, versions: DataFrame, batch: str) -> DataFrame:
    """Add a batch of row versions to the table below ``path`` and return the live row of every key.

    Each batch saves its latest version of every key, deletions included, so
    a late-arriving older version cannot bring a deleted key back. A batch
    merged again under its name leaves the state as it was.
    """
    newest = latest_versions(versions.select(*STORE_COLUMNS, "deleted"), "row_key")
    write_batch(newest, path, batch)
    return current_rows(read_batches(newest.sparkSession, path, newest.schema), "row_key", STORE_COLUMNS)


def store_latest_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all store versions into the current-state table and return its live rows."""
    return upsert_versions(output_folder(spark, table_dir, "store_current"), _versions(spark, data_dir), "all-versions")


def store_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live row of every key: its latest version, unless that is a deletion."""
    return current_rows(_versions(spark, data_dir), "row_key", STORE_COLUMNS)


def store_rows_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's current rows as comma-separated record lines, NULL written ``null``."""
    rows = store_current(spark, data_dir)
    fields = [
        null_as_text("region"),
        null_as_text("site"),
        null_as_text("kind"),
        null_as_text("status"),
        null_as_text(F.date_format("reading_day", "yyyy-MM-dd")),
        null_as_text("level"),
        null_as_text("note"),
    ]
    return rows.select("row_key", F.concat_ws(",", *fields).alias("value"))


def store_status_counts_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current live rows per status."""
    return count_by(store_current(spark, data_dir).select("status"), ["status"])


def store_version_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct version with the period in which it was the key's latest, saved as a table.

    A version is valid until the next later one of its key; versions of the same time share their
    period. The state at a moment is found by filtering on the two times.
    """
    # From the newest version back, later ones lie before a row: the window only ever grows.
    later = Window.partitionBy("row_key").orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    versions = _versions(spark, data_dir).distinct().withColumn("_at", clock_micros("version_at"))
    history = versions.withColumn("valid_to", F.min("version_at").over(later))
    columns = [c for c in STORE_COLUMNS if c != "version_at"]
    history = history.select(*columns, "deleted", F.col("version_at").alias("valid_from"), "valid_to")
    return saved(history, output_folder(spark, out_dir, "store_version_history"))


def store_change_export(
    spark: SparkSession, data_dir: str, since: str = "2026-02-01 00:00:00", until: str = "2026-03-01 00:00:00", out_dir: str | None = None
) -> DataFrame:
    """What changed in the store between two moments: keys added, changed or removed, saved as a table.

    Both states of a key come from one aggregation over its versions. A key is absent from a state
    if a deletion is among its latest versions.
    """
    values = [c for c in STORE_COLUMNS if c not in ("row_key", "version_at")]
    versions = _versions(spark, data_dir)
    since_at, until_at = F.lit(since).cast("timestamp_ntz"), F.lit(until).cast("timestamp_ntz")
    version = F.struct("version_at", "deleted", *values)
    states = versions.groupBy("row_key").agg(
        F.max(F.when(F.col("version_at") <= since_at, version)).alias("old"),
        F.max(F.when(F.col("version_at") <= until_at, version)).alias("new"),
    )
    before, after = (F.col(s).isNotNull() & ~F.coalesce(F.col(f"{s}.deleted"), F.lit(False)) for s in ("old", "new"))
    change = (
        F.when(~before & after, F.lit("added"))
        .when(before & ~after, F.lit("removed"))
        .when(before & after & (F.col("new.version_at") > since_at), F.lit("changed"))
    )
    changes = states.withColumn("change", change).where("change is not null")
    given = [F.when(F.col("change") != "removed", F.col(f"new.{c}")).alias(c) for c in values]
    changes = changes.select("row_key", "change", F.col("new.version_at").alias("version_at"), *given)
    return saved(changes, output_folder(spark, out_dir, "store_change_export"))
