"""Row versions of an upsert log merged into current state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LATEST = "_latest"


def latest_versions(versions: DataFrame, key: str, order: str = "version_at", deleted: str = "deleted") -> DataFrame:
    """The latest version of every key, deletions included.

    The maximum of a struct that leads with ``order`` picks one whole version
    per key; identical repeated rows are the same version, and among
    different versions with the same ``order`` value the struct's remaining
    fields decide, a deletion winning over a live row. Partial aggregation
    reduces every key to one candidate per task before the shuffle.
    """
    rest = [c for c in versions.columns if c not in (key, order, deleted)]
    picked = F.max(F.struct(F.col(order), F.col(deleted), *[F.col(c) for c in rest])).alias(_LATEST)
    latest = versions.groupBy(key).agg(picked)
    return latest.select(key, *[F.col(f"{_LATEST}.{c}").alias(c) for c in [order, deleted, *rest]])


def current_rows(versions: DataFrame, key: str, columns: Sequence[str], order: str = "version_at", deleted: str = "deleted") -> DataFrame:
    """One row per live key: its latest version, unless that version is a deletion."""
    latest = latest_versions(versions, key, order, deleted)
    return latest.filter(~F.col(deleted)).select(*columns)
