"""Line layouts: the ordered field names of a delimited record.

A layout is a small piece of configuration, kept in a table with one row per
field (``list_name``, ``pos``, ``field_name``). Names are resolved ignoring
case, the way Spark resolves column names by default.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LayoutError(ValueError):
    """A field name that a layout does not define, or defines twice."""


@dataclass(frozen=True)
class Layout:
    """The ordered field names of a line layout; field ``i`` is piece ``i`` of a line."""

    name: str
    fields: tuple[str, ...]

    def position(self, field: str) -> int:
        """0-based position of ``field``; fails on unknown and repeated names."""
        hits = [i for i, f in enumerate(self.fields) if f.lower() == field.lower()]
        if not hits:
            raise LayoutError(f"field {field!r} is not in layout {self.name!r} {list(self.fields)}")
        if len(hits) > 1:
            raise LayoutError(f"field {field!r} is repeated in layout {self.name!r}")
        return hits[0]

    def positions(self, fields: Sequence[str]) -> list[int]:
        return [self.position(f) for f in fields]

    def repeated_names(self) -> list[str]:
        lowered = [f.lower() for f in self.fields]
        return sorted({f for f in lowered if lowered.count(f) > 1})


def collect_config(df: DataFrame) -> list:
    """The rows of a configuration table, which become column expressions."""
    return df.collect()


def load_layouts(field_lists: DataFrame) -> dict[str, Layout]:
    """All layouts of a ``field_lists`` table, by name."""
    rows = collect_config(field_lists.select("list_name", "pos", "field_name").distinct())
    by_name: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        by_name.setdefault(r["list_name"], []).append((r["pos"], r["field_name"]))
    layouts = {}
    for name, items in by_name.items():
        items.sort()
        layouts[name] = Layout(name, tuple(f for _, f in items))
    return layouts


def load_layout(field_lists: DataFrame, name: str) -> Layout:
    """One layout by name; fails when the table does not define it."""
    rows = collect_config(field_lists.filter(F.col("list_name") == name).select("pos", "field_name").distinct())
    if not rows:
        raise LayoutError(f"layout {name!r} is not defined")
    items = sorted((r["pos"], r["field_name"]) for r in rows)
    positions = [p for p, _ in items]
    if positions != list(range(len(items))):
        raise LayoutError(f"layout {name!r} has positions {positions}, expected 0..{len(items) - 1}")
    return Layout(name, tuple(f for _, f in items))
