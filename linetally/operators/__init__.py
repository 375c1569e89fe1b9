"""DataFrame operators; every one takes and returns a DataFrame."""

from linetally.operators.counts import count_by, count_by_label, count_map_by, list_by
from linetally.operators.first import any_per_key, first_per_key, random_per_key
from linetally.operators.layouts import Layout, LayoutError, load_layout, load_layouts
from linetally.operators.ranking import number_rows
from linetally.operators.records import (
    drop_matching,
    keep_matching,
    match_all,
    parse_records,
    split_matching,
    with_key_label,
)
from linetally.operators.text import sort_by_count, tokenize, top_by_count, word_count

__all__ = [
    "Layout",
    "LayoutError",
    "any_per_key",
    "count_by",
    "count_by_label",
    "count_map_by",
    "drop_matching",
    "first_per_key",
    "keep_matching",
    "list_by",
    "load_layout",
    "load_layouts",
    "match_all",
    "number_rows",
    "parse_records",
    "random_per_key",
    "sort_by_count",
    "split_matching",
    "tokenize",
    "top_by_count",
    "with_key_label",
    "word_count",
]
