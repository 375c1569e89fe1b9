"""Ways in: tables, in-memory lists and text files."""

from linetally.sources.tables import read_table, table_path
from linetally.sources.lines import from_lines, read_lines
from linetally.sources.pairs import read_pairs

__all__ = ["from_lines", "read_lines", "read_pairs", "read_table", "table_path"]
