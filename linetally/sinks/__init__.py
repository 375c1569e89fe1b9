"""Ways out: text lines and tables that grow by batches."""

from linetally.sinks.batches import read_batches, write_batch
from linetally.sinks.text import count_line, field_line, pair_line, write_lines, write_pairs, write_tagged

__all__ = ["count_line", "field_line", "pair_line", "read_batches", "write_batch", "write_lines", "write_pairs", "write_tagged"]
