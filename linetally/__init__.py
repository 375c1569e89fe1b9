"""linetally: Spark DataFrame operators for delimited record lines and plain text.

The operators parse comma-separated lines into named fields, keep or drop
lines by field values, count lines per key, pick the first line of every key,
split text into words and count them, gather values into per-group lists and
maps, and write results as text. Each one is a composition of built-in Spark
SQL expressions, so Catalyst plans it and the same code runs on a laptop or a
cluster.
"""

__version__ = "0.1.0"
