"""Text operators: words of lines, word counts, and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.split import column, split_words
from linetally.operators.counts import count_by


def tokenize(df: DataFrame, col: str, keep: Sequence[str] = (), pos: str = "pos", word: str = "word") -> DataFrame:
    """One row per word of ``col``, with its 0-based position in the line.

    Words are the pieces between single spaces, trailing empty pieces
    dropped: an empty line gives one empty word, a line of spaces none, a NULL
    line none. Case, punctuation, tabs and newlines stay in the words.
    """
    return df.select(*[column(k) for k in keep], F.posexplode(split_words(column(col))).alias(pos, word))


def word_count(tokens: DataFrame, word: str = "word", n: str = "n") -> DataFrame:
    """Occurrences of every distinct word, the empty word included."""
    return count_by(tokens, [word], n)


def _count_order(n: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(n).desc(), *[F.col(k).asc_nulls_last() for k in keys]]


def top_by_count(counts: DataFrame, keys: Sequence[str], k: int, n: str = "n", rank: str = "rank_no") -> DataFrame:
    """The ``k`` largest counts, ties by key ascending, numbered from 1.

    Planned as a per-partition top-k and a merge of the candidates, so only
    ``k`` rows per partition leave their task.
    """
    order = _count_order(n, keys)
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *keys, n)


def sort_by_count(counts: DataFrame, keys: Sequence[str], limit: int | None = None, n: str = "n") -> DataFrame:
    """Keys by descending count, ties by key ascending; ``limit`` keeps the first ones.

    With a limit this is a per-partition top-k; without one it is a
    range-partitioned sort of the whole table.
    """
    order = _count_order(n, keys)
    ordered = counts.orderBy(*order)
    return ordered.limit(limit) if limit is not None else ordered
