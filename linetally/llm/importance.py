"""Drawing the texts of a corpus that look most like a target collection.

Texts are described by runs of one to three words, hashed into buckets. A bucket's gain says how much
more frequent it is in the target than in the corpus; a text weighs the sum of its gains. Weights with
noise from a hash of the key give a draw without replacement in which likelier texts come first.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.batches import quoted, with_computed, written
from linetally.llm.words import text_slices
from linetally.operators.ranking import number_rows

LONGEST_RUN = 3
BUCKETS = 10_000
SENTINEL = b"\xff"  # never part of UTF-8
WORD_OR_SENTINEL = re.compile(rb"\xff|[^\x00-\x2F\x3A-\x60\x7B-\x7F\xff]+")


@lru_cache
def _advance_tables() -> np.ndarray:
    """What 0 to 64 more bytes make of each byte of a CRC-32, apart from those bytes' own checksum."""
    byte = np.arange(256, dtype=np.uint32)
    table = byte.copy()
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    steps = [np.concatenate([byte << np.uint32(8 * k) for k in range(4)])]
    for _ in range(64):
        steps.append(table[steps[-1] & 255] ^ steps[-1] >> 8)
    return np.stack(steps)


def joined_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings, one after the other, from both checksums and the second's length."""
    tables = _advance_tables()
    most = len(tables) - 1
    while len(size) and size.max() > most:
        first = joined_crc(first, np.zeros_like(first), np.minimum(size, most))
        size = np.maximum(size - most, 0)
    flat, at = tables.ravel(), size * 1024
    out = second.copy()
    for k in range(4):
        out ^= flat[at + 256 * k + (first >> np.uint32(8 * k) & np.uint32(255))]
    return out


def run_buckets(column: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """First row, words of each row, and row and bucket of all runs of one, two and three words.

    The texts of a slice are joined, each closed by a sentinel, so that one pass of the pattern finds all
    words. Runs that reach over a sentinel belong to no text.
    """
    for row, bounds, data in text_slices(column):
        words = WORD_OR_SENTINEL.findall(np.insert(data, bounds[1:], SENTINEL[0]).tobytes().lower())
        sums = np.fromiter(map(crc32, words), np.uint32, len(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.flatnonzero((sums == crc32(SENTINEL)) & (sizes == 1))
        of = np.searchsorted(ends, np.arange(len(words)))
        room = ends[of] - np.arange(len(words))
        spaced = joined_crc(np.full(len(words), crc32(b" "), np.uint32), sums, sizes)
        found, runs = [], sums
        for length in range(1, LONGEST_RUN + 1):
            if length > 1:
                runs = joined_crc(runs[:-1], spaced[length - 1 :], sizes[length - 1 :] + 1)
            inside = np.flatnonzero(room[: len(runs)] >= length)
            found.append((of[inside], (runs[inside] % np.uint32(buckets)).astype(np.int64)))
        yield row, np.diff(ends, prepend=-1) - 1, found


def bucket_counts(texts: DataFrame, text: str, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words all texts have in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in run_buckets(batch.column(0), buckets):
                for _, bucket in found:
                    sums += np.bincount(bucket, minlength=buckets)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for r in texts.select(F.col(quoted(text)).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in pairs], np.int64)


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    target_text: str = "text",
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Weigh every text by its likeness to ``target`` and draw ``percent`` of those with ``min_words``.

    Columns: the key, ``n_words``, ``n_features`` (runs of one to three words), ``weight``, ``score``
    (weight and noise) and ``rank`` in the draw, from 1, NULL if not drawn. Ties go to the smaller key.
    A NULL or empty text has no features and weight 0; equal rows are drawn one by one. An empty target
    leaves only differences that smoothing makes.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, target_text, buckets))

    def weigh(column: pa.Array) -> list[np.ndarray]:
        words, features, weight = (np.zeros(len(column), np.int64) for _ in range(3))
        for row, n, found in run_buckets(column, buckets):
            words[row : row + len(n)] = n
            for of, bucket in found:
                features[row : row + len(n)] += np.bincount(of, minlength=len(n))
                weight[row : row + len(n)] += np.bincount(of, gains[bucket], len(n)).astype(np.int64)
        return [words, features, weight]

    keyed = docs.select(F.col(quoted(key)).alias("key"), F.col(quoted(text)).alias("text"))
    weighed = with_computed(keyed, ["key"], "text", "n_words long, n_features long, weight long", weigh)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = written(weighed.withColumn("score", F.col("weight") + noise), "importance")

    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = number_rows(scored, [eligible.desc(), F.col("score").desc(), F.col("key")], "place", 1)
    return ranked.select(F.col("key").alias(key), "n_words", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
