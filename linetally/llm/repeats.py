"""Removal of long word sequences that occur more than once in a corpus.

Seed and extend. Winnowing picks anchors, short runs of words, so that equal passages of the
threshold length always share one. Only anchors that occur again are looked at further. Each is
extended both ways over all windows it stands for; where the extended spans are equal, the match
is settled for the whole class at once. Where spans of one anchor differ, one member of each class
is compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.batches import quoted, written
from linetally.llm.words import Words, hashed_words, span_hashes

ANCHOR_WORDS = 10


def _anchors(words: Words, size: int) -> tuple[np.ndarray, ...]:
    """Row, hash, span hash, first window and number of windows of each winnowed anchor.

    The anchor of a window is its run of ``ANCHOR_WORDS`` words with the smallest hash, the
    leftmost if several share it, which only the window's words decide.
    """
    starts, rows = words.windows(size)
    if not len(starts):
        return rows, rows, rows, rows, rows
    at = np.arange(len(words.hashes) - ANCHOR_WORDS + 1)
    grams = span_hashes(words.hashes, at, at + ANCHOR_WORDS)
    bits = np.uint64(max(20, int(len(grams)).bit_length()))
    least = (grams >> bits << bits) | at.astype(np.uint64)
    reach, width = size - ANCHOR_WORDS + 1, 1
    while width * 2 <= reach:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[starts], least[starts + reach - width])
    chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    counts = np.diff(first, append=len(chosen))
    spans = span_hashes(words.hashes, starts[first], starts[first] + counts + size - 1)
    return rows[first], grams[chosen[first]], spans, starts[first] - words.first[rows[first]], counts


def remove_repeats(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), size: int = 35) -> DataFrame:
    """Remove every word inside a run of ``size`` words that also starts anywhere else.

    Adds ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by one space.
    Runs are judged on the input, so all copies go, the first one too. A NULL or empty text has no
    words. Equal rows are copies of each other like any two texts.
    """
    if size < ANCHOR_WORDS:
        raise ValueError(f"size must be {ANCHOR_WORDS} words at least")
    row = F.xxhash64(*[F.col(quoted(c)) for c in keep], F.col(quoted(text)))
    texts = docs.select(row.alias("_row"), F.col(quoted(text)).alias("_text"), *[F.col(quoted(c)) for c in keep])

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["_row", "anchor", "span", "start", "n"]
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for words in hashed_words(batch.column(1)):
                of, anchor, span, start, n = _anchors(words, size)
                columns = [ids[words.row + of], anchor.view(np.int64), span.view(np.int64), start.astype(np.int32), n.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    seeds = written(texts.select("_row", "_text").mapInArrow(seed, "_row long, anchor long, span long, start int, n int"), "seeds")
    # Saved first, so that both sides of the join are plain shuffles and Spark can split a frequent anchor.
    again = written(seeds.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    repeated = written(seeds.join(again, "anchor"), "repeated-seeds")

    one = F.min(F.struct("_row", "start", "n")).alias("one")
    classes = written(repeated.groupBy("anchor", "span").agg(F.count("*").alias("members"), one), "seed-classes")
    settled = repeated.join(classes.where("members > 1").select("anchor", "span"), ["anchor", "span"])
    differing = classes.groupBy("anchor").count().where("count > 1").select("anchor")
    open_ = classes.join(differing, "anchor").select("one.*", (F.col("members") == 1).alias("open"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, spans = batch.column(0).to_numpy(), batch.column(2).to_pylist()
            for words in hashed_words(batch.column(1)):
                for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
                    parts = spans[words.row + i]
                    start = np.concatenate([np.arange(p["start"], p["start"] + p["n"]) for p in parts])
                    unsure = np.repeat([p["open"] for p in parts], [p["n"] for p in parts])
                    hashes = span_hashes(words.hashes[a:b], start, start + size).view(np.int64)
                    columns = [np.full(len(start), ids[words.row + i]), hashes, start.astype(np.int32), unsure]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["_row", "window", "start", "open"])

    asked = open_.groupBy("_row").agg(F.collect_list(F.struct("start", "n", "open")).alias("spans"))
    looked = texts.select("_row", "_text").join(asked, "_row").dropDuplicates(["_row"])
    windows = written(looked.mapInArrow(extend, "_row long, window long, start int, open boolean"), "windows")
    twice = written(windows.groupBy("window").count().where("count > 1").select("window"), "repeated-windows")
    matched = windows.where("open").join(twice, "window").select("_row", "start", F.lit(1).alias("n"))
    covered = settled.select("_row", "start", "n").unionByName(matched)
    covered = covered.groupBy("_row").agg(F.collect_list(F.struct("start", "n")).alias("_covered"))

    joined = texts.join(covered, "_row", "left").select(*[F.col(quoted(c)) for c in keep], "_text", "_covered")
    schema = joined.select(*[F.col(quoted(c)) for c in keep]).schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            bodies, spans = batch.column(len(keep)), batch.column(len(keep) + 1)
            for body, parts in zip(bodies, spans):
                words = (body.as_py() or "").encode().split()
                total.append(len(words))
                if parts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    start, n = (parts.values.field(name).to_numpy() for name in ("start", "n"))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n + size - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [*batch.columns[: len(keep)], pa.array(total), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(cut, schema)
