"""Benchmark passages found in training texts, even with some words replaced.

Every stretch of words is hashed under fixed masks that look at some positions and ignore the
others, so a replaced word spoils only the masks that look at it. Hashes that texts and benchmark
items share are hits; around each hit the two are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linetally.llm.batches import quoted, spare_name, with_computed
from linetally.llm.words import NOT_ALPHANUMERIC, Words, hashed_words, joined_ranges, mixed

# Together these leave a hit in any 13 words of which up to three are replaced.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 6, 8), (0, 1, 2, 6, 8))
WINDOW = 13
LEAST_EQUAL = 10
LEAST_WORDS = 5
BLOCK_BYTES = 8 << 20


def _seeds(hashes: np.ndarray, mask: Sequence[int]) -> np.ndarray:
    size = len(hashes) - mask[-1]
    total = np.full(max(size, 0), len(mask) + 31 * mask[-1], np.uint64)
    for place in mask if size > 0 else ():
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[place : place + size]
    return mixed(total)


@dataclass
class SeedIndex:
    """Benchmark items with the sorted hashes of all their masked positions."""

    items: list[np.ndarray]
    masks: list[tuple[int, ...]]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter_bits: int

    @classmethod
    def build(cls, texts: pa.Array, least_words: int = LEAST_WORDS) -> SeedIndex:
        items: list[np.ndarray] = []
        for words in hashed_words(texts, NOT_ALPHANUMERIC, lower=True):
            items += [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        short = {len(x) for x in items if least_words <= len(x) < WINDOW}
        masks = [*MASKS, *(tuple(range(n)) for n in sorted(short))]
        found = [(np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int))]
        for i, x in enumerate(items):
            for mask in MASKS if len(x) >= WINDOW else [tuple(range(len(x)))] if len(x) in short else []:
                seeds = _seeds(x, mask)
                found.append((seeds, np.full(len(seeds), i), np.arange(len(seeds))))
        seeds, item, place = map(np.concatenate, zip(*found))
        order = np.argsort(seeds, kind="stable")
        return cls(items, masks, seeds[order], item[order], place[order], max(16, int(16 * len(seeds)).bit_length()))

    def search(self, words: Words, seen: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item, first word, stretch and equal words of each aligned passage in a slice.

        ``seen`` is the bitmap of seed prefixes that spares most words the sorted search.
        """
        shift = np.uint64(64 - self.filter_bits)
        rows = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        tried = []
        for mask in self.masks:
            seeds = _seeds(words.hashes, mask)
            at = np.flatnonzero(seen[seeds >> shift])
            low, high = np.searchsorted(self.seeds, seeds[at], "left"), np.searchsorted(self.seeds, seeds[at], "right")
            at, low, counts = at[high > low], low[high > low], (high - low)[high > low]
            hit = joined_ranges(low, counts)
            at = np.repeat(at, counts)
            tried.append(np.stack([rows[at], self.item[hit], at - self.place[hit]], axis=1))
        for row, item, start in np.unique(np.concatenate(tried), axis=0).tolist():
            passage = self.items[item]
            begin, end = max(start, words.first[row]), min(start + len(passage), words.first[row + 1])
            equal = words.hashes[begin:end] == passage[begin - start : end - start]
            size = min(WINDOW, len(passage))
            if len(equal) < size:
                continue
            sums = np.concatenate([[0], np.cumsum(equal)])
            good = np.flatnonzero(sums[size:] - sums[:-size] >= (LEAST_EQUAL if size == WINDOW else size))
            if len(good):
                a, b = good[0] + int(equal[good[0] :].argmax()), good[-1] + size
                b -= int(equal[a:b][::-1].argmax())
                yield row, item, int(begin - words.first[row] + a), int(b - a), int(sums[b] - sums[a])

    def bitmap(self) -> np.ndarray:
        seen = np.zeros(1 << self.filter_bits, bool)
        seen[self.seeds >> np.uint64(64 - self.filter_bits)] = True
        return seen


def _blocks(benchmark: DataFrame, item: str, text: str, least_words: int) -> Iterator[tuple[pa.Array, SeedIndex]]:
    """Seed indexes over blocks of about 8 MB of benchmark text, so that each fits in every task."""
    rows = benchmark.select(F.col(quoted(item)).alias("item"), F.col(quoted(text)).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        table = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item", "text").toArrow()
        if len(table):
            yield table["item"].combine_chunks(), SeedIndex.build(table["text"].combine_chunks(), least_words)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """One row for each text and benchmark item that share a passage.

    A passage counts from 13 aligned words on of which at least 10 are equal; shorter
    items must occur whole, and those under ``least_words`` prove nothing. Words are runs of letters and digits,
    A-Z folded. Columns: the key, the item, ``first_word``, ``n_words`` and ``n_equal`` of the
    longest passage. Texts without such a passage, NULL texts and NULL items give no row.
    """
    source = docs.select(F.col(quoted(key)).alias("_key"), F.col(quoted(text)).alias("_text"))
    kinds = {f.name: f.dataType for f in benchmark.schema}
    schema = StructType().add(key, source.schema["_key"].dataType).add(item, kinds[item])
    for name in ("first_word", "n_words", "n_equal"):
        schema = schema.add(name, "integer")

    def searched(ids: pa.Array, index: SeedIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = index.bitmap()
            for batch in batches:
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                for words in hashed_words(batch.column(1), NOT_ALPHANUMERIC, lower=True):
                    for row, found, first, size, equal in index.search(words, seen):
                        at = (words.row + row, found)
                        best[at] = max(best.get(at, (0, 0, 0)), (equal, size, -first))
                if best:
                    rows, items = map(pa.array, zip(*best))
                    equal, size, first = (np.array(x, np.int32) for x in zip(*best.values()))
                    columns = [batch.column(0).take(rows), ids.take(items), pa.array(-first), pa.array(size), pa.array(equal)]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return source.mapInArrow(run, schema)

    found = [searched(ids, index) for ids, index in _blocks(benchmark, item, item_text, least_words)]
    result = docs.sparkSession.createDataFrame([], schema)
    for part in found:
        result = part if part is found[0] else result.unionByName(part)
    return result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """The rows whose text shares no passage with the benchmark, as ``find_contamination`` judges."""
    kept, hit_column = docs, spare_name(docs, "_leaks")
    for _, index in _blocks(benchmark, item, item_text, least_words):

        def leaks(column: pa.Array, index: SeedIndex = index) -> list:
            hit, seen = np.zeros(len(column), bool), index.bitmap()
            for words in hashed_words(column, NOT_ALPHANUMERIC, lower=True):
                hit[[words.row + row for row, *_ in index.search(words, seen)]] = True
            return [hit]

        kept = with_computed(kept, docs.columns, text, f"{hit_column} boolean", leaks).where(~F.col(hit_column)).drop(hit_column)
    return kept
