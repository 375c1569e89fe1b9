"""Packing tokenised texts into as few sequences of bounded length as best fit finds.

Every partition packs its own texts by best fit, longest first. Sequences that are nearly full are
done. What is left half empty goes on as a single item each: in every round fewer tasks gather the
items of many, and pack them in the same way, until one task has them all or nothing fits any more.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linetally.llm.batches import quoted, written
from linetally.llm.tokens import read_vocabulary
from linetally.llm.words import WHITE_SPACE, joined_ranges, text_slices

SEQUENCE_TOKENS = 4096
SPARE_TOKENS = 8
HELD_ROWS = 1 << 20
HELD_BYTES = 128 << 20
MERGED_BINS = 50_000
KNOWN_WORDS = 1 << 20

# Repeated words are looked up once for each slice of texts, so larger slices ask less often.
TEXT_SLICE = 4 << 20
TEXT_SLICE_ROWS = 1 << 16

_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
_SYMBOL = np.array([33 <= c < 127 and not chr(c).isalnum() and chr(c) != "'" for c in range(256)])
# Small Latin, Greek and Cyrillic letters, which folding leaves as they are.
_SMALL = "".join(chr(c) for first, last in ("az", "ßö", "øÿ", "αω", "аџ") for c in range(ord(first), ord(last) + 1))
_PLAIN = re.compile(f"[{_SMALL}]+")


def _byte_letters() -> str:
    """The letter by which a byte-level vocabulary writes each byte: its own one if that can be printed."""
    letters = sorted(ByteLevel.alphabet())
    others = iter([c for c in letters if ord(c) > 255])
    return "".join(chr(b) if chr(b) in letters else next(others) for b in range(256))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = len(self)
        return len(self) - 1


class WordTokenizer:
    """A tokenizer that folds case and drops white space, asked once for each distinct word.

    Its tokens never reach over white space, nor from a letter into a symbol other than an apostrophe,
    so a text's tokens are those of its parts. Texts with ``<|``, which may open a control token, are
    cut at white space alone. Each text is closed by ``end_id``.
    """

    def __init__(self, content: bytes, end_id: int):
        self._tokenizer, self._end_id = Tokenizer.from_str(content.decode()), end_id
        self._model, self._letters = self._tokenizer.model, _byte_letters()
        # Tokenizers that change or cut words of small letters get every word themselves.
        self._has_plain = all(self._plain_ids(w.encode()) == self._tokenizer.encode(w, add_special_tokens=False).ids for w in [_SMALL, *_SMALL])
        self._forget()

    def _forget(self) -> None:
        self._numbers, self._ids, self._first = _Numbers(), array("I", [self._end_id]), array("q", [0, 1])
        self._numbers[b""] = 0  # the end of a text

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First row, bounds of each row's tokens, and the tokens of consecutive rows; NULL is empty."""
        for row, bounds, data in text_slices(column, TEXT_SLICE, TEXT_SLICE_ROWS):
            words, ends = self._words(bounds, data)
            found = words.dictionary_encode()
            distinct = found.dictionary.to_numpy(zero_copy_only=False)
            numbers = np.fromiter(map(self._numbers.__getitem__, distinct), np.int64, len(distinct))
            yield row, *self._tokens(np.insert(numbers[found.indices.to_numpy()], ends, 0))
            if len(self._numbers) > KNOWN_WORDS:
                self._forget()

    def _words(self, bounds: np.ndarray, data: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The parts of all texts, and how many there are up to the end of each text."""
        whole = data.tobytes()
        folded = np.frombuffer(whole.lower(), np.uint8)
        cuts = _LETTER[folded[:-1]] & _SYMBOL[folded[1:]]
        if b"<|" in whole:
            opened = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
            kept = np.zeros(len(bounds) - 1, bool)
            kept[np.searchsorted(bounds, opened, "right") - 1] = True
            kept = np.repeat(kept, np.diff(bounds))
            folded = np.where(kept, data, folded)
            cuts &= ~kept[1:]
        inside = ~_SPACE[folded]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | cuts
        edges = bounds[bounds < len(data)]
        begins[edges] = inside[edges]
        letters = folded[inside]
        starts = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(letters)])
        return words, np.searchsorted(np.flatnonzero(begins), bounds[1:])

    def _plain_ids(self, word: bytes) -> list[int]:
        return [t.id for t in self._model.tokenize(charmap_decode(word, "strict", self._letters)[0])]

    def _new_ids(self) -> Iterator[list[int]]:
        """The tokens of each new word. Those of small letters go straight to the model, which is much faster."""
        words = [w.decode() for w in self._numbers.new]
        plain = [self._has_plain and _PLAIN.fullmatch(w) is not None for w in words]
        others = [w for w, p in zip(words, plain) if not p]
        encoded = iter(self._tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for word, is_plain in zip(self._numbers.new, plain):
            yield self._plain_ids(word) if is_plain else next(encoded).ids

    def _tokens(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for ids in self._new_ids():
            self._ids.extend(ids)
            self._first.append(len(self._ids))
        self._numbers.new.clear()
        first = np.frombuffer(self._first, np.int64)
        counts = first[numbers + 1] - first[numbers]
        tokens = np.frombuffer(self._ids, np.uint32)[joined_ranges(first[numbers], counts)]
        return np.append(0, np.cumsum(counts)[numbers == 0]), tokens


@lru_cache(maxsize=1)
def word_tokenizer(content: bytes, end_id: int) -> WordTokenizer:
    return WordTokenizer(content, end_id)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every item, longest first into the bin with the least room, and each bin's fill."""
    bins, offsets, fill = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    having: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room for r more
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            chosen = having[room].pop()
            if not having[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(fill)
            fill.append(0)
        bins[i], offsets[i] = chosen, fill[chosen]
        fill[chosen] += size
        if room > size:
            having[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array(fill, np.int64)


def _packed(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Add ``bin``, ``offset`` and the bin's ``fill`` to items with a ``length``; bins are numbered by task."""
    from pyspark import TaskContext

    number, held = TaskContext.get().partitionId() << 40, []

    def pack() -> Iterator[pa.RecordBatch]:
        nonlocal number
        table = pa.Table.from_batches(held)
        bins, offsets, fill = best_fit(table["length"].to_numpy(), capacity)
        for name, values in (("bin", bins + number), ("offset", offsets), ("fill", fill[bins])):
            table = table.append_column(name, pa.array(values))
        number += len(fill)
        held.clear()
        yield from table.to_batches()

    for batch in batches:
        if len(batch):
            held.append(batch)
        if sum(map(len, held)) >= HELD_ROWS or sum(b.nbytes for b in held) >= HELD_BYTES:
            yield from pack()
    if held:
        yield from pack()


def _merged(bins: DataFrame, capacity: int, spare: int) -> DataFrame | None:
    """Half empty bins put together: ``bin``, the ``root`` that takes it in and its ``shift`` there."""
    moved = None
    items = bins.select(F.col("bin").alias("root"), F.col("fill").alias("length"))
    left, before, turn = items.count(), None, 0
    while left > 1 and (before is None or left < 0.9 * before):
        spread = items.repartition(-(-left // MERGED_BINS), F.xxhash64("root", F.lit(turn)))
        packed = spread.mapInArrow(lambda b: _packed(b, capacity), "root long, length long, bin long, offset long, fill long")
        packed = written(packed, "merged-bins")
        # A merged bin keeps the number of the one at its beginning.
        named = packed.where("offset = 0").select("bin", F.col("root").alias("into"), "fill")
        step = packed.select("root", "bin", "offset").join(named, "bin").select("root", "into", "offset", "fill")
        step = written(step, "merged-bins")
        if moved is None:
            moved = step.select(F.col("root").alias("bin"), F.col("into").alias("root"), F.col("offset").alias("shift"))
        else:
            later = step.select("root", "into", "offset")
            moved = moved.join(later, "root", "left")
            moved = moved.select("bin", F.coalesce("into", "root").alias("root"), (F.col("shift") + F.coalesce("offset", F.lit(0))).alias("shift"))
            moved = written(moved, "moved-bins")
        if left <= MERGED_BINS:
            break
        items = step.where((F.col("offset") == 0) & (F.col("fill") < capacity - spare)).select(F.col("into").alias("root"), F.col("fill").alias("length"))
        left, before, turn = items.count(), left, turn + 1
    return moved


def pack_texts(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 1,
    tokenizer: str | None = None,
    spare: int = SPARE_TOKENS,
    keep_tokens: bool = False,
) -> DataFrame:
    """Place all texts in sequences of at most ``capacity`` tokens.

    A text is its tokens and ``end_id``; a NULL or empty one is ``end_id`` alone. Only texts longer than
    ``capacity`` are cut, into full pieces and a rest. One row per piece: the key, ``piece`` (from 0),
    ``start`` (tokens of the text before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit integers), ``sequence_id`` and ``offset``, its place there; with ``keep_tokens`` also
    ``tokens``. Sequences have no gaps. Up to ``spare`` tokens at their end are not worth filling.
    """
    content = read_vocabulary(tokenizer or default_tokenizer())
    source = docs.select(F.col(quoted(key)).alias("key"), F.col(quoted(text)).alias("text"))
    names = ["key", "piece", "start", "length", "ids_crc32", *["tokens"] * keep_tokens]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(content, end_id)
        for batch in batches:
            for row, bounds, tokens in encoder.encode(batch.column(1)):
                counts = -(-np.diff(bounds) // capacity)
                of = np.repeat(np.arange(len(counts)), counts)
                piece = joined_ranges(np.zeros_like(counts), counts)
                first = bounds[of] + piece * capacity
                last = np.minimum(first + capacity, bounds[of + 1])
                sums = [crc32(tokens[a:b]) for a, b in zip(first.tolist(), last.tolist())]
                columns = [batch.column(0).take(pa.array(row + of)), piece.astype(np.int32), piece * capacity, last - first, np.array(sums, np.int64)]
                if keep_tokens:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, last[-1:]).astype(np.int32)), pa.array(tokens.astype(np.int32))))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    kind = source.schema["key"].dataType.simpleString()
    fields = f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", tokens array<int>" * keep_tokens
    packed = source.mapInArrow(lambda b: _packed(pieces(b), capacity), f"{fields}, bin long, offset long, fill long")
    packed = written(packed, "packed-pieces")
    moved = _merged(packed.where((F.col("offset") == 0) & (F.col("fill") < capacity - spare)), capacity, spare)
    sequence, offset = F.col("bin"), F.col("offset")
    if moved is not None:
        packed = packed.join(moved, "bin", "left")
        sequence, offset = F.coalesce("root", "bin"), offset + F.coalesce("shift", F.lit(0))
    return packed.select(F.col("key").alias(key), *names[1:5], sequence.alias("sequence_id"), offset.alias("offset"), *names[5:])


def packed_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The token sequences of ``pack_texts`` with ``keep_tokens``: ``sequence_id``, ``tokens``, ``keys`` and ``starts``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", F.col(quoted(key)).alias("key"), "tokens"))).alias("p")
    return packed.groupBy("sequence_id").agg(pieces).select("sequence_id", F.flatten("p.tokens").alias("tokens"), F.col("p.key").alias("keys"), F.col("p.offset").alias("starts"))
