"""Token sequences written as binary shards in their final, shuffled training order.

A keyed Feistel permutation gives every sequence its slot. Slots are cut into ranges, one shard
each, and records have a fixed length, so a trainer reads shards from front to back and resumes at
any record by one seek. Beside the shards lie JSON lines that name the documents in each record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.batches import quoted
from linetally.llm.tokens import default_vocabulary, read_vocabulary, tokenizer
from linetally.llm.words import mixed
from linetally.session import new_folder

ROUNDS = 4
SHARD_BYTES = 32 << 20


def record_type(length: int) -> np.dtype:
    """One record: its drawn slot, the document of the first token, the tokens in use, the tokens, a line feed."""
    return np.dtype([("drawn", "<i8"), ("doc_id", "<i8"), ("n_tokens", "<i4"), ("tokens", "<u2", (length,)), ("end", "u1")])


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of ``range(size)`` chosen by ``key``, applied to ``places``.

    The Feistel network permutes the next power of four; places that leave the range walk on along
    their cycle until they are inside again.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = places.astype(np.uint64)
    away = np.ones(len(out), bool)
    while away.any():
        left, right = out[away] >> half, out[away] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mixed(right + np.uint64((key * ROUNDS + turn) * 0x9E3779B97F4A7C15 % (1 << 64))) & mask)
        out[away] = left << half | right
        away[away] = out[away] >= size
    return out.astype(np.int64)


def write_training_order(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    length: int = 1024,
    seed: int = 0,
    vocabulary: str | None = None,
    out_dir: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> str:
    """Write all texts as records of ``length`` tokens and return the folder of the shards.

    Texts of one input partition follow each other, each closed by the id after the vocabulary's
    last; the partition's last record is filled up with that id. A NULL or empty text is that id
    alone, a NULL key is stored as -1. ``docs`` must be a stored table: it is read twice, first for
    the text sizes, which bound the number of sequences, and both reads must see equal partitions.
    Slots are drawn from that bound, so shards differ in length; a record's place in the whole
    order is its place in the shard after all earlier shards. Shards lie in ``kind=tokens``, the
    documents of their records in ``kind=documents``. ``spark.sql.shuffle.partitions`` tasks write
    them, each a range of neighbouring shards.
    """
    path = out_dir or new_folder(docs.sparkSession, "training-order")
    content = read_vocabulary(vocabulary or default_vocabulary())
    source = docs.select(F.col(quoted(key)).cast("long").alias("doc_id"), F.col(quoted(text)).alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    sizes = source.select(F.spark_partition_id().alias("part"), size.alias("size")).groupBy("part").agg(F.sum("size").alias("size")).collect()
    room = np.zeros(max((r["part"] for r in sizes), default=-1) + 2, np.int64)
    for r in sizes:
        room[r["part"] + 1] = -(-r["size"] // length)
    first = np.cumsum(room)
    total = max(int(first[-1]), 1)
    kind = record_type(length)
    shards = -(-total * kind.itemsize // shard_bytes)
    per_shard = -(-total // shards)
    writers = min(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        encoding, pack = tokenizer(content), zstandard.ZstdCompressor(1)
        end = encoding.n_vocab
        place, limit = (int(first[part]), int(first[part + 1])) if part + 1 < len(first) else (0, 0)
        tokens, owners, starts = [], [], []
        held = 0

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal tokens, owners, starts, held, place
            stream = np.concatenate(tokens)
            count = -(-held // length) if last else held // length
            if place + count > limit:
                raise RuntimeError("the partitions of the input changed between two reads; store the table first")
            records = np.zeros(count, kind)
            records["end"] = ord("\n")
            padded = np.full(count * length, end, np.uint16)
            used = min(held, len(padded))
            padded[:used] = stream[:used]
            records["tokens"] = padded.reshape(count, length)
            records["n_tokens"] = np.minimum(held - np.arange(count) * length, length)
            begins = np.arange(count) * length
            opening = np.searchsorted(starts, begins, "right") - 1
            closing = np.searchsorted(starts, np.minimum(begins + length, held))
            records["doc_id"] = np.array(owners)[opening]
            records["drawn"] = slots = permuted(np.arange(place, place + count), total, seed)
            named = [
                f'{{"drawn":{slot},"doc_ids":{owners[a:b]},"starts":{[s - begin for s in starts[a:b]]}}}'
                for slot, begin, a, b in zip(slots.tolist(), begins.tolist(), opening.tolist(), closing.tolist())
            ]
            place += count
            rest = int(np.searchsorted(starts, used, "right")) - 1
            owners, starts = owners[rest:], [s - used for s in starts[rest:]]
            tokens, held = [stream[used:]], held - used
            binary = pa.array([pack.compress(r.tobytes()[:-1]) for r in records], pa.binary())
            columns = [pa.array((slots // per_shard).astype(np.int32)), pa.array(slots), binary, pa.array(named, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["shard", "slot", "record", "documents"])

        for batch in batches:
            for doc_id, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.append(encoding.encode_to_numpy(body.as_py() or "", disallowed_special=()), end).astype(np.uint16)
                owners.append(-1 if doc_id is None else doc_id)
                starts.append(held)
                tokens.append(found)
                held += len(found)
                if held >= 256 * length:
                    yield cut(False)
        if held:
            yield cut(True)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in range(0, len(batch), 1024):
                part = batch.slice(row, 1024)
                records = pa.array([unpack.decompress(x.as_py()) for x in part.column(2)], pa.binary())
                for kind_name, lines in (("tokens", records), ("documents", part.column(3))):
                    yield pa.RecordBatch.from_arrays([pa.array([kind_name] * len(part)), *part.columns[:2], lines], names=["kind", "shard", "slot", "line"])

    lines = (
        source.mapInArrow(sequences, "shard int, slot long, record binary, documents binary")
        .repartitionById(writers, F.expr(f"cast(shard * {writers}L div {shards} as int)"))
        .mapInArrow(unpacked, "kind string, shard int, slot long, line binary")
        .sortWithinPartitions("kind", "shard", "slot")
    )
    # The text writer ends each record with the line feed that completes its fixed length.
    lines.select("kind", "shard", F.col("line").cast("string").alias("value")).write.partitionBy("kind", "shard").text(path)
    return path


def read_training_order(docs: DataFrame, path: str, length: int = 1024) -> DataFrame:
    """The index of written shards, read back from them: one row per record.

    Columns: ``slot`` (place in the whole order, from 0), ``shard``, ``record`` (place in the
    shard), ``doc_id`` of the first token, ``n_tokens``, ``checksum`` (CRC-32 of the tokens),
    ``doc_ids`` of all documents with tokens in the record, and ``starts``, where in the record each
    of them begins; below 0 if it began in an earlier record of the same partition.
    """
    kind = record_type(length)
    spark = docs.sparkSession
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where(F.col("path").contains("/kind=tokens/"))
    files = files.withColumn("shard", F.regexp_extract("path", "/shard=([0-9]+)/[^/]*$", 1).cast("int"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    earlier = files.select("shard", (F.col("length") / kind.itemsize).cast("long").alias("n"))
    earlier = earlier.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    names = ["shard", "record", "drawn", "doc_id", "n_tokens", "checksum"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                records = np.frombuffer(content.as_buffer(), kind)
                sums = np.array([crc32(r) for r in records["tokens"]], np.int64)
                columns = [np.full(len(records), shard, np.int32), np.arange(len(records)), *[records[c] for c in names[2:5]], sums]
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)

    rows = files.select("shard", "content").mapInArrow(index, "shard int, record long, drawn long, doc_id long, n_tokens int, checksum long")
    named = spark.read.schema("drawn long, doc_ids array<long>, starts array<long>, kind string").json(path).where("kind = 'documents'").select("drawn", "doc_ids", "starts")
    # A record whose documents are not named stays, with NULL for them.
    found = rows.join(earlier, "shard").join(named, "drawn", "left")
    return found.select((F.col("first") + F.col("record")).alias("slot"), "shard", "record", "doc_id", "n_tokens", "checksum", "doc_ids", "starts")
