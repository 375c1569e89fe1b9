"""Conversations as token trees: turns that several conversations begin with are stored once.

Conversations are sorted by the hashes of their beginnings, which is the depth-first order of the
tree of turns. Each task writes its stretch of that order as packs of bounded size. A pack holds
every turn once, with the positions its tokens have in their conversation and the intervals of
the earlier turns they may attend to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.tokens import default_vocabulary, read_vocabulary, tokenizer

# Marks before and after the text of a turn; other roles are named in their mark.
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>"), "system": ("<<SYS>> ", " <</SYS>>")}
OTHER = ("<<ROLE>> {} <</ROLE>> ", " <<END>>")
CONTROL = r"/?INST\]|/?s>|</?(?:SYS|ROLE)>>|<END>>"
PACK_TOKENS = 1 << 15

PACKS = """
    tokens array<int>, position_ids array<int>,
    pieces array<struct<start int, stop int, position int, parent int, attends array<struct<start int, stop int>>, trained boolean>>,
    conversations array<struct<conv_id bigint, last int>>
"""

_SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
_PIECE_TYPE = [
    ("start", pa.int32()),
    ("stop", pa.int32()),
    ("position", pa.int32()),
    ("parent", pa.int32()),
    ("attends", pa.list_(_SPAN)),
    ("trained", pa.bool_()),
]
READ = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("formatted", pa.string()),
        ("roles", pa.list_(pa.string())),
        ("texts", pa.list_(pa.string())),
        ("trained", pa.list_(pa.string())),
    ]
)


def escaped(text: str) -> str:
    """``text`` with a backslash inside every control string, so that none is left."""
    return re.sub(rf"([\[<])(\\*)(?={CONTROL})", r"\1\\\2", text)


def unescaped(text: str) -> str:
    return re.sub(rf"([\[<])\\(\\*)(?={CONTROL})", r"\1\2", text)


def formatted_turn(role: str, text: str) -> tuple[str, str, str]:
    """Opening mark, escaped text and closing mark of a turn."""
    before, after = MARKS.get(role) or (OTHER[0].format(escaped(role)), OTHER[1])
    return before, escaped(text), after


def parsed_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    shapes = [rf"{re.escape(a)}(?P<{role}>.*?){re.escape(b)}" for role, (a, b) in MARKS.items()]
    shapes.append(r"<<ROLE>> (?P<name>.*?) <</ROLE>> (?P<other>.*?) <<END>>")
    turns = []
    for found in re.finditer("|".join(shapes), formatted, re.S):
        role = found.lastgroup if found["name"] is None else unescaped(found["name"])
        turns.append((role, unescaped(found[found.lastgroup])))
    return turns


def pack_conversations(turns: DataFrame, vocabulary: str | None = None, pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """Merge conversations by their common beginnings into packs of about ``pack_tokens`` tokens.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; NULL roles and texts are empty, equal
    turn numbers are ordered by role and text, and repeated rows are repeated turns. A pack has
    ``tokens`` and ``position_ids``; ``pieces``: intervals of tokens with the position of the first,
    the piece before them, the earlier intervals they attend to and whether they are trained on
    (assistant texts only); and ``conversations``: the last piece of each. A beginning shared by
    more conversations than fit in a pack is stored once per pack. One conversation is never cut,
    so a pack holds at least one.
    """
    content = read_vocabulary(vocabulary or default_vocabulary())
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.select("conv_id", F.struct("turn", empty("role"), empty("text")).alias("turn"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    step = lambda path, t: F.concat(path, F.array(F.xxhash64(F.element_at(path, -1), t["role"], t["text"])))
    path = F.aggregate("turns", F.array(F.lit(0).cast("long")), step)
    # The id in the range lets equal conversations spread over several tasks.
    sorted_ = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(content)
        schema = pa.schema(
            [
                ("tokens", pa.list_(pa.int32())),
                ("position_ids", pa.list_(pa.int32())),
                ("pieces", pa.list_(pa.struct(_PIECE_TYPE))),
                ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last", pa.int32())]))),
            ]
        )
        tokens, positions, pieces, ends, stack = [], [], [], [], []

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"tokens": tokens, "position_ids": positions, "pieces": pieces, "conversations": ends}], schema)

        for batch in batches:
            for conv_id, turns, path in zip(*(c.to_pylist() if i != 1 else c for i, c in enumerate(batch.columns))):
                turns = turns.as_py()
                if len(tokens) >= pack_tokens:
                    yield closed()
                    tokens, positions, pieces, ends, stack = [], [], [], [], []
                depth = 0
                while depth < min(len(stack), len(turns)) and stack[depth][0] == path[depth + 1]:
                    depth += 1
                del stack[depth:]
                for node, turn in zip(path[depth + 1 :], turns[depth:]):
                    parent = stack[-1][1] if stack else -1
                    for i, part in enumerate(formatted_turn(turn["role"], turn["text"])):
                        before = pieces[parent] if parent >= 0 else None
                        attends = [dict(x) for x in before["attends"]] if before else []
                        if before and attends and attends[-1]["stop"] == before["start"]:
                            attends[-1]["stop"] = before["stop"]
                        elif before:
                            attends.append({"start": before["start"], "stop": before["stop"]})
                        position = before["position"] + before["stop"] - before["start"] if before else 0
                        ids = encoding.encode_ordinary(part)
                        trained = i == 1 and turn["role"] == "assistant"
                        start = len(tokens)
                        pieces.append({"start": start, "stop": start + len(ids), "position": position, "parent": parent, "attends": attends, "trained": trained})
                        tokens.extend(ids)
                        positions.extend(range(position, position + len(ids)))
                        parent = len(pieces) - 1
                    stack.append((node, parent))
                ends.append({"conv_id": conv_id, "last": stack[-1][1]})
        if ends:
            yield closed()

    return sorted_.select("conv_id", "turns", "path").mapInArrow(pack, PACKS)


def unpack_conversations(packs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Read each conversation back from its pack, along the intervals its last piece attends to.

    Columns: ``conv_id``, ``formatted`` (its text with all marks), ``roles``, ``texts`` and
    ``trained`` (the unescaped texts under the loss mask, in order).
    """
    content = read_vocabulary(vocabulary or default_vocabulary())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(content)
        for batch in batches:
            for row in range(len(batch)):
                tokens = batch.column(0)[row].values.to_numpy()
                pieces, ends = batch.column(2)[row].as_py(), batch.column(3)[row].as_py()
                out = []
                for end in ends:
                    last = pieces[end["last"]]
                    seen = [*last["attends"], last]
                    formatted = encoding.decode(np.concatenate([tokens[x["start"] : x["stop"]] for x in seen]).tolist())
                    trained, at = [], end["last"]
                    while at >= 0:
                        piece = pieces[at]
                        if piece["trained"]:
                            trained.append(unescaped(encoding.decode(tokens[piece["start"] : piece["stop"]].tolist())))
                        at = piece["parent"]
                    turns = parsed_turns(formatted)
                    out.append({"conv_id": end["conv_id"], "formatted": formatted, "roles": [r for r, _ in turns], "texts": [t for _, t in turns], "trained": trained[::-1]})
                    if len(out) == 256:
                        yield pa.RecordBatch.from_pylist(out, READ)
                        out = []
                if out:
                    yield pa.RecordBatch.from_pylist(out, READ)

    return packs.mapInArrow(read, "conv_id long, formatted string, roles array<string>, texts array<string>, trained array<string>")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and report, from what is read back, sizes and digests per conversation."""
    read = unpack_conversations(pack_conversations(turns))
    lines = F.transform(F.arrays_zip("roles", "texts"), lambda t: F.concat(t["roles"], F.lit("\n"), t["texts"], F.lit("\n")))
    trained = F.array_join("trained", "")
    return read.select(
        "conv_id",
        F.size("texts").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
