"""A Merkle tree over the rows of a dataset, to prove that single rows are unchanged.

Every group of rows has a tree of its own; the trees' roots are the leaves of one last tree. Trees are
stored in blocks of a few levels. Inside a block the nodes lie in van Emde Boas order: the upper half
of its levels first, then each subtree below, laid out by the same rule. A node's place follows from
its level and number alone, and a path up the tree touches few stretches of memory whatever the size
of a cache. The roots of one tier of blocks are the leaves of the next, up to the root.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.batches import quoted, written
from linetally.operators.ranking import number_rows

RUN = 16  # nodes that are hashed together
BLOCK_LEVELS = 3


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each led by its UTF-8 length, so that no two rows read the same; NULL is ``-``."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def levels_above(leaves: int) -> int:
    """Levels of hashing between so many leaves and their root; none above a lone leaf."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // RUN), levels + 1
    return levels


@lru_cache
def node_places(levels: int) -> tuple[np.ndarray, ...]:
    """Where a full tree's nodes are stored, from the root's level down, in van Emde Boas order."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper, lower = node_places(levels // 2), node_places(levels - levels // 2)
    subtrees = sum(map(len, upper)) + sum(map(len, lower)) * np.arange(RUN ** len(upper))
    return (*upper, *[(subtrees[:, None] + x).ravel() for x in lower])


def built_block(leaves: np.ndarray, levels: int) -> np.ndarray:
    """All nodes above ``leaves`` (hex digests) and they themselves, stored by ``node_places``."""
    places = node_places(levels + 1)
    nodes = np.full(places[levels][len(leaves) - 1] + 1, b"0" * 64, "S64")
    for depth in range(levels, -1, -1):
        nodes[places[depth][: len(leaves)]] = leaves
        if depth:
            leaves = np.array([sha256(leaves[i : i + RUN].tobytes()).hexdigest() for i in range(0, len(leaves), RUN)], "S64")
    return nodes


def sibling_paths(nodes: np.ndarray, leaves: int, levels: int) -> Iterator[list[bytes]]:
    """For each leaf of a block, what stands left and right of its path, level by level from the leaf up.

    The list is the same object each time, changed from leaf to leaf.
    """
    runs, width = [], leaves
    for places in node_places(levels + 1)[:0:-1]:
        stored = nodes[places[:width]]
        runs.append([stored[i : i + RUN].tobytes() for i in range(0, width, RUN)])
        width = -(-width // RUN)
    path = [b""] * (2 * levels)
    for i in range(leaves):
        for level in range(levels):
            if i % RUN**level:
                break  # from here on up, the path is the one of the leaf before
            run, at = runs[level][i // RUN ** (level + 1)], 64 * (i // RUN**level % RUN)
            path[2 * level : 2 * level + 2] = run[:at], run[at + 64 :]
        yield path


def folded(digest: bytes, path: Sequence[bytes]) -> bytes:
    """The root that follows from a leaf and its path."""
    for left, right in zip(path[::2], path[1::2]):
        digest = sha256(left + digest + right).hexdigest().encode()
    return digest


def _block_levels(size: int, tier: int, height: int) -> int:
    """Levels of hashing in a block of the given tier, at most ``height``, in a tree of ``size`` leaves."""
    return min(height, levels_above(size) - height * tier)


def _blocks(leaves: DataFrame, tier: int, height: int) -> DataFrame:
    """Neighbouring leaves of a tree with the nodes up to ``height`` levels above them, as one row."""
    leaf = F.sort_array(F.collect_list(F.struct("place", "digest", "rest"))).alias("leaves")
    grouped = leaves.groupBy("tree", "size", F.expr(f"place div {RUN**height}").alias("block")).agg(leaf)
    rest = leaves.schema["rest"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("leaves")
            digests = np.frombuffer("".join(rows.values.field("digest").to_pylist()).encode(), "S64")
            edges = rows.offsets.to_numpy()
            built = [built_block(digests[a:b], _block_levels(size, tier, height)) for a, b, size in zip(edges, edges[1:], batch.column("size").to_pylist())]
            columns = [
                *batch.columns[:3],
                pa.ListArray.from_arrays(rows.offsets, rows.values.field("rest")),
                pa.array([bytes.fromhex(x.tobytes().decode()) for x in built], pa.binary()),
                pa.array([x[0].decode() for x in built], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["tree", "size", "block", "rest", "nodes", "root"])

    return grouped.mapInArrow(build, f"tree long, size long, block long, rest array<{rest}>, nodes binary, root string")


def _tiers(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Saved blocks of all trees: first those over the leaves, then those over the roots of these, and so on."""
    tiers: list[DataFrame] = []
    while not tiers or not leaves.isEmpty():
        tiers.append(written(_blocks(leaves, len(tiers), height), "merkle-blocks"))
        unfinished = tiers[-1].where(F.col("size") > RUN ** (height * len(tiers)))
        leaves = unfinished.select("tree", "size", F.col("block").alias("place"), F.col("root").alias("digest"), F.lit(0).cast("long").alias("rest"))
    return tiers


def _finished(tiers: Sequence[DataFrame], tier: int, height: int) -> DataFrame:
    """The blocks of a tier that hold the root of their tree."""
    return tiers[tier].where(F.col("size") <= RUN ** (height * (tier + 1)))


def _below(blocks: DataFrame, tier: int, height: int) -> DataFrame:
    """One row for each leaf of the blocks: its number in the tree as ``block``, and the path above it."""

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                nodes = np.frombuffer(row["nodes"].hex().encode(), "S64")
                levels, count = _block_levels(row["size"], tier, height), len(row["rest"])
                paths = [[x.decode() for x in path] + row["path"] for path in sibling_paths(nodes, count, levels)]
                first = row["block"] * RUN**height
                columns = [[row["tree"]] * count, range(first, first + count), row["rest"], paths, [row["top"]] * count]
                columns.append(nodes[node_places(levels + 1)[levels][:count]].astype("U64").tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.string(), pa.string()])],
                    names=["tree", "block", "rest", "path", "top", "digest"],
                )

    return blocks.mapInArrow(unfold, "tree long, block long, rest long, path array<string>, top string, digest string")


def _with_paths(tiers: Sequence[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The blocks over the leaves with the path from their root on. ``tops``: each tree's ``path`` and ``top``."""
    above = None
    for tier in reversed(range(len(tiers))):
        paths = _finished(tiers, tier, height).select("tree", "block").join(tops, "tree")
        if above is not None:
            paths = paths.unionByName(above)
        blocks = tiers[tier].join(paths, ["tree", "block"])
        above = written(_below(blocks, tier, height).select("tree", "block", "path", "top"), "merkle-paths") if tier else None
    return blocks


def prove_rows(
    docs: DataFrame,
    fields: Sequence[str],
    key: str = "doc_id",
    group: str = "source",
    shown: Mapping[str, Column] | None = None,
    height: int = BLOCK_LEVELS,
) -> DataFrame:
    """Prove for every row that it belongs to the dataset as it was, and check it as it is ``shown``.

    A row's leaf is the digest of ``fields``. Leaves of a group are ordered by ``key``, groups by
    their value, NULL first; rows equal in both by their digest. ``shown`` replaces fields by what is
    presented for the check. Columns: the key, ``leaf``, ``subroot`` of the group, ``root``,
    ``proof_sha256`` (digest of all siblings from the leaf up), ``folded_root`` (the root that
    follows from the shown row and these siblings) and ``verified``, whether it is the true one.
    Blocks of a tree hold ``height`` levels. An empty table gives no rows.
    """
    values = {c: F.col(quoted(c)) for c in fields}
    seen = {c: (shown or {}).get(c, v) for c, v in values.items()}
    differs = reduce(Column.__or__, [~values[c].eqNullSafe(seen[c]) for c in shown or {}], F.lit(False))
    leaves = docs.select(
        F.col(quoted(group)).alias("group"),
        F.col(quoted(key)).alias("key"),
        row_digest([*values.values()]).alias("digest"),
        F.when(differs, row_digest([*seen.values()])).alias("seen"),
    )
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest"), F.col("seen")]
    ranked = number_rows(written(leaves, "row-digests"), order, "n")
    groups = written(ranked.groupBy("group").agg(F.min("n").alias("tree"), F.count("*").alias("size")), "merkle-groups")
    placed = ranked.alias("r").join(groups.alias("g"), F.col("r.group").eqNullSafe(F.col("g.group")))
    tiers = _tiers(placed.select("tree", "size", (F.col("n") - F.col("tree")).alias("place"), "digest", F.struct("key", "seen").alias("rest")), height)

    subroots = reduce(DataFrame.unionByName, [_finished(tiers, t, height).select("tree", "root") for t in range(len(tiers))])
    last = number_rows(subroots, [F.col("tree")], "place")
    last = last.select(F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("size"), "place", F.col("root").alias("digest"), F.col("tree").alias("rest"))
    upper = _tiers(last, height)
    root = _finished(upper, len(upper) - 1, height).select("root").first()
    whole = _finished(upper, len(upper) - 1, height).select("tree", F.array().cast("array<string>").alias("path"), F.col("root").alias("top"))
    tops = _below(_with_paths(upper, whole, height), 0, height).select(F.col("rest").alias("tree"), "path", F.col("digest").alias("top"))
    return _proofs(_with_paths(tiers, written(tops, "merkle-paths"), height), key, root[0].encode() if root else b"", height)


def _proofs(blocks: DataFrame, key: str, root: bytes, height: int) -> DataFrame:
    kind = blocks.schema["rest"].dataType.elementType["key"].dataType.simpleString()
    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("rest")
            edges, seen = rows.offsets.to_numpy(), rows.values.field("seen").to_pylist()
            for i, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist())):
                nodes = np.frombuffer(batch.column("nodes")[i].as_py().hex().encode(), "S64")
                levels = _block_levels(batch.column("size")[i].as_py(), 0, height)
                above = [x.encode() for x in batch.column("path")[i].as_py()]
                leaves = nodes[node_places(levels + 1)[levels][: b - a]].tolist()
                proofs, roots = [], []
                for leaf, other, path in zip(leaves, seen[a:b], sibling_paths(nodes, b - a, levels)):
                    proofs.append(sha256(b"".join(path + above)).hexdigest())
                    roots.append(folded(other.encode() if other else leaf, path + above))
                same = [r == root for r in roots]
                columns = [leaves, [batch.column("top")[i].as_py()] * (b - a), [root] * (b - a), proofs, roots]
                columns = [rows.values.field("key").slice(a, b - a), *[pa.array(c, pa.string()) for c in columns], pa.array(same, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, names=["key", *names, "verified"])

    proved = blocks.mapInArrow(prove, f"key {kind}, " + ", ".join(f"{n} string" for n in names) + ", verified boolean")
    return proved.withColumnRenamed("key", key)
