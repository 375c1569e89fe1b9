"""Merkle proofs against a tree that is built node by node."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally.llm.manifest import node_places, prove_rows
from tests.llm.texts import SCHEMA, documents

FIELDS = ["doc_id", "source", "text", "_row"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf the siblings on its way up as (left, right)."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i // 16 * 16 : i // 16 * 16 + 16]
            path.append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        at = [i // 16 for i in at]
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def leaf_of(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows, changed):
    groups = {}
    for r in rows:
        groups.setdefault((r.source is not None, (r.source or "").encode()), []).append(r)
    leaves = {g: sorted((r.doc_id is not None, r.doc_id or 0, leaf_of([r[f] for f in FIELDS]), r) for r in rs) for g, rs in groups.items()}
    trees = {g: plain_tree([x[2] for x in ls]) for g, ls in leaves.items()}
    order = sorted(trees)
    root, tops = plain_tree([trees[g][0] for g in order])
    for g, top in zip(order, tops):
        for (*_, leaf, r), path in zip(leaves[g], trees[g][1]):
            path = path + top
            now = leaf_of([changed(r) if f == "text" else r[f] for f in FIELDS])
            for left, right in path:
                now = digest(left + now + right)
            yield r.doc_id, leaf, trees[g][0], root, digest("".join(a + b for a, b in path)), now, now == root


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("height", [1, 3])
def test_proofs_equal_a_plain_tree(spark, height):
    many = spark.range(600).select(
        (F.col("id") + 100).alias("doc_id"), F.concat(F.lit("Text "), "id").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") < 400, "hot").otherwise(F.concat(F.lit("é"), F.col("id") % 40)).alias("source"), F.lit("").alias("score"), F.lit(None).cast("string").alias("_row"),
    )
    docs = documents(spark).unionByName(many)
    shown = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = prove_rows(docs, FIELDS, shown={"text": shown}, height=height)
    lowered = lambda r: r.text.lower() if r.text and r.doc_id is not None and r.doc_id % 3 == 0 else r.text
    assert ordered(found.collect()) == ordered(expected(docs.collect(), lowered))


def test_one_row_and_no_row(spark):
    one = spark.createDataFrame([(1, "a", None, "s", None, None)], SCHEMA)
    row = prove_rows(one, FIELDS).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest("")
    assert prove_rows(one.limit(0), FIELDS).count() == 0


@pytest.mark.parametrize("levels", range(1, 5))
def test_every_node_has_a_place_of_its_own(levels):
    places = node_places(levels)
    assert [len(x) for x in places] == [16**d for d in range(levels)]
    assert np.array_equal(np.sort(np.concatenate(places)), np.arange(sum(map(len, places))))
