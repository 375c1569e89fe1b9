"""Exact join of texts whose sets of word n-grams have a high Jaccard similarity.

Texts with equal sets form one class. Classes that may be similar meet because two sets that
differ in at most d n-grams agree on at least one of d + 1 parts of the hash range. N-grams that very
many texts share are left out of the parts, where they would join unlike texts. Within such a
group the ordered sets are stored in a prefix tree; one traversal compares a shared beginning with
all sets at once and leaves a subtree when no set can still overlap enough with the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.batches import in_slices, quoted, spare_name, written
from linetally.llm.components import connected_components
from linetally.llm.words import hashed_words, joined_ranges, mixed, span_hashes

SHINGLE_WORDS = 3
CELL_SETS = 512
PART_TURNS = 2
PIECE_GRAMS = 1 << 18
BUCKETS = 1 << 18
BUCKET_SHIFT = np.uint64(64 - 18)


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each row; of a shorter text, its one whole sequence."""
    for words in hashed_words(column, lower=True):
        starts, rows = words.windows(size)
        grams = span_hashes(words.hashes, starts, starts + size)
        cuts = np.searchsorted(rows, np.arange(len(words.first)))
        for a, b, first, last in zip(cuts, cuts[1:], words.first, words.first[1:]):
            yield np.unique(grams[a:b]) if b > a or first == last else span_hashes(words.hashes, np.array([first]), np.array([last]))


def _levels(percent: int, largest: int) -> list[tuple[int, int]]:
    """Ranges of set sizes with the most n-grams in which a similar pair of that size can differ."""
    levels, low = [], 1
    while low <= largest:
        high = max(low, low * 5 // 4)
        levels.append((high, 2 * high * (100 - percent) // (100 + percent)))
        low = high + 1
    return levels


def _signatures(grams: np.ndarray, rare: np.ndarray, percent: int, levels: list[tuple[int, int]]) -> np.ndarray:
    """Hashes of the parts of a set's rare n-grams, for each size range in which it may have a partner."""
    found = [np.zeros(0, np.uint64)]
    size, largest = len(grams), len(grams) * 100 // percent
    low = 1
    for level, (high, differ) in enumerate(levels):
        if high >= size and low <= largest and size and differ:
            parts = differ + 2 + differ // 6
            edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
            cuts = np.concatenate([[0], np.searchsorted(rare, edges), [len(rare)]])
            hashes = mixed(span_hashes(rare, cuts[:-1], cuts[1:]) + np.uint64(level << 32) + np.arange(parts, dtype=np.uint64))
            # Empty parts say little. They count only where the others may all differ.
            filled = np.diff(cuts) > 0
            most = (size + min(high, largest)) * (100 - percent) // (100 + percent)
            found.append(hashes[filled] if filled.sum() > most else hashes)
        low = high + 1
    return np.concatenate(found)


def frequent_buckets(texts: DataFrame, size: int) -> np.ndarray:
    """Which hash buckets hold n-grams that clearly more texts share than chance would put there.

    ``texts`` has the one column ``_text``. All n-grams of all texts are counted, in a fixed number of
    buckets. The choice affects the work, never the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, np.int64)
        for batch in in_slices(batches):
            sets = [*shingle_sets(batch.column(0), size)]
            sums += np.bincount((np.concatenate(sets) >> BUCKET_SHIFT).astype(np.int64), minlength=BUCKETS) if sets else 0
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], names=["bucket", "n"])

    counts = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequent = np.zeros(BUCKETS, bool)
    total = written(counts, "n-gram-counts")
    mean = (total.agg(F.sum("n")).first()[0] or 0) / BUCKETS
    frequent[[r["bucket"] for r in total.where(F.col("n") > mean + 6 * mean**0.5 + 16).select("bucket").collect()]] = True
    return frequent


def sets_that_meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from the least set of every part to the others that have it; ``set`` and ``part`` come in order."""
    last_part, least = None, 0
    for batch in batches:
        sets, part = batch.column("set").to_numpy(), batch.column("part").to_numpy()
        if not len(sets):
            continue
        new = np.append(part[0] != last_part, np.diff(part) != 0)
        first = np.append(least, sets[new])[np.cumsum(new)]
        last_part, least = part[-1], first[-1]
        links = np.unique(np.stack([first, sets])[:, first != sets], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in links], names=["a", "b"])


def prefix_tree_overlaps(sets: Sequence[np.ndarray], others: Sequence[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``sets`` with a similar one among ``others``: its index and theirs."""
    sizes, other_sizes = np.array([len(x) for x in sets]), np.array([len(x) for x in others])
    grams, place, counts = np.unique(np.concatenate([*others, *sets]), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(grams))  # frequent n-grams first: long shared beginnings
    place = rank[place]
    held, owner = place[: other_sizes.sum()], np.repeat(np.arange(len(others)), other_sizes)
    piece = PIECE_GRAMS // len(others) + 1  # n-grams looked up at once: every set may hold each of them
    order = np.argsort(held, kind="stable")
    owner, begins = owner[order], np.searchsorted(held[order], np.arange(len(grams) + 1))
    paths = [np.sort(x) for x in np.split(place[other_sizes.sum() :], np.cumsum(sizes)[:-1])]
    keys = [x.astype(">u4").tobytes() for x in paths]
    turn = sorted(range(len(paths)), key=keys.__getitem__)
    paths, sizes = [paths[i] for i in turn], sizes[turn]
    shared = np.zeros(len(paths), np.int64)  # n-grams at the beginning that a path has from its neighbour
    for i in range(1, len(paths)):
        n = min(sizes[i - 1], sizes[i])
        apart = np.flatnonzero(paths[i - 1][:n] != paths[i][:n])
        shared[i] = apart[0] if len(apart) else n

    nodes = [(0, len(paths), 0, np.zeros(len(others), np.int64))]
    while nodes:
        low, high, depth, overlap = nodes.pop()
        end = sizes[low] if high - low == 1 else shared[low + 1 : high].min()
        step = paths[low][depth:end]
        overlap = overlap.copy()
        for at in range(0, len(step), piece):
            some = step[at : at + piece]
            overlap += np.bincount(owner[joined_ranges(begins[some], begins[some + 1] - begins[some])], minlength=len(others))
        most = overlap + np.minimum(sizes[low:high].max() - end, other_sizes - overlap)
        if not np.any((100 + percent) * most >= percent * (sizes[low:high].min() + other_sizes)):
            continue
        if sizes[low] == end:
            alike = np.flatnonzero((100 + percent) * overlap >= percent * (end + other_sizes))
            if len(alike):
                yield turn[low], alike
            low += 1
        cuts = [low, *(low + 1 + np.flatnonzero(shared[low + 1 : high] == end)), high]
        nodes += [(a, b, end, overlap) for a, b in zip(cuts, cuts[1:]) if a < b]


def join_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 90, size: int = SHINGLE_WORDS) -> DataFrame:
    """Group the texts that are linked, directly or over others, by a Jaccard similarity of ``percent``.

    One row per text: the key, ``n_shingles`` (distinct n-grams of words, A-Z folded),
    ``component_id``, the smallest key it is linked with, its own included, and ``n_links``, the
    number of other texts it is directly linked with. A NULL text and one without words have no
    n-grams and no links. Equal rows are copies of each other. The key must be an integer.
    """
    row = F.xxhash64(F.col(quoted(key)), F.col(quoted(text)))
    texts = docs.select(row.alias("_row"), F.col(quoted(text)).alias("_text"), F.col(quoted(key)).alias("_key"))

    frequent = frequent_buckets(texts.select("_text"), size)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [(span_hashes(grams, np.array([0]), np.array([len(grams)]))[0], len(grams)) for grams in shingle_sets(batch.column(1), size)]
            names, counts = np.array(sets, np.uint64).reshape(-1, 2).view(np.int64).T
            columns = [batch.column(0), batch.column(2), pa.array(np.ascontiguousarray(names)), pa.array(np.ascontiguousarray(counts))]
            yield pa.RecordBatch.from_arrays(columns, names=["_row", "_key", "set", "n"])

    def cut_in_parts(turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches):
                sets, parts = [], [np.zeros(0, np.uint64)]
                for grams in shingle_sets(batch.column(0), size):
                    sets.append(span_hashes(grams, np.array([0]), np.array([len(grams)]))[0])
                    found = _signatures(grams, grams[~frequent[grams >> BUCKET_SHIFT]], percent, _levels(percent, len(grams) * 100 // percent))
                    parts.append(found[found % np.uint64(PART_TURNS) == turn])
                lengths = np.cumsum([len(x) for x in parts]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(parts).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.array(sets, np.uint64).view(np.int64)), lists], names=["set", "parts"])

        return cut

    key_type = texts.schema["_key"].dataType.simpleString()
    described = written(texts.mapInArrow(describe, f"_row long, _key {key_type}, set long, n long"), "n-gram-sets")
    classes = described.where("n > 0").groupBy("set").agg(F.min("_key").alias("least"), F.count("*").alias("members"), F.min("_row").alias("_row"))

    # The parts are by far the most rows here. Each is shuffled and read a single time, and in turns:
    # the shuffle files of one turn are gone before the next, so the disk holds only a share of them.
    met = []
    for turn in range(PART_TURNS):
        parts = texts.select("_text").mapInArrow(cut_in_parts(turn), "set long, parts array<long>").select("set", F.explode("parts").alias("part"))
        links = parts.repartition("part").sortWithinPartitions("part", "set").mapInArrow(sets_that_meet, "a long, b long")
        met.append(written(links, "sets-that-meet"))
    groups = connected_components(reduce(DataFrame.unionByName, met))

    # A group above the cell size is compared cell by cell, so that no task holds all of it.
    sized = written(groups.join(groups.groupBy("component").agg(F.ceil(F.count("*") / CELL_SETS).alias("cells")), "component"), "groups")
    members = sized.join(classes, sized.node == classes.set).select("_row", "set", "members", "component", "cells")

    # Texts move, not their n-grams, which take more room. Equal rows lie together after the join.
    sets = texts.select("_row", "_text").join(members, "_row").dropDuplicates(["_row"]).select("_text", "set", "members", "component", "cells")
    own = F.pmod("set", F.col("cells"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1))
    placed = (
        sets.withColumn("_other", other)
        .withColumn("cell", F.xxhash64("component", F.least(own, "_other"), F.greatest(own, "_other")))
        .withColumn("side", F.when(own == F.col("_other"), 0).when(own < F.col("_other"), 1).otherwise(2))
    )
    tasks = sized.count() // CELL_SETS + 1
    # Small groups share a task; each cell of a large one has its own.
    task = F.when(F.col("cells") == 1, F.pmod("component", F.lit(tasks))).otherwise(F.col("cell"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("side", "ascending"), ("set", "ascending")]).combine_chunks()
        cell, side = table["cell"].to_numpy(), table["side"].to_numpy()
        ids, weight = table["set"].to_numpy(), table["members"].to_numpy()
        grams = [x for chunk in table["_text"].chunks for x in shingle_sets(chunk, size)]
        root, links = ids.copy(), np.zeros(len(ids), np.int64)
        edges = np.concatenate([[0], np.flatnonzero(np.diff(cell)) + 1, [len(cell)]])
        for a, b in zip(edges, edges[1:]):
            left = np.arange(a, b)[side[a:b] < 2]
            right = np.arange(a, b)[side[a:b] != 1]
            if not len(left) or not len(right):
                continue
            for i, alike in prefix_tree_overlaps([grams[k] for k in left], [grams[k] for k in right], percent):
                x, linked = left[i], right[alike]
                links[x] += weight[linked].sum() - (weight[x] if side[x] == 0 else 0)
                if side[x] == 1:
                    links[linked] += weight[x]
                roots = np.unique(root[np.append(linked, x)])
                if len(roots) > 1:
                    part = root[a:b]
                    part[np.isin(part, roots)] = roots[0]
        return pa.table({"set": ids, "root": root, "links": links})

    compared = written(placed.withColumn("task", task).groupBy("task").applyInArrow(lambda t: compare(t), "set long, root long, links long"), "similar-sets")
    joined = connected_components(compared.select(F.col("set").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("set").agg(F.sum("links").alias("links"))
    labelled = classes.join(joined, classes.set == joined.node, "left").join(links, "set", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "set"))
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    found = labelled.join(least, "component").select("set", "component_id", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"))
    result = described.select("_key", "set", "n").join(found, "set", "left")
    return result.select(
        F.col("_key").alias(key),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("_key")).alias("component_id"),
        F.when(F.col("n") > 0, F.col("n_links")).otherwise(0).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", percent: int = 80, size: int = 5) -> DataFrame:
    """One row of each group of ``join_near_duplicates``, with the same columns.

    Which row stays depends only on the rows themselves. Texts without words all stay, unless the
    whole row is repeated.
    """
    row = spare_name(docs, "_id")
    tagged = docs.withColumn(row, F.xxhash64(*[F.col(quoted(c)) for c in docs.columns]))
    groups = join_near_duplicates(tagged, text, row, percent, size)
    first = groups.where(F.col(row) == F.col("component_id")).select(row).distinct()
    return tagged.join(first, row, "left_semi").dropDuplicates([row]).drop(row)
