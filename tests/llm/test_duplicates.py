"""Near-duplicate groups, repeated passages and components against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.llm import near_duplicates
from linetally.llm.components import connected_components
from linetally.llm.near_duplicates import drop_near_duplicates, join_near_duplicates, prefix_tree_overlaps
from linetally.llm.repeats import remove_repeats
from tests.llm.texts import SCHEMA, documents, lowered, words


def triples(text):
    found = words(lowered(text))
    return {tuple(found[i : i + 3]) for i in range(len(found) - 2)} or ({tuple(found)} if found else set())


def linked(x, y):
    return 100 * len(x & y) >= 90 * len(x | y) > 0


def test_groups_equal_brute_force(spark):
    docs = documents(spark).where("doc_id is not null")
    rows = [(r.doc_id, triples(r.text)) for r in docs.collect()]
    least = [k for k, _ in rows]
    for _ in rows:
        least = [min([least[i], *(m for (_, y), m in zip(rows, least) if linked(x, y))]) for i, (_, x) in enumerate(rows)]
    links = [sum(linked(x, y) for j, (_, y) in enumerate(rows) if i != j) for i, (_, x) in enumerate(rows)]
    expected = Counter((k, len(x), m, n) for (k, x), m, n in zip(rows, least, links))
    assert Counter(map(tuple, join_near_duplicates(docs).collect())) == expected


def near_copies(seed=3):
    """Made-up texts: groups of copies with ever more words changed, which all share one frequent passage."""
    draw = random.Random(seed)
    body = lambda n: [f"w{draw.randrange(4000)}" for _ in range(n)]
    passage = body(12)
    for _ in range(12):
        original = body(draw.choice([12, 40, 90]))
        for changes in range(25):
            copy = list(original)
            for place in draw.sample(range(len(copy)), min(changes // 4, len(copy))):
                copy[place] = draw.choice(["new", "other"])
            yield " ".join(copy + passage * draw.randrange(2))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_large_groups_equal_brute_force(spark, monkeypatch, size, percent):
    monkeypatch.setattr(near_duplicates, "CELL_SETS", 8)
    texts = list(near_copies())
    sets = [{tuple(w[i : i + size]) for i in range(len(w) - size + 1)} for w in map(str.split, texts)]
    links = [{j for j, y in enumerate(sets) if 100 * len(x & y) >= percent * len(x | y)} for x in sets]
    least, before = [min(x) for x in links], None
    while least != before:
        before, least = least, [min(least[j] for j in x) for x in links]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.component_id, r.n_links) for r in join_near_duplicates(docs, percent=percent, size=size).collect()}
    assert found == {i: (least[i], len(x) - 1) for i, x in enumerate(links)}


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    sets = [x for x in (triples(r.text) for r in kept.collect()) if x]
    assert not any(linked(x, y) for i, x in enumerate(sets) for y in sets[:i])
    assert kept.where("text is null").count() == 3


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=12, unique_by=frozenset))
def test_prefix_tree_finds_all_similar_sets(sets):
    arrays = [np.array(sorted(x), np.uint64) for x in sets]
    found = {(i, j) for i, alike in prefix_tree_overlaps(arrays, arrays, 60) for j in alike.tolist()}
    assert found == {(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets) if 100 * len(x & y) >= 60 * len(x | y)}


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def without_repeats(texts, size):
    split = [words(t) for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    for w in split:
        covered = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(size)}
        yield len(w), len(covered), " ".join(x for i, x in enumerate(w) if i not in covered)


@pytest.mark.parametrize("size", [10, 35])
def test_repeated_passages_equal_brute_force(spark, size):
    rows = documents(spark).select("doc_id", "text").collect()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = Counter((r.doc_id, *found) for r, found in zip(rows, without_repeats([r.text for r in rows], size)))
    assert Counter(map(tuple, remove_repeats(docs, size=size).collect())) == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert join_near_duplicates(none).count() == drop_near_duplicates(none).count() == remove_repeats(none).count() == 0
