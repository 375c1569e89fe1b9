"""Benchmark passages against a comparison of every text with every item at every alignment."""

import random

import pytest

from linetally.llm.contamination import find_contamination


def alike(text, item, least_words):
    """Whether some 13 aligned words have 10 equal ones; a shorter item must stand whole."""
    size = min(13, len(item))
    if size < least_words:
        return False
    for shift in range(size - len(item), len(text) - size + 1):
        equal = [0 <= shift + i < len(text) and text[shift + i] == w for i, w in enumerate(item)]
        inside = [0 <= shift + i < len(text) for i in range(len(item))]
        for i in range(len(item) - size + 1):
            if all(inside[i : i + size]) and sum(equal[i : i + size]) >= (10 if size == 13 else size):
                return True
    return False


@pytest.mark.parametrize("least_words", [3, 5])
def test_pairs_equal_brute_force(spark, least_words):
    # Made-up items, and texts that hold parts of them with replaced words.
    draw = random.Random(5)
    body = lambda n: [f"W{draw.randrange(300)}" for _ in range(n)]
    items = {i: body(draw.choice([2, 4, 7, 13, 14, 30])) for i in range(24)}
    texts = {}
    for i in range(150):
        item = items[draw.randrange(24)]
        start = draw.randrange(max(1, len(item) - 12))
        part = item[start : start + draw.choice([4, 12, 13, 16, 30])]
        for place in draw.sample(range(len(part)), min(len(part), draw.randrange(6))):
            part = [*part[:place], "new", *part[place + 1 :]]
        texts[i] = body(draw.randrange(15)) + part + body(draw.randrange(15))
    docs = spark.createDataFrame([(i, ", ".join(t).lower()) for i, t in texts.items()] + [(900, None), (901, "")], "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contamination(docs, benchmark, least_words=least_words).collect()}
    assert found == {(d, i) for d, t in texts.items() for i, x in items.items() if alike(t, x, least_words)}
    assert len(found) > 20
