"""Operators against plain-Python computations on random lines with odd rows."""

import random
from collections import Counter, defaultdict

import pytest

from linetally.operators import (
    Layout,
    count_by,
    count_by_label,
    count_map_by,
    drop_matching,
    first_per_key,
    keep_matching,
    list_by,
    parse_records,
    tokenize,
    word_count,
)

LAYOUT = Layout("abcd", ("a", "b", "c", "d"))
# Made-up field values for the test: empty, spaced, other-case, accented and full-width-comma values.
VALUES = ["x", "y", "", " x", "X", "é", "x，y", "x y", "x  y "]


def java_split(text, sep):
    if text is None:
        return None
    pieces = text.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return [""] if text == "" else pieces


def random_lines(seed, n=400):
    rng = random.Random(seed)
    lines = []
    for i in range(n):
        if rng.random() < 0.05:
            line = None
        else:
            width = rng.randint(0, 6)
            line = ",".join(rng.choice(VALUES) for _ in range(width)) + ("," * rng.randint(0, 2) if rng.random() < 0.2 else "")
        lines.append(line)
        if rng.random() < 0.1:
            lines.append(line)
    return list(enumerate(lines))


def fields(line):
    pieces = java_split(line, ",")
    return tuple(None if pieces is None or i >= len(pieces) else pieces[i] for i in range(4))


@pytest.fixture(scope="module", params=[1, 2, 3])
def case(spark, request):
    rows = random_lines(request.param)
    df = spark.createDataFrame(rows, "seq long, value string")
    return rows, parse_records(df, LAYOUT)


def test_parse(case):
    rows, parsed = case
    got = {r["seq"]: (r["a"], r["b"], r["c"], r["d"]) for r in parsed.collect()}
    assert got == {seq: fields(line) for seq, line in rows}


@pytest.mark.parametrize("conditions", [{"a": "x"}, {"a": "x", "c": ""}, {"b": None}, {"d": "X", "a": " x"}, {}])
def test_keep_and_drop(case, conditions):
    rows, parsed = case
    names = list(LAYOUT.fields)

    def holds(line):
        f = fields(line)
        return all(f[names.index(k)] == v for k, v in conditions.items())

    kept = sorted(r["seq"] for r in keep_matching(parsed, conditions).collect())
    dropped = sorted(r["seq"] for r in drop_matching(parsed, conditions).collect())
    assert kept == [s for s, line in rows if holds(line)]
    assert dropped == [s for s, line in rows if not holds(line)]


def test_counts_labels_and_firsts(case):
    rows, parsed = case
    by_key = Counter(fields(line)[1:3] for _, line in rows)
    assert {(r["b"], r["c"]): r["n"] for r in count_by(parsed, ["b", "c"]).collect()} == by_key
    labels = Counter(f"b:{'null' if b is None else b} c:{'null' if c is None else c} " for b, c in (fields(line)[1:3] for _, line in rows))
    assert {r["label"]: r["n"] for r in count_by_label(parsed, ["b", "c"]).collect()} == labels
    firsts = {}
    for seq, line in rows:
        firsts.setdefault(fields(line)[1:3], seq)
    got = {(r["b"], r["c"]): r["seq"] for r in first_per_key(parsed, ["b", "c"], ["seq"]).collect()}
    assert got == firsts


def test_words_lists_and_maps(case):
    rows, parsed = case
    tokens = tokenize(parsed, "value", keep=["seq", "a"])
    want_tokens = [(seq, pos, w) for seq, line in rows for pos, w in enumerate(java_split(line, " ") or [])]
    assert sorted((r["seq"], r["pos"], r["word"]) for r in tokens.collect()) == sorted(want_tokens)
    assert {r["word"]: r["n"] for r in word_count(tokens).collect()} == Counter(w for _, _, w in want_tokens)
    lists = defaultdict(list)
    maps = defaultdict(Counter)
    for seq, line in rows:
        a = fields(line)[0]
        for w in java_split(line, " ") or []:
            lists[a].append((seq, w))
            maps[a][w] += 1
    got_lists = {r["a"]: r["items"] for r in list_by(tokens, "word", ["seq", "pos"], ["a"]).collect()}
    assert got_lists == {a: [w for _, w in sorted(ws, key=lambda x: x[0])] for a, ws in lists.items()}
    got_maps = {r["a"]: r["counts"] for r in count_map_by(tokens, "word", ["a"]).collect()}
    assert got_maps == {a: dict(c) for a, c in maps.items()}
