"""Importance resampling against a count of every single run of words."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.llm.importance import joined_crc, resample_to_target
from tests.llm.texts import SCHEMA, documents, lowered


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    return words, [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([text for _, text in docs], target))
    all_s, all_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in s}
    rows = []
    for key, text in docs:
        words, found = features(text)
        weight = sum(gain[b] for b in found)
        h = int(sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    drawn = order[: len(order) * 30 // 100]
    return Counter([(*r, i + 1) for i, r in enumerate(drawn)]) + Counter((*r, None) for r in (Counter(rows) - Counter(drawn)).elements())


def test_draw_equals_brute_force(spark):
    docs = documents(spark)
    target = ["w1 w2 w3 w4", None, "", "Élan w7 THE w9 \x00 w7 the"]
    found = resample_to_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert Counter(map(tuple, found.collect())) == expected([(r.doc_id, r.text) for r in docs.collect()], target)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.binary(max_size=8), st.binary(max_size=300)), min_size=1))
def test_checksums_of_joined_strings(pairs):
    first, second = (np.array([crc32(p[k]) for p in pairs], np.uint32) for k in (0, 1))
    sizes = np.array([len(b) for _, b in pairs])
    assert joined_crc(first, second, sizes).tolist() == [crc32(a + b) for a, b in pairs]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample_to_target(none, none).count() == 0
    assert resample_to_target(documents(spark), none).where("rank is not null").count() == 0
