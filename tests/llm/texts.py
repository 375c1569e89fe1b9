"""Small made-up document tables and plain word splitting for the tests."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, score string, _row string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def documents(spark, seed=0):
    """Near copies, shared passages, repeated rows, NULLs, blank, very long and repetitive texts.

    The last two columns have names that operators use themselves.
    """
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Élan", "naïve", "Ümlaut", "THE", "the"]
    body = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passage, original = body(60), body(150)
    texts = [" ".join(original)] * 3
    for changes in (1, 2, 5, 9, 30):
        copy = list(original)
        for place in draw.sample(range(len(copy)), changes):
            copy[place] = "changed"
        texts.append("\n".join(copy))
    texts += [" ".join(body(20) + passage[:n] + body(20)) for n in (34, 35, 36, 60)]
    texts += [None, None, "", " \t\n", "one", "One", "two words", "a " * 300, " ".join(body(30_000)), "7 8 9", "!? ..."]
    rows = [(i, t, "en", f"s{i % 4}" if i % 5 else None, "x", "y") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[0], None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
