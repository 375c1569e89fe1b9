"""Licence notices found through a positional index of rare licence words.

Notices and passages of licence texts are indexed by word and position. Each text looks up those of its
words in a template that are rarest over all texts, shifts the places where it has them by their
position in the template, and keeps the beginnings on which several of them agree. There the key
phrases must stand and most other words too. Words may be replaced, added or left out, which a search
for a phrase would miss; the same words scattered over a text don't count.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.batches import quoted

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A text that holds one of these phrases carries the label, whatever else it says.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


class Template(NamedTuple):
    """A licence notice or a passage of a licence text.

    Its key phrases must stand at their place; of its other words, a share of ``least`` must be there.
    """

    label: str
    keys: tuple[str, ...]
    text: str
    least: float = 0.0


TEMPLATES = (
    # Notices, in the words that usually surround the licence's name.
    Template("gpl-3.0", ("general public license version 3",), "licensed under the gnu general public license version 3"),
    Template("lgpl", ("lesser general public license",), "licensed under the gnu lesser general public license"),
    Template("agpl", ("affero general public license",), "licensed under the gnu affero general public license"),
    Template("apache-2.0", ("apache license version 2 0",), "licensed under the apache license version 2 0"),
    Template("mit", ("mit license",), "released under the mit license"),
    Template("bsd", ("bsd license",), "distributed under the terms of the bsd license"),
    Template("mpl-2.0", ("mozilla public license",), "subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-nc", ("cc by nc",), "licensed under cc by nc 4 0"),
    Template("cc-by-sa", ("cc by sa",), "licensed under cc by sa 4 0"),
    # Passages of the licence texts, which don't name the licence.
    Template("mit", ("any person obtaining a copy",), "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", 0.7),
    Template("mit", ("substantial portions",), "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", 0.7),
    Template("mit", ("and noninfringement",), "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement", 0.7),
    Template("bsd", ("source and binary forms",), "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", 0.7),
    Template("bsd", ("redistributions of source code",), "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer", 0.7),
    Template("bsd", ("endorse or promote products",), "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", 0.7),
    Template("isc", ("with or without fee",), "distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice", 0.7),
    Template("isc", ("the author disclaims all warranties",), "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness", 0.7),
    Template("bsl-1.0", ("person or organization obtaining",), "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation", 0.7),
    Template("zlib", ("will the authors be held liable",), "without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software", 0.7),
    Template("zlib", ("plainly marked as such",), "altered source versions must be plainly marked as such and must not be misrepresented as being the original software", 0.7),
    Template("apache-2.0", ("except in compliance with the license",), "you may not use this file except in compliance with the license you may obtain a copy of the license at", 0.7),
)
RARE_WORDS = 12  # of each template, looked up in a text
AGREEING_WORDS = 3  # of these must put the template at the same place
SLACK = 4  # words that may have been added or left out before a word


def _stands(words: Column, at: Column, phrase: Sequence[str]) -> Column:
    return F.coalesce(reduce(Column.__and__, [F.get(words, (at + k).cast("int")) == w for k, w in enumerate(phrase)]), F.lit(False))


def _holds(known: Column, phrase: str) -> Column:
    return reduce(Column.__and__, [F.array_contains(known, w) for w in dict.fromkeys(phrase.split())])


def _places(words: Column, known: Column, phrase: str) -> Column:
    """Where all words of ``phrase`` stand consecutively."""
    parts = phrase.split()
    at = F.transform(words, lambda w, i: F.when((w == parts[0]) & _stands(words, i, parts), i))
    return F.when(_holds(known, phrase), F.array_compact(at)).otherwise(F.array().cast("array<int>"))


def _words_of(phrases: Iterable[str]) -> list[str]:
    return sorted({w for phrase in phrases for w in phrase.split()})


def word_rarity(texts: DataFrame) -> list[str]:
    """All licence words from rare to frequent, by the number of texts that hold them.

    ``texts`` has the array column ``_words``.
    """
    every = _words_of(t.text for t in TEMPLATES)
    held = texts.select(F.explode(F.array_intersect(F.lit(every), "_words")).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(every, key=lambda w: (counts.get(w, 0), w))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _near(words: Column, at: Column, size: int | Column = 1) -> Column:
    """The words around a place, with ``SLACK`` more on both sides."""
    return F.slice(words, F.greatest(at + 1 - SLACK, F.lit(1)), size + F.lit(2 * SLACK))


def template_index(rarity: Sequence[str]) -> Column:
    """All templates as one constant: their words from rare to frequent, and every word with its position."""
    entries = []
    for template in TEMPLATES:
        parts = template.text.split()
        keys = [key.split() for key in template.keys]
        starts = [next(i for i in range(len(parts)) if parts[i : i + len(key)] == key) for key in keys]
        entries.append(
            {
                "ranked": [w for w in rarity if w in parts],
                "index": [{"word": w, "at": i} for i, w in enumerate(parts)],
                "keys": [{"words": key, "at": at} for key, at in zip(keys, starts)],
                "agreeing": min(AGREEING_WORDS, len(_words_of(template.keys))),
                "least": template.least,
            }
        )
    schema = "array<struct<ranked: array<string>, index: array<struct<word: string, at: int>>, keys: array<struct<words: array<string>, at: int>>, agreeing: int, least: double>>"
    return F.from_json(F.lit(json.dumps(entries)), schema)


def _template_score(words: Column, known: Column, template: Column) -> Column:
    """The best share of the template's words that stand together around its key phrases, else 0.

    The text's own rarest words among the template's propose where it would begin; a start counts if
    several of these words agree on it.
    """
    index, ranked = template["index"], template["ranked"]

    def has_key(start: Column, key: Column) -> Column:
        at = lambda d: F.greatest(start + key["at"] + d + 1, F.lit(1))
        return F.exists(F.sequence(F.lit(-SLACK), F.lit(SLACK)), lambda d: F.slice(words, at(d), F.size(key["words"])) == key["words"])

    def agree(start: Column, rare: Column) -> Column:
        in_place = lambda w: F.exists(index, lambda p: (p["word"] == w) & F.array_contains(_near(words, start + p["at"]), w))
        return F.size(F.filter(rare, in_place)) >= template["agreeing"]

    def best(rare: Column) -> Column:
        found = F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(rare, w), F.struct(w.alias("word"), i.alias("at")))), lambda h: h.isNotNull())
        starts = F.transform(found, lambda h: F.transform(F.filter(index, lambda p: p["word"] == h["word"]), lambda p: h["at"] - p["at"]))
        fit = F.filter(F.array_distinct(F.flatten(starts)), lambda s: F.forall(template["keys"], lambda k: has_key(s, k)) & agree(s, rare))
        shares = F.transform(fit, lambda s: F.size(F.array_intersect(ranked, _near(words, s, F.size(index)))) / F.size(ranked))
        return F.coalesce(F.array_max(F.filter(shares, lambda x: x >= template["least"])), F.lit(0.0))

    possible = F.forall(template["keys"], lambda k: F.forall(k["words"], lambda w: F.array_contains(known, w)))
    return F.when(possible, _with(F.slice(F.array_intersect(ranked, words), 1, RARE_WORDS), best)).otherwise(0.0)


def scan_licences(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add what each text says about its licence to the columns ``keep``.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, smallest and largest start
    of the known phrases (NULL without one); ``base_labels`` and ``labels``: labels of the phrases,
    and with those of the templates, sorted and comma-joined; ``score``: the largest share of a
    template's words found in place. A NULL text has no words and no labels.
    """
    lower = F.translate(F.coalesce(F.col(quoted(text)), F.lit("")), CAPITALS, CAPITALS.lower())
    split = docs.select(*[F.col(quoted(c)) for c in keep], F.array_remove(F.split(lower, BETWEEN_WORDS), "").alias("_words"))
    rarity = word_rarity(split)
    # Most texts lack a word of every key phrase and are not looked at further.
    keys = _words_of([*PHRASES, *(key for t in TEMPLATES for key in t.keys)])
    split = split.withColumn("_known", F.array_intersect(F.lit(keys), "_words"))
    words, known = F.col("_words"), F.col("_known")
    found = split.select(
        *[F.col(quoted(c)) for c in keep],
        F.size(words).cast("long").alias("n_words"),
        F.array(*[_places(words, known, phrase) for phrase in PHRASES]).alias("_places"),
        F.transform(template_index(rarity), lambda t: _template_score(words, known, t)).alias("_scores"),
    )
    every = F.flatten("_places")
    base = [F.when(F.size(F.col("_places")[i]) > 0, label) for i, label in enumerate(PHRASES.values())]
    own = [F.when(F.col("_scores")[i] > 0, t.label) for i, t in enumerate(TEMPLATES)]
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")
    return found.select(
        *[F.col(quoted(c)) for c in keep],
        "n_words",
        F.size(every).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"),
        F.array_max(every).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(base + own).alias("labels"),
        F.array_max("_scores").alias("score"),
    )
