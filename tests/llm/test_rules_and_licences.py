"""Quality counts, licence phrases and the source mix against plain Python."""

import re
from collections import Counter, defaultdict

from linetally.llm.licences import PHRASES, scan_licences
from linetally.llm.mixing import mix_sources, mixed_documents, schedule_blocks, source_targets
from linetally.llm.quality import Rule, judge_quality
from tests.llm.texts import SCHEMA, documents, lowered, words


def counts(text):
    found = words(text)
    places = defaultdict(list)
    for i in range(len(found) - 7):
        places[tuple(found[i : i + 8])].append(i)
    covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_plain_python(spark):
    extra = [(50, "a b c\na b c\n \n \n#$ |x|", None, None, None, None), (51, "one two three four five six seven eight " * 3, None, None, None, None)]
    docs = documents(spark).unionByName(spark.createDataFrame(extra, SCHEMA))
    for r in judge_quality(docs, keep=["doc_id", "text"]).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(r.text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed and not r.failed_rules)


def test_rules_name_what_failed(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog " * 2 + "| | | |"), (2, "")], "doc_id long, text string")
    rules = [Rule("symbols", "n_symbols", "n_words", None, 0.2), Rule("stop words", "n_stop_words", "n_words", 0.9)]
    found = {r.doc_id: r.failed_rules for r in judge_quality(docs, rules=rules).collect()}
    assert found == {1: ["symbols", "stop words"], 2: []}


def test_licence_phrases_equal_plain_python(spark):
    # Made-up notices.
    texts = ["Released under the MIT License. mit-license; MIT\nlicense", "CC BY-NC 4.0, cc bye", "GNU General Public Licenses", "x gnu general public license y apache license"]
    docs = documents(spark).unionByName(spark.createDataFrame([(60 + i, t, *[None] * 4) for i, t in enumerate(texts)], SCHEMA))
    for r in scan_licences(docs, keep=["doc_id", "text"]).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(r.text))
        hits = [(i, label) for phrase, label in PHRASES.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in hits]
        labels = {label for _, label in hits}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(found), len(hits), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_licence_templates_add_exact_versions(spark):
    # Made-up notices.
    texts = ["Licensed under the Apache License, Version 2.0.", "This is licensed under CC BY-SA 4.0", "the apache tribe has no license"]
    found = scan_licences(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["apache,apache-2.0", "cc-by,cc-by-sa", ""]
    assert [r.score for r in found] == [1.0, 1.0, 0.0]


def test_other_words_of_a_text_leave_its_licence_labels(spark):
    # Made-up notices.
    notice = "Released under the BSD license"
    texts = [notice, f"{notice}, distributed as is.", f"{notice}. {'More text. ' * 50}Leaflets were distributed on these terms.", f"Terms of use. {notice}"]
    found = scan_licences(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert [r.labels for r in found] == ["bsd"] * 4


def test_licence_texts_without_a_name_are_found(spark):
    texts = {
        "mit": 'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the "Software"), to deal',
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "bsl-1.0": "Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software and accompanying documentation covered by",
        "zlib": "This software is provided 'as-is', without any express or implied\nwarranty. In no event will the authors be held liable for any damages\narising from the use of this software.",
        "": "Permission is hereby granted to enter the garden, free of charge.",
    }
    found = scan_licences(spark.createDataFrame(texts.items(), "doc_id string, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {label: label for label in texts}
    assert all(r.score == (1.0 if r.doc_id else 0.0) for r in found)


def test_altered_licence_texts_are_found_by_position(spark):
    # Made-up alterations: words replaced, added and left out, and the same words in another order.
    original = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    altered = "Permission is herewith granted, entirely free of charge, to any person obtaining a copy of this program and its documentation files"
    scattered = "Any person obtaining a copy of the map may leave. " + "Other words stand here now. " * 9 + "Permission to open associated documentation files is hereby granted, free of charge, with this software."
    conditions = "Redistribution in source and binary forms, with or without any modification, is permitted if the following conditions are met"
    texts = {"original": original, "altered": f"{'Some text. ' * 40}{altered} {scattered}", "scattered": scattered, "conditions": conditions}
    found = scan_licences(spark.createDataFrame(texts.items(), "doc_id string, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {"original": "mit", "altered": "mit", "scattered": "", "conditions": "bsd"}
    assert all(r.base_labels == "" for r in found) and all(0.7 <= r.score < 1 for r in found if r.doc_id in ("altered", "conditions"))


def test_mix_meets_the_targets(spark):
    docs = documents(spark).where("doc_id is null or doc_id <> 20")
    rows = mix_sources(docs).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((r.doc_id, len(words(r.text))) for r in docs.collect())
    assert rows and all(0 <= r.taken <= 3 * r.size for r in rows)
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append(r)
    names = sorted((s for s in sources if s is not None)) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    sizes = {s: sum(r.size for r in sources[s]) for s in names}
    full = {}
    while True:
        rest = (sum(sizes.values()) - sum(full.values())) / sum(w for s, w in weights.items() if s not in full)
        over = {s: 3 * sizes[s] for s in names if s not in full and rest * weights[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for s in names:
        target = full.get(s, rest * weights[s])
        assert abs(sources[s][0].target - target) < 1e-6 and abs(sum(r.taken for r in sources[s]) - target) <= 0.5
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))


def test_any_stretch_of_the_schedule_follows_the_weights(spark):
    sizes = spark.createDataFrame([("a", 10**9), ("b", 10**9), ("c", 10**9)], "source string, source_size long")
    order = [r.source for r in schedule_blocks(source_targets(sizes), slots=8192).orderBy("slot").collect()]
    for start in range(0, 8000, 500):
        share = Counter(order[start : start + 400])
        assert abs(share["a"] - 250) < 8 and abs(share["b"] - 100) < 8 and abs(share["c"] - 50) < 8


def test_mixed_documents_keep_their_columns_and_empty_tables_pass(spark):
    docs = documents(spark)
    assert mixed_documents(docs).columns == docs.columns
    none = spark.createDataFrame([], SCHEMA)
    assert mixed_documents(none).count() == judge_quality(none).count() == scan_licences(none).count() == 0
