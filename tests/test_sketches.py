"""Approximate answers checked against exact counts of the same data."""

from collections import Counter

from pyspark.sql import functions as F

from linetally.operators.sketches import count_min_estimates, heavy_hitters
from linetally.plans import sketch_jobs, text_jobs
from linetally.plans.record_jobs import parsed_lines


def test_heavy_hitters_bounds(spark):
    # Made-up skewed word column: one very frequent word, a few mid ones, a long tail.
    words = ["hot"] * 3000 + [f"mid{i}" for i in range(8) for _ in range(150)] + [f"w{i}" for i in range(6000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    exact, total = Counter(words), len(words)
    got = {r["word"]: r["est_n"] for r in heavy_hitters(df, "word", support=0.01, error=0.001).collect()}
    for w, n in exact.items():
        if n >= 0.01 * total:
            assert w in got
        if n < 0.005 * total:
            assert w not in got
    for w, est in got.items():
        assert exact[w] - 0.001 * total <= est <= exact[w] + 0.001 * total


def test_count_min_never_undercounts(spark):
    keys = [f"s{i % 300}" for i in range(20000)] + ["hot"] * 7000
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k string")
    exact, total = Counter(keys), len(keys)
    got = {r["k"]: r["est_n"] for r in count_min_estimates(df, "k").collect()}
    assert set(got) == set(exact)
    close = sum(1 for k, n in exact.items() if n <= got[k] <= n + 0.001 * total)
    assert all(got[k] >= n for k, n in exact.items())
    assert close >= 0.99 * len(exact)


def test_distinct_and_quantiles_on_record_lines(spark, sf001):
    sites = parsed_lines(spark, sf001, ["site"]).select("site").filter(F.col("site").isNotNull())
    exact = sites.distinct().count()
    est = sketch_jobs.approx_distinct_sites(spark, sf001).head()["approx_distinct"]
    assert abs(est - exact) <= 0.05 * exact
    lengths = sorted(
        r[0] for r in parsed_lines(spark, sf001, []).select(F.char_length("value")).filter(F.col("value").isNotNull()).collect()
    )
    m = len(lengths)
    for row in sketch_jobs.approx_line_length_quantiles(spark, sf001).collect():
        at_most = sum(1 for x in lengths if x <= row["len_at"])
        below = sum(1 for x in lengths if x < row["len_at"])
        assert at_most >= (row["q"] - 0.01) * m and below <= (row["q"] + 0.01) * m


def test_distinct_words_per_doc(spark, sf001):
    tokens = text_jobs._tokens_with_empty_docs(spark, sf001)
    exact = {r["doc_name"]: r["n"] for r in tokens.groupBy("doc_name").agg(F.countDistinct("word").alias("n")).collect()}
    for r in text_jobs.approx_distinct_words_per_doc(spark, sf001).collect():
        assert abs(r["approx_distinct"] - exact[r["doc_name"]]) <= 0.05 * max(exact[r["doc_name"]], 1)


def test_heavy_words_on_text_lines(spark, sf001):
    counts = {r["word"]: r["n"] for r in text_jobs.text_word_counts(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r["word"]: r["est_n"] for r in text_jobs.approx_heavy_words(spark, sf001).collect()}
    assert {w for w, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[w] >= 0.005 * total and abs(counts[w] - e) <= 0.001 * total for w, e in got.items())


def test_site_count_estimates_on_record_lines(spark, sf001):
    sites = parsed_lines(spark, sf001, ["site"]).select("site").filter(F.col("site").isNotNull())
    exact = {r["site"]: r["n"] for r in sites.groupBy("site").count().withColumnRenamed("count", "n").collect()}
    total = sum(exact.values())
    got = {r["site"]: r["est_n"] for r in sketch_jobs.approx_site_count_estimates(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(got[s] >= n for s, n in exact.items())
    assert sum(1 for s, n in exact.items() if got[s] <= n + 0.001 * total) >= 0.99 * len(exact)


def test_text_line_length_profile_against_exact_counts(spark, sf001):
    lines = text_jobs.text_lines(spark, sf001).collect()
    per_doc = {}
    for r in lines:
        text = r["text"]
        if text is None:
            words = 0
        else:
            pieces = text.split(" ")
            while pieces and pieces[-1] == "":
                pieces.pop()
            words = 1 if text == "" else len(pieces)
        per_doc.setdefault(r["doc_name"], []).append(words)
    got = {r["doc_name"]: r for r in text_jobs.text_line_length_profile(spark, sf001).collect()}
    assert set(got) == set(per_doc)
    for doc, counts in per_doc.items():
        row, m = got[doc], len(counts)
        assert (row["n_lines"], row["n_words"], row["max_words"]) == (m, sum(counts), max(counts))
        for q, value in ((0.5, row["p50_words"]), (0.9, row["p90_words"])):
            assert value in counts
            assert sum(1 for c in counts if c <= value) >= (q - 0.01) * m
            assert sum(1 for c in counts if c < value) <= (q + 0.01) * m
