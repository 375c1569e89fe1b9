"""Language, toxicity and benchmark search on small made-up texts."""

import random

import numpy as np

from linetally.llm.contamination import drop_contaminated, find_contamination
from linetally.llm.language import codewords, drop_unknown_languages, identify_language, train_language_model
from linetally.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.texts import SCHEMA, documents

# Made-up vocabularies.
LANGUAGES = {"aa": "zorba kinto mavel tusko", "bb": "phlei schuu wrangh etcht", "cc": "oua eio uiae aouo", "dd": "strk vlkn prst mrzk"}


def sentences(seed, count):
    draw = random.Random(seed)
    rows = [(i, name, " ".join(draw.choices(LANGUAGES[name].split(), k=draw.randint(3, 40)))) for i in range(count) for name in [draw.choice([*LANGUAGES])]]
    return rows


def test_held_out_languages_are_found(spark):
    schema = "doc_id long, lang string, text string"
    model = train_language_model(spark.createDataFrame(sentences(1, 200), schema))
    found = identify_language(spark.createDataFrame(sentences(2, 200), schema), model, keep=["lang"]).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_never_learned_are_dropped(spark):
    draw = random.Random(4)
    schema = "doc_id long, lang string, text string"
    model = train_language_model(spark.createDataFrame(sentences(1, 400), schema))
    # Made-up gibberish beside two real sentences in languages that the model doesn't know.
    foreign = [
        " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)),
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
    ]
    known = sentences(2, 200)
    docs = spark.createDataFrame([*known, *((1000 + i, None, text) for i, text in enumerate(foreign))], schema)
    assert sorted(r.doc_id for r in drop_unknown_languages(docs, model).collect()) == [i for i, *_ in known]
    assert {r.doc_id for r in identify_language(docs, model).where("ambiguous").collect()} == {1000, 1001, 1002}


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark)
    model = train_language_model(docs)
    found = identify_language(docs, model, keep=["doc_id", "text", "score"]).collect()
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) for r in found)
    kept = drop_unknown_languages(docs, model)
    assert kept.columns == docs.columns and kept.where("text is null or text = '7 8 9'").count() == 0
    none = train_language_model(docs.limit(0))
    assert {r.lang_pred for r in identify_language(docs, none).collect()} == {"und"}


def test_codewords_differ_in_several_bits():
    for n in (2, 4, 7, 30, 90):
        codes = codewords(n)
        apart = (codes[:, None] != codes[None]).sum(axis=2)[~np.eye(n, dtype=bool)]
        assert apart.min() >= (2 ** (n - 2) if n <= 7 else 20)


def test_held_out_toxicity(spark):
    draw = random.Random(3)
    plain, bad = [f"p{i}" for i in range(300)], ["vile", "rotten", "filthy"]

    def rows(count):
        for i in range(count):
            toxic = int(draw.random() < 0.3)
            yield i, " ".join(draw.choices(plain, k=60) + draw.choices(bad, k=2 * toxic)), toxic

    schema = "doc_id long, text string, toxic int"
    model = train_toxicity_model(spark.createDataFrame(rows(600), schema), shard_rows=300)
    found = score_toxicity(spark.createDataFrame(rows(300), schema), model, keep=["toxic"]).collect()
    assert np.mean([r.toxic == r.predicted for r in found]) > 0.95
    assert len(model.features) < 2_000
    odd = score_toxicity(documents(spark), model, keep=["doc_id", "score"])
    assert odd.count() == documents(spark).count() and odd.where("score is null or score < 0 or score > 1").count() == 0


def test_toxicity_without_labels_is_even(spark):
    model = train_toxicity_model(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert {r.score for r in score_toxicity(documents(spark), model).collect()} == {0.5}


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    draw = random.Random(5)
    item = [f"q{i}" for i in range(40)]
    noise = lambda n: [f"n{draw.randrange(5000)}" for _ in range(n)]
    changed = [w if i % 5 else "other" for i, w in enumerate(item)]
    cases = {1: item, 2: [w.upper() + "," for w in item], 3: changed, 4: item[10:23], 5: item[10:19], 6: item[::2], 7: ["short", "item", "of", "five", "words"]}
    rows = [(k, " ".join(noise(50) + x + noise(50))) for k, x in cases.items()] + [(8, None), (9, ""), (10, " ".join(noise(20_000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([("a", " ".join(item)), ("b", "short item of five words"), ("c", "n1"), ("d", None), ("e", "")], "item_id string, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in find_contamination(docs, benchmark).collect()}
    assert found.keys() == {(1, "a"), (2, "a"), (3, "a"), (4, "a"), (7, "b")}
    assert found[1, "a"] == (50, 40, 40) and found[4, "a"] == (50, 13, 13) and found[3, "a"][2] >= 30
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [5, 6, 8, 9, 10]


def test_empty_tables(spark):
    docs, none = documents(spark), spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, benchmark).count() == 0
    assert drop_contaminated(docs, benchmark).count() == docs.count()
    assert identify_language(none, train_language_model(docs)).count() == 0
