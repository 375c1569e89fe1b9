"""Record operators on a few small records and on edge cases."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linetally.operators import (
    Layout,
    LayoutError,
    count_by,
    count_by_label,
    drop_matching,
    first_per_key,
    keep_matching,
    list_by,
    parse_records,
    tokenize,
    with_key_label,
    word_count,
)
from linetally.operators.first import random_per_key
from linetally.sinks import pair_line
from linetally.sources import from_lines

# Made-up library loans. The third and fifth repeat a genre and state elsewhere; the fourth and
# sixth meet only one condition of LENT_CRIME.
LOANS = [
    "main,s1,crime,out",
    "main,s1,poetry,in",
    "north,s2,crime,out",
    "main,s2,crime,in",
    "north,s1,crime,out",
    "main,s1,atlas,out",
]
LOAN = Layout("loan", ("branch", "shelf", "genre", "state"))
LENT_CRIME = {"genre": "crime", "state": "out"}
PLACE = ["branch", "shelf"]


@pytest.fixture(scope="module")
def loans(spark):
    return parse_records(from_lines(spark, LOANS), LOAN)


def seqs(df):
    return sorted(r["seq"] for r in df.select("seq").collect())


def test_from_lines_keeps_order(spark):
    rows = from_lines(spark, LOANS).orderBy("seq").collect()
    assert [(r["seq"], r["value"]) for r in rows] == list(enumerate(LOANS))


def test_keep_and_drop(loans):
    assert seqs(keep_matching(loans, LENT_CRIME)) == [0, 2, 4]
    assert seqs(drop_matching(loans, LENT_CRIME)) == [1, 3, 5]


def test_no_conditions(loans):
    assert loans.count() == keep_matching(loans, {}).count() == 6
    assert drop_matching(loans, {}).count() == 0


def test_repeated_rows_are_kept(loans):
    assert keep_matching(loans.unionByName(loans), LENT_CRIME).count() == 6


def test_count_by_two_fields(loans):
    got = {(r["branch"], r["shelf"]): r["n"] for r in count_by(loans, PLACE).collect()}
    assert got == {("main", "s1"): 3, ("main", "s2"): 1, ("north", "s1"): 1, ("north", "s2"): 1}


def test_count_without_fields(loans):
    assert [r["n"] for r in count_by(loans, []).collect()] == [6]
    assert count_by(loans.limit(0), []).count() == 0


def test_label_ends_with_space(loans):
    row = with_key_label(loans, PLACE).filter(F.col("seq") == 2).head()
    assert row["key_label"] == "branch:north shelf:s2 "


def test_first_per_key(loans):
    assert seqs(first_per_key(loans, PLACE, ["seq"])) == [0, 2, 3, 4]
    assert seqs(first_per_key(loans, ["genre"], ["seq"])) == [0, 1, 5]
    assert seqs(first_per_key(loans, [], ["seq"])) == [0]


def test_first_per_key_is_idempotent(loans):
    once = first_per_key(loans, PLACE, ["seq"])
    assert sorted(once.collect()) == sorted(first_per_key(once, PLACE, ["seq"]).collect())


def test_null_fields_match_only_null(spark):
    df = spark.createDataFrame([(0, "crime", "out"), (1, None, "out"), (2, None, "in")], "seq long, genre string, state string")
    assert seqs(keep_matching(df, LENT_CRIME)) == [0]
    assert seqs(drop_matching(df, LENT_CRIME)) == [1, 2]
    assert seqs(keep_matching(df, {"genre": None})) == [1, 2]


def test_colliding_labels_merge_only_in_label_count(spark):
    df = spark.createDataFrame([("x D:y", "z"), ("x", "y D:z")], "B string, D string")
    assert count_by(df, ["B", "D"]).count() == 2
    assert [r["n"] for r in count_by_label(df, ["B", "D"]).collect()] == [2]


def test_null_label_is_written_null(spark):
    df = spark.createDataFrame([(None, "d")], "B string, D string")
    assert with_key_label(df, ["B", "D"]).head()["key_label"] == "B:null D:d "


def test_unknown_field_fails_before_a_job(spark):
    lines = from_lines(spark, LOANS)
    with pytest.raises(LayoutError):
        parse_records(lines, LOAN, fields=["Z"])
    with pytest.raises(ValueError):
        keep_matching(parse_records(lines, LOAN), {"Z": "z"})


def test_repeated_layout_name_is_an_error(spark):
    with pytest.raises(LayoutError):
        Layout("twice", ("a", "A")).position("a")


def test_names_resolve_ignoring_case():
    assert Layout("caps", ("Region", "SITE")).position("site") == 1


EDGE = [
    ("a,,c", "a", "", "c"),
    (",b,c", "", "b", "c"),
    ("a,b,c,d", "a", "b", "c"),
    ('"x,y",z', '"x', 'y"', "z"),
    ("a,b", "a", "b", None),
    ("a,b,", "a", "b", None),
    (",,", None, None, None),
    ("", "", None, None),
    (None, None, None, None),
]


def test_parse_edge_cases(spark):
    abc = Layout("abc", ("A", "B", "C"))
    df = spark.createDataFrame([(i, e[0]) for i, e in enumerate(EDGE)], "seq long, value string")
    got = {r["seq"]: (r["A"], r["B"], r["C"]) for r in parse_records(df, abc).collect()}
    for i, e in enumerate(EDGE):
        assert got[i] == e[1:], e


def test_strict_parse_fails_on_short_lines(spark):
    abc = Layout("abc", ("A", "B", "C"))
    complete = spark.createDataFrame([("a,,c",), ("a,b,c,d",)], "value string")
    assert parse_records(complete, abc, strict=True).count() == 2
    short = spark.createDataFrame([("a,b,c",), ("a,b,",)], "value string")
    with pytest.raises(PySparkException, match="lacks field 'C'"):
        parse_records(short, abc, strict=True).collect()
    with pytest.raises(PySparkException, match="lacks field 'C'"):
        parse_records(short, abc, strict=True).count()
    with pytest.raises(PySparkException, match="lacks field 'C'"):
        parse_records(short, abc, strict=True).select("A").collect()


def test_typed_columns_compare_as_text(spark):
    df = spark.createDataFrame([(1, "01"), (2, "1")], "k int, s string")
    assert keep_matching(df, {"k": "1"}).count() == 1
    assert [r["k"] for r in keep_matching(df, {"s": "1"}).collect()] == [2]


def test_condition_names_resolve_ignoring_case(spark):
    df = spark.createDataFrame([("c3", "g7"), ("c3", "g1")], "C string, `G.x` string")
    assert keep_matching(df, {"c": "c3", "g.X": "g7"}).count() == 1


def test_word_count_of_lines_without_spaces(spark):
    lines = from_lines(spark, LOANS)
    tokens = tokenize(lines, "value", keep=["seq"])
    counts = word_count(tokens)
    assert sorted((r["word"], r["n"]) for r in counts.collect()) == sorted((line, 1) for line in LOANS)
    gathered = list_by(tokens.withColumn("all", F.lit(1)), "word", ["seq", "pos"], ["all"]).head()["items"]
    assert gathered == LOANS
    pair = counts.filter(F.col("word") == LOANS[0]).select(pair_line("word", "n").alias("p")).head()["p"]
    assert pair == "(main,s1,crime,out,1)"


def test_field_names_with_dots(spark):
    dotted = Layout("dotted", ("region", "site.code", "kind"))
    parsed = parse_records(from_lines(spark, ["n,s1,pump", "n,s1,fan", "s,s2,pump"]), dotted)
    assert keep_matching(parsed, {"site.code": "s1"}).count() == 2
    assert sorted((r["site.code"], r["n"]) for r in count_by(parsed, ["site.code"]).collect()) == [("s1", 2), ("s2", 1)]
    assert with_key_label(parsed, ["site.code"]).filter(F.col("seq") == 0).head()["key_label"] == "site.code:s1 "
    firsts = first_per_key(parsed, ["site.code"], ["seq"], ["kind"]).collect()
    assert sorted((r["site.code"], r["seq"], r["kind"]) for r in firsts) == [("s1", 0, "pump"), ("s2", 2, "pump")]


def test_random_pick_depends_on_seed_and_rows_only(spark):
    rows = [(k, i) for k in range(300) for i in range(4)] + [(k, 0) for k in range(300) for _ in range(4)]
    df = spark.createDataFrame(rows, "k long, i long")
    picks = sorted(random_per_key(df.repartition(2), ["k"], 7).collect())
    assert picks == sorted(random_per_key(df.repartition(5), ["k"], 7).collect())
    assert picks != sorted(random_per_key(df, ["k"], 8).collect())
    # Five of a key's eight rows are the same one.
    assert 150 < sum(r["i"] == 0 for r in picks) < 225
