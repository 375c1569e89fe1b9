"""Quality rules as a threshold table, compiled into one projection of built-in expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.batches import quoted

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
RUN = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in that is it for was with as on be are this by from or an at not "
    "der die das und ist von zu den mit sich des auf für im ein eine nicht dem "
    "le la les de des et un une du en que qui dans est pour par sur au avec "
    "el los las y que se del por con una para es lo su al"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes while ``part / whole`` lies within the bounds; a bound of None is open."""

    name: str
    part: str
    whole: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("mean word length", "word_chars", "n_words", 2.0, 20.0),
    Rule("symbols per word", "n_symbols", "n_words", None, 0.3),
    Rule("share of stop words", "n_stop_words", "n_words", 0.02, None),
    Rule("share of repeated lines", "n_dup_lines", "n_lines", None, 0.5),
)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """The number of words inside a run of eight words that the array holds twice or more.

    Runs are compared by hashes built by doubling: pairs of words, then of pairs, then of fours.
    """

    def covered(windows: Column) -> Column:
        def starts(ranked: Column) -> Column:
            hash_at = lambda k: F.get(ranked, k)["hash"]
            again = lambda x, k: F.coalesce((hash_at(k - 1) == x["hash"]) | (hash_at(k + 1) == x["hash"]), hash_at(k - 1) == x["hash"], hash_at(k + 1) == x["hash"], F.lit(False))
            return F.sort_array(F.transform(F.filter(ranked, again), lambda x: x["at"]))

        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        reach = lambda s: F.transform(s, lambda at, k: F.least(F.lit(RUN), F.coalesce(F.get(s, k + 1) - at, F.lit(RUN))))
        total = F.aggregate(bound(bound(ranked, starts), reach), F.lit(0), lambda a, b: a + b)
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), total).otherwise(0)

    def doubled(runs: Column, size: int) -> Column:
        pairs = lambda r: F.transform(F.slice(r, 1, F.size(r) - size), lambda x, i: F.xxhash64(x, F.get(r, i + size)))
        return bound(runs, pairs)

    windows = doubled(doubled(doubled(words, 1), 2), 4)
    return F.when(F.size(words) > RUN, bound(windows, covered)).otherwise(0).cast("long")


def measures(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the counts that rules are made of; a NULL text counts as empty."""
    body = F.coalesce(F.col(quoted(text)), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    stop_word = lambda w: w.isin([*STOP_WORDS, *map(str.capitalize, STOP_WORDS)])
    without = lambda chars: F.length(F.translate(body, chars, "")).cast("long")
    split = docs.select(
        *[F.col(quoted(c)) for c in keep],
        without(WHITE_SPACE).alias("word_chars"),
        (F.length(body) - without(SYMBOLS)).alias("n_symbols"),
        F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("_words"),
        lines.alias("_lines"),
    )
    return split.select(
        *[F.col(quoted(c)) for c in keep],
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.size(F.filter("_words", stop_word)).cast("long").alias("n_stop_words"),
    )


def judge_quality(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the counts, ``base_failed``, ``failed_rules`` and ``kept`` to the columns ``keep``.

    ``base_failed`` marks texts of fewer than 20 words and texts of which over 30% of the words
    stand in repeated runs. A text is kept if it passes that and every rule. Texts without words
    fail the base check and no rule.
    """

    def fails(rule: Rule) -> Column:
        value = F.try_divide(F.col(rule.part), F.col(rule.whole))
        checks = [value < rule.least] * (rule.least is not None) + [value > rule.most] * (rule.most is not None)
        return F.coalesce(reduce(Column.__or__, checks, F.lit(False)), F.lit(False))

    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    failed = F.array_compact(F.array(*[F.when(fails(rule), F.lit(rule.name)) for rule in rules])) if rules else F.array().cast("array<string>")
    judged = measures(docs, text, keep).withColumns({"base_failed": base, "failed_rules": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
