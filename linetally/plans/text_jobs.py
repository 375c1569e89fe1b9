"""Word jobs over the lines of text files (``text_lines``).

Words are the pieces between single spaces, trailing empty pieces dropped:
an empty line gives one empty word, a line of spaces or a NULL line none.
Case, punctuation, tabs, carriage returns and accents stay in the words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.split import split_words
from linetally.operators.counts import count_by, count_map_by, list_by
from linetally.operators.ranking import number_rows
from linetally.operators.sketches import heavy_hitters
from linetally.operators.text import tokenize, top_by_count, word_count
from linetally.plans.common import computed_once, output_folder, text_lines
from linetally.sinks.text import count_line, pair_line, write_lines, write_pairs


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of every text line: doc_name, line_no, pos, word."""
    return tokenize(text_lines(spark, data_dir), "text", keep=["doc_name", "line_no"])


def text_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word of the text lines."""
    return word_count(text_tokens(spark, data_dir))


def _tokens_with_empty_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per file, with a NULL word row for lines without words, so files without words stay."""
    lines = text_lines(spark, data_dir)
    return lines.select("doc_name", F.explode_outer(split_words("text")).alias("word"))


def tokenize_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word with its file, line and 0-based position."""
    return text_tokens(spark, data_dir)


def word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every word; save the words, and the counts as ``(word,n)`` lines.

    Writes ``<out>/words`` (every word occurrence, one per line) and
    ``<out>/pairs`` (one pair per distinct word); an existing folder is refused.
    """
    out = output_folder(spark, out_dir, "word_count_job")
    tokens = computed_once(text_tokens(spark, data_dir).select("word"))
    write_lines(tokens, f"{out}/words", "word")
    counts = computed_once(word_count(tokens))
    write_pairs(counts, f"{out}/pairs")
    return counts


def top_words_text(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    return top_by_count(text_word_counts(spark, data_dir), ["word"], k)


def word_counts_sorted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every word ranked by count, most frequent first, saved as ``(word,n)`` lines in rank order."""
    counts = text_word_counts(spark, data_dir)
    ranked = computed_once(number_rows(counts, [F.col("n").desc(), F.col("word").asc()], out="rank_no", start=1))
    write_lines(ranked.orderBy("rank_no"), output_folder(spark, out_dir, "word_counts_sorted"), pair_line("word", "n"))
    return ranked.select("rank_no", "word", "n")


def word_list_per_doc_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file's words in line order, then position; a repeated line repeats its words.

    Lines are gathered per file with their words already split, then sorted
    by line number: a repeated row sorts next to its copy, so its words come
    right after the copy's.
    """
    lines = text_lines(spark, data_dir).select(
        "doc_name", "line_no", F.coalesce(split_words("text"), F.array().cast("array<string>")).alias("words")
    )
    return list_by(lines, "words", ["line_no"], ["doc_name"]).select("doc_name", F.flatten("items").alias("words"))


def word_count_map_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, a map from each of its words to its count; files without words get an empty map."""
    return count_map_by(_tokens_with_empty_docs(spark, data_dir), "word", ["doc_name"])


def word_pairs_written(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the word counts as ``(word,n)`` lines in a new folder."""
    counts = computed_once(text_word_counts(spark, data_dir))
    write_pairs(counts, output_folder(spark, out_dir, "word_pairs_written"))
    return counts.select(pair_line("word", "n").alias("line"))


def word_count_lines_written(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the word counts as tagged ``count: word : n`` lines in a new folder."""
    lines = computed_once(text_word_counts(spark, data_dir).select(count_line("word", "n", prefix="count: ").alias("line")))
    write_lines(lines, output_folder(spark, out_dir, "word_count_lines_written"), "line")
    return lines


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the number of files holding it and its total occurrences."""
    tokens = text_tokens(spark, data_dir)
    per_doc = tokens.groupBy("word", "doc_name").agg(F.count(F.lit(1)).alias("_n"))
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("_n").alias("n"))


def inverted_index_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the sorted list of distinct files holding it."""
    pairs = text_tokens(spark, data_dir).select("word", "doc_name").distinct()
    return pairs.groupBy("word").agg(F.sort_array(F.collect_list("doc_name")).alias("docs"))


def approx_distinct_words_per_doc(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words per file (HyperLogLog++), 0 for files without words."""
    tokens = _tokens_with_empty_docs(spark, data_dir)
    return tokens.groupBy("doc_name").agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_distinct"))


def approx_heavy_words(spark: SparkSession, data_dir: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all word occurrences, from bounded per-task summaries."""
    return heavy_hitters(text_tokens(spark, data_dir).select("word"), "word", support, error)


def text_line_length_profile(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per text file: lines, words, median and 90th percentile of words per line, and the longest line.

    Spots files with lines of thousands of words. Words per line follow the
    single-space rule (a NULL line has none). The percentiles come from
    mergeable quantile summaries, built per partition before the shuffle,
    with rank error 1 / ``accuracy``.
    """
    per_line = text_lines(spark, data_dir).select("doc_name", F.coalesce(F.size(split_words("text")), F.lit(0)).alias("words"))
    profile = per_line.groupBy("doc_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("words").alias("n_words"),
        F.percentile_approx("words", [0.5, 0.9], accuracy).alias("_q"),
        F.max("words").alias("max_words"),
    )
    return profile.select("doc_name", "n_lines", "n_words", F.col("_q")[0].alias("p50_words"), F.col("_q")[1].alias("p90_words"), "max_words")


def adjacent_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every pair of neighbouring words in a line, to find recurring phrases.

    Empty words are left out first, so doubled spaces do not part neighbours.
    """
    words = text_lines(spark, data_dir).select(F.filter(split_words("text"), lambda w: w != "").alias("w")).where(F.size("w") > 1)
    pairs = F.arrays_zip(
        F.slice("w", 1, F.size("w") - 1).alias("first_word"),
        F.slice("w", 2, F.size("w") - 1).alias("second_word"),
    )
    return count_by(words.select(F.inline(pairs).alias("first_word", "second_word")), ["first_word", "second_word"])


def word_weights_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of every file with its TF-IDF weight, ``n * ln(files / files with the word)``.

    Words are counted per file first; the files of a word are then counted on those rows.
    """
    lines = text_lines(spark, data_dir)
    n_files = lines.select("doc_name").distinct().count()
    per_file = count_by(lines.select("doc_name", F.explode(split_words("text")).alias("word")), ["doc_name", "word"])
    files = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))
    weight = F.col("n") * F.log(F.lit(float(n_files)) / F.col("n_docs"))
    return per_file.join(files, "word").select("doc_name", "word", "n", "n_docs", weight.alias("weight"))
