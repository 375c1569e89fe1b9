"""The operators applied to ordinary tables: orders, line items, events, documents, nations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.split import split_words
from linetally.operators.counts import count_by, count_map_by
from linetally.operators.first import first_per_key
from linetally.operators.ranking import number_rows
from linetally.operators.records import drop_matching, keep_matching, with_key_label
from linetally.operators.text import tokenize, top_by_count, word_count
from linetally.plans.common import computed_once, output_folder
from linetally.sinks.text import count_line, pair_line, write_lines
from linetally.sources.tables import read_table

URGENT_FILLED = {"o_orderstatus": "F", "o_orderpriority": "1-URGENT"}


def flagship_order_status_counts(spark: SparkSession, data_dir: str, status: str = "F") -> DataFrame:
    """How many orders with the given status there are at each order priority."""
    orders = read_table(spark, data_dir, "orders", ["o_orderstatus", "o_orderpriority"])
    return count_by(keep_matching(orders, {"o_orderstatus": status}), ["o_orderpriority"])


def keep_matching_orders(spark: SparkSession, data_dir: str, conditions: Mapping[str, str | None] = URGENT_FILLED) -> DataFrame:
    """Orders whose columns equal every condition value."""
    orders = read_table(spark, data_dir, "orders")
    return keep_matching(orders, conditions).select("o_orderkey", "o_custkey")


def drop_matching_orders(spark: SparkSession, data_dir: str, conditions: Mapping[str, str | None] = URGENT_FILLED) -> DataFrame:
    """Orders on which not every condition holds."""
    orders = read_table(spark, data_dir, "orders")
    return drop_matching(orders, conditions).select("o_orderkey", "o_custkey")


def count_by_lineitem_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items per return flag and line status."""
    return count_by(read_table(spark, data_dir, "lineitem"), ["l_returnflag", "l_linestatus"])


def order_key_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the ``name:value `` label of its status and priority."""
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", "o_orderstatus", "o_orderpriority"])
    return with_key_label(orders, ["o_orderstatus", "o_orderpriority"]).select("o_orderkey", "key_label")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of every document: doc_id, pos, word."""
    return tokenize(read_table(spark, data_dir, "documents", ["doc_id", "text"]), "text", keep=["doc_id"])


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of every document, with its position."""
    return document_tokens(spark, data_dir)


def word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all documents."""
    return word_count(document_tokens(spark, data_dir))


def top_words_documents(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words over all documents."""
    return top_by_count(word_count(document_tokens(spark, data_dir)), ["word"], k)


def word_list_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words as one list in text order; documents without words are left out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return docs.select("doc_id", split_words("text").alias("words")).where(F.size("words") > 0)


def nation_names_as_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nation names in key order, numbered from 0."""
    nations = read_table(spark, data_dir, "nation", ["n_nationkey", "n_name"])
    numbered = number_rows(nations, [F.col("n_nationkey").asc()], out="seq")
    return numbered.select("seq", F.col("n_name").alias("value"))


def event_type_count_map_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, a map from event type to the user's number of events of that type."""
    events = read_table(spark, data_dir, "events", ["user_id", "event_type"])
    return count_map_by(events, "event_type", ["user_id"], out="counts")


def first_event_per_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event with the smallest id of every user and event type."""
    events = read_table(spark, data_dir, "events", ["event_id", "user_id", "event_type", "props"])
    firsts = first_per_key(events, ["user_id", "event_type"], ["event_id"], ["props"])
    return firsts.select("event_id", "user_id", "event_type", "props")


def _event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by(read_table(spark, data_dir, "events", ["event_type"]), ["event_type"])


def event_type_pairs_written(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save event counts per type as ``(type,n)`` lines in a new folder."""
    lines = computed_once(_event_type_counts(spark, data_dir).select(pair_line("event_type", "n").alias("line")))
    write_lines(lines, output_folder(spark, out_dir, "event_type_pairs_written"), "line")
    return lines


def event_type_count_lines_written(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save event counts per type as ``count: type : n`` lines in a new folder."""
    lines = computed_once(_event_type_counts(spark, data_dir).select(count_line("event_type", "n", prefix="count: ").alias("line")))
    write_lines(lines, output_folder(spark, out_dir, "event_type_count_lines_written"), "line")
    return lines
