"""Jobs that apply the text operators to the whole ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.contamination import find_contamination
from linetally.llm.importance import resample_to_target
from linetally.llm.language import identify_language, train_language_model
from linetally.llm.licences import scan_licences
from linetally.llm.mixing import mix_sources
from linetally.llm.near_duplicates import join_near_duplicates
from linetally.llm.packing import pack_texts
from linetally.llm.quality import judge_quality
from linetally.llm.repeats import remove_repeats
from linetally.llm.toxicity import score_toxicity, train_toxicity_model
from linetally.llm.training_order import read_training_order, write_training_order
from linetally.sources.tables import read_table


def held_out() -> Column:
    """A fixed fifth of the documents, by a checksum of the id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = train_language_model(docs.where(~held_out()))
    found = identify_language(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).where(~held_out())
    model = train_toxicity_model(docs.join(labels, "doc_id"))
    found = score_toxicity(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document and benchmark item that share a passage, with where it stands."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document among texts that share nine tenths of their word triples."""
    return join_near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licence phrases and notices in every document."""
    return scan_licences(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts behind the quality rules and their verdict for every document."""
    return judge_quality(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 35-word passages that stand elsewhere too, as counts and a digest."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token records in training order; returns the index of the written shards."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return read_training_order(docs, write_training_order(docs))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the twentieth that is drawn by it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    drawn = resample_to_target(docs, read_table(spark, data_dir, "benchmark", ["text"]))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens stand among sequences of 4,096 tokens."""
    return pack_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
