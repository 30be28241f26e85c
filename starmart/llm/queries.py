"""The text operators applied to the tables of one folder.

Each function takes a session and the folder and returns one DataFrame. Parameters are
those meant for production; digests stand in for token lists and payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (decontaminate, licences, line_labels, mixing, packing, piece_counts, quality_model,
                          token_files, toxicity, warc)
from starmart.llm.digests import with_ids_crc32
from starmart.llm.encoding import default_tokenizer
from starmart.llm.tables import read
from starmart.session import scratch_path


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    packed = packing.pack(read(spark, sf_dir, "documents"), default_tokenizer())
    return with_ids_crc32(packed, "ids").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under the unigram reading of a public 32,000-piece vocabulary."""
    pieces = piece_counts.vocabulary(default_tokenizer("piece_bpe_32k.model"))
    return piece_counts.count_tokens(read(spark, sf_dir, "documents"), pieces)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages written as web archives and read back, with repeated payloads stored once."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read(spark, sf_dir, "pages"), path)
    return warc.read_archives(spark, path).where("problem is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place, length and checksum in token files written in document order."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(read(spark, sf_dir, "documents"), path, default_tokenizer())
    stored = token_files.read_tokens(spark, path).drop("n_tokens")
    return with_ids_crc32(stored, "tokens").select(
        "doc_id", "start", F.col("length").alias("n_tokens"), "ids_crc32")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by n-gram regression, learnt from the labelled folds."""
    docs = read(spark, sf_dir, "documents")
    return quality_model.score_quality(docs, quality_model.train_quality(docs, read(spark, sf_dir, "labels")))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base counts of every document, and whether its lines are content enough to keep it."""
    docs = read(spark, sf_dir, "documents")
    field = line_labels.train_field(docs, read(spark, sf_dir, "labels"))
    return line_labels.apply_rules(docs, line_labels.LineRules(field))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document after undoing disguised spellings, learnt from the labelled folds."""
    docs = read(spark, sf_dir, "documents")
    channel = toxicity.Channel(toxicity.count_characters(docs))
    model = toxicity.train_toxicity(docs, read(spark, sf_dir, "labels"), channel)
    return toxicity.score_toxicity(docs, channel, model)


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licences.scan_licences(read(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with the place of the most similar passage."""
    return decontaminate.find_items(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 by turns, takes from every document."""
    docs = read(spark, sf_dir, "documents")
    return mixing.mix(docs, mixing.cycled_weights(docs, (5, 2, 1))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
