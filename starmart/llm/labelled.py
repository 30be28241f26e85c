"""Labelled documents: the fold kept for measuring, and bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import texts

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """doc_id and label (0 or 1) of the rows to learn from; conflicting labels of one id are left out."""
    return (labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
            .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
            .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("most"))
            .where("label = most").drop("most"))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled ids, drawn by hash so that reruns agree."""
    drawn = training_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return texts(docs, docs["doc_id"].cast("long").alias("doc_id")).join(
        F.broadcast(drawn), "doc_id").select("doc_id", "label", "text")
