"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id) -> "F.Column":
    """Whether a document belongs to the fifth that is never learnt from."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents outside the
    held-out fold, of up to ``max_bytes`` each.

    The rows are the first by a hash of the id, hence the same in every run.
    Null labels and null texts are left out.
    """
    ids = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
           .select("doc_id", F.col(label).cast("int").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.where(F.col("text").isNotNull() & (F.octet_length("text") <= max_bytes))
    return (texts.select("doc_id", "lang", "text").join(F.broadcast(ids), "doc_id")
            .select("doc_id", "lang", "text", "label"))
