"""Clean a text corpus for language-model training.

The stages run in order, each over what the one before kept: toxic documents
go, one document of each group of near copies stays, passages that an earlier
document has are cut out, documents with benchmark passages go, and the rest
is encoded into token ids.

Null and empty texts pass all stages.  A row that is repeated has the fate of
the first.  Extra columns stay up to the encoding, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.llm.common import small_side, written
from epiweek.llm.decontamination import find_contamination
from epiweek.llm.repeated_passages import find_repeats, keep_characters
from epiweek.llm.sentence_pieces import default_model, encode_documents
from epiweek.llm.similar_documents import similar_groups
from epiweek.llm.toxicity import is_toxic, toxicity_score, train
from epiweek.session import ship_package
from epiweek.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity is below their language's threshold."""
    ship_package(spark)
    model, thresholds = train(docs, read_table(spark, sf_dir, "labels"))
    toxic = is_toxic(toxicity_score(F.col("text"), model), F.col("lang"), thresholds)
    return docs.where(~F.coalesce(toxic, F.lit(False)))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group that shares 80 % of
    its five-word sequences."""
    ship_package(spark)
    others = similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(small_side(written(others, "similar")), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out what an earlier document has; documents left without text go.

    A character that a cut goes through is dropped, and ``n_chars`` follows
    the text."""
    ship_package(spark)
    found = small_side(find_repeats(docs)).alias("found")
    rows = docs.select(F.struct(*docs.columns).alias("doc")).join(found, F.col("doc.doc_id") == F.col("found.id"), "left")
    none = F.array().cast("array<struct<a: long, b: long>>")
    rest = keep_characters(F.coalesce("doc.text", F.lit("")), F.coalesce("found.spans", none))
    rows = rows.select("doc", F.col("found.id").isNotNull().alias("cut"), rest.alias("rest"))
    changed = {"text": F.col("rest"), "n_chars": F.length("rest")}
    columns = [F.when(F.col("cut"), changed[c]).otherwise(F.col("doc")[c]).alias(c) if c in changed else F.col("doc")[c].alias(c)
               for c in docs.columns]
    return rows.where(~F.col("cut") | (F.trim("rest") != "")).select(columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in which benchmark passages make up less than a
    twentieth of the words."""
    ship_package(spark)
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("NOT found.contaminated").select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ship_package(spark)
    return encode_documents(docs.select("doc_id", "lang", "source", "text"), default_model("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
