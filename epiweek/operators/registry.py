"""Stored model artifacts: paths, latest models, sidecars, tuning documents,
and the registry rows a training run writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweek.functions.text import first_match, is_json

MODEL_PATH = "^pipeline/model_for_([0-9]+)/(.+)\\.joblib\\z"
SIDECAR_PATH = "^pipeline/model_for_([0-9]+)/(.+)_metadata\\.json\\z"
TUNING_PATH = "^tunning_results/([0-9]+)/([0-9]+)_params\\.json\\z"
ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
INT_TEXT = "^-?[0-9]+\\z"

TUNING_ORDER_KEYS = [("p", "p"), ("d", "d"), ("q", "q"), ("P", "sp"), ("D", "sd"),
                     ("Q", "sq"), ("s", "s")]


def artifact_keys(artifacts: DataFrame) -> DataFrame:
    """Kind ('model', 'sidecar', 'tuning' or 'other'), disease code and model id
    of each artifact path (whole-path, case-sensitive matches)."""
    path = F.col("path")
    kind = (F.when(path.rlike(SIDECAR_PATH), "sidecar")
            .when(path.rlike(MODEL_PATH), "model")
            .when(path.rlike(TUNING_PATH), "tuning")
            .otherwise("other"))
    code = (F.when(kind == "sidecar", first_match(path, SIDECAR_PATH, 1))
            .when(kind == "model", first_match(path, MODEL_PATH, 1))
            .when(kind == "tuning", first_match(path, TUNING_PATH, 1)))
    mid = (F.when(kind == "sidecar", first_match(path, SIDECAR_PATH, 2))
           .when(kind == "model", first_match(path, MODEL_PATH, 2)))
    return artifacts.select("path", kind.alias("kind"), code.alias("disease_code"),
                            mid.alias("model_id"))


def latest_model(keys: DataFrame) -> DataFrame:
    """Per disease code, the model with the greatest id in text order."""
    models = keys.filter(F.col("kind") == "model")
    return (models.groupBy("disease_code")
            .agg(F.max_by(F.struct("model_id", "path"), "model_id").alias("m"))
            .select("disease_code", "m.model_id", "m.path"))


def latest_model_metadata(latest: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Latest model per disease with the last training date of its sidecar.

    A disease is dropped when the sidecar is missing, not JSON, or its
    last_training_date is missing, empty or not a yyyy-MM-dd date.
    """
    sidecars = artifacts.select(F.col("path").alias("sidecar_path"), "body")
    joined = latest.withColumn("sidecar_path", F.replace("path", F.lit(".joblib"),
                                                         F.lit("_metadata.json")))
    text = F.when(is_json(F.col("body")), F.get_json_object(F.col("body"), "$.last_training_date"))
    date = F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    return (joined.join(sidecars, "sidecar_path", "inner")
            .select("disease_code", "model_id", date.alias("last_training_date"))
            .filter(F.col("last_training_date").isNotNull()))


def read_tuning_results(keys: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Typed rows of the per-disease tuning documents (JSON objects only;
    the literal NaN is accepted)."""
    tuning = keys.filter(F.col("kind") == "tuning").join(artifacts.select("path", "body"), "path")
    doc = F.from_json("body", "map<string,string>")
    parsed = F.from_json(
        "body", "struct<model_id:string, created_at:string, best_params:map<string,string>,"
                " MSE:double, MAE:double, R_squared:double>")
    tuning = tuning.filter(is_json(F.regexp_replace("body", r"\bNaN\b", "0")))
    df = tuning.select("disease_code", doc.alias("_doc"), parsed.alias("_t")).filter(
        F.col("_doc").isNotNull())
    bp = F.col("_t.best_params")

    def order(key):
        v = bp[key]
        return F.when(v.rlike(INT_TEXT), v.try_cast("int"))

    return df.select(
        "disease_code", F.col("_t.model_id").alias("model_id"),
        F.try_to_timestamp(F.col("_t.created_at")).alias("created_at"),
        *[order(k).alias(c) for k, c in TUNING_ORDER_KEYS],
        F.col("_t.MSE").alias("mse"), F.col("_t.MAE").alias("mae"),
        F.col("_t.R_squared").alias("r_squared"))


def read_tuning_folder(spark, folder: str) -> DataFrame:
    """Typed rows of tuning documents written by the tuning job (JSON lines
    under ``folder``), in the shape of ``read_tuning_results``."""
    from epiweek.schemas import TUNING_DOC

    docs = spark.read.schema(TUNING_DOC).json(folder)
    bp = F.col("best_params")
    return docs.select(
        "disease_code", "model_id", F.try_to_timestamp(F.col("created_at")).alias("created_at"),
        *[bp[k].alias(c) for k, c in TUNING_ORDER_KEYS],
        F.col("MSE").alias("mse"), F.col("MAE").alias("mae"),
        F.col("R_squared").alias("r_squared"))


def order_text(*cols: str) -> F.Column:
    """'(a, b, c)' with comma and space, as the registry stores orders."""
    return F.concat(F.lit("("), F.concat_ws(", ", *[F.col(c).cast("string") for c in cols]),
                    F.lit(")"))
