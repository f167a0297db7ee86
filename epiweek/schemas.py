"""Explicit schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DateType,
                               DoubleType, IntegerType, LongType, MapType,
                               StringType, StructField, StructType,
                               TimestampType)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


KEY = ["Disease", "Region", "Date"]

OCCURRENCES = _s(("Disease", StringType(), False), ("Region", StringType(), False),
                 ("Current_Week_Occurrence_Count", LongType(), False),
                 ("Date", DateType(), False))

# The staging history after revisions were merged into it.
MERGED_HISTORY = _s(*[(f.name, f.dataType, f.nullable) for f in OCCURRENCES.fields],
                    ("file_id", LongType(), True), ("line_no", IntegerType(), True),
                    ("fetched_at", TimestampType(), True))

OCCURRENCE_BATCHES = _s(*[(f.name, f.dataType, f.nullable) for f in OCCURRENCES.fields],
                        ("job_id", StringType(), False))

REPORT_FILES = _s(("file_id", LongType(), False), ("job_id", StringType(), False),
                  ("path", StringType(), False), ("body", BinaryType(), False),
                  ("fetched_at", TimestampType(), False))

REPORT_PAGES = _s(("page_id", LongType(), False), ("url", StringType(), False),
                  ("html", StringType(), False), ("fetched_at", TimestampType(), False))

STATE_CODES = _s(("line_no", LongType(), False), ("line", StringType(), False))

CENSUS_RESPONSES = _s(("response_id", LongType(), False), ("fips", StringType(), False),
                      ("payload", StringType(), True), ("fetched_at", TimestampType(), False))

DISEASE_DIC = _s(("disease_code", LongType(), False), ("disease_label", StringType(), False))

SYMPTOM_DOCS = _s(("disease", StringType(), False), ("doc", StringType(), False))

SYMPTOM_SECTIONS = ["Overview", "How_it_Spreads", "Symptoms_in_Women", "Symptoms_in_Men",
                    "Symptoms_from_Rectal_Infections", "Prevention", "Treatment_and_Recovery"]

SYMPTOM = _s(("Disease", StringType(), False),
             *[(c, StringType(), True) for c in SYMPTOM_SECTIONS])

CENSUS = _s(("State", StringType(), False), ("Total_Population", LongType(), False),
            ("White", DoubleType(), False), ("Black", DoubleType(), False),
            ("Native_American", DoubleType(), False), ("Asian", DoubleType(), False),
            ("Income", LongType(), False))

MODEL_RUNS = _s(("model_id", StringType(), False), ("name", StringType(), True),
                ("gcs_path", StringType(), True), ("model_path", StringType(), True),
                ("disease_code", StringType(), True), ("created_at", TimestampType(), True))

MODEL_METRICS = _s(("model_id", StringType(), False), ("metric_name", StringType(), False),
                   ("metric_value", DoubleType(), True))

MODEL_PARAMETERS = _s(("model_id", StringType(), False), ("parameter_name", StringType(), False),
                      ("parameter_value", StringType(), True))

PREDICTIONS = _s(("model_id", StringType(), False), ("inference_date", TimestampType(), False),
                 ("date", DateType(), False), ("predicted_occurrence", DoubleType(), False),
                 ("Disease", StringType(), False))

ARTIFACTS = _s(("path", StringType(), False), ("body", StringType(), True),
               ("size_bytes", LongType(), False), ("updated_at", TimestampType(), False))

MODEL_REPLIES = _s(("reply_id", LongType(), False), ("question", StringType(), False),
                   ("reply", StringType(), False))

NATIONAL_SERIES = _s(("Disease", StringType(), True), ("Date", DateType(), True),
                     ("Total_Occurrences", LongType(), True))

SERIES_CSV = _s(("Date", DateType(), True), ("Total_Occurrences", LongType(), True))

DASHBOARD = _s(("Disease", StringType(), False), ("Date", DateType(), False),
               ("Incidence", DoubleType(), True))

TUNING_DOC = _s(("disease_code", StringType(), True), ("model_id", StringType(), True),
                ("created_at", StringType(), True),
                ("best_params", MapType(StringType(), IntegerType()), True),
                ("MSE", DoubleType(), True), ("MAE", DoubleType(), True),
                ("R_squared", DoubleType(), True))

SIDECAR = _s(("last_training_date", StringType(), True), ("model_id", StringType(), True),
             ("disease_code", StringType(), True))

# Stored seasonal ARIMA fit: orders, coefficients and the tail of the series
# and residuals needed to forecast from either end of the fitted data.
MODEL_STATES = _s(("model_id", StringType(), False), ("disease_code", StringType(), True),
                  ("p", IntegerType(), True), ("d", IntegerType(), True),
                  ("q", IntegerType(), True), ("sp", IntegerType(), True),
                  ("sd", IntegerType(), True), ("sq", IntegerType(), True),
                  ("s", IntegerType(), True),
                  ("coefficients", ArrayType(DoubleType()), True),
                  ("converged", BooleanType(), True),
                  ("train_values", ArrayType(DoubleType()), True),
                  ("all_values", ArrayType(DoubleType()), True),
                  ("train_end", DateType(), True), ("last_training_date", DateType(), True),
                  ("created_at", TimestampType(), True))

ORDER_COLS = ["p", "d", "q", "sp", "sd", "sq", "s"]

