"""The weekly run as one job, and whether it can forecast each disease."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.operators import series as S
from epiweek.plans import models as M
from epiweek.plans.common import table, warehouse_for
from epiweek.plans.loads import ingest_reports, staging_table
from epiweek.plans.series import export_series
from epiweek.schemas import ORDER_COLS


def weekly_refresh(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = M.FORECAST_RUN_TS,
                   token: str = M.DEFAULT_TOKEN, anchor: str = "latest", warehouse: str | None = None) -> DataFrame:
    """Load new reports, export the national series, train the tuned models
    and forecast eight weeks.

    Each step reads what the one before wrote: series and models come from
    the updated staging history.  With the same ``warehouse`` a second run
    appends nothing to staging and replaces its own models and forecasts.
    """
    wh = warehouse_for(spark, "weekly_refresh", warehouse)
    staging = staging_table(table(spark, tables_dir, "occurrences"), wh)
    ingest_reports(table(spark, tables_dir, "report_files"), staging, wh)
    history = staging.read()
    export_series(S.weekly_totals(history), wh)
    M.train_models(spark, tables_dir, run_ts, token, wh, history=history)
    return M.predict_from_registry(wh, run_ts, token, 8, anchor)


def forecast_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What keeps each disease from being trained or forecast.

    ``missing`` names the first thing that its latest model lacks: the model
    itself, its last training date, or its stored state.  Every input is
    reduced to one row per disease or model before the joins."""
    last = table(spark, tables_dir, "occurrences").groupBy("Disease").agg(F.max("Date").alias("last_date"))
    tuned = M.read_tuning_results(spark, tables_dir).dropna(subset=ORDER_COLS).select(
        F.col("disease_code").alias("Disease"), F.lit(True).alias("tuned")).distinct()
    latest = M.latest_model(spark, tables_dir).select(F.col("disease_code").alias("Disease"), "model_id")
    dates = M.latest_model_metadata(spark, tables_dir).select("model_id", F.col("disease_code").alias("Disease"), "last_training_date")
    states = table(spark, tables_dir, "model_states").select("model_id", F.lit(True).alias("stored"))
    rows = (last.join(latest, "Disease", "full").join(tuned, "Disease", "left")
            .join(dates, ["Disease", "model_id"], "left").join(states, "model_id", "left"))
    missing = (F.when(F.col("model_id").isNull(), "model").when(F.col("last_training_date").isNull(), "training date")
               .when(F.col("stored").isNull(), "state"))
    return rows.select(
        "Disease", "last_date", (F.col("last_date").isNotNull() & F.col("tuned").isNotNull()).alias("can_train"), "model_id",
        "last_training_date", F.datediff("last_date", "last_training_date").alias("days_behind"), missing.alias("missing"))


# Expected-result SQL (DuckDB dialect).

FORECAST_READINESS_SQL = f"""
WITH o AS (SELECT Disease, max(Date) AS last_date FROM occurrences GROUP BY Disease),
     m AS (SELECT disease_code AS Disease, model_id FROM ({M.LATEST_MODEL_SQL})),
     d AS (SELECT model_id, last_training_date FROM ({M.LATEST_MODEL_METADATA_SQL})),
     t AS (SELECT DISTINCT disease_code FROM ({M.READ_TUNING_RESULTS_SQL})
           WHERE p + d + q + sp + sd + sq + s IS NOT NULL)
SELECT Disease, last_date, last_date IS NOT NULL AND Disease IN (SELECT disease_code FROM t) AS can_train,
       model_id, last_training_date, CAST(last_date - last_training_date AS INTEGER) AS days_behind,
       CASE WHEN model_id IS NULL THEN 'model' WHEN last_training_date IS NULL THEN 'training date'
            WHEN model_id NOT IN (SELECT model_id FROM model_states) THEN 'state' END AS missing
FROM o FULL JOIN m USING (Disease) LEFT JOIN d USING (model_id)
"""
