"""Jobs that build, split and export weekly series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from epiweek.operators import series as S
from epiweek.operators.plan_utils import bounded_broadcast
from epiweek.plans.common import table, warehouse_for
from epiweek.schemas import NATIONAL_SERIES, SERIES_CSV
from epiweek.sources.warehouse import Warehouse

WEEKLY_TOTALS_VIEW = "weekly_totals"

# The weekly totals as plain SQL over the stored history, used to check the
# DataFrame plan.
WEEKLY_TOTALS_SQL = """
SELECT Disease, Date, CAST(SUM(Current_Week_Occurrence_Count) AS BIGINT) AS Total_Occurrences
FROM occurrences
GROUP BY Disease, Date
"""


def national_series(spark: SparkSession, tables_dir: str,
                    codes: list[str] | None = None) -> DataFrame:
    return S.weekly_totals(table(spark, tables_dir, "occurrences"), codes)


def weekly_totals(spark: SparkSession, tables_dir: str, codes: list[str] | None = None,
                  view: str | None = WEEKLY_TOTALS_VIEW) -> DataFrame:
    """National weekly totals per disease, also exposed as a replaceable view."""
    totals = national_series(spark, tables_dir, codes)
    if view:
        totals.createOrReplaceTempView(view)
    return totals


def export_national_series(spark: SparkSession, tables_dir: str,
                           codes: list[str] | None = None,
                           warehouse: str | None = None) -> DataFrame:
    """Write one headed CSV folder per disease and read the export back typed."""
    wh = warehouse_for(spark, "export_national_series", warehouse)
    return export_series(national_series(spark, tables_dir, codes), wh)


def export_series(totals: DataFrame, wh: Warehouse) -> DataFrame:
    """Write national series as one headed CSV folder per disease below
    ``training_data`` and read them back.

    The export is partitioned by Disease with dynamic partition overwrite,
    so a new export of some codes replaces only those codes' folders.
    """
    spark = totals.sparkSession
    out = (totals.repartition("Disease").sortWithinPartitions("Disease", "Date")
           .select("Disease", F.date_format("Date", "yyyy-MM-dd").alias("Date"),
                   "Total_Occurrences"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).partitionBy("Disease").csv(wh.path("training_data")))
    schema = NATIONAL_SERIES
    csv_schema = StructType(list(SERIES_CSV.fields) + [StructField("Disease", StringType())])
    back = (spark.read.schema(csv_schema)
            .option("header", True).option("dateFormat", "yyyy-MM-dd")
            .csv(wh.path("training_data")))
    exported = totals.select("Disease").distinct()
    return back.join(bounded_broadcast(exported), "Disease", "left_semi").select(*[f.name for f in schema.fields])


def series_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diseases that have data."""
    return S.series_keys(table(spark, tables_dir, "occurrences"))


def series_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last week and number of weeks per disease."""
    return S.series_end(table(spark, tables_dir, "occurrences"))


def series_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based week position within each national series."""
    return S.with_position(national_series(spark, tables_dir), ["Disease"])


def ordered_national_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National series sorted by Disease then Date."""
    return national_series(spark, tables_dir).orderBy("Disease", "Date")


def select_series(spark: SparkSession, tables_dir: str, column: str = "Disease",
                  value: str = "370") -> DataFrame:
    """Rows of one disease code or one reporting area."""
    return S.select_series(table(spark, tables_dir, "occurrences"), column, value)


def recent_window(spark: SparkSession, tables_dir: str, as_of: str | dt.date = "2024-08-31",
                  months: int = 6) -> DataFrame:
    """Rows of the last ``months`` months before ``as_of`` (and after it)."""
    return S.recent_window(table(spark, tables_dir, "occurrences"), as_of, months)


def holdout_split(spark: SparkSession, tables_dir: str, months: int = 3,
                  boundary: str = "tune") -> DataFrame:
    """Train and holdout rows around each series' last date minus ``months``."""
    return S.holdout_split(national_series(spark, tables_dir), months, boundary).select(
        "Disease", "Date", "Total_Occurrences", "cutoff", "split")


def three_way_split(spark: SparkSession, tables_dir: str, train_end: str = "2024-02-29",
                    val_end: str = "2024-07-31") -> DataFrame:
    """Train, validation and test labels by two end dates."""
    return S.three_way_split(national_series(spark, tables_dir), train_end, val_end)


def last_row_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final week of each national series as a one-row test set."""
    return S.last_row_split(national_series(spark, tables_dir))


def national_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks missing inside each disease's weekly grid."""
    return S.national_series_gaps(table(spark, tables_dir, "occurrences"))


def regional_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per (Disease, Region, Date) with row count and position."""
    return S.regional_series(table(spark, tables_dir, "occurrences"))


def dashboard_feed(spark: SparkSession, tables_dir: str, code: str = "370",
                   after: str | dt.date = "2024-11-01", warehouse: str | None = None) -> DataFrame:
    """One code's weekly actuals plus every stored prediction after a date.

    The dashboard table is replaced on each run.
    """
    wh = warehouse_for(spark, "dashboard_feed", warehouse)
    actual = national_series(spark, tables_dir, [code]).select(
        "Disease", "Date", F.col("Total_Occurrences").cast("double").alias("Incidence"))
    preds = (table(spark, tables_dir, "predictions")
             .filter(F.col("date") > F.to_date(F.lit(str(after))))
             .select("Disease", F.col("date").alias("Date"),
                     F.col("predicted_occurrence").cast("double").alias("Incidence")))
    wh.overwrite(actual.unionByName(preds), "dashboard")
    return wh.read("dashboard")


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forecasts scored against the weekly totals that arrived later.

    Only the weeks that carry forecasts are totalled: the history is first
    semi-joined to the predicted (Disease, date) pairs.
    """
    from epiweek.operators.metrics import prediction_accuracy as score
    from epiweek.operators.plan_utils import bounded_broadcast

    preds = table(spark, tables_dir, "predictions")
    weeks = preds.select("Disease", F.col("date").alias("Date")).distinct()
    history = table(spark, tables_dir, "occurrences").join(
        bounded_broadcast(weeks), ["Disease", "Date"], "left_semi")
    return score(preds, S.weekly_totals(history))


# Expected-result SQL (DuckDB dialect, tables registered under their own names)
# stating what the series queries return with default parameters.

NATIONAL_CTE = f"WITH totals AS ({WEEKLY_TOTALS_SQL})"

SERIES_KEYS_SQL = "SELECT DISTINCT Disease FROM occurrences"

SERIES_END_SQL = """
SELECT Disease, min(Date) AS first_date, max(Date) AS last_date,
       count(DISTINCT Date) AS n_weeks
FROM occurrences GROUP BY Disease
"""

SERIES_POSITION_SQL = NATIONAL_CTE + """
SELECT Disease, Date, Total_Occurrences,
       CAST(row_number() OVER (PARTITION BY Disease ORDER BY Date) - 1 AS INTEGER) AS pos
FROM totals
"""

ORDERED_NATIONAL_SERIES_SQL = NATIONAL_CTE + """
SELECT Disease, Date, Total_Occurrences FROM totals ORDER BY Disease, Date
"""

SELECT_SERIES_SQL = "SELECT * FROM occurrences WHERE Disease = '370'"

RECENT_WINDOW_SQL = """
SELECT * FROM occurrences WHERE Date >= CAST(DATE '2024-08-31' - INTERVAL 6 MONTH AS DATE)
"""

HOLDOUT_SPLIT_SQL = NATIONAL_CTE + """,
cut AS (SELECT *, CAST(max(Date) OVER (PARTITION BY Disease) - INTERVAL 3 MONTH AS DATE) AS cutoff
        FROM totals)
SELECT Disease, Date, Total_Occurrences, cutoff,
       CASE WHEN Date < cutoff THEN 'train' ELSE 'holdout' END AS split
FROM cut
"""

THREE_WAY_SPLIT_SQL = NATIONAL_CTE + """
SELECT Disease, Date, Total_Occurrences,
       CASE WHEN Date <= DATE '2024-02-29' THEN 'train'
            WHEN Date <= DATE '2024-07-31' THEN 'validation' ELSE 'test' END AS split
FROM totals
"""

LAST_ROW_SPLIT_SQL = NATIONAL_CTE + """
SELECT Disease, Date, Total_Occurrences,
       CASE WHEN Date = max(Date) OVER (PARTITION BY Disease) THEN 'test' ELSE 'train' END AS split
FROM totals
"""

NATIONAL_SERIES_GAPS_SQL = """
WITH d AS (SELECT DISTINCT Disease, Date FROM occurrences),
     b AS (SELECT Disease, min(Date) AS lo, max(Date) AS hi FROM d GROUP BY Disease),
     g AS (SELECT Disease, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS Date
           FROM b)
SELECT g.Disease, g.Date FROM g ANTI JOIN d USING (Disease, Date)
"""

REGIONAL_SERIES_SQL = """
WITH s AS (SELECT Disease, Region, Date,
                  CAST(sum(Current_Week_Occurrence_Count) AS BIGINT) AS value,
                  count(*) AS n_rows
           FROM occurrences GROUP BY Disease, Region, Date)
SELECT *, CAST(row_number() OVER (PARTITION BY Disease, Region ORDER BY Date) - 1 AS INTEGER) AS pos
FROM s
"""

DASHBOARD_FEED_SQL = NATIONAL_CTE + """
SELECT Disease, Date, CAST(Total_Occurrences AS DOUBLE) AS Incidence FROM totals
WHERE Disease = '370'
UNION ALL
SELECT Disease, date AS Date, predicted_occurrence AS Incidence FROM predictions
WHERE date > DATE '2024-11-01'
"""

PREDICTION_ACCURACY_SQL = NATIONAL_CTE + """,
runs AS (SELECT model_id, Disease, date, inference_date, avg(predicted_occurrence) AS v
         FROM predictions GROUP BY ALL),
latest AS (SELECT model_id, Disease, date, arg_max(v, inference_date) AS predicted
           FROM runs GROUP BY ALL),
pairs AS (SELECT l.model_id, l.Disease, l.predicted, CAST(t.Total_Occurrences AS DOUBLE) AS actual
          FROM latest l JOIN totals t ON t.Disease = l.Disease AND t.Date = l.date),
agg AS (SELECT model_id, Disease, count(*) AS n,
               avg((actual - predicted) ^ 2) AS mse, avg(abs(actual - predicted)) AS mae,
               sum((actual - predicted) ^ 2) AS sse, var_pop(actual) * count(*) AS sst
        FROM pairs GROUP BY ALL)
SELECT model_id, Disease, n, mse, mae,
       CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sse / sst END AS r2
FROM agg
"""

EXPORT_NATIONAL_SERIES_SQL = WEEKLY_TOTALS_SQL
