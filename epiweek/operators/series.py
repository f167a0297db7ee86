"""Weekly series built from the staging history, and their splits.

A *national series* has one value per (Disease, Date): the sum of the counts
of every reporting area and every repeated row.  A *regional series* keeps
the reporting area in the key.  Both are built with a grouped sum, which
Spark combines map-side before the shuffle, so a disease holding a large
share of all rows still reaches the reducers as one partial sum per week
and map task.  Missing weeks are never filled; positions count the weeks
that exist.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiweek.operators.plan_utils import PREFILTER_MAX_PAIRS, bounded_broadcast

from epiweek.functions.dates import as_date, months_before
from epiweek.functions.text import strip

COUNT = "Current_Week_Occurrence_Count"


def weekly_totals(occurrences: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """National weekly totals: (Disease, Date, Total_Occurrences)."""
    df = occurrences
    if codes is not None:
        df = df.filter(F.col("Disease").isin([str(c) for c in codes]))
    return (df.groupBy("Disease", "Date")
            .agg(F.sum(COUNT).cast("bigint").alias("Total_Occurrences")))


def regional_series(occurrences: DataFrame) -> DataFrame:
    """One value per (Disease, Region, Date) with its row count and position."""
    agg = (occurrences.groupBy("Disease", "Region", "Date")
           .agg(F.sum(COUNT).cast("bigint").alias("value"),
                F.count(F.lit(1)).alias("n_rows")))
    w = Window.partitionBy("Disease", "Region").orderBy("Date")
    return agg.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def with_position(series: DataFrame, keys: list[str], name: str = "pos") -> DataFrame:
    """0-based rank of Date within each series."""
    w = Window.partitionBy(*keys).orderBy("Date")
    return series.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def series_keys(occurrences: DataFrame) -> DataFrame:
    return occurrences.select("Disease").distinct()


def series_end(occurrences: DataFrame) -> DataFrame:
    """First and last week and number of distinct weeks per disease."""
    return (occurrences.groupBy("Disease")
            .agg(F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
                 F.countDistinct("Date").alias("n_weeks")))


def select_series(occurrences: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose Disease or Region equals ``value`` exactly (no wildcards)."""
    if column not in ("Disease", "Region"):
        raise ValueError("column must be 'Disease' or 'Region'")
    return occurrences.filter(F.col(column) == F.lit(value))


def recent_window(occurrences: DataFrame, as_of: str | dt.date, months: int = 6) -> DataFrame:
    """Rows dated on or after ``as_of`` minus ``months`` calendar months."""
    return occurrences.filter(F.col("Date") >= months_before(as_of, months))


def holdout_split(series: DataFrame, months: int = 3, boundary: str = "tune",
                  keys: list[str] | None = None) -> DataFrame:
    """Label rows 'train' or 'holdout' around each series' last date minus
    ``months``.  'tune' puts the cutoff row in the holdout, 'train' in train."""
    keys = keys or ["Disease"]
    if boundary not in ("tune", "train"):
        raise ValueError("boundary must be 'tune' or 'train'")
    cutoff = F.add_months(F.max("Date").over(Window.partitionBy(*keys)), -int(months))
    df = series.withColumn("cutoff", cutoff)
    is_train = (F.col("Date") < F.col("cutoff")) if boundary == "tune" else (
        F.col("Date") <= F.col("cutoff"))
    return df.withColumn("split", F.when(is_train, "train").otherwise("holdout"))


def three_way_split(series: DataFrame, train_end: str | dt.date = "2024-02-29",
                    val_end: str | dt.date = "2024-07-31") -> DataFrame:
    """Label rows train (<= train_end), validation (<= val_end) or test."""
    return series.withColumn(
        "split",
        F.when(F.col("Date") <= as_date(train_end), "train")
        .when(F.col("Date") <= as_date(val_end), "validation")
        .otherwise("test"))


def last_row_split(series: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """'test' for each series' last week, 'train' for the others."""
    keys = keys or ["Disease"]
    last = F.max("Date").over(Window.partitionBy(*keys))
    return series.withColumn("split", F.when(F.col("Date") == last, "test").otherwise("train"))


def national_series_gaps(occurrences: DataFrame) -> DataFrame:
    """Weeks missing inside each disease's weekly grid (first date + 7k)."""
    dates = occurrences.select("Disease", "Date").distinct()
    grid = (dates.groupBy("Disease").agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
            .select("Disease", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS")))
                    .alias("Date")))
    return grid.join(dates, ["Disease", "Date"], "left_anti")


def clean_history(occurrences: DataFrame) -> DataFrame:
    """One row per disease, area and week.

    Areas that differ in case or outer white space are one; it is spelled as
    most rows spell it, ties to the first spelling.  The largest count stays,
    because the history holds 0 for cells that were unreadable.  ``n_rows``
    and ``n_counts`` tell how many rows and distinct counts there were.
    """
    rows = occurrences.withColumn("Region", strip("Region")).withColumn("area", F.lower("Region"))
    spellings = rows.groupBy("area", "Region").agg((-F.count(F.lit(1))).alias("rank"))
    usual = spellings.groupBy("area").agg(F.min_by("Region", F.struct("rank", "Region")).alias("Region"))
    weeks = rows.groupBy("Disease", "area", "Date").agg(
        F.max(COUNT).alias(COUNT), F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set(COUNT)).cast("bigint").alias("n_counts"))
    return weeks.join(bounded_broadcast(usual), "area").select("Disease", "Region", "Date", COUNT, "n_rows", "n_counts")


def staging_duplicate_keys(occurrences: DataFrame) -> DataFrame:
    """Keys with more than one staging row and how their counts disagree.

    Counting distinct values groups twice, by key and count and then by key.
    Dealt out by key first, the rows are shuffled once for both.
    """
    key = ["Disease", "Region", "Date"]
    return (occurrences.select(*key, COUNT).repartition(*key).groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct(COUNT).alias("n_counts"),
                 F.min(COUNT).alias("min_count"), F.max(COUNT).alias("max_count"))
            .filter(F.col("n_rows") > 1))


def ignored_revisions(batches: DataFrame, staging: DataFrame) -> DataFrame:
    """Batch counts the insert-only load ignores: the key is in staging but
    with none of the batch's count values.

    Only weeks that the batches report are taken from staging, and all rows are
    shuffled and sorted once, by key.
    """
    key = ["Disease", "Region", "Date"]
    weeks = bounded_broadcast(batches.select("Disease", "Date").distinct(), PREFILTER_MAX_PAIRS)
    stored = staging.join(weeks, ["Disease", "Date"], "left_semi").select(F.lit(None).cast("string").alias("job_id"), *key, COUNT, F.lit(True).alias("stored"))
    rows = stored.unionByName(batches.select("job_id", *key, COUNT, F.lit(False).alias("stored"))).dropna(subset=key)
    same_key, same_count = Window.partitionBy(*key), Window.partitionBy(*key, COUNT)
    count = F.when(F.col("stored"), F.col(COUNT))
    return (rows.repartition(*key).withColumn("known", F.max(count).over(same_count).isNotNull())
            .withColumn("staging_min", F.min(count).over(same_key)).withColumn("staging_max", F.max(count).over(same_key))
            .withColumn("in_staging", F.max("stored").over(same_key))
            .filter(~F.col("stored") & F.col("in_staging") & ~F.col("known"))
            .select("job_id", *key, F.col(COUNT).alias("batch_count"), "staging_min", "staging_max").distinct())
