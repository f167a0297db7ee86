"""Revised counts: the latest count of every key, and the history of its
versions.

A weekly report can be fetched again after some of its counts were revised.
The staging history is insert-only, so revisions reach it only by a merge.
Reported counts are rows of ``reports.reported_counts``; a key is (Disease,
Region, Date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiweek.operators.plan_utils import bounded_broadcast
from epiweek.schemas import KEY

COUNT = "Current_Week_Occurrence_Count"
# Where a merged count comes from; null on rows that no report has replaced.
ORIGIN = ["file_id", "line_no", "fetched_at"]
WEEK_MICROS = 7 * 86_400 * 1_000_000


def latest_counts(reported: DataFrame) -> DataFrame:
    """One row per key: its count of the latest fetch, ties to the larger
    file_id, then the larger line_no.  Combined map-side, so a report fetched
    many times costs one row per key and task."""
    order = F.struct("fetched_at", "file_id", "line_no")
    latest = reported.groupBy(*KEY).agg(F.max_by(F.struct(COUNT, *ORIGIN), order).alias("last"))
    return latest.select(*KEY, "last.*")


def merge_counts(history: DataFrame, latest: DataFrame) -> DataFrame:
    """``history`` with all rows of the keys in ``latest`` replaced by those.

    Reports cover few weeks of a long history.  Rows of weeks without a
    reported count pass by a broadcast of the (Disease, Date) pairs; only the
    others are matched by key.  ``latest`` is read three times: store it.
    """
    columns = [*KEY, COUNT, *ORIGIN]
    pairs = bounded_broadcast(latest.select("Disease", "Date").distinct())
    untouched = history.join(pairs, ["Disease", "Date"], "left_anti")
    kept = history.join(pairs, ["Disease", "Date"], "left_semi").join(latest.select(*KEY), KEY, "left_anti")
    return untouched.select(*columns).union(kept.select(*columns)).union(latest.select(*columns))


def count_versions(reported: DataFrame) -> DataFrame:
    """Every version of every key's count with the time that it held.

    Of counts fetched at one time the larger file_id, then line_no, stays.
    Equal counts in a row are one version.
    """
    fetched = reported.groupBy(*KEY, "fetched_at").agg(
        F.max_by(COUNT, F.struct("file_id", "line_no")).alias(COUNT))
    in_order = Window.partitionBy(*KEY).orderBy("fetched_at")
    before = F.lag(COUNT).over(in_order)
    new = F.when(before == F.col(COUNT), 0).otherwise(1)
    numbered = fetched.withColumn("new", new).withColumn("version", F.sum("new").over(in_order).cast("int"))
    versions = numbered.groupBy(*KEY, "version").agg(
        F.first(COUNT).alias(COUNT), F.min("fetched_at").alias("valid_from"), F.count("*").alias("n_reports"))
    following = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("version"))
    return versions.select(*KEY, "version", COUNT, "valid_from", following.alias("valid_to"), "n_reports")


def nowcast_counts(versions: DataFrame, as_of: dt.datetime, horizon: int = 26) -> DataFrame:
    """Counts as known at ``as_of``, scaled by how counts of that age grew.

    ``versions`` are rows of ``count_versions``.  A key's age is the number of
    whole weeks since its Date.  For every disease and age below ``horizon``,
    the growth is the sum of counts known one week later over the sum known at
    that age, over the keys that have both.  Each version is repeated for the
    ages at which it held, so growth needs no join, and its sums combine
    map-side.
    """
    now = F.unix_micros(F.lit(as_of).cast("timestamp"))
    # Date at midnight UTC, whatever the session's time zone.
    since = now - F.datediff("Date", F.lit("1970-01-01").cast("date")).cast("bigint") * 86_400_000_000
    weeks = lambda micros: F.call_function("div", micros, F.lit(WEEK_MICROS).cast("bigint"))
    started, ended = now - F.unix_micros("valid_from"), now - F.unix_micros("valid_to")
    known = (versions.withColumn("since", since).filter((F.col("since") >= 0) & (started >= 0))
             .withColumn("age_weeks", weeks(F.col("since")).cast("int")))
    # Age a - i weeks ago lies in the version if it began i weeks ago or earlier.
    first = F.greatest(F.lit(0), F.col("age_weeks") - weeks(started))
    last = F.col("age_weeks") - F.when(ended >= 0, weeks(ended) + 1).otherwise(0)
    last = F.least(last, F.lit(horizon))
    ages = F.when(first <= last, F.sequence(first, F.greatest(first, last)))
    held = known.select(*KEY, F.col(COUNT).alias("count"), F.explode(ages).alias("age"))
    # Ages of a key follow each other without gaps once it is reported.
    later = F.lead("count").over(Window.partitionBy(*KEY).orderBy("age"))
    pairs = held.withColumn("later", later).filter(F.col("later").isNotNull())
    sums = pairs.groupBy("Disease", "age").agg(F.sum("count").alias("count"), F.sum("later").alias("later"))
    growth = F.when(F.col("count") > 0, F.col("later") / F.col("count")).otherwise(1.0)
    by_disease = sums.groupBy("Disease").agg(F.map_from_entries(F.collect_list(F.struct("age", growth))).alias("growth"))
    current = known.filter(F.col("valid_to").isNull() | (ended < 0))
    to_come = F.when(F.col("age_weeks") < horizon, F.sequence("age_weeks", F.lit(horizon - 1)))
    factor = F.aggregate(F.coalesce(to_come, F.array().cast("array<int>")), F.lit(1.0), lambda x, age: x * F.coalesce(
        F.try_element_at("growth", age.cast("bigint")), F.lit(1.0)))
    rows = current.join(bounded_broadcast(by_disease), "Disease", "left").select(
        *KEY, "age_weeks", F.col(COUNT).alias("reported"), factor.alias("factor"))
    return rows.withColumn("estimate", F.col("reported") * F.col("factor"))
