"""History checks and insert-only loads shuffle the rows once, by key."""

from __future__ import annotations

import datetime as dt

from epiweek.operators.loads import insert_new
from epiweek.operators.series import ignored_revisions, staging_duplicate_keys
from epiweek.schemas import KEY, OCCURRENCES
from tests.frames import spark_rows

WEEK, NEXT = dt.date(2024, 1, 6), dt.date(2024, 1, 13)


def shuffles(df) -> int:
    """Exchanges that deal rows out by area, in a plan that has not run yet."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning(" in line and "Region" in line and "Reused" not in line for line in plan.splitlines())


def test_duplicate_keys(spark):
    rows = [("370", "Maine", n, WEEK) for n in (4, 4, 7)] + [("370", "Ohio", 2, WEEK), ("370", "Ohio", 2, WEEK), ("370", "Utah", 1, WEEK)]
    found = staging_duplicate_keys(spark.createDataFrame(rows, OCCURRENCES))
    assert shuffles(found) == 1
    assert spark_rows(found) == [("370", "Maine", WEEK, 3, 2, 4, 7), ("370", "Ohio", WEEK, 2, 1, 2, 2)]


def test_ignored_revisions(spark):
    staging = spark.createDataFrame([("370", "Maine", 4, WEEK), ("370", "Maine", 9, WEEK), ("370", "Ohio", 2, WEEK)], OCCURRENCES)
    sent = [("a", "Maine", 4, WEEK), ("a", "Maine", 5, WEEK), ("b", "Maine", 5, WEEK), ("b", "Maine", 5, WEEK), ("b", "Ohio", 2, WEEK),
            ("b", "Utah", 3, WEEK), ("b", "Ohio", 3, NEXT)]
    batches = spark.createDataFrame([("370", area, n, day, job) for job, area, n, day in sent], "Disease string, Region string, Current_Week_Occurrence_Count bigint, Date date, job_id string")
    found = ignored_revisions(batches, staging)
    assert shuffles(found) == 1
    assert spark_rows(found) == [("a", "370", "Maine", WEEK, 5, 4, 9), ("b", "370", "Maine", WEEK, 5, 4, 9)]


def test_new_keys_come_from_the_earliest_job(spark):
    staging = spark.createDataFrame([("370", "Maine", 4, WEEK)], OCCURRENCES)
    batch = spark.createDataFrame([("370", "Maine", 5, WEEK, 1), ("370", "Ohio", 6, WEEK, 2), ("370", "Ohio", 7, WEEK, 2), ("370", "Ohio", 8, WEEK, 3)],
                                  "Disease string, Region string, Current_Week_Occurrence_Count bigint, Date date, job int")
    # Every side of a join is dealt out, so that no broadcast hides a shuffle.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = insert_new(batch, staging, order_cols=["job"])
        assert shuffles(found) == 2
        assert spark_rows(found.select(*KEY, "Current_Week_Occurrence_Count")) == [("370", "Ohio", WEEK, 6), ("370", "Ohio", WEEK, 7)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
