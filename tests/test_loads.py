"""Insert-only loads: new keys only, earliest job wins, reruns add nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epiweek.plans.loads import ingest_reports, load_batches, staging_table
from epiweek.schemas import OCCURRENCES, REPORT_FILES
from epiweek.sources.warehouse import Warehouse
from tests.test_reports import GOOD

D = dt.date(2024, 1, 6)


def test_insert_only_keeps_staging_and_duplicates(spark, warehouse):
    wh = Warehouse(spark, warehouse)
    history = spark.createDataFrame([("370", "Maine", 5, D)], OCCURRENCES)
    staging = staging_table(history, wh)
    batch = spark.createDataFrame(
        [("370", "Maine", 9, D, "j1"), ("370", "Ohio", 7, D, "j1"), ("370", "Ohio", 7, D, "j1")],
        "Disease string, Region string, Current_Week_Occurrence_Count bigint, Date date, "
        "job_id string")
    positions = spark.createDataFrame([("j1", 0)], "job_id string, job_started int")
    added = load_batches(batch, positions, staging, wh).collect()
    assert sorted((r.Region, r.Current_Week_Occurrence_Count) for r in added) == [
        ("Ohio", 7), ("Ohio", 7)]
    assert load_batches(batch, positions, staging, wh).count() == 0
    assert staging.read().filter(F.col("Region") == "Maine").first()[2] == 5


def test_earliest_job_wins_a_new_key(spark, warehouse):
    wh = Warehouse(spark, warehouse)
    staging = staging_table(spark.createDataFrame([], OCCURRENCES), wh)
    batch = spark.createDataFrame(
        [("1", "A", 1, D, "late"), ("1", "A", 2, D, "early"), ("1", "A", 3, D, "early"),
         ("1", "B", 4, D, "late")],
        "Disease string, Region string, Current_Week_Occurrence_Count bigint, Date date, "
        "job_id string")
    positions = spark.createDataFrame([("early", 1), ("late", 2)], "job_id string, job_started int")
    added = sorted((r.Region, r.Current_Week_Occurrence_Count, r.job_id)
                   for r in load_batches(batch, positions, staging, wh).collect())
    assert added == [("A", 2, "early"), ("A", 3, "early"), ("B", 4, "late")]


def test_report_ingest_twice_appends_once(spark, warehouse):
    wh = Warehouse(spark, warehouse)
    ts = dt.datetime(2024, 1, 8)
    files = spark.createDataFrame(
        [(0, "j1", "j1/2024_week01_table370.txt", bytearray(GOOD.encode("latin-1")), ts),
         (1, "j2", "j2/2024_week01_table370.txt",
          bytearray(GOOD.replace("Maine\t5", "Maine\t6").encode("latin-1")),
          ts + dt.timedelta(days=1)),
         (2, "j2", "j2/bad.txt", bytearray(b"junk"), ts + dt.timedelta(days=1))], REPORT_FILES)
    history = spark.createDataFrame([("370", "Ohio", 1, dt.date(2024, 1, 6))], OCCURRENCES)
    staging = staging_table(history, wh)
    first = ingest_reports(files, staging, wh).collect()
    assert len(first) == 5
    assert {r.job_id for r in first} == {"j1"}
    assert ingest_reports(files, staging, wh).count() == 0
    assert wh.read("quarantine").count() == 1
    assert {r.job_id for r in wh.read("raw").collect()} == {"j2"}
    # One row per job with data rows, so that no later step looks for them in the batches.
    assert {(r.job_id, r.job_started) for r in wh.read("job_positions").collect()} == {("j1", ts), ("j2", ts + dt.timedelta(days=1))}
