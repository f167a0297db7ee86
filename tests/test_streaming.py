"""The ingest stream: restarts resume, replays add nothing, late files load."""

from __future__ import annotations

import datetime as dt
import os
import time

from epiweek.plans.loads import BATCH_COLUMNS, staging_table
from epiweek.schemas import OCCURRENCES, REPORT_FILES
from epiweek.sources.warehouse import Warehouse
from epiweek.streaming.ingest import start_ingest
from tests.test_reports import GOOD


def land(spark, folder, rank, rows):
    """Write one job's files as one Parquet file with an ordered mtime."""
    path = os.path.join(folder, f"job-{rank:03d}")
    spark.createDataFrame(rows, REPORT_FILES).coalesce(1).write.parquet(path)
    stamp = time.time() - 1000 + rank
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def body(text: str) -> bytearray:
    return bytearray(text.encode("latin-1"))


def test_stream_restart_replay_and_late_file(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    history = spark.createDataFrame([("370", "Maine", 5, dt.date(2024, 1, 6))], OCCURRENCES)
    staging = staging_table(history, wh)
    landing = str(tmp_path / "landing")
    checkpoint = str(tmp_path / "checkpoint")
    ts = dt.datetime(2024, 1, 8)
    job1 = [(1, "j1", "j1/2024_week01_table370.txt", body(GOOD), ts)]
    land(spark, landing, 1, job1)
    start_ingest(spark, f"{landing}/*/*.parquet", staging, checkpoint).awaitTermination()
    first = staging.appended().collect()
    assert sorted(r.Region for r in first) == ["New York City", "Ohio", "Texas", "Utah", "Vermont"]

    # a replay of job 1 under a new job id, and a report for a week years old
    late = GOOD.replace("January 06, 2024", "March 04, 2017")
    land(spark, landing, 2, [(2, "j2", "j2/2024_week01_table370.txt", body(GOOD), ts),
                             (3, "j2", "j2/2017_week09_table370.txt", body(late), ts)])
    start_ingest(spark, f"{landing}/*/*.parquet", staging, checkpoint).awaitTermination()
    rows = staging.appended().select(*BATCH_COLUMNS, "job_id").collect()
    assert len(rows) == 11
    added = [r for r in rows if r.job_id == "j2"]
    assert {r.Date for r in added} == {dt.date(2017, 3, 4)}
    assert len(added) == 6

    # restarting with nothing new adds nothing
    start_ingest(spark, f"{landing}/*/*.parquet", staging, checkpoint).awaitTermination()
    assert staging.appended().count() == 11


def test_replayed_micro_batch_replaces_its_rows(spark, tmp_path):
    from epiweek.streaming.ingest import load_micro_batch

    wh = Warehouse(spark, str(tmp_path / "wh"))
    staging = staging_table(spark.createDataFrame([], OCCURRENCES), wh)
    files = spark.createDataFrame(
        [(1, "j1", "j1/2024_week01_table370.txt", body(GOOD), dt.datetime(2024, 1, 8))],
        REPORT_FILES)
    load_micro_batch(files, 7, staging)
    once = sorted(tuple(r) for r in staging.appended().collect())
    load_micro_batch(files, 7, staging)
    assert sorted(tuple(r) for r in staging.appended().collect()) == once
    assert len(once) == 6
    load_micro_batch(files, 8, staging)
    assert staging.appended().count() == 6
