"""The weekly run as one job."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from epiweek.plans import models, weekly
from epiweek.schemas import ARTIFACTS, OCCURRENCES, REPORT_FILES
from tests.test_revisions import report

START = dt.date(2024, 1, 6)


@pytest.fixture()
def tables(spark, tmp_path):
    """A made-up history that rises by one a week, two new weekly reports, a
    bad file, and a tuning document for a random walk."""
    week = lambda i: START + dt.timedelta(days=7 * i)
    at = dt.datetime(2024, 12, 30, tzinfo=dt.timezone.utc)
    history = [("370", "Maine", i + 1, week(i)) for i in range(50)] + [("5", "Maine", 1, week(i)) for i in range(50)]
    files = [(i, "j", f"j/{i}_table370.txt", bytearray(report(week(i), {"Maine": str(i + 1)})), at) for i in (49, 50, 51)]
    order = dict(zip("pdqPDQs", (0, 1, 0, 0, 0, 0, 4)))
    doc = json.dumps({"disease_code": "370", "model_id": "x", "created_at": "2024-12-01T00:00:00", "best_params": order})
    folder = tmp_path / "tables"
    spark.createDataFrame(history, OCCURRENCES).write.parquet(f"{folder}/occurrences.parquet")
    spark.createDataFrame([*files, (99, "j", "j/bad_table370.txt", bytearray(b"junk"), at)], REPORT_FILES).write.parquet(f"{folder}/report_files.parquet")
    spark.createDataFrame([("tunning_results/370/370_params.json", doc, 10, at)], ARTIFACTS).write.parquet(f"{folder}/artifacts.parquet")
    return str(folder)


def test_forecasts_follow_the_new_reports(spark, tables, tmp_path):
    wh = str(tmp_path / "wh")
    runs = [sorted(weekly.weekly_refresh(spark, tables, warehouse=wh).collect(), key=lambda r: r.date) for _ in range(2)]
    for rows in runs:
        assert [r.date for r in rows] == [START + dt.timedelta(days=7 * (51 + i)) for i in range(1, 9)]
        assert {(r.Disease, r.predicted_occurrence, r.inference_date) for r in rows} == {("370", 52.0, dt.datetime(2025, 1, 1))}
    assert spark.read.parquet(f"{wh}/staging").count() == 2
    exported = spark.read.option("header", True).csv(f"{wh}/training_data")
    assert exported.where("Disease = '370'").count() == 52


def test_without_new_reports_it_is_the_model_flow(spark, tables, tmp_path):
    known = spark.read.parquet(f"{tables}/report_files.parquet").where("file_id = 49 OR file_id = 99")
    known.write.parquet(f"{tmp_path}/old/report_files.parquet")
    for name in ("occurrences", "artifacts"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tmp_path}/old/{name}.parquet")
    refreshed = weekly.weekly_refresh(spark, f"{tmp_path}/old").collect()
    trained = models.weekly_train_predict(spark, f"{tmp_path}/old", run_ts=models.FORECAST_RUN_TS).collect()
    assert sorted(refreshed) == sorted(trained) and len(trained) == 8
