"""Model jobs against exact expectations: closed-form grids and the
train-then-predict flow on a small built warehouse."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
import pytest
from epiweek.plans import models
from epiweek.schemas import ARTIFACTS, OCCURRENCES


def closed_form(y: np.ndarray, order, h: int) -> np.ndarray:
    p, d, q, sp, sd, sq, s = order
    n = len(y) - 1
    out = []
    for step in range(1, h + 1):
        k = math.ceil(step / s)
        if (d, sd) == (0, 0):
            out.append(0.0)
        elif (d, sd) == (1, 0):
            out.append(y[n])
        elif (d, sd) == (0, 1):
            out.append(y[n + step - k * s] if n + step - k * s >= 0 else np.nan)
        else:
            out.append(y[n + step - k * s] + k * (y[n] - y[n - s]))
    return np.array(out, dtype=float)


@pytest.fixture()
def small_warehouse(spark, tmp_path):
    """A made-up history of one disease (values 1..52 over 2024) and its
    tuning document with order (0,1,0)(0,0,0,4)."""
    saturdays = [dt.date(2024, 1, 6) + dt.timedelta(days=7 * i) for i in range(52)]
    occ = spark.createDataFrame([("370", "Maine", i + 1, d) for i, d in enumerate(saturdays)],
                                OCCURRENCES)
    doc = {"disease_code": "370", "model_id": "x", "created_at": "2024-12-01T00:00:00",
           "best_params": {"p": 0, "d": 1, "q": 0, "P": 0, "D": 0, "Q": 0, "s": 4},
           "MSE": 1.0, "MAE": 1.0, "R_squared": float("nan")}
    arts = spark.createDataFrame(
        [("tunning_results/370/370_params.json", json.dumps(doc), 10,
          dt.datetime(2024, 12, 1))], ARTIFACTS)
    folder = tmp_path / "tables"
    occ.write.parquet(str(folder / "occurrences.parquet"))
    arts.write.parquet(str(folder / "artifacts.parquet"))
    return str(folder)


@pytest.mark.parametrize("anchor,value", [("holdout", 39.0), ("latest", 52.0)])
def test_train_then_predict_anchors(spark, small_warehouse, tmp_path, anchor, value):
    rows = models.weekly_train_predict(spark, small_warehouse, anchor=anchor,
                                       warehouse=str(tmp_path / f"wh-{anchor}")).collect()
    assert len(rows) == 8
    assert sorted(r.date for r in rows)[0] == dt.date(2025, 1, 4)
    assert sorted(r.date for r in rows)[-1] == dt.date(2025, 2, 22)
    assert {r.predicted_occurrence for r in rows} == {value}


def test_training_registers_in_order(spark, small_warehouse, tmp_path):
    wh = str(tmp_path / "wh")
    out = models.train_and_register(spark, small_warehouse, warehouse=wh).collect()
    assert [(r.order, r.seasonal_order, r.n_train, r.n_holdout, r.status) for r in out] == [
        ("(0, 1, 0)", "(0, 0, 0, 4)", 39, 13, "ok")]
    metrics = spark.read.parquet(f"{wh}/model_metrics").collect()
    assert sorted(r.metric_name for r in metrics) == ["mae", "mse", "r2"]
    sidecar = spark.read.json(f"{wh}/model_sidecars").first()
    assert sidecar.last_training_date == "2024-12-28"
    runs = spark.read.parquet(f"{wh}/model_runs").first()
    assert runs.name == "SARIMA Model" and runs.model_id.startswith("202501052300-")


def test_tune_then_train_from_written_documents(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    wh = str(tmp_path / "tune")
    best = {r.Disease: r for r in models.tune_sarima_grid(
        spark, folder, grid="closed_form", warehouse=wh).collect() if r.status == "ok"}
    trained = models.train_and_register(spark, folder, tuning_dir=f"{wh}/tunning_results",
                                        warehouse=str(tmp_path / "train")).collect()
    assert {r.Disease for r in trained} == set(best)
    for r in trained:
        b = best[r.Disease]
        assert r.order == f"({b.p}, {b.d}, {b.q})"
        assert r.seasonal_order == f"({b.sp}, {b.sd}, {b.sq}, {b.s})"


def test_reruns_replace_their_rows(spark, small_warehouse, tmp_path):
    runs = [models.weekly_train_predict(spark, small_warehouse, warehouse=str(tmp_path / "wh")).count() for _ in range(2)]
    assert runs == [8, 8]
    assert spark.read.parquet(f"{tmp_path}/wh/model_runs").count() == 1


def test_forecasts_continue_stored_states(spark, tmp_path):
    """Closed forms: a random walk with season 2, an AR(1), and an MA(1)."""
    states = [("202401010000-a", 1, 1, 2, [], [], [], [], [1.0, 5.0, 2.0], []),
              ("202401010000-b", 0, 0, 0, [0.5], [], [], [], [8.0], []),
              ("202401010000-c", 0, 0, 0, [], [0.5], [], [], [8.0], [4.0])]
    arrays = "ar array<double>, ma array<double>, sar array<double>, sma array<double>, last_values array<double>, last_errors array<double>"
    spark.createDataFrame(states, f"model_id string, d int, sd int, s int, {arrays}").write.parquet(f"{tmp_path}/model_states.parquet")
    bodies = []
    for code, model in [("1", "a"), ("2", "b"), ("3", "c"), ("4", "missing")]:
        path = f"pipeline/model_for_{code}/202401010000-{model}"
        bodies += [(f"{path}.joblib", None), (f"{path}_metadata.json", '{"last_training_date": "2024-01-06"}')]
    arts = [(path, body, 1, dt.datetime(2024, 1, 6)) for path, body in bodies]
    spark.createDataFrame(arts, ARTIFACTS).write.parquet(f"{tmp_path}/artifacts.parquet")
    for _ in range(2):
        rows = models.predict_latest(spark, str(tmp_path), h=3, warehouse=f"{tmp_path}/wh").orderBy("Disease", "date").collect()
        assert [r.predicted_occurrence for r in rows] == [6.0, 3.0, 7.0, 4.0, 2.0, 1.0, 2.0, 0.0, 0.0]
    assert rows[0].date == dt.date(2024, 1, 13)
    assert not (tmp_path / "wh" / "model_runs").exists()


WALK = (0, 1, 0, 0, 0, 0, 4)


def test_jobs_on_a_random_walk(spark, small_warehouse, tmp_path):
    """With order (0,1,0) every forecast is the last value, 52."""
    wh = str(tmp_path / "wh")
    national = models.forecast_sarima_series(spark, small_warehouse, orders=WALK, h=3, warehouse=wh).collect()
    regional = models.regional_forecast(spark, small_warehouse, orders=WALK, h=3, warehouse=wh).collect()
    assert {r.forecast for r in national + regional} == {52.0} and len(national) == len(regional) == 3
    recent = models.recent_forecast(spark, small_warehouse, orders=WALK, warehouse=wh).collect()
    assert [r.Weekly_Average_incidence for r in recent] == [52] * 4
    budget = models.budgeted_search(spark, small_warehouse, grid="closed_form", trials=2, warehouse=wh).first()
    assert budget.n_tried == 2 and budget.status == "ok"
    searched = models.regional_grid_search(spark, small_warehouse, grid="closed_form", warehouse=wh).first()
    assert (searched.Disease, searched.Region, searched.status) == ("370", "Maine", "ok")
    fits = models.fit_sarima_series(spark, small_warehouse, grid="closed_form", warehouse=wh).collect()
    assert {r.n_obs for r in fits} == {52}


def test_backtests_round_a_random_walk(spark, tmp_path):
    """A made-up series that rises every week: with order (0,1,0)
    every test week is forecast as the last validation week."""
    week = lambda i: dt.date(2024, 1, 6) + dt.timedelta(days=7 * i)
    rows = [("370", area, i + k, week(i)) for i in range(40) for k, area in enumerate(("Maine", "Ohio"))]
    spark.createDataFrame([*rows, ("5", "Maine", 1, week(0))], OCCURRENCES).write.parquet(f"{tmp_path}/t/occurrences.parquet")
    wh = str(tmp_path / "wh")
    national = models.backtest_sarima(spark, f"{tmp_path}/t", grid=[WALK], warehouse=wh).collect()
    tested = [i for i in range(40) if week(i) > dt.date(2024, 7, 31)]
    last = tested[0] - 1
    assert sorted(national) == [(week(i), "370", 2 * i + 1, 2 * last + 1) for i in tested]
    regional = models.regional_backtest(spark, f"{tmp_path}/t", grid=[WALK], warehouse=wh).collect()
    assert sorted(regional) == sorted((week(i), "370", area, i + k, last + k) for i in tested for k, area in enumerate(("Maine", "Ohio")))
    metrics = spark.read.parquet(f"{wh}/backtest_metrics").first()
    assert metrics.mse == pytest.approx(sum((2 * (i - last)) ** 2 for i in tested) / len(tested))


def test_forecasts_are_stamped_with_the_hour(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    at = dt.datetime(2025, 3, 4, 5, 59, 59, tzinfo=dt.timezone.utc)
    assert {r.inference_date for r in models.predict_latest(spark, folder, run_ts=at).collect()} == {dt.datetime(2025, 3, 4, 5)}
    assert {r.inference_date for r in models.predict_latest(spark, folder).collect()} == {dt.datetime(2025, 1, 1)}


def test_forecasts_read_each_series_once(spark, warehouse):
    from epiweek.plans.models import fit_forecast
    from epiweek.sources.warehouse import Warehouse

    read = spark.sparkContext.accumulator(0)

    def count(row):
        read.add(1)
        return row

    weeks = [dt.date(2024, 1, 6) + dt.timedelta(7 * i) for i in range(3)]
    rows = spark.sparkContext.parallelize([("370", [1.0, 2.0, 5.0], weeks), ("5", [4.0, 4.0, 3.0], weeks)], 1).map(count)
    packed = spark.createDataFrame(rows, "Disease string, train array<double>, train_dates array<date>")
    steps = fit_forecast(packed, ["Disease"], (0, 1, 0, 0, 0, 0, 4), 2, True, Warehouse(spark, warehouse), "fits").collect()
    assert sorted((r.Disease, r.Date, r.forecast) for r in steps) == [
        (code, weeks[-1] + dt.timedelta(7 * i), last) for code, last in (("370", 5.0), ("5", 3.0)) for i in (1, 2)]
    assert read.value == 2
