"""Seasonal ARIMA jobs: tuning, training, registry, prediction and backtests.

Series are national weekly totals (key Disease) or regional sums (key
Disease, Region).  Fitting runs in ``mapInPandas`` over (series, order) rows;
every expensive result is written once to the run's warehouse folder and read
back, so each fit runs exactly once per job, and a lost executor costs only
the tasks it held.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiweek.functions import ids
from epiweek.functions.dates import hour_floor
from epiweek.operators import forecasting as FC
from epiweek.operators import registry as RG
from epiweek.operators import series as S
from epiweek.operators.plan_utils import bounded_broadcast
from epiweek.plans.common import table, warehouse_for
from epiweek.schemas import MODEL_STATES, ORDER_COLS
from epiweek.sources.warehouse import Warehouse

DEFAULT_RUN_TS = dt.datetime(2025, 1, 5, 23, 0, tzinfo=dt.timezone.utc)
# Run time that forecasts of stored models are stamped with by default.
FORECAST_RUN_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_TOKEN = "00000000-0000-4000-8000-000000000000"
REGIONAL_ORDERS = (1, 1, 1, 1, 1, 1, 52)
RECENT_ORDERS = (1, 1, 0, 1, 1, 1, 52)
NATIONAL = ["Disease"]
REGIONAL = ["Disease", "Region"]


# ---------------------------------------------------------------- inputs

def national(spark: SparkSession, tables_dir: str, codes: list[str] | None = None) -> DataFrame:
    """(Disease, Date, value) national weekly totals."""
    return (S.weekly_totals(table(spark, tables_dir, "occurrences"), codes)
            .withColumnRenamed("Total_Occurrences", "value"))


def regional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(Disease, Region, Date, value) regional weekly sums."""
    return S.regional_series(table(spark, tables_dir, "occurrences")).select(
        "Disease", "Region", "Date", "value")


def pack_parts(labelled: DataFrame, keys: list[str], parts: dict[str, list[str]]) -> DataFrame:
    """Pack each series into value arrays per group of split labels.

    ``parts`` maps an output column to the labels it holds, e.g.
    ``{"train": ["train"], "actual": ["holdout"]}``; each array is in date
    order.  Also returns ``last_date`` per part (``<name>_last``) and the
    dates of every part (``<name>_dates``).
    """
    pts = F.sort_array(F.collect_list(F.struct("Date", F.col("value").cast("double").alias("v"),
                                               "split")))
    out = labelled.groupBy(*keys).agg(pts.alias("_pts"))
    cols = [*keys]
    for name, labels in parts.items():
        sel = F.filter("_pts", _labelled_as(labels))
        cols += [F.transform(sel, lambda x: x["v"]).alias(name),
                 F.transform(sel, lambda x: x["Date"]).alias(name + "_dates")]
    return out.select(*cols).select("*", *[_last(n + "_dates").alias(n + "_last") for n in parts])


def _labelled_as(labels: list[str]):
    return lambda x: x["split"].isin(labels)


def _last(col: str) -> F.Column:
    return F.when(F.size(col) > 0, F.element_at(F.col(col), -1))


def with_orders(df: DataFrame, orders: tuple[int, ...], cand_idx: int = 0) -> DataFrame:
    return df.select("*", F.lit(cand_idx).alias("cand_idx"),
                     *[F.lit(int(v)).alias(c) for c, v in zip(ORDER_COLS, orders)])


def grid_for(grid: str | list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Candidate orders by grid name, or as given."""
    if isinstance(grid, str):
        return FC.grid_rows(grid)
    return [tuple(int(v) for v in o) for o in grid]


# ---------------------------------------------------------------- tuning

def tune(labelled: DataFrame, keys: list[str], grid: list[tuple[int, ...]], wh: Warehouse, name: str,
         constrained: bool, train_labels: list[str], test_labels: list[str]) -> DataFrame:
    """Score every grid candidate per series, write the scores, return winners."""
    packed = pack_parts(labelled, keys, {"train": train_labels, "actual": test_labels})
    scored, _ = FC.grid_search(packed.select(*keys, "train", "actual"), grid, keys, constrained)
    wh.overwrite(scored, name)
    return FC.pick_best(wh.read(name), keys)


def tune_sarima_grid(spark: SparkSession, tables_dir: str, grid: str = "production",
                     months: int = 3, run_ts: dt.datetime = DEFAULT_RUN_TS,
                     token: str = DEFAULT_TOKEN, warehouse: str | None = None) -> DataFrame:
    """Quarterly tuning: grid search per national series on a 3-month holdout.

    Candidates are fitted without stationarity or invertibility constraints
    on rows before the cutoff and scored on the rest.  One tuning document
    per code is written (``tunning_results``, JSON partitioned by code), so a
    new run replaces only the codes it tuned.
    """
    wh = warehouse_for(spark, "tune_sarima_grid", warehouse)
    labelled = S.holdout_split(national(spark, tables_dir), months, "tune")
    best = tune(labelled, NATIONAL, grid_for(grid), wh, "tuning_scores",
                constrained=False, train_labels=["train"], test_labels=["holdout"])
    docs = RG.tuning_documents(best.filter(F.col("status") == "ok"), run_ts, token)
    (docs.withColumn("code", F.col("disease_code"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("code").json(wh.path("tunning_results")))
    return best.select(*NATIONAL, "cand_idx", *ORDER_COLS, "mse", "mae", "r2", "status")


def budgeted_search(spark: SparkSession, tables_dir: str, grid: str = "production",
                    trials: int = 20, seed: int = 42, months: int = 3,
                    warehouse: str | None = None) -> DataFrame:
    """Tuning on at most ``trials`` candidates per series.

    Each series tries the candidates with the smallest seeded hash of
    (seed, Disease, cand_idx): a repeatable choice that does not depend on
    partitioning.
    """
    wh = warehouse_for(spark, "budgeted_search", warehouse)
    labelled = S.holdout_split(national(spark, tables_dir), months, "tune")
    packed = pack_parts(labelled, NATIONAL, {"train": ["train"], "actual": ["holdout"]})
    g = grid_for(grid)
    size = len(g)
    ranked = F.array_sort(F.transform(
        F.array(*[F.lit(i) for i in range(size)]),
        lambda c: F.struct(F.xxhash64(F.lit(seed), F.col("Disease"), c).alias("h"),
                           c.alias("c"))))
    chosen = F.transform(F.slice(ranked, 1, trials), lambda x: x["c"])
    rows = (packed.select("Disease", "train", "actual", chosen.alias("cands"))
            .withColumn("h", F.size("actual")))
    scored = FC.fit_candidates(rows, NATIONAL, constrained=False, score=True, grid=g, models=False)
    wh.overwrite(scored, "budget_scores")
    best = FC.pick_best(wh.read("budget_scores"), NATIONAL)
    return best.select(*NATIONAL, "cand_idx", *ORDER_COLS, "mse", "mae", "r2", "status",
                       F.lit(min(trials, size)).cast("int").alias("n_tried"))


def regional_grid_search(spark: SparkSession, tables_dir: str, grid: str = "production",
                         months: int = 3, warehouse: str | None = None) -> DataFrame:
    """Grid search per (Disease, Region) series on a 3-month holdout."""
    wh = warehouse_for(spark, "regional_grid_search", warehouse)
    labelled = S.holdout_split(regional(spark, tables_dir), months, "tune", keys=REGIONAL)
    best = tune(labelled, REGIONAL, grid_for(grid), wh, "regional_scores",
                constrained=False, train_labels=["train"], test_labels=["holdout"])
    return best.select(*REGIONAL, "cand_idx", *ORDER_COLS, "mse", "mae", "r2", "status")


# ---------------------------------------------------------------- fixed orders

def fit_forecast(packed: DataFrame, keys: list[str], orders: tuple[int, ...], h: int,
                 constrained: bool, wh: Warehouse, name: str) -> DataFrame:
    """Fit ``orders`` on each packed ``train`` array and forecast ``h`` steps.

    Returns one row per (series, step) with Date = last date + 7*step.
    """
    # The last date travels with its series, so that the history is read once.
    rows = (with_orders(packed, orders).dropna(subset=keys)
            .withColumns({"h": F.lit(int(h)), "last_date": _last("train_dates")}))
    wh.overwrite(FC.fit_candidates(rows, [*keys, "last_date"], constrained=constrained), name)
    return FC.steps_frame(wh.read(name), keys, "last_date")


def forecast_sarima_series(spark: SparkSession, tables_dir: str,
                           orders: tuple[int, ...] = REGIONAL_ORDERS, h: int = 8,
                           constrained: bool = True, warehouse: str | None = None) -> DataFrame:
    """One fit per national series with the given orders; h weekly forecasts."""
    wh = warehouse_for(spark, "forecast_sarima_series", warehouse)
    packed = pack_parts(national(spark, tables_dir).withColumn("split", F.lit("all")),
                        NATIONAL, {"train": ["all"]})
    return fit_forecast(packed, NATIONAL, orders, h, constrained, wh, "national_fits")


def regional_forecast(spark: SparkSession, tables_dir: str,
                      orders: tuple[int, ...] = REGIONAL_ORDERS, h: int = 10,
                      constrained: bool = True, warehouse: str | None = None) -> DataFrame:
    """Ten weekly forecasts for every (Disease, Region) series."""
    wh = warehouse_for(spark, "regional_forecast", warehouse)
    packed = pack_parts(regional(spark, tables_dir).withColumn("split", F.lit("all")),
                        REGIONAL, {"train": ["all"]})
    return fit_forecast(packed, REGIONAL, orders, h, constrained, wh, "regional_fits")


def fit_sarima_series(spark: SparkSession, tables_dir: str, grid: str = "sandbox",
                      constrained: bool = True, warehouse: str | None = None) -> DataFrame:
    """Fit and store one model per (national series, order), with status.

    The stored rows (``sarima_fits``) hold the coefficients; a failing fit is
    reported and never stops the others.
    """
    wh = warehouse_for(spark, "fit_sarima_series", warehouse)
    packed = pack_parts(national(spark, tables_dir).withColumn("split", F.lit("all")),
                        NATIONAL, {"train": ["all"]})
    g = grid_for(grid)
    rows = (packed.select("Disease", "train", FC.candidate_blocks(g).alias("cands"))
            .withColumn("h", F.lit(0)))
    fitted = FC.fit_candidates(rows, NATIONAL, constrained=constrained, grid=g)
    n_obs = packed.select("Disease", F.size("train").alias("n_obs"),
                          F.col("train_last").alias("last_date"))
    wh.overwrite(fitted.drop("forecast").join(n_obs, "Disease"), "sarima_fits")
    return wh.read("sarima_fits").select("Disease", "cand_idx", *ORDER_COLS, "n_obs", "last_date",
                                         "status", "sse", "coefficients")


def recent_forecast(spark: SparkSession, tables_dir: str, as_of: str | dt.date | None = None,
                    months: int = 6, orders: tuple[int, ...] = RECENT_ORDERS, h: int = 4,
                    warehouse: str | None = None) -> DataFrame:
    """Fit a fixed model on each disease's last ``months`` months and give
    ``h`` forecasts truncated toward zero; results are appended to the
    short-forecast table.  ``as_of`` defaults to the latest week on record."""
    wh = warehouse_for(spark, "recent_forecast", warehouse)
    totals = national(spark, tables_dir)
    if as_of is None:
        as_of = totals.agg(F.max("Date")).first()[0]
    window = S.recent_window(totals, as_of, months).withColumn("split", F.lit("all"))
    packed = pack_parts(window, NATIONAL, {"train": ["all"]})
    steps = fit_forecast(packed, NATIONAL, orders, h, True, wh, "recent_fits")
    out = steps.select("Disease", "step", "Date",
                       F.col("forecast").cast("bigint").alias("Weekly_Average_incidence"),
                       "status")
    wh.append(out, "short_forecasts")
    return out


# ---------------------------------------------------------------- backtests

def backtest(labelled: DataFrame, keys: list[str], grid: list[tuple[int, ...]], wh: Warehouse,
             prefix: str) -> DataFrame:
    """Tune on validation, refit on train + validation, forecast the test span.

    Forecasts are rounded half to even before scoring; per-series MSE and R²
    are written to ``<prefix>_metrics`` and the rows replace
    ``<prefix>_results``.
    """
    best = tune(labelled, keys, grid, wh, prefix + "_scores", constrained=True,
                train_labels=["train"], test_labels=["validation"])
    packed = pack_parts(labelled, keys, {"train": ["train", "validation"], "actual": ["test"],
                                         "val": ["validation"]})
    ready = (packed.filter((F.size("val") > 0) & (F.size("actual") > 0))
             .join(best.filter(F.col("status") == "ok").select(*keys, "cand_idx", *ORDER_COLS),
                   keys)
             .withColumn("h", F.size("actual")))
    fitted = FC.fit_candidates(ready.select(*keys, "cand_idx", *ORDER_COLS, "train", "h"), keys,
                               constrained=True)
    pairs = (fitted.join(ready.select(*keys, "actual", "actual_dates"), keys)
             .select(*keys, "status", F.posexplode("actual_dates").alias("i", "Date"),
                     "actual", "forecast")
             .select(*keys, "Date",
                     F.get(F.col("actual"), F.col("i")).cast("bigint").alias("Original_incidence"),
                     F.bround(F.get(F.col("forecast"), F.col("i")), 0).cast("bigint")
                     .alias("Predicted_incidence")))
    wh.overwrite(pairs, prefix + "_results")
    results = wh.read(prefix + "_results")
    from epiweek.operators.metrics import forecast_metrics

    wh.overwrite(forecast_metrics(results, keys, "Original_incidence", "Predicted_incidence"),
                 prefix + "_metrics")
    return results


def backtest_sarima(spark: SparkSession, tables_dir: str, train_end: str = "2024-02-29",
                    val_end: str = "2024-07-31", grid: str = "sandbox",
                    warehouse: str | None = None) -> DataFrame:
    """Train / validation / test backtest per national series."""
    wh = warehouse_for(spark, "backtest_sarima", warehouse)
    labelled = S.three_way_split(national(spark, tables_dir), train_end, val_end)
    res = backtest(labelled, NATIONAL, grid_for(grid), wh, "backtest")
    return res.select("Date", "Disease", "Original_incidence", "Predicted_incidence")


def regional_backtest(spark: SparkSession, tables_dir: str, train_end: str = "2024-02-29",
                      val_end: str = "2024-07-31", grid: str = "sandbox",
                      warehouse: str | None = None) -> DataFrame:
    """The same backtest for every (Disease, Region) series."""
    wh = warehouse_for(spark, "regional_backtest", warehouse)
    labelled = S.three_way_split(regional(spark, tables_dir), train_end, val_end)
    res = backtest(labelled, REGIONAL, grid_for(grid), wh, "regional_backtest")
    return res.select("Date", "Disease", "Region", "Original_incidence", "Predicted_incidence")


# ---------------------------------------------------------------- registry

def artifact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind, disease code and model id of every stored artifact path."""
    return RG.artifact_keys(table(spark, tables_dir, "artifacts"))


def latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each disease's model with the greatest id (text order)."""
    return RG.latest_model(artifact_keys(spark, tables_dir))


def latest_model_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest model per disease with the last training date of its sidecar."""
    arts = table(spark, tables_dir, "artifacts")
    return RG.latest_model_metadata(RG.latest_model(RG.artifact_keys(arts)), arts)


def read_tuning_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning orders and validation metrics of the stored tuning documents."""
    arts = table(spark, tables_dir, "artifacts")
    return RG.read_tuning_results(RG.artifact_keys(arts), arts)


def attach_params(spark: SparkSession, tables_dir: str, tuning_dir: str | None = None,
                  history: DataFrame | None = None) -> DataFrame:
    """National series rows of diseases with a complete tuning result.

    Tuning results come from the stored artifacts, or from the documents a
    tuning run wrote under ``tuning_dir``; the series from the stored
    occurrences, or from a newer ``history``.
    """
    tuned = (RG.read_tuning_folder(spark, tuning_dir) if tuning_dir
             else read_tuning_results(spark, tables_dir))
    complete = tuned.filter(F.greatest(*[F.col(c).isNull() for c in ORDER_COLS]) == F.lit(False))
    orders = complete.select(F.col("disease_code").alias("Disease"), *ORDER_COLS)
    totals = S.weekly_totals(table(spark, tables_dir, "occurrences") if history is None else history)
    return totals.join(bounded_broadcast(orders), "Disease", "inner").select(
        "Disease", "Date", "Total_Occurrences", *ORDER_COLS)


def write_run(wh: Warehouse, df: DataFrame, name: str, run_id: str) -> None:
    """Store the rows of one run; a rerun with the same id replaces them."""
    wh.overwrite(df.withColumn("run_id", F.lit(run_id)), name, partition_by=["run_id"])


def run_id_of(run_ts: dt.datetime, token: str) -> str:
    return f"{run_ts:%Y%m%dT%H%M%S}-{token}"


def train_models(spark: SparkSession, tables_dir: str, run_ts: dt.datetime, token: str,
                 wh: Warehouse, months: int = 3, tuning_dir: str | None = None,
                 history: DataFrame | None = None) -> DataFrame:
    """Fit each tuned national series on all but its last ``months`` months,
    score the holdout and register the model.

    Writes, in order: fitted states (``model_states``), sidecars
    (``model_sidecars``, JSON), metric and parameter rows, and last the
    ``model_runs`` rows, so a reader of the registry never sees a model
    whose state is missing.
    """
    series = attach_params(spark, tables_dir, tuning_dir, history).withColumnRenamed(
        "Total_Occurrences", "value")
    labelled = S.holdout_split(series, months, "train")
    packed = pack_parts(labelled, NATIONAL, {"train": ["train"], "actual": ["holdout"],
                                             "all": ["train", "holdout"]})
    orders = series.select("Disease", *ORDER_COLS).distinct()
    rows = (packed.join(orders, "Disease")
            .withColumn("cand_idx", F.lit(0)).withColumn("h", F.size("actual")))
    fitted = FC.fit_candidates(rows, NATIONAL, constrained=True, score=True)
    ts = F.lit(run_ts).cast("timestamp")
    mid = ids.model_id(ts, ids.derived_token(F.lit(token), F.col("Disease")))
    status = F.when(F.col("status") == "ok", "ok").otherwise("failed")
    result = (fitted.join(packed.select("Disease", "train", "all", "train_last", "all_last",
                                        F.size("train").alias("n_train"),
                                        F.size("actual").alias("n_holdout")), "Disease")
              .select("Disease", mid.alias("model_id"), *ORDER_COLS, "coefficients", "converged",
                      F.col("train").alias("train_values"), F.col("all").alias("all_values"),
                      F.col("train_last").alias("train_end"),
                      F.col("all_last").alias("last_training_date"),
                      F.col("n_train").cast("int"), F.col("n_holdout").cast("int"),
                      RG.order_text("p", "d", "q").alias("order"),
                      RG.order_text("sp", "sd", "sq", "s").alias("seasonal_order"),
                      "mse", "mae", "r2", status.alias("status")))
    wh.overwrite(result, "training_results")
    done = wh.read("training_results")
    ok = done.filter(F.col("status") == "ok")
    states = ok.select("model_id", F.col("Disease").alias("disease_code"), *ORDER_COLS,
                       "coefficients", "converged", "train_values", "all_values", "train_end",
                       "last_training_date", ts.alias("created_at"))
    run_id = run_id_of(run_ts, token)
    write_run(wh, states.select(*[f.name for f in MODEL_STATES.fields]), "model_states", run_id)
    (ok.select(F.date_format("last_training_date", "yyyy-MM-dd").alias("last_training_date"),
               "model_id", F.col("Disease").alias("disease_code"), F.lit(run_id).alias("run_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
     .json(wh.path("model_sidecars")))
    metrics = ok.select("model_id", F.explode(F.array(
        *[F.struct(F.lit(n).alias("metric_name"), F.col(n).cast("double").alias("metric_value"))
          for n in ("r2", "mae", "mse")])).alias("m")).select("model_id", "m.*")
    write_run(wh, metrics, "model_metrics", run_id)
    params = ok.select("model_id", F.explode(F.array(
        F.struct(F.lit("order").alias("parameter_name"), F.col("order").alias("parameter_value")),
        F.struct(F.lit("seasonal_order").alias("parameter_name"),
                 F.col("seasonal_order").alias("parameter_value")))).alias("x")).select(
        "model_id", "x.*")
    write_run(wh, params, "model_parameters", run_id)
    path = F.format_string("pipeline/model_for_%s/%s.joblib", F.col("Disease"), F.col("model_id"))
    runs = ok.select("model_id", F.lit("SARIMA Model").alias("name"),
                     F.lit(wh.path("models")).alias("gcs_path"), path.alias("model_path"),
                     F.col("Disease").alias("disease_code"), ts.alias("created_at"))
    write_run(wh, runs, "model_runs", run_id)
    return done


def train_and_register(spark: SparkSession, tables_dir: str,
                       run_ts: dt.datetime = DEFAULT_RUN_TS, token: str = DEFAULT_TOKEN,
                       tuning_dir: str | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Weekly training job over the tuned national series (tuning results
    from the stored artifacts, or from a tuning run's ``tuning_dir``)."""
    wh = warehouse_for(spark, "train_and_register", warehouse)
    done = train_models(spark, tables_dir, run_ts, token, wh, tuning_dir=tuning_dir)
    return done.select("Disease", "model_id", "train_end", "last_training_date", "n_train",
                       "n_holdout", "order", "seasonal_order", "mse", "mae", "r2", "status")


def forecast_states(states: DataFrame, h: int, anchor: str) -> DataFrame:
    """Forecast ``h`` steps from stored model states.

    'holdout' continues from the end of the training rows; 'latest' first
    runs the fitted coefficients over the held-out weeks and continues from
    the last week.
    """
    if anchor not in ("holdout", "latest"):
        raise ValueError("anchor must be 'holdout' or 'latest'")
    values = "train_values" if anchor == "holdout" else "all_values"
    schema = T.StructType([T.StructField("model_id", T.StringType()),
                           T.StructField("forecast", T.ArrayType(T.DoubleType()))])

    def run(batches):
        import numpy as np
        import pandas as pd

        from epiweek.operators import sarima_kernel as K

        for pdf in batches:
            if not len(pdf):
                continue
            series = [np.asarray(v, dtype=np.float64) for v in pdf[values]]
            orders = K.Orders.of(pdf[ORDER_COLS].to_numpy(dtype=np.int64))
            coef = [np.asarray(c, dtype=np.float64) for c in pdf["coefficients"]]
            fc = K.forecast(series, orders, coef, h)
            yield pd.DataFrame({"model_id": pdf["model_id"],
                                "forecast": [list(map(float, r)) for r in fc]})

    from epiweek.session import ship_package

    ship_package(states.sparkSession)
    return states.select("model_id", *ORDER_COLS, "coefficients", values).mapInPandas(run, schema)


def predict_from_registry(wh: Warehouse, run_ts: dt.datetime, token: str, h: int = 8,
                          anchor: str = "latest") -> DataFrame:
    """Forecasts of each disease's latest registered model, stored in
    ``predictions``.  Only models with a ``model_runs`` row are used."""
    runs = wh.read("model_runs").select("model_id", "disease_code")
    latest = (runs.groupBy("disease_code").agg(F.max("model_id").alias("model_id")))
    states = wh.read("model_states").join(latest, ["model_id", "disease_code"], "left_semi")
    fc = forecast_states(states, h, anchor)
    rows = (states.select("model_id", "disease_code", "last_training_date").join(fc, "model_id"))
    return store_predictions(wh, rows, run_ts, token)


def store_predictions(wh: Warehouse, forecasts: DataFrame, run_ts: dt.datetime, token: str) -> DataFrame:
    """Label forecasts (model_id, disease_code, last_training_date, forecast)
    by week, add them to ``predictions``, and return this run's rows."""
    run_id = run_id_of(run_ts, token)
    rows = forecasts.select(
        "model_id", hour_floor(F.lit(run_ts).cast("timestamp")).alias("inference_date"), "disease_code",
        "last_training_date", F.posexplode("forecast").alias("i", "v")).select(
        "model_id", "inference_date",
        F.date_add("last_training_date", ((F.col("i") + 1) * 7).cast("int")).alias("date"),
        F.col("v").alias("predicted_occurrence"), F.col("disease_code").alias("Disease"))
    write_run(wh, rows, "predictions", run_id)
    return wh.read("predictions").filter(F.col("run_id") == run_id).drop("run_id")


def continue_series(state, h: int) -> list[float]:
    """The next ``h`` values of a stored seasonal ARIMA state.

    The model is A(B) y = M(B) e in the shift B to the previous week, with
    earlier values and errors, and all future errors, taken as zero."""
    import numpy as np

    def seasonal(coefficients, sign):
        out = np.zeros(len(coefficients) * state.s + 1)
        out[::max(state.s, 1)][:len(coefficients) + 1] = [1.0, *(sign * c for c in coefficients)]
        return out

    lags = np.convolve([1.0, *(-c for c in state.ar)], seasonal(state.sar, -1.0))
    for _ in range(state.d):
        lags = np.convolve(lags, [1.0, -1.0])
    for _ in range(state.sd):
        lags = np.convolve(lags, seasonal([1.0], -1.0))
    errors = np.convolve([1.0, *state.ma], seasonal(state.sma, 1.0))
    y = np.r_[np.zeros(len(lags)), state.last_values, np.zeros(h)]
    e = np.r_[np.zeros(len(errors)), state.last_errors, np.zeros(h)]
    for k in range(h, 0, -1):
        i, j = len(y) - k, len(e) - k
        y[i] = errors[1:] @ e[j - len(errors) + 1:j][::-1] - lags[1:] @ y[i - len(lags) + 1:i][::-1]
    return y[len(y) - h:].tolist()


def predict_latest(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = FORECAST_RUN_TS,
                   token: str = DEFAULT_TOKEN, h: int = 8, warehouse: str | None = None) -> DataFrame:
    """Eight weekly forecasts per disease from its latest stored model,
    labelled from the model's last training date.  Nothing is trained; a
    disease whose latest model has no stored state is skipped."""
    from epiweek.session import ship_package

    ship_package(spark)
    wh = warehouse_for(spark, "predict_latest", warehouse)
    columns = ["d", "sd", "s", "ar", "ma", "sar", "sma", "last_values", "last_errors"]
    states = table(spark, tables_dir, "model_states").select("model_id", *columns)

    def run(batches):
        import pandas as pd

        for pdf in batches:
            yield pd.DataFrame({"disease_code": pdf["disease_code"], "model_id": pdf["model_id"],
                                "last_training_date": pdf["last_training_date"],
                                "forecast": [continue_series(state, h) for state in pdf.itertuples()]})

    rows = latest_model_metadata(spark, tables_dir).join(states, "model_id").mapInPandas(
        run, "disease_code string, model_id string, last_training_date date, forecast array<double>")
    return store_predictions(wh, rows, run_ts, token)


def weekly_train_predict(spark: SparkSession, tables_dir: str,
                         run_ts: dt.datetime = DEFAULT_RUN_TS, token: str = DEFAULT_TOKEN,
                         anchor: str = "latest", warehouse: str | None = None) -> DataFrame:
    """Train and register a model per tuned series, then forecast 8 weeks."""
    wh = warehouse_for(spark, "weekly_train_predict", warehouse)
    train_models(spark, tables_dir, run_ts, token, wh)
    return predict_from_registry(wh, run_ts, token, 8, anchor)


# Expected-result SQL (DuckDB dialect) for the registry queries.

ARTIFACT_KEYS_SQL = r"""
SELECT path,
       CASE WHEN regexp_full_match(path, 'pipeline/model_for_([0-9]+)/(.+)_metadata\.json')
                 THEN 'sidecar'
            WHEN regexp_full_match(path, 'pipeline/model_for_([0-9]+)/(.+)\.joblib') THEN 'model'
            WHEN regexp_full_match(path, 'tunning_results/([0-9]+)/([0-9]+)_params\.json')
                 THEN 'tuning'
            ELSE 'other' END AS kind,
       CASE WHEN regexp_full_match(path, 'pipeline/model_for_([0-9]+)/(.+)_metadata\.json')
              OR regexp_full_match(path, 'pipeline/model_for_([0-9]+)/(.+)\.joblib')
                 THEN regexp_extract(path, '^pipeline/model_for_([0-9]+)/', 1)
            WHEN regexp_full_match(path, 'tunning_results/([0-9]+)/([0-9]+)_params\.json')
                 THEN regexp_extract(path, '^tunning_results/([0-9]+)/', 1) END AS disease_code,
       CASE WHEN regexp_full_match(path, 'pipeline/model_for_([0-9]+)/(.+)_metadata\.json')
                 THEN regexp_extract(path, '^pipeline/model_for_[0-9]+/(.+)_metadata\.json$', 1)
            WHEN regexp_full_match(path, 'pipeline/model_for_([0-9]+)/(.+)\.joblib')
                 THEN regexp_extract(path, '^pipeline/model_for_[0-9]+/(.+)\.joblib$', 1)
       END AS model_id
FROM artifacts
"""

LATEST_MODEL_SQL = f"""
WITH k AS ({ARTIFACT_KEYS_SQL})
SELECT disease_code, max(model_id) AS model_id, arg_max(path, model_id) AS path
FROM k WHERE kind = 'model' GROUP BY disease_code
"""

LATEST_MODEL_METADATA_SQL = f"""
WITH l AS ({LATEST_MODEL_SQL}),
     s AS (SELECT l.disease_code, l.model_id,
                  CASE WHEN json_valid(a.body)
                       THEN json_extract_string(a.body, '$.last_training_date') END AS t
           FROM l JOIN artifacts a ON a.path = replace(l.path, '.joblib', '_metadata.json'))
SELECT disease_code, model_id, CAST(try_strptime(t, '%Y-%m-%d') AS DATE) AS last_training_date
FROM s
WHERE regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(t, '%Y-%m-%d') IS NOT NULL
"""

_ORDER_KEYS = [("p", "p"), ("d", "d"), ("q", "q"), ("P", "sp"), ("D", "sd"), ("Q", "sq"),
               ("s", "s")]

READ_TUNING_RESULTS_SQL = f"""
WITH k AS ({ARTIFACT_KEYS_SQL}),
     t AS (SELECT k.disease_code, a.body FROM k JOIN artifacts a USING (path)
           WHERE k.kind = 'tuning' AND json_valid(a.body) AND json_type(a.body) = 'OBJECT')
SELECT disease_code, json_extract_string(body, '$.model_id') AS model_id,
       TRY_CAST(json_extract_string(body, '$.created_at') AS TIMESTAMP) AS created_at,
       """ + ",\n       ".join(
    f"CASE WHEN regexp_full_match(json_extract_string(body, '$.best_params.{key}'), '-?[0-9]+') "
    f"THEN TRY_CAST(json_extract_string(body, '$.best_params.{key}') AS INTEGER) END AS {col}"
    for key, col in _ORDER_KEYS) + """,
       """ + ",\n       ".join(
    f"CASE WHEN json_type(body, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
    f"THEN CAST(json_extract(body, '$.{key}') AS DOUBLE) END AS {col}"
    for key, col in [("MSE", "mse"), ("MAE", "mae"), ("R_squared", "r_squared")]) + """
FROM t
"""

ATTACH_PARAMS_SQL = f"""
WITH r AS ({READ_TUNING_RESULTS_SQL}),
     t AS (SELECT Disease, Date, CAST(sum(Current_Week_Occurrence_Count) AS BIGINT) AS Total_Occurrences
           FROM occurrences GROUP BY ALL)
SELECT t.Disease, t.Date, t.Total_Occurrences, r.p, r.d, r.q, r.sp, r.sd, r.sq, r.s
FROM t JOIN r ON t.Disease = r.disease_code
WHERE r.p IS NOT NULL AND r.d IS NOT NULL AND r.q IS NOT NULL AND r.sp IS NOT NULL
  AND r.sd IS NOT NULL AND r.sq IS NOT NULL AND r.s IS NOT NULL
"""
