"""Modelling jobs: feature matrix, splits, scaling, baselines and per-site models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airgrid.functions.columns import one_hot_columns
from airgrid.functions.vocabulary import MIN_COVERAGE_ROWS, WEATHER_COLUMNS
from airgrid.operators import bayes as B
from airgrid.operators import features as Fe
from airgrid.operators import linear as L
from airgrid.operators import splits as S
from airgrid.operators import trees as Tr
from airgrid.operators.metrics import score_table
from airgrid.operators.pooled import pooled_forecast
from airgrid.plans.preparation import dataset
from airgrid.plans.profiles import top_sites
from airgrid.session import checkpointed, work_dir
from airgrid.sources.experiments import read_experiment, write_experiment

FEATURES = Fe.FEATURE_COLUMNS
SPLIT_KEY = ["site_code", "ts"]


def features_table(
    spark: SparkSession, data_dir: str, pollutant: str = "88101", min_rows: int = MIN_COVERAGE_ROWS
) -> DataFrame:
    return Fe.model_features(dataset(spark, data_dir, pollutant, min_rows))


def build_model_features(
    spark: SparkSession, data_dir: str, pollutant: str = "88101", min_rows: int = MIN_COVERAGE_ROWS
) -> DataFrame:
    """Per-site feature matrix of one pollutant: 55 features, the target and its scaled form."""
    return features_table(spark, data_dir, pollutant, min_rows)


def minmax_scale(spark: SparkSession, data_dir: str, pollutant: str = "88101", min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """The target scaled to [0, 1] per site, with the site's minimum and maximum."""
    f = features_table(spark, data_dir, pollutant, min_rows).select("site_code", "ts", "y")
    return Fe.minmax_scale(f, "y", "y_scaled", keep_range=True).select("site_code", "ts", "y", "y_scaled", "min", "max")


def standard_scale(spark: SparkSession, data_dir: str, pollutant: str = "88101", min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Weather columns z-scored per site with the population deviation."""
    f = features_table(spark, data_dir, pollutant, min_rows).select("site_code", "ts", *WEATHER_COLUMNS)
    return Fe.standard_scale(f, WEATHER_COLUMNS)


def time_split(spark: SparkSession, data_dir: str, pollutant: str = "88101", train: float = 0.8,
               min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """First 80% of each site's rows train, the rest test, with the 1-based position."""
    f = features_table(spark, data_dir, pollutant, min_rows).select(*SPLIT_KEY)
    return S.time_split(f, train).select("site_code", "ts", "seq", "split")


def random_split(spark: SparkSession, data_dir: str, pollutant: str = "88101", test: float = 0.25, seed: int = 23,
                 min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Seeded shuffled split with exactly ceil(test * n) test rows per site."""
    f = features_table(spark, data_dir, pollutant, min_rows).select(*SPLIT_KEY)
    return S.random_split(f, test, seed).select("site_code", "ts", "split")


def holdout_split(spark: SparkSession, data_dir: str, pollutant: str = "88101", mode: str = "time",
                  min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Train, validation and final 10% holdout per site."""
    f = features_table(spark, data_dir, pollutant, min_rows).select(*SPLIT_KEY)
    return S.holdout_split(f, mode).select("site_code", "ts", "split")


def kfold_assign(spark: SparkSession, data_dir: str, pollutant: str = "88101", k: int = 3,
                 min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Contiguous folds over each site's training rows, larger folds first."""
    f = features_table(spark, data_dir, pollutant, min_rows).select(*SPLIT_KEY)
    train = S.holdout_split(f, "time").filter(F.col("split") == "train")
    return S.kfold(train, k).select("site_code", "ts", "fold")


def scaled_persistence(spark: SparkSession, data_dir: str, pollutant: str = "88101",
                       min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Persistence on validation and holdout rows with the lag min-max scaled within each split."""
    f = features_table(spark, data_dir, pollutant, min_rows).select("site_code", "ts", "y_scaled", "y_24h")
    s = S.holdout_split(f, "time").filter(F.col("split").isin("validation", "holdout"))
    s = Fe.minmax_scale(s, "y_24h", "p", by=["site_code", "split"])
    return score_table(s, ["site_code", "split"], "y_scaled", "p")


def prev_day_aggregate(spark: SparkSession, data_dir: str, pollutant: str = "88101",
                       aggregate: Callable[[Column], Column] = F.median, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """The pollutant with an aggregate of the caller's choice over the site's latest earlier day, from whole site-years."""
    rows = dataset(spark, data_dir, pollutant, min_rows, "full_year_readings").select("site_code", "ts", F.col("value").alias("y"))
    return Fe.prev_day_aggregate(rows, aggregate).select("site_code", "ts", "y", "prev_value")


# ---------------------------------------------------------------- linear models


def _coef_rows(with_fit: bool) -> T.StructType:
    fields = [T.StructField("site_code", T.StringType()), T.StructField("term", T.StringType()),
              T.StructField("coef", T.DoubleType())]
    if with_fit:
        fields += [T.StructField("n", T.LongType()), T.StructField("r2", T.DoubleType())]
    return T.StructType(fields)


def _ols_job(rows: DataFrame, features: list[str]) -> DataFrame:
    stats = L.site_stats(rows, ["site_code"], features + ["y"])
    k = len(features) + 1
    schema = _coef_rows(True)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        n = int(r["n"])
        mean, com = np.asarray(r["mean"]), np.asarray(r["com"]).reshape(k, k)
        b0, w, r2 = L.ols_from_stats(n, mean, com, constant=r["lo"][-1] == r["hi"][-1])
        terms = ["intercept", *features]
        return pd.DataFrame(
            {"site_code": r["site_code"], "term": terms, "coef": [b0, *w.tolist()], "n": n, "r2": r2}
        )

    return stats.groupBy("site_code").applyInPandas(solve, schema)


def ols_weather(spark: SparkSession, data_dir: str, pollutant: str = "88101", min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Per-site least squares of the pollutant on the five weather columns."""
    rows = dataset(spark, data_dir, pollutant, min_rows).select("site_code", *WEATHER_COLUMNS, F.col("value").alias("y"))
    return _ols_job(rows, WEATHER_COLUMNS)


def ols_calendar(spark: SparkSession, data_dir: str, pollutant: str = "88101", min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Per-site least squares on weather plus hour, weekday and month indicators (minimum norm)."""
    ds = dataset(spark, data_dir, pollutant, min_rows)
    rows = ds.select("site_code", *WEATHER_COLUMNS, *one_hot_columns("ts"), F.col("value").alias("y"))
    return _ols_job(rows, WEATHER_COLUMNS + Fe.CALENDAR_COLUMNS)


def _fit_rows(spark, data_dir, pollutant, min_rows) -> DataFrame:
    f = features_table(spark, data_dir, pollutant, min_rows)
    return S.holdout_split(f, "time")


def ridge_coefficients(rows: DataFrame, features: list[str], target: str, alpha: float, scaler: str) -> DataFrame:
    """Per-site ridge fit: one row per site with intercept, weight, centre and scale arrays."""
    stats = L.site_stats(rows, ["site_code"], features + [target])
    k = len(features) + 1
    schema = T.StructType(
        [
            T.StructField("site_code", T.StringType()),
            T.StructField("b0", T.DoubleType()),
            T.StructField("w", T.ArrayType(T.DoubleType())),
            T.StructField("centre", T.ArrayType(T.DoubleType())),
            T.StructField("scale", T.ArrayType(T.DoubleType())),
        ]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        b0, w, centre, scale = L.ridge_from_stats(
            int(r["n"]), np.asarray(r["mean"]), np.asarray(r["com"]).reshape(k, k), np.asarray(r["lo"]),
            np.asarray(r["hi"]), alpha, scaler,
        )
        return pd.DataFrame({"site_code": [r["site_code"]], "b0": [b0], "w": [w.tolist()], "centre": [centre.tolist()],
                             "scale": [scale.tolist()]})

    return stats.groupBy("site_code").applyInPandas(solve, schema)


def ridge_fit(spark: SparkSession, data_dir: str, pollutant: str = "88101", alpha: float = 1.0, scaler: str = "standard",
              min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Per-site ridge regression of the scaled target on scaled features, fitted on the first 90%."""
    rows = _fit_rows(spark, data_dir, pollutant, min_rows).filter(F.col("split") != "holdout")
    coefs = ridge_coefficients(rows, FEATURES, "y_scaled", alpha, scaler)
    terms = F.array(F.lit("intercept"), *[F.lit(c) for c in FEATURES])
    values = F.concat(F.array("b0"), F.col("w"))
    return coefs.select("site_code", F.explode(F.arrays_zip(terms.alias("term"), values.alias("coef"))).alias("e")).select(
        "site_code", F.col("e.term").alias("term"), F.col("e.coef").alias("coef")
    )


def ridge_holdout_forecast(spark: SparkSession, data_dir: str, pollutant: str = "88101", alpha: float = 1.0,
                           scaler: str = "standard", store: str | None = None,
                           min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Each site's ridge fit applied to its final 10% of rows, next to the actuals.

    With ``store`` the forecasts and per-site scores are written as experiment
    results (model ``ridge``).
    """
    rows = _fit_rows(spark, data_dir, pollutant, min_rows)
    coefs = ridge_coefficients(rows.filter(F.col("split") != "holdout"), FEATURES, "y_scaled", alpha, scaler)
    hold = rows.filter(F.col("split") == "holdout").join(coefs, "site_code", "inner")
    pred = hold.select("site_code", "ts", F.col("y_scaled").alias("actual"), L.linear_prediction(FEATURES).alias("predicted"))
    if store is not None:
        tagged = pred.withColumns({"model": F.lit("ridge"), "pollutant": F.lit(pollutant), "split": F.lit("holdout")})
        write_experiment(tagged, store, "predictions")
        write_experiment(score_table(tagged, ["model", "pollutant", "site_code", "split"]), store, "results")
    return pred


def bayesian_regression(spark: SparkSession, data_dir: str, pollutant: str = "88101", k: int = 4,
                        min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Posterior of a pooled linear model of the pollutant on wind direction and speed.

    Pooled over the ``k`` sites with the most rows.  Spark aggregates the
    sufficient statistics; the posterior is then integrated exactly over the
    noise scale.
    """
    rows = top_sites(dataset(spark, data_dir, pollutant, min_rows), k)
    cols = ["wind_dir", "wind_speed", "value"]
    stats = L.site_stats(rows.withColumn("_all", F.lit(1)), ["_all"], cols).collect()
    schema = "param string, mean double, sd double, n bigint"
    if not stats:
        return spark.createDataFrame([], schema)
    r = stats[0]
    n = int(r["n"])
    xtx, xty, yty = B.gram_from_stats(n, np.asarray(r["mean"]), np.asarray(r["com"]).reshape(3, 3))
    b_mean, b_sd, e_mean, e_sd = B.posterior(n, xtx, xty, yty)
    out = [("a", float(b_mean[0]), float(b_sd[0]), n), ("b", float(b_mean[1]), float(b_sd[1]), n),
           ("c", float(b_mean[2]), float(b_sd[2]), n), ("eps", e_mean, e_sd, n)]
    return spark.createDataFrame(out, schema)


# ---------------------------------------------------------------- trees


def random_forest_forecast(spark: SparkSession, data_dir: str, pollutant: str = "88101", seed: int = 23,
                           min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Per-site random forest forecast of the scaled pollutant on validation and holdout rows."""
    return Tr.fit_and_forecast(_fit_rows(spark, data_dir, pollutant, min_rows), FEATURES, "y_scaled", Tr.random_forest(), seed)


def gradient_boosting_forecast(spark: SparkSession, data_dir: str, pollutant: str = "88101", seed: int = 23,
                               min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Per-site gradient-boosted trees forecast of the scaled pollutant on validation and holdout rows."""
    return Tr.fit_and_forecast(_fit_rows(spark, data_dir, pollutant, min_rows), FEATURES, "y_scaled", Tr.gradient_boosting(), seed)


def decision_tree_forecast(spark: SparkSession, data_dir: str, pollutant: str = "88101", seed: int = 23,
                           min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Per-site regression tree grown to pure leaves on the first 90% of rows, scored on the holdout.

    One row per site with the holdout scores of the tree's forecasts.
    """
    rows = _fit_rows(spark, data_dir, pollutant, min_rows)
    found = Tr.fit_and_forecast(rows, FEATURES, "y_scaled", Tr.decision_tree(), seed, ("train", "validation"))
    return score_table(found, ["site_code", "split"])


def feature_importance(spark: SparkSession, data_dir: str, pollutant: str = "88101", seed: int = 23,
                       min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Importance of each of the 55 features in each site's forest."""
    rows = _fit_rows(spark, data_dir, pollutant, min_rows).filter("split = 'train'")
    trees = checkpointed(Tr.fit_trees(rows, FEATURES, "y_scaled", {"random_forest": Tr.random_forest()}, seed))
    return Tr.tree_importances(trees, FEATURES).select("site_code", "feature", "importance")


def pooled_site_forecast(spark: SparkSession, data_dir: str, pollutant: str = "88101", store: str | None = None,
                         seed: int = 23, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Forecasts of one model for all sites, from whole site-years of raw readings.

    The forecasts and their per-site scores are written as experiment results (model ``pooled``) to
    ``store``, by default a new folder of this run, and the forecasts are returned from there.
    """
    rows = S.holdout_split(Fe.model_features(dataset(spark, data_dir, pollutant, min_rows, "full_year_readings")), "time")
    root = store or work_dir(spark, "pooled-experiment")
    preds = checkpointed(pooled_forecast(rows, FEATURES, "y_scaled", seed))
    if preds.isEmpty():
        return preds
    tagged = preds.withColumns({"model": F.lit("pooled"), "pollutant": F.lit(pollutant)})
    write_experiment(tagged, root, "predictions")
    write_experiment(score_table(tagged, ["model", "pollutant", "site_code", "split"]), root, "results")
    return read_experiment(spark, root, "predictions", "pooled", pollutant).select(preds.columns)
