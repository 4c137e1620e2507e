"""Checks of the weekly model over the predictions that its runs have stored."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundkit.functions.dates import season_year, strict_date
from moundkit.operators import model as mdl
from moundkit.operators.drift import prediction_drift
from moundkit.operators.features import add_earlier_features
from moundkit.operators.labels import label_pitches
from moundkit.session import new_work_dir
from moundkit.sources.tables import read_table

log = logging.getLogger(__name__)


def weekly_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly run's predictions and held-out error against the run before."""
    return prediction_drift(read_table(spark, data_dir, "weekly_predictions"))


WEEKLY_PREDICTION_DRIFT_SQL = """
WITH p AS (
  SELECT execution_date, CASE WHEN NOT isnan(prediction) THEN prediction END AS x, CASE WHEN NOT isnan(target) THEN target END AS y
  FROM weekly_predictions),
runs AS (
  SELECT execution_date, lag(execution_date) OVER (ORDER BY execution_date) AS previous_date, count(x) AS predictions,
         avg(x) AS mean_prediction, sqrt(avg((y - x) * (y - x))) AS rmse
  FROM p GROUP BY execution_date),
points AS (
  SELECT r.execution_date, p.x, CAST(p.execution_date = r.execution_date AS INTEGER) AS own
  FROM runs r JOIN p ON p.execution_date IN (r.execution_date, r.previous_date) WHERE p.x IS NOT NULL AND r.previous_date IS NOT NULL),
reached AS (
  SELECT execution_date, sum(own) OVER upto / nullif(sum(own) OVER whole, 0) AS a,
         sum(1 - own) OVER upto / nullif(sum(1 - own) OVER whole, 0) AS b
  FROM points WINDOW whole AS (PARTITION BY execution_date),
                     upto AS (PARTITION BY execution_date ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT r.execution_date, r.previous_date, r.predictions, r.mean_prediction, r.rmse,
       r.mean_prediction - q.mean_prediction AS mean_change, r.rmse - q.rmse AS rmse_change, d.distance
FROM runs r LEFT JOIN runs q ON r.previous_date = q.execution_date
LEFT JOIN (SELECT execution_date, max(abs(a - b)) AS distance FROM reached GROUP BY 1) d ON r.execution_date = d.execution_date
"""


CHALLENGER_SCHEMA = ("execution_date string, train_rows long, test_rows long, stored_rmse double, challenger_rmse double, "
                     "baseline_rmse double")


def challenger_sides(predictions: DataFrame, latest: str) -> tuple[DataFrame, DataFrame]:
    """Training rows from the runs before ``latest``, without any pitch of that run, and its own rows for the test."""
    usable = predictions.where(mdl.usable_row())
    newest = predictions.where(F.col("execution_date") == latest)
    train = usable.where(F.col("execution_date") < latest).join(newest.select("pitch_id").distinct(), "pitch_id", "left_anti")
    return train, usable.where((F.col("execution_date") == latest) & mdl.present("prediction"))


def check_challenger(predictions: DataFrame, settings: mdl.GBTSettings | None = None) -> DataFrame:
    """One row: the error of the latest run's stored predictions, of a model fitted on earlier runs, and of their mean target.

    Errors are null without test rows, and those that need training rows without these. No runs give no row.
    """
    spark = predictions.sparkSession
    latest = predictions.agg(F.max("execution_date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], CHALLENGER_SCHEMA)
    train, test = challenger_sides(predictions, latest)
    folder = new_work_dir(spark, "challenger")
    train.select("pitch_id", *mdl.MODEL_FEATURES, "target").write.parquet(folder)
    train = spark.read.parquet(folder)
    train_rows, mean = train.agg(F.count(F.lit(1)), F.avg("target")).first()
    scored = test.withColumnRenamed("prediction", "stored")
    if train_rows:
        scored = mdl.score(mdl.fit(train, settings), scored)
    else:
        scored = scored.withColumn("prediction", F.lit(None).cast("double"))

    def rmse(predicted):
        return F.sqrt(F.avg(F.pow(F.col("target") - predicted, 2)))

    return scored.agg(F.count(F.lit(1)).alias("test_rows"), rmse(F.col("stored")).alias("stored_rmse"),
                      rmse(F.col("prediction")).alias("challenger_rmse"), rmse(F.lit(mean).cast("double")).alias("baseline_rmse")).select(
        F.lit(latest).alias("execution_date"), F.lit(train_rows).cast("long").alias("train_rows"), "test_rows",
        "stored_rmse", "challenger_rmse", "baseline_rmse")


def challenger_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a model fitted on earlier weekly runs would have predicted the latest run better than the stored one."""
    return check_challenger(read_table(spark, data_dir, "weekly_predictions"))


FORECAST_COLUMNS = ["pitch_id", "game_date", "speed_diff", "az_diff", "ax_diff", "target", "prediction"]


def forecast_latest_season(labelled: DataFrame, settings: mdl.GBTSettings | None = None) -> DataFrame:
    """Predictions for the latest season's pitches by a model fitted on all earlier seasons.

    Every pitch has the features that could be known before its day. Without an
    earlier season there is nothing to fit, and no row.
    """
    spark = labelled.sparkSession
    dated = labelled.where(strict_date("game_date").isNotNull())
    rows = mdl.materialize_model_input(add_earlier_features(dated), new_work_dir(spark, "forecast")).rows
    rows = rows.withColumn("season", season_year("game_date"))
    latest = rows.agg(F.max("season")).first()[0]
    newest, train = rows.where(F.col("season") == latest), rows.where(F.col("season") < latest)
    mean = train.agg(F.avg("target")).first()[0]
    if mean is None:
        return rows.withColumn("prediction", F.lit(None).cast("double")).select(*FORECAST_COLUMNS).where("false")
    scored = mdl.score(mdl.fit(train, settings), newest)
    report = mdl.held_out_rmse(scored, mean).first()
    log.info("forecast of season %d: RMSE %s over %d pitches (mean baseline %s)", latest, report["rmse"], report["test_rows"], report["baseline_rmse"])
    return scored.select(*FORECAST_COLUMNS)


def next_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest season as a model of the earlier ones would have predicted it."""
    return forecast_latest_season(label_pitches(read_table(spark, data_dir, "pitches"), read_table(spark, data_dir, "run_values")))
