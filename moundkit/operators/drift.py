"""How a weekly run's stored predictions differ from those of the run before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundkit.operators.ids import in_ranges, range_offsets
from moundkit.operators.joins import bounded_broadcast, materialize_small
from moundkit.operators.model import present


def run_summary(predictions: DataFrame) -> DataFrame:
    """Per run: the run before it, its scored rows, their mean, and the error where the target is known.

    The window runs over one row per week, not over predictions.
    """
    scored = present("prediction")
    error = F.when(scored & present("target"), F.pow(F.col("target") - F.col("prediction"), 2))
    runs = predictions.groupBy("execution_date").agg(
        F.count(F.when(scored, 1)).alias("predictions"), F.avg(F.when(scored, F.col("prediction"))).alias("mean_prediction"),
        F.sqrt(F.avg(error)).alias("rmse"))
    return runs.withColumn("previous_date", F.lag("execution_date").over(Window.orderBy("execution_date")))


def distribution_gaps(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, the largest difference between its and the previous run's share of predictions up to any value.

    Predictions are counted per run and value, laid out in ranges of both, and
    summed up within each range; what lies before a range is added from the
    ranges' totals. So no run has to fit into one task, and the result is exact.
    """
    # Each run's values count twice: for itself, and as what came before the next run.
    turns = runs.select("execution_date", F.lead("execution_date").over(Window.orderBy("execution_date")).alias("next_date"))
    value = (F.col("prediction") + 0.0).alias("value")  # -0.0 and 0.0 are one value
    counts = predictions.where(present("prediction")).groupBy("execution_date", value).agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("long")
    points = (counts.join(F.broadcast(turns), "execution_date")
              .select("value", F.inline(F.array(
                  F.struct(F.col("execution_date").alias("run"), F.col("n").alias("own"), zero.alias("before")),
                  F.struct(F.col("next_date").alias("run"), zero.alias("own"), F.col("n").alias("before")))))
              .where("run IS NOT NULL").groupBy("run", "value").agg(F.sum("own").alias("own"), F.sum("before").alias("before")))
    ranges = in_ranges(points, ["run", "value"])
    sums = ["own", "before"]
    offsets = range_offsets(ranges, ["run"], {f"{c}_earlier": F.sum(c) for c in sums}).drop("_first")
    so_far = Window.partitionBy("run", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    reached = ranges.select("run", "_range", *(F.sum(c).over(so_far).alias(c) for c in sums)).join(bounded_broadcast(offsets), ["run", "_range"])
    totals = F.broadcast(ranges.groupBy("run").agg(*(F.sum(c).alias(f"{c}_total") for c in sums)))
    share = {c: (F.col(c) + F.col(f"{c}_earlier")) / F.nullif(F.col(f"{c}_total"), zero) for c in sums}
    return reached.join(totals, "run").groupBy(F.col("run").alias("execution_date")).agg(
        F.max(F.abs(share["own"] - share["before"])).alias("distance"))


def prediction_drift(predictions: DataFrame) -> DataFrame:
    """One row per run with its changes against the run before, however many weeks that lies back.

    The first run has no changes, and neither has a run that lacks the rows for one.
    """
    runs = materialize_small(run_summary(predictions), "run-summary")
    earlier = runs.select(F.col("execution_date").alias("previous_date"), F.col("mean_prediction").alias("_mean"), F.col("rmse").alias("_rmse"))
    return (runs.join(F.broadcast(earlier), "previous_date", "left").join(distribution_gaps(predictions, runs), "execution_date", "left")
            .select("execution_date", "previous_date", "predictions", "mean_prediction", "rmse",
                    (F.col("mean_prediction") - F.col("_mean")).alias("mean_change"), (F.col("rmse") - F.col("_rmse")).alias("rmse_change"),
                    "distance"))
