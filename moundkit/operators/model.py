"""Run-value model: inputs, reproducible split, boosted-tree fit, scoring and checks.

The model predicts a pitch's run value from how it differs from the
pitcher's primary fastball plus its own release and movement measurements.
The model is a Spark ML pipeline (``VectorAssembler`` + boosted trees), which can
be saved, reloaded and applied to any DataFrame. Its trees are grown from
distributed histograms (``moundkit.operators.boosting``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moundkit.operators.boosting import fit_boosted_trees
from moundkit.operators.features import add_fastball_features
from moundkit.operators.labels import label_pitches

log = logging.getLogger(__name__)

# Model features, in the order they are packed into the feature vector.
MODEL_FEATURES = ["speed_diff", "az_diff", "ax_diff", "start_speed", "x0", "z0", "ax", "az", "vx0", "vy0", "vz0"]

# Pitch attributes carried next to the features for reporting.
CARRIED = ["pitch_id", "pitcher_id", "pitch_type", "game_date"]


@dataclass
class GBTSettings:
    """Boosted-tree settings: 100 rounds of depth-5 trees, 32 bins, step 0.1, squared loss."""
    max_iter: int = 100
    max_depth: int = 5
    max_bins: int = 32
    step_size: float = 0.1
    loss: str = "squared"
    subsampling_rate: float = 1.0
    seed: int = 42
    features: list[str] = field(default_factory=lambda: list(MODEL_FEATURES))


def present(c: str):
    """The column has a value that is neither null nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def labelled_features(pitches: DataFrame, run_values: DataFrame) -> DataFrame:
    """Labelled pitches with fastball features computed over the labelled rows."""
    return add_fastball_features(label_pitches(pitches, run_values))


def usable_row(features: list[str] = MODEL_FEATURES):
    """The row can train or test a model: target and features are present."""
    return present("target") & features_present(features)


def features_present(features: list[str] = MODEL_FEATURES):
    return reduce(Column.__and__, map(present, features))


def model_rows(labelled: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Rows with a target and all features present (neither null nor NaN)."""
    return labelled.where(usable_row(features)).select(*CARRIED, *features, "target")


@dataclass
class ModelInput:
    rows: DataFrame
    total_rows: int
    dropped_rows: int


def materialize_model_input(labelled: DataFrame, folder: str, features: list[str] = MODEL_FEATURES,
                            split_seed: int | None = None) -> ModelInput:
    """Write the model rows to ``folder`` (new) and count the rows dropped for missing values.

    Several passes read them, so they are written once to shared storage (which
    also cuts the lineage: a lost executor re-reads files instead of re-running
    labelling and features), with their ``split`` if there is a seed for it. The
    drop count is observed during that same write.
    """
    obs = Observation("model_input")
    tagged = labelled.withColumn("_usable", usable_row(features))
    observed = tagged.observe(obs, F.count(F.lit(1)).alias("rows"),
                              F.count(F.when(F.col("_usable"), 1)).alias("kept"))
    rows = observed.where(F.col("_usable")).select(*CARRIED, *features, "target")
    (rows if split_seed is None else with_split(rows, split_seed)).write.parquet(folder)
    m = obs.get
    dropped = m["rows"] - m["kept"]
    log.info("model input: %d rows kept, %d dropped for null or NaN values", m["kept"], dropped)
    return ModelInput(labelled.sparkSession.read.parquet(folder), m["rows"], dropped)


def split_column(key: str = "pitch_id", copy: str = "_copy", seed: int = 42, test_percent: int = 20):
    """'test' or 'train' from a keyed hash: ``md5('<seed>:<key>')``, first 8 hex digits, mod 100.

    The second and later copies of a key add ``:<copy number>`` to the hashed
    text, so each row is drawn by itself, and reruns draw the same.
    """
    more = F.when(F.col(copy) > 1, F.concat(F.lit(":"), F.col(copy).cast("string"))).otherwise("")
    bucket = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"), more)), 1, 8), 16, 10)
    return F.when(bucket.cast("long") % 100 >= 100 - test_percent, "test").otherwise("train")


def with_split(rows: DataFrame, seed: int = 42, key: str = "pitch_id") -> DataFrame:
    """Assign each row its side; the copies of a key are numbered in the order of their values."""
    copies = Window.partitionBy(key).orderBy(*rows.columns)
    return rows.withColumn("_copy", F.row_number().over(copies)).withColumn("split", split_column(key, seed=seed)).drop("_copy")


def build_pipeline(settings: GBTSettings | None = None) -> Pipeline:
    settings = settings or GBTSettings()
    assembler = VectorAssembler(inputCols=settings.features, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="target", predictionCol="prediction",
                       maxIter=settings.max_iter, maxDepth=settings.max_depth, maxBins=settings.max_bins,
                       stepSize=settings.step_size, lossType=settings.loss,
                       subsamplingRate=settings.subsampling_rate, seed=settings.seed)
    return Pipeline(stages=[assembler, gbt])


def assemble(rows: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(rows)


def fit(train: DataFrame, settings: GBTSettings | None = None) -> PipelineModel:
    """The fitted pipeline. Spark's own regressor fits what the histograms don't cover: other losses, subsampling, wide bin numbers."""
    settings = settings or GBTSettings()
    pipeline = build_pipeline(settings)
    if settings.loss != "squared" or settings.subsampling_rate < 1 or settings.max_bins > 256:
        return pipeline.fit(train)
    assembler, gbt = pipeline.getStages()
    return PipelineModel([assembler, fit_boosted_trees(train, settings.features, gbt)])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).drop("features")


def save_model(model: PipelineModel, path: str) -> str:
    """Save the fitted pipeline (assembly included), replacing an earlier save at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def train_mean(scored: DataFrame) -> float | None:
    return scored.where(F.col("split") == "train").agg(F.avg("target")).first()[0]


def rmse_report(scored: DataFrame) -> DataFrame:
    """Held-out RMSE beside the RMSE of always predicting the training mean."""
    return held_out_rmse(scored.where(F.col("split") == "test"), train_mean(scored))


def held_out_rmse(test: DataFrame, mean: float | None) -> DataFrame:
    return test.agg(F.count(F.lit(1)).alias("test_rows"),
                    F.sqrt(F.avg(F.pow(F.col("target") - F.col("prediction"), 2))).alias("rmse"),
                    F.sqrt(F.avg(F.pow(F.col("target") - F.lit(mean), 2))).alias("baseline_rmse"))


def rmse_by(scored: DataFrame, column: str) -> DataFrame:
    return (scored.where(F.col("split") == "test").groupBy(column)
            .agg(F.count(F.lit(1)).alias("test_rows"),
                 F.sqrt(F.avg(F.pow(F.col("target") - F.col("prediction"), 2))).alias("rmse")))


def feature_importance(spark: SparkSession, model: PipelineModel, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Each feature's share of the split gain of the fitted trees (all 0 when there is no split)."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, importances)],
                                 "feature string, importance double")


def fit_summary(spark: SparkSession, train_rows: int, settings: GBTSettings) -> DataFrame:
    return spark.createDataFrame(
        [(train_rows, settings.max_iter, settings.max_depth, settings.max_bins, settings.step_size, settings.features)],
        "train_rows long, iterations int, max_depth int, max_bins int, step_size double, features array<string>")
