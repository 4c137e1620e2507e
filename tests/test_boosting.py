"""Boosted trees grown from histograms: equal to Spark's own where both see the same bins, and free of the rows' layout."""

import math

import numpy as np
from pyspark.sql import functions as F

from moundkit.operators import model as mdl


def flights(spark, count):
    """Made-up rows whose target depends on three of the features."""
    values = [((F.xxhash64("pitch_id", F.lit(i)) % 100003) / 1000.0).alias(c) for i, c in enumerate(mdl.MODEL_FEATURES)]
    return spark.range(count).withColumnRenamed("id", "pitch_id").select("pitch_id", *values).withColumn(
        "target", F.sin(F.col("speed_diff") / 20) + F.when(F.col("z0") > 10, F.col("ax") / 50).otherwise(0.25))


def predictions(model, rows):
    return [r["prediction"] for r in mdl.score(model, rows).orderBy("pitch_id").select("prediction").collect()]


def test_trees_do_not_depend_on_the_layout_of_the_rows(spark):
    rows = flights(spark, 30_000)
    settings = mdl.GBTSettings(max_iter=4)
    one, many = (predictions(mdl.fit(laid, settings), rows) for laid in (rows.coalesce(1), rows.repartition(7, "az")))
    assert one == many and len(set(one)) > 30


def test_trees_are_those_of_the_regressor_of_spark(spark):
    rows = flights(spark, 4_000)
    settings = mdl.GBTSettings(max_iter=5, max_depth=3)
    ours, own = mdl.fit(rows, settings), mdl.build_pipeline(settings).fit(rows)
    assert ours.stages[-1].treeWeights == own.stages[-1].treeWeights
    errors = [mdl.score(m, rows).agg(F.sqrt(F.avg(F.pow(F.col("target") - F.col("prediction"), 2)))).first()[0] for m in (ours, own)]
    assert math.isclose(*errors, rel_tol=0.02)
    assert np.allclose(ours.stages[-1].featureImportances.toArray(), own.stages[-1].featureImportances.toArray(), atol=0.02)
    assert np.corrcoef(predictions(ours, rows), predictions(own, rows))[0, 1] > 0.99


def test_constant_targets_and_features_give_no_split(spark):
    rows = flights(spark, 50).withColumn("target", F.lit(0.1))
    model = mdl.fit(rows, mdl.GBTSettings(max_iter=2))
    assert not model.stages[-1].featureImportances.toArray().any()
    assert np.allclose(predictions(model, rows), 0.1, atol=1e-6)
