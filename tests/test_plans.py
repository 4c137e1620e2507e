"""Physical plan checks and the shuffle-join path beyond the broadcast bound."""

import re

from moundkit.operators.features import add_fastball_features
from moundkit.operators.labels import label_pitches
from moundkit.plans import pitches as P
from moundkit.sources.tables import read_table
from tests.conftest import assert_same_rows, rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labels_and_features_broadcast_and_stay_in_the_jvm(spark, sf_dir):
    for df in (P.pitch_labels(spark, sf_dir), P.fastball_differentials(spark, sf_dir)):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_pitch_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(P.fastball_differentials(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    pitch_scans = [s for s in schemas if "pitch_id" in s]
    assert pitch_scans and all("des:" not in s and "batter_id" not in s for s in pitch_scans)


def test_shuffle_join_path_gives_the_same_rows(spark, sf_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        pitches = read_table(spark, sf_dir, "pitches")
        rv = read_table(spark, sf_dir, "run_values")
        shuffled = label_pitches(pitches, rv, max_broadcast_rows=0)
        assert "SortMergeJoin" in _plan(shuffled)
        assert_same_rows(rows_of(shuffled), rows_of(label_pitches(pitches, rv)))
        feats = add_fastball_features(pitches, max_broadcast_rows=0)
        cols = ["pitch_id", "year", "fastball_type", "speed_diff", "az_diff", "ax_diff"]
        assert_same_rows(rows_of(feats, cols), rows_of(add_fastball_features(pitches), cols))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_hot_pitcher_does_not_change_results(spark, sf_dir):
    # One pitcher given a third of all rows, as the tables allow.
    from pyspark.sql import functions as F
    pitches = read_table(spark, sf_dir, "pitches")
    hot = pitches.withColumn("pitcher_id", F.when(F.col("pitch_id") % 3 == 0, F.lit(424242)).otherwise(F.col("pitcher_id")))
    feats = add_fastball_features(hot)
    assert feats.count() == pitches.count()
    assert "SortMergeJoin" not in _plan(feats)


def test_shuffle_partitions_scale_with_input():
    from moundkit.session import shuffle_partitions_for
    assert shuffle_partitions_for(10 * 1024 ** 2, cores=8) == 16
    assert shuffle_partitions_for(100 * 1024 ** 4, cores=4000) == 200_000
    assert shuffle_partitions_for(1024 ** 4, cores=100) == 4096


def test_dedup_groups_once(spark, odd_dir):
    from moundkit.operators.cleaning import dedup_pitches
    pitches = read_table(spark, odd_dir, "pitches")
    single = dedup_pitches(pitches)
    assert single.count() == pitches.select("pitch_id").distinct().count()
    assert single.agg({"copies": "sum"}).first()[0] == pitches.count()
    assert single._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
