"""Pitching-table load and weekly label partitions."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moundkit.operators.ids import with_dense_ids
from moundkit.operators.labels import label_pitches
from moundkit.plans import loads as L
from moundkit.plans.sql_common import LABELLED_PITCHES_SQL, fastball_features_sql
from moundkit.sources.tables import read_run_partitions, read_table, stored_runs
from tests.conftest import assert_same_rows, duck, rows_of, sql_rows

PITCHING_SQL = f"""
SELECT start_speed, spin_rate, extension, az, ax, x0, z0, speed_diff, az_diff, ax_diff, target AS delta_run_value
FROM ({fastball_features_sql(LABELLED_PITCHES_SQL)})
WHERE start_speed IS NOT NULL AND spin_rate IS NOT NULL AND extension IS NOT NULL AND az IS NOT NULL
  AND ax IS NOT NULL AND x0 IS NOT NULL AND z0 IS NOT NULL AND speed_diff IS NOT NULL AND az_diff IS NOT NULL
  AND ax_diff IS NOT NULL AND target IS NOT NULL
"""


def test_pitching_table_rows_and_ids(spark, sf_dir):
    df = L.pitching_table_load(spark, sf_dir)
    assert_same_rows(rows_of(df, L.PITCHING_COLUMNS), sql_rows(duck(sf_dir), PITCHING_SQL, L.PITCHING_COLUMNS))
    ids = sorted(r.id for r in df.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    nulls = df.select([F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns]).first()
    assert all(v == 0 for v in nulls)


def test_dense_ids_over_many_partitions(spark, scratch):
    path = os.path.join(scratch, "ids")
    spark.range(0, 10_000, numPartitions=13).write.parquet(path)
    ids = sorted(r.id for r in with_dense_ids(spark.read.parquet(path), "id").collect())
    assert ids == list(range(1, 10_001))


def test_label_partitions_match_sql_and_reruns_are_idempotent(spark, sf_dir, scratch):
    df = L.weekly_label_partitions(spark, sf_dir)
    assert_same_rows(rows_of(df), sql_rows(duck(sf_dir), L.WEEKLY_LABEL_PARTITIONS_SQL, df.columns))
    # a second run over a sub-range replaces only those partitions, with the same content
    root = os.path.join(scratch, "labels")
    labelled = label_pitches(read_table(spark, sf_dir, "pitches"), read_table(spark, sf_dir, "run_values"))
    schema = spark.createDataFrame([], L.LABEL_PARTITION_SCHEMA).schema
    first, last = L._run_range(spark, read_table(spark, sf_dir, "pitches"))
    L.write_label_partitions(labelled, root, first, last)
    before = rows_of(read_run_partitions(spark, root, schema))
    L.write_label_partitions(labelled, root, "2021-08-23", "2022-09-19")
    assert rows_of(read_run_partitions(spark, root, schema)) == before
    assert before == rows_of(df)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_topic_load_matches_sql(spark, sf_dir, odd_dir, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    df = L.topic_to_pitching_table(spark, data_dir)
    assert_same_rows(rows_of(df), sql_rows(duck(data_dir), L.TOPIC_TO_PITCHING_TABLE_SQL, df.columns))


def test_topic_runs_load_in_any_order_and_again(spark, sf_dir, scratch):
    messages, pitches, values = (read_table(spark, sf_dir, name) for name in ("game_messages", "pitches", "run_values"))
    whole, by_run = os.path.join(scratch, "whole"), os.path.join(scratch, "by-run")
    L.load_topic_runs(messages, pitches, values, whole)
    runs = sorted(stored_runs(spark, whole))
    thirds = [runs[2::3], runs[::3], runs[1::3], runs[:2]]
    for some in thirds:
        L.load_topic_runs(messages, pitches, values, by_run, some)
    schema = StructType.fromDDL(L.TOPIC_LOAD_SCHEMA)
    assert rows_of(read_run_partitions(spark, by_run, schema)) == rows_of(read_run_partitions(spark, whole, schema))
    # A game that leaves the topic leaves the table when its run is loaded again, and only then.
    some_game = read_run_partitions(spark, whole, schema).where(F.col("execution_date") == runs[0]).first()["game_pk"]
    fewer = messages.where(~F.col("value").cast("string").contains(f'"gamePk":{some_game},') & ~F.col("value").cast("string").contains(f'"gamePk": {some_game},'))
    L.load_topic_runs(fewer, pitches, values, whole, runs[1:3])
    assert read_run_partitions(spark, whole, schema).where(F.col("game_pk") == some_game).count() > 0
    L.load_topic_runs(fewer, pitches, values, whole, runs[:1])
    assert read_run_partitions(spark, whole, schema).where(F.col("game_pk") == some_game).count() == 0


def pitching(spark, *rows):
    """Rows for the pitching table made up for the test: run, pitch, speed."""
    return spark.createDataFrame([(run, pitch, speed, *([0.5] * 10)) for run, pitch, speed in rows],
                                 "execution_date string, pitch_id long, " + ", ".join(f"{c} double" for c in L.PITCHING_COLUMNS))


def test_weekly_appends_hold_the_rows_of_the_whole_load(spark, sf_dir):
    df = L.pitching_table_appends(spark, sf_dir)
    dated = PITCHING_SQL + " AND regexp_matches(game_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(game_date AS DATE) IS NOT NULL"
    assert_same_rows(rows_of(df, L.PITCHING_COLUMNS), sql_rows(duck(sf_dir), dated, L.PITCHING_COLUMNS))
    runs = df.groupBy("execution_date").agg(F.min("id").alias("first"), F.max("id").alias("last")).orderBy("execution_date").collect()
    assert runs[0]["first"] == 1 and all(a["last"] + 1 == b["first"] for a, b in zip(runs, runs[1:]))
    assert runs[-1]["last"] == df.count() == df.select("id").distinct().count()
