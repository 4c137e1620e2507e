"""Lookup joins whose keys may hold a large share of all rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from moundkit.operators.features import add_fastball_features
from moundkit.operators.joins import join_lookup
from moundkit.plans import runs
from tests.conftest import assert_same_rows, duck, rows_of, sql_rows


@pytest.fixture()
def shuffled(spark):
    """Joins shuffle, and partitions stay as they are dealt."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.skewJoin.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_a_hot_key_is_dealt_to_several_tasks(spark, shuffled):
    rows = spark.range(9_000).select("id", F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 3 == 1, F.col("id")).alias("k"))
    lookup = spark.createDataFrame([(7, "seven"), (None, "none"), (10, "ten")], "k long, name string")
    joined = join_lookup(rows, lookup, ["k"], max_broadcast_rows=0, hot_rows=300)
    assert Counter(r["name"] for r in joined.collect()) == {"seven": 3_001, "none": 3_000, "ten": 1, None: 2_998}
    assert largest_task(joined) < 2_500
    assert largest_task(join_lookup(rows, lookup, ["k"], max_broadcast_rows=0)) >= 3_000  # so many rows without the split


def test_every_pitch_gets_its_game_once(spark, sf_dir):
    df = runs.game_schedule_join(spark, sf_dir)
    assert_same_rows(rows_of(df), sql_rows(duck(sf_dir), runs.GAME_SCHEDULE_JOIN_SQL, df.columns))
