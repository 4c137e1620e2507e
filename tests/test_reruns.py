"""Second runs, tables stored as folders, real CSV files and text after JSON objects."""

import csv
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from moundkit.functions.games import is_json_object
from moundkit.operators import model as mdl
from moundkit.plans import loads
from moundkit.sources.tables import read_pitch_export, read_run_value_export, read_table


@pytest.fixture()
def folder_tables(spark, sf_dir, scratch):
    """The tables of the small dataset, each as a folder of several files."""
    for name in ("pitches", "run_values", "game_messages"):
        read_table(spark, sf_dir, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_copies_of_a_pitch_are_split_one_by_one(spark):
    rows = mdl.with_split(spark.range(2000).select(F.lit(7).alias("pitch_id"), F.lit(0.5).alias("target")))
    sides = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    assert sides["test"] + sides["train"] == 2000 and 320 < sides["test"] < 480


def test_a_rerun_clears_a_week_that_lost_its_rows(spark, scratch):
    def labelled(*dates):
        return spark.createDataFrame([(i, None, "Ball", 0, 0, None, 0.1, 0.1, d) for i, d in enumerate(dates)],
                                     "pitch_id long, event_type string, play_description string, balls int, strikes int, "
                                     "delta_run_exp double, delta_run_exp_des double, target double, game_date string")
    loads.write_label_partitions(labelled("2024-03-05", "2024-03-12"), scratch, "2024-03-11", "2024-03-18")
    loads.write_label_partitions(labelled("2024-03-12"), scratch, "2024-03-11", "2024-03-11")
    assert [r.execution_date.isoformat() for r in spark.read.parquet(scratch).select("execution_date").collect()] == ["2024-03-18"]


def test_csv_columns_are_found_by_name(spark, scratch):
    # Invented rows, written by Python's csv module as an export tool would.
    with open(f"{scratch}/p.csv", "w", newline="") as f:
        out = csv.writer(f)
        out.writerow(["batter_id", "pitcher_id", "des", "start_speed"])
        out.writerow([8, 7, 'He said "out", then\nwalked', "fast"])
    row = read_pitch_export(spark, f"{scratch}/p.csv", multi_line=True).first()
    assert (row.pitcher_id, row.batter_id, row.des, row.start_speed) == (7, 8, 'He said "out", then\nwalked', None)
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|malformed"):
        read_pitch_export(spark, f"{scratch}/p.csv").collect()
    with open(f"{scratch}/r.csv", "w", newline="") as f:
        csv.writer(f).writerows([["strikes", "event", "balls", "delta_run_exp"], [2, "walk", 3, 0.25]])
    assert tuple(read_run_value_export(spark, f"{scratch}/r.csv").first()) == ("walk", 3, 2, 0.25)


def test_only_one_whole_json_object_counts(spark):
    cases = {'{"dates":[]}': True, '{}': True, ' {"a":{"b":[1,2]}} ': True, '{"dates":[]} junk': False,
             '{"gamePk":5} {"gamePk":6}': False, '{"gamePk":5},{"gamePk":6}': False, '{"a":': False, '[{}]': False, '': False}
    rows = spark.createDataFrame([(k,) for k in cases], "body string").select("body", is_json_object("body").alias("ok")).collect()
    assert {r.body: bool(r.ok) for r in rows} == cases
