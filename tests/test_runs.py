"""Counts of each weekly run's input."""

import pytest
from pyspark.sql import functions as F

from moundkit.plans import runs
from moundkit.schemas import PITCH_SCHEMA, RUN_VALUE_SCHEMA
from moundkit.sources.tables import read_table
from tests.conftest import assert_same_rows, duck, rows_of, sql_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_counts_match_sql_and_add_up(spark, sf_dir, odd_dir, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    df = runs.pitches_per_run(spark, data_dir)
    assert_same_rows(rows_of(df), sql_rows(duck(data_dir), runs.PITCHES_PER_RUN_SQL, df.columns))
    assert df.agg(F.sum("pitches")).first()[0] == read_table(spark, data_dir, "pitches").count()


def test_each_pitch_counts_once_and_empty_weeks_are_listed(spark):
    # Pitches and run values made up for the test; the run value of a ball is there twice.
    rows = [(1, 10, "2024-03-04", "Ball", None, 0, 0), (2, 10, "2024-03-10", "Ball", "walk", 0, 0), (3, 11, "2024-03-11", "Foul", None, 0, 0),
            (4, 12, "2024-03-26", "Ball", None, None, 0), (5, 12, "03/26/2024", "Ball", None, 0, 0)]
    pitches = spark.createDataFrame(rows, "pitch_id long, game_pk long, game_date string, play_description string, event_type string, "
                                          "balls int, strikes int")
    pitches = pitches.select(*(F.col(f.name) if f.name in pitches.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PITCH_SCHEMA))
    values = spark.createDataFrame([("ball", 0, 0, 0.1), ("ball", 0, 0, 0.1), ("walk", 0, 0, 0.3), ("ball", None, 0, 0.1)], RUN_VALUE_SCHEMA)
    got = sorted((tuple(r) for r in runs.run_input_counts(pitches, values).collect()), key=lambda r: r[0] or "")
    assert got == [(None, None, None, 1, 1, 1), ("2024-03-11", "2024-03-04", "2024-03-10", 2, 2, 1),
                   ("2024-03-18", "2024-03-11", "2024-03-17", 1, 0, 1), ("2024-03-25", "2024-03-18", "2024-03-24", 0, 0, 0),
                   ("2024-04-01", "2024-03-25", "2024-03-31", 1, 0, 1)]
