"""Hand-computed fastball features and labels for small invented pitches."""

import math

from pyspark.sql import functions as F

from moundkit.operators.features import add_fastball_features
from moundkit.operators.labels import label_pitches, label_rows, unlabelled_pitches
from moundkit.schemas import PITCH_SCHEMA, RUN_VALUE_SCHEMA


def _pitches(spark, rows):
    cols = ["pitch_id", "pitcher_id", "game_date", "pitcher_hand", "pitch_type", "start_speed", "ax", "az", "x0"]
    df = spark.createDataFrame(rows, "pitch_id long, pitcher_id long, game_date string, pitcher_hand string, "
                                     "pitch_type string, start_speed double, ax double, az double, x0 double")
    return df.select(*[F.col(f.name).cast(f.dataType) if f.name in cols else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in PITCH_SCHEMA.fields])


def test_hand_computed_features(spark):
    # Pitches made up for the test, with hand-computed expectations.
    rows = [
        (1, 1, "2024-04-01", "R", "FF", 96.0, -8.0, -14.0, -2.0),
        (2, 1, "2024-04-01", "R", "FF", 94.0, -10.0, -16.0, -2.0),
        (3, 1, "2024-04-01", "R", "SI", 97.0, -15.0, -22.0, -2.0),
        (4, 1, "2024-04-01", "R", "SL", 85.0, 4.0, -32.0, -2.0),
        (5, 2, "2024-04-02", "L", "FC", 89.0, -2.0, -24.0, 2.0),
        (6, 2, "2024-04-02", "L", "SI", 93.0, 14.0, -20.0, 2.0),
        (7, 2, "2023-04-02", "L", "CH", 84.0, 12.0, -28.0, 2.0),
        (8, 3, "2024-04-03", None, "CU", 78.0, 6.0, -40.0, 1.0),
        (9, None, "2024-04-03", "R", "CU", 80.0, 1.0, -30.0, 1.0),
        (10, 4, "04/05/2024", "R", "FF", 90.0, 1.0, -15.0, 1.0),
        (11, 5, "2024-04-06", "R", "FF", float("nan"), 1.0, -15.0, 1.0),
        (12, 6, "2024-04-07", "R", "SI", 92.0, 1.0, -15.0, 1.0),
        (13, 6, "2024-04-07", "R", "FF", 92.0, 3.0, -17.0, 1.0),
        (14, 7, "2024-04-08", "R", "FF", None, 1.0, -15.0, 1.0),
        (15, 7, "2023-04-08", "R", "SL", 84.0, 2.0, -30.0, 1.0),
    ]
    got = {r.pitch_id: r for r in add_fastball_features(_pitches(spark, rows)).collect()}
    expect = {  # pitch: (year, ax, x0, speed_diff, az_diff, ax_diff)
        1: (2024, -8, 2, 1, 1, 1), 2: (2024, -10, 2, -1, -1, 1), 3: (2024, -15, 2, 2, -7, 6),
        4: (2024, 4, 2, -10, -17, 13), 5: (2024, 2, 2, -4, -4, 16), 6: (2024, -14, 2, 0, 0, 0),
        7: (2023, -12, 2, -9, -8, 14), 8: (2024, 6, -1, 0, 0, 0), 9: (2024, 1, -1, 0, 0, 0), 10: (None, 1, -1, 0, 0, 0),
    }
    for pid, (year, ax, x0, sd, azd, axd) in expect.items():
        r = got[pid]
        assert (r.year, r.ax, r.x0, r.speed_diff, r.az_diff, r.ax_diff) == (year, ax, x0, sd, azd, axd), pid
    assert got[1].fastball_type == "FF" and got[1].fastball_count == 2
    assert got[6].fastball_type == "SI"          # tie on count, speed decides
    assert got[8].fastball_type is None          # no fastball: fallback maxima
    assert got[10].fastball_type == "FF"         # malformed date still groups by its text season
    assert math.isnan(got[11].speed_diff)        # NaN spreads through the mean
    assert got[12].fastball_type == "FF"         # full tie on count and speed: smallest type
    assert got[12].speed_diff == 0.0 and got[12].ax_diff == 2.0
    assert got[14].fastball_type == "FF" and got[14].avg_fastball_speed == 84.0   # all-null speeds fall back
    assert got[14].avg_fastball_az == -15.0
    assert len(got) == len(rows)


def test_hand_computed_labels(spark):
    # Pitches and run values made up for the test.
    pitches = _pitches(spark, [(i, 1, "2024-04-01", "R", "FF", 90.0, 0.0, 0.0, 0.0) for i in range(1, 6)])
    extra = spark.createDataFrame(
        [(1, "home_run", "In play, run(s)", 0, 0), (2, "single", "In play, no out", 1, 0), (3, None, "Foul Tip", 0, 2),
         (4, None, "Automatic Ball", 0, 0), (5, None, "Ball", None, 0)],
        "pitch_id long, event_type string, play_description string, balls int, strikes int")
    pitches = pitches.drop("event_type", "play_description", "balls", "strikes").join(extra, "pitch_id")
    rv = spark.createDataFrame(
        [("home_run", 0, 0, 1.40625), ("hit_into_play", 1, 0, 0.0625), ("swinging_strike", 0, 2, -0.140625),
         ("foul", 0, 2, -0.03125), ("ball", 0, 0, 0.0625)], RUN_VALUE_SCHEMA)
    labelled = label_pitches(pitches, rv)
    got = {r.pitch_id: (r.play_description, r.target) for r in label_rows(labelled).collect()}
    assert got == {1: ("hit_into_play", 1.40625), 2: ("hit_into_play", 0.0625), 3: ("swinging_strike", -0.140625),
                   4: ("Automatic Ball", None), 5: ("ball", None)}
    report = {(r.play_description, r.balls): r.pitches for r in unlabelled_pitches(labelled).collect()}
    assert report == {("Automatic Ball", 0): 1, ("ball", None): 1}


def test_sql_function_equals_column_mapping(spark):
    from moundkit.functions.descriptions import (DESCRIPTION_CLASSES, register_description_function,
                                                 standardize_description)
    texts = list(DESCRIPTION_CLASSES) + ["ball", "Foul ", " Swinging Strike", "In play, out(s)", "", None,
                                         "Intent Ball", "it's"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    name = register_description_function(spark)
    df.createOrReplaceTempView("description_texts")
    by_sql = {r.t: r.s for r in spark.sql(f"SELECT t, {name}(t) AS s FROM description_texts").collect()}
    by_col = {r.t: r.s for r in df.select("t", standardize_description("t").alias("s")).collect()}
    assert by_sql == by_col
    assert by_col["Foul Tip"] == "swinging_strike" and by_col["Foul "] == "Foul " and by_col[None] is None


def test_quarantine_report_counts_add_up(spark, sf_dir, scratch):
    from moundkit.operators.cleaning import quarantine_pitches
    from moundkit.sources.tables import read_table
    pitches = read_table(spark, sf_dir, "pitches")
    report = quarantine_pitches(pitches, f"{scratch}/quarantine")
    written = spark.read.parquet(report.folder)
    assert report.quarantined_rows == written.count()
    assert report.valid_rows + report.quarantined_rows == pitches.count()
    assert set(written.columns) == set(pitches.columns) | {"reason"}
