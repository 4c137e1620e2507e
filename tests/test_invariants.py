"""Invariants of labelling, features and weekly outputs, and a brute-force labelling check."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moundkit.functions.descriptions import DESCRIPTION_CLASSES
from moundkit.operators.features import YTEXT, add_fastball_features, season_baselines
from moundkit.operators.labels import label_pitches
from moundkit.schemas import PITCH_SCHEMA, RUN_VALUE_SCHEMA
from moundkit.sources.tables import read_table
from tests.conftest import assert_same_rows, rows_of


def test_features_keep_rows_and_survive_repartitioning(spark, odd_dir):
    pitches = read_table(spark, odd_dir, "pitches")
    feats = add_fastball_features(pitches)
    assert feats.count() == pitches.count()
    assert feats.where(F.col("ax_diff") < 0).count() == 0
    cols = ["pitch_id", "year", "fastball_type", "speed_diff", "az_diff", "ax_diff"]
    shuffled = add_fastball_features(pitches.repartition(7, "pitch_type"))
    assert_same_rows(rows_of(shuffled, cols), rows_of(feats, cols))
    baselines, bound = season_baselines(pitches)
    assert baselines.count() <= bound
    assert baselines.count() == baselines.select("pitcher_id", YTEXT).distinct().count()


def test_labels_keep_rows_without_repeated_keys(spark, sf_dir):
    pitches = read_table(spark, sf_dir, "pitches")
    rv = read_table(spark, sf_dir, "run_values").dropDuplicates(["event", "balls", "strikes"])
    assert label_pitches(pitches, rv).count() == pitches.count()


EVENTS = ["home_run", "single", "ball", "foul", "swinging_strike", "hit_into_play", None]
TEXTS = list(DESCRIPTION_CLASSES) + ["Foul ", "ball", "In play, out(s)", "", None]
counts = st.one_of(st.none(), st.integers(0, 3))


def _brute_force(pitches, run_values):
    out = []
    for pid, event, text, balls, strikes in pitches:
        std = DESCRIPTION_CLASSES.get(text, text) if text is not None else None
        ev = [v for e, b, s, v in run_values
              if event is not None and balls is not None and strikes is not None
              and e == event and b == balls and s == strikes] or [None]
        de = [v for e, b, s, v in run_values
              if std is not None and balls is not None and strikes is not None
              and e == std and b == balls and s == strikes] or [None]
        for a in ev:
            for b in de:
                out.append((pid, a, b, a if a is not None else b))
    return sorted(out, key=lambda r: tuple((x is None, x) for x in r))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    pitches=st.lists(st.tuples(st.sampled_from(EVENTS), st.sampled_from(TEXTS), counts, counts), max_size=12),
    run_values=st.lists(st.tuples(st.sampled_from([e for e in EVENTS if e] + ["called_strike"]), counts,
                                  st.integers(0, 2), st.sampled_from([0.0, 0.5, -0.25, 1.0])), max_size=10),
)
def test_labels_equal_brute_force(spark, pitches, run_values):
    rows = [(i, *p) for i, p in enumerate(pitches)]
    pdf = spark.createDataFrame(rows, "pitch_id long, event_type string, play_description string, balls int, strikes int")
    full = pdf.select(*[F.col(f.name) if f.name in pdf.columns else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in PITCH_SCHEMA.fields])
    rv = spark.createDataFrame(run_values, RUN_VALUE_SCHEMA)
    expected = _brute_force(rows, run_values)
    for bound in (None, 0):     # broadcast lookups, then the salted shuffle path
        labelled = label_pitches(full, rv) if bound is None else label_pitches(full, rv, max_broadcast_rows=bound)
        got = sorted(((r.pitch_id, r.delta_run_exp, r.delta_run_exp_des, r.target) for r in labelled.collect()),
                     key=lambda r: tuple((x is None, x) for x in r))
        assert got == expected


def _features_case(spark, tmp, rows):
    import duckdb
    from moundkit.plans.pitches import PITCH_FEATURES_SQL
    df = spark.createDataFrame(rows, "pitch_id long, pitcher_id long, game_date string, pitcher_hand string, "
                                     "pitch_type string, start_speed double, ax double, az double, x0 double")
    full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in PITCH_SCHEMA.fields])
    path = os.path.join(tmp, "pitches.parquet")
    full.write.mode("overwrite").parquet(path)
    got = rows_of(add_fastball_features(spark.read.schema(PITCH_SCHEMA).parquet(path)).select(
        "pitch_id", "year", "fastball_type", "fastball_count", "avg_fastball_speed", "speed_diff", "az_diff", "ax_diff"))
    con = duckdb.connect()
    con.execute(f"CREATE TABLE pitches AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cols = ["pitch_id", "year", "fastball_type", "fastball_count", "avg_fastball_speed", "speed_diff", "az_diff", "ax_diff"]
    from tests.conftest import sql_rows
    assert_same_rows(got, sql_rows(con, PITCH_FEATURES_SQL, cols))


values = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([90.0, 92.0, 95.5, 0.0, -3.0]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from(["2023-04-01", "2024-05-02", "04/05/2024", "", None]),
    st.sampled_from(["L", "R", "S", None]),
    st.sampled_from(["FF", "SI", "FC", "SL", None]),
    values, values, values, values), min_size=1, max_size=25))
def test_features_equal_reference_sql_on_generated_pitches(spark, rows):
    # Pitches generated for the test: ties, nulls, NaN, odd hands and malformed dates.
    import tempfile
    _features_case(spark, tempfile.mkdtemp(prefix="run-"), [(i, *r) for i, r in enumerate(rows)])
