"""Drift of stored predictions and the challenger check, against SQL, brute force and small runs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from moundkit.operators.drift import prediction_drift
from moundkit.operators.features import add_earlier_features
from moundkit.operators.labels import label_pitches
from moundkit.operators.model import MODEL_FEATURES, GBTSettings
from moundkit.plans import model_checks as C
from moundkit.schemas import WEEKLY_PREDICTION_SCHEMA
from moundkit.sources.tables import read_table
from tests.conftest import assert_same_rows, duck, rows_of, sql_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_drift_matches_sql(spark, sf_dir, odd_dir, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    df = C.weekly_prediction_drift(spark, data_dir)
    assert_same_rows(rows_of(df), sql_rows(duck(data_dir), C.WEEKLY_PREDICTION_DRIFT_SQL, df.columns))


def predictions(spark, rows):
    """Stored predictions made up for the test: run, pitch, target, prediction; features follow from the pitch."""
    random.seed(3)
    return spark.createDataFrame([(run, pitch, *(float(pitch * (i + 3) % 17) for i in range(len(MODEL_FEATURES))), target, predicted)
                                  for run, pitch, target, predicted in rows], WEEKLY_PREDICTION_SCHEMA)


def test_drift_with_ties_gaps_and_runs_without_usable_rows(spark):
    nan = math.nan
    rnd = random.Random(4)
    runs = {"2024-01-01": [0.0, 0.5, 0.5, 1.0, None, nan], "2024-01-08": [0.5, 0.5, -0.0, 2.0], "2024-02-05": [None, nan],
            "2024-02-12": [rnd.choice([0.1, 0.2, 0.3]) for _ in range(300)], "2024-02-19": [rnd.choice([0.1, 0.2, 0.4]) for _ in range(200)]}
    rows = [(run, i, [0.25, None, nan][i % 3], x) for run, xs in runs.items() for i, x in enumerate(xs)]
    got = {r["execution_date"]: r for r in prediction_drift(predictions(spark, rows).repartition(5)).collect()}
    assert len(got) == len(runs)
    before = None
    for run, xs in runs.items():
        own = [x for x in xs if x is not None and not math.isnan(x)]
        assert got[run]["previous_date"] == before and got[run]["predictions"] == len(own)
        old = [x for x in runs.get(before, []) if x is not None and not math.isnan(x)]
        if own and old:
            gap = max(abs(sum(x <= v for x in own) / len(own) - sum(x <= v for x in old) / len(old)) for v in own + old)
            assert math.isclose(got[run]["distance"], gap, abs_tol=1e-12)
            assert math.isclose(got[run]["mean_change"], sum(own) / len(own) - sum(old) / len(old), abs_tol=1e-12)
        else:
            assert got[run]["distance"] is None and got[run]["mean_change"] is None and got[run]["rmse_change"] is None
        before = run
    assert prediction_drift(predictions(spark, rows).limit(0)).count() == 0


def test_a_challenger_never_trains_on_a_pitch_of_the_latest_run(spark, sf_dir):
    table = read_table(spark, sf_dir, "weekly_predictions")
    latest = table.agg(F.max("execution_date")).first()[0]
    train, test = C.challenger_sides(table, latest)
    own = table.where(F.col("execution_date") == latest)
    assert train.join(own, "pitch_id", "left_semi").count() == 0
    assert table.where(F.col("execution_date") < latest).join(own, "pitch_id", "left_semi").count() > 0  # there were such pitches
    row = C.challenger_model_check(spark, sf_dir).first()
    assert (row["execution_date"], row["train_rows"], row["test_rows"]) == (latest, train.count(), test.count())
    assert row["challenger_rmse"] < 0.9 * row["baseline_rmse"]


def test_challenger_without_earlier_runs_or_any(spark):
    only = predictions(spark, [("2024-01-01", 1, 0.5, 0.25), ("2024-01-01", 2, None, 0.5), ("2024-01-01", 3, 0.5, math.nan)])
    assert tuple(C.check_challenger(only, GBTSettings(max_iter=1)).first()) == ("2024-01-01", 0, 1, 0.25, None, None)
    assert C.check_challenger(only.limit(0)).count() == 0


def test_features_know_only_earlier_days(spark):
    # Pitches made up for the test, with ties, gaps, nulls and several seasons.
    rnd = random.Random(9)
    days = ["2023-05-01", "2023-05-02", "2024-04-01", "2024-04-02", "2024-04-09"]
    rows = [(i, rnd.choice([1, 2, None]), rnd.choice(days), rnd.choice("LR"), rnd.choice(["FF", "SI", "SL", None]),
             *(rnd.choice([None, *map(float, range(80, 99))]) for _ in range(3)), 0.5) for i in range(150)]
    df = spark.createDataFrame(rows, "pitch_id long, pitcher_id long, game_date string, pitcher_hand string, pitch_type string, "
                                     "start_speed double, az double, ax double, x0 double")
    found = {r["pitch_id"]: r for r in add_earlier_features(df).collect()}
    assert len(found) == len(rows)

    def mirrored(r):
        return (r[5], r[6], None if r[7] is None else -r[7] if r[3] == "L" else r[7])

    def mean(values):
        values = [v for v in values if v is not None]
        return sum(values) / len(values) if values else None

    for r in rows:
        earlier = [q for q in rows if q[1] == r[1] and q[2] < r[2]]
        fastballs = {t: [mirrored(q) for q in earlier if q[4] == t and q[2][:4] == r[2][:4] and r[1] is not None] for t in ("FF", "SI")}
        ranked = sorted((-len(qs), -(mean(q[0] for q in qs) or 0), t) for t, qs in fastballs.items() if qs)
        expected = []
        for k, own in enumerate(mirrored(r)):
            base = mean(q[k] for q in fastballs[ranked[0][2]]) if ranked else None
            if base is None:
                base = max((v for q in earlier if (v := mirrored(q)[k]) is not None), default=None)
            difference = None if own is None or base is None else own - base
            expected.append(abs(difference) if k == 2 and difference is not None else difference)
        got = [found[r[0]][c] for c in ("speed_diff", "az_diff", "ax_diff")]
        assert all(a == b if b is None else math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got, expected)), (r, got, expected)


def test_forecast_covers_the_latest_season_only(spark, sf_dir):
    labelled = label_pitches(read_table(spark, sf_dir, "pitches"), read_table(spark, sf_dir, "run_values"))
    rows = C.forecast_latest_season(labelled, GBTSettings(max_iter=3)).collect()
    assert rows and {r["game_date"][:4] for r in rows} == {"2024"} and len({r["prediction"] for r in rows}) > 1
    error = math.sqrt(sum((r["target"] - r["prediction"]) ** 2 for r in rows) / len(rows))
    spread = math.sqrt(sum((r["target"] - sum(q["target"] for q in rows) / len(rows)) ** 2 for r in rows[:200]) / 200)
    assert error < 1.5 * spread
    assert C.forecast_latest_season(labelled.where("game_date LIKE '2024%'"), GBTSettings(max_iter=3)).count() == 0
