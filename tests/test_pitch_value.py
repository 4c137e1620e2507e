"""Pitch-value reports: exact ones against SQL, approximate ones against error bounds."""

import math

import pytest

from moundkit.operators import pitch_value as pv
from moundkit.plans import pitch_value as V
from moundkit.plans.sql_common import fastball_features_sql
from tests.conftest import assert_same_rows, duck, rows_of, sql_rows

CASES = [
    ("run_value_by_pitch_type", V.run_value_by_pitch_type, V.RUN_VALUE_BY_PITCH_TYPE_SQL),
    ("pitcher_run_value_leaders", V.pitcher_run_value_leaders, V.PITCHER_RUN_VALUE_LEADERS_SQL),
    ("count_state_run_value", V.count_state_run_value, V.COUNT_STATE_RUN_VALUE_SQL),
    ("pitch_arsenal", V.pitch_arsenal, V.PITCH_ARSENAL_SQL),
    ("pitch_sequence_value", V.pitch_sequence_value, V.PITCH_SEQUENCE_VALUE_SQL),
    ("weekly_pitcher_report", V.weekly_pitcher_report, V.WEEKLY_PITCHER_REPORT_SQL),
    ("fastball_velocity_trend", V.fastball_velocity_trend, V.FASTBALL_VELOCITY_TREND_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, name, query, sql):
    data_dir = sf_dir if which == "sf" else odd_dir
    df = query(spark, data_dir)
    assert_same_rows(rows_of(df), sql_rows(duck(data_dir), sql, df.columns))


def _check_quantiles(result_rows, values_by_group, quantiles):
    assert set(result_rows) == set(values_by_group)
    for key, (n, *answers) in result_rows.items():
        vals = values_by_group[key]
        assert n == len(vals)
        for q, v in zip(quantiles, answers):
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def test_speed_quantiles_within_rank_error(spark, sf_dir):
    df = V.approx_speed_quantiles(spark, sf_dir)
    got = {(r.year, r.pitch_type): (r.n, r.p10, r.p50, r.p90) for r in df.collect()}
    values = {}
    for year, ptype, speed in duck(sf_dir).execute(
            "SELECT TRY_CAST(substr(game_date, 1, 4) AS INTEGER), pitch_type, start_speed FROM pitches "
            "WHERE start_speed IS NOT NULL").fetchall():
        if not math.isnan(speed):
            values.setdefault((year, ptype), []).append(speed)
    _check_quantiles(got, values, [0.1, 0.5, 0.9])


def test_speed_diff_quantiles_within_rank_error(spark, sf_dir):
    df = V.approx_speed_diff_quantiles(spark, sf_dir)
    got = {r.pitch_type: (r.n, r.q1, r.median, r.q3) for r in df.collect()}
    values = {}
    sql = f"SELECT pitch_type, speed_diff FROM ({fastball_features_sql('SELECT * FROM pitches')}) WHERE speed_diff IS NOT NULL"
    for ptype, diff in duck(sf_dir).execute(sql).fetchall():
        if not math.isnan(diff):
            values.setdefault(ptype, []).append(diff)
    _check_quantiles(got, values, [0.25, 0.5, 0.75])


def test_distinct_batters_within_error(spark, sf_dir):
    df = V.approx_distinct_batters(spark, sf_dir)
    got = {(r.pitcher_id, r.year): (r.pitches, r.batters) for r in df.collect()}
    exact = {(p, y): (n, d) for p, y, n, d in duck(sf_dir).execute(
        "SELECT pitcher_id, TRY_CAST(substr(game_date, 1, 4) AS INTEGER), count(*), count(DISTINCT batter_id) "
        "FROM pitches GROUP BY 1, 2").fetchall()}
    assert set(got) == set(exact)
    within5 = 0
    for key, (n, approx) in got.items():
        exact_n, exact_d = exact[key]
        assert n == exact_n
        err = abs(approx - exact_d)
        assert err <= math.ceil(0.15 * exact_d)
        within5 += err <= math.ceil(0.05 * exact_d)
    assert within5 >= 0.95 * len(got)


def test_a_week_across_new_year_counts_for_both_seasons(spark):
    # Pitches made up for the test; the week of 2024-12-30 ends on 2025-01-05.
    rows = [(1, "2024-12-23", 90.0, 1.0), (2, "2024-12-30", 92.0, 2.0), (3, "2025-01-02", 94.0, 4.0), (4, "2025-01-07", 97.0, 8.0),
            (4, "2025-01-07", 97.0, 8.0), (5, "2025-01-08", None, None), (6, "01/08/2025", 99.0, 9.0)]
    labelled = spark.createDataFrame([(i, 7, 1, d, "FF", v, t) for i, d, v, t in rows], "pitch_id long, pitcher_id long, game_pk long, "
                                     "game_date string, pitch_type string, start_speed double, target double")
    found = {r["execution_date"]: tuple(r)[2:] for r in pv.weekly_pitcher_report(labelled).collect()}
    assert found == {"2024-12-30": (1, 1, 1.0, 1.0, 90.0, None, None), "2025-01-06": (2, 1, 6.0, 7.0, 93.0, 90.0, 3.0),
                     "2025-01-13": (2, 1, 8.0, 12.0, 97.0, 94.0, 3.0)}
