"""Workload and release-point reports: against SQL, and on rows with written-out answers."""

import pytest

from moundkit.operators import workload
from moundkit.plans import workload as W
from tests.conftest import assert_same_rows, duck, rows_of, sql_rows

CASES = [(W.bullpen_workload, W.BULLPEN_WORKLOAD_SQL), (W.release_point_drift, W.RELEASE_POINT_DRIFT_SQL),
         (W.tracking_offset, W.TRACKING_OFFSET_SQL)]
COLUMNS = "pitch_id long, game_pk long, pitcher_id long, game_date string, pitch_type string, x0 double, z0 double"
NAN = float("nan")


@pytest.mark.parametrize("query,sql", CASES, ids=[query.__name__ for query, _ in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, query, sql):
    data_dir = sf_dir if which == "sf" else odd_dir
    df = query(spark, data_dir)
    expected = sql_rows(duck(data_dir), sql, df.columns)
    assert expected
    assert_same_rows(rows_of(df), expected, rel=1e-6)


def test_workload_counts_days_and_copies(spark):
    days = ["2024-04-01", "2024-04-02", "2024-04-02", "2024-04-05", "2024-04-09", None, "04/09/2024"]
    rows = [(i, 1, 7, day, "FF", 0.0, 0.0) for i, day in enumerate(days)] + [(4, 1, 7, "2024-04-09", "FF", 0.0, 0.0),
                                                                             (90, 1, None, "2024-04-09", "FF", 0.0, 0.0)]
    found = workload.bullpen_workload(spark.createDataFrame(rows, COLUMNS)).orderBy("game_date").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("2024-04-01", 1, 0, 0, None, 1), ("2024-04-02", 2, 1, 1, 0, 2), ("2024-04-05", 1, 2, 3, 2, 1), ("2024-04-09", 1, 0, 3, 3, 1)]


def test_drift_is_measured_against_the_last_week_with_fastballs(spark):
    points = [("2024-04-01", "FF", 1.0, 6.0), ("2024-04-02", "SI", 3.0, 6.0), ("2024-04-02", "CU", 50.0, 6.0), ("2024-04-03", "FF", NAN, 6.0),
              ("2024-04-16", "FF", 5.0, 10.0), ("2024-04-17", "FF", 5.0, 10.0), ("2024-04-23", "FF", 5.0, 10.0)]
    rows = [(i, 1, 7, *point) for i, point in enumerate(points)]
    found = workload.release_point_drift(spark.createDataFrame(rows, COLUMNS)).orderBy("execution_date").collect()
    assert [tuple(r) for r in found] == [
        ("2024-04-08", 7, 2, 2.0, 6.0, None, None, None), ("2024-04-22", 7, 2, 5.0, 10.0, "2024-04-08", 5.0, 5.0),
        ("2024-04-29", 7, 1, 5.0, 10.0, "2024-04-22", 0.0, None)]


def test_a_moved_camera_shows_in_its_game_alone(spark):
    # Three games of two pitchers with release points made up for the test; game 3 is tracked half a foot to the side.
    rows = [(100 * game + 10 * pitcher + k, game, pitcher, "2024-04-01", "FF", pitcher + 0.5 * (game == 3), 6.0)
            for game in (1, 2, 3) for pitcher in (1, 2) for k in range(4)]
    rows.append((999, 4, 3, "2024-04-01", "FF", 9.0, 9.0))
    found = {r["game_pk"]: tuple(r)[1:] for r in workload.tracking_offset(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == {1: (2, 8, -0.25, 0.0), 2: (2, 8, -0.25, 0.0), 3: (2, 8, 0.5, 0.0)}


@pytest.mark.parametrize("report", [workload.bullpen_workload, workload.release_point_drift, workload.tracking_offset])
def test_no_pitches_give_no_rows(spark, report):
    assert report(spark.createDataFrame([], COLUMNS)).count() == 0
