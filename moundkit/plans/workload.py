"""Workload and release-point reports over the pitches table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundkit.operators import workload
from moundkit.sources.tables import read_table

DATED_PITCHES_SQL = """
SELECT DISTINCT ON (pitch_id) *,
       CASE WHEN regexp_matches(game_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(game_date AS DATE) END AS d
FROM pitches WHERE pitcher_id IS NOT NULL
"""

BULLPEN_WORKLOAD_SQL = f"""
WITH days AS (SELECT pitcher_id, d, count(*) AS pitches FROM ({DATED_PITCHES_SQL}) WHERE d IS NOT NULL GROUP BY pitcher_id, d)
SELECT pitcher_id, strftime(d, '%Y-%m-%d') AS game_date, pitches,
       CAST(coalesce((SELECT sum(b.pitches) FROM days b WHERE b.pitcher_id = a.pitcher_id AND b.d BETWEEN a.d - 3 AND a.d - 1), 0) AS BIGINT)
         AS pitches_3_days,
       CAST(coalesce((SELECT sum(b.pitches) FROM days b WHERE b.pitcher_id = a.pitcher_id AND b.d BETWEEN a.d - 7 AND a.d - 1), 0) AS BIGINT)
         AS pitches_7_days,
       a.d - (SELECT max(b.d) FROM days b WHERE b.pitcher_id = a.pitcher_id AND b.d < a.d) - 1 AS days_rest,
       a.d - (SELECT max(b.d) FROM days b WHERE b.pitcher_id = a.pitcher_id AND b.d <= a.d AND NOT EXISTS (
                SELECT 1 FROM days c WHERE c.pitcher_id = b.pitcher_id AND c.d = b.d - 1)) + 1 AS days_in_a_row
FROM days a
"""


def bullpen_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitches of every outing and of the days before it, to flag overuse before it shows in speed."""
    return workload.bullpen_workload(read_table(spark, data_dir, "pitches"))


RELEASE_POINT_DRIFT_SQL = f"""
WITH weeks AS (
  SELECT d + CAST(8 - isodow(d) AS INTEGER) AS run, pitcher_id, count(*) AS fastballs, avg(x0) AS release_x, avg(z0) AS release_z,
         (var_samp(x0) + var_samp(z0)) / count(*) AS error
  FROM ({DATED_PITCHES_SQL})
  WHERE d IS NOT NULL AND pitch_type IN ('SI', 'FF', 'FC') AND x0 IS NOT NULL AND z0 IS NOT NULL AND NOT isnan(x0) AND NOT isnan(z0)
  GROUP BY 1, 2),
pairs AS (
  SELECT w.*, l.run AS last_run, l.error AS last_error, sqrt((w.release_x - l.release_x) ** 2 + (w.release_z - l.release_z) ** 2) AS shift
  FROM weeks w LEFT JOIN weeks l
    ON l.pitcher_id = w.pitcher_id AND l.run = (SELECT max(b.run) FROM weeks b WHERE b.pitcher_id = w.pitcher_id AND b.run < w.run))
SELECT strftime(run, '%Y-%m-%d') AS execution_date, pitcher_id, fastballs, release_x, release_z,
       strftime(last_run, '%Y-%m-%d') AS last_execution_date, shift, shift / nullif(sqrt(error + last_error), 0) AS shift_in_errors
FROM pairs
"""


def release_point_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each pitcher's release point from week to week, an early sign of injury."""
    return workload.release_point_drift(read_table(spark, data_dir, "pitches"))


TRACKING_OFFSET_SQL = f"""
WITH p AS (
  SELECT *, substr(game_date, 1, 4) AS season FROM ({DATED_PITCHES_SQL})
  WHERE x0 IS NOT NULL AND z0 IS NOT NULL AND NOT isnan(x0) AND NOT isnan(z0)),
parts AS (
  SELECT game_pk, pitcher_id, season, pitch_type, count(*) AS n, avg(x0) AS x, avg(z0) AS z FROM p GROUP BY ALL),
compared AS (
  SELECT a.game_pk, a.pitcher_id, a.season, a.pitch_type, a.n, a.x - sum(b.n * b.x) / sum(b.n) AS dx, a.z - sum(b.n * b.z) / sum(b.n) AS dz
  FROM parts a JOIN parts b
    ON a.pitcher_id = b.pitcher_id AND a.season IS NOT DISTINCT FROM b.season AND a.pitch_type IS NOT DISTINCT FROM b.pitch_type
       AND a.game_pk <> b.game_pk
  GROUP BY a.game_pk, a.pitcher_id, a.season, a.pitch_type, a.n, a.x, a.z)
SELECT game_pk, count(DISTINCT pitcher_id) AS pitchers, CAST(sum(n) AS BIGINT) AS pitches,
       sum(n * dx) / sum(n) AS offset_x, sum(n * dz) / sum(n) AS offset_z
FROM compared GROUP BY game_pk
"""


def tracking_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each game's release points lie from the same pitchers' others, which shows a moved camera."""
    return workload.tracking_offset(read_table(spark, data_dir, "pitches"))
