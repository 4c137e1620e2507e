"""Pitch-value reports: run value tables, leaders, arsenals and speed distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundkit.operators import features as feat
from moundkit.operators import labels as lab
from moundkit.operators import pitch_value as pv
from moundkit.plans.sql_common import LABELLED_PITCHES_SQL
from moundkit.sources.tables import read_table


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.label_pitches(read_table(spark, data_dir, "pitches"), read_table(spark, data_dir, "run_values"))


RUN_VALUE_BY_PITCH_TYPE_SQL = f"""
SELECT pitcher_id, TRY_CAST(substr(game_date, 1, 4) AS INTEGER) AS year, pitch_type,
       count(*) AS pitches, count(target) AS labelled, sum(target) AS run_value,
       CASE WHEN count(target) > 0 THEN 100 * sum(target) / count(target) END AS run_value_per_100
FROM ({LABELLED_PITCHES_SQL}) GROUP BY 1, 2, 3
"""


def run_value_by_pitch_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run value per pitcher, season and pitch type."""
    return pv.run_value_by_pitch_type(_labelled(spark, data_dir))


PITCHER_RUN_VALUE_LEADERS_SQL = f"""
SELECT year, pitcher_id, rnk AS rank, run_value, labelled FROM (
  SELECT year, pitcher_id, run_value, labelled, CAST(rank() OVER (PARTITION BY year ORDER BY run_value) AS INTEGER) AS rnk
  FROM (SELECT year, pitcher_id, sum(run_value) AS run_value, sum(labelled) AS labelled
        FROM ({RUN_VALUE_BY_PITCH_TYPE_SQL})
        WHERE pitcher_id IS NOT NULL AND year IS NOT NULL AND labelled > 0 GROUP BY year, pitcher_id))
WHERE rnk <= 10
"""


def pitcher_run_value_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten pitchers of each season by total run value prevented."""
    return pv.run_value_leaders(pv.run_value_by_pitch_type(_labelled(spark, data_dir)))


COUNT_STATE_RUN_VALUE_SQL = f"""
SELECT balls, strikes, count(*) AS pitches, count(target) AS labelled, avg(target) AS mean_target
FROM ({LABELLED_PITCHES_SQL}) GROUP BY balls, strikes
"""


def count_state_run_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average run value of a pitch by ball-strike count."""
    return pv.count_state_run_value(_labelled(spark, data_dir))


PITCH_ARSENAL_SQL = """
SELECT pitcher_id, year, pitch_type, pitches,
       pitches / sum(pitches) OVER (PARTITION BY pitcher_id, year) AS usage,
       avg_speed, avg_spin, avg_ax, avg_az
FROM (SELECT pitcher_id, TRY_CAST(substr(game_date, 1, 4) AS INTEGER) AS year, pitch_type, count(*) AS pitches,
             avg(start_speed) AS avg_speed, avg(spin_rate) AS avg_spin,
             avg(CASE WHEN pitcher_hand = 'L' THEN -ax ELSE ax END) AS avg_ax, avg(az) AS avg_az
      FROM pitches GROUP BY 1, 2, 3)
"""


def pitch_arsenal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pitcher's pitch mix per season."""
    return pv.pitch_arsenal(feat.mirror_pitches(read_table(spark, data_dir, "pitches")))


def _primary(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = feat.pitch_group_summary(feat.mirror_pitches(read_table(spark, data_dir, "pitches")))
    return feat.primary_fastball(feat.fastball_profile(summary))


FASTBALL_VELOCITY_TREND_SQL = """
WITH prof AS (
  SELECT pitcher_id, substr(game_date, 1, 4) AS ytext, pitch_type, count(*) AS cnt, avg(start_speed) AS sp
  FROM pitches WHERE pitch_type IN ('SI', 'FF', 'FC') GROUP BY 1, 2, 3),
prim AS (
  SELECT pitcher_id, TRY_CAST(ytext AS INTEGER) AS year, pitch_type AS fastball_type, sp AS speed FROM (
    SELECT *, row_number() OVER (PARTITION BY pitcher_id, ytext ORDER BY cnt DESC, sp DESC NULLS LAST, pitch_type) AS rn
    FROM prof) WHERE rn = 1 AND pitcher_id IS NOT NULL AND TRY_CAST(ytext AS INTEGER) IS NOT NULL)
SELECT pitcher_id, year, fastball_type, speed,
       lag(year) OVER (PARTITION BY pitcher_id ORDER BY year) AS prev_year,
       lag(speed) OVER (PARTITION BY pitcher_id ORDER BY year) AS prev_speed,
       speed - lag(speed) OVER (PARTITION BY pitcher_id ORDER BY year) AS speed_change
FROM prim
"""


def fastball_velocity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each pitcher's primary fastball speed."""
    return pv.fastball_velocity_trend(_primary(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate speed percentiles per season and pitch type."""
    return pv.approx_speed_quantiles(read_table(spark, data_dir, "pitches"))


def approx_distinct_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct batters faced per pitcher and season."""
    return pv.approx_distinct_batters(read_table(spark, data_dir, "pitches"))


def approx_speed_diff_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of speed difference from the primary fastball per pitch type."""
    return pv.approx_speed_diff_quantiles(feat.add_fastball_features(read_table(spark, data_dir, "pitches")))


VALUED_PITCHES_SQL = f"""
SELECT pitch_id, any_value(game_pk) AS game_pk, any_value(at_bat_number) AS at_bat_number, any_value(pitch_number) AS pitch_number,
       any_value(pitcher_id) AS pitcher_id, any_value(game_date) AS game_date, any_value(pitch_type) AS pitch_type,
       any_value(start_speed) AS start_speed, avg(CASE WHEN NOT isnan(target) THEN target END) AS value
FROM ({LABELLED_PITCHES_SQL}) GROUP BY pitch_id
"""

PITCH_SEQUENCE_VALUE_SQL = f"""
SELECT previous_type, pitch_type, count(*) AS pitches, avg(CASE WHEN NOT isnan(change) THEN change END) AS mean_speed_change,
       count(value) AS labelled, avg(value) AS mean_value
FROM (SELECT *, lag(pitch_type) OVER turn AS previous_type, start_speed - lag(start_speed) OVER turn AS change, row_number() OVER turn AS n
      FROM ({VALUED_PITCHES_SQL}) WINDOW turn AS (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number, pitch_id))
WHERE n > 1 GROUP BY previous_type, pitch_type
"""


def pitch_sequence_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run value of each pitch type by the type thrown just before it."""
    return pv.pitch_sequence_value(_labelled(spark, data_dir))


WEEKLY_PITCHER_REPORT_SQL = f"""
WITH p AS (
  SELECT *, d + CAST(8 - isodow(d) AS INTEGER) AS run,
         CASE WHEN pitch_type IN ('SI', 'FF', 'FC') AND NOT isnan(start_speed) THEN start_speed END AS speed
  FROM (SELECT *, CASE WHEN regexp_matches(game_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(game_date AS DATE) END AS d
        FROM ({VALUED_PITCHES_SQL})) WHERE pitcher_id IS NOT NULL AND d IS NOT NULL),
weeks AS (
  SELECT run, pitcher_id, count(*) AS pitches, count(DISTINCT game_pk) AS games, sum(value) AS run_value, avg(speed) AS fastball_speed
  FROM p GROUP BY run, pitcher_id)
SELECT strftime(w.run, '%Y-%m-%d') AS execution_date, w.pitcher_id, w.pitches, w.games, w.run_value, sum(s.value) AS season_run_value,
       w.fastball_speed, avg(s.speed) FILTER (WHERE s.d < w.run - 7) AS earlier_speed,
       w.fastball_speed - avg(s.speed) FILTER (WHERE s.d < w.run - 7) AS speed_change
FROM weeks w JOIN p s ON s.pitcher_id = w.pitcher_id AND s.d < w.run AND s.d >= make_date(CAST(year(w.run - 7) AS BIGINT), 1, 1)
GROUP BY w.run, w.pitcher_id, w.pitches, w.games, w.run_value, w.fastball_speed
"""


def weekly_pitcher_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pitcher's week: workload, run value and fastball speed, beside the season so far."""
    return pv.weekly_pitcher_report(_labelled(spark, data_dir))
