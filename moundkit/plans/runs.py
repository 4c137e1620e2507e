"""Pitches by game and weekly run: schedules attached, a run's input counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundkit.functions.dates import as_text, mondays_between, next_monday, strict_date, week_end, week_start
from moundkit.operators.joins import DEFAULT_BROADCAST_ROWS, HOT_KEY_ROWS, join_lookup, materialize_small
from moundkit.operators.labels import with_label_flag
from moundkit.operators.messages import current_game_state
from moundkit.plans.games_sql import GAME_TABLE_UPSERT_SQL
from moundkit.plans.sql_common import DESCRIPTION_CASE_SQL
from moundkit.sources.tables import read_table


def attach_games(pitches: DataFrame, games: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Each pitch with its game's start, official date and teams; null where ``games`` lacks the game.

    ``games`` holds one row per game, so no pitch is repeated.
    """
    games = games.select(F.col("game_pk").cast("long").alias("game_pk"), F.col("game_date").alias("game_start"), "official_date",
                         "home_team_id", "away_team_id", "home_team_name", "away_team_name")
    return join_lookup(pitches, games, ["game_pk"], max_broadcast_rows=max_broadcast_rows, hot_rows=hot_rows)


def game_schedule_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pitch with its game as the topic has it: start, official date and teams."""
    pitches = read_table(spark, data_dir, "pitches").select("pitch_id", "game_pk", "game_date")
    return attach_games(pitches, current_game_state(read_table(spark, data_dir, "game_messages")))


GAME_SCHEDULE_JOIN_SQL = f"""
SELECT p.pitch_id, p.game_pk, p.game_date, g.game_date AS game_start, g.official_date,
       g.home_team_id, g.away_team_id, g.home_team_name, g.away_team_name
FROM pitches p LEFT JOIN ({GAME_TABLE_UPSERT_SQL}) g ON p.game_pk = g.game_pk
"""


def run_input_counts(pitches: DataFrame, run_values: DataFrame) -> DataFrame:
    """Pitches, labelled pitches and games of every weekly run from the first to the last that has pitches.

    A pitch belongs to the first Monday after its date. Pitches without a valid
    date are counted in a row of their own, without a run. Games are counted
    one by one before the runs are, so that a busy week is spread over tasks.
    """
    run = next_monday(strict_date("game_date")).alias("run")
    per_game = with_label_flag(pitches, run_values).groupBy(run, "game_pk").agg(
        F.count(F.lit(1)).alias("pitches"), F.count_if("labelled").alias("labelled"))
    counts = materialize_small(per_game.groupBy("run").agg(
        F.sum("pitches").alias("pitches"), F.sum("labelled").alias("labelled"), F.count("game_pk").alias("games")), "run-counts")
    weeks = counts.agg(F.min("run").alias("first"), F.max("run").alias("last")).select(
        F.explode(mondays_between(F.col("first"), F.col("last"))).alias("run"))
    rows = weeks.join(counts, "run", "left").unionByName(counts.where("run IS NULL"))
    return rows.select(as_text(F.col("run")).alias("execution_date"), as_text(week_start(F.col("run"))).alias("start_date"),
                       as_text(week_end(F.col("run"))).alias("end_date"),
                       *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("pitches", "labelled", "games")))


def pitches_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each weekly run has to train on: pitches, labelled pitches and games, empty weeks included."""
    return run_input_counts(read_table(spark, data_dir, "pitches"), read_table(spark, data_dir, "run_values"))


PITCHES_PER_RUN_SQL = f"""
WITH p AS (
  SELECT game_pk, d + CAST(8 - isodow(d) AS INTEGER) AS run,
         EXISTS (SELECT 1 FROM run_values r WHERE r.event IN (event_type, std) AND r.balls = q.balls AND r.strikes = q.strikes) AS labelled
  FROM (SELECT *, {DESCRIPTION_CASE_SQL} AS std, CASE WHEN regexp_matches(game_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                                                     THEN TRY_CAST(game_date AS DATE) END AS d FROM pitches) q),
runs AS (
  SELECT CAST(unnest(generate_series(CAST(min(run) AS TIMESTAMP), CAST(max(run) AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS run FROM p
  UNION ALL SELECT NULL WHERE EXISTS (SELECT 1 FROM p WHERE run IS NULL))
SELECT strftime(r.run, '%Y-%m-%d') AS execution_date, strftime(r.run - 7, '%Y-%m-%d') AS start_date,
       strftime(r.run - 1, '%Y-%m-%d') AS end_date, count(p.game_pk) AS pitches, count(*) FILTER (WHERE p.labelled) AS labelled,
       count(DISTINCT p.game_pk) AS games
FROM runs r LEFT JOIN p ON r.run IS NOT DISTINCT FROM p.run GROUP BY r.run
"""
