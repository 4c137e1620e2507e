"""Schedule responses: validation, flattening to games, weekly runs.

A landed response holds one week of the schedule API: ``dates[].games[]``.
Responses are parsed once with a declared schema in which each game stays raw
JSON text, so a game is carried through with every field it had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundkit.functions.dates import (as_text, mondays_between, strict_date,
                                      week_end, week_start)
from moundkit.functions.games import game_pk_of, is_json_object, parse_game_state
from moundkit.schemas import SCHEDULE_BODY_SCHEMA

OK_STATUS = 200


def with_validity(responses: DataFrame) -> DataFrame:
    """Add ``valid``: HTTP 200 and a body that parses as one JSON object."""
    valid = (F.col("status_code") == OK_STATUS) & is_json_object(F.col("body"))
    return responses.withColumn("valid", F.coalesce(valid, F.lit(False)))


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add ``parsed``: the body read with the declared schema, for valid responses."""
    return responses.withColumn("parsed", F.when(F.col("valid"), F.from_json("body", SCHEDULE_BODY_SCHEMA)))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``valid`` (HTTP 200 and a JSON-object body) and the parsed ``parsed`` body."""
    return with_parsed_body(with_validity(responses))


def scan_summary(parsed: DataFrame) -> DataFrame:
    """Per response: whether it is usable and how many dates and game entries it holds."""
    dates = F.col("parsed.dates")
    n_games = F.aggregate(dates, F.lit(0), lambda acc, d: acc + F.coalesce(F.size(d["games"]), F.lit(0)))
    return parsed.select(
        "response_id", "execution_date", "valid",
        F.when(F.col("valid"), F.coalesce(F.size(dates), F.lit(0))).cast("int").alias("n_dates"),
        F.when(F.col("valid"), F.coalesce(n_games, F.lit(0))).cast("int").alias("n_games"))


def explode_games(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ``dates[].games[]`` element of every usable response.

    Missing, null or empty ``dates``/``games`` arrays give no rows and do not
    hide the other dates of the same body.  ``game_json`` is the element's raw
    JSON text; ``game_pk`` its ``gamePk`` when that is a 32-bit integer;
    ``place`` orders the elements as they stand in the body.
    """
    keep = keep or []
    days = (parsed.where(F.col("valid"))
            .select("response_id", *keep, F.posexplode("parsed.dates").alias("_day", "d")))
    return (days.select("response_id", *keep, F.col("d.date").alias("schedule_date"), "_day",
                        F.posexplode("d.games").alias("_turn", "game_json"))
            .withColumns({"game_pk": game_pk_of(F.col("game_json")), "place": F.struct("_day", "_turn")})
            .drop("_day", "_turn"))


def in_week_of(schedule_date: Column, execution_date: Column) -> Column:
    """True when the schedule date lies in the run's week (D-7 .. D-1, both included)."""
    d = strict_date(schedule_date)
    return d.between(week_start(execution_date), week_end(execution_date))


def games_in_week(games: DataFrame, execution_date: str) -> DataFrame:
    """Game entries whose schedule date falls in the week of ``execution_date``."""
    return games.where(F.coalesce(in_week_of(F.col("schedule_date"), F.to_date(F.lit(execution_date))),
                                  F.lit(False)))


def week_bounds(responses: DataFrame) -> DataFrame:
    """Each run's derived week, checked against the range that was requested."""
    ed = strict_date("execution_date")
    start = as_text(week_start(ed))
    end = as_text(week_end(ed))
    return (responses.select("execution_date", "start_date", "end_date").distinct()
            .select("execution_date", "start_date", "end_date",
                    start.alias("week_start"), end.alias("week_end"),
                    F.coalesce(F.dayofweek(ed) == 2, F.lit(False)).alias("is_monday"),
                    F.coalesce((start == F.col("start_date")) & (end == F.col("end_date")),
                               F.lit(False)).alias("matches")))


def latest_usable(parsed: DataFrame) -> DataFrame:
    """Per execution date, the usable response that landed last (retries replace first tries)."""
    order = Window.partitionBy("execution_date").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return (parsed.where(F.col("valid"))
            .withColumn("_pick", F.row_number().over(order))
            .where(F.col("_pick") == 1).drop("_pick"))


def run_dates(first: Column, last: Column) -> Column:
    """Every Monday from ``first`` to ``last`` as ``yyyy-MM-dd`` text, one per row."""
    return F.explode(F.transform(mondays_between(first, last), lambda m: as_text(m)))


def ingest_rows(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Games each weekly run publishes: entries of its latest usable response in its week.

    ``runs`` holds one ``execution_date`` text per run; it is bounded by the
    weeks of the requested range and is broadcast to keep only the responses
    of those runs.  Only the latest usable attempt of each run has its body
    parsed into games; other weeks and superseded attempts are dropped first.
    """
    wanted = responses.join(F.broadcast(runs.select("execution_date").distinct()), "execution_date", "left_semi")
    latest = with_parsed_body(latest_usable(with_validity(wanted)))
    games = explode_games(latest, keep=["execution_date"])
    run_day = strict_date("execution_date")
    return (games.where(F.coalesce(in_week_of(F.col("schedule_date"), run_day), F.lit(False)))
            .select("execution_date", "game_pk", "schedule_date", F.col("game_json").alias("value"), "place"))


def game_count_per_run(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Games per run, listing every run and giving 0 for a week with none."""
    counts = rows.groupBy("execution_date").agg(F.count(F.lit(1)).alias("game_count"))
    ed = F.to_date("execution_date")
    return (runs.join(counts, "execution_date", "left")
            .select("execution_date", as_text(week_start(ed)).alias("start_date"),
                    as_text(week_end(ed)).alias("end_date"),
                    F.coalesce("game_count", F.lit(0)).cast("long").alias("game_count")))


def encode_games(games: DataFrame) -> DataFrame:
    """Each game entry as the UTF-8 bytes the topic message carries."""
    return games.select("response_id", "game_pk", F.col("game_json").cast("binary").alias("value"))


def postponements(games: DataFrame) -> DataFrame:
    """Postponed games with the date each was replayed, from schedule entries."""
    g = parse_game_state(F.col("game_json"))
    state = g["status"]["detailedState"]
    day = g["officialDate"]
    return (games.where(F.col("game_pk").isNotNull())
            .select("game_pk", state.alias("state"), day.alias("official_date"))
            .groupBy("game_pk")
            .agg(F.max(F.col("state") == "Postponed").alias("_postponed"),
                 F.min(F.when(F.col("state") == "Postponed", F.col("official_date"))).alias("postponed_date"),
                 F.max(F.when(F.col("state") == "Final", F.col("official_date"))).alias("replay_date"),
                 F.count(F.when(F.col("state") == "Final", 1)).alias("replay_count"))
            .where(F.col("_postponed"))
            .drop("_postponed"))
