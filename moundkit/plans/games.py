"""Schedule and game-topic queries: scans, weekly runs, topic validation and game state."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundkit.functions.dates import strict_date
from moundkit.operators import messages as msg
from moundkit.operators import schedule as sch
from moundkit.session import new_work_dir
from moundkit.sources.snapshots import SnapshotTable
from moundkit.sources.tables import read_table
from moundkit.sources.topic import publish, read_topic

log = logging.getLogger(__name__)

# First Monday after the schedule starts: the default start of a catch-up.
CATCHUP_FIRST_MONDAY = "2022-05-02"


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return sch.parse_responses(read_table(spark, data_dir, "schedule_responses"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_messages")


def latest_execution_date(parsed: DataFrame) -> str | None:
    """Execution date of the newest run that has a usable response (one scalar)."""
    row = parsed.where(F.col("valid")).agg(F.max(strict_date("execution_date")).alias("d")).first()
    return None if row is None or row["d"] is None else row["d"].isoformat()


# --- schedule responses -------------------------------------------------------

def schedule_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed schedule responses: usable or not, with date and game-entry counts."""
    return sch.scan_summary(_parsed(spark, data_dir))


def explode_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game entry of every usable schedule response."""
    return sch.explode_games(_parsed(spark, data_dir)).select("response_id", "schedule_date", "game_pk", "game_json")


def games_in_week(spark: SparkSession, data_dir: str, execution_date: str | None = None) -> DataFrame:
    """Schedule game entries in the week of a run (default: the newest run)."""
    parsed = _parsed(spark, data_dir)
    d = execution_date or latest_execution_date(parsed)
    games = sch.explode_games(parsed).select("response_id", "schedule_date", "game_pk", "game_json")
    return sch.games_in_week(games, d) if d else games.where(F.lit(False))


def week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's week derived from its execution date, against the requested range."""
    return sch.week_bounds(read_table(spark, data_dir, "schedule_responses"))


def encode_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each schedule game entry as the UTF-8 message value the topic carries."""
    return sch.encode_games(sch.explode_games(_parsed(spark, data_dir)))


def game_postponements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postponed games and the date each was replayed."""
    return sch.postponements(sch.explode_games(_parsed(spark, data_dir)))


# --- weekly ingest --------------------------------------------------------------

@dataclass
class IngestReport:
    start_date: str
    end_date: str
    game_count: int


def weekly_ingest_rows(spark: SparkSession, responses: DataFrame, execution_date: str) -> DataFrame:
    """Games one weekly run publishes; the execution-date filter is pushed into the scan."""
    runs = spark.createDataFrame([(execution_date,)], "execution_date string")
    return sch.ingest_rows(responses.where(F.col("execution_date") == execution_date), runs)


def run_weekly_ingest(spark: SparkSession, responses: DataFrame, execution_date: str, sink: str,
                      fmt: str = "parquet", options: dict[str, str] | None = None) -> IngestReport:
    """Publish the games of one weekly run and report its week and game count.

    A rerun publishes the same games again (at-least-once); nothing is
    de-duplicated on the way out, readers handle repeats.
    """
    rows = weekly_ingest_rows(spark, responses, execution_date)
    count = publish(rows, sink, fmt=fmt, options=options, partition_by="execution_date" if fmt != "kafka" else None)
    day = F.to_date(F.lit(execution_date))
    bounds = spark.range(1).select(F.date_format(F.date_sub(day, 7), "yyyy-MM-dd").alias("s"),
                                   F.date_format(F.date_sub(day, 1), "yyyy-MM-dd").alias("e")).first()
    report = IngestReport(bounds["s"], bounds["e"], count)
    log.info("weekly ingest %s: %s ~ %s, %d games", execution_date, report.start_date, report.end_date, count)
    return report


def weekly_game_ingest(spark: SparkSession, data_dir: str, execution_date: str | None = None) -> DataFrame:
    """Games one weekly run publishes (default: the newest run), published to a topic folder."""
    responses = read_table(spark, data_dir, "schedule_responses")
    d = execution_date or latest_execution_date(sch.parse_responses(responses))
    run_weekly_ingest(spark, responses, d, new_work_dir(spark, "game-topic"))
    return weekly_ingest_rows(spark, responses, d).select("game_pk", "schedule_date", "value")


def catchup_runs(spark: SparkSession, responses: DataFrame, first: str | None, last: str | None) -> DataFrame:
    """Mondays of a catch-up range; an open end is taken from the landed responses."""
    bounds = responses.agg(F.min(strict_date("execution_date")).alias("lo"),
                        F.max(strict_date("execution_date")).alias("hi"))
    lo = F.to_date(F.lit(first)) if first else F.col("lo")
    hi = F.to_date(F.lit(last)) if last else F.col("hi")
    return bounds.select(sch.run_dates(lo, hi).alias("execution_date"))


def weekly_game_catchup(spark: SparkSession, data_dir: str, first: str = CATCHUP_FIRST_MONDAY,
                        last: str | None = None) -> DataFrame:
    """Weekly ingest for every Monday of a catch-up range, published in one job.

    Messages go to the topic folder partitioned by run, so a single week can be
    re-run alone later without touching the others.
    """
    responses = read_table(spark, data_dir, "schedule_responses")
    runs = catchup_runs(spark, responses, first, last)
    # The game rows are published and then counted per run: parse the bodies once.
    rows = sch.ingest_rows(responses, runs).persist(StorageLevel.MEMORY_AND_DISK)
    publish(rows, new_work_dir(spark, "game-topic"), partition_by="execution_date")
    for r in sch.game_count_per_run(rows, runs).collect():
        log.info("catch-up run %s: %d games", r["execution_date"], r["game_count"])
    return rows.select("execution_date", "game_pk", "schedule_date", "value")


def weekly_game_count(spark: SparkSession, data_dir: str, first: str | None = None,
                      last: str | None = None) -> DataFrame:
    """Games each weekly run publishes, for every Monday in the range, empty weeks as 0."""
    responses = read_table(spark, data_dir, "schedule_responses")
    runs = catchup_runs(spark, responses, first, last)
    return sch.game_count_per_run(sch.ingest_rows(responses, runs), runs)


# --- game topic -------------------------------------------------------------------

def game_topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message parsed into the fixed game schema."""
    return msg.parse_topic(_messages(spark, data_dir))


def game_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages that cannot become a game, written aside with the reason."""
    folder = new_work_dir(spark, "message-quarantine")
    msg.quarantined_messages(_messages(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder).select("partition", "offset", "reason")


def merge_into_games_table(spark: SparkSession, messages: DataFrame, table_root: str, version: int | None = None,
                           state: Callable[[DataFrame], DataFrame] = msg.current_game_state) -> DataFrame:
    """Merge topic messages into the games table kept under ``table_root``, whose columns ``state`` makes of them.

    Writes the next snapshot (or ``version`` when given, for replays of the
    same batch) and returns it.
    """
    table = SnapshotTable(spark, table_root)
    target = version if version is not None else (table.latest_version() or 0) + 1
    current = table.read(before=target)
    merged = msg.merge_game_state(current, state(messages))
    table.write(merged, target)
    return spark.read.parquet(table.path(target))


def game_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every game, merged from the topic into a persistent games table."""
    root = new_work_dir(spark, "games-table")
    return merge_into_games_table(spark, _messages(spark, data_dir), root).select(*msg.STATE_COLUMNS)


def duplicate_game_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads the topic carries more than once."""
    return msg.duplicate_payloads(_messages(spark, data_dir))


def schedule_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule entries against topic messages per game."""
    return msg.reconcile(sch.explode_games(_parsed(spark, data_dir)), _messages(spark, data_dir))


def team_season_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins and losses per team and season from finished games' current state."""
    return msg.team_season_record(_messages(spark, data_dir))


# --- from landed schedules to the games table ------------------------------------------

GAMES_TABLE_COLUMNS = ["game_pk", "execution_date", "messages", *msg.STATE_COLUMNS[1:]]


def publish_all_runs(responses: DataFrame, sink: str) -> int:
    """Publish every landed run to a topic folder: the earliest run first, each game in its place in the response."""
    runs = responses.select("execution_date").distinct().where(strict_date("execution_date").isNotNull())
    return publish(sch.ingest_rows(responses, runs), sink, partition_by="execution_date", order=["execution_date", "place"])


def schedule_to_games_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The games table after all landed schedules have been published, read back from the topic and merged."""
    work = new_work_dir(spark, "schedule-games")
    publish_all_runs(read_table(spark, data_dir, "schedule_responses"), f"{work}/topic")
    messages = read_topic(spark, f"{work}/topic", run_column="execution_date")
    table = merge_into_games_table(spark, messages, f"{work}/games", state=msg.published_game_state)
    return table.select(*GAMES_TABLE_COLUMNS)
