"""Loads of labelled pitches into downstream tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moundkit.functions.dates import as_text, next_monday, strict_date
from moundkit.operators import model as mdl
from moundkit.operators.features import add_fastball_features
from moundkit.operators.ids import number_in_order, with_dense_ids
from moundkit.operators.joins import join_lookup, materialize_small
from moundkit.operators.labels import label_pitches, label_rows
from moundkit.operators.messages import current_game_state
from moundkit.plans.games_sql import GAME_TABLE_UPSERT_SQL
from moundkit.plans.sql_common import DESCRIPTION_CASE_SQL, LABELLED_PITCHES_SQL, fastball_features_sql
from moundkit.session import new_work_dir
from moundkit.sources.snapshots import SnapshotTable
from moundkit.sources.tables import (clear_run_partitions, read_run_partitions, read_table, stored_runs,
                                     table_path, write_run_partitions)
from moundkit.sources.topic import read_topic

log = logging.getLogger(__name__)

# Columns of the relational pitching table, all NOT NULL.
PITCHING_COLUMNS = ["start_speed", "spin_rate", "extension", "az", "ax", "x0", "z0",
                    "speed_diff", "az_diff", "ax_diff", "delta_run_value"]


def pitching_rows(labelled_features: DataFrame, *keys: str) -> DataFrame:
    """Rows for the pitching table, after ``keys``: every column present (NaN is a value and stays)."""
    rows = labelled_features.withColumn("delta_run_value", F.col("target")).select(*keys, *PITCHING_COLUMNS)
    return rows.where(reduce(Column.__and__, (F.col(c).isNotNull() for c in PITCHING_COLUMNS)))


def load_pitching_table(spark: SparkSession, labelled_features: DataFrame, table: str, work_dir: str,
                        jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Write the pitching rows with ids 1..N to a new folder, or append them to a JDBC table.

    ``work_dir`` holds the staged rows; neither it nor a folder ``table`` may
    exist yet, so a load never removes earlier data. A JDBC table exists, and
    its ids go on from the largest that it holds. ``append_runs`` adds to a folder.
    """
    staged = f"{work_dir}/pitching-staged"
    pitching_rows(labelled_features).write.parquet(staged)
    with_ids = with_dense_ids(spark.read.parquet(staged)).select("id", *PITCHING_COLUMNS)
    if jdbc_url:
        properties = jdbc_properties or {}
        largest = spark.read.jdbc(jdbc_url, table, properties=properties).agg(F.max("id")).first()[0] or 0
        with_ids.withColumn("id", F.col("id") + largest).write.mode("append").jdbc(jdbc_url, table, properties=properties)
        return spark.read.jdbc(jdbc_url, table, properties=properties)
    with_ids.write.parquet(table)
    return spark.read.parquet(table)


def pitching_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pitch features loaded into the all-non-null pitching table."""
    work = new_work_dir(spark, "pitching")
    labelled = mdl.labelled_features(read_table(spark, data_dir, "pitches"), read_table(spark, data_dir, "run_values"))
    return load_pitching_table(spark, labelled, f"{work}/pitching_data", work)


# --- pitching table, load by load -----------------------------------------------------

_MEASURES = ", ".join(f"{c} double" for c in PITCHING_COLUMNS)
APPENDED_SCHEMA = f"id long, execution_date string, pitch_id long, {_MEASURES}"
LOAD_RECORD_SCHEMA = "execution_date string, version int, rows long, last_id long"


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """The pitching table under ``root``: the rows of all finished loads."""
    finished = SnapshotTable(spark, f"{root}/loads").latest_version() or 0
    rows = SnapshotTable(spark, f"{root}/rows")
    if not finished:
        return spark.createDataFrame([], APPENDED_SCHEMA)
    return spark.read.schema(APPENDED_SCHEMA).parquet(*(rows.path(v) for v in range(1, finished + 1)))


def append_runs(rows: DataFrame, root: str, runs: list[str] | None = None) -> list[str]:
    """Add the rows of weekly runs to the pitching table under ``root``; returns the runs loaded.

    ``rows`` have ``execution_date``, ``pitch_id`` and the pitching columns. By
    default all their runs are loaded, the earliest first. Ids go on from the
    largest stored one, in the order of the runs. A run that has been loaded is
    left out, so repeating a load changes nothing. Rows count once the record of
    loads names them: a load that was cut off has none, and its next attempt
    writes to the same place with the same ids. One load runs at a time.
    """
    spark = rows.sparkSession
    record = SnapshotTable(spark, f"{root}/loads")
    before = record.read(StructType.fromDDL(LOAD_RECORD_SCHEMA))
    finished = [] if before is None else before.collect()  # one row for each week
    if runs is None:
        runs = [r[0] for r in rows.select("execution_date").distinct().collect()]
    new = sorted({run for run in runs if run is not None} - {r["execution_date"] for r in finished})
    if not new:
        return []
    version, largest = (record.latest_version() or 0) + 1, max((r["last_id"] for r in finished), default=0)
    columns = [c for c in spark.createDataFrame([], APPENDED_SCHEMA).columns if c != "id"]
    numbered = number_in_order(rows.where(F.col("execution_date").isin(new)).select(*columns), columns, column="id")
    SnapshotTable(spark, f"{root}/rows").write(numbered.withColumn("id", F.col("id") + largest), version)
    written = spark.read.schema(APPENDED_SCHEMA).parquet(SnapshotTable(spark, f"{root}/rows").path(version))
    ends = {r["execution_date"]: r for r in written.groupBy("execution_date").agg(F.count(F.lit(1)).alias("rows"), F.max("id").alias("last")).collect()}
    for run in new:
        count, largest = (ends[run]["rows"], ends[run]["last"]) if run in ends else (0, largest)
        finished.append((run, version, count, largest))
    record.write(spark.createDataFrame(finished, LOAD_RECORD_SCHEMA), version)
    log.info("pitching table: loaded %d runs, largest id %d", len(new), largest)
    return new


def pitching_table_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pitching table after every weekly run has been added to it, the earliest first."""
    work = new_work_dir(spark, "pitching-appends")
    labelled = mdl.labelled_features(read_table(spark, data_dir, "pitches"), read_table(spark, data_dir, "run_values"))
    run = as_text(next_monday(strict_date("game_date")))
    rows = labelled.withColumn("execution_date", run).where("execution_date IS NOT NULL")
    pitching_rows(rows, "execution_date", "pitch_id").write.parquet(f"{work}/staged")
    append_runs(spark.read.parquet(f"{work}/staged"), f"{work}/pitching_data")
    return read_appended(spark, f"{work}/pitching_data")


# --- pitching table, driven by the game topic ----------------------------------------------

TOPIC_LOAD_SCHEMA = f"execution_date string, game_pk long, pitch_id long, {_MEASURES}"


def load_topic_runs(messages: DataFrame, pitches: DataFrame, run_values: DataFrame, root: str, runs: list[str] | None = None) -> None:
    """Store the labelled, featurized pitches of each run's games under ``root``, replacing only these runs' rows.

    A game belongs to the first Monday after its official date, as its latest
    message has it. By default all runs are loaded. Baselines come from all
    pitches, so a run's rows are the same whichever runs are loaded with it.
    """
    spark = pitches.sparkSession
    games = current_game_state(messages).select(
        F.col("game_pk").cast("long").alias("game_pk"), as_text(next_monday(strict_date("official_date"))).alias("execution_date"))
    games = games.where("execution_date IS NOT NULL" if runs is None else F.col("execution_date").isin(runs))
    chosen = join_lookup(pitches, materialize_small(games, "game-runs"), ["game_pk"]).where("execution_date IS NOT NULL")
    features = add_fastball_features(label_pitches(chosen, run_values), known=label_pitches(pitches, run_values))
    staged = materialize_small(pitching_rows(features, "execution_date", "game_pk", "pitch_id"), "topic-load")
    write_run_partitions(staged, root)
    held = {r[0] for r in staged.select("execution_date").distinct().collect()}
    known = stored_runs(spark, root)
    clear_run_partitions(staged, root, sorted((known if runs is None else known & set(runs)) - held))


def topic_to_pitching_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pitching table as the game topic fills it: every run's games with their pitches."""
    root = f"{new_work_dir(spark, 'topic-pitching')}/pitching_data"
    messages = read_topic(spark, table_path(data_dir, "game_messages"))
    load_topic_runs(messages, read_table(spark, data_dir, "pitches"), read_table(spark, data_dir, "run_values"), root)
    return read_run_partitions(spark, root, StructType.fromDDL(TOPIC_LOAD_SCHEMA)).select(*StructType.fromDDL(TOPIC_LOAD_SCHEMA).names)


TOPIC_TO_PITCHING_TABLE_SQL = f"""
SELECT strftime(g.d + CAST(8 - isodow(g.d) AS INTEGER), '%Y-%m-%d') AS execution_date, p.game_pk, p.pitch_id,
       {", ".join(f"p.{c}" for c in PITCHING_COLUMNS[:-1])}, p.target AS delta_run_value
FROM ({fastball_features_sql(LABELLED_PITCHES_SQL)}) p
JOIN (SELECT game_pk, CASE WHEN regexp_matches(official_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                           THEN TRY_CAST(official_date AS DATE) END AS d FROM ({GAME_TABLE_UPSERT_SQL})) g ON p.game_pk = g.game_pk
WHERE g.d IS NOT NULL AND p.target IS NOT NULL AND {" AND ".join(f"p.{c} IS NOT NULL" for c in PITCHING_COLUMNS[:-1])}
"""


# --- weekly label partitions -------------------------------------------------------

LABEL_PARTITION_SCHEMA = ("pitch_id long, event_type string, play_description string, balls int, strikes int, "
                          "delta_run_exp double, delta_run_exp_des double, target double, execution_date string")


def assign_runs(labelled: DataFrame, first_monday: str, last_monday: str) -> DataFrame:
    """Attach the weekly run ``M = first + 7k`` whose week (M-7 .. M-1) holds the game date.

    Pure column arithmetic on the date: no join against a list of runs.  Rows
    with a malformed date, or outside the requested runs, are dropped.
    """
    d = strict_date("game_date")
    first = F.to_date(F.lit(first_monday))
    runs = F.floor(F.datediff(F.to_date(F.lit(last_monday)), first) / 7)
    k = F.floor(F.datediff(d, first) / 7) + 1
    return (labelled.withColumn("_k", k)
            .where(F.col("_k").between(0, runs))
            .withColumn("execution_date", as_text(F.date_add(first, (F.col("_k") * 7).cast("int"))))
            .drop("_k"))


def write_label_partitions(labelled: DataFrame, root: str, first_monday: str, last_monday: str) -> None:
    """Write each requested run's labelled pitches to its own partition, replacing only those."""
    rows = label_rows(assign_runs(labelled, first_monday, last_monday), "execution_date")
    write_run_partitions(rows, root)
    day = strict_date("game_date")
    held = {r[0] for r in assign_runs(labelled.select("game_date").where(day.isNotNull()).distinct(), first_monday, last_monday)
            .select("execution_date").distinct().collect()}
    runs = labelled.sparkSession.range(1).select(F.explode(F.expr(
        f"sequence(date'{first_monday}', date'{last_monday}', interval 7 days)")).alias("m")).select(as_text(F.col("m"))).collect()
    clear_run_partitions(rows, root, [r[0] for r in runs if r[0] not in held])


def _run_range(spark: SparkSession, pitches: DataFrame) -> tuple[str, str] | None:
    d = strict_date("game_date")
    row = pitches.agg(as_text(next_monday(F.min(d))).alias("a"), as_text(next_monday(F.max(d))).alias("b")).first()
    return None if row["a"] is None else (row["a"], row["b"])


def weekly_label_partitions(spark: SparkSession, data_dir: str, first_monday: str | None = None,
                            last_monday: str | None = None) -> DataFrame:
    """Labelled pitches written per weekly run (default: every run that covers a pitch)."""
    pitches = read_table(spark, data_dir, "pitches")
    root = f"{new_work_dir(spark, 'label-partitions')}/labels"
    if first_monday is None or last_monday is None:
        bounds = _run_range(spark, pitches)
        if bounds is None:
            return spark.createDataFrame([], LABEL_PARTITION_SCHEMA)
        first_monday, last_monday = first_monday or bounds[0], last_monday or bounds[1]
    labelled = label_pitches(pitches, read_table(spark, data_dir, "run_values"))
    write_label_partitions(labelled, root, first_monday, last_monday)
    return read_run_partitions(spark, root, spark.createDataFrame([], LABEL_PARTITION_SCHEMA).schema)


WEEKLY_LABEL_PARTITIONS_SQL = f"""
SELECT pitch_id, event_type, {DESCRIPTION_CASE_SQL} AS play_description, balls, strikes,
       delta_run_exp, delta_run_exp_des, target,
       strftime(d + CAST(8 - isodow(d) AS INTEGER), '%Y-%m-%d') AS execution_date
FROM (SELECT *, CASE WHEN regexp_matches(game_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                     THEN TRY_CAST(game_date AS DATE) END AS d
      FROM ({LABELLED_PITCHES_SQL}))
WHERE d IS NOT NULL
"""
