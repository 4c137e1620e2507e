"""Labelling, description and fastball-feature queries over the pitch tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from moundkit.functions.dates import season_year
from moundkit.functions.descriptions import register_description_function
from moundkit.operators import features as feat
from moundkit.operators import labels as lab
from moundkit.operators import pitch_types
from moundkit.operators.cleaning import REQUIRED_MEASURES, dedup_pitches, quarantine_pitches, write_clean_store
from moundkit.plans.sql_common import (DESCRIPTION_CASE_SQL, DESCRIPTION_LIST_SQL,
                                       LABELLED_PITCHES_SQL, fastball_features_sql,
                                       missing_sql)
from moundkit.schemas import PITCH_SCHEMA
from moundkit.session import new_work_dir
from moundkit.sources.tables import read_table


def _pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pitches")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.label_pitches(_pitches(spark, data_dir), read_table(spark, data_dir, "run_values"))


# --- labelling -------------------------------------------------------------

PITCH_LABELS_SQL = f"""
SELECT pitch_id, event_type, {DESCRIPTION_CASE_SQL} AS play_description, balls, strikes,
       delta_run_exp, delta_run_exp_des, target
FROM ({LABELLED_PITCHES_SQL})
"""


def pitch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pitch with its run value: from the event, else the standardized description."""
    return lab.label_rows(_labelled(spark, data_dir))


LABEL_SOURCE_COUNTS_SQL = f"""
SELECT CASE WHEN delta_run_exp IS NOT NULL THEN 'event'
            WHEN delta_run_exp_des IS NOT NULL THEN 'description' ELSE 'none' END AS source,
       count(*) AS rows
FROM ({LABELLED_PITCHES_SQL}) GROUP BY 1
"""


def label_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows by where their run value came from."""
    return lab.label_source_counts(_labelled(spark, data_dir))


UNLABELLED_PITCHES_REPORT_SQL = f"""
SELECT event_type, {DESCRIPTION_CASE_SQL} AS play_description, balls, strikes, count(*) AS pitches
FROM ({LABELLED_PITCHES_SQL}) WHERE target IS NULL
GROUP BY event_type, {DESCRIPTION_CASE_SQL}, balls, strikes
"""


def unlabelled_pitches_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, standardized texts and counts that leave pitches with no run value."""
    return lab.unlabelled_pitches(_labelled(spark, data_dir))


RUN_VALUE_KEY_CHECK_SQL = """
SELECT event, balls, strikes, count(*) AS copies, count(DISTINCT delta_run_exp) AS distinct_values
FROM run_values GROUP BY event, balls, strikes
HAVING count(*) > 1 OR event IS NULL OR balls IS NULL OR strikes IS NULL
"""


def run_value_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-value lookup keys that are repeated or incomplete."""
    return lab.run_value_key_check(read_table(spark, data_dir, "run_values"))


STANDARDIZE_DESCRIPTION_SQL = f"""
SELECT play_description AS raw, {DESCRIPTION_CASE_SQL} AS standardized,
       coalesce(play_description IN ({DESCRIPTION_LIST_SQL}), false) AS mapped,
       count(*) AS pitches
FROM pitches GROUP BY play_description
"""


def standardize_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitches per raw description with its result class and whether it is mapped."""
    return lab.description_counts(_pitches(spark, data_dir))


DESCRIPTION_SQL_FUNCTION_SQL = f"""
SELECT play_description AS raw, {DESCRIPTION_CASE_SQL} AS standardized, count(*) AS pitches
FROM pitches GROUP BY play_description
"""


def description_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the description mapping as a SQL function and count pitches per text with it."""
    name = register_description_function(spark)
    view = f"moundkit_pitches_{uuid.uuid4().hex[:8]}"
    _pitches(spark, data_dir).select("play_description").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT play_description AS raw, {name}(play_description) AS standardized, count(*) AS pitches "
        f"FROM {view} GROUP BY play_description")


# --- pitch quality ----------------------------------------------------------

def pitch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pitch id with the number of exported copies."""
    return dedup_pitches(_pitches(spark, data_dir))


PITCH_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY pitch_id) AS copies,
         row_number() OVER (PARTITION BY pitch_id) AS rn FROM pitches) WHERE rn = 1
"""


# --- mirroring and fastball features -----------------------------------------

MIRRORED_PITCHES_SQL = """
SELECT pitch_id, pitcher_hand, TRY_CAST(substr(game_date, 1, 4) AS INTEGER) AS year,
       CASE WHEN pitcher_hand = 'L' THEN -ax ELSE ax END AS ax,
       CASE WHEN pitcher_hand = 'L' THEN x0 ELSE -x0 END AS x0
FROM pitches
"""


def mirrored_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pitch in a right-hander's frame, with its season."""
    m = feat.mirror_pitches(_pitches(spark, data_dir))
    return m.select("pitch_id", "pitcher_hand", season_year("game_date").alias("year"), "ax", "x0")


FASTBALL_PROFILE_SQL = """
SELECT pitcher_id, substr(game_date, 1, 4) AS year, pitch_type,
       avg(start_speed) AS avg_fastball_speed, avg(az) AS avg_fastball_az,
       avg(CASE WHEN pitcher_hand = 'L' THEN -ax ELSE ax END) AS avg_fastball_ax, count(*) AS count
FROM pitches WHERE pitch_type IN ('SI', 'FF', 'FC')
GROUP BY pitcher_id, substr(game_date, 1, 4), pitch_type
"""


def fastball_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean speed/movement per pitcher, season text and fastball type."""
    summary = feat.pitch_group_summary(feat.mirror_pitches(_pitches(spark, data_dir))
                                       .where(F.col("pitch_type").isin(feat.FASTBALL_TYPES)))
    return feat.fastball_profile(summary)


PRIMARY_FASTBALL_SQL = f"""
SELECT pitcher_id, year, pitch_type AS fastball_type, count AS fastball_count,
       avg_fastball_speed, avg_fastball_az, avg_fastball_ax
FROM (SELECT *, row_number() OVER (PARTITION BY pitcher_id, year
        ORDER BY count DESC, avg_fastball_speed DESC NULLS LAST, pitch_type) AS rn
      FROM ({FASTBALL_PROFILE_SQL})) WHERE rn = 1
"""


def primary_fastball(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pitcher-season's primary fastball."""
    return feat.primary_fastball(fastball_profile(spark, data_dir))


PITCHER_FALLBACK_BASELINE_SQL = """
SELECT pitcher_id, max(start_speed) AS max_speed, max(az) AS max_az,
       max(CASE WHEN pitcher_hand = 'L' THEN -ax ELSE ax END) AS max_ax
FROM pitches GROUP BY pitcher_id
"""


def pitcher_fallback_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pitcher, signed maxima over all seasons and pitch types."""
    return feat.pitcher_fallback(feat.pitch_group_summary(feat.mirror_pitches(_pitches(spark, data_dir))))


PITCH_FEATURES_SQL = f"""
SELECT {", ".join(feat.FEATURE_COLUMNS)} FROM ({fastball_features_sql("SELECT * FROM pitches")})
"""


def pitch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pitch compared with its pitcher's primary fastball of that season."""
    return feat.add_fastball_features(_pitches(spark, data_dir)).select(*feat.FEATURE_COLUMNS)


DIFFERENTIAL_COLUMNS = ["pitch_id", "pitcher_id", "year", "pitch_type", "speed_diff", "az_diff", "ax_diff"]

FASTBALL_DIFFERENTIALS_SQL = f"""
SELECT {", ".join(DIFFERENTIAL_COLUMNS)} FROM ({fastball_features_sql("SELECT * FROM pitches")})
"""


def fastball_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each pitch differs from its pitcher's primary fastball that season."""
    return feat.add_fastball_features(_pitches(spark, data_dir)).select(*DIFFERENTIAL_COLUMNS)



PITCH_QUARANTINE_SQL = f"""
SELECT pitch_id, reason FROM (
  SELECT pitch_id, CASE
    WHEN pitcher_id IS NULL THEN 'no_pitcher'
    WHEN game_date IS NULL OR NOT regexp_matches(game_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         OR TRY_CAST(game_date AS DATE) IS NULL THEN 'bad_date'
    WHEN balls IS NULL OR strikes IS NULL THEN 'no_count'
    WHEN {" OR ".join(missing_sql(c) for c in REQUIRED_MEASURES)} THEN 'missing_measure'
  END AS reason FROM pitches) WHERE reason IS NOT NULL
"""


def pitch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitch rows the model cannot use, with the first failed check.

    The failing rows are written unchanged to a quarantine folder under the
    work root; the result is read back from that folder.
    """
    report = quarantine_pitches(_pitches(spark, data_dir), new_work_dir(spark, "pitch-quarantine"))
    return spark.read.parquet(report.folder).select("pitch_id", "reason")


# --- clean store ----------------------------------------------------------------

def clean_pitch_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw exports as a clean store: each pitch once, dates and result texts repaired, a partition per season."""
    root = new_work_dir(spark, "pitch-store")
    write_clean_store(_pitches(spark, data_dir), root)
    fields = [*PITCH_SCHEMA.fields, StructField("season", IntegerType()), StructField("repaired", BooleanType())]
    return spark.read.schema(StructType(fields)).parquet(root).select(*(f.name for f in fields))


_DAY_SQL = " ".join(f"WHEN regexp_matches(game_date, '{pattern}') THEN CAST(try_strptime(game_date, '{form}') AS DATE)" for pattern, form in (
    ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "%Y-%m-%d"), ("^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "%m/%d/%Y"), ("^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "%Y/%m/%d")))
_PLAIN_TEXT_SQL = (r"lower(trim(regexp_replace(play_description, "
                   r"'[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))")

CLEAN_PITCH_STORE_SQL = f"""
WITH once AS (
  SELECT *, CASE {_DAY_SQL} END AS own FROM (SELECT *, row_number() OVER (PARTITION BY pitch_id) AS rn FROM pitches) WHERE rn = 1),
usual AS (
  SELECT game_pk, own AS usual FROM (
    SELECT game_pk, own, row_number() OVER (PARTITION BY game_pk ORDER BY count(*) DESC, own) AS rn
    FROM once WHERE own IS NOT NULL GROUP BY game_pk, own) WHERE rn = 1),
fixed AS (
  SELECT o.*, strftime(coalesce(own, usual), '%Y-%m-%d') AS new_date, CAST(year(coalesce(own, usual)) AS INTEGER) AS season,
         coalesce(t.text, play_description) AS new_text
  FROM once o LEFT JOIN usual u ON o.game_pk = u.game_pk
  LEFT JOIN (SELECT unnest([{DESCRIPTION_LIST_SQL}]) AS text) t ON {_PLAIN_TEXT_SQL} = lower(t.text))
SELECT * EXCLUDE (rn, own, new_date, new_text) REPLACE (new_date AS game_date, new_text AS play_description),
       game_date IS DISTINCT FROM new_date OR play_description IS DISTINCT FROM new_text AS repaired
FROM fixed
"""


def fill_pitch_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitch types that the export lacks, filled in by what the flight of the others teaches."""
    return pitch_types.fill_pitch_types(_pitches(spark, data_dir))
