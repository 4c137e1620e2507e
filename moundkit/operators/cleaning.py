"""Validation and de-duplication of landed pitch rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from moundkit.functions.dates import any_date, as_text, strict_date
from moundkit.functions.descriptions import tidy_description
from moundkit.operators.joins import join_lookup

log = logging.getLogger(__name__)

# Measurements the model needs; a null or NaN in any of them quarantines the row.
REQUIRED_MEASURES = ["start_speed", "ax", "az", "x0", "z0", "vx0", "vy0", "vz0"]


def dedup_pitches(pitches: DataFrame) -> DataFrame:
    """One row per pitch id, with ``copies`` = how many rows carried it.

    Rows sharing a pitch id are exact copies, so grouping by the whole row is
    the same as grouping by the id and lets the count combine map-side.
    """
    return pitches.groupBy(*pitches.columns).agg(F.count(F.lit(1)).alias("copies"))


def _missing(c: str):
    return F.col(c).isNull() | F.isnan(F.col(c))


def quarantine_reason(pitches: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, or null when the row is usable."""
    reason = (F.when(F.col("pitcher_id").isNull(), "no_pitcher")
              .when(strict_date("game_date").isNull(), "bad_date")
              .when(F.col("balls").isNull() | F.col("strikes").isNull(), "no_count"))
    missing = None
    for c in REQUIRED_MEASURES:
        missing = _missing(c) if missing is None else (missing | _missing(c))
    reason = reason.when(missing, "missing_measure")
    return pitches.withColumn("reason", reason)


@dataclass
class QuarantineReport:
    valid_rows: int
    quarantined_rows: int
    folder: str


def quarantine_pitches(pitches: DataFrame, folder: str, fmt: str = "parquet") -> QuarantineReport:
    """Write failing rows unchanged, with their reason, to ``folder`` (which must not exist yet).

    Valid and quarantined rows are counted while the folder is written (an
    observation on the same pass), so the input is scanned once.
    """
    tagged = quarantine_reason(pitches)
    obs = Observation("pitch_quarantine")
    observed = tagged.observe(obs, F.count(F.lit(1)).alias("rows"),
                              F.count("reason").alias("quarantined"))
    observed.where(F.col("reason").isNotNull()).write.format(fmt).save(folder)
    metrics = obs.get
    report = QuarantineReport(valid_rows=metrics["rows"] - metrics["quarantined"],
                              quarantined_rows=metrics["quarantined"], folder=folder)
    log.info("pitch quarantine: %d valid, %d quarantined rows -> %s",
             report.valid_rows, report.quarantined_rows, folder)
    return report


def clean_pitches(pitches: DataFrame) -> DataFrame:
    """Each pitch once, its date and result text repaired where that is certain.

    A date that can't be read is taken from the game's other pitches: the one
    that most of them have, the earliest of several. ``season`` is its year;
    ``repaired`` tells whether either column has changed.
    """
    once = pitches.dropDuplicates(["pitch_id"]).withColumn("_day", any_date("game_date"))
    days = once.where("_day IS NOT NULL").groupBy("game_pk", "_day").agg(F.count(F.lit(1)).alias("n"))
    usual = days.groupBy("game_pk").agg(F.max_by("_day", F.struct("n", -F.unix_date("_day"))).alias("_usual"))
    found = join_lookup(once, usual, ["game_pk"]).withColumn("_day", F.coalesce("_day", "_usual"))
    new = {"game_date": as_text(F.col("_day")), "play_description": tidy_description("play_description")}
    same = F.lit(True)
    for c, value in new.items():
        same = same & value.eqNullSafe(F.col(c))
    return found.select(*(new[c].alias(c) if c in new else c for c in pitches.columns), F.year("_day").alias("season"), (~same).alias("repaired"),
                        (~new["game_date"].eqNullSafe(F.col("game_date"))).alias("_date_repaired"),
                        (~new["play_description"].eqNullSafe(F.col("play_description"))).alias("_text_repaired"))


@dataclass
class CleaningReport:
    dates: int
    texts: int


def write_clean_store(pitches: DataFrame, root: str) -> CleaningReport:
    """Write the clean pitches to ``root`` (new), a partition for each season, and count the repairs on the way."""
    obs = Observation("clean_pitches")
    cleaned = clean_pitches(pitches).observe(obs, F.count_if("_date_repaired").alias("dates"), F.count_if("_text_repaired").alias("texts"))
    cleaned.drop("_date_repaired", "_text_repaired").hint("rebalance", "season").write.partitionBy("season").parquet(root)
    report = CleaningReport(obs.get["dates"], obs.get["texts"])
    log.info("clean pitch store %s: %d dates and %d result texts repaired", root, report.dates, report.texts)
    return report
