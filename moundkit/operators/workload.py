"""Reports that guard pitchers' health: workload before each outing, and where they release the ball.

Pitches are summed up per pitcher and day, week or game first, so windows run
over those few rows however many pitches one pitcher threw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundkit.functions.dates import as_text, next_monday, season_text, strict_date
from moundkit.operators.features import FASTBALL_TYPES


def bullpen_workload(pitches: DataFrame) -> DataFrame:
    """Per pitcher and day with pitches: that day's pitches, and those of the 3 and 7 days before it.

    ``days_rest`` counts the days without a pitch since the last outing (null
    for the first one), and ``days_in_a_row`` the days up to and with this one
    on which the pitcher threw. Copies of a pitch count once. Rows without a
    pitcher or a ``yyyy-MM-dd`` date are left out.
    """
    day = F.unix_date(strict_date("game_date"))
    days = pitches.where(F.col("pitcher_id").isNotNull()).withColumn("day", day).where("day IS NOT NULL").groupBy(
        "pitcher_id", "day").agg(F.count_distinct("pitch_id").alias("pitches"))
    outings = Window.partitionBy("pitcher_id").orderBy("day")

    def thrown_within(before: int) -> Column:
        return F.coalesce(F.sum("pitches").over(outings.rangeBetween(-before, -1)), F.lit(0))

    # Days in a row have the same distance from their place among the outings.
    days = days.withColumn("streak", F.col("day") - F.row_number().over(outings))
    return days.select(
        "pitcher_id", as_text(F.date_from_unix_date("day")).alias("game_date"), "pitches",
        thrown_within(3).alias("pitches_3_days"), thrown_within(7).alias("pitches_7_days"),
        (F.col("day") - F.lag("day").over(outings) - 1).alias("days_rest"),
        F.row_number().over(Window.partitionBy("pitcher_id", "streak").orderBy("day")).alias("days_in_a_row"))


def _released(pitches: DataFrame, *columns: str) -> DataFrame:
    """Each distinct pitch with a known pitcher and release point once, with ``columns``."""
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("x0", "z0")]
    return pitches.where(F.col("pitcher_id").isNotNull() & known[0] & known[1]).select(
        "pitch_id", "pitcher_id", "x0", "z0", *columns).dropDuplicates(["pitch_id"])


def release_point_drift(pitches: DataFrame) -> DataFrame:
    """Per weekly run and pitcher: the mean release point of fastballs, and its shift since the pitcher's last week.

    Only fastballs count, so that another mix of pitch types is no shift.
    ``shift_in_errors`` divides the shift by the standard error of the
    difference: about 1 is chance, above 3 worth a look. It is null for a
    pitcher's first week, and where either week has one pitch or no spread.
    """
    day = strict_date("game_date")
    fastballs = _released(pitches.where(F.col("pitch_type").isin(FASTBALL_TYPES) & day.isNotNull()), "game_date")
    weeks = fastballs.groupBy("pitcher_id", next_monday(day).alias("run")).agg(
        F.count(F.lit(1)).alias("fastballs"), F.avg("x0").alias("release_x"), F.avg("z0").alias("release_z"),
        ((F.var_samp("x0") + F.var_samp("z0")) / F.count(F.lit(1))).alias("error"))
    last = F.lag(F.struct("run", "release_x", "release_z", "error")).over(Window.partitionBy("pitcher_id").orderBy("run"))
    shift = F.hypot(F.col("release_x") - F.col("last.release_x"), F.col("release_z") - F.col("last.release_z"))
    return weeks.withColumn("last", last).select(
        as_text(F.col("run")).alias("execution_date"), "pitcher_id", "fastballs", "release_x", "release_z",
        as_text(F.col("last.run")).alias("last_execution_date"), shift.alias("shift"),
        F.try_divide(shift, F.sqrt(F.col("error") + F.col("last.error"))).alias("shift_in_errors"))


def tracking_offset(pitches: DataFrame) -> DataFrame:
    """Per game: how far its release points lie from where the same pitchers release elsewhere that season.

    Each pitcher's pitches of a type are compared with the pitcher's pitches of
    that type in the season's other games. A moved camera shifts all pitchers
    of a game alike, which ``release_point_drift`` alone would blame on them.
    A game of which no pitch has such a comparison is left out.
    """
    parts = _released(pitches, "game_pk", "game_date", "pitch_type").groupBy(
        "game_pk", "pitcher_id", season_text("game_date").alias("season"), "pitch_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x0").alias("x"), F.sum("z0").alias("z"))
    season = Window.partitionBy("pitcher_id", "season", "pitch_type")
    others = {c: F.sum(c).over(season) - F.col(c) for c in ("n", "x", "z")}
    compared = parts.withColumns({f"other_{c}": column for c, column in others.items()}).where("other_n > 0")

    def offset(c: str) -> Column:
        return F.sum(F.col(c) - F.col("n") * F.col(f"other_{c}") / F.col("other_n")) / F.sum("n")

    return compared.groupBy("game_pk").agg(
        F.count_distinct("pitcher_id").alias("pitchers"), F.sum("n").alias("pitches"),
        offset("x").alias("offset_x"), offset("z").alias("offset_z"))
