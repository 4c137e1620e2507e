"""Fastball baselines and per-pitch differentials.

Every pitch is compared with its pitcher's primary fastball of the same
season.  Left-handers are mirrored first (horizontal movement ``ax`` flips for
``L``; release side ``x0`` flips for every other hand, null included).  The
primary fastball is the most-thrown fastball type of the pitcher-season, mean
speed breaking ties, then the type name.  When a pitcher-season has none, each
baseline falls back to the pitcher's own maximum of that measurement over all
seasons and pitch types.

Plan shape: one aggregation over the pitches builds a small summary per
(pitcher, season, pitch type); from it comes one baseline per pitcher and
season, fallbacks filled in, which is broadcast to the pitch rows after a size
check.  Beyond that size the pitch rows are shuffled once, and a pitcher with a
large share of them is dealt to several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundkit.functions.dates import season_text
from moundkit.operators.joins import DEFAULT_BROADCAST_ROWS, HOT_KEY_ROWS, join_lookup, materialize_small

# Pitch types that count as fastballs when choosing the baseline pitch.
FASTBALL_TYPES = ["SI", "FF", "FC"]

YTEXT = "_season_text"


def mirror_ax(hand: Column, ax: Column) -> Column:
    return F.when(hand == "L", -ax).otherwise(ax)


def mirror_x0(hand: Column, x0: Column) -> Column:
    return F.when(hand == "L", x0).otherwise(-x0)


def mirror_pitches(pitches: DataFrame) -> DataFrame:
    """Put pitches in a right-hander's frame and add the season as text.

    ``ax`` and ``x0`` are replaced in place; the text season is kept in a
    helper column for grouping and matching.
    """
    hand = F.col("pitcher_hand")
    return pitches.withColumns({
        YTEXT: season_text("game_date"),
        "ax": mirror_ax(hand, F.col("ax")),
        "x0": mirror_x0(hand, F.col("x0")),
    })


def pitch_group_summary(mirrored: DataFrame) -> DataFrame:
    """Counts, fastball means and maxima per (pitcher, season text, pitch type).

    This is the only aggregation over the pitch rows; it is partially
    aggregated before its shuffle, so its size is the number of groups.
    """
    return (mirrored.groupBy("pitcher_id", YTEXT, "pitch_type")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.avg("start_speed").alias("avg_fastball_speed"),
                 F.avg("az").alias("avg_fastball_az"),
                 F.avg("ax").alias("avg_fastball_ax"),
                 F.max("start_speed").alias("_max_speed"),
                 F.max("az").alias("_max_az"),
                 F.max("ax").alias("_max_ax")))


def fastball_profile(summary: DataFrame, fastball_types: list[str] = FASTBALL_TYPES) -> DataFrame:
    return (summary.where(F.col("pitch_type").isin(fastball_types))
            .select("pitcher_id", F.col(YTEXT).alias("year"), "pitch_type",
                    "avg_fastball_speed", "avg_fastball_az", "avg_fastball_ax", "count"))


def primary_fastball(profile: DataFrame) -> DataFrame:
    """Top fastball per (pitcher, season): most rows, then fastest (null last), then type."""
    order = Window.partitionBy("pitcher_id", "year").orderBy(
        F.col("count").desc(), F.col("avg_fastball_speed").desc_nulls_last(), F.col("pitch_type").asc())
    return (profile.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1)
            .select("pitcher_id", "year", F.col("pitch_type").alias("fastball_type"),
                    F.col("count").alias("fastball_count"),
                    "avg_fastball_speed", "avg_fastball_az", "avg_fastball_ax"))


def pitcher_fallback(summary: DataFrame) -> DataFrame:
    """Per pitcher (null ids as one group): signed maxima over all seasons and types."""
    return (summary.groupBy("pitcher_id")
            .agg(F.max("_max_speed").alias("max_speed"),
                 F.max("_max_az").alias("max_az"),
                 F.max("_max_ax").alias("max_ax")))


BASELINES = ["avg_fastball_speed", "avg_fastball_az", "avg_fastball_ax"]


def season_baselines(pitches: DataFrame, fastball_types: list[str] = FASTBALL_TYPES) -> tuple[DataFrame, int]:
    """What the pitches of each pitcher and season are compared with, and a bound on the number of these rows.

    The season's primary fastball, with the pitcher's maxima for what it lacks.
    Null ids and seasons have rows of their own, which only get maxima. The
    bound is the row count of the written summary that all this comes from.
    """
    summary = materialize_small(pitch_group_summary(mirror_pitches(pitches)), "pitch-summary")
    primary = primary_fastball(fastball_profile(summary, fastball_types)).withColumnRenamed("year", YTEXT)
    fallback = pitcher_fallback(summary).withColumnRenamed("pitcher_id", "_f_pitcher")
    seasons = summary.select("pitcher_id", YTEXT).distinct().join(primary, ["pitcher_id", YTEXT], "left")
    filled = seasons.join(fallback, F.col("pitcher_id").eqNullSafe(F.col("_f_pitcher")), "left").select(
        "pitcher_id", YTEXT, "fastball_type", "fastball_count",
        *(F.coalesce(c, f"max_{c.rsplit('_', 1)[1]}").alias(c) for c in BASELINES))
    return filled, summary.count()


def with_differentials(mirrored: DataFrame) -> DataFrame:
    """Differences from the attached baseline: signed for speed and ``az``, absolute for ``ax``."""
    return mirrored.withColumns({
        "speed_diff": F.col("start_speed") - F.col("avg_fastball_speed"),
        "az_diff": F.col("az") - F.col("avg_fastball_az"),
        "ax_diff": F.abs(F.col("ax") - F.col("avg_fastball_ax")),
    })


def add_fastball_features(pitches: DataFrame, fastball_types: list[str] = FASTBALL_TYPES,
                          max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, known: DataFrame | None = None,
                          hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keep every input row and column; mirror ``ax``/``x0``, attach the baseline and diffs.

    Adds ``year`` (int), ``fastball_type``, ``fastball_count``,
    ``avg_fastball_{speed,az,ax}``, ``speed_diff``, ``az_diff`` and the
    absolute ``ax_diff``.  Season matching uses the text season, so rows whose
    date does not start with a year still group and match as the text does.
    The baselines come from ``pitches`` itself, or from the pitches ``known``.
    """
    baselines, bound = season_baselines(pitches if known is None else known, fastball_types)
    mirrored = mirror_pitches(pitches).drop("fastball_type", "fastball_count", *BASELINES)
    joined = join_lookup(mirrored, baselines, ["pitcher_id", YTEXT], bound, max_broadcast_rows, hot_rows)
    return with_differentials(joined.withColumn("year", F.col(YTEXT).try_cast("int"))).drop(YTEXT)


def earlier_baselines(mirrored: DataFrame, fastball_types: list[str] = FASTBALL_TYPES) -> DataFrame:
    """What each pitcher's pitches of a day are compared with, judged by the pitcher's earlier days alone.

    The season's primary fastball up to the day before, with the maxima of all
    earlier days for what it lacks. One row for each pitcher and ``game_date``,
    which is ``yyyy-MM-dd``. Pitches are summed up by day first, so a window
    never holds more than one row a day.
    """
    measures = dict(zip(BASELINES, ("start_speed", "az", "ax")))
    daily = materialize_small(mirrored.groupBy("pitcher_id", YTEXT, "game_date", "pitch_type").agg(
        F.count(F.lit(1)).alias("n"), *(total(c).alias(f"{name}_{b}") for b, c in measures.items()
                                        for name, total in (("sum", F.sum), ("count", F.count), ("max", F.max)))), "daily-summary")
    before = (Window.unboundedPreceding, -1)
    by_type = Window.partitionBy("pitcher_id", YTEXT, "pitch_type").orderBy("game_date").rowsBetween(*before)
    days = daily.where("pitcher_id IS NOT NULL").select("pitcher_id", YTEXT, "game_date").distinct().withColumn(
        "pitch_type", F.explode(F.array(*map(F.lit, fastball_types))))
    so_far = days.join(daily, ["pitcher_id", YTEXT, "game_date", "pitch_type"], "left").select(
        "pitcher_id", "game_date", "pitch_type", F.sum("n").over(by_type).alias("count"),
        *((F.sum(f"sum_{b}").over(by_type) / F.nullif(F.sum(f"count_{b}").over(by_type), F.lit(0))).alias(b) for b in BASELINES))
    primary = primary_fastball(so_far.where("count > 0").withColumnRenamed("game_date", "year")).withColumnRenamed("year", "game_date")
    overall = Window.partitionBy("pitcher_id").orderBy("game_date").rowsBetween(*before)
    largest = daily.groupBy("pitcher_id", "game_date").agg(*(F.max(f"max_{b}").alias(f"_{b}") for b in BASELINES)).select(
        "pitcher_id", "game_date", *(F.max(f"_{b}").over(overall).alias(f"_{b}") for b in BASELINES))
    return largest.join(primary, ["pitcher_id", "game_date"], "left").select(
        "pitcher_id", "game_date", "fastball_type", "fastball_count", *(F.coalesce(b, f"_{b}").alias(b) for b in BASELINES))


def add_earlier_features(pitches: DataFrame) -> DataFrame:
    """As ``add_fastball_features``, but a pitch is compared only with what was known before its day."""
    mirrored = mirror_pitches(pitches).drop("fastball_type", "fastball_count", *BASELINES)
    return with_differentials(join_lookup(mirrored, earlier_baselines(mirrored), ["pitcher_id", "game_date"])).drop(YTEXT)


FEATURE_COLUMNS = ["pitch_id", "pitcher_id", "year", "pitcher_hand", "pitch_type", "start_speed",
                   "az", "ax", "x0", "fastball_type", "fastball_count", "avg_fastball_speed",
                   "avg_fastball_az", "avg_fastball_ax", "speed_diff", "az_diff", "ax_diff"]
