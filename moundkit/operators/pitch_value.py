"""Pitch-value reports over labelled and mirrored pitches.

All reports are grouped aggregations whose partial (map-side) step collapses
each task's rows to one row per group before the shuffle, so a pitcher who
throws a large share of all pitches costs no more shuffle than any other.
Windows only run over the aggregated, per-group rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundkit.functions.dates import as_text, next_monday, season_year, strict_date, week_start
from moundkit.operators.features import FASTBALL_TYPES

# Relative rank error of the approximate percentiles (1 / accuracy).
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.01


def _valid_number(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def run_value_by_pitch_type(labelled: DataFrame) -> DataFrame:
    """Pitches, labelled pitches and run value per pitcher, season and pitch type."""
    return (labelled.withColumn("year", season_year("game_date"))
            .groupBy("pitcher_id", "year", "pitch_type")
            .agg(F.count(F.lit(1)).alias("pitches"),
                 F.count("target").alias("labelled"),
                 F.sum("target").alias("run_value"))
            .withColumn("run_value_per_100",
                        F.when(F.col("labelled") > 0, 100 * F.col("run_value") / F.col("labelled"))))


def run_value_leaders(by_type: DataFrame, top: int = 10) -> DataFrame:
    """Top pitchers per season by run value prevented (lowest total), ties kept.

    ``rank`` is 1 + the number of pitchers of the season with a strictly lower
    run value.  The rank filter lets Spark keep only each task's top rows
    before the shuffle (a partial window group limit).
    """
    per_pitcher = (by_type.where(F.col("pitcher_id").isNotNull() & F.col("year").isNotNull()
                                 & (F.col("labelled") > 0))
                   .groupBy("year", "pitcher_id")
                   .agg(F.sum("run_value").alias("run_value"), F.sum("labelled").alias("labelled")))
    order = Window.partitionBy("year").orderBy(F.col("run_value").asc())
    return (per_pitcher.withColumn("rank", F.rank().over(order))
            .where(F.col("rank") <= top)
            .select("year", "pitcher_id", "rank", "run_value", "labelled"))


def count_state_run_value(labelled: DataFrame) -> DataFrame:
    """Pitches, labelled pitches and mean run value per ball-strike count."""
    return (labelled.groupBy("balls", "strikes")
            .agg(F.count(F.lit(1)).alias("pitches"),
                 F.count("target").alias("labelled"),
                 F.avg("target").alias("mean_target")))


def pitch_arsenal(mirrored: DataFrame) -> DataFrame:
    """Usage share, speed, spin and mirrored movement per pitcher, season and type."""
    per_type = (mirrored.withColumn("year", season_year("game_date"))
                .groupBy("pitcher_id", "year", "pitch_type")
                .agg(F.count(F.lit(1)).alias("pitches"),
                     F.avg("start_speed").alias("avg_speed"),
                     F.avg("spin_rate").alias("avg_spin"),
                     F.avg("ax").alias("avg_ax"),
                     F.avg("az").alias("avg_az")))
    season = Window.partitionBy("pitcher_id", "year")
    return per_type.select("pitcher_id", "year", "pitch_type", "pitches",
                           (F.col("pitches") / F.sum("pitches").over(season)).alias("usage"),
                           "avg_speed", "avg_spin", "avg_ax", "avg_az")


def fastball_velocity_trend(primary: DataFrame) -> DataFrame:
    """Year-over-year change of each pitcher's primary fastball speed."""
    rows = (primary.where(F.col("pitcher_id").isNotNull())
            .withColumn("year", F.col("year").try_cast("int"))
            .where(F.col("year").isNotNull()))
    history = Window.partitionBy("pitcher_id").orderBy("year")
    return (rows.select("pitcher_id", "year", "fastball_type",
                        F.col("avg_fastball_speed").alias("speed"),
                        F.lag("year").over(history).alias("prev_year"),
                        F.lag("avg_fastball_speed").over(history).alias("prev_speed"))
            .withColumn("speed_change", F.col("speed") - F.col("prev_speed")))


def approx_speed_quantiles(pitches: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of release speed per season and type."""
    q = F.percentile_approx("start_speed", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return (pitches.where(_valid_number("start_speed"))
            .withColumn("year", season_year("game_date"))
            .groupBy("year", "pitch_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("year", "pitch_type", "n", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


def approx_distinct_batters(pitches: DataFrame) -> DataFrame:
    """Pitches and approximate distinct batters faced per pitcher and season."""
    return (pitches.withColumn("year", season_year("game_date"))
            .groupBy("pitcher_id", "year")
            .agg(F.count(F.lit(1)).alias("pitches"),
                 F.approx_count_distinct("batter_id", DISTINCT_RSD).alias("batters")))


def approx_speed_diff_quantiles(features: DataFrame) -> DataFrame:
    """Approximate quartiles of the speed difference from the primary fastball per type."""
    q = F.percentile_approx("speed_diff", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    return (features.where(_valid_number("speed_diff"))
            .groupBy("pitch_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("pitch_type", "n", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))


def _number(c: Column) -> Column:
    """The value, null where it is NaN."""
    return F.when(~F.isnan(c), c)


def valued_pitches(labelled: DataFrame, *columns: str) -> DataFrame:
    """Each distinct pitch once, with ``columns`` and its ``value``: the mean run value of its labelled rows.

    Copies and repeated run values meet in one aggregation by pitch.
    """
    return labelled.groupBy("pitch_id").agg(*(F.first(c).alias(c) for c in columns), F.avg(_number(F.col("target"))).alias("value"))


def pitch_sequence_value(labelled: DataFrame) -> DataFrame:
    """Speed change and run value of each pitch type by the type thrown just before it in the plate appearance.

    A missing type is a type of its own. The window covers one plate appearance.
    """
    pitches = valued_pitches(labelled, "game_pk", "at_bat_number", "pitch_number", "pitch_type", "start_speed")
    in_turn = Window.partitionBy("game_pk", "at_bat_number").orderBy("pitch_number", "pitch_id")
    pairs = pitches.withColumn("before", F.lag(F.struct("pitch_type", "start_speed")).over(in_turn)).where("before IS NOT NULL")
    return pairs.groupBy(F.col("before.pitch_type").alias("previous_type"), "pitch_type").agg(
        F.count(F.lit(1)).alias("pitches"), F.avg(_number(F.col("start_speed") - F.col("before.start_speed"))).alias("mean_speed_change"),
        F.count("value").alias("labelled"), F.avg("value").alias("mean_value"))


def weekly_pitcher_report(labelled: DataFrame) -> DataFrame:
    """Per weekly run and pitcher: workload, run value and fastball speed, beside the season up to then.

    A week belongs to the season of its first day. Days of the next year in it
    count for that week too, and later weeks of the next season include them.
    Pitches are summed up per week and year first, so windows run over weeks.
    """
    day = strict_date("game_date")
    pitches = valued_pitches(labelled.where(F.col("pitcher_id").isNotNull() & day.isNotNull()),
                             "pitcher_id", "game_pk", "game_date", "pitch_type", "start_speed")
    run = next_monday(day)
    speed = F.when(F.col("pitch_type").isin(FASTBALL_TYPES), _number(F.col("start_speed")))
    late = F.year(day) > F.year(week_start(run))
    measures = {"value": F.col("value"), "speed": speed, "speeds": F.when(speed.isNotNull(), 1)}
    weeks = pitches.groupBy("pitcher_id", run.alias("run")).agg(
        F.count(F.lit(1)).alias("pitches"), F.count_distinct("game_pk").alias("games"),
        *(F.sum(F.when(late == new, m)).alias(f"{name}_{'late' if new else 'early'}") for name, m in measures.items() for new in (False, True)))
    # A week's early days add to its own season, its late ones to the next.
    season = F.year(week_start(F.col("run")))
    parts = weeks.withColumn("part", F.explode(F.array(*(
        F.struct((season + new).alias("season"), F.lit(not new).alias("own"),
                 *(F.col(f"{name}_{'late' if new else 'early'}").alias(name) for name in measures)) for new in (0, 1)))))
    parts = parts.where("part.own OR part.value IS NOT NULL OR part.speeds IS NOT NULL")
    order = Window.partitionBy("pitcher_id", "part.season").orderBy("run")
    so_far, before = (order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    rows = parts.select("*", F.sum("part.value").over(so_far).alias("season_value"),
                        (F.sum("part.speed").over(before) / F.sum("part.speeds").over(before)).alias("earlier_speed")).where("part.own")

    def total(a: str, b: str) -> Column:
        """The sum of two columns; null only if both are."""
        return F.coalesce(F.col(a) + F.col(b), a, b)

    fastball = total("speed_early", "speed_late") / total("speeds_early", "speeds_late")
    return rows.select(as_text(F.col("run")).alias("execution_date"), "pitcher_id", "pitches", "games",
                       total("value_early", "value_late").alias("run_value"), total("season_value", "value_late").alias("season_run_value"),
                       fastball.alias("fastball_speed"), "earlier_speed", (fastball - F.col("earlier_speed")).alias("speed_change"))
