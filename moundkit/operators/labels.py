"""Run-value labelling of pitches and checks of the run-value lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundkit.functions.descriptions import (DESCRIPTION_CLASSES,
                                             is_known_description,
                                             standardize_description)
from moundkit.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, join_lookup, lookup_key

LABEL_COLUMNS = ["pitch_id", "event_type", "play_description", "balls", "strikes",
                 "delta_run_exp", "delta_run_exp_des", "target"]


def label_pitches(pitches: DataFrame, run_values: DataFrame,
                  classes: dict[str, str] = DESCRIPTION_CLASSES,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach run values to every pitch, keeping all pitch columns as they are.

    Two left lookups on the count: the event (``event_type``) and the
    standardized class of ``play_description``.  ``target`` is the event value
    when it exists (even 0), else the description value.  Null keys never
    match, and a repeated lookup key multiplies the pitch rows it matches,
    exactly as an outer equi-join does.  The lookup table is small and is
    broadcast after a size check, so the pitches are never shuffled.  Beyond
    the bound both sides are shuffled on one composite key, with null-key
    pitches spread by a salt instead of landing in a single partition.
    """
    rv = run_values.select("event", "balls", "strikes", "delta_run_exp")
    cols = [c for c in pitches.columns if c not in ("delta_run_exp", "delta_run_exp_des", "target")]
    std = pitches.select(*cols, standardize_description(F.col("play_description"), classes).alias("_std_desc"))
    if fits_broadcast(rv, max_broadcast_rows):
        rv = F.broadcast(rv)
        by_event = rv.select(F.col("event").alias("_event_key"), F.col("balls").alias("_ev_balls"),
                             F.col("strikes").alias("_ev_strikes"), "delta_run_exp")
        by_desc = rv.select(F.col("event").alias("_desc_key"), F.col("balls").alias("_de_balls"),
                            F.col("strikes").alias("_de_strikes"),
                            F.col("delta_run_exp").alias("delta_run_exp_des"))
        joined = (std
                  .join(by_event, (std["event_type"] == by_event["_event_key"])
                        & (std["balls"] == by_event["_ev_balls"])
                        & (std["strikes"] == by_event["_ev_strikes"]), "left")
                  .join(by_desc, (std["_std_desc"] == by_desc["_desc_key"])
                        & (std["balls"] == by_desc["_de_balls"])
                        & (std["strikes"] == by_desc["_de_strikes"]), "left"))
    else:
        salt = F.xxhash64("pitch_id")
        keyed = std.withColumns({
            "_ev_key": lookup_key(F.col("event_type"), F.col("balls"), F.col("strikes"), salt=salt),
            "_de_key": lookup_key(F.col("_std_desc"), F.col("balls"), F.col("strikes"), salt=salt),
        })
        rv_key = lookup_key(F.col("event"), F.col("balls"), F.col("strikes"), salt=F.lit(0))
        matchable = rv.where(F.col("event").isNotNull() & F.col("balls").isNotNull() & F.col("strikes").isNotNull())
        by_event = matchable.select(rv_key.alias("_ev_key"), "delta_run_exp")
        by_desc = matchable.select(rv_key.alias("_de_key"), F.col("delta_run_exp").alias("delta_run_exp_des"))
        joined = keyed.join(by_event, "_ev_key", "left").join(by_desc, "_de_key", "left")
    return joined.select(*cols, "delta_run_exp", "delta_run_exp_des",
                         F.coalesce("delta_run_exp", "delta_run_exp_des").alias("target"))


def label_rows(labelled: DataFrame, *more: str, classes: dict[str, str] = DESCRIPTION_CLASSES) -> DataFrame:
    """The label columns of labelled pitches (and ``more``), with the result text standardized as the lookup used it."""
    standardized = standardize_description(F.col("play_description"), classes).alias("play_description")
    return labelled.select(*(standardized if c == "play_description" else c for c in LABEL_COLUMNS), *more)


def with_label_flag(pitches: DataFrame, run_values: DataFrame, classes: dict[str, str] = DESCRIPTION_CLASSES) -> DataFrame:
    """Add ``labelled``: whether the pitch has any run value. No pitch is repeated, however many it matches."""
    keys = run_values.where("event IS NOT NULL AND balls IS NOT NULL AND strikes IS NOT NULL AND delta_run_exp IS NOT NULL")
    keys = keys.select("event", "balls", "strikes").distinct()
    flagged = pitches.withColumn("_result", standardize_description(F.col("play_description"), classes))
    for column, flag in (("event_type", "_by_event"), ("_result", "_by_result")):
        flagged = join_lookup(flagged, keys.withColumnRenamed("event", column).withColumn(flag, F.lit(True)), [column, "balls", "strikes"])
    return flagged.withColumn("labelled", F.coalesce("_by_event", "_by_result", F.lit(False))).drop("_result", "_by_event", "_by_result")


def label_source(labelled: DataFrame) -> DataFrame:
    """Where each labelled row's run value came from: event, description or none."""
    return labelled.withColumn(
        "source",
        F.when(F.col("delta_run_exp").isNotNull(), "event")
         .when(F.col("delta_run_exp_des").isNotNull(), "description")
         .otherwise("none"))


def label_source_counts(labelled: DataFrame) -> DataFrame:
    return label_source(labelled).groupBy("source").agg(F.count(F.lit(1)).alias("rows"))


def unlabelled_pitches(labelled: DataFrame, classes: dict[str, str] = DESCRIPTION_CLASSES) -> DataFrame:
    """Events, standardized result texts and counts that leave pitches with no run value."""
    return (labelled.where(F.col("target").isNull())
            .groupBy("event_type", standardize_description(F.col("play_description"), classes).alias("play_description"),
                     "balls", "strikes")
            .agg(F.count(F.lit(1)).alias("pitches")))


def run_value_key_check(run_values: DataFrame) -> DataFrame:
    """Lookup keys of the run-value table that are repeated or incomplete."""
    return (run_values.groupBy("event", "balls", "strikes")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("delta_run_exp").alias("distinct_values"))
            .where((F.col("copies") > 1) | F.col("event").isNull()
                   | F.col("balls").isNull() | F.col("strikes").isNull()))


def description_counts(pitches: DataFrame, classes: dict[str, str] = DESCRIPTION_CLASSES) -> DataFrame:
    """Pitches per raw description with its standardized class and whether it is mapped.

    The rows are aggregated per raw text first (a partial, map-side count), so
    the mapping is evaluated once per distinct text.
    """
    raw = F.col("raw")
    return (pitches.groupBy(F.col("play_description").alias("raw"))
            .agg(F.count(F.lit(1)).alias("pitches"))
            .select(raw, standardize_description(raw, classes).alias("standardized"),
                    is_known_description(raw, classes).alias("mapped"), "pitches"))
