"""Streaming jobs over pitch export files as they land in a folder: labelling and scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moundkit.operators.features import add_fastball_features
from moundkit.operators.labels import label_pitches, label_rows
from moundkit.operators.model import features_present, score
from moundkit.schemas import PITCH_SCHEMA


def stream_pitch_files(spark: SparkSession, folder: str, fmt: str = "parquet",
                       options: dict[str, str] | None = None) -> DataFrame:
    """Landed pitch files as a stream, read with the declared pitch schema (no inference)."""
    reader = spark.readStream.schema(PITCH_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(folder)


def label_pitch_stream(pitches: DataFrame, run_values: DataFrame, sink: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Label each landed pitch against the static run-value table and append it to ``sink``.

    The lookup is a stream-static join against the small, size-checked
    run-value table; the file source and sink record processed files and
    committed batches in the checkpoint, so no file is labelled twice.
    """
    labelled = label_rows(label_pitches(pitches, run_values))
    writer = (labelled.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def score_pitch_stream(pitches: DataFrame, known: DataFrame, model: PipelineModel, sink: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Predict the run value of each landed pitch that has all features, labelled or not, and append it to ``sink``.

    The fastball baselines come from the table of ``known`` pitches as it is
    when the job starts. The model is applied as it was saved. What is done is
    kept in the checkpoint and in the sink's own log: a batch that was cut off
    is scored again, and readers of the sink see each pitch once.
    """
    scored = score(model, add_fastball_features(pitches, known=known).where(features_present())).select("pitch_id", "prediction")
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()
