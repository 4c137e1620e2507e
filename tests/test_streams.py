"""Streaming jobs: final results equal the batch results, also across restarts."""

import os

import pytest
from pyspark.sql import functions as F
from moundkit.operators.features import add_fastball_features
from moundkit.plans import pitches as P
from moundkit.sources.tables import read_table
from moundkit.streaming import pitch_files
from tests.conftest import assert_same_rows, rows_of


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_pitch_stream_restart_processes_each_file_once(spark, sf_dir, scratch):
    pitches = read_table(spark, sf_dir, "pitches")
    landing = os.path.join(scratch, "pitch-landing")
    sink, ck = os.path.join(scratch, "labels"), os.path.join(scratch, "labels-ck")
    rv = read_table(spark, sf_dir, "run_values")
    halves = [pitches.where(F.col("pitch_id") % 2 == k) for k in (0, 1)]
    for i, half in enumerate(halves):
        _land(half, landing, f"export-{i}")
        for _ in range(2):
            stream = pitch_files.stream_pitch_files(spark, landing, options={"recursiveFileLookup": "true"})
            pitch_files.label_pitch_stream(stream, rv, sink, ck).awaitTermination()
    assert_same_rows(rows_of(spark.read.parquet(sink)), rows_of(P.pitch_labels(spark, sf_dir)))
