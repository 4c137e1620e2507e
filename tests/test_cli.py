"""The command-line weekly ingest publishes a week and reports it."""

import os
import subprocess
import sys


def test_stream_command_lands_the_topic(spark, sf_dir, scratch):
    from moundkit.plans.games import game_topic_read
    from tests.conftest import rows_of
    landing = os.path.join(scratch, "landing")
    spark.read.parquet(os.path.join(sf_dir, "game_messages.parquet")).write.parquet(landing)
    out = os.path.join(scratch, "landed")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run(
        [sys.executable, "-m", "moundkit", "stream", "topic-landing", "--source", landing, "--out", out,
         "--available-now", "--data-dir", sf_dir, "--master", "local[2]"],
        cwd=repo, capture_output=True, text=True, timeout=600, check=True)
    assert rows_of(spark.read.parquet(f"{out}/table")) == rows_of(game_topic_read(spark, sf_dir))
