"""Importance resampling of documents towards a target distribution.

Runs of words are counted in hashed buckets, over the documents and over the
target texts. A document's weight sums what its runs gain in log odds under the
target. Weights plus Gumbel noise that follows from each id are ranked, and the
highest are drawn: a sample without replacement in proportion to the weights.

Runs are found by overlapped scans of one expression for each number of words.
All separators become single spaces first, so that a match is the run itself,
and lookarounds make it begin and end with whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundkit.llm.tables import ROW, pick_rows, read_documents, stored, with_row_identity
from moundkit.operators.ids import number_in_order

MOST_WORDS = 1  # of a run
BUCKETS = 10_000
LEAST_WORDS = 20  # of a document that can be drawn
DRAWN_PERCENT = 10
SEED = 2024

_SEPARATORS = regex.compile(rb"[^0-9a-z\x80-\xff]+")


def run_scans(most_words: int) -> list[regex.Pattern]:
    """For each number of words, the expression whose overlapped matches are all runs of so many."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % more) for more in range(most_words)]


def _hashed_runs(scans: list[regex.Pattern], buckets: int):
    kind = np.min_scalar_type(buckets - 1)

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number of words, and the bucket of every run, of each text."""
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                words, found = [], []
                for text in part.column("text"):
                    spaced = _SEPARATORS.sub(b" ", (text.as_py() or "").encode("utf-8", "surrogatepass").lower()).strip()
                    words.append(spaced.count(b" ") + 1 if spaced else 0)
                    found.append(np.fromiter((crc32(match[0]) % buckets for scan in scans for match in scan.finditer(spaced, overlapped=True)),
                                             kind).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in part.schema.names if c != "text"), pa.array(words, pa.int64()), pa.array(found, pa.binary())],
                    [*(c for c in part.schema.names if c != "text"), "n_words", "runs"])
    return hash_runs


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """Runs in each bucket over all rows: each task counts its own, so few rows meet."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column("runs"):
                total += np.bincount(np.frombuffer(runs.as_py(), kind), minlength=buckets)
        held = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in hashed.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log odds of each bucket under the target, every bucket counted once more than it occurs."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def importance_ranks(docs: DataFrame, targets: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     target_column: str = "text", most_words: int = MOST_WORDS, buckets: int = BUCKETS,
                     least_words: int = LEAST_WORDS, drawn_percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: its runs, weight and score, and its rank if it is drawn.

    Words consist of letters, digits and all characters beyond ASCII; A-Z are
    lower-cased. Null texts have no runs and weigh 0. Of the documents with
    ``least_words`` or more, ``drawn_percent`` are drawn, rounded down. Equal scores
    go by id, null last. Repeated rows are separate documents with equal scores.
    The driver holds one number for each bucket.
    """
    scans, kind = run_scans(most_words), np.min_scalar_type(buckets - 1)
    _, rows = with_row_identity(docs)
    id_type = dict(docs.dtypes)[id_column]
    rows = rows.select(*ROW, F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    hashed = stored(rows.mapInArrow(_hashed_runs(scans, buckets), f"_row_file long, _row_at long, doc_id {id_type}, n_words long, runs binary"), "runs")
    wanted = targets.select(F.col(target_column).cast("string").alias("text")).mapInArrow(_hashed_runs(scans, buckets), "n_words long, runs binary")
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.frombuffer(x.as_py(), kind) for x in batch.column("runs")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in [*ROW, "doc_id", "n_words"]), pa.array([len(x) for x in runs], pa.int64()),
                 pa.array([int(gains[x].sum()) for x in runs], pa.int64())], [*ROW, "doc_id", "n_words", "n_features", "weight"])

    weighed = hashed.mapInArrow(weigh, f"_row_file long, _row_at long, doc_id {id_type}, n_words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 2.0**32)))
    weighed = stored(weighed.select(*ROW, "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                                    (F.col("n_words") >= least_words).alias("long_enough")), "scores")
    drawn = weighed.where("long_enough").count() * drawn_percent // 100
    ranked = number_in_order(weighed, [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id"), *ROW], column="rank")
    return ranked.drop("long_enough").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def draw_documents(docs: DataFrame, targets: DataFrame, **settings) -> DataFrame:
    """The documents of ``docs`` that are drawn, all columns."""
    docs, _ = with_row_identity(docs)
    return pick_rows(docs, importance_ranks(docs, targets, **settings).where("rank IS NOT NULL"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tenth of the documents a draw towards the benchmark's wording takes."""
    return importance_ranks(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop(*ROW)
