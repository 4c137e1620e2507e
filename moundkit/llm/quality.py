"""Document quality from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector. A word's own vector is the sum of
the index vectors around it in the labelled sample. A document is described by
the mean and the spread of its words' vectors and by how neighbouring words
agree. A two-layer network turns that into the probability of good quality,
calibrated with a temperature.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundkit.llm.tables import read_documents, sampled, stored
from moundkit.llm.words import WordHashes

# Labelled documents that the model is fitted on, about; word vectors by hash of the word.
SAMPLE_DOCUMENTS = 10_000
SAMPLE_PARTS = 8
WORD_ROWS, SIZE = 16_384, 64
AROUND = 2
HIDDEN = 32
# Words are runs of letters and digits; runs of signs count as words too.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[!-/:-@\[-`{-~]+")
CHUNK_WORDS = 50_000


def index_vectors() -> np.ndarray:
    """Four ones and four minus ones at random places for every word row."""
    random = np.random.default_rng(8)
    places = random.permuted(np.tile(np.arange(SIZE), (WORD_ROWS, 1)), axis=1)[:, :8]
    vectors = np.zeros((WORD_ROWS, SIZE), np.float32)
    np.put_along_axis(vectors, places, np.tile(np.float32([1, -1]), 4)[None], axis=1)
    return vectors


def word_rows(text: str | None, hashes: WordHashes) -> np.ndarray:
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass"))
    return (hashes.of(words) % np.uint64(WORD_ROWS)).astype(np.int32)


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per partition the summed index vectors around each word."""
    hashes, index = WordHashes(), index_vectors()
    total = np.zeros_like(index)
    for batch in batches:
        for text in batch.column("text"):
            rows = word_rows(text.as_py(), hashes)
            for start in range(0, len(rows), CHUNK_WORDS):
                part = rows[start:start + CHUNK_WORDS]
                near = np.zeros((len(part), SIZE), np.float32)
                for step in range(1, min(AROUND, len(part) - 1) + 1):
                    near[step:] += index[part[:-step]]
                    near[:-step] += index[part[step:]]
                order = np.argsort(part, kind="stable")
                starts = np.nonzero(np.diff(part[order], prepend=-1))[0]
                total[part[order][starts]] += np.add.reduceat(near[order], starts, axis=0)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])


def describe(text: str | None, vectors: np.ndarray, hashes: WordHashes) -> np.ndarray:
    """Mean, spread and agreement of neighbours of a whole text's word vectors; zeros without words."""
    rows = word_rows(text, hashes)
    sums = np.zeros((3, SIZE))
    for start in range(0, len(rows), CHUNK_WORDS):
        part = vectors[rows[start:start + CHUNK_WORDS]]
        sums += part.sum(axis=0), np.einsum("ij,ij->j", part, part), np.einsum("ij,ij->j", part[1:], part[:-1])
    mean, square, neighbours = sums / max(1, len(rows))
    return np.concatenate([mean, np.sqrt(np.maximum(square - mean**2, 0)), neighbours]).astype(np.float32)


class Network:
    """Two layers and a temperature, on standardized features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, epochs: int = 60):
        random = np.random.default_rng(3)
        self.center, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        self.weights = [random.normal(0, features.shape[1]**-0.5, (features.shape[1], HIDDEN)), np.zeros(HIDDEN),
                        random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        order = random.permutation(len(labels))
        check, learn = order[:len(order) // 5], order[len(order) // 5:]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        steps = 0
        for _ in range(epochs):
            for batch in np.array_split(random.permutation(learn), max(1, len(learn) // 64)):
                steps += 1
                for w, g, m in zip(self.weights, self._gradients(features[batch], labels[batch]), moments):
                    m[0] = 0.9 * m[0] + 0.1 * g
                    m[1] = 0.999 * m[1] + 0.001 * g * g
                    w -= 0.003 * (m[0] / (1 - 0.9**steps)) / (np.sqrt(m[1] / (1 - 0.999**steps)) + 1e-8)
        if len(check):
            logits, truth = self._forward(features[check])[1], labels[check]
            loss = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in np.geomspace(0.5, 8, 41)]
            self.temperature = float(np.geomspace(0.5, 8, 41)[int(np.argmin(loss))])

    def _forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh((features - self.center) / self.scale @ self.weights[0] + self.weights[1])
        return hidden, hidden @ self.weights[2] + self.weights[3]

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        hidden, logits = self._forward(features)
        error = (1 / (1 + np.exp(-logits)) - labels) / len(labels)
        below = error[:, None] * self.weights[2] * (1 - hidden**2)
        decay = 1e-4
        return [((features - self.center) / self.scale).T @ below + decay * self.weights[0], below.sum(axis=0),
                hidden.T @ error + decay * self.weights[2], error.sum(keepdims=True)]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._forward(features)[1] / self.temperature, -60, 60)))


def held_out(id_column: str = "doc_id"):
    """The third of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> Callable[[list], np.ndarray]:
    """A function from texts to probabilities of good quality.

    ``labels`` has the id and ``quality`` (0 or 1). Rows with a null and
    held-out ids are left out; an id with contradicting labels counts as bad.
    Without both kinds of label every text gets the share of good ones, or 1
    if there are no labels.
    """
    known = labels.where("quality IS NOT NULL").select(F.col(id_column).alias("_id"), "quality").where("_id IS NOT NULL")
    known = known.where(~held_out("_id")).groupBy("_id").agg(F.min("quality").cast("int").alias("quality"))
    known = F.broadcast(sampled(known, SAMPLE_DOCUMENTS, "_id"))
    sample = stored(docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("text"))
                    .join(known, "_id").repartition(SAMPLE_PARTS), "labelled")
    vectors = np.zeros((WORD_ROWS, SIZE), np.float32)
    for row in sample.select("text").mapInArrow(_sum_contexts, "total binary").toLocalIterator():
        vectors += np.frombuffer(row["total"], np.float32).reshape(vectors.shape)
    vectors += index_vectors()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            described = [describe(text.as_py(), vectors, hashes).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("_id").cast(pa.string()), batch.column("quality"),
                                              pa.array(described, pa.binary())], ["id", "quality", "features"])

    rows = sorted(sample.mapInArrow(features, "id string, quality int, features binary").collect())
    quality = np.array([row["quality"] for row in rows], np.float64)
    if len(set(quality)) < 2:
        share = float(quality.mean()) if len(quality) else 1.0
        return lambda texts: np.full(len(texts), share)
    network = Network(np.stack([np.frombuffer(row["features"], np.float32) for row in rows]), quality)
    hashes = WordHashes()
    return lambda texts: network.probability(np.stack([describe(text, vectors, hashes) for text in texts]))


def _scored(batches: Iterator[pa.RecordBatch], column: int, score: Callable) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            yield part, score([text.as_py() for text in part.column(column)])


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the probability of good quality, and the decision at a half.

    The score depends on the text alone; a null text counts as empty.
    """
    score = fit_quality(docs, labels, id_column, text_column)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, probability in _scored(batches, 2, score):
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(probability, pa.float64()),
                                              pa.array((probability >= 0.5).astype(np.int32))],
                                             ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col(id_column).alias("doc_id"), held_out(id_column).alias("held_out"),
                       F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(scores, f"doc_id {dict(rows.dtypes)['doc_id']}, held_out boolean, score double, predicted int")


def keep_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the classifier accepts."""
    score, column = fit_quality(docs, labels, id_column, text_column), docs.columns.index(text_column)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, probability in _scored(batches, column, score):
            yield part.filter(pa.array(probability >= 0.5))

    return docs.mapInArrow(good, docs.schema)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality_scores(read_documents(spark, data_dir), read_labels(spark, data_dir))
