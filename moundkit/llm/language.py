"""Language of a document by a convolutional network over its bytes.

Texts are cut into windows of a fixed number of bytes. Filters of several
widths slide over a window, each filter's largest answer is kept, and a softmax
layer turns these into language probabilities. A document's probabilities are
the mean over all its windows, weighted by their letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundkit.llm.tables import read_documents
from moundkit.operators.joins import broadcast_within

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
# Documents that the network is fitted on, about: so many of all, and of each language at least so many or all that it has,
SAMPLE_DOCUMENTS, LANGUAGE_DOCUMENTS = 4_000, 1_000
# but with very many languages fewer of each, so that these are at most so many.
MOST_DOCUMENTS = 100_000
SAMPLE_WINDOWS = 2  # of each document
BATCH_WINDOWS = 128
# ASCII signs, digits and white space all become a space.
_PLAIN = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def windows(text: str) -> np.ndarray:
    """The whole text, lower-cased, as rows of WINDOW bytes; the last is filled up with spaces."""
    data = text.lower().encode("utf-8", "surrogatepass").translate(_PLAIN)
    data += b" " * (-len(data) % WINDOW or WINDOW * (not data))
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW)


class ByteNetwork:
    """``filters[w][k, byte]``: what a byte at place k adds to the filters of width w."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, classes: int, epochs: int = 8):
        random = np.random.default_rng(10)
        self.filters = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = random.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, classes)).astype(np.float32)
        weights = [*self.filters, self.dense]
        moments, steps = [[np.zeros_like(w), np.zeros_like(w)] for w in weights], 0
        for _ in range(epochs):
            for batch in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 64)):
                steps += 1
                for w, g, m in zip(weights, self._gradients(rows[batch], labels[batch]), moments):
                    m[0] = 0.9 * m[0] + 0.1 * g
                    m[1] = 0.999 * m[1] + 0.001 * g * g
                    w -= 0.01 * (m[0] / (1 - 0.9**steps)) / (np.sqrt(m[1] / (1 - 0.999**steps)) + 1e-8)
        self.pairs = None

    def _gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        places, pooled = [], []
        for filters in self.filters:
            reach = WINDOW - len(filters) + 1
            answer = sum(filters[k][rows[:, k:k + reach]] for k in range(len(filters)))
            places.append(answer.argmax(axis=1))
            pooled.append(np.take_along_axis(answer, places[-1][:, None], 1)[:, 0])
        pooled = np.concatenate([*pooled, np.ones((len(rows), 1))], axis=1)
        active = np.maximum(pooled, 0)
        error = _softmax(active @ self.dense)
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        below = (error @ self.dense.T) * (pooled > 0)
        gradients, column = [], np.arange(FILTERS)
        for n, (filters, place) in enumerate(zip(self.filters, places)):
            gradient = np.zeros_like(filters)
            for k in range(len(filters)):
                byte = np.take_along_axis(rows, place + k, 1)
                np.add.at(gradient[k], (byte, column[None]), below[:, n * FILTERS:(n + 1) * FILTERS])
            gradients.append(gradient)
        return [*gradients, active.T @ error]

    def _pair_tables(self) -> list[list[np.ndarray]]:
        """Per width, what two neighbouring bytes add together: half the lookups of single bytes."""
        tables = []
        for filters in self.filters:
            padded = np.concatenate([filters, np.zeros((len(filters) % 2, 256, FILTERS), np.float32)])
            # a pair is read as a 16-bit number whose low byte comes first
            tables.append([(padded[k + 1][:, None] + padded[k][None]).reshape(65536, FILTERS) for k in range(0, len(padded), 2)])
        return tables

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        self.pairs = self.pairs or self._pair_tables()
        out = []
        for start in range(0, len(rows), BATCH_WINDOWS):
            part = np.pad(rows[start:start + BATCH_WINDOWS], ((0, 0), (0, 1)), constant_values=32).T  # places first: the maximum runs over long rows
            pair = part[:-1].astype(np.intp) | (part[1:].astype(np.intp) << 8)
            pooled = []
            for filters, tables in zip(self.filters, self.pairs):
                reach = WINDOW - len(filters) + 1
                answer = tables[0].take(pair[:reach], axis=0, mode="clip")
                for k, table in enumerate(tables[1:], 1):
                    answer += table.take(pair[2 * k:2 * k + reach], axis=0, mode="clip")
                pooled.append(answer.max(axis=0))
            out.append(_softmax(np.maximum(np.concatenate([*pooled, np.ones((part.shape[1], 1), np.float32)], axis=1), 0) @ self.dense))
        return np.concatenate(out)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def held_out(id_column: str = "doc_id"):
    """The quarter of all ids whose language is never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def _sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few windows of each text, evenly apart."""
    for batch in batches:
        languages, rows = [], []
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            if has_letter(text := text.as_py()):
                own = windows(text)
                for at in range(0, len(own), -(-len(own) // SAMPLE_WINDOWS)):
                    languages.append(language)
                    rows.append(own[at].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(rows, pa.binary())], ["lang", "window"])


def _sample_documents(known: DataFrame) -> DataFrame:
    """Documents to learn from, chosen by their id; a rare language has a larger share of its own drawn."""
    counts = known.groupBy("lang").count().collect()
    total, least = sum(n for _, n in counts), min(LANGUAGE_DOCUMENTS, MOST_DOCUMENTS / max(1, len(counts)))
    shares = known.sparkSession.createDataFrame(
        [(lang, max(SAMPLE_DOCUMENTS / total, least / n)) for lang, n in counts], "lang string, share double")
    draw = F.pmod(F.xxhash64(F.lit(SAMPLE_DOCUMENTS), "id"), F.lit(10**15)) / 10**15
    return known.join(broadcast_within(shares, len(counts)), "lang").where(draw < F.col("share"))


def fit_language(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 language_column: str = "lang") -> tuple[ByteNetwork | None, list[str]]:
    """The network and its languages, from a sample of texts with a known language; no network without any."""
    known = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                        F.col(language_column).cast("string").alias("lang")).where("lang IS NOT NULL AND id IS NOT NULL AND text IS NOT NULL")
    known = _sample_documents(known.where(~held_out("id")))
    found = sorted(known.select("lang", "text").mapInArrow(_sample_windows, "lang string, window binary").collect())
    languages = sorted({row["lang"] for row in found})
    if not found:
        return None, languages
    labels = np.searchsorted(np.array(languages), [row["lang"] for row in found])
    return ByteNetwork(np.stack([np.frombuffer(row["window"], np.uint8) for row in found]), labels, len(languages)), languages


def predict_language(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     language_column: str = "lang") -> DataFrame:
    """One row per row of ``docs``: the likeliest language of the whole text and its probability.

    A null text, or one without any letter, is ``und`` with score 0; so is
    every text where no language is known to learn from. The prediction depends on
    the text alone.
    """
    network, languages = fit_language(docs, id_column, text_column, language_column)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                language, score = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
                texts = [(i, text) for i, x in enumerate(part.column(2)) if network and has_letter(text := x.as_py() or "")]
                if texts:
                    rows = [windows(text) for _, text in texts]
                    starts = np.cumsum([0, *map(len, rows)])[:-1]
                    rows = np.concatenate(rows)
                    letters = (rows != 32).sum(axis=1) + 1e-3
                    total = np.add.reduceat(network.probabilities(rows) * letters[:, None], starts, axis=0)
                    total /= total.sum(axis=1, keepdims=True)
                    for (i, _), own in zip(texts, total):
                        language[i], score[i] = languages[own.argmax()], min(1.0, own.max())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(language, pa.string()),
                                                  pa.array(score, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("doc_id"), held_out(id_column).alias("held_out"),
                       F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(predict, f"doc_id {dict(rows.dtypes)['doc_id']}, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language that each document is written in."""
    return predict_language(read_documents(spark, data_dir))
