"""Ranked lexical search: the documents that fit each of many items best.

Documents score by the terms they share with an item, the rarer the term, the
oftener it occurs and the shorter the document, the higher. Each task keeps its
documents in blocks. A block's scores form a grid of terms and documents, held
in a K2-treap, in which all items are looked up. The best of all blocks are
then ranked. Texts are read once and never move.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched, repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moundkit.llm.tables import read_documents, stored
from moundkit.llm.treap import K2Treap
from moundkit.llm.words import plain_words

MOST_FOUND = 20
# Documents of a block, and values in its grid, at most (but for a single document with more).
BLOCK_DOCUMENTS, BLOCK_VALUES = 65_536, 8_000_000
# Items that are looked up in one pass over the documents.
ITEMS_AT_ONCE = 10_000


def _term_counts(number: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number of terms of each text, and how often it holds each of the items' terms."""
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lengths, terms, times = [], [], []
                for text in part.column("text"):
                    words = plain_words(text.as_py())
                    own = np.fromiter(map(number.get, words, repeat(-1)), np.int32, len(words))
                    found, n = np.unique(own[own >= 0], return_counts=True)
                    lengths.append(len(words))
                    terms.append(found.tobytes())
                    times.append(n.astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()),
                                                  pa.array(times, pa.binary())], ["doc_id", "n_terms", "terms", "times"])
    return count


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).astype(np.int64)


def _document_frequencies(counted: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term; each task counts its own."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch.column(0)), minlength=terms)
        held = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held])], ["term", "n"])

    frequencies = np.zeros(terms, np.int64)
    for term, n in counted.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        frequencies[term] = n
    return frequencies


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """A task's documents in blocks of bounded size."""
    waiting, documents, values = [], 0, 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            size = sum(len(x) // 4 for x in part.column("terms").to_pylist())
            if waiting and (documents + part.num_rows > BLOCK_DOCUMENTS or values + size > BLOCK_VALUES):
                yield pa.Table.from_batches(waiting)
                waiting, documents, values = [], 0, 0
            waiting, documents, values = [*waiting, part], documents + part.num_rows, values + size
    if waiting:
        yield pa.Table.from_batches(waiting)


def _look_up(queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, all_terms: int, most: int):
    row = np.argsort(np.argsort(-weights, kind="stable"))  # terms of like weight side by side: tighter bounds

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            block = block.sort_by("doc_id").combine_chunks()  # null comes last
            terms, times = _numbers(block.column("terms")), _numbers(block.column("times"))
            column = np.repeat(np.arange(len(block)), [len(x) // 4 for x in block.column("terms").to_pylist()])
            length = 100 - 25 + 25 * block.column("n_terms").to_numpy() * documents // all_terms
            values = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length[column]))
            held = values > 0
            treap = K2Treap(row[terms[held]], column[held], values[held])
            for item, (own, n) in enumerate(queries):
                columns, scores = treap.best_columns(row[own], n, most)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(columns), item), pa.int32()), block.column("doc_id").take(pa.array(columns)).combine_chunks(),
                     pa.array(scores, pa.int64())], ["item", "doc_id", "score"])
    return search


def _search(docs: DataFrame, items: list[Row], item_type: str, most: int) -> DataFrame:
    """The best documents of each of some items."""
    spark = docs.sparkSession
    words = [Counter(plain_words(text)) for _, text in items]
    number = {word: i for i, word in enumerate(sorted(set().union(*words)))}
    counted = stored(docs.mapInArrow(_term_counts(number), "doc_id long, n_terms long, terms binary, times binary"), "term-counts")
    documents, all_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    frequencies = _document_frequencies(counted, len(number))
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)
    queries = [(np.array([number[w] for w in own], np.int64), np.array(list(own.values()), np.int64)) for own in words]
    found = counted.mapInArrow(_look_up(queries, weights, documents, all_terms, most), "item int, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(items)], f"item int, item_id {item_type}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text", most: int = MOST_FOUND) -> DataFrame:
    """Each item's best documents: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased; a term that an item repeats counts as often. Documents that
    share no term that tells documents apart are left out, so an item may have
    fewer than ``most``, and null or empty items have none. Equal scores go by
    id, null last; ids are integers. Repeated documents and items count one by
    one. Items are collected, some thousands at a time; each such group is one
    pass over the documents.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    items = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).cast("string").alias("text"))
    item_type = dict(items.dtypes)["item_id"]
    found = docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for some in batched(items.toLocalIterator(), ITEMS_AT_ONCE):
        found = found.union(_search(docs, some, item_type, most))
    return found


def ranked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return best_documents(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
