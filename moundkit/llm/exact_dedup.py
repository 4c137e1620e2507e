"""Exact duplicates of whole texts, found with a cuckoo-filter index of digests.

Texts are equal when they are identical without ASCII white space. Of equal
texts the longest original stays, then the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundkit.llm.cuckoo import CuckooIndex
from moundkit.llm.tables import ROW, pick_rows, read_documents, stored, whole_text, with_row_identity

WHITE_SPACE = " \t\n\x0b\x0c\r"
# A text's rank among its copies, the smallest first: longest, then smallest id (null last), then place in the files.
_RANK = ["minus_length", "no_id", "id", *ROW]
_BEST = "digest binary, copies long, " + ", ".join(f"{c} long" for c in _RANK)
_LIVE = "digest binary, copies long"
# Digests of one index, about: some 200 MB of a task's memory.
INDEX_DIGESTS = 2_000_000


def _digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)


def _as_batch(digests: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    data = np.ascontiguousarray(digests).tobytes()
    binary = pa.array([data[i:i + 32] for i in range(0, len(data), 32)], pa.binary())
    return pa.RecordBatch.from_arrays([binary, *(pa.array(v, pa.int64()) for v in columns.values())],
                                      ["digest", *columns])


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    """``values``, doubled until they hold ``size`` rows."""
    while len(values) < size:
        values = np.concatenate([values, np.zeros_like(values)])
    return values


def _combined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct digests of a batch, the copies of each and the rank of its best row."""
    digests = _digests(batch.column("digest"))
    copies, rank = _column(batch, "copies"), np.stack([_column(batch, c) for c in _RANK], axis=1)
    order = np.lexsort([*rank.T[::-1], *digests.T])
    digests, copies, rank = digests[order], copies[order], rank[order]
    start = np.nonzero(np.r_[True, (digests[1:] != digests[:-1]).any(axis=1)])[0]
    return digests[start], np.add.reduceat(copies, start), rank[start]


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies within a batch become one row, so that a text with very many copies moves as few rows."""
    for batch in batches:
        if batch.num_rows:
            digests, copies, rank = _combined(batch)
            yield _as_batch(digests, {"copies": copies} | dict(zip(_RANK, rank.T)))


def _index_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put a partition's digests into one index; hits add to the entry they meet."""
    index, copies, best = CuckooIndex(), np.zeros(1024, np.int64), np.zeros((1024, len(_RANK)), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        digests, more, rank = _combined(batch)
        entries = index.find(digests)
        new = entries < 0
        added = index.insert(digests[new])
        copies, best = _with_room(copies, index.size), _with_room(best, index.size)
        copies[added], best[added] = more[new], rank[new]
        hit, more, rank = entries[~new], more[~new], rank[~new]
        copies[hit] += more
        differs = rank != best[hit]
        at = differs.argmax(axis=1)[:, None]
        better = np.take_along_axis(rank, at, 1)[:, 0] < np.take_along_axis(best[hit], at, 1)[:, 0]
        best[hit[better]] = rank[better]
    for start in range(0, index.size, 50_000):
        part = slice(start, min(start + 50_000, index.size))
        yield _as_batch(index.digests[part], {"copies": copies[part]} | dict(zip(_RANK, best[part].T)))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its identity, id, digest, and the row that stays of its group.

    Null text counts as empty. Rows that repeat id and text are copies like
    any others: one of them stays. A null id comes after every other. Ids are
    integers. Other columns are neither read nor returned, whatever their names.
    """
    _, rows = with_row_identity(docs)
    text = whole_text(text_column)
    rows = stored(rows.select(
        *ROW, F.col(id_column).cast("long").alias("doc_id"), F.length(text).cast("long").alias("length"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest")), "digests")
    ranked = rows.select("digest", F.lit(1).cast("long").alias("copies"), (-F.col("length")).alias("minus_length"),
                         F.col("doc_id").isNull().cast("long").alias("no_id"),
                         F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), *ROW)
    indexes = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // INDEX_DIGESTS))
    groups = ranked.mapInArrow(_combine_batches, _BEST).repartition(indexes, "digest").mapInArrow(_index_digests, _BEST)
    groups = groups.where("copies > 1").select(
        "digest", "copies", F.when(F.col("no_id") == 0, F.col("id")).alias("best_id"),
        *(F.col(c).alias(f"best{c}") for c in ROW))
    alone = F.col("copies").isNull()
    return rows.join(groups, "digest", "left").select(
        *ROW, "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | ((F.col(ROW[0]) == F.col(f"best{ROW[0]}")) & (F.col(ROW[1]) == F.col(f"best{ROW[1]}")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    docs, _ = with_row_identity(docs)
    return pick_rows(docs, exact_duplicates(docs, id_column, text_column).where("NOT kept"), "left_anti")


def _update_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply a partition's changes in their order: the live digests, then what comes, then what goes."""
    index, copies = CuckooIndex(), np.zeros(1024, np.int64)
    for batch in batches:
        digests, change = _digests(batch.column("digest")), _column(batch, "copies")
        for rows in (np.nonzero(change > 0)[0], np.nonzero(change < 0)[0]):
            distinct, at = np.unique(digests[rows], axis=0, return_inverse=True)
            total = np.zeros(len(distinct), np.int64)
            np.add.at(total, at.ravel(), change[rows])
            entries = index.find(distinct)
            new = (entries < 0) & (total > 0)
            added = index.insert(distinct[new])
            copies = _with_room(copies, index.size)
            copies[added] = total[new]
            known = entries >= 0
            copies[entries[known]] += total[known]
            index.delete(distinct[known][copies[entries[known]] <= 0])
    live = np.nonzero(index.live[:index.size])[0]
    yield _as_batch(index.digests[live], {"copies": copies[live]})


def update_live_digests(live: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """The index after documents come and go: ``digest``, ``copies`` of every live text.

    All three have ``digest`` (SHA-256, binary) and ``copies``. Removing more
    copies than there are removes the digest; unknown digests are ignored.
    """
    def counted(df: DataFrame, sign: int, turn: int) -> DataFrame:
        return df.groupBy("digest").agg((sign * F.sum("copies")).cast("long").alias("copies")).withColumn("turn", F.lit(turn))

    changes = counted(live, 1, 0).union(counted(added, 1, 1)).union(counted(removed, -1, 2)).where("digest IS NOT NULL")
    return changes.repartition("digest").sortWithinPartitions("turn").drop("turn").mapInArrow(_update_digests, _LIVE)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_duplicates(read_documents(spark, data_dir)).drop(*ROW)
