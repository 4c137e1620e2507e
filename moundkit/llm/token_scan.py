"""Token counts of the documents in flat token files that have no index.

A token file is a plain run of token ids in which one id ends each document.
Tasks read byte ranges and search them for that id with array operations. A
document can begin in one block and end in a later one, so a prefix scan over
the blocks' summaries carries the last boundary and the number of documents on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moundkit.llm.tables import stored

BLOCK_BYTES = 8 * 1024 * 1024
TASK_BYTES = 32 * 1024 * 1024


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store and the path within it, of a path as Spark writes it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", quote(path, safe=":/@")))


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` (bytes) of each file; contents aren't read."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def _find_ends(separator: int, token_type: str):
    item = np.dtype(token_type).itemsize

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                store, path = file_system(block["path"])
                size = min(BLOCK_BYTES, block["length"] - block["start"])
                with store.open_input_file(path) as file:
                    tokens = np.frombuffer(file.read_at(size, block["start"]), token_type)
                first = block["start"] // item
                ends = first + np.nonzero(tokens == separator)[0]
                if block["start"] + size == block["length"] and tokens[-1] != separator:
                    ends = np.append(ends, first + len(tokens))  # the file's end also ends a document
                yield pa.RecordBatch.from_pylist([{
                    "path": block["path"], "block": block["start"], "n_ends": len(ends), "last_end": int(ends[-1]) if len(ends) else None,
                    "total": block["length"] // item, "ends": ends}], _SCHEMA)
    return find


_SCHEMA = pa.schema([("path", pa.string()), ("block", pa.int64()), ("n_ends", pa.int64()), ("last_end", pa.int64()),
                     ("total", pa.int64()), ("ends", pa.list_(pa.int64()))])


def count_document_tokens(files: DataFrame, separator: int, token_type: str = "<u2") -> DataFrame:
    """One row per document: its file, number in the file, first token, tokens without the separator.

    ``files`` has ``path`` and ``length``. ``token_type`` is the ids' NumPy
    type; a file that ends within a token is an error. ``complete`` is false for
    a last document without separator. Two separators in a row hold an empty
    document, and an empty file holds none. Repeated files are read once; null paths are ignored.
    """
    files = files.select("path", "length").where("path IS NOT NULL AND length > 0").distinct()
    tasks = -(-(files.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES) or 1
    blocks = files.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(BLOCK_BYTES).cast("long"))).alias("start"))
    blocks = stored(blocks.repartition(tasks, "path", "start").mapInArrow(
        _find_ends(separator, token_type), "path string, block long, n_ends long, last_end long, total long, ends array<long>"), "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("path", "block", F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("documents"),
                            F.coalesce(F.max("last_end").over(before), F.lit(-1)).alias("boundary"))
    documents = blocks.where("n_ends > 0").join(carried, ["path", "block"]).select(
        "path", "documents", "boundary", "ends", "total", F.posexplode("ends").alias("turn", "end"))
    start = F.when(F.col("turn") == 0, F.col("boundary")).otherwise(F.get("ends", F.col("turn") - 1)) + 1
    return documents.select("path", (F.col("documents") + F.col("turn")).alias("document"), start.alias("start"),
                            (F.col("end") - start).alias("n_tokens"), (F.col("end") < F.col("total")).alias("complete"))
