"""From raw documents to packed training sequences, in stages that are written and read again.

Run all of it with ``run(spark, data_dir)``, where ``data_dir`` holds the
tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundkit.llm import exact_dedup, minhash_dedup, mixing, packing, quality
from moundkit.llm.tables import read_documents
from moundkit.session import new_work_dir, passing_work_dirs, remove_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.read_labels(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of documents with the same text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of documents that are linked by near-equal wording."""
    return minhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents dropped or repeated so that sources have their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage over the table ``documents``; returns what the last one returns.

    Only that is left in the work folder: a stage's intermediate data goes when
    its result is written, and the result when the next stage's is.
    """
    docs, last = read_documents(spark, sf_dir), None
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        with passing_work_dirs(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(folder)
        if last:
            remove_work_dir(spark, last)
        docs, last = spark.read.schema(result.schema).parquet(folder), folder
    return docs
