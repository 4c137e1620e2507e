"""Documents spread over storage shards by a weighted hash tree.

The tree has regions, racks and shards. At each level a row draws a waiting
time for every child from a hash of its id and the child's name, the shorter
the heavier the child, and goes down to the first. A child is thus chosen with
a chance in proportion to its weight, and each draw depends on that child alone.
When weights change, rows only move into, out of or within the subtrees that
hold the change; the others keep every row they had and do not exchange any.

A shard opened in a region of its own changes no other subtree: rows either
stay where they are or move into it. All work is done by Spark SQL functions.
"""

from __future__ import annotations

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundkit.llm.tables import ROW, read_documents, stored, whole_text, with_row_identity
from moundkit.operators.ids import number_in_order

SHARDS = 16
RACK_SHARDS, REGION_RACKS = 4, 2


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_layout(shards: int) -> list[Shard]:
    """Equal shards 0, 1, ... that fill one rack after another, and one region after another."""
    return [Shard(f"region {n // (RACK_SHARDS * REGION_RACKS)}", f"rack {n // RACK_SHARDS}", n) for n in range(shards)]


def _tree(layout: list[Shard]) -> Column:
    """The layout as a constant of nested arrays; each node has its name, weight and children."""
    def weight(shards: list[Shard]) -> Column:
        return F.lit(float(sum(s.weight for s in shards))).alias("weight")

    regions = []
    usable = sorted(s for s in layout if s.weight > 0)
    for region, in_region in groupby(usable, lambda s: s.region):
        in_region, racks = list(in_region), []
        for rack, in_rack in groupby(in_region, lambda s: s.rack):
            in_rack = list(in_rack)
            leaves = F.array(*(F.struct(F.lit(f"{region}/{rack}/{s.number}").alias("name"), weight([s]), F.lit(s.number).alias("number"))
                               for s in in_rack))
            racks.append(F.struct(F.lit(f"{region}/{rack}").alias("name"), weight(in_rack), leaves.alias("children")))
        regions.append(F.struct(F.lit(region).alias("name"), weight(in_region), F.array(*racks).alias("children")))
    return F.array(*regions)


def _first_of(children: Column, key: Column) -> Column:
    """The child whose draw is the shortest."""
    def draw(child: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / 2.0**53
        return F.struct((-F.log(chance) / child["weight"]).alias("wait"), child.alias("child"))

    return F.array_min(F.transform(children, draw))["child"]


def shard_of(key: Column, layout: list[Shard]) -> Column:
    """The number of the shard that a row with this key lies in. Shards without weight get none."""
    region = _first_of(_tree(layout), key)
    rack = _first_of(region["children"], key)
    return _first_of(rack["children"], key)["number"]


def row_key(id_column: str, text_column: str) -> Column:
    """What decides a row's place: its id, or its text where the id is null."""
    return F.when(F.col(id_column).isNotNull(), F.xxhash64(id_column)).otherwise(F.xxhash64(text_column))


def shard_documents(docs: DataFrame, layout: list[Shard], grown: list[Shard], id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its size, checksum and shard, its slot there, and its shard in the ``grown`` layout.

    Size is the text's UTF-8 bytes plus one; null text counts as empty. Slots
    of a shard count from 0 without gaps, in the order of the files. Rows with
    the same id share a shard; rows without one are placed by their text.
    """
    _, rows = with_row_identity(docs)
    text, key = whole_text(text_column), row_key(id_column, text_column)
    placed = stored(rows.select(
        *ROW, F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(key, layout).alias("shard"), shard_of(key, grown).alias("grown_shard")), "shards")
    return number_in_order(placed, ROW, ["shard"], "slot").withColumn("slot", F.col("slot") - 1)


def write_shards(docs: DataFrame, folder: str, layout: list[Shard], id_column: str = "doc_id", text_column: str = "text") -> str:
    """Write ``docs`` to ``folder``, a subfolder for each shard; returns the name of the column that tells them apart.

    The name is ``shard``, with underscores before it if ``docs`` has such a
    column. A shard's rows are spread over files of even size.
    """
    name = "shard"
    while name in docs.columns:
        name = f"_{name}"
    rows = docs.withColumn(name, shard_of(row_key(id_column, text_column), layout))
    rows.hint("rebalance", name).write.partitionBy(name).parquet(folder)
    return name


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies among 16 shards, and where it would lie with one more."""
    docs = read_documents(spark, data_dir)
    return shard_documents(docs, even_layout(SHARDS), even_layout(SHARDS + 1)).drop(*ROW)
