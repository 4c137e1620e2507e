"""Pairs of vectors above a cosine threshold, by a cover tree and a dual traversal.

On unit vectors a cosine bound is a distance bound. The tree's levels are
nested nets whose radii halve. Every vector hangs below its nearest net point,
at the level whose radius just covers it. Two nodes are compared only if the
distance of their centers, less both covering radii, is within the bound; what
a pair of nodes can't have, their descendants can't have either. What remains
is computed exactly, in blocks, on the vectors themselves.

A block pair returns counts of links and a spanning forest, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundkit.llm.components import component_roots
from moundkit.llm.tables import sampled, stored
from moundkit.operators.joins import bounded_broadcast

SIMILAR = 0.95
# Vectors that the nets are chosen from, about. Every vector hangs in the tree, whatever the sample.
SAMPLE_VECTORS = 1_000
LEVELS = 8
BLOCK = 6_000
# Rounding of distances; the exact comparison decides.
SLACK = 1e-6


def unit_vectors(column: pa.Array) -> list[bytes | None]:
    """Each vector scaled to length 1 as bytes of doubles; none for null, zero and non-finite ones."""
    out = []
    for value in column:
        vector = np.array(value.as_py() if value.is_valid else [], np.float64)  # null components become NaN
        largest = np.abs(vector).max(initial=0)
        usable = len(vector) and np.isfinite(largest) and largest > 0
        if usable:
            vector = vector / largest
            vector /= np.linalg.norm(vector)
        out.append(vector.tobytes() if usable else None)
    return out


def _to_unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(unit_vectors(batch.column(1)), pa.binary())], ["vec_id", "unit"])


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


class CoverTree:
    """Nested nets of one sample: level n has points more than 2 / 2**n apart that cover the sample so closely."""

    def __init__(self, points: np.ndarray):
        order, sizes, nearest, parents = [0], [], np.full(len(points), np.inf), [np.zeros(1, int)]
        nearest = np.minimum(nearest, distances(points, points[:1])[:, 0])
        for level in range(LEVELS):
            before = len(order)
            while nearest.max() > 2 / 2**level:
                order.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, distances(points, points[order[-1:]])[:, 0])
            sizes.append(len(order))
            if level:
                new = distances(points[order[before:]], points[order[:before]]).argmin(axis=1) if len(order) > before else []
                parents.append(np.concatenate([np.arange(before), new]).astype(int))
        self.centers, self.sizes, self.parents = points[order], sizes, parents

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest center, level and distance of each vector."""
        away = distances(vectors, self.centers)
        center = away.argmin(axis=1)
        away = away[np.arange(len(vectors)), center]
        return center, np.clip(np.floor(1 - np.log2(np.maximum(away, 1e-9))), 0, LEVELS - 1).astype(int), away

    def near(self, center: np.ndarray, radius: np.ndarray, bound: float) -> np.ndarray:
        """Which leaves (center, covering radius) may hold vectors within ``bound`` of each other.

        Descends all levels at once from the root paired with itself; a pair of
        nodes stays if their balls come near enough.
        """
        ancestors = [center]
        for parents in reversed(self.parents[1:]):
            ancestors.append(parents[ancestors[-1]])
        alive = np.ones((1, 1), bool)
        previous = np.zeros(len(self.centers), int)
        for level, own in enumerate(reversed(ancestors)):
            reach = np.zeros(self.sizes[level])
            np.maximum.at(reach, own, np.linalg.norm(self.centers[own] - self.centers[center], axis=1) + radius)
            points = self.centers[:self.sizes[level]]
            above = self.parents[level] if level else previous[:len(points)]
            alive = alive[np.ix_(above, above)] & (distances(points, points) - reach[:, None] - reach <= bound + SLACK)
        apart = distances(self.centers[center], self.centers[center]) - radius[:, None] - radius
        return alive[np.ix_(center, center)] & (apart <= bound + SLACK)


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (row, column) of a boolean matrix that connect what all its links connect."""
    rows, columns = [], []
    free_rows, free_columns = linked.any(axis=1), linked.any(axis=0)
    for root in range(len(linked)):
        if not free_rows[root]:
            continue
        free_rows[root], newest = False, np.array([root])
        while len(newest):
            reached = np.nonzero(free_columns & linked[newest].any(axis=0))[0]
            rows.append(newest[linked[np.ix_(newest, reached)].argmax(axis=0)])
            columns.append(reached)
            free_columns[reached] = False
            newest = np.nonzero(free_rows & linked[:, reached].any(axis=1))[0]
            rows.append(newest)
            columns.append(reached[linked[np.ix_(newest, reached)].argmax(axis=1)] if len(newest) else newest)
            free_rows[newest] = False
    return tuple(np.concatenate(x).astype(int) if x else np.zeros(0, int) for x in (rows, columns))


def _compare(similar: float, open_leaves: np.ndarray):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Count each vector's links in the other block; ``other`` is null in those rows, and set in links of the forest."""
        first = group["block"] == group["low"].iloc[0]
        a, b = group[first], group[~first] if group["low"].iloc[0] != group["high"].iloc[0] else group
        nodes, others = a["node"].to_numpy(), b["node"].to_numpy()
        count_a, count_b, links = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), []
        left, right = _matrix(a["unit"]), _matrix(b["unit"]) if len(b) else np.zeros((0, 1))
        leaf_a, leaf_b = a["leaf"].to_numpy(), b["leaf"].to_numpy()
        for start in range(0, len(a), 1000):
            part = slice(start, start + 1000)
            reached = np.nonzero(open_leaves[np.unique(leaf_a[part])].any(axis=0)[leaf_b])[0]
            linked = left[part] @ right[reached].T >= similar
            linked &= nodes[part, None] != others[reached]
            count_a[part] += linked.sum(axis=1)
            count_b[reached] += linked.sum(axis=0)
            i, j = _forest(linked)
            links.append(pd.DataFrame({"node": nodes[part][i], "other": others[reached][j]}))
        counts = [pd.DataFrame({"node": nodes, "n": count_a})]
        if b is not group:
            counts.append(pd.DataFrame({"node": others, "n": count_b}))
        counts = pd.concat(counts).query("n > 0")
        return pd.concat([counts.assign(other=None), pd.concat(links).assign(n=0)])[["node", "other", "n"]].astype({"other": "Int64"})
    return compare


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    similar: float = SIMILAR) -> DataFrame:
    """One row per row of ``vectors``: how many others it is linked with, and the smallest id that links lead to.

    Vectors that are null, empty or zero or hold a null or non-finite component
    are linked with nothing, and so are vectors of different lengths. Rows that
    repeat an id are separate vectors. Null ids come last. Ids are integers.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = stored(rows.mapInArrow(_to_unit, "vec_id long, unit binary").withColumn("node", F.monotonically_increasing_id()), "unit-vectors")
    usable = rows.where("unit IS NOT NULL").withColumn("bytes", F.length("unit"))
    counts, links = [], []
    for length in sorted(row["bytes"] for row in usable.select("bytes").distinct().collect()):
        found = stored(_links_of_length(usable.where(F.col("bytes") == length), similar), "vector-links")
        counts.append(found.where("other IS NULL").select("node", "n"))
        links.append(found.where("other IS NOT NULL").select("node", "other"))
    empty = rows.sparkSession.createDataFrame([], "node long, n long")
    all_counts, all_links = empty, empty
    for count, link in zip(counts, links):
        all_counts, all_links = all_counts.union(count), all_links.union(link)
    totals = all_counts.groupBy("node").agg(F.sum("n").alias("n_links"))
    rows = rows.select("vec_id", "node").join(totals, "node", "left").join(component_roots(all_links), "node", "left")
    rows = rows.withColumn("root", F.coalesce("root", "node"))
    heads = rows.groupBy("root").agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", "node")).alias("head"))
    return rows.join(heads, "root").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                                           F.col("head.vec_id").alias("component_id"), (F.col("node") == F.col("head.node")).alias("kept"))


def _links_of_length(rows: DataFrame, similar: float) -> DataFrame:
    """Counts and links among vectors of one length."""
    sample = sampled(rows, SAMPLE_VECTORS, "unit").select("unit").collect() or rows.select("unit").limit(1).collect()
    tree = CoverTree(_matrix([bytes(row["unit"]) for row in sample]))

    def hang(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            center, level, away = tree.place(_matrix(batch.column("unit").to_pylist())) if batch.num_rows else [np.zeros(0)] * 3
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("unit"), pa.array(center, pa.int32()),
                                              pa.array(level, pa.int32()), pa.array(away, pa.float64())],
                                             ["node", "unit", "center", "level", "away"])

    rows = stored(rows.select("node", "unit").mapInArrow(hang, "node long, unit binary, center int, level int, away double"), "cover-tree")
    leaves = rows.groupBy("center", "level").agg(F.max("away").alias("radius"), F.count("*").alias("size")).toPandas()
    leaves = leaves.sort_values(["level", "center"], ignore_index=True)
    open_leaves = tree.near(leaves["center"].to_numpy(), leaves["radius"].to_numpy(), np.sqrt(max(0.0, 2 - 2 * similar)))

    # Leaves in turn fill blocks; one with more vectors than a block has several of its own.
    blocks, first, free = [], 0, BLOCK
    for size in leaves["size"]:
        if size > free:
            first, free = (blocks[-1][0] + blocks[-1][1] if blocks else 0), BLOCK
        count = -(-size // BLOCK)
        blocks.append((first, count))
        free = free - size if count == 1 else 0
    leaves["first"], leaves["count"] = zip(*blocks)
    # The tree bounds the pairs of leaves; those of blocks grow with the table, so Spark makes them.
    spans, own = np.unique(leaves[["first", "count"]].to_numpy(np.int64), axis=0, return_inverse=True)
    left, right = np.nonzero(open_leaves)
    met = np.zeros((len(spans), len(spans)), bool)
    met[own.ravel()[left], own.ravel()[right]] = True
    near = np.concatenate([spans[i] for i in np.nonzero(np.triu(met | met.T))], axis=1).tolist()
    near = rows.sparkSession.createDataFrame(near, "first_a long, count_a long, first_b long, count_b long")
    meet = near.select(F.explode(F.expr("sequence(first_a, first_a + count_a - 1)")).alias("a"), "first_b", "count_b").select(
        "a", F.explode(F.expr("sequence(first_b, first_b + count_b - 1)")).alias("b"))
    meet = meet.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct()
    pairs = stored(meet.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("block"), "low", "high"), "block-pairs")
    places = rows.sparkSession.createDataFrame(
        [(int(x.center), int(x.level), i, int(x.first), int(x.count)) for i, x in enumerate(leaves[["center", "level", "first", "count"]].itertuples(index=False, name="Leaf"))],
        "center int, level int, leaf int, first long, count long")
    rows = rows.join(bounded_broadcast(places), ["center", "level"]).select(
        "node", "unit", "leaf", (F.col("first") + F.pmod(F.xxhash64("node"), "count")).alias("block"))
    return rows.join(bounded_broadcast(pairs), "block").groupBy("low", "high").applyInPandas(
        _compare(similar, open_leaves), "node long, other long, n long")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings nearly point the same way, and which of them stays."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
