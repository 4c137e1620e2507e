"""Near-duplicate documents by word shingles: MinHash bands, Bayesian pruning, exact verification.

Two documents are linked when their sets of shingles share at least the
threshold of their union. Sets that agree on a band of MinHash values are
candidates. Their sketches are compared batch by batch, and a pair is dropped
as soon as the posterior probability that it reaches the threshold falls below
the chosen miss probability. Survivors are verified on their full sets.

Groups of near copies are not expanded into all pairs. Each document is first
verified against the best match among its bands' smallest members. What is
then still apart is compared with everything in its bands, in blocks: first
for the best match in each other component, then for all that may be linked.
The sets left for that last search get longer signatures, which tell pairs just
below the threshold from linked ones. What the earlier searches drop wrongly,
it finds. It misses a pair at the threshold in about 6 of a million cases: 5
without a common band, and under 1 dropped by its sketches. More similar pairs
are missed less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundkit.llm.components import component_roots
from moundkit.llm.tables import ROW, few_rows, pick_rows, read_documents, stored, with_row_identity
from moundkit.llm.words import WordHashes, mixed, shingle_set

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BAND_HASHES = 32, 4  # a pair at the threshold misses all bands in 5 of a million cases
SKETCH, LONG_SKETCH = 256, 1024
# Hash functions compared when a pair is judged anew.
LOOKS = [*range(32, SKETCH + 1, 32), 512, LONG_SKETCH]
# Chance at each look that a dropped pair is linked. Nothing comes after the last search: all its looks together drop less
# than one of a million pairs at the threshold.
MISS_PROBABILITY, LAST_MISS_PROBABILITY = 1e-3, 5e-8
# Members of one band's bucket that are compared in one piece.
BLOCK = 2000
# Pairs whose sketches are compared at once, short and long ones.
SHORT_PAIRS, LONG_PAIRS = 1_000_000, 250_000

_RANDOM = np.random.default_rng(6)
_FACTORS = _RANDOM.integers(0, 2**32, LONG_SKETCH, dtype=np.uint32)[:, None] | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, LONG_SKETCH, dtype=np.uint32)[:, None]


def least_matches(percent: int = SIMILAR_PERCENT, miss: float = MISS_PROBABILITY) -> list[int]:
    """For each look, the matches so far below which a pair is dropped.

    With a uniform prior and m matches of n, the similarity is at least t with
    the probability that n + 1 draws of chance t succeed at most m times.
    """
    t, least = percent / 100, []
    for n in LOOKS:
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        least.append(m)
    return least


LEAST_MATCHES, LAST_LEAST_MATCHES = least_matches(), least_matches(miss=LAST_MISS_PROBABILITY)


def signature(shingles: np.ndarray, functions: int = SKETCH) -> np.ndarray:
    """The least value of each of the first hash functions over the set."""
    low, factors, shifts = shingles.astype(np.uint32), _FACTORS[:functions], _SHIFTS[:functions]
    least = np.full(functions, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 4096):
        least = np.minimum(least, (low[start:start + 4096] * factors + shifts).min(axis=1))
    return least


def _sketch(least: np.ndarray) -> bytes:
    """Eight bits of each value of a signature."""
    return mixed(least.astype(np.uint64)).astype(np.uint8).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set digest, band keys and 8-bit sketch of each text."""
    hashes = WordHashes()
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            sizes, digests, bands, sketches = [], [], [], []
            for text in part.column("text"):
                shingles = shingle_set(text.as_py(), hashes, SHINGLE_WORDS)
                least = signature(shingles)
                key = np.zeros(BANDS, np.uint64)
                for values in least[:BANDS * BAND_HASHES].reshape(BANDS, BAND_HASHES).T:
                    key = mixed(key + values + np.uint64(1))
                sizes.append(len(shingles))
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(key.view(np.int64))
                sketches.append(_sketch(least))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in [*ROW, "doc_id"]), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                [*ROW, "doc_id", "n_shingles", "digest", "bands", "sketch"])


def _lengthen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Long sketch of each text."""
    hashes = WordHashes()
    for batch in batches:
        sketches = [_sketch(signature(shingle_set(text.as_py(), hashes, SHINGLE_WORDS), LONG_SKETCH)) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sketches, pa.binary())], ["node", "sketch"])


def _sketches(column: pa.Array, functions: int = SKETCH) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, functions)


def _may_be_similar(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray,
                    least_matches: list[int] = LEAST_MATCHES) -> tuple[np.ndarray, ...]:
    """Of the pairs (left[i], right[i]) those that all looks at their sketches leave over, and their matches."""
    matches, seen = np.zeros(len(left), np.int32), 0
    for end, least in zip(LOOKS, least_matches):
        if end > a.shape[1]:
            break
        matches += (a[left, seen:end] == b[right, seen:end]).sum(axis=1, dtype=np.int32)
        stay, seen = matches >= least, end
        left, right, matches = left[stay], right[stay], matches[stay]
    return left, right, matches


def _prune_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.arange(batch.num_rows)
        stay, _, matches = _may_be_similar(_sketches(batch.column("sketch_a")), _sketches(batch.column("sketch_b")), rows, rows)
        yield pa.RecordBatch.from_arrays([batch.column("a").take(pa.array(stay)), batch.column("b").take(pa.array(stay)),
                                          pa.array(matches, pa.int32())], ["a", "b", "matches"])


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of a partition sorted by cell, regrouped so that no cell is cut."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy()
        last = int(np.searchsorted(cells, cells[-1]))
        if waiting and (last or waiting[-1].column("cell")[-1].as_py() != cells[-1]):
            first = int(np.searchsorted(cells, waiting[-1].column("cell")[-1].as_py(), "right"))
            yield pa.Table.from_batches([*waiting, batch.slice(0, first)])
            waiting = []
            if last > first:
                yield pa.Table.from_batches([batch.slice(first, last - first)])
            waiting = [batch.slice(last)]
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
            waiting = [batch.slice(last)]
        else:
            waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _compare_cells(best_only: bool):
    """Candidate pairs between components, by long sketches; with ``best_only``, by short ones and just the best of a row for each other component."""
    functions, at_once, least = (SKETCH, SHORT_PAIRS, LEAST_MATCHES) if best_only else (LONG_SKETCH, LONG_PAIRS, LAST_LEAST_MATCHES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each asking row of a cell against the cell's members in other components."""
        for table in _whole_cells(batches):
            table = table.combine_chunks()
            cells, band, node, root, asks, member = (
                table.column(c).to_numpy() for c in ("cell", "band", "node", "root", "asks", "member"))
            keys = np.array(table.column("bands").combine_chunks().flatten()).reshape(-1, BANDS)
            sketches = _sketches(table.column("sketch"), functions)
            ends = np.append(np.nonzero(cells[1:] != cells[:-1])[0] + 1, len(cells))
            start, found = 0, []
            for end in ends:
                queries, members = start + np.nonzero(asks[start:end])[0], start + np.nonzero(member[start:end])[0]
                start = end
                for some in np.array_split(queries, -(-len(queries) * len(members) // at_once) or 1):
                    once = ~asks[members] | (node[some][:, None] < node[members])  # of two that ask, the smaller node does
                    i, j = np.nonzero(once & (root[some][:, None] != root[members]))
                    left, right, matches = _may_be_similar(sketches, sketches, some[i], members[j], least)
                    same = keys[left] == keys[right]
                    first = same.argmax(axis=1) == band[left]  # pairs that share several bands count in the first
                    left, right, matches = left[first], right[first], matches[first]
                    if best_only:
                        order = np.lexsort([-matches, root[right], left])
                        left, right = left[order], right[order]
                        best = np.ones(len(left), bool)
                        best[1:] = (left[1:] != left[:-1]) | (root[right[1:]] != root[right[:-1]])
                        left, right = left[best], right[best]
                    found.append((left, right))
            left, right = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(node[left]), pa.array(node[right])], ["a", "b"])
    return compare


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    hashes, last, kept = WordHashes(), None, None
    for batch in batches:
        similar = []
        for b, text_a, text_b in zip(batch.column("b").to_pylist(), batch.column("text_a"), batch.column("text_b")):
            if b != last:
                last, kept = b, shingle_set(text_b.as_py(), hashes, SHINGLE_WORDS)
            own = shingle_set(text_a.as_py(), hashes, SHINGLE_WORDS)
            common = len(np.intersect1d(own, kept, assume_unique=True))
            similar.append(100 * common >= SIMILAR_PERCENT * (len(own) + len(kept) - common))
        yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The links among candidate pairs of nodes; texts are read again for the pairs' documents only."""
    pairs = stored(pairs, "candidates")
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    texts = texts.join(few_rows(sets.join(needed, "node", "left_semi").select("node", *ROW), "needed"), ROW).select("node", "text")
    texts = stored(texts, "texts")
    return stored(pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
                  .select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a long, b long"), "similar")


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """Members of all buckets that hold several sets, with each bucket's smallest member."""
    members = sets.select("node", F.posexplode("bands").alias("band", "key"))
    hubs = members.groupBy("band", "key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("last > hub")
    return stored(members.join(hubs.drop("last"), ["band", "key"]), "buckets")


def _best_hubs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """For each set the most similar of its buckets' smallest members, if any may reach the threshold."""
    pairs = members.where("node > hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    pairs = (pairs.join(sets.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a")), "a")
             .join(sets.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")), "b")
             .select("a", "b", "sketch_a", "sketch_b").mapInArrow(_prune_pairs, "a long, b long, matches int"))
    return pairs.groupBy("a").agg(F.max_by("b", F.struct("matches", -F.col("b"))).alias("b"))


def _mixed_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with their component's root.

    Each bucket's ``main`` is its largest component, whose members need no
    comparison with each other. All others ask every member. The numbers of
    blocks are those that a large bucket's asking rows and members are cut into.
    """
    members = members.drop("hub").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = members.groupBy("band", "key", "root").agg(F.count("*").alias("n"))
    buckets = parts.groupBy("band", "key").agg(
        F.sum("n").alias("size"), F.max("n").alias("largest"), F.max_by("root", F.struct("n", "root")).alias("main"),
        F.count("*").alias("parts")).where("parts > 1").select(
        "band", "key", "main", F.ceil(F.col("size") / BLOCK).alias("member_blocks"),
        F.ceil((F.col("size") - F.col("largest")) / BLOCK).alias("asking_blocks"))
    return members.join(buckets, ["band", "key"])


def _long_sketches(apart: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The sets among ``apart`` with long sketches, made from their texts."""
    wanted = few_rows(sets.join(apart.select("node").distinct(), "node", "left_semi").select("node", *ROW), "needed")
    sketches = texts.join(wanted, ROW).select("node", "text").mapInArrow(_lengthen, "node long, sketch binary")
    return stored(sketches.join(sets.select("node", "bands"), "node"), "long-sketches")


def _still_apart(apart: DataFrame, sets: DataFrame, best_only: bool) -> DataFrame:
    """Candidate pairs between components that share a bucket; each pair of its blocks is a cell."""
    rows = apart.join(sets.select("node", "bands", "sketch"), "node")
    own_member, own_asking = (F.pmod(F.xxhash64("node"), n) for n in ("member_blocks", "asking_blocks"))
    asks = F.col("root") != F.col("main")
    as_member = F.transform(F.sequence(F.lit(0).cast("long"), F.col("asking_blocks") - 1),
                            lambda i: F.struct(i.alias("i"), own_member.alias("j")))
    as_asking = F.transform(F.sequence(F.lit(0).cast("long"), F.col("member_blocks") - 1),
                            lambda j: F.struct(own_asking.alias("i"), j.alias("j")))
    rows = rows.withColumns({"asking": asks, "member_block": own_member, "asking_block": own_asking}).withColumn(
        "place", F.explode(F.when(asks, F.array_union(as_member, as_asking)).otherwise(as_member)))
    cells = rows.select(F.xxhash64("band", "key", "place.i", "place.j").alias("cell"), "band", "node", "root",
                        (F.col("asking") & (F.col("asking_block") == F.col("place.i"))).alias("asks"),
                        (F.col("member_block") == F.col("place.j")).alias("member"), "bands", "sketch")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _compare_cells(best_only), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its set's size and the smallest id that links lead to.

    Words are lower-cased (A-Z) and end at ASCII white space; a text of fewer
    than five is one shingle. Texts without words, null ones too, are linked
    with nothing. Rows that repeat an id are separate documents, and the one
    earliest in the files stands for a component. Null ids come last. Ids are integers.
    """
    _, rows = with_row_identity(docs)
    texts = rows.select(*ROW, F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    described = stored(texts.mapInArrow(_describe, "_row_file long, _row_at long, doc_id long, n_shingles long, digest binary, "
                                                   "bands array<long>, sketch binary")
                       .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    with_words = described.where("n_shingles > 0")
    equal = stored(with_words.groupBy("digest").agg(F.min("node").alias("node")), "equal-sets")
    sets = stored(with_words.join(equal.select("node"), "node", "left_semi").select(*ROW, "node", "bands", "sketch"), "sets")
    members = _shared_buckets(sets)

    links = _verified(_best_hubs(members, sets), sets, texts)
    roots = component_roots(links)
    # The best pairs join most of what belongs together, so that few are left for the whole search.
    links = links.union(_verified(_still_apart(_mixed_buckets(members, roots), sets, best_only=True), sets, texts))
    apart = stored(_mixed_buckets(members, component_roots(links)), "apart")
    links = links.union(_verified(_still_apart(apart, _long_sketches(apart, sets, texts), best_only=False), sets, texts))
    roots = component_roots(links)

    classes = equal.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("root"))
    rows = described.select(*ROW, "node", "doc_id", "n_shingles", "digest").join(classes, "digest", "left")
    rows = rows.withColumn("root", F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("node")))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    heads = rows.groupBy("root").agg(F.min(rank).alias("head"))
    return rows.join(heads, "root").select(*ROW, "doc_id", "n_shingles", F.col("head.doc_id").alias("component_id"),
                                           (F.col("node") == F.col("head.node")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each linked group."""
    docs, _ = with_row_identity(docs)
    return pick_rows(docs, near_duplicates(docs, id_column, text_column).where("NOT kept"), "left_anti")


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which of them stays."""
    return near_duplicates(read_documents(spark, data_dir)).drop(*ROW)
