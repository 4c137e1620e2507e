"""Mixing sources to target weights.

Each source is dealt at random into blocks of documents. The mix takes blocks
of each source in a permuted order, again from the start where it needs more
than the source holds, until the source's target is met. A splitting tree
spreads the blocks over output shards: at every node a multivariate
hypergeometric draw divides the exact counts of all sources between its two
halves, so shards have their sources in the proportions that chance gives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moundkit.llm.tables import ROW, read_documents, stored, whole_text, with_row_identity
from moundkit.operators.joins import bounded_broadcast, broadcast_within

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 250_000
SHARD_WORDS = 16_000_000
SEED = 20


def rotating_weights(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, ... for sources in code point order, null last."""
    order = sorted(range(len(sources)), key=lambda i: (sources[i] is None, sources[i] or ""))
    weights = [0.0] * len(sources)
    for place, i in enumerate(order):
        weights[i] = float(WEIGHTS[place % len(WEIGHTS)])
    return weights


def mix_targets(sizes: np.ndarray, weights: np.ndarray, most: int = MOST_REPEATS) -> np.ndarray:
    """Words to take of each source: the total shared by weight, no source above ``most`` times its size."""
    targets, open_, left = np.zeros(len(sizes)), sizes > 0, float(sizes.sum())
    while open_.any():
        share = left * weights * open_ / (weights * open_).sum()
        over = open_ & (share > most * sizes)
        if not over.any():
            return np.where(open_, share, targets)
        targets[over] = most * sizes[over]
        left -= targets[over].sum()
        open_ &= ~over
    return targets


def shards_of_places(quotas: np.ndarray, shards: int, source: np.ndarray, place: np.ndarray, seed: int) -> np.ndarray:
    """The shard of each ``place`` (from 0 to ``quotas[source]`` - 1) among the blocks that the mix takes of a source.

    Descends the splitting tree only where places lead. A node's draw depends
    on its seed and its place in the tree alone, so tasks that meet the same
    node agree, and none holds more than the quotas along one path.
    """
    found = np.zeros(len(place), np.int64)
    nodes = [(0, shards, quotas, np.arange(len(place)), place)]
    while nodes:
        first, shards, quotas, at, place = nodes.pop()
        if shards == 1 or not len(at):
            found[at] = first
            continue
        left = shards // 2
        drawn = np.random.default_rng([seed, first, shards]).multivariate_hypergeometric(
            quotas, int(quotas.sum()) * left // shards, method="marginals")
        goes_left = place < drawn[source[at]]
        nodes.append((first, left, drawn, at[goes_left], place[goes_left]))
        nodes.append((first + left, shards - left, quotas - drawn, at[~goes_left], (place - drawn[source[at]])[~goes_left]))
    return found


def _fill_cut_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Of a block that is only taken in part, documents in random order that fit the words left."""
    rows = rows.sort_values(["draw", *ROW])
    left, sizes, taken = int(rows["part"].iloc[0]), rows["size"].to_numpy(), np.zeros(len(rows), bool)
    for i, size in enumerate(sizes):
        if size <= left:
            taken[i] = True
            left -= size
    rest = np.nonzero(~taken)[0]
    if len(rest) and sizes[rest].min() < 2 * left:  # a little above the target is nearer than below
        taken[rest[sizes[rest].argmin()]] = True
    return rows.assign(repeats=rows["repeats"] - ~taken).drop(columns=["part"])


def mix_plan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
             weigh: Callable[[list[str | None]], list[float]] = rotating_weights, block_words: int = BLOCK_WORDS,
             shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: how often the mix takes it, and into which shards.

    A document's size is its number of words (null text: 0). A null source is
    a source of its own. Documents without words are taken as often as the
    block that they lie in. Repeated rows are separate documents. Without them,
    the mix is the same however the rows are spread over files. The driver
    holds one row per source.
    """
    spark = docs.sparkSession
    _, rows = with_row_identity(docs)
    text = whole_text(text_column)
    rows = stored(rows.select(
        *ROW, F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column), text).alias("draw")), "sizes")
    repeated = stored(rows.groupBy("draw").agg(F.count("*").alias("copies")).where("copies > 1"), "repeated")
    rows = rows.join(bounded_broadcast(repeated), "draw", "left").withColumn(  # repeated rows must not all lie in one block
        "draw", F.when(F.col("copies") > 1, F.xxhash64("draw", ROW[1])).otherwise(F.col("draw"))).drop("copies")
    sources = rows.groupBy("source").agg(F.sum("size").alias("size")).toPandas()
    names = [None if pd.isna(x) else x for x in sources["source"]]
    order = sorted(range(len(names)), key=lambda i: (names[i] is None, names[i] or ""))
    names, sizes = [names[i] for i in order], sources["size"].to_numpy(np.int64)[order]
    targets = mix_targets(sizes, np.array(weigh(names)))
    whole = np.minimum(targets // np.maximum(sizes, 1), MOST_REPEATS).astype(int)
    facts = spark.createDataFrame(
        [(k, name, int(z), float(t), int(-(-z // block_words) or 1), int(w), float(t - w * z))
         for k, (name, z, t, w) in enumerate(zip(names, sizes, targets, whole))],
        "source_no int, source string, source_size long, target double, blocks long, whole int, more double")
    facts = broadcast_within(facts, len(names))
    rows = rows.withColumnRenamed("source", "own_source").join(
        facts, F.col("own_source").eqNullSafe(F.col("source")), "left").drop("source", "own_source")
    rows = rows.withColumn("block", F.pmod("draw", "blocks"))

    in_turn = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block"), "block")
    blocks = rows.groupBy("source_no", "block", "blocks", "whole", "more").agg(F.sum("size").alias("words"))
    before = F.coalesce(F.sum("words").over(in_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = stored(blocks.withColumns({"turn": F.row_number().over(in_turn) - 1, "before": before}).select(
        "source_no", "block", "turn", F.count("*").over(Window.partitionBy("source_no")).alias("turns"),
        (F.col("whole") + (F.col("before") < F.col("more")).cast("int")).alias("repeats"),
        F.when((F.col("before") < F.col("more")) & (F.col("before") + F.col("words") > F.col("more")),
               F.round(F.col("more") - F.col("before")).cast("long")).alias("part")), "blocks")
    quotas = np.zeros(len(names), np.int64)
    for source_no, quota in blocks.groupBy("source_no").agg(F.sum("repeats")).collect():
        quotas[source_no] = quota
    shards = max(1, round(sizes.sum() / shard_words))

    def to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each block's shards, one for each time that the mix takes it."""
        for batch in batches:
            repeats = batch["repeats"].to_numpy()
            ends = repeats.cumsum()
            nth = np.arange(repeats.sum()) - np.repeat(ends - repeats, repeats)  # from 0 for each block
            places = np.repeat(batch["turn"].to_numpy(), repeats) + np.repeat(batch["turns"].to_numpy(), repeats) * nth
            found = shards_of_places(quotas, shards, np.repeat(batch["source_no"].to_numpy(), repeats), places, seed)
            yield batch[["source_no", "block", "repeats", "part"]].assign(
                shards=[found[end - n:end].tolist() for end, n in zip(ends, repeats)])

    blocks = blocks.mapInPandas(to_shards, "source_no int, block long, repeats int, part long, shards array<int>")
    rows = rows.select(*ROW, "doc_id", "size", "source_size", "target", "draw", "source_no", "block").join(
        blocks, ["source_no", "block"])
    to_fill = F.col("part").isNotNull() & (F.col("size") > 0)  # documents without words always fit
    cut = rows.where(to_fill)
    filled = cut.select(*ROW, "draw", "size", "source_no", "block", "repeats", "part").groupBy("source_no", "block").applyInPandas(
        _fill_cut_block, "_row_file long, _row_at long, draw long, size long, source_no int, block long, repeats int")
    filled = cut.drop("repeats").join(filled.select(*ROW, "repeats"), ROW)
    return rows.where(~to_fill).unionByName(filled).select(
        *ROW, "doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"),
        "repeats", F.slice("shards", F.lit(1), F.col("repeats")).alias("shards"), "draw")


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, in random order within output shards.

    All columns stay, whatever their names.
    """
    docs, _ = with_row_identity(docs)
    rows = with_row_identity(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")))[1]
    plan = mix_plan(docs, **settings).where("repeats > 0").select(
        *ROW, F.posexplode("shards").alias("_repeat", "_shard"), F.col("draw").alias("_draw"))
    mixed = rows.join(plan, ROW).withColumn("_draw", F.xxhash64("_draw", "_repeat"))
    return mixed.repartition("_shard").sortWithinPartitions("_shard", "_draw").select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with rotating source weights takes."""
    return mix_plan(read_documents(spark, data_dir)).drop(*ROW, "draw")
