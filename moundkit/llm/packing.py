"""Packing documents into training sequences of several permitted lengths.

Best fit: each piece, the longest first, goes into the open sequence that it
fills most; where none has room, a new one opens at the permitted length that
makes the whole packing cheapest. At the end each sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundkit.llm.mixing import WORD
from moundkit.llm.tables import ROW, read_documents, stored, whole_text, with_row_identity

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
# The length at which attention costs as much as the work that grows with the tokens alone.
ATTENTION_LENGTH = 32_768
# Pieces that are packed together: enough that sequences fill up, few enough for one task.
GROUP_PIECES = 40_000


def sequence_cost(length: int) -> float:
    return length * (1 + length / ATTENTION_LENGTH)


def best_fit(pieces: list[int], room: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and the tokens in each sequence.

    ``pieces`` descend; ``room[n]`` is the length at which a sequence opens for a piece of n tokens.
    """
    with_space: list[list[int]] = [[] for _ in range(max(room) + 1)]
    spaces = 0  # bit n: some open sequence has exactly n tokens of space
    sequence, used = np.empty(len(pieces), np.int64), []
    for i, tokens in enumerate(pieces):
        fitting = spaces >> tokens
        if fitting:
            space = tokens + (fitting & -fitting).bit_length() - 1
            at = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            space, at = room[tokens], len(used)
            used.append(0)
        used[at] += tokens
        sequence[i] = at
        if space > tokens:
            with_space[space - tokens].append(at)
            spaces |= 1 << (space - tokens)
    return sequence, np.array(used, np.int64)


def pack_lengths(pieces: np.ndarray, lengths: tuple[int, ...] = SEQUENCE_LENGTHS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece (none longer than the longest length) and each sequence's length.

    A short sequence is cheap for each token of room, a long one fills up
    better. So the length at which a sequence opens depends on the length that
    its first piece needs. These choices are made together: starting from the
    best common least length, each is changed in turn, and a change stays if the
    whole packing costs less.
    """
    sizes = np.array(sorted(lengths))
    cost = np.array([sequence_cost(int(n)) for n in sizes])
    needs = np.searchsorted(sizes, np.arange(sizes[-1] + 1))
    order = np.argsort(-pieces, kind="stable")
    descending, shortest = pieces[order].tolist(), np.arange(len(sizes))

    def packed(opens: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        sequence, used = best_fit(descending, sizes[opens[needs]].tolist())
        final = np.searchsorted(sizes, used)
        return cost[final].sum(), opens, sequence, sizes[final]

    best = min((packed(np.maximum(least, shortest)) for least in shortest), key=lambda trial: trial[0])
    for need in np.unique(needs[pieces]):
        for length in range(need, len(sizes)):
            if length != best[1][need]:
                best = min(best, packed(np.where(shortest == need, length, best[1])), key=lambda trial: trial[0])
    placed = np.empty(len(pieces), np.int64)
    placed[order] = best[2]
    return placed, best[3]


def pack_documents(docs: DataFrame, id_column: str = "doc_id", tokens: Column | None = None,
                   lengths: tuple[int, ...] = SEQUENCE_LENGTHS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """One row per piece of a document: its sequence, that sequence's length, and its place there.

    ``tokens`` counts a document's tokens; by default words and an
    end-of-document token, so a document without text takes one. Null counts as
    0; documents without tokens have no piece. A document longer than the
    longest sequence is cut at multiples of that length. Repeated rows are
    separate documents. Random groups of pieces are packed apart from each other.
    """
    longest = max(lengths)
    count = F.regexp_count(whole_text("text"), F.lit(WORD)) + 1 if tokens is None else F.coalesce(tokens, F.lit(0))
    _, rows = with_row_identity(docs)
    rows = stored(rows.select(*ROW, F.col(id_column).alias("doc_id"), count.cast("long").alias("n_tokens")), "tokens").where("n_tokens > 0")
    total = rows.agg(F.sum(F.ceil(F.col("n_tokens") / longest))).first()[0] or 0
    pieces = rows.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(longest).cast("long"))))
    pieces = pieces.select("doc_id", "start", F.least(F.lit(longest), F.col("n_tokens") - F.col("start")).alias("n_tokens"),
                           F.xxhash64("doc_id", ROW[1], "start").alias("draw"))
    pieces = pieces.withColumn("pack", F.pmod("draw", F.lit(-(-total // group_pieces) or 1)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["draw", "n_tokens"], ignore_index=True)
        sequence, length = pack_lengths(group["n_tokens"].to_numpy(), lengths)
        group = group.assign(sequence=sequence, sequence_length=length[sequence]).sort_values("sequence", kind="stable")
        group["place"] = group.groupby("sequence")["n_tokens"].cumsum() - group["n_tokens"]
        return group.assign(sequence=group["pack"] * 2**32 + group["sequence"])[list(columns)]

    id_type = dict(rows.dtypes)["doc_id"]
    columns = {"sequence": "long", "sequence_length": "int", "place": "int", "doc_id": id_type, "start": "long", "n_tokens": "int"}
    return pieces.groupBy("pack").applyInPandas(pack, ", ".join(f"{k} {v}" for k, v in columns.items()))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 512 to 8192 tokens."""
    return pack_documents(read_documents(spark, data_dir))
