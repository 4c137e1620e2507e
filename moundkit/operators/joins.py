"""Join helpers that keep broadcasts behind a checked size bound."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moundkit.session import new_work_dir

# Largest lookup side, in estimated bytes, that is ever shipped to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Upper bound on rows whatever their width.
DEFAULT_BROADCAST_ROWS = 2_000_000


def estimated_row_bytes(schema: T.StructType) -> int:
    """A generous per-row size of a schema (fixed widths, 48 bytes per text value)."""
    size = 16
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (T.StringType, T.BinaryType)):
            size += 48
        elif isinstance(t, (T.StructType, T.ArrayType, T.MapType)):
            size += 128
        else:
            size += 8
    return size


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` provably fits the row and byte bounds of a broadcast.

    The row bound is the smaller of ``max_rows`` and ``max_bytes`` divided by
    the estimated row width.  The count stops after bound + 1 rows, so
    checking a large side is cheap.
    """
    bound = min(max_rows, max_bytes // estimated_row_bytes(df.schema))
    return df.limit(bound + 1).count() <= bound


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if it provably fits the row and byte bounds.

    Beyond the bound the side is returned unmarked and Spark plans a shuffle
    join, with adaptive execution splitting skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def bound_fits(df: DataFrame, row_bound: int, max_rows: int = DEFAULT_BROADCAST_ROWS,
               max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when a known upper bound on ``df``'s rows fits the broadcast limits.

    For tables derived from an already-counted table, such as per-pitcher
    rows taken from a written per-(pitcher, season, type) summary, the
    summary's count bounds them without running another job.
    """
    return row_bound <= min(max_rows, max_bytes // estimated_row_bytes(df.schema))


def broadcast_within(df: DataFrame, row_bound: int, max_rows: int = DEFAULT_BROADCAST_ROWS,
                     max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` when a known upper bound on its rows fits the limits."""
    return F.broadcast(df) if bound_fits(df, row_bound, max_rows, max_bytes) else df


# Buckets that unmatchable (null-key) rows are spread over on a shuffle join.
NULL_KEY_BUCKETS = 256


def lookup_key(*cols: Column, salt: Column) -> Column:
    """One text join key for a multi-column equality lookup.

    A row with a null in any key column can never match, so instead of all
    such rows hashing to one shuffle partition, each gets a salt key that no
    lookup row carries, spread over ``NULL_KEY_BUCKETS`` values.
    """
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    key = F.concat_ws("\u0001", *[c.cast("string") for c in cols])
    unmatched = F.concat(F.lit("\u0002"), F.pmod(salt, F.lit(NULL_KEY_BUCKETS)).cast("string"))
    return F.when(any_null, unmatched).otherwise(key)


# Rows of one key that a shuffle join leaves together; a key with more is dealt to several tasks.
HOT_KEY_ROWS = 1_000_000


def _same_keys(keys: list[str], other: str = "") -> Column:
    """Equality of ``keys``, under the prefix ``other``, with the columns ``_of_<key>``; null matches null."""
    return reduce(Column.__and__, (F.col(f"{other}{c}").eqNullSafe(F.col(f"_of_{c}")) for c in keys))


def _hot_keys(rows: DataFrame, keys: list[str], hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` rows, and how many parts each is dealt to."""
    counts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / hot_rows).alias("_parts")).where("_parts > 1")
    return materialize_small(counts.select(*(F.col(c).alias(f"_of_{c}") for c in keys), "_parts"), "hot-keys")


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], lookup_rows: int | None = None,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every row of ``rows`` with the columns of ``lookup`` for its keys, null where there are none.

    ``lookup`` has one row for each combination of ``keys``; a null key matches
    a null key. It is broadcast if it has few rows (``lookup_rows`` bounds their
    number without a count). Otherwise both sides are shuffled, and keys with
    very many rows are split: their rows are dealt to several tasks in turn, and
    each task gets a copy of the lookup row. ``rows`` must come in a fixed order,
    as from files. A stream's batches are not split.
    """
    added = [c for c in lookup.columns if c not in keys]
    lookup = lookup.select(*(F.col(c).alias(f"_of_{c}") for c in keys), *added)
    small = fits_broadcast(lookup, max_broadcast_rows) if lookup_rows is None else bound_fits(lookup, lookup_rows, max_broadcast_rows)
    if small or rows.isStreaming:
        lookup = F.broadcast(lookup) if small else lookup
        return rows.join(lookup, _same_keys(keys), "left").select(*rows.columns, *added)
    hot = bounded_broadcast(_hot_keys(rows, keys, hot_rows))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(hot, _same_keys(keys), "left").select(*rows.columns, F.pmod(F.monotonically_increasing_id(), parts).alias("_part"))
    held = lookup.withColumnsRenamed({f"_of_{c}": f"_own_{c}" for c in keys})
    copies = held.join(hot, _same_keys(keys, "_own_"), "left").select(
        *(F.col(f"_own_{c}").alias(f"_of_{c}") for c in keys), *added,
        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_of__part"))
    return dealt.join(copies, _same_keys([*keys, "_part"]), "left").select(*rows.columns, *added)


def materialize_small(df: DataFrame, label: str = "summary") -> DataFrame:
    """Write a derived table to the shared work folder and read it back.

    Used for small per-pitcher summaries that several joins reuse: the input
    is aggregated once, in one job, and a lost executor re-reads the written
    files instead of re-running the aggregation over all pitches.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
