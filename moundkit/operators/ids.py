"""Dense row numbering without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundkit.operators.joins import bounded_broadcast
from moundkit.session import new_work_dir


def with_dense_ids(materialized: DataFrame, column: str = "id") -> DataFrame:
    """Number the rows 1..N, each once, in parallel.

    ``materialized`` must be a stable input (written files or a checkpoint),
    so every read sees the same partitions in the same order.  Rows are
    counted per partition, the small per-partition table (one row per
    partition) gets cumulative offsets and is broadcast, and each row's id is
    its partition's offset plus its position in the partition.  No step moves
    the rows themselves to one task.
    """
    tagged = materialized.select("*", F.spark_partition_id().alias("_pid"),
                                 F.monotonically_increasing_id().alias("_mono"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(column, F.col("_offset") + position + 1)
            .drop("_pid", "_mono", "_offset"))


def in_ranges(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """``df`` written in ranges of ``order``: ``_range`` rises from range to range, ``_at`` within each.

    Ranges are cut by a sample of the sort keys, so a table in any order is
    spread evenly as long as its rows differ in ``order``.
    """
    folder = new_work_dir(df.sparkSession, "ranges")
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
       .withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id().bitwiseAND(2**33 - 1)})
       .write.parquet(folder))
    return df.sparkSession.read.parquet(folder)


def range_offsets(ranges: DataFrame, group: list[str], totals: dict[str, Column]) -> DataFrame:
    """Per group and range: the ``totals`` over the group's earlier ranges, and ``_first``, where the group begins in the range."""
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(*group, "_range").agg(F.min("_at").alias("_first"), *(total.alias(name) for name, total in totals.items()))
    return sums.withColumns({name: F.coalesce(F.sum(name).over(earlier), F.lit(0)) for name in totals})


def number_in_order(df: DataFrame, order: list[Column | str], group: list[str] | None = None,
                    column: str = "number") -> DataFrame:
    """Number each group's rows 1..n in ``order``; without ``group``, all rows.

    A window would put a whole group into one task. Here only the ranges' row
    counts meet, and a row adds its place in its range to what lies before it.
    Rows that ``order`` doesn't tell apart are numbered in any order.
    """
    group = group or []
    rows = in_ranges(df, [*group, *order])
    offsets = range_offsets(rows, group, {"_before": F.count(F.lit(1))})
    offsets = bounded_broadcast(offsets.select(*(F.col(c).alias(f"_of_{c}") for c in group), F.col("_range").alias("_of_range"),
                                               (F.col("_before") - F.col("_first") + 1).alias("_offset")))
    same = F.col("_range") == F.col("_of_range")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return rows.join(offsets, same).select(*df.columns, (F.col("_offset") + F.col("_at")).alias(column))
