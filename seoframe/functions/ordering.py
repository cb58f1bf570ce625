"""Distributed dense numbering of rows in a global order.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  Instead, rows are range-partitioned on the ordering keys, sorted within
each partition and saved; ``monotonically_increasing_id`` then counts rows
inside a partition, and per-partition totals (one small row per partition, so
bounded by the partition count) give each partition's offset.

The sorted rows are saved because each use of a range partitioning samples its
own borders: totals taken from one and rows from another would not fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seoframe.session import checkpoint_dir

_LOCAL_BITS = 33


def ordered_rows(df: DataFrame, order_cols: list, num_partitions: int | None = None) -> DataFrame:
    """Saves the rows in the order of ``order_cols`` with ``_pid`` (partition) and ``_pos`` (place in it, from 0)."""
    checkpoint_dir(df.sparkSession)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pos", F.monotonically_increasing_id()).checkpoint())
    return placed.withColumn("_pid", F.shiftright("_pos", _LOCAL_BITS)).withColumn(
        "_pos", F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))


def partition_offsets(placed: DataFrame, **totals: Column) -> DataFrame:
    """For each partition of ``ordered_rows``, the sums of ``totals`` over all partitions before it."""
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    sums = placed.groupBy("_pid").agg(*[F.sum(c).alias(name) for name, c in totals.items()])
    return sums.select("_pid", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in totals])


def global_row_number(df: DataFrame, order_cols: list, name: str = "row_no",
                      num_partitions: int | None = None) -> DataFrame:
    """Adds a 1-based row number in the order of ``order_cols`` (which must be a total order)."""
    placed = ordered_rows(df, order_cols, num_partitions)
    offsets = partition_offsets(placed, _off=F.lit(1))
    return (placed.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("long"))
            .drop("_pos", "_pid", "_off"))
