"""As-of lookups: for each row, the latest earlier value of the same key.

A window over a key alone would sort all rows of a very active user in one
task.  Rows are therefore ordered within chunks of time; only one row per chunk
takes part in the pass that hands values on from chunk to chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_so_far(rows: DataFrame, key: str, order: list[str], value: str, chunk: Column, name: str) -> DataFrame:
    """Adds ``name``: the last non-null ``value`` of the same key up to and including each row.

    ``order`` lists the columns to sort by, first to last; ``chunk`` must not
    fall as they rise.
    """
    rows = rows.withColumn("_chunk", chunk)
    within = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    chunks = rows.where(F.col(value).isNotNull()).groupBy(key, "_chunk").agg(
        F.max_by(value, F.struct(*order)).alias("_last"))
    spans = rows.select(key, "_chunk").distinct().join(chunks, [key, "_chunk"], "left")
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = spans.select(key, "_chunk", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    return (rows.withColumn(name, F.last(value, ignorenulls=True).over(within))
            .join(handed_on, [key, "_chunk"])
            .withColumn(name, F.coalesce(name, "_carried")).drop("_chunk", "_carried"))
