"""The heaviest values of a column from a summary of bounded size (Misra-Gries).

Each task keeps at most ``counters`` values.  When there are more, the weight of
the first one that has no place is taken off all, and values without weight are
dropped.  Every such step takes that much off ``counters`` + 1 values at once, so
no value can lose more than its part of the total: total / (``counters`` + 1).
Summaries are merged in the same way, which may lose as much again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGING_TASKS = 64


def _shrink(totals: pd.Series, counters: int) -> pd.Series:
    if len(totals) <= counters:
        return totals
    totals = totals - totals.nlargest(counters + 1).iloc[-1]
    return totals[totals > 0]


def heaviest(rows: DataFrame, item: str, weight: str, k: int, counters: int = 6000) -> DataFrame:
    """Up to ``k`` values of ``item`` with the largest sums of ``weight``, as ``item`` and ``weight``.

    Sums are too low by at most 3 / (``counters`` + 1) of the total of all
    weights, and exact while no task sees more than ``counters`` values.  Rows
    without a value or a positive weight don't count.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = pd.Series(dtype="float64")
        for batch in batches:
            sums = batch.groupby(item)[weight].sum().astype("float64")
            totals = _shrink(totals.add(sums, fill_value=0.0), counters)
        if len(totals):
            yield pd.DataFrame({item: totals.index, weight: totals.to_numpy()})

    kind = rows.schema[item].dataType.simpleString()
    summary = rows.select(item, F.col(weight).cast("double").alias(weight)).where(
        F.col(item).isNotNull() & (F.col(weight) > 0))
    for tasks in (None, MERGING_TASKS, 1):
        summary = summary.repartition(tasks) if tasks else summary
        summary = summary.mapInPandas(summarise, f"`{item}` {kind}, `{weight}` double")
    return summary.orderBy(F.desc(weight), F.asc(item)).limit(k)
