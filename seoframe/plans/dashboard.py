"""The whole reporting job: every figure of the dashboard's regular pages in one table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import search as S, traffic as T
from ..session import checkpoint_dir
from ..sources.tables import read_snapshot, read_table, write_snapshot
from .analytics import event_base, search_facts

BASELINES = {"page_url": ("urls", "2026-04"), "query": ("queries", "2026-03")}
_FIGURES = ("clicks", "impressions", "ctr", "position")


def _as_rows(figures: DataFrame, page: str, is_current: bool, item: str | None = None) -> DataFrame:
    """One row per figure: a table's columns become metrics."""
    names = [c for c in figures.columns if c not in (item, "step_no")]
    metrics = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
    return figures.select(F.lit(page).alias("page"), (F.col(item) if item else F.lit("")).alias("item"),
                          F.inline(metrics), F.lit(is_current).alias("is_current"))


def _traffic_figures(events: DataFrame, sessions: DataFrame, start: str, end: str, is_current: bool) -> DataFrame:
    sold = events.where("segment = 'Ecommerce'")
    totals = T.ecommerce_totals(sold, start, end)
    parts = [("overview", T.audience_kpis(sessions, start, end), None),
             ("overview", T.engagement_kpis(sessions, start, end).drop("sessions"), None),
             ("overview", totals, None), ("funnel", T.conversion_ratios(totals), None),
             ("funnel", T.event_funnel(sold, start, end), "event_name")]
    rows = [_as_rows(figures, page, is_current, item) for page, figures, item in parts]
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


def dashboard(spark: SparkSession, root: str, as_of: str = "2026-06-30", days: int = 28) -> DataFrame:
    """Each figure now and in its reference period: the days before, or a fixed month for tracked pages and queries."""
    events = event_base(spark, root)
    sessions = T.sessions_from_events(events)
    last = dt.date.fromisoformat(as_of)
    day = lambda back: (last - dt.timedelta(days=back)).isoformat()
    rows = _traffic_figures(events, sessions, day(days - 1), as_of, True).unionByName(
        _traffic_figures(events, sessions, day(2 * days - 1), day(days), False))
    value = lambda now: F.max(F.when(F.col("is_current") == now, F.col("value")))
    out = rows.groupBy("page", "item", "metric").agg(value(True).alias("current"), value(False).alias("reference"))

    facts, watched = search_facts(spark, root), read_table(spark, root, "watchlist")
    for kind, (page, month) in BASELINES.items():
        compared = S.baseline_comparison(facts, watched.where(F.col("kind") == kind), month, excluded=(), as_of=as_of, days=days)
        pairs = F.array(*[F.struct(F.lit(f).alias("metric"), F.col(f"{f}_cur").cast("double").alias("current"),
                                   F.col(f"{f}_base").cast("double").alias("reference")) for f in _FIGURES])
        out = out.unionByName(compared.select(F.lit(page).alias("page"), F.col("key_value").alias("item"), F.inline(pairs)))
    return out.withColumn("change", F.col("current") - F.col("reference"))


def dashboard_refresh(spark: SparkSession, root: str, as_of: str = "2026-06-30", folder: str | None = None) -> DataFrame:
    """Writes the dashboard table as a new snapshot under ``folder`` and returns it."""
    folder = folder or f"{checkpoint_dir(spark)}/dashboard"
    write_snapshot(dashboard(spark, root, as_of).coalesce(1), folder)  # a few hundred figures
    return read_snapshot(spark, folder)
