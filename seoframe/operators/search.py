"""Web-search performance: the current fact table and the reports built on it.

The fact table keeps one row per (day, page, query, country, device, search
type), the latest export winning; later exports are merged in as upserts of
the days they touch.  Reports aggregate with partial aggregation; ranks
within a few large groups are computed from a per-value histogram instead of
a window over every page of the group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.dates import between_days
from ..functions.urls import is_blog, url_norm, url_path, url_type
from ..sources.versioned import VersionedTable
from .heavy_hitters import heaviest

KEY = ("day", "page_url", "query", "country", "device", "search_type")
FACT_COLUMNS = KEY + ("clicks", "impressions", "position", "ctr", "exported_at")


def upsert_search_stats(exports: DataFrame) -> DataFrame:
    """One current row per key: latest export, then most impressions, most clicks, lowest position."""
    order = F.struct("exported_at", "impressions", "clicks", (-F.col("position")).alias("neg_pos"))
    winner = F.max_by(F.struct("clicks", "impressions", "position", "exported_at"), order)
    return (exports.groupBy(*KEY).agg(winner.alias("w"))
            .select(*KEY, "w.clicks", "w.impressions", "w.position",
                    F.try_divide(F.col("w.clicks").cast("double"), F.nullif(F.col("w.impressions"), F.lit(0))).alias("ctr"),
                    "w.exported_at")
            .select(*FACT_COLUMNS))


def merge_search_facts(table: VersionedTable, new_exports: DataFrame) -> None:
    """Merges an export into the saved fact table, which is split by day; only days of the export are rewritten."""
    cols = list(KEY) + ["clicks", "impressions", "position", "exported_at"]
    new = new_exports.select(*cols)
    days = [row.day for row in new.select("day").distinct().collect()]  # one per calendar day
    stored = table.read(days)
    facts = upsert_search_stats(new if stored is None else new.unionByName(stored.select(*cols)))
    table.replace(facts, days)


def web_rows(facts: DataFrame, settings: Settings = DEFAULT, drop_blog: bool = True) -> DataFrame:
    f = facts.filter(F.col("search_type") == "web")
    return f.filter(~is_blog("page_url", settings)) if drop_blog else f


def _metrics(clicks="clicks", impressions="impressions"):
    return [
        F.sum(clicks).cast("bigint").alias("clicks"),
        F.sum(impressions).cast("bigint").alias("impressions"),
        F.sum(F.col("position") * F.col(impressions)).alias("_pos_w"),
    ]


def _ratios(df: DataFrame, keys: list[str]) -> DataFrame:
    imp = F.nullif(F.col("impressions"), F.lit(0))
    return df.select(*keys, "clicks", "impressions",
                     F.try_divide(F.col("clicks").cast("double"), imp).alias("ctr"),
                     F.try_divide(F.col("_pos_w"), imp.cast("double")).alias("position"))


def search_by(facts: DataFrame, by: str, start: str, end: str, settings: Settings = DEFAULT) -> DataFrame:
    """Clicks, impressions, CTR and impression-weighted position per page or query, best first."""
    rows = web_rows(facts, settings).filter(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    out = _ratios(rows.groupBy(by).agg(*_metrics()), [by])
    return out.orderBy(F.asc_nulls_last("position"), F.asc_nulls_last(by))


def period_comparison(facts: DataFrame, as_of: str = "2026-06-30", lag: int = 3, days: int = 28,
                      settings: Settings = DEFAULT) -> DataFrame:
    end = dt.date.fromisoformat(as_of) - dt.timedelta(days=lag)
    cur = (end - dt.timedelta(days=days - 1), end)
    prev = (cur[0] - dt.timedelta(days=days), cur[0] - dt.timedelta(days=1))
    rows = web_rows(facts.filter(F.col("day").between(F.lit(prev[0]), F.lit(cur[1]))), settings)

    def period(p):
        return F.col("day").between(F.lit(p[0].isoformat()).cast("date"), F.lit(p[1].isoformat()).cast("date"))

    def sums(p, tag):
        w = F.when(period(p), F.lit(1))
        return [
            F.sum(F.when(period(p), F.col("clicks"))).cast("double").alias(f"clicks_{tag}"),
            F.sum(F.when(period(p), F.col("impressions"))).cast("double").alias(f"impressions_{tag}"),
            F.sum(F.when(period(p), F.col("position") * F.col("impressions"))).alias(f"posw_{tag}"),
            F.count(w).alias(f"n_{tag}"),
        ]

    agg = rows.agg(*sums(cur, "c"), *sums(prev, "p"))

    def metric(name, tag):
        if name in ("clicks", "impressions"):
            return F.col(f"{name}_{tag}")
        if name == "ctr":
            return F.try_divide(F.col(f"clicks_{tag}"), F.nullif(F.col(f"impressions_{tag}"), F.lit(0.0)))
        return F.try_divide(F.col(f"posw_{tag}"), F.nullif(F.col(f"impressions_{tag}"), F.lit(0.0)))

    rows_out = []
    for name in ("clicks", "impressions", "ctr", "position"):
        c, p = metric(name, "c"), metric(name, "p")
        rows_out.append(F.struct(F.lit(name).alias("metric"), c.alias("current"), p.alias("previous"),
                                 (c - p).alias("change"),
                                 F.try_divide(c - p, F.nullif(p, F.lit(0.0))).alias("change_pct")))
    return agg.select(F.explode(F.array(*rows_out)).alias("r")).select("r.*")


def baseline_comparison(facts: DataFrame, watchlist: DataFrame, baseline_month: str = "2026-03",
                        excluded: tuple[tuple[str, str], ...] = (("2026-04-01", "2026-04-30"),),
                        as_of: str = "2026-06-30", lag: int = 3, days: int = 28,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Tracked pages or queries: the last reported days against a fixed baseline month."""
    b0 = dt.date.fromisoformat(baseline_month + "-01")
    b1 = (b0.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    for s, e in excluded:
        if dt.date.fromisoformat(s) <= b1 and dt.date.fromisoformat(e) >= b0:
            raise ValueError(f"baseline {baseline_month} overlaps the excluded period {s}..{e}")
    end = dt.date.fromisoformat(as_of) - dt.timedelta(days=lag)
    c0 = end - dt.timedelta(days=days - 1)
    rows = web_rows(facts, settings)
    in_cur = F.col("day").between(F.lit(c0.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date"))
    in_base = F.col("day").between(F.lit(b0.isoformat()).cast("date"), F.lit(b1.isoformat()).cast("date"))
    rows = rows.filter(in_cur | in_base).withColumns({"_cur": in_cur, "_base": in_base})
    keyed = rows.select("_cur", "_base", "clicks", "impressions", "position", F.explode(F.array(
        F.struct(F.lit("page_url").alias("kind"), F.col("page_url").alias("key_value")),
        F.struct(F.lit("query").alias("kind"), F.col("query").alias("key_value")),
    )).alias("k")).select("k.*", "_cur", "_base", "clicks", "impressions", "position")

    def part(flag, tag):
        return [
            F.sum(F.when(F.col(flag), F.col("clicks"))).alias(f"c_{tag}"),
            F.sum(F.when(F.col(flag), F.col("impressions"))).alias(f"i_{tag}"),
            F.sum(F.when(F.col(flag), F.col("position") * F.col("impressions"))).alias(f"p_{tag}"),
        ]

    agg = keyed.groupBy("kind", "key_value").agg(*part("_cur", "cur"), *part("_base", "base"))
    out = watchlist.select("kind", "key_value").distinct().join(agg, ["kind", "key_value"], "left")
    cols = ["kind", "key_value"]
    for tag in ("cur", "base"):
        c = F.coalesce(F.col(f"c_{tag}"), F.lit(0)).cast("bigint")
        i = F.coalesce(F.col(f"i_{tag}"), F.lit(0)).cast("bigint")
        cols += [c.alias(f"clicks_{tag}"), i.alias(f"impressions_{tag}"),
                 F.try_divide(c.cast("double"), F.nullif(i, F.lit(0))).alias(f"ctr_{tag}"),
                 F.try_divide(F.col(f"p_{tag}"), F.nullif(i, F.lit(0)).cast("double")).alias(f"position_{tag}")]
    return out.select(*cols)


def default_watchlist(facts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every page and query present in the web-search facts."""
    rows = web_rows(facts, settings)
    pages = rows.select(F.lit("page_url").alias("kind"), F.col("page_url").alias("key_value"))
    queries = rows.filter(F.col("query").isNotNull()).select(F.lit("query").alias("kind"), F.col("query").alias("key_value"))
    return pages.unionByName(queries).distinct()


def dense_rank_desc(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``rank()`` of ``value`` descending within ``group`` without a window over all rows.

    The window runs over distinct (group, value) pairs with their counts, so
    a group holding most rows still costs one row per distinct value.
    """
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(group, value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, [group, value], "left")


def search_opportunities(by_page: DataFrame) -> DataFrame:
    pages = by_page.withColumn("url_type", url_type(url_path("page_url")))
    total = by_page.agg(F.sum("clicks")).scalar()
    flag = (
        F.when((F.col("impressions") >= 100) & (F.col("ctr") < 0.01), F.lit("low_ctr"))
        .when(F.col("clicks") == 0, F.lit("invisible"))
        .when((F.col("ctr") >= 0.10) & (F.col("impressions") < 20), F.lit("low_reach"))
    )
    out = pages.select("page_url", "url_type", "clicks", "impressions", "ctr",
                       F.try_divide(F.col("clicks").cast("double"), F.nullif(total, F.lit(0))).alias("click_share"),
                       flag.alias("flag"))
    ranked = dense_rank_desc(out, "url_type", "clicks", "rank_in_type")
    return ranked.select("page_url", "url_type", "clicks", "impressions", "ctr", "click_share", "flag", "rank_in_type")


def _reported_periods(as_of: str, lag: int, days: int) -> tuple[tuple[str, str], tuple[str, str]]:
    """The last ``days`` days that exports cover, and as many before them."""
    end = dt.date.fromisoformat(as_of) - dt.timedelta(days=lag)
    first = end - dt.timedelta(days=days - 1)
    before = first - dt.timedelta(days=days), first - dt.timedelta(days=1)
    return (first.isoformat(), end.isoformat()), (before[0].isoformat(), before[1].isoformat())


def position_bucket():
    """Whole positions below 20; all others share one bucket."""
    return F.when(F.col("position") < 20, F.floor("position")).otherwise(F.lit(20)).cast("int")


def click_change_drivers(facts: DataFrame, as_of: str = "2026-06-30", lag: int = 3, days: int = 28,
                         settings: Settings = DEFAULT) -> DataFrame:
    """How much of each page's change in clicks comes from demand, from ranking, and from its snippet.

    Expected clicks are impressions times the usual click-through rate at their
    position.  Demand is what more or fewer impressions alone would have changed
    in them, ranking the rest of their change; what clicks changed beyond the
    expected ones is owed to the snippet.
    """
    current, previous = _reported_periods(as_of, lag, days)
    day = F.col("day")
    rows = (web_rows(facts, settings).where(between_days(day, previous[0], current[1]))
            .withColumn("now", between_days(day, *current)).withColumn("bucket", position_bucket()))
    rates = rows.groupBy("bucket").agg(
        F.coalesce(F.try_divide(F.sum("clicks").cast("double"), F.sum("impressions")), F.lit(0.0)).alias("rate"))
    page = url_norm("page_url", settings, prefix_relative=False).alias("url_norm")
    sums = [F.sum(F.when(F.col("now") == now, value)).cast("double").alias(f"{name}{int(now)}")
            for now in (False, True) for name, value in
            (("c", F.col("clicks")), ("i", F.col("impressions")), ("e", F.col("impressions") * F.col("rate")))]
    # at most 21 buckets
    pages = rows.join(F.broadcast(rates), "bucket").groupBy(page).agg(*sums).fillna(0.0)
    demand = F.when(F.col("i0") == 0, F.col("e1")).otherwise(F.try_divide((F.col("i1") - F.col("i0")) * F.col("e0"), "i0"))
    snippet = (F.col("c1") - F.col("e1")) - (F.col("c0") - F.col("e0"))
    return pages.select("url_norm", F.col("c0").cast("bigint").alias("clicks_prev"), F.col("c1").cast("bigint").alias("clicks_cur"),
                        F.round(demand, 4).alias("demand"), F.round(F.col("e1") - F.col("e0") - demand, 4).alias("ranking"),
                        F.round(snippet, 4).alias("snippet"))


def expected_ctr_model(facts: DataFrame, train: tuple[str, str] = ("2026-01-01", "2026-05-31"),
                       score: tuple[str, str] = ("2026-06-01", "2026-06-30")) -> DataFrame:
    rows = facts.filter(F.col("search_type") == "web").withColumn("bucket", position_bucket())
    between = lambda p: F.col("day").between(F.lit(p[0]).cast("date"), F.lit(p[1]).cast("date"))
    buckets = rows.filter(between(train)).groupBy("bucket").agg(
        F.try_divide(F.sum("clicks").cast("double"), F.nullif(F.sum("impressions"), F.lit(0))).alias("bucket_ctr"))
    # at most 21 buckets by construction: broadcast
    scored = rows.filter(between(score)).join(F.broadcast(buckets), "bucket", "left")
    agg = scored.groupBy("page_url").agg(
        F.sum("clicks").cast("bigint").alias("clicks"), F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum(F.col("impressions") * F.coalesce("bucket_ctr", F.lit(0.0))).alias("expected_clicks"))
    return agg.select("page_url", "clicks", "impressions", "expected_clicks",
                      F.try_divide(F.col("clicks").cast("double"), F.nullif("expected_clicks", F.lit(0.0))).alias("ratio"))


def top_queries(facts: DataFrame, k: int = 100) -> DataFrame:
    """Web queries with most clicks over the whole history, estimated without a total for each query."""
    rows = facts.filter(F.col("search_type") == "web").select("query", F.col("clicks").alias("clicks_est"))
    return heaviest(rows, "query", "clicks_est", k)
