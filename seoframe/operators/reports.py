"""Reports that join the site's data sources: crawl, master, traffic and search.

Pages from different sources are matched on the normalised URL.  Every
join here is an equi-join on a key that grows with the data, left to
Catalyst and AQE; rankings over all rows use the distributed row numbering.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.dates import utc_date
from ..functions.ordering import global_row_number
from ..functions.urls import last_segment, leading_id, url_lang, url_norm, url_path, url_type


def _norm(c, settings: Settings = DEFAULT):
    return url_norm(c, settings, prefix_relative=False)


def _period(c, start, end):
    return F.col(c).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def landing_page_report(sessions_full: DataFrame, by_page: DataFrame, start: str, end: str) -> DataFrame:
    s = (sessions_full.filter((F.col("segment") == "Ecommerce") & F.col("landing_page").isNotNull()
                              & utc_date("session_start").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
         .groupBy(_norm("landing_page").alias("url_norm"))
         .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("engaged").alias("engaged_sessions"),
              F.sum("revenue").alias("revenue")))
    q = by_page.groupBy(_norm("page_url").alias("url_norm")).agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
    j = s.join(q, "url_norm", "full")
    z = lambda c, t="bigint": F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
    return j.select("url_norm", z("sessions"), z("engaged_sessions"), z("revenue", "decimal(18,2)"),
                    z("clicks"), z("impressions"))


def issue_priority_by_traffic(master: DataFrame, facts: DataFrame, start: str = "2026-06-01",
                              end: str = "2026-06-28") -> DataFrame:
    q = (facts.filter((F.col("search_type") == "web") & _period("day", start, end))
         .groupBy(_norm("page_url").alias("_n"))
         .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")))
    m = master.select("url", "url_type", "issue", _norm("url").alias("_n"))
    j = m.join(q, "_n", "left").select(
        "url", "url_type", "issue",
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"))
    ranked = global_row_number(j, [F.desc("impressions"), F.desc("clicks"), F.asc("url")], "rank")
    return ranked.select("url", "url_type", "issue", "impressions", "clicks", F.col("rank").cast("int"))


def crawl_traffic_gaps(latest: DataFrame, events: DataFrame, facts: DataFrame) -> DataFrame:
    crawled = latest.filter(F.col("http_status") == 200).select(
        _norm("page_url").alias("url_norm"), F.lit(1).alias("src"))
    visited = events.filter(F.col("page_url").isNotNull()).select(
        _norm("page_url").alias("url_norm"), F.lit(2).alias("src"))
    searched = facts.filter(F.col("impressions") > 0).select(_norm("page_url").alias("url_norm"), F.lit(3).alias("src"))
    allsrc = crawled.unionByName(visited).unionByName(searched)
    flags = allsrc.groupBy("url_norm").agg(
        F.bool_or(F.col("src") == 1).alias("in_crawl"), F.bool_or(F.col("src") == 2).alias("has_visits"),
        F.bool_or(F.col("src") == 3).alias("has_impressions"))
    gap = (F.when((F.col("has_visits") | F.col("has_impressions")) & ~F.col("in_crawl"), F.lit("orphan"))
           .when(F.col("in_crawl") & ~F.col("has_visits") & ~F.col("has_impressions"), F.lit("dead")))
    return flags.select("url_norm", "in_crawl", "has_visits", "has_impressions", gap.alias("gap"))


def metadata_change_impact(validated: DataFrame, facts: DataFrame, publish_date: str = "2026-04-01",
                           days: int = 28) -> DataFrame:
    p = dt.date.fromisoformat(publish_date)
    before = ((p - dt.timedelta(days=days)).isoformat(), (p - dt.timedelta(days=1)).isoformat())
    after = (p.isoformat(), (p + dt.timedelta(days=days - 1)).isoformat())
    f = facts.filter((F.col("search_type") == "web") & (_period("day", *before) | _period("day", *after)))
    agg = f.groupBy(_norm("page_url").alias("_n")).agg(
        F.sum(F.when(_period("day", *before), F.col("clicks"))).alias("cb"),
        F.sum(F.when(_period("day", *before), F.col("impressions"))).alias("ib"),
        F.sum(F.when(_period("day", *after), F.col("clicks"))).alias("ca"),
        F.sum(F.when(_period("day", *after), F.col("impressions"))).alias("ia"))
    v = validated.filter(F.col("validation_ok")).select("url", "title_action", "meta_action", _norm("url").alias("_n"))
    j = v.join(agg, "_n", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    ctr = lambda c, i: F.try_divide(z(c).cast("double"), F.nullif(z(i), F.lit(0)))
    return j.select("url", "title_action", "meta_action",
                    z("cb").alias("clicks_before"), z("ib").alias("impressions_before"), ctr("cb", "ib").alias("ctr_before"),
                    z("ca").alias("clicks_after"), z("ia").alias("impressions_after"), ctr("ca", "ia").alias("ctr_after"))


def product_categories(closure: DataFrame) -> DataFrame:
    """The category that product pages below a path segment belong to: (lang, segment, category).

    That is the menu category whose last path segment is the same without its
    id; of several the one with the lowest id.
    """
    last = last_segment(url_path("url_norm"))
    nodes = closure.filter(F.col("distance") == 0).select(
        "lang", "url_norm", F.regexp_replace(last, "^[0-9]+-", "").alias("segment"), leading_id(url_path("url_norm")).alias("id"))
    return nodes.groupBy("lang", "segment").agg(F.min_by("url_norm", F.struct("id", "url_norm")).alias("category"))


def parent_segment(url):
    """Second-to-last segment of a page's path."""
    return F.try_element_at(F.split(url_path(url), "/"), F.lit(-2))


def category_rollup(ecom_events: DataFrame, closure: DataFrame, lookup: DataFrame,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Product views, purchases and revenue of each category's whole subtree."""
    path = url_path("page_url")
    per_page = (ecom_events.filter(F.col("page_url").isNotNull())
                .groupBy("page_url").agg(
                    F.count_if(F.col("event_name") == "view_item").alias("item_views"),
                    F.count_if(F.col("event_name") == "purchase").alias("purchases"),
                    F.sum(F.when(F.col("event_name") == "purchase", F.coalesce("revenue", F.lit(0)))).alias("revenue"))
                .filter(url_type(path) == "product")
                .select("*", url_lang(path, settings).alias("lang"), parent_segment("page_url").alias("segment")))
    nodes = closure.filter(F.col("distance") == 0).select("lang", "url_norm", "depth")
    page_cat = (per_page.join(product_categories(closure), ["lang", "segment"])
                .groupBy("lang", F.col("category").alias("cat")).agg(
                    F.sum("item_views").alias("item_views"), F.sum("purchases").alias("purchases"),
                    F.sum("revenue").alias("revenue")))
    up = (closure.select("lang", F.col("url_norm").alias("cat"), "ancestor_url_norm")
          .join(page_cat, ["lang", "cat"])
          .groupBy("lang", F.col("ancestor_url_norm").alias("url_norm"))
          .agg(F.sum("item_views").alias("item_views"), F.sum("purchases").alias("purchases"),
               F.sum("revenue").alias("revenue")))
    labels = lookup.select("lang", "url_norm", "label")
    out = nodes.join(up, ["lang", "url_norm"], "left").join(labels, ["lang", "url_norm"], "left")
    return out.select("lang", "url_norm", "label", F.col("depth").cast("int"),
                      F.coalesce("item_views", F.lit(0)).cast("bigint").alias("item_views"),
                      F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
                      F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def site_health(pages: DataFrame, issues: DataFrame, entities: DataFrame, gaps: DataFrame,
                head: DataFrame, images: DataFrame) -> DataFrame:
    iss = issues.groupBy("page_url").agg(
        F.lit(True).alias("_any"), F.bool_or(F.col("issue") == "missing_title").alias("_mt"),
        F.bool_or(F.col("issue") == "missing_meta").alias("_mm"))
    prod = entities.filter(F.col("type") == "Product").select("page_url").distinct().withColumn("_prod", F.lit(True))
    crumb = gaps.filter(F.col("feature") == "breadcrumb").select("page_url").distinct().withColumn("_gap", F.lit(True))
    ph = (images.filter(F.array_contains("flags", "placeholder")).groupBy("page_url")
          .agg(F.count(F.lit(1)).alias("_ph")))
    j = (pages.select("page_url", "page_type")
         .join(iss, "page_url", "left").join(prod, "page_url", "left").join(crumb, "page_url", "left")
         .join(head.select("page_url", "n_blocking"), "page_url", "left").join(ph, "page_url", "left"))
    f = lambda c: F.coalesce(F.col(c), F.lit(False))
    return j.groupBy("page_type").agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_if(f("_any")).alias("n_with_issue"),
        F.count_if(f("_mt")).alias("n_missing_title"), F.count_if(f("_mm")).alias("n_missing_meta"),
        F.count_if(f("_prod")).alias("n_with_product_markup"), F.count_if(f("_gap")).alias("n_breadcrumb_gap"),
        F.avg("n_blocking").alias("avg_blocking"),
        F.coalesce(F.sum("_ph"), F.lit(0)).cast("bigint").alias("n_placeholder_images"))


def prioritise_findings(findings: DataFrame, rules: DataFrame) -> DataFrame:
    """Pages per rule, joined to the impact/effort table and ranked (priority, then reach)."""
    per_rule = findings.groupBy("rule").agg(F.count_distinct("page_url").alias("pages"))
    j = per_rule.join(rules, "rule", "left")
    from pyspark.sql import Window

    # one row per rule: a small, bounded ranking
    w = Window.orderBy(F.asc_nulls_last("priority"), F.desc("pages"), F.asc("rule"))
    return j.select("rule", "priority", "effort", "pages", F.rank().over(w).alias("rank"))
