"""Cross-source report jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.urls import page_type, url_path
from ..operators import journeys as J, markup as K, repairs_by_page as P, reports as R, search as S, traffic as T, vitals as V
from ..session import checkpoint_dir
from ..sources.tables import read_snapshot, read_table, write_snapshot
from . import analytics as A, audits as U, metadata as M
from .analytics import _FACTS_CTE, _SESSIONS_SQL, _norm_sql, url_path_sql


def landing_page_report(spark: SparkSession, root: str, start: str = "2026-06-01", end: str = "2026-06-28") -> DataFrame:
    by_page = S.search_by(A.search_facts(spark, root), "page_url", start, end)
    return R.landing_page_report(A.sessions_full(spark, root), by_page, start, end)


def issue_priority_by_traffic(spark: SparkSession, root: str) -> DataFrame:
    return R.issue_priority_by_traffic(M.master_table(spark, root), A.search_facts(spark, root))


def crawl_traffic_gaps(spark: SparkSession, root: str) -> DataFrame:
    return R.crawl_traffic_gaps(U.crawl_pages_current(spark, root), read_table(spark, root, "web_events"),
                                A.search_facts(spark, root))


def metadata_change_impact(spark: SparkSession, root: str, publish_date: str = "2026-04-01") -> DataFrame:
    return R.metadata_change_impact(M.validated(spark, root), A.search_facts(spark, root), publish_date)


def category_rollup_report(spark: SparkSession, root: str) -> DataFrame:
    return R.category_rollup(A.ecommerce_events(spark, root), M.category_tree_closure(spark, root),
                             M.category_lookup(spark, root))


def site_health_scorecard(spark: SparkSession, root: str) -> DataFrame:
    pages = U.current_pages(spark, root)
    ents = K.extract_entities(pages)
    return R.site_health(pages, K.detect_issues(pages), ents,
                         K.rich_result_gaps(pages, ents, read_table(spark, root, "product_reviews")),
                         K.head_resources(pages), K.image_audit(pages))


def audit_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every audit finding as (rule, page_url), from pages, markup, speed and assets."""
    pages = U.current_pages(spark, root)
    ents = K.extract_entities(pages)
    issues = K.detect_issues(pages).select(F.col("issue").alias("rule"), "page_url")
    gaps = K.rich_result_gaps(pages, ents, read_table(spark, root, "product_reviews")).select(
        F.col("feature").alias("rule"), "page_url")
    head = K.head_resources(pages)
    head_rules = head.select("page_url", F.explode(F.array_compact(F.concat(
        F.array(F.when(F.col("n_js_blocking") > 0, F.lit("blocking_js")), F.when(F.col("n_css") > 0, F.lit("blocking_css")),
                F.when(F.col("n_blocking_fonts") > 0, F.lit("font_swap"))),
        F.col("legacy").cast("array<string>")))).alias("rule"))
    images = K.image_audit(pages).select("page_url", F.explode("flags").alias("rule"))
    dups = K.duplicate_entities(ents).filter(~F.col("keep")).select(
        F.lit("duplicate_product").alias("rule"), "page_url")
    assets = V.asset_weight(read_table(spark, root, "page_assets"))
    asset_rules = assets.select("page_url", F.explode(F.array_compact(F.array(
        F.when(F.col("total_bytes") > 2_000_000, F.lit("heavy_page")),
        F.when(F.col("uncached_bytes") > 0, F.lit("uncached_assets"))))).alias("rule"))
    slow = V.slow_pages(read_table(spark, root, "vitals")).select(
        F.concat(F.lit("slow_"), F.lower("metric")).alias("rule"), "page_url")
    values = K.schema_value_fixes(ents).select(F.col("kind").alias("rule"), "page_url")
    parts = [issues, gaps, head_rules.select("rule", "page_url"), images.select("rule", "page_url"),
             dups, asset_rules.select("rule", "page_url"), slow, values]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prioritise_findings(spark: SparkSession, root: str, rules: DataFrame | None = None) -> DataFrame:
    if rules is None:
        rules = read_table(spark, root, "finding_rules")
    return R.prioritise_findings(audit_findings(spark, root), rules)


def speed_bounce_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether slow landing pages lose visitors."""
    sessions = A.sessions_full(spark, root)
    return J.bounces_by_speed(sessions, T.bot_sessions(sessions), read_table(spark, root, "vitals"))


def redirect_map(spark: SparkSession, root: str) -> DataFrame:
    """Vanished pages that people still reach, and where each should redirect to."""
    return P.redirects(read_table(spark, root, "crawl_pages"), A.event_base(spark, root), A.search_facts(spark, root),
                       M.category_tree_closure(spark, root))


def duplicate_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Titles and descriptions that several pages would share after publishing the proposals."""
    return P.shared_texts(M.category_paged_master(spark, root), U.current_pages(spark, root))


def structured_data_rollout(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Markup blocks to add to product and category pages.

    Saves them under ``folder``, and beside them the gaps that no block closes.
    """
    folder = folder or f"{checkpoint_dir(spark)}/structured-data"
    gaps = U.rich_result_gaps(spark, root).where(page_type(url_path("page_url")).isin("product", "category"))
    blocks = P.markup_blocks(gaps, U.product_jsonld(spark, root), U.breadcrumb_jsonld(spark, root),
                             M.category_tree_closure(spark, root))
    write_snapshot(blocks, f"{folder}/blocks")
    saved = read_snapshot(spark, f"{folder}/blocks")
    closed = saved.select("page_url", F.explode("closes").alias("feature"))
    write_snapshot(gaps.join(closed, ["page_url", "feature"], "left_anti"), f"{folder}/open_gaps")
    return saved


# ---- reference SQL (DuckDB, tables registered as views under their names) ----

LANDING_PAGE_REPORT_SQL = _SESSIONS_SQL + _FACTS_CTE + f"""
, rev AS (
  SELECT user_id, sid, sum(coalesce(revenue, 0)) FILTER (WHERE event_name = 'purchase') AS revenue
  FROM g GROUP BY user_id, sid
), ls AS (
  SELECT {_norm_sql('landing_page')} AS url_norm, count(*) AS sessions,
         count(*) FILTER (WHERE engaged) AS engaged_sessions, sum(coalesce(rev.revenue, 0)) AS revenue
  FROM sessions s LEFT JOIN rev USING (user_id, sid)
  WHERE segment = 'Ecommerce' AND landing_page IS NOT NULL
    AND start_day BETWEEN DATE '2026-06-01' AND DATE '2026-06-28'
  GROUP BY 1
), q AS (
  SELECT {_norm_sql('page_url')} AS url_norm, sum(clicks) AS clicks, sum(impressions) AS impressions
  FROM w WHERE day BETWEEN DATE '2026-06-01' AND DATE '2026-06-28' GROUP BY 1
)
SELECT url_norm, coalesce(sessions, 0)::BIGINT AS sessions, coalesce(engaged_sessions, 0)::BIGINT AS engaged_sessions,
       coalesce(revenue, 0)::DECIMAL(18,2) AS revenue, coalesce(clicks, 0)::BIGINT AS clicks,
       coalesce(impressions, 0)::BIGINT AS impressions
FROM ls FULL JOIN q USING (url_norm)
"""

CLICK_CHANGE_DRIVERS_SQL = "WITH x AS (SELECT 1)" + _FACTS_CTE + f"""
, r AS (
  SELECT {_norm_sql('page_url')} AS url_norm, clicks, impressions, day >= DATE '2026-05-31' AS now,
         CASE WHEN position < 20 THEN floor(position)::INT ELSE 20 END AS bucket
  FROM w WHERE day BETWEEN DATE '2026-05-03' AND DATE '2026-06-27'
), b AS (SELECT bucket, coalesce(sum(clicks) / NULLIF(sum(impressions), 0), 0) AS rate FROM r GROUP BY bucket),
p AS (
  SELECT url_norm,
         coalesce(sum(clicks) FILTER (WHERE NOT now), 0) AS c0, coalesce(sum(clicks) FILTER (WHERE now), 0) AS c1,
         coalesce(sum(impressions) FILTER (WHERE NOT now), 0) AS i0, coalesce(sum(impressions) FILTER (WHERE now), 0) AS i1,
         coalesce(sum(impressions * rate) FILTER (WHERE NOT now), 0) AS e0,
         coalesce(sum(impressions * rate) FILTER (WHERE now), 0) AS e1
  FROM r JOIN b USING (bucket) GROUP BY url_norm
), d AS (SELECT *, CASE WHEN i0 = 0 THEN e1 ELSE (i1 - i0) * e0 / i0 END AS demand FROM p)
SELECT url_norm, c0::BIGINT AS clicks_prev, c1::BIGINT AS clicks_cur, round(demand, 4) AS demand,
       round(e1 - e0 - demand, 4) AS ranking, round((c1 - e1) - (c0 - e0), 4) AS snippet
FROM d
"""

SPEED_BOUNCE_SQL = _SESSIONS_SQL + f"""
, lcp AS (
  SELECT device, {_norm_sql('page_url')} AS url_norm, quantile_disc(value, 0.75) AS p75
  FROM vitals WHERE source = 'field' AND metric = 'LCP' AND value IS NOT NULL GROUP BY ALL
), v AS (
  SELECT s.*, {_norm_sql('landing_page')} AS url_norm, {url_path_sql('landing_page')} AS _path FROM sessions s
  WHERE segment = 'Ecommerce' AND device IN ('desktop', 'mobile') AND landing_page IS NOT NULL
    AND NOT coalesce(source = '(direct)' AND device = 'desktop' AND browser = 'Chrome' AND duration_s < 1 AND all_first_visit, false)
), t AS (SELECT *, string_split(_path, '/')[-1] AS _seg FROM v)
SELECT device, CASE WHEN regexp_matches(_path, '^(/(es|ca))?$') THEN 'home' WHEN contains(_path, '/geo/') THEN 'geo'
                    WHEN ends_with(_path, '.html') AND regexp_matches(_seg, '^[0-9]+-') THEN 'product'
                    WHEN regexp_matches(_seg, '^[0-9]+-') THEN 'category' ELSE 'cms' END AS page_type,
       CASE WHEN p75 IS NULL THEN 'unmeasured' WHEN p75 <= 2500 THEN 'good' WHEN p75 > 4000 THEN 'poor'
            ELSE 'needs_improvement' END AS speed,
       count(*)::BIGINT AS sessions, avg((NOT engaged)::INT) AS bounce_rate, avg(duration_s) AS avg_duration_s,
       avg(has_purchase::INT) AS purchase_rate
FROM t LEFT JOIN lcp USING (device, url_norm) GROUP BY ALL
"""
