"""Site-audit jobs over a table folder: crawled pages, structured data and page speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import markup as K, menus, vitals as V
from ..operators.page_base import live_pages, load_pages
from ..session import checkpoint_dir
from ..sources.tables import read_table, tables_version
from ..sources.versioned import VersionedTable


def crawl_pages_current(spark: SparkSession, root: str) -> DataFrame:
    """Per URL: latest fetch, when it last answered 200, and its number of fetches; saved for each state of the crawl."""
    folder = f"{checkpoint_dir(spark)}/current-pages/{tables_version(spark, root, ['crawl_pages'])}"
    saved = VersionedTable(spark, f"{folder}/pages", "bucket")
    fetches = read_table(spark, root, "crawl_pages")
    if not saved.version and not fetches.isEmpty():
        return K.merge_crawl_fetches(spark, fetches, folder)
    return K.latest_fetches(fetches) if not saved.version else K.saved_pages(saved)


def current_pages(spark: SparkSession, root: str) -> DataFrame:
    """Facts of each current page, saved once for each state of the crawl."""
    folder = f"{checkpoint_dir(spark)}/page-base/{tables_version(spark, root, ['crawl_pages'])}"
    table = VersionedTable(spark, folder, "bucket")
    fetches = read_table(spark, root, "crawl_pages")
    if not table.version:
        load_pages(table, fetches)
    saved = table.read()
    return K.current_pages(fetches) if saved is None else live_pages(saved)


def page_facts_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One row per current page with its texts, issues, markup, head resources and images."""
    types = F.array_sort(F.array_distinct(F.array_compact(F.col("entities.type"))))
    placeholders = F.filter("images", lambda image: F.array_contains(image["flags"], "placeholder"))
    return current_pages(spark, root).select(
        "page_url", "fetched_at", "page_type", "title", "meta_description", F.array_sort(K.issue_codes()).alias("issues"),
        types.alias("entity_types"), F.size("entities").alias("n_entities"), "head.n_blocking", "head.n_blocking_fonts",
        F.size("images").alias("n_images"), F.size(placeholders).alias("n_placeholders"))


def detect_issues(spark: SparkSession, root: str) -> DataFrame:
    return K.detect_issues(current_pages(spark, root))


def head_resources(spark: SparkSession, root: str) -> DataFrame:
    return K.head_resources(current_pages(spark, root))


def image_audit(spark: SparkSession, root: str) -> DataFrame:
    return K.image_audit(current_pages(spark, root))


def entities(spark: SparkSession, root: str) -> DataFrame:
    return K.extract_entities(current_pages(spark, root))


def schema_inventory(spark: SparkSession, root: str) -> DataFrame:
    return K.schema_inventory(entities(spark, root))


def schema_coverage(spark: SparkSession, root: str) -> DataFrame:
    return K.schema_coverage(entities(spark, root))


def schema_value_fixes(spark: SparkSession, root: str) -> DataFrame:
    return K.schema_value_fixes(entities(spark, root))


def duplicate_entities(spark: SparkSession, root: str) -> DataFrame:
    return K.duplicate_entities(entities(spark, root))


def rich_result_gaps(spark: SparkSession, root: str) -> DataFrame:
    return K.rich_result_gaps(current_pages(spark, root), entities(spark, root),
                              read_table(spark, root, "product_reviews"))


def product_jsonld(spark: SparkSession, root: str) -> DataFrame:
    return K.product_jsonld(read_table(spark, root, "product_feed"), read_table(spark, root, "product_reviews"))


def breadcrumb_jsonld(spark: SparkSession, root: str) -> DataFrame:
    nav = read_table(spark, root, "nav_menus")
    nodes = menus.labelled_nodes(menus.menu_nodes(nav)).filter(F.col("menu") == "category")
    labels = nodes.groupBy("lang", "url_norm").agg(F.min_by("own_label", F.col("node_ord")).alias("own_label"))
    return K.breadcrumb_jsonld(menus.category_lookup(nav), menus.category_tree_closure(nav), labels)


def field_vitals(spark: SparkSession, root: str, as_of: str = "2026-06-30") -> DataFrame:
    return V.field_vitals(read_table(spark, root, "vitals"), as_of)


def lab_vitals(spark: SparkSession, root: str) -> DataFrame:
    v = read_table(spark, root, "vitals")
    return V.lab_vitals(v, V.field_vitals(v))


def approx_vitals_p75(spark: SparkSession, root: str) -> DataFrame:
    return V.approx_vitals_p75(read_table(spark, root, "vitals"))


def asset_weight(spark: SparkSession, root: str) -> DataFrame:
    return V.asset_weight(read_table(spark, root, "page_assets"))


# ---- reference SQL (DuckDB, tables registered as views under their names) ----

ASSET_WEIGHT_SQL = """
WITH a AS (
  SELECT *, CASE WHEN cache_control IS NULL OR contains(lower(cache_control), 'no-cache')
                   OR contains(lower(cache_control), 'no-store')
                   OR coalesce(TRY_CAST(regexp_extract(lower(cache_control), 'max-age\\s*=\\s*([0-9]+)', 1) AS DECIMAL(38,0)), 0) <= 0
                 THEN bytes ELSE 0 END AS unc
  FROM page_assets
), t AS (
  SELECT page_url, device, count(*)::BIGINT AS n_assets, sum(bytes)::BIGINT AS total_bytes,
         sum(unc)::BIGINT AS uncached_bytes, coalesce(sum(saving_bytes), 0)::BIGINT AS saving_bytes,
         coalesce(sum(saving_ms), 0)::BIGINT AS saving_ms,
         list(asset_url ORDER BY bytes DESC, asset_url ASC)[1:3] AS top3
  FROM a GROUP BY page_url, device
)
SELECT t.*, coalesce(EXISTS (SELECT 1 FROM t o WHERE o.page_url = t.page_url AND o.device <> t.device
                            AND o.total_bytes = t.total_bytes), false) AS same_payload
FROM t
"""

FIELD_VITALS_SQL = """
WITH r AS (
  SELECT device, metric, value, cume_dist() OVER (PARTITION BY device, metric ORDER BY value) AS cd,
         count(*) OVER (PARTITION BY device, metric) AS n
  FROM vitals
  WHERE source = 'field' AND value IS NOT NULL
    AND CAST(measured_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-06-03' AND DATE '2026-06-30'
), p AS (
  SELECT device, metric, max(n)::BIGINT AS n, min(value) FILTER (WHERE cd >= 0.75) AS p75 FROM r GROUP BY ALL
), t(metric, good, poor) AS (VALUES ('LCP', 2500, 4000), ('INP', 200, 500), ('CLS', 0.1, 0.25),
                                    ('FCP', 1800, 3000), ('TTFB', 800, 1800)),
g AS (
  SELECT p.*, CASE WHEN p75 <= good THEN 'good' WHEN p75 > poor THEN 'poor' ELSE 'needs_improvement' END AS rating
  FROM p JOIN t USING (metric)
)
SELECT device, metric, n, p75, rating,
       count(*) FILTER (WHERE metric IN ('LCP', 'INP', 'CLS') AND rating = 'good') OVER (PARTITION BY device) = 3
         AS device_passed
FROM g
"""

CRAWL_PAGES_UPSERT_SQL = """
SELECT page_url, max(fetched_at) AS fetched_at, arg_max(http_status, fetched_at) AS http_status,
       arg_max(content_type, fetched_at) AS content_type, arg_max(html, fetched_at) AS html,
       max(fetched_at) FILTER (WHERE http_status = 200) AS last_ok_at, count(*)::BIGINT AS n_fetches
FROM crawl_pages GROUP BY page_url
"""


def _attr_sql(tag: str, name: str) -> str:
    """DuckDB: an attribute's value in a tag's text, or NULL when the attribute is absent."""
    pat = f"(?is)\\s{name}\\s*=\\s*(?:\"([^\"]*)\"|'([^']*)'|([^\\s>\"']+))".replace("'", "''")
    return (f"CASE WHEN regexp_matches({tag}, '(?is)\\s{name}\\s*=') THEN "
            f"regexp_extract({tag}, '{pat}', 1) || regexp_extract({tag}, '{pat}', 2) || "
            f"regexp_extract({tag}, '{pat}', 3) END")


def _has_attr_sql(tag: str, name: str) -> str:
    return f"regexp_matches({tag}, '(?is)\\s{name}(\\s*=|[\\s/>]|$)')"


_CURRENT_PAGES_SQL = """
WITH cur AS (
  SELECT page_url, arg_max(html, fetched_at) AS html, arg_max(http_status, fetched_at) AS http_status
  FROM crawl_pages GROUP BY page_url
), pages AS (SELECT page_url, html FROM cur WHERE http_status = 200 AND html IS NOT NULL)
"""

HEAD_RESOURCES_SQL = _CURRENT_PAGES_SQL + f"""
, h AS (
  SELECT page_url, regexp_replace(
           regexp_extract(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)^(.*?)(?:</head\\s*>|<body\\b|$)', 1),
           '(?is)(<script\\b[^>]*>).*?(</script\\s*>)', '\\1\\2', 'g') AS head
  FROM pages
), t AS (
  SELECT page_url, regexp_extract_all(head, '(?is)<link\\b[^>]*>') AS links,
         regexp_extract_all(head, '(?is)<script\\b[^>]*>') AS scripts FROM h
), c AS (
  SELECT page_url, scripts,
         list_filter(links, lambda l: coalesce(lower(regexp_replace({_attr_sql('l', 'rel')}, '^\\s+|\\s+$', '', 'g')) = 'stylesheet', false)) AS css,
         list_filter(scripts, lambda s: {_attr_sql('s', 'src')} IS NOT NULL AND NOT {_has_attr_sql('s', 'async')}
                                   AND NOT {_has_attr_sql('s', 'defer')}) AS js,
         list_transform(scripts, lambda s: {_attr_sql('s', 'src')}) AS srcs
  FROM t
)
SELECT page_url, len(css)::INT AS n_css, len(js)::INT AS n_js_blocking, (len(css) + len(js))::INT AS n_blocking,
       len(list_filter(css, lambda l: coalesce(contains({_attr_sql('l', 'href')}, 'fonts')
                                         AND NOT contains({_attr_sql('l', 'href')}, 'display=swap'), false)))::INT AS n_blocking_fonts,
       list_sort(list_filter([
         CASE WHEN len(list_filter(srcs, lambda x: coalesce(ends_with(x, '/analytics.js'), false))) > 0 THEN 'old_analytics' END,
         CASE WHEN len(list_filter(srcs, lambda x: coalesce(contains(x, 'jquery-1.'), false))) > 0 THEN 'old_jquery' END
       ], lambda f: f IS NOT NULL)) AS legacy
FROM c
"""

IMAGE_AUDIT_SQL = _CURRENT_PAGES_SQL + f"""
, b AS (
  SELECT page_url, regexp_extract(
           regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)(<script\\b[^>]*>).*?(</script\\s*>)', '\\1\\2', 'g'),
           '(?is)<body\\b[^>]*>(.*)$', 1) AS body
  FROM pages
), i AS (
  SELECT page_url, regexp_extract_all(body, '(?is)<img\\b[^>]*>') AS imgs FROM b
), u AS (
  SELECT page_url, unnest(imgs) AS tag, unnest(range(1, len(imgs) + 1)) AS img_ord FROM i
), a AS (
  SELECT page_url, img_ord::INT AS img_ord, {_attr_sql('tag', 'src')} AS src,
         regexp_extract(coalesce({_attr_sql('tag', 'style')}, ''),
                        '(?i)background-image\\s*:\\s*url\\(\\s*[''"]?([^''")]+?)[''"]?\\s*\\)', 1) AS bg,
         {_has_attr_sql('tag', 'width')} AND {_has_attr_sql('tag', 'height')} AS dims,
         {_has_attr_sql('tag', 'srcset')} AS has_srcset
  FROM u
), r AS (
  SELECT *, coalesce(ends_with(src, '.gif'), false) AND bg <> '' AS ph FROM a
)
SELECT page_url, img_ord, src, CASE WHEN ph THEN bg ELSE src END AS real_src,
       list_sort(list_filter([
         CASE WHEN NOT coalesce(ends_with(CASE WHEN ph THEN bg ELSE src END, '.webp'), false) THEN 'not_webp' END,
         CASE WHEN NOT dims THEN 'no_dimensions' END,
         CASE WHEN NOT has_srcset THEN 'no_srcset' END,
         CASE WHEN ph THEN 'placeholder' END
       ], lambda f: f IS NOT NULL)) AS flags
FROM r
"""

LAB_VITALS_SQL = """
WITH v AS (
  SELECT *, regexp_replace(regexp_extract(page_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1), '/+$', '') AS _path
  FROM vitals
), t AS (
  SELECT *, string_split(_path, '/')[-1] AS _seg,
    CASE WHEN regexp_matches(_path, '^(/(es|ca))?$') THEN 'home'
         WHEN contains(_path, '/geo/') THEN 'geo'
         WHEN ends_with(_path, '.html') AND regexp_matches(string_split(_path, '/')[-1], '^[0-9]+-') THEN 'product'
         WHEN regexp_matches(string_split(_path, '/')[-1], '^[0-9]+-') THEN 'category' ELSE 'cms' END AS page_type
  FROM v WHERE source = 'lab' AND value IS NOT NULL
), r AS (
  SELECT page_type, device, metric, value,
         cume_dist() OVER (PARTITION BY page_type, device, metric ORDER BY value) AS cd,
         count(*) OVER (PARTITION BY page_type, device, metric) AS n
  FROM t
), m AS (
  SELECT page_type, device, metric, max(n)::BIGINT AS n, min(value) FILTER (WHERE cd >= 0.5) AS median FROM r GROUP BY ALL
), f AS (
  SELECT device, min(value) FILTER (WHERE cd >= 0.75) AS p75 FROM (
    SELECT device, value, cume_dist() OVER (PARTITION BY device ORDER BY value) AS cd FROM vitals
    WHERE source = 'field' AND value IS NOT NULL AND metric = 'TTFB'
      AND CAST(measured_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-06-03' AND DATE '2026-06-30'
  ) GROUP BY device
), th(metric, good, poor) AS (VALUES ('LCP', 2500, 4000), ('INP', 200, 500), ('CLS', 0.1, 0.25), ('FCP', 1800, 3000),
                                    ('TTFB', 800, 1800), ('TBT', 200, 600), ('SI', 3400, 5800))
SELECT m.page_type, m.device, m.metric, m.n, m.median,
  CASE WHEN m.metric = 'score' THEN CASE WHEN median >= 90 THEN 'good' WHEN median < 50 THEN 'poor' ELSE 'needs_improvement' END
       WHEN th.metric IS NULL THEN NULL
       WHEN median <= good THEN 'good' WHEN median > poor THEN 'poor' ELSE 'needs_improvement' END AS rating,
  CASE WHEN m.metric = 'TTFB' THEN f.p75 END AS field_ttfb_p75,
  CASE WHEN m.metric = 'TTFB' THEN median - f.p75 END AS ttfb_gap
FROM m LEFT JOIN th USING (metric) LEFT JOIN f USING (device)
"""
