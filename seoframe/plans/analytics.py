"""Traffic and web-search jobs over a table folder.

Traffic reports start from one saved table of clean events that know their
session; all but the bot flags keep Ecommerce sessions only.  Search reports read the current fact table
(latest export per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.urls import segment
from ..operators import search as S, traffic as T
from ..operators.event_base import BASE_COLUMNS, clean_with_sessions, load_events
from ..session import checkpoint_dir
from ..sources.tables import read_table, tables_version, write_snapshot
from ..sources.versioned import VersionedTable

PERIOD = ("2026-06-03", "2026-06-30")
SEARCH_PERIOD = ("2026-06-01", "2026-06-28")
DASHBOARD_SPAN = ("2026-01-01", "2026-06-30")


def event_base(spark: SparkSession, root: str) -> DataFrame:
    """Clean events with their session, segment and bot flag, saved once for each state of the raw events."""
    raw = read_table(spark, root, "web_events")
    folder = f"{checkpoint_dir(spark)}/event-base/{tables_version(spark, root, ['web_events'])}"
    table = VersionedTable(spark, folder, "event_date")
    if not table.version:
        load_events(table, raw)
    saved = table.read()
    return clean_with_sessions(raw) if saved is None else saved.select(*BASE_COLUMNS)


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id, earliest arrival kept, with its UTC event date; saved by date."""
    return event_base(spark, root).select(*T.EVENT_COLUMNS)


def traffic_base_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The saved event base, without the session's end."""
    return event_base(spark, root).drop("session_end")


def sessions_full(spark: SparkSession, root: str) -> DataFrame:
    return T.sessions_from_events(event_base(spark, root))


def sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions_full(spark, root).select(*T.SESSION_COLUMNS)


def ecommerce_events(spark: SparkSession, root: str) -> DataFrame:
    return event_base(spark, root).filter(F.col("segment") == "Ecommerce")


def segment_content(spark: SparkSession, root: str) -> DataFrame:
    urls = (read_table(spark, root, "web_events").select("page_url")
            .unionByName(read_table(spark, root, "search_stats").select("page_url"))
            .filter(F.col("page_url").isNotNull()).distinct())
    return urls.select("page_url", segment("page_url").alias("segment"))


def audience_kpis(spark: SparkSession, root: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    return T.audience_kpis(sessions(spark, root), start, end)


def engagement_kpis(spark: SparkSession, root: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    return T.engagement_kpis(sessions(spark, root), start, end)


def ecommerce_kpis(spark: SparkSession, root: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    return T.ecommerce_totals(ecommerce_events(spark, root), start, end)


def conversion_ratios(spark: SparkSession, root: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    return T.conversion_ratios(ecommerce_kpis(spark, root, start, end))


def event_funnel(spark: SparkSession, root: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    return T.event_funnel(ecommerce_events(spark, root), start, end)


def traffic_breakdown(spark: SparkSession, root: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    return T.traffic_breakdown(sessions(spark, root), start, end)


def bot_sessions(spark: SparkSession, root: str) -> DataFrame:
    return T.bot_sessions(sessions_full(spark, root))


def traffic_spikes(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    s, e = sessions(spark, root), ecommerce_events(spark, root)
    return T.traffic_spikes(s, e, k)


def spike_profile(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    s, e = sessions(spark, root), ecommerce_events(spark, root)
    return T.spike_profile(s, T.traffic_spikes(s, e, k))


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    return T.approx_distinct_users(event_base(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return T.approx_duration_quantiles(sessions(spark, root))


def search_facts(spark: SparkSession, root: str) -> DataFrame:
    """Current web-search facts, the latest export per key; saved by day for each state of the exports."""
    exports = read_table(spark, root, "search_stats")
    folder = f"{checkpoint_dir(spark)}/search-facts/{tables_version(spark, root, ['search_stats'])}"
    table = VersionedTable(spark, folder, "day")
    if not table.version:
        S.merge_search_facts(table, exports)
    saved = table.read()
    return S.upsert_search_stats(exports) if saved is None else saved.select(*S.FACT_COLUMNS)


def search_by_page(spark: SparkSession, root: str, start: str = SEARCH_PERIOD[0], end: str = SEARCH_PERIOD[1]) -> DataFrame:
    return S.search_by(search_facts(spark, root), "page_url", start, end)


def search_by_query(spark: SparkSession, root: str, start: str = SEARCH_PERIOD[0], end: str = SEARCH_PERIOD[1]) -> DataFrame:
    return S.search_by(search_facts(spark, root), "query", start, end)


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    return S.period_comparison(search_facts(spark, root))


def baseline_comparison(spark: SparkSession, root: str, watchlist: DataFrame | None = None) -> DataFrame:
    facts = search_facts(spark, root)
    return S.baseline_comparison(facts, watchlist if watchlist is not None else S.default_watchlist(facts))


def search_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return S.search_opportunities(S.search_by(search_facts(spark, root), "page_url", *SEARCH_PERIOD))


def expected_ctr_model(spark: SparkSession, root: str) -> DataFrame:
    return S.expected_ctr_model(search_facts(spark, root))


def click_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Why each page gained or lost search clicks: demand, ranking, or its snippet."""
    return S.click_change_drivers(search_facts(spark, root))


def approx_top_queries(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return S.top_queries(search_facts(spark, root), k)


def daily_kpi_table(spark: SparkSession, root: str) -> DataFrame:
    """Daily dashboard rows: traffic, engagement, e-commerce and web-search totals; written by month."""
    s, e = sessions(spark, root), ecommerce_events(spark, root)
    traffic = T.every_day(T.traffic_by_day(s, e), *DASHBOARD_SPAN)
    search = (S.web_rows(search_facts(spark, root)).groupBy("day")
              .agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")))
    out = traffic.join(search, "day", "left")
    full = out.select(*traffic.columns,
                      F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
                      F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"))
    by_month = full.withColumn("month", F.date_format("day", "yyyy-MM")).coalesce(1)  # one row a day
    return spark.read.parquet(write_snapshot(by_month, f"{checkpoint_dir(spark)}/daily-kpis", ["month"])).select(*full.columns)


# ---- reference SQL (DuckDB, tables registered as views under their names) ----

SEGMENT_CONTENT_SQL = """
SELECT page_url, CASE WHEN contains(page_url, '/blog/') THEN 'Blog' ELSE 'Ecommerce' END AS segment
FROM (SELECT page_url FROM web_events UNION SELECT page_url FROM search_stats) u
WHERE page_url IS NOT NULL
"""

_SEARCH_FACTS_SQL = """
WITH facts AS (
  SELECT day, page_url, query, country, device, search_type,
         arg_max(clicks, (exported_at, impressions, clicks, -position)) AS clicks,
         arg_max(impressions, (exported_at, impressions, clicks, -position)) AS impressions,
         arg_max(position, (exported_at, impressions, clicks, -position)) AS position,
         max(exported_at) AS exported_at
  FROM search_stats GROUP BY ALL
)
"""

SEARCH_STATS_UPSERT_SQL = _SEARCH_FACTS_SQL + """
SELECT day, page_url, query, country, device, search_type, clicks, impressions, position,
       clicks::DOUBLE / NULLIF(impressions, 0) AS ctr, exported_at
FROM facts
"""


def _search_by_sql(col: str) -> str:
    return _SEARCH_FACTS_SQL + f"""
SELECT {col}, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::DOUBLE / NULLIF(sum(impressions), 0) AS ctr,
       sum(position * impressions) / NULLIF(sum(impressions), 0) AS position
FROM facts
WHERE search_type = 'web' AND NOT contains(page_url, '/blog/')
  AND day BETWEEN DATE '2026-06-01' AND DATE '2026-06-28'
GROUP BY {col}
ORDER BY position ASC NULLS LAST, {col} ASC NULLS LAST
"""


SEARCH_BY_PAGE_SQL = _search_by_sql("page_url")
SEARCH_BY_QUERY_SQL = _search_by_sql("query")

EXPECTED_CTR_MODEL_SQL = _SEARCH_FACTS_SQL + """
, web AS (SELECT *, CASE WHEN position < 20 THEN floor(position)::INT ELSE 20 END AS bucket
          FROM facts WHERE search_type = 'web'),
b AS (SELECT bucket, sum(clicks)::DOUBLE / NULLIF(sum(impressions), 0) AS bucket_ctr
      FROM web WHERE day BETWEEN DATE '2026-01-01' AND DATE '2026-05-31' GROUP BY bucket)
SELECT page_url, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
       sum(impressions * coalesce(bucket_ctr, 0)) AS expected_clicks,
       sum(clicks)::DOUBLE / NULLIF(sum(impressions * coalesce(bucket_ctr, 0)), 0) AS ratio
FROM web LEFT JOIN b USING (bucket)
WHERE day BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
GROUP BY page_url
"""

APPROX_TOP_QUERIES_SQL = _SEARCH_FACTS_SQL + """
SELECT query, sum(clicks)::DOUBLE AS clicks_est
FROM facts WHERE search_type = 'web' AND query IS NOT NULL AND clicks > 0
GROUP BY query ORDER BY clicks_est DESC, query LIMIT 100
"""

_SESSIONS_SQL = """
WITH ev AS (
  SELECT event_id, arg_min_null(user_id, received_at) AS user_id, arg_min_null(ts, received_at) AS ts,
         min(received_at) AS first_received_at,
         arg_min_null(event_name, received_at) AS event_name, arg_min_null(page_url, received_at) AS page_url,
         arg_min_null(source, received_at) AS source, arg_min_null(medium, received_at) AS medium,
         arg_min_null(device, received_at) AS device, arg_min_null(browser, received_at) AS browser,
         arg_min_null(country, received_at) AS country, arg_min_null(city, received_at) AS city,
         arg_min_null(item_id, received_at) AS item_id, arg_min_null(quantity, received_at) AS quantity,
         arg_min_null(revenue, received_at) AS revenue
  FROM web_events GROUP BY event_id
), o AS (
  SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev FROM ev
), g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM o
), s0 AS (
  SELECT user_id, sid, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS n_events,
         count(*) FILTER (WHERE event_name = 'page_view')::BIGINT AS n_page_views,
         arg_min_null(page_url, (ts, event_id)) AS landing_page, arg_min_null(source, (ts, event_id)) AS source,
         arg_min_null(medium, (ts, event_id)) AS medium, arg_min_null(device, (ts, event_id)) AS device,
         arg_min_null(browser, (ts, event_id)) AS browser, arg_min_null(country, (ts, event_id)) AS country,
         arg_min_null(city, (ts, event_id)) AS city,
         bool_or(event_name = 'purchase') AS has_purchase, bool_or(event_name = 'first_visit') AS is_new,
         bool_and(event_name = 'first_visit') AS all_first_visit
  FROM g GROUP BY user_id, sid
), sessions AS (
  SELECT *, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS duration_s,
         (epoch_us(session_end) - epoch_us(session_start)) / 1e6 > 10 OR n_page_views >= 2 OR has_purchase AS engaged,
         CASE WHEN coalesce(contains(landing_page, '/blog/'), false) THEN 'Blog' ELSE 'Ecommerce' END AS segment,
         (session_start AT TIME ZONE 'UTC')::DATE AS start_day
  FROM s0
), ecom_events AS (
  SELECT g.*, (g.ts AT TIME ZONE 'UTC')::DATE AS day
  FROM g JOIN sessions s ON g.user_id = s.user_id AND g.sid = s.sid WHERE s.segment = 'Ecommerce'
)
"""

SESSIONIZE_SQL = _SESSIONS_SQL + """
SELECT user_id, session_start, session_end, n_events, n_page_views, landing_page, source, medium, device,
       browser, country, city, duration_s, has_purchase, engaged, is_new, segment
FROM sessions
"""

BOT_SESSIONS_SQL = _SESSIONS_SQL + """
SELECT user_id, session_start,
       coalesce(source = '(direct)' AND device = 'desktop' AND browser = 'Chrome' AND duration_s < 1
                AND all_first_visit, false) AS is_bot
FROM sessions
"""

_PERIOD = "DATE '2026-06-03' AND DATE '2026-06-30'"

AUDIENCE_KPIS_SQL = _SESSIONS_SQL + f"""
, u AS (
  SELECT user_id, count(*) FILTER (WHERE start_day BETWEEN {_PERIOD}) AS n, min(start_day) AS first_day
  FROM sessions WHERE segment = 'Ecommerce' GROUP BY user_id
)
SELECT count(*) FILTER (WHERE n > 0)::BIGINT AS total_users,
       count(*) FILTER (WHERE n > 0 AND first_day BETWEEN {_PERIOD})::BIGINT AS new_users,
       coalesce(sum(n), 0)::BIGINT AS sessions,
       coalesce(sum(n), 0)::DOUBLE / NULLIF(count(*) FILTER (WHERE n > 0), 0) AS sessions_per_user
FROM u
"""

ENGAGEMENT_KPIS_SQL = _SESSIONS_SQL + f"""
SELECT count(*)::BIGINT AS sessions, count(*) FILTER (WHERE engaged)::BIGINT AS engaged_sessions,
       count(*) FILTER (WHERE engaged)::DOUBLE / NULLIF(count(*), 0) AS engagement_rate,
       1 - count(*) FILTER (WHERE engaged)::DOUBLE / NULLIF(count(*), 0) AS bounce_rate,
       sum(n_events)::DOUBLE / NULLIF(count(*), 0) AS events_per_session,
       avg(duration_s) AS avg_duration_s
FROM sessions WHERE segment = 'Ecommerce' AND start_day BETWEEN {_PERIOD}
"""

_ECOM_TOTALS = f"""
, t AS (
  SELECT coalesce(sum(coalesce(revenue, 0)) FILTER (WHERE event_name = 'purchase'), 0)::DECIMAL(18,2) AS revenue,
         coalesce(sum(coalesce(quantity, 0)) FILTER (WHERE event_name = 'purchase'), 0)::BIGINT AS items_purchased,
         count(*) FILTER (WHERE event_name = 'view_item')::BIGINT AS items_viewed,
         count(*) FILTER (WHERE event_name = 'add_to_cart')::BIGINT AS items_added,
         count(*) FILTER (WHERE event_name = 'begin_checkout')::BIGINT AS checkouts,
         count(*) FILTER (WHERE event_name = 'purchase')::BIGINT AS purchases,
         count(*) FILTER (WHERE event_name = 'remove_from_cart')::BIGINT AS removals
  FROM ecom_events WHERE day BETWEEN {_PERIOD}
)
"""

ECOMMERCE_KPIS_SQL = _SESSIONS_SQL + _ECOM_TOTALS + """
SELECT revenue, items_purchased, items_viewed, items_added FROM t
"""

CONVERSION_RATIOS_SQL = _SESSIONS_SQL + _ECOM_TOTALS + """
SELECT items_added::DOUBLE / NULLIF(items_viewed, 0) AS cart_per_view,
       items_purchased::DOUBLE / NULLIF(items_added, 0) AS purchase_per_cart,
       items_purchased::DOUBLE / NULLIF(items_viewed, 0) AS purchase_per_view
FROM t
"""

EVENT_FUNNEL_SQL = _SESSIONS_SQL + _ECOM_TOTALS + """
SELECT * FROM (
  SELECT 0 AS step_no, 'remove_from_cart' AS event_name, removals AS n, removals::DOUBLE / NULLIF(items_added, 0) AS rate FROM t
  UNION ALL SELECT 1, 'view_item', items_viewed, NULL::DOUBLE FROM t
  UNION ALL SELECT 2, 'add_to_cart', items_added, items_added::DOUBLE / NULLIF(items_viewed, 0) FROM t
  UNION ALL SELECT 3, 'begin_checkout', checkouts, checkouts::DOUBLE / NULLIF(items_added, 0) FROM t
  UNION ALL SELECT 4, 'purchase', purchases, purchases::DOUBLE / NULLIF(checkouts, 0) FROM t
)
"""

TRAFFIC_BREAKDOWN_SQL = _SESSIONS_SQL + f"""
, p AS (SELECT * FROM sessions WHERE segment = 'Ecommerce' AND start_day BETWEEN {_PERIOD}),
long AS (
  SELECT 'device' AS dimension, device AS value, user_id, is_new FROM p
  UNION ALL SELECT 'source', source, user_id, is_new FROM p
  UNION ALL SELECT 'browser', browser, user_id, is_new FROM p
  UNION ALL SELECT 'city', city, user_id, is_new FROM p
  UNION ALL SELECT 'landing_page', landing_page, user_id, is_new FROM p
)
SELECT dimension, value, count(DISTINCT user_id) FILTER (WHERE is_new)::BIGINT AS new_users,
       count(*)::BIGINT AS sessions
FROM long GROUP BY dimension, value
"""

EVENT_DEDUP_LOAD_SQL = _SESSIONS_SQL + """
SELECT event_id, user_id, ts, first_received_at, (ts AT TIME ZONE 'UTC')::DATE AS event_date, event_name, page_url,
       source, medium, device, browser, country, city, item_id, quantity, revenue
FROM ev
"""

PERIOD_COMPARISON_SQL = _SEARCH_FACTS_SQL + """
, w AS (SELECT * FROM facts WHERE search_type = 'web' AND NOT contains(page_url, '/blog/')),
a AS (
  SELECT sum(clicks) FILTER (WHERE day BETWEEN DATE '2026-05-31' AND DATE '2026-06-27')::DOUBLE AS cc,
         sum(impressions) FILTER (WHERE day BETWEEN DATE '2026-05-31' AND DATE '2026-06-27')::DOUBLE AS ic,
         sum(position * impressions) FILTER (WHERE day BETWEEN DATE '2026-05-31' AND DATE '2026-06-27') AS pc,
         sum(clicks) FILTER (WHERE day BETWEEN DATE '2026-05-03' AND DATE '2026-05-30')::DOUBLE AS cp,
         sum(impressions) FILTER (WHERE day BETWEEN DATE '2026-05-03' AND DATE '2026-05-30')::DOUBLE AS ip,
         sum(position * impressions) FILTER (WHERE day BETWEEN DATE '2026-05-03' AND DATE '2026-05-30') AS pp
  FROM w
), m AS (
  SELECT 'clicks' AS metric, cc AS current, cp AS previous FROM a
  UNION ALL SELECT 'impressions', ic, ip FROM a
  UNION ALL SELECT 'ctr', cc / NULLIF(ic, 0), cp / NULLIF(ip, 0) FROM a
  UNION ALL SELECT 'position', pc / NULLIF(ic, 0), pp / NULLIF(ip, 0) FROM a
)
SELECT metric, current, previous, current - previous AS change, (current - previous) / NULLIF(previous, 0) AS change_pct
FROM m
"""


def url_columns_sql(col: str) -> str:
    """DuckDB select-list computing the URL profile columns of ``col`` (needs a ``_path`` first)."""
    return f"""
  CASE WHEN len(list_filter(string_split(_path, '/'), lambda x: x IN ('es', 'ca'))) > 0
       THEN list_filter(string_split(_path, '/'), lambda x: x IN ('es', 'ca'))[1] ELSE 'es' END AS lang,
  CASE WHEN contains(_path, '/geo/') THEN 'geo'
       WHEN ends_with(_path, '.html') AND regexp_matches(_seg, '^[0-9]+-') THEN 'product'
       WHEN regexp_matches(_seg, '^[0-9]+-') THEN 'category' ELSE 'cms' END AS url_type,
  TRY_CAST(NULLIF(regexp_extract(_seg, '^([0-9]+)-', 1), '') AS BIGINT) AS leading_id,
  TRY_CAST(NULLIF(regexp_extract(_path, '/content/([0-9]+)', 1), '') AS BIGINT) AS cms_id,
  _seg AS slug,
  regexp_replace(split_part(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), '?', 1), '/+$', '') AS url_norm"""


def url_path_sql(col: str) -> str:
    return (f"regexp_replace(regexp_extract({col}, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1), "
            "'/+$', '')")


DAILY_KPI_TABLE_SQL = _SESSIONS_SQL + """
, facts AS (
  SELECT day, page_url, search_type,
         arg_max(clicks, (exported_at, impressions, clicks, -position)) AS clicks,
         arg_max(impressions, (exported_at, impressions, clicks, -position)) AS impressions
  FROM search_stats GROUP BY day, page_url, query, country, device, search_type
), days AS (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day),
sd AS (
  SELECT start_day AS day, count(*) AS sessions, count(DISTINCT user_id) AS users,
         count(DISTINCT user_id) FILTER (WHERE is_new) AS new_users, count(*) FILTER (WHERE engaged) AS engaged_sessions
  FROM sessions WHERE segment = 'Ecommerce' GROUP BY start_day
), ed AS (
  SELECT day, sum(coalesce(revenue, 0)) FILTER (WHERE event_name = 'purchase') AS revenue,
         sum(coalesce(quantity, 0)) FILTER (WHERE event_name = 'purchase') AS items_purchased,
         count(*) FILTER (WHERE event_name = 'view_item') AS items_viewed,
         count(*) FILTER (WHERE event_name = 'add_to_cart') AS items_added
  FROM ecom_events GROUP BY day
), q AS (
  SELECT day, sum(clicks) AS clicks, sum(impressions) AS impressions FROM facts
  WHERE search_type = 'web' AND NOT contains(page_url, '/blog/') GROUP BY day
)
SELECT days.day, coalesce(sessions, 0)::BIGINT AS sessions, coalesce(users, 0)::BIGINT AS users,
       coalesce(new_users, 0)::BIGINT AS new_users, coalesce(engaged_sessions, 0)::BIGINT AS engaged_sessions,
       coalesce(revenue, 0)::DECIMAL(18,2) AS revenue, coalesce(items_purchased, 0)::BIGINT AS items_purchased,
       coalesce(items_viewed, 0)::BIGINT AS items_viewed, coalesce(items_added, 0)::BIGINT AS items_added,
       coalesce(clicks, 0)::BIGINT AS clicks, coalesce(impressions, 0)::BIGINT AS impressions
FROM days LEFT JOIN sd USING (day) LEFT JOIN ed USING (day) LEFT JOIN q USING (day)
"""

TRAFFIC_SPIKES_SQL = _SESSIONS_SQL + """
, e AS (SELECT * FROM sessions WHERE segment = 'Ecommerce'),
days AS (SELECT unnest(generate_series((SELECT min(start_day) FROM e), (SELECT max(start_day) FROM e), INTERVAL 1 DAY))::DATE AS day),
d AS (
  SELECT days.day, coalesce(n, 0) AS new_users FROM days
  LEFT JOIN (SELECT start_day AS day, count(DISTINCT user_id) FILTER (WHERE is_new) AS n FROM e GROUP BY 1) x USING (day)
), spike AS (
  SELECT day, new_users FROM d WHERE new_users > 3 * (SELECT quantile_cont(new_users, 0.5) FROM d)
), runs AS (
  SELECT day, new_users, day - (row_number() OVER (ORDER BY day))::INT AS grp FROM spike
), r AS (
  SELECT min(day) AS start_day, max(day) AS end_day, count(*)::INT AS n_days, sum(new_users)::BIGINT AS new_users
  FROM runs GROUP BY grp
)
SELECT start_day, end_day, n_days, new_users,
       coalesce((SELECT sum(coalesce(revenue, 0)) FROM ecom_events
                 WHERE event_name = 'purchase' AND day BETWEEN start_day AND end_day), 0)::DECIMAL(18,2) AS revenue
FROM r
"""

SEARCH_OPPORTUNITIES_SQL = _SEARCH_FACTS_SQL + f"""
, bp AS (
  SELECT page_url, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
         sum(clicks)::DOUBLE / NULLIF(sum(impressions), 0) AS ctr
  FROM facts WHERE search_type = 'web' AND NOT contains(page_url, '/blog/')
    AND day BETWEEN DATE '2026-06-01' AND DATE '2026-06-28'
  GROUP BY page_url
), p AS (SELECT *, {url_path_sql('page_url')} AS _path FROM bp),
s AS (SELECT *, string_split(_path, '/')[-1] AS _seg FROM p),
t AS (SELECT page_url, clicks, impressions, ctr, {url_columns_sql('page_url')} FROM s)
SELECT page_url, url_type, clicks, impressions, ctr,
       clicks::DOUBLE / NULLIF((SELECT sum(clicks) FROM bp), 0) AS click_share,
       CASE WHEN impressions >= 100 AND ctr < 0.01 THEN 'low_ctr' WHEN clicks = 0 THEN 'invisible'
            WHEN ctr >= 0.10 AND impressions < 20 THEN 'low_reach' END AS flag,
       (rank() OVER (PARTITION BY url_type ORDER BY clicks DESC))::INT AS rank_in_type
FROM t
"""

_FACTS_CTE = """
, facts AS (
  SELECT day, page_url, query, search_type,
         arg_max(clicks, (exported_at, impressions, clicks, -position)) AS clicks,
         arg_max(impressions, (exported_at, impressions, clicks, -position)) AS impressions,
         arg_max(position, (exported_at, impressions, clicks, -position)) AS position
  FROM search_stats GROUP BY day, page_url, query, country, device, search_type
), w AS (SELECT * FROM facts WHERE search_type = 'web' AND NOT contains(page_url, '/blog/'))
"""


def _norm_sql(col: str) -> str:
    return f"regexp_replace(split_part(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), '?', 1), '/+$', '')"


BASELINE_COMPARISON_SQL = "WITH x AS (SELECT 1)" + _FACTS_CTE + """
, wl AS (
  SELECT DISTINCT 'page_url' AS kind, page_url AS key_value FROM w
  UNION SELECT DISTINCT 'query', query FROM w WHERE query IS NOT NULL
), k AS (
  SELECT 'page_url' AS kind, page_url AS key_value, day, clicks, impressions, position FROM w
  UNION ALL SELECT 'query', query, day, clicks, impressions, position FROM w
), a AS (
  SELECT kind, key_value,
    sum(clicks) FILTER (WHERE day BETWEEN DATE '2026-05-31' AND DATE '2026-06-27') AS c_cur,
    sum(impressions) FILTER (WHERE day BETWEEN DATE '2026-05-31' AND DATE '2026-06-27') AS i_cur,
    sum(position * impressions) FILTER (WHERE day BETWEEN DATE '2026-05-31' AND DATE '2026-06-27') AS p_cur,
    sum(clicks) FILTER (WHERE day BETWEEN DATE '2026-03-01' AND DATE '2026-03-31') AS c_base,
    sum(impressions) FILTER (WHERE day BETWEEN DATE '2026-03-01' AND DATE '2026-03-31') AS i_base,
    sum(position * impressions) FILTER (WHERE day BETWEEN DATE '2026-03-01' AND DATE '2026-03-31') AS p_base
  FROM k GROUP BY kind, key_value
)
SELECT kind, key_value,
  coalesce(c_cur, 0)::BIGINT AS clicks_cur, coalesce(i_cur, 0)::BIGINT AS impressions_cur,
  coalesce(c_cur, 0)::DOUBLE / NULLIF(coalesce(i_cur, 0), 0) AS ctr_cur, p_cur / NULLIF(coalesce(i_cur, 0), 0) AS position_cur,
  coalesce(c_base, 0)::BIGINT AS clicks_base, coalesce(i_base, 0)::BIGINT AS impressions_base,
  coalesce(c_base, 0)::DOUBLE / NULLIF(coalesce(i_base, 0), 0) AS ctr_base,
  p_base / NULLIF(coalesce(i_base, 0), 0) AS position_base
FROM wl LEFT JOIN a USING (kind, key_value)
"""

SPIKE_PROFILE_SQL = TRAFFIC_SPIKES_SQL[:TRAFFIC_SPIKES_SQL.index("SELECT start_day, end_day, n_days")] + """
, inside AS (SELECT DISTINCT day FROM spike),
m AS (SELECT e.*, start_day IN (SELECT day FROM inside) AS is_in FROM e),
long AS (
  SELECT 'landing_page' AS dimension, landing_page AS value, is_in FROM m
  UNION ALL SELECT 'source', source, is_in FROM m
  UNION ALL SELECT 'device', device, is_in FROM m
  UNION ALL SELECT 'browser', browser, is_in FROM m
  UNION ALL SELECT 'country', country, is_in FROM m
  UNION ALL SELECT 'city', city, is_in FROM m
), c AS (
  SELECT dimension, value, count(*) FILTER (WHERE is_in) AS n_in, count(*) FILTER (WHERE NOT is_in) AS n_out
  FROM long GROUP BY dimension, value
)
SELECT dimension, value,
       n_in::DOUBLE / NULLIF(sum(n_in) OVER (PARTITION BY dimension), 0) AS share_in,
       n_out::DOUBLE / NULLIF(sum(n_out) OVER (PARTITION BY dimension), 0) AS share_out
FROM c
"""
