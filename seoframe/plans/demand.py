"""Jobs that set searches beside the pages which should answer them, over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import demand as D, menus
from ..sources.tables import read_table
from .analytics import _FACTS_CTE, SEARCH_PERIOD, _norm_sql, search_facts


def category_search_demand(spark: SparkSession, root: str, start: str = SEARCH_PERIOD[0],
                           end: str = SEARCH_PERIOD[1]) -> DataFrame:
    """How much search demand names each category, and how little of it reaches the category's page."""
    return D.category_search_demand(D.query_pages(search_facts(spark, root), start, end),
                                    menus.category_names(read_table(spark, root, "nav_menus")))


def competing_pages(spark: SparkSession, root: str, start: str = SEARCH_PERIOD[0], end: str = SEARCH_PERIOD[1]) -> DataFrame:
    """Search queries for which several pages compete, and the page that should keep each."""
    return D.competing_pages(D.query_pages(search_facts(spark, root), start, end))


# ---- reference SQL (DuckDB, tables registered as views under their names) ----

COMPETING_PAGES_SQL = "WITH x AS (SELECT 1)" + _FACTS_CTE + f"""
, p AS (
  SELECT query, {_norm_sql('page_url')} AS url_norm, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
         sum(position * impressions) AS weighted
  FROM w WHERE query IS NOT NULL AND day BETWEEN DATE '2026-06-01' AND DATE '2026-06-28' GROUP BY ALL
  HAVING sum(impressions) > 0
), n AS (
  SELECT *, count(*) OVER q AS n_pages, sum(impressions) OVER q AS total,
         row_number() OVER (PARTITION BY query ORDER BY clicks DESC, impressions DESC, url_norm) AS place
  FROM p WINDOW q AS (PARTITION BY query)
)
SELECT query, url_norm,
       coalesce(list_filter(string_split(url_norm, '/'), lambda x: x IN ('es', 'ca'))[1], 'es') AS lang,
       n_pages::BIGINT AS n_pages, clicks, impressions, impressions / total AS share, weighted / impressions AS position,
       place = 1 AS keep
FROM n WHERE n_pages > 1
"""
