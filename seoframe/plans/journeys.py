"""Jobs on what visitors did across sessions, over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import journeys as J
from ..sources.tables import read_table
from .analytics import _SESSIONS_SQL, PERIOD, event_base


def revenue_attribution(spark: SparkSession, root: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """What each source earned, by the last and by the first visit within 90 days of a purchase."""
    return J.revenue_attribution(event_base(spark, root), start, end)


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that leave unbought books in the cart, and what those are worth."""
    return J.abandoned_carts(event_base(spark, root), read_table(spark, root, "product_feed"))


def checkout_friction(spark: SparkSession, root: str) -> DataFrame:
    """Whether first-time buyers break off checkouts more often than returning ones."""
    return J.checkout_friction(event_base(spark, root))


# ---- reference SQL (DuckDB, tables registered as views under their names) ----

REVENUE_ATTRIBUTION_SQL = _SESSIONS_SQL + """
, touch AS (
  SELECT user_id, session_start, source, medium FROM sessions
  WHERE segment = 'Ecommerce' AND source IS NOT NULL AND source <> '(direct)'
), bought AS (
  SELECT event_id, user_id, ts, coalesce(revenue, 0) AS revenue FROM ecom_events
  WHERE event_name = 'purchase' AND day BETWEEN DATE '2026-06-03' AND DATE '2026-06-30'
), credit AS (
  SELECT event_id, any_value(b.revenue) AS revenue, count(session_start) AS n,
         arg_max_null(source, session_start) AS ls, arg_max_null(medium, session_start) AS lm,
         arg_min_null(source, session_start) AS fs, arg_min_null(medium, session_start) AS fm
  FROM bought b LEFT JOIN touch t ON t.user_id = b.user_id AND t.session_start <= b.ts
       AND epoch_us(b.ts) - epoch_us(t.session_start) <= 90 * 86400 * 1000000::BIGINT
  GROUP BY event_id
), long AS (
  SELECT if(n > 0, ls, '(direct)') AS source, if(n > 0, lm, '(none)') AS medium, revenue, true AS is_last FROM credit
  UNION ALL
  SELECT if(n > 0, fs, '(direct)'), if(n > 0, fm, '(none)'), revenue, false FROM credit
)
SELECT source, medium,
       count(*) FILTER (WHERE is_last)::BIGINT AS purchases_last,
       coalesce(sum(revenue) FILTER (WHERE is_last), 0)::DECIMAL(18,2) AS revenue_last,
       count(*) FILTER (WHERE NOT is_last)::BIGINT AS purchases_first,
       coalesce(sum(revenue) FILTER (WHERE NOT is_last), 0)::DECIMAL(18,2) AS revenue_first
FROM long GROUP BY source, medium
"""

ABANDONED_CARTS_SQL = _SESSIONS_SQL + """
, e AS (
  SELECT x.user_id, s.session_start, s.session_end, s.device, x.event_id, x.ts, x.event_name, x.item_id
  FROM ecom_events x JOIN sessions s USING (user_id, sid)
), cart AS (
  SELECT user_id, session_start, session_end, item_id FROM e
  WHERE item_id IS NOT NULL AND event_name IN ('add_to_cart', 'remove_from_cart', 'purchase')
  GROUP BY ALL HAVING arg_max(event_name, (ts, event_id)) = 'add_to_cart'
), price AS (
  SELECT product_id AS item_id, arg_max_null(price, (updated_at, coalesce(price, -1))) AS price
  FROM product_feed GROUP BY product_id
), about AS (
  SELECT user_id, session_start, any_value(device) AS device, bool_or(event_name = 'begin_checkout') AS reached_checkout
  FROM e GROUP BY user_id, session_start
)
SELECT c.user_id, c.session_start, a.device, a.reached_checkout, count(*)::BIGINT AS n_left,
       sum(coalesce(p.price, 0))::DECIMAL(18,2) AS value_left,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e WHERE e.user_id = c.user_id AND e.item_id = c.item_id
                                      AND e.event_name = 'purchase' AND e.ts > c.session_end))::BIGINT AS n_bought_later
FROM cart c JOIN about a USING (user_id, session_start) LEFT JOIN price p USING (item_id)
GROUP BY ALL
"""

CHECKOUT_FRICTION_SQL = _SESSIONS_SQL + """
, c AS (
  SELECT x.user_id, s.session_start, s.session_end, s.device,
         min((x.ts, x.event_id)) FILTER (WHERE event_name = 'begin_checkout') AS begun,
         max((x.ts, x.event_id)) FILTER (WHERE event_name = 'purchase') AS paid
  FROM ecom_events x JOIN sessions s USING (user_id, sid) GROUP BY ALL
), b AS (
  SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts FROM ev WHERE event_name = 'purchase' GROUP BY user_id
), r AS (
  SELECT device, if(coalesce(first_ts < session_start, false), 'returning', 'first_time') AS buyer,
         coalesce(paid > begun, false) AS done, coalesce(last_ts > session_end, false) AS later
  FROM c LEFT JOIN b USING (user_id) WHERE begun IS NOT NULL
)
SELECT device, buyer, count(*)::BIGINT AS checkouts, count(*) FILTER (WHERE done)::BIGINT AS completed,
       count(*) FILTER (WHERE done) / count(*) AS completion_rate,
       count(*) FILTER (WHERE NOT done AND later)::BIGINT AS bought_later
FROM r GROUP BY device, buyer
"""
