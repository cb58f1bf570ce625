"""Queries with a reference SQL statement match DuckDB on the same tables."""

import glob
import math
import os

import duckdb
import pytest

from seoframe.plans import analytics, audits, demand, journeys, metadata, reports

CASES = [
    ("click_change_drivers", analytics.click_change_drivers, reports.CLICK_CHANGE_DRIVERS_SQL, False),
    ("speed_bounce_report", reports.speed_bounce_report, reports.SPEED_BOUNCE_SQL, False),
    ("revenue_attribution", journeys.revenue_attribution, journeys.REVENUE_ATTRIBUTION_SQL, False),
    ("abandoned_carts", journeys.abandoned_carts, journeys.ABANDONED_CARTS_SQL, False),
    ("checkout_friction", journeys.checkout_friction, journeys.CHECKOUT_FRICTION_SQL, False),
    ("competing_pages", demand.competing_pages, demand.COMPETING_PAGES_SQL, False),
    ("segment_content", analytics.segment_content, analytics.SEGMENT_CONTENT_SQL, False),
    ("search_stats_upsert", analytics.search_facts, analytics.SEARCH_STATS_UPSERT_SQL, False),
    ("search_by_page", analytics.search_by_page, analytics.SEARCH_BY_PAGE_SQL, True),
    ("search_by_query", analytics.search_by_query, analytics.SEARCH_BY_QUERY_SQL, True),
    ("expected_ctr_model", analytics.expected_ctr_model, analytics.EXPECTED_CTR_MODEL_SQL, False),
    ("approx_top_queries", analytics.approx_top_queries, analytics.APPROX_TOP_QUERIES_SQL, True),
    ("asset_weight", audits.asset_weight, audits.ASSET_WEIGHT_SQL, False),
    ("sessionize", analytics.sessions, analytics.SESSIONIZE_SQL, False),
    ("bot_sessions", analytics.bot_sessions, analytics.BOT_SESSIONS_SQL, False),
    ("audience_kpis", analytics.audience_kpis, analytics.AUDIENCE_KPIS_SQL, False),
    ("engagement_kpis", analytics.engagement_kpis, analytics.ENGAGEMENT_KPIS_SQL, False),
    ("ecommerce_kpis", analytics.ecommerce_kpis, analytics.ECOMMERCE_KPIS_SQL, False),
    ("conversion_ratios", analytics.conversion_ratios, analytics.CONVERSION_RATIOS_SQL, False),
    ("event_funnel", analytics.event_funnel, analytics.EVENT_FUNNEL_SQL, False),
    ("traffic_breakdown", analytics.traffic_breakdown, analytics.TRAFFIC_BREAKDOWN_SQL, False),
    ("event_dedup_load", analytics.clean_events, analytics.EVENT_DEDUP_LOAD_SQL, False),
    ("period_comparison", analytics.period_comparison, analytics.PERIOD_COMPARISON_SQL, False),
    ("url_profile", metadata.url_profile, metadata.URL_PROFILE_SQL, False),
    ("daily_kpi_table", analytics.daily_kpi_table, analytics.DAILY_KPI_TABLE_SQL, False),
    ("traffic_spikes", analytics.traffic_spikes, analytics.TRAFFIC_SPIKES_SQL, False),
    ("search_opportunities", analytics.search_opportunities, analytics.SEARCH_OPPORTUNITIES_SQL, False),
    ("crawl_pages_upsert", audits.crawl_pages_current, audits.CRAWL_PAGES_UPSERT_SQL, False),
    ("landing_page_report", reports.landing_page_report, reports.LANDING_PAGE_REPORT_SQL, False),
    ("baseline_comparison", analytics.baseline_comparison, analytics.BASELINE_COMPARISON_SQL, False),
    ("spike_profile", analytics.spike_profile, analytics.SPIKE_PROFILE_SQL, False),
    ("url_type_counts", metadata.url_type_counts, metadata.URL_TYPE_COUNTS_SQL, True),
    ("issue_counts", metadata.issue_counts, metadata.ISSUE_COUNTS_SQL, True),
    ("trim_product_titles", metadata.trim_product_titles, metadata.TRIM_PRODUCT_TITLES_SQL, False),
    ("extend_product_titles", metadata.extend_product_titles, metadata.EXTEND_PRODUCT_TITLES_SQL, False),
    ("product_metas", metadata.product_metas, metadata.PRODUCT_METAS_SQL, False),
    ("head_resources", audits.head_resources, audits.HEAD_RESOURCES_SQL, False),
    ("parse_replies", metadata.parse_replies, metadata.PARSE_REPLIES_SQL, False),
    ("lab_vitals", audits.lab_vitals, audits.LAB_VITALS_SQL, False),
    ("image_audit", audits.image_audit, audits.IMAGE_AUDIT_SQL, False),
    ("field_vitals", audits.field_vitals, audits.FIELD_VITALS_SQL, False),
]


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, fn, sql, ordered, folder):
    root = os.path.join(data_dir, folder)
    df = fn(spark, root)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, want = _duck(root, sql)
    want = [tuple(_norm(v) for v in r) for r in want]
    assert list(df.columns) == cols
    if ordered and "position" in cols:
        # engines sum in different orders, so only Spark's own order is checked here
        pos = [r[cols.index("position")] for r in got]
        present = [p for p in pos if p is not None]
        assert present == sorted(present)
    elif ordered:
        assert got == want
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_streaming_jobs_match_reference_sql(spark, data_dir):
    from seoframe.streaming import jobs

    root = os.path.join(data_dir, "odd")
    for fn, sql in [(jobs.stream_funnel_counts, jobs.STREAM_FUNNEL_COUNTS_SQL),
                    (jobs.stream_spike_alerts, jobs.STREAM_SPIKE_ALERTS_SQL),
                    (jobs.stream_sessions, jobs.STREAM_SESSIONS_SQL)]:
        df = fn(spark, root)
        got = sorted([tuple(_norm(v) for v in r) for r in df.collect()], key=_key)
        cols, want = _duck(root, sql)
        assert list(df.columns) == cols
        assert got == sorted([tuple(_norm(v) for v in r) for r in want], key=_key)
