"""Streaming jobs read tables that are folders of files."""

import pytest

from seoframe.sources.tables import read_table
from seoframe.streaming import jobs


@pytest.fixture(scope="module")
def folders(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("shop"))
    for name in ("web_events", "search_stats"):
        read_table(spark, odd, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def _same(a, b):
    return a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_kpis_of_a_folder(spark, odd, folders):
    assert _same(jobs.stream_daily_kpis(spark, folders), jobs.stream_daily_kpis(spark, odd))


def test_clean_events_of_a_folder(spark, odd, folders):
    assert _same(jobs.stream_event_dedup(spark, folders), jobs.stream_event_dedup(spark, odd))


def test_funnel_counts_of_a_folder(spark, odd, folders):
    assert _same(jobs.stream_funnel_counts(spark, folders), jobs.stream_funnel_counts(spark, odd))


def test_search_facts_of_a_folder(spark, odd, folders):
    assert _same(jobs.stream_search_upsert(spark, folders), jobs.stream_search_upsert(spark, odd))


def test_sessions_of_a_folder(spark, odd, folders):
    assert _same(jobs.stream_sessions(spark, folders), jobs.stream_sessions(spark, odd))


def test_spike_alerts_of_a_folder(spark, odd, folders):
    assert _same(jobs.stream_spike_alerts(spark, folders), jobs.stream_spike_alerts(spark, odd))
