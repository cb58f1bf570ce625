"""Streaming loads end where the batch jobs end, and a rerun over the same files adds nothing."""

import os

from pyspark.sql import functions as F

from seoframe.operators import search as S
from seoframe.plans import analytics
from seoframe.session import checkpoint_dir
from seoframe.streaming import jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_search_stream_equals_batch_upsert_and_restart_adds_nothing(spark, odd):
    folder = f"{checkpoint_dir(spark)}/test-search-stream-{os.getpid()}"
    facts = jobs.run_search_stream(jobs.table_stream(spark, odd, "search_stats"), folder)
    assert _same(facts.read().select(*S.FACT_COLUMNS), analytics.search_facts(spark, odd))
    # a restart finds no new files and leaves the table as it was
    version = facts.version
    assert jobs.run_search_stream(jobs.table_stream(spark, odd, "search_stats"), folder).version == version


def test_crawl_merge_is_idempotent_and_order_free(spark, odd):
    from seoframe.operators import markup

    base = f"{checkpoint_dir(spark)}/test-crawl-merge-{os.getpid()}"
    fetches = spark.read.parquet(os.path.join(odd, "crawl_pages.parquet"))
    early = fetches.filter(F.col("fetched_at") < F.lit("2026-06-26").cast("timestamp"))
    late = fetches.filter(F.col("fetched_at") >= F.lit("2026-06-26").cast("timestamp"))
    markup.merge_crawl_fetches(spark, late, base)
    markup.merge_crawl_fetches(spark, early, base)
    merged = markup.merge_crawl_fetches(spark, fetches, base).checkpoint(eager=True)
    assert _same(merged, markup.latest_fetches(fetches))
