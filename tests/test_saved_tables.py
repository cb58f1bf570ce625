"""Saved tables: a stopped load loses nothing, and the order and split of deliveries don't matter.  All rows are made up."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from seoframe.operators import search as S, traffic as T
from seoframe.operators.event_base import BASE_COLUMNS, load_events, with_sessions
from seoframe.plans import analytics
from seoframe.session import checkpoint_dir
from seoframe.sources.versioned import ConcurrentLoad, VersionedTable
from seoframe.streaming import jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def folder(spark):
    return tempfile.mkdtemp(dir=checkpoint_dir(spark).removeprefix("file:"))


def test_a_load_counts_only_when_it_is_complete(spark, folder, monkeypatch):
    table = VersionedTable(spark, folder, "k")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    table.replace(rows)
    monkeypatch.setattr(VersionedTable, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        table.replace(rows.withColumn("v", F.lit("half")), [1, 2])
    monkeypatch.undo()
    assert {tuple(r) for r in table.read().select("k", "v").collect()} == {(1, "a"), (2, "b")}
    table.replace(rows.where("k = 2").withColumn("v", F.lit("new")), [1, 2])
    assert [tuple(r) for r in table.read().select("k", "v").collect()] == [(2, "new")]
    assert table.changed_since(1) == ["1", "2"] and table.read([1]) is None
    monkeypatch.setattr(VersionedTable, "version", 0)  # as another load would see that started at the same time
    with pytest.raises(ConcurrentLoad):
        table.replace(rows)


def test_split_and_order_of_deliveries_do_not_matter(spark, data_dir, folder):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "web_events.parquet"))
    whole = with_sessions(T.dedup_events(raw)).checkpoint()
    table = VersionedTable(spark, folder, "event_date")
    part = F.pmod(F.xxhash64("event_id", "received_at"), F.lit(3))
    for k in (2, 0, 1):
        load_events(table, raw.where(part == k))
    assert _same(table.read().select(*BASE_COLUMNS), whole)
    before = table.version
    load_events(table, raw.where(part == 1))
    assert table.version == before, "loading rows again should write nothing"


def test_a_late_event_joins_two_sessions_and_changes_only_their_days(spark, folder):
    def event(event_id, user, minute, page="/es/", day=1):
        at = dt.datetime(2026, 3, day, 23, 0) + dt.timedelta(minutes=minute)
        return (event_id, user, at, at, "page_view", page, "google", "organic", "mobile", "Safari", "ES", None, None, None, None)

    columns = ("event_id long, user_id long, ts timestamp, received_at timestamp, event_name string, page_url string, "
               "source string, medium string, device string, browser string, country string, city string, item_id long, "
               "quantity long, revenue decimal(18,2)")
    load = lambda *rows: load_events(table, spark.createDataFrame(list(rows), columns))
    table = VersionedTable(spark, folder, "event_date")
    load(event(1, 7, 20, "/es/blog/a"), event(2, 7, 75), event(3, 8, 0), event(4, 7, 0, day=9), event(5, 8, 75))
    first = table.version
    load(event(6, 7, 48))
    found = {r.event_id: (r.session_start.minute, r.segment) for r in table.read().collect()}
    assert found[1] == found[2] == found[6] == (20, "Blog"), "the session begins with its first event's page"
    assert found[3] == (0, "Ecommerce") and found[5] == (15, "Ecommerce")
    assert table.changed_since(first) == ["2026-03-01", "2026-03-02"]


def test_a_stopped_stream_goes_on_where_it_was(spark, data_dir, folder, monkeypatch):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "web_events.parquet"))
    arriving = os.path.join(folder, "in")
    for k in range(3):
        raw.where(F.pmod(F.xxhash64("event_id", "received_at"), F.lit(3)) == k).coalesce(1).write.parquet(f"{arriving}/{k}")
    stream = lambda: (spark.readStream.schema(raw.schema).option("recursiveFileLookup", True)
                      .option("maxFilesPerTrigger", 1).parquet(arriving))
    events = jobs.EventStream(spark, os.path.join(folder, "run"))
    commit, calls = VersionedTable._commit, []

    def stop_once(self, listed, version):
        calls.append(self.path)
        if len(calls) == 4:  # the second batch's events are saved, its daily totals are not
            raise RuntimeError("stopped for the test")
        commit(self, listed, version)

    monkeypatch.setattr(VersionedTable, "_commit", stop_once)
    with pytest.raises(Exception, match="stopped for the test"):
        events.run(stream(), events.update_daily)
    events.run(stream(), events.update_daily)
    kept = with_sessions(T.dedup_events(jobs.kept_events(raw))).checkpoint()
    assert _same(events.events.read().select(*BASE_COLUMNS), kept)
    totals = T.traffic_by_day(T.sessions_from_events(kept), kept.where("segment = 'Ecommerce'"))
    assert _same(events.daily.read().select(*totals.columns), totals)


def test_search_exports_merge_like_one_load(spark, odd, folder):
    raw = spark.read.parquet(os.path.join(odd, "search_stats.parquet"))
    table = VersionedTable(spark, folder, "day")
    for k in (1, 0, 1):
        S.merge_search_facts(table, raw.where(F.pmod(F.xxhash64("page_url", "exported_at"), F.lit(2)) == k))
    assert _same(table.read().select(*S.FACT_COLUMNS), analytics.search_facts(spark, odd))


def test_a_part_is_not_split_over_all_tasks(spark, tmp_path):
    rows = spark.range(3000).selectExpr("id", "id % 3 AS part").repartition(8)
    table = VersionedTable(spark, f"{tmp_path}/table", "part")
    table.replace(rows)
    assert table.read().count() == 3000 and len(table.read().inputFiles()) == 3
