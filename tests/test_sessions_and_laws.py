"""Sessionization against a brute-force walk, and the re-run laws of the stages."""

import datetime as dt
import os

from pyspark.sql import functions as F

from seoframe.operators import catalog, repair, traffic
from seoframe.plans import analytics, metadata


def _brute_sessions(rows, gap=1800):
    by_user = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_user.setdefault(r[1], []).append(r)
    out = {}
    for user, evs in by_user.items():
        start, prev = None, None
        for e in evs:
            if prev is None or (e[2] - prev).total_seconds() > gap:
                start = e[2]
            out[e[0]] = (user, start)
            prev = e[2]
    return out


def test_sessions_match_brute_force(spark):
    t0 = dt.datetime(2026, 3, 1, 23, 20)
    # made-up events: gaps of exactly 1800 s, just over, across midnight and over several days
    offsets = {1: [0, 1800, 3601, 3700, 7200, 9001], 2: [0, 600, 1200], 3: [0, 86400, 86400 + 1800, 86400 * 3]}
    rows, eid = [], 0
    for user, offs in offsets.items():
        for o in offs:
            eid += 1
            rows.append((eid, user, t0 + dt.timedelta(seconds=o)))
    rows.append((eid + 1, 2, t0 + dt.timedelta(seconds=600)))  # same time as another event
    df = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp")
    got = {r["event_id"]: (r["user_id"], r["session_start"]) for r in traffic.assign_sessions(df).collect()}
    assert got == _brute_sessions(rows)


def test_session_rows_against_brute_force_on_odd(spark, odd):
    events = analytics.clean_events(spark, odd)
    rows = [(r["event_id"], r["user_id"], r["ts"]) for r in events.select("event_id", "user_id", "ts").collect()]
    want = _brute_sessions(rows)
    got = {r["event_id"]: (r["user_id"], r["session_start"]) for r in traffic.assign_sessions(events).collect()}
    assert got == want
    n_sessions = traffic.sessionize(events).count()
    assert n_sessions == len(set(want.values()))


def test_event_dedup_counts(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "web_events.parquet"))
    clean = analytics.clean_events(spark, odd)
    assert clean.count() == raw.select("event_id").distinct().count()
    again = traffic.dedup_events(raw.unionByName(raw))
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stage_reruns_change_nothing(spark, odd):
    backfilled = metadata.backfilled_master(spark, odd)
    names = metadata.catalog_names(spark, odd)
    assert _same(catalog.backfill_titles(backfilled, names), backfilled)
    repaired = metadata.repaired_master(spark, odd)
    assert _same(repair.repair_lengths(repaired), repaired)
    filled = metadata.filled_master(spark, odd)
    assert _same(repair.fill_missing_metas(filled), filled)


def test_master_is_one_row_per_address(spark, odd):
    master = metadata.master_table(spark, odd)
    exports = spark.read.parquet(os.path.join(odd, "crawl_exports.parquet"))
    assert master.count() == exports.filter(F.col("address").isNotNull()).select("address").distinct().count()
    ords = [r[0] for r in master.select("row_ord").orderBy("row_ord").collect()]
    assert ords == list(range(1, len(ords) + 1))


def test_product_descriptions_never_exceed_limit(spark, odd):
    assert metadata.product_metas(spark, odd).filter(F.length("new_meta") > 155).count() == 0


def test_end_to_end_job_resumes_from_committed_stages(spark, odd):
    import glob
    import tempfile

    work = tempfile.mkdtemp(prefix="refresh-")
    first = metadata.metadata_refresh(spark, odd, work_dir=work)
    snaps_before = sorted(glob.glob(os.path.join(work, "*", "snap-*")))
    second = metadata.metadata_refresh(spark, odd, work_dir=work)
    assert sorted(glob.glob(os.path.join(work, "*", "snap-*"))) == snaps_before
    assert _same(first, second)
    # a stop after the master stage: later stages are rebuilt from the saved ones
    partial = tempfile.mkdtemp(prefix="refresh-")
    for stage in ("lookup", "master"):
        for snap in glob.glob(os.path.join(work, stage, "snap-*")):
            spark.read.parquet(snap).write.parquet(os.path.join(partial, stage, os.path.basename(snap)))
    resumed = metadata.metadata_refresh(spark, odd, work_dir=partial)
    assert _same(resumed, first)
