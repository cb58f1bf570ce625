"""The saved event base: copies, midnight, and how often whole events are shuffled.  All rows are made up."""

import datetime as dt

from seoframe.operators.event_base import clean_with_sessions

COLUMNS = ("event_id long, user_id long, ts timestamp, received_at timestamp, event_name string, page_url string, "
           "source string, medium string, device string, browser string, country string, city string, item_id long, "
           "quantity long, revenue decimal(18,2)")


def _event(event_id, minute, page="/es/", user=7, delay=0, name="page_view"):
    at = dt.datetime(2026, 3, 1, 23, 0) + dt.timedelta(minutes=minute)
    return (event_id, user, at, at + dt.timedelta(hours=delay), name, page, "(direct)", "none", "desktop", "Chrome",
            "ES", None, None, None, None)


def test_whole_events_are_shuffled_once(spark):
    found = clean_with_sessions(spark.createDataFrame([_event(1, 0), _event(2, 5)], COLUMNS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # two for the small columns that sessions are found from, one for whole events
    assert plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan


def test_copies_and_sessions_across_midnight(spark):
    rows = [_event(1, 45, "/es/blog/a"), _event(1, 45, "/es/blog/a", delay=2), _event(2, 62), _event(3, 100),
            _event(4, 10, user=8, delay=3), _event(4, 50, "/late", user=9, delay=1),  # differing copies: the first counts
            _event(5, 59, user=10, name="first_visit"), _event(None, 0, user=11)]
    found = {r.event_id: r for r in clean_with_sessions(spark.createDataFrame(rows, COLUMNS)).collect()}
    start = lambda k: found[k].session_start - dt.datetime(2026, 3, 1, 23, 0)
    assert len(found) == 6 and found[1].first_received_at == found[1].ts
    assert start(1) == start(2) == dt.timedelta(minutes=45) and found[2].segment == "Blog"
    assert start(3) == dt.timedelta(minutes=100) and found[3].segment == "Ecommerce"
    assert found[1].session_end == found[2].ts and str(found[2].event_date) == "2026-03-02"
    assert (found[4].user_id, found[4].page_url) == (9, "/late")
    assert [k for k, r in found.items() if r.is_bot] == [5]
