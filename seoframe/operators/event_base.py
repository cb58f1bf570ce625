"""The saved table of clean events from which all traffic reports start.

Each event carries its session's start and end, segment and bot flag, so a
report needs neither the raw deliveries nor the walk through each user's events.
A load reads and rewrites only the days that it changes: it finds the sessions
which new events may join, works those out anew, and leaves all others alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.dates import utc_date
from ..session import checkpoint_dir
from ..sources.versioned import VersionedTable
from . import traffic as T

SESSION_OF_EVENT = ("session_start", "session_end", "segment", "is_bot")
BASE_COLUMNS = T.EVENT_COLUMNS + SESSION_OF_EVENT
_KEY = ["user_id", "session_start"]
EVENTS_TOGETHER = 500_000  # about as many events of a day are sorted and written by one task


def _settle_copies(raw: DataFrame) -> DataFrame:
    """Leaves one copy, the first to arrive, of every event whose copies differ in more than their arrival.

    Copies of other events stay in.  As good deliveries hold no such events, only
    a hash of each row is shuffled to find them, and whole rows only if there are any.
    """
    content = [c for c in raw.columns if c not in ("event_id", "received_at")]
    mark = F.xxhash64(*content, *[F.col(c).isNull() for c in content])
    mixed = (raw.groupBy("event_id").agg(F.min(mark).alias("low"), F.max(mark).alias("high"))
             .where("event_id IS NULL OR low != high").select(F.col("event_id").alias("_mixed")).checkpoint())
    if mixed.isEmpty():
        return raw
    is_mixed = F.col("event_id").eqNullSafe(F.col("_mixed"))
    first = T.first_copies(raw.join(mixed, is_mixed, "left_semi"), F.struct(*content))
    return raw.join(mixed, is_mixed, "left_anti").unionByName(
        first.select("event_id", "e.*", F.col("first_received_at").alias("received_at")))


def clean_with_sessions(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per event id with the start, end, segment and bot flag of the session that holds it.

    The rows of a day lie in one partition, or in a few where it has very many.
    Sessions are found from a few small columns.  Each is then put among its
    events, which take its values from there; so whole events are shuffled only once.
    """
    checkpoint_dir(raw.sparkSession)
    events = (_settle_copies(raw.where("received_at IS NOT NULL")).where("user_id IS NOT NULL AND ts IS NOT NULL")
              .withColumn("event_date", utc_date("ts")))
    busiest = events.groupBy("event_date").count().agg(F.max("count")).first()[0] or 0
    piece = F.pmod(F.xxhash64("user_id"), F.lit(1 + busiest // EVENTS_TOGETHER))

    sessions = T.session_spans(events, settings)
    start_day, day = utc_date("session_start"), F.col("event_date")
    starts = (sessions.withColumn("event_date", F.explode(F.sequence(start_day, utc_date("session_end"))))
              # on later days the session goes before all events
              .select("user_id", "event_date", F.when(day == start_day, F.col("session_start")).alias("ts"),
                      F.struct(*SESSION_OF_EVENT).alias("_session")))
    is_event = F.col("_session").isNull()
    in_order = (Window.partitionBy("event_date", "_piece", "user_id")
                .orderBy("ts", is_event, "event_id", "received_at"))
    session = F.last("_session", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    is_copy = F.coalesce(F.lag("event_id").over(in_order) == F.col("event_id"), F.lit(False))
    return (events.unionByName(starts, allowMissingColumns=True).withColumn("_piece", piece)
            .repartition("event_date", "_piece")
            .withColumns({"_of": session, "_copy": is_copy}).where(is_event & ~F.col("_copy"))
            .withColumnRenamed("received_at", "first_received_at").select(*T.EVENT_COLUMNS, "_of.*"))


def with_sessions(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """As ``clean_with_sessions`` for events that are clean already."""
    return clean_with_sessions(events.drop("event_date").withColumnRenamed("first_received_at", "received_at"), settings)


def _days(rows: DataFrame, *columns: str) -> list[dt.date]:
    """All days between the earliest and latest date of each row; one value per calendar day."""
    first, last = columns[0], columns[-1]
    found = rows.select(F.explode(F.sequence(utc_date(first), utc_date(last))).alias("day")).distinct().collect()
    return sorted(row.day for row in found)


def load_events(table: VersionedTable, raw: DataFrame, settings: Settings = DEFAULT) -> None:
    """Adds a delivery of raw events to the saved table, which is split by ``event_date``.

    Deliveries may come in any order and more than once: the table depends only
    on all events delivered so far.  Copies of an event may differ only in their
    arrival time.
    """
    if not table.version:
        if not raw.isEmpty():
            table.replace(clean_with_sessions(raw, settings), together=True)
        return
    checkpoint_dir(raw.sparkSession)
    new = T.dedup_events(raw).checkpoint()
    near = {day + dt.timedelta(days=k) for day in _days(new, "ts") for k in (-1, 0, 1)}
    stored = table.read(near)
    if stored is None:
        if near:
            table.replace(with_sessions(new, settings), together=True)
        return

    # sessions that a new event may reach have an event on its day or a neighbouring one
    touched = (stored.join(new.select("user_id").distinct(), "user_id", "left_semi")
               .select(*_KEY, "session_end").distinct().checkpoint())
    held = table.read({*near, *_days(touched, "session_start", "session_end")})
    old = held.join(touched.select(*_KEY), _KEY, "left_semi")
    all_rows = old.select(*T.EVENT_COLUMNS).unionByName(new).withColumnRenamed("first_received_at", "received_at")
    before = old.select("event_id", F.struct(*BASE_COLUMNS[1:]).alias("before"))
    revised = (clean_with_sessions(all_rows.drop("event_date"), settings).join(before, "event_id", "left")
               .withColumn("changed", ~F.struct(*BASE_COLUMNS[1:]).eqNullSafe(F.col("before")))
               .drop("before").checkpoint())
    changed = _days(revised.where("changed"), "ts")
    if not changed:
        return
    rows = revised.where(F.col("event_date").isin(*changed)).select(*BASE_COLUMNS)
    rest = table.read(changed)
    if rest is not None:
        rows = rows.unionByName(rest.join(touched.select(*_KEY), _KEY, "left_anti").select(*BASE_COLUMNS))
    table.replace(rows, changed)


def refresh_days(events: VersionedTable, target: VersionedTable, summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Brings a table of daily figures up to date: works out again the days whose events changed since last time."""
    now, changed = events.version, events.changed_since(target.source)
    if changed:
        target.replace(summarise(events.read(changed)), changed, now)


def refresh_daily_traffic(events: VersionedTable, target: VersionedTable, settings: Settings = DEFAULT) -> None:
    """As ``refresh_days`` for the daily traffic totals, which also count sessions that end on a later day."""
    now, changed = events.version, events.changed_since(target.source)
    if not changed:
        return
    starts = utc_date("session_start")
    days = {row.day for row in events.read(changed).select(starts.alias("day")).distinct().collect()}
    days |= {dt.date.fromisoformat(day) for day in changed}
    rows = events.read({*days, *_days(events.read(days), "session_start", "session_end")})
    sessions = T.sessions_from_events(rows.where(starts.isin(*days)), settings)
    sold = rows.where(F.col("event_date").isin(*days) & (F.col("segment") == "Ecommerce"))
    target.replace(T.traffic_by_day(sessions, sold), days, now)
