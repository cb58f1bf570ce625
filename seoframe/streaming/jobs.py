"""Continuous loading of analytics events and search exports (Structured Streaming).

Each job reads arriving files of one table as a file stream.  Every micro-batch
is merged into a saved table that switches to its new state in one step, and
merging the same rows again changes nothing; so a batch that was stopped halfway
is simply merged again.  Tables of daily figures note which state of the events
they reflect and work out only the days that changed since.

A job's tables and progress lie in a folder under ``spark.checkpoint.dir`` that
the next call on the same input finds again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.dates import utc_date
from ..operators import search as S, traffic as T
from ..operators.event_base import load_events, refresh_daily_traffic, refresh_days
from ..plans.analytics import DASHBOARD_SPAN
from ..session import checkpoint_dir
from ..sources.tables import first_file, table_path
from ..sources.versioned import VersionedTable

MAX_LATENESS_DAYS = 14
FUNNEL_NAMES = ("view_item", "add_to_cart", "begin_checkout", "purchase", "remove_from_cart")


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one input table as they land in its folder, or beside its first file in ``root``."""
    static = spark.read.parquet(table_path(spark, root, name))
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}{{,*.parquet}}")


def kept_events(stream: DataFrame) -> DataFrame:
    """Drops rows received more than the allowed lateness after their event time."""
    late = F.unix_micros("received_at") - F.unix_micros("ts") > F.lit(MAX_LATENESS_DAYS * 86_400 * 1_000_000)
    return stream.filter(~late)


def run_merges(stream: DataFrame, merge: Callable[[DataFrame], None], folder: str, once: bool = True):
    """Hands each micro-batch to ``merge`` and keeps the progress under ``folder``; returns the running query.

    With ``once`` it stops when all files that are there have been merged.
    """
    checkpoint_dir(stream.sparkSession)
    writer = (stream.writeStream.foreachBatch(lambda batch, _: merge(batch))
              .option("checkpointLocation", f"{folder}/progress"))
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def run_folder(spark: SparkSession, root: str, name: str, job: str) -> str:
    """Where a job on this input keeps its tables and progress; a table that was replaced gets a new folder."""
    known = hashlib.sha1(f"{root} {first_file(spark, root, name)}".encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{job}-{known}"


class EventStream:
    """The clean events that have arrived, each with its session, and daily figures taken from them."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> None:
        self.folder, self.settings = folder, settings
        self.events = VersionedTable(spark, f"{folder}/events", "event_date")
        self.daily = VersionedTable(spark, f"{folder}/daily_traffic", "day")
        self.funnel = VersionedTable(spark, f"{folder}/funnel_counts", "event_date")
        self.hourly = VersionedTable(spark, f"{folder}/hourly_new_users", "day")

    def update_events(self) -> None:
        """Nothing to do beyond the merge of the events themselves."""

    def update_daily(self) -> None:
        refresh_daily_traffic(self.events, self.daily, self.settings)

    def update_funnel(self) -> None:
        in_blog = F.coalesce(F.col("page_url").contains(self.settings.blog_marker), F.lit(False))
        refresh_days(self.events, self.funnel, lambda events: (
            events.filter(F.col("event_name").isin(*FUNNEL_NAMES) & ~in_blog)
            .groupBy("event_date", "event_name").agg(F.count(F.lit(1)).alias("n"))))

    def update_hourly(self) -> None:
        hour = F.timestamp_seconds(F.floor(F.unix_micros("ts") / 3_600_000_000) * 3600)
        refresh_days(self.events, self.hourly, lambda events: (
            events.filter(F.col("event_name") == "first_visit").groupBy(hour.alias("hour_start"))
            .agg(F.count_distinct("user_id").alias("new_users")).withColumn("day", utc_date("hour_start"))))

    def run(self, stream: DataFrame, update: Callable[[], None], once: bool = True):
        """Merges arriving events and calls ``update``, one of the methods above, after each batch."""
        def merge(batch: DataFrame) -> None:
            load_events(self.events, batch, self.settings)
            update()

        return run_merges(kept_events(stream), merge, self.folder, once)


def spike_alerts(hourly: DataFrame, min_new_users: int = 20, factor: float = 5.0) -> DataFrame:
    """Hours with at least ``min_new_users`` new visitors and over ``factor`` x the last week's median."""
    span = hourly.agg(F.min("hour_start").alias("a"), F.max("hour_start").alias("b"))
    hours = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    full = hours.join(hourly.select("hour_start", "new_users"), "hour_start", "left").fillna(0, ["new_users"])
    # one row per hour: a bounded, single-task ordered window
    w = Window.orderBy("hour_start").rowsBetween(-168, -1)
    prev = F.array_sort(F.collect_list("new_users").over(w))
    n = F.size(prev)
    mid = F.try_element_at(prev, (n / 2 + 1).cast("int"))
    lo = F.try_element_at(prev, (n / 2).cast("int"))
    median = F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, mid.cast("double")) \
        .otherwise((lo + mid) / 2.0)
    out = full.withColumn("baseline", median)
    alert = F.coalesce((F.col("new_users") >= min_new_users) & (F.col("new_users") > F.lit(factor) * F.col("baseline")),
                       F.lit(False))
    return out.filter(F.col("new_users") > 0).select(
        "hour_start", F.col("new_users").cast("bigint"), "baseline", alert.alias("alert"))


def run_search_stream(stream: DataFrame, folder: str, once: bool = True) -> VersionedTable:
    """Merges arriving search exports into the fact table under ``folder``."""
    facts = VersionedTable(stream.sparkSession, f"{folder}/facts", "day")
    run_merges(stream, lambda batch: S.merge_search_facts(facts, batch), folder, once)
    return facts


def _events(spark: SparkSession, root: str, job: str) -> EventStream:
    """Brings one job's tables up to date with all files of the events that have arrived."""
    events = EventStream(spark, run_folder(spark, root, "web_events", job))
    events.run(table_stream(spark, root, "web_events"), getattr(events, f"update_{job}"))
    return events


def stream_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root, "events").events.read().select(*T.EVENT_COLUMNS)


def stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    events = _events(spark, root, "events").events.read()
    return T.sessions_from_events(events).select(*T.SESSION_COLUMNS)


def stream_daily_kpis(spark: SparkSession, root: str, start: str = DASHBOARD_SPAN[0], end: str = DASHBOARD_SPAN[1]) -> DataFrame:
    return T.every_day(_events(spark, root, "daily").daily.read(), start, end)


def stream_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root, "funnel").funnel.read().select("event_date", "event_name", "n")


def stream_spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    return spike_alerts(_events(spark, root, "hourly").hourly.read())


def stream_search_upsert(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, root, "search_stats", "search")
    return run_search_stream(table_stream(spark, root, "search_stats"), folder).read().select(*S.FACT_COLUMNS)


# ---- reference SQL (DuckDB): the final tables equal the batch jobs over kept events ----

def _kept(sql: str) -> str:
    kept = f"FROM web_events WHERE epoch_us(received_at) - epoch_us(ts) <= {MAX_LATENESS_DAYS * 86_400 * 1_000_000} GROUP BY event_id"
    return sql.replace("FROM web_events GROUP BY event_id", kept, 1)


def _reference_sql():
    from ..plans import analytics as A

    dedup = _kept(A.EVENT_DEDUP_LOAD_SQL)
    sessions = _kept(A.SESSIONIZE_SQL)
    daily = ("SELECT day, sessions, users, new_users, engaged_sessions, revenue, items_purchased, items_viewed, "
             "items_added FROM (" + _kept(A.DAILY_KPI_TABLE_SQL) + ") t")
    names = ", ".join(f"'{n}'" for n in FUNNEL_NAMES)
    funnel = _kept(A._SESSIONS_SQL) + f"""
SELECT (ts AT TIME ZONE 'UTC')::DATE AS event_date, event_name, count(*)::BIGINT AS n
FROM ev WHERE event_name IN ({names}) AND NOT coalesce(contains(page_url, '/blog/'), false)
GROUP BY 1, 2
"""
    alerts = _kept(A._SESSIONS_SQL) + """
, fv AS (SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, user_id FROM ev WHERE event_name = 'first_visit'),
hours AS (SELECT unnest(generate_series((SELECT min(hour_start) FROM fv), (SELECT max(hour_start) FROM fv), INTERVAL 1 HOUR)) AS hour_start),
h AS (
  SELECT hours.hour_start, coalesce(n, 0) AS new_users FROM hours
  LEFT JOIN (SELECT hour_start, count(DISTINCT user_id) AS n FROM fv GROUP BY 1) c USING (hour_start)
), b AS (
  SELECT *, quantile_cont(new_users, 0.5) OVER (ORDER BY hour_start ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS baseline
  FROM h
)
SELECT hour_start AT TIME ZONE 'UTC' AS hour_start, new_users::BIGINT AS new_users, baseline,
       coalesce(new_users >= 20 AND new_users > 5 * baseline, false) AS alert
FROM b WHERE new_users > 0
"""
    return dedup, sessions, daily, funnel, alerts, A.SEARCH_STATS_UPSERT_SQL


(STREAM_EVENT_DEDUP_SQL, STREAM_SESSIONS_SQL, STREAM_DAILY_KPIS_SQL, STREAM_FUNNEL_COUNTS_SQL,
 STREAM_SPIKE_ALERTS_SQL, STREAM_SEARCH_UPSERT_SQL) = _reference_sql()
