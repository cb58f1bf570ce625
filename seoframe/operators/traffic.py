"""Web analytics: clean events, sessions and the dashboard's traffic reports.

Sessionization is skew-tolerant: events are ordered inside (user, day)
chunks, so one very active user is spread over many tasks, and only one row
per chunk takes part in the per-user pass that links sessions across
midnight.  Reports aggregate sessions and events with partial (map-side)
aggregation; the only small single-task windows run over per-day rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.dates import between_days, utc_date
from ..functions.urls import is_blog, segment, segment_name

EVENT_COLUMNS = ("event_id", "user_id", "ts", "first_received_at", "event_date", "event_name", "page_url",
                 "source", "medium", "device", "browser", "country", "city", "item_id", "quantity", "revenue")

SESSION_COLUMNS = ("user_id", "session_start", "session_end", "n_events", "n_page_views", "landing_page",
                   "source", "medium", "device", "browser", "country", "city", "duration_s", "has_purchase",
                   "engaged", "is_new", "segment")

DIMENSION_COLUMNS = ("page_url", "source", "medium", "device", "browser", "country", "city")


def arrival_order():
    """The order in which copies of an event arrived; of copies that came at once, the same is always first."""
    tie = F.xxhash64("user_id", "ts", "event_name", "page_url", "source", "device", "browser")
    return F.when(F.col("received_at").isNotNull(), F.struct("received_at", tie))


def first_copies(raw: DataFrame, kept: Column) -> DataFrame:
    """For each event id, ``kept`` (as ``e``) of the copy that arrived first.

    ``_id`` and ``_no_id`` stand for the id in joins, which would lose an event without one.
    """
    return (raw.groupBy(F.coalesce("event_id", F.lit(0)).alias("_id"), F.col("event_id").isNull().alias("_no_id"))
            .agg(F.min_by(kept, arrival_order()).alias("e"), F.min("received_at").alias("first_received_at"))
            .withColumn("event_id", F.when(~F.col("_no_id"), F.col("_id"))))


def dedup_events(raw: DataFrame) -> DataFrame:
    """One row per event id; copies differ only in arrival time, the earliest is kept."""
    kept = F.struct(*[c for c in raw.columns if c not in ("event_id", "received_at")])
    return (first_copies(raw, kept).select("event_id", "e.*", "first_received_at")
            .withColumn("event_date", utc_date("ts"))
            .select(*EVENT_COLUMNS))


def _micros(c):
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def assign_sessions(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Adds ``session_start`` to each event: a new session starts after more than the gap."""
    gap = settings.session_gap_s * 1_000_000
    ev = events.withColumn("_chunk", utc_date("ts"))
    w = Window.partitionBy("user_id", "_chunk").orderBy("ts", "event_id")
    ev = ev.withColumn("_prev", F.lag("ts").over(w))
    ev = ev.withColumn("_local_start",
                       F.when(F.col("_prev").isNotNull() & ((_micros("ts") - _micros("_prev")) > gap), F.col("ts")))
    ev = ev.withColumn("_run_start", F.max("_local_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = ev.groupBy("user_id", "_chunk").agg(
        F.min("ts").alias("_cmin"), F.max("ts").alias("_cmax"), F.max("_local_start").alias("_clast"))
    wu = Window.partitionBy("user_id").orderBy("_chunk")
    chunks = chunks.withColumn("_pmax", F.lag("_cmax").over(wu))
    opens = F.col("_pmax").isNull() | ((_micros("_cmin") - _micros("_pmax")) > gap)
    chunks = chunks.withColumn("_opens", opens).withColumn(
        "_chunk_last", F.coalesce(F.col("_clast"), F.when(F.col("_opens"), F.col("_cmin"))))
    chunks = chunks.withColumn(
        "_carried", F.last("_chunk_last", ignorenulls=True).over(wu.rowsBetween(Window.unboundedPreceding, -1)))
    chunks = chunks.select("user_id", "_chunk",
                           F.when(F.col("_opens"), F.col("_cmin")).otherwise(F.col("_carried")).alias("_entry"))
    return (ev.join(chunks, ["user_id", "_chunk"])
            .withColumn("session_start", F.coalesce("_run_start", "_entry"))
            .drop("_chunk", "_prev", "_local_start", "_run_start", "_entry"))


def session_spans(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Start, end, segment and bot flag of each session; equal copies of events change nothing.

    Each user's events are ordered day by day.  Of a day, only its runs of
    activity, at most one per gap, take part in the pass that links days.
    """
    gap = settings.session_gap_s * 1_000_000
    so_far = lambda w: w.rowsBetween(Window.unboundedPreceding, 0)
    # of an event or a run, what the session takes over if it is its first
    first = lambda c: F.max(F.when(F.col("_first"), F.col(c))).alias(c)
    begins = lambda start, last_end, w: F.coalesce(_micros(start) - _micros(F.lag(last_end).over(w)) > gap, F.lit(True))

    in_day = Window.partitionBy("user_id", "_day").orderBy("ts", "event_id")
    runs = (events.select("user_id", "ts", "event_id", utc_date("ts").alias("_day"), is_blog("page_url", settings).alias("in_blog"),
                          F.coalesce(is_bot_client(), F.lit(False)).alias("bot_client"),
                          (F.col("event_name") == "first_visit").alias("first_visit"))
            .withColumn("_first", begins("ts", "ts", in_day))
            .withColumn("_run", F.count_if("_first").over(so_far(in_day)))
            .groupBy("user_id", "_day", "_run").agg(
                F.min("ts").alias("start"), F.max("ts").alias("end"), F.bool_and("first_visit").alias("first_visit"),
                first("in_blog"), first("bot_client")))
    of_user = Window.partitionBy("user_id").orderBy("start")
    found = (runs.drop("_day", "_run").withColumn("_first", begins("start", "end", of_user))
             .withColumn("_session", F.count_if("_first").over(so_far(of_user)))
             .groupBy("user_id", "_session").agg(
                 F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.bool_and("first_visit").alias("first_visit"), first("in_blog"), first("bot_client")))
    no_time = _micros("session_end") - _micros("session_start") < 1_000_000
    return found.select("user_id", "session_start", "session_end", segment_name("in_blog").alias("segment"),
                        F.coalesce(F.col("bot_client") & no_time & F.col("first_visit"), F.lit(False)).alias("is_bot"))


def sessions_from_events(sessioned: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Session rows, plus ``all_first_visit`` (every event is a first visit) for bot checks."""
    first = F.min_by(F.struct(*DIMENSION_COLUMNS), F.struct("ts", "event_id"))
    # saved events know the segment of their session; many reports then need no text of the first event
    known = [F.bool_or(F.col("segment") == "Blog").alias("in_blog")] if "segment" in sessioned.columns else []
    of_session = segment_name("in_blog") if known else segment(F.col("f.page_url"), settings)
    agg = sessioned.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_name") == "page_view").alias("n_page_views"),
        first.alias("f"),
        F.bool_or(F.col("event_name") == "purchase").alias("has_purchase"),
        F.bool_or(F.col("event_name") == "first_visit").alias("is_new"),
        F.bool_and(F.col("event_name") == "first_visit").alias("all_first_visit"),
        F.sum(F.when(F.col("event_name") == "purchase", F.coalesce("revenue", F.lit(0)))).alias("revenue"), *known,
    )
    duration = (_micros("session_end") - _micros("session_start")) / F.lit(1e6)
    return agg.select(
        "user_id", "session_start", "session_end", "n_events", "n_page_views",
        F.col("f.page_url").alias("landing_page"),
        *[F.col(f"f.{c}").alias(c) for c in DIMENSION_COLUMNS[1:]],
        duration.alias("duration_s"), "has_purchase",
        ((duration > 10) | (F.col("n_page_views") >= 2) | F.col("has_purchase")).alias("engaged"),
        "is_new", of_session.alias("segment"), "all_first_visit",
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


def sessionize(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return sessions_from_events(assign_sessions(events, settings), settings).select(*SESSION_COLUMNS)


def in_period(c, start: str, end: str):
    """Whether a timestamp's UTC day lies in the period."""
    return between_days(utc_date(c), start, end)


def audience_kpis(sessions: DataFrame, start: str, end: str) -> DataFrame:
    ecom = sessions.filter(F.col("segment") == "Ecommerce")
    per_user = ecom.groupBy("user_id").agg(
        F.count_if(in_period("session_start", start, end)).alias("n"),
        F.min("session_start").alias("first_start"),
    )
    return per_user.agg(
        F.count_if(F.col("n") > 0).alias("total_users"),
        F.count_if((F.col("n") > 0) & in_period("first_start", start, end)).alias("new_users"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("sessions"),
    ).select("total_users", "new_users", "sessions",
             F.try_divide(F.col("sessions").cast("double"), F.col("total_users")).alias("sessions_per_user"))


def engagement_kpis(sessions: DataFrame, start: str, end: str) -> DataFrame:
    s = sessions.filter((F.col("segment") == "Ecommerce") & in_period("session_start", start, end))
    agg = s.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("engaged").alias("engaged_sessions"),
        F.sum("n_events").alias("_events"),
        F.avg("duration_s").alias("avg_duration_s"),
    )
    rate = F.try_divide(F.col("engaged_sessions").cast("double"), F.col("sessions"))
    return agg.select(
        "sessions", "engaged_sessions", rate.alias("engagement_rate"),
        (F.lit(1.0) - rate).alias("bounce_rate"),
        F.try_divide(F.col("_events").cast("double"), F.col("sessions")).alias("events_per_session"),
        "avg_duration_s",
    )


def ecommerce_totals(ecom_events: DataFrame, start: str, end: str) -> DataFrame:
    e = ecom_events.filter(in_period("ts", start, end))
    is_purchase = F.col("event_name") == "purchase"
    return e.agg(
        F.coalesce(F.sum(F.when(is_purchase, F.coalesce("revenue", F.lit(0)))), F.lit(0))
        .cast("decimal(18,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(is_purchase, F.coalesce("quantity", F.lit(0)))), F.lit(0)).cast("bigint")
        .alias("items_purchased"),
        F.count_if(F.col("event_name") == "view_item").alias("items_viewed"),
        F.count_if(F.col("event_name") == "add_to_cart").alias("items_added"),
    )


def conversion_ratios(kpis: DataFrame) -> DataFrame:
    d = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return kpis.select(
        d("items_added", "items_viewed").alias("cart_per_view"),
        d("items_purchased", "items_added").alias("purchase_per_cart"),
        d("items_purchased", "items_viewed").alias("purchase_per_view"),
    )


FUNNEL_STEPS = ((1, "view_item"), (2, "add_to_cart"), (3, "begin_checkout"), (4, "purchase"))


def event_funnel(ecom_events: DataFrame, start: str, end: str) -> DataFrame:
    """Event volume per checkout step with the rate over the previous step, plus cart removals."""
    e = ecom_events.filter(in_period("ts", start, end))
    names = [n for _, n in FUNNEL_STEPS] + ["remove_from_cart"]
    counts = e.agg(*[F.count_if(F.col("event_name") == n).alias(n) for n in names])
    rows = [F.struct(F.lit(0).alias("step_no"), F.lit("remove_from_cart").alias("event_name"),
                     F.col("remove_from_cart").alias("n"),
                     F.try_divide(F.col("remove_from_cart").cast("double"),
                                  F.nullif(F.col("add_to_cart"), F.lit(0))).alias("rate"))]
    prev = None
    for no, name in FUNNEL_STEPS:
        rate = (F.lit(None).cast("double") if prev is None
                else F.try_divide(F.col(name).cast("double"), F.nullif(F.col(prev), F.lit(0))))
        rows.append(F.struct(F.lit(no).alias("step_no"), F.lit(name).alias("event_name"),
                             F.col(name).alias("n"), rate.alias("rate")))
        prev = name
    return counts.select(F.explode(F.array(*rows)).alias("r")).select(
        F.col("r.step_no").cast("int").alias("step_no"), "r.event_name",
        F.col("r.n").cast("bigint").alias("n"), "r.rate")


def _unpivot_dims(sessions: DataFrame, dims: dict[str, str], extra: list[str]) -> DataFrame:
    return sessions.select(*extra, F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(col).cast("string").alias("value"))
        for name, col in dims.items()
    ])).alias("d")).select(*extra, "d.dimension", "d.value")


def traffic_breakdown(sessions: DataFrame, start: str, end: str) -> DataFrame:
    s = sessions.filter((F.col("segment") == "Ecommerce") & in_period("session_start", start, end))
    dims = {d: d for d in ("device", "source", "browser", "city", "landing_page")}
    long = _unpivot_dims(s, dims, ["user_id", "is_new"])
    return long.groupBy("dimension", "value").agg(
        F.count_distinct(F.when(F.col("is_new"), F.col("user_id"))).alias("new_users"),
        F.count(F.lit(1)).alias("sessions"),
    )


def is_bot_client():
    """How the bots arrive: directly, in Chrome on a desktop."""
    return (F.col("source") == "(direct)") & (F.col("device") == "desktop") & (F.col("browser") == "Chrome")


def is_bot_session():
    """The bots' signature: a direct first visit of no duration in Chrome on a desktop."""
    return F.coalesce(is_bot_client() & (F.col("duration_s") < 1) & F.col("all_first_visit"), F.lit(False))


def bot_sessions(sessions_full: DataFrame) -> DataFrame:
    return sessions_full.select("user_id", "session_start", is_bot_session().alias("is_bot"))


def _median(c):
    return F.percentile(F.col(c), F.lit(0.5))


def daily_new_users(sessions: DataFrame) -> DataFrame:
    """New users per day over every day from the first to the last session day (zeros kept)."""
    ecom = sessions.filter(F.col("segment") == "Ecommerce").withColumn("day", utc_date("session_start"))
    per_day = ecom.groupBy("day").agg(F.count_distinct(F.when(F.col("is_new"), F.col("user_id"))).alias("new_users"))
    # one row holds all days, so that sessions are read once
    known = per_day.agg(F.map_from_entries(F.collect_list(F.struct("day", "new_users"))).alias("known"),
                        F.sequence(F.min("day"), F.max("day")).alias("days"))
    return known.select("known", F.explode("days").alias("day")).select(
        "day", F.coalesce(F.try_element_at("known", "day"), F.lit(0)).alias("new_users"))


def traffic_spikes(sessions: DataFrame, ecom_events: DataFrame, k: float = 3.0) -> DataFrame:
    """Runs of consecutive days whose new users exceed k times the median day, with revenue."""
    daily = daily_new_users(sessions)
    # day-level rows only: one window over at most a few thousand days
    all_days = Window.partitionBy(F.lit(0))
    marked = daily.withColumn("_med", F.percentile(F.col("new_users"), F.lit(0.5)).over(all_days))
    spikes = marked.filter(F.col("new_users") > F.lit(k) * F.col("_med"))
    grp = F.date_sub(F.col("day"), F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("day")).cast("int"))
    runs = spikes.withColumn("_grp", grp).groupBy("_grp").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("n_days"), F.sum("new_users").cast("bigint").alias("new_users"))
    rev_day = (ecom_events.filter(F.col("event_name") == "purchase")
               .groupBy(utc_date("ts").alias("day"))
               .agg(F.sum(F.coalesce("revenue", F.lit(0))).alias("rev")))
    run_days = runs.select("start_day", F.explode(F.sequence("start_day", "end_day")).alias("day"))
    rev = run_days.join(rev_day, "day", "left").groupBy("start_day").agg(F.sum("rev").alias("revenue"))
    return runs.join(rev, "start_day", "left").select(
        "start_day", "end_day", "n_days", "new_users",
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def spike_profile(sessions: DataFrame, spikes: DataFrame) -> DataFrame:
    """Share of each dimension value inside spike days against outside them."""
    days = spikes.select(F.explode(F.sequence("start_day", "end_day")).alias("_day")).distinct()
    ecom = sessions.filter(F.col("segment") == "Ecommerce").withColumn("_day", utc_date("session_start"))
    # spike days are a handful of calendar days: bounded, so broadcast
    marked = ecom.join(F.broadcast(days.withColumn("_in", F.lit(True))), "_day", "left") \
        .withColumn("_in", F.coalesce("_in", F.lit(False)))
    dims = {"landing_page": "landing_page", "source": "source", "device": "device",
            "browser": "browser", "country": "country", "city": "city"}
    long = _unpivot_dims(marked, dims, ["_in"])
    counts = long.groupBy("dimension", "value").agg(
        F.count_if("_in").alias("n_in"), F.count_if(~F.col("_in")).alias("n_out"))
    per_dim = Window.partitionBy("dimension")
    return counts.select(
        "dimension", "value",
        F.try_divide(F.col("n_in").cast("double"), F.nullif(F.sum("n_in").over(per_dim), F.lit(0))).alias("share_in"),
        F.try_divide(F.col("n_out").cast("double"), F.nullif(F.sum("n_out").over(per_dim), F.lit(0))).alias("share_out"),
    )


def traffic_by_day(sessions: DataFrame, ecom_events: DataFrame) -> DataFrame:
    """Traffic and e-commerce totals of each day with Ecommerce sessions or events."""
    s = (sessions.filter(F.col("segment") == "Ecommerce").groupBy(utc_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("is_new"), F.col("user_id"))).alias("new_users"),
        F.count_if("engaged").alias("engaged_sessions")))
    is_purchase = F.col("event_name") == "purchase"
    e = ecom_events.groupBy(utc_date("ts").alias("day")).agg(
        F.sum(F.when(is_purchase, F.coalesce("revenue", F.lit(0)))).alias("revenue"),
        F.sum(F.when(is_purchase, F.coalesce("quantity", F.lit(0)))).alias("items_purchased"),
        F.count_if(F.col("event_name") == "view_item").alias("items_viewed"),
        F.count_if(F.col("event_name") == "add_to_cart").alias("items_added"))
    z = lambda c, t="bigint": F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
    return s.join(e, "day", "full").select(
        "day", z("sessions"), z("users"), z("new_users"), z("engaged_sessions"),
        z("revenue", "decimal(18,2)"), z("items_purchased"), z("items_viewed"), z("items_added"))


def every_day(by_day: DataFrame, start: str, end: str) -> DataFrame:
    """One row for each day of the period; days without data count 0."""
    days = by_day.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    return days.join(by_day, "day", "left").fillna(0)


def approx_distinct_users(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct users per (day, device) from mergeable HLL sketches.

    Sketches combine across tasks and days, so the same state can roll up to
    weeks or months without touching events again.  Small groups stay in the
    sketch's exact list mode.
    """
    return events.groupBy("event_date", "device").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_k)).cast("double").alias("users_est"))


def approx_duration_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    s = sessions.filter(F.col("segment") == "Ecommerce")
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return s.groupBy("device").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "device", "n", F.col("q")[0].cast("double").alias("p50_est"),
        F.col("q")[1].cast("double").alias("p90_est"), F.col("q")[2].cast("double").alias("p99_est"))


def default_period(as_of: str = "2026-06-30", days: int = 28) -> tuple[str, str]:
    end = dt.date.fromisoformat(as_of)
    return (end - dt.timedelta(days=days - 1)).isoformat(), end.isoformat()
