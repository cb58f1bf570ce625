"""What visitors did across sessions: visits before a purchase, books left in the cart, broken-off checkouts.

All jobs take the saved events that know their session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.asof import latest_so_far
from ..functions.dates import between_days
from ..functions.urls import page_type, url_norm, url_path
from .traffic import in_period
from .vitals import FIELD_THRESHOLDS, exact_percentile, rating

_DAY = 86_400_000_000
CART_EVENTS = ("add_to_cart", "remove_from_cart", "purchase")


def ecommerce(events: DataFrame) -> DataFrame:
    return events.filter(F.col("segment") == "Ecommerce")


def revenue_attribution(events: DataFrame, start: str, end: str, days: int = 90) -> DataFrame:
    """Purchases and revenue per source and medium, credited to the last and to the first visit that brought the buyer.

    Visits count when they start up to ``days`` before the purchase and have a
    source other than direct; the visit of the purchase is one of them.  A
    purchase without any is direct.  The first of these visits is found like the
    last one, by looking back along reversed time from the edge of the period.
    """
    first_day = (dt.date.fromisoformat(start) - dt.timedelta(days=days + 1)).isoformat()
    recent = ecommerce(events).filter(between_days(F.col("event_date"), first_day, "9999-12-31"))
    opening = F.min_by(F.struct("source", "medium"), F.struct("ts", "event_id")).alias("o")
    visits = (recent.groupBy("user_id", "session_start").agg(opening)
              .where("o.source IS NOT NULL AND o.source != '(direct)'")
              .select("user_id", F.unix_micros("session_start").alias("at"), F.lit(0).alias("kind"),
                      F.lit(None).cast("bigint").alias("event_id"), F.lit(None).cast("decimal(18,2)").alias("revenue"),
                      F.struct(F.unix_micros("session_start").alias("start"), "o.source", "o.medium").alias("visit")))
    purchases = (recent.filter((F.col("event_name") == "purchase") & in_period("ts", start, end))
                 .select("user_id", F.unix_micros("ts").alias("at"), F.lit(1).alias("kind"), "event_id",
                         F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
                         F.lit(None).cast(visits.schema["visit"].dataType).alias("visit")))
    reach = F.lit(days * _DAY)

    def touch(name: str, at) -> DataFrame:
        rows = visits.unionByName(purchases).withColumn("at", at)
        found = latest_so_far(rows, "user_id", ["at", "kind", "event_id"], "visit", F.floor(F.col("at") / (30 * _DAY)), name)
        return found.where("kind = 1")

    last = touch("touch", F.col("at")).withColumn("reached", F.col("touch.start") >= F.col("at") - reach)
    first = (touch("touch", F.when(F.col("kind") == 0, -F.col("at")).otherwise(reach - F.col("at")))
             .withColumn("reached", F.col("touch.start") <= reach - F.col("at")))

    def credit(found: DataFrame, is_last: bool) -> DataFrame:
        reached = F.coalesce("reached", F.lit(False))
        return found.select(
            F.when(reached, F.col("touch.source")).otherwise("(direct)").alias("source"),
            F.when(reached, F.col("touch.medium")).otherwise("(none)").alias("medium"),
            "revenue", F.lit(is_last).alias("is_last"))

    def of(is_last: bool, tag: str) -> list:
        own = F.col("is_last") if is_last else ~F.col("is_last")
        return [F.count_if(own).alias(f"purchases_{tag}"),
                F.coalesce(F.sum(F.when(own, F.col("revenue"))), F.lit(0)).cast("decimal(18,2)").alias(f"revenue_{tag}")]

    return credit(last, True).unionByName(credit(first, False)).groupBy("source", "medium").agg(
        *of(True, "last"), *of(False, "first"))


def current_prices(feed: DataFrame) -> DataFrame:
    """Each product's price in its latest row over all languages; of equally late rows the highest."""
    return feed.groupBy(F.col("product_id").alias("item_id")).agg(
        F.max_by("price", F.struct("updated_at", "price")).alias("price"))


def abandoned_carts(events: DataFrame, feed: DataFrame) -> DataFrame:
    """Sessions that leave books in the cart: how many, their value, and how many were bought later.

    A book is left when the last thing that happened to it in the session is
    that it was put into the cart.
    """
    events = ecommerce(events)
    session = ["user_id", "session_start"]
    handled = events.filter(F.col("item_id").isNotNull() & F.col("event_name").isin(*CART_EVENTS))
    left = (handled.groupBy(*session, "session_end", "item_id")
            .agg(F.max_by("event_name", F.struct("ts", "event_id")).alias("last"))
            .where("last = 'add_to_cart'"))
    bought = handled.where("event_name = 'purchase'").groupBy("user_id", "item_id").agg(F.max("ts").alias("bought_at"))
    carts = (left.join(current_prices(feed), "item_id", "left").join(bought, ["user_id", "item_id"], "left")
             .groupBy(*session).agg(
                 F.count("*").alias("n_left"),
                 F.sum(F.coalesce("price", F.lit(0))).cast("decimal(18,2)").alias("value_left"),
                 F.count_if(F.col("bought_at") > F.col("session_end")).alias("n_bought_later")))
    about = events.groupBy(*session).agg(
        F.min_by("device", F.struct("ts", "event_id")).alias("device"),
        F.bool_or(F.col("event_name") == "begin_checkout").alias("reached_checkout"))
    return carts.join(about, session).select(
        *session, "device", "reached_checkout", "n_left", "value_left", "n_bought_later")


def checkout_friction(events: DataFrame) -> DataFrame:
    """How often first-time and returning buyers complete a checkout that they began, by device.

    A buyer returns when they bought before the session, on any part of the
    site.  Several beginnings in one session are one checkout.
    """
    session = ["user_id", "session_start"]
    purchase = F.when(F.col("event_name") == "purchase", F.struct("ts", "event_id"))
    begun = F.when(F.col("event_name") == "begin_checkout", F.struct("ts", "event_id"))
    checkouts = (ecommerce(events).groupBy(*session, "session_end").agg(
        F.min_by("device", F.struct("ts", "event_id")).alias("device"),
        F.min(begun).alias("begun"), F.max(purchase).alias("paid")).where("begun IS NOT NULL"))
    buyers = events.where("event_name = 'purchase'").groupBy("user_id").agg(
        F.min("ts").alias("first_purchase"), F.max("ts").alias("last_purchase"))
    each = checkouts.join(buyers, "user_id", "left").select(
        "device", F.when(F.col("first_purchase") < F.col("session_start"), "returning").otherwise("first_time").alias("buyer"),
        F.coalesce(F.col("paid") > F.col("begun"), F.lit(False)).alias("done"),
        F.coalesce(F.col("last_purchase") > F.col("session_end"), F.lit(False)).alias("later"))
    return each.groupBy("device", "buyer").agg(
        F.count("*").alias("checkouts"), F.count_if("done").alias("completed"),
        (F.count_if("done") / F.count("*")).alias("completion_rate"),
        F.count_if(~F.col("done") & F.col("later")).alias("bought_later"))


def bounces_by_speed(sessions: DataFrame, bots: DataFrame, vitals: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Whether slow landing pages lose visitors: bounce and purchase rates by device, page type and loading speed.

    Speed is the rating of the page's largest-contentful-paint time for real
    users of the device.
    """
    norm = lambda url: url_norm(url, settings, prefix_relative=False)
    visits = (sessions.where("segment = 'Ecommerce' AND device IN ('desktop', 'mobile') AND landing_page IS NOT NULL")
              .join(bots.where("is_bot"), ["user_id", "session_start"], "left_anti")
              .withColumn("url_norm", norm("landing_page")))
    samples = vitals.where("source = 'field' AND metric = 'LCP' AND value IS NOT NULL").select(
        "device", norm("page_url").alias("url_norm"), "value")
    speed = exact_percentile(samples, ["device", "url_norm"], "value", 0.75, "p75").select(
        "device", "url_norm", rating(F.lit("LCP"), F.col("p75"), FIELD_THRESHOLDS).alias("speed"))
    return (visits.join(speed, ["device", "url_norm"], "left")
            .groupBy("device", page_type(url_path("landing_page"), settings).alias("page_type"),
                     F.coalesce("speed", F.lit("unmeasured")).alias("speed"))
            .agg(F.count("*").alias("sessions"), F.avg((~F.col("engaged")).cast("int")).alias("bounce_rate"),
                 F.avg("duration_s").alias("avg_duration_s"), F.avg(F.col("has_purchase").cast("int")).alias("purchase_rate")))
