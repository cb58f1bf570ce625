"""Page speed: field and lab metrics, and page weight.

Exact percentiles are computed from a per-value histogram (one row per
distinct value and group, then a running count), so no group ever holds all
of its raw samples in one buffer; the approximate variant uses Spark's
mergeable quantile sketch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.dates import between_days, utc_date
from ..functions.urls import page_type, url_path

# (good_max, poor_min) per metric for real-user data; milliseconds, CLS unitless
FIELD_THRESHOLDS = {
    "LCP": (2500.0, 4000.0), "INP": (200.0, 500.0), "CLS": (0.1, 0.25),
    "FCP": (1800.0, 3000.0), "TTFB": (800.0, 1800.0),
}
# Lab limits (ours): speed metrics as in the field, plus blocking time and speed index;
# for the 0-100 score higher is better (good at 90 or more, poor under 50).
LAB_THRESHOLDS = dict(FIELD_THRESHOLDS, TBT=(200.0, 600.0), SI=(3400.0, 5800.0))
SCORE_LIMITS = (90.0, 50.0)
CORE_METRICS = ("LCP", "INP", "CLS")
TOP_SALT = 16


def exact_percentile(df: DataFrame, keys: list[str], value: str, q: float, name: str) -> DataFrame:
    """Per group: n and the smallest value v with at least a share q of values at most v."""
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(*keys, value, F.sum("_c").over(w).alias("_cum"),
                      F.sum("_c").over(Window.partitionBy(*keys)).alias("n"))
    return (cum.filter(F.col("_cum") >= F.lit(q) * F.col("n"))
            .groupBy(*keys).agg(F.min(value).alias(name), F.first("n").alias("n")))


def rating(metric_col, value_col, thresholds: dict, score_limits=None):
    expr = None
    for m, (good, poor) in thresholds.items():
        r = (F.when(value_col <= good, F.lit("good")).when(value_col > poor, F.lit("poor"))
             .otherwise(F.lit("needs_improvement")))
        expr = F.when(metric_col == m, r) if expr is None else expr.when(metric_col == m, r)
    if score_limits:
        good, poor = score_limits
        r = (F.when(value_col >= good, F.lit("good")).when(value_col < poor, F.lit("poor"))
             .otherwise(F.lit("needs_improvement")))
        expr = expr.when(metric_col == "score", r)
    return expr


def _recent_field_samples(vitals: DataFrame, as_of: str, days: int) -> DataFrame:
    start = dt.date.fromisoformat(as_of) - dt.timedelta(days=days - 1)
    return vitals.filter((F.col("source") == "field") & F.col("value").isNotNull()
                         & between_days(utc_date("measured_at"), start.isoformat(), as_of))


def slow_pages(vitals: DataFrame, as_of: str = "2026-06-30", days: int = 28,
               thresholds: dict = FIELD_THRESHOLDS) -> DataFrame:
    """Pages and metrics whose real-user speed isn't good on some device."""
    p = exact_percentile(_recent_field_samples(vitals, as_of, days), ["page_url", "device", "metric"], "value", 0.75, "p75")
    return p.where(rating(F.col("metric"), F.col("p75"), thresholds) != "good").select("page_url", "metric").distinct()


def field_vitals(vitals: DataFrame, as_of: str = "2026-06-30", days: int = 28,
                 thresholds: dict = FIELD_THRESHOLDS) -> DataFrame:
    rows = _recent_field_samples(vitals, as_of, days)
    p = exact_percentile(rows, ["device", "metric"], "value", 0.75, "p75")
    rated = p.withColumn("rating", rating(F.col("metric"), F.col("p75"), thresholds))
    per_device = Window.partitionBy("device")
    core_good = F.count_if(F.col("metric").isin(*CORE_METRICS) & (F.col("rating") == "good")).over(per_device)
    return rated.select("device", "metric", F.col("n").cast("bigint"), F.col("p75").cast("double"), "rating",
                        (core_good == len(CORE_METRICS)).alias("device_passed"))


def lab_vitals(vitals: DataFrame, field: DataFrame, settings: Settings = DEFAULT,
               thresholds: dict = LAB_THRESHOLDS, score_limits=SCORE_LIMITS) -> DataFrame:
    rows = (vitals.filter((F.col("source") == "lab") & F.col("value").isNotNull())
            .withColumn("page_type", page_type(url_path("page_url"), settings)))
    med = exact_percentile(rows, ["page_type", "device", "metric"], "value", 0.5, "median")
    ttfb = field.filter(F.col("metric") == "TTFB").select("device", F.col("p75").alias("_f"))
    j = med.join(ttfb, "device", "left")
    is_ttfb = F.col("metric") == "TTFB"
    return j.select("page_type", "device", "metric", F.col("n").cast("bigint"), F.col("median").cast("double"),
                    rating(F.col("metric"), F.col("median"), thresholds, score_limits).alias("rating"),
                    F.when(is_ttfb, F.col("_f")).alias("field_ttfb_p75"),
                    F.when(is_ttfb, F.col("median") - F.col("_f")).alias("ttfb_gap"))


def approx_vitals_p75(vitals: DataFrame, settings: Settings = DEFAULT, accuracy: int = 10000) -> DataFrame:
    rows = (vitals.filter((F.col("source") == "field") & F.col("value").isNotNull())
            .withColumn("page_type", page_type(url_path("page_url"), settings)))
    return rows.groupBy("page_type", "device", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", 0.75, accuracy).cast("double").alias("p75_est"))


def asset_weight(assets: DataFrame) -> DataFrame:
    cc = F.lower(F.col("cache_control"))
    max_age = F.regexp_extract(cc, r"max-age\s*=\s*([0-9]+)", 1)
    cached = (~cc.contains("no-cache") & ~cc.contains("no-store")
              & F.coalesce(max_age.try_cast("decimal(38,0)") > 0, F.lit(False)))
    uncached = F.col("cache_control").isNull() | ~F.coalesce(cached, F.lit(False))
    # exact top 3 in two steps: within 16 hash sub-groups of each (page, device), then over
    # the at most 48 survivors, so a page with a huge asset list is spread over many tasks
    order = [F.desc("bytes"), F.asc("asset_url")]
    salted = assets.select("page_url", "device", "asset_url", "bytes",
                           F.pmod(F.xxhash64("asset_url"), F.lit(TOP_SALT)).alias("_s"))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy("page_url", "device", "_s").orderBy(*order)))
    survivors = first.filter(F.col("_r") <= 3).drop("_r", "_s")
    w = Window.partitionBy("page_url", "device").orderBy(*order)
    top = (survivors.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 3)
           .groupBy("page_url", "device")
           .agg(F.sort_array(F.collect_list(F.struct("_r", "asset_url"))).alias("_t"))
           .select("page_url", "device", F.transform("_t", lambda x: x["asset_url"]).alias("top3")))
    totals = assets.groupBy("page_url", "device").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.coalesce(F.sum(F.when(uncached, F.col("bytes"))), F.lit(0)).cast("bigint").alias("uncached_bytes"),
        F.coalesce(F.sum("saving_bytes"), F.lit(0)).cast("bigint").alias("saving_bytes"),
        F.coalesce(F.sum("saving_ms"), F.lit(0)).cast("bigint").alias("saving_ms"),
    )
    per_page = Window.partitionBy("page_url")
    other_same = F.count_if(F.lit(True)).over(per_page)
    j = totals.join(top, ["page_url", "device"], "left")
    n_same = F.sum(F.lit(1)).over(Window.partitionBy("page_url", "total_bytes"))
    return j.select("page_url", "device", "n_assets", "total_bytes", "uncached_bytes", "saving_bytes", "saving_ms",
                    "top3", ((other_same > 1) & (n_same > 1)).alias("same_payload"))
