"""What people search for, set beside the pages that should answer it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.text import plain_words
from ..functions.urls import url_lang, url_norm, url_path
from .search import web_rows


def query_pages(facts: DataFrame, start: str, end: str, settings: Settings = DEFAULT) -> DataFrame:
    """Clicks, impressions and summed position of each query and page of a period, without blog pages."""
    rows = web_rows(facts, settings).filter(
        F.col("query").isNotNull() & F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return rows.groupBy("query", url_norm("page_url", settings, prefix_relative=False).alias("url_norm")).agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"),
        F.sum(F.col("position") * F.col("impressions")).alias("position_sum"))


def category_search_demand(pairs: DataFrame, categories: DataFrame) -> DataFrame:
    """Searches that name each category, and the part of them that reaches the category's own page.

    A query names a category when it holds the label's words side by side.  Each
    query is cut into all its stretches of as many words as some label has, so
    that labels are found by an equality join instead of comparing every query
    with every label.
    """
    named = (categories.withColumn("words", plain_words("label")).where(F.size("words") > 0)
             .withColumn("phrase", F.array_join("words", " ")))
    sizes = [row.n for row in named.select(F.size("words").alias("n")).distinct().collect()]  # menu labels are short
    queries = pairs.groupBy("query").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    words = plain_words("query")

    def stretches(n: int):
        places = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - (n - 1))).otherwise(
            F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.array_join(F.slice("words", i, n), " "))

    phrases = F.array_distinct(F.concat(F.array().cast("array<string>"), *map(stretches, sizes)))
    uses = (queries.withColumn("words", words).select("query", "impressions", "clicks", F.explode(phrases).alias("phrase"))
            .join(named.select("lang", "url_norm", "phrase"), "phrase"))
    own = uses.select("query", "lang", "url_norm").join(
        pairs.select("query", "url_norm", "impressions", "clicks"), ["query", "url_norm"])
    total = uses.groupBy("lang", "url_norm").agg(
        F.count("*").alias("n_queries"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    reached = own.groupBy("lang", "url_norm").agg(
        F.sum("impressions").alias("own_impressions"), F.sum("clicks").alias("own_clicks"))
    found = (named.select("lang", "url_norm", "label").join(total, ["lang", "url_norm"], "left")
             .join(reached, ["lang", "url_norm"], "left").fillna(0))
    return found.select("lang", "url_norm", "label", "n_queries", "impressions", "clicks", "own_impressions", "own_clicks",
                        F.try_divide(F.col("own_impressions").cast("double"), "impressions").alias("own_share"))


def competing_pages(pairs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Queries that several pages answer, each page's share, and the one page that should keep the query."""
    shown = pairs.where("impressions > 0")
    best = F.min(F.struct((-F.col("clicks")).alias("c"), (-F.col("impressions")).alias("i"), "url_norm"))
    totals = (shown.groupBy("query").agg(F.count("*").alias("n_pages"), F.sum("impressions").alias("total"),
                                         best["url_norm"].alias("best")).where("n_pages > 1"))
    return shown.join(totals, "query").select(
        "query", "url_norm", url_lang(url_path("url_norm"), settings).alias("lang"), "n_pages", "clicks", "impressions",
        (F.col("impressions") / F.col("total")).alias("share"),
        (F.col("position_sum") / F.col("impressions")).alias("position"),
        (F.col("url_norm") == F.col("best")).alias("keep"))
