"""What to change on which page: markup to add, addresses to redirect, texts that pages share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.urls import leading_id, page_type, url_lang, url_norm, url_path
from ..session import scratch_path
from ..sources.tables import write_snapshot
from .reports import parent_segment, product_categories

GONE = (404, 410)
_CRUMBS = ("struct<`@context`: string, `@type`: string, itemListElement: "
           "array<struct<`@type`: string, position: int, name: string, item: string>>>")


def _norm(url, settings: Settings):
    return url_norm(url, settings, prefix_relative=False)


def markup_blocks(gaps: DataFrame, products: DataFrame, breadcrumbs: DataFrame, closure: DataFrame,
                  settings: Settings = DEFAULT) -> DataFrame:
    """The markup that each product and category page still needs: page_url, block, the gaps it closes, and its JSON.

    A product page's breadcrumb is that of its category with the product at the
    end.  A block is left out where its product, category or menu entry is missing.
    """
    path = url_path("page_url")
    pages = (gaps.groupBy("page_url").agg(F.collect_set("feature").alias("missing"))  # five features at most
             .select("page_url", "missing", page_type(path, settings).alias("type"), url_lang(path, settings).alias("lang"),
                     leading_id(path).alias("product_id"), _norm("page_url", settings).alias("url_norm"),
                     parent_segment("page_url").alias("segment")))
    books = pages.where("type = 'product'").join(products.select("product_id", "lang", "jsonld"), ["product_id", "lang"])
    has = lambda part: F.get_json_object("jsonld", part).isNotNull()
    book = books.select("page_url", F.lit("book").alias("block"), "missing", F.array_compact(F.array(
        F.when(has("$.offers.itemCondition"), F.lit("used_condition")),
        F.when(has("$.aggregateRating"), F.lit("reviews")))).alias("has"), "jsonld")

    crumbs = breadcrumbs.select("lang", F.col("url_norm").alias("category"), F.col("jsonld").alias("crumbs"))
    of_category = pages.where("type = 'category'").withColumnRenamed("url_norm", "category").join(crumbs, ["lang", "category"])
    parsed = F.from_json("crumbs", _CRUMBS)
    of_product = (books.join(product_categories(closure), ["lang", "segment"]).join(crumbs, ["lang", "category"])
                  .withColumn("c", parsed))
    end = F.struct(F.lit("ListItem").alias("@type"), (F.size("c.itemListElement") + 1).alias("position"),
                   F.get_json_object("jsonld", "$.name").alias("name"), F.col("url_norm").alias("item"))
    longer = F.to_json(F.col("c").withField("itemListElement", F.concat("c.itemListElement", F.array(end))))
    breadcrumb = of_category.select("page_url", "missing", F.col("crumbs").alias("jsonld")).unionByName(
        of_product.select("page_url", "missing", F.replace(longer, F.lit("</"), F.lit("<\\/")).alias("jsonld")))
    blocks = book.unionByName(breadcrumb.select(
        "page_url", F.lit("breadcrumb").alias("block"), "missing", F.array(F.lit("breadcrumb")).alias("has"), "jsonld"))
    closes = F.array_sort(F.array_intersect("missing", "has")).alias("closes")
    return blocks.select("page_url", "block", closes, "jsonld").where(F.size("closes") > 0)


def redirects(fetches: DataFrame, events: DataFrame, facts: DataFrame, closure: DataFrame,
              settings: Settings = DEFAULT) -> DataFrame:
    """Vanished pages that still get visits or search impressions, and the nearest live page above each.

    Products lead to their category, categories to the one above; where that has
    vanished too, the next one up.  All other pages lead to their language's home.
    """
    state = F.struct("fetched_at", (~F.col("http_status").isin(*GONE)).alias("alive"))
    page = url_path("url_norm")
    gone = (fetches.groupBy(_norm("page_url", settings).alias("url_norm")).agg(F.max(state).alias("s"))
            .where(~F.col("s.alive")).select("url_norm"))
    listed = gone.where((page_type(page, settings) != "home") & ~F.col("url_norm").contains(settings.blog_marker))
    # addresses are brought into their normal form once each, not once per event; the few that lead to vanished
    # pages are saved, so that their size is known and events need no shuffle to find them
    addresses = (events.where("page_url IS NOT NULL").select("page_url").distinct()
                 .withColumn("url_norm", _norm("page_url", settings)).join(listed, "url_norm", "left_semi"))
    spark = events.sparkSession
    asked = spark.read.parquet(write_snapshot(addresses, scratch_path(spark, "vanished-addresses")))
    visits = (events.join(asked, "page_url").select("url_norm", "user_id", "session_start").distinct()
              .groupBy("url_norm").agg(F.count("*").alias("sessions")))
    shown = (facts.where("search_type = 'web'").groupBy("page_url").agg(F.sum("impressions").alias("impressions"))
             .groupBy(_norm("page_url", settings).alias("url_norm")).agg(F.sum("impressions").alias("impressions")))
    reached = (listed.join(visits, "url_norm", "left").join(shown, "url_norm", "left").fillna(0)
               .where("sessions > 0 OR impressions > 0")
               .select("*", url_lang(page, settings).alias("lang"), page_type(page, settings).alias("type"),
                       parent_segment("url_norm").alias("segment")))

    above = (closure.join(gone.withColumnRenamed("url_norm", "ancestor_url_norm"), "ancestor_url_norm", "left_anti")
             .select("lang", F.col("url_norm").alias("category"), "distance", "ancestor_url_norm"))
    nearest = F.min_by("ancestor_url_norm", "distance").alias("target")
    for_products = (product_categories(closure).join(above.groupBy("lang", "category").agg(nearest), ["lang", "category"])
                    .select("lang", "segment", F.col("target").alias("category_target")))
    for_categories = (above.where("distance > 0").groupBy("lang", F.col("category").alias("url_norm")).agg(nearest)
                      .withColumnRenamed("target", "parent_target"))
    home = F.concat(F.lit(settings.base_url + "/"), F.col("lang"), F.lit("/"))
    own = F.when(F.col("type") == "product", F.col("category_target")).otherwise(F.col("parent_target"))
    return (reached.join(for_products, ["lang", "segment"], "left").join(for_categories, ["lang", "url_norm"], "left")
            .select("url_norm", "sessions", "impressions", F.coalesce(own, home).alias("target")))


def shared_texts(master: DataFrame, pages: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Titles and descriptions that several pages of a language would have once all proposals are published."""
    proposed = master.where(~F.col("url").contains("?")).select("url", "new_title", "new_meta")
    current = pages.where(~F.col("page_url").contains("?")).select(F.col("page_url").alias("url"), "title", "meta_description")

    def text(field: str, new: str, old: str):
        is_new = F.coalesce(F.col(new) != "", F.lit(False))
        return F.struct(F.lit(field).alias("field"), F.when(is_new, F.col(new)).otherwise(F.col(old)).alias("text"),
                        is_new.alias("is_new"))

    long = proposed.join(current, "url", "full").select(
        "url", url_lang(url_path("url"), settings).alias("lang"),
        F.inline(F.array(text("title", "new_title", "title"), text("meta", "new_meta", "meta_description"))))
    plain = F.btrim(F.regexp_replace(F.lower("text"), r"(?U)[\s\x{1c}-\x{1f}]+", " "))
    return (long.withColumn("text", plain).where("text != ''").groupBy("field", "lang", "text").agg(
        F.count("*").alias("n_urls"), F.count_if("is_new").alias("n_proposed"), F.min("url").alias("first_url"))
        .where("n_urls > 1"))
