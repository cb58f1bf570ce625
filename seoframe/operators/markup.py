"""Site audits over crawled pages: metadata issues, head resources, images, structured data.

The current page table keeps the latest fetch per URL.  Title, description,
``<head>`` and ``<img>`` checks are native regular expressions over the HTML
after comments and script bodies are removed; only entity decoding and
structured-data extraction (a tokenizer walk per page) run Python, as pandas
UDFs.  All audits start from these facts instead of the HTML.
"""

from __future__ import annotations

import html as htmllib
import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT, Settings
from ..functions import html as H
from ..functions.urls import leading_id, page_type, py_strip, url_path
from ..session import ensure_python_workers
from ..sources.versioned import VersionedTable

COMMENTS = r"(?s)<!--.*?-->"
SCRIPT_BODIES = r"(?is)(<script\b[^>]*>).*?(</script\s*>)"


def latest_fetches(crawl_pages: DataFrame) -> DataFrame:
    """Per URL: the latest fetch, when it last answered 200, and how many fetches it had."""
    latest = F.max_by(F.struct("fetched_at", "http_status", "content_type", "html"), F.col("fetched_at"))
    return crawl_pages.groupBy("page_url").agg(
        latest.alias("l"),
        F.max(F.when(F.col("http_status") == 200, F.col("fetched_at"))).alias("last_ok_at"),
        F.count(F.lit(1)).alias("n_fetches"),
    ).select("page_url", "l.fetched_at", "l.http_status", "l.content_type", "l.html", "last_ok_at", "n_fetches")


def merge_crawl_fetches(spark, new_fetches: DataFrame, base: str) -> DataFrame:
    """Upserts fetches into the current page table under ``base`` and returns it.

    Each page keeps its latest fetch and the times of all its fetches, by which
    a fetch is known: merging the same ones again changes nothing, and the order
    of merges doesn't matter.  A merge rewrites only parts with new fetches.
    """
    table = VersionedTable(spark, f"{base}/pages", "bucket")
    fetch = F.struct("fetched_at", "http_status", "content_type", "html")
    new = new_fetches.select("page_url", fetch.alias("latest"), F.when(F.col("http_status") == 200, F.col("fetched_at")).alias("last_ok_at"),
                             F.array("fetched_at").alias("times"), url_bucket().alias("bucket"))
    buckets = [row.bucket for row in new.select("bucket").distinct().collect()]
    stored = table.read(buckets)
    rows = new if stored is None else new.unionByName(stored)
    table.replace(rows.groupBy("bucket", "page_url").agg(
        F.max_by("latest", F.struct("latest.fetched_at", "latest.http_status")).alias("latest"),
        F.max("last_ok_at").alias("last_ok_at"), F.array_distinct(F.flatten(F.collect_set("times"))).alias("times")), buckets)
    return saved_pages(table)


def saved_pages(table: VersionedTable) -> DataFrame:
    return table.read().select("page_url", "latest.*", "last_ok_at", F.size("times").cast("long").alias("n_fetches"))


def url_bucket(buckets: int = 64):
    """Part of a saved page table that a URL belongs to."""
    return F.pmod(F.xxhash64("page_url"), F.lit(buckets)).cast("int")


def current_pages(crawl_pages: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Facts of each URL whose latest fetch answered 200 with HTML."""
    cur = latest_fetches(crawl_pages).filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    return page_facts(cur.select("page_url", "html"), settings).select("page_url", "facts.*")


@F.pandas_udf(T.StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """Decode HTML character references (named and numeric)."""
    return s.map(lambda v: None if v is None else htmllib.unescape(v))


def _clean(html_col):
    return F.regexp_replace(F.regexp_replace(html_col, COMMENTS, ""), SCRIPT_BODIES, "$1$2")


def _attr(tag, name):
    """Value of an attribute in a tag's text (double, single or unquoted), or NULL when absent."""
    pat = rf"(?is)\s{name}\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))"
    present = tag.rlike(rf"(?is)\s{name}\s*=")
    value = F.concat(F.regexp_extract(tag, pat, 1), F.regexp_extract(tag, pat, 2), F.regexp_extract(tag, pat, 3))
    return F.when(present, value)


def _has_attr(tag, name):
    return tag.rlike(rf"(?is)\s{name}(\s*=|[\s/>]|$)")


def _title_and_description(html) -> tuple:
    """Title and description as written in a page, NULL when missing."""
    clean = _clean(html)
    title = F.regexp_extract(clean, r"(?is)<title\b[^>]*>(.*?)</title\s*>", 1)
    has_title = clean.rlike(r"(?is)<title\b[^>]*>.*?</title\s*>")
    metas = F.regexp_extract_all(clean, F.lit(r"(?is)<meta\b[^>]*>"), 0)
    desc = F.filter(metas, lambda m: F.coalesce(F.lower(_attr(m, "name")) == "description", F.lit(False)))
    content = F.transform(desc, lambda m: F.coalesce(_attr(m, "content"), F.lit("")))
    return F.when(has_title, title), F.try_element_at(content, F.lit(1))


def issue_codes(settings: Settings = DEFAULT):
    """The issues of a page's title and description."""
    t, m = F.length("title"), F.length("meta_description")
    return F.array_compact(F.array(
        F.when(t == 0, F.lit("missing_title")),
        F.when((t > 0) & (t < settings.title_min), F.lit("title_too_short")),
        F.when(t > settings.title_max, F.lit("title_too_long")),
        F.when(m == 0, F.lit("missing_meta")),
        F.when((m > 0) & (m < settings.meta_min), F.lit("meta_too_short")),
        F.when(m > settings.meta_max, F.lit("meta_too_long")),
    ))


def detect_issues(facts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return facts.select("page_url", F.explode(issue_codes(settings)).alias("issue"), "title", "meta_description")


def _head(html):
    """Stylesheets, scripts and fonts of a page's head that delay its display, and outdated libraries."""
    no_comments = F.regexp_replace(html, COMMENTS, "")
    head = F.regexp_replace(F.regexp_extract(no_comments, r"(?is)^(.*?)(?:</head\s*>|<body\b|$)", 1),
                            SCRIPT_BODIES, "$1$2")
    links = F.regexp_extract_all(head, F.lit(r"(?is)<link\b[^>]*>"), 0)
    scripts = F.regexp_extract_all(head, F.lit(r"(?is)<script\b[^>]*>"), 0)
    css = F.filter(links, lambda l: F.coalesce(F.lower(py_strip(_attr(l, "rel"))) == "stylesheet", F.lit(False)))
    blocking_js = F.filter(scripts, lambda s: _attr(s, "src").isNotNull() & ~_has_attr(s, "async") & ~_has_attr(s, "defer"))
    fonts = F.filter(css, lambda l: F.coalesce(_attr(l, "href").contains("fonts") & ~_attr(l, "href").contains("display=swap"), F.lit(False)))
    srcs = F.transform(scripts, lambda s: _attr(s, "src"))
    legacy = F.array_compact(F.array(
        F.when(F.exists(srcs, lambda x: F.coalesce(x.endswith("/analytics.js"), F.lit(False))), F.lit("old_analytics")),
        F.when(F.exists(srcs, lambda x: F.coalesce(x.contains("jquery-1."), F.lit(False))), F.lit("old_jquery")),
    ))
    return F.struct(
        F.size(css).cast("int").alias("n_css"), F.size(blocking_js).cast("int").alias("n_js_blocking"),
        (F.size(css) + F.size(blocking_js)).cast("int").alias("n_blocking"),
        F.size(fonts).cast("int").alias("n_blocking_fonts"), F.array_sort(legacy).alias("legacy"))


def head_resources(facts: DataFrame) -> DataFrame:
    return facts.select("page_url", "head.*")


def _images(html):
    """Every image of a page's body with its real source and what is wrong with it."""
    body = F.regexp_extract(_clean(html), r"(?is)<body\b[^>]*>(.*)$", 1)

    def image(tag, place):
        background = F.regexp_extract(F.coalesce(_attr(tag, "style"), F.lit("")),
                                      r"(?i)background-image\s*:\s*url\(\s*['\"]?([^'\")]+?)['\"]?\s*\)", 1)
        src = _attr(tag, "src")
        placeholder = F.coalesce(src.endswith(".gif"), F.lit(False)) & (background != "")
        real = F.when(placeholder, background).otherwise(src)
        flags = F.array_compact(F.array(
            F.when(~F.coalesce(real.endswith(".webp"), F.lit(False)), F.lit("not_webp")),
            F.when(~(_has_attr(tag, "width") & _has_attr(tag, "height")), F.lit("no_dimensions")),
            F.when(~_has_attr(tag, "srcset"), F.lit("no_srcset")),
            F.when(placeholder, F.lit("placeholder"))))
        return F.struct((place + 1).cast("int").alias("img_ord"), src.alias("src"), real.alias("real_src"),
                        F.array_sort(flags).alias("flags"))

    return F.transform(F.regexp_extract_all(body, F.lit(r"(?is)<img\b[^>]*>"), 0), image)


def image_audit(facts: DataFrame) -> DataFrame:
    return facts.select("page_url", F.inline("images"))


# ---- structured data ----

ENTITIES = "array<struct<entity_ord: int, format: string, type: string, props: map<string, string>>>"


def _flatten_json(value, prefix: str, out: dict, top: bool) -> None:
    if isinstance(value, dict):
        for k, v in value.items():
            if top and k in ("@context", "@type"):
                continue
            _flatten_json(v, f"{prefix}{k}.", out, False)
    elif isinstance(value, list):
        for i, v in enumerate(value):
            _flatten_json(v, f"{prefix}{i}.", out, False)
    else:
        key = prefix[:-1]
        if isinstance(value, str):
            out.setdefault(key, value)
        else:
            out.setdefault(key, json.dumps(value) if not isinstance(value, (int, float)) or isinstance(value, bool) else str(value))


def _type_text(t) -> str | None:
    if t is None:
        return None
    if isinstance(t, list):
        return ",".join(str(x) for x in t)
    return str(t)


def _microdata_value(el: H.Node) -> str:
    for a in ("content", "href", "src"):
        if a in el.attrs:
            return el.attrs[a]
    return el.text().strip()


def _microdata_props(scope: H.Node, prefix: str, out: dict) -> None:
    for child in scope.elements():
        prop = child.attrs.get("itemprop")
        if prop is not None:
            name = prop.strip()
            if "itemscope" in child.attrs:
                _microdata_props(child, f"{prefix}{name}.", out)
                continue
            out.setdefault(f"{prefix}{name}", _microdata_value(child))
            _microdata_props(child, prefix, out)
        else:
            _microdata_props(child, prefix, out)


def page_entities(html: str) -> list[dict]:
    """JSON-LD and Microdata entities of one page, in the order of their opening tags."""
    root = H.parse(html)
    found = []  # (pos, sub, format, type, props)
    for el in root.iter():
        if el.tag == "script" and el.attrs.get("type", "").strip().lower() == "application/ld+json":
            try:
                data = json.loads(el.text(), parse_float=lambda x: x, parse_int=lambda x: x)
            except ValueError:
                continue
            items = data if isinstance(data, list) else [data]
            for i, obj in enumerate(items):
                if isinstance(obj, dict):
                    props: dict = {}
                    _flatten_json(obj, "", props, True)
                    found.append((el.pos, i, "json-ld", _type_text(obj.get("@type")), props))
        elif "itemscope" in el.attrs and "itemprop" not in el.attrs:
            props = {}
            _microdata_props(el, "", props)
            itemtype = el.attrs.get("itemtype", "").strip()
            typ = itemtype.rstrip("/").rsplit("/", 1)[-1] if itemtype else None
            found.append((el.pos, 0, "microdata", typ, props))
    found.sort(key=lambda x: (x[0], x[1]))
    return [{"entity_ord": n, "format": f, "type": t, "props": p} for n, (_, _, f, t, p) in enumerate(found, 1)]


@F.pandas_udf(T.StringType())
def _entities_json(html: pd.Series) -> pd.Series:
    return html.map(lambda page: None if page is None else json.dumps(page_entities(page)))


def extract_entities(facts: DataFrame) -> DataFrame:
    return facts.select("page_url", F.inline("entities"))


def page_facts(pages: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """All that the audits need to know about each page, so that its HTML is read once.

    Adds the struct ``facts``: page_type, title and meta_description ('' when
    missing), head, images and entities.  It is null where ``html`` is.
    """
    ensure_python_workers(pages.sparkSession)
    title, description = _title_and_description(F.col("html"))
    staged = pages.select("*", title.alias("_title"), description.alias("_description"), _head(F.col("html")).alias("_head"),
                          _images(F.col("html")).alias("_images"), _entities_json("html").alias("_entities"))
    text = lambda c: F.coalesce(py_strip(html_unescape(c)), F.lit(""))
    facts = F.struct(
        page_type(url_path("page_url"), settings).alias("page_type"), text("_title").alias("title"),
        text("_description").alias("meta_description"), F.col("_head").alias("head"), F.col("_images").alias("images"),
        F.from_json("_entities", ENTITIES).alias("entities"))
    return staged.select(*pages.columns, F.when(F.col("html").isNotNull(), facts).alias("facts"))


def with_page_type(entities: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return entities.withColumn("page_type", page_type(url_path("page_url"), settings))


def schema_inventory(entities: DataFrame) -> DataFrame:
    return with_page_type(entities).groupBy("page_type", "format", "type").agg(
        F.count(F.lit(1)).alias("n_entities"), F.count_distinct("page_url").alias("n_pages"))


# Properties each entity type is expected to carry
EXPECTED_PROPERTIES = (
    ("Product", ("name", "image", "description", "author", "offers.price", "offers.priceCurrency",
                 "offers.availability", "offers.itemCondition", "aggregateRating")),
    ("BreadcrumbList", ("itemListElement",)),
    ("Organization", ("name", "url", "logo")),
)


def _keys_under(props, p):
    return F.filter(F.map_keys(props), lambda k: (k == p) | k.startswith(F.concat(p, F.lit("."))))


def schema_coverage(entities: DataFrame) -> DataFrame:
    expected = F.create_map(*[x for t, ps in EXPECTED_PROPERTIES
                              for x in (F.lit(t), F.array(*[F.lit(p) for p in ps]))])
    e = with_page_type(entities).withColumn("_exp", expected[F.col("type")]).filter(F.col("_exp").isNotNull())
    long = e.select("page_type", "type", "props", F.explode("_exp").alias("property"))
    keys = _keys_under(F.col("props"), F.col("property"))
    vals = F.transform(keys, lambda k: F.col("props")[k])
    present = F.exists(vals, lambda v: F.coalesce(py_strip(v) != "", F.lit(False)))
    state = F.when(F.size(keys) == 0, F.lit("absent")).when(present, F.lit("present")).otherwise(F.lit("empty"))
    s = long.select("page_type", "type", "property", state.alias("state"))
    return s.groupBy("page_type", "type", "property").agg(
        F.count_if(F.col("state") == "present").alias("n_present"),
        F.count_if(F.col("state") == "empty").alias("n_empty"),
        F.count_if(F.col("state") == "absent").alias("n_absent"))


PRICE_LOCAL = r"^[0-9]+(\.[0-9]{3})*,[0-9]{2}\s*€?$"


def schema_value_fixes(entities: DataFrame) -> DataFrame:
    kv = entities.select("page_url", "entity_ord", F.explode("props").alias("property", "value"))
    last = F.substring_index("property", ".", -1)
    v = F.col("value")
    price_fix = F.regexp_replace(F.regexp_replace(F.regexp_extract(v, r"^([0-9.]+,[0-9]{2})", 1), r"\.", ""), ",", ".")
    is_price = (last == "price") & v.rlike(PRICE_LOCAL)
    is_http = last.isin("image", "url", "availability") & v.startswith("http://")
    return kv.filter(is_price | is_http).select(
        "page_url", "entity_ord", "property", "value",
        F.when(is_price, price_fix).otherwise(F.concat(F.lit("https://"), F.substring(v, 8, 1 << 30))).alias("fixed"),
        F.when(is_price, F.lit("price")).otherwise(F.lit("https")).alias("kind"))


def duplicate_entities(entities: DataFrame) -> DataFrame:
    p = entities.filter(F.col("type") == "Product").select(
        "page_url", "entity_ord", F.col("props")["name"].alias("_name"),
        F.coalesce(py_strip(F.col("props")["description"]) != "", F.lit(False)).alias("_desc"))
    g = Window.partitionBy("page_url", "_name")
    first = Window.partitionBy("page_url", "_name").orderBy(F.desc("_desc"), "entity_ord")
    return p.select("page_url", "entity_ord", F.count(F.lit(1)).over(g).cast("int").alias("copies"),
                    (F.row_number().over(first) == 1).alias("keep"))


def rich_result_gaps(pages: DataFrame, entities: DataFrame, reviews: DataFrame) -> DataFrame:
    has_key = lambda p: F.exists(F.map_keys("props"), lambda k: (k == p) | k.startswith(p + "."))
    flags = entities.groupBy("page_url").agg(
        F.bool_or((F.col("type") == "Product") & F.array_contains(F.map_keys("props"), "offers.itemCondition")).alias("_cond"),
        F.bool_or(F.col("type") == "BreadcrumbList").alias("_crumb"),
        F.bool_or(has_key("aggregateRating")).alias("_rating"),
        F.bool_or(F.col("type") == "Organization").alias("_org"),
        F.bool_or((F.col("type") == "WebSite") & has_key("potentialAction")).alias("_search"),
    )
    reviewed = (reviews.filter(F.col("rating").between(1, 5)).select(F.col("product_id").alias("_pid"))
                .distinct().withColumn("_reviewed", F.lit(True)))
    p = (pages.select("page_url", "page_type", leading_id(url_path("page_url")).alias("_pid"))
         .join(flags, "page_url", "left").join(reviewed, "_pid", "left"))
    f = lambda c: F.coalesce(F.col(c), F.lit(False))
    t = F.col("page_type")
    gaps = F.array_compact(F.array(
        F.when((t == "product") & ~f("_cond"), F.lit("used_condition")),
        F.when(t.isin("product", "category") & ~f("_crumb"), F.lit("breadcrumb")),
        F.when((t == "product") & f("_reviewed") & ~f("_rating"), F.lit("reviews")),
        F.when((t == "home") & ~f("_org"), F.lit("organisation")),
        F.when((t == "home") & ~f("_search"), F.lit("search_box")),
    ))
    return p.select("page_url", F.explode(gaps).alias("feature"))


def _no_close_tags(json_col):
    return F.replace(json_col, F.lit("</"), F.lit("<\\/"))


def product_jsonld(feed: DataFrame, reviews: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*[c for c in feed.columns if c not in ("product_id", "lang")]), F.col("updated_at"))
    cur = feed.groupBy("product_id", "lang").agg(latest.alias("p")).select("product_id", "lang", "p.*")
    r = (reviews.filter(F.col("rating").between(1, 5)).groupBy("product_id")
         .agg(F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n"))
         # half up to one decimal in one step, from whole numbers
         .withColumn("_avg", F.expr("cast(((20 * _sum + _n) div (2 * _n)) / 10 as decimal(12,1))")).drop("_sum"))
    j = cur.join(r, "product_id", "left")
    image = F.when(F.col("image_url").startswith("http://"),
                   F.concat(F.lit("https://"), F.substring("image_url", 8, 1 << 30))).otherwise(F.col("image_url"))
    offer = F.struct(
        F.lit("Offer").alias("@type"),
        F.col("price").cast("string").alias("price"),
        F.col("currency").alias("priceCurrency"),
        F.when(F.col("in_stock").isNull(), F.lit(None)).when(F.col("in_stock"), F.lit("https://schema.org/InStock"))
        .otherwise(F.lit("https://schema.org/OutOfStock")).alias("availability"),
        F.when(F.col("condition") == "used", F.lit("https://schema.org/UsedCondition"))
        .when(F.col("condition") == "new", F.lit("https://schema.org/NewCondition")).alias("itemCondition"),
    )
    doc = F.struct(
        F.lit("https://schema.org").alias("@context"), F.lit("Book").alias("@type"),
        F.col("name").alias("name"),
        F.when(F.col("author").isNotNull(), F.struct(F.lit("Person").alias("@type"), F.col("author").alias("name"))).alias("author"),
        image.alias("image"), F.col("description").alias("description"), F.col("page_url").alias("url"),
        offer.alias("offers"),
        F.when(F.col("_n") > 0, F.struct(F.lit("AggregateRating").alias("@type"),
                                          F.col("_avg").cast("double").alias("ratingValue"),
                                          F.col("_n").alias("reviewCount"))).alias("aggregateRating"),
    )
    return j.select("product_id", "lang", "page_url", _no_close_tags(F.to_json(doc)).alias("jsonld"))


def breadcrumb_jsonld(lookup: DataFrame, closure: DataFrame, labels: DataFrame,
                      settings: Settings = DEFAULT) -> DataFrame:
    """BreadcrumbList per menu category: home, each ancestor from the top, then the category.

    ``labels`` holds (lang, url_norm, own_label) for the first place of each category.
    """
    cats = lookup.filter(F.col("type") == "category").select("lang", "url_norm")
    chain = (closure.join(cats, ["lang", "url_norm"], "left_semi")
             .join(labels.select("lang", F.col("url_norm").alias("ancestor_url_norm"), "own_label"),
                   ["lang", "ancestor_url_norm"], "left"))
    items = chain.groupBy("lang", "url_norm").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("k"), "own_label", "ancestor_url_norm"))).alias("c"))
    home_name = F.create_map(*[x for code, n in settings.home_names for x in (F.lit(code), F.lit(n))])[F.col("lang")]
    home = F.struct(F.lit("ListItem").alias("@type"), F.lit(1).alias("position"), home_name.alias("name"),
                    F.concat(F.lit(settings.base_url + "/"), F.col("lang"), F.lit("/")).alias("item"))
    rest = F.transform("c", lambda x, i: F.struct(F.lit("ListItem").alias("@type"), (i + 2).alias("position"),
                                                 x["own_label"].alias("name"), x["ancestor_url_norm"].alias("item")))
    doc = F.struct(F.lit("https://schema.org").alias("@context"), F.lit("BreadcrumbList").alias("@type"),
                   F.concat(F.array(home), rest).alias("itemListElement"))
    return items.select("lang", "url_norm", _no_close_tags(F.to_json(doc)).alias("jsonld"))
