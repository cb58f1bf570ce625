"""Search demand, redirects, shared texts and markup blocks, against plain Python or small made-up tables."""

import datetime as dt
import json
import re
import unicodedata

import pytest

from seoframe.operators import demand, repairs_by_page
from seoframe.operators.heavy_hitters import heaviest
from seoframe.plans import analytics, audits, dashboard, journeys, reports
from seoframe.plans import demand as demand_jobs
from seoframe.plans import metadata

SHOP = "https://shop.example"


def _words(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(c).startswith("M"))
    return "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in plain).split()


def _demand(pairs, categories):
    """Looks for each label's words in each query's words."""
    out = {}
    for lang, url, label in categories:
        words, n = _words(label), len(_words(label))
        if n:
            named = {q for q, *_ in pairs if any(_words(q)[i:i + n] == words for i in range(len(_words(q)) - n + 1))}
            rows = [p for p in pairs if p[0] in named]
            own = [p for p in rows if p[1] == url]
            total = [sum(p[k] for p in part) for part in (rows, own) for k in (3, 2)]
            out[lang, url] = (label, len(named), *total, total[2] / total[0] if total[0] else None)
    return out


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_category_demand_equals_a_word_by_word_search(spark, table, request):
    root = request.getfixturevalue(table)
    pairs = demand.query_pages(analytics.search_facts(spark, root), *analytics.SEARCH_PERIOD).checkpoint()
    categories = demand_jobs.menus.category_names(demand_jobs.read_table(spark, root, "nav_menus"))
    plain = [(r.query, r.url_norm, r.clicks, r.impressions) for r in pairs.collect()]
    found = {(r.lang, r.url_norm): tuple(r)[2:] for r in demand_jobs.category_search_demand(spark, root).collect()}
    assert found == _demand(plain, [tuple(r) for r in categories.collect()])
    assert any(row[1] for row in found.values())


def test_category_demand_ignores_case_accents_and_punctuation(spark):
    pairs = [("Llibres  d’HISTÒRIA, antics", "a", 1, 10), ("historia d antics", "b", 0, 5), ("llibres d historias", "a", 2, 7),
             ("història història", "a", 1, 4), ("", "a", 0, 1)]
    labels = [("ca", "a", "Història"), ("ca", "b", "D'història"), ("es", "c", "···"), ("es", "d", "Ausente")]
    found = demand.category_search_demand(
        spark.createDataFrame(pairs, "query string, url_norm string, clicks long, impressions long"),
        spark.createDataFrame(labels, "lang string, url_norm string, label string")).collect()
    assert {(r.lang, r.url_norm): tuple(r)[2:] for r in found} == _demand(pairs, labels)
    assert {r.url_norm: r.n_queries for r in found} == {"a": 3, "b": 1, "d": 0}


def test_redirects_lead_to_the_nearest_live_page_above(spark):
    t = dt.datetime(2026, 6, 1)
    top, sub = f"{SHOP}/es/1-libros", f"{SHOP}/es/2-historia"
    fetches = [(sub, t, 404), (f"{SHOP}/es/historia/9-libro.html", t, 410), (f"{SHOP}/es/libros/8-otro.html?p=1", t, 404),
               (f"{SHOP}/es/libros/7-vivo.html", t, 404), (f"{SHOP}/es/libros/7-vivo.html?p=2", t, 200),
               (f"{SHOP}/es/content/3-antes", t, 200), (f"{SHOP}/es/content/3-antes", t + dt.timedelta(1), 404),
               (f"{SHOP}/es/blog/x", t, 404), (f"{SHOP}/es/", t, 404), (f"{SHOP}/ca/content/4-mai-vist", t, 404)]
    gone = [f[0].split("?")[0].rstrip("/") for f in fetches]
    events = [(url, 1, t) for url in gone[:-1]] + [(gone[1], 1, t), (gone[1], 2, t), (None, 3, t)]
    closure = [("es", top, top, 0), ("es", sub, sub, 0), ("es", sub, top, 1)]
    found = repairs_by_page.redirects(
        spark.createDataFrame(fetches, "page_url string, fetched_at timestamp, http_status int"),
        spark.createDataFrame(events, "page_url string, user_id long, session_start timestamp"),
        spark.createDataFrame([(gone[1], "web", 5), (gone[1], "image", 9)], "page_url string, search_type string, impressions long"),
        spark.createDataFrame(closure, "lang string, url_norm string, ancestor_url_norm string, distance int")).collect()
    assert {tuple(r) for r in found} == {
        (sub, 1, 0, top), (gone[1], 2, 5, top), (gone[2], 1, 0, top), (f"{SHOP}/es/content/3-antes", 1, 0, f"{SHOP}/es/")}


def test_shared_texts_count_proposals_and_ignore_case_and_space(spark):
    master = [("/es/a", "Libros  RAROS", None), ("/es/b", "", None), ("/es/c?p=2", "libros raros", None), ("/ca/a", "libros raros", None)]
    pages = [("/es/a", "old", "same"), ("/es/b", " libros\nraros", "Same "), ("/es/d", "", ""), ("/es/e", "", "")]
    found = repairs_by_page.shared_texts(spark.createDataFrame(master, "url string, new_title string, new_meta string"),
                                         spark.createDataFrame(pages, "page_url string, title string, meta_description string"))
    assert {tuple(r) for r in found.collect()} == {("title", "es", "libros raros", 2, 1, "/es/a"), ("meta", "es", "same", 2, 0, "/es/a")}


def test_shared_texts_of_the_shop_equal_a_plain_count(spark, odd):
    texts = {}
    for r in audits.current_pages(spark, odd).select("page_url", "title", "meta_description").collect():
        texts[r.page_url] = [(r.title, False), (r.meta_description, False)]
    for r in metadata.category_paged_master(spark, odd).collect():
        old = texts.get(r.url, [("", False)] * 2)
        texts[r.url] = [(new, True) if new else o for new, o in zip((r.new_title, r.new_meta), old)]
    groups = {}
    for url, both in texts.items():
        langs = [part for part in re.sub("^https?://[^/]*", "", url).split("?")[0].split("/") if part in ("es", "ca")]
        for field, (text, is_new) in zip(("title", "meta"), both):
            if "?" not in url and (text or "").split():
                groups.setdefault((field, (langs or ["es"])[0], " ".join(text.lower().split())), []).append((url, is_new))
    expected = {(*key, len(g), sum(n for _, n in g), min(u for u, _ in g)) for key, g in groups.items() if len(g) > 1}
    assert {tuple(r) for r in reports.duplicate_metadata(spark, odd).collect()} == expected


def test_markup_blocks_close_the_gaps_that_they_name(spark, sf001):
    gaps = {(r.page_url, r.feature) for r in audits.rich_result_gaps(spark, sf001).collect()}
    blocks = reports.structured_data_rollout(spark, sf001).collect()
    assert {r.block for r in blocks} == {"book", "breadcrumb"}
    for r in blocks:
        doc = json.loads(r.jsonld)
        has = {"used_condition": "itemCondition" in doc.get("offers", {}), "reviews": "aggregateRating" in doc,
               "breadcrumb": doc["@type"] == "BreadcrumbList"}
        assert r.closes == sorted(f for f in has if has[f] and (r.page_url, f) in gaps) and "</" not in r.jsonld
        if r.block == "breadcrumb":
            items = doc["itemListElement"]
            assert [i["position"] for i in items] == list(range(1, len(items) + 1))
            assert items[-1]["item"] == r.page_url.split("?")[0].rstrip("/")


def test_revenue_is_credited_whole(spark, sf001):
    total = analytics.ecommerce_kpis(spark, sf001).first().revenue
    credit = journeys.revenue_attribution(spark, sf001).groupBy().sum("revenue_last", "revenue_first").first()
    assert tuple(credit) == (total, total)


def test_dashboard_holds_the_figures_of_its_reports(spark, sf001):
    found = {(r.page, r.item, r.metric): (r.current, r.reference, r.change) for r in dashboard.dashboard_refresh(spark, sf001).collect()}
    for job in (analytics.audience_kpis, analytics.engagement_kpis, analytics.ecommerce_kpis):
        now, before = job(spark, sf001).first(), job(spark, sf001, "2026-05-06", "2026-06-02").first()
        for metric, value in now.asDict().items():
            assert found["overview", "", metric][:2] == pytest.approx((float(value), float(before[metric])))
    assert found["funnel", "purchase", "n"][0] == analytics.event_funnel(spark, sf001).where("event_name = 'purchase'").first().n
    tracked = spark.read.parquet(f"{sf001}/watchlist.parquet").count()
    assert sum(page in ("urls", "queries") for page, *_ in found) == 4 * tracked
    assert all(change is None or change == now - before for now, before, change in found.values())


def test_heaviest_values_stay_within_their_error(spark):
    # made-up clicks: few heavy queries among many light ones, far more than a summary holds
    rows = spark.range(60_000).selectExpr("if(id % 3 = 0, concat('q', id % 30), concat('rare', id)) query", "1 + id % 2 clicks")
    exact = {r.query: r.n for r in rows.groupBy("query").agg({"clicks": "sum"}).toDF("query", "n").collect()}
    counters, total = 200, sum(exact.values())
    found = heaviest(rows.repartition(6), "query", "clicks", 10, counters).collect()
    assert {r.query for r in found} == {f"q{k}" for k in range(0, 30, 3)}
    assert all(0 <= exact[r.query] - r.clicks <= 3 * total / (counters + 1) for r in found)
