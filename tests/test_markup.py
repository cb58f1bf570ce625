"""Structured data and issue detection on a hand-made page with messy markup."""

import datetime as dt

from seoframe.operators import markup

# A made-up page for the test: comments and scripts hide fake markup.
PAGE = """<html><head><title> Caf&eacute; &amp; Libros </title>
<meta content="Short &quot;desc&quot;" NAME="Description">
<!-- <meta name="description" content="from a comment"> -->
<script>var x = '<title>fake</title>';</script>
<link rel="stylesheet" href="https://fonts.example/css?family=A">
<link rel="stylesheet" href="/a.css"><script src="/js/jquery-1.12.js"></script>
<script src="/b.js" defer></script>
<script type="application/ld+json">[{"@context": "https://schema.org", "@type": "Product", "name": "A",
 "offers": {"@type": "Offer", "price": "50,00 €"}}, {"@type": "Product", "name": "A", "description": "d"}]</script>
<script type="application/ld+json">{not json</script>
</head><body>
<div itemscope itemtype="https://schema.org/Organization"><span itemprop="name"> Shop </span>
  <a itemprop="url" href="http://shop.example/">x</a>
  <div itemprop="address" itemscope itemtype="https://schema.org/PostalAddress"><span itemprop="addressLocality">Vic</span></div>
</div>
<img src="/p.gif" style="background-image:url('/real.jpg')"><img src="/a.webp" srcset="/a2.webp 2x" width="1" height="2">
</body></html>"""


def _pages(spark):
    pages = spark.createDataFrame([("https://shop.example/es/x/5-a.html", PAGE)], "page_url string, html string")
    return markup.page_facts(pages).select("page_url", "facts.*")


def test_entities(spark):
    ents = sorted(markup.extract_entities(_pages(spark)).collect(), key=lambda r: r["entity_ord"])
    assert [(e["entity_ord"], e["format"], e["type"]) for e in ents] == [
        (1, "json-ld", "Product"), (2, "json-ld", "Product"), (3, "microdata", "Organization")]
    assert ents[0]["props"] == {"name": "A", "offers.@type": "Offer", "offers.price": "50,00 €"}
    assert ents[2]["props"] == {"name": "Shop", "url": "http://shop.example/", "address.addressLocality": "Vic"}
    fixes = {(r["property"], r["fixed"], r["kind"]) for r in
             markup.schema_value_fixes(markup.extract_entities(_pages(spark))).collect()}
    assert fixes == {("offers.price", "50.00", "price"), ("url", "https://shop.example/", "https")}
    dups = {r["entity_ord"]: (r["copies"], r["keep"]) for r in
            markup.duplicate_entities(markup.extract_entities(_pages(spark))).collect()}
    assert dups == {1: (2, False), 2: (2, True)}


def test_metadata_head_and_images(spark):
    meta = _pages(spark).first()
    assert (meta["title"], meta["meta_description"]) == ("Café & Libros", 'Short "desc"')
    issues = {r["issue"] for r in markup.detect_issues(_pages(spark)).collect()}
    assert issues == {"title_too_short", "meta_too_short"}
    head = markup.head_resources(_pages(spark)).first()
    assert (head["n_css"], head["n_js_blocking"], head["n_blocking_fonts"], head["legacy"]) == (2, 1, 1, ["old_jquery"])
    imgs = sorted(markup.image_audit(_pages(spark)).collect(), key=lambda r: r["img_ord"])
    assert (imgs[0]["real_src"], imgs[0]["flags"]) == ("/real.jpg", ["no_dimensions", "no_srcset", "not_webp", "placeholder"])
    assert imgs[1]["flags"] == []


def test_latest_fetch_per_page(spark):
    t = dt.datetime(2026, 6, 1)
    fetches = spark.createDataFrame([
        ("u", t, 200, "text/html", "<html>old</html>"), ("u", t + dt.timedelta(days=1), 500, None, None),
    ], "page_url string, fetched_at timestamp, http_status int, content_type string, html string")
    row = markup.latest_fetches(fetches).first()
    assert (row["http_status"], row["last_ok_at"], row["n_fetches"]) == (500, t, 2)
    assert markup.current_pages(fetches).count() == 0
