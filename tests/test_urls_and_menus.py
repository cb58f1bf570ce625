"""URL profile boundary cases and the menu walk on a small hand-made menu."""

from pyspark.sql import functions as F

from seoframe.functions import urls as U
from seoframe.operators import menus

B = "https://shop.example"
URLS = [
    ("/es/juvenil/124-petit.html", "product", "es", 124, None, "/es/juvenil/124-petit.html"),
    ("/ca/229-poesia?p=2", "category", "ca", 229, None, "/ca/229-poesia"),
    ("/es/229-poesia/", "category", "es", 229, None, "/es/229-poesia"),
    ("/es/geo/12-girona", "geo", "es", 12, None, "/es/geo/12-girona"),
    ("/es/geo/", "cms", "es", None, None, "/es/geo"),
    ("/ca/content/8-botiga", "category", "ca", 8, 8, "/ca/content/8-botiga"),
    ("/ca/content/8", "cms", "ca", None, 8, "/ca/content/8"),
    ("/contacto.html", "cms", "es", None, None, "/contacto.html"),
    ("/fr/x/ca/5-a", "category", "ca", 5, None, "/fr/x/ca/5-a"),
    ("/es/7-a b#top", "category", "es", 7, None, "/es/7-a b#top"),
]


def test_url_profile(spark):
    df = spark.createDataFrame([(B + u,) for u, *_ in URLS], "url string")
    got = df.select(*U.profile_columns("url")).collect()
    for row, (_, typ, lang, lead, cms, norm) in zip(got, URLS):
        assert (row["url_type"], row["lang"], row["leading_id"], row["cms_id"], row["url_norm"]) == \
               (typ, lang, lead, cms, B + norm)


# A hand-made menu document, written for this test.
MENU = """<html><body><ul id="menu-catalogo">
<li><a href="/es/2-catalogo">TODO</a><ul><li><a href="/es/3-x">X</a></li></ul></li>
<li><a href="/es/4-lit">LITERATURA</a><ul>
  <li><a href="/es/5-via">LITERATURA  DE VIAJES</a><ul><li><a href="/es/6-asia">ASIA</a></li></ul></li>
</ul></li>
<li><span>no link</span><ul><li><a href="/es/7-hidden">HIDDEN</a></li></ul></li>
<li><a href="/es/8-art?x=1">ARTE</a><ul><li><a href="/es/9-art">ARTESANÍA</a></li></ul></li>
<li><a href="/ca/10-col">COL·LECCIÓ  D'ART</a></li>
</ul><!-- <ul id="menu-geo"><li><a href="/es/geo/99-fake">Fake</a></li></ul> -->
<ul id="menu-geo"><li><a href=" /es/geo/1-girona ">Girona </a></li></ul></body></html>"""


def test_menu_lookup(spark):
    df = spark.createDataFrame([(1, "es", MENU)], "doc_id long, lang string, html string")
    got = {r["url_norm"]: (r["label"], r["type"]) for r in menus.category_lookup(df).collect()}
    assert got == {
        B + "/es/4-lit": ("Literatura", "category"),
        B + "/es/5-via": ("Literatura De Viajes", "category"),
        B + "/es/6-asia": ("Literatura Literatura De Viajes Asia", "category"),
        B + "/es/8-art": ("Arte", "category"),
        B + "/es/9-art": ("Artesanía", "category"),
        B + "/ca/10-col": ("Col·lecció D'art", "category"),
        B + "/es/geo/1-girona": ("Girona", "geo"),
    }


def test_menu_closure(spark):
    df = spark.createDataFrame([(1, "es", MENU)], "doc_id long, lang string, html string")
    rows = menus.category_tree_closure(df).filter(F.col("url_norm") == B + "/es/6-asia").collect()
    got = sorted((r["ancestor_url_norm"], r["distance"], r["depth"], r["root_url_norm"]) for r in rows)
    assert got == [(B + "/es/4-lit", 2, 2, B + "/es/4-lit"), (B + "/es/5-via", 1, 2, B + "/es/4-lit"),
                   (B + "/es/6-asia", 0, 2, B + "/es/4-lit")]
