"""Navigation menus: flatten, label and close the category tree.

The two menus of each language document are walked once per document in a
``mapInPandas`` task (a menu is one small document, and nesting needs a real
tokenizer).  Labels, the join key, de-duplication and the ancestor closure
are then plain DataFrame work.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_python_workers
from ..config import DEFAULT, Settings
from ..functions import html as H
from ..functions.urls import url_norm

NODE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("menu", T.StringType()),
    T.StructField("node_ord", T.IntegerType()),
    T.StructField("parent_ord", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("ancestors", T.ArrayType(T.IntegerType())),
    T.StructField("ancestor_texts", T.ArrayType(T.StringType())),
    T.StructField("href", T.StringType()),
    T.StructField("text", T.StringType()),
])


def _walk_category(ul, skip, out, anc_ords, anc_texts, counter):
    for li in ul.elements():
        if li.tag != "li":
            continue
        a = li.first_child("a")
        if a is None:
            continue
        href = a.attrs.get("href", "").strip()
        if any(p in href for p in skip):
            continue
        counter[0] += 1
        me = counter[0]
        text = a.stripped_text()
        out.append(("category", me, anc_ords[-1] if anc_ords else None, len(anc_ords),
                    list(anc_ords), list(anc_texts), href, text))
        sub = li.first_child("ul")
        if sub is not None:
            _walk_category(sub, skip, out, anc_ords + [me], anc_texts + [text], counter)


def menu_items(html: str, settings: Settings = DEFAULT) -> list[tuple]:
    """Kept items of one menu document, in document order (categories, then places)."""
    root = H.parse(html)
    out: list[tuple] = []
    counter = [0]
    cat = root.find_by_id(settings.category_menu_id)
    if cat is not None:
        _walk_category(cat, settings.menu_skip_patterns, out, [], [], counter)
    geo = root.find_by_id(settings.geo_menu_id) if settings.geo_menu_id else None
    if geo is not None:
        for li in geo.elements():
            if li.tag != "li":
                continue
            a = li.first_child("a")
            if a is None:
                continue
            counter[0] += 1
            out.append(("geo", counter[0], None, 0, [], [], a.attrs.get("href", "").strip(),
                        a.stripped_text()))
    return out


def menu_nodes(menus: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per kept menu item: ids, parent, depth, ancestors, href and raw text."""

    def parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc_id, lang, html in zip(pdf["doc_id"], pdf["lang"], pdf["html"]):
                for item in menu_items(html, settings):
                    rows.append((doc_id, lang) + item)
            yield pd.DataFrame(rows, columns=NODE_SCHEMA.fieldNames())

    ensure_python_workers(menus.sparkSession)
    return menus.select("doc_id", "lang", "html").mapInPandas(parse_batches, NODE_SCHEMA)


def title_case(c):
    """Lower-case, one space between words, each word's first character upper-cased."""
    words = F.split(F.btrim(F.regexp_replace(F.lower(c), r"(?U)\s+", " ")), " ")
    return F.array_join(
        F.transform(F.filter(words, lambda w: w != ""),
                    lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))),
        " ",
    )


def labelled_nodes(nodes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Adds own_label, the path label and the join key to menu nodes."""
    own = F.when(F.col("menu") == "category", title_case(F.col("text"))).otherwise(F.col("text"))
    anc_labels = F.transform("ancestor_texts", lambda t: title_case(t))
    n_anc = F.size("ancestor_texts")
    parent_label = F.try_element_at(anc_labels, F.lit(-1))
    drop_parent = F.coalesce(F.lower(F.col("own_label")).startswith(F.lower(parent_label)), F.lit(False))
    kept_anc = F.when(drop_parent, F.slice(anc_labels, 1, n_anc - 1)).otherwise(anc_labels)
    return (
        nodes.withColumn("own_label", own)
        .withColumn("label", F.array_join(F.concat(kept_anc, F.array("own_label")), " "))
        .withColumn("url_norm", url_norm(F.col("href"), settings))
    )


def _lookup_entries(menus: DataFrame, settings: Settings) -> DataFrame:
    nodes = labelled_nodes(menu_nodes(menus, settings), settings)
    best = F.max_by(F.struct("label", F.col("menu").alias("type"), "own_label"), F.col("node_ord"))
    return nodes.groupBy("lang", "url_norm").agg(best.alias("w")).select("lang", "url_norm", "w.*")


def category_lookup(menus: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One label per (lang, url_norm); the later entry wins, places after categories."""
    return _lookup_entries(menus, settings).select("lang", "url_norm", "label", "type")


def category_names(menus: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The categories of the lookup with their own label, without those of the categories above them."""
    return _lookup_entries(menus, settings).where("type = 'category'").select(
        "lang", "url_norm", F.col("own_label").alias("label"))


def category_tree_closure(menus: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(lang, node, ancestor) pairs with distance, depth and top-level root.

    A url_norm listed more than once keeps its first place in document order,
    so the closure is taken from that place's ancestor chain.
    """
    nodes = labelled_nodes(menu_nodes(menus, settings), settings).filter(F.col("menu") == "category")
    keyed = nodes.select("doc_id", "lang", "node_ord", "url_norm")
    # url_norm of every node, so ancestor ordinals can be turned into keys
    first = (
        nodes.groupBy("lang", "url_norm")
        .agg(F.min_by(F.struct("doc_id", "node_ord", "ancestors", "depth"), F.col("node_ord")).alias("f"))
        .select("lang", "url_norm", "f.*")
    )
    chain = first.select(
        "lang", "url_norm", "doc_id", "depth",
        F.posexplode(F.concat("ancestors", F.array(F.col("node_ord")))).alias("pos", "anc_ord"),
    )
    anc = keyed.select("doc_id", F.col("node_ord").alias("anc_ord"), F.col("url_norm").alias("ancestor_url_norm"))
    joined = chain.join(anc, ["doc_id", "anc_ord"], "left")
    return joined.select(
        "lang", "url_norm", "ancestor_url_norm",
        (F.col("depth") - F.col("pos")).cast("int").alias("distance"),
        F.col("depth").cast("int").alias("depth"),
        F.first(F.when(F.col("pos") == 0, F.col("ancestor_url_norm")), ignorenulls=True)
        .over(Window.partitionBy("lang", "url_norm")).alias("root_url_norm"),
    )
