"""Catalogue enrichment from a CMS snapshot table.

Instead of one HTTP request per row, the CMS documents are read from a
snapshot table (``cms_resources``), the latest fetch per resource is kept
with a partial-aggregating ``max_by``, each document is parsed once in a
``mapInPandas`` task, and the names are joined to the rows that need them.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_python_workers
from ..config import DEFAULT, MASTER_COLUMNS, Settings
from ..functions import xmldoc
from ..functions.urls import is_blank, leading_id, url_path

MAX_LANGUAGES = 1000


def current_resources(cms_resources: DataFrame, resource: str | None = None) -> DataFrame:
    """Latest fetch per (resource, resource_id)."""
    df = cms_resources if resource is None else cms_resources.filter(F.col("resource") == resource)
    latest = F.max_by(F.struct("fetched_at", "http_status", "xml"), F.col("fetched_at"))
    return (df.groupBy("resource", "resource_id").agg(latest.alias("d"))
            .select("resource", "resource_id", "d.fetched_at", "d.http_status", "d.xml"))


def active_language_ids(shop_languages: DataFrame) -> list[int]:
    """Ids of active shop languages (a small configuration table, size checked)."""
    rows = shop_languages.filter(F.col("active")).select("id").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError("shop_languages is not a small configuration table")
    return sorted(int(r["id"]) for r in rows)


NAME_SCHEMA = T.StructType([
    T.StructField("resource_id", T.LongType()),
    T.StructField("lang_id", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("name", T.StringType()),
])


def catalog_names(cms_resources: DataFrame, shop_languages: DataFrame) -> DataFrame:
    """One product name per product and active language, with ok, not_found or error."""
    lang_ids = active_language_ids(shop_languages)
    products = current_resources(cms_resources, "products").select("resource_id", "http_status", "xml")

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rid, status, xml in zip(pdf["resource_id"], pdf["http_status"], pdf["xml"]):
                root = xmldoc.parse(xml) if status == 200 else None
                for lid in lang_ids:
                    if status == 404:
                        out.append((rid, lid, "not_found", None))
                        continue
                    name = xmldoc.field_text(root, "name", lid) if root is not None else None
                    out.append((rid, lid, "ok", name) if name is not None else (rid, lid, "error", None))
            yield pd.DataFrame(out, columns=NAME_SCHEMA.fieldNames())

    ensure_python_workers(products.sparkSession)
    return products.mapInPandas(names, NAME_SCHEMA)


def lang_id_column(lang_col: str = "lang", settings: Settings = DEFAULT):
    """Shop language id of a language code; a code without one takes the first id."""
    m = F.create_map(*[x for code, i in settings.lang_ids for x in (F.lit(code), F.lit(i))])
    return F.coalesce(m[F.col(lang_col)], F.lit(settings.lang_ids[0][1])).cast("int")


def backfill_titles(master: DataFrame, names: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Fill blank titles of pending products from CMS names, or record the failed lookup.

    Rows that are not targets skip the join entirely, so their (missing) key
    never lands in one shuffle partition.  Filled or failed rows are no
    longer targets, so a rerun changes nothing.
    """
    target = (F.col("status") == "pending") & (F.col("url_type") == "product") & is_blank("title")
    targets = master.filter(target).withColumns({
        "_rid": leading_id(url_path("url")),
        "_lid": lang_id_column("lang", settings),
    })
    others = master.filter(~target)
    n = names.select(F.col("resource_id").alias("_rid"), F.col("lang_id").alias("_lid"),
                     F.col("outcome").alias("_outcome"), F.col("name").alias("_name"))
    joined = targets.join(n, ["_rid", "_lid"], "left")
    outcome = F.when(F.col("_rid").isNull(), F.lit("error")).otherwise(F.coalesce("_outcome", F.lit("not_found")))
    updated = joined.withColumn("_o", outcome).withColumns({
        "title": F.when(F.col("_o") == "ok", F.col("_name")).otherwise(F.col("title")),
        "status": F.when(F.col("_o") == "not_found", F.lit("title_fetch_404"))
                   .when(F.col("_o") == "error", F.lit("title_fetch_error"))
                   .otherwise(F.col("status")),
    }).select(*MASTER_COLUMNS)
    return updated.unionByName(others.select(*MASTER_COLUMNS))
