"""Rule-based title and description repair of master rows.

Every stage is a shuffle-free projection: new values are computed with
native expressions in their own ``select`` (so the rule trees stay small)
and written back only on eligible rows, which makes each stage idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, MASTER_COLUMNS, META_LENGTH_ISSUES, TITLE_ISSUES, Settings
from ..functions import text as X
from ..functions.urls import is_blank, py_strip


def _is(c, *values):
    return F.col(c).isin(*values)


def trim_product_titles(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    rows = master.filter((F.col("url_type") == "product") & X.has_issue("issue", "title_too_long"))
    return rows.select("url", X.trimmed_product_title("title", "lang", settings).alias("new_title"))


def extend_product_titles(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    rows = master.filter((F.col("url_type") == "product") & X.has_issue("issue", "title_too_short")
                         & ~is_blank("title"))
    return rows.select("url", X.extended_product_title("title", "lang", settings).alias("new_title"))


def _labelled(master: DataFrame) -> DataFrame:
    return master.filter(_is("url_type", "category", "geo") & (F.coalesce("category_label", F.lit("")) != ""))


def label_titles(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return _labelled(master).select(
        "url", X.label_title("category_label", "url_type", "lang", settings).alias("new_title"))


def label_metas(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return _labelled(master).select(
        "url", X.label_meta("category_label", "url_type", "lang", settings).alias("new_meta"))


def product_name(df_title="title", df_new_title="new_title"):
    return F.when(F.col(df_title) == "", F.col(df_new_title)).otherwise(F.col(df_title))


def product_metas(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    rows = (master.filter(F.col("url_type") == "product")
            .withColumn("_name", product_name())
            .filter(F.col("_name") != ""))
    return rows.select("url", X.product_meta("_name", "lang", settings).alias("new_meta"))


def stage_text_rules(df: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Adds every rule result as its own column, each built on already-staged columns.

    Rules nest (fit around trim around strip, templates around labels); built
    as one expression the same sub-expression would be copied into every
    branch that uses it.  Staging each step as a column keeps every
    expression once, and Catalyst keeps a column that is used several times
    as one projection.
    """
    c = F.col
    steps = [
        {"_sb": X.strip_brand("title", settings),
         "_xb": X.strip_brand(py_strip("title"), settings),
         "_pl": X.page_label("category_label", "url_type", settings),
         "_name": product_name(),
         "_mt": X.trim_segments("meta_description", settings.meta_max)},
        {"_tt": X.trim_segments(c("_sb"), settings.title_max),
         "_lt_base": F.substring(c("_pl"), 1, settings.title_max),
         "_lm_base": X.label_base(c("_pl"), "lang", settings),
         "_pm_tl": X.trim_segments(c("_name"), settings.meta_max - max(len(v) for _, v in settings.long_suffix)),
         "_pm_ts": X.trim_segments(c("_name"), settings.meta_max - len(settings.short_suffix))},
        {"_trimmed": F.when(c("_tt").isNotNull(), X.fit_title(c("_tt"), "lang", settings)),
         "_extended": X.fit_title(c("_xb"), "lang", settings),
         "_label_title": X.fit_title(c("_lt_base"), "lang", settings),
         "_label_meta": X.label_meta_from_base(c("_lm_base"), "lang", settings),
         "_ext_meta": X.extended_meta("meta_description", "lang", settings),
         "_product_meta": X.product_meta_from_trims(c("_name"), c("_pm_tl"), c("_pm_ts"), "lang", settings)},
    ]
    for step in steps:
        df = df.withColumns(step)
    return df


def title_fix_columns(settings: Settings = DEFAULT):
    """(new_title, title_action) for a row with a title issue, from staged rule columns."""
    is_product = F.col("url_type") == "product"
    too_long = X.has_issue("issue", "title_too_long")
    too_short = X.has_issue("issue", "title_too_short")
    labelled = _is("url_type", "category", "geo") & (F.col("category_label") != "")
    trimmed = F.col("_trimmed")
    empty = F.lit("")
    new_title = (
        F.when(is_product & too_long, F.coalesce(trimmed, empty))
        .when(is_product & too_short & is_blank("title"), empty)
        .when(is_product & too_short, F.col("_extended"))
        .when(labelled, F.col("_label_title"))
        .otherwise(empty)
    )
    action = (
        F.when(is_product & too_long, F.when(trimmed.isNotNull(), F.lit("trimmed")).otherwise(F.lit("needs_ai")))
        .when(is_product & too_short & is_blank("title"), F.lit("manual_review"))
        .when(is_product & too_short, F.lit("extended"))
        .when(labelled, F.lit("rebuilt"))
        .otherwise(F.lit("manual_review"))
    )
    return new_title, action


def meta_fix_columns(settings: Settings = DEFAULT):
    too_long = X.has_issue("issue", "meta_too_long")
    too_short = X.has_issue("issue", "meta_too_short")
    is_product = F.col("url_type") == "product"
    labelled = _is("url_type", "category", "geo") & (F.col("category_label") != "")
    t = F.col("_mt")
    trimmed_ok = F.coalesce(t != "", F.lit(False))
    new_meta = (
        F.when(too_long & trimmed_ok, t)
        .when(too_long, X.ellipsis_cut("meta_description", settings))
        .when(too_short & is_product, F.col("_ext_meta"))
        .when(too_short & labelled, F.col("_label_meta"))
        .otherwise(F.lit(""))
    )
    action = (
        F.when(too_long & trimmed_ok, F.lit("trimmed"))
        .when(too_long, F.lit("truncated"))
        .when(too_short & is_product, F.lit("extended"))
        .when(too_short & labelled, F.lit("rebuilt"))
        .otherwise(F.lit("manual_review"))
    )
    return new_meta, action


def _with_helpers(master: DataFrame, settings: Settings) -> DataFrame:
    return stage_text_rules(master, settings)


def fix_titles(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    rows = _with_helpers(master.filter(X.has_issue("issue", *TITLE_ISSUES)), settings)
    new_title, action = title_fix_columns(settings)
    return rows.select("url", new_title.alias("new_title"), action.alias("title_action"))


def fix_metas(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    rows = _with_helpers(master.filter(X.has_issue("issue", *META_LENGTH_ISSUES)), settings)
    new_meta, action = meta_fix_columns(settings)
    return rows.select("url", new_meta.alias("new_meta"), action.alias("meta_action"))


def repair_lengths(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Apply title and description repairs to eligible rows; a rerun changes nothing."""
    eligible = _is("status", "pending", "title_fetch_404") & (F.col("url_type") != "category")
    do_title = eligible & X.has_issue("issue", *TITLE_ISSUES) & (F.col("title_action") == "")
    do_meta = eligible & X.has_issue("issue", *META_LENGTH_ISSUES) & (F.col("meta_action") == "")
    new_title, title_action = title_fix_columns(settings)
    new_meta, meta_action = meta_fix_columns(settings)
    staged = _with_helpers(master, settings).withColumns({
        "_do_title": do_title, "_do_meta": do_meta,
    }).withColumns({
        "_nt": new_title, "_ta": title_action, "_nm": new_meta, "_ma": meta_action,
    })
    return staged.withColumns({
        "new_title": F.when(F.col("_do_title"), F.col("_nt")).otherwise(F.col("new_title")),
        "title_action": F.when(F.col("_do_title"), F.col("_ta")).otherwise(F.col("title_action")),
        "new_meta": F.when(F.col("_do_meta"), F.col("_nm")).otherwise(F.col("new_meta")),
        "meta_action": F.when(F.col("_do_meta"), F.col("_ma")).otherwise(F.col("meta_action")),
    }).select(*MASTER_COLUMNS)


def fill_missing_metas(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Template a description on rows missing one; categories are left to the page generator."""
    target = X.has_issue("issue", "missing_meta") & (F.col("meta_action") == "")
    t = F.col("url_type")
    name = product_name()
    geo_ok = F.col("category_label") != ""
    generated = (
        F.when((t == "product") & (name != ""), F.col("_product_meta"))
        .when((t == "geo") & geo_ok, F.col("_label_meta"))
    )
    action = (
        F.when(t == "category", F.lit(None))
        .when((t == "product") & (name != ""), F.lit("generated"))
        .when((t == "geo") & geo_ok, F.lit("generated"))
        .otherwise(F.lit("manual_review"))
    )
    staged = stage_text_rules(master, settings).withColumns({"_t": target, "_gen": generated, "_act": action})
    apply_action = F.col("_t") & F.col("_act").isNotNull()
    return staged.withColumns({
        "new_meta": F.when(apply_action & (F.col("_act") == "generated"), F.col("_gen")).otherwise(F.col("new_meta")),
        "meta_action": F.when(apply_action, F.col("_act")).otherwise(F.col("meta_action")),
    }).select(*MASTER_COLUMNS)


def stage_counts(before_after: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Outcome counts per rule stage, from the master before and after each stage."""
    parts = []
    for stage, before, after in before_after:
        b = before.select("url", *[F.col(c).alias(f"b_{c}") for c in ("title", "status", "title_action", "meta_action")])
        a = after.select("url", "title", "status", "title_action", "meta_action")
        j = b.join(a, "url")
        new = lambda c, v: (F.col(c) == v) & (F.col(f"b_{c}") != v)
        if stage == "backfill_product_titles":
            outs = {
                "filled": F.col("title") != F.col("b_title"),
                "title_fetch_404": new("status", "title_fetch_404"),
                "title_fetch_error": new("status", "title_fetch_error"),
            }
            agg = [F.count_if(v).alias(k) for k, v in outs.items()]
        elif stage == "repair_lengths":
            newly = lambda c, vals: F.col(c).isin(*vals) & (F.col(f"b_{c}") != F.col(c))
            agg = [
                F.count_if(newly("title_action", ["trimmed", "extended", "rebuilt"])).alias("title_fixed"),
                F.count_if(newly("title_action", ["needs_ai"])).alias("needs_ai"),
                F.count_if(newly("meta_action", ["trimmed", "truncated", "extended", "rebuilt"])).alias("meta_fixed"),
                (F.count_if(new("title_action", "manual_review")) + F.count_if(new("meta_action", "manual_review"))).alias("manual_review"),
            ]
        elif stage == "fill_missing_metas":
            agg = [
                F.count_if(new("meta_action", "generated")).alias("generated"),
                F.count_if(new("meta_action", "manual_review")).alias("manual_review"),
            ]
        else:
            raise ValueError(f"unknown stage {stage}")
        row = j.agg(*agg)
        names = [c for c in row.columns]
        stacked = row.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("outcome"), F.col(n).cast("bigint").alias("n")) for n in names
        ])).alias("s")).select(F.lit(stage).alias("stage"), "s.outcome", "s.n")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
