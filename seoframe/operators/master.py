"""The master table: one row per crawled URL with its issues, type, language and label.

Crawler export lines are tagged with their issue code and merged per URL
with one hash aggregation (partial aggregation runs before the shuffle, so a
URL listed many times costs one row per task, not one row per line).  The
menu lookup is joined on (lang, url_norm); it is bounded by the size of the
navigation menus, so Spark broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, EXPORT_ISSUES, MASTER_COLUMNS, Settings
from ..functions.ordering import global_row_number
from ..functions.urls import is_blank, url_lang, url_norm, url_path, url_type, profile_columns


def issue_rows(crawl_exports: DataFrame) -> DataFrame:
    """Export lines tagged with their issue code and read rank (export order, then line)."""
    codes = F.create_map(*[x for name, code in EXPORT_ISSUES for x in (F.lit(name), F.lit(code))])
    ranks = F.create_map(*[x for i, (name, _) in enumerate(EXPORT_ISSUES, 1) for x in (F.lit(name), F.lit(i))])
    return crawl_exports.select(
        F.col("address").alias("url"),
        codes[F.col("export_name")].alias("issue"),
        ranks[F.col("export_name")].alias("export_rank"),
        F.col("line_no"),
        F.coalesce(F.col("title_1"), F.lit("")).alias("title"),
        F.coalesce(F.col("meta_description_1"), F.lit("")).alias("meta_description"),
    ).filter(F.col("issue").isNotNull() & F.col("url").isNotNull())


def merge_issues(rows: DataFrame) -> DataFrame:
    """One row per URL: sorted distinct issues, first non-blank title and description."""
    line = F.struct("export_rank", "line_no")
    first_of = lambda c: F.min_by(F.col(c), F.when(~is_blank(c), line))
    return (
        rows.groupBy("url")
        .agg(
            F.array_join(F.array_sort(F.collect_set("issue")), ",").alias("issue"),
            first_of("title").alias("title"),
            first_of("meta_description").alias("meta_description"),
            F.min(line).alias("first_line"),
        )
        .select(
            "url", "issue",
            F.coalesce("title", F.lit("")).alias("title"),
            F.coalesce("meta_description", F.lit("")).alias("meta_description"),
            "first_line",
        )
    )


def build_master(crawl_exports: DataFrame, lookup: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Merge export lines into master rows, classify them and attach menu labels."""
    merged = merge_issues(issue_rows(crawl_exports))
    numbered = global_row_number(
        merged, [F.col("first_line.export_rank"), F.col("first_line.line_no")], "row_ord"
    )
    path = url_path("url")
    typed = numbered.select(
        "url", "issue", "title", "meta_description", "row_ord",
        url_lang(path, settings).alias("lang"),
        url_type(path).alias("url_type"),
        url_norm("url", settings).alias("url_norm"),
    )
    labels = lookup.select("lang", "url_norm", F.col("label").alias("category_label"))
    joined = typed.join(labels, ["lang", "url_norm"], "left")
    empty = F.lit("")
    return joined.select(
        "url", "lang", "url_type", "issue", "title", "meta_description",
        F.coalesce("category_label", empty).alias("category_label"),
        empty.alias("new_title"), empty.alias("new_meta"),
        empty.alias("title_action"), empty.alias("meta_action"),
        F.lit("pending").alias("status"), "row_ord",
    )


def url_type_counts(master: DataFrame) -> DataFrame:
    return (master.groupBy("url_type").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("url_type")))


def issue_counts(master: DataFrame) -> DataFrame:
    codes = F.filter(F.split("issue", ","), lambda x: x != "")
    return (master.select(F.explode(F.array_distinct(codes)).alias("issue"))
            .groupBy("issue").agg(F.count(F.lit(1)).alias("n")).orderBy("issue"))


def filter_by_issue(master: DataFrame, *codes: str) -> DataFrame:
    from ..functions.text import has_issue

    return master.filter(has_issue("issue", *codes))


def url_profile(urls: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Profile each distinct URL of a one-column (``url``) frame."""
    return urls.select("url").distinct().select("url", *profile_columns("url", settings))


def purge_matches(tables: dict[str, tuple[DataFrame, str]], pattern: str) -> DataFrame:
    """Matching row counts per table plus a total row.

    ``tables`` maps a table name to (frame, url column).  A table without the
    column reports 0.
    """
    parts = []
    for name, (df, col) in tables.items():
        if col in df.columns:
            n = df.agg(F.count_if(F.col(col).contains(pattern)).alias("n_matched"))
        else:
            n = df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("n_matched"))
        parts.append(n.select(F.lit(name).alias("source_table"), F.col("n_matched").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = out.agg(F.sum("n_matched").alias("n_matched")).select(
        F.lit("total").alias("source_table"), F.coalesce(F.col("n_matched"), F.lit(0)).cast("bigint").alias("n_matched"))
    return out.unionByName(total)


def purge(df: DataFrame, url_col: str, pattern: str) -> DataFrame:
    """Rows whose URL does not contain ``pattern``; a frame without the column is untouched."""
    if url_col not in df.columns:
        return df
    return df.filter(~F.coalesce(F.col(url_col).contains(pattern), F.lit(False)))
