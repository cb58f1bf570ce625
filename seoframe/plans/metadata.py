"""Metadata jobs over a table folder: menus, master table and rule repairs.

Each function takes a Spark session and the folder holding the input
tables, and returns a lazy DataFrame; nothing is computed until the caller
acts on it.  The stages chain in the order the metadata job runs them:
menus -> master -> name backfill -> length repair -> missing descriptions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..operators import catalog, generate, master as M, menus, publish, repair, validate
from ..session import checkpoint_dir
from ..sources.tables import read_snapshot, read_table, tables_version, write_snapshot
from .analytics import url_columns_sql, url_path_sql


def _stage(df: DataFrame) -> DataFrame:
    """Materialises a master stage in the shared checkpoint folder and cuts its lineage.

    Each stage splits rows into targets and the rest and unions them back, so
    without a cut the plan of a late stage would repeat every earlier stage
    several times over.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def category_lookup(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """One menu label per (lang, url_norm), categories and places."""
    return menus.category_lookup(read_table(spark, root, "nav_menus"), settings)


def category_tree_closure(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every kept category with each ancestor, its depth and top-level root."""
    return menus.category_tree_closure(read_table(spark, root, "nav_menus"), settings)


def url_profile(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Language, page type, ids, slug and join key of every URL seen anywhere."""
    urls = (
        read_table(spark, root, "crawl_exports").select(F.col("address").alias("url"))
        .unionByName(read_table(spark, root, "crawl_pages").select(F.col("page_url").alias("url")))
        .unionByName(read_table(spark, root, "web_events").select(F.col("page_url").alias("url")))
        .unionByName(read_table(spark, root, "search_stats").select(F.col("page_url").alias("url")))
        .filter(F.col("url").isNotNull())
    )
    return M.url_profile(urls, settings)


def master_table(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The master table built from the crawler exports and the menu lookup."""
    lookup = category_lookup(spark, root, settings)
    return _stage(M.build_master(read_table(spark, root, "crawl_exports"), lookup, settings))


def url_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.url_type_counts(master_table(spark, root))


def issue_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.issue_counts(master_table(spark, root))


def purge_report(spark: SparkSession, root: str, pattern: str = "/blog/", dry_run: bool = True,
                 work_dir: str | None = None) -> DataFrame:
    """Rows whose URL contains ``pattern``, per table and in total.

    Without ``dry_run`` both tables are also written without these rows, as new
    snapshots under ``work_dir``.  Snapshots already there are read instead of
    the input tables, so a second purge finds nothing.
    """
    if not dry_run and work_dir is None:
        raise ValueError("a purge needs a work_dir for the tables that it writes")
    saved = {n: read_snapshot(spark, f"{work_dir}/{n}") if work_dir else None for n in ("crawl_exports", "master")}
    exports = read_table(spark, root, "crawl_exports") if saved["crawl_exports"] is None else saved["crawl_exports"]
    master = master_table(spark, root) if saved["master"] is None else saved["master"]
    tables = {"crawl_exports": (exports, "address"), "master": (master, "url")}
    if not dry_run:
        for name, (rows, url) in tables.items():
            write_snapshot(M.purge(rows, url, pattern), f"{work_dir}/{name}")
    return M.purge_matches(tables, pattern)


def catalog_names(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_names(read_table(spark, root, "cms_resources"), read_table(spark, root, "shop_languages"))


def backfilled_master(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return _stage(catalog.backfill_titles(master_table(spark, root, settings), catalog_names(spark, root), settings))


def repaired_master(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return _stage(repair.repair_lengths(backfilled_master(spark, root, settings), settings))


def filled_master(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return _stage(repair.fill_missing_metas(ai_titled_master(spark, root, settings), settings))


def trim_product_titles(spark: SparkSession, root: str) -> DataFrame:
    return repair.trim_product_titles(master_table(spark, root))


def extend_product_titles(spark: SparkSession, root: str) -> DataFrame:
    return repair.extend_product_titles(master_table(spark, root))


def label_titles(spark: SparkSession, root: str) -> DataFrame:
    return repair.label_titles(master_table(spark, root))


def label_metas(spark: SparkSession, root: str) -> DataFrame:
    return repair.label_metas(master_table(spark, root))


def product_metas(spark: SparkSession, root: str) -> DataFrame:
    return repair.product_metas(master_table(spark, root))


def fix_titles(spark: SparkSession, root: str) -> DataFrame:
    return repair.fix_titles(master_table(spark, root))


def fix_metas(spark: SparkSession, root: str) -> DataFrame:
    return repair.fix_metas(master_table(spark, root))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    m0 = master_table(spark, root)
    m1 = _stage(catalog.backfill_titles(m0, catalog_names(spark, root)))
    m2 = _stage(repair.repair_lengths(m1))
    m3 = _stage(repair.fill_missing_metas(m2))
    return repair.stage_counts([
        ("backfill_product_titles", m0, m1),
        ("repair_lengths", m1, m2),
        ("fill_missing_metas", m2, m3),
    ])


# ---- model-assisted generation, validation and publishing ----

def model_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_replies")


def parse_replies(spark: SparkSession, root: str) -> DataFrame:
    return generate.parse_replies(model_replies(spark, root))


def title_prompts(spark: SparkSession, root: str, attempt: int = 1) -> DataFrame:
    return generate.title_prompts(repaired_master(spark, root), attempt)


def page_prompts(spark: SparkSession, root: str, retry: bool = False) -> DataFrame:
    return generate.page_prompts(filled_master(spark, root), retry)


def batch_generate_replies(spark: SparkSession, root: str, model_fn=None, rate: float = 200.0,
                           seconds_per_call: float = 0.04) -> DataFrame:
    """Title prompts sent to a model (a local stand-in unless one is given), again where the first answer failed."""
    master, model = repaired_master(spark, root), model_fn or generate.recorded_reply_model
    first = _stage(generate.batch_generate(generate.title_prompts(master, 1), model, None, rate, seconds_per_call))
    again = generate.title_prompts(master, 2).join(generate.failed_titles(first), "url", "left_semi")
    return first.unionByName(_stage(generate.batch_generate(again, model, None, rate, seconds_per_call)))


def ai_titled_master(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return _stage(generate.resolve_ai_titles(repaired_master(spark, root, settings), model_replies(spark, root)))


def category_paged_master(spark: SparkSession, root: str, dry_run: bool = False) -> DataFrame:
    return _stage(generate.resolve_ai_pages(filled_master(spark, root), model_replies(spark, root), dry_run))


def validated(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate(category_paged_master(spark, root))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return validate.validation_summary(validated(spark, root))


def action_counts(spark: SparkSession, root: str) -> DataFrame:
    return validate.action_counts(validated(spark, root))


def review_sample(spark: SparkSession, root: str, n: int = 50, failed_only: bool = False) -> DataFrame:
    return validate.review_sample(validated(spark, root), n, failed_only)


def planned_writes(spark: SparkSession, root: str) -> DataFrame:
    cms = read_table(spark, root, "cms_resources")
    return publish.plan_writes(category_paged_master(spark, root), publish.cms_slugs(cms))


def outbox(spark: SparkSession, root: str) -> DataFrame:
    return publish.publish_outbox(planned_writes(spark, root), read_table(spark, root, "cms_resources"))


def recorded_write_results(spark: SparkSession, root: str, send_fn=None, live: bool = True,
                           rate: float = 200.0, seconds_per_call: float = 0.04) -> DataFrame:
    """Master statuses after delivering the outbox (a sender that accepts everything unless given)."""
    cms = read_table(spark, root, "cms_resources")
    master = category_paged_master(spark, root)
    plan = publish.plan_writes(master, publish.cms_slugs(cms))
    box = _stage(publish.publish_outbox(plan, cms))
    # saved at once: every later use reads the results instead of sending again
    results = _stage(publish.deliver_outbox(box, send_fn or publish.accept_all_sender, live=live, max_rate_per_s=rate,
                                            seconds_per_call=seconds_per_call))
    return publish.apply_write_results(master, plan, box, results, live)


def metadata_refresh(spark: SparkSession, root: str, work_dir: str | None = None,
                     stop_if_invalid: bool = False) -> DataFrame:
    """The whole metadata job, from menus and crawl exports to an outbox of patched documents.

    Every stage writes its result as a snapshot under ``work_dir`` (by default
    a folder named after the input files under the shared checkpoint folder), so
    changed input starts anew, and a rerun starts from the last committed snapshot, so a stopped run resumes
    where it stopped and never calls a stage twice.  Model replies are read
    from the recorded reply table.  The success and error logs and
    the rule stages' counts are saved beside the outbox.  With ``stop_if_invalid`` the run ends with ``ValidationFailed``,
    after saving the review sample, when any proposal breaks a rule.
    """
    if work_dir is None:
        tag = tables_version(spark, root, ["crawl_exports", "nav_menus", "cms_resources", "shop_languages", "model_replies"])
        work_dir = f"{checkpoint_dir(spark).rstrip('/')}/metadata_refresh/{tag}"
    replies = model_replies(spark, root)
    cms = read_table(spark, root, "cms_resources")

    def stage(name, build, partition_by=None):
        base = f"{work_dir}/{name}"
        done = read_snapshot(spark, base)
        if done is not None:
            return done
        write_snapshot(build(), base, partition_by)
        return read_snapshot(spark, base)

    # the lookup is stored per language, so readers prune to the languages they need
    lookup = stage("lookup", lambda: category_lookup(spark, root), ["lang"])
    master = stage("master", lambda: M.build_master(read_table(spark, root, "crawl_exports"), lookup))
    backfilled = stage("backfilled", lambda: catalog.backfill_titles(master, catalog_names(spark, root)))
    repaired = stage("repaired", lambda: repair.repair_lengths(backfilled))
    titled = stage("ai_titled", lambda: generate.resolve_ai_titles(repaired, replies))
    filled = stage("filled", lambda: repair.fill_missing_metas(titled))
    stage("stage_counts", lambda: repair.stage_counts([
        ("backfill_product_titles", master, backfilled), ("repair_lengths", backfilled, repaired),
        ("fill_missing_metas", titled, filled)]).coalesce(1))
    m = stage("category_pages", lambda: generate.resolve_ai_pages(filled, replies))
    checked = stage("validated", lambda: validate.validate(m))
    stage("review_sample", lambda: validate.review_sample(checked).coalesce(1))
    if stop_if_invalid:
        validate.check_run(checked)
    plan = stage("plan", lambda: publish.plan_writes(m, publish.cms_slugs(cms)))
    box = stage("outbox", lambda: publish.publish_outbox(plan, cms))
    logs = publish.write_logs(plan, box)
    for log in ("ok", "error"):
        stage(f"log_{log}", lambda: logs.where(F.col("log") == log))
    return box


# ---- reference SQL (DuckDB, tables registered as views under their names) ----

URL_PROFILE_SQL = f"""
WITH u AS (
  SELECT address AS url FROM crawl_exports UNION SELECT page_url FROM crawl_pages
  UNION SELECT page_url FROM web_events UNION SELECT page_url FROM search_stats
), p AS (SELECT url, {url_path_sql('url')} AS _path FROM u WHERE url IS NOT NULL),
s AS (SELECT *, string_split(_path, '/')[-1] AS _seg FROM p)
SELECT url, {url_columns_sql('url')} FROM s
"""



def _master_sql() -> str:
    """DuckDB CTEs ``x`` (tagged export lines) and ``mt`` (master rows without menu labels)."""
    from ..config import EXPORT_ISSUES

    rank = " ".join(f"WHEN '{n}' THEN {i}" for i, (n, _) in enumerate(EXPORT_ISSUES, 1))
    code = " ".join(f"WHEN '{n}' THEN '{c}'" for n, c in EXPORT_ISSUES)
    blank = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g') = ''"
    return f"""
WITH x AS (
  SELECT address AS url, CASE export_name {rank} END AS rk, CASE export_name {code} END AS code, line_no,
         coalesce(title_1, '') AS title, coalesce(meta_description_1, '') AS meta
  FROM crawl_exports WHERE address IS NOT NULL AND CASE export_name {code} END IS NOT NULL
), m AS (
  SELECT url, array_to_string(list_sort(list_distinct(list(code))), ',') AS issue,
         coalesce(arg_min(title, (rk, line_no)) FILTER (WHERE NOT {blank.format('title')}), '') AS title,
         coalesce(arg_min(meta, (rk, line_no)) FILTER (WHERE NOT {blank.format('meta')}), '') AS meta_description
  FROM x GROUP BY url
), p AS (SELECT *, {url_path_sql('url')} AS _path FROM m),
s AS (SELECT *, string_split(_path, '/')[-1] AS _seg FROM p),
mt AS (SELECT url, issue, title, meta_description, {url_columns_sql('url')} FROM s)
"""


def _sql_text(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _strip_brand_sql(col: str, settings: Settings = DEFAULT) -> str:
    cases = " ".join(
        f"WHEN ends_with({col}, {_sql_text(s)}) THEN left({col}, length({col}) - {len(s)})"
        for s in [v for _, v in settings.long_suffix] + [settings.short_suffix])
    return f"CASE {cases} ELSE {col} END"


def _long_sql(settings: Settings = DEFAULT) -> str:
    cases = " ".join(f"WHEN {_sql_text(c)} THEN {_sql_text(v)}" for c, v in settings.long_suffix)
    return f"CASE lang {cases} ELSE {_sql_text(settings.short_suffix)} END"


def _trim_sql(col: str, limit: int) -> str:
    segs = f"string_split({col}, ' - ')"
    k = (f"list_max(list_filter(range(1, len({segs}) + 1), "
         f"lambda k: length(array_to_string({segs}[1:k], ' - ')) <= {limit}))")
    return (f"CASE WHEN length({col}) <= {limit} THEN {col} "
            f"WHEN {k} IS NULL THEN NULL ELSE array_to_string({segs}[1:{k}], ' - ') END")


def _fit_sql(col: str, settings: Settings = DEFAULT) -> str:
    s = _sql_text(settings.short_suffix)
    return (f"CASE WHEN length({col} || {s}) BETWEEN {settings.title_min} AND {settings.title_max} THEN {col} || {s} "
            f"WHEN length({col} || {s}) < {settings.title_min} THEN left({col} || {_long_sql(settings)}, {settings.title_max}) "
            f"ELSE {col} END")


URL_TYPE_COUNTS_SQL = _master_sql() + """
SELECT url_type, count(*)::BIGINT AS n FROM mt GROUP BY url_type ORDER BY n DESC, url_type
"""

ISSUE_COUNTS_SQL = _master_sql() + """
SELECT code AS issue, count(DISTINCT url)::BIGINT AS n FROM x GROUP BY code ORDER BY issue
"""

TRIM_PRODUCT_TITLES_SQL = _master_sql() + f"""
, a AS (SELECT url, lang, {_strip_brand_sql('title')} AS sb FROM mt
        WHERE url_type = 'product' AND list_contains(string_split(issue, ','), 'title_too_long')),
b AS (SELECT url, lang, {_trim_sql('sb', DEFAULT.title_max)} AS tr FROM a)
SELECT url, CASE WHEN tr IS NULL THEN NULL ELSE {_fit_sql('tr')} END AS new_title FROM b
"""

EXTEND_PRODUCT_TITLES_SQL = _master_sql() + f"""
, a AS (SELECT url, lang, {_strip_brand_sql("regexp_replace(title, '^\\s+|\\s+$', '', 'g')")} AS sb FROM mt
        WHERE url_type = 'product' AND list_contains(string_split(issue, ','), 'title_too_short')
          AND regexp_replace(title, '^\\s+|\\s+$', '', 'g') <> '')
SELECT url, {_fit_sql('sb')} AS new_title FROM a
"""

PRODUCT_METAS_SQL = _master_sql() + f"""
, a AS (SELECT url, lang, title AS name, {_long_sql()} AS lsuf FROM mt WHERE url_type = 'product' AND title <> ''),
b AS (SELECT *, {_trim_sql('name', DEFAULT.meta_max - max(len(v) for _, v in DEFAULT.long_suffix))} AS tl, {_trim_sql('name', DEFAULT.meta_max - len(DEFAULT.short_suffix))} AS ts FROM a)
SELECT url, CASE WHEN length(name || lsuf) <= {DEFAULT.meta_max} THEN name || lsuf
                 WHEN coalesce(tl <> '', false) THEN tl || lsuf
                 WHEN coalesce(ts <> '', false) THEN ts || {_sql_text(DEFAULT.short_suffix)}
                 ELSE left(name, {DEFAULT.meta_max - 3}) || '...' END AS new_meta
FROM b
"""

PARSE_REPLIES_SQL = """
WITH r AS (
  SELECT reply_id, page_url, kind, attempt, response,
         regexp_replace(response, '^\\s+|\\s+$', '', 'g') AS s
  FROM model_replies
), j AS (
  SELECT *,
    CASE WHEN kind = 'page' AND coalesce(json_valid(s), false) AND json_type(s) = 'OBJECT'
              AND coalesce(json_type(s, '$.meta_title'), 'VARCHAR') = 'VARCHAR'
              AND coalesce(json_type(s, '$.meta_description'), 'VARCHAR') = 'VARCHAR'
         THEN true ELSE false END AS ok
  FROM r
), p AS (
  SELECT reply_id, page_url, kind, attempt, response,
    CASE WHEN kind = 'title' THEN
           CASE WHEN response IS NOT NULL THEN regexp_replace(regexp_replace(s, '^"+|"+$', '', 'g'), '^''+|''+$', '', 'g') END
         WHEN ok THEN regexp_replace(coalesce(json_extract_string(s, '$.meta_title'), ''), '^\\s+|\\s+$', '', 'g') END AS title,
    CASE WHEN kind <> 'title' AND ok
         THEN regexp_replace(coalesce(json_extract_string(s, '$.meta_description'), ''), '^\\s+|\\s+$', '', 'g') END AS meta
  FROM j
)
SELECT reply_id, page_url, kind, attempt, title, meta,
  CASE WHEN kind = 'title' THEN coalesce(response IS NOT NULL AND length(title) BETWEEN 30 AND 60, false)
       ELSE coalesce(length(title) BETWEEN 30 AND 60 AND length(meta) BETWEEN 70 AND 155, false) END AS valid
FROM p
"""
