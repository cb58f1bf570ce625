"""Single steps of the metadata job that save what they make.

Each writes its result as a new snapshot under ``spark.checkpoint.dir`` and its
counts beside it, and returns the saved rows.  ``metadata.metadata_refresh`` runs
all steps in a row and resumes after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog, generate, publish, repair, validate
from ..session import checkpoint_dir
from ..sources.tables import read_table, write_snapshot
from . import metadata as M


def _save(rows: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    spark = rows.sparkSession
    path = write_snapshot(rows, f"{checkpoint_dir(spark)}/metadata-steps/{name}", partition_by)
    return spark.read.parquet(path).select(*rows.columns)


def _save_stage(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    saved = _save(after, name)
    _save(repair.stage_counts([(name, before, saved)]).coalesce(1), f"{name}-counts")
    return saved


def build_category_lookup(spark: SparkSession, root: str) -> DataFrame:
    return _save(M.category_lookup(spark, root), "lookup", ["lang"])


def build_master_table(spark: SparkSession, root: str) -> DataFrame:
    saved = _save(M.master_table(spark, root), "master")
    _save(M.M.url_type_counts(saved).coalesce(1), "master-url-types")
    _save(M.M.issue_counts(saved).coalesce(1), "master-issues")
    return saved


def backfill_product_titles(spark: SparkSession, root: str) -> DataFrame:
    master = M.master_table(spark, root)
    return _save_stage("backfill_product_titles", master, catalog.backfill_titles(master, M.catalog_names(spark, root)))


def repair_lengths(spark: SparkSession, root: str) -> DataFrame:
    master = M.backfilled_master(spark, root)
    return _save_stage("repair_lengths", master, repair.repair_lengths(master))


def fill_missing_metas(spark: SparkSession, root: str) -> DataFrame:
    master = M.ai_titled_master(spark, root)
    return _save_stage("fill_missing_metas", master, repair.fill_missing_metas(master))


def _save_generated(name: str, master: DataFrame) -> DataFrame:
    saved = _save(master, name)
    _save(saved.groupBy("title_action").agg(F.count("*").alias("n")).coalesce(1), f"{name}-counts")
    return saved


def generate_ai_titles(spark: SparkSession, root: str) -> DataFrame:
    return _save_generated("ai-titles", generate.resolve_ai_titles(M.repaired_master(spark, root), M.model_replies(spark, root)))


def generate_category_pages(spark: SparkSession, root: str) -> DataFrame:
    return _save_generated("category-pages", generate.resolve_ai_pages(M.filled_master(spark, root), M.model_replies(spark, root)))


def validate_proposals(spark: SparkSession, root: str, stop_if_invalid: bool = False) -> DataFrame:
    """Checked proposals, their totals and a review sample; with ``stop_if_invalid`` a broken rule ends the run with an error."""
    saved = _save(M.validated(spark, root), "validated")
    _save(validate.validation_summary(saved).coalesce(1), "validation-summary")
    _save(validate.review_sample(saved).coalesce(1), "review-sample")
    if stop_if_invalid:
        validate.check_run(saved)
    return saved


def review_sample(spark: SparkSession, root: str, n: int = 50, failed_only: bool = False) -> DataFrame:
    return _save(M.review_sample(spark, root, n, failed_only).coalesce(1), "review-sample")


def publish_outbox(spark: SparkSession, root: str) -> DataFrame:
    return _save(M.outbox(spark, root), "outbox")


def write_logs(spark: SparkSession, root: str) -> DataFrame:
    """The success log and the error log, saved apart and returned together."""
    cms = read_table(spark, root, "cms_resources")
    plan = _save(M.planned_writes(spark, root), "plan")
    logs = publish.write_logs(plan, _save(publish.publish_outbox(plan, cms), "outbox"))
    return _save(logs.where("log = 'ok'"), "log-ok").unionByName(_save(logs.where("log != 'ok'"), "log-error"))
