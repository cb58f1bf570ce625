"""Validation of proposed titles and descriptions, and the run reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, MASTER_COLUMNS, Settings


def validate(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows with a proposal, with ``validation_ok`` and ordered ``"; "``-joined notes."""
    rows = master.filter((F.col("new_title") != "") | (F.col("new_meta") != ""))
    nt, nm = F.col("new_title"), F.col("new_meta")
    lt, lm = F.length(nt), F.length(nm)
    ta, ma = F.col("title_action"), F.col("meta_action")

    def nc(word, n):
        return F.concat(F.lit(word), n.cast("string"), F.lit("c)"))

    notes = F.array(
        F.when((nt != "") & (lt < settings.title_min), nc("title too short (", lt))
        .when((nt != "") & (lt > settings.title_max), nc("title too long (", lt)),
        F.when(ta == "ai_failed", F.lit("AI title generation failed — manual fix needed")),
        F.when(~ta.isin("", "manual_review", "ai_failed") & (nt == ""),
               F.lit("title_action set but new_title is empty")),
        F.when((nm != "") & (lm < settings.meta_min), nc("meta too short (", lm))
        .when((nm != "") & (lm > settings.meta_max), nc("meta too long (", lm)),
        F.when(~ma.isin("", "manual_review") & (nm == ""), F.lit("meta_action set but new_meta is empty")),
        F.when(F.col("url_type").isin("category", "geo") & (F.col("category_label") == ""),
               F.lit("category_label missing for category/geo page")),
    )
    staged = rows.withColumn("_notes", F.array_compact(notes))
    return staged.select(
        *MASTER_COLUMNS,
        (F.size("_notes") == 0).alias("validation_ok"),
        F.array_join("_notes", "; ").alias("validation_notes"),
    )


def validation_summary(validated: DataFrame) -> DataFrame:
    return validated.agg(
        F.count_if(F.col("validation_ok")).cast("bigint").alias("n_pass"),
        F.count_if(~F.col("validation_ok")).cast("bigint").alias("n_fail"),
    ).select("n_pass", "n_fail", (F.col("n_fail") == 0).alias("run_ok"))


def action_counts(validated: DataFrame) -> DataFrame:
    """Rows per title action and per description action, the empty action included."""
    stacked = validated.select(F.explode(F.array(
        F.struct(F.lit("title").alias("field"), F.col("title_action").alias("action")),
        F.struct(F.lit("meta").alias("field"), F.col("meta_action").alias("action")),
    )).alias("s")).select("s.*")
    return stacked.groupBy("field", "action").agg(F.count(F.lit(1)).alias("n"))


def review_sample(validated: DataFrame, n: int = 50, failed_only: bool = False) -> DataFrame:
    """The first rows in master order (or the first 20 failures), not a random sample."""
    if failed_only:
        return validated.filter(~F.col("validation_ok")).orderBy("row_ord").limit(20)
    return validated.orderBy("row_ord").limit(n)


class ValidationFailed(RuntimeError):
    """Raised by :func:`check_run` when any proposal fails validation."""


def check_run(validated: DataFrame) -> tuple[int, int]:
    """Pass and fail totals; raises :class:`ValidationFailed` when any row fails."""
    row = validation_summary(validated).first()
    if not row["run_ok"]:
        raise ValidationFailed(f"{row['n_fail']} proposals failed validation ({row['n_pass']} passed)")
    return row["n_pass"], row["n_fail"]
