"""Exact de-duplication by sorting the texts themselves.

Sampled splitters range-partition the normalised texts, an external sort puts
equal texts next to each other, and a window comparing whole neighbouring
texts keeps the row with the smallest id.

The splitters look at a text's first characters and a hash of the whole, so
that the sample stays small however long the texts are.  A text that fills
more than two tasks' share of the rows is spread over all tasks by id; its
smallest id and count then come from a pre-aggregated total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LEAD_CHARS = 24


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _frequent(keyed: DataFrame, tasks: int) -> list[int]:
    """Hashes of texts with more than two tasks' share of all rows: at most ``tasks / 2`` of them."""
    rows = keyed.count()
    counts = keyed.groupBy("_hash").count().where(F.col("count") > max(2 * rows // tasks, 1000))
    return [r["_hash"] for r in counts.select("_hash").collect()]


def _compared(docs: DataFrame, id_col: str) -> DataFrame:
    """Adds ``_keep``, ``_size``, ``_kept`` and ``_sha`` to rows that carry ``_norm``."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("_hash", F.xxhash64("_norm"))
    frequent = _frequent(keyed.select("_hash"), tasks)
    is_frequent = F.col("_hash").isin(frequent)
    keys = ["_lead", "_hash"]
    ranged = keyed.withColumn("_lead", F.substring("_norm", 1, _LEAD_CHARS))
    if frequent:
        keys.append("_spread")
        ranged = ranged.withColumn("_spread", F.when(is_frequent, F.pmod(F.xxhash64(id_col), F.lit(tasks))).otherwise(0))
    # the window's keys include the splitters', so its rows are already where they must be
    ranged, same = ranged.repartitionByRange(tasks, *keys), Window.partitionBy(*keys, "_norm")
    first = same.orderBy(F.col(id_col).asc_nulls_last())
    out = (ranged
           .withColumn("_rank", F.row_number().over(first))
           .withColumn("_keep", F.first(id_col).over(first))
           .withColumn("_size", F.count(F.lit(1)).over(same))
           .withColumn("_sha", F.sha2("_norm", 256)))
    if frequent:
        totals = (keyed.where(is_frequent).groupBy(F.sha2("_norm", 256).alias("_sha"))
                  .agg(F.min(id_col).alias("_keep_all"), F.count(F.lit(1)).alias("_size_all")))
        other_part = F.col("_size_all").isNotNull() & ~F.col("_keep").eqNullSafe(F.col("_keep_all"))
        out = (out.join(F.broadcast(totals), "_sha", "left")  # at most tasks / 2 rows
               .withColumn("_rank", F.when(other_part, 2).otherwise(F.col("_rank")))
               .withColumn("_keep", F.when(F.col("_size_all").isNotNull(), F.col("_keep_all")).otherwise(F.col("_keep")))
               .withColumn("_size", F.coalesce("_size_all", "_size")))
    return out.withColumn("_kept", F.col("_rank") == 1)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after white space runs become one
    space.  Of equal texts the smallest id is kept; null ids come last, and of
    repeated rows exactly one is kept.  A null text counts as empty, so all
    null, and empty texts form one group.  An empty table gives no rows.
    """
    narrow = docs.select(docs[id_col].alias("doc_id"), normalised(docs[text_col]).alias("_norm"))
    return _compared(narrow, "doc_id").select(
        "doc_id", F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
        F.col("_kept").alias("kept"), F.col("_sha").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The kept row of each group of equal texts, with all columns of ``docs`` unchanged."""
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), docs[id_col].alias("_id"),
                         normalised(docs[text_col]).alias("_norm"))
    return _compared(packed, "_id").where("_kept").select("_row.*")


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
