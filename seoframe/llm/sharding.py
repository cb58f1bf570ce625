"""Contiguous shards of nearly equal byte size.

Documents are put in id order once, each partition adds up its bytes, and the
totals of the partitions before it turn every document's place into a global
prefix sum.  Cutting those sums at equal targets gives shards that differ by
at most about one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seoframe.functions.ordering import ordered_rows, partition_offsets


def byte_balanced_shards(docs: DataFrame, shards: int = 40, row_bytes: int = 16,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (0 to ``shards`` - 1), slot.

    ``size`` is the text's UTF-8 length plus ``row_bytes``; a null text has no
    bytes.  Shards hold consecutive documents in id order, null ids first;
    rows with equal ids stay together in any order.  ``slot`` numbers a
    shard's documents from 0 without gaps.  With fewer documents than shards
    some shards are empty; an empty table gives no rows.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    sizes = docs.select(docs[id_col].alias("doc_id"), (F.octet_length(text) + row_bytes).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    # the spare key lets the splitters cut through very many rows of one id
    placed = ordered_rows(sizes.withColumn("_tie", F.monotonically_increasing_id()), ["doc_id", "_tie"]).drop("_tie")
    offsets = partition_offsets(placed, _bytes=F.col("size"), _rows=F.lit(1))
    total = placed.agg(F.greatest(F.sum("size"), F.lit(1)).alias("_total"))
    before = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0)) + F.col("_bytes")
    ordered = (placed.join(F.broadcast(offsets), "_pid")  # one row per partition
               .join(F.broadcast(total))  # one row
               .withColumn("_start", start)
               .withColumn("shard", F.least(F.expr(f"(2 * _start + size) * {shards} div (2 * _total)"),
                                            F.lit(shards - 1)).cast("int"))
               .withColumn("_row", F.col("_rows") + F.col("_pos")))
    firsts = ordered.groupBy("shard").agg(F.min("_row").alias("_first"))
    return ordered.join(F.broadcast(firsts), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal size."""
    placed = byte_balanced_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
