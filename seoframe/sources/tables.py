"""Readers and writers for the shop's tables.

Input tables are Parquet files or folders named after the table under one
root folder.  Working tables (the master, the lookup, logs) are written as
immutable snapshots: every write goes to a new folder and the newest
committed folder is the current one, so a stopped job never leaves a
half-written table in place and a restart picks up the last complete one.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXPORT_ISSUES


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of a table under ``root``, on whatever file system that is."""
    p = os.path.join(root, f"{name}.parquet")
    return p if path_exists(spark, p) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table by name from a table folder."""
    return spark.read.parquet(table_path(spark, root, name))


def read_export_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the six crawler CSV exports of a folder into the ``crawl_exports`` shape.

    Each export is read on its own (headers differ between exports), every
    column as text, quotes doubled inside values and newlines kept; only
    ``Address``, ``Title 1`` and ``Meta Description 1`` are used, an absent one
    giving ''.  A missing
    export is skipped.  ``line_no`` follows file order: a multi-line CSV file is
    read by one task, so the increasing id is in file order.
    """
    frames = []
    for name, _issue in EXPORT_ISSUES:
        path = os.path.join(folder, f"{name}.csv")
        if not path_exists(spark, path):
            continue
        # every column is read as text (no inference); exports differ in their other columns
        raw = (
            spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("inferSchema", False).csv(path)
        )
        text = lambda c: F.coalesce(F.col(f"`{c}`"), F.lit("")) if c in raw.columns else F.lit("")
        frames.append(raw.select(
            F.col("Address").alias("address"),
            F.lit(name).alias("export_name"),
            (F.monotonically_increasing_id() + 1).alias("line_no"),
            text("Title 1").alias("title_1"),
            text("Meta Description 1").alias("meta_description_1"),
        ))
    if not frames:
        schema = "address string, export_name string, line_no long, title_1 string, meta_description_1 string"
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _fs(spark: SparkSession, path: str):
    """Hadoop file system of ``path`` (local disk, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def tables_version(spark: SparkSession, root: str, names: list[str]) -> str:
    """A hash that changes whenever a file of the named tables is added, replaced or removed."""
    found = [root]
    for name in names:
        fs, p = _fs(spark, table_path(spark, root, name))
        files = fs.listFiles(p, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def first_file(spark: SparkSession, root: str, name: str) -> str:
    """Path, length and change time of a table's first file by name; stays the same while files are added after it."""
    fs, p = _fs(spark, table_path(spark, root, name))
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return min(found)


def write_snapshot(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot folder under ``base``.

    Snapshot names sort by creation time; a snapshot counts only once Spark
    has committed it (its ``_SUCCESS`` file exists), so a stopped write is
    never read back.
    """
    import time

    snap = f"{base.rstrip('/')}/snap-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(snap)
    return snap


def current_snapshot(spark: SparkSession, base: str) -> str | None:
    """The newest committed snapshot under ``base``, or None."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("snap-") and path_exists(spark, f"{base.rstrip('/')}/{name}/_SUCCESS"):
            return f"{base.rstrip('/')}/{name}"
    return None


def read_snapshot(spark: SparkSession, base: str) -> DataFrame | None:
    snap = current_snapshot(spark, base)
    return spark.read.parquet(snap) if snap else None
