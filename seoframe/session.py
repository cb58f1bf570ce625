"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "seoframe") -> SparkSession:
    """A local session with the settings every job assumes (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder shared by the driver and all executors for checkpoints and intermediate tables.

    This is the setting ``spark.checkpoint.dir``.  Where it is unset, a folder
    given to the context before counts; a local session else gets a new one,
    which the context remembers.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    if not folder and not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="seoframe-ckpt-"))
    return folder or context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for an intermediate table."""
    return os.path.join(checkpoint_dir(spark), name)


def ensure_python_workers(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Jobs that run Python in tasks (``mapInPandas``) need the package on the
    workers.  A cluster deployment ships it with ``--py-files``; a local
    session started from another folder gets a zip of it once per context.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or getattr(sc, "_seoframe_shipped", False):
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="seoframe-pkg-")
    archive = shutil.make_archive(os.path.join(out, "seoframe"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="seoframe")
    sc.addPyFile(archive)
    sc._seoframe_shipped = True
