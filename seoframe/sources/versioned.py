"""Partitioned Parquet tables of which a load replaces whole parts in one step.

Overwriting partitions in place loses rows when a job stops halfway.  Here new
parts go into a folder of their own; then one small file, which lists the folder
of every part, makes them count.  Readers follow the newest list, so they see
the table before a load or after it, never between.  Nothing is deleted: folders
that no recent list names can be removed when no reader uses them any more.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from .tables import _fs, path_exists


class ConcurrentLoad(RuntimeError):
    """Another load of the same table finished first; load again."""


class VersionedTable:
    """A table under ``path`` that is split by the values of one column.

    The list of parts is held by the driver: choose a column with few values,
    such as days or months.
    """

    def __init__(self, spark: SparkSession, path: str, by: str) -> None:
        self.spark, self.path, self.by = spark, path.rstrip("/"), by

    def _versions(self) -> list[int]:
        fs, folder = _fs(self.spark, f"{self.path}/versions")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]

    def _list(self, version: int) -> dict:
        """The file of a version: folder of each part by the part's value, and the version of its source."""
        if not version:
            return {"parts": {}, "source": 0}
        fs, file = _fs(self.spark, f"{self.path}/versions/{version:012d}.json")
        stream = fs.open(file)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    @property
    def version(self) -> int:
        """Number of the newest complete version, 0 before the first."""
        return max(self._versions(), default=0)

    @property
    def source(self) -> int:
        """Version of the table that this one was last brought up to date with."""
        return self._list(self.version)["source"]

    def changed_since(self, version: int) -> list[str]:
        """Values whose parts were written, replaced or emptied after a version."""
        old, new = self._list(version)["parts"], self._list(self.version)["parts"]
        return sorted(value for value in old.keys() | new.keys() if old.get(value) != new.get(value))

    def read(self, values: Iterable | None = None) -> DataFrame | None:
        """The current table, or only the parts of ``values``; None where there is nothing to read."""
        parts = self._list(self.version)["parts"]
        if values is not None:
            wanted = {str(v) for v in values}
            parts = {value: load for value, load in parts.items() if value in wanted}
        if not parts:
            return None
        paths = [f"{self.path}/data/load={load}/{self.by}={value}" for value, load in sorted(parts.items())]
        return self.spark.read.option("basePath", f"{self.path}/data").parquet(*paths).drop("load")

    def replace(self, rows: DataFrame, values: Iterable = (), source: int = 0,
                together: bool = False) -> None:
        """Puts ``rows`` in place of the parts that they fall into and of the parts of ``values``.

        A part of ``values`` without new rows becomes empty.  ``source`` notes the
        version of the table that ``rows`` were taken from.  ``together`` says that
        the rows of a part already lie in one partition, or in a few.
        """
        version, load = self.version, uuid.uuid4().hex
        parts = self._list(version)["parts"]
        folder = f"{self.path}/data/load={load}"
        # rows of a part are brought together first, else every task would write a small file for every part
        (rows if together else rows.hint("rebalance", self.by)).write.partitionBy(self.by).parquet(folder)
        fs, written = _fs(self.spark, folder)
        for value in values:
            parts.pop(str(value), None)
        for status in fs.listStatus(written):
            if status.isDirectory():
                parts[status.getPath().getName().split("=", 1)[1]] = load
        self._commit({"parts": parts, "source": source}, version + 1)

    def _commit(self, listed: dict, version: int) -> None:
        name = f"{self.path}/versions/{version:012d}.json"
        fs, draft = _fs(self.spark, f"{self.path}/versions/{uuid.uuid4().hex}.draft")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(listed, sort_keys=True).encode()))
        out.close()
        if path_exists(self.spark, name) or not fs.rename(draft, _fs(self.spark, name)[1]):
            raise ConcurrentLoad(f"{name} was written by another load")
