"""A table that grows by small additions and is merged now and then.

Every addition is a part of its own, so it costs what it holds and not what the
table holds.  Readers merge the parts after the last full one.  Once there are
``most_additions`` of these, the next addition is followed by a new full part,
which keeps reading as cheap after many runs as after a few.  Parts that a full
one replaces are never read again and may be deleted by hand.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


@dataclass
class MergedTable:
    """``merge`` turns the rows of several parts into the table's rows; applied again, it must change nothing."""

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]
    most_additions: int = 8

    def _parts(self) -> list[tuple[int, str]]:
        """Number and kind (``added`` or ``full``) of all parts that were written to the end."""
        sc = self.spark.sparkContext
        new = sc._jvm.org.apache.hadoop.fs.Path
        folder = new(self.path)
        storage = folder.getFileSystem(sc._jsc.hadoopConfiguration())
        if not storage.exists(folder):
            return []
        names = [s.getPath().getName() for s in storage.listStatus(folder)]
        whole = [n.split("-") for n in names if storage.exists(new(f"{self.path}/{n}/_SUCCESS"))]
        return sorted((int(number), kind) for number, kind in whole)

    def _current(self) -> list[tuple[int, str]]:
        parts = self._parts()
        full = max((number for number, kind in parts if kind == "full"), default=-1)
        return [(number, kind) for number, kind in parts if number > full or (number, kind) == (full, "full")]

    def read(self) -> DataFrame | None:
        """The table as it stands, or ``None`` before the first addition."""
        parts = [self.spark.read.parquet(f"{self.path}/{number:08d}-{kind}") for number, kind in self._current()]
        return self.merge(reduce(DataFrame.unionByName, parts)) if parts else None

    def add(self, rows: DataFrame) -> None:
        """Add ``rows``; a run that stopped before its end left nothing that is read, and can add them again."""
        number = max((n for n, _ in self._parts()), default=0) + 1
        self.merge(rows).write.mode("overwrite").parquet(f"{self.path}/{number:08d}-added")
        if sum(kind == "added" for _, kind in self._current()) > self.most_additions:
            self.read().write.mode("overwrite").parquet(f"{self.path}/{number:08d}-full")
