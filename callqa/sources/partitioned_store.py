"""A table of monthly partitions that takes many small appends and is compacted now and then.

Each append is a folder of files of its own below its month.  Compacting a month
writes its rows anew as few large files, then puts a record in place that names
the folders they replace.  Readers skip replaced folders, and compacted ones
without a record, so a run stopped at any point neither loses nor doubles rows.
Replaced folders are never read again and may be deleted by hand.

Columns may be added over time: the table is read with all of them, NULL where
a row was written without.  Only one run may compact a table at a time; appends
may go on meanwhile.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

NO_MONTH = "none"
FILE_BYTES = 256 << 20


@dataclass
class PartitionedStore:
    spark: SparkSession
    path: str

    def _storage(self):
        sc = self.spark.sparkContext
        new = sc._jvm.org.apache.hadoop.fs.Path
        return new(self.path).getFileSystem(sc._jsc.hadoopConfiguration()), new

    def _names(self, folder: str) -> list[str]:
        storage, new = self._storage()
        return sorted(s.getPath().getName() for s in storage.listStatus(new(folder))) if storage.exists(new(folder)) else []

    def months(self) -> list[str]:
        return self._names(self.path)

    def parts(self, month: str) -> list[str]:
        """The folders that hold a month's rows now."""
        storage, new = self._storage()
        names = self._names(f"{self.path}/{month}")
        records = [n for n in names if n.startswith("record-")]
        replaced = {part for r in records for part in self._read_record(f"{self.path}/{month}/{r}")}
        recorded = {r.replace("record-", "compacted-") for r in records}
        live = [n for n in names if n.startswith("added-") or n in recorded]
        return [n for n in live if n not in replaced and storage.exists(new(f"{self.path}/{month}/{n}/_SUCCESS"))]

    def _read_record(self, path: str) -> list[str]:
        return [r.value for r in self.spark.read.text(path).collect()]

    def append(self, rows: DataFrame, month: str | None) -> None:
        """Add rows of one month; rows without a month have their own partition."""
        rows.write.parquet(f"{self.path}/{month or NO_MONTH}/added-{uuid.uuid4().hex}")

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The rows of the given months (default: all), with every column that any of them has."""
        folders = [f"{self.path}/{m}/{p}" for m in (self.months() if months is None else months) for p in self.parts(m)]
        return self.spark.read.option("mergeSchema", "true").parquet(*folders)

    def size(self, month: str) -> tuple[int, int]:
        """Number and bytes of the files that a reader of the month opens."""
        storage, new = self._storage()
        files = [s for p in self.parts(month) for s in storage.listStatus(new(f"{self.path}/{month}/{p}")) if s.getPath().getName().endswith(".parquet")]
        return len(files), sum(s.getLen() for s in files)

    def compact(self) -> DataFrame:
        """Compact the months with more than one part; returns ``month, files_before, bytes_before, files_after, bytes_after``."""
        report = []
        for month in self.months():
            before, parts = self.size(month), self.parts(month)
            if len(parts) > 1:
                self._compact_month(month, parts, before[1])
            report.append((month, *before, *self.size(month)))
        schema = "month string, files_before bigint, bytes_before bigint, files_after bigint, bytes_after bigint"
        return self.spark.createDataFrame(report, schema)

    def _compact_month(self, month: str, parts: list[str], size: int) -> None:
        storage, new = self._storage()
        name, folder = uuid.uuid4().hex, f"{self.path}/{month}"
        rows = self.spark.read.option("mergeSchema", "true").parquet(*(f"{folder}/{p}" for p in parts))
        rows.repartition(1 + size // FILE_BYTES).write.parquet(f"{folder}/compacted-{name}")
        # The record appears under its name in one step, once it is whole.
        draft = new(f"{folder}/draft-{name}")
        out = storage.create(draft)
        out.write("\n".join(parts).encode())
        out.close()
        if not storage.rename(draft, new(f"{folder}/record-{name}")):
            raise OSError(f"could not record the compaction of {folder}")
