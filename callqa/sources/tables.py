"""Reading the stored tables of an audit installation.

Each table is one Parquet dataset under a root folder.  Timestamps written
without a zone are read as Spark timestamps in the session time zone, so the
stages see one timestamp type throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

CONFIG_TABLES = (
    "tenants",
    "stages",
    "stage_params",
    "checklist_rows",
    "evaluation_tags",
    "prompt_store",
)
FACT_TABLES = (
    "transcript_docs",
    "audio_listing",
    "model_answers",
    "stored_scripts",
    "report_history",
    "prompt_uploads",
)


def normalise_timestamps(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamp columns to the session's timestamp type."""
    cols = [
        F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return normalise_timestamps(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).tenants``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]
