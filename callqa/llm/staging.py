"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from callqa.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession) -> str:
    """A path of its own under the shared folder for intermediate data."""
    return f"{ensure_checkpoint_dir(spark)}/{uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither repeat its work nor depend on lost executors."""
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
