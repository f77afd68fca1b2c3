"""Configuration checks: declared keys and per-stage settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# (table, primary-key column) pairs.
PRIMARY_KEYS = (
    ("tenants", "account_id"),
    ("stages", "component_id"),
    ("evaluation_tags", "evaluationtag_id"),
    ("prompt_store", "prompts_id"),
)
# (table, column, referenced table, referenced column).
FOREIGN_KEYS = (
    ("stage_params", "componentid", "stages", "component_id"),
    ("stage_params", "accountid", "tenants", "account_id"),
    ("checklist_rows", "account_id", "tenants", "account_id"),
    ("prompt_store", "account_id", "tenants", "account_id"),
)

VIOLATION_SCHEMA = "table_name string, column_name string, violation string, value string, n_rows bigint"


def check_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking the declared keys: pk_null, pk_duplicate and fk_missing, with row counts."""
    parts = []
    for table, col in PRIMARY_KEYS:
        counts = tables[table].groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
        violation = F.when(F.col("value").isNull(), F.lit("pk_null")).when(F.col("n_rows") > 1, F.lit("pk_duplicate"))
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                violation.alias("violation"),
                "value",
                F.col("n_rows").cast("bigint"),
            ).filter(F.col("violation").isNotNull())
        )
    for table, col, ref_table, ref_col in FOREIGN_KEYS:
        ref = tables[ref_table].select(F.col(ref_col).cast("string").alias("value")).distinct()
        values = tables[table].select(F.col(col).cast("string").alias("value")).filter(F.col("value").isNotNull())
        missing = values.join(ref, "value", "left_anti").groupBy("value").agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(
            missing.select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit("fk_missing").alias("violation"),
                "value",
                F.col("n_rows").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_settings(tenants: DataFrame, stages: DataFrame, stage_params: DataFrame) -> DataFrame:
    """The enabled settings that enabled accounts have, one row per account and stage.

    ``n_settings`` counts enabled rows.  With exactly one, ``settings`` is its
    parsed JSON; with more, nothing tells which row holds, so all values are
    NULL.  ``reason`` is NULL when the stage can run, else 'ambiguous' or 'bad_json'.
    """
    enabled = stage_params.filter(F.col("isenable") == F.lit(True))
    values = F.struct("parameterjson", "timeout_seconds", "num_workers")
    per_pair = enabled.groupBy(F.col("accountid").alias("account_id"), F.col("componentid").alias("component_id")).agg(
        F.count(F.lit(1)).alias("n_settings"), F.first(values).alias("v")
    )
    accounts = tenants.filter(F.col("is_enabled") == F.lit(True)).select("account_id", "accountname")
    joined = per_pair.join(accounts, "account_id").join(stages.select("component_id", "component_name"), "component_id")
    only = F.when(F.col("n_settings") == 1, F.col("v"))
    is_object = F.coalesce(F.json_object_keys(only["parameterjson"]).isNotNull(), F.lit(False))
    return joined.select(
        "account_id",
        "accountname",
        "component_id",
        "component_name",
        "n_settings",
        only["timeout_seconds"].alias("timeout_seconds"),
        only["num_workers"].alias("num_workers"),
        F.from_json(only["parameterjson"], "map<string,string>").alias("settings"),
        F.when(F.col("n_settings") > 1, F.lit("ambiguous")).when(~is_object, F.lit("bad_json")).alias("reason"),
    )


def accounts_ready_for(tenants: DataFrame, stages: DataFrame, stage_params: DataFrame, stage: str) -> DataFrame:
    """Enabled accounts with exactly one readable enabled settings row for ``stage``."""
    named = stages.filter(F.col("component_name") == stage)
    return stage_settings(tenants, named, stage_params).filter(F.col("reason").isNull()).select("account_id", "accountname", "settings")
