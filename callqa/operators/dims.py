"""Small configuration tables in the form that joins need.

Tenants, stages, settings, checklists, tags and stored prompts are configured
by people and stay small whatever the call volume.  Joins to them carry no
hint: Spark sends a side to all tasks when its size is under
``spark.sql.autoBroadcastJoinThreshold``, also at run time, and shuffles both
sides beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callqa.functions.text import norm_key


def account_lookup(tenants: DataFrame) -> DataFrame:
    """One row per case-folded account name: ``account_key, account_id, account_name, is_enabled``."""
    ordered = F.struct("accountname", "account_id")
    return tenants.groupBy(F.lower("accountname").alias("account_key")).agg(
        F.min_by("account_id", ordered).alias("account_id"),
        F.min("accountname").alias("account_name"),
        F.min_by("is_enabled", ordered).alias("is_enabled"),
    )


def tag_ids(evaluation_tags: DataFrame) -> DataFrame:
    """Registered tag names with their smallest id: ``tag, evaluation_tag_id``."""
    return evaluation_tags.groupBy(F.col("evaluationtag_name").alias("tag")).agg(
        F.min("evaluationtag_id").alias("evaluation_tag_id")
    )


def registered_tag_keys(evaluation_tags: DataFrame) -> DataFrame:
    """Case-folded registered tag names, once each: ``tag_key``."""
    return evaluation_tags.select(F.lower("evaluationtag_name").alias("tag_key")).distinct()


def scenario_by_account_tag(checklist_rows: DataFrame) -> DataFrame:
    """Per account and case-folded tag, the checklist row with the smallest scenario id.

    Rows without a scenario id are ignored; ties on the id go to the first
    row by sheet file and sheet row.  Disabled rows count.
    """
    rows = checklist_rows.filter(F.col("audit_scenario_id").isNotNull())
    order = F.struct("audit_scenario_id", "sheet_file", "sheet_row")
    return rows.groupBy("account_id", norm_key(F.col("evaluation_tag")).alias("tag")).agg(
        F.min("audit_scenario_id").alias("audit_scenario_id"),
        F.min_by(F.lower("verificationtype"), order).alias("verification_type"),
    )
