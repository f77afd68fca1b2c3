"""The published audit report: one row per call and checklist item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callqa.functions.flags import legacy_flag_text, text_to_bool
from callqa.functions.text import normalise_checklist_text
from callqa.operators.numbering import number_rows

BUSINESS_COLUMNS = [
    "script_guid",
    "accountname",
    "evaluationtag",
    "isunauthenticatedscript",
    "is_unauth_eval_tag",
    "category",
    "source",
    "criticality",
    "question",
    "criteria",
    "verificationtype",
    "resultstatus",
    "resultsummary",
]
REPORT_COLUMNS = ["sl_no", *BUSINESS_COLUMNS, "executiondate"]


def scenarios_by_id(checklist_rows: DataFrame) -> DataFrame:
    """Normalised checklist row per scenario id (first by sheet file and row when shared)."""
    rows = checklist_rows.filter(F.col("audit_scenario_id").isNotNull())
    payload = F.struct(
        F.col("is_unauth_eval_tag").alias("raw_unauth"),
        "category",
        "source",
        "criticality",
        normalise_checklist_text(F.col("question")).alias("question"),
        normalise_checklist_text(F.col("criteria")).alias("criteria"),
        F.lower("verificationtype").alias("verificationtype"),
    )
    one = rows.groupBy("audit_scenario_id").agg(F.min_by(payload, F.struct("sheet_file", "sheet_row")).alias("s"))
    return one.select("audit_scenario_id", "s.*").withColumn(
        "is_unauth_eval_tag", text_to_bool(F.col("raw_unauth"))
    ).drop("raw_unauth")


def call_flags(parsed: DataFrame) -> DataFrame:
    """Per call key, the authentication flag of its smallest path."""
    keyed = parsed.filter(F.col("script_guid").isNotNull())
    return keyed.groupBy("script_guid").agg(F.min_by("is_unauthenticated", F.col("path")).alias("is_unauthenticated"))


def fresh_report_rows(verdicts: DataFrame, checklist_rows: DataFrame, tenants: DataFrame, calls: DataFrame) -> DataFrame:
    """Stored verdicts joined to their checklist row, tenant and call, in report columns.

    ``calls`` holds ``script_guid, is_unauthenticated``, one row per call.
    """
    scen = scenarios_by_id(checklist_rows)
    names = tenants.select("account_id", "accountname")
    joined = verdicts.join(scen, "audit_scenario_id").join(names, "account_id").join(calls, "script_guid")
    return joined.select(
        "script_guid",
        "accountname",
        F.lower("evaluation_tag").alias("evaluationtag"),
        legacy_flag_text(F.col("is_unauthenticated")).alias("isunauthenticatedscript"),
        "is_unauth_eval_tag",
        "category",
        "source",
        "criticality",
        "question",
        "criteria",
        "verificationtype",
        F.col("result_status").alias("resultstatus"),
        F.col("result_summary").alias("resultsummary"),
    )


def report_order() -> list[Column]:
    """Call, history before fresh, tag, then the other business columns; NULLs first."""
    rest = [c for c in BUSINESS_COLUMNS if c not in ("script_guid", "evaluationtag")]
    return [F.col(c).asc_nulls_first() for c in ["script_guid", "_src", "evaluationtag", *rest]]


def merge_rows(history: DataFrame, fresh: DataFrame, refilter_history: bool = True) -> DataFrame:
    """Union history and fresh rows, drop repeats and filter by authentication; ``_src`` is 1 for fresh rows.

    Everything is range-partitioned by call once: the de-duplication, the
    per-call first-row flag and a later numbering all reuse that partitioning.
    With ``refilter_history=False`` calls that have no fresh row keep their
    published rows as they are, so publishing again without new verdicts
    changes nothing.
    """
    both = history.select(*BUSINESS_COLUMNS, F.lit(0).alias("_src")).unionByName(
        fresh.select(*BUSINESS_COLUMNS, F.lit(1).alias("_src"))
    )
    ranged = both.repartitionByRange(F.col("script_guid").asc_nulls_first())
    unique = ranged.groupBy(*BUSINESS_COLUMNS).agg(F.min("_src").alias("_src"))
    rest = [c for c in BUSINESS_COLUMNS if c not in ("script_guid", "evaluationtag")]
    first_flag = F.min_by("isunauthenticatedscript", F.struct("_src", "evaluationtag", *rest)).over(
        Window.partitionBy("script_guid")
    )
    flagged = unique.withColumn("_first", first_flag).withColumn(
        "_touched", F.max("_src").over(Window.partitionBy("script_guid")) == 1
    )
    tag_flag = F.col("is_unauth_eval_tag")
    keep = (
        F.when(F.col("_first") == "True", tag_flag.eqNullSafe(True))
        .when(F.col("_first") == "False", tag_flag.eqNullSafe(False))
        .otherwise(F.lit(True))
    )
    if not refilter_history:
        keep = ~F.col("_touched") | keep
    return flagged.filter(keep).drop("_first", "_touched")


def number_report(merged: DataFrame, run_ts: Column) -> DataFrame:
    """Merged rows with serial numbers in report order and the run time."""
    numbered = number_rows(merged, report_order(), name="sl_no", already_ranged=True)
    return numbered.select(
        "sl_no",
        *BUSINESS_COLUMNS,
        F.date_format(run_ts, "yyyy-MM-dd HH:mm:ss").alias("executiondate"),
    )


def filter_accounts(verdicts: DataFrame, tenants: DataFrame, accounts: Sequence[str] | None) -> DataFrame:
    """Keep verdicts of the named accounts; an unknown name is an error."""
    if not accounts:
        return verdicts
    names = [a.lower() for a in accounts]
    known = tenants.filter(F.lower("accountname").isin(names)).select(F.lower("accountname").alias("n")).distinct()
    found = {r.n for r in known.collect()}
    missing = sorted(set(names) - found)
    if missing:
        raise ValueError(f"unknown account names: {missing}")
    ids = tenants.filter(F.lower("accountname").isin(names)).select("account_id")
    return verdicts.join(ids, "account_id", "left_semi")


def report_rows(
    verdicts: DataFrame,
    checklist_rows: DataFrame,
    tenants: DataFrame,
    calls: DataFrame,
    history: DataFrame | None,
    accounts: Sequence[str] | None = None,
    month: str | None = None,
    refilter_history: bool = True,
) -> DataFrame:
    """The full report without numbers: fresh rows merged with history and filtered.

    ``month`` (yyyyMM) optionally limits fresh verdicts to those received in it.
    """
    v = filter_accounts(verdicts, tenants, accounts)
    if month:
        v = v.filter(F.date_format("received_at", "yyyyMM") == month)
    fresh = fresh_report_rows(v, checklist_rows, tenants, calls)
    if history is None:
        history = fresh.limit(0)
    return merge_rows(history, fresh, refilter_history)


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per distinct business content, keeping the smallest ``sl_no`` and its date."""
    one = history.groupBy(*BUSINESS_COLUMNS).agg(
        F.min_by(F.struct("sl_no", "executiondate"), F.col("sl_no")).alias("k")
    )
    return one.select(F.col("k.sl_no").alias("sl_no"), *BUSINESS_COLUMNS, F.col("k.executiondate").alias("executiondate"))
