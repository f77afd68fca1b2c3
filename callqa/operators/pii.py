"""Personal-data redaction of call text and of any text table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callqa.functions import pii
from callqa.functions.flags import na_to_null


def pending_scrub(calls: DataFrame) -> DataFrame:
    """Typed calls that parsed without error and are not yet scrubbed."""
    return calls.filter((F.col("is_error") == F.lit(False)) & ~F.coalesce(F.col("pii_scrubbed"), F.lit(False)))


def scrub_calls(pending: DataFrame, run_ts: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """Redact both sides of each pending call in one projection.

    A side is scrubbed when it has text; a side without text stays NULL and is
    reported as not scrubbed, so the original can never leak through.
    ``carry`` names input columns passed through unchanged.
    """
    return pending.select(
        "script_guid",
        pii.redact(F.col("agent_text")).alias("agent_text"),
        pii.redact(F.col("customer_text")).alias("customer_text"),
        F.col("agent_text").isNotNull().alias("is_agent_scrubbed"),
        F.col("customer_text").isNotNull().alias("is_customer_scrubbed"),
        F.col("is_unauthenticated"),
        run_ts.cast("timestamp").alias("scrubbed_at"),
        F.lit(False).alias("is_qa_completed"),
        *carry,
    )


def find_offsets(texts: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """One row per finding of each text: ``finding_no``, ``entity_type``, ``start``, ``end`` and its ``value``.

    ``keys`` identify a text.  Its findings are spread over rows and placed by
    running sums of the lengths before them.
    """
    found = texts.select(*keys, F.posexplode(pii.pieces(F.col(text))).alias("finding_no", "p"))
    so_far = Window.partitionBy(*keys).orderBy("finding_no").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("p.before") + F.length("p.text")).over(so_far).cast("int")
    placed = found.withColumn("end", end)
    return placed.select(
        *keys, "finding_no", F.col("p.entity_type").alias("entity_type"), (F.col("end") - F.length("p.text")).alias("start"), "end", F.col("p.text").alias("value")
    )


def entity_details(pending: DataFrame, run_ts: Column) -> DataFrame:
    """What the recogniser found per call and side: type and offsets, never the values."""
    sides = F.array(*(F.struct(F.lit(s).alias("side"), F.col(f"{s}_text").alias("text")) for s in ("agent", "customer")))
    texts = pending.select("script_guid", "account_name", F.inline(sides))
    return find_offsets(texts, ["script_guid", "account_name", "side"]).drop("value").withColumn("scrubbed_at", run_ts.cast("timestamp"))


def redact_until_clean(stored: DataFrame) -> DataFrame:
    """Loop redaction per distinct stored text pair, counting rounds per side."""
    texts = stored.select("script_guid", "script_agent", "script_customer").distinct()
    agent = pii.redact_until_clean(na_to_null(F.col("script_agent")))
    customer = pii.redact_until_clean(na_to_null(F.col("script_customer")))
    return texts.select("script_guid", agent.alias("a"), customer.alias("c")).select(
        "script_guid",
        F.col("a.t").alias("agent_text"),
        F.col("c.t").alias("customer_text"),
        F.col("a.n").cast("int").alias("agent_rounds"),
        F.col("c.n").cast("int").alias("customer_rounds"),
    )


def redact_text_table(df: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Redacted text and finding count for every row of a text table."""
    text = F.col(text_col)
    return df.select(key, text_col).select(
        key,
        pii.redact(text).alias("text_redacted"),
        pii.finding_count(text).cast("int").alias("n_findings"),
    )


def findings_long(calls: DataFrame) -> DataFrame:
    """One row per finding type occurrence: ``script_guid, account_name, side, entity_type``."""
    sides = F.array(
        F.struct(F.lit("agent").alias("side"), pii.finding_types(F.col("agent_text")).alias("types")),
        F.struct(F.lit("customer").alias("side"), pii.finding_types(F.col("customer_text")).alias("types")),
    )
    return calls.select("script_guid", "account_name", F.inline(sides)).select(
        "script_guid", "account_name", "side", F.explode("types").alias("entity_type")
    )


def pii_exposure_by_account(calls: DataFrame) -> DataFrame:
    """Findings and calls with findings per account, side and entity type (error-free calls).

    Counted per call first, so the per-account totals merge small partial
    counts even when one account holds a large share of the calls.
    """
    clean = calls.filter(F.col("is_error") == F.lit(False))
    per_call = findings_long(clean).groupBy("account_name", "side", "entity_type", "script_guid").agg(
        F.count("*").alias("n")
    )
    return per_call.groupBy("account_name", "side", "entity_type").agg(
        F.sum("n").cast("bigint").alias("n_findings"),
        F.count("*").cast("bigint").alias("n_calls"),
    )


def latest_scrubbed(scrubbed: DataFrame) -> DataFrame:
    """The latest row per call of the redacted calls that earlier runs stored."""
    row = F.struct("script_piiscrubbeddate", *(c for c in scrubbed.columns if c not in ("script_guid", "script_piiscrubbeddate")))
    return scrubbed.groupBy("script_guid").agg(F.max(row).alias("r")).select("script_guid", "r.*")


def audit_scrubbed_calls(calls: DataFrame, scrubbed: DataFrame) -> DataFrame:
    """Redacted calls against the flags of stored ones: one row per call and problem.

    'no_result': flagged but never redacted; 'not_flagged': redacted but not
    flagged; 'failed_side': flagged though a side failed; 'unknown_call': not
    stored; 'leftover': personal data is still in the redacted text, with the
    number of findings.
    """
    stored = calls.select("script_guid", F.lit(True).alias("stored"), F.coalesce("pii_scrubbed", F.lit(False)).alias("flagged"))
    sides = F.col("is_agent_piiscrubbed").eqNullSafe("True") & F.col("is_customer_piiscrubbed").eqNullSafe("True")
    left = pii.finding_count(F.col("script_agent_piiscrubbed")) + pii.finding_count(F.col("script_customer_piiscrubbed"))
    redacted = latest_scrubbed(scrubbed).select("script_guid", F.lit(True).alias("redacted"), sides.alias("both"), left.cast("int").alias("left"))
    both = stored.join(redacted, "script_guid", "full_outer").fillna({"stored": False, "flagged": False, "redacted": False})
    problems = {
        "no_result": F.col("flagged") & ~F.col("redacted"),
        "not_flagged": F.col("stored") & ~F.col("flagged") & F.col("redacted") & F.col("both"),
        "failed_side": F.col("flagged") & F.col("redacted") & ~F.col("both"),
        "unknown_call": ~F.col("stored"),
        "leftover": F.col("left") > 0,
    }
    found = F.array_compact(F.array(*(F.when(when, F.lit(name)) for name, when in problems.items())))
    rows = both.select("script_guid", F.explode(found).alias("problem"), "left")
    return rows.select("script_guid", "problem", F.when(F.col("problem") == "leftover", F.col("left")).otherwise(0).alias("n_findings"))
