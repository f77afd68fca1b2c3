"""Evaluator answers: decoding, the latest-answer rule and matching to the checklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callqa.functions import answers as A
from callqa.functions.prompts import prompt_keys
from callqa.operators.dims import (
    account_lookup,
    scenario_by_account_tag,
    tag_ids,
)

ENTRY_TYPE = "struct<key:string,value:string>"

VERDICT_COLUMNS = [
    "script_guid",
    "account_id",
    "evaluation_tag",
    "evaluation_tag_id",
    "audit_scenario_id",
    "prompts_id",
    "verification_type",
    "result_status",
    "result_summary",
    "received_at",
]


def answer_rows(model_answers: DataFrame) -> DataFrame:
    """Distinct raw answers with decoded prompt ids and the payload check."""
    distinct = model_answers.select(
        "script_guid", "account_name", "prompts_id_json", "prompts_result", "received_at"
    ).distinct()
    ok = (A.json_object_size(F.col("prompts_id_json")) > 0) & (A.json_object_size(F.col("prompts_result")) > 0)
    return distinct.select(
        "script_guid",
        "account_name",
        "received_at",
        "prompts_result",
        A.prompt_id(F.col("prompts_id_json"), "agent_prompts_id").alias("agent_prompts_id"),
        A.prompt_id(F.col("prompts_id_json"), "customer_prompts_id").alias("customer_prompts_id"),
        F.coalesce(ok, F.lit(False)).alias("payload_ok"),
    )


def explode_verdicts(answers: DataFrame) -> DataFrame:
    """One row per tag of each answer (one NULL-tag row for an empty payload)."""
    entries = F.coalesce(
        F.map_entries(F.from_json("prompts_result", "map<string,string>")),
        F.array().cast(f"array<{ENTRY_TYPE}>"),
    )
    none = F.array(F.lit(None).cast(ENTRY_TYPE))
    exploded = answers.withColumn(
        "_e", F.explode(F.when(F.col("payload_ok") & (F.size(entries) > 0), entries).otherwise(none))
    )
    result = A.result_entries(F.get_json_object(F.col("_e.value"), "$.result"))
    has_tag = F.col("_e").isNotNull()
    return exploded.select(
        *[c for c in answers.columns if c != "prompts_result"],
        F.lower(F.trim(F.col("_e.key"))).alias("tag"),
        F.when(has_tag, A.last_value_for(result, "status")).alias("status"),
        F.when(has_tag, A.last_value_for(result, "summary")).alias("summary"),
    )


def parse_model_answers(model_answers: DataFrame) -> DataFrame:
    return explode_verdicts(answer_rows(model_answers)).select(
        "script_guid",
        "account_name",
        "received_at",
        "agent_prompts_id",
        "customer_prompts_id",
        "payload_ok",
        "tag",
        "status",
        "summary",
    )


RAW_ANSWER_KEY = ("script_guid", "account_id", "agent_prompts_id", "customer_prompts_id")


def raw_answers(model_answers: DataFrame, tenants: DataFrame) -> DataFrame:
    """Delivered answers as rows for ``current_answers``.

    Empty payloads are left out; calls of unknown accounts have the account '-1'.
    """
    rows = answer_rows(model_answers).filter("payload_ok")
    lookup = account_lookup(tenants).select("account_key", "account_id")
    rows = rows.join(lookup, F.lower(rows["account_name"]) == lookup["account_key"], "left").withColumn(
        "account_id", F.coalesce("account_id", F.lit("-1"))
    )
    return rows.select(*RAW_ANSWER_KEY, "prompts_result", F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))


def current_answers(answers: DataFrame) -> DataFrame:
    """The current answer per call, account and prompt pair, from new answers or from rows of this table.

    The id follows from the key, so it lasts.  An answer delivered again changes
    nothing, and the order of deliveries does not matter.
    """
    latest = F.struct("updated_at", "prompts_result")
    table = answers.groupBy(*RAW_ANSWER_KEY).agg(
        F.max(latest).alias("last"), F.min("created_at").alias("created_at")
    )
    return table.select(
        F.sha2(F.to_json(F.struct(*RAW_ANSWER_KEY)), 256).alias("result_id"),
        *RAW_ANSWER_KEY,
        F.col("last.prompts_result").alias("prompts_result"),
        F.lit(True).alias("is_enabled"),
        F.lit(False).alias("is_splitted"),
        "created_at",
        F.col("last.updated_at").alias("updated_at"),
    )


def latest_answers(model_answers: DataFrame, tenants: DataFrame) -> DataFrame:
    """Answers with a payload, the latest per call, account and prompt-id pair.

    Ties on ``received_at`` go to the greatest payload text.  Calls of unknown
    accounts keep a NULL ``account_id``.
    """
    rows = answer_rows(model_answers).filter("payload_ok")
    lookup = account_lookup(tenants).select("account_key", "account_id")
    rows = rows.join(lookup, F.lower(rows["account_name"]) == lookup["account_key"], "left").drop("account_key")
    group = ["script_guid", "account_id", "agent_prompts_id", "customer_prompts_id"]
    payload = F.struct(*[F.col(c) for c in rows.columns if c not in group])
    latest = rows.groupBy(*group).agg(
        F.max_by(payload, F.struct("received_at", "prompts_result")).alias("a")
    )
    return latest.select(*group, "a.*")


def answers_in_force(model_answers: DataFrame, tenants: DataFrame) -> DataFrame:
    """Each call's latest answer with a payload: ``script_guid, account_id, agent_prompts_id, customer_prompts_id``.

    Of answers received at one time, the one with the greatest texts counts.
    Calls whose account is no tenant have none.
    """
    raw = model_answers.select("script_guid", "account_name", "prompts_id_json", "prompts_result", "received_at")
    ok = (A.json_object_size(F.col("prompts_id_json")) > 0) & (A.json_object_size(F.col("prompts_result")) > 0)
    value = F.struct("account_name", A.prompt_id(F.col("prompts_id_json"), "agent_prompts_id").alias("a"), A.prompt_id(F.col("prompts_id_json"), "customer_prompts_id").alias("c"))
    order = F.struct("received_at", "prompts_result", "prompts_id_json", "account_name")
    latest = raw.filter(ok).groupBy("script_guid").agg(F.max_by(value, order).alias("v"))
    lookup = account_lookup(tenants).select("account_key", "account_id")
    return latest.join(lookup, F.lower("v.account_name") == F.col("account_key")).select(
        "script_guid", "account_id", F.col("v.a").alias("agent_prompts_id"), F.col("v.c").alias("customer_prompts_id")
    )


def stored_prompt_keys(prompt_store: DataFrame) -> DataFrame:
    """``prompts_id, account_id, verification_group (lower), isenable, keys`` of stored prompts."""
    return prompt_store.select(
        "prompts_id",
        "account_id",
        F.lower("verification_group").alias("verification_group"),
        "isenable",
        prompt_keys(F.col("prompts")).alias("keys"),
    )


def candidate_verdicts(model_answers, tenants, evaluation_tags, checklist_rows) -> DataFrame:
    """Latest-answer verdicts with their tag id and checklist scenario (NULL when absent)."""
    verdicts = explode_verdicts(latest_answers(model_answers, tenants))
    tags = tag_ids(evaluation_tags)
    scen = scenario_by_account_tag(checklist_rows)
    return verdicts.join(tags, "tag", "left").join(scen, ["account_id", "tag"], "left")


def _prompt_hits(cands: DataFrame, prompt_store: DataFrame) -> DataFrame:
    prompts = stored_prompt_keys(prompt_store).drop("account_id", "isenable")
    ready = cands.filter(
        F.col("account_id").isNotNull()
        & F.col("evaluation_tag_id").isNotNull()
        & F.col("audit_scenario_id").isNotNull()
    )
    ids = ready.withColumn(
        "prompts_id", F.explode(F.array_distinct(F.array("agent_prompts_id", "customer_prompts_id")))
    )
    joined = ids.join(prompts, "prompts_id")
    return joined.filter(
        (F.col("verification_group") == F.lower(F.col("verification_type"))) & F.array_contains("keys", F.col("tag"))
    ).drop("verification_group", "keys")


def store_model_answers(model_answers, tenants, evaluation_tags, checklist_rows, prompt_store) -> DataFrame:
    """One verdict per call, tag and prompt, matched to tag, scenario and prompt; latest answer wins."""
    hits = _prompt_hits(candidate_verdicts(model_answers, tenants, evaluation_tags, checklist_rows), prompt_store)
    payload = F.struct(
        "account_id",
        "evaluation_tag_id",
        "audit_scenario_id",
        "verification_type",
        F.col("status").alias("result_status"),
        F.col("summary").alias("result_summary"),
        "received_at",
    )
    order = F.struct("received_at", "status", "summary", "account_id")
    one = hits.groupBy("script_guid", F.col("tag").alias("evaluation_tag"), "prompts_id").agg(
        F.max_by(payload, order).alias("v")
    )
    return one.select("script_guid", "evaluation_tag", "prompts_id", "v.*").select(*VERDICT_COLUMNS)


def unmatched_verdicts(model_answers, tenants, evaluation_tags, checklist_rows, prompt_store) -> DataFrame:
    """Latest-answer verdicts that cannot be stored, with the first failing reason."""
    cands = candidate_verdicts(model_answers, tenants, evaluation_tags, checklist_rows)
    key = ["script_guid", "account_id", "agent_prompts_id", "customer_prompts_id", "tag", "received_at"]
    hit_keys = _prompt_hits(cands, prompt_store).select(*key).distinct()
    reason = (
        F.when(F.col("account_id").isNull(), F.lit("unknown_account"))
        .when(F.col("evaluation_tag_id").isNull(), F.lit("unregistered_tag"))
        .when(F.col("audit_scenario_id").isNull(), F.lit("no_scenario"))
        .otherwise(F.lit("no_prompt"))
    )
    early = cands.withColumn("reason", reason)
    failing_early = early.filter(F.col("reason") != "no_prompt")
    no_prompt = early.filter(F.col("reason") == "no_prompt").join(
        hit_keys, [early[k].eqNullSafe(hit_keys[k]) for k in key], "left_anti"
    )
    out = failing_early.unionByName(no_prompt)
    return out.select("script_guid", "tag", "received_at", "reason").distinct()


def complete_calls(verdicts: DataFrame, min_rows: int = 45) -> DataFrame:
    """All verdicts of calls having at least ``min_rows`` verdicts."""
    counted = verdicts.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("script_guid")))
    return counted.filter(F.col("_n") >= min_rows).drop("_n")
