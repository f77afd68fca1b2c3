"""Scoring calls against each account's prompts.

``keyword_verdicts`` is a repeatable evaluator that needs no training; its
verdicts can be written in the form in which raw answers are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callqa.functions.keys import script_part
from callqa.operators.dims import account_lookup
from callqa.operators.results import stored_prompt_keys

ANSWER_SCHEMA = (
    "script_guid string, account_name string, prompts_id_json string, prompts_result string, received_at timestamp"
)


def active_prompts(prompt_store: DataFrame) -> DataFrame:
    """Per account and group, the enabled prompt with the greatest id, with its keys and text."""
    enabled = stored_prompt_keys(prompt_store).filter("isenable").join(
        prompt_store.select("prompts_id", "prompts"), "prompts_id"
    )
    one = enabled.groupBy("account_id", "verification_group").agg(
        F.max_by(F.struct("prompts_id", "keys", "prompts"), F.col("prompts_id")).alias("p")
    )
    return one.select("account_id", "verification_group", "p.*")


def calls_with_prompts(calls: DataFrame, prompt_store: DataFrame, tenants: DataFrame) -> DataFrame:
    """Each call paired with its account's active prompts and the text that prompt reads."""
    account = script_part(F.col("script_guid"), 1)
    lookup = account_lookup(tenants).select("account_key", "account_id", "account_name")
    keyed = calls.select("script_guid", "agent_text", "customer_text", F.lower(account).alias("_acc"))
    keyed = keyed.join(lookup, keyed["_acc"] == lookup["account_key"]).drop("_acc", "account_key")
    prompts = active_prompts(prompt_store)
    paired = keyed.join(prompts, "account_id")
    text = F.when(F.col("verification_group") == "agent", F.col("agent_text")).when(
        F.col("verification_group") == "customer", F.col("customer_text")
    )
    return paired.select(
        "script_guid", "account_id", "account_name", "prompts_id", "verification_group", "keys", "prompts", text.alias("text")
    )


def keyword_status(text: Column, tag: Column) -> Column:
    """'Yes' when the lower-cased text contains the tag with '_' read as ' '; NULL text gives 'No'."""
    hit = F.lower(text).contains(F.replace(tag, F.lit("_"), F.lit(" ")))
    return F.when(hit, F.lit("Yes")).otherwise(F.lit("No"))


def keyword_verdicts(calls: DataFrame, prompt_store: DataFrame, tenants: DataFrame) -> DataFrame:
    """One keyword verdict per call, active prompt and prompt tag."""
    pairs = calls_with_prompts(calls, prompt_store, tenants)
    per_tag = pairs.select(
        "script_guid", "prompts_id", "verification_group", "text", F.explode("keys").alias("tag")
    )
    return per_tag.select(
        "script_guid", "prompts_id", "verification_group", "tag", keyword_status(F.col("text"), F.col("tag")).alias("status")
    )


def verdicts_as_answers(verdicts: DataFrame, tenants: DataFrame, received_at: Column) -> DataFrame:
    """Keyword verdicts written the way evaluator answers are stored (summary '')."""
    result = F.concat(F.lit("{'Status': '"), F.col("status"), F.lit("', 'Summary': ''}"))
    per_call = verdicts.groupBy("script_guid").agg(
        F.max(F.when(F.col("verification_group") == "agent", F.col("prompts_id"))).alias("agent_id"),
        F.max(F.when(F.col("verification_group") == "customer", F.col("prompts_id"))).alias("customer_id"),
        F.map_from_entries(
            F.collect_list(F.struct(F.col("tag"), F.struct(result.alias("result"))))
        ).alias("results"),
    )
    ids = F.to_json(
        F.struct(
            F.coalesce(F.col("agent_id").cast("string"), F.lit("")).alias("agent_prompts_id"),
            F.coalesce(F.col("customer_id").cast("string"), F.lit("")).alias("customer_prompts_id"),
        )
    )
    account = script_part(F.col("script_guid"), 1)
    return per_call.select(
        "script_guid",
        account.alias("account_name"),
        ids.alias("prompts_id_json"),
        F.to_json("results").alias("prompts_result"),
        received_at.cast("timestamp").alias("received_at"),
    )
