"""Transcript extraction: landed JSON files to one typed call row each.

The transcript JSON is parsed with a schema holding only the fields a stage
needs, so the (large) phrase-level arrays are skipped by the parser.  Rows are
made narrow before any shuffle, and repeated listings of a path are removed
after parsing, when the row no longer carries the file content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callqa.functions import keys
from callqa.functions.flags import legacy_bool, na_to_null
from callqa.operators.dims import account_lookup

FORMAT_ERROR = "Json is not in expected format"
NO_BATCH = "Batch id not found"
NO_ACCOUNT = "Account not found"
NO_AGENT = "Agent transcript not found"
NO_CUSTOMER = "Customer transcript not found"
# A customer saying this ends the call as a licence failure.
LICENCE_PHRASE = "windows, the license got expired."
ROOT_KEY = "combinedRecognizedPhrases"

COMBINED_SCHEMA = f"struct<{ROOT_KEY}:array<struct<channel:int,display:string>>>"
PHRASES_SCHEMA = (
    "struct<recognizedPhrases:array<struct<channel:int,offsetInTicks:bigint,"
    "durationInTicks:bigint,nBest:array<struct<display:string>>>>>"
)
HEADER_SCHEMA = "struct<timestamp:string,durationInTicks:string>"

PARSED_COLUMNS = [
    "path",
    "script_guid",
    "account_name",
    "batch_id",
    "audio_id",
    "customer_text",
    "agent_text",
    "is_unauthenticated",
    "is_error",
    "details",
]


#: Columns of stored calls with their types.
CALL_COLUMNS = {
    **dict.fromkeys(("script_guid", "account_name", "batch_id", "audio_id", "agent_text", "customer_text"), "string"),
    **dict.fromkeys(("is_error", "is_unauthenticated", "pii_scrubbed", "is_audio_archived"), "boolean"),
    "details": "string",
    "created_at": "timestamp",
    "month": "string",
}


def json_files(docs: DataFrame) -> DataFrame:
    """Listing rows whose file name contains '.json'."""
    return docs.filter(keys.last_segment(F.col("path")).contains(".json"))


def strip_bom(c: Column) -> Column:
    return F.regexp_replace(c, "^﻿", "")


def _first_display(phrases: Column, channel: int) -> Column:
    first = F.get(F.filter(phrases, lambda p: p["channel"] == channel), 0)
    return F.nullif(first["display"], F.lit(""))


def _has_channel(phrases: Column, channel: int) -> Column:
    return F.coalesce(F.exists(phrases, lambda p: p["channel"] == channel), F.lit(False))


def call_keys(files: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add what a transcript's path alone says: account, batch, audio and call key."""
    path = F.col("path")
    parts = files.select(
        "*",
        F.lower(keys.first_segment(path)).alias("_folder"),
        keys.batch_id_from_path(path).alias("batch_id"),
        keys.file_stem(path).alias("audio_id"),
    )
    lookup = account_lookup(tenants).select("account_key", "account_name")
    named = parts.join(lookup, parts["_folder"] == lookup["account_key"], "left").drop("_folder", "account_key")
    guid = keys.script_guid(F.col("account_name"), F.col("batch_id"), F.col("audio_id"))
    return named.withColumn("script_guid", guid)


def is_json_object(body: Column) -> Column:
    """True for one whole JSON object; text after its closing brace makes it false."""
    whole = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.json_object_keys(body).isNotNull() & F.coalesce(whole, F.lit(False))


def parse_transcripts(docs: DataFrame, tenants: DataFrame) -> DataFrame:
    """One call row per distinct transcript path: key parts, texts, flags and error class."""
    return parse_files(docs, tenants).dropDuplicates(["path"])


def parse_files(docs: DataFrame, tenants: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One call row per transcript file, with the columns named in ``carry``; works on streams too."""
    files = json_files(docs).select("path", *carry, strip_bom(F.col("content")).alias("_body"))
    joined = call_keys(files, tenants).select(
        "*",
        F.when(is_json_object(F.col("_body")), F.json_object_keys("_body")).alias("_keys"),
        F.from_json("_body", COMBINED_SCHEMA)[ROOT_KEY].alias("_phrases"),
    )
    phrases = F.col("_phrases")
    c0 = _first_display(phrases, 0)
    c1 = _first_display(phrases, 1)
    is_object = F.col("_keys").isNotNull()
    has_root = F.array_contains(F.col("_keys"), ROOT_KEY)
    licence = F.lower(c0).contains(LICENCE_PHRASE)
    rules = [
        (~is_object, F.lit(FORMAT_ERROR)),
        (F.col("batch_id").isNull(), F.lit(NO_BATCH)),
        (F.col("account_name").isNull(), F.lit(NO_ACCOUNT)),
        # Read only for documents that reach this rule.
        (~has_root, F.get_json_object(F.col("_body"), "$.details")),
        (~_has_channel(phrases, 1), F.lit(NO_AGENT)),
        (c1.isNull(), F.lit(FORMAT_ERROR)),
        (~_has_channel(phrases, 0), F.lit(NO_CUSTOMER)),
        (c0.isNull(), F.lit(FORMAT_ERROR)),
        (licence, F.lit(LICENCE_PHRASE)),
    ]
    rule = F.lit(None).cast("int")
    details = F.lit(None).cast("string")
    for i, (cond, message) in reversed(list(enumerate(rules))):
        rule = F.when(cond, F.lit(i)).otherwise(rule)
        details = F.when(cond, message).otherwise(details)
    licence_rule = len(rules) - 1

    return joined.select(
        "path",
        "script_guid",
        "account_name",
        "batch_id",
        "audio_id",
        c0.alias("customer_text"),
        F.when(rule.eqNullSafe(licence_rule), F.lit(None)).otherwise(c1).alias("agent_text"),
        F.lower(c0).contains("unauthenticated").alias("is_unauthenticated"),
        rule.isNotNull().alias("is_error"),
        details.alias("details"),
        *carry,
    )


KNOWN, SUPERSEDED, STORED, NO_KEY = "known", "superseded", "stored", "no_key"


def with_outcome(parsed: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Add what becomes of each file: no key, known before, superseded by a smaller path of the same call, or stored."""
    keyed = parsed.filter("script_guid is not null").groupBy("script_guid").agg(F.min("path").alias("_first"))
    known = stored_keys.select("script_guid", F.lit(True).alias("_known")).distinct()
    joined = parsed.join(keyed.join(known, "script_guid", "left"), "script_guid", "left")
    outcome = (
        F.when(F.col("script_guid").isNull(), NO_KEY).when(F.col("_known"), KNOWN).when(F.col("path") != F.col("_first"), SUPERSEDED).otherwise(STORED)
    )
    return joined.select(*parsed.columns, outcome.alias("outcome"))


def new_files(docs: DataFrame, tenants: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """The files of calls that are not stored yet, one per call (smallest path).

    Which files these are follows from their paths, so no content is read or
    moved for the others.  ``stored_keys`` has a ``script_guid`` column.
    """
    landed = call_keys(json_files(docs).select("path"), tenants).filter(F.col("script_guid").isNotNull())
    fresh = landed.join(stored_keys.select("script_guid").distinct(), "script_guid", "left_anti")
    return docs.join(fresh.groupBy("script_guid").agg(F.min("path").alias("path")).select("path"), "path", "left_semi")


def new_calls(parsed: DataFrame, stored_keys: DataFrame | None, run_ts: Column) -> DataFrame:
    """Calls not stored yet, one per key (smallest path), stamped with the run time.

    ``stored_keys`` holds a ``script_guid`` column of calls already stored;
    ``None`` says that ``parsed`` has none of these.
    """
    fresh = parsed.filter(F.col("script_guid").isNotNull())
    if stored_keys is not None:
        fresh = fresh.join(stored_keys.select("script_guid").distinct(), "script_guid", "left_anti")
    payload = F.struct(*[F.col(c) for c in PARSED_COLUMNS if c != "script_guid"])
    one = fresh.groupBy("script_guid").agg(F.min_by(payload, F.col("path")).alias("c")).select("script_guid", "c.*")
    return one.select(
        "script_guid",
        "account_name",
        "batch_id",
        "audio_id",
        "customer_text",
        "agent_text",
        "is_unauthenticated",
        "is_error",
        "details",
        run_ts.cast("timestamp").alias("created_at"),
        F.date_format(run_ts, "yyyyMM").alias("month"),
        F.lit(False).alias("pii_scrubbed"),
        F.lit(False).alias("is_audio_archived"),
        F.lit(False).alias("is_transcript_archived"),
        F.lit(False).alias("is_qa_completed"),
    )


def combine_phrases(docs: DataFrame) -> DataFrame:
    """One text per path and channel from phrase-level output, in time order.

    Phrases are ordered by ``offsetInTicks`` (ties by position) inside each
    row's array, so no shuffle is needed beyond removing repeated listings.
    """
    body = strip_bom(F.col("content"))
    phrases = F.when(is_json_object(body), F.from_json(body, PHRASES_SCHEMA)["recognizedPhrases"])
    files = json_files(docs).select("path", "content")
    files = files.select("path", phrases.alias("_p")).filter(F.col("_p").isNotNull())
    indexed = files.select(
        "path",
        F.transform(
            "_p",
            lambda p, i: F.struct(
                p["channel"].alias("channel"),
                p["offsetInTicks"].alias("off"),
                i.alias("idx"),
                p["durationInTicks"].alias("dur"),
                F.get(p["nBest"], 0)["display"].alias("display"),
            ),
        ).alias("_p"),
    )
    per_channel = indexed.select(
        "path", "_p", F.explode(F.array_distinct(F.transform("_p", lambda p: p["channel"]))).alias("channel")
    )
    mine = F.filter("_p", lambda p: p["channel"].eqNullSafe(F.col("channel")))
    ordered = F.array_sort(F.transform(mine, lambda p: F.struct(p["off"], p["idx"], p["display"])))
    spoken = F.filter(ordered, lambda p: p["display"].isNotNull() & (p["display"] != ""))
    text = F.array_join(F.transform(spoken, lambda p: p["display"]), " ")
    talk = F.aggregate(
        mine,
        F.lit(None).cast("bigint"),
        lambda acc, p: F.when(p["dur"].isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + p["dur"]),
    )
    out = per_channel.select(
        "path",
        "channel",
        F.when(F.size(spoken) > 0, text).alias("text"),
        F.size(mine).cast("bigint").alias("n_phrases"),
        talk.alias("talk_ticks"),
    )
    return out.dropDuplicates(["path", "channel"])


def transcript_header(docs: DataFrame) -> DataFrame:
    """Top-level ``timestamp`` and ``durationInTicks`` text of each JSON path (object documents only)."""
    body = strip_bom(F.col("content"))
    return (
        json_files(docs).select("path", "modification_time", "content")
        .select(
            "path",
            "modification_time",
            is_json_object(body).alias("is_object"),
            F.get_json_object(body, "$.timestamp").alias("call_timestamp"),
            F.get_json_object(body, "$.durationInTicks").alias("duration_ticks"),
        )
        .dropDuplicates(["path"])
    )


def call_time(timestamp: Column) -> Column:
    """A transcript's own timestamp: ISO 8601 in UTC with any number of fraction digits, else NULL."""
    iso = timestamp.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.]\d+)?)?Z$")
    return F.when(iso, F.regexp_replace(timestamp, r"([.]\d{6})\d+", "$1").try_cast("timestamp"))


def landed_paths(docs: DataFrame) -> DataFrame:
    """Distinct JSON paths with their modification time."""
    return json_files(docs).select("path", "modification_time").dropDuplicates(["path"])


def migrate_stored_scripts(stored: DataFrame) -> DataFrame:
    """Legacy all-text scripts to typed calls, one row per key.

    A key stored twice with different values keeps the row with the latest
    creation time, then the greatest agent text (then the other columns, so the
    choice never depends on row order).
    """
    created = F.try_to_timestamp(F.col("script_creationdate"), F.lit("yyyy-MM-dd HH:mm:ss"))
    order = F.struct(
        created.alias("t"),
        F.col("script_agent"),
        F.col("script_customer"),
        F.col("details"),
        F.col("iserrorscript"),
        F.col("isunauthenticated"),
        F.col("pii_scrubbed"),
        F.col("isaudioarchived"),
        F.col("month"),
        F.col("script_creationdate"),
    )
    payload = F.struct(*[F.col(c) for c in stored.columns if c != "script_guid"])
    one = stored.groupBy("script_guid").agg(F.max_by(payload, order).alias("r")).select("script_guid", "r.*")
    guid = F.col("script_guid")
    month = F.col("month")
    return one.select(
        "script_guid",
        keys.script_part(guid, 1).alias("account_name"),
        keys.script_part(guid, 2).alias("batch_id"),
        keys.script_part(guid, 3).alias("audio_id"),
        na_to_null(F.col("script_agent")).alias("agent_text"),
        na_to_null(F.col("script_customer")).alias("customer_text"),
        legacy_bool(F.col("iserrorscript")).alias("is_error"),
        legacy_bool(F.col("isunauthenticated")).alias("is_unauthenticated"),
        legacy_bool(F.col("pii_scrubbed")).alias("pii_scrubbed"),
        legacy_bool(F.col("isaudioarchived")).alias("is_audio_archived"),
        na_to_null(F.col("details")).alias("details"),
        F.try_to_timestamp(F.col("script_creationdate"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("created_at"),
        F.when(month.rlike(r"^[0-9]{6}$"), F.concat(F.substring(month, 3, 4), F.substring(month, 1, 2))).alias(
            "month"
        ),
    )
