"""Following calls through the stages, and removing what was said in old ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callqa.functions import keys
from callqa.operators.transcripts import call_keys, json_files

#: Stages in which a call leaves a trace, in order.
STAGES = ("landed", "stored", "scrubbed", "answered", "published")
STORE_TIME = "yyyy-MM-dd HH:mm:ss"


def trace_calls(docs: DataFrame, tenants: DataFrame, stored: DataFrame, scrubbed: DataFrame, answers: DataFrame, history: DataFrame) -> DataFrame:
    """One row per call with its latest stage, the stages before it that left no trace, and when it was last seen.

    Transcript files count by their paths alone; no text is read.
    """
    text_time = lambda c: F.try_to_timestamp(F.col(c), F.lit(STORE_TIME))
    landed = call_keys(json_files(docs).select("path", "modification_time"), tenants)
    times = [
        (landed, F.col("modification_time")),
        (stored, text_time("script_creationdate")),
        (scrubbed, F.col("script_piiscrubbeddate")),
        (answers, F.col("received_at")),
        (history, text_time("executiondate")),
    ]
    traces = reduce(DataFrame.unionByName, (df.select("script_guid", F.lit(at).alias("stage"), time.alias("seen")) for at, (df, time) in enumerate(times)))
    calls = traces.filter("script_guid is not null").groupBy("script_guid").agg(
        F.max("stage").alias("last"), F.max("seen").alias("last_seen"), *(F.bool_or(F.col("stage") == at).alias(name) for at, name in enumerate(STAGES))
    )
    missed = F.array_compact(F.array(*(F.when(~F.col(name) & (F.col("last") > at), F.lit(name)) for at, name in enumerate(STAGES))))
    return calls.select(
        "script_guid",
        keys.script_part(F.col("script_guid"), 1).alias("account_name"),
        F.get(F.array(*map(F.lit, STAGES)), F.col("last")).alias("last_stage"),
        missed.alias("skipped"),
        "last_seen",
    )


def expired_calls(traces: DataFrame, run_ts: Column, days: int) -> DataFrame:
    """All traced calls with their audio id and whether they were last seen more than ``days`` days ago."""
    expired = F.coalesce(F.col("last_seen") < run_ts - F.make_dt_interval(F.lit(days)), F.lit(False))
    return traces.select("script_guid", keys.script_part(F.col("script_guid"), 3).alias("audio_id"), expired.alias("expired"))


def doomed_audio(listing: DataFrame, calls: DataFrame) -> DataFrame:
    """Audio ids of expired calls that no other call shares: ``audio_id, script_guid``, one row per call."""
    named = calls.filter("audio_id is not null")
    free = named.groupBy("audio_id").agg(F.bool_and("expired").alias("ok")).filter("ok").select("audio_id")
    there = listing.select(keys.file_stem(F.col("path")).alias("audio_id")).distinct()
    return named.join(free.join(there, "audio_id", "left_semi"), "audio_id").select("audio_id", "script_guid")


def purge(rows: DataFrame, key: Column, expired: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not among the first column of ``expired``; rows without a key stay."""
    name = expired.columns[0]
    gone = expired.select(F.col(name).alias("_gone")).distinct()
    return rows.withColumn("_key", key).join(gone, F.col("_key") == F.col("_gone"), "left_anti").drop("_key")


def purged_counts(counted: dict[str, DataFrame], expired: DataFrame) -> DataFrame:
    """Per expired call, how many rows go in each of ``counted`` (name to rows with ``script_guid``); calls without any are left out."""
    each = [df.groupBy("script_guid").agg(F.count("*").alias("n")).select("script_guid", "n", F.lit(name).alias("what")) for name, df in counted.items()]
    every = reduce(DataFrame.unionByName, each).join(expired.select("script_guid"), "script_guid", "left_semi")
    total = lambda name: F.coalesce(F.sum(F.when(F.col("what") == name, F.col("n"))), F.lit(0)).alias(name)
    return every.groupBy("script_guid").agg(*map(total, counted))
