"""Store evaluator answers arriving as a stream.

Every verdict is a function of one call's answers, so each micro-batch
re-derives the verdicts of the calls it touches from all answers received
for them and writes them to ``<results>/bucket=<k>/batch_n=<n>`` together with one
marker row per touched call.  The current verdicts of a call are those of the
newest batch that touched it.  Raw answers are kept per batch as well, so a
replayed micro-batch rewrites the same partitions and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import _parse_datatype_string

from callqa.operators import results, stage_log
from callqa.operators.evaluate import ANSWER_SCHEMA
from callqa.sources import store

#: Files taken up by one micro-batch at most; the others follow in the next.
FILES_AT_ONCE = 1000

RESULT_SCHEMA = (
    "script_guid string, account_id string, evaluation_tag string, evaluation_tag_id int, audit_scenario_id bigint, "
    "prompts_id int, verification_type string, result_status string, result_summary string, received_at timestamp"
)


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumns({"batch_n": F.lit(batch_id).cast("bigint"), "bucket": store.bucket("script_guid")})
        .repartition("bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "batch_n")
        .parquet(path)
    )


def store_batch(batch: DataFrame, batch_id: int, dims: dict, raw: str, results_path: str, log: str) -> None:
    """Store one arrival's answers, the current verdicts of the calls it touches, and a log row per call.

    Raw answers lie in buckets by call, and only the buckets touched are read again.
    """
    spark = batch.sparkSession
    _overwrite_batch(batch.select(*[c.split()[0] for c in ANSWER_SCHEMA.split(", ")]), raw, batch_id)
    touched = batch.select("script_guid").distinct()
    raw_schema = _parse_datatype_string(ANSWER_SCHEMA + ", bucket int, batch_n bigint")
    earlier = store.read_or_empty(spark, raw, raw_schema).filter(F.col("bucket").isin(store.touched_buckets(touched, "script_guid")))
    answers = earlier.filter(F.col("batch_n") <= batch_id).drop("batch_n", "bucket")
    answers = answers.join(touched, "script_guid", "left_semi")
    verdicts = results.store_model_answers(
        answers, dims["tenants"], dims["evaluation_tags"], dims["checklist_rows"], dims["prompt_store"]
    )
    markers = touched.select("script_guid", F.lit(True).alias("is_marker"))
    rows = verdicts.withColumn("is_marker", F.lit(False)).unionByName(markers, allowMissingColumns=True)
    _overwrite_batch(rows, results_path, batch_id)

    payload = results.answer_rows(batch).groupBy("script_guid").agg(F.bool_and("payload_ok").alias("ok"))
    items = stage_log.call_items(payload, F.when(~F.col("ok"), F.lit("empty payload")))
    run_ts = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    logged = store.audit_log(stage_log.with_account(items, dims["tenants"]), "PromptResult", run_ts)
    _overwrite_batch(logged.withColumn("script_guid", F.col("guid")), log, batch_id)


def current_results(spark: SparkSession, results_path: str) -> DataFrame:
    """Verdicts from the newest batch that touched each call."""
    schema = _parse_datatype_string(RESULT_SCHEMA + ", is_marker boolean, bucket int, batch_n bigint")
    rows = store.read_or_empty(spark, results_path, schema)
    newest = F.max("batch_n").over(Window.partitionBy("script_guid"))
    latest = rows.withColumn("_newest", newest).filter(F.col("batch_n") == F.col("_newest"))
    return latest.filter(~F.col("is_marker")).select(*[c.split()[0] for c in RESULT_SCHEMA.split(", ")])


def answer_stream(
    spark: SparkSession,
    landing: str,
    dims: dict,
    raw: str,
    results_path: str,
    log: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the answer stream over Parquet answer files landing under ``landing``."""
    stream = spark.readStream.schema(ANSWER_SCHEMA).option("maxFilesPerTrigger", FILES_AT_ONCE).parquet(landing)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, i: store_batch(df, i, dims, raw, results_path, log)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
