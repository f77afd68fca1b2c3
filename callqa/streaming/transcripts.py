"""Ingest each landed transcript file exactly once as a stream.

New files under a landing folder are noted in a table beside the checkpoint; a
stream over that table reads them and parses them like the batch extraction.  Which calls are stored already is kept as
state by call key, so an arrival is decided without reading stored calls.
Each micro-batch writes its own partition of ``<sink>`` and ``<log>`` and
replaces it when repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType, _parse_datatype_string

from callqa.executors import ship_with_tasks
from callqa.operators import stage_log, transcripts
from callqa.sources import store
from callqa.sources.files import list_storage, read_files

ship_with_tasks(__name__)

#: Files taken up by one micro-batch at most; the others follow in the next.
FILES_AT_ONCE = 100_000

LISTED_SCHEMA = "path string, length bigint, modification_time timestamp"
CALL_SCHEMA = (
    "script_guid string, account_name string, batch_id string, audio_id string, customer_text string, agent_text string, "
    "is_unauthenticated boolean, is_error boolean, details string, created_at timestamp, month string"
)
FILE_SCHEMA = (
    "path string, script_guid string, account_name string, batch_id string, audio_id string, customer_text string, "
    "agent_text string, is_unauthenticated boolean, is_error boolean, details string, is_new boolean"
)


def note_new_files(spark: SparkSession, root: str, noted: str, files_at_once: int = FILES_AT_ONCE) -> None:
    """Append to the table ``noted`` the files under ``root`` named ``*.json*`` that it does not list yet, oldest first.

    Each of the table's own files lists what one micro-batch takes up.  Folders
    are listed by the executors, so the driver never holds the names of all files.
    Files may arrive any time after they were last modified; empty ones wait until
    they are filled, and names starting with '_' or '.' are left out.
    """
    name, hidden = F.substring_index("path", "/", -1), F.col("path").rlike(r"(^|/)(\.|_[^/=]*(/|$))")
    landed = list_storage(spark, root).filter((F.col("length") > 0) & name.contains(".json") & ~hidden)
    known = store.read_or_empty(spark, noted, _parse_datatype_string(LISTED_SCHEMA)).select("path").hint("merge")
    new = landed.join(known, "path", "left_anti").select("path", "length", "modification_time").checkpoint()
    age = ("modification_time", "path")
    batches = -(-new.count() // files_at_once) or int(not store.table_exists(spark, noted))
    if batches > 1:
        new = new.repartitionByRange(batches, *age).withColumn("batch", F.spark_partition_id()).checkpoint()
    for batch in range(batches):
        # Written one after the other, since the stream takes them up in the order of their writing.
        part = new.filter(F.col("batch") == batch).drop("batch") if batches > 1 else new
        store.write_table(part.repartition(1).sortWithinPartitions(*age), noted)


def landed_file_stream(spark: SparkSession, root: str, noted: str) -> DataFrame:
    """Streaming ``path, content, modification_time`` of the files under ``root`` that ``noted`` lists; paths are relative to ``root``."""
    listed = spark.readStream.schema(LISTED_SCHEMA).option("maxFilesPerTrigger", 1).option("maxFileAge", "36500d").parquet(noted)
    return read_files(listed, root).select("path", "content", "modification_time")


class FirstFileOfCall(StatefulProcessor):
    """Marks the file that a call is stored from: the earliest of the first arrival, of equally old ones the smallest path."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stored = handle.getValueState("stored", "path string")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        files = sorted(rows, key=lambda r: (r["modification_time"], r["path"]))
        new = files[0]["script_guid"] is not None and not self.stored.exists()
        if new:
            self.stored.update((files[0]["path"],))
        for place, file in enumerate(files):
            values = file.asDict()
            del values["modification_time"], values["state_key"]
            yield Row(**values, is_new=new and place == 0)

    def handleInitialState(self, key: Any, initialState: Row, timerValues: Any) -> None:
        """Calls stored before the stream began count as stored; their file is unknown."""
        self.stored.update(("",))


def new_call_stream(files: DataFrame, tenants: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Parsed files of a stream (``FILE_SCHEMA``), with ``is_new`` for the one that each new call is stored from.

    ``stored_keys`` holds a ``script_guid`` column of calls stored before the
    stream's first start; it is read at that start only.  Files without a key
    are never new.
    """
    parsed = transcripts.parse_files(files, tenants, carry=["modification_time"])
    keyed = parsed.withColumn("state_key", F.coalesce("script_guid", F.concat(F.lit("file "), "path"))).groupBy("state_key")
    known = stored_keys.where(F.col("script_guid").isNotNull()).select(F.col("script_guid").alias("state_key")).distinct().groupBy("state_key")
    return keyed.transformWithState(FirstFileOfCall(), _parse_datatype_string(FILE_SCHEMA), "Append", "None", initialState=known)


def store_batch(batch: DataFrame, batch_id: int, tenants: DataFrame, sink: str, log: str) -> None:
    """Store the new calls of one arrival and log all its files; a repeated arrival replaces its own rows."""
    run_ts = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    # Used for the stored calls and for the log, and state must be asked only once.
    files = batch.persist()
    stamped = files.where("is_new").withColumns({"created_at": run_ts, "month": F.date_format(run_ts, "yyyyMM")})
    _replace_batch(stamped.select(*_parse_datatype_string(CALL_SCHEMA).names), batch_id, sink)
    outcomes = stage_log.with_account(stage_log.transcript_items(files), tenants)
    _replace_batch(store.audit_log(outcomes, "Transcript", run_ts), batch_id, log)
    files.unpersist()


def _replace_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    writer = rows.withColumn("batch_id_n", F.lit(batch_id)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id_n").parquet(path)


def ingest_stream(
    spark: SparkSession,
    landing: str,
    tenants: DataFrame,
    stored_keys: DataFrame,
    sink: str,
    log: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream; with ``available_now`` it stops once the folder is drained.

    Otherwise a second stream, named ``new files of <landing>``, looks for files every
    minute until it is stopped.
    """
    # State by call key outgrows memory, so it lies on the executors' disks and in the checkpoint.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    noted = f"{checkpoint.rstrip('/')}/landed"
    note_new_files(spark, landing, noted)
    stream = new_call_stream(landed_file_stream(spark, landing, noted), tenants, stored_keys)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, i: store_batch(df, i, tenants, sink, log)
    )
    if available_now:
        return writer.trigger(availableNow=True).start()
    clock = spark.readStream.format("rate").load().writeStream.queryName(f"new files of {landing}").trigger(processingTime="1 minute")
    clock.foreachBatch(lambda _, i: note_new_files(spark, landing, noted)).start()
    return writer.trigger(processingTime="1 minute").start()


def stored_calls(spark: SparkSession, sink: str) -> DataFrame:
    """All calls stored by the stream so far."""
    schema: StructType = _parse_datatype_string(CALL_SCHEMA)
    return store.read_or_empty(spark, sink, _parse_datatype_string(CALL_SCHEMA + ", batch_id_n bigint")).select(*schema.names)
