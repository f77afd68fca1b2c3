"""The whole audit, from landed transcripts to the published report, for all accounts.

State is append-only: every run writes only its own partition of each table,
so a run never rewrites history and never writes over a table it reads.

    <state>/landed_calls/run_id=<id>/   transcript files parsed by the run, each file once in all runs
    <state>/scripts/run_id=<id>/        calls stored by the run
    <state>/scrubbed/run_id=<id>/       calls redacted by the run
    <state>/pii_entities/run_id=<id>/   what the redaction found (types and offsets)
    <state>/raw_answers/run_id=<id>/    evaluator output, written before it is used
    <state>/evaluated/run_id=<id>/      calls that the evaluator has seen, whether or not a verdict could be stored
    <state>/qa_done/run_id=<id>/        calls whose verdicts were stored by the run
    <state>/audit_results/run_id=<id>/  verdicts re-derived for the calls the run touched, plus one marker per call
    <state>/report/run_id=<id>/         the published report after the run
    <state>/log/run_id=<id>/            one row per stage outcome
    <state>/archive_plans/run_id=<id>/  audio and transcript move plans
    <state>/runs/<id>/_COMPLETE         written last, with the run's place in the order of completion

Only complete runs are read by later ones, in the order in which they were
completed, whatever their ids.

Stage flags are derived, not updated: a call is scrubbed when it appears in
``scrubbed`` (or was flagged so in the legacy store), and QA-completed when it
appears in ``qa_done``.  A call's current verdicts are those of the newest run
that touched it.  A run stopped at any stage is started again with the same
run id; it replaces its own partitions.  Accounts that are disabled or lack
usable settings for a stage are skipped at that stage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from callqa.functions import keys
from callqa.operators import archive, config, evaluate, pii, report, results, stage_log, transcripts
from callqa.operators.dims import account_lookup
from callqa.sources import store
from callqa.sources.tables import Tables

TRANSCRIPT = "Transcript"
PII_SCRUB = "PIIScrub"
AUDIO_ARCHIVE = "AudioArchive"
TRANSCRIPT_ARCHIVE = "TranscriptArchive"
PROMPT_EXECUTION = "PromptExecution"
PROMPT_RESULT = "PromptResult"
RESULT_PRESENTATION = "ResultPresentation"

LANDED_SCHEMA = (
    "path string, script_guid string, account_name string, batch_id string, audio_id string, customer_text string, "
    "agent_text string, is_unauthenticated boolean, is_error boolean, details string"
)
SCRIPT_SCHEMA = (
    "script_guid string, account_name string, batch_id string, audio_id string, customer_text string, "
    "agent_text string, is_unauthenticated boolean, is_error boolean, details string, created_at timestamp, "
    "month string, pii_scrubbed boolean, is_audio_archived boolean"
)
SCRUBBED_SCHEMA = (
    "script_guid string, agent_text string, customer_text string, is_agent_scrubbed boolean, "
    "is_customer_scrubbed boolean, is_unauthenticated boolean, scrubbed_at timestamp, is_qa_completed boolean, "
    "account_name string"
)
RESULT_SCHEMA = (
    "script_guid string, account_id string, evaluation_tag string, evaluation_tag_id int, audit_scenario_id bigint, "
    "prompts_id int, verification_type string, result_status string, result_summary string, received_at timestamp, "
    "is_marker boolean"
)
KEY_SCHEMA = "script_guid string"
REPORT_SCHEMA = (
    "sl_no bigint, "
    + ", ".join(f"{c} {'boolean' if c == 'is_unauth_eval_tag' else 'string'}" for c in report.BUSINESS_COLUMNS)
    + ", executiondate string"
)


def _columns(schema: str) -> list[str]:
    return [f.name for f in _parse_datatype_string(schema).fields]


class RunFailed(RuntimeError):
    """Raised after all writes when any call failed in the run."""


@dataclass
class AuditRun:
    spark: SparkSession
    inputs: Tables
    state: str
    run_id: str
    run_ts: str
    visible: list[str] = field(default_factory=list)
    written: set[str] = field(default_factory=set)

    # ------------------------------------------------------------ state layout

    def _fs(self, path: str):
        sc = self.spark.sparkContext
        p = sc._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(sc._jsc.hadoopConfiguration())

    def complete_runs(self) -> list[str]:
        """Ids of the other complete runs, in the order of their completion."""
        runs, fs = self._fs(f"{self.state}/runs")
        if not fs.exists(runs):
            return []
        jvm = self.spark.sparkContext._jvm
        marks = [jvm.org.apache.hadoop.fs.Path(s.getPath(), "_COMPLETE") for s in fs.listStatus(runs)]
        done = [str(m) for m in marks if fs.exists(m) and m.getParent().getName() != self.run_id]
        if not done:
            return []
        return [r.run_id for r in self.spark.read.schema("run_id string, place int").parquet(*done).orderBy("place", "run_id").collect()]

    def append(self, df: DataFrame, table: str, *within: str) -> None:
        """Write ``df`` as this run's partition of ``table``, parted further by ``within``, replacing it on a rerun."""
        (
            df.withColumn("run_id", F.lit(self.run_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id", *within)
            .parquet(f"{self.state}/{table}")
        )
        self.written.add(table)

    def read(self, table: str, schema: str, runs: list[str] | None = None) -> DataFrame:
        """Rows of ``table`` written by complete earlier runs and, once written, by this attempt.

        A rerun of a stopped run must not see the partitions its earlier
        attempt left behind until it has replaced them.
        """
        full: StructType = _parse_datatype_string(schema + ", run_id string")
        df = store.read_or_empty(self.spark, f"{self.state}/{table}", full)
        mine = [self.run_id] if table in self.written else []
        keep = runs if runs is not None else [*self.visible, *mine]
        if runs is not None and self.run_id in runs and table not in self.written:
            keep = [r for r in runs if r != self.run_id]
        return df.filter(F.col("run_id").isin(keep))

    def rows_of(self, wanted: DataFrame, table: str, schema: str) -> DataFrame:
        """Whole rows of ``table`` for the keys in ``wanted``, which has its ``run_id`` too.

        Texts are read only from the runs that wrote these rows, and those of other calls are not moved.
        """
        runs = [r["run_id"] for r in wanted.select("run_id").distinct().collect()]
        return self.read(table, schema, runs).join(wanted, wanted.columns, "left_semi").drop("run_id")

    # ------------------------------------------------------------ helpers

    @property
    def ts(self) -> Column:
        return F.to_timestamp(F.lit(self.run_ts))

    def ready(self, stage: str) -> DataFrame:
        t = self.inputs
        ready = config.accounts_ready_for(t.tenants, t.stages, t.stage_params, stage)
        return ready.select("account_id", F.lower("accountname").alias("_ready_key"))

    def only_ready(self, df: DataFrame, stage: str, name_col: str = "account_name") -> DataFrame:
        ready = self.ready(stage)
        return df.join(ready, F.lower(df[name_col]) == ready["_ready_key"], "left_semi")

    def log(self, items: DataFrame, stage: str) -> None:
        """Log ``items`` (``stage_log.ITEM_COLUMNS``) with the account that each belongs to."""
        rows = stage_log.with_account(items, self.inputs.tenants)
        self.append(store.audit_log(rows, stage, self.ts), f"log/stage={stage}")

    def logged_files(self, stage: str) -> DataFrame:
        """Files that earlier complete runs have logged for ``stage``."""
        return self.read(f"log/stage={stage}", "file_name string").select("file_name").filter("file_name is not null").distinct()

    # ------------------------------------------------------------ derived state

    def calls(self) -> DataFrame:
        """Stored calls with their current stage flags."""
        scripts = self.read("scripts", SCRIPT_SCHEMA)
        scrubbed = self.read("scrubbed", SCRUBBED_SCHEMA).select("script_guid").distinct()
        done = self.read("qa_done", KEY_SCHEMA).select("script_guid").distinct()
        flagged = (
            scripts.join(scrubbed.withColumn("_s", F.lit(True)), "script_guid", "left")
            .join(done.withColumn("_q", F.lit(True)), "script_guid", "left")
        )
        return flagged.withColumn("pii_scrubbed", F.coalesce("_s", "pii_scrubbed", F.lit(False))).withColumn(
            "is_qa_completed", F.coalesce("_q", F.lit(False))
        ).drop("_s", "_q")

    def current_results(self) -> DataFrame:
        """Verdicts from the newest run that touched each call."""
        rows = self.read("audit_results", RESULT_SCHEMA)
        order = F.array(*(F.lit(r) for r in [*self.visible, self.run_id]))
        rows = rows.withColumn("_place", F.array_position(order, F.col("run_id")))
        newest = F.max("_place").over(Window.partitionBy("script_guid"))
        latest = rows.withColumn("_newest", newest).filter(F.col("_place") == F.col("_newest"))
        return latest.filter(~F.col("is_marker")).select(*_columns(RESULT_SCHEMA)[:-1])

    # ------------------------------------------------------------ stages

    def parse_new(self) -> DataFrame:
        """Parse the files that no complete run has parsed, and those whose account was unknown then but is no longer."""
        t = self.inputs
        seen = self.read("landed_calls", LANDED_SCHEMA).select("path", "account_name")
        known = account_lookup(t.tenants).select("account_key")
        unnamed = seen.groupBy("path").agg(F.count("account_name").alias("named")).filter("named = 0")
        again = unnamed.join(known, F.lower(keys.first_segment(F.col("path"))) == known["account_key"], "left_semi")
        seen = seen.select("path").join(again, "path", "left_anti")
        # Paths are compared first, so contents are read and moved for new files only.
        fresh = transcripts.json_files(t.transcript_docs).select("path").distinct().join(seen, "path", "left_anti")
        self.append(transcripts.parse_transcripts(t.transcript_docs.join(fresh, "path", "left_semi"), t.tenants), "landed_calls")
        return self.read("landed_calls", LANDED_SCHEMA, [self.run_id])

    def landed(self) -> DataFrame:
        """The files parsed by all runs; one that was parsed again, once its account was known, counts as it is now."""
        rows = self.read("landed_calls", LANDED_SCHEMA)
        named = rows.filter(F.col("account_name").isNotNull())
        return named.unionByName(rows.filter(F.col("account_name").isNull()).join(named.select("path"), "path", "left_anti"))

    def extract(self, parsed: DataFrame) -> None:
        """Store the calls of all landed files whose account is ready by now; log those files once, and new ones without a key."""
        t = self.inputs
        stored = self.read("scripts", SCRIPT_SCHEMA).select("script_guid")
        known = t.stored_scripts.select("script_guid").unionByName(stored)
        landed = self.only_ready(self.landed(), TRANSCRIPT)
        pending = landed.filter("script_guid is not null").join(known.distinct(), "script_guid", "left_anti")
        pending = self.rows_of(pending.select("script_guid", "path", "run_id"), "landed_calls", LANDED_SCHEMA)
        fresh = transcripts.new_calls(pending, None, self.ts).drop("is_transcript_archived", "is_qa_completed")
        self.append(fresh.select(*_columns(SCRIPT_SCHEMA)), "scripts", "month")
        unkeyed = parsed.filter(F.col("script_guid").isNull())
        failure = F.when(F.col("script_guid").isNull(), F.lit("call key could not be derived"))
        logged = self.logged_files(TRANSCRIPT).join(parsed.select(F.col("path").alias("file_name")), "file_name", "left_anti")
        files = landed.join(logged, landed["path"] == logged["file_name"], "left_anti").unionByName(unkeyed).withColumn("details", F.coalesce("details", failure))
        self.log(stage_log.transcript_items(files), TRANSCRIPT)

    def scrub(self) -> None:
        waiting = self.only_ready(pii.pending_scrub(self.calls()), PII_SCRUB)
        # Used twice (redaction and entity details), so read once.
        pending = self.rows_of(waiting.select("script_guid", "run_id"), "scripts", SCRIPT_SCHEMA).persist()
        fresh = pii.scrub_calls(pending, self.ts, carry=("account_name",))
        self.append(fresh.select(*_columns(SCRUBBED_SCHEMA)), "scrubbed")
        self.append(pii.entity_details(pending, self.ts), "pii_entities")
        pending.unpersist()
        done = self.read("scrubbed", SCRUBBED_SCHEMA, [self.run_id])
        self.log(stage_log.call_items(done), PII_SCRUB)

    def evaluate(self) -> None:
        t = self.inputs
        scrubbed = self.read("scrubbed", SCRUBBED_SCHEMA)
        done = self.read("evaluated", KEY_SCHEMA).select("script_guid")
        queue = scrubbed.filter(F.col("is_agent_scrubbed") & F.col("is_customer_scrubbed")).join(
            done, "script_guid", "left_anti"
        )
        queue = self.rows_of(self.only_ready(queue, PROMPT_EXECUTION).select("script_guid", "run_id"), "scrubbed", SCRUBBED_SCHEMA)
        verdicts = evaluate.keyword_verdicts(queue, t.prompt_store, t.tenants)
        self.append(evaluate.verdicts_as_answers(verdicts, t.tenants, self.ts), "raw_answers")
        self.append(queue.select("script_guid"), "evaluated")
        self.log(stage_log.call_items(self.read("evaluated", KEY_SCHEMA, [self.run_id])), PROMPT_EXECUTION)

    def store_results(self) -> bool:
        t = self.inputs
        raw = self.read("raw_answers", evaluate.ANSWER_SCHEMA)
        touched = raw.filter(F.col("run_id") == self.run_id).select("script_guid").distinct()
        answers = raw.drop("run_id").join(touched, "script_guid", "left_semi")
        stored = results.store_model_answers(answers, t.tenants, t.evaluation_tags, t.checklist_rows, t.prompt_store)
        stored = stored.join(self.ready(PROMPT_RESULT).select("account_id"), "account_id", "left_semi")
        markers = touched.select("script_guid", F.lit(True).alias("is_marker"))
        rows = stored.withColumn("is_marker", F.lit(False)).unionByName(markers, allowMissingColumns=True)
        self.append(rows.select(*_columns(RESULT_SCHEMA)), "audit_results")
        payload = results.answer_rows(answers.join(touched, "script_guid", "left_semi")).groupBy("script_guid").agg(
            F.bool_and("payload_ok").alias("ok")
        )
        self.log(stage_log.call_items(payload, F.when(~F.col("ok"), F.lit("empty payload"))), PROMPT_RESULT)
        written = self.read("audit_results", RESULT_SCHEMA, [self.run_id]).filter(~F.col("is_marker"))
        done = payload.filter("ok").select("script_guid").join(
            written.select("script_guid").distinct(), "script_guid", "left_semi"
        )
        self.append(done, "qa_done")
        return payload.filter(~F.col("ok")).limit(1).count() > 0

    def plan_archives(self) -> None:
        t = self.inputs
        legacy = transcripts.migrate_stored_scripts(t.stored_scripts)
        columns = ["script_guid", "account_name", "audio_id", "is_error", "is_audio_archived"]
        calls = self.calls().select(*columns).unionByName(legacy.select(*columns))
        audio = archive.plan_audio_archive(
            t.audio_listing, archive.pending_audio_ids(self.only_ready(calls, AUDIO_ARCHIVE))
        )
        batches = archive.pending_batches(self.only_ready(calls, TRANSCRIPT_ARCHIVE))
        moves = archive.plan_transcript_archive(t.transcript_docs, batches, self.ts)
        self.append(
            audio.select("path", "destination", F.lit("audio").alias("kind"), F.lit(False).alias("collision")).unionByName(
                moves.select("path", "destination", F.lit("transcript").alias("kind"), "collision")
            ),
            "archive_plans",
        )
        plans = self.spark.read.parquet(f"{self.state}/archive_plans").filter(F.col("run_id") == self.run_id)
        for kind, stage in (("audio", AUDIO_ARCHIVE), ("transcript", TRANSCRIPT_ARCHIVE)):
            failure = F.when(F.col("collision"), F.lit("collision"))
            self.log(stage_log.file_items(plans.filter(F.col("kind") == kind), failure), stage)

    def publish(self, parsed: DataFrame) -> DataFrame:
        t = self.inputs
        first = not self.visible
        if first:
            history = t.report_history
        else:
            history = self.read("report", REPORT_SCHEMA, [self.visible[-1]]).drop("run_id")
        touched = self.read("audit_results", RESULT_SCHEMA, [self.run_id]).select("script_guid").distinct()
        verdicts = self.current_results().join(touched, "script_guid", "left_semi")
        verdicts = verdicts.join(self.ready(RESULT_PRESENTATION).select("account_id"), "account_id", "left_semi")
        merged = report.report_rows(
            verdicts, t.checklist_rows, t.tenants, report.call_flags(parsed), history, refilter_history=first
        )
        self.append(report.number_report(merged, self.ts), "report")
        self.log(stage_log.call_items(touched), RESULT_PRESENTATION)
        return self.read("report", REPORT_SCHEMA, [self.run_id]).drop("run_id")

    def run(self, fail_on_error: bool = True) -> DataFrame:
        self.visible = self.complete_runs()
        t = self.inputs
        parsed = self.parse_new()
        self.extract(parsed)
        self.scrub()
        self.evaluate()
        failed = self.store_results()
        self.plan_archives()
        out = self.publish(self.landed())
        store.write_table(
            self.spark.createDataFrame([(self.run_id, len(self.visible))], "run_id string, place int").coalesce(1), f"{self.state}/runs/{self.run_id}/_COMPLETE",
            "overwrite",
        )
        if failed and fail_on_error:
            raise RunFailed(f"run {self.run_id}: at least one call failed; see the log")
        return out


def audit_all_calls(
    spark: SparkSession, inputs: Tables, state: str, run_ts: str, run_id: str | None = None, fail_on_error: bool = True
) -> DataFrame:
    """Run every stage for all accounts and return the published report."""
    rid = run_id or run_ts.replace("-", "").replace(":", "").replace(" ", "T")
    return AuditRun(spark, inputs, state.rstrip("/"), rid, run_ts).run(fail_on_error)
