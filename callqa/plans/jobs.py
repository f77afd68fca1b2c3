"""One job per audit question, each a function of ``(spark, root)``.

``root`` is the folder holding one Parquet dataset per table
(``<root>/<table>.parquet``).  Jobs stamp rows with a fixed run time so
their results are repeatable; the pipeline passes its own run time.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callqa import DEFAULT_RUN_TS
from callqa.functions import keys
from callqa.operators import analytics, archive, config, evaluate, evaluator, lifecycle, pii, prompts, recogniser, report, results, scenarios, stage_log, transcripts
from callqa.session import ensure_checkpoint_dir
from callqa.sources import files, store
from callqa.sources.merged_table import MergedTable
from callqa.sources.partitioned_store import PartitionedStore
from callqa.sources.tables import Tables


def run_ts_col(run_ts: str = DEFAULT_RUN_TS) -> Column:
    return F.to_timestamp(F.lit(run_ts))


# ---------------------------------------------------------------- shared inputs


def parsed_calls(t: Tables) -> DataFrame:
    return transcripts.parse_transcripts(t.transcript_docs, t.tenants)


def typed_stored_calls(t: Tables) -> DataFrame:
    return transcripts.migrate_stored_scripts(t.stored_scripts)


def stored_verdicts(t: Tables) -> DataFrame:
    return results.store_model_answers(t.model_answers, t.tenants, t.evaluation_tags, t.checklist_rows, t.prompt_store)


def report_rows(t: Tables) -> DataFrame:
    """The rows of the published report, not numbered yet."""
    return report.report_rows(
        stored_verdicts(t), t.checklist_rows, t.tenants, report.call_flags(parsed_calls(t)), t.report_history
    )


# ---------------------------------------------------------------- extraction


def parse_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Every landed transcript file as one call row with its error classification."""
    return parsed_calls(Tables(spark, root))


def extract_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Calls from landed files that are not stored yet, ready to append to the scripts table."""
    t = Tables(spark, root)
    landed = transcripts.new_files(t.transcript_docs, t.tenants, t.stored_scripts)
    return transcripts.new_calls(transcripts.parse_transcripts(landed, t.tenants), None, run_ts_col())


def combine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Per file and channel, the phrase texts in time order with phrase count and talk time."""
    return transcripts.combine_phrases(Tables(spark, root).transcript_docs)


def migrate_stored_scripts(spark: SparkSession, root: str) -> DataFrame:
    """The legacy all-text scripts table as typed calls, one per key."""
    return typed_stored_calls(Tables(spark, root))


# ---------------------------------------------------------------- redaction


def scrub_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Redacted text of stored, error-free calls not yet scrubbed."""
    t = Tables(spark, root)
    return pii.scrub_calls(pii.pending_scrub(typed_stored_calls(t)), run_ts_col())


def redact_until_clean(spark: SparkSession, root: str) -> DataFrame:
    """Stored call text redacted one finding at a time until clean, with round counts."""
    return pii.redact_until_clean(Tables(spark, root).stored_scripts)


def redact_text_table(spark: SparkSession, root: str) -> DataFrame:
    """Every document with e-mails, URLs, IP addresses and numbers redacted."""
    return pii.redact_text_table(Tables(spark, root).documents, "doc_id")


def pii_exposure_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Personal-data findings per account, side and entity type in stored calls."""
    return pii.pii_exposure_by_account(typed_stored_calls(Tables(spark, root)))


def approx_distinct_pii_values(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct e-mail addresses disclosed by callers, per account."""
    return analytics.approx_distinct_pii_values(parsed_calls(Tables(spark, root)))


# ---------------------------------------------------------------- checklist and prompts


def upload_checklist(spark: SparkSession, root: str) -> DataFrame:
    """Checklist rows that carry a new tag, normalised, with the tag's new id."""
    t = Tables(spark, root)
    new_rows, _tags, _skipped = scenarios.upload_checklist(t.checklist_rows, t.evaluation_tags, t.tenants, run_ts_col())
    return new_rows


def register_prompt_files(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of validating every uploaded prompt file, with ids for accepted ones."""
    t = Tables(spark, root)
    return prompts.register_prompt_files(t.prompt_uploads, t.tenants, t.evaluation_tags, t.checklist_rows, t.prompt_store)


def tag_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per account checklist tag: registered, and asked by an enabled prompt of its type."""
    t = Tables(spark, root)
    return analytics.tag_coverage(t.checklist_rows, t.evaluation_tags, t.prompt_store)


def checklist_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Tags added, removed or reworded between an account's oldest and newest workbook."""
    return analytics.checklist_version_diff(Tables(spark, root).checklist_rows)


# ---------------------------------------------------------------- evaluation and verdicts


def scrubbed_calls(t: Tables) -> DataFrame:
    return pii.scrub_calls(pii.pending_scrub(typed_stored_calls(t)), run_ts_col())


def evaluate_calls_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Keyword stand-in verdicts for every scrubbed call, active prompt and tag."""
    t = Tables(spark, root)
    return evaluate.keyword_verdicts(scrubbed_calls(t), t.prompt_store, t.tenants)


def evaluate_calls(spark: SparkSession, root: str) -> DataFrame:
    """Raw answers for stored calls as soon as they are redacted, from an evaluator trained on reviews."""
    t = Tables(spark, root)
    rules = evaluator.train_evaluator(evaluator.reviewed_calls(t.scrubbed_calls, t.call_reviews))
    return evaluator.answer_checklists(scrubbed_calls(t), rules, t.prompt_store, t.tenants)


def evaluate_pending_calls(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Raw answers for redacted calls that await their audit, from an evaluator trained on reviews of the others.

    How far it agrees with reviews it did not learn from is written, by tag, below
    ``state``, a new folder for each run.
    """
    t = Tables(spark, root)
    state = state or f"{ensure_checkpoint_dir(spark).rstrip('/')}/evaluation-{uuid.uuid4().hex}"
    reviewed = evaluator.reviewed_calls(t.scrubbed_calls, t.call_reviews)
    rules = evaluator.train_evaluator(reviewed)
    store.write_table(evaluator.agreement(rules, reviewed), f"{state}/agreement")
    pending = pii.latest_scrubbed(t.scrubbed_calls).filter(evaluator.is_pending())
    texts = pending.select("script_guid", F.col("script_agent_piiscrubbed").alias("agent_text"), F.col("script_customer_piiscrubbed").alias("customer_text"))
    return evaluator.answer_checklists(texts, rules, t.prompt_store, t.tenants)


def parse_model_answers(spark: SparkSession, root: str) -> DataFrame:
    """Evaluator answers decoded into one verdict row per call, answer and tag."""
    return results.parse_model_answers(Tables(spark, root).model_answers)


def store_model_answers(spark: SparkSession, root: str) -> DataFrame:
    """Stored verdicts: latest answers matched to tag, scenario and prompt."""
    return stored_verdicts(Tables(spark, root))


def unmatched_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts that cannot be stored, with the first failing match."""
    t = Tables(spark, root)
    return results.unmatched_verdicts(t.model_answers, t.tenants, t.evaluation_tags, t.checklist_rows, t.prompt_store)


def complete_calls(spark: SparkSession, root: str, min_rows: int = 45) -> DataFrame:
    """Verdicts of calls holding at least ``min_rows`` verdicts."""
    return results.complete_calls(stored_verdicts(Tables(spark, root)), min_rows)


def verdict_changes(spark: SparkSession, root: str) -> DataFrame:
    """Calls and tags whose verdict changed between the first and last answer."""
    parsed = results.parse_model_answers(Tables(spark, root).model_answers).filter("payload_ok")
    return analytics.verdict_changes(parsed)


def pass_rate_by_account_tag(spark: SparkSession, root: str) -> DataFrame:
    """Share of 'Yes' verdicts per account and tag."""
    return analytics.pass_rate_by_account_tag(stored_verdicts(Tables(spark, root)))


def pass_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of 'Yes' verdicts per account, tag and month the answer arrived."""
    return analytics.pass_rate_by_month(stored_verdicts(Tables(spark, root)))


def answers_without_calls(spark: SparkSession, root: str) -> DataFrame:
    """Evaluator answers whose call key matches no landed or stored call."""
    t = Tables(spark, root)
    return analytics.answers_without_calls(t.model_answers, parsed_calls(t), t.stored_scripts)


def answer_latency_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from a transcript landing to its first answer, per account."""
    t = Tables(spark, root)
    return analytics.answer_latency_by_account(
        parsed_calls(t), transcripts.landed_paths(t.transcript_docs), t.model_answers
    )


# ---------------------------------------------------------------- report


def publish_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """The numbered per-call, per-item report merged with its history."""
    return report.number_report(report_rows(Tables(spark, root)), run_ts_col())


def dedupe_report_history(spark: SparkSession, root: str) -> DataFrame:
    """The report history with repeated business rows removed."""
    return report.dedupe_history(Tables(spark, root).report_history)


def report_changes(spark: SparkSession, root: str) -> DataFrame:
    """Calls and tags whose fresh verdict is not among the published ones."""
    t = Tables(spark, root)
    return analytics.report_changes(t.report_history, stored_verdicts(t))


def critical_failures(spark: SparkSession, root: str) -> DataFrame:
    """Calls failing at least one high or critical checklist item in the report."""
    return analytics.critical_failures(report_rows(Tables(spark, root)))


def account_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per account: calls passing every item and the mean share of items passed."""
    return analytics.account_scorecard(report_rows(Tables(spark, root)))


# ---------------------------------------------------------------- archiving


def archive_audio(spark: SparkSession, root: str) -> DataFrame:
    """Plan: audio files of stored, error-free, unarchived calls and their destinations."""
    t = Tables(spark, root)
    return archive.plan_audio_archive(t.audio_listing, archive.pending_audio_ids_legacy(t.stored_scripts))


def archive_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Plan: transcript files of stored batches, their dated destination and collisions."""
    t = Tables(spark, root)
    return archive.plan_transcript_archive(t.transcript_docs, archive.pending_batches(t.stored_scripts), run_ts_col())


def orphan_audio(spark: SparkSession, root: str) -> DataFrame:
    """Audio files belonging to no landed or stored call."""
    t = Tables(spark, root)
    return analytics.orphan_audio(t.audio_listing, parsed_calls(t), typed_stored_calls(t))


def calls_without_audio(spark: SparkSession, root: str) -> DataFrame:
    """Calls awaiting audio archiving that have no audio file."""
    t = Tables(spark, root)
    return analytics.calls_without_audio(typed_stored_calls(t), t.audio_listing)


# ---------------------------------------------------------------- monitoring


def check_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Configuration rows breaking declared primary and foreign keys."""
    t = Tables(spark, root)
    names = ["tenants", "stages", "stage_params", "checklist_rows", "evaluation_tags", "prompt_store"]
    return config.check_integrity({n: getattr(t, n) for n in names})


def monthly_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files, failures, unauthenticated and scored calls per account and landing month."""
    t = Tables(spark, root)
    return analytics.monthly_audit_summary(
        parsed_calls(t), transcripts.landed_paths(t.transcript_docs), stored_verdicts(t)
    )


def transcript_error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Failed transcript files per account and error detail, with their share."""
    return analytics.transcript_error_breakdown(parsed_calls(Tables(spark, root)))


def stage_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per account, stored calls waiting for redaction or audio archiving."""
    return analytics.stage_backlog(typed_stored_calls(Tables(spark, root)))


def late_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed in a later month than the call took place."""
    t = Tables(spark, root)
    return analytics.late_transcripts(transcripts.transcript_header(t.transcript_docs), parsed_calls(t))


def talk_time_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Agent and customer talk time per call and the agent's share."""
    t = Tables(spark, root)
    return analytics.talk_time_by_channel(transcripts.combine_phrases(t.transcript_docs), parsed_calls(t))


def call_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile call duration per account."""
    t = Tables(spark, root)
    return analytics.call_duration_quantiles(t.transcript_docs, parsed_calls(t))


def unknown_account_files(spark: SparkSession, root: str) -> DataFrame:
    """Transcript files whose folder names no tenant or a disabled one."""
    t = Tables(spark, root)
    return analytics.unknown_account_files(t.transcript_docs, t.tenants)


def call_text_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Words and characters of each parsed call's agent and customer text."""
    return analytics.call_text_sizes(parsed_calls(Tables(spark, root)))


def batch_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: files, failures, already stored and answered calls, landing window."""
    t = Tables(spark, root)
    return analytics.batch_progress(
        parsed_calls(t), transcripts.landed_paths(t.transcript_docs), t.stored_scripts, t.model_answers
    )


def recovered_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls stored as failed whose re-landed file now parses cleanly."""
    t = Tables(spark, root)
    return analytics.recovered_calls(typed_stored_calls(t), parsed_calls(t))


# ---------------------------------------------------------------- whole pipeline


def audit_all_calls(spark: SparkSession, root: str) -> DataFrame:
    """The whole audit from landed transcripts to the report, state kept under the checkpoint folder."""
    from callqa.plans.pipeline import audit_all_calls as run_pipeline

    state = f"{ensure_checkpoint_dir(spark).rstrip('/')}/audit-state-{uuid.uuid4().hex}"
    return run_pipeline(spark, Tables(spark, root), state, DEFAULT_RUN_TS)


def find_annotated_entities(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Names, places, dates, groups and phone numbers in the annotated texts, learnt from those not set aside.

    Findings, and precision and recall on the texts set aside, are written below
    ``state``, a new folder for each run.
    """
    texts = Tables(spark, root).annotated_texts
    state = state or f"{ensure_checkpoint_dir(spark).rstrip('/')}/entities-{uuid.uuid4().hex}"
    trained = recogniser.train_recogniser(texts.filter("not is_control"))
    store.write_table(recogniser.find_entities(texts, trained, ["text_id"]), f"{state}/findings")
    findings = spark.read.parquet(f"{state}/findings")
    store.write_table(recogniser.recogniser_quality(findings, texts.filter("is_control")), f"{state}/quality")
    return findings


def detect_pii_model(spark: SparkSession, root: str) -> DataFrame:
    """Names, places, dates, groups and phone numbers in stored and landed call text."""
    t = Tables(spark, root)
    stored = typed_stored_calls(t).select(F.lit("stored").alias("source"), F.col("script_guid").alias("call"), "agent_text", "customer_text")
    landed = parsed_calls(t).select(F.lit("landed").alias("source"), F.col("path").alias("call"), "agent_text", "customer_text")
    sides = F.array(*(F.struct(F.lit(s).alias("side"), F.col(f"{s}_text").alias("text")) for s in ("agent", "customer")))
    texts = stored.unionByName(landed).select("source", "call", F.inline(sides))
    trained = recogniser.train_recogniser(t.annotated_texts.filter("not is_control"))
    return recogniser.find_entities(texts, trained, ["source", "call", "side"])


# ---------------------------------------------------------------- further stage outputs


def pii_entity_details(spark: SparkSession, root: str) -> DataFrame:
    """Per pending call and side, each finding's type and offsets (removed values are not kept)."""
    t = Tables(spark, root)
    return pii.entity_details(pii.pending_scrub(typed_stored_calls(t)), run_ts_col())


def stage_settings(spark: SparkSession, root: str) -> DataFrame:
    """The settings that enabled accounts have for each stage, and whether the stage can run with them."""
    t = Tables(spark, root)
    return config.stage_settings(t.tenants, t.stages, t.stage_params)


def new_evaluation_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag rows the checklist upload adds to the tag registry."""
    t = Tables(spark, root)
    _rows, new_tags, _skipped = scenarios.upload_checklist(t.checklist_rows, t.evaluation_tags, t.tenants, run_ts_col())
    return new_tags


def skipped_checklist_rows(spark: SparkSession, root: str) -> DataFrame:
    """Normalised checklist rows whose tag is already registered, so the upload skips them."""
    t = Tables(spark, root)
    _rows, _tags, skipped = scenarios.upload_checklist(t.checklist_rows, t.evaluation_tags, t.tenants, run_ts_col())
    return skipped


def prompt_archive_plan(spark: SparkSession, root: str) -> DataFrame:
    """Accepted prompt files and the dated archive folder they move to; rejected files stay."""
    outcome = register_prompt_files(spark, root)
    return archive.plan_prompt_archive(outcome, run_ts_col())


def answer_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Per call: answers received, how many had an empty payload, and whether the call failed."""
    rows = results.answer_rows(Tables(spark, root).model_answers)
    return rows.groupBy("script_guid").agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.count_if(~F.col("payload_ok")).alias("n_empty"),
        F.bool_or(~F.col("payload_ok")).alias("failed"),
    )


# ---------------------------------------------------------------- stored state and its checks


def store_raw_answers(spark: SparkSession, root: str, state: str | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Add the delivered answers to the raw-answer table below ``state``, and return the current answer per call, account and prompt pair.

    The next run continues from the table; without ``state``, a new one is begun.
    Calls with an empty payload are logged as failed.
    """
    t = Tables(spark, root)
    state = state or f"{ensure_checkpoint_dir(spark).rstrip('/')}/answers-{uuid.uuid4().hex}"
    table = MergedTable(spark, f"{state}/raw_answers", lambda rows: results.current_answers(rows.select(*results.RAW_ANSWER_KEY, "prompts_result", "created_at", "updated_at")))
    table.add(results.raw_answers(t.model_answers, t.tenants))
    payloads = results.answer_rows(t.model_answers).groupBy("script_guid").agg(F.bool_and("payload_ok").alias("ok"))
    items = stage_log.call_items(payloads, F.when(~F.col("ok"), F.lit("empty payload")))
    store.write_table(store.audit_log(stage_log.with_account(items, t.tenants), "PromptResult", run_ts_col(run_ts)), f"{state}/log")
    return table.read()


def ingest_landed_files(spark: SparkSession, tables: str, storage: str, state: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Read every transcript file below ``storage`` and say what became of it; new calls are stored below ``state``.

    Runs with a later ``run_ts`` continue from the same state; one that was
    stopped is started again with its own.
    """
    t, ts, run = Tables(spark, tables), run_ts_col(run_ts), re.sub("[^0-9]", "", run_ts)
    scripts = store.read_or_empty(spark, f"{state}/scripts", T._parse_datatype_string("script_guid string, run_id string"))
    known = t.stored_scripts.select("script_guid").unionByName(scripts.where(F.col("run_id") != run).select("script_guid"))
    parsed = transcripts.parse_files(files.scan_transcripts(spark, storage), t.tenants)
    _write_run(transcripts.with_outcome(parsed, known), f"{state}/files", run)
    found = spark.read.parquet(f"{state}/files").where(F.col("run_id") == run).drop("run_id")
    _write_run(transcripts.new_calls(found.where(F.col("outcome") == transcripts.STORED), None, ts), f"{state}/scripts", run)
    failure = F.when(F.col("is_error"), F.col("details")).when(F.col("script_guid").isNull(), F.lit("call key could not be derived"))
    items = stage_log.file_items(found, failure)
    _write_run(store.audit_log(stage_log.with_account(items, t.tenants), "Transcript", ts), f"{state}/log", run)
    return found.select("path", "script_guid", "is_error", "details", "outcome")


def _write_run(rows: DataFrame, path: str, run: str) -> None:
    """Write a run's partition of a table, replacing it when the run is repeated."""
    writer = rows.withColumn("run_id", F.lit(f"{run}")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_id").parquet(path)


def audit_scrubbed_calls(spark: SparkSession, root: str) -> DataFrame:
    """Redacted calls that disagree with the stored flags or still hold personal data."""
    t = Tables(spark, root)
    return pii.audit_scrubbed_calls(typed_stored_calls(t), t.scrubbed_calls)


def scenario_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Checklist rows as they stand in the landed workbooks."""
    return files.workbook_rows(files.decode_workbooks(Tables(spark, root).workbook_files))


def write_stage_log(spark: SparkSession, root: str) -> DataFrame:
    """What each stage did with every file or call, for which account, and why it failed."""
    t = Tables(spark, root)
    answers = results.answer_rows(t.model_answers).groupBy("script_guid").agg(F.bool_and("payload_ok").alias("ok"))
    prompt_account = F.get(F.split("path", "/"), 1)
    return stage_log.log_rows(
        {
            "Transcript": stage_log.transcript_items(parsed_calls(t)),
            "PIIScrub": stage_log.call_items(scrubbed_calls(t)),
            "AudioArchive": stage_log.file_items(archive_audio(spark, root)),
            "TranscriptArchive": stage_log.file_items(archive_transcripts(spark, root), F.when(F.col("collision"), F.lit("collision"))),
            "PromptInsert": stage_log.file_items(register_prompt_files(spark, root), F.col("failed_check"), prompt_account),
            "PromptResult": stage_log.call_items(answers, F.when(~F.col("ok"), F.lit("empty payload"))),
        },
        t.tenants,
        t.stages,
    )


def run_archive(spark: SparkSession, tables: str, storage: str, state: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Move the audio and transcript files of stored calls below ``storage`` into its archive.

    Writes the manifest, the stored calls' archive flags and the log below
    ``state``, a new folder for each run, and returns the manifest.
    """
    t, ts = Tables(spark, tables), run_ts_col(run_ts)
    audio = archive.plan_audio_archive(t.audio_listing, archive.pending_audio_ids_legacy(t.stored_scripts))
    texts = archive.plan_transcript_archive(t.transcript_docs, archive.pending_batches(t.stored_scripts), ts)
    plan = audio.select(F.lit("audio").alias("kind"), F.concat(F.lit("audio/"), "path").alias("path"), "destination").unionByName(
        texts.select(F.lit("transcript").alias("kind"), F.concat(F.lit("transcripts/"), "path").alias("path"), F.concat(F.lit("archive/"), "destination").alias("destination"))
    )
    store.write_table(archive.apply_archive(plan, storage), f"{state}/manifest")
    manifest = spark.read.parquet(f"{state}/manifest")
    store.write_table(archive.moved_calls(typed_stored_calls(t), manifest, t.tenants), f"{state}/archived_calls")
    for kind, stage in (("audio", "AudioArchive"), ("transcript", "TranscriptArchive")):
        failure = F.when(F.col("outcome") != archive.MOVED, F.col("outcome"))
        items = stage_log.file_items(manifest.filter(F.col("kind") == kind), failure, F.get(F.split("path", "/"), 1))
        store.write_table(store.audit_log(stage_log.with_account(items, t.tenants), stage, ts), f"{state}/log")
    return manifest


def replace_prompts(
    spark: SparkSession, tables: str, storage: str, state: str, run_ts: str = DEFAULT_RUN_TS, retired_before: str = "2024-04-01", earlier: str | None = None
) -> DataFrame:
    """Put the prompt files that lie below ``storage`` into force in place of retired prompts.

    Disables prompts created before ``retired_before``, registers the files one by
    one and moves accepted ones to the dated archive.  The prompt table as it then
    stands, every file's outcome, the moves and the log are written below
    ``state``, a new folder for each run; ``earlier`` names that of the run before.
    Returns each file with its outcome and where it now lies.
    """
    t, ts = Tables(spark, tables), run_ts_col(run_ts)
    stored = spark.read.parquet(f"{earlier}/prompt_store") if earlier else t.prompt_store
    current = prompts.retire_prompts(stored, retired_before, ts)
    landed = files.scan_prompt_files(spark, storage)
    outcome = prompts.register_prompt_files(landed, t.tenants, t.evaluation_tags, t.checklist_rows, current, in_turn=True)
    store.write_table(outcome.withColumn("message", prompts.status_message(outcome)), f"{state}/prompt_outcomes")
    outcome = spark.read.parquet(f"{state}/prompt_outcomes")
    accepted = prompts.new_prompt_rows(outcome, landed, ts)
    store.write_table(current.unionByName(accepted.select(*current.columns)), f"{state}/prompt_store")
    log = stage_log.file_items(outcome, F.col("failed_check"), F.get(F.split("path", "/"), 1))
    store.write_table(store.audit_log(stage_log.with_account(log, t.tenants), "PromptInsert", ts), f"{state}/log")
    moves = archive_prompt_files(spark, t, outcome, storage, state, ts)
    moved = moves.filter(F.col("outcome") == archive.MOVED).select("path", "destination")
    columns = ["path", "account_id", "verification_group", "status", "failed_check", "prompts_id"]
    return outcome.join(moved, "path", "left").select(*columns, F.coalesce("destination", "path").alias("location"))


def archive_prompt_files(spark: SparkSession, t: Tables, outcome: DataFrame, storage: str, state: str, ts: Column) -> DataFrame:
    """Move accepted prompt files below ``storage`` to the dated archive, log each, and return the moves.

    The prompt table must be written before: a moved file is not read again.
    """
    plan = archive.plan_prompt_archive(outcome, ts).withColumn("kind", F.lit("prompt"))
    store.write_table(archive.apply_archive(plan, storage), f"{state}/prompt_moves")
    moves = spark.read.parquet(f"{state}/prompt_moves")
    failure = F.when(F.col("outcome") != archive.MOVED, F.col("outcome"))
    log = stage_log.file_items(moves, failure, F.get(F.split("path", "/"), 1))
    store.write_table(store.audit_log(stage_log.with_account(log, t.tenants), "PromptArchive", ts), f"{state}/log")
    return moves


def reaudit_changed_questions(spark: SparkSession, tables: str, prompt_table: str, state: str) -> DataFrame:
    """Checklist items that answered calls must be asked again now that ``prompt_table`` is in force.

    Writes the items and the redacted calls, with those calls open for the
    evaluator again, below ``state``, a new folder for each run.
    """
    t, now = Tables(spark, tables), spark.read.parquet(prompt_table)
    latest = results.answers_in_force(t.model_answers, t.tenants)
    store.write_table(prompts.reworded_questions(latest, t.prompt_store, now), f"{state}/changed_questions")
    changed = spark.read.parquet(f"{state}/changed_questions")
    open_again = t.scrubbed_calls.join(changed.select("script_guid").distinct().withColumn("_again", F.lit(True)), "script_guid", "left")
    completed = F.when(F.col("_again"), F.lit("False")).otherwise(F.col("is_qacompleted"))
    store.write_table(open_again.withColumn("is_qacompleted", completed).select(*t.scrubbed_calls.columns), f"{state}/scrubbed_calls")
    return changed


def configure_checklists(
    spark: SparkSession, root: str, state: str | None = None, run_ts: str = DEFAULT_RUN_TS, earlier: str | None = None, storage: str | None = None
) -> DataFrame:
    """Bring landed workbooks and prompt files into force, and list what each account's calls are checked for.

    Writes the tag, scenario and prompt tables as they stand afterwards, the
    normalised scenario rows with new tags, every file's outcome, the archive plan
    of accepted files and the log below ``state``, a new folder for each run.
    ``earlier`` names the state of the run before; without it, the tables below
    ``root`` are the first state.  Accepted prompt files move to the archive if
    ``storage`` names the folder in which they lie.
    """
    t, ts = Tables(spark, root), run_ts_col(run_ts)
    state = state or f"{ensure_checkpoint_dir(spark).rstrip('/')}/checklists-{uuid.uuid4().hex}"
    tags = spark.read.parquet(f"{earlier}/evaluation_tags") if earlier else t.evaluation_tags
    prompt_table = spark.read.parquet(f"{earlier}/prompt_store") if earlier else t.prompt_store
    decoded = files.decode_workbooks(t.workbook_files)
    store.write_table(files.unreadable_workbooks(decoded), f"{state}/unreadable_workbooks")
    complete = F.col("account_id").isNotNull() & F.col("evaluation_tag").isNotNull() & F.col("verificationtype").isNotNull()
    store.write_table(files.workbook_rows(decoded).filter(complete), f"{state}/scenarios")
    rows = spark.read.parquet(f"{state}/scenarios")

    # Tags are stored before the prompt files are checked against them.
    new_rows, new_tags, _skipped = scenarios.upload_checklist(rows, tags, t.tenants, ts)
    store.write_table(new_rows, f"{state}/new_scenarios")
    store.write_table(tags.unionByName(new_tags.select(*tags.columns)), f"{state}/evaluation_tags")
    tags = spark.read.parquet(f"{state}/evaluation_tags")

    outcome = prompts.register_prompt_files(t.prompt_uploads, t.tenants, tags, rows, prompt_table)
    store.write_table(outcome.withColumn("message", prompts.status_message(outcome)), f"{state}/prompt_outcomes")
    outcome = spark.read.parquet(f"{state}/prompt_outcomes")
    accepted = prompts.new_prompt_rows(outcome, t.prompt_uploads, ts)
    store.write_table(prompt_table.unionByName(accepted.select(*prompt_table.columns)), f"{state}/prompt_store")
    store.write_table(archive.plan_prompt_archive(outcome, ts), f"{state}/prompt_archive_plan")
    items = stage_log.file_items(outcome, F.col("failed_check"), F.get(F.split("path", "/"), 1))
    store.write_table(store.audit_log(stage_log.with_account(items, t.tenants), "PromptInsert", ts), f"{state}/log")
    if storage:
        archive_prompt_files(spark, t, outcome, storage, state, ts)
    enabled = spark.read.parquet(f"{state}/prompt_store").filter("isenable")
    return scenarios.checks_in_force(rows, tags, enabled)


def trace_calls(spark: SparkSession, root: str) -> DataFrame:
    """How far each call got, which stages it skipped, and when it was last seen."""
    t = Tables(spark, root)
    return lifecycle.trace_calls(t.transcript_docs, t.tenants, t.stored_scripts, t.scrubbed_calls, t.model_answers, t.report_history)


def verdict_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per checklist tag, how far published verdicts agree with human reviews."""
    t = Tables(spark, root)
    return analytics.verdict_accuracy(t.report_history, t.call_reviews)


def emerging_issues(spark: SparkSession, root: str) -> DataFrame:
    """Phrases that an account's customers suddenly use far more often than in the four weeks before."""
    t = Tables(spark, root)
    return analytics.emerging_issues(t.transcript_docs, t.tenants)


def purge_expired_calls(spark: SparkSession, root: str, state: str | None = None, run_ts: str = "2025-01-01 00:00:00", days: int = 90) -> DataFrame:
    """Remove what was said in calls last seen more than ``days`` days before ``run_ts``.

    Writes the tables without those calls, named as they are below ``root``, and a
    log row per purged call below ``state``, a new folder for each run.  The
    tables below ``root`` stay, so a stopped run is repeated into another folder.
    Audio that a call still within its time shares is kept; published verdicts are
    not touched.  Returns the rows removed per call.
    """
    t, ts = Tables(spark, root), run_ts_col(run_ts)
    state = state or f"{ensure_checkpoint_dir(spark).rstrip('/')}/purge-{uuid.uuid4().hex}"
    store.write_table(lifecycle.expired_calls(trace_calls(spark, root), ts, days), f"{state}/calls")
    calls = spark.read.parquet(f"{state}/calls")
    expired = calls.filter("expired").select("script_guid")
    store.write_table(lifecycle.doomed_audio(t.audio_listing, calls), f"{state}/audio_ids")
    audio = spark.read.parquet(f"{state}/audio_ids")

    landed = transcripts.call_keys(transcripts.json_files(t.transcript_docs.select("path")), t.tenants)
    stem = keys.file_stem(F.col("path"))
    heard = t.audio_listing.select(stem.alias("audio_id")).join(audio, "audio_id")
    counted = {"n_transcripts": landed, "n_audio": heard, "n_stored": t.stored_scripts, "n_scrubbed": t.scrubbed_calls, "n_answers": t.model_answers}
    store.write_table(lifecycle.purged_counts(counted, expired), f"{state}/purged")

    old_files = landed.join(expired, "script_guid", "left_semi").select("path")
    store.write_table(lifecycle.purge(t.transcript_docs, F.col("path"), old_files), f"{state}/transcript_docs.parquet")
    store.write_table(lifecycle.purge(t.audio_listing, stem, audio), f"{state}/audio_listing.parquet")
    for name in ("stored_scripts", "scrubbed_calls", "model_answers"):
        store.write_table(lifecycle.purge(getattr(t, name), F.col("script_guid"), expired), f"{state}/{name}.parquet")
    purged = spark.read.parquet(f"{state}/purged")
    store.write_table(store.audit_log(stage_log.with_account(stage_log.call_items(purged), t.tenants), "Purge", ts), f"{state}/log")
    return purged


def compact_call_store(spark: SparkSession, path: str, state: str) -> DataFrame:
    """Merge the small files of the call store at ``path``, and return its calls.

    Files and bytes per month, before and after, are written below ``state``, a
    new folder for each run.
    """
    calls = PartitionedStore(spark, path)
    store.write_table(calls.compact(), f"{state}/sizes")
    rows = calls.read()
    return rows.select(*(c if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in transcripts.CALL_COLUMNS.items()), *(c for c in rows.columns if c not in transcripts.CALL_COLUMNS))


def replace_recovered_calls(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Write the stored calls anew below ``state``, failed ones replaced where their file now parses.

    Replaced calls await redaction and archiving again.
    """
    t = Tables(spark, root)
    calls = typed_stored_calls(t)
    good = analytics.recovered_calls(calls, parsed_calls(t)).select("script_guid", "customer_text", "agent_text", "is_unauthenticated")
    reset = {"is_error": F.lit(False), "pii_scrubbed": F.lit(False), "is_audio_archived": F.lit(False), "details": F.lit(None).cast("string")}
    updates = good.withColumns(reset)
    store.write_table(store.upsert(calls, updates, ["script_guid"], updates.columns), f"{state}/scripts", partition_by=["month"])
    return spark.read.schema(calls.schema).parquet(f"{state}/scripts")


def repair_report_history(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Write the report history anew below ``state``, each business content once."""
    store.write_table(dedupe_report_history(spark, root), f"{state}/report_history")
    return spark.read.parquet(f"{state}/report_history")
