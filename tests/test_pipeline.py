"""The whole audit: a second run with the first run's state adds nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from callqa.operators import config, evaluate, pii, report, results
from callqa.plans import jobs
from callqa.plans.pipeline import audit_all_calls
from callqa.sources.tables import Tables
from tests.conftest import data_dir


def _business(df):
    cols = [c for c in df.columns if c not in ("sl_no", "executiondate")]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_second_run_adds_nothing(spark):
    root = data_dir("sf0.001")
    state = tempfile.mkdtemp(prefix="callqa-state-")
    first = audit_all_calls(spark, Tables(spark, root), state, "2024-10-15 00:00:00")
    rows = _business(first)
    second = audit_all_calls(spark, Tables(spark, root), state, "2024-10-16 00:00:00")
    assert _business(second) == rows
    assert sorted(r.sl_no for r in second.collect()) == list(range(1, len(rows) + 1))
    scripts = spark.read.parquet(f"{state}/scripts")
    assert scripts.count() == scripts.select("script_guid").distinct().count()
    for table in ("scripts", "landed_calls", "evaluated", "raw_answers"):
        assert spark.read.parquet(f"{state}/{table}").filter("run_id = '20241016T000000'").count() == 0, table


def test_calls_that_landed_before_their_account_was_set_up_are_audited_later(spark):
    """One account is disabled in the first run, another is not yet known."""
    root = data_dir("sf0.001")
    clean, state = (tempfile.mkdtemp(prefix="callqa-state-") for _ in range(2))
    audit_all_calls(spark, Tables(spark, root), clean, "2024-10-15 00:00:00")
    calls = lambda folder, table: sorted(r.script_guid for r in spark.read.parquet(f"{folder}/{table}").select("script_guid").collect())
    names = [r.n for r in spark.read.parquet(f"{clean}/scripts").select(F.lower("account_name").alias("n")).distinct().orderBy("n").collect()]
    early = Tables(spark, root)
    name = F.lower("accountname")
    early._read["tenants"] = early.tenants.filter(name != names[0]).withColumn("is_enabled", F.when(name == names[1], F.lit(False)).otherwise(F.col("is_enabled")))
    audit_all_calls(spark, early, state, "2024-10-14 00:00:00")
    assert len(calls(state, "scripts")) < len(calls(clean, "scripts"))
    audit_all_calls(spark, Tables(spark, root), state, "2024-10-15 00:00:00")
    for table in ("scripts", "evaluated"):
        assert calls(state, table) == calls(clean, table), table
    files = lambda folder: {r.file_name for r in spark.read.parquet(f"{folder}/log/stage=Transcript").filter("status = 'Succeeded'").collect()}
    assert files(state) == files(clean)


def test_a_run_dated_before_a_complete_one_adds_no_call(spark):
    root = data_dir("sf0.001")
    state = tempfile.mkdtemp(prefix="callqa-state-")
    rows = _business(audit_all_calls(spark, Tables(spark, root), state, "2024-10-15 00:00:00"))
    assert _business(audit_all_calls(spark, Tables(spark, root), state, "2024-09-01 00:00:00")) == rows
    scripts = spark.read.parquet(f"{state}/scripts")
    assert scripts.count() == scripts.select("script_guid").distinct().count()


def test_report_equals_the_single_steps(spark):
    """Extraction, redaction, keyword scoring and publishing, one after the other."""
    root = data_dir("sf0.001")
    t, ts = Tables(spark, root), F.to_timestamp(F.lit("2024-10-15 00:00:00"))
    calls = jobs.extract_transcripts(spark, root)
    for stage in ("Transcript", "PIIScrub", "PromptExecution"):
        ready = config.accounts_ready_for(t.tenants, t.stages, t.stage_params, stage)
        calls = calls.join(ready.select(F.lower("accountname").alias("_n")), F.lower("account_name") == F.col("_n"), "left_semi")
    scrubbed = pii.scrub_calls(pii.pending_scrub(calls), ts, carry=("account_name",))
    answers = evaluate.verdicts_as_answers(evaluate.keyword_verdicts(scrubbed, t.prompt_store, t.tenants), t.tenants, ts)
    verdicts = results.store_model_answers(answers, t.tenants, t.evaluation_tags, t.checklist_rows, t.prompt_store)
    for stage in ("PromptResult", "ResultPresentation"):
        verdicts = verdicts.join(config.accounts_ready_for(t.tenants, t.stages, t.stage_params, stage), "account_id", "left_semi")
    flags = report.call_flags(jobs.parse_transcripts(spark, root))
    expected = report.number_report(report.report_rows(verdicts, t.checklist_rows, t.tenants, flags, t.report_history), ts)
    state = tempfile.mkdtemp(prefix="callqa-state-")
    assert _business(audit_all_calls(spark, t, state, "2024-10-15 00:00:00")) == _business(expected)
    log = spark.read.parquet(f"{state}/log")
    stages = {r["component"] for r in log.select("component").distinct().collect()}
    assert stages == {"Transcript", "PIIScrub", "PromptExecution", "PromptResult", "AudioArchive", "TranscriptArchive", "ResultPresentation"}
    assert log.filter("account_id is null").count() == 0 < log.filter("account_id <> '-1'").count()


def test_rerun_of_a_stopped_run_reaches_the_same_report(spark):
    root = data_dir("sf0.001")
    state = tempfile.mkdtemp(prefix="callqa-state-")
    first = _business(audit_all_calls(spark, Tables(spark, root), state, "2024-10-15 00:00:00"))
    # Same run id again, as after a stop: it starts from the same earlier state.
    again = _business(audit_all_calls(spark, Tables(spark, root), state, "2024-10-15 00:00:00"))
    assert first == again


def test_run_stopped_after_redaction_then_restarted(spark):
    from callqa.plans.pipeline import AuditRun

    root = data_dir("sf0.001")
    clean = _business(audit_all_calls(spark, Tables(spark, root), tempfile.mkdtemp(prefix="callqa-state-"),
                                      "2024-10-15 00:00:00"))
    state = tempfile.mkdtemp(prefix="callqa-state-")
    partial = AuditRun(spark, Tables(spark, root), state, "20241015T000000", "2024-10-15 00:00:00")
    partial.visible = partial.complete_runs()
    partial.extract(partial.parse_new())
    partial.scrub()
    restarted = audit_all_calls(spark, Tables(spark, root), state, "2024-10-15 00:00:00")
    assert _business(restarted) == clean


def test_later_runs_read_the_texts_of_their_own_calls_only(spark, monkeypatch):
    from callqa.plans.pipeline import AuditRun

    root = data_dir("sf0.001")
    whole, state = Tables(spark, root), tempfile.mkdtemp(prefix="callqa-state-")
    early = Tables(spark, root)
    early._read["transcript_docs"] = whole.transcript_docs.filter(F.xxhash64("path") % 3 != 0)
    audit_all_calls(spark, early, state, "2024-10-14 00:00:00")
    read, rows_of = {}, AuditRun.rows_of

    def recorded(run, wanted, table, schema):
        read[table] = {r.run_id for r in wanted.select("run_id").distinct().collect()}
        return rows_of(run, wanted, table, schema)

    monkeypatch.setattr(AuditRun, "rows_of", recorded)
    rows = _business(audit_all_calls(spark, whole, state, "2024-10-15 00:00:00"))
    assert read == {table: {"20241015T000000"} for table in ("landed_calls", "scripts", "scrubbed")}
    assert rows == _business(audit_all_calls(spark, whole, tempfile.mkdtemp(prefix="callqa-state-"), "2024-10-15 00:00:00"))
