"""Jobs that write state: running them again changes nothing.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callqa.operators import pii, results
from callqa.plans import jobs
from tests.conftest import data_dir

ANSWERS = "script_guid string, account_name string, prompts_id_json string, prompts_result string, received_at timestamp"
TENANTS = "account_id string, accountname string, is_enabled boolean"


def _at(day):
    return dt.datetime(2024, 10, day)


def _answer(text, day, guid="g1", account="acme"):
    return (guid, account, '{"agent_prompts_id": 3, "customer_prompts_id": ""}', text, _at(day))


def test_raw_answers_do_not_depend_on_how_they_arrive(spark):
    tenants = spark.createDataFrame([("A1", "Acme", True)], TENANTS)
    old, new, tie = ('{"t": {"result": "%s"}}' % x for x in ("it's old", "new", "newer"))
    rows = [_answer(old, 1), _answer(new, 5), _answer(new, 5), _answer(tie, 5), _answer("{}", 9), _answer(old, 2, account="nobody"), _answer(old, 3, "g2")]
    def table(some, stored=None):
        rows = results.raw_answers(spark.createDataFrame(some, ANSWERS), tenants)
        return results.current_answers(rows if stored is None else rows.unionByName(stored.select(*rows.columns)))

    whole = sorted(map(tuple, table(rows).collect()))
    assert sorted(map(tuple, table(rows[3:], table(rows[:3])).collect())) == whole
    assert sorted(map(tuple, table(rows[:3], table(rows)).collect())) == whole
    assert [(r[1], r[2], r[3], r[4], r[5], r[8], r[9]) for r in sorted(whole, key=lambda r: r[1:3])] == [
        ("g1", "-1", 3, 0, old, _at(2), _at(2)), ("g1", "A1", 3, 0, tie, _at(1), _at(5)), ("g2", "A1", 3, 0, old, _at(3), _at(3)),
    ]
    assert len({r[0] for r in whole}) == 3


def test_scrubbed_calls_are_held_against_the_flags(spark):
    calls = spark.createDataFrame([("flag only", True), ("no flag", False), ("null flag", None), ("side", True), ("fine", True), ("left", True)], "script_guid string, pii_scrubbed boolean")
    row = lambda guid, day=1, agent="ok", sides=("True", "True"): (guid, agent, "hi <NUMBER>", *sides, _at(day))
    scrubbed = spark.createDataFrame(
        [row("no flag"), row("null flag"), row("side", sides=("True", "False")), row("fine", 1, "call 12"), row("fine", 2), row("left", 3, "call 12 or a@b.org"), row("gone", agent=None)],
        "script_guid string, script_agent_piiscrubbed string, script_customer_piiscrubbed string, is_agent_piiscrubbed string, is_customer_piiscrubbed string, script_piiscrubbeddate timestamp",
    )
    assert sorted(map(tuple, pii.audit_scrubbed_calls(calls, scrubbed).collect())) == [
        ("flag only", "no_result", 0), ("gone", "unknown_call", 0), ("left", "leftover", 2), ("no flag", "not_flagged", 0), ("null flag", "not_flagged", 0), ("side", "failed_side", 0),
    ]


def test_configuring_again_accepts_nothing_and_changes_nothing(spark, tmp_path):
    """With the stored prompts disabled, so that uploaded files have no rival."""
    root = f"{tmp_path}/tables"
    for name in ("workbook_files", "tenants", "evaluation_tags", "prompt_uploads", "prompt_store"):
        table = spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet")
        if name == "prompt_store":
            table = table.withColumn("isenable", F.lit(False))
        table.write.parquet(f"{root}/{name}.parquet")
    first = sorted(map(tuple, jobs.configure_checklists(spark, root, f"{tmp_path}/1").collect()), key=repr)
    again = sorted(map(tuple, jobs.configure_checklists(spark, root, f"{tmp_path}/2", earlier=f"{tmp_path}/1").collect()), key=repr)
    assert first == again and len(first) > 100
    accepted = [spark.read.parquet(f"{tmp_path}/{n}/prompt_outcomes").filter("status = 'Succeeded'").count() for n in (1, 2)]
    assert accepted[0] > 0 == accepted[1]
    assert spark.read.parquet(f"{tmp_path}/1/unreadable_workbooks").count() == 1


def test_recovered_calls_replace_the_failed_ones(spark, tmp_path):
    root = data_dir("sf0.1")
    before = {r.script_guid: r for r in jobs.migrate_stored_scripts(spark, root).collect()}
    recovered = {r.script_guid: r for r in jobs.recovered_calls(spark, root).collect()}
    after = {r.script_guid: r for r in jobs.replace_recovered_calls(spark, root, str(tmp_path)).collect()}
    assert recovered and after.keys() == before.keys()
    for guid, row in after.items():
        if guid in recovered:
            assert (row.agent_text, row.is_error, row.details, row.pii_scrubbed) == (recovered[guid].agent_text, False, None, False)
            assert before[guid].is_error and row.created_at == before[guid].created_at
        else:
            assert row.asDict() == before[guid].asDict()


def test_repaired_history_stays_as_it_is(spark, tmp_path):
    once = jobs.repair_report_history(spark, data_dir("sf0.01"), f"{tmp_path}/1").cache()
    once.write.parquet(f"{tmp_path}/tables/report_history.parquet")
    again = jobs.repair_report_history(spark, f"{tmp_path}/tables", f"{tmp_path}/2")
    assert sorted(map(tuple, again.select(*once.columns).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
