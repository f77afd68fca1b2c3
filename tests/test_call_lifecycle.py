"""Replacing prompts, purging old calls and compacting the call store; prompts and calls are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from callqa.plans import jobs
from callqa.sources.partitioned_store import PartitionedStore
from callqa.sources.tables import Tables

PROMPT_SCHEMA = "prompts_id int, account_id string, verification_group string, prompts string, isenable boolean, created_date timestamp, updated_date timestamp, created_by string"


def _prompt_tables(spark, root):
    """One account with five registered tags, a retired prompt on two of them and a current one on another."""
    put = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    put("tenants", [("A1", "Acme", True)], "account_id string, accountname string, is_enabled boolean")
    put("evaluation_tags", [(i, tag) for i, tag in enumerate("abcde")], "evaluationtag_id int, evaluationtag_name string")
    put("checklist_rows", [("A1", tag, "Agent") for tag in "abcde"], "account_id string, evaluation_tag string, verificationtype string")
    stored = spark.createDataFrame(
        [(3, "A1", "agent", '"a": "old a?", "b": "same?"', True, "2024-01-01", None, "x"), (4, "A1", "Agent", '"e": "e?"', True, "2024-05-01", None, "x")],
        PROMPT_SCHEMA.replace("timestamp", "string"),
    )
    stored.withColumns({c: F.col(c).cast("timestamp") for c in ("created_date", "updated_date")}).write.parquet(f"{root}/prompt_store.parquet")


def _put(root, path, text):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w", encoding="utf-8") as f:
        f.write(text)


def test_purged_tables_hold_nothing_of_expired_calls(spark, sf0001, tmp_path):
    state, names = str(tmp_path / "state"), ("transcript_docs", "audio_listing", "stored_scripts", "scrubbed_calls", "model_answers")
    purged = jobs.purge_expired_calls(spark, sf0001, state)
    sums = purged.agg(*(F.sum(c).alias(c) for c in purged.columns[1:])).first()
    before, after = Tables(spark, sf0001), Tables(spark, state)
    lost = {name: getattr(before, name).count() - getattr(after, name).count() for name in names}
    assert sums.n_transcripts == lost["transcript_docs"] > 0 and sums.n_stored == lost["stored_scripts"] > 0
    assert sums.n_scrubbed == lost["scrubbed_calls"] and sums.n_answers == lost["model_answers"] and sums.n_audio >= lost["audio_listing"] > 0
    assert spark.read.parquet(f"{state}/log").count() == purged.count()
    for name in ("tenants", "report_history"):
        getattr(before, name).write.parquet(f"{state}/{name}.parquet")
    assert jobs.purge_expired_calls(spark, state, str(tmp_path / "again")).count() == 0


def test_compaction_keeps_every_row_and_later_columns(spark, tmp_path):
    table = PartitionedStore(spark, str(tmp_path / "calls"))
    rows = lambda *ids, **more: spark.createDataFrame([(i,) for i in ids], "id int").withColumns({k: F.lit(v) for k, v in more.items()})
    for i in range(3):
        table.append(rows(i, i), "202408")
    table.append(rows(7), None)
    content = lambda: sorted(tuple(r) for r in table.read().select("id").collect())
    before = content()
    # A compaction that stopped before its record was in place is not read.
    rows(0, 1, 2).write.parquet(f"{table.path}/202408/compacted-stopped")
    assert content() == before
    report = {r.month: r for r in table.compact().collect()}
    assert content() == before and report["202408"].files_before >= 3 and report["202408"].files_after == 1
    kept = {m: table.parts(m) for m in table.months()}
    table.compact()
    assert {m: table.parts(m) for m in table.months()} == kept
    table.append(rows(9, colour="red"), "202409")
    table.append(rows(10, colour="blue"), "202408")
    table.compact()
    assert table.parts("none") == kept["none"]
    assert {r.id: r.colour for r in table.read().collect()} == {0: None, 1: None, 2: None, 7: None, 9: "red", 10: "blue"}
    assert content() == sorted([*before, (9,), (10,)])
