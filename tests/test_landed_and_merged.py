"""Files read from storage one by one, and tables that later runs continue; all contents are made up for the test."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from callqa.plans import jobs
from callqa.sources.merged_table import MergedTable

BATCH = "0a1b2c3d-0000-4000-8000-000000000001"
KEY = "Acme_" + BATCH.replace("-", "")


def _put(root, path, data):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "wb") as f:
        f.write(data)


def test_every_landed_file_is_accounted_for(spark, tmp_path):
    tables, storage, state = (str(tmp_path / p) for p in ("tables", "storage", "state"))
    spark.createDataFrame([("1", "Acme", True)], "account_id string, accountname string, is_enabled boolean").write.parquet(f"{tables}/tenants.parquet")
    spark.createDataFrame([(f"{KEY}_old",)], "script_guid string").write.parquet(f"{tables}/stored_scripts.parquet")
    good = json.dumps({"combinedRecognizedPhrases": [{"channel": c, "display": "hi"} for c in (0, 1)]}).encode()
    folder = f"acme/{BATCH}"
    there = {
        f"{folder}/a.wav.json": "stored", f"{folder}/a.x.json": "superseded", f"{folder}/old.json": "known", f"{folder}/.hidden 1%20é.json": "stored",
        f"{folder}/_partial.json": "stored", f"{folder}/odd.json": "stored", "nowhere/b.json": "no_key", f"{folder}/deep/er/c.jsonl": "stored",
    }
    for path in there:
        _put(storage, path, {"_partial.json": b"", "odd.json": b"\xff\xfe"}.get(path.rsplit("/", 1)[1], good))
    _put(storage, f"{folder}/report.txt", b"x")
    run = lambda ts: {r.path: r.outcome for r in jobs.ingest_landed_files(spark, tables, storage, state, ts).collect()}
    assert run("2024-10-15 00:00:00") == there
    # The same run again, as after a stop, and then a later one.
    assert run("2024-10-15 00:00:00") == there
    assert run("2024-10-16 00:00:00") == {p: "known" if o == "stored" or o == "superseded" else o for p, o in there.items()}
    calls = {r.script_guid.removeprefix(KEY + "_"): r.details for r in spark.read.parquet(f"{state}/scripts").collect()}
    wrong = "Json is not in expected format"
    assert calls == {"a": None, "": None, "_partial": wrong, "odd": wrong, "c": None}
    log = spark.read.parquet(f"{state}/log").groupBy("run_id", "status").count()
    assert sorted((r["status"], r["count"]) for r in log.collect()) == [("Failed", 3), ("Failed", 3), ("Succeeded", 5), ("Succeeded", 5)]


def test_merged_table_reads_few_parts_after_many_additions(spark, tmp_path):
    merge = lambda rows: rows.groupBy("key").agg(F.max("value").alias("value"))
    table = MergedTable(spark, str(tmp_path / "table"), merge, most_additions=3)
    assert table.read() is None
    for turn in range(10):
        table.add(spark.createDataFrame([(turn % 4, turn), (99, -turn)], "key int, value int"))
        assert len(table._current()) <= 4
        os.makedirs(tmp_path / "table" / f"{turn + 2:08d}-added", exist_ok=True)  # as a stopped run leaves it
    assert {r["key"]: r["value"] for r in table.read().collect()} == {0: 8, 1: 9, 2: 6, 3: 7, 99: 0}


def test_raw_answers_continue_from_the_last_run(spark, sf001, tmp_path):
    whole = sorted(map(str, jobs.store_raw_answers(spark, sf001).collect()))
    state, half = str(tmp_path / "state"), str(tmp_path / "half")
    for part in (0, 1, 0):
        folder = f"{half}{part}"
        if not os.path.exists(folder):
            spark.read.parquet(f"{sf001}/tenants.parquet").write.parquet(f"{folder}/tenants.parquet")
            answers = spark.read.parquet(f"{sf001}/model_answers.parquet")
            answers.where(F.pmod(F.xxhash64("prompts_result"), F.lit(2)) == part).write.parquet(f"{folder}/model_answers.parquet")
        found = jobs.store_raw_answers(spark, folder, state)
    assert sorted(map(str, found.collect())) == whole
