"""Transcript files arriving as a stream; folders, texts and keys are made up for the test."""

from __future__ import annotations

import json
import os

import pytest

from callqa.streaming.transcripts import ingest_stream, note_new_files, stored_calls

BATCH = "0a1b2c3d-0000-4000-8000-000000000001"
KEY = "Acme_" + BATCH.replace("-", "")


def _land(root, name, text, time):
    path = os.path.join(root, "acme", BATCH, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(json.dumps({"combinedRecognizedPhrases": [{"channel": c, "display": text} for c in (0, 1)]}))
    os.utime(path, (time, time))


@pytest.fixture
def arrive(spark, tmp_path):
    """Ingest what has landed since the last call; the stream is started anew each time."""
    tenants = spark.createDataFrame([("1", "Acme", True)], "account_id string, accountname string, is_enabled boolean")
    stored = spark.createDataFrame([(f"{KEY}_old",), (None,)], "script_guid string")

    def run():
        paths = [str(tmp_path / p) for p in ("calls", "log", "checkpoint")]
        query = ingest_stream(spark, str(tmp_path / "landing"), tenants, stored, *paths)
        query.awaitTermination()
        calls = {r["script_guid"].removeprefix(KEY + "_"): r["agent_text"] for r in stored_calls(spark, paths[0]).collect()}
        return calls, spark.read.parquet(paths[1]).count(), query

    return run


def test_earliest_file_of_a_call_is_stored_once(arrive, tmp_path):
    root = str(tmp_path / "landing")
    _land(root, "a.wav.json", "later", 2_000_000)
    _land(root, "a.x.json", "earliest", 1_000_000)
    _land(root, "b.2.json", "second path", 3_000_000)
    _land(root, "b.1.json", "first path", 3_000_000)
    _land(root, "old.json", "stored before", 1_000_000)
    os.makedirs(f"{root}/nowhere")
    with open(f"{root}/nowhere/c.json", "w") as f:
        f.write("{}")
    expected = {"a": "earliest", "b": "first path"}
    assert arrive()[:2] == (expected, 6)
    _land(root, "a.0.json", "older than all", 500_000)
    _land(root, "d.json", "new", 600_000)
    calls, logged, query = arrive()
    assert (calls, logged) == (expected | {"d": "new"}, 8)
    assert arrive()[:2] == (calls, logged)


def test_later_arrivals_read_no_stored_calls(arrive, tmp_path):
    root = str(tmp_path / "landing")
    _land(root, "a.json", "one", 1_000_000)
    arrive()
    _land(root, "b.json", "two", 2_000_000)
    progress = arrive()[2].lastProgress
    assert sum(s["numInputRows"] for s in progress["sources"]) == 1
    assert progress["stateOperators"][0]["numRowsUpdated"] == 1


def test_new_files_are_noted_oldest_first_and_read_from_the_notes(spark, arrive, tmp_path):
    root, noted = str(tmp_path / "landing"), str(tmp_path / "noted")
    for i in (3, 1, 4, 0, 2):
        _land(root, f"{i}.json", f"text {i}", 1_000_000 + i)
    for name in ("_partial.json", ".hidden.json", "empty.json", "report.txt"):
        with open(os.path.join(root, "acme", BATCH, name), "w") as f:
            f.write("" if name == "empty.json" else "{}")
    note_new_files(spark, root, noted, files_at_once=2)
    written = sorted((p for p in os.scandir(noted) if p.name.endswith(".parquet")), key=lambda p: p.stat().st_mtime_ns)
    listed = [[r.path[-6] for r in spark.read.parquet(p.path).collect()] for p in written]
    assert sum(listed, []) == list("01234") and len(listed) == 3
    note_new_files(spark, root, noted, files_at_once=2)
    assert spark.read.parquet(noted).count() == 5
    calls, logged, query = arrive()
    assert (len(calls), logged) == (5, 5)
    assert "checkpoint/landed" in query.lastProgress["sources"][0]["description"]
    _land(root, "empty.json", "filled since", 1_000_000)
    assert arrive()[0] == calls | {"empty": "filled since"}
