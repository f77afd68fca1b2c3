"""Transcript parsing: every error rule, keys and text extraction, on hand-written files."""

from __future__ import annotations

import json

import pytest

from callqa.operators import transcripts

BATCH = "0f8fad5b-d9cb-469f-a165-70867728950e"
HEX = BATCH.replace("-", "")


def doc(channels=None, **extra):
    body = dict(extra)
    if channels is not None:
        body["combinedRecognizedPhrases"] = [{"channel": c, "display": d} for c, d in channels]
    return json.dumps(body)


# Call text below is made up for the test.
CASES = [
    ("ok", doc([(0, "Hello there"), (1, "Thanks for calling")]), False, None),
    ("not_json", '{"combinedRecognizedPhrases": [', True, "Json is not in expected format"),
    ("array", "[1, 2]", True, "Json is not in expected format"),
    ("failure_doc", doc(details="audio could not be decoded"), True, "audio could not be decoded"),
    ("empty_obj", "{}", True, None),
    ("no_agent", doc([(0, "Hello")]), True, "Agent transcript not found"),
    ("empty_agent", doc([(0, "Hello"), (1, "")]), True, "Json is not in expected format"),
    ("null_agent", doc([(0, "Hello"), (1, None)]), True, "Json is not in expected format"),
    ("no_customer", doc([(1, "Hello")]), True, "Customer transcript not found"),
    ("both_missing", doc([(2, "x")]), True, "Agent transcript not found"),
    ("empty_customer", doc([(0, ""), (1, "Hi")]), True, "Json is not in expected format"),
    ("licence", doc([(0, "Sadly Windows, the license got expired. Help"), (1, "Sure")]), True,
     "windows, the license got expired."),
    ("bom", "﻿" + doc([(0, "Hello"), (1, "Hi")]), False, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    tenants = spark.createDataFrame(
        [("A1", "Acme_Co", True), ("A2", "Globex", False)], "account_id string, accountname string, is_enabled boolean"
    ).selectExpr("*", "timestamp'2024-01-01 00:00:00' as record_createddate")
    rows = [(f"acme_co/{BATCH}/{name}.wav.json", content) for name, content, _err, _details in CASES]
    rows += [
        (f"Unknown/{BATCH}/x1.wav.json", doc([(0, "a"), (1, "b")])),
        ("acme_co/short/x2.wav.json", doc([(0, "a"), (1, "b")])),
        (f"acme_co/{BATCH}/report.txt", "not a transcript"),
        (f"acme_co/{BATCH}/call 7.part.wav.json", doc([(0, "first"), (0, "second"), (1, "agent"), (2, "other")])),
        (f"acme_co/{BATCH}/auth.wav.json", doc([(0, "I am UNAUTHENTICATED now"), (1, "fine")])),
        (f"acme_co/{BATCH}/agentonly.wav.json", doc([(0, "hello"), (1, "you are unauthenticated")])),
    ]
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, "path string, content string")
    return {r.path.split("/")[-1]: r for r in transcripts.parse_transcripts(docs, tenants).collect()}


@pytest.mark.parametrize("name,content,is_error,details", CASES, ids=[c[0] for c in CASES])
def test_error_rules(parsed, name, content, is_error, details):
    row = parsed[f"{name}.wav.json"]
    assert row.is_error is is_error
    assert row.details == details


def test_keys_and_account(parsed):
    row = parsed["ok.wav.json"]
    assert row.account_name == "Acme_Co"
    assert row.batch_id == HEX
    assert row.script_guid == f"Acme_Co_{HEX}_ok"
    assert (row.customer_text, row.agent_text) == ("Hello there", "Thanks for calling")


def test_unknown_account_and_missing_batch(parsed):
    assert parsed["x1.wav.json"].details == "Account not found"
    assert parsed["x1.wav.json"].script_guid is None
    assert parsed["x2.wav.json"].details == "Batch id not found"


def test_side_files_skipped_and_repeats_removed(parsed):
    assert "report.txt" not in parsed
    assert len(parsed) == len(CASES) + 5


def test_first_entry_per_channel_and_stem(parsed):
    row = parsed["call 7.part.wav.json"]
    assert row.customer_text == "first"
    assert row.audio_id == "call 7"


def test_licence_clears_agent_text(parsed):
    assert parsed["licence.wav.json"].agent_text is None


def test_authentication_flag_reads_customer_only(parsed):
    assert parsed["auth.wav.json"].is_unauthenticated is True
    assert parsed["agentonly.wav.json"].is_unauthenticated is False
    assert parsed["no_customer.wav.json"].is_unauthenticated is None


def test_new_calls_skip_stored_keys_and_keep_smallest_path(spark):
    from pyspark.sql import functions as F

    parsed = spark.createDataFrame(
        [("b/p2", "k1", "x"), ("a/p1", "k1", "y"), ("c/p3", "k2", "z"), ("d/p4", None, "w")],
        "path string, script_guid string, customer_text string",
    )
    for c in ["account_name", "batch_id", "audio_id", "agent_text", "details"]:
        parsed = parsed.withColumn(c, F.lit(None).cast("string"))
    parsed = parsed.withColumn("is_unauthenticated", F.lit(None).cast("boolean")).withColumn("is_error", F.lit(False))
    stored = spark.createDataFrame([("k2",)], "script_guid string")
    out = transcripts.new_calls(parsed, stored, F.to_timestamp(F.lit("2024-10-15 00:00:00"))).collect()
    assert [(r.script_guid, r.customer_text, r.month) for r in out] == [("k1", "y", "202410")]
    again = transcripts.new_calls(parsed, stored.union(spark.createDataFrame([("k1",)], "script_guid string")),
                                  F.to_timestamp(F.lit("2024-10-15 00:00:00")))
    assert again.count() == 0
