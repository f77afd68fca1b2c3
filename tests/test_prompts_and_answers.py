"""Prompt-file validation and answer decoding on hand-written inputs."""

from __future__ import annotations

import pytest

from callqa.operators import results

TENANTS = [("A1", "Acme", True), ("A2", "Globex", True)]


@pytest.fixture(scope="module")
def dims(spark):
    tenants = spark.createDataFrame(TENANTS, "account_id string, accountname string, is_enabled boolean")
    tags = spark.createDataFrame(
        [(1, "greeting"), (2, "closing"), (3, "refund"), (4, "greeting")], "evaluationtag_id int, evaluationtag_name string"
    )
    checklist = spark.createDataFrame(
        [
            ("s1", 2, 10, "A1", " Greeting ", "Agent"),
            ("s1", 3, 11, "A1", "closing", "agent"),
            ("s1", 4, 12, "A1", "refund", "customer"),
            ("s1", 5, None, "A2", "greeting", "agent"),
        ],
        "sheet_file string, sheet_row int, audit_scenario_id bigint, account_id string, evaluation_tag string, "
        "verificationtype string",
    )
    store = spark.createDataFrame(
        [
            (5, "A1", "agent", '"closing": "Did the agent close?"', True),
            (6, "A1", "customer", '"refund": "Refund asked?"', False),
            (7, "A1", "customer", '{"refund": "Refund?"}', True),
        ],
        "prompts_id int, account_id string, verification_group string, prompts string, isenable boolean",
    )
    return tenants, tags, checklist, store


def p(account, kind, name):
    return f"prompts_source/{account}/{kind}_prompts_source/{name}.txt"


ANSWER_SCHEMA = "script_guid string, account_name string, prompts_id_json string, prompts_result string, received_at timestamp"


def answers(spark, rows):
    import datetime as dt

    return spark.createDataFrame(
        [(g, a, i, r, dt.datetime(2024, 10, d)) for g, a, i, r, d in rows], ANSWER_SCHEMA
    )


def test_decoding_rules(spark):
    # Evaluator answers below are made up for the test.
    rows = [
        ("c1", "Acme", '{"agent_prompts_id": 5, "customer_prompts_id": ""}',
         '{"Closing ": {"result": "{\'Status\': \' Yes \', \'Summary\': \\"didn\'t wait\\", \'status_note\': \'late\'}"}}', 1),
        ("c2", "Acme", "{}", '{"closing": {"result": "{}"}}', 1),
        ("c3", "Acme", '{"agent_prompts_id": 5}', '{"closing": {"result": "not a dict"}}', 1),
        ("c1", "Acme", '{"agent_prompts_id": 5, "customer_prompts_id": ""}',
         '{"Closing ": {"result": "{\'Status\': \' Yes \', \'Summary\': \\"didn\'t wait\\", \'status_note\': \'late\'}"}}', 1),
    ]
    out = {r.script_guid: r for r in results.parse_model_answers(answers(spark, rows)).collect()}
    assert len(out) == 3
    c1 = out["c1"]
    assert (c1.tag, c1.status, c1.summary, c1.agent_prompts_id, c1.customer_prompts_id) == (
        "closing", "late", "didn't wait", 5, 0)
    assert out["c2"].payload_ok is False and out["c2"].tag is None
    assert (out["c3"].status, out["c3"].summary) == ("", "")


def test_store_matches_tag_scenario_prompt_and_latest_answer(spark, dims):
    tenants, tags, checklist, store = dims
    rows = [
        ("c1", "acme", '{"agent_prompts_id": 5, "customer_prompts_id": 7}',
         '{"closing": {"result": "{\'Status\': \'No\'}"}, "refund": {"result": "{\'Status\': \'Yes\'}"},'
         ' "greeting": {"result": "{\'Status\': \'Yes\'}"}, "nope": {"result": "{}"}}', 1),
        ("c1", "ACME", '{"agent_prompts_id": 5, "customer_prompts_id": 7}',
         '{"closing": {"result": "{\'Status\': \'Yes\'}"}, "refund": {"result": "{\'Status\': \'Yes\'}"}}', 2),
        ("c9", "Unknown", '{"agent_prompts_id": 5}', '{"closing": {"result": "{}"}}', 1),
    ]
    a = answers(spark, rows)
    stored = {(r.script_guid, r.evaluation_tag, r.prompts_id): r for r in
              results.store_model_answers(a, tenants, tags, checklist, store).collect()}
    assert set(stored) == {("c1", "closing", 5), ("c1", "refund", 7)}
    assert stored[("c1", "closing", 5)].result_status == "Yes"
    assert stored[("c1", "closing", 5)].audit_scenario_id == 11
    assert stored[("c1", "refund", 7)].verification_type == "customer"
    reasons = {(r.script_guid, r.tag): r.reason for r in
               results.unmatched_verdicts(a, tenants, tags, checklist, store).collect()}
    assert reasons == {("c9", "closing"): "unknown_account"}
