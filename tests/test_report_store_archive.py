"""Report numbering and filtering, table upserts, archive moves and plan shape."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from callqa.operators import  report



def ts():
    return F.to_timestamp(F.lit("2024-10-15 00:00:00"))


def _row(guid, tag, call_flag, tag_flag, status="Yes"):
    return (guid, "Acme", tag, call_flag, tag_flag, "c", "s", "High", "q", "k", "agent", status, "")


BUSINESS = ", ".join(f"{c} string" if c != "is_unauth_eval_tag" else f"{c} boolean" for c in report.BUSINESS_COLUMNS)


def test_authentication_filter_and_history_merge(spark):
    history = spark.createDataFrame(
        [_row("c1", "a", "True", True), _row("c1", "a", "True", True), _row("c3", "z", "NA", None)], BUSINESS
    )
    fresh = spark.createDataFrame(
        [
            _row("c1", "b", "True", False),
            _row("c1", "c", "True", None),
            _row("c2", "a", "False", False),
            _row("c2", "b", "False", True),
            _row("c2", "c", "False", None),
            _row("c3", "a", "NA", True),
        ],
        BUSINESS,
    )
    out = report.number_report(report.merge_rows(history, fresh), ts()).orderBy("sl_no").collect()
    assert [(r.sl_no, r.script_guid, r.evaluationtag) for r in out] == [
        (1, "c1", "a"),
        (2, "c2", "a"),
        (3, "c3", "z"),
        (4, "c3", "a"),
    ]
    assert {r.executiondate for r in out} == {"2024-10-15 00:00:00"}


def test_republishing_without_new_rows_changes_nothing(spark):
    fresh = spark.createDataFrame([_row("c1", "a", "False", False), _row("c1", "b", "False", True)], BUSINESS)
    first = report.number_report(report.merge_rows(fresh.limit(0), fresh), ts())
    again = report.number_report(report.merge_rows(first.select(*report.BUSINESS_COLUMNS), fresh.limit(0), refilter_history=False), ts())
    def key(rows):
        return sorted(tuple(r[c] for c in report.BUSINESS_COLUMNS) for r in rows)

    assert key(first.collect()) == key(again.collect())


def test_report_plan_has_no_python_or_nested_loops(spark):
    import os as _os

    from callqa.plans import jobs

    root = _os.path.join(_os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = jobs.publish_audit_report(spark, root)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
