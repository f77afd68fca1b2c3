"""Queries without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import math
import re

import regex

from pyspark.sql import functions as F

from callqa.sources.tables import Tables
from callqa.plans import jobs
from tests.conftest import data_dir


def test_duration_quantiles_within_rank_tolerance(spark):
    root = data_dir("sf0.01")
    out = {r.account_name: r for r in jobs.call_duration_quantiles(spark, root).collect()}
    t = Tables(spark, root)
    seconds = F.from_json(F.regexp_replace("content", "^﻿", ""), "struct<durationInTicks:double>")["durationInTicks"] / 1e7
    durations = (
        t.transcript_docs.filter(F.element_at(F.split("path", "/"), -1).contains(".json"))
        .select("path", seconds.alias("d"))
        .dropDuplicates(["path"])
        .filter(F.col("d").isNotNull())
        .join(jobs.parsed_calls(t).select("path", "account_name"), "path")
    )
    groups = {}
    for r in durations.collect():
        groups.setdefault(r.account_name, []).append(r.d)
    assert set(groups) == set(out)
    for name, values in groups.items():
        values.sort()
        n = len(values)
        assert out[name].n_calls == n
        for q, got in ((0.5, out[name].p50), (0.9, out[name].p90), (0.99, out[name].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_distinct_emails_within_five_percent(spark):
    root = data_dir("sf0.1")
    out = {r.account_name: r for r in jobs.approx_distinct_pii_values(spark, root).collect()}
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}|https?://\S+|[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9]+")
    exact: dict = {}
    counts: dict = {}
    for r in jobs.parsed_calls(Tables(spark, root)).select("account_name", "customer_text").collect():
        for m in email.finditer(r.customer_text or ""):
            if "@" in m.group(0) and not m.group(0).startswith("http"):
                exact.setdefault(r.account_name, set()).add(m.group(0).lower())
                counts[r.account_name] = counts.get(r.account_name, 0) + 1
    assert set(exact) == set(out)
    for name, values in exact.items():
        assert out[name].n_findings == counts[name]
        assert abs(out[name].distinct_emails - len(values)) <= 0.05 * len(values)
