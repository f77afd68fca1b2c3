"""The pattern recogniser and redaction, checked against a plain Python scan."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callqa.functions import pii
from callqa.operators.pii import find_offsets

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
URL = r"https?://\S+"
IP = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
NUM = r"[0-9]+"
PY_PATTERN = re.compile(f"({EMAIL})|({URL})|({IP})|({NUM})")
TYPES = ["EMAIL_ADDRESS", "URL", "IP_ADDRESS", "NUMBER"]


def py_redact(text):
    if text is None:
        return None, 0
    n = 0

    def sub(m):
        nonlocal n
        n += 1
        return "<" + TYPES[m.lastindex - 1] + ">"

    return PY_PATTERN.sub(sub, text), n


def py_loop(text):
    if text is None:
        return None, 0
    rounds = 0
    while True:
        m = PY_PATTERN.search(text)
        if not m:
            return text, rounds
        text = text[: m.start()] + "<" + TYPES[m.lastindex - 1] + ">" + text[m.end():]
        rounds += 1


# Contact details below are made up for the test.
TEXTS = [
    "mail me at jo.doe+1@mail.example.com now",
    "see https://x.example.org/a?b=1 and http://y.example/z",
    "server 10.0.0.255 or 1234.5.6.7",
    "42",
    "order 12345, ref A7B9",
    "a@b.com_x@c.org",
    "user9@ex.co12 ",
    "https://u:p@host.example/p@q",
    "",
    None,
    "café 3 naïve",
    "1.2.3.4.5",
    "x" * 50 + "@" + "y" * 5,
]


@pytest.fixture(scope="module")
def redacted(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    rows = df.select(
        "i",
        pii.redact(F.col("t")).alias("r"),
        pii.finding_count(F.col("t")).alias("n"),
        pii.redact_until_clean(F.col("t")).alias("loop"),
    ).collect()
    return {r.i: r for r in rows}


@pytest.mark.parametrize("i", range(len(TEXTS)))
def test_single_pass_matches_python(redacted, i):
    expected, n = py_redact(TEXTS[i])
    assert redacted[i].r == expected
    assert redacted[i].n == n


@pytest.mark.parametrize("i", range(len(TEXTS)))
def test_loop_matches_python_loop(redacted, i):
    text, rounds = py_loop(TEXTS[i])
    assert redacted[i].loop.t == text
    assert redacted[i].loop.n == rounds


def test_offsets_equal_python_scan(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    got = [(r.i, r.finding_no, r.entity_type, r.start, r.end) for r in find_offsets(df, ["i"], "t").orderBy("i", "finding_no").collect()]
    assert got == [
        (i, n, TYPES[m.lastindex - 1], m.start(), m.end()) for i, t in enumerate(TEXTS) if t for n, m in enumerate(PY_PATTERN.finditer(t))
    ]


def test_many_findings_take_linear_time(spark):
    text = "call 12 now, " * 100_000
    df = spark.createDataFrame([(1, text)], "i int, t string")
    row = df.select(pii.redact_until_clean(F.col("t")).alias("x")).first().x
    assert row.n == 100_000 and row.t == "call <NUMBER> now, " * 100_000
    assert find_offsets(df, ["i"], "t").agg(F.max("end")).first()[0] == len(text) - len(" now, ")


def test_redaction_is_idempotent(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    once = df.select(pii.redact(F.col("t")).alias("t"))
    twice = once.select(pii.redact(F.col("t")).alias("t"))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


ALPHABET = st.sampled_from(list("ab1.@:/ hpst") + ["http://", "https://", "@x.io", "9.9.9.9"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=8))
def test_random_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.r for r in df.select(pii.redact(F.col("t")).alias("r")).collect()]
    assert got == [py_redact(t)[0] for t in texts]
