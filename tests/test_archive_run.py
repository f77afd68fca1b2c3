"""Archiving files of stored calls: nothing is lost, and only what moved is flagged."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

PLAN = "kind string, path string, destination string"


def _put(root, path, data):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "wb") as out:
        out.write(data)


def _all(root):
    return {os.path.relpath(os.path.join(d, n), root): open(os.path.join(d, n), "rb").read() for d, _, names in os.walk(root) for n in names}


def _md5(data):
    return hashlib.md5(data, usedforsecurity=False).hexdigest()


@pytest.mark.parametrize("text,ok", [('{"a": 1}', True), ('{"a": 1} rest', False), ('{"a": 1}{"b": 2}', False), ('{"a": 1', False), ("[1]", False), ("", False), ('{"a": "}"} \n', True)])
def test_only_one_whole_object_is_a_transcript(spark, text, ok):
    from pyspark.sql import functions as F

    from callqa.operators.transcripts import is_json_object

    assert bool(spark.range(1).select(is_json_object(F.lit(text)).alias("x")).first().x) is ok
