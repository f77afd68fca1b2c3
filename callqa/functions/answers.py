"""Decoding evaluator answers.

An answer holds ``{tag: {"result": "<dictionary literal>"}}``.  The inner
dictionary uses Python-style quotes, which Spark's JSON reader accepts, so it
is decoded with ``from_json`` rather than evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object_size(c: Column) -> Column:
    """Number of keys of a JSON object; NULL when not an object."""
    return F.size(F.json_object_keys(c))


def prompt_id(json_text: Column, key: str) -> Column:
    """Integer prompt id under ``key``; '' or absent gives 0."""
    raw = F.get_json_object(json_text, f"$.{key}")
    return F.coalesce(F.nullif(raw, F.lit("")).try_cast("int"), F.lit(0))


def last_value_for(entries: Column, word: str) -> Column:
    """Value of the last entry whose key contains ``word`` in any case, trimmed; '' if none."""
    hits = F.filter(entries, lambda e: F.lower(e["key"]).contains(word))
    return F.coalesce(F.trim(F.try_element_at(hits, F.lit(-1))["value"]), F.lit(""))


def result_entries(result_text: Column) -> Column:
    """Entries of the encoded result dictionary in written order; empty when unreadable."""
    parsed = F.from_json(result_text, "map<string,string>", {"allowSingleQuotes": "true"})
    return F.coalesce(F.map_entries(parsed), F.array().cast("array<struct<key:string,value:string>>"))
