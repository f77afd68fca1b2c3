"""Reading the keys of a prompt file.

A prompt file holds ``"tag": "question", ...`` with optional braces.  Every
brace is removed and the text is wrapped in one pair, then read strictly as a
JSON object; keys are lower-cased and trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false"}


def prompt_map(text: Column) -> Column:
    """The prompt's ``tag -> question`` map, or NULL when unreadable."""
    wrapped = F.concat(F.lit("{"), F.translate(text, "{}", ""), F.lit("}"))
    return F.from_json(wrapped, "map<string,string>", STRICT_JSON)


def prompt_keys(text: Column) -> Column:
    """Sorted distinct lower-cased, trimmed keys; NULL when unreadable."""
    keys = F.transform(F.map_keys(prompt_map(text)), lambda k: F.lower(F.trim(k)))
    return F.array_sort(F.array_distinct(keys))
