"""Call keys: derive them from landed file paths and split them again.

A call is keyed ``<account>_<batch uuid without dashes>_<audio id>``.  The
account name may itself contain ``_``, so splitting anchors on the 32
hexadecimal digits of the batch id instead of splitting on ``_``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account, batch (32 hexadecimal digits) and audio id around the first hex run.
SCRIPT_ID_PATTERN = r"^(.*?)_([0-9a-fA-F]{32})_(.*)$"
# A segment longer than this many characters is taken as the batch folder.
BATCH_SEGMENT_MIN_LENGTH = 30


def segments(path: Column) -> Column:
    return F.split(path, "/")


def first_segment(path: Column) -> Column:
    return F.get(segments(path), 0)


def last_segment(path: Column) -> Column:
    return F.element_at(segments(path), -1)


def file_stem(path: Column) -> Column:
    """File name up to its first dot."""
    return F.substring_index(last_segment(path), ".", 1)


def batch_id_from_path(path: Column) -> Column:
    """First path segment longer than 30 characters, with its dashes removed."""
    long_segment = F.get(F.filter(segments(path), lambda s: F.length(s) > BATCH_SEGMENT_MIN_LENGTH), 0)
    return F.replace(long_segment, F.lit("-"), F.lit(""))


def script_guid(account: Column, batch_id: Column, audio_id: Column) -> Column:
    """``account_batch_audio``; NULL when any part is NULL."""
    return F.concat(account, F.lit("_"), batch_id, F.lit("_"), audio_id)


def script_part(guid: Column, part: int) -> Column:
    """Part 1 (account), 2 (batch) or 3 (audio id) of a key; NULL when the key has no hex batch."""
    return F.when(guid.rlike(SCRIPT_ID_PATTERN), F.regexp_extract(guid, SCRIPT_ID_PATTERN, part))


def dashed_uuid(hex32: Column) -> Column:
    """32 hexadecimal digits written in the 8-4-4-4-12 form."""
    return F.regexp_replace(hex32, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
