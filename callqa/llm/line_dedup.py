"""Removing lines that several documents share, in a way that deletions can reverse.

An index records which documents hold which lines.  From it follow, for every
shared line, the exact number of documents and the smallest of them, and a
cuckoo filter for each shard of the shared lines.  The filters are small, so
most lines of a new document are passed without a look at the exact tables.
Deleting documents takes them out of the tables, and lines that no longer are
shared out of the filters; those lines then stay where they are still held.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callqa.llm.batches import joined_by_id, spare_name, text_slices, with_columns, with_fields
from callqa.llm.cuckoo import CuckooFilter
from callqa.llm.staging import staged

SHARDS = 64
BLANKS = b" \t\n\v\f\r"
FILTERS_SENT_BYTES = 64 << 20


def line_keys(text: bytes, min_length: int) -> list[bytes | None]:
    """A 128-bit hash of each line without outer blanks and with A-Z in lower case; none for lines that are too short."""
    return [
        xxhash.xxh3_128_digest(line) if len(line) >= min_length and len(line.decode()) >= min_length else None
        for line in (line.strip(BLANKS).lower() for line in text.split(b"\n"))
    ]


def _halves(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of 16-byte keys, the 64 bits that filters work on, and the shard that the ninth byte gives."""
    words = np.frombuffer(b"".join(keys), "<u8")
    return words[::2], words[1::2] % np.uint64(SHARDS)


@dataclass
class LineIndex:
    """``log`` has a row for each line of a document that came (1) or went (-1); ``shared`` and ``filters`` follow from it."""

    log: DataFrame
    shared: DataFrame
    filters: DataFrame


def _document_lines(df: DataFrame, id: str, text: str, min_length: int, filters: dict[int, list[np.ndarray]] | None = None) -> DataFrame:
    """``(id, key)`` for the distinct lines of each row; with ``filters``, only for lines that these hold."""
    sent = None if filters is None else df.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            found = [list({k for k in line_keys(t, min_length) if k is not None}) for t in texts]
            ids = np.repeat(part.column("id").to_numpy(zero_copy_only=False), [len(x) for x in found])
            keys = np.array([k for x in found for k in x], object)
            if sent is not None and len(keys):
                short, shard = _halves(keys)
                held = np.zeros(len(keys), bool)
                for k, tables in sent.value.items():
                    own = np.flatnonzero(shard == k)
                    held[own] = CuckooFilter(tables).holds(short[own])
                ids, keys = ids[held], keys[held]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["id", "key"])

    rows = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    return rows.mapInArrow(run, "id long, key binary")


def _count_shared(log: DataFrame) -> DataFrame:
    """Lines that at least two documents hold, with the number of documents and the smallest."""
    held = log.groupBy("key", "id").agg(F.sum("change").alias("times")).where("times > 0")
    return held.groupBy("key").agg(F.count("*").alias("documents"), F.min("id").alias("first_id")).where("documents > 1")


def _update_filters(filters: DataFrame | None, added: DataFrame, removed: DataFrame | None) -> DataFrame:
    """Filters of all shards after keys became shared or ceased to be."""
    changes = added.select("key", F.lit(1).alias("change"))
    if removed is not None:
        changes = changes.union(removed.select("key", F.lit(-1)))
    changes = changes.withColumn("shard", F.conv(F.hex(F.substring("key", 9, 1)), 16, 10).cast("int") % SHARDS)
    schema = "shard int, part int, slots binary"

    def rewrite(old: Iterable[bytes], keys: pd.DataFrame, shard: int) -> pd.DataFrame:
        held = CuckooFilter([np.frombuffer(x, np.uint16).reshape(-1, 4).copy() for x in old])
        for change, act in ((-1, held.remove), (1, held.insert)):
            some = keys["key"][keys["change"] == change].to_numpy()
            if len(some):
                act(_halves(some)[0])
        return pd.DataFrame({"shard": shard, "part": range(len(held.tables)), "slots": [t.tobytes() for t in held.tables]})

    if filters is None:
        return changes.groupBy("shard").applyInPandas(lambda key, rows: rewrite([], rows, key[0]), schema)
    both = filters.groupBy("shard").cogroup(changes.groupBy("shard"))
    return both.applyInPandas(lambda key, old, rows: rewrite(old.sort_values("part")["slots"], rows, key[0]), schema)


def _changed(index: LineIndex | None, change: DataFrame) -> LineIndex:
    change = staged(change)
    if index is None:
        shared = staged(_count_shared(change))
        return LineIndex(change, shared, staged(_update_filters(None, shared, None)))
    log = index.log.union(change)
    touched = change.select("key").distinct()
    now = staged(_count_shared(log.join(touched, "key", "left_semi")))
    before = index.shared.join(touched, "key", "left_semi")
    filters = _update_filters(index.filters, now.join(before, "key", "left_anti"), before.join(now, "key", "left_anti"))
    return LineIndex(log, staged(index.shared.join(touched, "key", "left_anti").union(now)), staged(filters))


def insert_documents(index: LineIndex | None, df: DataFrame, id: str = "doc_id", text: str = "text", min_length: int = 10) -> LineIndex:
    """The index after documents came; ``None`` stands for an empty one.

    Lines shorter than ``min_length`` characters are never shared.  Rows of one
    id are one document; rows without an id or text bring nothing.
    """
    return _changed(index, _document_lines(df, id, text, min_length).withColumn("change", F.lit(1)))


def delete_documents(index: LineIndex, ids: DataFrame, id: str = "doc_id") -> LineIndex:
    """The index after the documents named in ``ids`` went; unknown ids change nothing."""
    gone = ids.select(F.col(id).cast("long").alias("id")).distinct()
    lines = index.log.join(gone, "id", "left_semi").groupBy("id", "key").agg(F.sum("change").alias("times")).where("times > 0")
    return _changed(index, lines.select("id", "key", (-F.col("times")).cast("int").alias("change")))


def drop_shared_lines(index: LineIndex, df: DataFrame, id: str = "doc_id", text: str = "text", min_length: int = 10) -> DataFrame:
    """Take shared lines out of every document but the smallest that holds them.

    Other lines and their order stay.  Adds ``n_lines`` (before) and
    ``n_dropped``, replacing columns of those names.  A null text stays null
    and counts as one empty line; rows without an id stay as they are.
    """
    # Filters are sent to the tasks while they are small; beyond that, all lines go to the exact table.
    size = index.filters.agg(F.sum(F.length("slots"))).first()[0] or 0
    filters: dict[int, list[np.ndarray]] | None = None
    if size <= FILTERS_SENT_BYTES:
        filters = {}
        for row in index.filters.collect():
            filters.setdefault(row["shard"], []).append(np.frombuffer(row["slots"], np.uint16).reshape(-1, 4))
    lines = _document_lines(df, id, text, min_length, filters)
    extra = spare_name(df, "dropped")
    dropped = lines.join(index.shared, "key").where("id <> first_id").groupBy("id").agg(F.collect_set("key").alias(extra))
    marked = joined_by_id(df, dropped.withColumnRenamed("id", id), id)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text):
            gone = part.column(extra).to_pylist()
            counts, kept = [t.count(b"\n") + 1 for t in texts], []
            for at, keys in enumerate(gone):
                if keys:
                    keys = set(keys)
                    lines = [x for x, k in zip(texts[at].split(b"\n"), line_keys(texts[at], min_length), strict=True) if k not in keys]
                    texts[at] = b"\n".join(lines)
                    kept.append(len(lines))
                else:
                    kept.append(counts[at])
            null = part.column(text).is_null().to_numpy(zero_copy_only=False)
            changed = pa.array([t.decode() for t in texts], pa.string(), mask=null)
            part = part.set_column(part.schema.get_field_index(text), text, changed).drop_columns([extra])
            yield with_columns(part, n_lines=np.array(counts, np.int64), n_dropped=np.array(counts, np.int64) - np.array(kept, np.int64))

    return marked.mapInArrow(run, with_fields(df, n_lines=T.LongType(), n_dropped=T.LongType()))
