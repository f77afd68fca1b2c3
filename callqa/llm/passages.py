"""Removing long passages that occurred earlier in the corpus, however documents overlap.

Every suffix of a text, cut off after a passage's length, is a path in the
corpus' suffix tree; paths that end in the same node are the same passage.  The
tree is split by prefixes of variable length: a suffix belongs to the group of
the smallest run of words within its reach, which its neighbours mostly share,
so groups receive stretches of a text rather than single suffixes.  Groups are
sized for memory.  In each, the nodes reached more than once are the repeats,
and all but the earliest occurrence are marked; neighbouring marks make up the
whole repeated passage.  Nodes are told apart by 64-bit fingerprints of their paths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callqa.llm.batches import groups, joined_by_id, offsets, spare_name, text_slices, with_columns, with_fields

GROUP_SUFFIXES = 3_000_000
SLICE_ROWS = 60_000
SLICE_BYTES = 3 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xC2B2AE3D27D4EB4F)
_PACKED = pa.schema([("shard", pa.int32()), ("ids", pa.list_(pa.int64())), ("runs", pa.binary()), ("nodes", pa.binary()), ("marked", pa.binary())])


def _paths(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of each run of ``length`` words."""
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length if len(out) else 0):
        out = out * _BASE + words[k : k + len(out)]
    return out * _SPREAD ^ (out >> np.uint64(29))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def _stretches(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Rows ``(id, first word, word after the last)`` for passages that start at neighbouring words."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    new = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1)]) if len(ids) else np.zeros(0, int)
    last = np.r_[new[1:], len(ids)] - 1 if len(ids) else new
    return np.column_stack([ids[new], starts[new], starts[last] + length]).astype(np.int64)


def repeated_passages(df: DataFrame, length: int = 20, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Stretches of words that occurred earlier: ``(id, start, stop)`` in words, the end exclusive.

    Words are parted by ASCII white space.  A passage has at least ``length``
    words; earlier means in a document with a smaller id, or sooner in the same
    one.  Stretches of one document may overlap.  Texts that are null or too
    short have none, and neither have rows without an id.
    """
    rows = df.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    # Words have at least two characters with the space after them, on average many more.
    shards = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (5 * GROUP_SUFFIXES)) + 1

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack the suffixes of each slice by group; those that repeat within the slice are marked at once."""
        for turn, (part, texts) in enumerate(text_slices(batches, "text", limit=SLICE_BYTES, rows=SLICE_ROWS)):
            ids = part.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            words = [texts[k].split() for k in order]
            ids, sizes = ids[order], np.array([len(w) for w in words], np.int64)
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for some in words for w in some), np.uint64, int(sizes.sum()))
            row = np.repeat(np.arange(len(sizes)), sizes)
            start = np.arange(len(row)) - offsets(sizes)[row]
            nodes = _paths(hashes, length)
            prefix = _lowest(_paths(hashes, length // 2), length - length // 2 + 1)
            whole = np.flatnonzero(row[: len(nodes)] == row[len(row) - len(nodes) :])
            nodes, prefix, row, start = nodes[whole], prefix[whole], row[whole], start[whole]
            _, first, index = np.unique(nodes, return_index=True, return_inverse=True)
            earliest = first[index]
            repeats = (ids[row] != ids[row[earliest]]) | (start != start[earliest])
            marked = _stretches(ids[row[repeats]], start[repeats], length)
            once = np.sort(first)
            shard = (prefix[once] * _BASE >> np.uint64(20)) % np.uint64(shards)
            once = once[np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")]
            bounds = offsets(np.bincount(shard.astype(np.int64), minlength=shards))
            nodes, row, start = nodes[once], row[once], start[once]
            carrier, out = turn % shards, []
            for k in np.union1d(np.flatnonzero(np.diff(bounds)), carrier).tolist():
                a, b = bounds[k], bounds[k + 1]
                r, s = row[a:b], start[a:b]
                new = np.flatnonzero(np.r_[True, (r[1:] != r[:-1]) | (s[1:] != s[:-1] + 1)]) if a < b else np.zeros(0, int)
                # Only the ids of rows with suffixes in the group go along.
                own, r = np.unique(r[new], return_inverse=True)
                runs = np.concatenate([r, s[new], np.diff(np.r_[new, b - a])]).astype(np.uint32)
                out.append((k, ids[own], runs.tobytes(), nodes[a:b].tobytes(), marked.tobytes() if k == carrier else b""))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _PACKED.types, strict=True)], schema=_PACKED)

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in groups(batches, "shard"):
            yield _marked(parts, length)

    packed = rows.mapInArrow(deal, "shard int, ids array<long>, runs binary, nodes binary, marked binary")
    found = packed.repartition("shard").sortWithinPartitions("shard").mapInArrow(mark, "id long, start long, stop long")
    return found.withColumnRenamed("id", id)


def _marked(parts: list[dict], length: int) -> pa.RecordBatch:
    """All but the earliest occurrence of each node in one group, as stretches of words."""
    nodes, ids, starts = [], [], []
    for p in parts:
        row, start, size = np.frombuffer(p["runs"], np.uint32).reshape(3, -1).astype(np.int64)
        nodes.append(np.frombuffer(p["nodes"], np.uint64))
        ids.append(np.repeat(np.array(p["ids"], np.int64)[row], size))
        starts.append(np.repeat(start - offsets(size)[:-1], size) + np.arange(len(nodes[-1])))
    nodes, ids, starts = map(np.concatenate, (nodes, ids, starts))
    order = np.argsort(nodes, kind="stable")
    new = np.r_[True, nodes[order][1:] != nodes[order][:-1]] if len(nodes) else np.zeros(0, bool)
    shared = ~new | np.r_[~new[1:], False] if len(nodes) else new
    order, group = order[shared], (np.cumsum(new) - 1)[shared]
    inner = np.lexsort((starts[order], ids[order], group))
    order, group = order[inner], group[inner]
    first = np.searchsorted(group, group)
    later = (ids[order] != ids[order[first]]) | (starts[order] != starts[order[first]])
    found = _stretches(ids[order[later]], starts[order[later]], length)
    found = np.concatenate([found, *(np.frombuffer(p["marked"], np.int64).reshape(-1, 3) for p in parts)])
    return pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], ["id", "start", "stop"])


def remove_repeated_passages(df: DataFrame, length: int = 20, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take every word of a passage that occurred earlier out of the texts.

    The words that stay are parted by single spaces.  Adds ``n_words`` (before)
    and ``n_removed``, replacing columns of those names.  A null text stays null
    and has no words; rows without an id lose nothing, and rows with equal ids
    and texts stay equal.
    """
    extra = spare_name(df, "stretches")
    stretches = repeated_passages(df, length, id, text).groupBy(id).agg(F.collect_list(F.struct("start", "stop")).alias(extra))
    marked = joined_by_id(df, stretches, id)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text):
            column = part.column(extra)
            bounds = offsets(np.array(column.value_lengths().fill_null(0), np.int64))
            starts, stops = (x.to_numpy(zero_copy_only=False) for x in column.flatten().flatten())
            kept, before, removed = [], [], []
            for t, a, b in zip(texts, bounds, bounds[1:], strict=False):
                words = t.split()
                if a < b:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, starts[a:b], 1)
                    np.add.at(depth, stops[a:b], -1)
                    stay = [w for w, d in zip(words, np.cumsum(depth).tolist(), strict=False) if not d]
                else:
                    stay = words
                kept.append(b" ".join(stay).decode())
                before.append(len(words))
                removed.append(len(words) - len(stay))
            null = part.column(text).is_null().to_numpy(zero_copy_only=False)
            part = part.set_column(part.schema.get_field_index(text), text, pa.array(kept, pa.string(), mask=null)).drop_columns([extra])
            yield with_columns(part, n_words=np.array(before, np.int64), n_removed=np.array(removed, np.int64))

    return marked.mapInArrow(cut, with_fields(df, n_words=T.LongType(), n_removed=T.LongType()))
