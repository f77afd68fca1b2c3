"""SimHash fingerprints of texts, and groups of texts whose fingerprints differ in few bits.

Distinct fingerprints are dealt into tiles by how many bits are set in each of
their four quarters.  Two fingerprints that differ in few bits have nearly the
same counts, so only tiles whose counts differ by no more than the radius are
compared; within them every pair is, by exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callqa.llm.batches import offsets, text_slices, with_columns
from callqa.llm.components import connected_components, spanning_links
from callqa.llm.staging import staged

SEED = 42
QUARTERS = 4
TILE_ROWS = 2048
COMPARED_AT_ONCE = 1024


def simhash(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """64-bit fingerprints: a bit is set if it is in the hashes of over half the shingles, repeats included."""
    hashes, counts = [], []
    for text in texts:
        words = text.lower().split()  # of bytes: only A-Z and ASCII white space
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends.tolist()]
        stops = (ends[shingle_words - 1 :] - 1).tolist() or [len(joined)] * bool(words)
        counts.append(len(stops))
        hashes += [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=False)]
    counts = np.array(counts, np.int64)
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, offsets(counts[full])[:-1], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > counts[full, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def add_fingerprints(df: DataFrame, shingle_words: int = 3, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text as a signed 64-bit number; a text without words has zero."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text):
            kept = part.drop_columns([text])
            yield with_columns(kept, **{into: simhash(texts, shingle_words).view(np.int64)})

    fields = [f for f in df.schema.fields if f.name not in (text, into)]
    return df.mapInArrow(run, T.StructType([*fields, T.StructField(into, T.LongType())]))


def _tile_links(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links between each tile's own fingerprints, which come first, and all that visit it."""
    tile, own_prints, own_ids = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        cells, blocks, visits, prints, ids = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(5))
        prints = prints.view(np.uint64)
        cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(blocks) != 0) | (np.diff(visits) != 0)) + 1
        bounds = [0, *cuts.tolist(), len(cells)]
        found = []
        for start, stop in zip(bounds, bounds[1:], strict=False):
            if stop > start and (cells[start], blocks[start]) != tile:
                tile, own_prints, own_ids = (cells[start], blocks[start]), prints[:0], ids[:0]
            for at in range(start, stop, COMPARED_AT_ONCE):
                some, their = prints[at : min(stop, at + COMPARED_AT_ONCE)], ids[at : min(stop, at + COMPARED_AT_ONCE)]
                if not visits[start]:
                    own_prints, own_ids = np.concatenate([own_prints, some]), np.concatenate([own_ids, their])
                own, other = np.nonzero(np.bitwise_count(own_prints[:, None] ^ some) <= radius)
                if len(own):
                    names, index = np.unique(np.concatenate([own_ids, their]), return_inverse=True)
                    nodes, roots = spanning_links(index[own], index[len(own_ids) + other], len(names))
                    found.append((names[nodes], names[roots]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b"])


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``(fingerprint, id)`` within ``radius`` bits of each other.

    Not every close pair becomes a row: each comparison of two tiles returns
    only the links that hold its groups together.
    """
    counts = [F.expr(f"bit_count(shiftrightunsigned(fingerprint, {16 * k}) & 65535)") for k in range(QUARTERS)]
    cell = lambda parts: sum((p * 17**k for k, p in enumerate(parts)), F.lit(0)).cast("int")
    points = distinct.select("fingerprint", "id", F.array(*counts).alias("ones")).withColumn("cell", cell([F.col("ones")[k] for k in range(QUARTERS)]))
    # At most 17 ** 4 cells, whatever the input: small enough to send to every task.
    cells = F.broadcast(points.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks")))
    placed = points.join(cells, "cell").withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"))
    own = placed.select("cell", "block", F.lit(False).alias("visits"), "fingerprint", "id")

    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius and s > (0,) * QUARTERS]
    near = F.array(*(
        F.when(
            F.expr(" and ".join(f"ones[{k}] + {d} between 0 and 16" for k, d in enumerate(s) if d)),
            F.col("cell") + sum(d * 17**k for k, d in enumerate(s)),
        )
        for s in steps
    ))
    away = placed.select(F.explode(F.array_compact(near)).alias("cell"), "fingerprint", "id").join(cells, "cell")
    away = away.select("cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("visits"), "fingerprint", "id")
    beside = placed.where("block > 0").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("block"), F.lit(True).alias("visits"), "fingerprint", "id"
    )
    tiles = own.union(away).union(beside).repartition("cell", "block").sortWithinPartitions("cell", "block", "visits")
    return tiles.mapInArrow(lambda batches: _tile_links(batches, radius), "a long, b long")


def near_duplicates(df: DataFrame, shingle_words: int = 3, radius: int = 2, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of each document: ``(id, fingerprint, component_id)``.

    Documents belong together if a chain of fingerprints joins them in which
    neighbours differ in ``radius`` bits or fewer; the group is named by its
    smallest id.  A null text counts as an empty one and has fingerprint zero.
    Repeated rows stay; rows without an id are left out.
    """
    prints = staged(add_fingerprints(df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null"), shingle_words))
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    linked = connected_components(link_fingerprints(distinct, radius), "a", "b")
    groups = distinct.join(linked, distinct["id"] == linked["node"], "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")
