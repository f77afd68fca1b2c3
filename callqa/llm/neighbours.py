"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is built from a bounded sample and then holds every vector.  A search
walks it best bin first: a priority queue gives the most promising branch or
leaf next.  How many leaves a search visits is set by widening it on sampled
queries until enough of their true neighbours are reached; a search whose leaves
hold too few vectors goes on.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BRANCHES = 8
MEAN_LEAF_ROWS = 1024
LARGEST_TREE = 8192
TILE_ROWS = 4096
HELD_ROWS = 1_000_000


class VectorTree:
    """K-means centres in a tree; ``children`` is empty for a leaf, and ``leaf`` numbers the leaves."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, seed: int = 0):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaf: list[int] = []
        self.leaves = 0
        self._grow(sample, leaf_rows, np.random.default_rng(seed))
        self.centres = np.array(self.centres)

    def _grow(self, rows: np.ndarray, leaf_rows: int, random: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(rows.mean(axis=0))
        self.children.append([])
        self.leaf.append(-1)
        nearest = self._split(rows, random) if len(rows) > leaf_rows else np.zeros(len(rows), int)
        if len(parts := np.unique(nearest)) > 1:
            self.children[node] = [self._grow(rows[nearest == k], leaf_rows, random) for k in parts]
        else:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
        return node

    @staticmethod
    def _split(rows: np.ndarray, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
        centres = np.unique(rows[random.choice(len(rows), min(len(rows), 4 * BRANCHES), replace=False)], axis=0)
        centres = centres[random.permutation(len(centres))[:BRANCHES]]
        for _ in range(rounds):
            nearest = _nearest(rows, centres)
            centres = np.array([rows[nearest == k].mean(axis=0) for k in np.unique(nearest)])
        return _nearest(rows, centres)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector, by the nearest centre on every level."""
        out = np.zeros(len(vectors), np.int32)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
            elif len(rows):
                nearest = _nearest(vectors[rows], self.centres[self.children[node]])
                todo += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return out

    def visit(self, query: np.ndarray, leaves: int, sizes: np.ndarray | None = None, rows: int = 0) -> list[int]:
        """The first leaves that a best-bin-first walk reaches: at least ``leaves``, and until their ``sizes`` add up to ``rows``."""
        worth = -(self.centres @ query)
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or held < rows):
            node = heapq.heappop(queue)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (worth[child], child))
            else:
                found.append(self.leaf[node])
                held += sizes[self.leaf[node]] if sizes is not None else 0
        return found


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def leaves_needed(tree: VectorTree, sample: np.ndarray, neighbours: int, recall: float, queries: int = 300) -> int:
    """Leaf visits with which sampled queries reach ``recall`` of their true neighbours within the sample."""
    place, ranks = tree.place(sample), []
    for at in range(0, len(sample), max(1, len(sample) // queries)):
        scores = sample @ sample[at]
        scores[at] = -np.inf
        true = np.argsort(-scores, kind="stable")[: min(neighbours, len(sample) - 1)]
        rank = np.empty(tree.leaves, int)
        rank[tree.visit(sample[at], tree.leaves)] = np.arange(tree.leaves)
        ranks.append(rank[place[true]])
    ranks = np.concatenate(ranks) if ranks else np.zeros(0, int)
    visits = 1
    while len(ranks) and (ranks < visits).mean() < recall and visits < tree.leaves:
        visits += 1
    return visits


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten(), np.float64).reshape(len(column), -1)


def _best(own: np.ndarray, own_ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query id, id, score)`` of the nearest vectors of one tile to each query; equal scores go by id."""
    scores = queries @ own.T
    scores[query_ids[:, None] == own_ids] = -np.inf
    cut = max(0, len(own) - neighbours)
    # The matrix product may differ in the last digits between equal vectors: keep all near the limit and score them alike.
    limit = np.partition(scores, cut, axis=1)[:, cut]
    near = np.isfinite(scores) & (scores >= np.where(np.isfinite(limit), limit - 1e-9 * (1 + np.abs(limit)), limit)[:, None])
    query, other = np.nonzero(near)
    exact = np.empty(len(query))
    for at in range(0, len(query), 65_536):
        some = slice(at, at + 65_536)
        exact[some] = (own[other[some]] * queries[query[some]]).sum(axis=1)
    return _best_of_all([(query_ids[query], own_ids[other], exact)], neighbours)


def _best_of_all(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], neighbours: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of ``(query id, id, score)`` from several tiles, the nearest of each query."""
    queries, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids, -scores, queries))
    queries = queries[order]
    first = np.flatnonzero(np.r_[True, queries[1:] != queries[:-1]]) if len(queries) else order
    rank = np.arange(len(queries)) - np.repeat(first, np.diff(np.r_[first, len(queries)]))
    kept = rank < neighbours
    return queries[kept], ids[order][kept], scores[order][kept]


def nearest_neighbours(df: DataFrame, is_query: Column, neighbours: int = 20, recall: float = 0.97, id: str = "vec_id", vector: str = "embedding", max_sample: int = 20_000) -> DataFrame:
    """Nearest rows to each query row: ``(query_id, rank, id, score)``, the score being the inner product.

    Every row but the query itself is a candidate, and all are in the index;
    only the tree's shape and the number of visits come from a sample of about
    ``max_sample`` rows.  ``recall`` is the share of true neighbours that the
    visits reach on that sample.  A query has fewer than ``neighbours`` only if
    there are no more candidates.  Equal scores go by the smaller id.  Vectors
    that are null, zero, or hold null or non-finite parts take no part, nor do
    rows without an id.  Vectors of different lengths have no product, so each
    length is searched for itself.  Rows that repeat an id count as one.
    """
    values = F.col(vector)
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = df.where(F.col(id).isNotNull() & usable).select(F.col(id).cast("long").alias("id"), values.alias("vector"), is_query.alias("asks"))
    sizes = rows.groupBy(F.size("vector").alias("parts")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).collect()
    asked = [(r["parts"], r["rows"]) for r in sizes if r["queries"]] or [(0, 0)]
    found = [_search(rows.where(F.size("vector") == parts).dropDuplicates(["id"]), total, parts, neighbours, recall, max_sample) for parts, total in asked]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id)


def _search(rows: DataFrame, total: int, parts: int, neighbours: int, recall: float, max_sample: int) -> DataFrame:
    """Nearest neighbours among ``total`` rows ``(id, vector, asks)`` with vectors of ``parts`` parts."""
    kind = rows.schema["vector"].dataType.simpleString()
    share = max_sample / max(total, 1)
    drawn = rows.where(F.pmod(F.xxhash64("id", F.lit("tree sample")), F.lit(1 << 30)) / (1 << 30) < share)
    sample = np.array([r[1] for r in sorted(drawn.select("id", "vector").collect())] or [[0.0] * (parts or 1)])
    leaves = min(LARGEST_TREE, max(1, total // MEAN_LEAF_ROWS))
    tree = VectorTree(sample, max(1, len(sample) // leaves))
    visits = leaves_needed(tree, sample, neighbours, recall)
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if part.num_rows:
                leaf = shared.value.place(_matrix(part.column("vector")))
                yield pa.RecordBatch.from_arrays([pa.array(leaf), part.column("id"), part.column("vector")], ["leaf", "id", "vector"])

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for at in range(0, part.num_rows, 256):
                some = part.slice(at, 256)
                found = [shared.value.visit(q, visits, held, neighbours + 1) for q in _matrix(some.column("vector"))]
                row = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
                leaf = pa.array(np.concatenate(found), pa.int32())
                yield pa.RecordBatch.from_arrays([leaf, some.column("id").take(row), some.column("vector").take(row)], ["leaf", "id", "vector"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each tile's own vectors come first, then the queries that visit it; a query's finds are merged over the tiles of a task."""
        tile, own, own_ids = None, np.zeros((0, parts or 1)), np.zeros(0, np.int64)
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        held = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            leaf, block, visits, ids = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(4))
            vectors = _matrix(batch.column("vector"))
            cuts = np.flatnonzero((np.diff(leaf) != 0) | (np.diff(block) != 0) | (np.diff(visits.astype(np.int8)) != 0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(leaf)], strict=True):
                if (leaf[start], block[start]) != tile:
                    tile, own, own_ids = (leaf[start], block[start]), vectors[:0], ids[:0]
                if not visits[start]:
                    own, own_ids = np.concatenate([own, vectors[start:stop]]), np.concatenate([own_ids, ids[start:stop]])
                    continue
                for at in range(start, stop, 512):
                    some = slice(at, min(stop, at + 512))
                    if len(own):
                        out.append(_best(own, own_ids, vectors[some], ids[some], neighbours))
                        held += len(out[-1][0])
            if held > HELD_ROWS:
                out = [_best_of_all(out, neighbours)]
                held = len(out[0][0])
                if held > HELD_ROWS // 2:  # too many queries to go on holding
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in out[0]], ["query_id", "id", "score"])
                    out, held = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _best_of_all(out, neighbours)], ["query_id", "id", "score"])

    placed = rows.select("id", "vector").mapInArrow(place, f"leaf int, id long, vector {kind}")
    # The tree has at most LARGEST_TREE leaves, so this table is small whatever the input.
    held = np.zeros(tree.leaves, np.int64)
    for leaf, count in placed.groupBy("leaf").count().collect():
        held[leaf] = count
    blocks = [(leaf, -(-count // TILE_ROWS)) for leaf, count in enumerate(held.tolist()) if count]
    sizes = F.broadcast(rows.sparkSession.createDataFrame(blocks, "leaf int, blocks int"))
    own = placed.join(sizes, "leaf").select("leaf", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(False).alias("visits"), "id", "vector")
    asked = rows.where("asks").select("id", "vector").mapInArrow(ask, f"leaf int, id long, vector {kind}").join(sizes, "leaf")
    asked = asked.select("leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("visits"), "id", "vector")
    tiles = own.union(asked).repartition("leaf", "block").sortWithinPartitions("leaf", "block", "visits")
    found = tiles.mapInArrow(compare, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "id", "score")
