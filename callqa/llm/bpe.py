"""Byte-level BPE encoding and decoding with a given vocabulary of ranked tokens.

Texts are split by a pattern and each distinct piece is encoded once per task.
Pieces lie in padded matrices, one for each range of lengths; in every round
each row merges its leftmost pair of lowest rank and loses one column, and rows
without a pair left go out.  A hash table finds the rank of a pair of tokens.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from callqa.llm.batches import binary_array, gather, offsets, text_slices, with_columns, with_fields

#: How a text is split before merging; no token spans two pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
WIDTHS = (2, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256)
NONE = np.iinfo(np.int32).max
KNOWN_PIECES = 400_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary file with lines of ``<base64 token> <rank>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Vocabulary:
    """Ranked tokens as arrays that tasks share: token bytes, and a hash table of the pairs that merge."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks, key=ranks.__getitem__)
        self.ids = np.array([ranks[t] for t in tokens], np.int64)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        size = int(self.ids[-1]) + 1
        self.lengths = np.zeros(size, np.int64)
        self.lengths[self.ids] = [len(t) for t in tokens]
        self.starts = np.zeros(size, np.int64)
        self.starts[self.ids] = offsets(self.lengths[self.ids])[:-1]
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            (ranks[t[:i]] << 32) | ranks[t[i:]]: rank
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self._build_table(np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))

    def _build_table(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.shift = np.uint64(64 - max(4, int(len(keys) * 4).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.values = np.full(len(self.keys), NONE, np.int32)
        slots = self._slot(keys)
        while len(keys):
            first = np.unique(slots, return_index=True)[1]
            placed = first[self.keys[slots[first]] == -1]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, values, slots = keys[left], values[left], (slots[left] + 1) % len(self.keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _MIX) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into; ``NONE`` if there is none or a side is padding (-1)."""
        keys = ((left.astype(np.int64) << 32) | right).ravel()
        out = np.full(len(keys), NONE, np.int32)
        at = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        keys = keys[at]
        slots = self._slot(keys)
        while len(at):
            found = self.keys[slots]
            hit = found == keys
            out[at[hit]] = self.values[slots[hit]]
            on = ~hit & (found != -1)
            at, keys, slots = at[on], keys[on], (slots[on] + 1) % len(self.keys)
        return out.reshape(left.shape)

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        bucket = np.searchsorted(WIDTHS, sizes)
        for k in np.unique(bucket):
            rows = np.flatnonzero(bucket == k)
            if k == len(WIDTHS):
                for row in rows:
                    out[row] = self._encode_long(pieces[row])
                continue
            for part in np.array_split(rows, 1 + len(rows) * WIDTHS[k] // 2_000_000):
                self._merge_rows(part, [pieces[row] for row in part], sizes[part], WIDTHS[k], out)
        return out

    def _merge_rows(self, rows: np.ndarray, pieces: list[bytes], sizes: np.ndarray, width: int, out: list[np.ndarray]) -> None:
        filled = np.arange(width) < sizes[:, None]
        tokens = np.full(filled.shape, -1, np.int32)
        tokens[filled] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pair_ranks(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE, np.int32)
            done = best == NONE
            if done.any():
                ended = tokens[done]
                counts = (ended >= 0).sum(axis=1)
                for row, ids, n in zip(rows[done].tolist(), ended, counts.tolist(), strict=True):
                    out[row] = ids[:n]
                keep = ~done
                rows, tokens, ranks, at, best = rows[keep], tokens[keep], ranks[keep], at[keep], best[keep]
                if not len(rows):
                    return
            line = np.arange(len(rows))
            tokens[line, at] = best
            columns = np.arange(tokens.shape[1] - 1)
            tokens = np.take_along_axis(tokens, columns + (columns > at[:, None]), axis=1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            for shift in (-1, 0):  # only the pairs beside the merged token have changed
                near = np.flatnonzero((at + shift >= 0) & (at + shift < len(columns)))
                column = at[near] + shift
                ranks[near, column] = self.pair_ranks(tokens[near, column], tokens[near, column + 1])

    def _encode_long(self, piece: bytes) -> np.ndarray:
        """The same merges for a piece too long for a matrix row, with a heap so that time stays near linear."""
        tokens = self.of_byte[np.frombuffer(piece, np.uint8)]
        ranks = self.pair_ranks(tokens[:-1], tokens[1:]).tolist()
        tokens, end = tokens.tolist(), len(piece)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank != NONE]
        heapq.heapify(heap)
        ranks.append(NONE)
        while heap:
            rank, i = heapq.heappop(heap)
            if ranks[i] != rank:
                continue
            gone = after[i]
            tokens[i], ranks[gone], after[i] = rank, -1, after[gone]
            if after[i] < end:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0:
                    right = after[left]
                    ranks[left] = self._pair_rank(tokens[left], tokens[right]) if right < end else NONE
                    if ranks[left] != NONE:
                        heapq.heappush(heap, (ranks[left], left))
            tokens[gone] = -1
        return np.array([t for t in tokens if t >= 0], np.int32)

    def _pair_rank(self, left: int, right: int) -> int:
        key = (left << 32) | right
        slot = ((key * int(_MIX)) & 0xFFFFFFFFFFFFFFFF) >> int(self.shift)
        while (found := int(self.keys[slot])) not in (key, -1):
            slot = (slot + 1) % len(self.keys)
        return int(self.values[slot]) if found == key else NONE


class Encoder:
    """Encodes texts, remembering the pieces it has seen lately."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self.vocabulary, self.split = vocabulary, regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in one run, and the number of ids of each text."""
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        rows = [self.split(text) for text in texts]
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        pieces = list(chain.from_iterable(rows))
        new = list(set(pieces).difference(self.known))
        if new:
            ids = self.vocabulary.encode_pieces([p.encode() for p in new])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.pool = np.concatenate([self.pool, *ids])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))])
        index = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        lengths = self.bounds[index + 1] - self.bounds[index]
        upto = offsets(lengths)[offsets(counts)]
        return gather(self.pool, self.bounds[index], lengths), np.diff(upto)


def encode_texts(df: DataFrame, vocabulary_path: str | None = None, text: str = "text", into: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of each whole text as an array column.

    ``vocabulary_path`` names a rank file, by default ``byte_bpe_50k.tiktoken``
    in the folder that TOKENIZER_DIR names.  Only the driver reads it.  A null
    or empty text has no ids; text that looks like a special token is ordinary
    text.  Other columns and repeated rows stay as they are; a column that is
    already called ``into`` is replaced.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(read_ranks(path)))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, pattern)
        for part, texts in text_slices(batches, text):
            ids, counts = encoder([t.decode() for t in texts])
            yield with_columns(part, **{into: pa.ListArray.from_arrays(offsets(counts).astype(np.int32), ids)})

    return df.mapInArrow(encode, with_fields(df, **{into: T.ArrayType(T.IntegerType())}))


def decode_ids(df: DataFrame, vocabulary_path: str | None = None, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for; no or null ids give no bytes."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(read_ranks(path)))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                part = whole.slice(start, 500)
                column = part.column(ids)
                counts = np.array(column.value_lengths().fill_null(0), np.int64)
                flat = np.array(column.flatten(), np.int64)
                lengths = words.lengths[flat]
                data = gather(words.bytes, words.starts[flat], lengths)
                yield with_columns(part, **{into: binary_array(data, offsets(lengths)[offsets(counts)])})

    return df.mapInArrow(decode, with_fields(df, **{into: T.BinaryType()}))
