"""Finding and collapsing stretches of text that repeat the same words over and over.

A run is a stretch of words with a period: every word equals the one a period
before it.  A run of at least ``repeats`` periods covers as many points of a
grid spaced by its period, and these hold equal words.  Such grid points are the
candidates; how far each reaches to both sides follows from a grammar of the
words, which compares long stretches symbol by symbol instead of word by word.
Texts are handled in slices, so no task holds more than a slice or one text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from callqa.llm.batches import offsets, text_slices, with_columns, with_fields
from callqa.llm.grammar import Grammar

PAIRS_AT_ONCE = 1 << 20
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False)


def find_runs(symbols: np.ndarray, longest: int, repeats: int, least: int) -> np.ndarray:
    """Rows ``(start, stop, period)`` of the runs in a sequence, by start and then period.

    The sequence starts and ends with a symbol found nowhere else, and so do
    its parts, of which the longest has ``longest`` symbols.  Each run has its
    smallest period, at least ``repeats`` (two or more) times that and ``least`` symbols.
    """
    grammar, found = Grammar(symbols), [np.zeros((0, 3), np.int64)]
    waiting: list[np.ndarray] = []
    size = 0
    for period in range(1, longest // repeats + 1):
        grid = symbols[::period]
        equal = grid[1:] == grid[:-1]
        for _ in range(repeats - 2):
            equal = equal[1:] & equal[:-1]
        places = np.flatnonzero(equal) * period
        if len(places):
            waiting.append(np.column_stack([places, np.full(len(places), period)]))
            size += len(places)
        if size and (size >= PAIRS_AT_ONCE or period == longest // repeats):
            found.append(_extended(grammar, np.concatenate(waiting), repeats, least))
            waiting, size = [], 0
    if size:
        found.append(_extended(grammar, np.concatenate(waiting), repeats, least))
    # A multiple of a run's period gives the same stretch again.
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)][: len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extended(grammar: Grammar, candidates: np.ndarray, repeats: int, least: int) -> np.ndarray:
    """The runs around grid points, given with their period."""
    out = []
    for some in np.array_split(candidates, len(candidates) // PAIRS_AT_ONCE + 1):
        left, period = some.T
        right = left + period
        stop = right + grammar.common_extension(left, right)
        start = left - grammar.common_extension(left, right, backwards=True)
        long = stop - start >= np.maximum(repeats * period, least)
        out.append(np.unique(np.column_stack([start, stop, period])[long], axis=0))
    return np.concatenate(out)


def collapse_runs(df: DataFrame, repeats: int = 4, least: int = 6, text: str = "text") -> DataFrame:
    """Keep only the first period of every run of words.

    Words are parted by ASCII white space; those that stay are parted by single
    spaces.  Adds ``n_words`` (before) and ``runs``, an array of ``start`` (word
    number from 0), ``length`` and ``period`` in words, by start and then
    period; columns of those names are replaced.  A null text stays null and has
    no words.  Every row is handled alone, so repeated rows stay equal.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text):
            words = [t.split() for t in texts]
            sizes = np.array([len(w) for w in words], np.int64)
            # A symbol of its own stands before each text and after the last.
            bounds = offsets(sizes + 1)
            symbols = np.arange(bounds[-1] + 1)
            inner = np.ones(len(symbols), bool)
            inner[bounds] = False
            coded = pa.array([w for some in words for w in some], pa.binary()).dictionary_encode()
            symbols[inner] = coded.indices.to_numpy() + len(symbols)
            runs = find_runs(symbols, int(sizes.max()), repeats, least)
            owner = np.searchsorted(bounds, runs[:, 0], side="right") - 1
            depth = np.zeros(len(symbols) + 1, np.int64)
            np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
            np.add.at(depth, runs[:, 1], -1)
            gone = np.cumsum(depth) > 0
            for k in np.unique(owner):
                words[k] = [w for w, drop in zip(words[k], gone[bounds[k] + 1 : bounds[k + 1]].tolist(), strict=True) if not drop]
            kept = pa.array([b" ".join(w).decode() for w in words], pa.string(), mask=part.column(text).is_null().to_numpy(zero_copy_only=False))
            part = part.set_column(part.schema.get_field_index(text), text, kept)
            columns = [runs[:, 0] - bounds[owner] - 1, runs[:, 1] - runs[:, 0], runs[:, 2]]
            fields = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=[pa.field(f.name, pa.int64(), False) for f in RUNS.elementType])
            ends = offsets(np.bincount(owner, minlength=len(texts)))
            listed = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), fields, type=pa.list_(pa.field("element", fields.type, False)))
            yield with_columns(part, n_words=sizes, runs=listed)

    return df.mapInArrow(run, with_fields(df, n_words=T.LongType(), runs=RUNS))
