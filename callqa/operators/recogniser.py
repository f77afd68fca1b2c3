"""Finding names, places, dates, groups and phone numbers with a recogniser trained on annotated texts.

Each word gets the label it most likely has given itself and its neighbours: a
beginning or inner part of an entity, or none.  The best sequence in which
every inner part follows its own beginning gives the findings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callqa.executors import ship_with_tasks

ship_with_tasks(__name__)

ENTITY_TYPES = ("PERSON", "LOCATION", "DATE_TIME", "NRP", "PHONE_NUMBER")
#: Hesitations that look like names.
NEVER_ENTITIES = frozenset({"mm"})
FINDING_SCHEMA = "entity_type string, start int, end int, score double"
LABELS = 1 + 2 * len(ENTITY_TYPES)
SLOT_BITS = 18
#: Texts are read together up to this many characters; a longer text is read alone.
SLAB_CHARS = 500_000

Span = tuple[str, int, int]


def _mix(*parts: np.ndarray | int) -> np.ndarray:
    """One well spread 64-bit number for each row of ``parts``; their order counts."""
    total = np.uint64(0)
    for part in parts:
        total = (total ^ np.atleast_1d(part).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total = total ^ (total >> np.uint64(29))
    return total


class Words:
    """The words and single signs of many texts, as arrays: where they stand and what tells about them.

    ``text``, ``start`` and ``end`` say in which text and at which code points a
    word stands.  ``marks`` has the slots of the word, its ends and shape, and
    those of the words beside it.
    """

    def __init__(self, texts: Sequence[str]):
        signs = np.frombuffer("\n".join(texts).encode("utf-32-le"), np.uint32)
        known, which = np.unique(signs, return_inverse=True)
        named = [chr(c) for c in known]
        table = lambda of, kind: np.array([of(c) for c in named], kind)[which]
        wordy, filled = table(lambda c: c.isalnum() or c == "_", bool), ~table(str.isspace, bool)
        lone = np.zeros(1, bool)
        first = filled & ~(wordy & np.concatenate([lone, wordy])[:-1])
        last = filled & ~(wordy & np.concatenate([wordy, lone])[1:])
        begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.text = np.searchsorted(offsets, begin, side="right") - 1
        self.start, self.end = begin - offsets[self.text], stop - offsets[self.text]
        if not len(begin):
            self.marks = np.zeros((0, 18), np.int64)
            return

        length = stop - begin
        heads = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(heads, length)
        left = np.repeat(length, length) - 1 - place
        low = table(lambda c: ord(c.lower()) if len(c.lower()) == 1 else ord(c), np.int64)[filled]
        kind = table(lambda c: ord("9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c), np.int64)[filled]
        number = lambda keep, *parts: np.add.reduceat(np.where(keep, _mix(*parts), np.uint64(0)), heads)
        # Of several small letters in a row, the shape keeps two.
        small = kind == ord("a")
        kept = ~(small & np.roll(small, 1) & np.roll(small, 2) & (place > 1))
        rank = np.cumsum(kept)
        word = number(True, low, place)
        beginning, ending, longer_ending = number(place < 3, low, place), number(left < 3, low, left), number(left < 4, low, left)
        shape = number(kept, kind, rank - np.repeat(rank[heads], length))

        def beside(values: np.ndarray, step: int) -> np.ndarray:
            """The value of the word ``step`` further on; 0 outside the text."""
            at = np.arange(len(values)) + step
            inside = np.clip(at, 0, len(values) - 1)
            return np.where((at == inside) & (self.text[inside] == self.text), values[inside], np.uint64(0))

        w, s = ({step: beside(values, step) for step in range(-2, 3)} for values in (word, shape))
        told = [
            (w[0],), (beginning,), (ending,), (longer_ending,), (s[0],), (w[-1],), (w[1],), (w[-2],), (w[2],), (s[-1],), (s[1],),
            (w[-2], w[-1]), (w[1], w[2]), (w[-1], s[0]), (s[0], w[1]), (s[-2], s[-1], s[0]), (s[0], s[1], s[2]), (w[-1], w[1]),
        ]
        self.marks = np.stack([(_mix(k + 1, *parts) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for k, parts in enumerate(told)], axis=1)

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """The label of each word, given the entities of each text."""
        labels = np.zeros(len(self.text), np.int64)
        edges = np.searchsorted(self.text, np.arange(len(spans) + 1))
        for own, low, high in zip(spans, edges[:-1], edges[1:], strict=True):
            for kind, start, end in own:
                inside = low + np.flatnonzero((self.start[low:high] < end) & (self.end[low:high] > start))
                if kind in ENTITY_TYPES and len(inside):
                    labels[inside] = 2 + 2 * ENTITY_TYPES.index(kind)
                    labels[inside[0]] -= 1
        return labels


_INNER = np.arange(2, LABELS, 2)


def best_labels(log: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The likeliest labels of all words in which every inner part follows its own entity.

    The sequence is cut before each word that is likelier to begin an entity than
    to continue one, for every type: some best sequence has no inner part there, so
    the pieces can be decided apart.  All pieces advance together, a word at a time.
    """
    cut = (log[:, _INNER - 1] > log[:, _INNER]).all(axis=1)
    cut[:1] = True
    cut[1:] |= text[1:] != text[:-1]
    heads = np.flatnonzero(cut)
    length = np.diff([*heads, len(log)])
    order = np.argsort(-length, kind="stable")
    heads, length = heads[order], length[order]
    active = np.searchsorted(-length, -np.arange(1, length.max(initial=0) + 1), side="right")
    best, back = log.copy(), np.zeros(log.shape, np.int8)
    best[np.ix_(heads, _INNER)] = -np.inf
    for step, n in enumerate(active[1:], 1):
        at = heads[:n] + step
        before = best[at - 1]
        source = np.repeat(before.argmax(axis=1)[:, None], LABELS, axis=1)
        source[:, _INNER] = np.where(before[:, _INNER - 1] >= before[:, _INNER], _INNER - 1, _INNER)
        best[at] += np.take_along_axis(before, source, axis=1)
        back[at] = source
    labels = np.zeros(len(log), np.int64)
    ends = heads + length - 1
    labels[ends] = best[ends].argmax(axis=1)
    for step in range(len(active) - 1, 0, -1):
        at = heads[: active[step]] + step
        labels[at - 1] = back[at, labels[at]]
    return labels


class Recogniser:
    """Weights of every mark for every label."""

    def __init__(self, texts: Sequence[tuple[str, Sequence[Span]]], rounds: int = 10, rate: float = 0.3, seed: int = 0):
        words = Words([text for text, _ in texts])
        marks, truth = words.marks, words.labels([spans for _, spans in texts])
        self.weights = np.zeros((1 << SLOT_BITS, LABELS), np.float32)
        seen, random = np.full(self.weights.shape, 1e-2, np.float32), np.random.default_rng(seed)
        for _ in range(rounds):
            for some in np.array_split(random.permutation(len(truth)), max(1, len(truth) // 256)):
                wrong = self.chances(marks[some])
                wrong[np.arange(len(some)), truth[some]] -= 1
                slots, place = np.unique(marks[some], return_inverse=True)
                step = np.zeros((len(slots), LABELS), np.float32)
                np.add.at(step, place.reshape(marks[some].shape), wrong[:, None, :])
                seen[slots] += step**2
                self.weights[slots] -= rate * step / np.sqrt(seen[slots])

    def chances(self, marks: np.ndarray) -> np.ndarray:
        raw = np.zeros((len(marks), LABELS), np.float32)
        for column in marks.T:
            raw += self.weights[column]
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def find_all(self, texts: Sequence[str]) -> list[tuple[int, str, int, int, float]]:
        """``(number of the text, entity type, start, end, score)`` in code points, in order and without overlap."""
        words = Words(texts)
        chances = self.chances(words.marks)
        labels = best_labels(np.log(chances + 1e-9), words.text)
        held = np.flatnonzero(labels)
        heads = np.flatnonzero(labels[held] % 2)
        if not len(heads):
            return []
        scores = np.minimum.reduceat(chances[held, labels[held]], heads)
        first, last = held[heads], held[np.append(heads[1:], len(held)) - 1]
        rows = zip(words.text[first].tolist(), labels[first].tolist(), words.start[first].tolist(), words.end[last].tolist(), scores.tolist(), strict=True)
        return [(n, ENTITY_TYPES[label // 2], start, end, score) for n, label, start, end, score in rows if texts[n][start:end].lower() not in NEVER_ENTITIES]

    def find(self, text: str) -> list[tuple[str, int, int, float]]:
        """The findings of one text."""
        return [found[1:] for found in self.find_all([text])]


def _slabs(texts: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are read together."""
    start, held = 0, 0
    for at, text in enumerate(texts):
        if at > start and held + len(text) > SLAB_CHARS:
            yield start, at
            start, held = at, 0
        held += len(text)
    yield start, len(texts)


def train_recogniser(annotated: DataFrame, max_texts: int = 20_000) -> Recogniser:
    """Learn from about ``max_texts`` annotated texts (``text``, ``spans``), chosen by a hash of the text."""
    usable = annotated.filter(F.col("text").isNotNull() & F.col("spans").isNotNull())
    share = max_texts / max(1, usable.count())
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30) < share
    rows = usable.filter(drawn).select("text", "spans").distinct().collect()
    return Recogniser(sorted((r.text, [(s.entity_type, s.start, s.end) for s in r.spans]) for r in rows))


def find_entities(df: DataFrame, recogniser: Recogniser, keys: Sequence[str], text: str = "text") -> DataFrame:
    """One row per finding in ``text``, with the ``keys`` of its row; a NULL text has none."""
    shared = df.sparkSession.sparkContext.broadcast(recogniser)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = rows[text].tolist()
            found = [(low + n, *f) for low, high in _slabs(values) for n, *f in shared.value.find_all(values[low:high])]
            out = pd.DataFrame(found, columns=["_row", "entity_type", "start", "end", "score"])
            yield pd.concat([rows[list(keys)].iloc[out["_row"]].reset_index(drop=True), out.drop(columns="_row")], axis=1)

    kinds = dict(df.dtypes)
    schema = ", ".join([*(f"{k} {kinds[k]}" for k in keys), FINDING_SCHEMA])
    return df.filter(F.col(text).isNotNull()).select(*keys, text).mapInPandas(run, schema)


def recogniser_quality(findings: DataFrame, control: DataFrame) -> DataFrame:
    """Precision and recall per entity type on texts set aside: ``findings`` and ``control`` share ``text_id``."""
    truth = control.select("text_id", F.explode("spans").alias("s")).select("text_id", "s.entity_type", "s.start", "s.end").distinct()
    own = findings.join(control.select("text_id"), "text_id", "left_semi").select("text_id", "entity_type", "start", "end")
    keys = ["text_id", "entity_type", "start", "end"]
    both = own.withColumn("_f", F.lit(1)).join(truth.withColumn("_t", F.lit(1)), keys, "full_outer")
    right = F.count_if(F.col("_f").isNotNull() & F.col("_t").isNotNull())
    return both.groupBy("entity_type").agg(
        F.try_divide(right, F.count("_f")).alias("precision"), F.try_divide(right, F.count("_t")).alias("recall")
    )
