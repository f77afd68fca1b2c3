"""Finding personal data in texts: patterns, extended by a skip-chain conditional random field.

Patterns find what is certain.  A random field then labels every word with a
digit or an at sign.  Its potentials come from the shape of the word, from the
word before it, and from distant mentions of the same value in the document.  All
mentions of a value are joined to one node for that value, which takes its label
from the patterns, so that a number once written as a phone number is one
wherever it returns.  The
tables behind the potentials are counted over all documents, with the labels
that the patterns give.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callqa.llm.batches import text_slices

KINDS = ("email", "ip", "card", "phone")
LABELS = 1 + len(KINDS)
MESSAGE_ROUNDS = 8
CERTAIN = 0.9

_CARRIER = re.compile(rb"[0-9@]")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match that began inside a run of digits would also begin at its start, so only starts are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
_SIGNS = re.compile(r"[^\w@]")
#: Signs that a word's shape names; with all others as one, there are some 20,000 shapes at most, whatever the texts hold.
_TOLD_APART = frozenset("+-().:/")
_EDGES = "\"'`.,;:!?*#$%&|<>[]{}="

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Check digit rule of card numbers."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of all pattern matches in order; each kind's are leftmost and do not overlap."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start, match = at, _DOMAIN.match(text, at)
        while match and start > free and text[start - 1] in _LOCAL:
            start -= 1
        if match and start < at:
            found.append((start, 0, free := match.end()))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


class Mentions:
    """Words of a text that carry a digit or an at sign: their places, shapes, links and pattern labels."""

    def __init__(self, text: str, spans: list[Span]):
        self.places, self.shapes, self.before = [], [], []
        values: dict[str, list[int]] = {}
        for place, m in enumerate(_WORD.finditer(text)):
            word = m[0].strip(_EDGES)
            if not _CARRIER.search(word.encode()):
                continue
            digits, here = _digits(word), len(self.places)
            start = m.start() + m[0].index(word)
            self.before.append(here - 1 if here and self._word == place - 1 else -1)
            self._word = place
            self.places.append((start, start + len(word)))
            signs = "".join(sorted({c if c in _TOLD_APART else "?" for c in _SIGNS.findall(word)}))
            letters = any(c.isalpha() for c in word)
            self.shapes.append(f"{min(len(digits), 20)}{'@' * ('@' in word)}{'a' * letters}{signs}{'L' * (12 <= len(digits) <= 19 and passes_luhn(digits))}")
            for key in {word.lower(), digits[-7:] if len(digits) >= 7 and not letters else word.lower()}:
                values.setdefault(key, []).append(here)
        self.values = [some for some in values.values() if len(some) > 1]
        self.labels = np.zeros(len(self.places), int)
        self.covered = np.zeros(len(self.places), bool)
        starts, at = [p[0] for p in self.places], 0
        for start, kind, end in spans:
            at = int(np.searchsorted(starts, start, side="right")) - 1
            for k in range(max(at, 0), len(starts)):
                if starts[k] >= end:
                    break
                if self.places[k][1] > start:
                    self.labels[k], self.covered[k] = self.labels[k] or kind + 1, True


def _factors(text: str) -> Iterator[tuple[str, int]]:
    """What one text adds to the tables of potentials: a factor with its state, and the label seen with it."""
    found = Mentions(text, certain_spans(text))
    labels = found.labels.tolist()
    for shape, before, label in zip(found.shapes, found.before, labels, strict=True):
        yield f"shape {shape}", label
        if before >= 0:
            yield f"next {labels[before]}", label
    for a, b in (pair for some in found.values for pair in pairwise(some)):
        if found.covered[a] == found.covered[b]:  # one mention alone within a pattern says nothing about the other
            yield f"same {labels[a]}", labels[b]


class SkipChainField:
    """Potentials as logarithms of smoothed label shares."""

    def __init__(self, counts: dict[tuple[str, int], int]):
        table: dict[str, np.ndarray] = {}
        for (state, label), n in counts.items():
            table.setdefault(state, np.zeros(LABELS))[label] += n
        total = sum((v for k, v in table.items() if k.startswith("shape")), np.ones(LABELS))
        self.base = np.log(total / total.sum())
        self.shape = {k[6:]: np.log((v + np.exp(self.base)) / (v.sum() + 1)) for k, v in table.items() if k.startswith("shape")}
        self.next, self.same = (self._pairs(table, name) for name in ("next", "same"))

    def _pairs(self, table: dict[str, np.ndarray], name: str) -> np.ndarray:
        """How much more often two labels go together than apart; equal ones are expected to."""
        pairs = np.array([table.get(f"{name} {k}", np.zeros(LABELS)) for k in range(LABELS)])
        pairs = pairs + pairs.T + np.full((LABELS, LABELS), 0.1) + (np.eye(LABELS) if name == "same" else 0)
        return np.log(pairs * pairs.sum() / np.outer(pairs.sum(axis=1), pairs.sum(axis=0)))

    def beliefs(self, found: Mentions) -> np.ndarray:
        """Label probabilities of each mention after loopy message passing along neighbours and through shared values.

        A value that a pattern has found has the labels of its matches, however
        often it returns without one.
        """
        own = np.array([self.shape.get(s, self.base) for s in found.shapes])
        own[found.covered] = -30.0
        own[found.covered, found.labels[found.covered]] = 0.0
        mentions = len(own)
        matches = np.array([np.bincount(found.labels[some], found.covered[some], LABELS) for some in found.values]).reshape(-1, LABELS)
        known = matches.sum(axis=1, keepdims=True)
        own = np.concatenate([own, np.where(known > 0, np.log(np.maximum(matches / np.maximum(known, 1), np.exp(-30.0))), 0.0)])
        chain = [(b, k) for k, b in enumerate(found.before) if b >= 0]
        shared = [(k, mentions + value) for value, some in enumerate(found.values) for k in some]
        edges = np.array([*chain, *shared], int).reshape(-1, 2)
        pairs = np.concatenate([np.repeat(self.next[None], len(chain), 0), np.repeat(self.same[None], len(shared), 0)])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        pairs = np.concatenate([pairs, pairs.transpose(0, 2, 1)])
        messages, back = np.zeros((len(source), LABELS)), np.roll(np.arange(len(source)), len(edges))
        for _ in range(MESSAGE_ROUNDS if len(source) else 0):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + pairs, axis=1)
            messages = (messages + sent - np.logaddexp.reduce(sent, axis=1)[:, None]) / 2
        np.add.at(own, target, messages)
        own = own[:mentions]
        return np.exp(own - np.logaddexp.reduce(own, axis=1)[:, None])


def fit_field(df: DataFrame, text: str = "text") -> SkipChainField:
    """Count the tables of potentials over all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, int]] = Counter()
        for _, texts in text_slices(batches, "text"):
            for t in texts:
                if _CARRIER.search(t):
                    counts.update(_factors(t.decode()))
        states, labels = zip(*counts, strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(states, pa.string()), pa.array(labels, pa.int32()), pa.array(counts.values(), pa.int64())], ["state", "label", "n"])

    counted = df.select(F.col(text).alias("text")).mapInArrow(count, "state string, label int, n long")
    # Shapes are built from a fixed set of signs and capped counts, so this table stays small.
    return SkipChainField({(r[0], r[1]): r[2] for r in counted.groupBy("state", "label").agg(F.sum("n")).collect()})


def find_personal_data(df: DataFrame, field: SkipChainField, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of each document: ``(id, spans)``, in order of start and kind.

    A span has its ``kind`` (email, ip, card or phone), ``start`` and ``end`` in
    code points, and ``certain`` for those that patterns found.  The field adds
    words outside of these.  A null or empty text has no spans; repeated rows stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(field)
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_())])

    def spans(text: str) -> list[dict]:
        certain = certain_spans(text)
        found = Mentions(text, certain)
        marked = [(start, kind, end, True) for start, kind, end in certain]
        if not found.covered.all():
            beliefs = shared.value.beliefs(found)
            label = beliefs.argmax(axis=1)
            sure = (label > 0) & ~found.covered & (beliefs.max(axis=1) >= CERTAIN)
            marked += [(found.places[k][0], int(label[k]) - 1, found.places[k][1], False) for k in np.flatnonzero(sure)]
        return [{"kind": KINDS[kind], "start": start, "end": end, "certain": sure} for start, kind, end, sure in sorted(marked)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            found = [spans(t.decode()) if _CARRIER.search(t) else [] for t in texts]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.list_(item))], ["id", "spans"])

    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = f"id {dict(rows.dtypes)['id']}, spans array<struct<kind: string, start: int, end: int, certain: boolean>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id)
