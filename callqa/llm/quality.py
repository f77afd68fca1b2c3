"""Judging documents by their own text and by the company they keep.

A classifier learnt from labelled documents gives each text evidence for every
label.  Sites and their sections have shares of their own, estimated from all
their documents and drawn towards the level above: the fewer documents a site
has, and the less sites differ, the more it counts as an average one.  A
document's probability joins its evidence with the share of its section.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callqa.llm.batches import text_slices
from callqa.llm.staging import staged

_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_PLAIN = (string.ascii_letters + string.digits + string.whitespace + ".,;:'\"()-?").encode() + bytes(range(128, 256))
_NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
_NOT_DIGITS = bytes(b for b in range(256) if not 48 <= b <= 57)
_STEPS = (0.01, 0.03, 0.1, 0.3)
STEM_BYTES = 6


def text_marks(text: bytes, known: set[bytes] | None = None) -> set[bytes]:
    """Words and beginnings of words in a text (of those ``known``), and marks for much repetition, odd symbols, capitals or digits."""
    words = text.translate(_WORDS).split()
    shares = (
        (b"<repeats>", sum(map(eq, words, words[1:])), len(words)),
        (b"<symbols>", len(text.translate(None, _PLAIN)), len(text)),
        (b"<capitals>", len(text.translate(None, _NOT_CAPITALS)), len(text)),
        (b"<digits>", len(text.translate(None, _NOT_DIGITS)), len(text)),
    )
    marks = {b"%s%g" % (name, step) for name, part, whole in shares for step in _STEPS if part > step * whole}
    words += [b"%s~" % w[:STEM_BYTES] for w in set(words) if len(w) > STEM_BYTES]
    return marks | (set(words) if known is None else known.intersection(words))


class TextClassifier:
    """Logistic regression on the marks that tell most about each label."""

    def __init__(self, texts: list[bytes], labels: np.ndarray, marks: int = 300, penalty: float = 0.3):
        often: Counter[bytes] = Counter()
        for text in texts:
            often.update(text_marks(text))
        names = sorted(m for m, n in often.items() if n >= 3)
        column = {m: k for k, m in enumerate(names)}
        found = [np.array([column[m] for m in text_marks(text) if m in column], int) for text in texts]
        rows, columns = np.repeat(np.arange(len(texts)), [len(x) for x in found]), np.concatenate(found)
        total = np.bincount(columns, minlength=len(names)).astype(float)
        self.columns: dict[bytes, int] = {}
        self.weights = np.zeros((1, labels.shape[1]))
        for k in range(labels.shape[1]):
            positive = labels[:, k].sum()
            both = np.bincount(columns, labels[rows, k], minlength=len(names))
            gain = (both * len(texts) - total * positive) ** 2 / (total * (len(texts) - total + 1) + 1e-9)
            chosen = np.argsort(-gain, kind="stable")[:marks]
            place = np.full(len(names), -1)
            place[chosen] = np.arange(len(chosen))
            design = np.zeros((len(texts), len(chosen) + 1))
            design[:, -1] = 1
            inside = place[columns] >= 0
            design[rows[inside], place[columns[inside]]] = 1
            fitted = _fit(design, labels[:, k], penalty)
            for name, weight in zip((names[c] for c in chosen), fitted, strict=False):
                if name not in self.columns:
                    self.columns[name] = len(self.columns)
                    self.weights = np.vstack([self.weights[:-1], np.zeros((1, labels.shape[1])), self.weights[-1:]])
                self.weights[self.columns[name], k] = weight
            self.weights[-1, k] = fitted[-1]
        self.known = set(self.columns)

    def log_odds(self, texts: list[bytes]) -> np.ndarray:
        out = np.tile(self.weights[-1], (len(texts), 1))
        for at, text in enumerate(texts):
            marks = [self.columns[m] for m in text_marks(text, self.known) if m in self.columns]
            out[at] += self.weights[marks].sum(axis=0)
        return out


def _fit(design: np.ndarray, truth: np.ndarray, penalty: float) -> np.ndarray:
    """Weights by Newton steps; the last column is the constant and goes without a penalty."""
    ridge = np.diag([penalty] * (design.shape[1] - 1) + [1e-3])
    weights = np.zeros(design.shape[1])
    for _ in range(15):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curve = (design * (chance * (1 - chance) + 1e-6)[:, None]).T @ design + ridge
        weights += np.linalg.solve(curve, design.T @ (truth - chance) - ridge @ weights)
    return weights


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def fit_classifier(df: DataFrame, labels: DataFrame, targets: Sequence[str], id: str = "doc_id", text: str = "text", max_labelled: int = 10_000) -> TextClassifier | None:
    """Learn from about ``max_labelled`` labelled documents, chosen by a hash of the id; ``None`` without any."""
    usable = labels.where(" and ".join(f"{name} is not null" for name in (id, *targets))).dropDuplicates([id])
    share = max_labelled / max(1, usable.count())
    drawn = usable.where(F.pmod(F.xxhash64(id, F.lit("labelled sample")), F.lit(1 << 30)) / (1 << 30) < share)
    # About max_labelled narrow rows, so they can go to every task and the texts need not move.
    chosen = df.select(id, text).where(F.col(text).isNotNull()).join(F.broadcast(drawn.select(id, *targets)), id)
    sample = sorted(map(tuple, chosen.select(id, F.col(text).cast("binary"), *(F.col(t).cast("double") for t in targets)).collect()))
    return TextClassifier([bytes(r[1]) for r in sample], np.array([r[2:] for r in sample])) if sample else None


def judge_documents(df: DataFrame, classifier: TextClassifier | None, targets: Sequence[str], levels: Sequence[str], id: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability of each target label for every document: ``(id, *targets)``.

    ``levels`` names the columns of a site, its section and so on.  Missing
    names form a site of their own and null texts count as empty.  Repeated rows
    stay.  Without a classifier every probability is null.
    """
    if classifier is None:
        return df.select(id, *(F.lit(None).cast("double").alias(t) for t in targets))
    shared = df.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            odds = shared.value.log_odds(texts)
            kept = part.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(c) for c in odds.T)], [*kept.schema.names, *(f"odds{k}" for k in range(len(targets)))])

    sites = [F.xxhash64(*levels[: k + 1]).alias(f"site{k}") for k in range(len(levels))]
    rows = df.select(F.col(id).alias("id"), *sites, F.col(text).alias("text"))
    kind = dict(rows.dtypes)["id"]
    schema = ", ".join([f"id {kind}", *(f"site{k} long" for k in range(len(levels))), *(f"odds{k} double" for k in range(len(targets)))])
    judged = staged(rows.mapInArrow(run, schema))
    chance = [1 / (1 + F.exp(-F.col(f"odds{k}"))) for k in range(len(targets))]
    overall = judged.agg(*(F.avg(c) for c in chance)).first()
    result = judged.withColumns({f"share{k}": F.lit(overall[k]) for k in range(len(targets))})
    above: DataFrame | None = None
    for depth in range(len(levels)):
        site = f"site{depth}"
        stats = [f(c).alias(f"{name}{k}") for k, c in enumerate(chance) for name, f in (("mean", F.avg), ("spread", F.var_pop))]
        groups = judged.groupBy(*(f"site{k}" for k in range(depth + 1))).agg(F.count("*").alias("n"), *stats)
        if above is None:
            groups = groups.withColumns({f"above{k}": F.lit(overall[k]) for k in range(len(targets))})
        else:
            groups = groups.join(above, f"site{depth - 1}")
        groups = staged(groups)
        # How much documents differ within a group, against how much groups differ from the level above.
        within = [F.sum(F.col("n") * F.col(f"spread{k}")) / F.sum("n") for k in range(len(targets))]
        between = [F.sum(F.col("n") * (F.col(f"mean{k}") - F.col(f"above{k}")) ** 2) / F.sum("n") for k in range(len(targets))]
        measured = groups.agg(F.count("*"), F.sum("n"), *within, *between).first()
        posteriors = {}
        for k in range(len(targets)):
            inside, outside = measured[2 + k] or 0.0, measured[2 + len(targets) + k] or 0.0
            chance_only = inside * measured[0] / max(1, measured[1] or 1)
            strength = inside / max(outside - chance_only, 1e-6)  # documents that the level above is worth
            posteriors[f"share{k}"] = (F.col(f"mean{k}") * F.col("n") + F.col(f"above{k}") * strength) / (F.col("n") + strength)
        shares = groups.select(site, *(c.alias(name) for name, c in posteriors.items()))
        above = shares.select(site, *(F.col(f"share{k}").alias(f"above{k}") for k in range(len(targets))))
        if depth == len(levels) - 1:
            result = judged.join(shares, site)
    prior = [float(np.log(p / (1 - p))) for p in (min(max(p or 0.0, 1e-6), 1 - 1e-6) for p in overall)]
    joined = [1 / (1 + F.exp(-(F.col(f"odds{k}") - prior[k] + _logit(F.col(f"share{k}"))))) for k in range(len(targets))]
    return result.select(F.col("id").alias(id), *(c.alias(t) for c, t in zip(joined, targets, strict=True)))
