"""Language identification with a string kernel.

Two texts are alike by the share of letter n-grams of one to three characters
that both contain, whatever their number.  Kernel values against a few landmark
texts stand for the whole kernel matrix (Nyström), and one ridge regression for
each language turns them into scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callqa.llm.batches import text_slices, with_columns, with_fields

LONGEST_GRAM = 3
TABLE_BITS = 20
ROWS_AT_ONCE = 256
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")  # also matches fractions and other signs that count as numbers
_MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def _symbols() -> np.ndarray:
    """Each letter's code point, and a space for all that is no letter."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the text number and the table slot of every n-gram within a text."""
    padded = [f" {t.lower()} " for t in texts]
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in padded])
    symbol = _symbols()[np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32)].astype(np.uint64)
    code = symbol
    for n in range(1, LONGEST_GRAM + 1):
        if n > 1:
            code = code[:-1] * np.uint64(0x110001) + symbol[n - 1 :]
        inside = row[: len(code)] == row[n - 1 :]
        slot = ((code + np.uint64(n)) * _MIX) >> np.uint64(64 - TABLE_BITS)
        yield row[: len(code)][inside], slot[inside].astype(np.int64)


@dataclass
class LanguageModel:
    """Landmark texts as rows of n-gram presence, and each language's weight on each landmark."""

    languages: list[str]
    column_of: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def presence(self, texts: list[str]) -> np.ndarray:
        """Rows of unit length that say which of the known n-grams a text contains."""
        out = np.zeros((len(texts), self.landmarks.shape[1]), np.float32)
        for row, slot in _grams(texts):
            column = self.column_of[slot]
            known = column >= 0
            out[row[known], column[known]] = 1
        return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))

    def kernel(self, texts: list[str]) -> np.ndarray:
        """Kernel value of each text with each landmark."""
        return self.presence(texts) @ self.landmarks.T

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; ``und`` and 0 for a text without letters."""
        values = self.kernel(texts).astype(np.float64)
        raw = np.column_stack([values, np.ones(len(texts))]) @ self.weights
        best = raw.argmax(axis=1)
        shares = np.clip(raw, 1e-9, 1)
        scores = shares[np.arange(len(texts)), best] / shares.sum(axis=1)
        lettered = np.array([any(m.group().isalpha() for m in _LETTER.finditer(t)) for t in texts], bool)
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)], np.where(lettered, scores, 0.0)


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang", id: str = "doc_id", max_texts: int = 4000, landmarks: int = 128, ridge: float = 0.01) -> LanguageModel | None:
    """Learn from about ``max_texts`` texts, shared out evenly among the languages and chosen by a hash of the id.

    Rows without a text or language are left out; without any other row there
    is no model.  Languages with few texts give all they have.
    """
    rows = labelled.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    counts = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not counts:
        return None
    shares = {k: max_texts / len(counts) / n for k, n in counts.items()}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("language")]
    drawn = F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    sample = sorted(map(tuple, rows.where(drawn < share).select(F.xxhash64("id"), "language", "text").collect()))
    languages = sorted({r[1] for r in sample})
    texts = [r[2] for r in sample]
    truth = np.array([languages.index(r[1]) for r in sample])
    chosen = [i for k in range(len(languages)) for i in np.flatnonzero(truth == k)[: max(1, landmarks // len(languages))]]

    column_of = np.full(1 << TABLE_BITS, -1, np.int32)
    used = np.unique(np.concatenate([slot for _, slot in _grams([texts[i] for i in chosen])]))
    column_of[used] = np.arange(len(used))
    model = LanguageModel(languages, column_of, np.zeros((0, len(used)), np.float32), np.zeros((0, 0)))
    model.landmarks = model.presence([texts[i] for i in chosen])
    values, vectors = np.linalg.eigh((model.landmarks @ model.landmarks.T).astype(np.float64))
    strong = values > 1e-6 * values[-1]
    to_features = vectors[:, strong] / np.sqrt(values[strong])
    kernel = np.concatenate([model.kernel(texts[i : i + ROWS_AT_ONCE]) for i in range(0, len(texts), ROWS_AT_ONCE)])
    features = np.column_stack([kernel @ to_features, np.ones(len(texts))])
    penalty = ridge * len(texts) / features.shape[1] * np.diag([1.0] * (features.shape[1] - 1) + [0.0]) + 1e-9 * np.eye(features.shape[1])
    solved = np.linalg.solve(features.T @ features + penalty, features.T @ np.eye(len(languages))[truth])
    model.weights = np.vstack([to_features @ solved[:-1], solved[-1:]])
    return model


def identify_language(df: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each row, from its whole text.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if there is no model.  Columns of those names are replaced; other
    columns and repeated rows stay as they are.
    """
    if model is None:
        return df.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text, limit=1 << 20, rows=ROWS_AT_ONCE):
            names, scores = shared.value.predict([t.decode() for t in texts])
            yield with_columns(part, lang_pred=pa.array(names, pa.string()), score=scores)

    return df.mapInArrow(run, with_fields(df, lang_pred=T.StringType(), score=T.DoubleType()))


def fold(id: str, folds: int) -> Column:
    """Number of the fold that a row belongs to, from the CRC-32 of its id written in digits."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % folds
