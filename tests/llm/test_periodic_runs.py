import random
import re

import numpy as np
import pytest

from callqa.llm.grammar import Grammar
from callqa.llm.periodic_runs import collapse_runs


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _expected(text, repeats=4, least=6):
    """Runs and kept words by trying every period at every place."""
    words = _words(text)
    runs = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(least, repeats * period):
                runs.setdefault((start, stop), period)
            start = max(start + 1, stop - period + 1)
    gone = {k for (start, stop), period in runs.items() for k in range(start + period, stop)}
    listed = sorted((start, period, stop - start) for (start, stop), period in runs.items())
    return [(s, n, p) for s, p, n in listed], " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_common_extensions_equal_plain_comparison(letters):
    draw = random.Random(letters)
    base = [draw.randrange(letters) for _ in range(40)]
    middle = [x for _ in range(30) for x in (base[: draw.randrange(1, 40)] if draw.random() < 0.7 else [draw.randrange(letters)] * draw.randrange(9))]
    text = np.array([letters, *middle, letters + 1])
    left, right = np.array([(i, j) for i in range(1, len(text)) for j in (draw.randrange(1, len(text)) for _ in range(40)) if i != j]).T
    grammar = Grammar(text)
    for backwards, found in ((False, grammar.common_extension(left, right)), (True, grammar.common_extension(left, right, True))):
        for i, j, size in zip(left, right, found, strict=True):
            a, b = (text[:i][::-1], text[:j][::-1]) if backwards else (text[i:], text[j:])
            n = min(len(a), len(b))
            assert size == next((k for k in range(n) if a[k] != b[k]), n)


def test_runs_equal_plain_search(documents):
    draw = random.Random(5)
    texts = [None, "", " \t ", "a " * 5, "a " * 6, "a b " * 3, "a b " * 4, "x " * 3000, "x y " * 50 + "z " + "x y " * 50, "ß Ä\u00a0b " * 9, "a b a b a b a b a " * 4]
    for _ in range(200):
        words = []
        while len(words) < draw.choice([5, 60, 400]):
            unit = [draw.choice("abc") for _ in range(draw.choice([1, 1, 2, 3, 5, 9]))]
            words += (unit * 9)[: draw.randrange(1, 8 * len(unit) + 1)]
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[7]), (None, texts[7])]
    table = documents(rows).withColumnRenamed("lang", "runs").withColumnRenamed("source", "period")
    found = collapse_runs(table).collect()
    assert len(found) == len(rows)
    for row, (i, text) in zip(found, rows, strict=True):
        assert row["doc_id"] == i
        runs, kept = _expected(text)
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["n_words"] == len(_words(text))
        assert row["text"] == (None if text is None else kept)


def test_empty_table(documents):
    assert collapse_runs(documents([])).count() == 0
