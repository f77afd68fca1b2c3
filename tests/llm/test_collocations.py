import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from callqa.llm import collocations


def _expected(rows, longest, least, first, absorbed=100):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    out = []
    for lang, found in counts.items():
        n = sum(c for p, c in found.items() if len(p) == 1)
        common = {p: c for p, c in found.items() if len(p) > 1 and c >= least}
        inside = {p[i:j] for p, c in common.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * c >= absorbed * found[p[i:j]]}
        scored = []
        for p, a in common.items():
            if p not in inside:
                score, k = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:first], 1)]
    return sorted(out)


@pytest.mark.parametrize("slice_bytes,absorbed", [(4 << 20, 100), (300, 100), (300, 60)])
def test_phrases_equal_plain_counts(spark, monkeypatch, slice_bytes, absorbed):
    """Also when phrases reach the threshold late, which makes them join in later scans."""
    monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes)
    draw = random.Random(slice_bytes + absorbed)
    fixed = ["New York City", "in spite of the", "é ß Ä", "of the"]
    rows = [("en", None), (None, ""), ("en", " ,;\n"), ("de", "x " * 2000), ("en", "x\0y x\0y " * 9)]
    for _ in range(400):
        words = [draw.choice([draw.choice("abcdefg"), draw.choice(fixed), draw.choice("abc") + draw.choice(",.\n\t\f!")]) for _ in range(draw.randrange(30))]
        rows.append((draw.choice(["en", "en", "de", None]), " ".join(words)))
    rows += rows[-5:]
    table = spark.createDataFrame([(lang, text, "kept") for lang, text in rows], "lang string, text string, phrase string")
    found = collocations.mine_collocations(table, longest=5, least=12, first=40, absorbed=absorbed)
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, 5, 12, 40, absorbed)


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_late_scans_keep_counters_of_new_phrases_only(spark, monkeypatch):
    """Not those of every phrase counted so far."""
    kept, stage = [], collocations.staged
    monkeypatch.setattr(collocations, "SLICE_BYTES", 300)
    monkeypatch.setattr(collocations, "staged", lambda df: kept.append(stage(df)) or kept[-1])
    draw = random.Random(1)
    rows = [("en", " ".join(f"w{draw.randrange(400)}" for _ in range(40)) + " one two three four five") for _ in range(100)]
    found = collocations.count_phrases(spark.createDataFrame(rows, "lang string, text string"), "lang", "text", 5, 60)
    assert ("en", "one two three four five", 5, 100) in [tuple(r) for r in found.collect()]
    used = [sum(np.count_nonzero(np.frombuffer(r.counts, np.uint8)) for r in counters.select("counts").collect()) for counters in kept]
    assert used[0] > 100
    assert used[-1] < 10


@pytest.mark.parametrize("most", [3, np.inf])
def test_counts_of_many_slices_are_added_up(monkeypatch, most):
    """A phrase found in many slices makes few rows, and none of its occurrences is lost."""
    monkeypatch.setattr(collocations, "MERGED_AT_ONCE", 6)
    draw = random.Random(2)
    slices = [[(0, "en", draw.choice([b"a", b"b c", b"d", b"e", b"f"]), draw.randrange(1, 9)) for _ in range(3)] for _ in range(200)]
    tables = (pa.table(dict(zip(["part", "group", "phrase", "times"], zip(*rows, strict=True), strict=True))) for rows in slices)
    added = [row for table in collocations._added_up(tables, most) for row in table.to_pylist()]
    total, expected = Counter(), Counter()
    for row in added:
        total[row["phrase"]] += row["times"]
    for _, _, phrase, times in (row for rows in slices for row in rows):
        expected[phrase] += times
    assert total == expected
    assert len(added) == 5 if most == np.inf else len(added) < 400
