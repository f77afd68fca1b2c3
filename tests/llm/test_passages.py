import random
import re

import pytest

from callqa.llm import passages


def _expected(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for s in range(len(words) - length + 1):
            window = tuple(words[s : s + length])
            if window in seen:
                gone.update(range(s, s + length))
            seen.add(window)
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.mark.parametrize("length,group", [(20, 3_000_000), (4, 100)])
def test_passages_equal_plain_search(documents, monkeypatch, length, group):
    """Also with many small groups."""
    monkeypatch.setattr(passages, "GROUP_SUFFIXES", group)
    draw = random.Random(length)
    long = [draw.choice("abcdefghij") + str(draw.randrange(9)) for _ in range(400)]
    rows = []
    for i in range(60):
        at = draw.randrange(350)
        own = [draw.choice("ABC") for _ in range(draw.randint(0, 40))]
        rows.append((i, "\t".join(own + long[at : at + draw.choice([length - 1, length, 60])] + own[::-1])))
    rows += [(60, None), (61, ""), (62, "x " * 30_000), (63, "x " * 50 + "Y"), (64, "y z " * 30), (65, rows[3][1])]
    table = documents(rows).withColumnRenamed("n_chars", "n_words")
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"] or "") for r in passages.remove_repeated_passages(table, length).collect()}
    assert found == _expected(rows, length)


def test_odd_tables(documents):
    assert passages.remove_repeated_passages(documents([])).count() == 0
    text = " ".join(map(str, range(30)))
    rows = passages.remove_repeated_passages(documents([(1, text), (1, text), (None, text)])).collect()
    assert [r["n_removed"] for r in rows] == [0, 0, 0]


def test_many_groups(documents, monkeypatch):
    """More than 16 bits can number, with documents in several slices and columns named like those used inside."""
    draw = random.Random(1)
    rows = [(i, " ".join(str(draw.randrange(50)) for _ in range(300))) for i in range(450)]
    rows += [(500 + i, t) for i, (_, t) in enumerate(rows[:50])]
    monkeypatch.setattr(passages, "SLICE_ROWS", 40)
    monkeypatch.setattr(passages, "GROUP_SUFFIXES", sum(len(t) for _, t in rows) / 5 / 70_000)
    table = documents(rows).withColumnRenamed("lang", "_id").withColumnRenamed("source", "stretches")
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in passages.remove_repeated_passages(table).collect()}
    assert found == _expected(rows, 20)
