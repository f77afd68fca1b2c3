import random

import numpy as np

from callqa.llm.cuckoo import CuckooFilter
from callqa.llm.line_dedup import delete_documents, drop_shared_lines, insert_documents

BLANKS = " \t\n\v\f\r"


def _expected(rows, held=None):
    """Plain version: the lines left of each document, given those in ``held``."""
    keys = lambda text: [line.strip(BLANKS).lower() for line in (text or "").split("\n")]
    holders = {}
    for i, text in held if held is not None else rows:
        for key in keys(text):
            if len(key) >= 10:
                holders.setdefault(key, set()).add(i)
    shared = {k: min(v) for k, v in holders.items() if len(v) > 1}
    return {i: [line for line, k in zip((text or "").split("\n"), keys(text), strict=True) if shared.get(k, i) == i] for i, text in rows}


def _found(table):
    rows = table.collect()
    for r in rows:
        assert r["n_lines"] - r["n_dropped"] == (r["text"] or "").count("\n") + 1 or r["n_lines"] == r["n_dropped"]
    return {r["doc_id"]: (r["text"] or "").split("\n") for r in rows}


def _rows():
    draw = random.Random(4)
    lines = [f"line number {i} " for i in range(30)] + ["short", "", "\tLINE number 7", "exactly 10", "ééééééééé", "éééééééééé", "a\x00 zero byte inside"]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(1, 8)))) for i in range(60)]
    return [*rows, (60, None), (61, ""), (62, "line number 3 \n" * 20_000)]


def test_shared_lines_stay_in_the_smallest_document(documents):
    rows = _rows()
    table = documents(rows).withColumnRenamed("n_chars", "n_lines")
    kept = _found(drop_shared_lines(insert_documents(None, table), table))
    assert kept == {i: lines or [""] for i, lines in _expected(rows).items()}


def test_deletion_reverses_insertion(documents):
    """Documents that came later and went again leave no trace; deleting a line's only other holder frees it."""
    rows = _rows()
    first, later = rows[::2], rows[1::2]
    index = insert_documents(insert_documents(None, documents(first)), documents(later))
    gone = documents(later[:10])
    index = delete_documents(index, gone)
    left = [r for r in rows if r not in later[:10]]
    table = documents(left)
    assert _found(drop_shared_lines(index, table)) == {i: lines or [""] for i, lines in _expected(left).items()}
    fresh = insert_documents(None, table)
    assert {tuple(r) for r in index.shared.collect()} == {tuple(r) for r in fresh.shared.collect()}


def test_repeated_rows_are_one_document(documents):
    rows = [(1, "a line that is long"), (1, "a line that is long")]
    assert _found(drop_shared_lines(insert_documents(None, documents(rows)), documents(rows))) == {1: ["a line that is long"]}
    assert drop_shared_lines(insert_documents(None, documents([])), documents([])).count() == 0


def test_filter_holds_what_is_inside_and_forgets_what_left():
    random = np.random.default_rng(1)
    for size in (1, 7, 13, 5000):
        keys, more = random.integers(0, 2**64, (2, size), dtype=np.uint64)
        held = CuckooFilter()
        held.insert(keys)
        held.insert(more)
        assert held.holds(keys).all() and held.holds(more).all()
        held.remove(keys)
        assert held.holds(more).all() and held.holds(keys).mean() < 0.01
