import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from callqa.llm import language_score
from callqa.llm.ngram_trie import EliasFano, NgramTrie


def _rows():
    draw = random.Random(5)
    follow = {w: draw.choices("abcdefghijklmnop", k=3) for w in "abcdefghijklmnop"}
    rows = []
    for i in range(200):
        word, words = draw.choice("abcdefghijklmnop"), []
        for _ in range(draw.randint(0, 60)):
            words.append(word + "" * 2)
            word = draw.choice(follow[word])
        rows.append((i, " ".join(words).upper()))
    return [*rows, (200, None), (201, "never seen words é É"), (202, "a b\t" * 20_000)]


@pytest.mark.parametrize("shard", [2_000_000, 700])
def test_word_counts_and_gain_over_them(documents, monkeypatch, shard):
    """Also with many small shards."""
    monkeypatch.setattr(language_score, "SHARD_PAIRS", shard)
    rows = _rows()
    table = documents(rows).withColumnRenamed("n_chars", "score")
    found = {r["doc_id"]: r for r in language_score.score_texts(table, F.col("doc_id") % 7 != 2).collect()}
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    counts = Counter(w for i, ws in words.items() if i % 7 != 2 for w in ws)
    total = sum(counts.values())
    assert found.keys() == words.keys()
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
        assert row["base_score"] == pytest.approx(base, rel=1e-9) and row["score"] < 0
    held_out = [found[i] for i in range(200) if i % 7 == 2]
    assert sum(r["score"] for r in held_out) > 0.8 * sum(r["base_score"] for r in held_out)


@pytest.mark.parametrize("share", [20_000, 12])
def test_pairs_never_seen_fall_back_on_the_count_of_their_word(documents, monkeypatch, share):
    """Whether or not a word is among the frequent ones."""
    monkeypatch.setattr(language_score, "FREQUENT_SHARE", share)
    monkeypatch.setattr(language_score, "SHARD_PAIRS", 50)
    rows = [(i, "the cat saw the dog " + "owl " * (i % 3) + ("elk" if i == 2 else "fox the")) for i in range(40)]
    rows += [(100 + i, t) for i, t in enumerate(["owl cat", "elk cat", "yak cat", "cat owl", "cat elk", "cat yak gnu", "the cat elk fox", "", "dog"])]
    words = {i: t.split() + [None] for i, t in rows}
    counts = Counter(w for i in range(40) for w in words[i])
    pairs = Counter(p for i in range(40) for p in zip(words[i], words[i][1:], strict=False))
    alone = lambda w: (counts[w] + 1) / (sum(counts.values()) + len(counts) + 1)
    after = lambda u, w: (pairs[u, w] or language_score.BACKOFF_COUNTS * alone(w)) / (counts[u] + language_score.BACKOFF_COUNTS)
    for r in language_score.score_texts(documents(rows), F.col("doc_id") < 100).collect():
        ws = words[r["doc_id"]]
        expected = math.log10(alone(ws[0])) + sum(math.log10(after(u, w)) for u, w in zip(ws, ws[1:], strict=False))
        assert r["score"] == pytest.approx(expected, abs=0.005 * len(ws)), ws


def test_odd_tables(documents):
    score = lambda rows, learns: language_score.score_texts(documents(rows), F.lit(learns)).collect()
    assert score([], True) == []
    assert score([(1, "a b")], False)[0]["n_known"] == 0
    rows = score([(1, "a b"), (1, "a b"), (None, "a")], True)
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["train_tokens"]) for r in rows) == [(0, 2, 8), (1, 3, 8), (1, 3, 8)]


def test_scores_do_not_depend_on_the_number_of_shards(documents, monkeypatch):
    """Also beyond what 16 bits can number, and with texts in several slices."""
    draw = random.Random(3)
    rows = [(i, " ".join(str(min(draw.randrange(1, 400), draw.randrange(1, 400))) for _ in range(400))) for i in range(170)]
    monkeypatch.setattr(language_score, "SLICE_ROWS", 10)
    found = []
    for pairs in (10**9, 1):
        monkeypatch.setattr(language_score, "SHARD_PAIRS", pairs)
        found.append({r["doc_id"]: r["score"] for r in language_score.score_texts(documents(rows), F.col("doc_id") % 7 != 2).collect()})
    assert found[0].keys() == found[1].keys() and all(found[1][i] == pytest.approx(s, abs=0.02 * 400) for i, s in found[0].items())
    assert sum(found[1].values()) == pytest.approx(sum(found[0].values()), rel=1e-3)


def test_rising_numbers_are_found_again():
    draw = np.random.default_rng(0)
    for size, top in ((1, 5), (3, 2**63), (1000, 1200), (1000, 2**64 - 1), (50_000, 2**60), (10, 0)):
        values = np.sort(draw.integers(0, top, size, dtype=np.uint64, endpoint=True))
        packed = EliasFano.pack(values)
        asked = np.concatenate([values, draw.integers(0, top, 300, dtype=np.uint64, endpoint=True)])
        asked = asked[asked <= values[-1]]
        assert (packed.at(np.arange(size)) == values).all() and (packed.successor(asked) == np.searchsorted(values, asked)).all()


def test_trie_on_disk_knows_its_pairs(tmp_path):
    draw = np.random.default_rng(1)
    pairs = np.unique(draw.integers(0, 2**20, (20_000, 2), dtype=np.uint64), axis=0)
    log = -8 * draw.random(len(pairs))
    NgramTrie.build(pairs[:, 0], pairs[:, 1].astype(np.uint32), log).save(str(tmp_path))
    trie = NgramTrie.open(str(tmp_path))
    found, near = trie.find(pairs[:, 0], pairs[:, 1].astype(np.uint32))
    assert found.all() and np.abs(near - log).max() < 8 / 255
    assert not trie.find(pairs[:, 0], pairs[:, 1].astype(np.uint32) + np.uint32(2**20))[0].any()
