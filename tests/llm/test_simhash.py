import random
import re

import numpy as np
import xxhash

from callqa.llm.components import connected_components
from callqa.llm.simhash import near_duplicates


def _fingerprint(text):
    """Plain version, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints):
    """Smallest id reachable from each, by repeated comparison of all pairs."""
    label = {i: i for i in prints}
    while True:
        new = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == label:
            return label
        label = new


def test_groups_equal_plain_comparison(documents):
    draw = random.Random(7)
    words = ["Wort", "und", "über", "a\x1cb", "no break", "Text", "mehr", "noch"]
    texts = [" ".join(draw.choices(words, k=draw.choice([0, 1, 2, 3, 40, 400]))) for _ in range(80)]
    near = " ".join(draw.choices(words, k=1500)).split(" ")
    for _ in range(60):  # one large group of near copies
        near[draw.randrange(len(near))] = draw.choice(words)
        texts.append("\n".join(near))
    texts += [None, "", " \t", *texts[:5]]
    table = documents([(i * 3, t) for i, t in enumerate(texts)]).withColumnRenamed("lang", "fingerprint")
    found = {r["doc_id"]: r for r in near_duplicates(table).collect()}
    prints = {i * 3: _fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == _components(prints)


def test_odd_tables(documents):
    assert near_duplicates(documents([])).count() == 0
    assert [tuple(r) for r in near_duplicates(documents([(None, "a b"), (4, "a b"), (4, "a b")])).select("doc_id", "component_id").collect()] == [(4, 4)] * 2


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    order = np.random.default_rng(0).permutation(len(chain + star))
    links = spark.createDataFrame([(chain + star)[i] for i in order] + [(5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert {found[i] for i in range(101, 161)} == {100} and {found[i] for i in range(200, 260)} == {7}
