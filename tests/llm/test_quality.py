import random

from callqa.llm.quality import fit_classifier, judge_documents

WORDS = "plain words that any text may hold in some order or other".split()


def _documents(spark, count=900):
    """Made-up texts: bad ones carry odd symbols, and nearly all documents of one site are bad."""
    draw = random.Random(8)
    rows, labels = [], []
    for i in range(count):
        site = draw.choice(["good", "bad", "mixed"])
        good = draw.random() < {"good": 0.95, "bad": 0.05, "mixed": 0.5}[site]
        words = draw.choices(WORDS, k=30)
        rows.append((i, " ".join(w if good else f"{w}$$$" for w in words), site, "en" if i % 2 else None))
        labels.append((i, int(good)))
    # The same text without any evidence, on sites large and small.
    rows += [(count + k, "hm", site, "en") for k, site in enumerate(["good", "bad", "seen once", None])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_evidence_and_site_share_the_decision(spark):
    table, labels = _documents(spark)
    model = fit_classifier(table, labels.where("doc_id % 3 > 0"), ["quality"])
    found = {r["doc_id"]: r["quality"] for r in judge_documents(table, model, ["quality"], ["source", "lang"]).collect()}
    truth = [(r["doc_id"], r["quality"]) for r in labels.where("doc_id % 3 = 0").collect()]
    assert sum((found[i] >= 0.5) == bool(q) for i, q in truth) >= 0.97 * len(truth)
    good, bad, once, nowhere = (found[900 + k] for k in range(4))
    assert good > once > bad and good > nowhere > bad


def test_odd_tables(spark):
    table, labels = _documents(spark, 60)
    assert fit_classifier(table, labels.limit(0), ["quality"]) is None
    assert {r["quality"] for r in judge_documents(table, None, ["quality"], ["source"]).collect()} == {None}
    model = fit_classifier(table, labels, ["quality"])
    odd = spark.createDataFrame([(1, None, None), (1, None, None), (2, "", "x"), (3, "word " * 200_000, "x")], "doc_id long, text string, source string")
    rows = judge_documents(odd, model, ["quality"], ["source"]).collect()
    assert sorted(r["doc_id"] for r in rows) == [1, 1, 2, 3] and all(0 <= r["quality"] <= 1 for r in rows)
    assert judge_documents(odd.limit(0), model, ["quality"], ["source"]).count() == 0
