"""The trained recogniser and evaluator, on calls and annotations made up for the tests and on texts set aside."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from callqa.operators import recogniser, results
from callqa.plans import jobs
from callqa.sources.tables import Tables
from tests.conftest import data_dir


def test_recogniser_finds_unseen_names_from_context():
    draw = random.Random(1)
    name = lambda: "".join(draw.choices(["ka", "lo", "mi", "ren", "tu"], k=3)).capitalize()
    texts = []
    for _ in range(300):
        a, b = name(), name()
        text = f"my name is {a} {b} and the {name()} router broke"
        texts.append((text, [("PERSON", 11, 11 + len(a) + 1 + len(b))]))
    trained = recogniser.Recogniser(texts)
    assert [f[:3] for f in trained.find("well, my name is Zoé Quux and the Vendor router broke")] == [("PERSON", 17, 25)]
    assert trained.find("") == [] and trained.find("my name is Mm") == []


def test_words_of_many_texts_equal_a_plain_search():
    texts = ["Ab cd_1, É½² x", "", "  ", "it's 3.5\n q🙂z", "Ab"]
    words = recogniser.Words(texts)
    plain = [(i, *m.span()) for i, text in enumerate(texts) for m in re.finditer(r"\w+|[^\w\s]", text)]
    assert list(zip(words.text.tolist(), words.start.tolist(), words.end.tolist(), strict=True)) == plain
    alone = np.concatenate([recogniser.Words([text]).marks for text in texts])
    assert (words.marks == alone).all()
    assert list(recogniser._slabs(["x" * 400_000, "y" * 200_000, "z" * 900_000, ""])) == [(0, 1), (1, 2), (2, 3), (3, 4)]


def test_labels_of_many_texts_equal_a_plain_search_for_the_best_sequence():
    draw = np.random.default_rng(4)
    log = np.log(draw.dirichlet(np.full(recogniser.LABELS, 0.3), 3000) + 1e-9)
    text = np.sort(draw.integers(0, 40, len(log)))
    allowed = np.array([[b == 0 or b % 2 == 1 or a in (b - 1, b) for b in range(recogniser.LABELS)] for a in range(recogniser.LABELS)])
    total = 0.0
    for n in np.unique(text):
        rows = log[text == n]
        best = np.where(allowed[0], rows[0], -np.inf)
        for row in rows[1:]:
            best = np.where(allowed, best[:, None], -np.inf).max(axis=0) + row
        total += best.max()
    found = recogniser.best_labels(log, text)
    before = np.where(np.diff(text, prepend=-1) > 0, 0, np.roll(found, 1))
    assert allowed[before, found].all()
    assert np.isclose(log[np.arange(len(log)), found].sum(), total)


def test_recogniser_reaches_its_quality_on_texts_set_aside(spark, tmp_path):
    root, state = data_dir("sf0.1"), str(tmp_path / "entities")
    found = jobs.find_annotated_entities(spark, root, state)
    control = Tables(spark, root).annotated_texts.filter("is_control")
    truth = {(r.text_id, s.entity_type, s.start, s.end) for r in control.collect() for s in r.spans}
    own = {tuple(r)[:4] for r in found.join(control.select("text_id"), "text_id", "left_semi").collect()}
    assert 2 * len(truth & own) / (len(truth) + len(own)) >= 0.8
    assert all(r.precision > 0.7 and r.recall > 0.7 for r in spark.read.parquet(f"{state}/quality").collect())


def test_answers_agree_with_reviews_they_were_not_learnt_from(spark, tmp_path):
    root, state = data_dir("sf0.1"), str(tmp_path / "evaluation")
    t = Tables(spark, root)
    answers = jobs.evaluate_pending_calls(spark, root, state)
    parsed = results.parse_model_answers(answers.withColumn("received_at", F.lit("2024-10-15").cast("timestamp")))
    assert parsed.filter("not payload_ok").count() == 0
    reviews = t.call_reviews.select("script_guid", F.lower("evaluation_tag").alias("tag"), F.col("status").alias("reviewed"))
    share = parsed.join(reviews, ["script_guid", "tag"]).agg(F.avg((F.col("status") == F.col("reviewed")).cast("int")).alias("x"), F.count("*").alias("n")).first()
    assert share.n > 500 and share.x >= 0.85
    assert spark.read.parquet(f"{state}/agreement").agg(F.avg("agreement")).first()[0] >= 0.8
