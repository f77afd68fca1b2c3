import random

from pyspark.sql import functions as F

from callqa.llm.language import fit_language_model, identify_language

SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["zu", "öt", "ße"], "cc": ["qui", "eau", "lo"]}


def _texts(count, seed):
    """Made-up words of three invented languages."""
    draw = random.Random(seed)
    for i in range(count):
        lang = draw.choice(sorted(SYLLABLES))
        words = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(draw.randint(5, 60))]
        yield i, " ".join(words).capitalize() + ".", lang


def test_held_out_texts_are_recognised(spark):
    table = spark.createDataFrame(list(_texts(600, 1)), "doc_id long, text string, lang string")
    model = fit_language_model(table.where("doc_id % 3 <> 1"))
    found = identify_language(table.where("doc_id % 3 = 1").withColumn("score", F.lit("clash")), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found) > 0
    assert all(0 <= r["score"] <= 1 for r in found)


def test_texts_without_letters_are_undetermined(spark):
    table = spark.createDataFrame(list(_texts(60, 2)), "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (6, "½ ² 10 Ⅷ"), (4, "漢字"), (5, "kalomi " * 40_000)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in identify_language(odd, fit_language_model(table)).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 6)] == ["und"] * 4 and found[1]["score"] == 0
    assert found[4]["lang_pred"] in SYLLABLES and found[5]["lang_pred"] == "aa"


def test_no_labelled_text_means_no_model(spark):
    empty = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert fit_language_model(empty) is None
    assert identify_language(empty, None).first()["lang_pred"] == "und"
