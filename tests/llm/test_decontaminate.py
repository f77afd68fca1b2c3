import random

from callqa.llm import decontaminate
from callqa.llm.decontaminate import find_benchmark_leaks

QUESTION = "Anna has 12 apples and gives 5 apples to Robert. Then Robert walks 3 miles to the market and sells them. How much money does Robert get for 5 apples?"
CHANGED = "Maria has 90 apples and gives 31 apples to Omar. Then Omar walks 8 km to the market and sells them. How much money does Omar get for 31 apples?"
#: The second and third mention disagree with the first in almost every placeholder.
MIXED = "Maria has 90 apples and gives 31 apples to Omar. Then Clara walks 8 km to the market and sells them. How much money does Peter get for 77 apples?"
OTHER = "The market opens early, and whoever has apples brings them there before the sun is up."


def _leaks(spark, documents, rows, questions=((1, QUESTION), (2, None), (3, "too short"), (3, "too short"))):
    benchmark = spark.createDataFrame(list(questions), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in find_benchmark_leaks(documents(rows), benchmark).collect()}


def test_changed_values_are_seen_through(spark, documents):
    rows = [(1, OTHER + " " + QUESTION + " " + OTHER), (2, f"{OTHER}\n{CHANGED}"), (3, OTHER), (4, None), (5, ""), (None, QUESTION)]
    assert _leaks(spark, documents, rows) == {(1, 1), (2, 1)}


def test_letter_case_and_noise_do_not_hide_a_question(spark, documents):
    rows = [(1, QUESTION.upper()), (2, QUESTION.lower()), (3, QUESTION.replace(" ", " *** ")), (4, "filler words " * 50_000 + QUESTION), (5, QUESTION), (5, QUESTION)]
    assert _leaks(spark, documents, rows) == {(i, 1) for i in range(1, 6)}


def test_values_must_agree_over_the_passage(spark, documents):
    assert _leaks(spark, documents, [(1, MIXED), (2, CHANGED)]) == {(2, 1)}


def test_each_version_in_a_document_has_its_own_values(spark, documents):
    """Versions with other values, also with values of more words, back to back or with text between them."""
    second = "Clara has 44 apples and gives 17 apples to Peter. Then Peter walks 6 yards to the market and sells them. How much money does Peter get for 17 apples?"
    longer = second.replace("Clara", "Clara Jane")
    rows = [(1, f"{CHANGED} {second}"), (2, f"{second}\n{OTHER}\n{CHANGED}"), (3, f"{CHANGED} {longer} {QUESTION.replace('12', '13').replace('5', '7')}"), (4, f"{MIXED} {OTHER} {MIXED}")]
    assert _leaks(spark, documents, rows) == {(1, 1), (2, 1), (3, 1)}


def test_part_of_a_question_is_no_leak(spark, documents):
    assert _leaks(spark, documents, [(1, QUESTION[: len(QUESTION) // 2])]) == set()
    assert _leaks(spark, documents, []) == set()
    assert _leaks(spark, documents, [(1, QUESTION)], questions=()) == set()


def test_small_screen_changes_nothing(spark, documents, monkeypatch):
    """With very many questions, most windows pass the screen and the join decides."""
    draw = random.Random(7)
    words = [a + b for a in "bdfgklmn" for b in ("arno", "ilso", "umpet", "ebrak", "olin")]
    texts = [" ".join(draw.choices(words, k=25)) for _ in range(40)]
    table = documents([(i, " ".join(draw.choices(words, k=30)) + " " + texts[i] if i % 3 else texts[i - 1][:60]) for i in range(40)])
    questions = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    found = lambda: sorted(map(tuple, decontaminate.find_benchmark_leaks(table, questions).collect()))
    expected = [(i, i, 1.0) for i in range(40) if i % 3]
    assert found() == expected
    monkeypatch.setattr(decontaminate, "LARGEST_SCREEN", 1 << 7)
    assert found() == expected
