import random

import pytest

import corpus_pipeline
from callqa.llm import queries


def _text(seed, words=60):
    draw = random.Random(seed)
    return "\n".join(" ".join(draw.choices("all of the words here are quite plain and often used by many people".split(), k=10)) for _ in range(words // 10))


QUESTION = "What remains when seven green boats leave a harbour that held nineteen of them before the storm came in from the west?"
ROWS = [
    (1, _text(1)), (2, _text(2)), (3, "1234 !!"), (4, None), (5, _text(1)), (6, _text(6) + " " + QUESTION),
    (7, _text(2).split("\n")[0] + "\n" + _text(7)), (8, _text(8, 2000)), (9, _text(8, 2000).replace(" ", "  ")),
]


@pytest.fixture
def folder(documents, spark, tmp_path):
    documents(ROWS).selectExpr("doc_id", "text", "'en' lang", "'site' source", "char_length(text) n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(rows) == [1, 2, 7, 8]
    assert rows[7]["text"] == _text(7) and rows[7]["n_chars"] == len(_text(7))
    assert rows[1]["text"] == _text(1) and rows[1]["n_tokens"] == len(rows[1]["token_ids"]) > 0


def test_stages_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_other_columns_pass_unchanged(spark, folder):
    """Also those named like columns that the stages use."""
    extra = ["score", "lang_pred", "n_lines", "n_dropped", "_id", "dropped", "own", "document", "decoded", "component_id", "fingerprint"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *(f"concat('{name} ', doc_id) AS {name}" for name in extra))
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        assert found.columns[: len(docs.columns)] == docs.columns
        rows = found.select("doc_id", *extra).collect()
        assert rows and all(r[name] == f"{name} {r['doc_id']}" for r in rows for name in extra)


def test_documents_without_a_language_are_kept(spark, documents):
    docs = documents([*ROWS, (10, "é"), (11, "")])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.dtypes == docs.dtypes
    assert sorted((r["doc_id"], r["lang"]) for r in kept.collect()) == [(i, None) for i in (1, 2, 5, 6, 7, 8, 9, 10)]


def test_queries_return_every_document(spark, folder):
    spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    for query in (
        queries.list_personal_data, queries.drop_repeated_passages, queries.judge_quality, queries.predict_language, queries.group_near_duplicates,
        queries.score_documents, queries.drop_repeated_lines, queries.tokenize_documents,
    ):
        assert sorted(r["doc_id"] for r in query(spark, folder).collect()) == [i for i, _ in ROWS], query
