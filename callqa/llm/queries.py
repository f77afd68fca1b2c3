"""Ready-made runs of the corpus operators over the tables of a folder.

Each function takes the session and a folder with one Parquet dataset per
table, applies one operator to every row of its table, and returns a compact
result: ids, counts, and digests in place of whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callqa.llm.bpe import decode_ids, encode_texts
from callqa.llm.collocations import mine_collocations
from callqa.llm.decontaminate import find_benchmark_leaks
from callqa.llm.language import fit_language_model, fold, identify_language
from callqa.llm.language_score import score_texts
from callqa.llm.line_dedup import drop_shared_lines, insert_documents
from callqa.llm.neighbours import nearest_neighbours
from callqa.llm.passages import remove_repeated_passages
from callqa.llm.personal_data import KINDS, find_personal_data, fit_field
from callqa.llm.quality import fit_classifier, judge_documents
from callqa.llm.simhash import near_duplicates
from callqa.llm.url_filter import judge_urls

URL_RULES = "SELECT * FROM VALUES ('net/', 'block'), ('example.net/en/', 'allow'), ('example.com/de/', 'block'), ('org/fr/', 'allow') AS rules(entry, verdict)"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _sha256(column: Column) -> Column:
    return F.sha2(column.cast("binary"), 256)


def list_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern matches, and the places of all findings."""
    documents = _table(spark, root, "documents")
    found = find_personal_data(documents, fit_field(documents))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    certain = F.filter("spans", lambda s: s["certain"])
    kinds = F.transform(certain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, _sha256(written(certain)).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages of 20 words or more that occurred earlier."""
    cut = remove_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"), length=20)
    return cut.select("doc_id", "n_words", "n_removed", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is good and that it is toxic, and whether to keep it.

    A source is the site; its documents in one language are a section of it.
    """
    documents = _table(spark, root, "documents")
    classifier = fit_classifier(documents, _table(spark, root, "labels"), ("quality", "toxic"))
    judged = judge_documents(documents, classifier, ("quality", "toxic"), ("source", "lang"))
    return judged.withColumn("keep", F.coalesce((F.col("quality") >= 0.5) & (F.col("toxic") < 0.4), F.lit(True)))


def predict_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from two thirds of those with a known one."""
    documents = _table(spark, root, "documents")
    model = fit_language_model(documents.where(fold("doc_id", 3) != 1))
    predicted = identify_language(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most two differing bits."""
    groups = near_duplicates(_table(spark, root, "documents"), shingle_words=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learnt from six sevenths of them."""
    scored = score_texts(_table(spark, root, "documents"), fold("doc_id", 7) != 2)
    return scored.withColumn("held_out", fold("doc_id", 7) == 2)


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines of ten characters or more that a smaller document holds too."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    cleaned = drop_shared_lines(insert_documents(None, documents), documents)
    return cleaned.select("doc_id", "n_lines", "n_dropped", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def find_leaked_questions(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds a benchmark question, with the question and how much of it was found."""
    return find_benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    return nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, neighbours=20)


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = encode_texts(_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    return decode_ids(encoded).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and verdict of every page's URL, and the rule that decided it."""
    return judge_urls(_table(spark, root, "pages").select("page_id", "url"), spark.sql(URL_RULES)).drop("url")


def list_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language that are used most beyond what their words suggest."""
    return mine_collocations(_table(spark, root, "documents").select("lang", "text")).withColumnRenamed("group", "lang")
