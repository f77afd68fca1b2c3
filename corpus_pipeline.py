"""Turning raw documents into token ids for training, in five stages.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last adds token ids.  ``run`` writes the result of
every stage to the session's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callqa.llm.bpe import decode_ids, encode_texts
from callqa.llm.decontaminate import find_benchmark_leaks
from callqa.llm.language import UNKNOWN, fit_language_model, identify_language
from callqa.llm.line_dedup import drop_shared_lines, insert_documents
from callqa.llm.simhash import near_duplicates
from callqa.llm.staging import staged


def _packed(docs: DataFrame) -> DataFrame:
    """Each document as one column, so that columns of any name stay apart from those that operators add."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))


def _unpacked(found: DataFrame, docs: DataFrame, **changed: str) -> DataFrame:
    """The columns of ``docs`` again, with those in ``changed`` taken from ``found``."""
    own = {f.name: F.col("document").getField(f.name) for f in docs.schema}
    new = {name: F.col(column).cast(docs.schema[name].dataType) for name, column in changed.items()}
    return found.select(*(column.alias(name) for name, column in (own | new).items()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language, such as those without letters; ``lang`` becomes the language found.

    If no document says its language, none can be learnt: then only texts that
    are null or without letters go, and ``lang`` stays as it is.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(_packed(docs).select("document", "document.text"), model).where(F.col("lang_pred") != UNKNOWN)
    return _unpacked(found, docs, lang="lang_pred")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that a smaller document holds too; documents of which no line is left go."""
    rows = _packed(docs).select("document", "document.doc_id", "document.text")
    cleaned = drop_shared_lines(insert_documents(None, rows), rows).where("n_dropped < n_lines")
    return _unpacked(cleaned.withColumn("n_chars", F.char_length("text")), docs, text="text", n_chars="n_chars")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id."""
    others = near_duplicates(docs, shingle_words=3, radius=2).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    leaks = find_benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``; ``text`` becomes what these decode to, which is the same text."""
    encoded = encode_texts(_packed(docs).select(F.col("document").dropFields("text").alias("document"), "document.text"))
    decoded = decode_ids(encoded.drop("text")).withColumn("text", F.col("decoded").cast("string"))
    kept = docs.drop("n_tokens", "token_ids")
    columns = [F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in kept.columns]
    return decoded.select(*columns, F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a folder after all stages."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
