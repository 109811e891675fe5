"""From raw documents to training tokens.

Each stage reads what the one before it wrote: low-quality and toxic documents
go, then lines that stood in earlier documents, then near duplicates, then
documents with benchmark passages. What is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangecover.llm import merge_dropout
from rangecover.llm.decontaminate import without_leaks
from rangecover.llm.importance import clean_documents
from rangecover.llm.line_windows import drop_repeated_lines
from rangecover.llm.simhash import one_of_each_group
from rangecover.sources.workspace import fresh_location


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are no less like the labelled good ones than those are themselves."""
    return clean_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without three-line passages that stood earlier; ``n_chars``, if there, tells the new length."""
    lines = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        lines = lines.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return lines.select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints are at most four bits apart."""
    return one_of_each_group(docs, shingle=4, radius=4).select(docs.columns)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their tokens, a tenth of the merges skipped."""
    return merge_dropout.encode(docs, merge_dropout.default_model(), rate=0.1, seed=1)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", unseen_benchmarks),
    ("SentencePiece encoding and decoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents.parquet``, each written as a table of its own."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        location = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
