"""Corpus jobs over a folder of tables, with the settings used in production.

Each takes the session and the folder that holds ``documents.parquet`` and its
sister tables, and reads the whole of the tables it works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangecover.llm import merge_dropout
from rangecover.llm.decontaminate import find_leaks
from rangecover.llm.identifiers import find_identifiers
from rangecover.llm.importance import Draw
from rangecover.llm.licenses import scan_licenses
from rangecover.llm.line_windows import drop_repeated_lines
from rangecover.llm.neighbours import nearest_neighbours
from rangecover.llm.repeats import without_repeats
from rangecover.llm.simhash import near_duplicate_groups
from rangecover.llm.token_lengths import default_ranks, length_histogram, with_token_count
from rangecover.llm.url_rules import judge_pages

#: Which parts of the example sites may be used.
PAGE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit keeps of the corpus, from one row for each encoded length."""
    return length_histogram(with_token_count(table(spark, folder, "documents"), default_ranks()))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without three-line passages that stood earlier."""
    return drop_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprints of four-word shingles, at most four bits apart."""
    return near_duplicate_groups(table(spark, folder, "documents"), shingle=4, radius=4)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and close wordings of known notices, for every document."""
    return scan_licenses(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by its own rule or that of its aliases."""
    return judge_pages(table(spark, folder, "pages"), PAGE_RULES)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document, and which are drawn: as large a share as was labelled good."""
    return Draw(table(spark, folder, "documents"), table(spark, folder, "labels")).decisions()


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold a passage of which benchmark item."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def tokens_with_merge_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens with a tenth of the merges skipped, and whether they decode to its text."""
    model = merge_dropout.default_model()
    encoded = merge_dropout.encode(table(spark, folder, "documents").select("doc_id", "text"), model, rate=0.1, seed=1)
    decoded = merge_dropout.decode(encoded, model)
    return decoded.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that stood earlier."""
    return without_repeats(table(spark, folder, "documents")).drop("kept")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, by its form or by the words before it."""
    return find_identifiers(table(spark, folder, "documents"))
