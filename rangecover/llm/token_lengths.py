"""Exact histogram of encoded document lengths, and what it answers.

The corpus is encoded once and aggregated by length. Sums over all longer
lengths then give, for any context limit, how many documents exceed it and
how many tokens stay when longer documents are cut there, without another
look at the texts.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the vocabulary's makers split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Between a word and a single space before the next one, no token crosses.
SEAM = re.compile(r"(?<=\S) (?=\S)")
PART = 500_000


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def _parts(text: str) -> Iterator[str]:
    """The text in parts that encode to the same tokens as the whole."""
    begin = 0
    while len(text) - begin > PART and (seam := SEAM.search(text, begin + PART)):
        yield text[begin : seam.start()]
        begin = seam.start()
    yield text[begin:] if begin else text


def with_token_count(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """One ``n_tokens`` for each document; null and empty texts have 0."""
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks).encode_ordinary
        for batch in batches:
            n = [sum(len(encode(part)) for part in _parts(text.as_py() or "")) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(n, pa.int64())], ["n_tokens"])

    return docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs, read as a context limit of that many tokens.

    ``documents`` have exactly ``n_tokens``. ``documents_longer`` and
    ``tokens_longer`` describe those above the limit, ``share_up_to`` is the
    length's quantile, and ``tokens_kept`` is the corpus total once longer
    documents are cut at the limit. An empty table gives no rows. The ordered
    window sees one row for each distinct length, never the documents.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.orderBy(F.desc("n_tokens")).rowsBetween(0, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("documents")
    rows = counts.select(
        "n_tokens",
        "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_longer"),
        F.sum("documents").over(up_to).alias("documents_up_to"),
        F.sum(tokens).over(up_to).alias("tokens_up_to"),
    )
    share = F.col("documents_up_to") / (F.col("documents_up_to") + F.col("documents_longer"))
    kept = F.col("tokens_up_to") + F.col("n_tokens") * F.col("documents_longer")
    return rows.select("n_tokens", "documents", "documents_longer", "tokens_longer", share.alias("share_up_to"), kept.alias("tokens_kept"))


def totals_at(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """``context_limit, documents_longer, tokens_kept`` for any limits, occurring or not."""
    rows = histogram.select("n_tokens", "documents", F.explode(F.array(*[F.lit(x).cast("long") for x in limits])).alias("context_limit"))
    over = F.col("n_tokens") > F.col("context_limit")
    return rows.groupBy("context_limit").agg(
        F.sum(F.when(over, F.col("documents")).otherwise(0)).alias("documents_longer"),
        F.sum(F.least("n_tokens", "context_limit") * F.col("documents")).alias("tokens_kept"),
    )


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents don't exceed."""
    return histogram.where(F.col("share_up_to") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
