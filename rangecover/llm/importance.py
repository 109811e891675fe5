"""Choosing training text by importance resampling.

Two generative models are counted over hashed n-grams: one of the target text
(labelled good and harmless), one of the whole corpus. The n-grams are single
words, runs of punctuation, doublings of a word and, for a draw, all pairs of
neighbouring words. The log
ratio of a document's likelihood under both is its importance. Adding Gumbel
noise and keeping the k largest values draws k documents without replacement
in proportion to their importance (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023). To clean a corpus, no number is drawn:
all documents stay that are not less like the target than labelled good ones.
That is judged without word pairs, since good text that isn't labelled has unusual ones too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangecover.llm.arrow import groups, utf8
from rangecover.sources.workspace import checkpoint_root

#: Buckets for words, and again as many for word pairs.
BUCKETS = 1 << 20

#: Shares of words that differ by less than this factor (as a logarithm) count as equal.
LEAST_RATIO = 2.0

#: Added to the found and to the expected number of each word pair in the target text. Most
#: pairs are rare, and it says little that a rare one is missing there.
PAIR_PRIOR = 200

#: At most so many labelled documents make the target model.
MAX_LABELLED = 100_000

#: The share of labelled good documents that may fall below the cut-off for clean text.
STRAYS = 0.001

TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|[^\s0-9a-z\x80-\xff]+")
CHUNK = 2_000_000

#: The bucket of all pairs in which a word follows itself.
DOUBLED = 0


def ngram_buckets(texts: list[bytes], pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of the texts, and the text each belongs to.

    With ``pairs``, every two neighbouring words of a text have a bucket from ``BUCKETS`` on too.
    """
    tokens = [TOKEN.findall(text.lower()) for text in texts]
    owners = np.repeat(np.arange(len(texts)), [len(t) for t in tokens])
    hashes = np.fromiter((crc32(word) for words in tokens for word in words), np.uint32, len(owners))
    first = np.flatnonzero(owners[1:] == owners[:-1])
    doubled = first[hashes[first] == hashes[first + 1]]
    words = hashes.astype(np.int64) % (BUCKETS - 1) + 1
    buckets, places = [words, np.full(len(doubled), DOUBLED)], [owners, owners[doubled]]
    if pairs:
        both = (hashes[first].astype(np.uint64) << np.uint64(32)) | hashes[first + 1]
        mixed = (both * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        buckets.append(mixed.astype(np.int64) % BUCKETS + BUCKETS)
        places.append(owners[first])
    return np.concatenate(buckets), np.concatenate(places)


def _bucket_counts(docs: DataFrame, pairs: bool) -> DataFrame:
    """``bucket, n, n_target`` over ``text, target``: every task adds up its own documents first."""

    size = 2 * BUCKETS if pairs else BUCKETS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, target = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            texts, good = utf8(batch.column(0)), np.array(batch.column(1).to_pylist(), dtype=bool)
            for a, b in groups([len(t) for t in texts], CHUNK):
                buckets, owners = ngram_buckets(texts[a:b], pairs)
                every += np.bincount(buckets, minlength=size)
                target += np.bincount(buckets[good[a:b][owners]], minlength=size)
        at = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(every[at]), pa.array(target[at])], ["bucket", "n", "n_target"])

    counts = docs.mapInArrow(count, "bucket long, n long, n_target long")
    return counts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))


def log_ratios(docs: DataFrame, pairs: bool = False) -> np.ndarray:
    """For each bucket, the log of its share in the target text over its share in all text.

    The median word of the target text counts as neutral, so that a longer
    text isn't better for its length. The model has a fixed number of buckets,
    whatever the corpus.
    """
    rows = _bucket_counts(docs, pairs).toArrow()
    every, target = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    at = rows["bucket"].to_numpy()
    every[at], target[at] = rows["n"].to_numpy(), rows["n_target"].to_numpy()
    words = _word_ratios(every[:BUCKETS], target[:BUCKETS])
    return np.concatenate([words, _pair_ratios(every[BUCKETS:], target[BUCKETS:])]) if pairs else words


def _word_ratios(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    if not target.sum():
        return np.zeros(BUCKETS)
    expected = (every + 1) / (every.sum() + BUCKETS) * target.sum()
    ratio = np.log((target + 1) / (expected + 1))
    order = np.argsort(ratio)
    ratio -= ratio[order][np.searchsorted(np.cumsum(target[order]), target.sum() / 2)]
    return np.where(np.abs(ratio) < LEAST_RATIO, 0.0, ratio)


def _pair_ratios(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    if not target.sum():
        return np.zeros(BUCKETS)
    return np.log((target + PAIR_PRIOR) / (every / every.sum() * target.sum() + PAIR_PRIOR))


def with_importance(docs: DataFrame, weights: np.ndarray, seed: int) -> DataFrame:
    """``docs`` with ``importance``, the summed log ratios of a text's n-grams, and the noisy ``priority``."""
    pairs = len(weights) > BUCKETS
    text, names = docs.columns.index("text"), [*docs.columns, "importance"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out = utf8(batch.column(text)), np.zeros(batch.num_rows)
            for a, b in groups([len(t) for t in texts], CHUNK):
                buckets, owners = ngram_buckets(texts[a:b], pairs)
                out[a:b] = np.bincount(owners, weights[buckets], minlength=b - a)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], names)

    scored = docs.mapInArrow(score, docs.withColumn("importance", F.lit(0.0)).schema)
    return scored.withColumn("priority", F.col("importance") + gumbel(F.lit(seed), F.col("doc_id")))


def rows_where(docs: DataFrame, weights: np.ndarray, seed: int, kept: Column) -> DataFrame:
    """The rows of ``docs`` whose ``importance`` or ``priority`` meets a condition, with their own columns alone.

    Other columns go by numbers meanwhile, since they may have those very names.
    """
    names = [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)]
    return with_importance(docs.toDF(*names), weights, seed).where(kept).select(names).toDF(*docs.columns)


def gumbel(*key: Column) -> Column:
    """Standard Gumbel noise that depends on the key alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def threshold_of_largest(rows: DataFrame, value: str, k: int) -> float | None:
    """The k-th largest value, found by counting in ever finer steps of the value's range.

    Each pass counts rows in 4,096 equal steps and goes on within the step that
    holds the k-th, so only counts reach the driver.
    """
    low, high, n = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    if k <= 0 or not n:
        return None
    if k >= n:
        return low
    while high > low:
        width = (high - low) / 4096
        if low + width == low or high - width == high:
            break
        step = F.least(F.floor((F.col(value) - low) / width), F.lit(4095))
        inside = rows.where(F.col(value).between(low, high)).groupBy(step.alias("step"))
        counts = sorted(inside.agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect(), reverse=True)
        for _, n, a, b in counts:
            if k <= n:
                low, high = a, b
                break
            k -= n
        if k == 1:
            return high
        if k == n:
            return low
    return low


def judged_documents(labels: DataFrame) -> DataFrame:
    """``doc_id, good`` of labelled documents.

    Good means quality 1 and not toxic; null or missing labels say nothing, and
    of several labels of one document the worst counts.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min(good).alias("good"))


def _targets(judged: DataFrame) -> DataFrame:
    return judged.where("good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED).select("doc_id", F.lit(True).alias("target"))


def fitted_weights(docs: DataFrame, targets: DataFrame, pairs: bool = False) -> np.ndarray:
    """The log ratios of ``docs``, with those in ``targets`` as the target text."""
    marked = docs.select("doc_id", "text").join(F.broadcast(targets), "doc_id", "left")
    return log_ratios(marked.select("text", F.coalesce("target", F.lit(False)).alias("target")), pairs)


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All rows of ``docs`` that are no less important than labelled good documents are.

    The cut-off leaves out at most ``STRAYS`` of the labelled good documents and
    is never above 0, the importance of a text that nothing speaks against. How
    many rows stay depends on the rows alone. Without good labels all stay.
    """
    checkpoint_root(docs.sparkSession)
    targets = _targets(judged_documents(labels))
    weights = fitted_weights(docs, targets)
    known = docs.select("doc_id", "text").join(F.broadcast(targets), "doc_id")
    known = with_importance(known, weights, seed=0).select("importance").checkpoint()
    n = known.count()
    least = threshold_of_largest(known, "importance", n - int(STRAYS * n))
    if least is None:
        return docs
    return rows_where(docs, weights, 0, F.col("importance") >= min(least, 0.0))


class Draw:
    """A fitted model and the draw it makes from ``docs``.

    ``keep`` is the share of documents to draw; by default the share of good
    ones among the labelled. Empty and null texts have importance 0. Repeated
    rows get the same noise and the same decision, so ties at the last place are
    all kept.
    Without any good label every document has importance 0 and the draw is
    uniform; without any label all are kept.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, seed: int = 7, keep: float | None = None):
        checkpoint_root(docs.sparkSession)
        self.docs, self.seed = docs, seed
        judged = judged_documents(labels)
        n, n_good = judged.agg(F.count("*"), F.count_if("good")).first()
        self.weights = fitted_weights(docs, _targets(judged), pairs=True)
        self.scored = with_importance(docs.select("doc_id", "text"), self.weights, seed).drop("text").checkpoint()
        share = keep if keep is not None else n_good / n if n else 1.0
        self.least = threshold_of_largest(self.scored, "priority", round(share * self.scored.count()))
        self.is_kept = F.lit(False) if self.least is None else F.col("priority") >= self.least

    def decisions(self) -> DataFrame:
        """``doc_id, importance, priority, kept`` for every row."""
        return self.scored.withColumn("kept", self.is_kept)

    def documents(self) -> DataFrame:
        """The drawn rows with all their columns; scored once more, which is cheaper than a join of texts."""
        return rows_where(self.docs, self.weights, self.seed, self.is_kept)
