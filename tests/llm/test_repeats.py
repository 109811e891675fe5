"""Repeated passages against a plain scan of all strings; texts are made up for the tests."""

import hashlib
import random

import pytest
from rangecover.llm import repeats as R


def plain(docs, n=100):
    seen, out = set(), {}
    for i, t in docs:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for s in range(len(b) - n + 1):
            if b[s : s + n] in seen:
                gone[s : s + n] = b"\1" * n
            seen.add(b[s : s + n])
        left = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[i] = (len(b), len(b) - len(left), runs, hashlib.sha256(left).hexdigest())
    return out


@pytest.mark.parametrize("most", [4096, 3])
def test_matches_plain_scan(spark, monkeypatch, most):
    monkeypatch.setattr(R, "MOST", most)
    rng = random.Random(7)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(60, 400))) for _ in range(12)]
    texts = []
    for _ in range(80):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choice("abcd") for _ in range(rng.randrange(80))) for _ in range(5)]
        texts.append("".join(p[rng.randrange(40) :] for p in parts))
    texts += [None, "", "x" * 99, "x" * 100, "x" * 700, "ab" * 300, texts[3], "x" * 101]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, version int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in R.without_repeats(frame).collect()}
    assert got == plain(docs)


def test_passages_that_only_repeat_themselves(spark):
    # Each made-up text has its own k-grams, so none shares a stretch with another.
    texts = ["x" * 150, "Ea " * 50, "-" * 227, "=" * (99 + 3 * R.LONGEST), "".join(map(chr, range(48, 117))) * 3, "#" * 101, "#" * 101]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in R.without_repeats(frame).collect()}
    assert got == plain(docs) and got[0][1] == 149


def test_long_text_is_cut_without_loss(spark):
    rng = random.Random(8)
    half = "".join(rng.choice("abcdefgh") for _ in range(R.CHUNK + 1234))
    docs = [(1, half + half), (2, half[5000:9000])]
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in R.without_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: (len(half), 1), 2: (4000, 1)}


def test_odd_rows(spark):
    rng = random.Random(9)
    t = "".join(rng.choice("abcdefgh") for _ in range(151))
    rows = [(None, t), (4, t), (4, t), (5, None)]
    got = sorted((r.doc_id or 0, r.n_removed) for r in R.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 0), (4, 151), (4, 151), (5, 0)]
    assert R.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
