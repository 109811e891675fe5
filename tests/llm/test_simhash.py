"""SimHash groups against pairwise comparison; all texts are made up for the tests."""

import numpy as np
import xxhash
from rangecover.llm import simhash as S


def plain_fingerprint(text, k=4):
    words = text.encode().lower().split()
    grams = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids_bits, radius):
    root = {i: i for i, _ in ids_bits}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in ids_bits:
        for j, b in ids_bits:
            if (a ^ b).bit_count() <= radius:
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i, _ in ids_bits}


def test_fingerprints_and_groups(spark):
    rng = np.random.default_rng(1)
    base = [" ".join(rng.choice(["ab", "Cd", "e", "fgh", "ï", "jk"], 200)) for _ in range(12)]
    texts = [*base, *(t.replace("e", "x", 1) for t in base), *(t + " tail" for t in base), base[0], "", " \t\n", None, "one", "two words", "x y z"]
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string, component int")
    got = {r.doc_id: r for r in S.near_duplicate_groups(docs).collect()}
    bits = [(i, plain_fingerprint(t or "")) for i, t in enumerate(texts)]
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == dict(bits)
    assert {i: r.component_id for i, r in got.items()} == components(bits, 4)


def test_links_within_large_groups(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centre = int(rng.integers(0, 2**62))
    bits = {centre ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(700)}
    bits |= {int(x) for x in rng.integers(0, 2**63, 300, dtype=np.int64)}
    signed = [b - 2**64 if b >= 2**63 else b for b in bits]
    monkeypatch.setattr(S, "TILE", 64)
    prints = spark.createDataFrame([(b,) for b in signed], "bits long")
    links = [(r.a, r.b) for r in S.fingerprint_links(prints).collect()]
    mask = 2**64 - 1
    want = components([(b, b & mask) for b in signed], 4)
    root = {b: b for b in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[max(find(a), find(b))] = min(find(a), find(b))
    assert {b: find(b) for b in signed} == want


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert S.near_duplicate_groups(empty).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert [r.component_id for r in S.near_duplicate_groups(docs).collect()] == [3, 3, 3]
