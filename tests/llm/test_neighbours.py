"""Neighbours against all inner products; vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F
from rangecover.llm import neighbours as N


def test_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 150)
    monkeypatch.setattr(N, "QUERIES", 20)
    monkeypatch.setattr(N, "WINDOW", 16)
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((500, 9)).astype(np.float32)
    vectors[100:300] = vectors[7]  # many equal vectors
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (920, [], 1), (940, [0.0] * 9, 1), (960, [1.0] * 8 + [None], 1), (980, [float("nan")] * 9, 1), (1000, [float("inf")] * 9, 1), (None, [1.0] * 9, 1), (1020, [1.0, 2.0], 1), rows[20]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    got = {}
    for r in N.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    exact = vectors.astype(np.float64)
    assert set(got) == set(range(0, 500, 20))
    for q in got:
        score = (exact * exact[q]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(500), -score)) if i != q][:5]
        assert [(a, b) for a, b, _ in sorted(got[q])] == [(n + 1, i) for n, i in enumerate(want)]
        assert np.allclose([c for _, _, c in sorted(got[q])], score[want], rtol=1e-14)


def test_queries_go_only_to_blocks_that_may_hold_nearer_vectors(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 50)
    monkeypatch.setattr(N, "PAGE", 3)
    monkeypatch.setattr(N, "QUERIES", 7)
    rng = np.random.default_rng(3)
    middles = np.linalg.qr(rng.standard_normal((8, 8)))[0]
    vectors = np.repeat(middles, 100, axis=0) + rng.standard_normal((800, 8)) / 100
    frame = spark.createDataFrame([(i, v.tolist(), i % 20 == 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, asked boolean")
    score = vectors[::20] @ vectors.T
    last = np.sort(score, axis=1)[:, -6]
    questions = frame.where("asked").join(spark.createDataFrame([(20 * i, float(s)) for i, s in enumerate(last)], "vec_id long, last double"), "vec_id")
    blocks = N._in_blocks(frame).checkpoint()
    members = {}
    for row in blocks.collect():
        members.setdefault(row.block, []).append(row.vec_id)
    assert sorted(v for ids in members.values() for v in ids) == list(range(800))
    sent = {(r.vec_id, r.block) for r in N._open_blocks(questions, blocks.where("centre is not null")).collect()}
    needed = {(20 * i, b) for i in range(40) for b, ids in members.items() if (score[i, ids] >= last[i]).any()}
    assert needed <= sent and len(sent) < 40 * len(members) / 2
    found = N.nearest_neighbours(frame.drop("asked"), F.col("vec_id") % 20 == 0, 5).collect()
    want = {(20 * i, int(v)) for i in range(40) for v in [v for v in np.argsort(-score[i]) if v != 20 * i][:5]}
    assert {(r.query_id, r.vec_id) for r in found} == want


def test_few_and_no_rows(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in N.nearest_neighbours(two, F.col("vec_id") == 0, 20).collect()] == [(0, 1, 1, 0.5)]
    assert N.nearest_neighbours(two.limit(0), F.col("vec_id") == 0).count() == 0


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.argsort(N.hilbert_index(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()
