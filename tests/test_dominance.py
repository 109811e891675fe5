from __future__ import annotations

import random

from rangecover.operators import dominance


def test_sums_reach_over_slabs_and_steps_with_ties(spark, monkeypatch):
    monkeypatch.setattr(dominance, "ROWS_AT_ONCE", 40)
    draw = random.Random(5)
    given = [(draw.randrange(12), draw.randrange(12), 0, draw.choice([1, -1]), draw.randrange(1 << 40)) for _ in range(400)]
    points = [(x, y, 1, 0, 0) for x in range(-1, 13) for y in range(-1, 13)]
    rows = spark.createDataFrame(given + points, "x long, y long, asked int, n long, id long")
    found = {(r.x, r.y): (r.n, r.id) for r in dominance.sums_up_to(rows, ["n"], ["id"]).collect()}
    expected = {}
    for x, y, *_ in points:
        n = ids = 0
        for gx, gy, _, gn, gid in given:
            if gx <= x and gy <= y:
                n, ids = n + gn, ids ^ gid
        expected[x, y] = (n, ids)
    assert found == expected
