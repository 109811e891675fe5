"""Line removal against a plain loop; all texts are made up for the tests."""

import random

from rangecover.llm.line_windows import drop_repeated_lines


def plain(docs):
    seen, out = {}, {}
    places = []
    for i, t in sorted(docs):
        lines = [(n, x.strip(" \t\r")) for n, x in enumerate((t or "").split("\n"))]
        filled = [(n, x) for n, x in lines if x]
        for k in range(len(filled) - 2):
            places.append((tuple(x for _, x in filled[k : k + 3]), (i, k), [n for n, _ in filled[k : k + 3]]))
    for window, place, _ in places:
        seen.setdefault(window, place)
    gone = {}
    for window, place, at in places:
        if seen[window] != place:
            gone.setdefault(place[0], set()).update(at)
    for i, t in docs:
        out[i] = None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone.get(i, ()))
    return out


def test_matches_plain_loop(spark):
    rng = random.Random(3)
    texts = ["\n".join(rng.choice(["a", "b", " a", "", "c", "ü"]) for _ in range(rng.randrange(12))) for _ in range(60)]
    texts += [None, "", "\n\n\n", "a\nb", "x\ny\nz\nx\ny\nz", "a\nb\nc\nd\ne\n" * 300]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, 5, "k") for i, t in docs], "doc_id long, text string, n_removed int, id string")
    got = drop_repeated_lines(frame).collect()
    assert got[0].asDict().keys() == {"doc_id", "text", "n_removed", "id", "n_lines"}
    assert {r.doc_id: r.text for r in got} == plain(docs)


def test_odd_rows(spark):
    t = "one\ntwo\nthree\nfour"
    rows = [(None, t), (1, t), (1, t), (2, "zero\n" + t), (2, "else")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_lines, r.n_removed) for r in got) == [(0, t, 4, 0), (1, "", 4, 4), (1, "", 4, 4), (2, "else", 1, 0), (2, "zero", 5, 4)]
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
