"""Benchmark passages with and without edits; all texts are made up for the tests."""

import random

import numpy as np

from rangecover.llm import decontaminate as D


def letters(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_finds_edited_passages_and_leaves_the_rest(spark):
    rng = random.Random(4)
    items = [(i, letters(rng, 40)) for i in range(20)] + [(90, None), (91, ""), (92, "short one")]
    docs, want = [], set()
    for i in range(20):
        text = items[i][1]
        spots = rng.sample(range(len(text)), 3)
        edited = "".join("" if n == spots[0] else c + "z" if n == spots[1] else "q" if n == spots[2] else c for n, c in enumerate(text))
        docs.append((i, letters(rng, 300) + "\n" + edited.upper().replace(" ", " - ") + letters(rng, 300)))
        want.add((i, i))
        part = D.letters(text.encode()).decode()[50 : 50 + D.WINDOW]
        docs.append((100 + i, letters(rng, 50) + " " + part))
        want.add((100 + i, i))
        docs.append((200 + i, letters(rng, 200) + part[:45] + letters(rng, 200)))
    docs += [(300, None), (301, ""), (302, "aaaa " * 50_000), (303, "a Short, one!"), (304, "ashort one, short ones")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, edits int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want.add((303, 92))
    assert {(r.doc_id, r.item_id) for r in D.find_leaks(frame, bench).collect()} == want
    kept = D.without_leaks(frame, bench)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in docs} - {i for i, _ in want}
    assert D.find_leaks(frame, bench.where("item_id = 91")).count() == 0
    assert D.find_leaks(frame.limit(0), bench).count() == 0


def test_banded_distance_equals_full_table():
    rng = random.Random(5)
    for _ in range(200):
        a = bytes(rng.choice(b"ab") for _ in range(20))
        b = bytes(rng.choice(b"ab") for _ in range(3)) + a
        b = bytearray(b)
        for _ in range(rng.randrange(6)):
            b[rng.randrange(len(b))] = rng.choice(b"ab")
        k, text = 3, bytes(b[:26]).ljust(26, b"\0")
        row = [0] * 7 + [99] * 20  # the alignment may start at 0 to 2k
        for i, x in enumerate(a):
            new = [row[0] + 1]
            for j, y in enumerate(text):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        got = int(D.banded_distances(np.frombuffer(a, np.uint8)[None], np.frombuffer(text, np.uint8)[None], k)[0])
        assert got == min(min(row), k + 1) or (got > k) == (min(row) > k)


def test_self_repeating_item_and_text(spark):
    bench = spark.createDataFrame([(1, "ab" * 400)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "ab" * 4_000), (2, "ba" * 10)], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in D.find_leaks(docs, bench).collect()] == [(1, 1)]


def test_no_edited_stretch_is_missed(spark):
    """Stretches from anywhere in longer items, with up to the allowed edits at random places, in long texts."""
    rng = random.Random(9)
    items = [(i, letters(rng, 60)) for i in range(10)]
    docs = []
    for n in range(210):
        text = D.letters(items[n % 10][1].encode()).decode()
        at = rng.randrange(len(text) - D.WINDOW + 1)
        part = list(text[at : at + D.WINDOW])
        for _ in range(n // 10 % (D.EDITS + 1)):
            i = rng.randrange(len(part))
            part[i : i + rng.randrange(2)] = rng.choice(["", "x", "yz"[: rng.randrange(1, 2)]])
        docs.append((n, letters(rng, 60) + " " + "".join(part) + letters(rng, 60)))
    docs.append((210, letters(rng, 300_000) + docs[0][1]))
    frame = spark.createDataFrame(docs + docs[:5], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in D.find_leaks(frame, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(n, n % 10) for n in range(211)}
