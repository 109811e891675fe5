"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

import random

from rangecover.llm.spellings import LONG, count_words, spelling_groups


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[i + 1 :] == b[i + (len(a) == len(b)) :]


def expected(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v)) if near[w] else None for w in words}
    form = {w: f if f and words[f] >= 10 * words[w] else None for w, f in form.items()}
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (words[w], len(near[w]), form[w], words.get(form[w]), root)
    return out


def grouped(spark, words):
    rows = spelling_groups(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(rows) == len(words)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}


def edited(rng, word, letters):
    i = rng.randrange(len(word))
    return rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i:], word[:i] + rng.choice(letters) + word[i + 1 :]])


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words, letters = {}, "abeéßÿz"
    for length in [7] * 30 + [8, 9, 12] * 8 + [LONG - 1, LONG, LONG + 1, 3 * LONG] * 4:
        word = "".join(rng.choice(letters) for _ in range(length))
        words[word] = n = rng.choice([3000, 500, 40])
        for _ in range(12):
            word, n = edited(rng, word, letters), max(2, n // rng.choice([1, 9, 10, 30]))
            words.setdefault(word, n)
    got = grouped(spark, words)
    assert got == expected(words)
    assert sum(r[2] is not None and r[4] != r[2] for r in got.values()) > 5


def test_many_words_of_one_reduced_form(spark):
    words = {"aaaaaaa"[:i] + x + "aaaaaaa"[i:] + y: 2 for i in range(8) for x in "abcdefgh" for y in "xyzé"}
    assert grouped(spark, words) == expected(words)


def test_words_of_texts(spark):
    texts = ["Spelling spelling SPELLING short", "naïveté-NaÏveté naïveté", None, "", "Ünicode1ünicode ünicode", "spelling" * 20_000, "once.only"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts + texts[:1])], "doc_id long, text string, n long")
    assert {r.word: r.n for r in count_words(docs).collect()} == {"spelling": 6, "naïveté": 2, "ünicode": 2}
    assert spelling_groups(count_words(docs.limit(0))).count() == 0
