"""Tokens against the SentencePiece library, and exact round trips; odd texts are made up for the tests."""

import numpy as np
import sentencepiece
from rangecover.llm import merge_dropout as M

TEXTS = ["", " ", "  a  b \n\n c", "▁x ▁", "日本語 text 😀", "a" * 300 + " " + "xyz" * 60, "\n", "tab\té\x00", "Some ordinary words, twice: ordinary words."]


def test_rate_zero_equals_library():
    path = M.default_model()
    with open(path, "rb") as file:
        model = file.read()
    pieces, raw = M.Pieces(model), M.spellings(model)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens, ends = pieces.encode(TEXTS, [1] * len(TEXTS), 0)
    for text, part in zip(TEXTS, np.split(tokens, ends[:-1]), strict=True):
        assert M.spell(raw, part.tolist()) == text
        assert "▁" in text or part.tolist() == library.encode(text)
    word = pieces.letter[[ord(c) for c in " extraordinarily"]]
    key = np.array([9], np.uint64)
    side_by_side = pieces.split(word[None], key, 0.3)[0]
    assert side_by_side[side_by_side != M.PAD].tolist() == pieces.split_long(word, key[0], 0.3).tolist()


def test_repeated_words_are_split_in_different_ways():
    with open(M.default_model(), "rb") as file:
        model = file.read()
    pieces, raw = M.Pieces(model), M.spellings(model)
    text = "extraordinarily " * 1000
    for rate, ways in ((0, 1), (0.2, 8)):
        tokens, ends = pieces.encode([text, "", text], [5, 6, 5], rate, 1)
        one, empty, again = np.split(tokens, ends[:-1])
        assert M.spell(raw, one.tolist()) == text and not len(empty) and one.tolist() == again.tolist()
        starts = [i for i, t in enumerate(one.tolist()) if raw[t].startswith(b" ")] + [len(one)]
        found = {tuple(one[a:b].tolist()) for a, b in zip(starts[:-2], starts[1:-1], strict=True)}
        assert len(found) >= ways and (rate or len(found) == 1)


def test_very_long_text(spark):
    text = "some words of a long text\n" * 50_000 + "x" * 5000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert M.decode(M.encode(docs, M.default_model()), M.default_model()).first().decoded == text


def test_round_trip_and_seeds(spark):
    rows = [*enumerate(TEXTS), (None, None), (3, TEXTS[3]), (50, "the same sentence of words " * 20)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, tokens string")
    path = M.default_model()
    one, again, other = (M.encode(docs, path, 0.2, seed) for seed in (1, 1, 2))
    assert all(r.decoded == r.text for r in M.decode(one, path).collect())
    tokens = [sorted((r.doc_id or -1, r.tokens or []) for r in x.collect()) for x in (one, again, other)]
    assert tokens[0] == tokens[1] != tokens[2]
    assert M.encode(docs.limit(0), path).count() == 0
