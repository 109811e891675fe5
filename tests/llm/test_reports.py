"""Length histogram, licenses, URL verdicts, components and resampling on small rows made up for the tests."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import good_documents
from rangecover.llm.components import connected_components
from rangecover.llm.importance import Draw, clean_documents, threshold_of_largest
from rangecover.llm.licenses import scan_licenses
from rangecover.llm.token_lengths import default_ranks, length_histogram, length_quantile, totals_at, with_token_count
from rangecover.llm.url_rules import judge_pages


def test_length_histogram(spark):
    lengths = [0, 3, 3, 5, 9]
    histogram = length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    for r in histogram.collect():
        assert r.documents_longer == sum(x > r.n_tokens for x in lengths)
        assert r.tokens_longer == sum(x for x in lengths if x > r.n_tokens)
        assert r.tokens_kept == sum(min(x, r.n_tokens) for x in lengths)
    assert {r.context_limit: r.tokens_kept for r in totals_at(histogram, [4, 100]).collect()} == {4: 14, 100: 20}
    assert length_quantile(histogram, 0.5).first()[0] == 3
    docs = spark.createDataFrame([("two words",), (None,), ("",)], "text string")
    assert sorted(r[0] for r in with_token_count(docs, default_ranks()).collect()) == [0, 0, 2]
    assert length_histogram(with_token_count(docs.limit(0), default_ranks())).count() == 0


def test_license_notices(spark):
    texts = ["Text.\nReleased under the MIT License.", "x CC-BY cc by 4", "GNU General Public License, all rights  reserved", None, "nothing ï", "Licensed under Apache License, Version 2.0"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r.doc_id: tuple(r)[1:] for r in scan_licenses(docs).collect()}
    assert got[0] == (6, 0, None, None, "", "mit", 1.0)
    assert got[1] == (6, 2, 1, 3, "cc-by", "cc-by", 1.0)
    assert got[2][:5] == (7, 2, 1, 4, "gpl,reserved")
    assert got[3] == (0, 0, None, None, "", "", 0.0) and got[4][0] == 2
    assert got[5][4:6] == ("", "apache-2.0") and 0.8 <= got[5][6] < 1
    assert scan_licenses(docs.limit(0)).count() == 0


def test_wrapped_notices_and_long_lines(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following\n# conditions are met:"
    terms = "Licensed under the terms of the\nApache License, Version 2.0"
    scattered = " ".join(w + " word" * 30 for w in "released under the mit license".split())
    docs = spark.createDataFrame(list(enumerate([bsd, terms, scattered, scattered + " Released under\nthe MIT License."])), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == {0: "bsd", 1: "apache-2.0", 2: "", 3: "mit"}


def test_notices_of_other_licenses_get_no_label_of_a_like_one(spark):
    texts = {
        "Released under the BSD License.": "",
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "Licensed under the Apache License, Version 1.0": "",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "",
        "This work is licensed under the GNU General Public License version 2": "gpl",
        "This work is licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in sorted(scan_licenses(docs).collect())] == list(texts.values())


def test_blocked_pages_take_their_aliases_along(spark):
    canonical = '<link rel="canonical" href="{}">'
    rows = [
        (1, "https://www.Bad.example/x/?utm_source=a#top", ""),
        (2, "http://other.example/copy", canonical.format("http://bad.example/x")),
        (3, "http://fine.example/ok", canonical.format("http://bad.example/x")),
        (4, "http://third.example/", '<meta http-equiv="refresh" content="0; url=http://other.example/copy">'),
        (5, None, None),
        (6, "no scheme", "<p>"),
        (7, "http://alone.example?q", ""),
    ]
    pages = spark.createDataFrame([(*r, "v") for r in rows], "page_id long, url string, html string, verdict string")
    block = [("block", "bad.example/x")]
    got = {r.page_id: r for r in judge_pages(pages, block).collect()}
    assert {i for i, r in got.items() if r.verdict == "block"} == {1, 2, 3, 4}
    assert (got[1].host, got[1].path, got[1].rule) == ("www.bad.example", "/x/", "bad.example/x")
    assert (got[5].host, got[5].path, got[7].path) == ("", "", "")
    got = {r.page_id: r.verdict for r in judge_pages(pages, [*block, ("allow", "fine.example/")]).collect()}
    assert (got[1], got[2], got[3]) == ("block", "allow", "allow")
    assert judge_pages(pages.limit(0), block).count() == 0


def test_links_to_pages_that_were_not_crawled(spark):
    forward = '<meta http-equiv="refresh" content="0; url={}">'
    targets = ["http://bad.example/x/1", "/es/x", "//bad.example/x/2", "../es/./y", "/en/x", "es/z", "?es/"]
    rows = [(i, f"http://site{i}.example/a/b", forward.format(t)) for i, t in enumerate(targets)]
    rules = [("block", "bad.example/x/"), ("block", "example/es/")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id for r in judge_pages(pages, rules).where("verdict = 'block'").collect()} == {0, 1, 2, 3}
    redirects = spark.createDataFrame([("http://site4.example/en/x", "http://bad.example/x/")], "source string, target string")
    assert {r.page_id for r in judge_pages(pages, rules, redirects).where("verdict = 'block'").collect()} == {0, 1, 2, 3, 4}


def test_components_of_a_random_graph(spark):
    rng = random.Random(10)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(0, n) for n in range(400, 450)] + [(n, n + 1) for n in range(500, 560)]
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    linked = {n for a, b in edges if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {n: root[n] for n in linked}


def test_resampling_keeps_good_held_out_documents(spark):
    rng = random.Random(11)
    docs, labels = [], []
    for i in range(900):
        words = [rng.choice("alpha beta gamma delta epsilon zeta".split()) for _ in range(40)]
        good = i % 5 > 0
        docs.append((i, " ".join(words if good else [w + " !! |" for w in words]), 1.0))
        if i % 2:
            labels.append((i, int(good), 0))
    frame = spark.createDataFrame(docs, "doc_id long, text string, importance double")
    draw = Draw(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    kept = {r.doc_id for r in draw.decisions().where("kept").collect()}
    held_out = [i for i in range(0, 900, 2)]
    assert sum((i in kept) == (i % 5 > 0) for i in held_out) > 0.97 * len(held_out)
    assert draw.documents().columns == frame.columns and {r.doc_id for r in draw.documents().collect()} == kept
    own = frame.withColumns({"importance": F.lit(42.5), "priority": F.lit("high")})
    for rows in (Draw(own, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).documents(), clean_documents(own, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))):
        assert rows.columns == own.columns and {(r.importance, r.priority) for r in rows.collect()} == {(42.5, "high")}
    empty = Draw(frame.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert empty.documents().count() == empty.decisions().count() == 0
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert Draw(odd, spark.createDataFrame([], "doc_id long, quality int, toxic int")).documents().count() == 3


def test_resampling_tells_texts_apart_by_word_pairs(spark):
    # Made up: all texts hold the same words equally often, bad ones in reverse order.
    words = "alpha beta gamma delta epsilon zeta".split()
    docs = [(i, " ".join((words if i % 4 else words[::-1]) * 20)) for i in range(400)]
    labels = [(i, int(i % 4 > 0), 0) for i in range(200)]
    draw = Draw(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {r.doc_id for r in draw.decisions().where("kept").collect()} == {i for i in range(400) if i % 4}


def test_cleaning_keeps_all_clean_documents(spark, tmp_path):
    rng = random.Random(13)
    docs, labels = [], []
    for i in range(600):
        words = [rng.choice("alpha beta gamma delta epsilon zeta".split()) for _ in range(40)]
        bad = i < 100 and i % 2
        docs.append((i, " ".join([w + " !! |" for w in words] if bad else words)))
        if i < 80:
            labels.append((i, int(not bad), 0))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    kept = {r.doc_id for r in good_documents(spark, frame, str(tmp_path)).collect()}
    assert kept == {i for i in range(600) if i >= 100 or i % 2 == 0}
    clean = frame.where("doc_id >= 100 or doc_id % 2 = 0")
    assert good_documents(spark, clean, str(tmp_path)).count() == 550
    assert good_documents(spark, clean.where("doc_id >= 100"), str(tmp_path)).count() == 500


def test_threshold_is_the_exact_kth_value(spark):
    rng = random.Random(12)
    values = [rng.gauss(0, 1) ** 9 for _ in range(3000)] + [0.5] * 500
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 700, 1500, 3499, 3500):
        assert threshold_of_largest(frame, "v", k) == sorted(values, reverse=True)[k - 1]
