"""All stages over a small corpus made up for the tests."""

import random

import corpus_pipeline


def test_whole_pipeline(spark, tmp_path):
    rng = random.Random(14)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    item = text(40)
    docs = {i: text(60) for i in range(60)}
    docs |= {60 + i: " ".join("!! |" for _ in range(60)) + text(3) for i in range(20)}
    docs |= {100: docs[0], 101: text(30) + " " + item, 102: None, 103: "", 104: None}
    notice = "\n".join(text(8) for _ in range(3))
    docs |= {110: text(40) + "\n" + notice, 111: text(40) + "\n" + notice}
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write(list(docs.items()), "doc_id long, text string", "documents")
    write([(i, int(i < 60), 0) for i in range(0, 80, 2)], "doc_id long, quality int, toxic int", "labels")
    write([(1, item)], "item_id long, text string", "benchmark")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(60), 102, 110, 111}
    assert got[110].text == docs[110] and got[111].text == docs[111].split("\n")[0]
    assert len(got[5].tokens) > 60 and got[102].text is None
