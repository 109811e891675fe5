"""Personal data by form and by context. All addresses and numbers here are made up for the tests."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from rangecover.llm.identifiers import find_identifiers, running_totals

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    """Known forms, found by the standard library."""
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            good = {"email": True, "ip": all(int(p) < 256 for p in m.group().split(".")) if kind == "ip" else 0, "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                spans.append((m.start(), rank, m.end(), kind))
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans)]


def found(spark, texts):
    rows = find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    return {r.doc_id: r for r in rows}


def check_forms(spark, texts):
    got = found(spark, texts)
    for i, text in enumerate(texts):
        want = plain(text)
        counts = [sum(s.startswith(kind) for s in want) for kind in PATTERNS]
        assert ([got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone], got[i].base_sha256) == (counts, sha256(",".join(want).encode()).hexdigest()), text[:200]
        assert set(want) <= set(got[i].spans.split(","))


def test_known_forms(spark):
    check_forms(
        spark,
        [
            "Ünï 💡 a.b@c.example, x 10.0.0.256 and 010.0.0.1.9.8.7 or 00000000000000000000001.2.3.4",
            "card 4111 1111 1111 1111 not 4111-1111-1111-1112 but 4111  1111",
            "+1 (555) 010-9999. +12 3 +++49 30 5550100 5",
            "a@b.c%d@e.f@g.h..i a@b",
            "",
            None,
            "no private data here, in 2024",
            "1.2.3.4 " * 2000 + "x@y.example",
            "1 2-" * 3_000,
            "a" * 3_000 + " " + "9" * 3_000,
        ],
    )
    assert found(spark, ["a" * 500_000 + " " + "9" * 500_000 + " 1.2.3.4"])[0].spans == "ip:1000002:1000009"


def test_random_texts_of_the_forms_characters(spark):
    rng = random.Random(5)
    check_forms(spark, ["".join(rng.choice("1234567890 .+-()@aé%") for _ in range(rng.choice([5, 40, 300]))) for _ in range(400)])


def test_patterns_find_what_has_no_known_form(spark):
    texts = [f"Some words. Please call +1 (555) 010-{i:04} or so." for i in range(20)]
    texts += ["You can call 030 555 01 23 today", "They call it a day", "It was 030 555 01 23 of the", "mailto: someone", "call 12"]
    texts += [f"the +1 (555) 011-{i:04} and the end of the day and the rest of the week" for i in range(9)] + ["the 555-010-77"]
    got = found(spark, texts)
    assert got[20].spans == "phone:13:26" and got[20].n_phone == 0
    assert [got[i].spans for i in (21, 22, 23, 24, len(texts) - 1)] == [""] * 5


def test_certain_instances_make_new_patterns(spark):
    texts = [f"reach me: u{i}@mail.example" for i in range(20)]
    texts += [f"reach me: user{i}@intranet" for i in range(5)] + [f"handle= user{i}@intranet" for i in range(5)] + ["handle= nobody@office"]
    got = found(spark, texts)
    assert got[len(texts) - 1].spans == "email:8:21"


def test_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a@b.example", 1), (None, "a@b.example", 2), (1, "a@b.example", 3), (1, "1.2.3.4 a@b.example", 4), (1, "1.2.3.4 a@b.example", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    assert sorted(r.spans for r in find_identifiers(docs).collect()) == ["email:0:11"] * 3 + ["ip:0:7,email:8:19"] * 2
    assert find_identifiers(docs.limit(0)).count() == 0


def test_running_totals(spark):
    sizes = [[], [3], [1, 2], list(range(50)), [1] * 1001]
    frame = spark.createDataFrame([(s,) for s in sizes], "sizes array<int>")
    assert [list(r[0]) for r in frame.select(running_totals(F.col("sizes"))).collect()] == [[sum(s[: i + 1]) for i in range(len(s))] for s in sizes]
