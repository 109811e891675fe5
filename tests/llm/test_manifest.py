"""The manifest tree against one built with the standard library, on rows made up for the tests."""

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from rangecover.llm.manifest import audit, hash_children, next_state, record_digest, resume


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root over ``nodes``, and the siblings of each from the lowest level up."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, above = [], []
        for a in range(0, len(nodes), 16):
            run = nodes[a : a + 16]
            for k in range(len(run)):
                for i in owners[a + k]:
                    proofs[i] += run[:k] + run[k + 1 :]
            parents.append(digest(*run))
            above.append([i for o in owners[a : a + 16] for i in o])
        nodes, owners = parents, above
    return nodes[0], proofs


def expected(rows):
    by_source = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(*r))):
        by_source.setdefault(r[1], []).append(r)
    built = [(group, *tree([leaf(*r) for r in group])) for group in by_source.values()]
    root, tops = tree([b[1] for b in built])
    return sorted((str(r[0]), leaf(*r), subroot, root, digest(*proof, *top)) for (group, subroot, proofs), top in zip(built, tops, strict=True) for r, proof in zip(group, proofs, strict=True))


def checked(spark, rows, changed=lambda text: text):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    received = record_digest(F.col("doc_id"), F.col("source"), changed(F.col("text")))
    return audit(docs.select("doc_id", "source", record_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"), received.alias("received"), F.lit(1).alias("at"))).collect()


def test_states_continue_the_standard_hash():
    rng = random.Random(1)
    children = [[digest(str(rng.random())) for _ in range(n)] for n in (1, 2, 15, 16)]
    digests, states = hash_children(children)
    assert digests == [digest(*c) for c in children]
    new = digest("new")
    for child, kept in zip(children, states, strict=True):
        for slot in range(len(child)):
            right = "".join(child[slot + 1 :])
            assert resume(kept[slot : slot + 1], [new], [right], np.array([len(child)])) == [digest(*child[:slot], new, right)]
    assert next_state(np.empty((0, 8), np.uint32), np.empty((0, 16), np.uint32)).shape == (0, 8)


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(2)
    rows = [(i, "big", f"Text {rng.random()} ü") for i in rng.sample(range(10**12), 600)]
    rows += [(i, f"s{i % 20}", None if i % 3 else "Same") for i in range(120)]
    rows += [(None, None, None), (5, None, ""), (5, None, ""), (5, None, "Other"), (7, "lone", "x" * 300_000), (8, "Ünï", "y")]
    got = checked(spark, rows)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_records_lead_to_another_root(spark):
    rows = [(i, "ab"[i % 7 == 0], f"{'Text' if i % 5 else 'text'} {i}") for i in range(300)]
    got = checked(spark, rows, F.lower)
    assert {r.doc_id for r in got if r.verified} == {i for i in range(300) if i % 5 == 0}
    altered = [(i, s, t.lower() if i == 123 else t) for i, s, t in rows]
    assert next(r.folded_root for r in got if r.doc_id == 123) == expected(altered)[0][3]


def test_small_and_empty_tables(spark):
    (row,) = checked(spark, [(1, "a", "x")])
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest()
    assert checked(spark, []) == []
