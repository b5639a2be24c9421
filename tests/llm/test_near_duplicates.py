import itertools

from pyspark.sql import functions as F

from vintagekit.llm import components, simhash

# Made-up texts: near copies, exact copies, no words, null.
WORDS = [f"word{i}" for i in range(400)]
TEXTS = {1: " ".join(WORDS), 2: " ".join([*WORDS[:-1], "other"]), 3: " ".join(WORDS), 4: " ".join(reversed(WORDS)), 5: "", 6: None, 7: "one two", 8: "ONE\ttwo", 9: " ".join(WORDS[::2])}


def _expected(texts, distance=4):
    prints = {i: simhash.fingerprint((t or "").encode(), 4) for i, t in texts.items()}
    label = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.permutations(texts, 2):
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                label[a] = min(label[a], label[b])
    return {i: (f"{p:016x}", label[i]) for i, p in prints.items()}


def test_groups_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS.items()], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == _expected(TEXTS)
    assert got[5][0] == "0" * 16 and got[6][1] == 5 and got[3][1] == 1 and got[8][1] == 7


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "lonely words here")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect()) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_no_link_is_lost(spark):
    import random

    rng, values = random.Random(5), []
    for _ in range(60):
        base = rng.getrandbits(64)
        values += [base, *(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(5))]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long").dropDuplicates(["fingerprint"])
    links = [tuple(r) for r in simhash.hamming_links(nodes, 4).collect()]
    known = {r.node for r in nodes.collect()}
    assert len(links) == len(set(links))
    assert set(links) == {(a, b) for a in known for b in known if a > b and (values[a] ^ values[b]).bit_count() <= 4}


def test_thresholds_satisfy_the_pigeonhole():
    import numpy as np

    for rows in (10, 10**5, 10**9):
        joint = np.full((64, 64), rows / 4) + np.eye(64) * rows / 4
        parts = simhash.plan_parts(rows, joint, 4)
        assert sum(t + 1 for _, t in parts) == 5
        assert len({b for bits, _ in parts for b in bits}) == sum(len(bits) for bits, _ in parts)


def test_components_of_a_long_chain_and_a_hub(spark):
    links = spark.range(1, 60).selectExpr("id a", "id + 1 b").union(spark.range(101, 200).selectExpr("100L", "id")).union(spark.sql("select 7L, 7L union all select null, 3L"))
    got = {r.node: r.component for r in components.connected_components(links, "a", "b").collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 200)}}
    assert components.connected_components(links.where(F.lit(False)), "a", "b").count() == 0
