"""Ranked search, whitening and sharding against brute force, exact laws and small odd tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintagekit.llm import ranked_search, sharding, whitening

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _ranked(docs, items, k):
    """Every document scored for every item."""
    docs = [(i, Counter(_terms(t))) for i, t in docs]
    docs = [(i, c) for i, c in docs if c]
    words, holding = sum(sum(c.values()) for _, c in docs), Counter(t for _, c in docs for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[t] + 1)))
    out = []
    for item, text in items:
        scores = []
        for doc, c in docs:
            m = 50 + 50 * sum(c.values()) * len(docs) // words
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(_terms(text)) if t in c), doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("tree_cells", [ranked_search.TREE_CELLS, 200])
def test_search_equals_brute_force(spark, monkeypatch, tree_cells):
    monkeypatch.setattr(ranked_search, "TREE_CELLS", tree_cells)
    rng = np.random.default_rng(3)
    words = ["Straße", "ÉTÉ", "one", "Two", "x9", "日本", *(f"w{i}" for i in range(60))]
    text = lambda size: " -".join(rng.choice(words, size, p=np.arange(len(words), 0, -1) / sum(range(len(words) + 1))))
    docs = [(i, text(1 + i % 40)) for i in range(700)]
    docs += [(1000 + i, docs[7][1]) for i in range(90)] + [(2000, None), (2001, ""), (2002, " ,.! "), (2003, "one " * 50_000)]
    items = [(i, text(12)) for i in range(25)] + [(50, None), (51, "?"), (52, "nowhere"), (53, docs[7][1])]
    found = ranked_search.search_ranked(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                        spark.createDataFrame(items, "item_id long, text string"), k=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == _ranked(docs, items, 20)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 10)
    docs, items = [(1, "red green"), (2, "green"), (3, "blue")], [(i, w) for i, w in enumerate(["red", "green", "blue", "red blue"])]
    found = ranked_search.search_ranked(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == _ranked(docs, items, 50)


def test_search_of_empty_tables_and_null_ids(spark):
    docs, items = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "a b"), (5, "c")], "doc_id long, text string"), spark.createDataFrame([("q", "a"), ("q", "a")], "item_id string, text string")
    assert ranked_search.search_ranked(docs.limit(0), items).count() == 0
    assert ranked_search.search_ranked(docs, items.limit(0)).count() == 0
    got = sorted(((r.item_id, r["rank"], r.doc_id) for r in ranked_search.search_ranked(docs, items).collect()), key=str)
    assert got == [("q", n, d) for n, d in ((1, None), (2, None), (3, 4)) for _ in range(2)]


def test_whitening_matches_the_exact_decomposition(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.standard_normal((900, 12)) * np.arange(1, 13) * 9) @ np.triu(np.ones((12, 12))) + 1_000_000
    x[:, 11] = x[:, 10]  # one direction without variance
    x = np.concatenate([x, np.tile(x[:1], (300, 1))])
    df = spark.createDataFrame([(i, [int(v) for v in row], "kept") for i, row in enumerate(x)], "id long, v array<long>, whitened string").repartition(6)
    fitted = whitening.fit_whitening(df, "v", components=32)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:11], vectors[:, ::-1][:, :11]
    assert len(fitted.deviations) == 11 and fitted.count == len(x) and fitted.identity_error < 1e-9
    np.testing.assert_allclose(fitted.deviations ** 2, values, rtol=1e-9)
    np.testing.assert_allclose(np.abs((fitted.components * vectors.T).sum(1)), 1, rtol=1e-9)
    np.testing.assert_allclose(fitted.explained, values / values.sum(), rtol=1e-9)
    rows = sorted(whitening.whiten(df, fitted, "v").select("id", "whitened", whitening.squared_distance(F.col("v"), fitted).alias("d")).collect())
    np.testing.assert_allclose(np.cov(np.array([r.whitened for r in rows]).T, bias=True), np.eye(11), atol=1e-8)
    assert [r.d for r in rows] == [sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(0))) for row in x]


def test_repeated_singular_values_and_few_components():
    x = np.kron(np.eye(6), [[3.0], [4.0]])  # every singular value is 5
    gram = lambda c: (float((x @ c) @ (x @ c)), x.T @ (x @ c))
    values, vectors = whitening.bidiagonalise(gram, 6, 6)
    np.testing.assert_allclose(values, 5)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(6), atol=1e-12)
    x = np.random.default_rng(1).standard_normal((300, 80)) * 0.8 ** np.arange(80)
    calls = []
    values, _ = whitening.bidiagonalise(lambda c: (calls.append(1), gram(c))[1], 80, 5)
    np.testing.assert_allclose(values, np.linalg.svd(x, compute_uv=False)[:5], rtol=1e-12)
    assert len(calls) < 60


def test_unusable_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0]), (8, [3.0, 2.0])]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    good = whitening.usable_vectors(df, "v")
    assert sorted(r.id for r in good.collect()) == [1, 8]
    assert whitening.fit_whitening(good, "v").deviations == pytest.approx([1.0])
    assert whitening.usable_vectors(df.where("id in (2, 3)"), "v").count() == 0
    assert whitening.fit_whitening(df.limit(0), "v") is None
    alike = df.where("id = 1").union(df.where("id = 1"))
    assert whitening.whiten(alike, whitening.fit_whitening(alike, "v"), "v").select("whitened").distinct().collect() == [([],)]


def test_drawn_counts_follow_the_hypergeometric_law():
    rng, n = np.random.default_rng(2), 40_000
    for marked, others, drawn in ((5, 7, 6), (1, 1, 1), (30, 2, 9)):
        found = Counter(sharding.draw_marked(rng, marked, others, drawn) for _ in range(n))
        for count in range(drawn + 1):
            chance = math.comb(marked, count) * math.comb(others, drawn - count) / math.comb(marked + others, drawn)
            assert abs(found[count] / n - chance) < 5 * math.sqrt(chance / n) + 1e-9
    big = [sharding.draw_marked(rng, 10**10, 3 * 10**10, 10**8) for _ in range(300)]
    assert abs(np.mean(big) - 25_000_000) < 1500 and 3000 < np.std(big) < 5700  # 4330 in theory
    held, wanted = [0, 7, 100, 3], [37, 37, 36]
    matrix = np.array(sharding.communication_matrix(held, wanted, rng))
    assert matrix.sum(1).tolist() == held and matrix.sum(0).tolist() == wanted and matrix.min() >= 0


def test_shards_are_exact_and_keep_every_row(spark):
    rows = [(i % 50 or None, "x" * (i % 7) or None, "same name") for i in range(1003)] + [(1, "x" * 200_000, "long")] + [(9, "copy", "same")] * 400
    df = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(9)
    found = sharding.shuffle_into_shards(df, 5).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(r[:2] for r in rows)
    for shard, size in enumerate([281, 281, 281, 281, 280]):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    assert sharding.shuffle_into_shards(df.limit(0)).count() == 0


def test_every_order_is_equally_likely(spark):
    df = spark.range(4, numPartitions=2)
    seen = Counter()
    for seed in range(30):
        placed = sorted(sharding.shuffle_into_shards(df, 2, seed).collect(), key=lambda r: (r.shard, r.slot))
        seen.update((place, r.id) for place, r in enumerate(placed))
    # 7.5 expected in each of the 16 cells; the statistic has 9 degrees of freedom.
    assert sum((seen[p, i] - 7.5) ** 2 / 7.5 for p in range(4) for i in range(4)) < 28
