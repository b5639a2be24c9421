"""Exact ranked lexical search for many items at once, by a dual-tree search.

Documents become sparse vectors over the items' terms. Both sides get a hierarchy: each node of the
document tree holds, for every term, the largest part that the term adds to the score of any document
below it, and each node of the item tree holds the terms of all items below it. A pair of nodes can
be left out when even these maxima stay below the weakest k-th score of its items, so whole batches
are passed over and the result is still exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.llm.storage import materialized
from vintagekit.session import ship_package

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Items are searched in blocks of about so many bytes of text, so that the driver and the tasks hold one block only.
ITEM_BYTES = 1 << 20
#: Numbers in the matrix of one document tree.
TREE_CELLS = 1 << 21
#: Documents below a node of the lowest level, and nodes below one of the next.
FANOUT = 8
#: Numbers compared in one step.
STEP_CELLS = 1 << 21
NO_ID = -(1 << 63)


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(TERM_BYTES).split() if text else []


@dataclass
class ItemTree:
    """The items of one block: their terms as padded rows of numbers and, a level up, groups of similar items."""

    ids: list
    terms: np.ndarray
    group_terms: np.ndarray  # one row of 0 and 1 over all terms for each group
    n_terms: int


def build_item_tree(ids: list, term_sets: list[list[int]], n_terms: int) -> ItemTree:
    """Items that share their rarest-numbered terms become neighbours; the padding is one more term that nothing holds."""
    order = sorted(range(len(ids)), key=lambda i: sorted(term_sets[i]))
    terms = np.full((len(ids), max(map(len, term_sets))), n_terms)
    groups = np.zeros((-(-len(ids) // FANOUT), n_terms + 1))
    for at, i in enumerate(order):
        terms[at, :len(term_sets[i])] = term_sets[i]
        groups[at // FANOUT, term_sets[i]] = 1
    return ItemTree([ids[i] for i in order], terms, groups, n_terms)


class Best:
    """The ``k`` best documents found so far for each item, and the weakest of their scores."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.floor = np.ones(items, np.int64)  # a score of 0 is no match
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        item, score, doc = (np.concatenate(p) for p in ((self.item, item), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.k - 1
        self.floor[item[last]] = score[last]
        keep = rank < self.k
        self.item, self.score, self.doc = item[keep], score[keep], doc[keep]


def _bounded(pairs: tuple[np.ndarray, np.ndarray], tree: ItemTree, parts: np.ndarray, best: Best) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those (item, node) pairs whose summed ``parts`` reach the item's weakest score, with the sums."""
    step, found = max(1, STEP_CELLS // tree.terms.shape[1]), []
    for start in range(0, len(pairs[0]), step):
        item, node = pairs[0][start:start + step], pairs[1][start:start + step]
        total = parts[node[:, None], tree.terms[item]].sum(1)
        keep = total >= best.floor[item]
        found.append((item[keep], node[keep], total[keep]))
    return tuple(np.concatenate(p) for p in zip(*found)) if found else tuple(np.zeros(0, np.int64) for _ in range(3))


def _children(nodes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the parents and the numbers of the children, where there are ``limit`` children in all."""
    parent = np.repeat(np.arange(len(nodes)), FANOUT)
    child = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    return parent[child < limit], child[child < limit]


def search_tree(parts: np.ndarray, docs: np.ndarray, tree: ItemTree, best: Best) -> None:
    """Descend from the pairs of item groups and document nodes to single pairs; ``parts`` is documents by terms."""
    levels = [parts]
    for _ in range(2):
        below = levels[-1]
        padded = np.concatenate([below, np.zeros((-len(below) % FANOUT, below.shape[1]), below.dtype)])
        levels.append(padded.reshape(-1, FANOUT, below.shape[1]).max(1))
    top = levels[-1]
    weakest = np.minimum.reduceat(best.floor, np.arange(0, len(tree.ids), FANOUT))
    group, node = np.nonzero(tree.group_terms @ top.T.astype(float) >= weakest[:, None])
    at, item = _children(group, len(tree.ids))
    item, node, _ = _bounded((item, node[at]), tree, top, best)
    for level in (1, 0):
        at, child = _children(node, len(levels[level]))
        item, node, total = _bounded((item[at], child), tree, levels[level], best)
    best.add(item, total, docs[node])


def _vectors(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document with terms: ``doc``, ``size`` (terms with repeats) and, as packed numbers, its known terms and their counts."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                if words := terms_of(text.as_py()):
                    terms, counts = np.unique([n for n in map(number, words) if n is not None], return_counts=True)
                    rows.append((doc.as_py(), len(words), terms.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes()))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "size", "terms", "counts"])

    texts = docs.select(docs[id_col].cast("long").alias("doc"), docs[text_col].cast("binary").alias("text"))
    return materialized(texts.mapInArrow(run, "doc long, size long, terms binary, counts binary"))


def _document_frequencies(vectors: DataFrame, n_terms: int) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": held, "n": total[held]})

    found = np.zeros(n_terms, np.int64)
    for term, n in vectors.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        found[term] = n
    return found


def _search_block(docs: DataFrame, items: list[tuple], id_col: str, text_col: str, k: int) -> DataFrame:
    """``item`` (its place in ``items``), ``doc`` and ``score`` of the best documents that each task found."""
    words = [sorted(set(terms_of(bytes(text) if text else None))) for _, text in items]
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*words)))}
    vectors = _vectors(docs, id_col, text_col, vocabulary)
    n_docs, n_words = vectors.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = _document_frequencies(vectors, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()] + [0], np.int64)
    with_terms = [(place, [vocabulary[w] for w in own]) for place, own in enumerate(words) if own]
    if not with_terms:
        return docs.sparkSession.createDataFrame([], "item long, doc long, score long")
    tree = docs.sparkSession.sparkContext.broadcast(build_item_tree(*map(list, zip(*with_terms)), len(vocabulary)))
    tree_docs = max(FANOUT, TREE_CELLS // len(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = tree.value
        best = Best(len(items.ids), k)
        for batch in batches:
            terms, counts = ([np.frombuffer(b, np.int32) for b in batch.column(c).to_pylist()] for c in (2, 3))
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            sizes = batch.column(1).to_numpy()
            # Documents with the same rarest term are neighbours, which keeps the maxima of their node low.
            order = np.argsort([t[weights[t].argmax()] if len(t) else -1 for t in terms], kind="stable")
            for start in range(0, len(order), tree_docs):
                own = order[start:start + tree_docs]
                row = np.repeat(np.arange(len(own)), [len(terms[i]) for i in own])
                column, count = (np.concatenate([p[i] for i in own]).astype(np.int64) for p in (terms, counts))
                # Longer documents need more repeats for the same part of the score.
                length = 50 + (50 * sizes[own] * n_docs) // n_words
                parts = np.zeros((len(own), len(weights)), np.int64)
                parts[row, column] = weights[column] * ((1_000_000_000 * count) // (1000 * count + 20 * length[row]))
                search_tree(parts, ids[own], items, best)
        yield pa.RecordBatch.from_pydict({"item": np.array(items.ids, np.int64)[best.item], "doc": pa.array(best.doc, mask=best.doc == NO_ID), "score": best.score})

    return vectors.mapInArrow(run, "item long, doc long, score long")


def search_ranked(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: ``item_col``, ``rank`` (from 1), ``id_col``, ``score``.

    A term found ``tf`` times in a document of ``n`` terms adds ``w * ((10**9 * tf) div (1000 * tf + 20 * m))``,
    where ``m = 50 + 50 * n * N div L``, for N documents with L terms in all, and ``w`` falls with the number
    of documents that hold the term. Equal scores are ordered by document id, a null id first.

    Document ids are whole numbers. Null and empty texts have no terms: such documents count for nothing,
    and such items find nothing. Repeated rows are ranked one by one, items as well as documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = items.select(items[item_col].alias("id"), items[item_text_col].cast("binary").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES)
    found = spark.createDataFrame([], texts.select("id").schema.add("rank", "integer").add("item", "long").add("doc", "long").add("score", "long"))
    for block in range(blocks):
        own = [tuple(r) for r in texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()]
        names = spark.createDataFrame([(i, n) for n, (i, _) in enumerate(own)], texts.select("id").schema.add("item", "long"))
        hits = _search_block(docs, own, id_col, text_col, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        best = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = found.unionByName(best.join(F.broadcast(names), "item"))
    return found.select(F.col("id").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
