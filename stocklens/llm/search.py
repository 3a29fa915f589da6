"""Ranked lexical search of a set of queries over all documents, with exact results.

Words weigh by how few documents hold them, and count less each time they are repeated
and in longer documents. All arithmetic is in whole numbers.

Documents are indexed in groups that fit a task. In a group, each word's posting list
is cut into blocks of documents that are alike, by their most similar pivot among the
list's own documents. A block keeps the largest value of each word over its documents,
so the score that a query gets from this summary is a bound for all of them. A query
visits the blocks of its words and skips those whose bound is below the score of its
last result so far, which the task carries from group to group.

Queries are taken in sets of bounded size. Only words that some query of the set
holds are indexed, and a list's summaries keep only words that share a query with it.

A null text has no words: such a document is never found, such a query finds nothing.
Equal documents are all found; equal scores go by ascending doc_id, null ids last.
Queries of equal id are ranked each for itself. Empty tables give no rows. Only the
columns item_id, doc_id and text are read.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.llm.common import stored
from stocklens.llm.terms import words

SET_ITEMS, SET_WORDS = 1000, 50_000  # after either, a set of queries is closed
GROUP_DOCS = 1000  # documents that are indexed together
BLOCK_DOCS = 32  # documents of a block, about
NO_ID = (1 << 63) - 1  # stands for a null id, which comes last
EXACT = 1 << 53  # whole numbers below are exact in doubles


def query_sets(items: DataFrame) -> Iterator[list[tuple[int | None, Counter]]]:
    """The queries with their words, in sets of bounded size."""
    found, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        terms = Counter(words(row["text"]))
        found.append((row["item_id"], terms))
        size += len(terms)
        if len(found) >= SET_ITEMS or size >= SET_WORDS:
            yield found
            found, size = [], 0
    if found:
        yield found


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n words, known terms, their occurrences) of documents with a word."""
    def count(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                tokens = words(text)
                if tokens:
                    known = Counter(t for t in map(vocabulary.get, tokens) if t is not None)
                    rows.append((doc, len(tokens), list(known), list(known.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "times"]).astype(
                {"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        count, "doc_id long, n long, terms array<int>, times array<int>")


class Group:
    """Documents as rows of term values, with blocked posting lists."""

    def __init__(self, values: np.ndarray, partners: list[np.ndarray]):
        self.values, self.lists = values, {}
        for term in np.flatnonzero(values.any(0)):
            self.lists[int(term)] = self._blocks(np.flatnonzero(values[:, term]), partners[term])

    def _blocks(self, docs: np.ndarray, terms: np.ndarray):
        """The list's documents ordered by block, each block's start, and the largest
        values of ``terms`` in it."""
        rows = self.values[np.ix_(docs, terms)]
        starts = np.zeros(1, "i8")
        if len(docs) > BLOCK_DOCS:
            pivots = rows[::BLOCK_DOCS]
            alike = rows @ (pivots / np.linalg.norm(pivots, axis=1, keepdims=True)).T
            nearest = alike.argmax(1)
            order = np.argsort(nearest, kind="stable")
            docs, rows, nearest = docs[order], rows[order], nearest[order]
            starts = np.flatnonzero(np.diff(nearest, prepend=-1))
        return docs, starts, terms, np.maximum.reduceat(rows, starts)

    def candidates(self, terms: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
        """Documents of all blocks that may hold a score of ``least`` or more."""
        found = []
        for term in terms.tolist():
            if term in self.lists:
                docs, starts, kept, summary = self.lists[term]
                bounds = summary[:, np.searchsorted(kept, terms)] @ weights
                ends = np.append(starts[1:], len(docs))
                found += [docs[starts[b]:ends[b]] for b in np.flatnonzero(bounds >= least)]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, "i8")


def _best_of_set(docs: DataFrame, queries: list, k: int) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, q in queries for t in q}))}
    vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
    n_docs, n_words = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), "i8")
    for term, n in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        df[term] = n  # one row per word of the queries at most
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype("i8")
    terms_of = [np.array(sorted(vocabulary[t] for t in q), "i8") for _, q in queries]
    names = list(vocabulary)
    weights_of = [np.array([q[names[t]] * weight[t] for t in terms], "i8")
                  for (_, q), terms in zip(queries, terms_of)]
    near = [[] for _ in names]
    for terms in terms_of:
        for t in terms.tolist():
            near[t].append(terms)
    partners = [np.unique(np.concatenate(x)) for x in near]
    # Doubles are faster, and exact as long as no score can reach their limit.
    exact = max((int(w.sum()) for w in weights_of), default=0) * 1_000_000 < EXACT
    kind = "f8" if exact else "i8"
    weights_of = [w.astype(kind) for w in weights_of]

    def search(batches):
        best = [[] for _ in queries]  # heaps of (score, -doc_id), the worst first
        for batch in batches:
            for at in range(0, len(batch), GROUP_DOCS):
                part = batch.iloc[at:at + GROUP_DOCS]
                ids = part["doc_id"].astype("Int64").fillna(NO_ID).to_numpy("i8")
                row = np.repeat(np.arange(len(part)), part["terms"].map(len))
                term = np.concatenate([*part["terms"], np.zeros(0)]).astype("i8")
                times = np.concatenate([*part["times"], np.zeros(0)]).astype("i8")
                size = 25 + 75 * part["n"].to_numpy("i8") * n_docs // n_words
                values = np.zeros((len(part), len(names)), kind)
                values[row, term] = 1_000_000_000 * times // (1000 * times + 8 * size[row])
                group = Group(values, partners)
                for heap, terms, weights in zip(best, terms_of, weights_of):
                    least = heap[0][0] if len(heap) == k else 1
                    docs = group.candidates(terms, weights, least)
                    scores = (values[np.ix_(docs, terms)] @ weights).astype("i8")
                    for i in np.flatnonzero(scores >= least):
                        entry = (int(scores[i]), -int(ids[docs[i]]))
                        if len(heap) < k:
                            heapq.heappush(heap, entry)
                        else:
                            heapq.heappushpop(heap, entry)
        yield pd.DataFrame([(q, -d, s) for q, heap in enumerate(best) for s, d in heap],
                           columns=["query", "doc_id", "score"])

    found = vectors.where(F.size("terms") > 0).mapInPandas(search, "query int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    items = docs.sparkSession.createDataFrame(
        [(i, item) for i, (item, _) in enumerate(queries)], "query int, item_id long")
    return found.withColumn("rank", place).where(F.col("rank") <= k).join(
        F.broadcast(items), "query").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of every item, as (item_id, rank, doc_id,
    score); fewer if fewer hold one of its words."""
    found = None
    for queries in query_sets(items):
        best = _best_of_set(docs, queries, k)
        found = best if found is None else found.unionByName(best)
    if found is None:
        return docs.sparkSession.createDataFrame(
            [], "item_id long, rank int, doc_id long, score long")
    return found
