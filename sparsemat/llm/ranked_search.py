"""Ranked lexical search of many queries at once, sharing the work that queries have in common.

A document's score for a query is the sum of its scores for the query's terms.
Queries repeat each other's terms, so their term sets are mined for shared
subsets: the two parts found together in most queries become one part, until no
two parts stand together twice. This gives a graph in which every part is the
sum of two smaller ones. Each block of documents fills the single terms once,
adds up every shared part once, and completes the queries from those parts.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparsemat.llm.texts import TextFunction, annotate, written

TOP = 20
# Bytes of query text answered in one pass over the documents; more queries take more passes.
QUERY_BYTES = 1 << 20
# Size of the table of partial scores (parts x documents) that a task holds.
TABLE_BYTES = 48 << 20
# Candidates a task gathers before it drops those that can no longer rank.
HELD_CANDIDATES = 400_000

# Lower-cases A-Z and blanks out every other ASCII character that is neither letter nor digit.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass
class SharingGraph:
    """Parts below ``len(singles)`` are a term taken some number of times; later ones add up two earlier parts."""

    singles: list[tuple[int, int]]
    joined: list[tuple[int, int]] = field(default_factory=list)
    queries: list[list[int]] = field(default_factory=list)

    def levels(self) -> list[np.ndarray]:
        """Joined parts as rows (part, left, right), grouped so that each group needs earlier ones only."""
        depth = [0] * len(self.singles)
        groups = defaultdict(list)
        for part, (left, right) in enumerate(self.joined, len(self.singles)):
            depth.append(max(depth[left], depth[right]) + 1)
            groups[depth[part]].append((part, left, right))
        return [np.array(groups[d]) for d in sorted(groups)]


def share_terms(queries: list[Counter]) -> SharingGraph:
    """Mine the term sets that queries share; each query is a counter of term numbers."""
    singles = sorted({single for query in queries for single in query.items()})
    number = {single: k for k, single in enumerate(singles)}
    sets = [{number[single] for single in query.items()} for query in queries]
    holders = defaultdict(set)  # queries holding a pair of parts
    for q, parts in enumerate(sets):
        for pair in combinations(sorted(parts), 2):
            holders[pair].add(q)
    graph = SharingGraph(singles)
    waiting = [(-len(held), pair) for pair, held in holders.items() if len(held) > 1]
    heapq.heapify(waiting)
    while waiting:
        count, pair = heapq.heappop(waiting)
        held = holders[pair]
        if len(held) != -count:  # lost queries since it was filed
            if len(held) > 1:
                heapq.heappush(waiting, (-len(held), pair))
            continue
        part = len(singles) + len(graph.joined)
        graph.joined.append(pair)
        fresh = set()
        for q in list(held):
            parts = sets[q]
            parts -= set(pair)
            for other in parts:
                for old in pair:
                    holders[min(old, other), max(old, other)].discard(q)
                holders[other, part].add(q)
                fresh.add((other, part))
            parts.add(part)
        held.clear()
        for new in fresh:
            if len(holders[new]) > 1:
                heapq.heappush(waiting, (-len(holders[new]), new))
    graph.queries = [sorted(parts) for parts in sets]
    return graph


class BlockScorer:
    """Scores blocks of documents for all queries and keeps the best of each query."""

    def __init__(self, graph: SharingGraph, weights: np.ndarray, n_docs: int, n_terms: int, top: int):
        self._weights, self._n_docs, self._n_terms, self._top = weights, n_docs, n_terms, top
        self._levels = graph.levels()
        self._terms, self._times = np.array(graph.singles, dtype=np.int64).reshape(-1, 2).T
        self._asked = np.array([q for q, parts in enumerate(graph.queries) if parts], dtype=np.int64)
        parts = [graph.queries[q] for q in self._asked]
        self._parts = np.array([p for ps in parts for p in ps], dtype=np.int64)
        self._cuts = np.cumsum([0, *map(len, parts)])[:-1]
        n_parts = len(graph.singles) + len(graph.joined)
        self.width = max(16, TABLE_BYTES // (8 * max(1, n_parts + len(self._parts) + len(weights))))
        self._table = np.zeros((n_parts, self.width), dtype=np.int64)
        self._held: list[np.ndarray] = []  # rows (query, score, document, row)
        self._n_held = 0
        self._least = np.zeros((len(graph.queries), 2), dtype=np.int64)  # score and document that a candidate must beat
        self._least[:, 1] = np.iinfo(np.int64).min

    def add(self, docs: np.ndarray, rows: np.ndarray, lengths: list[int], terms: list[bytes], times: list[bytes]) -> None:
        """Score up to ``width`` documents given their packed term numbers and counts."""
        norms = np.array([75 + 25 * n * self._n_docs // self._n_terms for n in lengths], dtype=np.int64)
        owner = np.repeat(np.arange(len(docs)), [len(t) // 4 for t in terms])
        term = np.frombuffer(b"".join(terms), dtype=np.int32)
        tf = np.frombuffer(b"".join(times), dtype=np.int32).astype(np.int64)
        scores = np.zeros((len(self._weights), len(docs)), dtype=np.int64)
        scores[term, owner] = self._weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * norms[owner]))
        table = self._table[:, : len(docs)]
        table[: len(self._terms)] = scores[self._terms] * self._times[:, None]
        for level in self._levels:
            table[level[:, 0]] = table[level[:, 1]] + table[level[:, 2]]
        totals = np.add.reduceat(table[self._parts], self._cuts, axis=0)
        least = self._least[self._asked]
        better = (totals > least[:, :1]) | ((totals == least[:, :1]) & (totals > 0) & (docs < least[:, 1:]))
        query, doc = np.nonzero(better)
        self._held.append(np.stack((self._asked[query], totals[query, doc], docs[doc], rows[doc]), axis=1))
        self._n_held += len(query)
        if self._n_held > HELD_CANDIDATES:
            self.best()

    def best(self) -> np.ndarray:
        """The best candidates so far; the others are dropped."""
        held = np.concatenate([np.zeros((0, 4), dtype=np.int64), *self._held])
        held = held[np.lexsort((held[:, 3], held[:, 2], -held[:, 1], held[:, 0]))]
        first = np.searchsorted(held[:, 0], held[:, 0])
        rank = np.arange(len(held)) - first
        last = held[rank == self._top - 1]
        self._least[last[:, 0]] = last[:, 1:3]
        held = held[rank < self._top]
        self._held, self._n_held = [held], 0
        return held


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Length of every document, and the numbers and counts of the vocabulary's terms in it."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start() -> TextFunction:
        number = shared.value.get

        def count(texts: list[bytes | None]) -> dict[str, list]:
            lengths, terms, times = [], [], []
            for text in texts:
                words = terms_of(text)
                known = Counter(map(number, words))
                known.pop(None, None)
                lengths.append(len(words))
                terms.append(np.fromiter(known.keys(), np.int32, len(known)).tobytes())
                times.append(np.fromiter(known.values(), np.int32, len(known)).tobytes())
            return {"n_terms": lengths, "terms": terms, "times": times}

        return count

    return annotate(docs, "body", "n_terms long, terms binary, times binary", start, keep=["doc", "row"])


def _document_frequencies(postings: DataFrame, size: int) -> np.ndarray:
    """Documents holding each term; every task adds up its own before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, dtype=np.int64)
        for batch in batches:
            packed = b"".join(batch.column("terms").to_pylist())
            found += np.bincount(np.frombuffer(packed, dtype=np.int32), minlength=size)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["term", "n"])

    totals = np.zeros(size, dtype=np.int64)
    counted = postings.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for row in counted.toLocalIterator():  # at most one row per term of the queries
        totals[row.term] = row.n
    return totals


def _query_blocks(queries: DataFrame, query_id: str, text: str) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in queries.select(query_id, F.col(text).cast("binary")).toLocalIterator():
        block.append((row[0], Counter(terms_of(row[1]))))
        size += len(row[1] or b"")
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    yield block


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = TOP,
    doc_id: str = "doc_id",
    query_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """The ``top`` best documents of every query: ``item_id`` (or ``query_id``), ``rank`` from 1, ``doc_id``, ``score``.

    Both tables hold their texts in ``text``. Scores follow BM25 in whole numbers:
    a term's weight times its share, damped by the document's length against the
    mean. Only documents with a score above 0 rank; equal scores rank by ascending
    document id, an integer, then by the table's order. A document without an id ranks after
    equals that have one. NULL and empty texts match nothing, and every row of
    ``queries`` is a query of its own, also where ids repeat.
    """
    last = F.lit(np.iinfo(np.int64).max)
    source = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), last).alias("doc"),
        F.monotonically_increasing_id().alias("row"),
        F.col(text).alias("body"),
    )
    results = []
    for block in _query_blocks(queries, query_id, text):
        vocabulary = {term: k for k, term in enumerate(sorted(set().union(*(terms for _, terms in block))))}
        postings = written(_postings(source, vocabulary), "query-terms")
        n_docs, n_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
        frequencies = _document_frequencies(postings, len(vocabulary)).tolist()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequencies], np.int64)
        graph = share_terms([Counter({vocabulary[t]: n for t, n in terms.items()}) for _, terms in block])
        shared = docs.sparkSession.sparkContext.broadcast((graph, weights, n_docs, n_terms))

        def score(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            scorer = BlockScorer(*shared.value, top)
            for batch in batches:
                for k in range(0, batch.num_rows, scorer.width):
                    part = batch.slice(k, scorer.width)
                    ids, rows = part.column("doc").to_numpy(), part.column("row").to_numpy()
                    scorer.add(ids, rows, *(part.column(c).to_pylist() for c in ("n_terms", "terms", "times")))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in scorer.best().T.copy()], names=names)

        names = ["query", "score", "doc", "row"]
        # Documents without any term of a query cannot rank.
        found = postings.where("length(terms) > 0").mapInArrow(score, ", ".join(f"{n} long" for n in names))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc", "row")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ids = docs.sparkSession.createDataFrame([(k, i) for k, (i, _) in enumerate(block)], _numbered(queries, query_id))
        own_id = F.when(F.col("doc") != last, F.col("doc")).alias(doc_id)
        results.append(ranked.join(F.broadcast(ids), "query").select(query_id, "rank", own_id, "score"))
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole


def _numbered(queries: DataFrame, query_id: str) -> str:
    return f"query long, `{query_id}` {queries.schema[query_id].dataType.simpleString()}"
