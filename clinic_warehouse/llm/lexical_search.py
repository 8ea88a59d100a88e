"""Rank documents for query texts by the words they share, exactly.

A document's score is a sum of impacts, one for each query term it holds: rare
terms weigh more, repeats count less and less, and long documents get less for
each. Blocks of documents are indexed by term, with every term's highest
impact. Where the terms of a query together cannot lift a document over the
score to beat, documents holding only those are skipped (MaxScore). Common
terms rarely have their highest impacts in the same document, so for pairs of
them that several queries share, the block also keeps the highest joint impact
of the documents that hold both; the bound of a query combines these.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinic_warehouse.session import ensure_checkpoint_dir

# Digits, letters and all characters beyond ASCII, in lower-cased UTF-8.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
# Queries searched in one pass over the index; their terms are sent to every task.
QUERIES_AT_ONCE = 10_000
# Documents and postings that a block holds at most (one document may exceed the latter).
BLOCK_DOCUMENTS = 1 << 15
BLOCK_POSTINGS = 1 << 22
# A first search of one in so many documents finds scores for all others to beat.
PILOT = 32
# Queries that must share a pair of terms before blocks keep its joint impact.
SHARED = 3


def terms(text: str | None) -> list[bytes]:
    """The terms of ``text``, with only A-Z lower-cased."""
    return _TERM.findall((text or "").encode().lower())


@dataclass(frozen=True)
class Query:
    """The known terms of a query, how often it holds each, and its pairs.

    ``pairs`` has rows of a pair's number and the places of its terms in ``terms``;
    ``single`` has the places of all other terms.
    """

    terms: np.ndarray
    repeats: np.ndarray
    pairs: np.ndarray
    single: np.ndarray


def plan_queries(counts: list[Counter], holders: np.ndarray) -> tuple[list[Query], np.ndarray]:
    """Queries with their pairs, and the terms of each pair.

    Each query pairs its terms in order of ``holders``, the number of documents
    that hold them, so that queries mostly share the pairs of common terms.
    """
    ordered = [sorted((t for t in own if holders[t]), key=lambda t: (-holders[t], t)) for own in counts]
    shared = Counter(pair for own in ordered for pair in zip(own[::2], own[1::2]))
    numbers = {pair: i for i, pair in enumerate(sorted(pair for pair, n in shared.items() if n >= SHARED))}
    queries = []
    for count, own in zip(counts, ordered):
        pairs = [(numbers[p], 2 * i, 2 * i + 1) for i, p in enumerate(zip(own[::2], own[1::2])) if p in numbers]
        paired = np.array(pairs, np.int64).reshape(-1, 3)
        single = np.setdiff1d(np.arange(len(own)), paired[:, 1:])
        queries.append(Query(np.array(own, np.int64), np.array([count[t] for t in own], np.int64), paired, single))
    return queries, np.array(list(numbers), np.int64).reshape(-1, 2)


class Block:
    """Postings of some documents by term, with the highest impact of each term and pair."""

    def __init__(self, size: int, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int, pairs: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.size, self.docs, self.impacts = size, docs[order], impacts[order]
        self.offsets = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, terms, impacts)
        self.joint = np.maximum(self.highest[pairs[:, 0]], self.highest[pairs[:, 1]])
        held = np.zeros(size, np.int64)
        for number, (a, b) in enumerate(pairs):
            docs_a, impacts_a = self.postings(a)
            docs_b, impacts_b = self.postings(b)
            held[docs_a] = impacts_a
            both = held[docs_b]
            self.joint[number] = max(self.joint[number], np.where(both > 0, both + impacts_b, 0).max(initial=0))
            held[docs_a] = 0

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.offsets[term], self.offsets[term + 1])
        return self.docs[own], self.impacts[own]

    def bounds(self, query: Query) -> tuple[np.ndarray, list[tuple[int, ...]]]:
        """The most that each pair or single term can add to a score, lowest first, and the places of its terms."""
        alone = self.highest[query.terms] * query.repeats
        number, a, b = query.pairs.T
        often = np.minimum(query.repeats[a], query.repeats[b])
        more = [(query.repeats[place] - often) * self.highest[query.terms[place]] for place in (a, b)]
        together = np.minimum(often * self.joint[number] + sum(more), alone[a] + alone[b])
        bounds = np.concatenate([together, alone[query.single]])
        places = [*map(tuple, query.pairs[:, 1:]), *((place,) for place in query.single)]
        order = np.argsort(bounds, kind="stable")
        return bounds[order], [places[i] for i in order]

    def search(self, query: Query, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``floor`` or more, at least 1, and their scores."""
        floor = max(floor, 1)
        bounds, places = self.bounds(query)
        # What the groups up to each one can add at most.
        reach = np.cumsum(bounds)
        skipped = int(np.searchsorted(reach, floor))
        if skipped == len(bounds):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        scores = np.zeros(self.size, np.int64)
        for place in (place for group in places[skipped:] for place in group):
            docs, impacts = self.postings(query.terms[place])
            scores[docs] += impacts * query.repeats[place]
        found = np.flatnonzero(scores)
        own = scores[found]
        for group in range(skipped - 1, -1, -1):
            hopeful = own + reach[group] >= floor
            found, own = found[hopeful], own[hopeful]
            for place in places[group]:
                docs, impacts = self.postings(query.terms[place])
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                if len(docs):
                    own = own + np.where(docs[at] == found, impacts[at] * query.repeats[place], 0)
        return found[own >= floor], own[own >= floor]


def _index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: ``doc_id``, its number of terms ``n``, and those in ``numbers`` with their ``counts``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held = [], []
            for text in batch["text"]:
                own = terms(text.as_py())
                sizes.append(len(own))
                count = Counter(map(numbers.get, own))
                count.pop(None, None)
                held.append(count)
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(count) for count in held])]).astype(np.int32))
            lists = [
                pa.ListArray.from_arrays(offsets, pa.array([v for count in held for v in part(count)], pa.int32()))
                for part in (Counter.keys, Counter.values)
            ]
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(read, "doc_id long, n long, terms array<int>, counts array<int>").filter("n > 0").checkpoint()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids and lengths of a block's documents; then the document, term and count of its postings."""
    held: list[tuple[np.ndarray, ...]] = []
    size = postings = 0

    def block() -> tuple[np.ndarray, ...]:
        return tuple(map(np.concatenate, zip(*held)))

    for batch in batches:
        listed = batch["terms"]
        lengths = np.diff(listed.offsets.to_numpy())
        if held and (size + len(batch) > BLOCK_DOCUMENTS or postings + lengths.sum() > BLOCK_POSTINGS):
            yield block()
            held, size, postings = [], 0, 0
        docs = np.repeat(np.arange(size, size + len(batch)), lengths)
        held.append(
            (
                batch["doc_id"].to_numpy(),
                batch["n"].to_numpy(),
                docs,
                listed.flatten().to_numpy().astype(np.int64),
                batch["counts"].flatten().to_numpy().astype(np.int64),
            )
        )
        size, postings = size + len(batch), postings + int(lengths.sum())
    if held:
        yield block()


def _best(
    index: DataFrame,
    queries: list[Query],
    pairs: np.ndarray,
    weights: np.ndarray,
    sizes: tuple[int, int],
    floors: np.ndarray,
    k: int,
) -> DataFrame:
    """The ``k`` best documents of every query that reach its floor: ``query``, ``rank``, ``doc_id`` and ``score``.

    ``sizes`` are the numbers of all documents and of all their terms.
    """
    documents, total = sizes

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        beat = floors.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for ids, n, docs, found_terms, counts in _blocks(batches):
            length = (75 + 25 * n * documents // total)[docs]
            impacts = weights[found_terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length))
            block = Block(len(ids), docs, found_terms, impacts, len(weights), pairs)
            for number, query in enumerate(queries):
                found, scores = block.search(query, int(beat[number]))
                if not len(found):
                    continue
                both = [np.concatenate(two) for two in zip(best[number], (ids[found], scores))]
                first = np.lexsort((both[0], -both[1]))[:k]
                best[number] = both[0][first], both[1][first]
                if len(first) == k:
                    beat[number] = best[number][1][-1]
        if not queries:
            return
        query = np.repeat(np.arange(len(queries)), [len(found) for found, _ in best])
        columns = [query, *map(np.concatenate, zip(*best))]
        yield pa.record_batch([pa.array(column) for column in columns], ["query", "doc_id", "score"])

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = index.mapInArrow(search, "query long, doc_id long, score long")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)


def _search(docs: DataFrame, counts: list[Counter], k: int) -> DataFrame:
    """The ``k`` best documents by the place of their query in ``counts``."""
    numbers = {term: i for i, term in enumerate(sorted({term for own in counts for term in own}))}
    index = _index(docs, numbers)
    sizes = tuple(index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first())
    holders = np.zeros(len(numbers), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * sizes[0] + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    queries, pairs = plan_queries([Counter({numbers[t]: n for t, n in own.items()}) for own in counts], holders)

    floors = np.zeros(len(queries), np.int64)
    pilot = index.filter(F.pmod(F.xxhash64("doc_id"), F.lit(PILOT)) == 0)
    for row in _best(pilot, queries, pairs, weights, sizes, floors, k).filter(F.col("rank") == k).collect():
        floors[row["query"]] = row["score"]
    return _best(index, queries, pairs, weights, sizes, floors, k)


def search(
    docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Only documents with a score above 0 are ranked, equal scores by ascending
    ``doc_id``. Null and empty texts match nothing. Documents without an id are
    left out; repeated ones are ranked each. Rows of ``items`` that share an id
    are one item with the terms of all its different texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null")
    items = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).distinct()
    parts = max(1, -(-items.count() // QUERIES_AT_ONCE))
    results = []
    for part in range(parts):
        counts: dict = {}
        for row in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toLocalIterator():
            counts.setdefault(row["item_id"], Counter()).update(terms(row["text"]))
        named = docs.sparkSession.createDataFrame(
            list(enumerate(counts)), f"query long, item_id {items.schema['item_id'].dataType.simpleString()}"
        )
        found = _search(docs, list(counts.values()), k)
        results.append(found.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)
