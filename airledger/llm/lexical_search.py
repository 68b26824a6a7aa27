"""Ranked search of documents for the terms of many queries, without a document index.

The terms of all queries become one Aho-Corasick automaton, which every task gets.
A blank guards both ends of each term, so the automaton finds whole terms only. It
reads the text of a document once and counts all terms in it; postings from terms
to queries then turn the counts into a score for each query.

Two passes over the documents do it: the first counts documents, terms and the
documents that hold each term, the second scores. Tasks return no more than the
best documents of each query, so little is shuffled whatever the documents' number.
Queries are taken in blocks whose automaton has a bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.common import text_bytes

#: Bytes of terms in one block of queries; a node of the automaton takes about 50 bytes.
BLOCK_BYTES = 2_000_000
#: Candidates that a task holds before it keeps only the best of each query.
BUFFER_ROWS = 500_000

#: Letters and digits stay, A-Z in lower case, and so does every byte of a non-ASCII
#: character; all other bytes part terms.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Terms weigh less in long documents: a document of average length counts 100, half of it fixed.
FIXED_LENGTH, VARIED_LENGTH = 50, 50


class TermCounter:
    """Counts given terms in texts."""

    def __init__(self, terms: list[bytes]):
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        if terms:
            self.automaton.make_automaton()

    def count(self, text: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        """The number of all terms in the text, the given terms among them, and how often each occurs."""
        folded = text.translate(FOLD)
        length = len(folded.split())
        if not length or not len(self.automaton):
            return length, np.empty(0, np.int64), np.empty(0, np.int64)
        hits = np.array([number for _, number in self.automaton.iter(f" {folded.decode('latin-1')} ")], np.int64)
        return length, *np.unique(hits, return_counts=True)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
            terms = list(set(text.translate(FOLD).split()))
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(terms), pa.int64()), pa.array(terms, pa.binary())], names=["item_id", "term"])


def _blocks(queries: DataFrame) -> Iterator[dict[int, list[bytes]]]:
    """The terms of each query, in blocks of at most ``BLOCK_BYTES`` or of one query."""
    rows = queries.mapInArrow(_terms, "item_id long, term binary").distinct().orderBy("item_id", "term").toLocalIterator()
    block, size = {}, 0
    for item, found in groupby(rows, key=lambda row: row.item_id):
        terms = [bytes(row.term) for row in found]
        new = sum(map(len, terms))
        if block and size + new > BLOCK_BYTES:
            yield block
            block, size = {}, 0
        block[item] = terms
        size += new
    if block:
        yield block


def _count_documents(texts: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each given term the documents that hold it."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, holders, filled, total = TermCounter(shared.value), np.zeros(len(shared.value), np.int64), 0, 0
        for batch in batches:
            for text in text_bytes(batch.column(1)):
                length, found, _ = counter.count(text)
                holders[found] += 1
                filled, total = filled + (length > 0), total + length
        held = np.flatnonzero(holders)
        numbers, counts = np.concatenate([[-2, -1], held]), np.concatenate([[filled, total], holders[held]])
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(counts, pa.int64())], names=["term", "n"])

    counts = dict(texts.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(k, 0) for k in range(len(terms))], np.int64)


class _Best:
    """The ``k`` best documents of each query seen so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.floor, self.parts, self.held = k, np.ones(queries, np.int64), [], 0

    def add(self, doc: int, scores: np.ndarray) -> None:
        items = np.flatnonzero(scores >= self.floor)
        if len(items):
            self.parts.append(np.stack([items, scores[items], np.full(len(items), doc)]))
            self.held += len(items)
            if self.held > BUFFER_ROWS + self.k * len(self.floor):
                self.settle()

    def settle(self) -> np.ndarray:
        """Keep the best only; returns them as rows of query number, score and document."""
        rows = np.concatenate([np.empty((3, 0), np.int64), *self.parts], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, rank == self.k - 1]
        self.floor[last[0]] = last[1]
        rows = rows[:, rank < self.k]
        self.parts, self.held = [rows], rows.shape[1]
        return rows


def _score_documents(texts: DataFrame, block: dict[int, list[bytes]], k: int) -> DataFrame:
    terms = sorted(set().union(*block.values()))
    documents, total, holders = _count_documents(texts, terms)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]
    number = {term: place for place, term in enumerate(terms)}
    pairs = np.array([(number[term], item) for item, found in enumerate(block.values()) for term in found], np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    starts = np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1))
    shared = texts.sparkSession.sparkContext.broadcast((terms, np.array(weights, np.int64), pairs[:, 1], starts, np.array(list(block))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        terms, weights, items, starts, item_ids = shared.value
        counter, best = TermCounter(terms), _Best(len(item_ids), k)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
                length, found, counts = counter.count(text)
                if doc is None or not len(found):
                    continue
                m = FIXED_LENGTH + VARIED_LENGTH * length * documents // total
                parts = weights[found] * (1_000_000_000 * counts // (1000 * counts + 20 * m))
                scores, repeats = np.zeros(len(item_ids), np.int64), starts[found + 1] - starts[found]
                places = np.arange(repeats.sum()) + np.repeat(starts[found] - np.cumsum(repeats) + repeats, repeats)
                np.add.at(scores, items[places], np.repeat(parts, repeats))
                best.add(doc, scores)
        rows = best.settle()
        columns = [item_ids[rows[0]], rows[2], rows[1], np.full(rows.shape[1], TaskContext.get().partitionId())]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score", "task"])

    return texts.mapInArrow(run, "item_id long, doc_id long, score long, task long")


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
    query_id: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id, rank, doc_id, score``, ranks from 1.

    A score sums, over the query's distinct terms, a weight that falls with the number
    of documents holding the term, times a part that grows with its occurrences and
    levels off, later in long documents. Only scores above 0 count; equal ones go by id.

    Null or empty texts have no terms: such a document is never found, such a query
    finds nothing. Queries with the same id, or without one, are one query with all
    their terms. Documents without an id count in the statistics but are not returned;
    documents with the same id are ranked one by one. Other columns are ignored. Empty
    tables give an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.coalesce(F.col(query_id).cast("long"), F.lit(-1 << 63)).alias("item_id"), F.col(query_text).cast("string").alias("text"))
    found = [_score_documents(texts, block, k) for block in _blocks(asked)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = [F.desc("score"), "doc_id"]
    # A first round within groups of tasks keeps the rows of one query from meeting in one task.
    some = Window.partitionBy("item_id", F.col("task") % 64).orderBy(*order)
    best = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)
    return best.select(F.when(F.col("item_id") > F.lit(-1 << 63), F.col("item_id")).alias("item_id"), "rank", "doc_id", "score")
