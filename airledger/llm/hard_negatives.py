"""Hard negatives for contrastive training, searched in an inverted multi-index.

Each half of a vector goes to the nearest word of its codebook, and the two words
name the cell it lies in. For a query, the score of a half cannot exceed that of its
word plus the query's length times the word's radius, so the sum of both halves
bounds every score in a cell. A heap visits cells by falling bound (the
multi-sequence order) and stops once no cell left can change the answer. The result
is therefore exact; the codebooks only decide how soon a search ends.

The index holds all rows, ordered by cell, and its tasks search their own part for
every anchor. Anchors come in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.session import stage

#: Words in the codebook of each half, and the rows that they are fitted on.
WORDS, SAMPLE_ROWS = 32, 10_000
#: Rows that a task indexes at a time, and anchors that all tasks get at a time.
INDEX_ROWS, ANCHOR_ROWS = 50_000, 10_000
#: Whole numbers up to here are exact as doubles.
EXACT = 2.0**53

ROWS = "vec_id long, label long, vector array<long>"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def fit_codebook(points: np.ndarray, words: int = WORDS, rounds: int = 10) -> np.ndarray:
    """The words of one half: means of the points nearest to them."""
    book = points[np.random.default_rng(7).permutation(len(points))[:words]].astype(float)
    for _ in range(rounds):
        nearest = encode(points, book)
        for word in range(len(book)):
            if (nearest == word).any():
                book[word] = points[nearest == word].mean(axis=0)
    return book


def encode(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The nearest word of each point."""
    return ((book**2).sum(axis=1) - 2.0 * points @ book.T).argmin(axis=1)


class MultiIndex:
    """Rows in the cells of two codebooks."""

    def __init__(self, table: pa.Table, books: list[np.ndarray], largest: float):
        """``largest`` is the largest component, by size, of any query."""
        self.half, self.width = books[0].shape[1], books[0].shape[1] + books[1].shape[1]
        vectors = matrix(table["vector"], self.width)
        halves = vectors[:, : self.half], vectors[:, self.half :]
        codes = [encode(points, book) for points, book in zip(halves, books, strict=True)]
        order = np.lexsort(codes)
        self.ids, self.labels = table["vec_id"].to_numpy()[order], table["label"].to_numpy()[order]
        exact = max(largest, float(np.abs(vectors).max(initial=0))) ** 2 * self.width < EXACT
        self.vectors = vectors[order].astype(float if exact else object)
        self.books, self.radii, present = [], [], []
        for points, code, book in zip(halves, codes, books, strict=True):
            used, local = np.unique(code, return_inverse=True)
            radius = np.zeros(len(used))
            np.maximum.at(radius, local, np.sqrt(((points - book[code]) ** 2).sum(axis=1)))
            self.books.append(book[used])
            self.radii.append(radius)
            present.append(local[order])
        cells, starts = np.unique(present[1] * len(self.books[0]) + present[0], return_index=True)
        ends = np.append(starts[1:], len(order))
        self.cells = {int(cell): (int(a), int(b)) for cell, a, b in zip(cells, starts, ends, strict=True)}

    def cells_by_bound(self, query: np.ndarray) -> Iterator[tuple[float, tuple[int, int]]]:
        """``(bound, rows)`` of all filled cells, highest bound first."""
        parts = query[: self.half].astype(float), query[self.half :].astype(float)
        bounds = [book @ part + np.sqrt(part @ part) * radius for part, book, radius in zip(parts, self.books, self.radii, strict=True)]
        slack = 1.0 + 1e-9 * sum(float(np.abs(b).max()) for b in bounds)  # for the rounding of the bounds
        orders = [np.argsort(-b).tolist() for b in bounds]
        first, second = [b[o].tolist() for b, o in zip(bounds, orders, strict=True)]
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if rows := self.cells.get(orders[1][j] * len(first) + orders[0][i]):
                yield slack - bound, rows
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))

    def search(self, query: np.ndarray, vec_id: int, label: int, same_label: bool, windows: list[tuple[float, float]], k: int):
        """For each window of scores, the row numbers and scores of its ``k`` best rows
        that share (or do not share) the label; equal scores by id."""
        lowest, highest = min(low for low, _ in windows), max(high for _, high in windows)
        rows, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        waiting, size, seen, goal = [], 0, 0, 0
        cells = self.cells_by_bound(query)
        ahead = next(cells, None)
        while ahead is not None and ahead[0] >= lowest:
            waiting.append(np.arange(*ahead[1]))
            size += len(waiting[-1])
            ahead = next(cells, None)
            if size < goal and ahead is not None and ahead[0] >= lowest:
                continue  # look for the end only when the rows seen have doubled
            new = np.concatenate(waiting)
            found = self.vectors[new] @ query.astype(self.vectors.dtype)
            fits = (self.labels[new] == label) == same_label
            fits &= (found >= lowest) & (found <= highest) & (self.ids[new] != vec_id)
            rows, scores = np.append(rows, new[fits]), np.append(scores, found[fits])
            seen, waiting, size = seen + size, [], 0
            goal = seen
            if ahead is not None and all(low > ahead[0] or ((scores > ahead[0]) & (scores <= high)).sum() >= k for low, high in windows):
                break
        for low, high in windows:
            inside = (scores >= low) & (scores <= high)
            best = np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]
            yield rows[inside][best], scores[inside][best]


def _search(index: DataFrame, shared: Broadcast, same_label: bool, k: int) -> DataFrame:
    """For each anchor and each of its windows, the best ``k`` rows of every part of the index.

    ``shared`` holds the codebooks and the anchors as (vec_id, label, vector, windows),
    a window being (positive_id, lowest score, highest score).
    """

    def found(table: pa.Table) -> pa.RecordBatch:
        books, anchors = shared.value
        part = MultiIndex(table, books, max((float(np.abs(a[2]).max(initial=0)) for a in anchors), default=0.0))
        out: list[list[int | None]] = [[], [], [], []]
        for vec_id, label, vector, windows in anchors:
            best = part.search(vector, vec_id, label, same_label, [(low, high) for _, low, high in windows], k)
            for (positive, _, _), (rows, scores) in zip(windows, best, strict=True):
                for column, values in zip(out, ([vec_id] * len(rows), [positive] * len(rows), part.ids[rows].tolist(), map(int, scores)), strict=True):
                    column.extend(values)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["anchor_id", "positive_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= INDEX_ROWS:
                yield found(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield found(pa.Table.from_batches(held))

    return index.mapInArrow(run, "anchor_id long, positive_id long, vec_id long, score long")


def _first(found: DataFrame, group: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each group with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """Rows of other labels that look almost as much like an anchor as its own kind does.

    Components become whole numbers, ``floor(scale * x)``, and the inner product of two
    vectors is their score. An anchor's positives are the ``positives`` other rows of its
    label that score highest. For each, the best ``negatives`` rows of other labels are
    returned that score at least ``least_percent`` % of the positive and not more than it:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Equal
    scores go by id. A positive below zero has no negatives.

    ``is_anchor`` is a condition on ``vec_id``. Rows without an id, a label or a vector,
    or with a null or non-finite component, take no part. Shorter vectors count as
    ending in zeros. Rows that repeat an id are not each other's partners. Other columns
    are ignored; an empty table gives an empty result.
    """
    spark = rows.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    valid = rows.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(label_col).cast("long").alias("label"),
        F.when(finite, F.transform(vector, lambda x: F.floor(x * scale))).alias("vector"),
    ).where("vec_id is not null and label is not null and vector is not null")
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], RESULT)
    width = valid.agg(F.max(F.size("vector"))).first()[0] or 0
    points = matrix(sample["vector"], width)
    books = [fit_codebook(half) for half in (points[:, : width // 2], points[:, width // 2 :])]

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(2), width)
            cells = encode(vectors[:, : width // 2], books[0]) * WORDS + encode(vectors[:, width // 2 :], books[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], names=["vec_id", "label", "vector", "cell"])

    # Ordered by cell and id, a cell with any share of the rows still spreads over many tasks.
    index = stage(valid.mapInArrow(with_cells, f"{ROWS}, cell long").repartitionByRange("cell", "vec_id").drop("cell"), "vector-index")
    anchors = index.where(is_anchor)
    blocks = -(-anchors.count() // ANCHOR_ROWS)
    found = []
    for number in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        asked = list(zip(table["vec_id"].to_pylist(), table["label"].to_pylist(), matrix(table["vector"], width), strict=True))
        everywhere = [(None, -np.inf, np.inf)]
        shared = spark.sparkContext.broadcast((books, [(*anchor, everywhere) for anchor in asked]))
        best = _first(_search(index, shared, True, positives), ["anchor_id"], positives).collect()
        windows: dict[int, list] = {}
        for row in best:
            if row.score >= 0:
                windows.setdefault(row.anchor_id, []).append((row.vec_id, -(-least_percent * row.score // 100), row.score))
        shared = spark.sparkContext.broadcast((books, [(*anchor, windows[anchor[0]]) for anchor in asked if anchor[0] in windows]))
        negative = _first(_search(index, shared, False, negatives), ["anchor_id", "positive_id"], negatives)
        scores = spark.createDataFrame(
            [(row.anchor_id, row.vec_id, row.score) for row in best], "anchor_id long, positive_id long, positive_score long"
        )
        found.append(stage(negative.join(scores, ["anchor_id", "positive_id"]), "negatives"))
    if not found:
        return spark.createDataFrame([], RESULT)
    return reduce(DataFrame.union, found).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
