"""Comparing the rows that share a bucket, without gathering large buckets.

Buckets of hashing schemes may hold any share of the table. Each one is cut into
blocks of bounded size, and every pair of blocks becomes a *cell* that one task
compares, so no task holds a whole large bucket and no pair is left out.

Where only the groups of alike rows matter and not each link, ``link_buckets`` needs
far fewer cells: rows that a few anchors have joined need no comparison any more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import connected_components, releasing
from airledger.session import stage

#: Rows of a block; a cell holds two blocks at most.
BLOCK_ROWS = 1000
#: Rows of a large bucket, about this many, that meet every block of it first.
ANCHORS = 32


def deal_cells(rows: DataFrame, key: str, row_id: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` of all buckets with two rows or more, plus ``cell`` and ``block``.

    A row appears once for each cell of its block. ``block`` tells the two sides
    of a cell apart; it is -1 in cells that compare a block with itself.
    """
    return spread_cells(count_buckets(rows, key), key, row_id, block_rows)


def count_buckets(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` of all buckets with two rows or more, each once, plus ``bucket_rows``."""
    sizes = rows.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("bucket_rows")).where("bucket_rows > 1")
    return rows.join(sizes, F.col(key) == F.col("_key")).drop("_key")


def spread_cells(counted: DataFrame, key: str, row_id: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The second half of ``deal_cells``, which repeats the rows of ``count_buckets`` for their cells."""
    blocks = F.ceil(F.col("bucket_rows") / block_rows)
    dealt = counted.withColumn("_own", F.pmod(F.xxhash64(row_id), blocks))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    cell = F.when(F.col("bucket_rows") <= block_rows, F.xxhash64(key)).otherwise(F.xxhash64(key, low, high))
    block = F.when(low == high, F.lit(-1)).otherwise(F.col("_own")).cast("long")
    return dealt.withColumns({"cell": cell, "block": block}).drop("bucket_rows", "_own", "_other")


def link_buckets(
    rows: DataFrame, key: str, row_id: str, attach: Callable[[DataFrame], DataFrame], compare: Callable[[pa.Table, np.ndarray], pa.Table]
) -> DataFrame:
    """Links ``(a, b)`` that join the same rows as all links that ``compare`` finds within buckets.

    ``attach`` adds what ``compare`` reads to a list of rows and keeps its columns. In a
    first pass each block of a large bucket meets itself and the bucket's anchors. A group
    of copies is one piece after that, however large, and has taken work in proportion to
    its size. Where pieces are left, the rows outside the bucket's largest piece meet
    all of its rows, so no link between pieces is missed.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("bucket_rows")).where("bucket_rows > 1")
    sizes = stage(sizes, "bucket-sizes")
    members = rows.select(key, row_id).join(sizes, key)
    listed = members.withColumns({"minor": F.lit(False), "minor_rows": F.lit(0).cast("long")})
    links = map_cells(_meet_anchors(attach(listed), key, row_id), compare, LINKS)
    large = sizes.where(F.col("bucket_rows") > BLOCK_ROWS)
    if large.isEmpty():
        return links

    links = stage(links, "first-links")
    pieces = connected_components(links, "a", "b").select(F.col("id").alias(row_id), F.col("component_id").alias("_piece"))
    links = pieces.select(F.col(row_id).alias("a"), F.col("_piece").alias("b")).where("a != b")  # joins the same rows
    placed = rows.select(key, row_id).join(large, key).join(pieces, row_id, "left").withColumn("_piece", F.coalesce("_piece", row_id))
    counted = placed.groupBy(key, "_piece").agg(F.count("*").alias("_rows"))
    largest = counted.groupBy(key).agg(
        F.max_by("_piece", F.struct("_rows", "_piece")).alias("_largest"), (F.sum("_rows") - F.max("_rows")).alias("minor_rows")
    )
    split = placed.join(largest.where("minor_rows > 0"), key).withColumn("minor", F.col("_piece") != F.col("_largest"))
    split = stage(split.select(*listed.columns), "split-buckets")
    if split.isEmpty():
        return links
    return links.union(map_cells(_meet_minor_rows(attach(split), key, row_id), compare, LINKS))


LINKS = "a long, b long"


def _meet_anchors(rows: DataFrame, key: str, row_id: str) -> DataFrame:
    """Each row in its own block's cell, and anchors in the cells of all blocks."""
    blocks = F.ceil(F.col("bucket_rows") / BLOCK_ROWS)
    is_anchor = F.pmod(F.xxhash64(row_id, F.lit("anchor")), F.col("bucket_rows")) < ANCHORS
    own = F.array(F.pmod(F.xxhash64(row_id), blocks))
    met = F.when(is_anchor, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(own)
    dealt = rows.withColumn("_block", F.explode(met))
    return dealt.withColumns({"cell": F.xxhash64(key, "_block"), "block": F.lit(-1).cast("long")}).drop("_block")


def _meet_minor_rows(rows: DataFrame, key: str, row_id: str) -> DataFrame:
    """A cell for each block of minor rows and each block of all rows of a bucket."""
    blocks, minor_blocks = (F.ceil(F.col(c) / BLOCK_ROWS) for c in ("bucket_rows", "minor_rows"))
    own, own_minor = (F.pmod(F.xxhash64(row_id), n) for n in (blocks, minor_blocks))
    start = F.lit(0).cast("long")
    as_any = F.transform(F.sequence(start, minor_blocks - 1), lambda k: F.struct(k.alias("m"), own.alias("n"), start.alias("side")))
    as_minor = F.transform(F.sequence(start, blocks - 1), lambda k: F.struct(own_minor.alias("m"), k.alias("n"), (start + 1).alias("side")))
    dealt = rows.withColumn("_at", F.explode(F.when(F.col("minor"), F.concat(as_any, as_minor)).otherwise(as_any)))
    return dealt.withColumns({"cell": F.xxhash64(key, "_at.m", "_at.n"), "block": F.col("_at.side")}).drop("_at")


def map_cells(dealt: DataFrame, compare: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Apply ``compare(rows, cell_numbers)`` to whole cells, many small ones at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def done(table: pa.Table) -> Iterator[pa.RecordBatch]:
            cells = table["cell"].to_numpy()
            yield from compare(table, np.cumsum(np.append(False, cells[1:] != cells[:-1]))).to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch.column("cell").to_numpy()
            if waiting and waiting[-1].column("cell")[-1].as_py() == cells[-1]:
                waiting.append(batch)
                continue
            last = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on in the next batch
            if head := [part for part in [*waiting, batch.slice(0, last)] if part.num_rows]:
                yield from done(pa.Table.from_batches(head))
            waiting = [batch.slice(last)]
        if waiting:
            yield from done(pa.Table.from_batches(waiting))

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(releasing(run), schema)


def pairs(cells: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows to compare, as arrays of the earlier and the later row numbers."""
    first, shift = np.arange(len(cells)), 1
    while True:
        first = first[first + shift < len(cells)]
        first = first[cells[first] == cells[first + shift]]
        if not len(first):
            return
        second = first + shift
        across = (blocks[first] == -1) | (blocks[first] != blocks[second])
        yield first[across], second[across]
        shift += 1


class Forest:
    """Groups of linked rows; only links between different groups are kept."""

    def __init__(self, rows: int):
        self.group = np.arange(rows)
        self.links: list[tuple[int, int]] = []

    def apart(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs whose rows are not yet in one group."""
        open_ = self.group[first] != self.group[second]
        return first[open_], second[open_]

    def link(self, first: np.ndarray, second: np.ndarray) -> None:
        parent: dict[int, int] = {}

        def top(x: int) -> int:
            while x in parent:
                x = parent[x]
            return x

        for a, b in zip(first.tolist(), second.tolist(), strict=True):
            x, y = top(int(self.group[a])), top(int(self.group[b]))
            if x != y:
                parent[max(x, y)] = min(x, y)
                self.links.append((a, b))
        if parent:
            old = np.array(sorted(parent))
            new = np.array([top(x) for x in old.tolist()])
            at = np.minimum(np.searchsorted(old, self.group), len(old) - 1)
            self.group = np.where(old[at] == self.group, new[at], self.group)
