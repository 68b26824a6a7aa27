"""Packing of whole documents into training sequences of nearly equal length.

A task tokenises its documents and packs them block by block. Documents longer than a
sequence fill whole sequences first. What is left is balanced over the windows it can
fill by Karmarkar-Karp multiway differencing: partial partitions with the widest
spread are merged so that the fullest windows of one meet the emptiest of the other.
If the fullest window still exceeds the capacity, the block gets one more window and is
balanced anew. What would fill a last window only in part goes on to the next block,
and from the last blocks of all tasks to a second, small packing step, so padding does
not depend on how many tasks read the documents.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.tokens import encoder, tokenizer_definition
from airledger.session import stage

SEQUENCE_TOKENS = 2048
END_ID = 1
#: The rest of a document is balanced in pieces of at most this many tokens;
#: smaller pieces leave less padding and cut more documents.
PIECE_TOKENS = 512
#: Tokens after which a task packs the documents it holds; bounds its memory.
BLOCK_TOKENS = 250_000
#: Share of each window left free when a block is balanced, so that few windows overflow.
ROOM = 0.006
#: Tasks whose last pieces are packed together.
TASKS_TOGETHER = 64

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "sequence_tokens long"
)


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` windows of nearly equal sums; returns the items of each.

    A partition is a list of (sum, items) with the fullest window first; windows
    that are still empty are left out.
    """
    heap = [(-size, k, [(size, (k,))]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(a) + len(b) - windows)  # emptiest of one with fullest of the other
        first, second = len(a) - shared, len(b) - shared
        met = [(x[0] + y[0], (x[1], y[1])) for x, y in zip(a[first:], reversed(b[second:]), strict=True)]
        merged = sorted(a[:first] + b[:second] + met, key=lambda window: -window[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(heap, (-spread, number, merged))
        number += 1
    return [_items(window[1]) for window in heap[0][2]] if heap else []


def _items(tree: tuple) -> list[int]:
    found, waiting = [], [tree]
    while waiting:
        for part in waiting.pop():
            if isinstance(part, tuple):
                waiting.append(part)
            else:
                found.append(part)
    return found


def fill(sizes: list[int], capacity: int, close: bool) -> tuple[list[list[int]], list[int]]:
    """Windows of items that fit the capacity, and the items left for later.

    With ``close`` nothing is left and the last windows have more padding.
    """
    total, kept = sum(sizes), len(sizes)
    windows = -(-total // capacity) if close else total // capacity
    while not close and total > windows * capacity * (1 - ROOM):
        kept -= 1
        total -= sizes[kept]
    while kept:
        dealt = balance(sizes[:kept], windows)
        if max(sum(sizes[k] for k in window) for window in dealt) <= capacity:
            return dealt, list(range(kept, len(sizes)))
        windows += 1
    return [], list(range(len(sizes)))


class Piece(NamedTuple):
    """A run of a document's ids; ``row`` tells apart documents with the same id."""

    row: int
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int


def cut(row: int, doc_id: int | None, ids: bytes, capacity: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces of a document that fill whole sequences, and smaller ones for its rest."""
    tokens, full = len(ids) // 4, len(ids) // 4 // capacity * capacity
    starts = [*range(0, full, capacity), *range(full, tokens, PIECE_TOKENS)]
    pieces = [Piece(row, doc_id, a, ids[4 * a : 4 * b], tokens) for a, b in zip(starts, [*starts[1:], tokens], strict=True)]
    return pieces[: full // capacity], pieces[full // capacity :]


def joined(pieces: list[Piece]) -> list[Piece]:
    """The pieces in order; neighbouring ones of a document become one."""
    out: list[Piece] = []
    for piece in sorted(pieces, key=lambda p: (p.row, p.start)):
        if out and out[-1].row == piece.row and out[-1].start + len(out[-1].ids) // 4 == piece.start:
            out[-1] = out[-1]._replace(ids=out[-1].ids + piece.ids)
        else:
            out.append(piece)
    return out


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * len(names))], names=names)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack all documents; one row per piece, in the columns of ``PIECES``.

    Every document, also a null or empty one, ends with the id ``END_ID``.
    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's; ``sequence_tokens`` is what the sequence holds of ``capacity``.
    Null and repeated document ids stay as they are, each row packed on its own;
    other columns are ignored; an empty table gives no pieces.
    """
    definition = tokenizer_definition(tokenizer)
    end = END_ID.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder, sequence = encoder(definition), TaskContext.get().partitionId() << 32
        row, held, waiting, rows = 0, 0, [], []

        def put(pieces: list[Piece]) -> None:
            nonlocal sequence
            offset, total = 0, sum(len(p.ids) for p in pieces) // 4
            for p in pieces:
                length = len(p.ids) // 4
                rows.append((p.doc_id, p.start, length, zlib.crc32(p.ids), p.doc_tokens, sequence, offset, total))
                offset += length
            sequence += 1

        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                for doc_id, ids in zip(part.column(0).to_pylist(), coder.encode(part.column(1).to_pylist()), strict=True):
                    full, rest = cut(row, doc_id, ids + end, capacity)
                    for piece in full:
                        put([piece])
                    waiting += rest
                    held += sum(len(p.ids) for p in rest) // 4
                    row += 1
                    if held >= BLOCK_TOKENS:
                        windows, left = fill([len(p.ids) // 4 for p in waiting], capacity, close=False)
                        for window in windows:
                            put(joined([waiting[k] for k in window]))
                        waiting = [waiting[k] for k in left]
                        held = sum(len(p.ids) for p in waiting) // 4
                if len(rows) > 10_000:
                    yield _batch(rows, PIECES)
                    rows = []
        coder.forget()
        windows, left = fill([len(p.ids) // 4 for p in waiting], capacity, close=False)
        for window in windows:
            put(joined([waiting[k] for k in window]))
        for piece in joined([waiting[k] for k in left]):  # no offset: still to be packed
            for k in range(0, len(piece.ids) // 4, PIECE_TOKENS):
                ids = piece.ids[4 * k : 4 * (k + PIECE_TOKENS)]
                rows.append((piece.doc_id, piece.start + k, len(ids) // 4, zlib.crc32(ids), piece.doc_tokens, sequence, None, None))
        yield _batch(rows, PIECES)

    def run_last(table: pa.Table) -> pa.Table:
        rows, sequence = table.sort_by([("sequence_id", "ascending"), ("doc_id", "ascending"), ("start", "ascending")]).to_pylist(), None
        out = []
        for window in fill([row["length"] for row in rows], capacity, close=True)[0]:
            # Numbered after the group's first task, above all numbers that tasks give themselves.
            sequence = (1 << 62) + (rows[0]["sequence_id"] >> 32 << 32) if sequence is None else sequence + 1
            offset, total = 0, sum(rows[k]["length"] for k in window)
            for k in sorted(window):
                row = rows[k]
                out.append((row["doc_id"], row["start"], row["length"], row["ids_crc32"], row["doc_tokens"], sequence, offset, total))
                offset += row["length"]
        return pa.Table.from_batches([_batch(out, PIECES)])

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = stage(columns.mapInArrow(run, PIECES), "pieces")
    last = pieces.where("offset is null").groupBy(F.expr(f"shiftright(sequence_id, 32) div {TASKS_TOGETHER}")).applyInArrow(run_last, PIECES)
    return pieces.where("offset is not null").union(last)
