"""Byte-level BPE encoding and decoding from a file of token ranks.

Texts are split into pieces by a pattern and each distinct new piece is encoded
once. Pieces of similar length fill a padded matrix with one row per piece. In each
round every row merges its leftmost pair of lowest rank, found in a hash table of
pairs, and closes the gap; rows without a known pair are finished and leave.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import SPREAD, mix

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of pieces and ids, with the dictionary's own, that a task remembers before it starts afresh.
REMEMBERED_BYTES = 120_000_000
ENTRY_BYTES = 200
#: Rows times columns of one matrix.
MATRIX_CELLS = 1_000_000
#: From this width rows are closed up one at a time, which moves memory instead of picking cells.
WIDE = 512

NO_PAIR = np.int32(2**31 - 1)


class PairTable:
    """An open-addressing hash table from pairs of token ids to the id they merge to."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = int(4 * len(left)).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ids = np.full(1 << self.bits, NO_PAIR)
        keys, waiting, self.probes = self._key(left, right), np.arange(len(left)), 0
        while len(waiting):
            slots = self._slots(keys[waiting], self.probes)
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[waiting[free]]  # the last of several with one slot gets it
            placed = self.keys[slots] == keys[waiting]
            self.ids[slots[placed]] = merged[waiting[placed]]
            waiting, self.probes = waiting[~placed], self.probes + 1

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        start = mix(keys.view(np.uint64) * SPREAD) >> np.uint64(64 - self.bits)
        return (start.astype(np.int64) + probe) & (len(self.keys) - 1)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id each pair merges to, or ``NO_PAIR``."""
        keys, found = self._key(left, right), np.full(len(left), NO_PAIR)
        waiting = np.arange(len(left))
        for probe in range(self.probes):
            slots = self._slots(keys[waiting], probe)
            here = self.keys[slots] == keys[waiting]
            found[waiting[here]] = self.ids[slots[here]]
            waiting = waiting[~here & (self.keys[slots] != -1)]
            if not len(waiting):
                break
        return found


class BytePairs:
    """Encodes and decodes texts by the ranks of their tokens, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.pad = ranks, max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text as little-endian unsigned 32-bit integers."""
        split = [regex.findall(SPLIT, text or "") for text in texts]
        new = list(set().union(*split).difference(self.known))
        if self.held > REMEMBERED_BYTES:
            self.known, self.held, new = {}, 0, list(set().union(*split))
        encoded = self.encode_pieces([piece.encode("utf-8", "replace") for piece in new])
        self.known.update(zip(new, encoded, strict=True))
        self.held += sum(map(len, new)) + sum(map(len, encoded)) + ENTRY_BYTES * len(new)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece. A piece that is a token itself needs no merging."""
        whole = [self.ranks.get(piece) for piece in pieces]
        out = [b"" if rank is None else rank.to_bytes(4, "little") for rank in whole]
        rest = sorted((k for k, rank in enumerate(whole) if rank is None), key=lambda k: len(pieces[k]))
        while rest:
            # The widest row is at most a quarter wider than the narrowest of its bucket.
            limit, rows = max(8, len(pieces[rest[0]]) * 5 // 4), 1
            while rows < len(rest) and len(pieces[rest[rows]]) <= limit and (rows + 1) * len(pieces[rest[rows]]) <= MATRIX_CELLS:
                rows += 1
            for k, ids in zip(rest[:rows], self._merge_rows([pieces[k] for k in rest[:rows]]), strict=True):
                out[k] = ids
            rest = rest[rows:]
        return out

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        width = len(pieces[-1])
        ids = np.full((len(pieces), width), self.pad, np.int32)
        filled = np.arange(width) < np.array([len(piece) for piece in pieces])[:, None]
        ids[filled] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        merged = self.pairs.merge(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), width - 1)
        out, rows = [b""] * len(pieces), np.arange(len(pieces))
        while len(rows):
            at = merged.argmin(axis=1) if width > 1 else np.zeros(len(rows), np.int64)
            lowest = merged[np.arange(len(rows)), at] if width > 1 else np.full(len(rows), NO_PAIR)
            done = lowest == NO_PAIR
            if done.any():
                finished = ids[done]
                filled = finished != self.pad
                flat, ends = finished[filled].astype("<u4").tobytes(), 4 * np.cumsum(filled.sum(axis=1))
                for place, start, end in zip(rows[done].tolist(), [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                    out[place] = flat[start:end]
                rows, ids, merged, at, lowest = (x[~done] for x in (rows, ids, merged, at, lowest))
                if not len(rows):
                    break
            every = np.arange(len(rows))
            ids[every, at] = lowest
            ids, merged = _close(ids, at + 1), _close(merged, at)
            width -= 1
            for place in (at - 1, at):  # the pairs on both sides of the new token
                on = (place >= 0) & (place < width - 1)
                row, place = every[on], place[on]
                merged[row, place] = self.pairs.merge(ids[row, place], ids[row, place + 1])
        return out


def _close(matrix: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """The matrix without one cell of each row."""
    if matrix.shape[1] < WIDE:
        kept = np.ones(matrix.shape, bool)
        kept[np.arange(len(matrix)), gaps] = False
        return matrix[kept].reshape(len(matrix), -1)
    for row, gap in zip(matrix, gaps.tolist(), strict=True):
        row[gap:-1] = row[gap + 1 :]
    return matrix[:, :-1]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The tokens of a rank file; by default the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    lines = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def encode_documents(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers, without special
    tokens) of every whole text.

    A null or empty text has no ids. Null and repeated document ids stay as they are, a
    row for each; other columns are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(shared.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                ids = pa.array(coder.encode(part.column(1).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """The rows of ``encode_documents`` with their ``decoded`` bytes; null ids decode to none."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(ranks).items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                decoded = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
