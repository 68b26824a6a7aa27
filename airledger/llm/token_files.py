"""Token files: the ids of all documents in one run, with compressed boundaries.

A token file is a folder of Parquet parts in ascending document order. Each row
is a block of consecutive documents:

* ``ids``: their token ids one after another, two bytes each if the vocabulary
  allows, else four, little-endian;
* ``ends``: where each document ends in ``ids``, Elias-Fano encoded;
* ``first_token``: the tokens of the part's earlier blocks;
* ``documents``: their ids, which also ascend, Elias-Fano encoded.

An Elias-Fano sequence of n values below u takes about 2 + log2(u / n) bits a
value instead of 64 and still gives any single value without decoding the rest.
Spark's writer commits the parts, so lost tasks leave no half-written files and
any storage that Spark reaches will do.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.tokens import encoder, tokenizer_definition

#: Tokens after which a block is closed; bounds the memory of writers and readers.
BLOCK_TOKENS = 2_000_000
END_ID = 2

BLOCKS = "part int, block int, width int, n_documents long, n_tokens long, first_token long, null_ids long, ids binary, ends binary, documents binary"
HEADER = struct.Struct("<qqB")  # values, smallest value, low bits
#: Bytes of a sequence's high part for each count that select() starts from.
STRETCH = 64
#: Documents whose boundaries a reader selects at a time.
READ_DOCUMENTS = 4096


class EliasFano:
    """An ascending sequence of 64-bit integers in near-minimal space."""

    def __init__(self, data: bytes):
        self.size, self.base, self.low_bits = HEADER.unpack_from(data)
        low_bytes = -(-self.size * self.low_bits // 8)
        self.low = np.frombuffer(data, np.uint8, low_bytes, HEADER.size)
        self.high = np.frombuffer(data, np.uint8, -1, HEADER.size + low_bytes)
        # Ones up to the end of each stretch of the high part, which lead select() to its first one.
        in_byte = np.bitwise_count(self.high)
        self.ones = np.cumsum(np.add.reduceat(in_byte, np.arange(0, len(in_byte), STRETCH), dtype=np.uint32), dtype=np.uint32)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        if not len(values):
            return HEADER.pack(0, 0, 0)
        base = int(values[0])
        gaps = values.astype(np.int64).view(np.uint64) - np.array(base, np.int64).view(np.uint64)
        low_bits = max(0, (int(gaps[-1]) // len(gaps)).bit_length() - 1)
        low = (gaps[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        high = np.zeros(int(gaps[-1] >> np.uint64(low_bits)) + len(gaps), np.uint8)
        high[(gaps >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(gaps))] = 1
        packed = [np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes() for bits in (low, high)]
        return HEADER.pack(len(gaps), base, low_bits) + b"".join(packed)

    def select(self, k: int, count: int = 1) -> np.ndarray:
        """``count`` values from the k-th one on; only their stretches of the sequence are decoded."""
        count = min(count, self.size - k)
        if count <= 0:
            return np.zeros(0, np.int64)
        first, last = np.searchsorted(self.ones, [k, k + count - 1], side="right").tolist()
        ones = np.flatnonzero(np.unpackbits(self.high[first * STRETCH : (last + 1) * STRETCH], bitorder="little"))
        skipped = k - (int(self.ones[first - 1]) if first else 0)
        places = ones[skipped : skipped + count] + 8 * STRETCH * first
        values = (places - np.arange(k, k + count)).astype(np.uint64) << np.uint64(self.low_bits)
        if self.low_bits:
            begin, end = k * self.low_bits, (k + count) * self.low_bits
            bits = np.unpackbits(self.low[begin // 8 : -(-end // 8)], bitorder="little")
            bits = bits[begin % 8 : begin % 8 + end - begin].reshape(count, self.low_bits)
            for n in range(self.low_bits):
                values |= bits[:, n].astype(np.uint64) << np.uint64(n)
        return values.view(np.int64) + self.base


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, end it with ``END_ID`` and write all ids to ``path`` in ascending document order.

    Null and empty texts have just the end id. Rows with a null id come first;
    rows that repeat an id stay separate documents. Other columns are ignored.
    """
    definition = tokenizer_definition(tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder, part, number = encoder(definition), TaskContext.get().partitionId(), 0
        width = 2 if coder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        end = END_ID.to_bytes(width, "little")
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        held = written = 0

        def close() -> pa.RecordBatch:
            ends = np.cumsum([len(t) // width for t in texts], dtype=np.int64)
            known = np.array([i for i in doc_ids if i is not None], np.int64)
            row = (part, number, width, len(texts), int(ends[-1]), written, len(doc_ids) - len(known))
            row += (b"".join(texts), EliasFano.encode(ends), EliasFano.encode(known))
            return pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, row, strict=True))], schema=SCHEMA)

        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows = batch.slice(k, 500)
                doc_ids += rows.column(0).to_pylist()
                for ids in coder.encode(rows.column(1).to_pylist()):
                    texts.append(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes() + end)
                    held += len(texts[-1]) // width
                if held >= BLOCK_TOKENS:
                    yield close()
                    written += held
                    doc_ids, texts, held, number = [], [], 0, number + 1
        coder.forget()
        if texts:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path)


SCHEMA = pa.schema(
    [
        *[(name, pa.int32()) for name in ("part", "block", "width")],
        *[(name, pa.int64()) for name in ("n_documents", "n_tokens", "first_token", "null_ids")],
        *[(name, pa.binary()) for name in ("ids", "ends", "documents")],
    ]
)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of a token file: ``doc_id, start, n_tokens, ids_crc32`` and, if asked, ``ids``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    CRC-32 of its ids as unsigned 32-bit integers.
    """
    stored = spark.read.schema(BLOCKS).parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, nulls = np.frombuffer(row["ids"], f"<u{row['width']}"), row["null_ids"]
                ends, known = EliasFano(row["ends"]), EliasFano(row["documents"])
                begin = 0
                for k in range(0, row["n_documents"], READ_DOCUMENTS):
                    stops = ends.select(k, READ_DOCUMENTS)
                    begins = np.concatenate([[begin], stops[:-1]])
                    own = ids[begin : stops[-1]].astype("<u4")
                    texts = [own[a:b] for a, b in zip(begins - begin, stops - begin, strict=True)]
                    unnamed = min(max(nulls - k, 0), len(stops))
                    named = known.select(k + unnamed - nulls, len(stops) - unnamed) if unnamed < len(stops) else []
                    columns = [
                        pa.array([None] * unnamed + list(named), pa.int64()),
                        pa.array(begins + row["part_start"] + row["first_token"]),
                        pa.array(stops - begins),
                        pa.array([zlib.crc32(text) for text in texts], pa.int64()),
                    ]
                    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                    if with_ids:
                        columns.append(pa.array([text.astype(np.int64) for text in texts], pa.list_(pa.int64())))
                        names.append("ids")
                    begin = int(stops[-1])
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return stored.join(F.broadcast(parts), "part").mapInArrow(documents, schema)
