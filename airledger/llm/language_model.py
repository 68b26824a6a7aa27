"""Language-model scores from a hierarchical Pitman-Yor model of the corpus.

Every preceding word has a restaurant of its own, and all of them share one
parent. A word's occurrences after a context are customers who sit down at tables
that serve it; each table is one customer of the parent, where customers sit down in
the same way. Seating is sampled by Gibbs sweeps. The predictive probability

    P(w | u) = (c_uw - d t_uw + (strength + d t_u) P(w)) / (strength + c_u)

is linear in the numbers of tables, so their averages over the sweeps give its
average. The parent's P(w) has the same form over equal shares of all words, of which
the words never seen in training have one together.

The work moves in blocks of arrays. A task turns its documents into a *chunk* of
word numbers. Chunks ask for their distinct word pairs; the tasks that hold the
contexts add up the counts, seat the customers against the parent as their own
contexts show it, and answer. The tables are then summed by word into the one
parent, whose customers are seated too, and each chunk scores its documents with the
answers it got. Contexts that hold a large share of all words are split by the
following word. How many tasks share the work, and so every draw, follows from the
number of tokens, not from Spark's settings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import SPREAD, mix, text_bytes, word_hashes, words
from airledger.session import stage

DISCOUNT, STRENGTH = 0.8, 1.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.6, 1.0
#: Gibbs sweeps, and the first of them that count towards the averages.
SWEEPS, BURN_IN = 5, 2
#: Tokens of a chunk and word pairs of a context task; both bound a task's memory.
CHUNK_TOKENS = 1_500_000
TASK_PAIRS = 2_000_000
#: Contexts with at least this share of all tokens are split over tasks.
HOT_SHARE = 0.001

END = np.uint64(0x2545F4914F6CDD1D)  # the word hash of the end of a text
MESSAGE = "dest long, sender long, kind int, a binary, b binary, c binary, d binary"
CHUNK, PAIRS, WORDS, TABLES = range(4)


def _message(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 4
    padded = [(*row, *[None] * (7 - len(row))) for row in rows]
    columns = [pa.array([zstandard.compress(x.tobytes(), 1) if isinstance(x, np.ndarray) else x for x in (r[k] for r in padded)], kind) for k, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays(columns, names=["dest", "sender", "kind", "a", "b", "c", "d"])


def _unpacked(row: dict) -> dict:
    """A message with its arrays as bytes again; they travel compressed."""
    return {name: zstandard.decompress(x) if isinstance(x, bytes) else x for name, x in row.items()}


def _one_by_one(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch; a task holds the arrays of one chunk at a time."""
    for k in range(batch.num_rows):
        yield _unpacked(batch.slice(k, 1).to_pylist()[0])


def _make_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number, docs, held = TaskContext.get().partitionId() << 24, [], 0

    def close() -> pa.RecordBatch:
        hashes, tokens, counts = np.unique(np.concatenate([d[2] for d in docs]), return_inverse=True, return_counts=True)
        rank = np.argsort(-counts, kind="stable")  # frequent words get small numbers, which compress well
        place = np.empty(len(rank), np.uint32)
        place[rank] = np.arange(len(rank), dtype=np.uint32)
        planes = np.ascontiguousarray(place[tokens].astype("<u4").view(np.uint8).reshape(-1, 4).T)
        about = np.array([(d[0] or 0, d[0] is None, d[1], len(d[2])) for d in docs], np.int64)
        return _message([(number, len(tokens), CHUNK, planes, hashes[rank], about)])

    for batch in batches:
        for doc_id, held_out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), text_bytes(batch.column(2)), strict=True):
            docs.append((doc_id, bool(held_out), np.append(word_hashes(words(text)), END)))
            held += len(docs[-1][2])
            if held >= CHUNK_TOKENS:
                yield close()
                number, docs, held = number + 1, [], 0
    if docs:
        yield close()


class Chunk:
    """The documents of one chunk and the distinct word pairs it asks about."""

    def __init__(self, planes: bytes, hashes: bytes, about: bytes):
        self.tokens = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)
        self.hashes = np.frombuffer(hashes, np.uint64)
        self.about = np.frombuffer(about, np.int64).reshape(-1, 4)
        self.starts = np.cumsum(self.about[:, 3]) - self.about[:, 3]
        self.learnt = np.repeat(self.about[:, 2] == 0, self.about[:, 3])
        self.counts = np.bincount(self.tokens[self.learnt], minlength=len(self.hashes)).astype(np.uint32)

    def ask(self, hot: dict[int, int]) -> None:
        """Find the distinct pairs, sorted by the hash of the context part that holds them."""
        before = np.empty_like(self.tokens)
        before[1:] = self.tokens[:-1]
        before[self.starts] = np.flatnonzero(self.hashes == END)[0]
        size = len(self.hashes)
        before *= size
        before += self.tokens
        pair, self.pair_of = np.unique(before, return_inverse=True)
        del before
        count = np.bincount(self.pair_of[self.learnt], minlength=len(pair)).astype(np.uint32)
        context, word = pair // size, pair % size
        parts = np.ones(size, np.uint64)
        for at in np.flatnonzero(np.isin(self.hashes, np.array(list(hot), np.uint64))):
            parts[at] = hot[int(self.hashes[at])]
        key = self.part_key(context, self.hashes[word] % parts[context])
        split = np.flatnonzero(parts > 1)  # all parts of a split context answer, also those without a pair here
        more = np.repeat(split, parts[split].astype(np.int64))
        salts = np.concatenate([np.arange(parts[at], dtype=np.uint64) for at in split] or [np.zeros(0, np.uint64)])
        self.keys, first = np.unique(np.concatenate([key, self.part_key(more, salts)]), return_index=True)
        self.context_of_key = np.concatenate([context, more])[first]
        order = np.argsort(key, kind="stable")
        self.pair_at = np.empty_like(order)
        self.pair_at[order] = np.arange(len(order))
        self.runs = np.bincount(np.searchsorted(self.keys, key), minlength=len(self.keys)).astype(np.uint32)
        self.words, self.pair_counts = self.hashes[word[order]] >> np.uint64(16), count[order]

    def part_key(self, context: np.ndarray, salt: np.ndarray) -> np.ndarray:
        return mix(self.hashes[context] + salt * SPREAD)


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Which of ``ranges`` equal stretches of the 64-bit space each hash lies in; ascends with it."""
    return (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)


def _six_bytes(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])


def _from_six_bytes(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel().astype(np.uint64)


def _ask_pairs(hot: dict[int, int], ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _one_by_one(batch):
                chunk = Chunk(row["a"], row["b"], row["c"])
                chunk.ask(hot)
                del chunk.pair_of, chunk.pair_at, chunk.tokens  # only scoring needs them
                cuts = np.searchsorted(_range_of(chunk.keys, ranges), np.arange(ranges + 1))
                pair_cuts = np.concatenate([[0], np.cumsum(chunk.runs, dtype=np.int64)])[cuts]
                for k in range(ranges):
                    mine, pairs = slice(cuts[k], cuts[k + 1]), slice(pair_cuts[k], pair_cuts[k + 1])
                    if cuts[k] < cuts[k + 1]:
                        yield _message([(k, row["dest"], PAIRS, chunk.keys[mine], chunk.runs[mine], _six_bytes(chunk.words[pairs]), chunk.pair_counts[pairs])])

    return run


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers open, when ``pull`` is the weight of a new table.

    The first customer opens a table. The rest sit down one by one at first and
    then in batches of a sixteenth of those already seated, within which the
    chance of a new table hardly changes.
    """
    tables, seated = np.ones(len(customers)), np.ones(len(customers), np.int64)
    active = np.flatnonzero(customers > 1)
    while len(active):
        batch = np.minimum(np.maximum(seated[active] // 16, 1), customers[active] - seated[active])
        chance = pull[active] / (pull[active] + seated[active] - discount * tables[active])
        tables[active] += random.binomial(batch, np.clip(chance, 0, 1))
        seated[active] += batch
        active = active[seated[active] < customers[active]]
    return tables


def parent_tables(customers: np.ndarray, tables: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Seat the parent's customers anew, whose words all have one customer at least."""
    pull = (PARENT_STRENGTH + PARENT_DISCOUNT * tables.sum()) / (len(tables) + 1)
    return seat(customers, np.full(len(tables), pull), PARENT_DISCOUNT, random)


def _hold_contexts(word_ranges: int, hot: dict[int, int]):
    """Count, seat and answer for all pairs of a range of contexts."""

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(map(_unpacked, table.to_pylist()), key=lambda row: row["sender"])
        keys = [np.frombuffer(r["a"], np.uint64) for r in rows]
        runs = [np.frombuffer(r["b"], np.uint32) for r in rows]
        asked = np.concatenate([np.repeat(k, n) for k, n in zip(keys, runs, strict=True)])
        word = np.concatenate([_from_six_bytes(r["c"]) for r in rows])
        _, first, pair_of = np.unique(mix(asked * SPREAD + word), return_index=True, return_inverse=True)
        count = np.bincount(pair_of, np.concatenate([np.frombuffer(r["d"], np.uint32) for r in rows]), len(first)).astype(np.int64)
        contexts = np.unique(np.concatenate(keys))
        context = np.searchsorted(contexts, asked[first])
        names, dish = np.unique(word[first], return_inverse=True)

        # A split context has about as many tables in each of its parts.
        split = _parts(hot)
        parts = np.ones(len(contexts))
        own_splits = np.flatnonzero(np.isin(contexts, np.array(list(split), np.uint64)))
        parts[own_splits] = [split[key] for key in contexts[own_splits].tolist()]

        seen = count > 0
        random = np.random.default_rng(int(rows[0]["dest"]))
        tables = seen.astype(float)
        mean = np.zeros(len(first))
        many = np.flatnonzero(count > 1)
        served = np.bincount(dish, seen, len(names)) > 0
        above = np.ones(served.sum())
        for sweep in range(SWEEPS if len(many) else 0):
            at_context, at_dish = np.bincount(context, tables, len(contexts)) * parts, np.bincount(dish, tables, len(names))
            above = parent_tables(at_dish[served].astype(np.int64), above, random)
            even = (PARENT_STRENGTH + PARENT_DISCOUNT * above.sum()) / (len(above) + 1)
            share = np.zeros(len(names))
            share[served] = (at_dish[served] - PARENT_DISCOUNT * above + even) / (PARENT_STRENGTH + at_dish.sum())
            pull = (STRENGTH + DISCOUNT * at_context[context[many]]) * share[dish[many]]
            tables[many] = seat(count[many], pull, DISCOUNT, random)
            if sweep >= BURN_IN:
                mean += tables / (SWEEPS - BURN_IN)
        if not len(many):
            mean = tables
        at_context = np.bincount(context, mean, len(contexts)).astype(np.float32)
        out, at = [], 0
        for row, own, run_lengths in zip(rows, keys, runs, strict=True):
            mine = pair_of[at : at + int(run_lengths.sum())]
            at += len(mine)
            out.append((row["sender"], row["dest"], PAIRS, at_context[np.searchsorted(contexts, own)], count[mine].astype(np.uint32), mean[mine].astype(np.float32)))
        customers = np.bincount(dish, mean, len(names))
        cuts = np.searchsorted(_range_of(names << np.uint64(16), word_ranges), np.arange(word_ranges + 1))
        for k in range(word_ranges):
            some = slice(cuts[k], cuts[k + 1])
            if cuts[k] < cuts[k + 1]:
                out.append((k, row["dest"], TABLES, _six_bytes(names[some]), customers[some].astype(np.float32)))
        return pa.Table.from_batches([_message(out)])

    return run


def _ask_words(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _one_by_one(batch):
                chunk = Chunk(row["a"], row["b"], row["c"])
                order = np.argsort(chunk.hashes)
                hashes, counts = chunk.hashes[order], chunk.counts[order]
                cuts = np.searchsorted(_range_of(hashes, ranges), np.arange(ranges + 1))
                for k in range(ranges):
                    some = slice(cuts[k], cuts[k + 1])
                    if cuts[k] < cuts[k + 1]:
                        yield _message([(k, row["dest"], WORDS, hashes[some], counts[some])])

    return run


def _hold_words(table: pa.Table) -> pa.Table:
    """Total counts and discounted parent customers of a range of words, for every chunk that asked.

    The row sent to -1 holds the range's training tokens, distinct training words,
    parent customers and parent tables.
    """
    rows = [_unpacked(row) for row in table.to_pylist()]
    asking = [r for r in rows if r["kind"] == WORDS]
    names, word_of = np.unique(np.concatenate([np.frombuffer(r["a"], np.uint64) for r in asking]), return_inverse=True)
    counts = np.bincount(word_of, np.concatenate([np.frombuffer(r["b"], np.uint32) for r in asking]), len(names)).astype(np.int64)
    customers = np.zeros(len(names))
    short = names >> np.uint64(16)
    for row in rows:
        if row["kind"] == TABLES:
            np.add.at(customers, np.searchsorted(short, _from_six_bytes(row["a"])), np.frombuffer(row["b"], np.float32))
    seated = np.flatnonzero(customers > 0)
    random = np.random.default_rng(int(rows[0]["dest"]))
    tables, mean = np.ones(len(seated)), np.zeros(len(names))
    for sweep in range(SWEEPS):
        tables = parent_tables(np.rint(customers[seated]).astype(np.int64), tables, random)
        if sweep >= BURN_IN:
            mean[seated] += tables / (SWEEPS - BURN_IN)
    discounted = (customers - PARENT_DISCOUNT * mean).astype(np.float32)
    out, at = [], 0
    for row in asking:
        mine = word_of[at : at + len(row["a"]) // 8]
        at += len(mine)
        out.append((row["sender"], row["dest"], WORDS, counts[mine], discounted[mine]))
    totals = np.array([counts.sum(), (counts > 0).sum(), customers.sum(), mean.sum()], np.float64)
    out.append((-1, rows[0]["dest"], WORDS, totals))
    return pa.Table.from_batches([_message(out)])


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _score_chunk(hot: dict[int, int], tokens: float, distinct: float, customers: float, tables: float):
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(map(_unpacked, table.to_pylist()), key=lambda row: (row["kind"], row["sender"]))
        chunk = Chunk(*(rows[0][k] for k in "abc"))
        chunk.ask(hot)
        column = lambda kind, name, type_: np.concatenate([np.frombuffer(r[name], type_) for r in rows if r["kind"] == kind])
        tables_of_context = np.bincount(chunk.context_of_key, column(PAIRS, "a", np.float32), len(chunk.hashes))
        pair_count, pair_tables = column(PAIRS, "b", np.uint32)[chunk.pair_at], column(PAIRS, "c", np.float32)[chunk.pair_at]
        order = np.argsort(chunk.hashes)
        count, parent = np.empty(len(order), np.int64), np.empty(len(order))
        count[order], parent[order] = column(WORDS, "a", np.int64), column(WORDS, "b", np.float32)

        even = (PARENT_STRENGTH + PARENT_DISCOUNT * tables) / (distinct + 1)
        shared = (parent + even) / (PARENT_STRENGTH + customers)
        word = chunk.tokens
        before = np.empty_like(word)
        before[1:] = word[:-1]
        before[chunk.starts] = np.flatnonzero(chunk.hashes == END)[0]
        own = pair_count[chunk.pair_of] - DISCOUNT * pair_tables[chunk.pair_of].astype(float)
        backed = (STRENGTH + DISCOUNT * tables_of_context[before]) * shared[word]
        score = np.log10((own + backed) / (STRENGTH + count[before]))
        base = np.log10((count[word] + 1) / (tokens + distinct + 1))
        about, starts = chunk.about, chunk.starts
        return pa.table(
            {
                "doc_id": pa.array(about[:, 0], mask=about[:, 1] == 1),
                "held_out": about[:, 2] == 1,
                "n_tokens": about[:, 3],
                "n_known": np.add.reduceat((count[word] > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(about), int(tokens)),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(score, starts),
            }
        )

    return run


def _parts(hot: dict[int, int]) -> dict[int, int]:
    """The keys of all parts of the split contexts, and how many parts their context has."""
    keys = {}
    for word, parts in hot.items():
        salts = np.arange(parts, dtype=np.uint64)
        keys |= dict.fromkeys(mix(np.uint64(word) + salts * SPREAD).tolist(), parts)
    return keys


def _hot_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with at least half the hot share of a chunk: a hot word has that in some chunks."""
    for batch in batches:
        for row in _one_by_one(batch):
            chunk = Chunk(row["a"], row["b"], row["c"])
            counts = np.bincount(chunk.tokens, minlength=len(chunk.hashes))
            some = counts >= HOT_SHARE / 2 * len(chunk.tokens)
            yield pa.RecordBatch.from_arrays([pa.array(chunk.hashes[some].view(np.int64)), pa.array(counts[some])], names=["word", "n"])


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document; the model learns from those that are not ``held_out``.

    Returns the columns of ``SCORES``. Tokens are the words, A-Z in lower case, and
    one end per text. ``base_score`` is the add-one unigram score, ``score`` the
    model's log10 probability. Null and empty texts consist of their end; a null
    ``held_out`` counts as false. Null and repeated ids stay as they are, one row
    each; other columns are ignored; an empty table gives an empty result. If
    nothing is left to learn from, every word is unseen.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out.alias("held_out"), F.col(text_col).cast("string").alias("text"))
    chunks = stage(rows.mapInArrow(_make_chunks, MESSAGE), "chunks")
    total = chunks.agg(F.sum("sender")).first()[0] or 0
    ranges = max(1, -(-total // TASK_PAIRS))
    frequent = chunks.mapInArrow(_hot_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= HOT_SHARE * total)
    hot = {r.word % (1 << 64): 1 + int(2 * ranges * r.n / total) for r in frequent.collect()}  # at most 1 / HOT_SHARE words

    asked = chunks.mapInArrow(_ask_pairs(hot, ranges), MESSAGE)
    answers = stage(asked.groupBy("dest").applyInArrow(_hold_contexts(ranges, hot), MESSAGE), "contexts")
    asked = chunks.mapInArrow(_ask_words(ranges), MESSAGE).union(answers.where(F.col("kind") == TABLES))
    known = stage(asked.groupBy("dest").applyInArrow(_hold_words, MESSAGE), "words")
    totals = sum((np.frombuffer(zstandard.decompress(bytes(r.a)), np.float64) for r in known.where("dest = -1").select("a").collect()), np.zeros(4))

    of_chunk = chunks.union(answers.where(F.col("kind") == PAIRS)).union(known.where("dest >= 0"))
    return of_chunk.groupBy("dest").applyInArrow(_score_chunk(hot, *totals.tolist()), SCORES)
