"""The corpus operators against plain Python on small made-up documents, odd rows included."""

import hashlib
import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.llm import cells, exact_dedup, language_model, near_dedup, packing, sharding
from airledger.llm.cells import Forest
from airledger.llm.common import connected_components
from airledger.llm.exact_dedup import exact_duplicates
from airledger.llm.language_model import score_documents
from airledger.llm.mixing import mix_documents, repeat_documents, route, source_targets
from airledger.llm.near_dedup import _as_links, near_duplicates
from airledger.llm.packing import balance, fill, pack_documents
from airledger.llm.quality import fit_quality, score_quality
from airledger.llm.sharding import shard_documents
from airledger.llm.token_files import EliasFano, read_token_files, write_token_files
from airledger.llm.tokens import encoder, tokenizer_definition
from airledger.llm.tool_calls import link_tool_calls
from airledger.llm.vector_dedup import near_duplicate_vectors
from airledger.session import staged_paths

SCHEMA = "doc_id long, text string, source string, _row int, id string, size string, key string"


def made_up_texts() -> list[tuple]:
    """Invented documents: copies, near copies, nulls, empty, blank and very long texts, a null id."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    for k in range(30):
        words = texts[k].split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0].upper(), texts[0], texts[1], None, "", " \n\t ", "one two", "ONE two", "a\x85b c", " ".join(rng.choices(vocabulary, k=30_000))]
    rows = [(k, text, f"s{k % 4}" if k % 7 else None) for k, text in enumerate(texts)] + [(None, texts[2], "s1"), (5, texts[5], "s1")]
    return [(*row, 1, "x", "y", "z") for row in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates(docs, rows, empty):
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(lower(text), []).append(doc_id)
    expected = [
        (i, best := max((j for j in ids if j is not None), default=None), len(ids), i == best, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    ]
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=str) == sorted(expected, key=str)
    assert exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("small_tasks", [0, 31])
def test_exact_duplicates_in_a_task_with_several_runs(spark, monkeypatch, small_tasks):
    monkeypatch.setattr(exact_dedup, "RUN_ROWS", 10_000)
    ids = spark.range(small_tasks, 25_000, 1, 1)
    if small_tasks:
        ids = spark.range(0, small_tasks, 1, small_tasks).union(ids)
    texts = ids.select(F.col("id").alias("doc_id"), (F.col("id") % 24_000).cast("string").alias("text"))
    groups = exact_dedup.duplicate_groups(exact_dedup.text_digests(texts)).collect()
    assert sorted((r.keep_id, r.group_size) for r in groups) == [(k, 1 if k < 24_000 else 2) for k in range(1000, 25_000)]


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        words = lower(text).encode().split()
        if doc_id is not None:
            sets[doc_id] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates(docs, shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }
    assert sum(1 for r in found if r.doc_id is None and r.kept) == 1
    assert len({g for g in group.values()}) < len(group) - 20  # the made-up near copies are found
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_send_each_document_of_a_large_group_once(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(near_dedup.F, "broadcast", lambda df: sent.append(df.count()) or df)
    common = " ".join(f"w{k}" for k in range(60))
    rows = cells.BLOCK_ROWS + 100
    copies = spark.range(rows).select(F.col("id").alias("doc_id"), F.concat(F.lit(f"{common} end"), "id").alias("text"))
    assert near_duplicates(copies).where("component_id = 0").count() == rows
    assert sent == [rows]


def test_large_buckets_are_compared_in_blocks(spark):
    rows = spark.range(70).select("id", F.when(F.col("id") < 50, 0).otherwise(F.col("id") % 7).alias("bucket"))
    dealt = cells.deal_cells(rows, "bucket", "id", block_rows=8)

    def compare(table, numbers):
        import pyarrow as pa

        ids = table["id"].to_numpy()
        met = [(ids[i], ids[j]) for a, b in cells.pairs(numbers, table["block"].to_numpy()) for i, j in zip(a, b, strict=True)]
        return pa.table({"a": pa.array([min(p) for p in met], pa.int64()), "b": pa.array([max(p) for p in met], pa.int64())})

    met = [tuple(r) for r in cells.map_cells(dealt, compare, "a long, b long").collect()]
    of = {r.id: r.bucket for r in rows.collect()}
    assert sorted(met) == [(a, b) for a, b in itertools.combinations(range(70), 2) if of[a] == of[b]]


def test_large_buckets_join_the_same_rows_as_all_pairs(spark, monkeypatch):
    """Rows on a line, linked to neighbours within a distance of 2; buckets hold one chain, several, or loose rows."""
    monkeypatch.setattr(cells, "BLOCK_ROWS", 8)
    monkeypatch.setattr(cells, "ANCHORS", 3)
    draw = random.Random(2)
    rows = [(k, bucket) for bucket, share in enumerate((1.0, 0.6, 0.3, 0.05)) for k in range(1000 * bucket, 1000 * bucket + 90) if draw.random() < share]

    def compare(table, numbers):
        import pyarrow as pa

        ids = table["id"].to_numpy()
        met = [(ids[i], ids[j]) for a, b in cells.pairs(numbers, table["block"].to_numpy()) for i, j in zip(a, b, strict=True)]
        near = [(a, b) for a, b in met if abs(a - b) <= 2]
        return pa.table({"a": pa.array([a for a, _ in near], pa.int64()), "b": pa.array([b for _, b in near], pa.int64())})

    table = spark.createDataFrame(rows, "id long, bucket long")
    links = cells.link_buckets(table, "bucket", "id", lambda listed: listed, compare)
    found = {r.id: r.component_id for r in connected_components(links, "a", "b").collect()}
    expected, last = {}, None
    for k, _ in rows:
        expected[k] = expected[last] if last is not None and k - last <= 2 else k
        last = k
    assert {k: found.get(k, k) for k, _ in rows} == expected


def test_many_near_copies_become_one_group(spark):
    common = " ".join(f"w{k}" for k in range(60))
    text = F.when(F.col("id") < 20_000, F.concat(F.lit(f"{common} end"), "id")).otherwise(F.concat_ws(" ", *[F.concat(F.lit(f"x{k}-"), "id") for k in range(9)]))
    docs = spark.range(20_010).select(F.col("id").alias("doc_id"), text.alias("text"))
    found = near_duplicates(docs).groupBy("component_id").count().collect()
    assert {r["count"] for r in found if r.component_id == 0} == {20_000}
    assert len(found) == 11


def test_finished_components_take_no_further_round(spark):
    links = spark.createDataFrame([(1, k) for k in range(2, 50)], "a long, b long")
    before = len(staged_paths())
    assert {r.component_id for r in connected_components(links, "a", "b").collect()} == {1}
    assert len(staged_paths()) == before + 1


def test_a_group_found_in_any_order_gives_the_same_links():
    found = []
    for ids in ([5, 3, 9, 7, 4], [9, 4, 7, 5, 3]):
        forest = Forest(5)
        forest.link(np.array([0, 1, 2]), np.array([1, 2, 3]))
        forest.link(np.array([3]), np.array([4]))
        found.append(sorted(zip(*_as_links(np.array(ids), forest).to_pydict().values(), strict=True)))
    assert found[0] == found[1] == [(3, 4), (3, 5), (3, 7), (3, 9)]


def test_connected_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.id: r.component_id for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}
    assert len(found) == 81


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base[:15] + 0.2 * rng.normal(size=(15, 16)), base[:3] * 1e30])
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(100, None), (101, []), (102, [0.0] * 16), (103, [math.nan] * 16), (104, [1.0, None]), (105, [1.0, 2.0]), (None, rows[0][1]), (3, rows[3][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert [found[k].n_links for k in range(len(unit))] == near.sum(axis=1).tolist()
    assert all(found[k].component_id == min([k, *np.flatnonzero(near[k])]) for k in range(30))
    assert all(found[k].n_links == 0 and found[k].kept for k in (100, 101, 102, 103, 104, 105, None))
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_many_equal_vectors_count_as_one_class(spark):
    rng = np.random.default_rng(1)
    first, other = rng.normal(size=16), rng.normal(size=16)
    near = first + 0.05 * rng.normal(size=16)
    rows = [(k, first.tolist()) for k in range(20_000)] + [(20_000 + k, near.tolist()) for k in range(3)] + [(30_000, other.tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(table).groupBy("component_id", "n_links").agg(F.count("*"), F.sum(F.col("kept").cast("int"))).collect()
    assert sorted(map(tuple, found)) == [(0, 20_002, 20_003, 1), (30_000, 0, 1, 1)]


def test_recall_of_vector_pairs_close_to_the_threshold(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(3000, 64))
    base /= np.linalg.norm(base, axis=1)[:, None]
    turn = rng.normal(size=base.shape)
    turn -= (turn * base).sum(axis=1)[:, None] * base
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    cosine = rng.uniform(0.9, 0.93, size=(3000, 1))
    vectors = np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * turn])
    expected = (vectors @ vectors.T >= 0.9).sum() - len(vectors)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(table).agg(F.sum("n_links")).first()[0]
    assert 0.99 * expected <= found <= expected


def test_token_ids_do_not_depend_on_remembered_words():
    code = encoder(tokenizer_definition())
    texts = ["a  b", " a b ", "a \n b", " ", "\n", "don't can 't  's", "1 2  3 ", "é　 z  k", "x᠎ ᠎y", "", None, *[r[1] for r in made_up_texts()]]
    plain = [code.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in code.encode(texts)] == plain


def test_token_files_round_trip(spark, docs, rows, empty, scratch_dir):
    write_token_files(docs, f"{scratch_dir}/tokens")
    code = encoder(tokenizer_definition())
    start = 0
    found = sorted(read_token_files(spark, f"{scratch_dir}/tokens", with_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    texts = {r[0]: r[1] for r in rows}
    for row in found:
        assert row.ids == [*np.frombuffer(code.encode([texts[row.doc_id]])[0], "<u4").tolist(), 2]
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        start += row.n_tokens
    write_token_files(empty, f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("values", [[5], [1, 1, 1, 900], [-(2**62), 0, 2**62], list(range(0, 9000, 7)), []])
def test_elias_fano(values):
    packed = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    assert packed.select(0, len(values)).tolist() == values
    assert [packed.select(k).item() for k in range(len(values))] == values
    assert packed.select(len(values)).size == 0 and packed.select(1, 2**40).tolist() == values[1:]


@pytest.mark.parametrize("partitions", [1, 40])
def test_packing_holds_every_id_once(docs, rows, empty, monkeypatch, partitions):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 6000)
    pieces = pack_documents(docs.repartition(partitions)).toPandas()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() == sequence.sequence_tokens.iloc[0] <= 2048
    assert pieces.length.sum() / (2048 * pieces.sequence_id.nunique()) > 0.96
    # Every document from its pieces; rows that share an id, or have none, together.
    code = encoder(tokenizer_definition())
    expected, got = Counter(), Counter()
    texts = {}
    for doc, text, *_ in rows:
        ids = code.encode([text])[0] + (1).to_bytes(4, "little")
        texts.setdefault(-1 if doc is None else doc, []).append(ids)
        expected[-1 if doc is None else doc] += len(ids) // 4
    for piece in pieces.fillna({"doc_id": -1}).itertuples():
        cuts = [ids[4 * piece.start : 4 * (piece.start + piece.length)] for ids in texts[int(piece.doc_id)] if len(ids) == 4 * piece.doc_tokens]
        assert piece.ids_crc32 in map(zlib.crc32, cuts)
        got[int(piece.doc_id)] += piece.length
    assert got == expected
    single = pieces[pieces.doc_id == 99].sort_values("start")  # the very long document
    assert (single.start == single.length.cumsum() - single.length).all()
    assert pack_documents(empty).count() == 0


def test_balanced_windows():
    sizes = [random.Random(k).randint(1, 500) for k in range(900)]
    windows, left = fill(sizes, 2048, close=False)
    assert sorted([k for w in windows for k in w] + left) == list(range(900)) and sum(sizes[k] for k in left) < 3 * 2048
    assert all(sum(sizes[k] for k in w) <= 2048 for w in windows) and sum(map(sum, [[sizes[k] for k in w] for w in windows])) / len(windows) / 2048 > 0.98
    sums = sorted(sum([8, 7, 6, 5, 4][k] for k in w) for w in balance([8, 7, 6, 5, 4], 2))
    assert sums == [14, 16]  # what differencing gives; the best split is 15 and 15


def test_mixing(docs, rows, empty):
    mixed = mix_documents(docs, F.array("source")).toPandas()
    mixed["source_size"], mixed["target"] = mixed.source_sizes.str[0], mixed.targets.str[0]
    assert (mixed.taken <= 3 * mixed["size"]).all()
    by_source = mixed.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source.taken - by_source.target) <= 2).all()
    assert source_targets({"a": 10, "b": 100, None: 0}, 110) == {"a": 30.0, "b": 80.0, None: 0.0}
    # The shared pattern serves the source that has nothing else.
    assert route([10, 10], [["a"], ["a", "b"]], {"a": 10, "b": 10}) == [10, 10]
    assert repeat_documents(docs, F.array("source")).columns == docs.columns
    assert mix_documents(empty, F.array("source")).count() == 0


def test_shards(spark, docs, rows, empty):
    placed = shard_documents(docs, shards=4).toPandas()
    assert len(placed) == len(rows)
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert placed.groupby("text_crc32").shard.nunique().max() == 1
    assert shard_documents(empty).count() == 0
    sizes = [random.Random(k).randint(1, 50) for k in range(40)]
    groups = spark.createDataFrame([(k * 2**56, s) for k, s in enumerate(sizes)], "key long, size long")
    cuts = [0, *[c // 2**56 for c in sharding.shard_cuts(groups, 4)], 40]
    largest = max(sum(sizes[a:b]) for a, b in itertools.pairwise(cuts))
    assert largest == min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:c]), sum(sizes[c:])) for a in range(41) for b in range(a, 41) for c in range(b, 41))


def test_quality(spark, docs, empty):
    rng = random.Random(1)

    def text(good):
        return " ".join(rng.choice("abcdefgh") * 3 + ("" if good else "!!") for _ in range(20))

    made_up = spark.createDataFrame([(k, text(k % 3 > 0)) for k in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(150)] + [(200, None), (None, 1)], "doc_id long, quality int")
    weights = fit_quality(made_up, labels)
    scores = {r.doc_id: r.quality_score for r in score_quality(made_up, weights).collect()}
    assert all((scores[k] >= 0.5) == (k % 3 > 0) for k in range(150, 300))
    assert score_quality(docs, weights).where("quality_score between 0 and 1").count() == docs.count()
    assert {r.quality_score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(empty, weights).count() == 0


def test_language_model(docs, rows, empty):
    held_out = F.col("doc_id") % 5 == 2
    found = score_documents(docs, held_out).toPandas()
    learnt = Counter(w for i, t, *_ in rows if i is None or i % 5 != 2 for w in [*lower(t).encode().split(), b"\n"])
    total, distinct = sum(learnt.values()), len(learnt)
    row = found[found.doc_id == 62].iloc[0]
    words = [*lower(rows[62][1]).encode().split(), b"\n"]
    assert row.base_score == pytest.approx(sum(math.log10((learnt[w] + 1) / (total + distinct + 1)) for w in words))
    assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in learnt for w in words), total)
    unseen = found[found.held_out & (found.n_tokens > 1)]
    assert unseen.score.sum() > unseen.base_score.sum() and (found.score < 0).all() and len(found) == len(rows)
    assert score_documents(empty, held_out).count() == 0


class Restaurant:
    """A plain Pitman-Yor restaurant whose customers sit down and leave one by one."""

    def __init__(self, discount, strength, parent, rng):
        self.discount, self.strength, self.parent, self.rng = discount, strength, parent, rng
        self.tables: dict[bytes, list[int]] = {}
        self.customers = self.n_tables = 0

    def chance(self, word):
        above = self.parent.chance(word) if isinstance(self.parent, Restaurant) else self.parent
        own = self.tables.get(word, [])
        return (sum(own) - self.discount * len(own) + (self.strength + self.discount * self.n_tables) * above) / (self.strength + self.customers)

    def enter(self, word):
        above = self.parent.chance(word) if isinstance(self.parent, Restaurant) else self.parent
        own = self.tables.setdefault(word, [])
        weights = [n - self.discount for n in own] + [(self.strength + self.discount * self.n_tables) * above]
        at = self.rng.choices(range(len(weights)), weights)[0]
        self.customers += 1
        if at < len(own):
            own[at] += 1
            return
        own.append(1)
        self.n_tables += 1
        if isinstance(self.parent, Restaurant):
            self.parent.enter(word)

    def leave(self, word):
        own = self.tables[word]
        at = self.rng.choices(range(len(own)), own)[0]
        self.customers -= 1
        own[at] -= 1
        if not own[at]:
            del own[at]
            self.n_tables -= 1
            if isinstance(self.parent, Restaurant):
                self.parent.leave(word)


def test_language_model_against_a_plain_sampler(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(60)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(60)], k=40)) for _ in range(60)]
    texts += [texts[0], "w1 unseen w2", ""]
    held_out = [k % 4 == 1 for k in range(len(texts))]
    sentences = [[*text.encode().split(), b"\n"] for text in texts]
    pairs = [list(zip([b"\n", *s], s, strict=False)) for s in sentences]
    learnt = [pair for k, own in enumerate(pairs) if not held_out[k] for pair in own]
    top = Restaurant(language_model.PARENT_DISCOUNT, language_model.PARENT_STRENGTH, 1 / (len({w for _, w in learnt}) + 1), rng)
    contexts = {u: Restaurant(language_model.DISCOUNT, language_model.STRENGTH, top, rng) for own in pairs for u, _ in own}
    for u, w in learnt:
        contexts[u].enter(w)
    sums, sweeps = Counter(), 30
    for sweep in range(sweeps + 10):
        for u, w in learnt:
            contexts[u].leave(w)
            contexts[u].enter(w)
        if sweep >= 10:
            for pair in {pair for own in pairs for pair in own}:
                sums[pair] += contexts[pair[0]].chance(pair[1]) / sweeps
    expected = [sum(math.log10(sums[pair]) for pair in own) for own in pairs]

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_documents(table, F.col("doc_id") % 4 == 1).collect()}
    assert [found[k] for k in range(len(texts))] == pytest.approx(expected, rel=0.03, abs=0.1)


def test_language_model_does_not_depend_on_shuffle_partitions(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "TASK_PAIRS", 3000)  # several tasks share the work
    before, scores = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("4", "64"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            scores.append(sorted((r.doc_id or -1, r.score) for r in score_documents(docs, F.col("doc_id") % 5 == 2).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scores[0] == scores[1]


def test_tool_calls(spark):
    # Made-up calls of an invented tool.
    call = '{{"name": "add", "id": "{}", "arguments": {{"b": {}, "a": 1}}}}'
    messages = [
        (1, 1, "tool_call", call.format("x", 2)), (1, 2, "tool", '{"id": "x", "content": {"z": 1, "y": [2]}}'),
        (1, 3, "tool_call", call.format("z", '"$y"')), (1, 4, "tool_call", call.format("y", '"$x"')), (1, 5, "tool", '{"id": "y", "content": 4}'),
        (1, 6, "tool_call", call.format("p", '"$q"')), (1, 7, "tool_call", call.format("q", '"$p"')),
        (2, 1, "tool_call", '{"id": "x", "name": "add", "arguments": {"a": "one", "c": 1}}'), (2, 2, "tool_call", "{broken"), (2, 3, "tool_call", None),
        (None, 1, "user", "hello"),
    ]
    table = spark.createDataFrame([(*m, 0) for m in messages], "conv_id long, turn long, role string, text string, depth int")
    tools = {"add": {"properties": {"a": {"type": "integer"}, "b": {"type": "integer"}}, "required": ["a", "b"]}}
    found = {(r.conv_id, r.position): r for r in link_tool_calls(table, tools).collect()}
    assert [found[1, k].call_id for k in range(3)] == ["x", "y", "z"]
    assert found[1, 0].record == '{"arguments":{"a":1,"b":2},"id":"x","name":"add","result":{"y":[2],"z":1}}'
    assert found[1, 0].errors == [] and found[1, 2].errors == ["no result"]
    assert found[1, 3].errors == ["no result", "waits for itself"]
    assert found[2, 0].errors == ["missing argument b", "no result", "unknown argument c", "wrong type a"]
    assert [found[2, k].errors for k in (1, 2)] == [["malformed"]] * 2 and len(found) == 8
    assert link_tool_calls(table.limit(0), tools).count() == 0


def test_tool_calls_without_a_conversation_id(spark):
    # Made-up calls of an invented tool.
    messages = [
        (None, 1, "tool_call", '{"id": "x", "name": "add", "arguments": {"a": 1}}'), (None, 2, "tool", '{"id": "x", "content": 3}'),
        (None, 3, "tool_call", '{"id": "y", "name": "add", "arguments": {"a": "$x"}}'), (None, 4, "tool", '{"id": "y", "content": 4}'),
        (None, 5, "tool_call", '{"id": "z", "name": "add", "arguments": {"b": 1}}'), (1, 1, "tool", '{"id": "z", "content": 5}'),
    ]
    table = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")
    tools = {"add": {"properties": {"a": {"type": "integer"}}, "required": ["a"]}}
    found = {r.call_id: (r.conv_id, r.depth, r.position, r.errors) for r in link_tool_calls(table, tools).collect()}
    assert found == {
        "x": (None, 0, 0, []),
        "y": (None, 1, 2, []),
        "z": (None, 0, 1, ["missing argument a", "no result", "unknown argument b"]),
    }


@pytest.mark.parametrize("partitions", ["2", "30"])
def test_tool_calls_that_use_an_id_again(spark, monkeypatch, partitions):
    # Made-up calls of an invented tool; every turn numbers its calls anew.
    def call(text):
        return f'{{"id": "call_0", "name": "say", "arguments": {{"text": "{text}"}}}}'

    messages = [(c, 3 * k, "tool_call", call(f"{c} {k}")) for c in (1, None) for k in range(40)]
    messages += [(c, 3 * k + 1, "tool", f'{{"id": "call_0", "content": {k}}}') for c in (1, None) for k in range(40) if k != 7]
    messages += [(1, 5, "tool_call", call("1 0")), (1, 100, "tool_call", '{"id": "r", "name": "say", "arguments": {"text": "$call_0"}}')]
    messages += [(1, 101, "tool_call", '{"id": "s", "name": "say", "arguments": {"text": "$5 lunch"}}')]
    table = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string").repartition(9)
    tools = {"say": {"properties": {"text": {"type": "string"}}, "required": ["text"]}}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = link_tool_calls(table, tools).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == 82
    for row in found:
        if row.call_id == "call_0":
            k = row.turn // 3
            assert row.record == f'{{"arguments":{{"text":"{row.conv_id} {k}"}},"id":"call_0","name":"say","result":{"null" if k == 7 else k}}}'
            assert (row.depth, row.errors) == (0, ["no result"] if k == 7 else [])
    assert {r.call_id: (r.depth, r.errors) for r in found if r.call_id != "call_0"} == {"r": (1, ["no result"]), "s": (0, ["no result"])}
