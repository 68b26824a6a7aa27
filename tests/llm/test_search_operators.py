"""Ranked search, hard negatives and byte-level BPE against plain Python on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from airledger.llm import hard_negatives, lexical_search
from airledger.llm.byte_pairs import SPLIT, BytePairs, decode_documents, encode_documents, read_ranks
from airledger.llm.hard_negatives import mine_hard_negatives
from airledger.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def brute_search(docs, queries, k):
    """Every query against every document, one term at a time."""
    held = {doc: Counter(terms(text)) for doc, text in docs}
    held = {doc: c for doc, c in held.items() if c}
    n_docs, total = len(held), sum(sum(c.values()) for c in held.values())
    out = set()
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    for item, asked in wanted.items():
        scores = []
        for doc, c in held.items():
            m, score = 50 + 50 * sum(c.values()) * n_docs // total, 0
            for t in asked:
                if c[t]:
                    df = sum(t in other for other in held.values())
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcé漢", k=rng.randint(1, 4))) for _ in range(120)]
    texts = [rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(150)]
    texts += [texts[0], texts[0].upper(), None, "", " .,\n", "\x85b", " ".join(rng.choices(vocabulary, k=20_000)), "a" * 3000]
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [lexical_search.BLOCK_BYTES, 40])
def test_search_equals_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "BUFFER_ROWS", 50)
    queries = [(k, text) for k, (_, text) in enumerate(texts[:12])] + [(3, "abc É"), (100, None), (101, ""), (102, "nowhere"), (None, texts[20][1])]
    docs = spark.createDataFrame([(*row, 1, "x") for row in texts], "doc_id long, text string, item_id int, rank string").repartition(7)
    items = spark.createDataFrame([(*row, 1, "x") for row in queries], "item_id long, text string, doc_id int, score string")
    got = [tuple(r) for r in search_documents(docs, items, k=9).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_search(texts, queries, 9)


def test_search_of_empty_tables(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, doc_id long, text string")
    assert search_documents(docs, nothing).count() == 0
    assert search_documents(nothing, docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def brute_negatives(rows, is_anchor):
    """Every anchor against every row."""
    usable = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, label, v in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for i, label, v in filter(lambda r: is_anchor(r[0]), usable):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i)
        for ps, p, _ in [r for r in scored if r[2] == label][:5]:
            window = [(-s, j) for s, j, other in scored if other != label and 80 * -ps <= 100 * -s <= 100 * -ps]
            out |= {(i, p, rank, j, -ps, s) for rank, (s, j) in enumerate(window[:5], 1)}
    return out


@pytest.mark.parametrize("size", [1.0, 2e12])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "INDEX_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 9)) * (1.0 if size == 1 else 2e3)
    vectors = (centres[rng.integers(0, 12, 700)] + rng.normal(size=(700, 9)) * 0.3).tolist()
    rows = [(k, int(rng.integers(0, 4)), v) for k, v in enumerate(vectors)]
    rows += [(700 + k, k % 2, vectors[0]) for k in range(60)]  # equal vectors: ties everywhere
    rows += [(800, None, vectors[1]), (810, 1, None), (820, 1, [0.0] * 8 + [None]), (830, 1, [math.nan] * 9), (840, 1, [math.inf] * 9)]
    rows += [(850, 2, [0.0] * 9), (860, 1, []), (870, 1, vectors[2][:4])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, label int, embedding array<double>, score int, rank string").repartition(5)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == brute_negatives(rows, lambda i: i % 10 == 0)


def test_hard_negatives_of_few_rows(spark):
    schema = "vec_id long, label int, embedding array<double>"
    for rows in ([], [(0, 1, [1.0])], [(0, 1, [1.0]), (1, 2, [1.0])], [(0, None, None)]):
        assert mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") % 10 == 0).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def made_up_pieces(texts):
    rng = random.Random(4)
    odd = ["it's  two\n\n tabs\t\t", "x" * 5000, "ab" * 900, "".join(rng.choices("abcdé漢🙂", k=4000)), "<|endoftext|>", " ", "᠎ a b"]
    return [*texts, *((1000 + k, text) for k, text in enumerate(odd)), (None, "a"), (5, "again")]


def test_byte_pairs_equal_the_library(spark, texts, ranks):
    rows = made_up_pieces(texts)
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, ids string, decoded int").repartition(4)
    got = decode_documents(encode_documents(docs)).collect()
    expected = Counter((doc, np.array(own.encode_ordinary(text or ""), "<u4").tobytes(), (text or "").encode()) for doc, text in rows)
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got) == expected
    assert encode_documents(docs.where("false")).count() == 0


def test_byte_pairs_merge_the_leftmost_lowest_pair():
    letters = {bytes([b]): b for b in range(256)}
    coder = BytePairs({**letters, b"ab": 300, b"bc": 290, b"aa": 310, b"aba": 320, b"unreachable": 400})
    ids = [np.frombuffer(x, "<u4").tolist() for x in coder.encode_pieces([b"abc", b"aaa", b"ababa", b"unreachable", b"", b"z"])]
    assert ids == [[97, 290], [310, 97], [300, 320], [400], [], [122]]
