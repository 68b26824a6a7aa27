"""The steps from raw documents to packed sequences, each on made-up rows with odd columns."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, _id int, `a.b` string, quality_score double, _row int, _whole int, _copy int, pattern string, kept boolean"
EXTRA = (1, "x", 0.25, 2, 3, 4, "p", False)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(8)
    good, poor = [f"fine{k}" for k in range(300)], [f"junk{k}" for k in range(300)]
    texts = [" ".join(rng.choices(good if k % 3 else poor, k=60)) for k in range(300)]
    rows = [(k, text, f"s{k % 3}") for k, text in enumerate(texts)]
    changed = texts[1].split()
    changed[30] = "changed"
    rows += [(300, texts[1].upper(), "s1"), (301, " ".join(changed * 9), None), (302, " ".join([*changed * 9, "more"]), None), (303, None, "s1"), (304, "", "s1")]
    rows += [(None, texts[2], "s1"), (5, texts[5], "s1"), (305, " ".join(rng.choices(good, k=40_000)), "s2")]
    spark.createDataFrame([(*row, *EXTRA) for row in rows], SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, 300, 2)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def kept(spark, docs, folder, step):
    got = step(spark, docs, folder)
    assert got.schema == docs.schema
    rows = got.collect()
    assert all(tuple(r)[3:] == EXTRA for r in rows)
    return Counter((r.doc_id, r.text) for r in rows)


def test_poor_documents_go(spark, docs, folder):
    ids = {i for i, text in kept(spark, docs, folder, corpus_pipeline.keep_good) if text}
    assert {k for k in range(300) if k % 3} | {300, 301, 302, None, 305} == ids


def test_one_row_of_each_text_stays(spark, docs, folder):
    got = kept(spark, docs, folder, corpus_pipeline.drop_exact_duplicates)
    lowered = Counter((text or "").lower() for (_, text), n in got.items() for _ in range(n))
    assert set(lowered.values()) == {1} and set(lowered) == {(r.text or "").lower() for r in docs.collect()}


def test_one_document_of_each_near_group_stays(spark, docs, folder):
    got = kept(spark, docs, folder, corpus_pipeline.drop_near_duplicates)
    assert len({301, 302} & {i for i, _ in got}) == 1
    assert sum(got.values()) == docs.count() - 4  # 1 and 300, 2 and null, 5 twice, 301 and 302


def test_sources_are_mixed(spark, docs, folder):
    got = kept(spark, docs, folder, corpus_pipeline.mix_sources)
    assert got[303, None] == got[304, ""] == 1 and max(got.values()) <= 6


def test_the_whole_chain(spark, docs, folder):
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
    assert not {k for k in range(0, 300, 3)} & set(pieces.doc_id.dropna())
    assert 305 in set(pieces.doc_id)


def test_empty_tables(spark, docs, folder):
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, docs.limit(0), folder).count() == 0
