"""The corpus pipeline on small tables with planted cases."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Invented documents: clean ones, near copies, a repeated passage, a benchmark leak and odd rows."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8)))
    prose = lambda n: " ".join(rng.choice(["the", "of", "and", word()]) for _ in range(n))
    clean = [(k, prose(150)) for k in range(30)]
    passage, item, question = prose(120), prose(25), " ".join(word() for _ in range(9))
    near = clean[0][1].split()
    near[75] = "changed"
    rows = [*clean, (40, " ".join(near)), (41, clean[1][1]), (50, f"{prose(60)} {passage} {prose(60)}"), (51, f"{prose(90)} {passage} {prose(50)}")]
    rows += [(60, f"{prose(50)} {item.upper()} {prose(50)}"), (61, f"{prose(50)} {question}? {prose(50)}"), (70, None), (71, ""), (72, "1234 !!"), (None, prose(80)), (29, clean[29][1])]
    short = " ".join(rng.choice("abcdefgh") + rng.choice(["", "an", "in"]) for _ in range(55))
    assert len(short) < 200
    rows += [(52, f"{prose(70)} one\n{short} two {prose(60)}"), (53, f"{prose(50)} three {short}\nfour {prose(90)}")]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "en", None, 1) for i, t in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "the"), (3, None), (4, question), (5, "of the and the")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_what_is_clean(spark, tables):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, corpus_pipeline.written(stage(spark, docs, tables))
        kept.append(sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in docs.collect()))
        assert docs.columns == columns or stage is corpus_pipeline.encode_tokens
    clean = [-1, *range(30)]
    assert kept[0] == sorted([*clean, 29, 40, 41, 50, 51, 52, 53, 60, 61])
    assert kept[1] == kept[2] == [*clean, 50, 51, 52, 53, 60, 61]
    assert kept[3] == kept[4] == [*clean, 50, 51, 52, 53]
    assert all(r["intact"] and r["n_tokens"] > 0 for r in docs.collect())


def test_repeated_passages_of_over_50_words_go(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").filter("doc_id IN (3, 52, 53)")
    left = {r["doc_id"]: len(r["text"].split()) for r in corpus_pipeline.remove_repeated_passages(spark, docs, tables).collect()}
    assert left == {3: 150, 52: 132, 53: 142}


def test_stages_take_empty_tables(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], COLUMNS), tables).count() == 0


def test_run_on_given_tables(spark, sf0001):
    assert 50 < corpus_pipeline.run(spark, sf0001).count() < 200
