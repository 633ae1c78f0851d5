"""The suffix sort against a brute-force search for repeated strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roastline.llm.suffix_dedup import remove_repeats, repeated_text_report


def brute_force(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(d, gone) if not g)).hexdigest()))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Invented texts that share passages, with edits, copies, runs of one letter and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioußétn") for _ in range(rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(rng.randint(10, 60)) for _ in range(4)]
    texts: list[str | None] = [None, "", "short", "x" * 300, "x" * 170]
    for _ in range(40):
        parts = [prose(rng.randint(0, 25))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(passages), prose(rng.randint(0, 25))]
        texts.append("".join(parts))
    for _ in range(10):
        copy = list(rng.choice(texts[5:]))
        if copy:
            copy[rng.randrange(len(copy))] = "#"
        texts.append("".join(copy))
    return [*texts, texts[7], texts[7]]


@pytest.mark.parametrize(("seed", "window", "spacing"), [(1, 40, 16), (2, 61, 30), (3, 33, 25)])
def test_matches_brute_force(spark, seed, window, spacing):
    texts = made_up_texts(seed)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kept", F.lit(1))
    rows = {r["row"]["doc_id"]: (r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in remove_repeats(df, window=window, spacing=spacing).collect()}
    assert [rows[i] for i in range(len(texts))] == brute_force(texts, window)


def test_passages_in_words(spark):
    """Invented texts: a passage goes if it has 12 words or 90 bytes, whichever it reaches."""
    rng = random.Random(4)
    prose = lambda n, size: " ".join("".join(rng.choice("abcdefghijk") for _ in range(size)) for _ in range(n))
    many, few, long_words, one_word = prose(12, 2), prose(11, 3), prose(6, 17), prose(1, 100)
    shared = [many, few, long_words, one_word]
    rows = [(2 * k + j, f"{prose(5, 6)} {j} {x}\n{j} {prose(4, 7)}") for k, x in enumerate(shared) for j in (0, 1)]
    found = {r["row"]["doc_id"]: r["kept"].decode() for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=90, spacing=40, words=12).collect()}
    for key, text in rows:
        passage = shared[key // 2]
        expected = text if passage == few else text.replace(passage, "")
        assert "".join(found[key].split()) == "".join(expected.split())


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "ab" * 40 + "tail"), (1, "ab" * 40 + "tail"), (None, "lone text " * 3), (None, None)]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=90, spacing=40).collect()
    assert len(out) == 4
    assert sorted((r["row"]["doc_id"] or 0, r["n_removed"]) for r in out) == [(0, 0), (0, 0), (1, 0), (1, 0)]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=84, spacing=40).collect()
    assert sorted((r["row"]["doc_id"] or 0, r["n_removed"]) for r in out) == [(0, 0), (0, 0), (1, 84), (1, 84)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_report_covers_every_document(spark, sf0001):
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    expected = brute_force([r["text"] for r in texts], 400)
    rows = {r["doc_id"]: (r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in repeated_text_report(spark, sf0001).collect()}
    assert [rows[r["doc_id"]] for r in texts] == expected
    assert any(n for n, _, _ in expected)
