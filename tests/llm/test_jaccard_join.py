"""The shingle join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from roastline.llm import jaccard_join
from roastline.llm.jaccard_join import similar_documents, similar_documents_report


def brute_force(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    found = {}
    for i, t in texts.items():
        w = re.findall("[^\x20\x09-\x0d]+", lower(t))
        found[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}
    group = {i: i for i in texts}
    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and found[a] and found[b] and 100 * len(found[a] & found[b]) >= percent * len(found[a] | found[b]):
                x, y = sorted((group[a], group[b]))
                group = {i: x if g == y else g for i, g in group.items()}
    return {i: (len(found[i]), group[i]) for i in ids}


def made_up_texts() -> dict[int, str | None]:
    """Invented texts with families of near copies, exact copies, shared openings and odd rows."""
    rng = random.Random(4)
    word = lambda: rng.choice("Été der Öl foo bar baz qux the of and in".split()) + str(rng.randint(0, 60))
    texts: list[str | None] = [None, "", " \t\n", "one two", "ONE\x0btwo", "one two three", "é ß", "É ß"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(4, 300))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 25 + 1)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    texts += ["same opening of many texts " + " ".join(word() for _ in range(9)) for _ in range(30)]
    rng.shuffle(texts)
    return {3 * i - 40: t for i, t in enumerate(texts)}


@pytest.mark.parametrize(("words", "percent", "tile"), [(4, 85, 512), (2, 70, 3)])
def test_matches_all_pairs(spark, monkeypatch, words, percent, tile):
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", tile)
    monkeypatch.setattr(jaccard_join, "TEXT_ROWS", tile)
    texts = made_up_texts()
    out = similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=words, percent=percent).collect()
    assert {r["id"]: (r["n_shingles"], r["component"]) for r in out} == brute_force(texts, words, percent)
    assert len(out) == len(texts)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (None, "a b c d e f"), (None, None)]
    out = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["n_shingles"] for r in out.collect()) == [0, 2, 2, 2, 3]
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_report_matches_all_pairs(spark, sf0001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    out = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents_report(spark, sf0001).collect()}
    assert out == brute_force(texts, 4, 85)
    assert len({c for _, c in out.values()}) < len(out)
