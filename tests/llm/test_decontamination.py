"""The positional index against a plain search for phrases."""

from __future__ import annotations

import hashlib
import random
import re

from roastline.llm import decontamination
from roastline.llm.decontamination import build_index, contamination, contamination_report, find_items
from roastline.llm.columns import text_bytes


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(texts, items, size):
    out = []
    for key, text in texts:
        w, hit, found = words(text), set(), set()
        for name, item in items:
            x = words(item)
            n = min(size, len(x))
            for phrase in {tuple(x[i : i + n]) for i in range(len(x) - n + 1)} if n else ():
                for i in range(len(w) - n + 1):
                    if tuple(w[i : i + n]) == phrase:
                        hit.update(range(i, i + n))
                        found.add(str(name))
        out.append((key, len(w), len(hit), sorted(found)))
    return sorted(out)


def test_matches_plain_search(spark, monkeypatch):
    """Invented texts over few words, so that phrases occur, overlap and repeat."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 40)
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choice(["Ab", "ab", "é", "x1", "of"]) + rng.choice([" ", "-", ". ", "\n"]) for _ in range(n))
    texts = [(i, prose(rng.choice([0, 1, 3, 30, 200]))) for i in range(30)] + [(30, None), (31, ""), (32, "!!!")]
    items = [(i, prose(rng.choice([0, 1, 3, 4, 9]))) for i in range(10)] + [(10, None), (2, "ab ab ab")]
    docs, bench = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, contamination(docs, bench, phrase_words=4).collect())) == brute_force(texts, items, 4)
    assert [r["n_hit"] for r in contamination(docs.limit(3), bench.limit(0)).collect()] == [0, 0, 0]
    assert contamination(docs.limit(0), bench).count() == 0


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red x x green y blue"), (2, "red x x x x x x green blue"), (3, "green blue red")], "id long, text string")
    index = build_index(docs.select("id", text_bytes("text").alias("data")))
    items = spark.createDataFrame([("a", "red green blue")], "item_id string, text string")
    assert sorted(map(tuple, find_items(index, items, reach=5).collect())) == [(1, "a", 0, 6), (3, "a", 0, 3)]
    assert find_items(index, items).count() == 0


def test_items_stay_on_executors(spark, monkeypatch):
    """Invented items in many blocks; none of their rows may be gathered."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)
    docs = spark.createDataFrame([(k, f"start w{k} x{k} y{k} end") for k in range(20)], "id long, text string")
    items = spark.createDataFrame([(k, f"w{k} x{k} y{k}") for k in range(0, 40, 2)], "item_id long, text string")
    index = build_index(docs.select("id", text_bytes("text").alias("data")))

    frame, collect = type(items), type(items).collect

    def one_row(df):
        rows = collect(df)
        assert len(rows) <= 1
        return rows

    with monkeypatch.context() as patch:
        patch.setattr(frame, "collect", one_row)
        for name in ("toLocalIterator", "toPandas", "toArrow"):
            patch.delattr(frame, name)
        found = find_items(index, items)
    assert sorted(map(tuple, found.collect())) == [(k, str(k), 1, 4) for k in range(0, 20, 2)]


def test_report_matches_plain_search(spark, sf0001):
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{sf0001}/{name}.parquet").collect()]
    expected = [(i, n, h, len(x), hashlib.sha256(",".join(x).encode()).hexdigest(), h > 0) for i, n, h, x in brute_force(read("documents"), read("benchmark"), 10)]
    assert sorted(map(tuple, contamination_report(spark, sf0001).collect())) == expected
    assert any(r[-1] for r in expected)
