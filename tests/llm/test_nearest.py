"""Nearest vectors against brute force over all pairs."""

from __future__ import annotations

import numpy as np

from roastline.llm import nearest
from roastline.llm.nearest import nearest_report, nearest_vectors


def brute_force(ids: np.ndarray, data: np.ndarray, asked: np.ndarray, count: int) -> dict[int, list[int]]:
    out = {}
    for name in asked:
        score = np.sqrt(((data - data[ids == name][0]) ** 2).sum(1))
        order = np.lexsort((ids, score))
        out[int(name)] = [int(x) for x in ids[order] if x != name][:count]
    return out


def answers(df) -> dict[int, list[int]]:
    out: dict[int, list[int]] = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_recall_on_all_queries(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    ids, data = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(np.float64)
    expected, found = brute_force(ids, data, ids[ids % 100 == 0], 10), answers(nearest_report(spark, sf001))
    assert expected.keys() == found.keys()
    place = {int(x): k for k, x in enumerate(ids)}
    for r in nearest_report(spark, sf001).collect():
        assert np.isclose(r["score"], np.linalg.norm(data[place[r["query_id"]]] - data[place[r["vec_id"]]]), rtol=1e-12)
    assert np.mean([len(set(expected[q]) & set(found[q])) / 10 for q in expected]) >= 0.99


def test_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTOR_ROWS", 7)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 2)
    same = [(i, [1.0, 2.0]) for i in range(30)]
    odd = [(100, None), (101, [0.0, 0.0]), (102, [1.0, None]), (103, [float("nan"), 1.0]), (104, [float("inf"), 1.0]), (None, [1.0, 2.0]), (0, [1.0, 2.0]), (105, []), (106, [1.0])]
    far = [(200, [5.0, 5.0]), (201, [-0.0, 3.0]), (202, [0.0, 3.0])]
    df = spark.createDataFrame(same + odd + far, "vec_id long, embedding array<double>")
    found = answers(nearest_vectors(df, "vec_id IN (0, 5, 106, 101, 201)", count=3))
    assert found == {0: [1, 2, 3], 5: [0, 1, 2], 201: [202, 0, 1]}
    assert nearest_vectors(df.limit(0), "true").count() == 0
