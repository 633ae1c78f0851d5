"""Held-out accuracy of the co-trained scores, and their defined results for odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from roastline.llm.quality import draw_fairly, fit, quality_report, score_documents
from tests.conftest import tables_dir

NAMES = ("quality", "toxic")


def test_held_out_accuracy(spark):
    documents, labels = (spark.read.parquet(f"{tables_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(documents, labels.filter(~held), NAMES)
    found = score_documents(documents, model, NAMES).join(labels.filter(held), "doc_id")
    rows = found.select(*((F.col(f"scores.{n}") >= 0.5).cast("int") == F.col(n) for n in NAMES)).collect()
    assert len(rows) > 60
    assert sum(r[0] for r in rows) / len(rows) > 0.98
    assert sum(r[1] for r in rows) / len(rows) > 0.95


def test_odd_rows(spark):
    rows = [(k, ("good words here " if k % 2 else "$$$ BAD !!! ") * (k % 5 + 1), f"s{k % 2}", None, 10) for k in range(60)] + [(60, None, None, None, None), (61, "", "s1", "xx", -1), (61, "", "s1", "xx", -1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").withColumn("scores", F.lit("old"))
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)] + [(60, None)], "doc_id long, good int")
    found = {r["doc_id"]: r["scores"]["good"] for r in score_documents(df, fit(df, labels, ("good",)), ("good",)).collect()}
    assert len(found) == 62 and all(0 <= x <= 1 for x in found.values())
    assert all((found[k] > 0.5) == bool(k % 2) for k in range(60))
    assert fit(df, labels.limit(0), ("good",)) is None and fit(df.limit(0), labels, ("good",)) is None
    assert {r["scores"]["good"] for r in score_documents(df, None, ("good",)).collect()} == {None}


def test_small_sources_take_part(spark):
    sizes = {"hot": 20_000, "small": 3, "middle": 90, None: 1}
    rows = [(name, k) for name, n in sizes.items() for k in range(n)]
    df = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(rows)], "doc_id long, source string")
    drawn = {r["source"]: r["count"] for r in draw_fairly(df, "source", 400).join(df, "doc_id").groupBy("source").count().collect()}
    assert drawn["small"] == 3 and drawn[None] == 1 and drawn["middle"] > 70 and sum(drawn.values()) == 400


def test_report_covers_every_document(spark, sf0001):
    assert quality_report(spark, sf0001).filter("keep IS NOT NULL").count() == 200
