"""Held-out accuracy of the language network, and its defined results for odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from roastline.llm.language_id import fit, identify_languages, language_report


def test_held_out_accuracy(spark, sf001):
    out = language_report(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = out.filter("held_out")
    right, rows, low, high = held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*"), F.min("score"), F.max("score")).first()
    assert rows > 200 and right > 0.95
    assert 0 <= low <= high <= 1
    assert out.count() == 1000


def test_odd_rows(spark):
    texts = [("the cat and the dog " * 20, "en"), ("der Hund und die Katze " * 20, "de"), (None, "en"), ("und " * 9, None)] * 20
    net = fit(spark.createDataFrame(texts, "text string, lang string"))
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 $$ 3", "x"), (4, "the dog and the cat", "x"), (4, "the dog and the cat", "x"), (5, "die Katze und der Hund " * 9999, None)]
    out = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, language string"), net).select("doc_id", "language.*").collect()
    assert [r["lang"] for r in sorted(out)] == ["und", "und", "und", "en", "en", "de"]
    assert identify_languages(spark.createDataFrame([], "text string"), net).count() == 0


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert fit(empty) is None
    assert identify_languages(spark.createDataFrame([("text",)], "text string"), None).first()["language"]["lang"] == "und"
