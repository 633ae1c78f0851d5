"""From raw documents to token ids, stage by stage.

Every stage takes what the one before kept, is written as Parquet and read again, so a
run that loses executors goes on from files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm import byte_pairs, decontamination, jaccard_join, language_id, suffix_dedup
from roastline.llm.columns import text_bytes, written

#: Near copies share at least so many percent of their runs of so many words.
NEAR_WORDS, NEAR_PERCENT = 5, 80
#: Passages of so many words that occur more than once are cut out.
PASSAGE_WORDS = 51
#: Benchmark texts of fewer words, such as "the", also stand in documents that know nothing of the benchmark.
LEAST_ITEM_WORDS = 5


def _key() -> Column:
    """A document's id, or a fingerprint of its text if it has none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones have; texts without letters or of no clear language go."""
    name = "language" + "_" * max(map(len, docs.columns))  # the name of no other column
    found = language_id.identify_languages(docs, language_id.fit(docs), name=name)
    sure = (F.col(f"{name}.lang") != language_id.UNKNOWN) & (F.col(f"{name}.score") >= language_id.MIN_SCORE)
    return found.filter(sure).drop(name)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""
    groups = jaccard_join.similar_documents(docs, words=NEAR_WORDS, percent=NEAR_PERCENT)
    kept = groups.filter("id = component").select(F.col("id").alias("kept_id")).distinct()
    return docs.join(kept, _key() == F.col("kept_id"), "left_semi").dropDuplicates(["doc_id", "text"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of over 50 words, and other long strings, that occur more than once; documents of which nothing is left go."""
    cut = suffix_dedup.remove_repeats(docs, words=PASSAGE_WORDS).filter("n_removed = 0 OR length(kept) > 0")
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    whole = F.when(F.instr(F.col("data").cast("string"), "�") > 0, text).otherwise(F.replace(text, F.lit("�"), F.lit("")))
    columns = {"text": whole, "n_chars": F.length(whole).cast("long")}
    return cut.select(*(columns.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns if c in columns or c in cut.schema["row"].dataType.names))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark text, or all of a shorter one."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), least_words=LEAST_ITEM_WORDS)
    leaked = found.filter("n_hit > 0").select(F.col("id").alias("leaked_id"))
    return docs.join(leaked, _key() == F.col("leaked_id"), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS))
    texts = docs.select("doc_id", "lang", "source", "text", F.sha2(text_bytes("text"), 256).alias("digest"))
    intact = F.sha2("decoded", 256) == F.col("digest")
    encoded = byte_pairs.encode_texts(texts, ranks, decode=True)
    return encoded.select("doc_id", "lang", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", intact.alias("intact"))


STAGES = [
    ("language identification", identify_language),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
