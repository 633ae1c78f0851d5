"""Groups of spelling variants: words that one insertion, deletion or replacement parts.

Two words so close share at least one of two halves, as a single edit cannot touch both.
So one word gives two disjoint chunks, its first and its last half, and the other gives the
grams of that length that can meet them: an edit shifts the last chunk by one place at most,
and the lengths of the words tell by how many. Spark joins chunks and grams. Of the pairs
that meet, those whose letters differ too much are sorted out by one bit per letter, and
the rest is compared letter by letter. A word of one length is compared with those of the
same length and of one more, which finds every pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.llm.columns import map_arrow, slices, text_bytes, written

#: Letters of the Latin alphabets of western Europe; between them stand two signs, which count as letters.
LETTERS = "A-Za-zÀ-ÿ"
#: A-Z in lower case, in texts as UTF-8 bytes.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Words of fewer letters or occurrences tell nothing about spelling.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A word is a variant of a near one that occurs so many times as often.
RATIO = 2
#: Whether each letter occurs an odd number of times, in 64 bits; one edit changes two bits at most.
LETTER_BITS = "aggregate(split(word, ''), 0L, (bits, letter) -> bits ^ shiftleft(1L, ascii(letter) % 64))"
#: Most distinct words that a task counts before it hands them on.
COUNTED = 300_000


def _count_words(letters: int):
    word = re.compile(f"[{LETTERS}]{{{letters},}}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def handed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

        counts: Counter[str] = Counter()
        for batch in slices(batches, "data"):
            for text in batch.column("data").to_pylist():
                counts.update(word.findall(text.translate(LOWER).decode(errors="replace")))
            if len(counts) > COUNTED:
                yield handed()
                counts.clear()
        yield handed()

    return run


def count_words(documents: DataFrame, text_column: str = "text", letters: int = LEAST_LETTERS) -> DataFrame:
    """Occurrences ``n`` of every ``word`` of at least so many letters, with A-Z in lower case. A null text has none."""
    counts = map_arrow(documents.select(text_bytes(text_column).alias("data")), _count_words(letters), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _ends(size: Column) -> Column:
    """First and last gram that may meet the chunks of a word of ``size`` letters."""
    half = F.floor(size / 2).cast("int")
    gram = lambda last, text: F.struct(size.alias("size"), F.lit(last).alias("last"), text.alias("gram"))
    return F.array(gram(False, F.left("word", half)), gram(True, F.right("word", size - half)))


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of words one edit apart: ``word``, ``n``, ``near``, ``near_n``."""
    size = F.length("word")
    words = words.select("word", "n", F.expr(LETTER_BITS).alias("bits"))
    chunks = words.select(F.col("word").alias("one"), F.col("n").alias("one_n"), F.col("bits").alias("one_bits"), F.inline(_ends(size)))
    grams = words.select("word", "n", "bits", F.inline(F.concat(_ends(size), _ends(size - 1))))
    met = chunks.join(grams, ["size", "last", "gram"]).filter(F.bit_count(F.col("bits").bitwiseXOR(F.col("one_bits"))) <= 2)
    # Pairs that share both chunks have met at the first one already.
    half = F.floor(F.col("size") / 2).cast("int")
    again = F.col("last") & (F.left("one", half) == F.left("word", half))
    pairs = met.filter(~again & (F.levenshtein("one", "word", 1) == 1))
    pair = lambda word, n, near, near_n: F.struct(F.col(word).alias("word"), F.col(n).alias("n"), F.col(near).alias("near"), F.col(near_n).alias("near_n"))
    found = F.array(pair("one", "one_n", "word", "n"))
    return pairs.select(F.inline(F.when(F.length("one") == size, found).otherwise(F.concat(found, F.array(pair("word", "n", "one", "one_n"))))))


def _roots(forms: DataFrame) -> DataFrame:
    """Last word reached from every ``word`` by following ``root``; the way left halves with every step."""
    roots = written(forms)
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("higher"))
        raised = written(roots.join(above, "root", "left").select("word", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved")))
        if not raised.filter("moved").take(1):
            return raised.drop("moved")
        roots = raised.drop("moved")


def spelling_variants(words: DataFrame, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """The accepted spelling of every word (``word``, ``n``) that occurs often enough.

    Returns ``word``, ``form`` (the near word of largest ``n``, the smallest of equal ones,
    if it occurs ``ratio`` times as often; else null), ``root`` (the end of the chain of
    forms), ``n``, ``n_near`` and ``form_n``. Counts of repeated words are added up; null
    and empty words and null counts are left out. An empty table gives an empty result.
    """
    counted = words.filter("word != ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")).filter(F.col("n") >= least_count)
    counted = written(counted)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = written(counted.join(near, "word", "left").withColumn("common", -F.col("best.n") >= ratio * F.col("n")))
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("common"), F.col("best.word")).alias("form"), F.when(F.col("common"), -F.col("best.n")).alias("form_n"))
    roots = _roots(found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
