"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length, the strongest response
of each filter is kept, and a softmax layer turns these into languages. The network is
trained with numpy on windows of a bounded sample of labelled texts. A text is cut into
windows from its first byte to its last, and their probabilities are averaged by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.functions.shipping import ship_package
from roastline.llm.columns import text_runs

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled texts per language, and windows of each, that the network is trained on.
TRAIN_TEXTS, TRAIN_WINDOWS = 1500, 2
#: Texts with a lower score are not taken for prose of the predicted language.
MIN_SCORE = 0.4


@dataclass
class ByteNetwork:
    """``filters[k]`` holds a weight per offset, byte and filter for width ``WIDTHS[k]``."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter in each window, and where it is."""
        strongest, places = [], []
        for table in self.filters:
            width = len(table)
            n = windows.shape[1] - width + 1
            total = table[0][windows[:, :n]]
            for k in range(1, width):
                total += table[k][windows[:, k : k + n]]
            places.append(total.argmax(1))
            strongest.append(np.take_along_axis(total, places[-1][:, None], 1)[:, 0])
        return np.concatenate(strongest, 1), np.concatenate(places, 1)

    def pairs(self) -> list[list[np.ndarray]]:
        """The filters as tables of two neighbouring bytes, which halves the look-ups."""
        out = []
        for table in self.filters:
            steps = [(table[k][:, None] + table[k + 1][None]).reshape(65536, -1) for k in range(0, len(table) - 1, 2)]
            out.append(steps + [table[-1]] * (len(table) % 2))
        return out

    def probabilities(self, windows: np.ndarray, pairs: list[list[np.ndarray]]) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for at in range(0, len(windows), 64):
            part = windows[at : at + 64]
            two = part[:, :-1].astype(np.uint16) << 8 | part[:, 1:]
            strongest = []
            for width, steps in zip(WIDTHS, pairs):
                n = part.shape[1] - width + 1
                total = None
                for k, table in enumerate(steps):
                    found = np.take(table, (two if len(table) > 256 else part)[:, 2 * k : 2 * k + n], axis=0)
                    total = found if total is None else np.add(total, found, out=total)
                strongest.append(total.max(1))
            out[at : at + 64] = _softmax(np.maximum(np.concatenate(strongest, 1), 0) @ self.dense + self.bias)
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(windows: np.ndarray, languages: list[str], target: np.ndarray, epochs: int = 12, seed: int = 11) -> ByteNetwork:
    """Fit the network by Adam; ``target`` holds each window's place in ``languages``."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    size = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, filters, rng.normal(0, 0.3, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    weights = [*net.filters, net.dense, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
            x, step = windows[rows], step + 1
            strongest, places = net.responses(x)
            hidden = np.maximum(strongest, 0)
            wrong = _softmax(hidden @ net.dense + net.bias)
            wrong[np.arange(len(rows)), target[rows]] -= 1
            wrong /= len(rows)
            back = (wrong @ net.dense.T) * (strongest > 0)
            slopes = [np.zeros_like(f) for f in net.filters] + [hidden.T @ wrong, wrong.sum(0)]
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(width):
                    letters = np.take_along_axis(x, places[:, own] + j, 1)
                    np.add.at(slopes[k][j], (letters, np.arange(FILTERS)[None]), back[:, own])
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each filled up with zeros; number and real lengths of them."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    counts = np.maximum(-(-lengths // WINDOW), 1)
    joined = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    real = np.clip(np.repeat(lengths, counts) - place * WINDOW, 1, WINDOW)
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), counts, real


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> ByteNetwork | None:
    """Train on up to about ``TRAIN_TEXTS`` texts of each language; rows without text or language are left out.

    Returns None if no row is left.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    pieces = [F.substring("text", (F.rand(k) * F.length("text")).cast("int") - WINDOW // 2, WINDOW) for k in range(TRAIN_WINDOWS)]
    sample = rows.sampleBy("lang", {k: min(1.0, TRAIN_TEXTS / n) for k, n in counts.items()}, seed=5)
    found = sample.select("lang", F.explode(F.array(*pieces)).alias("text")).limit(2 * TRAIN_TEXTS * TRAIN_WINDOWS * len(counts)).toPandas()
    languages = sorted(counts)
    place = {x: k for k, x in enumerate(languages)}
    windows = np.stack([np.frombuffer(t.encode()[:WINDOW].ljust(WINDOW, b"\0"), np.uint8) for t in found["text"]])
    return train(windows, languages, found["lang"].map(place).to_numpy())


def _predictor(net: ByteNetwork):
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = net.pairs()
        for texts in batches:
            best, score = [], []
            for run in text_runs(texts.tolist()):
                part = [(t or "").encode() for t in run]
                windows, counts, real = _windows(part)
                found = net.probabilities(windows, pairs) * real[:, None]
                starts = np.cumsum(counts) - counts
                mean = np.add.reduceat(found, starts) / np.add.reduceat(real, starts)[:, None]
                best.append(mean.argmax(1))
                score.append(mean.max(1))
            best = np.concatenate(best) if best else np.empty(0, np.int64)
            yield pd.DataFrame({"lang": np.array(net.languages, dtype=object)[best], "score": np.clip(np.concatenate(score or [best]).astype(float), 0, 1)})

    return F.pandas_udf(predict, "lang string, score double")


def language_of(net: ByteNetwork | None, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for whole texts; ``und`` and 0 for null, letterless or untrained."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return unknown
    found = _predictor(net)(text)
    return F.when(text.rlike(r"\p{L}"), found).otherwise(unknown)


def identify_languages(documents: DataFrame, net: ByteNetwork | None, text_column: str = "text", name: str = "language") -> DataFrame:
    """Add a struct column ``name`` (``lang``, ``score``) to every row; it replaces one of that name."""
    ship_package(documents.sparkSession)
    return documents.withColumn(name, language_of(net, F.col(text_column).cast("string")))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    net = fit(documents.filter(~held_out))
    return identify_languages(documents.select("doc_id", "text"), net).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )
