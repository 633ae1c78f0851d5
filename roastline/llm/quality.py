"""Document scores from two classifiers that teach each other.

One classifier sees only the text: frequent words and the make-up of its characters. The
other sees only metadata: source, language and length. Each starts from the labelled
documents; in every round it labels the unlabelled documents it is surest of for the other
one. At the end, labelled documents that neither was trained on decide how far to trust
each view, and both together score every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roastline.functions.shipping import ship_package
from roastline.llm.columns import text_runs
from roastline.llm.shingles import word_hashes

#: Labelled and unlabelled documents that the classifiers are trained on, about.
LABELLED, UNLABELLED = 5000, 3000
#: Groups into which the documents of one source are dealt while some are drawn.
SHARES = 64
#: Frequent words and beginnings of words that the text view knows, and bins of each measure.
WORDS, BINS = 30_000, 12
#: Bytes of the beginnings of words that count as words of their own.
BEGINNINGS = (5, 6, 7, 8)
ROUNDS = 3
#: Share of the unlabelled documents that a view labels for the other in a round.
TAUGHT = 0.1
DEVIATIONS = 3.5
METADATA = ("source", "lang", "n_chars")

_KIND = np.array([0 if chr(b).isupper() and b < 128 else 1 if chr(b).islower() and b < 128 else 2 if 48 <= b < 58 else 3 if b in b" \t" else 4 if b in b".," else 5 if b == 10 else 6 if b < 128 else 7 for b in range(256)])
_APART = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

#: Features of documents: numbers of all of them one after another, and where each document starts.
Features = tuple[np.ndarray, np.ndarray]


def _join(parts: list[np.ndarray]) -> Features:
    return np.concatenate([*parts, np.empty(0, np.int64)]).astype(np.int64), np.cumsum([0, *map(len, parts)])


def beginnings(data: np.ndarray, start: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of ``BEGINNINGS``, which words are as long, and fingerprints of their first bytes."""
    padded = np.append(data | (32 * ((data > 64) & (data < 91))).astype(np.uint8), np.zeros(max(BEGINNINGS), np.uint8))
    whole, h, out = np.ones(len(start), bool), np.zeros(len(start), np.uint64), []
    for k in range(max(BEGINNINGS)):
        letters = padded[start + k]
        whole = whole & ~_APART[letters]
        h = (h ^ letters) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
        if k + 1 in BEGINNINGS:
            rows = np.flatnonzero(whole)
            out.append((rows, h[rows]))
    return out


def describe(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct words and beginnings of words of each text, and its measures: shares of character kinds, repetition, lengths."""
    words, measures = zip(*map(_describe_run, text_runs(texts)))
    return [w for run in words for w in run], np.concatenate(measures)


def _describe_run(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    kinds = np.bincount(np.repeat(np.arange(len(texts)) * 8, sizes) + _KIND[data], minlength=8 * len(texts)).reshape(-1, 8)
    start, word = word_hashes(data, _APART)
    ends = np.searchsorted(start, np.cumsum(sizes))
    parts = np.split(word, ends[:-1])
    distinct = [np.unique(p) for p in parts]
    words = np.array([len(p) for p in parts], dtype=np.float64)
    rest = [np.array([len(p) for p in distinct]) / np.maximum(words, 1), np.log1p(words), sizes / np.maximum(words, 1)]
    begun = [np.split(h, np.searchsorted(rows, ends)[:-1]) for rows, h in beginnings(data, start)]
    return [np.unique(np.concatenate(x)) for x in zip(distinct, *begun)], np.column_stack([kinds / sizes[:, None], *rest])


@dataclass
class TextView:
    """Turns texts into features: known words, and the bin of each measure."""

    words: np.ndarray
    edges: np.ndarray

    @classmethod
    def learn(cls, texts: list[bytes]) -> TextView:
        distinct, measures = describe(texts)
        known, often = np.unique(np.concatenate(distinct), return_counts=True)
        frequent = np.sort(known[np.lexsort((known, -often))[:WORDS]])
        return cls(frequent, np.quantile(measures, np.arange(1, BINS) / BINS, axis=0))

    @property
    def size(self) -> int:
        return len(self.words) + BINS * self.edges.shape[1]

    def features(self, texts: list[bytes]) -> Features:
        distinct, measures = describe(texts)
        bins = np.column_stack([np.searchsorted(e, m, "right") for e, m in zip(self.edges.T, measures.T)])
        bins += len(self.words) + BINS * np.arange(bins.shape[1])
        out = []
        for words, own in zip(distinct, bins):
            at = np.searchsorted(self.words, words)
            at = at[(at < len(self.words)) & (self.words[np.minimum(at, len(self.words) - 1)] == words)] if len(self.words) else at[:0]
            out.append(np.concatenate([at, own]))
        return _join(out)


@dataclass
class MetadataView:
    """Turns metadata into features: each value, pairs of values, and the size of numbers."""

    known: dict[str, int]

    @staticmethod
    def _names(row: tuple) -> list[str]:
        names = [f"{k}={int(np.log2(abs(v) + 1) * 2) if isinstance(v, (int, float)) and v == v else v}" for k, v in enumerate(row)]
        return names + [f"{a}&{b}" for k, a in enumerate(names) for b in names[k + 1 :]]

    @classmethod
    def learn(cls, rows: list[tuple]) -> MetadataView:
        often = Counter(name for row in rows for name in cls._names(row))
        return cls({name: k for k, (name, _) in enumerate(often.most_common(WORDS))})

    @property
    def size(self) -> int:
        return len(self.known)

    def features(self, rows: list[tuple]) -> Features:
        return _join([np.array([self.known[n] for n in self._names(row) if n in self.known], dtype=np.int64) for row in rows])


def scores(features: Features, weights: np.ndarray) -> np.ndarray:
    """Log-odds of each document; the last weight is for all of them."""
    ids, starts = features
    total = np.append(0, np.cumsum(weights[ids]))
    return total[starts[1:]] - total[starts[:-1]] + weights[-1]


def _pick(features: Features, rows: np.ndarray) -> Features:
    ids, starts = features
    return _join([ids[starts[r] : starts[r + 1]] for r in rows.tolist()])


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling(features: Features, size: int, target: np.ndarray) -> np.ndarray:
    """Features that differ between the classes by more than ``DEVIATIONS`` standard deviations."""
    ids, starts = features
    with_it = np.bincount(ids, minlength=size)
    wanted = np.bincount(ids, np.repeat(target, np.diff(starts)), size)
    rows, positive = len(target), target.sum()
    expected = with_it * positive / rows
    spread = np.sqrt(expected * (1 - positive / rows) * (1 - with_it / rows))
    return np.abs(wanted - expected) > DEVIATIONS * spread


def fit_view(features: Features, size: int, target: np.ndarray, steps: int = 200, ridge: float = 2e-4) -> np.ndarray:
    """Logistic regression on present features by Adam over all rows; features that tell nothing have no weight."""
    used = telling(features, size, target)
    ids, starts = features
    keep = used[ids]
    ids, starts = ids[keep], np.append(0, np.cumsum(keep))[starts]
    features = ids, starts
    weights, first, second = np.zeros((3, size + 1))
    for step in range(1, steps + 1):
        wrong = (_chance(scores(features, weights)) - target) / len(target)
        slope = np.append(np.bincount(ids, np.repeat(wrong, np.diff(starts)), size), wrong.sum()) + ridge * weights
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        weights -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def co_train(views: list[tuple[Features, int]], target: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of both views, and how to combine their log-odds. ``target`` is NaN where unlabelled."""
    labelled, unlabelled = np.flatnonzero(~np.isnan(target)), np.flatnonzero(np.isnan(target))
    aside, own = labelled[::4], np.setdiff1d(labelled, labelled[::4])
    rate = target[own].mean() if len(own) else 0.5
    taught = [target.copy(), target.copy()]
    for k in range(ROUNDS + 1):
        weights = []
        for (features, size), known in zip(views, taught):
            rows = np.union1d(own, unlabelled[~np.isnan(known[unlabelled])])
            weights.append(fit_view(_pick(features, rows), size, known[rows]))
        if k == ROUNDS or not len(unlabelled):
            break
        for (features, _), own_weights, other in zip(views, weights, reversed(taught)):
            chance = _chance(scores(_pick(features, unlabelled), own_weights))
            order, n = np.argsort(chance, kind="stable"), len(unlabelled) * TAUGHT
            sure = np.append(order[: round(n * (1 - rate))], order[len(order) - round(n * rate) :])
            sure = sure[np.abs(chance[sure] - 0.5) > 0.4]
            other[unlabelled[sure]] = chance[sure] > 0.5
    odds = np.column_stack([scores(_pick(f, aside), w) for (f, _), w in zip(views, weights)])
    mix = np.array([0.5, 0.5, 0.0])
    inputs = np.column_stack([odds, np.ones(len(odds))])
    for _ in range(50 if len(aside) else 0):
        chance = _chance(inputs @ mix)
        slope = inputs.T @ (chance - target[aside]) + 0.5 * (mix - [0.5, 0.5, 0])
        mix = mix - np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.5 * np.eye(3), slope)
    return weights, mix


@dataclass
class QualityModel:
    """Both views and, for each label, their weights and how they are combined."""

    text: TextView
    metadata: MetadataView
    labels: dict[str, tuple[list[np.ndarray], np.ndarray]]

    def score(self, texts: list[bytes], rows: list[tuple]) -> dict[str, np.ndarray]:
        views = self.text.features(texts), self.metadata.features(rows)
        return {k: _chance(np.column_stack([*map(scores, views, w), np.ones(len(texts))]) @ mix) for k, (w, mix) in self.labels.items()}


def draw_fairly(documents: DataFrame, source_column: str, rows: int) -> DataFrame:
    """Ids of about ``rows`` random documents, as evenly from all sources as these have documents.

    Every source gives its first document before any gives its second, so small ones take
    part however large another is.
    """
    ids = documents.select("doc_id", F.col(source_column).alias("source"), F.xxhash64("doc_id", F.lit(2)).alias("draw"))
    share = Window.partitionBy("source", F.pmod("draw", F.lit(SHARES))).orderBy("draw")
    some = ids.withColumn("place", F.row_number().over(share)).filter(F.col("place") <= -(-rows // SHARES))
    turn = F.row_number().over(Window.partitionBy("source").orderBy("draw"))
    return some.withColumn("turn", turn).orderBy("turn", "draw").limit(rows).select("doc_id")


def fit(documents: DataFrame, labels: DataFrame, names: tuple[str, ...], metadata: tuple[str, ...] = METADATA, text_column: str = "text") -> QualityModel | None:
    """Train on bounded samples of ``documents`` with and without a row in ``labels``; None if there are no labels.

    The first column of ``metadata`` is the source; unlabelled documents are drawn evenly from all sources.

    ``labels`` has ``doc_id`` and a column of 0 and 1 for each of ``names``; rows with nulls are left out.
    """
    labels = labels.select("doc_id", *names).dropna().dropDuplicates(["doc_id"])
    total = labels.count()
    if not total:
        return None
    columns = [F.col(text_column).cast("string").alias("text"), *(F.col(c).alias(f"m{k}") for k, c in enumerate(metadata))]
    drawn = labels.sample(fraction=min(1.0, LABELLED / total), seed=1)
    known = documents.select("doc_id", *columns).join(F.broadcast(drawn), "doc_id")
    pool = draw_fairly(documents, metadata[0], UNLABELLED).join(labels.select("doc_id"), "doc_id", "left_anti")
    other = documents.select("doc_id", *columns).join(F.broadcast(pool), "doc_id", "left_semi")
    found = pd.concat([known.toPandas(), other.toPandas()]).sort_values("doc_id", kind="stable", ignore_index=True)
    if not found.reindex(columns=list(names)).notna().to_numpy().any():
        return None
    texts = [(t or "").encode() for t in found["text"]]
    facts = list(found[[f"m{k}" for k in range(len(metadata))]].itertuples(index=False, name=None))
    text, meta = TextView.learn(texts), MetadataView.learn(facts)
    views = [(text.features(texts), text.size), (meta.features(facts), meta.size)]
    return QualityModel(text, meta, {name: co_train(views, found[name].to_numpy(dtype=float)) for name in names})


def score_documents(documents: DataFrame, model: QualityModel | None, names: tuple[str, ...], metadata: tuple[str, ...] = METADATA, text_column: str = "text") -> DataFrame:
    """Add a struct column ``scores`` with the chance of each label (0 to 1); it replaces one of that name.

    Null texts and metadata are scored like any other value. Without a model all scores are null.
    """
    ship_package(documents.sparkSession)
    schema = ", ".join(f"{n} double" for n in names)
    if model is None:
        return documents.withColumn("scores", F.struct(*(F.lit(None).cast("double").alias(n) for n in names)))

    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, *facts in batches:
            parts, rows = [], list(zip(*(f.tolist() for f in facts)))
            for run in text_runs(texts.tolist()):
                some, rows = rows[: len(run)], rows[len(run) :]
                parts.append(pd.DataFrame(model.score([(t or "").encode() for t in run], some)))
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({n: pd.Series(dtype=float) for n in names})

    return documents.withColumn("scores", F.pandas_udf(score, schema)(F.col(text_column).cast("string"), *map(F.col, metadata)))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is of good quality, that it is toxic, and whether to keep it."""
    documents, names = spark.read.parquet(f"{tables_dir}/documents.parquet"), ("quality", "toxic")
    model = fit(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"), names)
    found = score_documents(documents, model, names).select("doc_id", "scores.*")
    return found.select("doc_id", "quality", "toxic", (F.coalesce("quality", F.lit(1.0)) >= 0.5).alias("good"), (F.coalesce("toxic", F.lit(0.0)) >= 0.5).alias("is_toxic")).withColumn("keep", F.expr("good AND NOT is_toxic"))
