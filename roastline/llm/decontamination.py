"""Benchmark texts found in a corpus through a positional inverted index.

The corpus is indexed in shards of whole documents. A shard stores, for each of its
words, the places where the word stands. Benchmark texts are cut into phrases; a phrase
is looked up from its rarest word in the shard on, by intersecting lists of places that
are shifted by each word's offset, so common words are only checked where rare ones
already agree. The same lists answer proximity queries. Benchmarks of any size are cut
into blocks on the executors, and Spark brings each block together with every shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.columns import map_arrow, slices, text_bytes, written
from roastline.llm.shingles import word_hashes

PHRASE_WORDS = 10
#: Text of the benchmark items that one pass over the index looks for, about.
BLOCK_BYTES = 1 << 20
#: Phrases looked up at a time.
LOOKUPS = 1 << 17
#: Text that a shard of the index covers, about.
SHARD_BYTES = 4 << 20
#: Unused places between the documents of a shard. No phrase or neighbourhood may be longer.
GAP = 64

#: Every ASCII byte that is neither a digit nor a letter parts words.
_APART = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of the texts, and how many each text has."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    start, word = word_hashes(np.frombuffer(b"\n".join(texts) + b"\n", np.uint8), _APART)
    return word, np.diff(np.searchsorted(start, ends), prepend=0)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd", 1)
    for batch in slices(batches, "data", SHARD_BYTES):
        word, counts = words_of(batch.column("data").to_pylist())
        place = np.arange(len(word)) + np.repeat(np.arange(len(counts)) * GAP, counts)
        order = np.argsort(word, kind="stable")
        terms, rows = np.unique(word[order], return_counts=True)
        steps = np.diff(place[order], prepend=0).astype(np.int32).tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
                pa.array([counts.tolist()], pa.list_(pa.int64())),
                pa.array([terms.tobytes()], pa.binary()),
                pa.array([rows.astype(np.uint32).tobytes()], pa.binary()),
                pa.array([codec.compress(steps, asbytes=True)], pa.binary()),
            ],
            ["ids", "words", "terms", "rows", "postings"],
        )


def build_index(texts: DataFrame) -> DataFrame:
    """Positional index of ``texts`` (``id`` long, ``data`` binary), written to the shared folder.

    One row per shard: ids of its documents and their numbers of words; its distinct
    words, how often each occurs, and the places of all of them, one word after another.
    """
    return written(map_arrow(texts, _shards, "ids array<long>, words array<long>, terms binary, rows binary, postings binary"))


class _Shard:
    def __init__(self, terms: bytes, rows: bytes, postings: bytes):
        self.terms, count = np.frombuffer(terms, np.uint64), np.frombuffer(rows, np.uint32).astype(np.int64)
        self.ends = np.append(0, np.cumsum(count))
        self.places = np.cumsum(np.frombuffer(pa.Codec("zstd").decompress(postings, 4 * int(self.ends[-1]), asbytes=True), np.int32), dtype=np.int64)

    def lists(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each word in the index, and its number of places; 0 if the shard lacks it."""
        if not len(self.terms):
            return np.zeros(words.shape, np.int64), np.zeros(words.shape, np.int64)
        row = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return row, np.where(self.terms[row] == words, self.ends[row + 1] - self.ends[row], 0)

    def of(self, row: int) -> np.ndarray:
        return self.places[self.ends[row] : self.ends[row + 1]]

    def phrase(self, rows: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place of each occurrence of the words one after another."""
        starts = self.of(rows[order[0]]) - order[0]
        for offset in order[1:].tolist():
            if not len(starts):
                break
            places = self.of(rows[offset])
            at = np.minimum(np.searchsorted(places, starts + offset), len(places) - 1)
            starts = starts[places[at] == starts + offset]
        return starts, starts + len(rows) - 1

    def near(self, rows: np.ndarray, order: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Stretches around the rarest word in which all others stand within ``reach`` places of it."""
        middle = self.of(rows[order[0]])
        first, last = middle, middle
        for offset in order[1:].tolist():
            places = self.of(rows[offset])
            after = np.searchsorted(places, middle)
            left, right = places[np.maximum(after - 1, 0)], places[np.minimum(after, len(places) - 1)]
            closest = np.where(np.abs(left - middle) <= np.abs(right - middle), left, right)
            keep = np.abs(closest - middle) <= reach
            middle, closest = middle[keep], closest[keep]
            first, last = np.minimum(first[keep], closest), np.maximum(last[keep], closest)
        return first, last


def _blocks(limit: int, least_words: int):
    """Benchmark items in blocks: their names, how many words each has, and the fingerprints of these."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data", limit):
            words, counts = words_of([bytes(t) for t in batch.column("data").to_pylist()])
            keep = counts >= max(least_words, 1)
            names = batch.column("item").filter(pa.array(keep)).to_pylist()
            arrays = [pa.array([names], pa.list_(pa.string())), pa.array([counts[keep].tolist()], pa.list_(pa.int64())), pa.array([words[np.repeat(keep, counts)].tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["names", "counts", "sought"])

    return run


def _phrases(words: np.ndarray, counts: np.ndarray, phrase_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of the same length, one a row, and the item that each belongs to."""
    sizes, item = np.minimum(counts, phrase_words), np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    for size in np.unique(sizes).tolist():
        starts = np.flatnonzero((sizes[item] == size) & (left >= size))
        for at in range(0, len(starts), LOOKUPS):
            some = starts[at : at + LOOKUPS]
            yield words[some[:, None] + np.arange(size)], item[some]


def _search(phrase_words: int, reach: int | None):
    """Stretches of each document of a shard that phrases of each item of a block cover."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, words, names, counts, sought, *index in zip(*(batch.column(n).to_pylist() for n in ("ids", "words", "names", "counts", "sought", "terms", "rows", "postings"))):
                shard, hits = _Shard(*index), []
                for table, owner in _phrases(np.frombuffer(sought, np.uint64), np.array(counts, dtype=np.int64), phrase_words):
                    rows, counts = shard.lists(table)
                    for k in np.flatnonzero(counts.min(1) > 0).tolist():
                        order = np.argsort(counts[k], kind="stable")
                        first, last = shard.phrase(rows[k], order) if reach is None else shard.near(rows[k], order, reach)
                        if len(first):
                            hits.append(np.stack([np.full(len(first), owner[k]), first, last + 1]))
                if not hits:
                    continue
                item, first, end = np.concatenate(hits, 1)
                order = np.lexsort((first, item))
                item, first, end = item[order], first[order], end[order]
                begin = np.cumsum(words) - words + GAP * np.arange(len(words))
                document = np.searchsorted(begin, first, "right") - 1
                reached = np.maximum.accumulate(end + item * (shard.places.max() + GAP + 1)) - item * (shard.places.max() + GAP + 1)
                new = np.append(True, (np.diff(item) != 0) | (np.diff(document) != 0) | (first[1:] > reached[:-1]))
                last = np.append(new[1:], True)
                owner = document[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(ids)[owner]), pa.array(np.array(names, dtype=object)[item[new]], pa.string()), pa.array(first[new] - begin[owner]), pa.array(reached[last] - begin[owner])],
                    ["id", "item", "first", "end"],
                )

    return run


def find_items(index: DataFrame, items: DataFrame, item_column: str = "item_id", text_column: str = "text", phrase_words: int = PHRASE_WORDS, reach: int | None = None, least_words: int = 1) -> DataFrame:
    """Where phrases of ``items`` stand in the indexed documents: ``id``, ``item``, words ``first`` to ``end`` (not included).

    Every run of ``phrase_words`` words of an item is a phrase; a shorter item is one, and
    an item of fewer than ``least_words`` words has none. With ``reach``, the words of a
    phrase may stand in any order, all within that many places of its rarest one.
    """
    if phrase_words > GAP or (reach or 0) >= GAP:
        raise ValueError(f"phrases and reach must stay below {GAP} words")
    texts = items.select(F.col(item_column).cast("string").alias("item"), text_bytes(text_column).alias("data"))
    n = 1 + (texts.agg(F.sum(F.length("data").cast("long"))).first()[0] or 0) // BLOCK_BYTES
    blocks = map_arrow(texts.repartition(n), _blocks(BLOCK_BYTES, least_words), "names array<string>, counts array<long>, sought binary")
    blocks = written(blocks.withColumn("block", F.spark_partition_id())).repartitionById(n, "block")
    pairs = index.crossJoin(blocks.hint("shuffle_replicate_nl"))
    return map_arrow(pairs, _search(phrase_words, reach), "id long, item string, first long, end long")


def contamination(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrase_words: int = PHRASE_WORDS, least_words: int = 1) -> DataFrame:
    """What each document shares with benchmark ``items`` (``item_id``, ``text``).

    One row per input row: ``id``, ``n_words``, ``n_hit`` (words inside any phrase of an
    item) and ``items``, the sorted ids of the items found. A null text has no words.
    Items of fewer than ``least_words`` words are not looked for.
    Rows that share an id must be copies; a row without an id is known by its text.
    """
    key = F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text_column))
    index = build_index(documents.select(key.alias("id"), text_bytes(text_column).alias("data")))
    covered = """aggregate(array_sort(collect_list(struct(first, end))), struct(0L AS words, 0L AS reached),
        (s, x) -> struct(s.words + greatest(0L, x.end - greatest(x.first, s.reached)) AS words, greatest(s.reached, x.end) AS reached), s -> s.words)"""
    hits = find_items(index, items, phrase_words=phrase_words, least_words=least_words).groupBy("id").agg(F.expr(covered).alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    sizes = index.select(F.explode(F.arrays_zip("ids", "words")).alias("x")).select(F.col("x.ids").alias("id"), F.col("x.words").alias("n_words"))
    return sizes.join(hits, "id", "left").select("id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark phrases in every document: how many words, of which items."""
    found = contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
