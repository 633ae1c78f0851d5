"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Every text becomes its set of shingles. Equal sets form a class, and one document
   stands for it from then on.
2. Two sets that are similar enough share a shingle among the first few of each, in any
   order that holds for all documents. Shingles that a sample finds to be common come
   last, so that few documents meet without being similar. A meeting of documents on a
   shingle is cut into tiles of bounded size; rows of a tile are sorted by set size, and
   only sizes close enough are compared.
3. Tiles compare bitmaps first. Each bit that differs stands for at least one shingle
   that only one of the sets has, which bounds the overlap from above. What passes joins
   documents into candidate groups.
4. The texts of these groups, and only these, are dealt out once more in tiles, where
   sorted shingle arrays are intersected. A tile reports a spanning forest of its links,
   never all pairs.

No pair that is similar enough is lost at any step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.columns import map_arrow, partitions, signed, slices, text_bytes, written
from roastline.llm.components import components
from roastline.llm.shingles import shingle_sets

WORDS = 4
PERCENT = 85
#: Documents that common shingles are looked for in, and the most of them that are kept.
SAMPLE_DOCUMENTS, COMMON_SHINGLES = 4000, 50_000
#: Rows of a group that one side of a tile holds when bitmaps and when texts are compared.
TILE_ROWS, TEXT_ROWS = 512, 128

Pairs = tuple[np.ndarray, np.ndarray]


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    texts = batch.column("data").to_pylist()
    ends = np.cumsum([len(t) + 1 for t in texts])
    return shingle_sets(np.frombuffer(b"\n".join(texts) + b"\n", np.uint8), ends, words)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Parity of the shingles that fall on each bit; as many bits as shingles at least, in powers of two."""
    bits = 128
    while bits < len(shingles):
        bits *= 2
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _features(words: int, percent: int, common: np.ndarray, weight: np.ndarray):
    """Size, fingerprint, bitmap and leading shingles of each text's set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            sizes, prints, bits, leading = [], [], [], []
            for found in _sets(batch, words):
                n = len(found)
                sizes.append(n)
                prints.append(int(np.bitwise_xor.reduce(found * (found >> np.uint64(32) | np.uint64(1)))) if n else 0)
                bits.append(bitmap(found).tobytes() if n else b"")
                if len(common) and n:
                    at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                    found = found[np.argsort(np.where(common[at] == found, weight[at], 0), kind="stable")]
                leading.append(found[: n + (-percent * n // 100) + 1].view(np.int64) if n else found.view(np.int64))
            offsets = np.cumsum([0, *map(len, leading)])
            arrays = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(signed(prints)), pa.array(bits, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(leading)))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n", "print", "bits", "leading"])

    return run


def _common_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that a bounded sample has more than once, sorted, with their counts. They only set the order."""
    fraction = min(1.0, SAMPLE_DOCUMENTS / max(texts.count(), 1))

    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(list(_sets(batch, words))).view(np.int64))], ["shingle"])

    counts = map_arrow(texts.sample(fraction=fraction, seed=3), shingles, "shingle long").groupBy("shingle").count()
    rows = counts.filter("count > 1").orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toArrow()
    common, weight = rows.column("shingle").to_numpy().view(np.uint64), rows.column("count").to_numpy()
    order = np.argsort(common)
    return common[order], weight[order]


def _near_sizes(group: np.ndarray, size: np.ndarray, percent: int) -> Iterator[Pairs]:
    """Pairs of rows in the same group whose sizes allow the similarity, for rows sorted by group and size."""
    rows = np.arange(len(group))
    step = 1
    while len(rows := rows[rows + step < len(group)]):
        near = (group[rows] == group[rows + step]) & (100 * size[rows] >= percent * size[rows + step])
        rows = rows[near]
        yield rows, rows + step
        step += 1


def _may_link(n: np.ndarray, m: np.ndarray, different: np.ndarray, percent: int) -> np.ndarray:
    overlap = (n + m - different) // 2
    return 100 * overlap >= percent * (n + m - overlap)


class _Bitmaps:
    """Bitmaps of rows by width; each is also folded to half its width to meet smaller sets."""

    def __init__(self, bits: pa.BinaryArray):
        ends = np.frombuffer(bits.buffers()[1], np.int32)[bits.offset : bits.offset + len(bits) + 1].astype(np.int64) // 8
        words = np.frombuffer(bits.buffers()[2], np.uint8)[: 8 * ends[-1]].view(np.uint64)
        self.width, self.place, self.held = np.diff(ends), np.zeros((2, len(bits)), dtype=np.int64), {}
        found: dict[int, list[np.ndarray]] = {}
        for width in np.unique(self.width).tolist():
            rows = np.flatnonzero(self.width == width)
            whole = words[ends[rows][:, None] + np.arange(width)]
            for level, part in enumerate((whole, whole[:, : width // 2] ^ whole[:, width // 2 :])):
                held = found.setdefault(part.shape[1], [])
                self.place[level, rows] = sum(map(len, held)) + np.arange(len(rows))
                held.append(part)
        while found:
            width, parts = found.popitem()
            self.held[width] = np.concatenate(parts)

    def different(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of bits in which the rows differ; sizes of a pair are within a factor of two."""
        narrow = np.minimum(self.width[left], self.width[right])
        out = np.zeros(len(left), dtype=np.int64)
        for width in np.unique(narrow):
            at = np.flatnonzero(narrow == width)
            for part in np.array_split(at, len(at) * int(width) // 4_000_000 + 1):
                a, b = (self.held[width][self.place[(self.width[x[part]] != width).astype(int), x[part]]] for x in (left, right))
                out[part] = np.bitwise_count(a ^ b).sum(1)
        return out


def _root(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def _forest(parent: list[int], ids: np.ndarray) -> pa.RecordBatch:
    roots = np.array([_root(parent, x) for x in range(len(parent))], dtype=np.int64)
    rows = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(ids[roots[rows]])], ["a", "b"])


def _candidates(percent: int):
    """Spanning forest of the pairs in each tile whose bitmaps allow the similarity."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        tile, size, ids = (table.column(n).to_numpy() for n in ("tile", "n", "id"))
        order = np.lexsort((ids, size, tile))
        tile, size, ids = tile[order], size[order], ids[order]
        maps = _Bitmaps(pa.concat_arrays(table.column("bits").chunks).take(pa.array(order)))
        parent = list(range(len(ids)))
        for left, right in _near_sizes(tile, size, percent):
            ok = _may_link(size[left], size[right], maps.different(left, right), percent)
            for a, b in zip(left[ok].tolist(), right[ok].tolist()):
                a, b = _root(parent, a), _root(parent, b)
                if a != b:
                    parent[max(a, b)] = min(a, b)
        yield _forest(parent, ids)

    return run


def _links(words: int, percent: int):
    """Spanning forest of the pairs in one tile that are similar enough."""

    def run(table: pa.Table) -> pa.Table:
        ids, found = [], []
        for batch in slices(table.select(["id", "data"]).combine_chunks().to_batches(), "data"):
            ids.extend(batch.column("id").to_pylist())
            found.extend(_sets(batch, words))
        order = sorted(range(len(ids)), key=lambda x: (len(found[x]), ids[x]))
        ids, found = np.array([ids[x] for x in order], dtype=np.int64), [found[x] for x in order]
        size = np.array([len(x) for x in found], dtype=np.int64)
        maps, parent = _Bitmaps(pa.array([bitmap(x).tobytes() for x in found], pa.binary())), list(range(len(ids)))
        for left, right in _near_sizes(np.zeros(len(ids), np.int64), size, percent):
            ok = _may_link(size[left], size[right], maps.different(left, right), percent)
            for a, b in zip(left[ok].tolist(), right[ok].tolist()):
                x, y = _root(parent, a), _root(parent, b)
                if x == y:
                    continue
                at = np.minimum(np.searchsorted(found[b], found[a]), len(found[b]) - 1)
                shared = int((found[b][at] == found[a]).sum())
                if 100 * shared >= percent * (len(found[a]) + len(found[b]) - shared):
                    parent[max(x, y)] = min(x, y)
        return pa.Table.from_batches([_forest(parent, ids)])

    return run


def _tiles(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Give each row the tiles of its group: one for a small group, else one per pair of blocks that it is in."""
    blocks = rows.groupBy(key).agg(F.count("*").alias("rows")).filter(F.col("rows") > 2 * most).select(key, F.ceil(F.col("rows") / most).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = rows.join(blocks, key, "left").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    return dealt.withColumn("tile", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))).drop("blocks", "own", "other", key)


def _meetings(percent: int):
    """Rows whose shingle also leads another set of a size close enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        shingle, size, ids = (table.column(n).to_numpy() for n in ("shingle", "n", "id"))
        order = np.lexsort((size, shingle))
        shingle, size, ids = shingle[order], size[order], ids[order]
        near = (shingle[1:] == shingle[:-1]) & (100 * size[:-1] >= percent * size[1:])
        rows = np.append(near, False) | np.insert(near, 0, False)
        yield pa.RecordBatch.from_arrays([pa.array(shingle[rows]), pa.array(ids[rows])], ["shingle", "id"])

    return run


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by ``100 * shared >= percent * all`` of their shingles.

    Words are lower-cased (A-Z) and cut at ASCII white space. A text with fewer than
    ``words`` words is a single shingle; a null text or one without words has none and
    links with nothing. Returns one row per input row: ``id``, ``n_shingles`` and
    ``component``, the smallest id that links lead to. Rows that share an id must be
    copies; a row without an id is known by a fingerprint of its text. An empty table
    gives an empty result.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50")
    key = F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text_column))
    texts = documents.select(key.alias("id"), text_bytes(text_column).alias("data"))
    features = written(map_arrow(texts, _features(words, percent, *_common_shingles(texts, words)), "id long, n long, print long, bits binary, leading array<long>"))
    equal = features.filter("n > 0").groupBy("print", "n").agg(F.min("id").alias("first"))
    first = features.join(equal.select(F.col("first").alias("id")), "id").dropDuplicates(["id"])
    leading = first.select("id", "n", F.explode("leading").alias("shingle"))
    ranges = partitions(documents)
    met = written(map_arrow(leading.repartition(ranges, "shingle"), _meetings(percent), "shingle long, id long"))
    tiles = _tiles(met.join(first.select("id", "n", "bits"), "id"), "shingle", TILE_ROWS)
    groups = components(map_arrow(tiles.repartition(ranges, "tile"), _candidates(percent), "a long, b long"))
    exact = _tiles(texts.join(groups, "id"), "component", TEXT_ROWS).groupBy("tile").applyInArrow(_links(words, percent), "a long, b long")
    linked = components(exact).select(F.col("id").alias("first"), "component")
    classes = equal.join(linked, "first", "left").select("print", "n", F.coalesce("component", "first").alias("component"))
    return features.select("id", "n", "print").join(classes, ["print", "n"], "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def similar_documents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
