"""Binary files of token ids, for training jobs that read a corpus as one long sequence.

A file is a run of blocks. Each block ranks its ids by frequency and stores the ranks
in as many whole bytes as they need, one for the most frequent 256, with the lengths in
separate control bytes, four to a byte. Decoding looks the control bytes up in a table
and gathers all ranks at once with numpy. A block also names its documents and how many
ids each has, and its own place in the order of the corpus.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roastline.functions.storage import checkpoint_dir
from roastline.llm.columns import map_arrow, partitions, text_runs, written

VOCABULARY = "word_bpe_49k.json"
#: Closes every document.
END = 1
#: Ids in a block, and blocks in a file.
BLOCK_TOKENS, FILE_BLOCKS = 4_000_000, 8
#: Most words whose ids a Python worker remembers.
REMEMBERED = 400_000

_HEADER = struct.Struct("<4sIIQQQQ")
_MAGIC = b"TKB1"
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8)
_MASKS = np.array([0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)
_NO_ID = -(2**63)


def pack_block(part: int, place: int, documents: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One block of documents with ``counts`` ids each."""
    known, at, often = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-often, kind="stable")
    rank = np.empty(len(known), np.uint32)
    rank[order] = np.arange(len(known), dtype=np.uint32)
    ranks = rank[at]
    length = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    four = np.pad(length, (0, -len(length) % 4)).reshape(-1, 4)
    control = (four << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= length[:, None]]
    header = _HEADER.pack(_MAGIC, part, place, len(documents), len(known), len(ids), len(data))
    return header + documents.astype("<i8").tobytes() + counts.astype("<i8").tobytes() + known[order].astype("<u4").tobytes() + control.tobytes() + data.tobytes()


def unpack_blocks(content: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Part, place, documents, counts and ids of every block of a file."""
    at = 0
    while at < len(content):
        magic, part, place, documents, known, total, size = _HEADER.unpack_from(content, at)
        if magic != _MAGIC:
            raise ValueError(f"no block of token ids at byte {at}")
        at += _HEADER.size
        names = np.frombuffer(content, "<i8", documents, at)
        counts = np.frombuffer(content, "<i8", documents, at := at + 8 * documents)
        table = np.frombuffer(content, "<u4", known, at := at + 8 * documents)
        control = np.frombuffer(content, np.uint8, -(-total // 4), at := at + 4 * known)
        at += len(control)
        length = _LENGTHS[control].ravel()[:total]
        starts = np.cumsum(length, dtype=np.int64) + np.arange(total) - length
        padded = content[at : at + size] + b"\0\0\0"
        words = np.ndarray(size, "<u4", padded, strides=(1,)) if size else np.empty(0, np.uint32)
        yield part, place, names, counts, table[words[starts] & _MASKS[length]]
        at += size + 1


class WordIds(dict):
    """Ids of words between spaces, as bytes. Ids never reach across white space."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.type = "<u2" if self.tokenizer.get_vocab_size() <= 65536 else "<u4"

    def _encode(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self[word] = np.array(found.ids, dtype=self.type).tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode the words that are missing; a letter parts a word from the stop or comma that ends it."""
        if len(self) + len(words) > REMEMBERED:
            self.clear()
        missing = [w for w in words if w not in self]
        ended = [w for w in missing if w[-1:] in (".", ",") and w[-2:-1].isalpha()]
        self._encode(list({w for w in missing if not (w[-1:] in (".", ",") and w[-2:-1].isalpha())} | {w[:-1] for w in ended if w[:-1] not in self} | {".", ","}))
        for word in ended:
            self[word] = self[word[:-1]] + self[word[-1]]


@lru_cache(2)
def _word_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def _tokenize(vocabulary: str, end: int, edges: np.ndarray):
    """Ids of each text, compressed for the way to the range of ids that the document falls into."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, codec = _word_ids(vocabulary), pa.Codec("zstd", 1)
        close = np.array([end], words.type).tobytes()
        for batch in batches:
            at = 0
            for run in text_runs(batch.column("text").to_pylist()):
                names, at = batch.column("id").slice(at, len(run)), at + len(run)
                texts = [(t or "").replace("\n", " ").split(" ") for t in run]
                words.learn(set().union(*texts))
                found = [b"".join(map(words.__getitem__, t)) + close for t in texts]
                size = np.array([len(x) for x in found], dtype=np.int64)
                packed = [codec.compress(x, asbytes=True) for x in found]
                bucket = np.searchsorted(edges, names.to_numpy(), "right").astype(np.int32)
                yield pa.RecordBatch.from_arrays([names, pa.array(size), pa.array(packed, pa.binary()), pa.array(bucket)], ["id", "size", "packed", "bucket"])

    return run


def _blocks(kind: str):
    """Blocks of one range of documents, in order."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, place, part = pa.Codec("zstd", 1), 0, 0
        names: list[int] = []
        found: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            counts = np.array([len(x) for x in found], dtype=np.int64)
            packed = pack_block(part, place, np.array(names, dtype=np.int64), counts, np.concatenate(found))
            return pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["block"])

        held = 0
        for batch in batches:
            for name, size, packed, part in zip(*(batch.column(n).to_pylist() for n in ("id", "size", "packed", "bucket"))):
                found.append(np.frombuffer(codec.decompress(packed, size, asbytes=True), kind))
                names.append(name)
                held += len(found[-1])
                if held >= BLOCK_TOKENS:
                    yield block()
                    names, found, held, place = [], [], 0, place + 1
        if names:
            yield block()

    return run


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", end: int = END) -> None:
    """Encode whole texts and write them to a new folder in ascending order of their ids.

    ``vocabulary`` is the content of a tokenizer file. A null text has no ids but the
    one that ends every document. Rows without an id come first; repeated rows are
    written as often as they occur. An empty table gives a folder without blocks.
    """
    ranges = partitions(documents)
    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_column).cast("string").alias("text"))
    cuts = rows.select(F.percentile_approx("id", [k / ranges for k in range(1, ranges)], 100 * ranges)).first()[0] if ranges > 1 else None
    edges = np.unique(np.array(cuts or [], dtype=np.int64))
    found = map_arrow(rows, _tokenize(vocabulary, end, edges), "id long, size long, packed binary, bucket int")
    ordered = found.repartitionById(ranges, "bucket").sortWithinPartitions("id")
    blocks = map_arrow(ordered, _blocks(_word_ids(vocabulary).type), "block binary")
    blocks.select(F.col("block").cast("string")).write.option("maxRecordsPerFile", FILE_BLOCKS).text(folder)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            for part, place, names, counts, ids in unpack_blocks(content.as_py()):
                ends = np.cumsum(counts)
                data = ids.astype("<u4").tobytes()
                for at in range(0, len(names), 2000):
                    start, end = (ends - counts)[at : at + 2000], ends[at : at + 2000]
                    arrays = [
                        pa.array(np.full(len(start), part), pa.int32()), pa.array(np.full(len(start), place), pa.int32()),
                        pa.array(names[at : at + 2000], mask=names[at : at + 2000] == _NO_ID), pa.array(start),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(start.tolist(), end.tolist())], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(arrays, ["part", "place", "id", "start", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder: ``id``, ``ids`` (little-endian unsigned 32-bit integers), and where they are.

    ``start`` counts the ids before the document in its block; blocks follow each other
    by ``part`` and ``place``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).filter("length > 0")
    return map_arrow(files.select("content"), _read, "part int, place int, id long, start long, ids binary")


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of every document's ids in the files written for the corpus."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    folder = os.path.join(checkpoint_dir(spark), f"tokens-{uuid.uuid4().hex}")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, vocabulary)
    found = read_token_files(spark, folder)
    rows = written(found.select("part", "place", "id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
    blocks = rows.groupBy("part", "place").agg(F.sum("n_tokens").alias("total"))
    before = blocks.select("part", "place", (F.sum("total").over(Window.orderBy("part", "place")) - F.col("total")).alias("before"))
    return rows.join(before, ["part", "place"]).select(F.col("id").alias("doc_id"), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
