"""Byte-pair encoding and decoding of texts as a reduction over a tree.

The encodings of two neighbouring stretches of bytes are joined by encoding anew a
window around the boundary. It grows until the tokens next to it are stable: two
neighbours are when their own bytes encode to just these two, and a sequence in which
all neighbours are stable is the encoding of the whole. With this operation encodings
form a monoid, so a stretch of any length is encoded by halves, in linear memory and
without one merge queue over all of it. Decoding concatenates up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from roastline.llm.columns import map_arrow, slices, text_bytes

RANKS = "byte_bpe_50k.tiktoken"
#: Each match is encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest stretch in bytes that is encoded without halving.
LEAF = 6
#: So many pieces later, ids that were not needed again are forgotten.
REMEMBERED = 150_000
#: Ids that are decoded without halving.
DECODE_LEAF = 8192


class PairEncoder(dict):
    """Ids of text pieces as little-endian bytes, looked up by piece and encoded when missing."""

    def __init__(self, ranks: bytes):
        super().__init__()
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.tokens = {rank: token for token, rank in table.items()}
        self._merge = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})._core_bpe.encode_single_piece
        self._older: dict[str, bytes] = {}
        self.stable = lru_cache(100_000)(self._stable)

    def _stable(self, left: int, right: int) -> bool:
        return self._merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of the bytes of both encodings, one after the other."""
        if not left or not right:
            return left + right
        before, after = len(left) - 1, 1
        while True:
            window = self._merge(b"".join(self.tokens[x] for x in left[before:] + right[:after]))
            left_done = before == 0 or self.stable(left[before - 1], window[0])
            right_done = after == len(right) or self.stable(window[-1], right[after])
            if left_done and right_done:
                return left[:before] + window + right[after:]
            if not left_done:
                before = max(0, 2 * before - len(left))
            if not right_done:
                after = min(len(right), 2 * after)

    def encode(self, data: bytes) -> list[int]:
        """Encoding of one piece."""
        if len(data) <= LEAF:
            return self._merge(data) if data else []
        half = len(data) // 2
        return self.join(self.encode(data[:half]), self.encode(data[half:]))

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.pop(piece, None)
        if ids is None:
            ids = np.array(self.encode(piece.encode()), dtype="<u4").tobytes()
        if len(self) >= REMEMBERED:
            self._older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def forget(self) -> None:
        self._older.clear()
        self.clear()

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= DECODE_LEAF:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


_split = regex.compile(SPLIT)


@lru_cache(2)
def _encoder(ranks: bytes) -> PairEncoder:
    return PairEncoder(ranks)


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _encode(ranks: bytes, decode: bool):
    """Replace texts by their ids, and by what these decode to."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in slices(batches, "data"):
            texts = (text.decode(errors="replace") for text in batch.column("data").to_pylist())
            ids = [b"".join(map(encoder.__getitem__, _split.findall(text))) for text in texts]
            arrays = [*(batch.column(n) for n in batch.schema.names if n != "data"), pa.array(ids, pa.binary())]
            if decode:
                arrays.append(pa.array([encoder.decode(np.frombuffer(x, "<u4")) for x in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays(arrays, [f"c{i}" for i in range(len(arrays))])
        encoder.forget()

    return run


def encode_texts(documents: DataFrame, ranks: bytes, text_column: str = "text", decode: bool = False) -> DataFrame:
    """Every row with the ids of its text in place of the text.

    ``ids`` are little-endian unsigned 32-bit integers; with ``decode``, ``decoded`` has the
    UTF-8 bytes that they give back. Both replace columns of these names. A null text is
    empty and has no ids. Repeated rows, rows with nulls and empty tables come out as they are.
    """
    new = ["ids", "decoded"][: 1 + decode]
    others = [c for c in documents.columns if c not in (text_column, *new)]
    rows = documents.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)), text_bytes(text_column).alias("data"))
    fields = [StructField(f"c{i}", documents.schema[c].dataType) for i, c in enumerate(others)]
    fields += [StructField(f"c{len(others) + i}", BinaryType()) for i in range(len(new))]
    return map_arrow(rows, _encode(ranks, decode), StructType(fields)).toDF(*others, *new)


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of what they decode to."""
    ranks = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(documents, ranks, decode=True).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
