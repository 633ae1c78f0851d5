"""Fill-in-middle form of texts, put together by a secondary sort.

A text is cut into prefix, middle and suffix at two random units, a unit being a run of
ASCII letters or any other character. Its output moves the middle to the end, with a mark
before each part, so that a model learns to fill the gap. Texts leave their rows as pieces
of a bounded number of units, keyed by document and place in the output. Spark deals the
pieces out by document and sorts them by place (``repartitionAndSortWithinPartitions``),
so a task streams through outputs of any length and holds one piece at a time. Sorted anew
by their place in the text, the same pieces give the text back; they already lie in the
right partition, so this needs no second shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, repeat
from operator import itemgetter

import numpy as np
import xxhash
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.functions.shipping import ship_package
from roastline.llm.columns import partitions_for, text_bytes

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
#: Where each marked part stands in the text.
PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: So many texts in a hundred stay plain, and of the others so many start with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: Most units in a piece.
PIECE_UNITS = 8192
#: Bytes searched at a time for the start of a unit.
BLOCK = 1 << 16

FACTS = "n long, form string, prefix_chars long, middle_chars long"


def _characters(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of every character."""
    return (data & 0xC0) != 0x80


class Units:
    """Places of the units of a text in its UTF-8 bytes."""

    def __init__(self, data: bytes):
        self.size, byte = len(data), np.frombuffer(data, np.uint8)
        letter = ((byte | 32) - np.uint8(97)) < 26
        self._starts = _characters(byte)
        self._starts[1:] &= ~(letter[1:] & letter[:-1])
        blocks = np.add.reduceat(self._starts, np.arange(0, self.size, BLOCK), dtype=np.int64) if data else []
        self._before = np.concatenate([[0], np.cumsum(blocks, dtype=np.int64)])
        self.count = int(self._before[-1])

    def offset(self, unit: int) -> int:
        """First byte of a unit; that after the last is the end of the text."""
        if unit in (0, self.count):
            return self.size if unit else 0
        block = int(np.searchsorted(self._before, unit, "right")) - 1
        return block * BLOCK + int(np.flatnonzero(self._starts[block * BLOCK : (block + 1) * BLOCK])[unit - self._before[block]])


def draws(seed: int, key: int | None) -> list[int]:
    """Four random numbers that a document's id alone decides."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def pieces(key: int | None, data: bytes, seed: int) -> Iterator[tuple[tuple | None, bytes]]:
    """Pieces of a document's output in order; the first comes with what is known of the document."""
    units, (one, other, plain, order) = Units(data), draws(seed, key)
    n = units.count
    first, last = sorted((one % (n + 1), other % (n + 1)))
    prefix, middle, suffix = (PREFIX, 0, first), (MIDDLE, first, last), (SUFFIX, last, n)
    if not data or plain % 100 >= 100 - PLAIN_PERCENT or any(mark in data for mark in PLACES):
        facts, parts = (key, n, "plain", None, None), [(b"", 0, n)]
    else:
        characters = _characters(np.frombuffer(data, np.uint8))
        begin, end = units.offset(first), units.offset(last)
        suffix_first = order % 100 < SUFFIX_FIRST_PERCENT
        facts = (key, n, "spm" if suffix_first else "psm", int(characters[:begin].sum()), int(characters[begin:end].sum()))
        parts = [suffix, prefix, middle] if suffix_first else [prefix, suffix, middle]
    for mark, begin, end in parts:
        edges = [units.offset(k) for k in (*range(begin, end, PIECE_UNITS), end)]
        yield facts, mark + data[edges[0] : edges[min(1, len(edges) - 1)]]
        facts = None
        for start, stop in zip(edges[1:], edges[2:]):
            yield None, data[start:stop]


def _document(key: tuple) -> int:
    return int.from_bytes(key[0][:8])


_key = itemgetter(0)


def _sorted_pieces(documents: DataFrame, id_column: str, text_column: str, seed: int) -> RDD:
    """Pieces of all outputs, each document's together and in order.

    Documents are told apart by id and text; rows alike in both give the same pieces.
    """

    def run(rows: Iterable[tuple[int | None, bytes]]) -> Iterator[tuple]:
        for key, data in rows:
            data = bytes(data)
            row = xxhash.xxh3_128_digest(b"%a:" % key + data)
            for place, piece in enumerate(pieces(key, data, seed)):
                yield (row, place), piece

    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long"), text_bytes(text_column)).rdd
    return rows.mapPartitions(run).repartitionAndSortWithinPartitions(partitions_for(documents, text_column), _document)


def _outputs(records: Iterable[tuple]) -> Iterator[tuple[bytes, tuple, int, Iterator[bytes]]]:
    """Key of each document, what is known of it, its number of equal rows, and its pieces."""
    for row, own in groupby(records, key=lambda record: record[0][0]):
        places = groupby(own, key=_key)
        _, same = next(places)
        _, (facts, text) = next(same)
        copies = 1 + sum(1 for _ in same)
        yield row, facts, copies, chain([text], (next(alike)[1][1] for _, alike in places))


def fill_in_middle(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1) -> DataFrame:
    """The fill-in-middle form of every row's text.

    Returns the id, ``n`` (units of the text), ``form`` (``psm``: prefix, suffix, middle;
    ``spm``: suffix, prefix, middle; ``plain``: the text as it is), ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``. A null text is empty, and empty texts
    and those that hold a mark stay plain. The id decides where a text is cut; rows without
    one are all cut by the same draws. Repeated rows come out as often as they went in.
    """

    def run(records: Iterable[tuple]) -> Iterator[tuple]:
        for _, facts, copies, texts in _outputs(records):
            yield from repeat((*facts, b"".join(texts).decode(errors="replace")), copies)

    found = _sorted_pieces(documents, id_column, text_column, seed).mapPartitions(run)
    return documents.sparkSession.createDataFrame(found, f"`{id_column}` long, {FACTS}, output string", verifySchema=False)


def _digest_outputs(records: Iterable[tuple]) -> Iterator[tuple]:
    """Digest each output as it streams by, and key its pieces by their place in the text."""
    for row, facts, copies, texts in _outputs(records):
        digest, part = hashlib.sha256(), 0
        for i, text in enumerate(texts):
            digest.update(text)
            if facts[2] != "plain" and text[:3] in PLACES:
                part, text = PLACES[text[:3]], text[3:]
            yield (row, part, i), text
        yield (row, -1, 0), (*facts, digest.hexdigest(), copies)


def _digest_texts(records: Iterable[tuple]) -> Iterator[tuple]:
    for _, own in groupby(records, key=lambda record: record[0][0]):
        _, (*facts, copies) = next(own)
        digest = hashlib.sha256()
        for _, text in own:
            digest.update(text)
        yield from repeat((*facts, digest.hexdigest()), copies)


def output_digests(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1) -> DataFrame:
    """The same without ``output``, but with the SHA-256 of it and of the text rebuilt from it.

    No output or text is ever held whole after it left its row.
    """
    arranged = _sorted_pieces(documents, id_column, text_column, seed)
    digested = arranged.mapPartitions(_digest_outputs, preservesPartitioning=True)
    found = digested.repartitionAndSortWithinPartitions(arranged.getNumPartitions(), _document).mapPartitions(_digest_texts)
    return documents.sparkSession.createDataFrame(found, f"`{id_column}` long, {FACTS}, output_sha256 string, restored_sha256 string", verifySchema=False)


def fill_middle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of the fill-in-middle output of every document."""
    return output_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
