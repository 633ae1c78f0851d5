"""Removal of long strings that a corpus repeats, found by sorting suffixes.

A byte goes when a string of ``window`` bytes that covers it also starts anywhere
else, in the same document or another. Sorting a suffix for every byte of a corpus
would move hundreds of times its size, so suffixes are sorted in two steps and no
repeated string is lost:

1. Every start belongs to an anchor: the position with the smallest hash among the
   next ``spacing`` ones. Equal strings have equal anchors at the same distance, so
   one suffix per anchor stands for all starts that belong to it. A suffix is written
   as two tokens, fingerprints of the text that all those starts share and of all the
   text they cover. Splitters sampled from the corpus deal the suffixes into ranges
   of leading tokens; each range is sorted by multikey quicksort, and neighbours are
   compared. Equal in both tokens: all their starts repeat. Unique in the first:
   none does. The few suffixes between, and those at the edges of a range, which may
   have neighbours beyond it, go on.
2. For these every single start becomes a suffix of two tokens that cover exactly
   ``window`` bytes. Sorted the same way, equal neighbours are the repeats.

A passage that a third of all documents share is dealt over many ranges in the first
step and is reduced to one suffix per distinct surrounding text before the second.

Passages measured in words are found the same way, in texts written as one fingerprint
of fixed size per word: so many words are then a window of so many bytes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.columns import map_arrow, partitions, signed, slices, text_bytes, written
from roastline.llm.shingles import word_hashes

WINDOW = 400
SPACING = 112
#: Bytes hashed to choose anchors.
GRAM = 8
#: Bytes of a word's fingerprint where passages are measured in words.
WORD_BYTES = 4
#: Most documents, and suffixes for each range, that the splitters are sampled from.
SAMPLE_DOCUMENTS, SAMPLE_SUFFIXES = 4000, 60

Records = Iterable[pa.RecordBatch]
Splitters = list[tuple[int, int, int, int]]
#: What becomes of the texts before they are searched, in the same Python stage.
View = Callable[[Records], Records]


def anchors(data: bytes, window: int, spacing: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text of at least ``window`` bytes, and the first and last start that belong to each."""
    starts = len(data) - window + 1
    mix = np.uint64(0x9E3779B97F4A7C15)
    h = (np.frombuffer(data, np.uint8)[: starts + spacing + GRAM - 2].astype(np.uint64) + np.uint64(1)) * mix
    for step in (1, 2, 4):
        h = (h[:-step] ^ (h[:-step] >> np.uint64(31))) * mix + (h[step:] >> np.uint64(step))
    h *= mix
    low = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    covered = 1
    while covered < spacing:
        step = min(covered, spacing - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], starts) - 1
    return anchor[first], first, last


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Row order by several keys: quicksort by the first, then only rows still tied by the next."""
    order = np.argsort(keys[0])
    group = np.cumsum(np.diff(keys[0][order], prepend=keys[0][order[:1]]) != 0)
    for key in keys[1:]:
        tied = np.flatnonzero(np.bincount(group)[group] > 1) if len(group) else group
        if not len(tied):
            break
        rows = order[tied]
        order[tied] = rows[np.lexsort((key[rows], group[tied]))]
        group = np.cumsum((np.diff(group, prepend=0) != 0) | (np.diff(key[order], prepend=key[order[:1]]) != 0))
    return order


def _suffixes(window: int, spacing: int, splitters: Splitters):
    """One suffix per anchor, with the range that its leading tokens fall into."""
    shared, fingerprint = window - spacing + 1, xxhash.xxh3_64_intdigest
    edges = np.array([s[0] for s in splitters], dtype=np.int64)

    def run(batches: Records) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for key, data in zip(batch.column("id").to_pylist(), batch.column("data").to_pylist()):
                if len(data) < window:
                    continue
                anchor, first, last = anchors(data, window, spacing)
                at, begin, end = anchor.tolist(), first.tolist(), last.tolist()
                lead = signed([fingerprint(data[p : p + shared]) for p in at])
                span = signed([fingerprint(data[a : b + window], p - a) for p, a, b in zip(at, begin, end)])
                for column, values in zip(columns, (np.full(len(at), key), first, last, lead, span)):
                    column.append(values)
            if not columns[0]:
                continue
            ids, first, last, lead, span = map(np.concatenate, columns)
            bucket = np.searchsorted(edges, lead, "right")
            for row in np.flatnonzero(np.isin(lead, edges)).tolist():
                bucket[row] = bisect_right(splitters, (lead[row], span[row], ids[row], first[row]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(lead), pa.array(span), pa.array(bucket.astype(np.int32))],
                ["id", "first", "last", "lead", "span", "bucket"],
            )

    return run


def _columns(batches: Records, names: list[str]) -> list[np.ndarray]:
    batches = list(batches)
    return [np.concatenate([b.column(n).to_numpy() for b in batches]) if batches else np.empty(0, np.int64) for n in names]


def _compare_suffixes(batches: Records) -> Iterator[pa.RecordBatch]:
    """Sort one range. ``whole`` rows: all starts repeat. Others: each start must be looked at."""
    lead, span, ids, first, last = _columns(batches, ["lead", "span", "id", "first", "last"])
    if not len(lead):
        return
    order = multikey_order([lead, span])
    lead, span, ids, first, last = (x[order] for x in (lead, span, ids, first, last))
    new_group = np.diff(lead, prepend=lead[0]) != 0
    new_run = new_group | (np.diff(span, prepend=span[0]) != 0)
    new_run[0] = True
    group, run = np.cumsum(new_group), np.cumsum(new_run) - 1
    whole = np.bincount(run)[run] > 1
    open_group = np.bincount(group[new_run]) > 1
    open_group[[0, -1]] = True
    single = new_run & open_group[group]
    rows = np.concatenate([np.flatnonzero(whole), np.flatnonzero(single)])
    flag = np.arange(len(rows)) < whole.sum()
    yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(first[rows]), pa.array(last[rows]), pa.array(flag)], ["id", "first", "last", "whole"])


def _starts(window: int, ranges: int):
    """Every start of the given stretches as a suffix of exactly ``window`` bytes."""
    fingerprint = xxhash.xxh3_128_intdigest
    low = (1 << 64) - 1

    def run(batches: Records) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data", 1 << 20):
            ids, starts, lead, rest = [], [], [], []
            for key, data, stretches in zip(*(batch.column(n).to_pylist() for n in ("id", "data", "stretches"))):
                own = sorted({s for x in stretches for s in range(x["first"], x["last"] + 1)})
                found = [fingerprint(data[s : s + window]) for s in own]
                ids.extend(repeat(key, len(own)))
                starts.extend(own)
                lead.extend(x >> 64 for x in found)
                rest.extend(x & low for x in found)
            lead = np.array(lead, dtype=np.uint64)
            bucket = ((lead >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
            rest = (np.array(rest, dtype=np.uint64) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(lead.view(np.int64)), pa.array(rest), pa.array(bucket)],
                ["id", "first", "lead", "rest", "bucket"],
            )

    return run


def _compare_starts(batches: Records) -> Iterator[pa.RecordBatch]:
    lead, rest, ids, first = _columns(batches, ["lead", "rest", "id", "first"])
    if not len(lead):
        return
    order = multikey_order([lead, rest])
    lead, rest = lead[order], rest[order]
    equal = (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1])
    rows = order[np.append(equal, False) | np.insert(equal, 0, False)]
    yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(first[rows])], ["id", "first"])


def _word_starts(data: bytes) -> np.ndarray:
    """Where each word of a text starts, the first one with the white space before it, and where the text ends."""
    return np.concatenate([[0], word_hashes(np.frombuffer(data, np.uint8))[0][1:], [len(data)]])


def _cut(window: int, words: int | None):
    """Remove what the repeated starts cover from each text."""

    def run(batches: Records) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            kept, removed, spans = [], [], []
            for data, starts in zip(batch.column("data").to_pylist(), batch.column("starts")):
                if not starts.is_valid or not len(starts.values):
                    kept.append(data), removed.append(0), spans.append(0)
                    continue
                first, last = (starts.values.field(n).to_numpy().astype(np.int64) for n in ("first", "last"))
                begin, end = first, last + window
                if words and (counted := starts.values.field("in_words").to_numpy(zero_copy_only=False)).any():
                    places = _word_starts(data)
                    begin, end = first.copy(), end.copy()
                    begin[counted], end[counted] = places[first[counted]], places[last[counted] + words]
                order = np.argsort(begin)
                begin, end = begin[order], np.maximum.accumulate(end[order])
                new = np.append(True, begin[1:] > end[:-1])
                begin, end = begin[new], end[np.append(new[1:], True)]
                edges = [0, *np.stack([begin, end], 1).ravel().tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(int((end - begin).sum())), spans.append(len(begin))
            arrays = [*(batch.column(n) for n in batch.schema.names if n not in ("data", "starts")), batch.column("data"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, [*(n for n in batch.schema.names if n not in ("data", "starts")), "data", "kept", "n_removed", "n_spans"])

    return run


def _as_they_are(batches: Records) -> Records:
    return batches


def _after(view: View, function):
    return lambda batches: function(view(batches))


def sampled_splitters(texts: DataFrame, window: int, spacing: int, ranges: int, view: View = _as_they_are) -> Splitters:
    """Splitters between ranges of about equal size; a very frequent token gets several."""
    total = texts.count()
    sample = texts.sample(fraction=min(1.0, SAMPLE_DOCUMENTS / max(total, 1)), seed=7)
    found = map_arrow(sample, _after(view, _suffixes(window, spacing, [])), "id long, first int, last int, lead long, span long, bucket int")
    drawn = found.orderBy(F.xxhash64("lead", "span", "id", "first")).limit(SAMPLE_SUFFIXES * ranges).collect()
    keys = sorted((r["lead"], r["span"], r["id"], r["first"]) for r in drawn)
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def repeated_starts(texts: DataFrame, window: int = WINDOW, spacing: int = SPACING, view: View = _as_they_are) -> DataFrame:
    """Stretches ``first``..``last`` of starts whose ``window`` bytes also start elsewhere.

    ``texts`` has ``id`` (long) and ``data`` (binary). Rows that share an id are copies.
    ``view`` may replace ``data`` or leave out rows.
    """
    if window < spacing + GRAM:
        raise ValueError(f"a window must have at least {spacing + GRAM} bytes")
    ranges = partitions(texts)
    splitters = sampled_splitters(texts, window, spacing, ranges, view)
    suffixes = map_arrow(texts, _after(view, _suffixes(window, spacing, splitters)), "id long, first int, last int, lead long, span long, bucket int")
    compared = written(
        map_arrow(suffixes.repartitionById(ranges, "bucket"), _compare_suffixes, "id long, first int, last int, whole boolean")
    )
    stretches = compared.filter("NOT whole").groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("stretches"))
    starts = map_arrow(texts.join(stretches, "id"), _after(view, _starts(window, ranges)), "id long, first int, lead long, rest int, bucket int")
    single = map_arrow(starts.repartitionById(ranges, "bucket"), _compare_starts, "id long, first int")
    return compared.filter("whole").select("id", "first", "last").unionByName(single.withColumn("last", F.col("first")))


def _word_texts(batches: Records) -> Iterator[pa.RecordBatch]:
    """Each text as the fingerprints of its words, one after another."""
    for batch in slices(batches, "data"):
        texts = batch.column("data").to_pylist()
        start, word = word_hashes(np.frombuffer(b"\n".join(texts) + b"\n", np.uint8))
        ends = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts]))
        parts = np.split((word >> np.uint64(32)).astype(np.uint32), ends[:-1])
        yield batch.set_column(batch.schema.get_field_index("data"), "data", pa.array([p.tobytes() for p in parts], pa.binary()))


def _with_long_words(window: int, words: int):
    """Texts in which some ``window`` bytes hold fewer than ``words`` whole words."""

    def run(batches: Records) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            keep = []
            for data in batch.column("data").to_pylist():
                # So many words and the one cut off before them; a text's edges count as words.
                places = np.concatenate([np.zeros(1, np.int64), _word_starts(data), np.full(words, len(data))])
                keep.append(len(data) >= window and bool((places[words + 1 :] - places[: -words - 1] >= window).any()))
            yield batch.filter(pa.array(keep, pa.bool_()))

    return run


def repeated_passages(texts: DataFrame, words: int, window: int = WINDOW, spacing: int = SPACING) -> DataFrame:
    """Starts of ``words`` words (``in_words``, counted in words) or ``window`` bytes that also start elsewhere.

    Words are parted by white space and compared without regard to the case of A-Z. The
    bytes are only compared in texts that have as many bytes with fewer words.
    """
    found = repeated_starts(texts, WORD_BYTES * words, min(spacing, WORD_BYTES * words // 2), _word_texts)
    whole = found.selectExpr("id", f"int(ceil(first / {WORD_BYTES})) AS first", f"int(floor(last / {WORD_BYTES})) AS last", "true AS in_words").filter("first <= last")
    return whole.unionByName(repeated_starts(texts, window, spacing, _with_long_words(window, words)).withColumn("in_words", F.lit(False)))


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, spacing: int = SPACING, words: int | None = None) -> DataFrame:
    """Each row of ``documents`` with its text before and after the removal of repeated strings.

    Returns ``row`` (a struct of the other columns), ``data`` (the text as UTF-8 bytes),
    ``kept`` (the bytes left), ``n_removed`` and ``n_spans`` (maximal removed runs), one
    row per input row. A null
    text is empty; texts under ``window`` bytes are only cut by ``words``. Rows that share an id must
    be copies of each other, and then count as repeats; a row without an id is known by
    its text. An empty table gives an empty result. With ``words``, strings of so many
    words go as well, however few bytes they have.
    """
    key = F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text_column))
    texts = documents.select(key.alias("id"), text_bytes(text_column).alias("data"))
    found = repeated_passages(texts, words, window, spacing) if words else repeated_starts(texts, window, spacing)
    starts = found.groupBy("id").agg(F.collect_list(F.struct(*(c for c in found.columns if c != "id"))).alias("starts"))
    rows = documents.select(key.alias("id"), F.struct(*(c for c in documents.columns if c != text_column)).alias("row"), text_bytes(text_column).alias("data"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, data binary, kept binary, n_removed long, n_spans long"
    return map_arrow(rows.join(starts, "id", "left").drop("id"), _cut(window, words), schema)


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of strings of 400 bytes that repeat leaves of every document."""
    cut = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select(
        "row.doc_id", F.length("data").cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
