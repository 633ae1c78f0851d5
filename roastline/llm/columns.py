"""Small helpers that several corpus operators share: text as bytes, Arrow slices, written tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roastline.functions.shipping import ship_package
from roastline.functions.storage import checkpoint_dir

#: Text bytes that a Python stage works on at a time.
SLICE_BYTES = 1 << 20


def text_bytes(column: str | Column) -> Column:
    """UTF-8 bytes of a text column; null is empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def runs(ends: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``limit`` bytes each; ``ends`` holds 0 and the running total of the rows' sizes."""
    at = 0
    while at < len(ends) - 1:
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield at, end
        at = end


def text_runs[T: (bytes, str | None)](texts: Sequence[T], limit: int = SLICE_BYTES) -> Iterator[Sequence[T]]:
    """The same for a sequence of texts, measured in characters, or in bytes if they are encoded."""
    for at, end in runs(np.cumsum([0, *(len(t or "") for t in texts)]), limit):
        yield texts[at:end]


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose ``column`` (binary, no nulls) has about ``limit`` bytes."""
    for batch in batches:
        values = batch.column(column)
        if len(values):
            ends = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
            for at, end in runs(ends.astype(np.int64), limit):
                yield batch.slice(at, end - at)


def signed(values: list[int] | np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed integers that Spark stores."""
    return np.array(values, dtype=np.uint64).view(np.int64)


def map_arrow(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``DataFrame.mapInArrow`` with this package made importable on the executors.

    A worker gives Arrow's unused memory back after each task, as it stays for later ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def written(df: DataFrame) -> DataFrame:
    """Write to a new Parquet folder in the shared checkpoint folder and read it back.

    Later steps then start from files that survive the loss of any executor, and
    nothing before them is computed twice.
    """
    spark = df.sparkSession
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def partitions(df: DataFrame) -> int:
    """Number of shuffle partitions the session asks for."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(df: DataFrame, column: str = "text", limit: int = 64 << 20) -> int:
    """Enough partitions for about ``limit`` bytes of a text column in each, and no fewer than the session asks for."""
    total = df.agg(F.sum(F.octet_length(F.col(column).cast("string")))).first()[0] or 0
    return max(partitions(df), -(-total // limit))
