"""Nearest vectors by one-bit codes with error bounds.

Every vector is turned by the same random rotation and kept as the signs of its
coordinates, with its length and the inner product between the vector and its code.
From these, inner products with a query are estimated by counting bits, and a bound on
the error of the estimate follows from the two scalars. Only vectors whose bound allows
them among the nearest are compared exactly. Queries and vectors meet in blocks of
bounded size, each of which returns its nearest few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastline.functions.shipping import ship_package

NEAREST = 10
#: Bits of a code, at least; shorter vectors are padded with zeros before the rotation.
BITS = 256
#: Bits to which the rotated queries are rounded.
QUERY_BITS = 6
#: Width of the error bound in standard deviations.
DEVIATIONS = 4.0
#: Queries and vectors in a block.
QUERY_ROWS, VECTOR_ROWS = 1024, 16_384


def rotation(size: int, bits: int, seed: int = 17) -> np.ndarray:
    """Random orthonormal rows that turn a vector of ``size`` into one of ``bits`` coordinates."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, size)))[0].T


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and inner products of unit vectors with their codes."""
    length = np.linalg.norm(vectors, axis=1)
    turned = (vectors / length[:, None]) @ turn
    codes = np.packbits(turned > 0, axis=1, bitorder="little").view(np.uint64)
    return codes, length, np.abs(turned).sum(1) / np.sqrt(turn.shape[1])


def estimate(codes: np.ndarray, agreement: np.ndarray, query: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of unit vectors with a unit query, and the bound on their errors."""
    bits = turn.shape[1]
    turned = query @ turn
    low, step = turned.min(), max(np.ptp(turned), 1e-12) / (2**QUERY_BITS - 1)
    whole = np.round((turned - low) / step).astype(np.int64)
    total = np.zeros(len(codes), np.int64)
    for k in range(QUERY_BITS):
        plane = np.packbits((whole >> k & 1).astype(np.uint8), bitorder="little").view(np.uint64)
        total += np.bitwise_count(codes & plane).sum(1, dtype=np.int64) << k
    ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
    signed = 2 * (low * ones + step * total) - (low * bits + step * whole.sum())
    error = DEVIATIONS * (np.sqrt(np.maximum(1 - agreement**2, 0) / (bits - 1)) + step / np.sqrt(12)) / agreement
    return signed / np.sqrt(bits) / agreement, error


def _nearest_in_block(count: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and vectors.num_rows:
            ids, asked = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
            data, wanted = (np.array(t.column("vector").combine_chunks().flatten(), dtype=np.float64).reshape(t.num_rows, -1) for t in (vectors, queries))
            turn = rotation(data.shape[1], -(-max(BITS, data.shape[1]) // 64) * 64)
            codes, length, agreement = encode(data, turn)
            for name, query in zip(asked, wanted):
                size = np.linalg.norm(query)
                product, error = estimate(codes, agreement, query / size, turn)
                square = length**2 + size**2 - 2 * length * size * product
                slack = 2 * length * size * error
                other = ids != name
                upper = np.where(other, square + slack, np.inf)
                limit = np.partition(upper, count - 1)[count - 1] if len(upper) > count else np.inf
                rows = np.flatnonzero(other & (square - slack <= limit))
                score = np.sqrt(((data[rows] - query) ** 2).sum(1))
                best = np.lexsort((ids[rows], score))[:count]
                out.append((np.full(len(best), name), ids[rows][best], score[best]))
        columns = [np.concatenate(x) for x in zip(*out)] or [np.empty(0)] * 3
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return run


def nearest_vectors(vectors: DataFrame, is_query: str, id_column: str = "vec_id", vector_column: str = "embedding", count: int = NEAREST) -> DataFrame:
    """The ``count`` nearest other rows of every row for which the SQL condition ``is_query`` holds.

    Nearness is Euclidean distance, ties go to the smaller id. Vectors that are null, zero,
    or hold nulls, NaN or infinities take no part, nor do rows without an id; vectors of
    different lengths never meet. Of rows that share an id, one counts. Of equal vectors,
    only as many meet a query as it can return. Returns ``query_id``, ``rank`` from 1,
    ``vec_id``, ``score``.
    """
    ship_package(vectors.sparkSession)
    vector = F.col(vector_column).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"), F.expr(is_query).alias("asks")).filter(sound & F.col("vec_id").isNotNull())
    rows = rows.withColumn("size", F.size("vector"))
    asking = rows.filter("asks").dropDuplicates(["vec_id"])
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows.drop("asks").dropDuplicates(["vec_id"]).withColumn("place", F.row_number().over(same)).filter(F.col("place") <= count + 1).drop("place")
    query_blocks, vector_blocks = (max(1, -(-n // most)) for n, most in ((asking.count(), QUERY_ROWS), (rows.count(), VECTOR_ROWS)))
    block = lambda name, n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name)
    every = lambda name, n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
    left = asking.select("vec_id", "vector", "size", block("q", query_blocks), every("v", vector_blocks))
    right = distinct.select("vec_id", "vector", "size", block("v", vector_blocks), every("q", query_blocks))
    found = left.groupBy("size", "q", "v").cogroup(right.groupBy("size", "q", "v")).applyInArrow(_nearest_in_block(count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 100 = 0")
