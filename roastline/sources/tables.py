"""Typed access to the shop tables stored as Parquet under one folder.

``ShopTables(spark, root)`` reads ``<root>/<name>.parquet`` with the declared schema
(never inferred). Tables whose rows may be redelivered are deduplicated on their
first column; copies are identical rows, so keeping any one of them is exact.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.functions.columns import between_dates
from roastline.sources.schemas import LOOKUPS, REDELIVERED, TABLES, with_defaults


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; filters and projections reach Parquet.

    The files of a table may differ in their columns: Spark fills a column that a file
    lacks with its declared default.
    """
    return spark.read.schema(with_defaults(name)).parquet(table_path(root, name))


def distinct_on_first_column(df: DataFrame) -> DataFrame:
    """Keep one row per first-column value (redelivered copies are identical rows)."""
    return df.dropDuplicates([df.columns[0]])


class ShopTables:
    """The twelve shop tables of one folder, read lazily and cached per instance.

    Attributes are DataFrames named after the tables. ``raw(name)`` gives the stored
    rows including redelivered copies; the attributes give each event id once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        self._replaced: set[str] = set()

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = self.raw(name)
            if name in REDELIVERED:
                df = distinct_on_first_column(df)
            self._frames[name] = df
        return self._frames[name]

    def between(self, name: str, column: str, start: str | None, end: str | None) -> DataFrame:
        """Rows of a table in an inclusive date range.

        The range is applied before redelivered copies go, so that it reaches the scan.
        """
        if start is None and end is None or name in self._replaced:
            return self.table(name).where(between_dates(F.col(column), start, end))
        df = self.raw(name).where(between_dates(F.col(column), start, end))
        return distinct_on_first_column(df) if name in REDELIVERED else df

    def lines_between(self, start: str | None, end: str | None) -> DataFrame:
        """Order lines whose order is dated in an inclusive range; all lines without one."""
        if start is None and end is None:
            return self.order_lines
        orders = self.between("shop_orders", "order_date", start, end).select(F.col("id").alias("order_id"))
        return self.order_lines.join(orders, "order_id", "left_semi")

    def replacing(self, **tables: DataFrame) -> ShopTables:
        """The same tables with some of them replaced."""
        other = ShopTables(self.spark, self.root)
        other._frames.update(self._frames | tables)
        other._replaced = self._replaced | tables.keys()
        return other

    def version(self) -> str:
        """Digest of the names, sizes and times of all stored files; it changes when a table does."""
        jvm, found = self.spark.sparkContext._jvm, []
        for name in TABLES:
            path = jvm.org.apache.hadoop.fs.Path(table_path(self.root, name))
            fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            if not fs.exists(path):
                continue
            status = fs.getFileStatus(path)
            for f in fs.listStatus(path) if status.isDirectory() else [status]:
                found.append(f"{name}/{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
        return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES or name in LOOKUPS:
            return self.table(name)
        raise AttributeError(name)
