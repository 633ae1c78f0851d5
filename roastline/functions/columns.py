"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roastline.functions.storage import checkpoint_dir
from roastline.sources.schemas import AMOUNT, MONEY, QTY, RATE

#: A trimmed value that reads as a plain decimal number: optional sign, digits, one
#: optional point. Scientific notation, units and percent signs do not qualify.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def money(c: Column) -> Column:
    """Round half-up to cents and type as money."""
    return F.round(c, 2).cast(MONEY)


def qty(c: Column) -> Column:
    return c.cast(QTY)


def amount(c: Column) -> Column:
    return c.cast(AMOUNT)


def plain_decimal(c: Column, dtype=RATE) -> Column:
    """Trimmed text read as a decimal number, NULL unless it is a plain number."""
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(dtype))


def loss_weight(used: Column, output: Column) -> Column:
    """Material lost in roasting; negative when output outweighs what went in."""
    return (used - output).cast(QTY)


def loss_rate(used: Column, output: Column) -> Column:
    """Loss as a percentage of material used, 0 unless material_used > 0."""
    lw = loss_weight(used, output).cast("double")
    return F.when(used > 0, lw / used.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))


def loss_band(rate: Column) -> Column:
    """red above 10, orange above 5, else green; judged on the rate rounded to 6 places."""
    r = F.round(rate, 6)
    return F.when(r > 10, "red").when(r > 5, "orange").otherwise("green")


def margin_band(margin: Column) -> Column:
    """green above 30, orange above 15, else red; a NULL margin is ungraded."""
    return (
        F.when(margin.isNull(), F.lit(None).cast("string"))
        .when(margin > 30, "green")
        .when(margin > 15, "orange")
        .otherwise("red")
    )


def round_half_away(x: Column, places: int) -> Column:
    """SQL-style ROUND on a double: halves go away from zero."""
    scale = F.lit(float(10**places))
    return F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)) / scale


def between_dates(c: Column, start: str | None, end: str | None) -> Column:
    """Inclusive date range; either bound may be omitted."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (c <= F.to_date(F.lit(end)))
    return cond


def utc_date(c: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def month_of(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def with_position(df: DataFrame, order: list[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Add the 1-based place of each row in a total order, without a one-task window.

    The rows are range-partitioned and sorted by ``order`` (which must end in a unique
    key), tagged with their partition and a consecutive in-partition number, and
    written once to the checkpoint folder so every later read sees the same tags.
    Each partition's offset is the number of rows in the partitions before it, taken
    from a table with one row per partition. ``kind`` is the type of the new column.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast(kind)
    )
    return out.drop("_part", "_row", "_first", "_before")


def range_numbers(df: DataFrame, column: str, rows: int) -> Callable[[DataFrame, str], DataFrame] | None:
    """What adds the number of the range of about ``rows`` rows that a number column falls into, from 0.

    The ranges follow the order of the column and are cut at its approximate quantiles in
    ``df``, so nothing is sorted. None if one range holds all rows.
    """
    count = -(-df.count() // rows)
    if count < 2:
        return None
    cuts = sorted(set(df.approxQuantile(column, [i / count for i in range(1, count)], 0.1 / count)))
    ranges = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_value", outputCol="_range")

    def numbered(df: DataFrame, name: str) -> DataFrame:
        value = F.coalesce(F.col(column).cast("double"), F.lit(-math.inf))
        return ranges.transform(df.withColumn("_value", value)).withColumn(name, F.col("_range").cast("int")).drop("_value", "_range")

    return numbered


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row table beside every row of ``df``.

    The one-row side is broadcast; its size is one row whatever the data volume.
    """
    key = "_one_row_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
        .drop(key)
    )
