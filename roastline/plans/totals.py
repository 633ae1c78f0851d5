"""Stored daily sales totals, kept current as orders are posted and refunded."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.functions.storage import materialize
from roastline.operators import refunds, reports
from roastline.plans.orders import posted_order_requests
from roastline.sources.tables import ShopTables
from roastline.sources.writers import is_committed, read_written, replace_partitions, write_table
from roastline.streaming.sources import stream_run_dir


def orders_after_requests(t: ShopTables) -> tuple[DataFrame, DataFrame]:
    """Orders and lines once all requests are posted: stored ones without refunds, and accepted ones.

    Accepted requests have no order id yet, so they get a negative one.
    """
    refunded = refunds.refunded_orders(t.order_requests, t.shop_orders).select("id")
    stored = t.shop_orders.join(refunded, "id", "left_anti").select(F.col("id").alias("order_id"), "order_date", "order_type")
    decided, submissions = posted_order_requests(t)
    order_id = (-F.col("request_id") - 1).alias("order_id")
    accepted = submissions.creates.join(decided.where("status = 'accepted'").select("request_id"), "request_id")
    columns = ["product_id", "quantity", "subtotal"]
    return (
        stored.unionByName(accepted.select(order_id, "order_date", "order_type")),
        t.order_lines.select("order_id", *columns).unionByName(submissions.priced().select(order_id, *columns)),
    )


def refresh_sales_totals(t: ShopTables, out_dir: str) -> DataFrame:
    """Bring the totals stored under ``out_dir`` up to date and return them.

    Each date has a seal made of its orders. Only dates whose seal differs from the
    stored one are counted again from their lines and written, so a later run costs what
    has changed, and a repeated or resumed run counts nothing twice.
    """
    totals, sealed = os.path.join(out_dir, "totals"), os.path.join(out_dir, "seals")
    orders, lines = orders_after_requests(t)
    orders = materialize(orders)
    seal = F.sum(F.xxhash64("order_id", "order_type").cast("decimal(38,0)")).alias("seal")
    seals = materialize(orders.groupBy("order_date").agg(seal, F.count(F.lit(1)).alias("orders")))
    if is_committed(t.spark, totals) and is_committed(t.spark, sealed):
        stored = read_written(t.spark, sealed)
        changed = seals.exceptAll(stored).unionByName(stored.exceptAll(seals)).select("order_date").distinct()
        days = [r["order_date"] for r in changed.collect()]
        if days:
            touched = orders.where(F.col("order_date").isin(days))
            replace_partitions(reports.daily_totals(touched, lines), totals, "order_date", days)
    else:
        write_table(reports.daily_totals(orders, lines), totals)
    write_table(seals, sealed)
    return read_written(t.spark, totals)


def update_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per order type and product, refreshed in the session's warehouse."""
    return refresh_sales_totals(ShopTables(spark, tables_dir), stream_run_dir(spark, "sales_totals", tables_dir))
