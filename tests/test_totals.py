"""Stored totals against a fresh count, loads of files with differing columns, and strict item lists."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from roastline.operators import reports
from roastline.plans import totals
from roastline.plans.reports import product_sales
from roastline.sources.tables import ShopTables


def counted_afresh(t: ShopTables) -> set:
    orders, lines = totals.orders_after_requests(t)
    joined = lines.join(orders, "order_id").groupBy("order_date", "order_type", "product_id")
    out = joined.agg(F.sum("quantity").cast("decimal(18,3)"), F.sum("subtotal").cast("decimal(18,2)"), F.countDistinct("order_id"))
    return {tuple(r) for r in out.collect()}


def test_reports_over_past_dates_from_totals(spark, sf001):
    t, (start, end) = ShopTables(spark, sf001), ("2025-02-01", "2025-04-30")
    orders = t.shop_orders.select(F.col("id").alias("order_id"), "order_date", "order_type")
    known = t.order_lines.join(t.finished_products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    stored = reports.daily_totals(orders, known)
    wanted = [tuple(r) for r in product_sales(spark, sf001, start, end).collect() if r["id"] is not None]
    found = [tuple(r) for r in reports.product_sales_of_totals(stored, t.finished_products, start, end).collect()]
    assert [r[1:] for r in found[: len(wanted)]] == [r[1:] for r in wanted]


def odd_orders(spark):
    """Orders and lines made up for the test: a repeated order, missing amounts and products, and a line without an order."""
    orders = spark.sql("SELECT * FROM VALUES (1L, 'retail'), (2L, 'retail'), (2L, 'retail'), (3L, NULL) AS o(order_id, order_type)").selectExpr("order_id", "DATE '2025-03-01' AS order_date", "order_type")
    lines = [(1, 7, 2), (1, 7, 3), (1, None, 1), (1, None, 1), (2, 7, 5), (2, 8, None), (3, 7, 1), (None, 7, 9), (4, 7, 9)]
    lines = spark.createDataFrame(lines, "order_id long, product_id long, n int")
    return orders, lines.selectExpr("order_id", "product_id", "CAST(n AS DECIMAL(18,3)) AS quantity", "CAST(n * 10 AS DECIMAL(18,2)) AS subtotal")


def test_totals_of_repeated_and_missing_values(spark):
    rows = reports.daily_totals(*odd_orders(spark)).collect()
    number = lambda x: x if x is None else int(x)
    found = {(r["order_type"], r["product_id"]): (number(r["total_quantity"]), number(r["total_sales"]), r["order_count"]) for r in rows}
    assert found == {("retail", 7): (15, 150, 3), ("retail", None): (2, 20, 1), ("retail", 8): (None, None, 2), (None, 7): (1, 10, 1)}


def test_totals_shuffle_the_lines_once_before_the_last_sum(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = reports.daily_totals(*odd_orders(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    # The lines and the orders by order, then the sums.
    assert plan.count("Exchange hashpartitioning") == 3


def test_absent_columns_take_their_default(spark):
    folder = tempfile.mkdtemp(prefix="exports-test-", dir="/tmp")
    path = f"{folder}/raw_materials.parquet"
    spark.createDataFrame([(1, "a", None, 0), (2, "b", "kg", 7)], "id long, name string, unit string, n int").selectExpr(
        "id", "name", "unit", "cast(nullif(n, 0) as decimal(18,3)) AS safety_stock"
    ).write.parquet(path)
    spark.createDataFrame([(3, "c")], "id long, name string").write.mode("append").parquet(path)
    rows = {r["id"]: (r["unit"], r["safety_stock"] and int(r["safety_stock"])) for r in ShopTables(spark, folder).raw_materials.collect()}
    assert rows == {1: (None, None), 2: ("kg", 7), 3: ("斤", 50)}
    assert ShopTables(spark, folder).raw_materials.where("unit = '斤'").count() == 1
