"""Jobs answer from the tables as they are now, and dates reach the scans."""

from __future__ import annotations

import logging
import os

import pytest
from pyspark.sql import functions as F

from roastline.operators import orders as order_operators
from roastline.operators.orders import admit_in_order
from roastline.plans import orders, payroll, reports
from roastline.sources.requests import create_requests, request_items
from roastline.sources.schemas import TABLES
from roastline.sources.tables import ShopTables


def copy_tables(spark, source: str, target: str, share: int = 1) -> None:
    """All tables, of orders and receipts only every ``share``-th row."""
    for name in TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name in ("order_requests", "material_receipts"):
            df = df.where(F.pmod(df.columns[0], F.lit(share)) == 0)
        df.write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def admission(spark, stock, asked, **options):
    """Decisions on single-item requests (request_id, seq, product_id, quantity) over products (id, stock)."""
    products = spark.createDataFrame([(p, s, False) for p, s in stock], "id long, current_stock int, is_gift_box boolean").withColumn("current_stock", F.col("current_stock").cast("decimal(18,3)"))
    components = spark.createDataFrame([], "gift_box_id long, product_id long, quantity decimal(18,3)")
    rows = spark.createDataFrame(asked, "request_id long, seq long, product_id long, quantity int").withColumn("quantity", F.col("quantity").cast("decimal(18,3)"))
    items = rows.select("request_id", F.lit(0).alias("item_pos"), "product_id", "quantity")
    found = admit_in_order(rows.select("request_id", "seq"), items, products, components, **options)
    return {r["request_id"]: (r["accepted"], r["reason"]) for r in found.collect()}


def test_large_ids_are_decided(spark):
    big = 2**53
    found = admission(spark, [(big + 1, 0), (big + 3, 9)], [(big + 1, 1, big + 1, 2), (big + 3, 2, big + 1, 1), (big + 5, 3, big + 3, 9), (big + 7, 4, None, 1), (big + 9, 5, 5, 1)])
    short, unknown = (False, "short_stock"), (False, "unknown_product")
    assert found == {big + 1: short, big + 3: short, big + 5: (True, None), big + 7: unknown, big + 9: unknown}


def test_settled_chunks_are_not_folded_again(spark, caplog):
    asked = [(k, k, k % 3, 4 if k % 5 else 1) for k in range(60)]
    with caplog.at_level(logging.INFO, "roastline.operators.orders"):
        found = admission(spark, [(0, 30), (1, 31), (2, 1000)], asked, chunk_rows=10)
    stock, expected = {0: 30, 1: 31, 2: 1000}, {}
    for request, _, product, quantity in asked:
        ok = quantity <= stock[product]
        stock[product] -= quantity * ok
        expected[request] = (True, None) if ok else (False, "short_stock")
    assert found == expected
    again = [r.args[0] for r in caplog.records]
    assert again[-1] == 0 and 0 < max(again) < 6


def test_items_of_other_requests_take_nothing(spark):
    products = spark.sql("SELECT 7L AS id, CAST(5 AS DECIMAL(18,3)) AS current_stock, false AS is_gift_box")
    components = spark.createDataFrame([], "gift_box_id long, product_id long, quantity decimal(18,3)")
    items = spark.sql("SELECT request_id, 0 AS item_pos, 7L AS product_id, CAST(4 AS DECIMAL(18,3)) AS quantity FROM VALUES (1L), (2L), (3L), (NULL) AS r(request_id)")
    requests = spark.createDataFrame([(2, 2), (3, 3)], "request_id long, seq long")
    assert sorted(tuple(r) for r in admit_in_order(requests, items, products, components).collect()) == [(2, True, None), (3, False, "short_stock")]


def test_valid_requests_are_found_once(spark, sf0001, monkeypatch):
    seen = []

    def admit(requests, items, *rest):
        seen.extend([requests, items])
        return admit_in_order(requests, items, *rest)

    monkeypatch.setattr(order_operators, "admit_in_order", admit)
    orders.posted_order_requests(ShopTables(spark, sf0001))
    assert len(seen) == 2 and not any("Join" in df._jdf.queryExecution().optimizedPlan().toString() for df in seen)


@pytest.mark.parametrize("job", [payroll.daily_piecework, payroll.refresh_daily_pay, payroll.payroll_totals, reports.dashboard_kpis])
def test_dates_reach_the_scan(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(roast_date" in plan


@pytest.mark.parametrize(("name", "column"), [("material_receipts", "inbound_date"), ("roasting_batches", "roast_date")])
def test_listed_dates_reach_the_scan(spark, sf0001, name, column):
    df = ShopTables(spark, sf0001).between(name, column, "2025-12-01", "2025-12-31")
    assert f"GreaterThanOrEqual({column}" in df._jdf.queryExecution().executedPlan().toString()


def test_reports_take_both_dates(spark, sf001):
    start, end = "2025-03-01", "2025-05-31"
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    heads = read("shop_orders").where(F.col("order_date").between(start, end))
    roasts = read("roasting_batches").dropDuplicates(["id"]).where(F.col("roast_date").between(start, end))
    total = lambda df, column: df.agg(F.sum(column)).first()[0]
    assert total(reports.salesperson_performance(spark, sf001, start, end), "order_count") == heads.count()
    assert total(reports.member_level_sales(spark, sf001, start, end), "order_count") == heads.where("order_type = 'retail'").count()
    for job in (reports.loss_statistics, reports.loss_statistics_by_product, reports.monthly_loss_statistics, reports.operator_performance):
        assert total(job(spark, sf001, start, end), "roast_count") == roasts.count()
    lines = read("order_lines").join(heads.select(F.col("id").alias("order_id")), "order_id").join(read("finished_products").select(F.col("id").alias("product_id"), "is_gift_box", "raw_material_id"), "product_id")
    assert total(reports.category_sales(spark, sf001, start, end), "total_revenue") == total(lines, "subtotal")
    assert total(reports.profit_analysis(spark, sf001, start, end), "total_revenue") == total(lines.where("NOT is_gift_box AND raw_material_id IS NOT NULL"), "subtotal")
    best = lines.groupBy("product_id").agg(F.sum("subtotal").alias("s")).agg(F.max("s")).first()[0]
    assert reports.product_sales(spark, sf001, start, end).agg(F.max("total_sales")).first()[0] >= best


def test_items_must_be_a_list(spark):
    """Submissions made up for the test, some with items that are no list or no objects."""
    bodies = ['{"items": {"product_id": 1, "quantity": 2}}', '{"items": [{"product_id": 1, "quantity": "2.5"}, 7, {"product_id": 2, "quantity": 1}]}', '{"items": "x"}', '{"items": []}']
    df = spark.createDataFrame([(k, k, "create", None, b, None) for k, b in enumerate(bodies)], "request_id long, seq long, kind string, order_id long, body string, received_at timestamp")
    found = [(r["request_id"], r["item_pos"], r["product_id"]) for r in request_items(create_requests(df)).orderBy("request_id", "item_pos").collect()]
    assert found == [(1, 0, 1), (1, 1, None), (1, 2, 2)]
