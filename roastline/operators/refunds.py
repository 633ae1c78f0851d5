"""Refunds: which requests refund which stored orders, and what a refund undoes.

A refund hard-deletes the order and its lines, returns the stock of every line (and,
for bundles, today's components), and takes the refunded sales and commission back
out of the seller's daily pay row, never below zero. Monthly settlements are left
as they are. All effects are computed from the tables as they were before deletion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.functions.storage import materialize
from roastline.operators.orders import explode_demand
from roastline.operators.payroll import with_rates
from roastline.sources.schemas import AMOUNT, MONEY, QTY


def resolve_refund_requests(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Per refund request: 'refunded' for the first request naming a stored order, else 'ignored'.

    Unknown, NULL or already refunded orders are ignored.
    """
    refunds = requests.where(F.col("kind") == "refund").select("request_id", "seq", "order_id")
    stored = orders.select(F.col("id").alias("order_id"))
    first = (
        refunds.join(stored, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.min("seq").alias("_first_seq"))
    )
    return refunds.join(first, "order_id", "left").select(
        "request_id",
        "order_id",
        "seq",
        F.when(F.col("seq") == F.col("_first_seq"), F.lit("refunded")).otherwise(F.lit("ignored")).alias("status"),
    )


def refunded_orders(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored orders named by at least one refund request, each once, with the refund's seq."""
    resolved = resolve_refund_requests(requests, orders).where(F.col("status") == "refunded")
    return orders.join(resolved.select(F.col("order_id").alias("id"), F.col("seq").alias("refund_seq")), "id")


def remove_orders(orders: DataFrame, lines: DataFrame, order_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders and lines without the given order ids (column ``id``)."""
    ids = order_ids.select(F.col("id")).distinct()
    kept_orders = orders.join(ids, "id", "left_anti")
    kept_lines = lines.join(ids.withColumnRenamed("id", "order_id"), "order_id", "left_anti")
    return kept_orders, kept_lines


def removal_report(orders: DataFrame, lines: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Rows before, removed and after for shop_orders and order_lines."""
    ids = order_ids.select(F.col("id")).distinct()
    hit = F.col("_hit").isNotNull()

    def report(df: DataFrame, key: str, name: str) -> DataFrame:
        return (
            df.select(key)
            .join(ids.withColumnRenamed("id", key).withColumn("_hit", F.lit(True)), key, "left")
            .agg(F.count(F.lit(1)).alias("rows_before"), F.count(F.when(hit, 1)).alias("rows_removed"))
            .select(F.lit(name).alias("table_name"), "rows_before", "rows_removed")
        )

    both = report(orders, "id", "shop_orders").unionByName(report(lines, "order_id", "order_lines"))
    return both.withColumn("rows_after", F.col("rows_before") - F.col("rows_removed"))


def returned_stock(refunded: DataFrame, lines: DataFrame, products: DataFrame, components: DataFrame) -> DataFrame:
    """Stock coming back per product: refunded lines plus today's bundle components.

    The refunded orders are found once and their few lines taken out of all lines once,
    so no task has to sort stored orders and lines several times over.
    """
    ids = materialize(refunded.select(F.col("id").alias("order_id")))
    refund_lines = materialize(lines.select("order_id", "product_id", "quantity").join(ids, "order_id", "left_semi"))
    return explode_demand(refund_lines, products, components, "order_id").groupBy("product_id").agg(
        F.sum("demand").cast(QTY).alias("returned")
    )


def restock_refunds(refunded: DataFrame, lines: DataFrame, products: DataFrame, components: DataFrame) -> DataFrame:
    """Per stored product receiving a return: stock before, returned, stock after."""
    back = returned_stock(refunded, lines, products, components)
    return (
        products.select(F.col("id").alias("product_id"), F.col("current_stock").alias("stock_before"))
        .join(back, "product_id")
        .select(
            "product_id",
            "stock_before",
            "returned",
            (F.col("stock_before") + F.col("returned")).cast(QTY).alias("stock_after"),
        )
    )


def claw_back_commission(summary: DataFrame, refunded: DataFrame, rates: DataFrame) -> DataFrame:
    """Salesperson pay rows after taking refunded sales and commission back out, floored at 0.

    An exact 'retail' order comes out of the retail channel, any other type out of
    wholesale. Only rows touched by a refund are returned.
    """
    amt = F.col("total_amount")
    retail = F.col("order_type") == "retail"
    per = refunded.groupBy(F.col("order_date").alias("summary_date"), F.col("salesperson_id").alias("employee_id")).agg(
        F.coalesce(F.sum(F.when(retail, amt)), F.lit(0)).alias("_r"),
        F.coalesce(F.sum(F.when(~retail, amt)), F.lit(0)).alias("_w"),
    )
    rows = summary.where(F.col("role") == "salesperson").join(per, ["summary_date", "employee_id"])
    rows = with_rates(rows, rates)
    zero = F.lit(0)
    out = rows.select(
        "summary_date",
        "employee_id",
        F.greatest(F.col("retail_sales") - F.col("_r"), zero).cast(MONEY).alias("retail_sales"),
        F.greatest(F.col("wholesale_sales") - F.col("_w"), zero).cast(MONEY).alias("wholesale_sales"),
        F.greatest(F.col("retail_commission") - F.col("_r") * F.col("retail_commission_rate"), zero)
        .cast(AMOUNT)
        .alias("retail_commission"),
        F.greatest(F.col("wholesale_commission") - F.col("_w") * F.col("wholesale_commission_rate"), zero)
        .cast(AMOUNT)
        .alias("wholesale_commission"),
    )
    return out.withColumn(
        "total_commission", (F.col("retail_commission") + F.col("wholesale_commission")).cast(AMOUNT)
    )


def replace_pay_rows(summary: DataFrame, changed: DataFrame) -> DataFrame:
    """Daily pay summary with the touched salesperson rows replaced by their clawed-back values."""
    keys = ["summary_date", "employee_id"]
    touched = changed.withColumn("role", F.lit("salesperson"))
    kept = summary.join(touched.select(*keys, "role"), [*keys, "role"], "left_anti")
    full = summary.select(*keys, "role", "total_output", "piecework_pay").join(
        touched, [*keys, "role"]
    )
    return kept.unionByName(full.select(*summary.columns))
