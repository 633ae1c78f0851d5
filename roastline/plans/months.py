"""Jobs that look back over months: cost history, reorders, results and corrected pay.

They cover the shop's books over the months that the month-end close covers. Costs come from the
replayed material ledger, so a past month is judged at what material cost then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.functions.columns import month_of
from roastline.functions.storage import materialize
from roastline.operators import inventory, payroll, refunds, reports
from roastline.plans import payroll as payroll_jobs
from roastline.plans.inventory import _LEDGER_CTES, AS_OF
from roastline.sources.tables import ShopTables
from roastline.sources.writers import write_table


def _cost_history(t: ShopTables) -> DataFrame:
    events = inventory.ledger(t.raw_materials, t.material_receipts, t.roasting_batches, dated=True)
    months = payroll.month_range(payroll_jobs.FIRST_MONTH, payroll_jobs.LAST_MONTH)
    return inventory.month_end_balances(t.raw_materials, events, months)


def material_cost_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each material's stock and average cost at the end of every month."""
    return _cost_history(ShopTables(spark, tables_dir)).drop("safety_stock")


_HISTORY_CTES = _LEDGER_CTES + """,
months AS (SELECT strftime(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)), '%Y-%m') AS month),
arrived AS (
  SELECT 0 AS kind, id, any_value(strftime(timezone('UTC', created_at), '%Y-%m')) AS month FROM material_receipts GROUP BY id
  UNION ALL
  SELECT 1, id, any_value(strftime(timezone('UTC', created_at), '%Y-%m')) FROM roasting_batches GROUP BY id),
dated AS (SELECT w.*, a.month FROM walk w JOIN arrived a ON a.kind = w.kind AND a.id = w.event_id),
history AS (
  SELECT n.month, m.id AS material_id, coalesce(arg_max(d.stock_after, d.seq), m.current_stock) AS current_stock,
         coalesce(arg_max(d.cost, d.seq), m.avg_cost) AS avg_cost, m.safety_stock
  FROM raw_materials m CROSS JOIN months n LEFT JOIN dated d ON d.material_id = m.id AND d.month <= n.month
  GROUP BY n.month, m.id, m.current_stock, m.avg_cost, m.safety_stock)"""

MATERIAL_COST_HISTORY_SQL = "WITH " + _HISTORY_CTES + """
SELECT month, material_id, current_stock, avg_cost FROM history
"""


def replay_month_end_reorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All suggestions of a reorder run at every month end; only the last month's are open."""
    return inventory.month_end_reorders(_cost_history(ShopTables(spark, tables_dir)))


def publish_month_end_reorders(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the rebuilt suggestion table, closed suggestions included, as the newest version at ``out_dir``."""
    write_table(replay_month_end_reorders(spark, tables_dir), out_dir)


REPLAY_MONTH_END_REORDERS_SQL = "WITH " + _HISTORY_CTES + """
SELECT last_day(CAST(month || '-01' AS DATE)) AS generated_date, material_id, current_stock, safety_stock,
       greatest(safety_stock - current_stock, 20) AS suggested_quantity,
       avg_cost * CAST(greatest(safety_stock - current_stock, 20) AS DOUBLE) AS estimated_amount,
       month < '2025-12' AS is_processed
FROM history WHERE current_stock < safety_stock
"""


def plan_supplier_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's purchase suggestions, each at the supplier who sold the material cheapest."""
    t = ShopTables(spark, tables_dir)
    suggestions = inventory.generate_purchase_suggestions(t.raw_materials, AS_OF)
    return inventory.plan_supplier_orders(
        suggestions, inventory.valid_receipts(t.material_receipts, t.raw_materials), t.supplier_aliases
    )


def publish_supplier_orders(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write one purchase list per supplier, and the supplier texts that no alias explains."""
    t = ShopTables(spark, tables_dir)
    write_table(plan_supplier_orders(spark, tables_dir), os.path.join(out_dir, "purchase_lists"), ["supplier_id"])
    unlisted = inventory.unlisted_suppliers(t.material_receipts, t.supplier_aliases)
    write_table(unlisted, os.path.join(out_dir, "unlisted_suppliers"))


PLAN_SUPPLIER_ORDERS_SQL = """
WITH v AS (
  SELECT r.material_id, r.quantity, r.unit_price,
         translate(trim(r.supplier, ' 　'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT DISTINCT * FROM material_receipts) r
  WHERE r.quantity > 0 AND r.unit_price IS NOT NULL),
a AS (SELECT translate(trim(spelling, ' 　'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key,
             arg_min(supplier_id, id) AS supplier_id
      FROM supplier_aliases GROUP BY 1),
sums AS (SELECT material_id, supplier_id, CAST(sum(quantity * unit_price * 100000) AS HUGEINT) AS worth,
                CAST(sum(quantity * 1000) AS HUGEINT) AS weight
         FROM v JOIN a USING (key) WHERE key <> '' GROUP BY ALL),
prices AS (SELECT material_id, supplier_id, (worth * 200 + weight) // (weight * 2) / 10000 AS unit_price FROM sums),
best AS (SELECT material_id, min({'p': unit_price, 's': supplier_id}) AS b FROM prices GROUP BY material_id)
SELECT m.id AS material_id, greatest(m.safety_stock - m.current_stock, 20) AS suggested_quantity, b.s AS supplier_id,
       b.p AS unit_price, b.p * CAST(greatest(m.safety_stock - m.current_stock, 20) AS DOUBLE) AS amount
FROM raw_materials m LEFT JOIN best ON best.material_id = m.id WHERE m.current_stock < m.safety_stock
"""


def monthly_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: sales, cost of the goods sold, pay, and what is left."""
    t = ShopTables(spark, tables_dir)
    months = payroll.month_range(payroll_jobs.FIRST_MONTH, payroll_jobs.LAST_MONTH)
    orders = t.shop_orders.where(month_of(F.col("order_date")).isin(*months))
    sales = orders.groupBy(month_of(F.col("order_date")).alias("month")).agg(F.sum("total_amount").alias("sales"))
    cost = reports.monthly_material_cost(t.order_lines, orders, t.finished_products, t.gift_box_items, _cost_history(t))
    pay = payroll_jobs.settlements_of(t).groupBy(F.col("settlement_month").alias("month")).agg(F.sum("gross_salary").alias("pay"))
    out = spark.range(1).select(F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
    for part in (sales, cost, pay):
        out = out.join(part, "month", "left")
    zero = F.lit(0)
    return out.select(
        "month",
        F.coalesce("sales", zero).cast("decimal(18,2)").alias("sales"),
        F.coalesce("material_cost", F.lit(0.0)).alias("material_cost"),
        F.coalesce("pay", zero).cast("decimal(24,6)").alias("pay"),
    ).withColumn("result", F.col("sales").cast("double") - F.col("material_cost") - F.col("pay").cast("double"))


MONTHLY_RESULT_SQL = "WITH " + _HISTORY_CTES + """,
costs AS (SELECT h.month, p.id, h.avg_cost FROM finished_products p JOIN history h ON h.material_id = p.raw_material_id
          WHERE NOT p.is_gift_box),
unit AS (
  SELECT month, id, avg_cost AS cost FROM costs
  UNION ALL
  SELECT c.month, p.id, sum(CAST(g.quantity AS DOUBLE) * c.avg_cost)
  FROM finished_products p JOIN gift_box_items g ON g.gift_box_id = p.id JOIN costs c ON c.id = g.product_id
  WHERE p.is_gift_box GROUP BY c.month, p.id),
o AS (SELECT *, strftime(order_date, '%Y-%m') AS month FROM shop_orders),
s AS (SELECT month, sum(total_amount) AS sales FROM o GROUP BY month),
mc AS (SELECT o.month, sum(CAST(l.quantity AS DOUBLE) * u.cost) AS material_cost
       FROM order_lines l JOIN o ON o.id = l.order_id JOIN unit u ON u.id = l.product_id AND u.month = o.month GROUP BY o.month),
pay AS (SELECT settlement_month AS month, sum(gross_salary) AS pay FROM (""" + payroll_jobs.MONTHLY_SETTLEMENT_SQL + """) GROUP BY 1)
SELECT n.month, coalesce(s.sales, 0) AS sales, coalesce(mc.material_cost, 0) AS material_cost, coalesce(pay.pay, 0) AS pay,
       CAST(coalesce(s.sales, 0) AS DOUBLE) - coalesce(mc.material_cost, 0) - CAST(coalesce(pay.pay, 0) AS DOUBLE) AS result
FROM months n LEFT JOIN s USING (month) LEFT JOIN mc USING (month) LEFT JOIN pay USING (month)
"""


def _resettled(t: ShopTables) -> tuple[DataFrame, DataFrame, ShopTables]:
    """Settlements after the refunds, the newly computed ones, and the tables without refunded orders."""
    stored = payroll.apply_settlement_changes(payroll.as_drafts(payroll_jobs.settlements_of(t)), t.admin_changes, protect_locked=True)
    refunded = refunds.refunded_orders(t.order_requests, t.shop_orders).select("id")
    remaining = t.replacing(shop_orders=t.shop_orders.join(refunded, "id", "left_anti"))
    computed = materialize(payroll_jobs.settlements_of(remaining))
    return payroll.merge_settlements(stored, computed, protect_locked=True), computed, remaining


def resettle_after_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly settlements recalculated without refunded orders; locked ones keep their figures."""
    merged, computed, _ = _resettled(ShopTables(spark, tables_dir))
    keys = ["settlement_month", "employee_id"]
    fresh = computed.select(*keys, F.col("gross_salary").alias("recomputed_gross"))
    return merged.join(fresh, keys).select(
        *keys, "gross_salary", "recomputed_gross", "manual_adjustment", "final_salary", "status"
    )


def publish_resettlement(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the recalculated settlements with all columns, and the daily pay rows of the refunded orders' dates."""
    t = ShopTables(spark, tables_dir)
    merged, _, remaining = _resettled(t)
    write_table(merged, os.path.join(out_dir, "settlements"))
    dates = refunds.refunded_orders(t.order_requests, t.shop_orders).select(F.col("order_date").alias("summary_date")).distinct()
    rates = payroll.resolve_pay_rates(t.salary_config)
    before = payroll.daily_pay(t.roasting_batches, t.shop_orders, rates)
    after = payroll.daily_pay(t.roasting_batches, remaining.shop_orders, rates)
    replaced = before.join(dates, "summary_date", "left_anti").unionByName(after.join(dates, "summary_date", "left_semi"))
    write_table(replaced, os.path.join(out_dir, "daily_pay"))
