"""Inventory and production jobs: receipts, the cost ledger, roasting and reordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators import inventory, payroll, production, reports
from roastline.sources.tables import ShopTables
from roastline.sources.writers import read_written, write_table

AS_OF = "2025-12-31"
MONTH_START, MONTH_END = "2025-12-01", "2025-12-31"
#: Calendar covered by the daily production totals.
CALENDAR_START, CALENDAR_END = "2024-01-01", "2025-12-31"


def post_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return inventory.post_receipts(t.raw_materials, t.material_receipts)


POST_RECEIPTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM material_receipts),
v AS (SELECT r.* FROM r JOIN raw_materials m ON m.id = r.material_id
      WHERE r.quantity > 0 AND r.unit_price IS NOT NULL),
s AS (SELECT material_id, sum(quantity) AS q, count(*) AS n, sum(quantity * unit_price) AS val
      FROM v GROUP BY material_id)
SELECT m.id AS material_id, m.current_stock AS stock_before, coalesce(s.q, 0) AS received_quantity,
       coalesce(s.n, 0) AS receipt_count, coalesce(s.val, 0) AS received_value,
       m.current_stock + coalesce(s.q, 0) AS stock_after
FROM raw_materials m LEFT JOIN s ON s.material_id = m.id
"""


def list_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December 2025 receipts, newest first."""
    t = ShopTables(spark, tables_dir)
    return inventory.list_receipts(t.between("material_receipts", "inbound_date", MONTH_START, MONTH_END), t.raw_materials, t.employees, MONTH_START, MONTH_END)


LIST_RECEIPTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM material_receipts
           WHERE inbound_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31')
SELECT r.id, r.material_id, r.quantity, r.unit_price, r.supplier, r.inbound_date, r.operator_id,
       m.name AS material_name, m.category, m.unit, e.name AS operator_name,
       CAST(row_number() OVER (ORDER BY r.inbound_date DESC, r.created_at DESC, r.id DESC) AS INTEGER) AS position
FROM r LEFT JOIN raw_materials m ON m.id = r.material_id LEFT JOIN employees e ON e.id = r.operator_id
"""


def _ledger(t: ShopTables) -> DataFrame:
    return inventory.ledger(t.raw_materials, t.material_receipts, t.roasting_batches)


def post_material_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return inventory.material_balances(t.raw_materials, _ledger(t)).drop("safety_stock")


def moving_average_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.moving_average_cost(_ledger(ShopTables(spark, tables_dir)))


def admit_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return inventory.admit_batches(_ledger(t), t.roasting_batches)


def post_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    accepted = inventory.accepted_batches(_ledger(t), t.roasting_batches)
    return production.stock_changes(accepted, t.raw_materials, t.finished_products)


def run_reorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return inventory.reorder(inventory.material_balances(t.raw_materials, _ledger(t)), AS_OF)


def profit_at_ledger_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per loose product priced at the replayed average material cost."""
    t = ShopTables(spark, tables_dir)
    balances = inventory.material_balances(t.raw_materials, _ledger(t))
    costs = balances.selectExpr("material_id AS id", "avg_cost")
    return reports.profit_analysis(t.order_lines, t.finished_products, costs)


def product_cost_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost sheet of all products, with material at its average cost when each batch was posted."""
    t = ShopTables(spark, tables_dir)
    posted = _ledger(t).where((F.col("kind") == inventory.BATCH) & F.col("accepted")).select(F.col("event_id").alias("id"), "cost_after")
    batches = t.roasting_batches.join(posted, "id").withColumn("material_cost", F.col("material_used").cast("double") * F.col("cost_after"))
    return production.product_costs(batches, t.finished_products, t.gift_box_items, payroll.resolve_pay_rates(t.salary_config).select("piece_rate"))


def generate_purchase_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.generate_purchase_suggestions(ShopTables(spark, tables_dir).raw_materials, AS_OF)


GENERATE_PURCHASE_SUGGESTIONS_SQL = """
SELECT id AS material_id, current_stock, safety_stock,
       greatest(safety_stock - current_stock, 20) AS suggested_quantity,
       DATE '2025-12-31' AS generated_date, false AS is_processed
FROM raw_materials WHERE current_stock < safety_stock
"""


def open_purchase_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    suggestions = inventory.generate_purchase_suggestions(t.raw_materials, AS_OF)
    return inventory.open_purchase_suggestions(suggestions, t.raw_materials)


OPEN_PURCHASE_SUGGESTIONS_SQL = """
SELECT id AS material_id, name, category, unit, avg_cost,
       greatest(safety_stock - current_stock, 20) AS suggested_quantity,
       avg_cost * CAST(greatest(safety_stock - current_stock, 20) AS DOUBLE) AS estimated_amount
FROM raw_materials WHERE current_stock < safety_stock
"""


def list_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December 2025 batches, newest first."""
    t = ShopTables(spark, tables_dir)
    return production.list_batches(
        t.between("roasting_batches", "roast_date", MONTH_START, MONTH_END), t.employees, t.raw_materials, t.finished_products,
        MONTH_START, MONTH_END,
    )


LIST_BATCHES_SQL = """
WITH b AS (SELECT DISTINCT * FROM roasting_batches
           WHERE roast_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31')
SELECT b.id, b.roast_date, b.operator_id, e.name AS operator_name, b.material_id, m.name AS material_name,
       b.product_id, p.name AS product_name, b.material_used, b.product_output,
       b.material_used - b.product_output AS loss_weight,
       CASE WHEN b.material_used > 0
            THEN CAST(b.material_used - b.product_output AS DOUBLE) / CAST(b.material_used AS DOUBLE) * 100
            ELSE 0 END AS loss_rate,
       CAST(row_number() OVER (ORDER BY b.roast_date DESC, b.created_at DESC, b.id DESC) AS INTEGER) AS position
FROM b LEFT JOIN employees e ON e.id = b.operator_id LEFT JOIN raw_materials m ON m.id = b.material_id
LEFT JOIN finished_products p ON p.id = b.product_id
"""


def operator_daily_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return production.operator_daily_output(t.roasting_batches, t.employees)


OPERATOR_DAILY_OUTPUT_SQL = """
WITH b AS (SELECT DISTINCT * FROM roasting_batches)
SELECT b.roast_date, b.operator_id, e.name AS operator_name, sum(b.product_output) AS total_output,
       count(*) AS roast_times
FROM b LEFT JOIN employees e ON e.id = b.operator_id GROUP BY ALL
"""


def production_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return production.production_day_totals(t.roasting_batches, CALENDAR_START, CALENDAR_END)


PRODUCTION_DAY_TOTALS_SQL = """
WITH b AS (SELECT DISTINCT * FROM roasting_batches),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS roast_date),
s AS (SELECT roast_date, count(*) AS n, sum(product_output) AS o, count(DISTINCT operator_id) AS ops
      FROM b GROUP BY roast_date)
SELECT d.roast_date, coalesce(s.n, 0) AS batch_count, coalesce(s.o, 0) AS total_output,
       coalesce(s.ops, 0) AS operator_count
FROM d LEFT JOIN s USING (roast_date)
"""


def supplier_receipt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid receipts per supplier, spelling variants of case and spacing folded."""
    t = ShopTables(spark, tables_dir)
    return inventory.supplier_receipt_summary(t.material_receipts, t.raw_materials)


SUPPLIER_RECEIPT_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM material_receipts),
v AS (
  SELECT lower(trim(regexp_replace(r.supplier, '[ \t　]+', ' ', 'g'))) AS supplier_key,
         r.material_id, r.quantity, r.unit_price, r.inbound_date
  FROM r JOIN raw_materials m ON m.id = r.material_id
  WHERE r.quantity > 0 AND r.unit_price IS NOT NULL)
SELECT v.supplier_key AS supplier, count(*) AS receipt_count, sum(quantity) AS total_quantity,
       sum(quantity * unit_price) AS total_value,
       CAST(sum(quantity * unit_price) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) AS avg_unit_price,
       count(DISTINCT material_id) AS material_count, min(inbound_date) AS first_inbound_date,
       max(inbound_date) AS last_inbound_date
FROM v GROUP BY v.supplier_key
"""


def publish_purchase_suggestions(spark: SparkSession, tables_dir: str, history_dir: str | None, out_dir: str) -> None:
    """Write the suggestion table after a run to ``out_dir`` (a new folder).

    Every earlier suggestion in ``history_dir`` (if given) is marked processed and the
    new suggestions from the stored stock are appended open.
    """
    t = ShopTables(spark, tables_dir)
    history = read_written(spark, history_dir) if history_dir else None
    write_table(inventory.close_and_raise(history, inventory.generate_purchase_suggestions(t.raw_materials, AS_OF)), out_dir)


_LEDGER_CTES = """RECURSIVE
ev AS (
  SELECT material_id, seq, 0 AS kind, id AS event_id, quantity AS q, unit_price AS p
  FROM (SELECT DISTINCT * FROM material_receipts)
  WHERE quantity > 0 AND unit_price IS NOT NULL AND material_id IN (SELECT id FROM raw_materials)
  UNION ALL
  SELECT material_id, seq, 1, id, material_used, NULL
  FROM (SELECT DISTINCT * FROM roasting_batches) WHERE material_id IN (SELECT id FROM raw_materials)),
n AS (SELECT *, row_number() OVER (PARTITION BY material_id ORDER BY seq) AS k FROM ev),
walk AS (
  SELECT id AS material_id, CAST(0 AS BIGINT) AS k, CAST(current_stock AS DECIMAL(18, 3)) AS stock_after,
         CAST(current_stock AS DECIMAL(18, 3)) AS stock_before, avg_cost AS cost, CAST(NULL AS BIGINT) AS event_id,
         -1 AS kind, true AS accepted, CAST(NULL AS BIGINT) AS seq
  FROM raw_materials
  UNION ALL
  SELECT w.material_id, n.k,
         CAST(CASE WHEN n.kind = 0 THEN w.stock_after + n.q
                   WHEN w.stock_after >= n.q THEN w.stock_after - n.q
                   ELSE w.stock_after END AS DECIMAL(18, 3)),
         w.stock_after,
         CASE WHEN n.kind = 0 AND w.stock_after + n.q > 0
              THEN (CAST(w.stock_after AS DOUBLE) * w.cost + CAST(n.q AS DOUBLE) * CAST(n.p AS DOUBLE))
                   / CAST(w.stock_after + n.q AS DOUBLE)
              ELSE w.cost END,
         n.event_id, n.kind, n.kind = 0 OR w.stock_after >= n.q, n.seq
  FROM walk w JOIN n ON n.material_id = w.material_id AND n.k = w.k + 1),
final AS (
  SELECT w.material_id, arg_max(w.stock_after, w.k) AS current_stock, arg_max(w.cost, w.k) AS avg_cost,
         count(*) FILTER (WHERE w.kind = 0) AS receipts_posted,
         count(*) FILTER (WHERE w.kind = 1 AND w.accepted) AS batches_accepted,
         count(*) FILTER (WHERE w.kind = 1 AND NOT w.accepted) AS batches_rejected
  FROM walk w GROUP BY w.material_id)"""

POST_MATERIAL_EVENTS_SQL = "WITH " + _LEDGER_CTES + """
SELECT f.material_id, f.current_stock, f.avg_cost, f.receipts_posted, f.batches_accepted, f.batches_rejected,
       coalesce(f.current_stock < m.safety_stock, false) AS low_stock
FROM final f JOIN raw_materials m ON m.id = f.material_id
"""

MOVING_AVERAGE_COST_SQL = "WITH " + _LEDGER_CTES + """
SELECT event_id AS id, material_id, seq, stock_after, cost AS avg_cost_after FROM walk WHERE kind = 0
"""

ADMIT_BATCHES_SQL = "WITH " + _LEDGER_CTES + """
SELECT b.id, b.material_id, w.stock_before, coalesce(w.accepted, false) AS accepted
FROM (SELECT DISTINCT id, material_id FROM roasting_batches) b
LEFT JOIN walk w ON w.kind = 1 AND w.event_id = b.id
"""

POST_PRODUCTION_SQL = "WITH " + _LEDGER_CTES + """,
ok AS (SELECT b.* FROM (SELECT DISTINCT * FROM roasting_batches) b
       JOIN walk w ON w.kind = 1 AND w.event_id = b.id AND w.accepted)
SELECT 'material' AS kind, m.id, m.current_stock AS stock_before, CAST(-sum(ok.material_used) AS DECIMAL(18, 3)) AS change,
       CAST(m.current_stock - sum(ok.material_used) AS DECIMAL(18, 3)) AS stock_after
FROM ok JOIN raw_materials m ON m.id = ok.material_id GROUP BY m.id, m.current_stock
UNION ALL
SELECT 'product', p.id, p.current_stock, CAST(sum(ok.product_output) AS DECIMAL(18, 3)),
       CAST(p.current_stock + sum(ok.product_output) AS DECIMAL(18, 3))
FROM ok JOIN finished_products p ON p.id = ok.product_id GROUP BY p.id, p.current_stock
"""

RUN_REORDER_SQL = "WITH " + _LEDGER_CTES + """
SELECT f.material_id, f.current_stock, m.safety_stock,
       greatest(m.safety_stock - f.current_stock, 20) AS suggested_quantity,
       f.avg_cost * CAST(greatest(m.safety_stock - f.current_stock, 20) AS DOUBLE) AS estimated_amount,
       DATE '2025-12-31' AS generated_date, false AS is_processed
FROM final f JOIN raw_materials m ON m.id = f.material_id WHERE f.current_stock < m.safety_stock
"""

PROFIT_AT_LEDGER_COST_SQL = "WITH " + _LEDGER_CTES + """,
g AS (
  SELECT p.id AS product_id, p.name AS product_name, p.category,
         sum(l.quantity) AS total_quantity, sum(l.subtotal) AS total_revenue,
         sum(CAST(l.quantity AS DOUBLE) * f.avg_cost) AS total_cost
  FROM order_lines l JOIN finished_products p ON p.id = l.product_id
  LEFT JOIN final f ON f.material_id = p.raw_material_id
  WHERE NOT p.is_gift_box AND p.raw_material_id IS NOT NULL
  GROUP BY p.id, p.name, p.category)
SELECT product_id, product_name, category, total_quantity, total_revenue, total_cost,
       CAST(total_revenue AS DOUBLE) - total_cost AS total_profit,
       CASE WHEN total_cost IS NULL THEN NULL
            WHEN total_revenue > 0 THEN round((CAST(total_revenue AS DOUBLE) - total_cost)
                                              / CAST(total_revenue AS DOUBLE) * 100, 2)
            ELSE 0 END AS profit_margin
FROM g
"""

PRODUCT_COST_SHEET_SQL = "WITH " + _LEDGER_CTES + """,
rate AS (
  SELECT coalesce((SELECT CASE WHEN regexp_full_match(trim(config_value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                               THEN CAST(trim(config_value) AS DOUBLE) END
                   FROM salary_config WHERE role = 'operator' AND config_type = 'piece_rate' AND is_active ORDER BY id LIMIT 1), 0.5) AS r),
made AS (SELECT b.product_id, sum(CAST(b.material_used AS DOUBLE) * w.cost) AS worth, CAST(sum(b.product_output) AS DOUBLE) AS output
         FROM (SELECT DISTINCT * FROM roasting_batches) b JOIN walk w ON w.kind = 1 AND w.event_id = b.id AND w.accepted
         GROUP BY b.product_id),
unit AS (SELECT m.product_id, CASE WHEN output > 0 THEN worth / output + (SELECT r FROM rate) END AS cost
         FROM made m JOIN finished_products p ON p.id = m.product_id AND NOT p.is_gift_box),
box AS (SELECT g.gift_box_id AS product_id, CASE WHEN count(*) = count(u.cost) THEN sum(CAST(g.quantity AS DOUBLE) * u.cost) END AS cost
        FROM gift_box_items g LEFT JOIN unit u ON u.product_id = g.product_id GROUP BY g.gift_box_id)
SELECT p.id AS product_id, c.cost AS unit_cost, CAST(p.retail_price AS DOUBLE) - c.cost AS retail_profit,
       CAST(coalesce(nullif(p.wholesale_price, 0), p.retail_price) AS DOUBLE) - c.cost AS wholesale_profit
FROM finished_products p
LEFT JOIN (SELECT * FROM unit UNION ALL SELECT b.* FROM box b JOIN finished_products q ON q.id = b.product_id AND q.is_gift_box) c
  ON c.product_id = p.id
"""
