"""Report jobs: read the shop tables under ``tables_dir`` and run one report each.

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame. Where a
job takes ``start`` and ``end``, it counts only orders or batches dated in that range,
both ends included. Where a report's result can be stated in plain SQL, the statement
sits beside it as a ``*_SQL`` constant; the tests run it in DuckDB over the same
Parquet files (each table registered as a view under its own name) and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators import production, reports
from roastline.sources.tables import ShopTables
from roastline.sources.writers import write_table

#: Business day the dashboard and trailing-window reports look at.
AS_OF = "2025-12-31"
#: Period of the published statistics unless the caller names another.
PERIOD_START, PERIOD_END = "2025-12-01", "2025-12-31"


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return reports.dashboard_kpis(t.shop_orders, t.between("roasting_batches", "roast_date", AS_OF, AS_OF), t.raw_materials, t.employees, AS_OF)


DASHBOARD_KPIS_SQL = """
WITH b AS (SELECT DISTINCT * FROM roasting_batches)
SELECT
  (SELECT count(*) FROM shop_orders WHERE order_date = DATE '2025-12-31') AS order_count,
  (SELECT coalesce(sum(total_amount), 0) FROM shop_orders WHERE order_date = DATE '2025-12-31') AS total_sales,
  (SELECT count(*) FROM b WHERE roast_date = DATE '2025-12-31') AS roast_count,
  (SELECT coalesce(sum(product_output), 0) FROM b WHERE roast_date = DATE '2025-12-31') AS total_output,
  (SELECT coalesce(sum(material_used - product_output), 0) FROM b WHERE roast_date = DATE '2025-12-31') AS total_loss,
  (SELECT count(*) FROM raw_materials WHERE current_stock < safety_stock) AS low_stock_count,
  (SELECT nullif(count(*), 0) FROM employees WHERE status = 'active' AND role = 'operator') AS operator_count,
  (SELECT nullif(count(*), 0) FROM employees WHERE status = 'active' AND role = 'salesperson') AS salesperson_count
"""


def recent_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_sales_trend(ShopTables(spark, tables_dir).shop_orders, AS_OF)


RECENT_SALES_TREND_SQL = """
SELECT order_date, count(*) AS order_count, sum(total_amount) AS total_sales
FROM shop_orders WHERE order_date >= DATE '2025-12-31' - INTERVAL 7 DAY
GROUP BY order_date
"""


def recent_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return reports.recent_top_products(t.shop_orders, t.order_lines, t.finished_products, AS_OF)


RECENT_TOP_PRODUCTS_SQL = """
WITH s AS (
  SELECT p.id AS product_id, p.name AS product_name, sum(l.quantity) AS total_quantity,
         sum(l.subtotal) AS total_sales
  FROM order_lines l JOIN shop_orders o ON o.id = l.order_id
  JOIN finished_products p ON p.id = l.product_id
  WHERE o.order_date >= DATE '2025-12-31' - INTERVAL 30 DAY
  GROUP BY p.id, p.name)
SELECT row_number() OVER (ORDER BY total_sales DESC, product_id) AS rank, *
FROM s ORDER BY total_sales DESC, product_id LIMIT 10
"""


def sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_trend(ShopTables(spark, tables_dir).shop_orders, group_by="month")


SALES_TREND_SQL = """
SELECT strftime(order_date, '%Y-%m') AS period, count(*) AS order_count,
       sum(total_amount) AS total_sales,
       coalesce(sum(total_amount) FILTER (WHERE order_type = 'retail'), 0) AS retail_sales,
       coalesce(sum(total_amount) FILTER (WHERE order_type = 'wholesale'), 0) AS wholesale_sales
FROM shop_orders GROUP BY 1
"""


def product_sales(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return reports.product_sales(t.lines_between(start, end), t.finished_products, top=20)


PRODUCT_SALES_SQL = """
WITH g AS (
  SELECT p.id, p.name AS product_name, p.category, sum(l.quantity) AS total_quantity,
         sum(l.subtotal) AS total_sales, count(DISTINCT l.order_id) AS order_count
  FROM order_lines l LEFT JOIN finished_products p ON p.id = l.product_id
  GROUP BY p.id, p.name, p.category)
SELECT row_number() OVER (ORDER BY total_sales DESC, id ASC NULLS LAST) AS rank, id, product_name,
       category, total_quantity, total_sales, order_count
FROM g ORDER BY total_sales DESC, id ASC NULLS LAST LIMIT 20
"""


def profit_analysis(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return reports.profit_analysis(t.lines_between(start, end), t.finished_products, t.raw_materials)


PROFIT_ANALYSIS_SQL = """
WITH g AS (
  SELECT p.id AS product_id, p.name AS product_name, p.category,
         sum(l.quantity) AS total_quantity, sum(l.subtotal) AS total_revenue,
         sum(CAST(l.quantity AS DOUBLE) * m.avg_cost) AS total_cost
  FROM order_lines l JOIN finished_products p ON p.id = l.product_id
  LEFT JOIN raw_materials m ON m.id = p.raw_material_id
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


def profit_margin_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.profit_margin_bands(profit_analysis(spark, tables_dir))


PROFIT_MARGIN_BANDS_SQL = (
    "SELECT product_id, profit_margin, CASE WHEN profit_margin IS NULL THEN NULL WHEN profit_margin > 30 THEN 'green' "
    "WHEN profit_margin > 15 THEN 'orange' ELSE 'red' END AS band FROM (" + PROFIT_ANALYSIS_SQL + ")"
)


def slow_moving_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return reports.slow_moving_products(t.finished_products, t.order_lines, t.shop_orders, AS_OF)


SLOW_MOVING_PRODUCTS_SQL = """
WITH s AS (
  SELECT l.product_id, sum(l.quantity) AS q, sum(l.subtotal) AS a
  FROM order_lines l JOIN shop_orders o ON o.id = l.order_id
  WHERE o.order_date >= DATE '2025-12-31' - INTERVAL 30 DAY GROUP BY l.product_id),
r AS (
  SELECT p.id, p.name AS product_name, p.category, p.current_stock, p.retail_price,
         coalesce(s.q, 0) AS sales_quantity, coalesce(s.a, 0) AS sales_amount
  FROM finished_products p LEFT JOIN s ON s.product_id = p.id
  WHERE p.current_stock >= 10)
SELECT *, row_number() OVER (ORDER BY sales_quantity, current_stock DESC, id) AS position
FROM r WHERE sales_quantity = 0 OR sales_quantity < 0.1 * current_stock
"""


def operator_performance(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return reports.operator_performance(t.between("roasting_batches", "roast_date", start, end), t.employees)


OPERATOR_PERFORMANCE_SQL = """
WITH b AS (SELECT DISTINCT * FROM roasting_batches)
SELECT e.id, e.name, count(*) AS roast_count, sum(b.product_output) AS total_output,
       sum(b.material_used - b.product_output) AS total_loss,
       avg(CASE WHEN b.material_used > 0
                THEN CAST(b.material_used - b.product_output AS DOUBLE) / CAST(b.material_used AS DOUBLE) * 100
                ELSE 0 END) AS avg_loss_rate
FROM b LEFT JOIN employees e ON e.id = b.operator_id
GROUP BY e.id, e.name
"""


def salesperson_performance(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return reports.salesperson_performance(t.between("shop_orders", "order_date", start, end), t.employees)


SALESPERSON_PERFORMANCE_SQL = """
SELECT e.id, e.name, count(*) AS order_count, sum(o.total_amount) AS total_sales,
       coalesce(sum(o.total_amount) FILTER (WHERE o.order_type = 'retail'), 0) AS retail_sales,
       coalesce(sum(o.total_amount) FILTER (WHERE o.order_type = 'wholesale'), 0) AS wholesale_sales
FROM shop_orders o LEFT JOIN employees e ON e.id = o.salesperson_id
GROUP BY e.id, e.name
"""


def member_level_sales(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return reports.member_level_sales(ShopTables(spark, tables_dir).between("shop_orders", "order_date", start, end))


MEMBER_LEVEL_SALES_SQL = """
WITH g AS (
  SELECT member_level, count(*) AS order_count, sum(total_amount) AS total_sales
  FROM shop_orders WHERE order_type = 'retail' GROUP BY member_level),
t AS (SELECT sum(total_sales) AS grand_total FROM g)
SELECT member_level,
       CASE member_level WHEN 'normal' THEN '普通会员' WHEN 'silver' THEN '银卡会员'
                         WHEN 'gold' THEN '金卡会员' ELSE member_level END AS level_name,
       order_count, total_sales,
       CAST(CASE WHEN grand_total > 0
                 THEN round(CAST(total_sales AS DECIMAL(38, 10)) * 100 / grand_total, 2) ELSE 0 END
            AS DECIMAL(5, 2)) AS percentage,
       grand_total
FROM g, t
"""


def loss_rate_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.loss_rate_bands(ShopTables(spark, tables_dir).roasting_batches)


LOSS_RATE_BANDS_SQL = """
WITH b AS (
  SELECT DISTINCT id, CASE WHEN material_used > 0
      THEN CAST(material_used - product_output AS DOUBLE) / CAST(material_used AS DOUBLE) * 100
      ELSE 0 END AS loss_rate
  FROM roasting_batches)
SELECT id, loss_rate,
       CASE WHEN round(loss_rate, 6) > 10 THEN 'red' WHEN round(loss_rate, 6) > 5 THEN 'orange'
            ELSE 'green' END AS band
FROM b
"""


def category_sales(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return reports.category_sales(t.lines_between(start, end), t.finished_products)


CATEGORY_SALES_SQL = """
WITH g AS (
  SELECT p.category, sum(l.subtotal) AS total_revenue, sum(l.quantity) AS total_quantity,
         count(DISTINCT l.order_id) AS order_count
  FROM order_lines l JOIN finished_products p ON p.id = l.product_id GROUP BY p.category)
SELECT *, CASE WHEN sum(total_revenue) OVER () > 0
               THEN CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE)
               ELSE 0 END AS share
FROM g
"""


def monthly_loss_statistics(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return reports.monthly_loss_statistics(t.between("roasting_batches", "roast_date", start, end), t.raw_materials)


_YIELD_SQL = """
WITH b AS (SELECT DISTINCT * FROM roasting_batches)
SELECT {keys}, d.name{category}, count(*) AS roast_count,
       sum(b.material_used) AS total_material_used, sum(b.product_output) AS total_product_output,
       sum(b.material_used - b.product_output) AS total_loss,
       avg(CASE WHEN b.material_used > 0
                THEN CAST(b.material_used - b.product_output AS DOUBLE) / CAST(b.material_used AS DOUBLE) * 100
                ELSE 0 END) AS avg_loss_rate
FROM b LEFT JOIN {dim} d ON d.id = b.{fk}
GROUP BY ALL
"""

MONTHLY_LOSS_STATISTICS_SQL = _YIELD_SQL.format(
    keys="strftime(b.roast_date, '%Y-%m') AS month, b.material_id", category="",
    dim="raw_materials", fk="material_id",
)


def loss_statistics(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return reports.loss_statistics(t.between("roasting_batches", "roast_date", start, end), t.raw_materials)


LOSS_STATISTICS_SQL = _YIELD_SQL.format(
    keys="b.material_id", category=", d.category", dim="raw_materials", fk="material_id"
)


def loss_statistics_by_product(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return reports.loss_statistics_by_product(t.between("roasting_batches", "roast_date", start, end), t.finished_products)


LOSS_STATISTICS_BY_PRODUCT_SQL = _YIELD_SQL.format(
    keys="b.product_id", category=", d.category", dim="finished_products", fk="product_id"
)


def batch_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.batch_loss(ShopTables(spark, tables_dir).roasting_batches)


BATCH_LOSS_SQL = """
SELECT DISTINCT id, material_used - product_output AS loss_weight,
       CASE WHEN material_used > 0
            THEN CAST(material_used - product_output AS DOUBLE) / CAST(material_used AS DOUBLE) * 100
            ELSE 0 END AS loss_rate
FROM roasting_batches
"""


def category_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return reports.category_sales_trend(t.order_lines, t.shop_orders, t.finished_products)


CATEGORY_SALES_TREND_SQL = """
WITH g AS (
  SELECT strftime(o.order_date, '%Y-%m') AS month, p.category, sum(l.subtotal) AS total_revenue
  FROM order_lines l JOIN shop_orders o ON o.id = l.order_id JOIN finished_products p ON p.id = l.product_id
  GROUP BY ALL),
m AS (SELECT month, sum(total_revenue) AS revenue FROM g GROUP BY month)
SELECT g.month, g.category, g.total_revenue,
       CASE WHEN m.revenue > 0 THEN CAST(g.total_revenue AS DOUBLE) / CAST(m.revenue AS DOUBLE) ELSE 0 END AS share
FROM g JOIN m ON m.month = g.month
"""


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return reports.products_bought_together(t.order_lines, t.finished_products)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IN (SELECT id FROM finished_products)),
n AS (SELECT count(DISTINCT order_id) AS baskets FROM b),
c AS (SELECT product_id, count(*) AS k FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS order_count
      FROM b x JOIN b y ON y.order_id = x.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, order_count, order_count / baskets AS support,
       CAST(order_count AS DOUBLE) * baskets / (CAST(ca.k AS DOUBLE) * cb.k) AS lift
FROM p, n, c ca, c cb
WHERE ca.product_id = product_a AND cb.product_id = product_b AND order_count * 1000 >= baskets
"""


def _period_reports(spark: SparkSession, tables_dir: str, start: str | None, end: str | None) -> list[tuple]:
    """Name, report and text that identifies a row, for every report of the period."""
    month_and_material = F.concat_ws("/", "month", "material_id")
    return [
        (job.__name__, job(spark, tables_dir, start, end), key)
        for job, key in [
            (product_sales, F.col("id")),
            (profit_analysis, F.col("product_id")),
            (loss_statistics, F.col("material_id")),
            (operator_performance, F.col("id")),
            (salesperson_performance, F.col("id")),
            (member_level_sales, F.col("member_level")),
            (category_sales, F.col("category")),
            (monthly_loss_statistics, month_and_material),
        ]
    ]


def publish_period_statistics(
    spark: SparkSession, tables_dir: str, start: str | None = PERIOD_START, end: str | None = PERIOD_END, out_dir: str | None = None
) -> DataFrame:
    """All statistics reports of a period as one table of measures; either date may be None.

    With ``out_dir``, each report is also written there as a table with all its columns.
    """
    measures = None
    for name, report, key in _period_reports(spark, tables_dir, start, end):
        if out_dir is not None:
            write_table(report, os.path.join(out_dir, name))
        rows = reports.as_measures(report, name, key)
        measures = rows if measures is None else measures.unionByName(rows)
    return measures


_YIELD = ["roast_count", "total_material_used", "total_product_output", "total_loss", "avg_loss_rate"]

_PERIOD_MEASURES = [
    ("product_sales", PRODUCT_SALES_SQL, "id", ["total_quantity", "total_sales", "order_count"]),
    ("profit_analysis", PROFIT_ANALYSIS_SQL, "product_id", ["total_quantity", "total_revenue", "total_cost", "total_profit"]),
    ("loss_statistics", LOSS_STATISTICS_SQL, "material_id", _YIELD),
    ("operator_performance", OPERATOR_PERFORMANCE_SQL, "id", ["roast_count", "total_output", "total_loss", "avg_loss_rate"]),
    ("salesperson_performance", SALESPERSON_PERFORMANCE_SQL, "id", ["order_count", "total_sales", "retail_sales", "wholesale_sales"]),
    ("member_level_sales", MEMBER_LEVEL_SALES_SQL, "member_level", ["order_count", "total_sales", "percentage", "grand_total"]),
    ("category_sales", CATEGORY_SALES_SQL, "category", ["total_revenue", "total_quantity", "order_count", "share"]),
    ("monthly_loss_statistics", MONTHLY_LOSS_STATISTICS_SQL, "month || '/' || material_id", _YIELD),
]

PUBLISH_PERIOD_STATISTICS_SQL = """
WITH shop_orders AS (SELECT * FROM main.shop_orders WHERE order_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'),
order_lines AS (SELECT * FROM main.order_lines WHERE order_id IN (SELECT id FROM shop_orders)),
roasting_batches AS (SELECT * FROM main.roasting_batches WHERE roast_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'),
""" + ",\n".join(f"r_{name} AS ({sql})" for name, sql, _, _ in _PERIOD_MEASURES) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST({key} AS VARCHAR) AS row_key, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM r_{name}"
    for name, _, key, measures in _PERIOD_MEASURES
    for m in measures
)
