"""Data-quality jobs: row checks, typed loading with a quarantine, and legacy backfill."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators import quality
from roastline.sources.schemas import MONEY, QTY, TABLES
from roastline.sources.tables import ShopTables
from roastline.sources.writers import write_table


def _deduplicated(t: ShopTables) -> dict[str, DataFrame]:
    return {name: t.table(name) for name in TABLES}


def validate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_rows(_deduplicated(ShopTables(spark, tables_dir)))


def load_validated_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, kept and rejected per table under the declared schemas."""
    t = ShopTables(spark, tables_dir)
    rejected = quality.validate_rows(_deduplicated(t))
    return quality.load_counts({name: t.raw(name) for name in TABLES}, rejected)


def publish_validated_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write accepted rows of every table and a quarantine of rejected rows with reasons.

    Returns the per-table counts. Each table is written whole to its own folder, so
    a rerun replaces it completely.
    """
    t = ShopTables(spark, tables_dir)
    tables = _deduplicated(t)
    rejected = quality.validate_rows(tables)
    write_table(rejected, os.path.join(out_dir, "quarantine"))
    for name, df in tables.items():
        first = df.columns[0]
        bad = rejected.where(F.col("table_name") == name).select(F.col("row_id").alias(first))
        write_table(df.join(bad, first, "left_anti"), os.path.join(out_dir, name))
    return quality.load_counts({name: t.raw(name) for name in TABLES}, rejected)


def backfill_legacy_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return quality.backfill_report(t.finished_products, t.shop_orders)


BACKFILL_LEGACY_COLUMNS_SQL = """
SELECT 'finished_products' AS table_name, id,
       CAST(CASE WHEN wholesale_price IS NULL OR wholesale_price = 0 THEN round(retail_price * 0.8, 2)
                 ELSE wholesale_price END AS DECIMAL(18, 2)) AS wholesale_price,
       CAST(NULL AS VARCHAR) AS member_level
FROM finished_products
UNION ALL
SELECT 'shop_orders', id, NULL, coalesce(member_level, 'normal') FROM shop_orders
"""


_VALIDATE_CTES = """r AS (SELECT DISTINCT * FROM material_receipts),
b AS (SELECT DISTINCT * FROM roasting_batches),
shared AS (SELECT order_no FROM shop_orders GROUP BY order_no HAVING count(*) > 1),
checked AS (
  SELECT 'employees' AS table_name, id AS row_id,
         [CASE WHEN coalesce(role NOT IN ('operator', 'salesperson', 'admin'), true) THEN 'enum:role' END] AS rs
  FROM employees
  UNION ALL
  SELECT 'finished_products', id,
         [CASE WHEN raw_material_id IS NOT NULL AND raw_material_id NOT IN (SELECT id FROM raw_materials)
               THEN 'missing:raw_material_id' END]
  FROM finished_products
  UNION ALL
  SELECT 'gift_box_items', id,
         [CASE WHEN gift_box_id NOT IN (SELECT id FROM finished_products) THEN 'missing:gift_box_id' END,
          CASE WHEN product_id NOT IN (SELECT id FROM finished_products) THEN 'missing:product_id' END]
  FROM gift_box_items
  UNION ALL
  SELECT 'material_receipts', id,
         [CASE WHEN quantity IS NULL THEN 'null:quantity' END,
          CASE WHEN unit_price IS NULL THEN 'null:unit_price' END,
          CASE WHEN material_id NOT IN (SELECT id FROM raw_materials) THEN 'missing:material_id' END,
          CASE WHEN operator_id IS NOT NULL AND operator_id NOT IN (SELECT id FROM employees)
               THEN 'missing:operator_id' END]
  FROM r
  UNION ALL
  SELECT 'roasting_batches', id,
         [CASE WHEN material_id NOT IN (SELECT id FROM raw_materials) THEN 'missing:material_id' END,
          CASE WHEN product_id NOT IN (SELECT id FROM finished_products) THEN 'missing:product_id' END,
          CASE WHEN operator_id NOT IN (SELECT id FROM employees) THEN 'missing:operator_id' END]
  FROM b
  UNION ALL
  SELECT 'shop_orders', id,
         [CASE WHEN order_no IN (SELECT order_no FROM shared) THEN 'duplicate:order_no' END,
          CASE WHEN salesperson_id NOT IN (SELECT id FROM employees) THEN 'missing:salesperson_id' END]
  FROM shop_orders
  UNION ALL
  SELECT 'order_lines', id,
         [CASE WHEN product_id NOT IN (SELECT id FROM finished_products) THEN 'missing:product_id' END,
          CASE WHEN order_id NOT IN (SELECT id FROM shop_orders) THEN 'missing:order_id' END]
  FROM order_lines
  UNION ALL
  SELECT 'salary_rewards', id,
         [CASE WHEN coalesce(reward_type NOT IN ('bonus', 'penalty'), true) THEN 'enum:reward_type' END,
          CASE WHEN employee_id NOT IN (SELECT id FROM employees) THEN 'missing:employee_id' END]
  FROM salary_rewards)
"""

VALIDATE_ROWS_SQL = "WITH " + _VALIDATE_CTES + """
SELECT table_name, row_id, list_sort(list_distinct(rs)) AS reasons
FROM checked WHERE len(list_distinct(rs)) > 0
"""

_FIRST_COLUMNS = {"order_requests": "request_id", "admin_changes": "change_id"}

LOAD_VALIDATED_TABLES_SQL = (
    "WITH " + _VALIDATE_CTES + ", rej AS (SELECT table_name, count(DISTINCT row_id) AS n FROM checked "
    "WHERE len(list_distinct(rs)) > 0 GROUP BY table_name), counts AS ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS rows_read, count(DISTINCT {_FIRST_COLUMNS.get(name, 'id')}) AS rows_kept "
        f"FROM {name}"
        for name in TABLES
    )
    + ") SELECT c.table_name, c.rows_read, c.rows_kept, coalesce(rej.n, 0) AS rows_rejected "
    "FROM counts c LEFT JOIN rej ON rej.table_name = c.table_name"
)


def defaulted_columns(t: ShopTables) -> DataFrame:
    """Columns of materials, products and orders that older files may lack, as loaded, one row per stored row."""
    columns = {"unit": "string", "safety_stock": QTY, "wholesale_price": MONEY, "member_level": "string"}

    def rows(name: str) -> DataFrame:
        df = t.table(name)
        return df.select(F.lit(name).alias("table_name"), "id", *((F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()))

    return rows("raw_materials").unionByName(rows("finished_products")).unionByName(rows("shop_orders"))
