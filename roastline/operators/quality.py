"""Row checks on the shop tables: required values, allowed codes, unique numbers, references.

Each check is a column expression producing a reason or NULL; references are tested
with left joins to the parent key sets (deduplicated first), duplicate order numbers
with a grouped count joined back, so every check is a shuffle-friendly set operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.operators.catalog import ROLES, WHOLESALE_SHARE
from roastline.sources.requests import DEFAULT_MEMBER_LEVEL
from roastline.sources.schemas import MONEY

#: Reward types a payroll reward may carry.
REWARD_TYPES = ("bonus", "penalty")

#: References checked per table: (table, column, parent table).
REFERENCES = [
    ("finished_products", "raw_material_id", "raw_materials"),
    ("material_receipts", "material_id", "raw_materials"),
    ("roasting_batches", "material_id", "raw_materials"),
    ("gift_box_items", "gift_box_id", "finished_products"),
    ("gift_box_items", "product_id", "finished_products"),
    ("roasting_batches", "product_id", "finished_products"),
    ("order_lines", "product_id", "finished_products"),
    ("material_receipts", "operator_id", "employees"),
    ("roasting_batches", "operator_id", "employees"),
    ("shop_orders", "salesperson_id", "employees"),
    ("salary_rewards", "employee_id", "employees"),
    ("order_lines", "order_id", "shop_orders"),
]

#: Tables the checks cover.
CHECKED = (
    "employees", "finished_products", "gift_box_items", "material_receipts",
    "roasting_batches", "shop_orders", "order_lines", "salary_rewards",
)


def _with_reference_flags(df: DataFrame, table: str, tables: dict[str, DataFrame]) -> tuple[DataFrame, list[Column]]:
    reasons = []
    for i, (child, col, parent) in enumerate(REFERENCES):
        if child != table:
            continue
        flag = f"_ref{i}"
        keys = tables[parent].select(F.col("id").alias(col)).distinct().withColumn(flag, F.lit(True))
        df = df.join(keys, col, "left")
        reasons.append(F.when(F.col(col).isNotNull() & F.col(flag).isNull(), F.lit(f"missing:{col}")))
    return df, reasons


def table_reasons(table: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of one table with the array of every reason it is rejected (empty when accepted)."""
    df = tables[table]
    first = df.columns[0]
    df, reasons = _with_reference_flags(df, table, tables)
    if table == "material_receipts":
        reasons += [
            F.when(F.col("quantity").isNull(), F.lit("null:quantity")),
            F.when(F.col("unit_price").isNull(), F.lit("null:unit_price")),
        ]
    if table == "employees":
        reasons.append(F.when(~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), F.lit("enum:role")))
    if table == "salary_rewards":
        reasons.append(
            F.when(~F.coalesce(F.col("reward_type").isin(*REWARD_TYPES), F.lit(False)), F.lit("enum:reward_type"))
        )
    if table == "shop_orders":
        shared = df.groupBy("order_no").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
        df = df.join(shared, "order_no", "left")
        reasons.append(F.when(F.col("_copies").isNotNull(), F.lit("duplicate:order_no")))
    arr = F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons)))) if reasons else F.array().cast("array<string>")
    return df.select(F.lit(table).alias("table_name"), F.col(first).alias("row_id"), arr.alias("reasons"))


def validate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rejected row: table_name, row_id (first column) and sorted distinct reasons."""
    parts = [table_reasons(t, tables).where(F.size("reasons") > 0) for t in CHECKED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_counts(raw: dict[str, DataFrame], rejected: DataFrame) -> DataFrame:
    """Per table: rows read, distinct first-column values kept, distinct ids rejected."""
    rej = rejected.groupBy("table_name").agg(F.count_distinct("row_id").alias("rows_rejected"))
    parts = []
    for name, df in raw.items():
        first = df.columns[0]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows_read"), F.count_distinct(first).alias("rows_kept")).select(
                F.lit(name).alias("table_name"), "rows_read", "rows_kept"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(rej, "table_name", "left").select(
        "table_name", "rows_read", "rows_kept", F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected")
    )


def backfill_products(products: DataFrame) -> DataFrame:
    """Missing or zero wholesale prices become 80% of retail, rounded half-up to cents."""
    default = F.round(F.col("retail_price") * F.lit(WHOLESALE_SHARE).cast("decimal(2,1)"), 2)
    return products.withColumn(
        "wholesale_price",
        F.when(F.col("wholesale_price").isNull() | (F.col("wholesale_price") == 0), default)
        .otherwise(F.col("wholesale_price"))
        .cast(MONEY),
    )


def backfill_orders(orders: DataFrame) -> DataFrame:
    """Missing member levels become 'normal'; any other stored value stays."""
    return orders.withColumn("member_level", F.coalesce(F.col("member_level"), F.lit(DEFAULT_MEMBER_LEVEL)))


def backfill_report(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Backfilled values of both tables side by side, one row per stored row."""
    p = backfill_products(products).select(
        F.lit("finished_products").alias("table_name"), "id", "wholesale_price", F.lit(None).cast("string").alias("member_level")
    )
    o = backfill_orders(orders).select(
        F.lit("shop_orders").alias("table_name"), "id", F.lit(None).cast(MONEY).alias("wholesale_price"), "member_level"
    )
    return p.unionByName(o)
