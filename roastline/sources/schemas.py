"""Declared types of the shop tables.

Every read goes through these schemas; nothing is inferred from files. Quantities
are decimal(18,3) (weights in jin), money decimal(18,2), unrounded pay and values
decimal(24,6), quotients such as average cost and loss rate are doubles.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

QTY = DecimalType(18, 3)
MONEY = DecimalType(18, 2)
AMOUNT = DecimalType(24, 6)
RATE = DecimalType(12, 6)


def _struct(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


EMPLOYEES = _struct(
    ("id", LongType(), False),
    ("name", StringType(), False),
    ("phone", StringType(), True),
    ("role", StringType(), False),
    ("status", StringType(), True),
    ("created_at", TimestampType(), True),
)

RAW_MATERIALS = _struct(
    ("id", LongType(), False),
    ("name", StringType(), False),
    ("category", StringType(), True),
    ("unit", StringType(), True),
    ("current_stock", QTY, False),
    ("avg_cost", DoubleType(), False),
    ("safety_stock", QTY, True),
    ("created_at", TimestampType(), True),
)

FINISHED_PRODUCTS = _struct(
    ("id", LongType(), False),
    ("name", StringType(), False),
    ("raw_material_id", LongType(), True),
    ("category", StringType(), True),
    ("unit", StringType(), True),
    ("current_stock", QTY, False),
    ("retail_price", MONEY, False),
    ("wholesale_price", MONEY, True),
    ("is_gift_box", BooleanType(), False),
    ("created_at", TimestampType(), True),
)

GIFT_BOX_ITEMS = _struct(
    ("id", LongType(), False),
    ("gift_box_id", LongType(), False),
    ("product_id", LongType(), False),
    ("quantity", QTY, False),
    ("created_at", TimestampType(), True),
)

SALARY_CONFIG = _struct(
    ("id", LongType(), False),
    ("role", StringType(), False),
    ("config_type", StringType(), False),
    ("config_value", StringType(), False),
    ("description", StringType(), True),
    ("is_active", BooleanType(), False),
    ("created_at", TimestampType(), True),
)

MATERIAL_RECEIPTS = _struct(
    ("id", LongType(), False),
    ("seq", LongType(), False),
    ("material_id", LongType(), False),
    ("quantity", QTY, True),
    ("unit_price", MONEY, True),
    ("supplier", StringType(), True),
    ("inbound_date", DateType(), False),
    ("operator_id", LongType(), True),
    ("remark", StringType(), True),
    ("created_at", TimestampType(), False),
)

ROASTING_BATCHES = _struct(
    ("id", LongType(), False),
    ("seq", LongType(), False),
    ("roast_date", DateType(), False),
    ("operator_id", LongType(), False),
    ("material_id", LongType(), False),
    ("material_used", QTY, False),
    ("product_id", LongType(), False),
    ("product_output", QTY, False),
    ("remark", StringType(), True),
    ("created_at", TimestampType(), False),
)

SHOP_ORDERS = _struct(
    ("id", LongType(), False),
    ("order_no", StringType(), False),
    ("order_date", DateType(), False),
    ("salesperson_id", LongType(), False),
    ("total_amount", MONEY, False),
    ("order_type", StringType(), False),
    ("member_level", StringType(), True),
    ("customer_name", StringType(), True),
    ("customer_phone", StringType(), True),
    ("remark", StringType(), True),
    ("created_at", TimestampType(), False),
)

ORDER_LINES = _struct(
    ("id", LongType(), False),
    ("order_id", LongType(), False),
    ("product_id", LongType(), False),
    ("quantity", QTY, False),
    ("unit_price", MONEY, False),
    ("subtotal", MONEY, False),
    ("created_at", TimestampType(), False),
)

ORDER_REQUESTS = _struct(
    ("request_id", LongType(), False),
    ("seq", LongType(), False),
    ("kind", StringType(), False),
    ("order_id", LongType(), True),
    ("body", StringType(), True),
    ("received_at", TimestampType(), False),
)

SALARY_REWARDS = _struct(
    ("id", LongType(), False),
    ("employee_id", LongType(), False),
    ("reward_type", StringType(), False),
    ("amount", MONEY, False),
    ("reward_date", DateType(), False),
    ("reason", StringType(), True),
    ("created_at", TimestampType(), False),
)

ADMIN_CHANGES = _struct(
    ("change_id", LongType(), False),
    ("seq", LongType(), False),
    ("entity", StringType(), False),
    ("action", StringType(), False),
    ("target_id", LongType(), False),
    ("payload", StringType(), True),
    ("changed_at", TimestampType(), False),
)

SUPPLIER_ALIASES = _struct(
    ("id", LongType(), False),
    ("spelling", StringType(), True),
    ("supplier_id", LongType(), True),
    ("created_at", TimestampType(), True),
)

#: Table name -> declared schema, in load order.
TABLES: dict[str, StructType] = {
    "employees": EMPLOYEES,
    "raw_materials": RAW_MATERIALS,
    "finished_products": FINISHED_PRODUCTS,
    "gift_box_items": GIFT_BOX_ITEMS,
    "salary_config": SALARY_CONFIG,
    "material_receipts": MATERIAL_RECEIPTS,
    "roasting_batches": ROASTING_BATCHES,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "order_requests": ORDER_REQUESTS,
    "salary_rewards": SALARY_REWARDS,
    "admin_changes": ADMIN_CHANGES,
}

#: Small hand-kept lists beside the shop's own tables.
LOOKUPS: dict[str, StructType] = {"supplier_aliases": SUPPLIER_ALIASES}

#: Tables whose rows may be delivered more than once; copies share the first column.
REDELIVERED = {"material_receipts", "roasting_batches", "order_requests"}

#: Items of an order request body. Quantities arrive as numbers or numeric text,
#: so every field is read as a string and cast afterwards.
ORDER_ITEM_JSON = StructType(
    [
        StructField("product_id", StringType()),
        StructField("quantity", StringType()),
        StructField("unit_price", StringType()),
    ]
)

#: Daily pay summary, one row per date, employee and role worked.
DAILY_PAY = _struct(
    ("summary_date", DateType(), False),
    ("employee_id", LongType(), False),
    ("role", StringType(), False),
    ("total_output", QTY, False),
    ("piecework_pay", AMOUNT, False),
    ("retail_sales", MONEY, False),
    ("wholesale_sales", MONEY, False),
    ("retail_commission", AMOUNT, False),
    ("wholesale_commission", AMOUNT, False),
    ("total_commission", AMOUNT, False),
)

#: Values of columns that a stored file lacks. A stored NULL stays NULL.
DEFAULTS = {
    "employees": {"status": "'active'"},
    "raw_materials": {"unit": "'斤'", "current_stock": "0", "avg_cost": "0", "safety_stock": "50"},
    "finished_products": {"unit": "'斤'", "current_stock": "0", "wholesale_price": "0", "is_gift_box": "false"},
    "shop_orders": {"order_type": "'retail'", "member_level": "'normal'"},
    "salary_config": {"is_active": "true"},
}


def with_defaults(name: str) -> StructType:
    """Schema of a table, with the declared default of each column for files without it."""
    defaults, fields = DEFAULTS.get(name, {}), []
    for f in (TABLES | LOOKUPS)[name].fields:
        value = f"CAST({defaults[f.name]} AS {f.dataType.simpleString()})" if f.name in defaults else None
        fields.append(StructField(f.name, f.dataType, f.nullable, {"EXISTS_DEFAULT": value} if value else None))
    return StructType(fields)


__all__ = [
    "AMOUNT",
    "DEFAULTS",
    "DAILY_PAY",
    "MONEY",
    "QTY",
    "RATE",
    "LOOKUPS",
    "REDELIVERED",
    "TABLES",
    "with_defaults",
]
