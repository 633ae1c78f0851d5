"""Parsing raw order submissions (``order_requests.body``) into typed headers and items.

The body is parsed once against an explicit schema: fields are read as text and then
cast, because quantities arrive both as numbers and as numeric text. A body that is
not a JSON object (including cut-off JSON) parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.sources.schemas import ORDER_ITEM_JSON, QTY

#: Order type and membership level used when a submission leaves them out.
DEFAULT_ORDER_TYPE = "retail"
DEFAULT_MEMBER_LEVEL = "normal"


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def item_list(text: Column) -> Column:
    """Items of a JSON list, NULL for anything else; an element that is no object is an item without fields."""
    elements = F.when(F.ltrim(text).startswith("["), F.from_json(text, "array<string>"))
    return F.transform(elements, lambda e: F.coalesce(F.from_json(F.when(F.ltrim(e).startswith("{"), e), ORDER_ITEM_JSON), F.from_json(F.lit("{}"), ORDER_ITEM_JSON)))


def create_requests(requests: DataFrame) -> DataFrame:
    """Create requests with their parsed header and item list.

    Columns: request_id, seq, received_at, is_object, items (array or NULL when the
    body has no list), order_date, salesperson_id, order_type, member_level,
    customer_name, customer_phone, remark, header_ok (order date and salesperson set).
    """
    # One parse per body: a map of field -> text (numbers and nested lists as their
    # JSON text), NULL unless the body is a JSON object.
    parsed = requests.where(F.col("kind") == "create").select(
        "request_id", "seq", "received_at", F.from_json("body", "map<string,string>").alias("b")
    )
    b = F.col("b")
    order_type = F.coalesce(_blank_to_null(b["order_type"]), F.lit(DEFAULT_ORDER_TYPE))
    level = F.when(
        (order_type == "wholesale") | F.coalesce(b["member_level"], F.lit("")).isin(""),
        F.lit(DEFAULT_MEMBER_LEVEL),
    ).otherwise(b["member_level"])
    out = parsed.select(
        "request_id",
        "seq",
        "received_at",
        b.isNotNull().alias("is_object"),
        item_list(b["items"]).alias("items"),
        b["order_date"].try_cast("date").alias("order_date"),
        b["salesperson_id"].try_cast("bigint").alias("salesperson_id"),
        order_type.alias("order_type"),
        level.alias("member_level"),
        _blank_to_null(b["customer_name"]).alias("customer_name"),
        _blank_to_null(b["customer_phone"]).alias("customer_phone"),
        _blank_to_null(b["remark"]).alias("remark"),
    )
    return out.withColumn(
        "header_ok", F.col("order_date").isNotNull() & F.col("salesperson_id").isNotNull()
    )


def request_items(creates: DataFrame) -> DataFrame:
    """One row per submitted item with its 0-based position; repeats stay separate rows.

    ``item_ok`` holds when the item has a product id and a numeric, non-negative quantity.
    """
    items = creates.where(F.col("items").isNotNull()).select(
        "request_id", F.posexplode("items").alias("item_pos", "it")
    )
    pid = F.col("it.product_id").try_cast("bigint")
    q = F.col("it.quantity").try_cast(QTY)
    return items.select(
        "request_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        pid.alias("product_id"),
        q.alias("quantity"),
        (pid.isNotNull() & q.isNotNull() & (q >= 0)).alias("item_ok"),
    )


def request_flags(creates: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per create request: whether its items are well-formed and all name known products."""
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    per = (
        items.join(known, "product_id", "left")
        .groupBy("request_id")
        .agg(
            F.bool_and("item_ok").alias("_items_ok"),
            F.bool_and(F.col("_known").isNotNull()).alias("_all_known"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )
    listed = F.col("is_object") & F.col("items").isNotNull()
    return creates.join(per, "request_id", "left").select(
        "*",
        (listed & F.coalesce("_items_ok", F.lit(True))).alias("items_ok"),
        (listed & F.coalesce("_items_ok", F.lit(True)) & F.coalesce("_all_known", F.lit(True))).alias("known_ok"),
    ).drop("_items_ok", "_all_known")
