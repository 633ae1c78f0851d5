"""Sales, profit and yield reports.

Every report aggregates the fact table on its own key first (Spark does the partial
aggregation map-side), then joins the small aggregated result to the dimension it
needs, and only then regroups by the dimension's id where the report asks for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from roastline.functions.columns import (
    attach_one_row,
    between_dates,
    loss_band,
    loss_rate,
    loss_weight,
    margin_band,
    month_of,
    round_half_away,
    with_position,
)
from roastline.sources.schemas import MONEY, QTY

#: Display names of the membership levels (normal, silver, gold); other codes show as stored.
LEVEL_NAMES = {"normal": "普通会员", "silver": "银卡会员", "gold": "金卡会员"}

#: Date patterns of the sales-trend grains; any other grain means day.
TREND_GRAINS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def _on_or_after(c: Column, as_of: str, days: int) -> Column:
    return c >= F.date_sub(F.to_date(F.lit(as_of)), days)


def _one_row_join(frames: list[DataFrame]) -> DataFrame:
    """Put one-row aggregates side by side (each input has exactly one row)."""
    out = frames[0]
    for f in frames[1:]:
        out = attach_one_row(out, f)
    return out


def _channel_sums(amount: Column, order_type: Column) -> list[Column]:
    """Total over every type, and retail / wholesale over exact type matches only."""
    zero = F.lit(0).cast(MONEY)
    return [
        F.coalesce(F.sum(amount), zero).cast(MONEY).alias("total_sales"),
        F.coalesce(F.sum(F.when(order_type == "retail", amount)), zero)
        .cast(MONEY)
        .alias("retail_sales"),
        F.coalesce(F.sum(F.when(order_type == "wholesale", amount)), zero)
        .cast(MONEY)
        .alias("wholesale_sales"),
    ]


# --------------------------------------------------------------------------- dashboard


def dashboard_kpis(
    orders: DataFrame,
    batches: DataFrame,
    materials: DataFrame,
    employees: DataFrame,
    as_of: str,
) -> DataFrame:
    """One row for a business day: sales, roasting, low stock and active staff counts."""
    day = F.to_date(F.lit(as_of))
    sales = orders.where(F.col("order_date") == day).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("total_sales"),
    )
    roast = batches.where(F.col("roast_date") == day).agg(
        F.count(F.lit(1)).alias("roast_count"),
        F.coalesce(F.sum("product_output"), F.lit(0)).cast(QTY).alias("total_output"),
        F.coalesce(F.sum(loss_weight(F.col("material_used"), F.col("product_output"))), F.lit(0))
        .cast(QTY)
        .alias("total_loss"),
    )
    low = materials.agg(
        F.count(F.when(F.col("current_stock") < F.col("safety_stock"), 1)).alias("low_stock_count")
    )
    active = employees.where(F.col("status") == "active")
    staff = active.agg(
        F.count(F.when(F.col("role") == "operator", 1)).alias("_ops"),
        F.count(F.when(F.col("role") == "salesperson", 1)).alias("_sales"),
    ).select(
        F.when(F.col("_ops") > 0, F.col("_ops")).alias("operator_count"),
        F.when(F.col("_sales") > 0, F.col("_sales")).alias("salesperson_count"),
    )
    return _one_row_join([sales, roast, low, staff]).select(
        "order_count",
        "total_sales",
        "roast_count",
        "total_output",
        "total_loss",
        "low_stock_count",
        "operator_count",
        "salesperson_count",
    )


def recent_sales_trend(orders: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Orders and sales per day from ``as_of - days`` on (no upper bound); idle days omitted."""
    return (
        orders.where(_on_or_after(F.col("order_date"), as_of, days))
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").cast(MONEY).alias("total_sales"),
        )
    )


def _top_products_by_sales(per_product: DataFrame, top: int, id_col: str) -> DataFrame:
    ranked = per_product.orderBy(
        F.col("total_sales").desc(), F.col(id_col).asc_nulls_last()
    ).limit(top)
    w = Window.orderBy(F.col("total_sales").desc(), F.col(id_col).asc_nulls_last())
    return ranked.withColumn("rank", F.row_number().over(w))


def recent_top_products(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    as_of: str,
    days: int = 30,
    top: int = 10,
) -> DataFrame:
    """Top products by sales over the trailing window; bundles count as sold."""
    recent = orders.where(_on_or_after(F.col("order_date"), as_of, days)).select(
        F.col("id").alias("order_id")
    )
    per_product = (
        lines.join(recent, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").cast(QTY).alias("total_quantity"),
            F.sum("subtotal").cast(MONEY).alias("total_sales"),
        )
        .join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")), "product_id")
    )
    return _top_products_by_sales(per_product, top, "product_id").select(
        "rank", "product_id", "product_name", "total_quantity", "total_sales"
    )


# --------------------------------------------------------------------------- sales


def sales_trend(orders: DataFrame, group_by: str = "day", start: str | None = None, end: str | None = None) -> DataFrame:
    """Orders and sales per day, month or year (``period`` is text); other grains mean day."""
    pattern = TREND_GRAINS.get(group_by, TREND_GRAINS["day"])
    df = orders
    if start is not None:
        df = df.where(F.col("order_date") >= F.to_date(F.lit(start)))
    if end is not None:
        df = df.where(F.col("order_date") <= F.to_date(F.lit(end)))
    return (
        df.groupBy(F.date_format("order_date", pattern).alias("period"))
        .agg(F.count(F.lit(1)).alias("order_count"), *_channel_sums(F.col("total_amount"), F.col("order_type")))
        .select("period", "order_count", "total_sales", "retail_sales", "wholesale_sales")
    )


def product_sales(lines: DataFrame, products: DataFrame, top: int = 20) -> DataFrame:
    """Top products by revenue with quantity and distinct orders; unknown products form one group.

    Lines are first reduced to one row per (product, order), which makes the distinct
    order count exact and spreads a best-selling product over many tasks. Only one row per
    product then meets the product table; an order with several unknown products counts
    once for their group.
    """
    known = products.select(F.col("id").alias("product_id"), F.col("id"))
    per_order = lines.groupBy("product_id", "order_id").agg(F.sum("quantity").alias("q"), F.sum("subtotal").alias("s"))
    sums = (F.sum("q").alias("q"), F.sum("s").alias("s"))
    unknown = per_order.join(known, "product_id", "left_anti").groupBy("order_id").agg(*sums)
    unknown = unknown.agg(*sums, F.count(F.lit(1)).alias("n")).where("n > 0").select(F.lit(None).cast("long").alias("id"), "q", "s", "n")
    per_product = per_order.groupBy("product_id").agg(*sums, F.count(F.lit(1)).alias("n"))
    return _ranked_products(per_product.join(known, "product_id").select("id", "q", "s", "n").unionByName(unknown), products, top)


def _ranked_products(sums: DataFrame, products: DataFrame, top: int) -> DataFrame:
    """Names and ranks for one row of quantity, sales and orders per product."""
    grouped = sums.join(products.select("id", F.col("name").alias("product_name"), "category"), "id", "left").select(
        "id", "product_name", "category",
        F.col("q").cast(QTY).alias("total_quantity"), F.col("s").cast(MONEY).alias("total_sales"), F.col("n").alias("order_count"),
    )
    return _top_products_by_sales(grouped, top, "id").select(
        "rank", "id", "product_name", "category", "total_quantity", "total_sales", "order_count"
    )


def daily_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Quantity, sales and distinct orders per order date, order type and product.

    ``orders`` has order_id, order_date and order_type; lines of other orders are left out.
    """
    # Dealt by order alone and sorted once, the lines serve both the join and the count of orders.
    same_product = Window.partitionBy("order_id", "product_id").orderBy("product_id")
    counted = lines.repartition("order_id").withColumn("line", F.row_number().over(same_product))
    return counted.join(orders, "order_id").groupBy("order_date", "order_type", "product_id").agg(
        F.sum("quantity").cast(QTY).alias("total_quantity"), F.sum("subtotal").cast(MONEY).alias("total_sales"),
        F.count(F.when(F.col("line") == 1, 1)).alias("order_count"),
    )


def product_sales_of_totals(totals: DataFrame, products: DataFrame, start: str | None = None, end: str | None = None, top: int = 20) -> DataFrame:
    """``product_sales`` over a date range, answered from stored daily totals; unknown products are left out.

    An order has one date and one type, so its products count it in one row of totals each.
    """
    sums = totals.where(between_dates(F.col("order_date"), start, end)).groupBy(F.col("product_id").alias("id")).agg(
        F.sum("total_quantity").alias("q"), F.sum("total_sales").alias("s"), F.sum("order_count").alias("n")
    )
    return _ranked_products(sums.join(products.select("id"), "id", "left_semi"), products, top)


def profit_analysis(lines: DataFrame, products: DataFrame, materials: DataFrame) -> DataFrame:
    """Revenue, cost at the material's average cost, profit and margin per loose product.

    A product whose material is missing keeps NULL cost, profit and margin. Roasting
    loss and bundle sales are not part of the cost.
    """
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").cast(QTY).alias("total_quantity"),
        F.sum("subtotal").cast(MONEY).alias("total_revenue"),
    )
    loose = products.where(~F.col("is_gift_box") & F.col("raw_material_id").isNotNull()).select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        "category",
        "raw_material_id",
    )
    costs = materials.select(F.col("id").alias("raw_material_id"), "avg_cost")
    joined = per_product.join(loose, "product_id").join(costs, "raw_material_id", "left")
    cost = F.col("total_quantity").cast("double") * F.col("avg_cost")
    profit = F.col("total_revenue").cast("double") - F.col("total_cost")
    margin = F.when(F.col("total_profit").isNull(), F.lit(None).cast("double")).when(
        F.col("total_revenue") > 0,
        round_half_away(F.col("total_profit") / F.col("total_revenue").cast("double") * 100.0, 2),
    ).otherwise(F.lit(0.0))
    return (
        joined.withColumn("total_cost", cost)
        .withColumn("total_profit", profit)
        .withColumn("profit_margin", margin)
        .select(
            "product_id",
            "product_name",
            "category",
            "total_quantity",
            "total_revenue",
            "total_cost",
            "total_profit",
            "profit_margin",
        )
    )


def profit_margin_bands(profit: DataFrame) -> DataFrame:
    return profit.select("product_id", "profit_margin", margin_band(F.col("profit_margin")).alias("band"))


def slow_moving_products(
    products: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    as_of: str,
    days: int = 30,
    min_stock: int = 10,
) -> DataFrame:
    """Stocked products that sold nothing, or under a tenth of their stock, in the window."""
    recent = orders.where(_on_or_after(F.col("order_date"), as_of, days)).select(
        F.col("id").alias("order_id")
    )
    sold = (
        lines.join(recent, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_q"), F.sum("subtotal").alias("_s"))
        .withColumnRenamed("product_id", "id")
    )
    stocked = products.where(F.col("current_stock") >= min_stock)
    rows = stocked.join(sold, "id", "left").select(
        "id",
        F.col("name").alias("product_name"),
        "category",
        "current_stock",
        "retail_price",
        F.coalesce(F.col("_q"), F.lit(0)).cast(QTY).alias("sales_quantity"),
        F.coalesce(F.col("_s"), F.lit(0)).cast(MONEY).alias("sales_amount"),
    )
    slow = rows.where(
        (F.col("sales_quantity") == 0) | (F.col("sales_quantity") < F.col("current_stock") * F.lit(0.1).cast("decimal(2,1)"))
    )
    return with_position(
        slow, [F.col("sales_quantity").asc(), F.col("current_stock").desc(), F.col("id").asc()]
    )


def salesperson_performance(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Per salesperson id known to employees (unknown ids merge into one NULL group)."""
    per_seller = orders.groupBy("salesperson_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_amount").alias("_t"),
        F.sum(F.when(F.col("order_type") == "retail", F.col("total_amount"))).alias("_r"),
        F.sum(F.when(F.col("order_type") == "wholesale", F.col("total_amount"))).alias("_w"),
    )
    dim = employees.select(F.col("id").alias("salesperson_id"), F.col("id").alias("id"), "name")
    zero = F.lit(0)
    return (
        per_seller.join(dim, "salesperson_id", "left")
        .groupBy("id", "name")
        .agg(
            F.sum("_n").cast("bigint").alias("order_count"),
            F.sum("_t").cast(MONEY).alias("total_sales"),
            F.coalesce(F.sum("_r"), zero).cast(MONEY).alias("retail_sales"),
            F.coalesce(F.sum("_w"), zero).cast(MONEY).alias("wholesale_sales"),
        )
    )


def member_level_sales(orders: DataFrame) -> DataFrame:
    """Retail sales per stored membership level, with its share of the retail total."""
    levels = F.create_map(*[x for k, v in LEVEL_NAMES.items() for x in (F.lit(k), F.lit(v))])
    per_level = (
        orders.where(F.col("order_type") == "retail")
        .groupBy("member_level")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").cast(MONEY).alias("total_sales"),
        )
    )
    # The window runs over the handful of aggregated levels, not over orders.
    grand = F.sum("total_sales").over(Window.partitionBy()).cast(MONEY)
    pct = F.when(
        F.col("grand_total") > 0,
        F.round(F.col("total_sales") * F.lit(100) / F.col("grand_total"), 2),
    ).otherwise(F.lit(0))
    return (
        per_level.withColumn("grand_total", grand)
        .withColumn("percentage", pct.cast("decimal(5,2)"))
        .withColumn(
            "level_name",
            F.coalesce(F.try_element_at(levels, F.col("member_level")), F.col("member_level")),
        )
        .select("member_level", "level_name", "order_count", "total_sales", "percentage", "grand_total")
    )


def category_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, quantity, distinct orders and revenue share per stored category text."""
    per_order = lines.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("q"), F.sum("subtotal").alias("s")
    )
    cat = products.select(F.col("id").alias("product_id"), "category")
    per_cat_order = (
        per_order.join(cat, "product_id")
        .groupBy("category", "order_id")
        .agg(F.sum("q").alias("q"), F.sum("s").alias("s"))
    )
    per_cat = per_cat_order.groupBy("category").agg(
        F.sum("s").cast(MONEY).alias("total_revenue"),
        F.sum("q").cast(QTY).alias("total_quantity"),
        F.count(F.lit(1)).alias("order_count"),
    )
    total = F.sum("total_revenue").over(Window.partitionBy())
    return per_cat.withColumn(
        "share",
        F.when(total > 0, F.col("total_revenue").cast("double") / total.cast("double")).otherwise(F.lit(0.0)),
    )


def category_sales_trend(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per month and stored category text, with the category's share of the month."""
    dated = orders.select(F.col("id").alias("order_id"), month_of(F.col("order_date")).alias("month"))
    per_product = lines.join(dated, "order_id").groupBy("month", "product_id").agg(F.sum("subtotal").alias("s"))
    cat = products.select(F.col("id").alias("product_id"), "category")
    per_cat = per_product.join(cat, "product_id").groupBy("month", "category").agg(
        F.sum("s").cast(MONEY).alias("total_revenue")
    )
    total = F.sum("total_revenue").over(Window.partitionBy("month"))
    return per_cat.withColumn(
        "share",
        F.when(total > 0, F.col("total_revenue").cast("double") / total.cast("double")).otherwise(F.lit(0.0)),
    )


def products_bought_together(lines: DataFrame, products: DataFrame, per_thousand: int = 1) -> DataFrame:
    """Pairs of products found together in at least ``per_thousand`` of a thousand baskets.

    A pair is never more frequent than either of its products, so rarer products leave
    before pairs are formed. At most ``1000 / per_thousand`` times the mean basket size
    products can stay, which bounds the pairs of any one basket, however large.
    """
    known = products.select(F.col("id").alias("product_id"))
    picks = lines.select("order_id", "product_id").join(known, "product_id", "left_semi").distinct()
    baskets = picks.agg(F.count_distinct("order_id").alias("_baskets"))
    often = F.col("order_count") * 1000 >= F.col("_baskets") * per_thousand
    per_product = attach_one_row(picks.groupBy("product_id").agg(F.count(F.lit(1)).alias("order_count")), baskets).where(often)
    frequent = (
        picks.join(per_product.select("product_id"), "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list("product_id")).alias("ids"))
        .where(F.size("ids") > 1)
    )
    pairs = frequent.select("ids", F.posexplode("ids").alias("at", "product_a")).select(
        "product_a", F.explode(F.expr("slice(ids, at + 2, size(ids))")).alias("product_b")
    )
    counted = attach_one_row(pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count")), baskets).where(often)
    for side in ("product_a", "product_b"):
        counted = counted.join(
            per_product.select(F.col("product_id").alias(side), F.col("order_count").cast("double").alias(f"_{side}")), side
        )
    return counted.select(
        "product_a",
        "product_b",
        "order_count",
        (F.col("order_count") / F.col("_baskets")).alias("support"),
        (F.col("order_count").cast("double") * F.col("_baskets") / (F.col("_product_a") * F.col("_product_b"))).alias("lift"),
    )


def monthly_material_cost(
    lines: DataFrame, orders: DataFrame, products: DataFrame, components: DataFrame, costs: DataFrame
) -> DataFrame:
    """Cost of the goods sold per month, at that month's average material cost.

    Bundles cost what their loose components cost, one level deep; products without a
    known material cost nothing. ``costs`` has month, material_id and avg_cost.
    """
    dated = orders.select(F.col("id").alias("order_id"), month_of(F.col("order_date")).alias("month"))
    sold = lines.join(dated, "order_id").groupBy("month", "product_id").agg(F.sum("quantity").cast("double").alias("quantity"))
    bundles = products.where("is_gift_box").select(F.col("id").alias("gift_box_id"))
    parts = components.join(bundles, "gift_box_id", "left_semi").select(
        "gift_box_id", F.col("product_id").alias("_part"), F.col("quantity").cast("double").alias("_each")
    )
    in_bundles = sold.join(parts, sold["product_id"] == parts["gift_box_id"]).select(
        "month", F.col("_part").alias("product_id"), (F.col("quantity") * F.col("_each")).alias("quantity")
    )
    loose = products.where(~F.col("is_gift_box")).select(F.col("id").alias("product_id"), F.col("raw_material_id").alias("material_id"))
    used = sold.unionByName(in_bundles).join(loose, "product_id").groupBy("month", "material_id").agg(F.sum("quantity").alias("quantity"))
    return used.join(costs, ["month", "material_id"]).groupBy("month").agg(
        F.sum(F.col("quantity") * F.col("avg_cost")).alias("material_cost")
    )


#: Number columns of the reports that name or rank a row, and the margin that its readers grade instead.
NOT_MEASURES = ("id", "product_id", "material_id", "rank", "profit_margin")


def as_measures(report: DataFrame, name: str, row_key: Column) -> DataFrame:
    """One row per report row and measure, so that reports of any shape fit one table."""
    measures = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name not in NOT_MEASURES]
    return report.select(
        F.lit(name).alias("report"), row_key.cast("string").alias("row_key"), *[F.col(m).cast("double") for m in measures]
    ).unpivot(["report", "row_key"], measures, "measure", "value")


# --------------------------------------------------------------------------- yield


def _yield_measures() -> list[Column]:
    used, out = F.col("material_used"), F.col("product_output")
    return [
        F.count(F.lit(1)).alias("roast_count"),
        F.sum(used).cast(QTY).alias("total_material_used"),
        F.sum(out).cast(QTY).alias("total_product_output"),
        F.sum(loss_weight(used, out)).cast(QTY).alias("total_loss"),
        F.avg(loss_rate(used, out)).alias("avg_loss_rate"),
    ]


def loss_statistics(batches: DataFrame, materials: DataFrame) -> DataFrame:
    """Yield per material id of the batches; an unknown id keeps its own group."""
    per = batches.groupBy("material_id").agg(*_yield_measures())
    dim = materials.select(F.col("id").alias("material_id"), "name", "category")
    return per.join(dim, "material_id", "left").select(
        "material_id", "name", "category", "roast_count", "total_material_used",
        "total_product_output", "total_loss", "avg_loss_rate",
    )


def loss_statistics_by_product(batches: DataFrame, products: DataFrame) -> DataFrame:
    """Yield per product id of the batches; an unknown id keeps its own group."""
    per = batches.groupBy("product_id").agg(*_yield_measures())
    dim = products.select(F.col("id").alias("product_id"), "name", "category")
    return per.join(dim, "product_id", "left").select(
        "product_id", "name", "category", "roast_count", "total_material_used",
        "total_product_output", "total_loss", "avg_loss_rate",
    )


def monthly_loss_statistics(batches: DataFrame, materials: DataFrame) -> DataFrame:
    """Yield per month of roast_date and material id."""
    per = batches.groupBy(month_of(F.col("roast_date")).alias("month"), "material_id").agg(*_yield_measures())
    dim = materials.select(F.col("id").alias("material_id"), "name")
    return per.join(dim, "material_id", "left").select(
        "month", "material_id", "name", "roast_count", "total_material_used",
        "total_product_output", "total_loss", "avg_loss_rate",
    )


def operator_performance(batches: DataFrame, employees: DataFrame) -> DataFrame:
    """Per operator id known to employees (role not checked); unknown ids form one NULL group."""
    used, out = F.col("material_used"), F.col("product_output")
    per_op = batches.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(out).alias("_out"),
        F.sum(loss_weight(used, out)).alias("_loss"),
        F.sum(loss_rate(used, out)).alias("_rate_sum"),
    )
    dim = employees.select(F.col("id").alias("operator_id"), F.col("id").alias("id"), "name")
    return (
        per_op.join(dim, "operator_id", "left")
        .groupBy("id", "name")
        .agg(
            F.sum("_n").cast("bigint").alias("roast_count"),
            F.sum("_out").cast(QTY).alias("total_output"),
            F.sum("_loss").cast(QTY).alias("total_loss"),
            (F.sum("_rate_sum") / F.sum("_n")).alias("avg_loss_rate"),
        )
    )


def loss_rate_bands(batches: DataFrame) -> DataFrame:
    rate = loss_rate(F.col("material_used"), F.col("product_output"))
    return batches.select("id", rate.alias("loss_rate")).withColumn("band", loss_band(F.col("loss_rate")))
