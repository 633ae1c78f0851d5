"""Order jobs: parsing submissions, pricing, admission, posting, refunds and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.functions.storage import materialize
from roastline.operators import orders, payroll, refunds
from roastline.operators.orders import INVALID
from roastline.sources.requests import create_requests, request_flags, request_items
from roastline.sources.tables import ShopTables
from roastline.sources.writers import write_table

MONTH_START, MONTH_END = "2025-12-01", "2025-12-31"

_HEADER = ["order_date", "salesperson_id", "order_type", "member_level", "customer_name", "customer_phone", "remark"]


class Submissions:
    """Create requests of one table, parsed once and shared by the order jobs."""

    def __init__(self, t: ShopTables):
        self.t = t
        # Bodies are parsed once, into files of this run: a later run reads the tables anew.
        self.creates = materialize(create_requests(t.order_requests))
        self.items = request_items(self.creates)
        self.flags = request_flags(self.creates, self.items, t.finished_products)

    def lines(self) -> DataFrame:
        """Every submitted item with its request's header fields."""
        return self.items.join(self.creates.select("request_id", *_HEADER), "request_id")

    def priced(self) -> DataFrame:
        return orders.price_lines(self.lines(), self.t.finished_products)

    def admissible(self) -> DataFrame:
        """Requests whose body parses and whose items all name a product with a usable quantity."""
        return self.flags.where("items_ok").select("request_id", "seq")

    def buildable(self) -> DataFrame:
        """Admissible requests whose items all name known products (stock not checked)."""
        return self.flags.where("known_ok").select("request_id", "seq", "received_at")

    def admitted(self, population: DataFrame) -> DataFrame:
        return orders.admit_in_order(population, self.items, self.t.finished_products, self.t.gift_box_items)


def ingest_order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Submissions(ShopTables(spark, tables_dir))
    return s.lines().select(
        "request_id", "item_pos", "product_id", "quantity", *_HEADER
    )


def price_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Submissions(ShopTables(spark, tables_dir))
    return s.priced().select("request_id", "item_pos", "product_id", "unit_price", "subtotal")


def build_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Submissions(ShopTables(spark, tables_dir))
    return orders.build_orders(s.priced(), s.buildable())


def assign_order_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    s = Submissions(t)
    return orders.assign_order_numbers(s.buildable(), t.shop_orders)


def admit_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Submissions(ShopTables(spark, tables_dir))
    return s.admitted(s.admissible())


def admit_orders_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    s = Submissions(t)
    population = s.admissible()
    items = s.items.join(population, "request_id", "left_semi")
    return orders.admit_against_opening(population, items, t.finished_products)


def post_sales_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    s = Submissions(t)
    admitted = s.admitted(s.admissible())
    demand = orders.accepted_demand(admitted, s.items, t.finished_products, t.gift_box_items)
    return orders.stock_after_demand(demand, t.finished_products)


def posted_order_requests(t: ShopTables) -> tuple[DataFrame, Submissions]:
    """Create requests decided in arrival order: status, reason and total of each."""
    s = Submissions(t)
    # Every step of the admission asks for these, and so do the totals and the invalid rest.
    valid = materialize(s.flags.where(F.col("items_ok") & F.col("header_ok")).select("request_id", "seq"))
    admitted = s.admitted(valid)
    totals = orders.build_orders(s.priced(), valid)
    decided = admitted.join(totals, "request_id").select(
        "request_id",
        F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        F.when(F.col("accepted"), F.col("total_amount")).alias("total_amount"),
    )
    invalid = s.flags.join(valid, "request_id", "left_anti").select(
        "request_id",
        F.lit("rejected").alias("status"),
        F.lit(INVALID).alias("reason"),
        F.lit(None).cast("decimal(18,2)").alias("total_amount"),
    )
    return decided.unionByName(invalid), s


def post_order_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posted_order_requests(ShopTables(spark, tables_dir))[0]


def explode_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return orders.explode_bundles(t.order_lines, t.finished_products, t.gift_box_items)


EXPLODE_BUNDLES_SQL = """
WITH d AS (
  SELECT l.id AS line_id, l.product_id, l.quantity AS demand FROM order_lines l
  UNION ALL
  SELECT l.id, g.product_id, l.quantity * g.quantity
  FROM order_lines l JOIN finished_products p ON p.id = l.product_id AND p.is_gift_box
  JOIN gift_box_items g ON g.gift_box_id = l.product_id)
SELECT line_id, product_id, CAST(sum(demand) AS DECIMAL(18, 3)) AS demand FROM d GROUP BY ALL
"""


def consolidate_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return orders.consolidate_baskets(Submissions(t).items, t.finished_products)


def order_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return orders.order_discounts(t.order_lines, t.finished_products)


ORDER_DISCOUNTS_SQL = """
SELECT l.order_id, sum(l.quantity * p.retail_price) AS list_amount,
       sum(l.quantity * l.unit_price) AS charged_amount,
       round(sum(l.quantity * p.retail_price) - sum(l.quantity * l.unit_price), 2) AS discount_amount
FROM order_lines l JOIN finished_products p ON p.id = l.product_id GROUP BY l.order_id
"""


def list_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December 2025 orders, newest first."""
    t = ShopTables(spark, tables_dir)
    return orders.list_orders(t.shop_orders, t.employees, MONTH_START, MONTH_END)


LIST_ORDERS_SQL = """
SELECT o.id, o.order_no, o.order_date, o.salesperson_id, e.name AS salesperson_name, o.total_amount,
       o.order_type, o.member_level, o.customer_name, o.customer_phone, o.remark,
       CAST(row_number() OVER (ORDER BY o.order_date DESC, o.created_at DESC, o.id DESC) AS INTEGER) AS position
FROM shop_orders o LEFT JOIN employees e ON e.id = o.salesperson_id
WHERE o.order_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
"""


def order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    ids = t.order_requests.where(F.col("kind") == "refund").select("order_id")
    return orders.order_details(ids, t.shop_orders, t.order_lines, t.finished_products, t.employees)


def salesperson_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return orders.salesperson_daily_sales(t.shop_orders, t.employees)


SALESPERSON_DAILY_SALES_SQL = """
SELECT o.order_date, o.salesperson_id, e.name AS salesperson_name, count(*) AS order_count,
       sum(o.total_amount) AS total_sales,
       coalesce(sum(o.total_amount) FILTER (WHERE o.order_type = 'retail'), 0) AS retail_sales,
       coalesce(sum(o.total_amount) FILTER (WHERE o.order_type = 'wholesale'), 0) AS wholesale_sales
FROM shop_orders o LEFT JOIN employees e ON e.id = o.salesperson_id GROUP BY ALL
"""


# --------------------------------------------------------------------------- refunds


def post_refund_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return refunds.resolve_refund_requests(t.order_requests, t.shop_orders).select("request_id", "order_id", "status")


POST_REFUND_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, seq, order_id FROM order_requests WHERE kind = 'refund'),
f AS (SELECT order_id, min(seq) AS s FROM r WHERE order_id IN (SELECT id FROM shop_orders) GROUP BY order_id)
SELECT r.request_id, r.order_id, CASE WHEN r.seq = f.s THEN 'refunded' ELSE 'ignored' END AS status
FROM r LEFT JOIN f USING (order_id)
"""


def _refunded(t: ShopTables) -> DataFrame:
    return refunds.refunded_orders(t.order_requests, t.shop_orders)


def remove_refunded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return refunds.removal_report(t.shop_orders, t.order_lines, _refunded(t).select("id"))


REMOVE_REFUNDED_ORDERS_SQL = """
WITH ids AS (SELECT DISTINCT order_id AS id FROM order_requests WHERE kind = 'refund' AND order_id IS NOT NULL)
SELECT 'shop_orders' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE id IN (SELECT id FROM ids)) AS rows_removed,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM ids)) AS rows_after FROM shop_orders
UNION ALL
SELECT 'order_lines', count(*), count(*) FILTER (WHERE order_id IN (SELECT id FROM ids)),
       count(*) FILTER (WHERE order_id NOT IN (SELECT id FROM ids)) FROM order_lines
"""


def restock_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return refunds.restock_refunds(_refunded(t), t.order_lines, t.finished_products, t.gift_box_items)


def claw_back_commission(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    rates = payroll.resolve_pay_rates(t.salary_config)
    summary = payroll.daily_pay(t.roasting_batches, t.shop_orders, rates)
    return refunds.claw_back_commission(summary, _refunded(t), rates)


def publish_clawback(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the daily pay summary with refunded sales and commission clawed back."""
    t = ShopTables(spark, tables_dir)
    rates = payroll.resolve_pay_rates(t.salary_config)
    summary = payroll.daily_pay(t.roasting_batches, t.shop_orders, rates)
    changed = refunds.claw_back_commission(summary, _refunded(t), rates)
    write_table(refunds.replace_pay_rows(summary, changed), out_dir)


_REFUNDED_CTE = """refunded AS (
  SELECT * FROM shop_orders WHERE id IN (SELECT order_id FROM order_requests WHERE kind = 'refund'))"""

RESTOCK_REFUNDS_SQL = "WITH " + _REFUNDED_CTE + """,
back AS (
  SELECT l.product_id, l.quantity AS q FROM order_lines l WHERE l.order_id IN (SELECT id FROM refunded)
  UNION ALL
  SELECT g.product_id, l.quantity * g.quantity
  FROM order_lines l JOIN finished_products p ON p.id = l.product_id AND p.is_gift_box
  JOIN gift_box_items g ON g.gift_box_id = l.product_id
  WHERE l.order_id IN (SELECT id FROM refunded))
SELECT p.id AS product_id, p.current_stock AS stock_before, CAST(sum(b.q) AS DECIMAL(18, 3)) AS returned,
       CAST(p.current_stock + sum(b.q) AS DECIMAL(18, 3)) AS stock_after
FROM back b JOIN finished_products p ON p.id = b.product_id GROUP BY p.id, p.current_stock
"""



def _claw_back_commission_sql() -> str:
    from roastline.plans.payroll import _COMMISSION_SQL, _RATES_CTE

    return (
        "WITH " + _RATES_CTE + ", " + _REFUNDED_CTE + ", c AS (" + _COMMISSION_SQL.format(where="") + ")"
        + """,
r AS (SELECT order_date, salesperson_id,
             coalesce(sum(total_amount) FILTER (WHERE order_type = 'retail'), 0) AS rr,
             coalesce(sum(total_amount) FILTER (WHERE order_type IS DISTINCT FROM 'retail'), 0) AS ww
      FROM refunded GROUP BY ALL),
x AS (
  SELECT c.order_date AS summary_date, c.salesperson_id AS employee_id,
         greatest(c.retail_sales - r.rr, 0) AS retail_sales,
         greatest(c.wholesale_sales - r.ww, 0) AS wholesale_sales,
         CAST(greatest(c.retail_commission - r.rr * (SELECT retail_commission_rate FROM rates), 0)
              AS DECIMAL(24, 6)) AS retail_commission,
         CAST(greatest(c.wholesale_commission - r.ww * (SELECT wholesale_commission_rate FROM rates), 0)
              AS DECIMAL(24, 6)) AS wholesale_commission
  FROM c JOIN r USING (order_date, salesperson_id))
SELECT *, retail_commission + wholesale_commission AS total_commission FROM x
"""
    )


CLAW_BACK_COMMISSION_SQL = _claw_back_commission_sql()


_INGEST_CTES = """r AS (SELECT DISTINCT request_id, body FROM order_requests WHERE kind = 'create'),
o AS (SELECT request_id, body FROM r
      WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'),
it AS (SELECT request_id, body, unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS pos FROM o),
lines AS (
  SELECT request_id, CAST(pos AS INTEGER) AS item_pos,
         TRY_CAST(json_extract_string(body, '$.items[' || pos || '].product_id') AS BIGINT) AS product_id,
         TRY_CAST(json_extract_string(body, '$.items[' || pos || '].quantity') AS DECIMAL(18, 3)) AS quantity,
         TRY_CAST(json_extract_string(body, '$.order_date') AS DATE) AS order_date,
         TRY_CAST(json_extract_string(body, '$.salesperson_id') AS BIGINT) AS salesperson_id,
         coalesce(nullif(json_extract_string(body, '$.order_type'), ''), 'retail') AS order_type,
         CASE WHEN coalesce(nullif(json_extract_string(body, '$.order_type'), ''), 'retail') = 'wholesale'
                   OR coalesce(json_extract_string(body, '$.member_level'), '') = '' THEN 'normal'
              ELSE json_extract_string(body, '$.member_level') END AS member_level,
         nullif(json_extract_string(body, '$.customer_name'), '') AS customer_name,
         nullif(json_extract_string(body, '$.customer_phone'), '') AS customer_phone,
         nullif(json_extract_string(body, '$.remark'), '') AS remark
  FROM it)"""

INGEST_ORDER_DOCUMENTS_SQL = "WITH " + _INGEST_CTES + " SELECT * FROM lines"

_PRICED_CTE = """priced AS (
  SELECT l.request_id, l.item_pos, l.product_id, l.quantity,
         CAST(CASE WHEN p.id IS NULL THEN NULL
                   WHEN l.order_type = 'wholesale'
                     THEN CASE WHEN p.wholesale_price IS NULL OR p.wholesale_price = 0 THEN p.retail_price
                               ELSE p.wholesale_price END
                   WHEN p.is_gift_box THEN p.retail_price
                   ELSE round(p.retail_price * CASE l.member_level WHEN 'silver' THEN 0.95 WHEN 'gold' THEN 0.90
                                                                   ELSE 1 END, 2) END AS DECIMAL(18, 2)) AS unit_price
  FROM lines l LEFT JOIN finished_products p ON p.id = l.product_id)"""

PRICE_ORDER_LINES_SQL = "WITH " + _INGEST_CTES + ",\n" + _PRICED_CTE + """
SELECT request_id, item_pos, product_id, unit_price, CAST(round(quantity * unit_price, 2) AS DECIMAL(18, 2)) AS subtotal
FROM priced
"""

BUILD_ORDERS_SQL = "WITH " + _INGEST_CTES + ",\n" + _PRICED_CTE + """,
ok AS (SELECT request_id FROM o WHERE request_id NOT IN (
         SELECT l.request_id FROM lines l LEFT JOIN finished_products p ON p.id = l.product_id
         WHERE l.product_id IS NULL OR l.quantity IS NULL OR l.quantity < 0 OR p.id IS NULL))
SELECT ok.request_id, CAST(count(pr.item_pos) AS INTEGER) AS line_count,
       CAST(coalesce(sum(round(pr.quantity * pr.unit_price, 2)), 0) AS DECIMAL(18, 2)) AS total_amount
FROM ok LEFT JOIN priced pr ON pr.request_id = ok.request_id GROUP BY ok.request_id
"""

CONSOLIDATE_BASKETS_SQL = "WITH " + _INGEST_CTES + """
SELECT l.request_id, l.product_id, CAST(least(sum(l.quantity), max(p.current_stock)) AS DECIMAL(18, 3)) AS quantity
FROM lines l JOIN finished_products p ON p.id = l.product_id
WHERE l.quantity IS NOT NULL
GROUP BY l.request_id, l.product_id
HAVING least(sum(l.quantity), max(p.current_stock)) > 0
"""

ADMIT_ORDERS_SNAPSHOT_SQL = "WITH " + _INGEST_CTES + """,
pop AS (SELECT request_id FROM o WHERE request_id NOT IN (
          SELECT request_id FROM lines WHERE product_id IS NULL OR quantity IS NULL OR quantity < 0)),
f AS (SELECT l.request_id, l.item_pos,
             CASE WHEN p.id IS NULL THEN 'unknown_product' WHEN l.quantity > p.current_stock THEN 'short_stock' END AS fail
      FROM lines l LEFT JOIN finished_products p ON p.id = l.product_id
      WHERE l.request_id IN (SELECT request_id FROM pop)),
first_fail AS (SELECT request_id, arg_min(fail, item_pos) AS reason FROM f WHERE fail IS NOT NULL GROUP BY request_id)
SELECT pop.request_id, first_fail.reason IS NULL AS accepted, first_fail.reason
FROM pop LEFT JOIN first_fail ON first_fail.request_id = pop.request_id
"""

ASSIGN_ORDER_NUMBERS_SQL = "WITH " + _INGEST_CTES + """,
ok AS (SELECT request_id FROM o WHERE request_id NOT IN (
         SELECT l.request_id FROM lines l LEFT JOIN finished_products p ON p.id = l.product_id
         WHERE l.product_id IS NULL OR l.quantity IS NULL OR l.quantity < 0 OR p.id IS NULL)),
d AS (SELECT DISTINCT request_id, received_at, strftime(CAST(timezone('UTC', received_at) AS DATE), '%Y%m%d') AS day
      FROM order_requests WHERE request_id IN (SELECT request_id FROM ok)),
st AS (SELECT substr(order_no, 4, 8) AS day, max(CAST(substr(order_no, 12) AS DECIMAL(38, 0))) AS mx
       FROM shop_orders WHERE regexp_full_match(order_no, 'ORD[0-9]{9,}') GROUP BY 1)
SELECT d.request_id,
       'ORD' || d.day || printf('%04d', CAST(row_number() OVER (PARTITION BY d.day ORDER BY d.received_at, d.request_id)
                                             + coalesce(st.mx, 0) AS BIGINT)) AS order_no
FROM d LEFT JOIN st ON st.day = d.day
"""


ORDER_DETAILS_SQL = """
WITH ids AS (SELECT DISTINCT order_id FROM order_requests WHERE kind = 'refund' AND order_id IS NOT NULL),
it AS (
  SELECT l.order_id,
         list({'line_id': l.id, 'product_id': l.product_id, 'product_name': p.name, 'unit': p.unit,
               'quantity': l.quantity, 'unit_price': l.unit_price, 'subtotal': l.subtotal} ORDER BY l.id) AS items
  FROM order_lines l LEFT JOIN finished_products p ON p.id = l.product_id
  WHERE l.order_id IN (SELECT order_id FROM ids) GROUP BY l.order_id)
SELECT o.id, o.order_no, o.order_date, o.salesperson_id, e.name AS salesperson_name, o.total_amount, o.order_type,
       o.member_level, coalesce(it.items, []) AS items
FROM shop_orders o LEFT JOIN employees e ON e.id = o.salesperson_id LEFT JOIN it ON it.order_id = o.id
WHERE o.id IN (SELECT order_id FROM ids)
"""
