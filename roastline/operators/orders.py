"""Orders: pricing, headers, numbering, stock admission, bundle demand and listings.

Stock admission is sequential in the submission order: a request is all-or-nothing
and a bundle couples several products, so no single key partitions the problem.
``admit_in_order`` accepts at once what cannot fail and folds the contended rest in
bounded chunks until their boundary stocks are consistent.
"""

from __future__ import annotations

import logging
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roastline.functions.columns import between_dates, money, range_numbers, utc_date, with_position
from roastline.functions.shipping import ship_package
from roastline.functions.storage import materialize
from roastline.sources.schemas import AMOUNT, MONEY, QTY

#: Member discounts on loose retail products (silver 5% off, gold 10% off).
MEMBER_DISCOUNTS = {"silver": "0.95", "gold": "0.90"}

UNKNOWN_PRODUCT = "unknown_product"
SHORT_STOCK = "short_stock"
INVALID = "invalid"

log = logging.getLogger(__name__)


# --------------------------------------------------------------------------- pricing


def unit_price(order_type: Column, member_level: Column, retail: Column, wholesale: Column, is_bundle: Column) -> Column:
    """Price per unit: wholesale price for wholesale orders (retail when unset or 0),
    retail for bundles, otherwise retail less the member discount, rounded half-up."""
    factor = F.lit(Decimal("1.00"))
    for level, d in MEMBER_DISCOUNTS.items():
        factor = F.when(member_level == level, F.lit(Decimal(d))).otherwise(factor)
    wholesale_or_retail = F.when(wholesale.isNull() | (wholesale == 0), retail).otherwise(wholesale)
    return (
        F.when(order_type == "wholesale", wholesale_or_retail)
        .when(is_bundle, retail)
        .otherwise(F.round(retail * factor, 2))
        .cast(MONEY)
    )


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price item rows (with order_type, member_level, product_id, quantity) from today's prices.

    Unknown products give NULL price and subtotal; a NULL quantity gives a NULL subtotal.
    """
    prices = products.select(
        F.col("id").alias("product_id"), "retail_price", "wholesale_price", F.col("is_gift_box").alias("_bundle")
    )
    joined = lines.join(prices, "product_id", "left")
    price = F.when(
        F.col("retail_price").isNotNull(),
        unit_price(F.col("order_type"), F.col("member_level"), F.col("retail_price"), F.col("wholesale_price"), F.col("_bundle")),
    )
    return (
        joined.withColumn("unit_price", price)
        .withColumn("subtotal", money(F.col("quantity") * F.col("unit_price")))
        .drop("retail_price", "wholesale_price", "_bundle")
    )


def build_orders(priced: DataFrame, requests: DataFrame) -> DataFrame:
    """Headers of the given requests: line count and total of subtotals (0 with no lines)."""
    per = priced.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("subtotal").alias("_total")
    )
    return requests.select("request_id").join(per, "request_id", "left").select(
        "request_id",
        F.coalesce("_n", F.lit(0)).cast("int").alias("line_count"),
        F.coalesce("_total", F.lit(0)).cast(MONEY).alias("total_amount"),
    )


def assign_order_numbers(new_orders: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Numbers 'ORD' + arrival day + a per-day sequence continuing after stored numbers.

    ``new_orders`` has request_id and received_at. The sequence is zero-padded to at
    least four digits and widens past 9999, so numbers never collide.
    """
    day_text = F.date_format(utc_date(F.col("received_at")), "yyyyMMdd")
    stored_max = (
        stored_orders.where(F.col("order_no").rlike(r"^ORD[0-9]{9,}$"))
        .select(
            F.substring("order_no", 4, 8).alias("_day"),
            F.expr("substring(order_no, 12)").cast("decimal(38,0)").alias("_suffix"),
        )
        .groupBy("_day")
        .agg(F.max("_suffix").alias("_offset"))
    )
    # A global range-sorted position, then the place within the day: no single task
    # has to hold a whole (possibly very busy) day.
    ranked = with_position(
        new_orders.select("request_id", "received_at").withColumn("_day", day_text),
        [F.col("_day").asc(), F.col("received_at").asc(), F.col("request_id").asc()],
        name="_pos",
        kind="bigint",
    )
    firsts = ranked.groupBy("_day").agg(F.min("_pos").alias("_first"))
    numbered = (
        ranked.join(firsts, "_day")
        .join(stored_max, "_day", "left")
        .withColumn("_n", F.col("_pos") - F.col("_first") + 1 + F.coalesce(F.col("_offset"), F.lit(0)))
    )
    return numbered.select(
        "request_id",
        F.concat(F.lit("ORD"), F.col("_day"), F.format_string("%04d", F.col("_n").cast("long"))).alias("order_no"),
    )


# --------------------------------------------------------------------------- bundle demand


def explode_demand(lines: DataFrame, products: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Stock demand of lines keyed by ``key``: each line's own product plus, for a bundle,
    every component times the line quantity (today's components, one level deep).

    Returns (key, product_id, demand) with repeats summed.
    """
    own = lines.select(key, "product_id", F.col("quantity").alias("demand"))
    bundles = products.where(F.col("is_gift_box")).select(F.col("id").alias("product_id"))
    comp = components.select(
        F.col("gift_box_id").alias("product_id"), F.col("product_id").alias("_component"), F.col("quantity").alias("_per")
    )
    parts = (
        lines.select(key, "product_id", "quantity")
        .join(bundles, "product_id", "left_semi")
        .join(comp, "product_id")
        .select(key, F.col("_component").alias("product_id"), (F.col("quantity") * F.col("_per")).alias("demand"))
    )
    return (
        own.unionByName(parts)
        .groupBy(key, "product_id")
        .agg(F.sum("demand").cast(QTY).alias("demand"))
    )


def explode_bundles(lines: DataFrame, products: DataFrame, components: DataFrame) -> DataFrame:
    """Demand per stored order line and product, bundles adding their components."""
    return explode_demand(lines.withColumnRenamed("id", "line_id"), products, components, "line_id")


# --------------------------------------------------------------------------- admission


def _milli(quantity: str) -> Column:
    """A quantity in whole thousandths of a jin."""
    return (F.col(quantity) * 1000).cast("long")


#: Requests and stock movements in an admission chunk, and consecutive full chunks that one task folds.
CHUNK_ROWS, RUN_CHUNKS = 40_000, 4

_FOLD_INPUT = ["run", "chunk", "row_type", "request_id", "seq", "item_pos", "product_id", "quantity", "low", "high"]
_FOLD_OUTPUT = "chunk long, request_id long, reason string, product_id long, taken long, low long, high long"
#: Stands for a missing id: a column that is never null keeps 64-bit ids exact in pandas.
_NO_ID = -(2**63)
#: A stock beyond every real one, in thousandths of a jin.
_NO_LIMIT = 2**62


def _by_request(rows):
    """First and last place of each request's rows, and the products and quantities at all places."""
    rows = rows.sort_values(["request_id", "item_pos", "product_id", "quantity"])
    requests, first, count = np.unique(rows["request_id"].to_numpy(), return_index=True, return_counts=True)
    places = dict(zip(requests.tolist(), zip(first.tolist(), (first + count).tolist())))
    return places, rows["product_id"].tolist(), rows["quantity"].tolist()


class _Chunk:
    """Requests and movements of one chunk, and what came out when it was last folded.

    The rows stay in a few sorted lists: an object for each of them would cost more time
    than the decisions.
    """

    def __init__(self, rows):
        kind = rows["row_type"]
        self.checks = _by_request(rows[kind == "item"])
        self.demand = _by_request(rows[kind == "demand"])
        self.last = [(r.product_id, r.quantity, r.low, r.high) for r in rows[kind == "last"].itertuples(index=False)]
        events = rows[kind.isin(["request", "move"])]
        events = events.assign(is_request=events["row_type"] == "request").sort_values(["seq", "is_request", "request_id", "product_id"])
        self.events = [events[c].tolist() for c in ("is_request", "request_id", "product_id", "quantity")]

    def holds(self, stock: dict[int, int]) -> bool:
        """Whether the last decisions are also those from this stock."""
        return bool(self.last) and all(low <= stock[p] < high for p, _, low, high in self.last)

    def fold(self, stock: dict[int, int]) -> tuple[list, list]:
        """Decide the requests in order, taking from ``stock``.

        Returns the decisions, and for each product what was taken and the range of
        start stocks for which every decision stays the same. An accepted request needs
        enough of all its items. For a rejected one it is enough that the item which is
        short by most stays short.
        """
        start = dict(stock)
        low, high = dict.fromkeys(stock, -_NO_LIMIT), dict.fromkeys(stock, _NO_LIMIT)
        seen, decided = set(), []
        checks, wanted_products, wanted = self.checks
        demand, taken_products, taken = self.demand
        for is_request, request, product, quantity in zip(*self.events):
            if not is_request:
                stock[product] -= quantity
                seen.add(product)
                continue
            unknown, enough, short = False, [], []
            first, end = checks.get(request, (0, 0))
            for product, q in zip(wanted_products[first:end], wanted[first:end]):
                if product not in stock:
                    unknown = True
                    break
                lacking = q - stock[product]
                (short if lacking > 0 else enough).append((lacking, product))
                seen.add(product)
            # The start stock from which an item is there in time is what it lacks more than the real one.
            if short:
                lacking, product = max(short)
                high[product] = min(high[product], start[product] + lacking)
            else:
                for lacking, product in enough:
                    low[product] = max(low[product], start[product] + lacking)
            first, end = demand.get(request, (0, 0))
            seen.update(taken_products[first:end])
            if not unknown and not short:
                for product, q in zip(taken_products[first:end], taken[first:end]):
                    stock[product] -= q
            decided.append((request, SHORT_STOCK if short else UNKNOWN_PRODUCT if unknown else None))
        return decided, [(p, start[p] - stock[p], low[p], high[p]) for p in seen]


def _fold_run(pdf):
    """Fold consecutive chunks from the stock before the first; skip those whose decisions still hold."""
    import pandas as pd

    starts = pdf[pdf["row_type"] == "start"]
    stock = dict(zip(starts["product_id"].tolist(), starts["quantity"].tolist()))
    out = []
    for number, rows in pdf[pdf["row_type"] != "start"].groupby("chunk"):
        chunk = _Chunk(rows)
        if chunk.holds(stock):
            for product, taken, _, _ in chunk.last:
                stock[product] -= taken
            continue
        decided, products = chunk.fold(stock)
        out += [(number, request, reason, _NO_ID, 0, 0, 0) for request, reason in decided]
        out += [(number, _NO_ID, None, *product) for product in products]
    return pd.DataFrame(out, columns=["chunk", "request_id", "reason", "product_id", "taken", "low", "high"])


def _hopeless(events: DataFrame, opening: DataFrame, taken: DataFrame) -> DataFrame:
    """Requests among ``events`` with an item that asks for more than its product can still have.

    That is the opening stock less what was ``taken`` before the events, plus all returns among them.
    """
    returns = events.where((F.col("row_type") == "move") & (F.col("quantity") < 0)).select("product_id", "quantity")
    moved = taken.select("product_id", F.col("taken").alias("quantity")).unionByName(returns).groupBy("product_id").agg(F.sum("quantity").alias("moved"))
    most = opening.join(moved, "product_id", "left").select("product_id", (F.col("opening") - F.coalesce("moved", F.lit(0))).alias("most"))
    items = events.where(F.col("row_type") == "item").select("request_id", "product_id", "quantity")
    return items.join(most, "product_id").where(F.col("quantity") > F.col("most")).select("request_id").distinct()


def admit_in_order(
    requests: DataFrame,
    items: DataFrame,
    products: DataFrame,
    components: DataFrame,
    movements: DataFrame | None = None,
    chunk_rows: int = CHUNK_ROWS,
    run_chunks: int = RUN_CHUNKS,
) -> DataFrame:
    """Sequential all-or-nothing stock admission, in bounded chunks folded in parallel.

    ``requests``: request_id, seq. ``items``: request_id, item_pos, product_id,
    quantity (checked items; quantities non-negative; those of other requests are left out). ``movements`` (optional):
    seq, product_id, delta applied to stock at that seq whatever is decided
    (production output or returns of a stream interleaved with the requests).

    Each item is checked alone against its product's stock as left by all earlier
    accepted requests (equal passes); the first failing item rejects the request,
    which then takes nothing. Returns request_id, accepted, reason.

    A product whose stock covers everything that is asked of it can fail nobody, so
    requests for such products alone are accepted at once. The contended rest is cut
    into chunks of about ``chunk_rows`` rows in the order of ``seq``. A chunk is folded
    from the opening stock less what earlier chunks take, as far as that is known, and
    tells for each product which range of start stocks leaves all its decisions as they
    are. Chunks whose start stock turns out to lie outside are folded again, in runs of
    neighbours with as many rows as ``run_chunks`` chunks had at first; one task hands the
    stock from chunk to chunk of a run. Before that, requests that ask for more than is left
    where the settled chunks end, returns to come included, are rejected for good, so that
    runs reach ever further. When every start
    stock lies in its range, the decisions are by induction over the chunks the
    sequential ones; the first unsettled run settles in every round, so this ends
    without a cap.
    """
    ship_package(requests.sparkSession)
    stock = products.select(F.col("id").alias("product_id"), _milli("current_stock").alias("opening"))
    seqs = requests.select("seq") if movements is None else requests.select("seq").union(movements.select("seq")).distinct()
    in_chunks = range_numbers(seqs, "seq", chunk_rows) or (lambda df, name: df.withColumn(name, F.lit(0)))
    keys = materialize(in_chunks(requests.select("request_id", "seq"), "chunk"))
    checks = items.join(keys.select("request_id"), "request_id", "left_semi").withColumn("quantity", _milli("quantity"))
    known = stock.select("product_id")
    wanted = items.join(keys.select("request_id"), "request_id", "left_semi").join(known, "product_id", "left_semi")
    demand = materialize(
        explode_demand(wanted, products, components, "request_id").join(known, "product_id", "left_semi")
        .select("request_id", "product_id", _milli("demand").alias("quantity"))
    )
    moves = requests.sparkSession.createDataFrame([], "seq long, product_id long, quantity long")
    if movements is not None:
        moves = movements.join(known, "product_id", "left_semi").select("seq", "product_id", (-_milli("delta")).alias("quantity"))

    # What could at most be taken from each product, whatever is decided.
    asked = demand.select("product_id", "quantity").unionByName(moves.where("quantity > 0").select("product_id", "quantity"))
    contended = materialize(
        asked.groupBy("product_id").agg(F.sum("quantity").alias("asked")).join(stock, "product_id", "right")
        .where((F.coalesce("asked", F.lit(0)) > F.col("opening")) | (F.col("opening") < 0)).select("product_id", "opening")
    )
    safe = known.join(contended, "product_id", "left_anti")
    hard_checks = materialize(checks.select("request_id", "item_pos", "product_id", "quantity").join(safe, "product_id", "left_anti"))
    # An unknown product ends the checks of a request.
    unknown = hard_checks.join(known, "product_id", "left_anti").groupBy("request_id").agg(F.min("item_pos").alias("unknown_at"))
    judged = hard_checks.join(unknown, "request_id", "left").where("unknown_at IS NULL OR item_pos <= unknown_at").drop("unknown_at")
    hard = keys.join(hard_checks.select("request_id"), "request_id", "left_semi")
    taken = demand.join(contended.select("product_id"), "product_id", "left_semi").join(keys, "request_id").join(
        hard.select("request_id", F.lit(True).alias("hard")), "request_id", "left"
    )
    free = taken.where("hard IS NULL").select("seq", "product_id", "quantity", "chunk")
    moves = moves.join(contended.select("product_id"), "product_id", "left_semi")
    moves = in_chunks(moves, "chunk").unionByName(free)

    def rows(df: DataFrame, kind: str) -> DataFrame:
        blank = {c: 0 for c in _FOLD_INPUT} | {"request_id": _NO_ID, "product_id": _NO_ID}
        values = {c: F.coalesce(F.col(c), F.lit(v)) if c in df.columns else F.lit(v) for c, v in blank.items()} | {"row_type": F.lit(kind)}
        return df.select(*((v if c == "row_type" else v.cast("long")).alias(c) for c, v in values.items()))

    events = materialize(
        rows(hard, "request")
        .unionByName(rows(judged.join(keys.select("request_id", "chunk"), "request_id"), "item"))
        .unionByName(rows(taken.where("hard"), "demand"))
        .unionByName(rows(moves, "move"))
    )
    # At first every chunk is taken to get all it asks for.
    last = events.where(F.col("product_id") != _NO_ID).join(contended.select("product_id"), "product_id", "left_semi").groupBy("chunk", "product_id").agg(
        F.sum(F.when(F.col("row_type").isin("demand", "move"), F.col("quantity")).otherwise(0)).alias("taken")
    )
    folded, hopeless, unsettled = None, None, events.select("chunk").distinct()
    before = Window.partitionBy("product_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    # Over one row per chunk.
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    while True:
        starts = last.join(contended, "product_id").withColumn("start", F.col("opening") - F.coalesce(F.sum("taken").over(before), F.lit(0)))
        if folded is not None:
            starts = materialize(starts)
            unsettled = starts.where((F.col("start") < F.col("low")) | (F.col("start") >= F.col("high"))).select("chunk").distinct()
        first, left = unsettled.agg(F.min("chunk"), F.count(F.lit(1))).first()
        if folded is not None:
            log.info("stock admission: %d chunks to fold again", left)
        if not left:
            break
        if folded is None:
            run_rows = run_chunks * events.count() / left
            in_runs = events.withColumn("run", F.floor(F.col("chunk") / run_chunks))
            runs = in_runs.select("chunk", "run").distinct()
        else:
            events = events.where(F.col("chunk") >= first)
            lost = materialize(_hopeless(events, contended, last.where(F.col("chunk") < first)))
            hopeless = lost if hopeless is None else hopeless.unionByName(lost)
            events = materialize(events.join(lost, "request_id", "left_anti"))
            runs = materialize(events.groupBy("chunk").count().select("chunk", F.floor(F.coalesce(F.sum("count").over(earlier), F.lit(0)) / run_rows).alias("run")))
            # A chunk without any request left has taken nothing.
            folded = folded.where(F.col("chunk") < first).unionByName(folded.join(runs, "chunk", "left_semi"))
            in_runs = events.drop("run").join(runs, "chunk")
        starts = starts.join(runs, "chunk")
        stocks = starts.groupBy("run", "product_id").agg(F.min_by("start", "chunk").alias("quantity"))
        fold = in_runs.unionByName(rows(stocks, "start"))
        if folded is not None:
            again = runs.join(unsettled, "chunk", "left_semi").select("run").distinct()
            fold = fold.unionByName(rows(starts.withColumn("quantity", F.col("taken")), "last")).join(again, "run", "left_semi")
        fresh = materialize(fold.groupBy("run").applyInPandas(_fold_run, _FOLD_OUTPUT))
        folded = fresh if folded is None else materialize(fresh.unionByName(folded.join(fresh.select("chunk").distinct(), "chunk", "left_anti")))
        last = folded.where(F.col("request_id") == _NO_ID).select("chunk", "product_id", "taken", "low", "high")
    at_once = keys.join(hard, "request_id", "left_anti").select("request_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    if folded is None:
        return at_once
    decided = folded.where(F.col("request_id") != _NO_ID).select("request_id", F.col("reason").isNull().alias("accepted"), "reason")
    if hopeless is not None:
        rejected = hopeless.select("request_id", F.lit(False).alias("accepted"), F.lit(SHORT_STOCK).alias("reason"))
        decided = decided.join(hopeless, "request_id", "left_anti").unionByName(rejected)
    lost = F.raise_error(F.lit("a request was left without a decision")).cast("boolean")
    answers = hard.select("request_id").join(decided, "request_id", "left").select("request_id", F.coalesce("accepted", lost).alias("accepted"), "reason")
    return answers.unionByName(at_once)


def accepted_demand(
    admitted: DataFrame, items: DataFrame, products: DataFrame, components: DataFrame
) -> DataFrame:
    """Stock demand (request_id, product_id, demand) of the accepted requests."""
    ok = admitted.where("accepted").select("request_id")
    return explode_demand(items.join(ok, "request_id", "left_semi"), products, components, "request_id")


def admit_against_opening(requests: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One-pass admission: every item against stored stock, ignoring all other demand."""
    stock = products.select(F.col("id").alias("product_id"), F.col("current_stock").alias("opening"))
    fails = (
        items.join(stock, "product_id", "left")
        .select(
            "request_id",
            "item_pos",
            F.when(F.col("opening").isNull(), F.lit(UNKNOWN_PRODUCT))
            .when(F.col("quantity") > F.col("opening"), F.lit(SHORT_STOCK))
            .alias("_fail"),
        )
        .where(F.col("_fail").isNotNull())
        .groupBy("request_id")
        .agg(F.min_by("_fail", "item_pos").alias("reason"))
    )
    return requests.select("request_id").join(fails, "request_id", "left").select(
        "request_id", F.col("reason").isNull().alias("accepted"), "reason"
    )


def stock_after_demand(demand: DataFrame, products: DataFrame) -> DataFrame:
    """Per stored product with demand: stock before, demand taken, stock after (may be negative)."""
    per = demand.groupBy("product_id").agg(F.sum("demand").alias("_d"))
    return (
        products.select(F.col("id").alias("product_id"), F.col("current_stock").alias("stock_before"))
        .join(per, "product_id")
        .select(
            "product_id",
            "stock_before",
            F.col("_d").cast(QTY).alias("demand"),
            (F.col("stock_before") - F.col("_d")).cast(QTY).alias("stock_after"),
        )
    )


def consolidate_baskets(picks: DataFrame, products: DataFrame) -> DataFrame:
    """Repeated picks of a product in a basket become one line, capped at stored stock."""
    stock = products.select(F.col("id").alias("product_id"), F.col("current_stock").alias("_stock"))
    merged = (
        picks.where(F.col("quantity").isNotNull())
        .join(stock, "product_id")
        .groupBy("request_id", "product_id")
        .agg(F.sum("quantity").alias("_q"), F.first("_stock").alias("_stock"))
    )
    capped = F.least(F.col("_q"), F.col("_stock")).cast(QTY)
    return merged.select("request_id", "product_id", capped.alias("quantity")).where(F.col("quantity") > 0)


# --------------------------------------------------------------------------- stored orders


def order_discounts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per stored order: list amount at today's retail prices, amount charged, and the discount."""
    retail = products.select(F.col("id").alias("product_id"), "retail_price")
    per = (
        lines.join(retail, "product_id")
        .groupBy("order_id")
        .agg(
            F.sum(F.col("quantity") * F.col("retail_price")).alias("_list"),
            F.sum(F.col("quantity") * F.col("unit_price")).alias("_charged"),
        )
    )
    return per.select(
        "order_id",
        F.col("_list").cast(AMOUNT).alias("list_amount"),
        F.col("_charged").cast(AMOUNT).alias("charged_amount"),
        money(F.col("_list") - F.col("_charged")).alias("discount_amount"),
    )


def list_orders(
    orders: DataFrame,
    employees: DataFrame,
    start: str | None = None,
    end: str | None = None,
    salesperson_id: int | None = None,
    order_type: str | None = None,
    member_level: str | None = None,
) -> DataFrame:
    """Orders under optional filters with the salesperson's name, newest first."""
    df = orders.where(between_dates(F.col("order_date"), start, end))
    for col, value in (("salesperson_id", salesperson_id), ("order_type", order_type), ("member_level", member_level)):
        if value is not None:
            df = df.where(F.col(col) == F.lit(value))
    names = employees.select(F.col("id").alias("salesperson_id"), F.col("name").alias("salesperson_name"))
    listed = with_position(
        df.join(names, "salesperson_id", "left"),
        [F.col("order_date").desc(), F.col("created_at").desc(), F.col("id").desc()],
    )
    return listed.select(
        "id", "order_no", "order_date", "salesperson_id", "salesperson_name", "total_amount", "order_type",
        "member_level", "customer_name", "customer_phone", "remark", "position",
    )


def order_details(order_ids: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, employees: DataFrame) -> DataFrame:
    """Header, salesperson name and nested lines (sorted by line id) of the named orders."""
    ids = order_ids.select(F.col("order_id").alias("id")).distinct()
    heads = orders.join(ids, "id", "left_semi")
    names = employees.select(F.col("id").alias("salesperson_id"), F.col("name").alias("salesperson_name"))
    prods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "unit")
    item = F.struct(
        F.col("id").alias("line_id"), "product_id", "product_name", "unit", "quantity", "unit_price", "subtotal"
    )
    nested = (
        lines.join(ids.withColumnRenamed("id", "order_id"), "order_id", "left_semi")
        .join(prods, "product_id", "left")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
        .withColumnRenamed("order_id", "id")
    )
    return (
        heads.join(names, "salesperson_id", "left")
        .join(nested, "id", "left")
        .select(
            "id", "order_no", "order_date", "salesperson_id", "salesperson_name", "total_amount", "order_type",
            "member_level", F.coalesce(F.col("items"), F.array().cast(nested.schema["items"].dataType)).alias("items"),
        )
    )


def salesperson_daily_sales(orders: DataFrame, employees: DataFrame, date: str | None = None) -> DataFrame:
    """Orders and sales per day and salesperson, by exact retail / wholesale channel."""
    df = orders if date is None else orders.where(F.col("order_date") == F.to_date(F.lit(date)))
    amt, kind = F.col("total_amount"), F.col("order_type")
    zero = F.lit(0).cast(MONEY)
    per = df.groupBy("order_date", "salesperson_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(amt).cast(MONEY).alias("total_sales"),
        F.coalesce(F.sum(F.when(kind == "retail", amt)), zero).cast(MONEY).alias("retail_sales"),
        F.coalesce(F.sum(F.when(kind == "wholesale", amt)), zero).cast(MONEY).alias("wholesale_sales"),
    )
    names = employees.select(F.col("id").alias("salesperson_id"), F.col("name").alias("salesperson_name"))
    return per.join(names, "salesperson_id", "left").select(
        "order_date", "salesperson_id", "salesperson_name", "order_count", "total_sales", "retail_sales", "wholesale_sales"
    )
