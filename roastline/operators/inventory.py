"""Raw-material inventory: receipts, the moving-average cost ledger, and reordering.

Moving-average cost is a recurrence: each receipt sets
``cost = (stock * cost + quantity * price) / (stock + quantity)``, while roasting
lowers stock without touching cost, and a batch is rejected when stock is short.
A cumulative weighted mean is wrong as soon as a batch falls between receipts, and a
rejected batch changes every later balance, so a window sum is wrong too.

The ledger is therefore a fold per material in posting (``seq``) order, cut into
bounded chunks so that a material holding a large share of all events still spreads
over many tasks (see ``fold_ledger``). Stock is carried as exact integer thousandths
of a jin.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roastline.functions.columns import attach_one_row, between_dates, month_of, range_numbers, utc_date, with_position
from roastline.functions.shipping import ship_package
from roastline.functions.storage import materialize
from roastline.sources.schemas import AMOUNT, QTY

#: Smallest quantity suggested when a material is below its safety stock.
MIN_SUGGESTED_QUANTITY = 20

RECEIPT, BATCH = 0, 1

def receipt_checks(receipts: DataFrame, materials: DataFrame) -> DataFrame:
    """Receipts with ``valid``: quantity above 0, a unit price, and a known material."""
    known = materials.select(F.col("id").alias("material_id"), F.lit(True).alias("_known"))
    ok = (
        F.col("quantity").isNotNull()
        & (F.col("quantity") > 0)
        & F.col("unit_price").isNotNull()
        & F.col("_known").isNotNull()
    )
    return receipts.join(known, "material_id", "left").withColumn("valid", F.coalesce(ok, F.lit(False))).drop("_known")


def valid_receipts(receipts: DataFrame, materials: DataFrame) -> DataFrame:
    """Valid receipts with the unrounded receipt value ``total_price``."""
    return (
        receipt_checks(receipts, materials)
        .where("valid")
        .drop("valid")
        .withColumn("total_price", (F.col("quantity") * F.col("unit_price")).cast(AMOUNT))
    )


def post_receipts(materials: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per material: stock before, received quantity, count and value, stock after."""
    per = valid_receipts(receipts, materials).groupBy("material_id").agg(
        F.sum("quantity").alias("_q"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_price").alias("_v"),
    )
    zero_q = F.lit(0).cast(QTY)
    return (
        materials.select(F.col("id").alias("material_id"), F.col("current_stock").alias("stock_before"))
        .join(per, "material_id", "left")
        .select(
            "material_id",
            "stock_before",
            F.coalesce("_q", zero_q).cast(QTY).alias("received_quantity"),
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("receipt_count"),
            F.coalesce("_v", F.lit(0)).cast(AMOUNT).alias("received_value"),
        )
        .withColumn("stock_after", (F.col("stock_before") + F.col("received_quantity")).cast(QTY))
    )


def list_receipts(
    receipts: DataFrame,
    materials: DataFrame,
    employees: DataFrame,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Receipts in an inbound-date range with material and operator names, newest first."""
    df = receipts.where(between_dates(F.col("inbound_date"), start, end))
    mats = materials.select(F.col("id").alias("material_id"), F.col("name").alias("material_name"), "category", "unit")
    ops = employees.select(F.col("id").alias("operator_id"), F.col("name").alias("operator_name"))
    joined = df.join(mats, "material_id", "left").join(ops, "operator_id", "left")
    listed = with_position(joined, [F.col("inbound_date").desc(), F.col("created_at").desc(), F.col("id").desc()])
    return listed.select(
        "id", "material_id", "quantity", "unit_price", "supplier", "inbound_date", "operator_id",
        "material_name", "category", "unit", "operator_name", "position",
    )


# --------------------------------------------------------------------------- ledger fold


#: Events that one task folds in a row: a material with more is cut into chunks of its events
#: within one range, so this bounds a task whatever share a material holds.
CHUNK_EVENTS = 1_000_000

log = logging.getLogger(__name__)

_CHUNK_OUT = (
    "event_id long, kind long, material_id long, bucket int, seq long, stock_before_milli long, "
    "stock_after_milli long, accepted boolean, cost_a double, cost_b double, open_cost double"
)
#: Day number on which an event arrived (UTC); only events that need it carry it through the fold.
_ARRIVED = "arrived_day"


def _fold_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold chunks arriving sorted by (material, bucket, seq); a new chunk starts from its start stock.

    Stock is exact (integer thousandths). Cost after each event is returned as the
    affine map of the chunk's start cost, ``cost = cost_a * start_cost + cost_b``:
    a receipt maps c to (s*c + q*p) / (s+q) when the new stock is positive, and
    nothing else changes cost. Only the running state of the current chunk is held.
    """
    current = None
    stock, a, b = 0, 1.0, 0.0
    for pdf in batches:
        if pdf.empty:
            continue
        price = pdf["price"].to_numpy(dtype="float64", na_value=0.0).tolist()
        events = zip(*(pdf[c].tolist() for c in ("material_id", "bucket", "start_milli", "kind", "qty_milli")), price)
        out = []
        for material, bucket, start, kind, quantity, paid in events:
            if (material, bucket) != current:
                current, stock, a, b = (material, bucket), start, 1.0, 0.0
            before, accepted = stock, True
            if kind == RECEIPT:
                stock += quantity
                if stock > 0:
                    total = stock / 1000.0
                    old = before / 1000.0 / total
                    a, b = old * a, old * b + quantity / 1000.0 * paid / total
            elif quantity <= stock:
                stock -= quantity
            else:
                accepted = False
            out.append((before, stock, accepted, a, b))
        columns = zip(("stock_before_milli", "stock_after_milli", "accepted", "cost_a", "cost_b"), zip(*out))
        kept = ["event_id", "kind", "material_id", "bucket", "seq", "open_cost", *pdf.columns.intersection([_ARRIVED])]
        yield pdf[kept].assign(**{name: np.array(values) for name, values in columns})


def _start_costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Start cost of every chunk, from chunk maps sorted by (material, bucket)."""
    current, c = None, 0.0
    for pdf in batches:
        rows = []
        for m, bucket, a, b, c0 in zip(pdf["material_id"], pdf["bucket"], pdf["end_a"], pdf["end_b"], pdf["open_cost"]):
            if m != current:
                current, c = m, float(c0)
            rows.append((int(m), int(bucket), c))
            c = a * c + b
        yield pd.DataFrame(rows, columns=["material_id", "bucket", "start_cost"]).astype({"bucket": "int32"})


def material_events(materials: DataFrame, receipts: DataFrame, batches: DataFrame, dated: bool = False) -> DataFrame:
    """Valid receipts and batches of known materials as one event stream with opening state.

    With ``dated``, each event has the number of the day on which it arrived (UTC).
    """
    arrived = [F.unix_date(utc_date(F.col("created_at"))).alias(_ARRIVED)] if dated else []
    r = valid_receipts(receipts, materials).select(
        F.col("id").alias("event_id"),
        F.lit(RECEIPT).cast("long").alias("kind"),
        "material_id",
        "seq",
        (F.col("quantity") * 1000).cast("long").alias("qty_milli"),
        F.col("unit_price").cast("double").alias("price"),
        *arrived,
    )
    b = batches.select(
        F.col("id").alias("event_id"),
        F.lit(BATCH).cast("long").alias("kind"),
        "material_id",
        "seq",
        (F.col("material_used") * 1000).cast("long").alias("qty_milli"),
        F.lit(None).cast("double").alias("price"),
        *arrived,
    )
    opening = materials.select(
        F.col("id").alias("material_id"),
        (F.col("current_stock") * 1000).cast("long").alias("open_milli"),
        F.col("avg_cost").alias("open_cost"),
    )
    return r.unionByName(b).join(opening, "material_id")


def _chunk_starts(nets: DataFrame) -> DataFrame:
    """Start stock of each (material, bucket): opening plus the net of earlier buckets.

    The window holds one row per bucket of a material, so its size is the bucket
    count, not the material's event count.
    """
    w = Window.partitionBy("material_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("open_milli") + F.coalesce(F.sum("net").over(w), F.lit(0))
    return nets.select("material_id", "bucket", "open_milli", "open_cost", start.cast("long").alias("start_milli"))


def _folded(events: DataFrame) -> DataFrame:
    """Chunks folded in parallel; ``events`` carry the start stock of theirs."""
    keys = ["material_id", "bucket"]
    rows = events.drop("open_milli").repartition(*keys).sortWithinPartitions(*keys, "seq")
    return rows.mapInPandas(_fold_chunks, f"{_CHUNK_OUT}, {_ARRIVED} int" if _ARRIVED in events.columns else _CHUNK_OUT)


def fold_ledger(events: DataFrame, chunk_events: int = CHUNK_EVENTS) -> DataFrame:
    """Replay events per material in seq order: stock before/after, cost after, acceptance.

    A material with at most ``chunk_events`` events is folded at once from its opening
    balance. The few with more are cut at ranges of ``seq``, so a busy material spreads
    over many tasks. Partitions are clustered by column only, so adaptive execution
    sizes them from the data.
    """
    ship_package(events.sparkSession)
    events = materialize(events)
    # At most one material in ``chunk_events`` events, whatever the number of materials.
    busy = [r["material_id"] for r in events.groupBy("material_id").count().where(F.col("count") > chunk_events).collect()]
    is_busy = F.col("material_id").isin(busy)
    whole = events.where(~is_busy) if busy else events
    folded = materialize(_folded(whole.withColumn("bucket", F.lit(0)).withColumn("start_milli", F.col("open_milli"))))
    replayed = _with_cost(folded.withColumnRenamed("open_cost", "start_cost"))
    return replayed.unionByName(_fold_busy(events.where(is_busy), chunk_events)) if busy else replayed


def _fold_busy(events: DataFrame, chunk_events: int) -> DataFrame:
    """Replay materials in chunks of one material and a range of ``seq``.

    Stock: all chunks are folded in parallel from their start stock, which at first assumes
    that no batch is rejected. Where the result changes the start stock of later chunks, those
    are folded again, the others are not; when none changes, every chunk started from its true
    stock (by induction over the chunks), which is the sequential answer. Cost: each
    chunk returns its cost as an affine map of its start cost, and each material
    composes its chunks' maps in order, one row per chunk.
    """
    keys = ["material_id", "bucket"]
    ev = materialize(range_numbers(events, "seq", chunk_events)(events, "bucket"))
    signed = F.when(F.col("kind") == RECEIPT, F.col("qty_milli")).otherwise(-F.col("qty_milli"))
    opening = (F.first(c).alias(c) for c in ("open_milli", "open_cost"))
    starts = again = materialize(_chunk_starts(ev.groupBy(*keys).agg(F.sum(signed).alias("net"), *opening)))
    folded = None
    while True:
        fresh = _folded(ev.join(again.select(*keys, "start_milli"), keys))
        folded = materialize(fresh if folded is None else fresh.unionByName(folded.join(again, keys, "left_anti")))
        nets = folded.groupBy(*keys).agg(F.sum(F.col("stock_after_milli") - F.col("stock_before_milli")).alias("net"))
        moved = _chunk_starts(nets.join(starts.drop("start_milli"), keys))
        again = materialize(moved.join(starts, [*keys, "start_milli"], "left_anti"))
        left = again.count()
        log.info("material ledger: %d chunks to fold again", left)
        if not left:
            break
        starts = materialize(starts.join(again, keys, "left_anti").unionByName(again))
    return _with_cost(folded.join(_compose_start_costs(folded, starts), keys))


def _with_cost(folded: DataFrame) -> DataFrame:
    """Events of folded chunks with the cost that follows from their chunk's start cost."""
    return folded.select(
        "event_id",
        "kind",
        "material_id",
        "seq",
        "stock_before_milli",
        "stock_after_milli",
        (F.col("cost_a") * F.col("start_cost") + F.col("cost_b")).alias("cost_after"),
        "accepted",
        *(c for c in folded.columns if c == _ARRIVED),
    )


def _compose_start_costs(folded: DataFrame, starts: DataFrame) -> DataFrame:
    """Start cost of every chunk: each material composes its chunks' cost maps in order."""
    ends = folded.groupBy("material_id", "bucket").agg(
        F.max_by(F.struct(F.col("cost_a").alias("end_a"), F.col("cost_b").alias("end_b")), "seq").alias("_e")
    ).select("material_id", "bucket", "_e.*").join(starts.select("material_id", "bucket", "open_cost"), ["material_id", "bucket"])
    return (
        ends.repartition("material_id")
        .sortWithinPartitions("material_id", "bucket")
        .mapInPandas(_start_costs, "material_id long, bucket int, start_cost double")
    )


def _milli_to_qty(c: str):
    return (F.col(c).cast("decimal(21,0)") / F.lit(1000)).cast(QTY)


def ledger(materials: DataFrame, receipts: DataFrame, batches: DataFrame, dated: bool = False) -> DataFrame:
    """Every posted event of known materials after the replay, with decimal stock.

    With ``dated``, each event has the date ``arrived`` on which it arrived (UTC).
    """
    folded = fold_ledger(material_events(materials, receipts, batches, dated))
    return folded.select(
        "event_id",
        "kind",
        "material_id",
        "seq",
        _milli_to_qty("stock_before_milli").alias("stock_before"),
        _milli_to_qty("stock_after_milli").alias("stock_after"),
        "cost_after",
        "accepted",
        *([F.date_from_unix_date(_ARRIVED).alias("arrived")] if dated else []),
    )


def material_balances(materials: DataFrame, events: DataFrame) -> DataFrame:
    """Final stock, cost and event counts per material from a replayed ledger."""
    last = F.struct("stock_after", "cost_after")
    per = events.groupBy("material_id").agg(
        F.max_by(last, F.col("seq")).alias("_last"),
        F.count(F.when(F.col("kind") == RECEIPT, 1)).alias("receipts_posted"),
        F.count(F.when((F.col("kind") == BATCH) & F.col("accepted"), 1)).alias("batches_accepted"),
        F.count(F.when((F.col("kind") == BATCH) & ~F.col("accepted"), 1)).alias("batches_rejected"),
    )
    out = materials.select(
        F.col("id").alias("material_id"), "current_stock", "avg_cost", "safety_stock"
    ).join(per, "material_id", "left")
    stock = F.coalesce(F.col("_last.stock_after"), F.col("current_stock")).cast(QTY)
    return out.select(
        "material_id",
        stock.alias("current_stock"),
        F.coalesce(F.col("_last.cost_after"), F.col("avg_cost")).alias("avg_cost"),
        F.coalesce("receipts_posted", F.lit(0)).cast("bigint").alias("receipts_posted"),
        F.coalesce("batches_accepted", F.lit(0)).cast("bigint").alias("batches_accepted"),
        F.coalesce("batches_rejected", F.lit(0)).cast("bigint").alias("batches_rejected"),
        F.coalesce(stock < F.col("safety_stock"), F.lit(False)).alias("low_stock"),
        "safety_stock",
    )


def post_material_events(materials: DataFrame, receipts: DataFrame, batches: DataFrame) -> DataFrame:
    """Each material's stock, moving-average cost and event counts after the replay."""
    return material_balances(materials, ledger(materials, receipts, batches)).drop("safety_stock")


def moving_average_cost(events: DataFrame) -> DataFrame:
    """Stock and average cost right after every valid receipt."""
    return events.where(F.col("kind") == RECEIPT).select(
        F.col("event_id").alias("id"),
        "material_id",
        "seq",
        "stock_after",
        F.col("cost_after").alias("avg_cost_after"),
    )


def admit_batches(events: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: stock just before it and whether it was accepted.

    Batches of unknown materials never reach the ledger: NULL stock, rejected.
    """
    decided = events.where(F.col("kind") == BATCH).select(
        F.col("event_id").alias("id"), "stock_before", "accepted"
    )
    return batches.select("id", "material_id").join(decided, "id", "left").select(
        "id", "material_id", "stock_before", F.coalesce("accepted", F.lit(False)).alias("accepted")
    )


def accepted_batches(events: DataFrame, batches: DataFrame) -> DataFrame:
    """The batch rows the ledger accepted."""
    ok = events.where((F.col("kind") == BATCH) & F.col("accepted")).select(F.col("event_id").alias("id"))
    return batches.join(ok, "id", "left_semi")


def month_end_balances(materials: DataFrame, events: DataFrame, months: list[str]) -> DataFrame:
    """Stock and average cost of every material at the end of each month, from a replayed, dated ledger.

    An event counts from the month in which it arrived (UTC), so a backdated receipt
    never changes an earlier month. A month without events repeats the one before;
    before its first event a material has its stored balance. ``months`` are
    consecutive; events that arrived before them count in the first.
    """
    last = F.max(F.struct("seq", "stock_after", "cost_after"))
    per_month = (
        events.where(F.col("event_id").isNotNull())
        .withColumn("month", F.greatest(month_of(F.col("arrived")), F.lit(months[0])))
        .groupBy("material_id", "month")
        .agg(last.alias("_last"))
    )
    grid = materials.select(
        F.col("id").alias("material_id"), "current_stock", "avg_cost", "safety_stock",
        F.explode(F.array(*[F.lit(m) for m in months])).alias("month"),
    )
    so_far = F.max("_last").over(Window.partitionBy("material_id").orderBy("month"))
    return grid.join(per_month, ["material_id", "month"], "left").withColumn("_last", so_far).select(
        "month",
        "material_id",
        F.coalesce("_last.stock_after", "current_stock").cast(QTY).alias("current_stock"),
        F.coalesce("_last.cost_after", "avg_cost").alias("avg_cost"),
        "safety_stock",
    )


# --------------------------------------------------------------------------- reordering


def purchase_suggestions(balances: DataFrame, as_of: str) -> DataFrame:
    """One suggestion per material strictly below a non-null safety stock, at least 20 units."""
    low = balances.where(F.col("current_stock") < F.col("safety_stock"))
    gap = F.col("safety_stock") - F.col("current_stock")
    return low.select(
        "material_id",
        "current_stock",
        "safety_stock",
        F.greatest(gap, F.lit(MIN_SUGGESTED_QUANTITY).cast(QTY)).cast(QTY).alias("suggested_quantity"),
        F.to_date(F.lit(as_of)).alias("generated_date"),
        F.lit(False).alias("is_processed"),
    )


def generate_purchase_suggestions(materials: DataFrame, as_of: str) -> DataFrame:
    """Suggestions from the stored stock of each material."""
    return purchase_suggestions(
        materials.select(F.col("id").alias("material_id"), "current_stock", "safety_stock"), as_of
    )


def close_and_raise(history: DataFrame | None, new: DataFrame) -> DataFrame:
    """Suggestion table after a run: every earlier suggestion processed, the new ones open."""
    if history is None:
        return new
    closed = history.withColumn("is_processed", F.lit(True))
    return closed.unionByName(new.select(*closed.columns))


def open_purchase_suggestions(suggestions: DataFrame, materials: DataFrame) -> DataFrame:
    """Open suggestions with material details and spend at the current average cost."""
    mats = materials.select(F.col("id").alias("material_id"), "name", "category", "unit", "avg_cost")
    return (
        suggestions.where(~F.col("is_processed"))
        .join(mats, "material_id", "left")
        .select(
            "material_id",
            "name",
            "category",
            "unit",
            "avg_cost",
            "suggested_quantity",
            (F.coalesce(F.col("avg_cost"), F.lit(0.0)) * F.col("suggested_quantity").cast("double")).alias(
                "estimated_amount"
            ),
        )
    )


def reorder(balances: DataFrame, as_of: str) -> DataFrame:
    """Suggestions from replayed balances, priced at the replayed average cost."""
    sugg = purchase_suggestions(balances, as_of)
    cost = balances.select("material_id", "avg_cost")
    return sugg.join(cost, "material_id").select(
        "material_id",
        "current_stock",
        "safety_stock",
        "suggested_quantity",
        (F.col("avg_cost") * F.col("suggested_quantity").cast("double")).alias("estimated_amount"),
        "generated_date",
        "is_processed",
    )


def month_end_reorders(history: DataFrame) -> DataFrame:
    """The suggestion table after one reorder run at the end of every month of ``history``.

    Each run closes all earlier suggestions and raises one for every material that is
    low then, so only those of the last month stay open.
    """
    low = history.where(F.col("current_stock") < F.col("safety_stock"))
    last_run = history.agg(F.max("month").alias("_last_run"))
    gap = F.greatest(F.col("safety_stock") - F.col("current_stock"), F.lit(MIN_SUGGESTED_QUANTITY).cast(QTY)).cast(QTY)
    return attach_one_row(low.withColumn("suggested_quantity", gap), last_run).select(
        F.last_day(F.to_date(F.concat("month", F.lit("-01")))).alias("generated_date"),
        "material_id",
        "current_stock",
        "safety_stock",
        "suggested_quantity",
        (F.col("avg_cost") * F.col("suggested_quantity").cast("double")).alias("estimated_amount"),
        (F.col("month") < F.col("_last_run")).alias("is_processed"),
    )


# --------------------------------------------------------------------------- suppliers


def spelling_key(c: Column) -> Column:
    """Supplier text compared without the case of A-Z or ordinary and full-width spaces at its ends; blank is NULL."""
    trimmed = F.btrim(c, F.lit(" \u3000"))
    return F.when(trimmed != "", F.translate(trimmed, ascii_uppercase, ascii_lowercase))


def _with_supplier(receipts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Receipts that name a supplier, with its id from the alias list (lowest row id first), else NULL."""
    ids = aliases.groupBy(spelling_key(F.col("spelling")).alias("_key")).agg(F.min_by("supplier_id", "id").alias("supplier_id"))
    keyed = receipts.withColumn("_key", spelling_key(F.col("supplier"))).where(F.col("_key").isNotNull())
    return keyed.join(ids, "_key", "left").drop("_key")


def supplier_prices(receipts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Quantity-weighted price of each material at each supplier over valid receipts, half-up to 4 places.

    The division runs on whole numbers, so no intermediate rounding can tip a half.
    """
    sums = (
        _with_supplier(receipts, aliases)
        .where(F.col("supplier_id").isNotNull())
        .groupBy("material_id", "supplier_id")
        .agg(
            F.sum((F.col("quantity") * F.col("unit_price") * 100000).cast("decimal(38,0)")).alias("_value"),
            F.sum((F.col("quantity") * 1000).cast("decimal(28,0)")).alias("_quantity"),
        )
    )
    ten_thousandths = F.expr("cast(sign(_value) as bigint) * ((abs(_value) * 200 + _quantity) div (_quantity * 2))")
    return sums.select(
        "material_id", "supplier_id", (ten_thousandths.cast("decimal(18,0)") / F.lit(10000)).cast("decimal(18,4)").alias("unit_price")
    )


def plan_supplier_orders(suggestions: DataFrame, receipts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each suggested purchase at the supplier with the lowest price (ties: lowest id), NULL if none is known."""
    cheapest = supplier_prices(receipts, aliases).groupBy("material_id").agg(
        F.min(F.struct("unit_price", "supplier_id")).alias("_best")
    )
    return suggestions.join(cheapest, "material_id", "left").select(
        "material_id",
        "suggested_quantity",
        "_best.supplier_id",
        "_best.unit_price",
        (F.col("_best.unit_price").cast("double") * F.col("suggested_quantity").cast("double")).alias("amount"),
    )


def unlisted_suppliers(receipts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Supplier texts without an alias, with the number of receipts that use them."""
    unknown = _with_supplier(receipts, aliases).where(F.col("supplier_id").isNull())
    return unknown.groupBy("supplier").agg(F.count(F.lit(1)).alias("receipt_count"))


#: Runs of ASCII spaces, tabs and full-width (ideographic) spaces inside supplier names.
SUPPLIER_SPACES = "[ \t　]+"


def supplier_key(c):
    """Supplier free text folded for grouping: spaces collapsed and trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(c, SUPPLIER_SPACES, " ")))


def supplier_receipt_summary(receipts: DataFrame, materials: DataFrame) -> DataFrame:
    """Valid receipts per supplier (case and spacing variants folded together).

    Receipt count, quantity, value, the quantity-weighted unit price, the number of
    distinct materials and the first and last inbound dates; receipts without a
    supplier form one group.
    """
    valid = valid_receipts(receipts, materials).withColumn("supplier", supplier_key(F.col("supplier")))
    per_material = valid.groupBy("supplier", "material_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("quantity").alias("_q"),
        F.sum("total_price").alias("_v"),
        F.min("inbound_date").alias("_first"),
        F.max("inbound_date").alias("_last"),
    )
    per = per_material.groupBy("supplier").agg(
        F.sum("_n").cast("bigint").alias("receipt_count"),
        F.sum("_q").cast(QTY).alias("total_quantity"),
        F.sum("_v").cast(AMOUNT).alias("total_value"),
        F.count(F.lit(1)).alias("material_count"),
        F.min("_first").alias("first_inbound_date"),
        F.max("_last").alias("last_inbound_date"),
    )
    return per.withColumn(
        "avg_unit_price", F.col("total_value").cast("double") / F.col("total_quantity").cast("double")
    ).select(
        "supplier", "receipt_count", "total_quantity", "total_value", "avg_unit_price",
        "material_count", "first_inbound_date", "last_inbound_date",
    )
