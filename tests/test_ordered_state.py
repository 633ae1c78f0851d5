"""The ledger fold and stock admission against the sequential Python model."""

from __future__ import annotations

import math

import pytest

from roastline.plans import inventory, orders
from tests import models


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_material_ledger_matches_sequential_replay(spark, scale):
    from tests.conftest import data_root

    folder = f"{data_root()}/{scale}"
    state, receipts, batches = models.material_ledger(folder)
    got = {r["material_id"]: r for r in inventory.post_material_events(spark, folder).collect()}
    assert set(got) == set(state)
    for mid, (stock, cost, n_r, n_a, n_x) in state.items():
        row = got[mid]
        assert row["current_stock"] == stock, mid
        assert math.isclose(row["avg_cost"], cost, rel_tol=1e-9), mid
        assert (row["receipts_posted"], row["batches_accepted"], row["batches_rejected"]) == (n_r, n_a, n_x)
    ledger = {r["id"]: r for r in inventory.moving_average_cost(spark, folder).collect()}
    assert set(ledger) == set(receipts)
    for rid, (mid, stock, cost) in receipts.items():
        assert ledger[rid]["stock_after"] == stock
        assert math.isclose(ledger[rid]["avg_cost_after"], cost, rel_tol=1e-9)
    admitted = {r["id"]: r for r in inventory.admit_batches(spark, folder).collect()}
    for bid, (before, ok) in batches.items():
        assert admitted[bid]["accepted"] == ok, bid
        assert admitted[bid]["stock_before"] == before, bid


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_admission_matches_sequential_model(spark, scale):
    from tests.conftest import data_root

    folder = f"{data_root()}/{scale}"
    want = models.admit_orders(folder)
    got = {r["request_id"]: (r["accepted"], r["reason"]) for r in orders.admit_orders(spark, folder).collect()}
    assert got == want


def test_admission_in_many_chunks_matches_sequential_model(spark):
    """Small chunks force boundary stock to flow between chunks over several rounds."""
    from roastline.operators.orders import admit_in_order
    from roastline.plans.orders import Submissions
    from roastline.sources.tables import ShopTables
    from tests.conftest import data_root

    folder = f"{data_root()}/sf0.01"
    t = ShopTables(spark, folder)
    s = Submissions(t)
    population = s.admissible()
    items = s.items.join(population.select("request_id"), "request_id", "left_semi")
    got = admit_in_order(population, items, t.finished_products, t.gift_box_items, chunk_rows=97)
    want = models.admit_orders(folder)
    assert {r["request_id"]: (r["accepted"], r["reason"]) for r in got.collect()} == want


def test_neighbouring_chunks_settle_in_few_rounds(spark, caplog):
    """Requests made up for the test compete for three products in 14 chunks; each refold settles a run of them."""
    import logging
    import random

    from tests.test_current_data import admission

    rng = random.Random(1)
    asked = [(k, k, rng.randrange(3), rng.choice((1, 2, 5, 40))) for k in range(700)]
    stock = {0: 400, 1: 900, 2: 60}
    with caplog.at_level(logging.INFO, "roastline.operators.orders"):
        found = admission(spark, list(stock.items()), asked, chunk_rows=50)
    for request, _, product, quantity in asked:
        assert found[request][0] == (quantity <= stock[product])
        stock[product] -= quantity * found[request][0]
    assert len(caplog.records) <= 5


def test_decisions_hold_within_their_stock_range():
    """Folding from any start stock in the reported range gives the same decisions, beyond it others."""
    import random

    import pandas as pd

    from roastline.operators.orders import _Chunk

    rng = random.Random(2)
    rows = []
    for request in range(40):
        rows.append(("request", request, request, 0, 0, 0))
        for pos in range(rng.randint(1, 3)):
            product, quantity = rng.randrange(3), rng.randint(0, 9)
            rows += [("item", request, 0, pos, product, quantity), ("demand", request, 0, 0, product, quantity)]
    chunk = _Chunk(pd.DataFrame(rows, columns=["row_type", "request_id", "seq", "item_pos", "product_id", "quantity"]))
    for _ in range(200):
        start = {p: rng.randint(0, 90) for p in range(3)}
        decided, products = chunk.fold(dict(start))
        chunk.last = products
        assert chunk.holds(start)
        for product, taken, low, high in products:
            for other in {max(low, -5), min(high, 200) - 1}:
                again, after = chunk.fold(start | {product: other})
                assert again == decided and {(p, t) for p, t, _, _ in after} == {(p, t) for p, t, _, _ in products}


def test_a_chunk_keeps_no_object_per_request():
    """Objects for all rows of a large chunk took most of the time of the admission."""
    import gc

    import pandas as pd

    from roastline.operators.orders import _Chunk

    kinds = ("request", "item", "demand")
    rows = pd.DataFrame([(kind, n, n, 0, 1, 1) for n in range(5000) for kind in kinds], columns=["row_type", "request_id", "seq", "item_pos", "product_id", "quantity"])
    gc.collect()
    before = len(gc.get_objects())
    chunk = _Chunk(rows)
    gc.collect()
    assert len(gc.get_objects()) - before < 1000
    decided, products = chunk.fold({1: 4000})
    assert sum(reason is None for _, reason in decided) == 4000 and products[0][:2] == (1, 4000)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stock_after_admitted_sales(spark, scale):
    """Stock left by every admitted request, bundles lowering their components too."""
    from tests.conftest import data_root

    folder = f"{data_root()}/{scale}"
    accepted = {request for request, (ok, _) in models.admit_orders(folder).items() if ok}
    products = {p["id"]: p for p in models.table(folder, "finished_products")}
    parts: dict[int, list] = {}
    for g in models.table(folder, "gift_box_items"):
        parts.setdefault(g["gift_box_id"], []).append((g["product_id"], g["quantity"]))
    sold: dict[int, object] = {}
    for r in models.once(models.table(folder, "order_requests"), "request_id"):
        for item in models._items(r["body"])[1] if r["request_id"] in accepted else []:
            quantity = models._qty(item["quantity"])
            taken = [(int(item["product_id"]), quantity)]
            if products[taken[0][0]]["is_gift_box"]:
                taken += [(part, quantity * per) for part, per in parts.get(taken[0][0], [])]
            for product, q in taken:
                if product in products:
                    sold[product] = sold.get(product, 0) + q
    got = {r["product_id"]: (r["stock_before"], r["demand"], r["stock_after"]) for r in orders.post_sales_stock(spark, folder).collect()}
    assert got == {p: (products[p]["current_stock"], q, products[p]["current_stock"] - q) for p, q in sold.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ledger_in_many_chunks_matches_sequential_replay(spark, scale):
    """Small chunks spread each material over many tasks and need several rounds."""
    from roastline.operators import inventory as ops
    from roastline.sources.tables import ShopTables
    from tests.conftest import data_root

    folder = f"{data_root()}/{scale}"
    t = ShopTables(spark, folder)
    state, receipts, batches = models.material_ledger(folder)
    events = ops.fold_ledger(ops.material_events(t.raw_materials, t.material_receipts, t.roasting_batches), chunk_events=300)
    rows = {r["event_id"] * 2 + r["kind"]: r for r in events.collect()}
    for rid, (_, stock, cost) in receipts.items():
        r = rows[rid * 2 + ops.RECEIPT]
        assert r["stock_after_milli"] == int(stock * 1000), rid
        assert math.isclose(r["cost_after"], cost, rel_tol=1e-9), rid
    for bid, (before, ok) in batches.items():
        if before is None:
            continue
        r = rows[bid * 2 + ops.BATCH]
        assert (r["stock_before_milli"], r["accepted"]) == (int(before * 1000), ok), bid


def test_order_numbers_match_brute_force(spark, sf001):
    """Per UTC arrival day, numbers continue after the day's largest stored suffix."""
    import datetime

    import pyarrow.parquet as pq

    got = {r["request_id"]: r["order_no"] for r in orders.assign_order_numbers(spark, sf001).collect()}
    largest: dict[str, int] = {}
    for o in pq.read_table(f"{sf001}/shop_orders.parquet").to_pylist():
        no = o["order_no"]
        if no.startswith("ORD") and no[3:].isdigit() and len(no) >= 12:
            largest[no[3:11]] = max(largest.get(no[3:11], 0), int(no[11:]))
    built = {r["request_id"] for r in orders.build_orders(spark, sf001).collect()}
    requests = models.once(pq.read_table(f"{sf001}/order_requests.parquet").to_pylist(), "request_id")
    arrivals = sorted(
        ((r["received_at"].astimezone(datetime.timezone.utc), r["request_id"]) for r in requests if r["request_id"] in built)
    )
    per_day: dict[str, int] = {}
    for when, rid in arrivals:
        day = when.strftime("%Y%m%d")
        per_day[day] = per_day.get(day, 0) + 1
        assert got[rid] == f"ORD{day}{per_day[day] + largest.get(day, 0):04d}"
    assert len(set(got.values())) == len(got) == len(arrivals)


def test_returns_between_chunks_reach_later_requests(spark):
    """Requests and returns made up for the test; a return late in the order lets later requests through."""
    import random

    from pyspark.sql import functions as F

    from tests.test_current_data import admission

    rng = random.Random(3)
    asked = [(k, 2 * k, rng.randrange(3), rng.choice((1, 3, 30))) for k in range(300)]
    # Read from a table, as returns are: five of product 1, of 40 each.
    returned = spark.range(5).select((F.col("id") * 100 + 99).alias("seq"), F.lit(1).cast("long").alias("product_id"), F.lit(40).cast("decimal(18,3)").alias("delta"))
    stock = {0: 100, 1: 50, 2: 60}
    found = admission(spark, list(stock.items()), asked, chunk_rows=50, run_chunks=1, movements=returned)
    back = [k * 100 + 99 for k in range(5)]
    for request, seq, product, quantity in asked:
        while back and back[0] < seq:
            stock[1] += 40
            back.pop(0)
        assert found[request] == ((True, None) if quantity <= stock[product] else (False, "short_stock"))
        stock[product] -= quantity * found[request][0]


def test_many_chunks_of_stored_requests_settle_in_few_rounds(spark, caplog):
    """Later requests for what is sold out are rejected at once, also where Arrow is not used."""
    import logging

    from roastline.operators.orders import admit_in_order
    from roastline.plans.orders import Submissions
    from roastline.sources.tables import ShopTables
    from tests.conftest import data_root

    folder = f"{data_root()}/sf0.01"
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    try:
        t = ShopTables(spark, folder)
        s = Submissions(t)
        with caplog.at_level(logging.INFO, "roastline.operators.orders"):
            got = admit_in_order(s.admissible(), s.items, t.finished_products, t.gift_box_items, chunk_rows=60).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    assert {r["request_id"]: (r["accepted"], r["reason"]) for r in got} == models.admit_orders(folder)
    assert len(caplog.records) <= 5


def test_only_busy_materials_are_cut(spark, caplog):
    """Events made up for the test: one busy material, and 60 quiet ones whose first batch is rejected."""
    import logging

    from roastline.operators.inventory import BATCH, RECEIPT, fold_ledger

    rows = [(k, RECEIPT if k % 2 else BATCH, 0, k * 10, 1000, 2.0 if k % 2 else None, 5000, 1.0) for k in range(400)]
    for m in range(1, 61):
        rows += [(m * 1000 + i, kind, m, i * 1900 + m * 10 + 1, 3000, p, 2000, 1.0) for i, (kind, p) in enumerate([(BATCH, None), (RECEIPT, 4.0), (BATCH, None)])]
    events = spark.createDataFrame(rows, "event_id long, kind long, material_id long, seq long, qty_milli long, price double, open_milli long, open_cost double")
    with caplog.at_level(logging.INFO, "roastline.operators.inventory"):
        found = {(r["material_id"], r["event_id"] % 1000): r for r in fold_ledger(events, chunk_events=100).collect()}
    assert [r.args[0] for r in caplog.records] == [0]
    for m in range(1, 61):
        assert [found[m, i]["accepted"] for i in range(3)] == [False, True, True]
        assert found[m, 2]["stock_after_milli"] == 2000 and math.isclose(found[m, 2]["cost_after"], 2.8)
    assert found[0, 399]["stock_after_milli"] == 5000
