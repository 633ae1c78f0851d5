"""Jobs over several nights or months: nothing is posted twice, and locked pay stays as it was."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roastline.operators import inventory, payroll
from roastline.plans import months
from roastline.plans import payroll as payroll_jobs
from roastline.sources.tables import ShopTables


def test_refunds_leave_locked_settlements_alone(spark, sf001):
    t = ShopTables(spark, sf001)
    keys = ["settlement_month", "employee_id"]
    named = t.order_requests.where("kind = 'refund'").select(F.col("order_id").alias("id"))
    remaining = t.replacing(shop_orders=t.shop_orders.join(named, "id", "left_anti"))
    fresh = {(r[0], r[1]): r[2] for r in payroll_jobs.settlements_of(remaining).select(*keys, "gross_salary").collect()}
    old = {(r[0], r[1]): r[2] for r in payroll_jobs.settlements_of(t).select(*keys, "gross_salary").collect()}
    rows = months.resettle_after_refunds(spark, sf001).collect()
    assert {(r[0], r[1]) for r in rows} == set(fresh) and len(rows) == len(fresh)
    locked = [r for r in rows if r["status"] == "locked"]
    assert locked and len(locked) < len(rows)
    for r in rows:
        key = (r["settlement_month"], r["employee_id"])
        assert r["recomputed_gross"] == fresh[key]
        assert r["gross_salary"] == (old if r["status"] == "locked" else fresh)[key]


def test_adjustments_after_a_lock_do_not_count_when_protected(spark):
    """The change log is made up for the test: one adjustment before the lock, one after it."""
    stored = spark.sql("SELECT '2025-01' AS settlement_month, 7L AS employee_id, CAST(100 AS DECIMAL(24,6)) AS gross_salary")
    log = spark.createDataFrame(
        [
            (1, "settlement", "adjust", 7, '{"month": "2025-01", "manual_adjustment": 5}'),
            (2, "settlement", "lock", 7, '{"month": "2025-01"}'),
            (3, "settlement", "adjust", 7, '{"month": "2025-01", "manual_adjustment": 9}'),
        ],
        "seq long, entity string, action string, target_id long, payload string",
    )
    drafts = payroll.as_drafts(stored)
    for protect, final in ((True, 105), (False, 109)):
        row = payroll.apply_settlement_changes(drafts, log, protect).first()
        assert (row["final_salary"], row["status"]) == (final, "locked")


def test_month_ends_follow_the_replayed_events_alone(spark, sf0001):
    read = months.material_cost_history(spark, sf0001).inputFiles()
    assert not [f for f in read if "material_receipts" in f or "roasting_batches" in f]


@pytest.mark.parametrize("chunk_events", [inventory.CHUNK_EVENTS, 2])
def test_month_ends_of_events_without_a_date_or_id(spark, monkeypatch, chunk_events):
    """Receipts and a batch made up for the test; one receipt has no arrival time and one no id."""
    fold = inventory.fold_ledger
    monkeypatch.setattr(inventory, "fold_ledger", lambda events: fold(events, chunk_events))
    materials = spark.sql("SELECT id, CAST(10 AS DECIMAL(18,3)) AS current_stock, 1D AS avg_cost, CAST(5 AS DECIMAL(18,3)) AS safety_stock FROM VALUES (1L), (2L) AS m(id)")
    rows = [(1, 1, 5, None), (2, 2, 7, "2025-02-28 23:59:59"), (None, 4, 1, "2025-03-01 00:00:00"), (3, 3, 2, "2025-03-01 00:00:00")]
    receipts = spark.createDataFrame(rows, "id long, seq long, n int, at string").selectExpr(
        "id", "seq", "1L AS material_id", "CAST(n AS DECIMAL(18,3)) AS quantity", "CAST(1 AS DECIMAL(18,2)) AS unit_price", "CAST(at AS TIMESTAMP) AS created_at"
    )
    batches = spark.sql("SELECT 9L AS id, 5L AS seq, 1L AS material_id, CAST(4 AS DECIMAL(18,3)) AS material_used, TIMESTAMP '2025-04-02 00:00:00' AS created_at")
    events = inventory.ledger(materials, receipts, batches, dated=True)
    ends = inventory.month_end_balances(materials, events, ["2025-01", "2025-02", "2025-03", "2025-04"])
    found = {(r["material_id"], r["month"]): int(r["current_stock"]) for r in ends.collect()}
    assert [found[1, f"2025-0{m}"] for m in range(1, 5)] == [15, 22, 24, 21]
    assert {found[2, f"2025-0{m}"] for m in range(1, 5)} == {10}
