"""Plain sequential Python versions of the ordered jobs, for checking the Spark ones.

They walk the events one at a time exactly as the rules are stated, with Decimal
stock, so they are slow but obviously right on the small test tables.
"""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pyarrow.parquet as pq


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def once(rows: list[dict], key: str) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def material_ledger(folder: str) -> tuple[dict, dict, dict]:
    """Replay receipts and batches by seq. Returns (final state, receipt rows, batch rows)."""
    mats = {m["id"]: m for m in table(folder, "raw_materials")}
    state = {k: [m["current_stock"], m["avg_cost"], 0, 0, 0] for k, m in mats.items()}
    events = []
    for r in once(table(folder, "material_receipts"), "id"):
        events.append((r["seq"], "R", r))
    for b in once(table(folder, "roasting_batches"), "id"):
        events.append((b["seq"], "B", b))
    events.sort(key=lambda e: e[0])
    receipts, batches = {}, {}
    for _, kind, e in events:
        st = state.get(e["material_id"])
        if kind == "R":
            q, p = e["quantity"], e["unit_price"]
            if st is None or q is None or q <= 0 or p is None:
                continue
            new = st[0] + q
            if new > 0:
                st[1] = (float(st[0]) * st[1] + float(q) * float(p)) / float(new)
            st[0] = new
            st[2] += 1
            receipts[e["id"]] = (e["material_id"], st[0], st[1])
        else:
            if st is None:
                batches[e["id"]] = (None, False)
                continue
            before = st[0]
            if before >= e["material_used"]:
                st[0] -= e["material_used"]
                st[3] += 1
                batches[e["id"]] = (before, True)
            else:
                st[4] += 1
                batches[e["id"]] = (before, False)
    return state, receipts, batches


def _items(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None, None
    if not isinstance(doc, dict):
        return None, None
    items = doc.get("items")
    return doc, items if isinstance(items, list) else None


def _qty(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        return Decimal(str(v))
    except ArithmeticError:
        return None


def admit_orders(folder: str) -> dict[int, tuple[bool, str | None]]:
    """Sequential all-or-nothing admission of create requests in seq order."""
    products = {p["id"]: p for p in table(folder, "finished_products")}
    stock = {k: p["current_stock"] for k, p in products.items()}
    comps: dict[int, list] = {}
    for g in table(folder, "gift_box_items"):
        comps.setdefault(g["gift_box_id"], []).append((g["product_id"], g["quantity"]))
    reqs = sorted(
        (r for r in once(table(folder, "order_requests"), "request_id") if r["kind"] == "create"),
        key=lambda r: r["seq"],
    )
    out = {}
    for r in reqs:
        doc, items = _items(r["body"])
        if items is None:
            continue
        parsed = []
        ok = True
        for it in items:
            if not isinstance(it, dict):
                ok = False
                break
            pid = it.get("product_id")
            q = _qty(it.get("quantity"))
            if pid is None or q is None or q < 0:
                ok = False
                break
            parsed.append((int(pid), q))
        if not ok:
            continue
        reason = None
        for pid, q in parsed:
            if pid not in stock:
                reason = "unknown_product"
                break
            if q > stock[pid]:
                reason = "short_stock"
                break
        out[r["request_id"]] = (reason is None, reason)
        if reason is None:
            for pid, q in parsed:
                stock[pid] -= q
                if products[pid]["is_gift_box"]:
                    for cid, cq in comps.get(pid, []):
                        if cid in stock:
                            stock[cid] -= q * cq
    return out


def _header_ok(doc: dict) -> bool:
    import datetime

    try:
        datetime.date.fromisoformat(str(doc.get("order_date")))
        int(str(doc.get("salesperson_id")))
    except (TypeError, ValueError):
        return False
    return True


def product_stock(folder: str) -> dict[int, tuple]:
    """Product stock with production, admitted sales and refunds interleaved by seq.

    Returns product id -> (current_stock, produced, sold, returned).
    """
    products = {p["id"]: p for p in table(folder, "finished_products")}
    stock = {k: p["current_stock"] for k, p in products.items()}
    produced = {k: Decimal(0) for k in products}
    sold = {k: Decimal(0) for k in products}
    returned = {k: Decimal(0) for k in products}
    comps: dict[int, list] = {}
    for g in table(folder, "gift_box_items"):
        comps.setdefault(g["gift_box_id"], []).append((g["product_id"], g["quantity"]))
    stored_orders = {o["id"] for o in table(folder, "shop_orders")}
    lines: dict[int, list] = {}
    for line in table(folder, "order_lines"):
        lines.setdefault(line["order_id"], []).append((line["product_id"], line["quantity"]))
    _, _, batch_decisions = material_ledger(folder)

    def take(pid, q, into):
        if pid in stock:
            stock[pid] -= q
            into[pid] += q
        if pid in products and products[pid]["is_gift_box"]:
            for cid, cq in comps.get(pid, []):
                if cid in stock:
                    stock[cid] -= q * cq
                    into[cid] += q * cq

    def give(pid, q):
        if pid in stock:
            stock[pid] += q
            returned[pid] += q
        if pid in products and products[pid]["is_gift_box"]:
            for cid, cq in comps.get(pid, []):
                if cid in stock:
                    stock[cid] += q * cq
                    returned[cid] += q * cq

    events = [(b["seq"], "batch", b) for b in once(table(folder, "roasting_batches"), "id")]
    events += [(r["seq"], "request", r) for r in once(table(folder, "order_requests"), "request_id")]
    refunded = set()
    for _, kind, e in sorted(events, key=lambda x: x[0]):
        if kind == "batch":
            ok = batch_decisions.get(e["id"], (None, False))[1]
            if ok and e["product_id"] in stock:
                stock[e["product_id"]] += e["product_output"]
                produced[e["product_id"]] += e["product_output"]
        elif e["kind"] == "refund":
            oid = e["order_id"]
            if oid in stored_orders and oid not in refunded:
                refunded.add(oid)
                for pid, q in lines.get(oid, []):
                    give(pid, q)
        elif e["kind"] == "create":
            doc, items = _items(e["body"])
            if items is None or not _header_ok(doc):
                continue
            parsed = []
            for it in items:
                pid = it.get("product_id") if isinstance(it, dict) else None
                q = _qty(it.get("quantity")) if isinstance(it, dict) else None
                if pid is None or q is None or q < 0:
                    parsed = None
                    break
                parsed.append((int(pid), q))
            if parsed is None:
                continue
            if all(pid in stock and q <= stock[pid] for pid, q in parsed):
                for pid, q in parsed:
                    take(pid, q, sold)
    return {k: (stock[k], produced[k], sold[k], returned[k]) for k in products}
