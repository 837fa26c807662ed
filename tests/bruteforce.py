"""Plain-Python versions of the ordered jobs, written the naive way for checking.

Each change is applied one by one to Python copies of the tables, and every
average is recomputed from scratch over the current lines.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def distinct_by_id(changes: list[dict]) -> list[dict]:
    seen, out = set(), []
    for change in changes:
        if change["change_id"] not in seen:
            seen.add(change["change_id"])
            out.append(change)
    return out


def guard(products: list[dict], changes: list[dict], arrival: bool = False) -> list[dict]:
    """Label distinct changes in order, keeping an explicit set of existing products."""
    key = (lambda c: c["change_id"]) if arrival else (lambda c: (c["changed_at"], c["change_id"]))
    existing = {p["product_id"] for p in products}
    out = []
    for change in sorted(distinct_by_id(changes), key=key):
        pid, op = change["product_id"], change["op"]
        weekday = change["changed_at"].weekday() < 5
        exists = pid in existing
        outcome, code = "noop", None
        if op == "INSERT":
            if weekday:
                outcome, code = "rejected", -20501
            elif exists:
                outcome, code = "rejected", -1
            else:
                outcome = "applied"
                existing.add(pid)
        elif op == "DELETE":
            if not exists:
                outcome = "noop"
            elif weekday:
                outcome, code = "rejected", -20500
            else:
                outcome = "applied"
                existing.discard(pid)
        elif op == "UPDATE":
            outcome = "applied" if exists else "noop"
        out.append({**change, "outcome": outcome, "error_code": code})
    return out


def average(receipts_by_year: dict, lines: list[dict], year: int):
    """round(sum of priced line totals / receipts) of ``year``, from scratch."""
    receipt_ids = receipts_by_year.get(year, set())
    if not receipt_ids:
        return Decimal(0)
    priced = [l["line_total"] for l in lines if l["receipt_id"] in receipt_ids and l["line_total"] is not None]
    if not priced:
        return None
    return (sum(priced) / Decimal(len(receipt_ids))).quantize(Decimal(1), rounding=ROUND_HALF_UP)


def replay(guarded: list[dict], receipts: list[dict], lines: list[dict], factor=Decimal("1.1")):
    """Walk the applied updates in the given order, rewriting lines on a breach."""
    receipts_by_year: dict[int, set] = {}
    for r in receipts:
        if r["receipt_ts"] is not None:
            receipts_by_year.setdefault(r["receipt_ts"].year, set()).add(r["receipt_id"])
    current = [dict(l) for l in lines]
    by_product: dict[int, list[dict]] = {}
    for line in current:
        by_product.setdefault(line["product_id"], []).append(line)
    cache: dict[int, object] = {}
    rows = []
    for change in guarded:
        if change["op"] != "UPDATE" or change["outcome"] != "applied":
            continue
        year = change["changed_at"].year - 1
        if year not in cache:
            cache[year] = average(receipts_by_year, current, year)
        avg = cache[year]
        price = change["unit_price"]
        breach = price is not None and avg is not None and price > avg * factor
        if breach:
            for line in by_product.get(change["product_id"], []):
                line["line_total"] = Decimal(line["quantity"]) * price
            cache.clear()
        rows.append({
            "change_id": change["change_id"],
            "product_id": change["product_id"],
            "changed_at": change["changed_at"],
            "unit_price": price,
            "average": avg,
            "breach": breach,
        })
    return rows, current


def line_counts(lines: list[dict]) -> dict[int, int]:
    counts: dict[int, int] = {}
    for line in lines:
        counts[line["product_id"]] = counts.get(line["product_id"], 0) + 1
    return counts


def cutoff(changes: list[dict], before: dt.datetime) -> list[dict]:
    return [c for c in changes if c["changed_at"] < before]
