"""A plain-Python statement of the posting rules, applied one request at a
time in seq order; the brute-force reference for the ledger tests."""

from __future__ import annotations

import json
import re

import pandas as pd

WS = "[\\s   -     　﻿]"


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    return str(v)


def parse_int(v):
    if isinstance(v, bool):
        return None
    m = re.match(rf"^{WS}*([+-]?[0-9]+)", _text(v))
    if not m:
        return None
    n = int(m.group(1))
    return n if 0 < n <= 2**31 - 1 else None


def parse_price(v):
    if isinstance(v, bool):
        return None
    m = re.match(rf"^{WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)", _text(v))
    return m.group(1) if m else None


def post(requests: pd.DataFrame, products: pd.DataFrame, tx: pd.DataFrame) -> dict:
    """seq -> outcome, or ("posted", opening, closing)."""
    active = {int(r.product_id): (0 if pd.isna(r.current_stock) else int(r.current_stock))
              for r in products.itertuples() if r.is_active is True}
    used = set()
    for r in tx.itertuples():
        if isinstance(r.reference_number, str):
            key = re.sub(rf"^{WS}+|{WS}+$", "", r.reference_number).lower()
            if key:
                used.add((int(r.product_id), r.transaction_type, key))
    balance = dict(active)
    result = {}
    for r in requests.drop_duplicates("seq").sort_values("seq").itertuples():
        try:
            body = json.loads(r.body)
        except (TypeError, ValueError):
            body = {}
        if not isinstance(body, dict):
            body = {}
        pid, qty = body.get("product_id"), body.get("quantity")
        price = body.get("unit_price")
        pid = None if pid is None else parse_int(pid)
        qty = None if qty is None else parse_int(qty)
        if (pid is None or qty is None or (price is not None and parse_price(price) is None)
                or r.transaction_type not in ("in", "out")):
            result[r.seq] = "invalid"
            continue
        if pid not in active:
            result[r.seq] = "product_not_found"
            continue
        ref = body.get("reference_number")
        if ref in (None, "", 0, False):
            ref = None
        else:
            ref = re.sub(rf"^{WS}+|{WS}+$", "", _text(ref)).lower() or None
        if r.transaction_type == "out" and qty > balance[pid]:
            result[r.seq] = "insufficient_stock"
            continue
        if ref is not None and (pid, r.transaction_type, ref) in used:
            result[r.seq] = "duplicate_reference"
            continue
        opening = balance[pid]
        balance[pid] = opening + qty if r.transaction_type == "in" else opening - qty
        result[r.seq] = ("posted", opening, balance[pid])
        if ref is not None:
            used.add((pid, r.transaction_type, ref))
    return result
