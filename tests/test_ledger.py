"""Guarded posting, balances and daily snapshots."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from stocklens.operators import ledger as led
from tests.plain_ledger import post as plain_post

T0 = dt.datetime(2025, 3, 1, 9, 0, 0)
PRODUCT_SCHEMA = ("product_id long, sku string, product_name string, current_stock int, "
                  "reorder_level int, is_active boolean, updated_at timestamp")
TX_SCHEMA = ("transaction_id long, product_id long, transaction_type string, quantity int, "
             "unit_price decimal(10,2), total_amount decimal(10,2), reference_number string, "
             "notes string, transaction_date timestamp, created_by long")
REQ_SCHEMA = ("seq long, received_at timestamp, requested_at timestamp, actor_id long, "
              "transaction_type string, body string")


def _requests(spark, rows):
    """rows: (seq, day offset, type, body dict or raw text)."""
    data = []
    for seq, day, kind, body in rows:
        ts = T0 + dt.timedelta(days=day, minutes=seq)
        text = body if isinstance(body, str) else json.dumps(body)
        data.append((seq, ts, ts, 1, kind, text))
    return spark.createDataFrame(data, REQ_SCHEMA)


def _products(spark, stocks: dict, inactive=()):
    return spark.createDataFrame(
        [(pid, f"S{pid}", f"P{pid}", stock, 5, pid not in inactive, T0)
         for pid, stock in stocks.items()], PRODUCT_SCHEMA)


def _empty_tx(spark):
    return spark.createDataFrame([], TX_SCHEMA)


def _outcomes(df):
    return {r.seq: (r.outcome, r.opening_stock, r.closing_stock) for r in df.collect()}


def test_worked_sequence(spark):
    req = _requests(spark, [
        (1, 0, "out", {"product_id": 1, "quantity": 4, "reference_number": "A"}),
        (2, 0, "out", {"product_id": 1, "quantity": 9, "reference_number": "B"}),
        (3, 0, "in", {"product_id": 1, "quantity": 5, "reference_number": "A"}),
        (4, 1, "out", {"product_id": 1, "quantity": 9, "reference_number": "B"}),
        (5, 1, "out", {"product_id": 1, "quantity": 1, "reference_number": "a "}),
        (6, 1, "out", {"product_id": 1, "quantity": 3, "reference_number": "A"}),
        (7, 1, "out", {"product_id": 1, "quantity": 2}),
    ])
    out = led.post_movement_requests(req, _products(spark, {1: 10}), _empty_tx(spark))
    assert _outcomes(out) == {
        1: ("posted", 10, 6), 2: ("insufficient_stock", None, None), 3: ("posted", 6, 11),
        4: ("posted", 11, 2), 5: ("duplicate_reference", None, None),
        6: ("insufficient_stock", None, None), 7: ("posted", 2, 0)}
    snaps = {r.date.day: (r.opening_stock, r.stock_in, r.stock_out, r.closing_stock)
             for r in led.daily_stock_history(out).collect()}
    assert snaps == {1: (10, 5, 4, 11), 2: (11, 0, 11, 0)}


def test_simple_postings_and_refusals(spark):
    req = _requests(spark, [
        (1, 0, "in", {"product_id": 1, "quantity": 5}),
        (2, 0, "out", {"product_id": 2, "quantity": 4}),
        (3, 0, "out", {"product_id": 3, "quantity": 5}),
        (4, 0, "in", {"product_id": 1, "quantity": 0}),
        (5, 0, "in", {"product_id": 1, "quantity": -3}),
        (6, 0, "in", {"product_id": 4, "quantity": 1}),
        (7, 0, "in", {"product_id": 99, "quantity": 1}),
        (8, 0, "in", {"product_id": 1, "quantity": 2, "reference_number": "PO-1"}),
    ])
    stored = spark.createDataFrame(
        [(1, 1, "in", 3, None, None, " po-1\t", None, T0, None)], TX_SCHEMA)
    products = _products(spark, {1: 10, 2: 20, 3: 2, 4: 1}, inactive={4})
    got = _outcomes(led.post_movement_requests(req, products, stored))
    assert got[1] == ("posted", 10, 15)
    assert got[2] == ("posted", 20, 16)
    assert got[3][0] == "insufficient_stock"
    assert got[4][0] == got[5][0] == "invalid"
    assert got[6][0] == got[7][0] == "product_not_found"
    assert got[8][0] == "duplicate_reference"


def test_body_parsing_rules(spark):
    # Made-up request bodies covering the client quirks the parser accepts.
    req = _requests(spark, [
        (1, 0, "in", {"product_id": "5.9", "quantity": "12abc", "unit_price": "12,50"}),
        (2, 0, "in", {"product_id": " 7", "quantity": 2.9, "unit_price": "1e2"}),
        (3, 0, "in", {"product_id": 1, "quantity": "x"}),
        (4, 0, "in", {"product_id": True, "quantity": 1}),
        (5, 0, "in", {"quantity": 1}),
        (6, 0, "in", {"product_id": 1, "quantity": 1, "unit_price": "abc"}),
        (7, 0, "in", {"product_id": 1, "quantity": 1, "unit_price": "-2.505",
                      "reference_number": "   "}),
        (8, 0, "in", "{not json"),
        (8, 0, "in", "{not json"),
    ])
    got = {r.seq: r for r in led.validate_movements(req).collect()}
    assert len(got) == 8
    assert (got[1].product_id, got[1].quantity, float(got[1].unit_price)) == (5, 12, 12.0)
    assert (got[2].product_id, got[2].quantity, float(got[2].unit_price)) == (7, 2, 100.0)
    assert got[3].reject_reason == "invalid_quantity"
    assert got[4].reject_reason == "invalid_product_id"
    assert got[5].reject_reason == "missing_required"
    assert got[6].reject_reason == "invalid_unit_price"
    assert got[7].reject_reason is None and float(got[7].unit_price) == -2.51
    assert got[7].reference_number is None
    assert got[8].reject_reason == "missing_required"


def test_hot_product_split_into_buckets(spark):
    """One product holding most requests is spread over many buckets; the
    result must not depend on the split."""
    rows = []
    for seq in range(1, 400):
        kind = "out" if seq % 3 else "in"
        qty = (seq * 7) % 13 + 1
        ref = f"R{seq % 17}" if seq % 5 == 0 else None
        body = {"product_id": 1 if seq % 10 else 2, "quantity": qty}
        if ref:
            body["reference_number"] = ref
        rows.append((seq, seq // 50, kind, body))
    req = _requests(spark, rows)
    products = _products(spark, {1: 30, 2: 5})
    parsed = led.parse_movements(req)
    a = _outcomes(led.post_movements(parsed, products, _empty_tx(spark), bucket_target=64))
    b = _outcomes(led.post_movements(parsed, products, _empty_tx(spark), bucket_target=1))
    assert a == b
    expected = plain_post(req.toPandas(), products.toPandas(), _empty_tx(spark).toPandas())
    assert {k: (v if v[0] == "posted" else v[0]) for k, v in a.items()} == {
        k: (v if isinstance(v, tuple) else v) for k, v in expected.items()}


def test_running_balance_in_id_order(spark):
    tx = spark.createDataFrame([
        (3, 1, "out", 4, None, None, None, None, T0, None),
        (1, 1, "in", 10, None, None, None, None, T0 + dt.timedelta(days=2), None),
        (2, 1, "adjustment", 99, None, None, None, None, T0, None),
        (5, 2, "out", 1, None, None, None, None, T0, None),
    ], TX_SCHEMA)
    got = {r.transaction_id: (r.opening_stock, r.closing_stock)
           for r in led.running_balance(tx).collect()}
    assert got == {1: (0, 10), 3: (10, 6), 5: (0, -1)}


def test_merge_keeps_stored_opening(spark):
    history = spark.createDataFrame(
        [(1, 1, dt.date(2025, 3, 1), 10, 8, 1, 3, T0), (2, 2, dt.date(2025, 3, 1), None, 4, 0, 0, T0)],
        "history_id long, product_id long, date date, opening_stock int, closing_stock int, "
        "stock_in int, stock_out int, created_at timestamp")
    delta = spark.createDataFrame(
        [(1, dt.date(2025, 3, 1), 8, 5, 0, 13), (1, dt.date(2025, 3, 2), 13, 0, 2, 11)],
        "product_id long, date date, opening_stock int, stock_in long, stock_out long, "
        "closing_stock int")
    got = {(r.product_id, r.date.day): (r.opening_stock, r.stock_in, r.stock_out,
                                        r.closing_stock)
           for r in led.merge_stock_history(history, delta).collect()}
    assert got == {(1, 1): (10, 6, 3, 13), (1, 2): (13, 0, 2, 11), (2, 1): (None, 0, 0, 4)}


def test_random_sequences_equal_sequential_rules(spark):
    """Many random per-product sequences in one run: fast path and fold
    together must give what one-at-a-time posting gives, and the posted
    balances must chain and never go negative."""
    import random

    rng = random.Random(7)
    rows, stocks, seq = [], {}, 0
    for pid in range(1, 151):
        stocks[pid] = rng.choice([0, 1, 5, 20, None])
        for _ in range(rng.randint(1, 25)):
            seq += rng.randint(1, 3)
            kind = rng.choice(["in", "out", "out"])
            body = {"product_id": pid, "quantity": rng.choice([1, 2, 3, 5, 8, 13, "4", "2x", 0])}
            if rng.random() < 0.5:
                body["reference_number"] = rng.choice(["R1", "r1 ", "R2", "R3", " "])
            rows.append((seq, rng.randint(0, 3), kind, body))
    req = _requests(spark, rows)
    products = spark.createDataFrame(
        [(pid, f"S{pid}", f"P{pid}", st, 5, True, T0) for pid, st in stocks.items()],
        PRODUCT_SCHEMA)
    stored = spark.createDataFrame(
        [(1, 3, "out", 1, None, None, "R1", None, T0, None)], TX_SCHEMA)
    out = led.post_movement_requests(req, products, stored)
    got = _outcomes(out)
    expected = plain_post(req.toPandas(), products.toPandas(), stored.toPandas())
    assert {k: (v if v[0] == "posted" else v[0]) for k, v in got.items()} == expected
    posted = sorted((r.product_id, r.seq, r.opening_stock, r.closing_stock, r.transaction_type,
                     r.quantity) for r in out.collect() if r.outcome == "posted")
    last = {}
    for pid, _, opening, closing, kind, qty in posted:
        assert closing == opening + (qty if kind == "in" else -qty)
        assert closing >= 0 or kind == "in"
        if pid in last:
            assert opening == last[pid]
        last[pid] = closing


def test_receipts_only(spark):
    req = _requests(spark, [
        (1, 0, "in", {"product_id": 1, "quantity": 5, "reference_number": "P"}),
        (2, 0, "out", {"product_id": 1, "quantity": 1}),
        (3, 0, "in", {"product_id": 1, "quantity": 2, "reference_number": "p"}),
        (4, 0, "in", {"product_id": 1, "quantity": 3})])
    got = _outcomes(led.post_stock_in(req, _products(spark, {1: 1}), _empty_tx(spark)))
    assert got == {1: ("posted", 1, 6), 3: ("duplicate_reference", None, None),
                   4: ("posted", 6, 9)}


def test_falsy_reference_is_no_reference(spark):
    req = _requests(spark, [
        (1, 0, "in", {"product_id": 1, "quantity": 1, "reference_number": 0}),
        (2, 0, "in", {"product_id": 1, "quantity": 1, "reference_number": 0}),
        (3, 0, "in", {"product_id": 1, "quantity": 1, "reference_number": 7}),
        (4, 0, "in", {"product_id": 1, "quantity": 1, "reference_number": "7 "})])
    got = _outcomes(led.post_movement_requests(req, _products(spark, {1: 0}), _empty_tx(spark)))
    assert [got[s][0] for s in (1, 2, 3, 4)] == ["posted", "posted", "posted",
                                                 "duplicate_reference"]
