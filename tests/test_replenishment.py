"""Reorder settings, costing and rebuilt snapshots against plain day-by-day and
unit-by-unit versions."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from stocklens.operators import costing, planning
from stocklens.operators import forecast as fc
from stocklens.sources.tables import read_tables

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2025, 12, 31)


@pytest.fixture(params=["small_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def by_id(df, key="product_id"):
    return {r[key]: r for r in df.collect()}


def plain_replay(demand, level, lot, lead):
    stock, coming, lost, empty, orders, ordered = level + lot, {}, 0, 0, 0, 0
    for day in range((LAST - FIRST).days + 1):
        stock += coming.pop(day, 0)
        wanted = max(0, demand.get(FIRST + dt.timedelta(days=day), 0))
        missed = max(0, wanted - stock)
        stock -= wanted - missed
        lost += missed
        empty += missed > 0
        size = 0
        while stock + sum(coming.values()) + size <= level:
            size += lot
        if size:
            at = day + max(1, lead)
            coming[at] = coming.get(at, 0) + size
            orders, ordered = orders + 1, ordered + size
    return lost, empty, orders, ordered, stock, sum(coming.values())


def settings(spark, root):
    products, tx, lead_times = read_tables(spark, root, "products", "transactions", "lead_times")
    demand = defaultdict(lambda: defaultdict(int))
    for t in tx.where("transaction_type = 'out' and transaction_date is not null").collect():
        demand[t.product_id][t.transaction_date.date()] += t.quantity
    lead = {r.product_id: r.lead_time_days for r in lead_times.collect()}
    known = lambda x, least, other: x if x is not None and x >= least else other
    return demand, {p.product_id: (known(p.reorder_level, 0, 10), known(p.reorder_quantity, 1, 50),
                                   known(lead.get(p.product_id), 0, 30))
                    for p in products.where("is_active").collect()}


def plain_profit(tx, products):
    own = {p.product_id: p.unit_price if p.cost_price is None else p.cost_price for p in products}
    units, found = defaultdict(deque), defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    tx = sorted((t for t in tx if t.quantity > 0 and t.product_id in own), key=lambda t: t.transaction_id)
    for t in tx:
        if t.transaction_type == "in":
            units[t.product_id].extend([own[t.product_id] if t.unit_price is None else t.unit_price]
                                       * t.quantity)
    for t in tx:
        if t.transaction_type == "out":
            line = units[t.product_id]
            cost = sum((line.popleft() if line else own[t.product_id] for _ in range(t.quantity)), Decimal(0))
            if t.transaction_date is not None and t.total_amount is not None:
                row = found[t.product_id, t.transaction_date.strftime("%Y-%m")]
                row[0], row[1], row[2] = row[0] + t.quantity, row[1] + t.total_amount, row[2] + cost
    return {k: (n, r, c, r - c) for k, (n, r, c) in found.items()}


@pytest.mark.parametrize("stretch", [1_000_000, 37])
def test_profit_equals_costing_unit_by_unit(spark, root, monkeypatch, stretch):
    monkeypatch.setattr(costing, "STRETCH", stretch)
    tx, products = read_tables(spark, root, "transactions", "products")
    got = {(r.product_id, r.month): tuple(r)[2:] for r in costing.fifo_profit(tx, products).collect()}
    assert got == plain_profit(tx.collect(), products.collect())


def test_orders_cover_each_products_lead_time(spark, root):
    products, sales, lead_times = read_tables(spark, root, "products", "sales_data", "lead_times")
    got = by_id(planning.reorder_plan_lead_time(products, sales, lead_times))
    stats = by_id(fc.demand_stats(products, sales))
    month = defaultdict(list)
    for r in fc.demand_forecast(fc.demand_stats(products, sales), 30).orderBy("forecast_date").collect():
        month[r.product_id].append(r.predicted_demand)
    lead = {r.product_id: r.lead_time_days for r in lead_times.collect()}
    for p in products.where("is_active").collect():
        days = lead.get(p.product_id)
        days = days if days is not None and days >= 0 else 30
        s = stats[p.product_id]
        total = round(sum(month[p.product_id][:days]) if days <= 30 else sum(
            max(0, s.recent_average + s.trend * (d / 7)) for d in range(1, days + 1)), 2)
        need = total + (10 if p.reorder_level is None else p.reorder_level) - (p.current_stock or 0)
        if p.product_id not in got:
            assert need <= 0.5
            continue
        r = got[p.product_id]
        lot = p.reorder_quantity if (p.reorder_quantity or 0) >= 1 else 50
        assert r.lead_time_days == days and r.expected_demand == pytest.approx(total, abs=0.5)
        assert r.units_short >= need - 0.5 and r.order_quantity % lot == 0
        assert 0 < r.units_short <= r.order_quantity < r.units_short + lot
        assert r.order_cost == r.order_quantity * (p.unit_price if p.cost_price is None else p.cost_price)


def test_profit_sorts_many_movements_in_more_tasks(spark, small_root, monkeypatch):
    tx, products = read_tables(spark, small_root, "transactions", "products")
    rows = tx.count()
    monkeypatch.setattr(costing, "SORTED", rows // 300)
    tasks = rows // (rows // 300) + 1
    plan = costing.fifo_profit(tx, products)._jdf.queryExecution().toString()
    for keys in ("transaction_type", "stretch"):
        assert re.search(rf"hashpartitioning\([^()]*{keys}[^()]*, {tasks}\), REPARTITION_BY_NUM", plan)
