"""Pages equal slices of the sorted list, wherever they lie."""

from __future__ import annotations

import datetime as dt

import pytest

from stocklens.operators import paging
from stocklens.plans import assortment
from stocklens.sources.tables import read_tables


@pytest.mark.parametrize("few", [100_000, 3])
def test_pages_are_slices_of_the_list(spark, monkeypatch, few):
    monkeypatch.setattr(paging, "SORTED_ROWS", few)
    start = dt.datetime(2025, 3, 1)
    rows = [(i, None if i % 11 == 0 else start + dt.timedelta(minutes=i * i % 97 * (900 if i % 3 else 1)))
            for i in range(90)]
    df = spark.createDataFrame(rows, "id long, at timestamp")
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or start, r[0]), reverse=True)
    for page, limit in [(1, 7), (4, 7), (13, 7), (2, 45), (14, 7)]:
        got = sorted(paging.page_of(df, "at", "id", page, limit).collect(), key=lambda r: r.row_number)
        first = (page - 1) * limit
        assert [(r.row_number, r.id) for r in got] == [
            (first + i + 1, r[0]) for i, r in enumerate(ordered[first:first + limit])]
        assert {(r.total, r.total_pages) for r in got} <= {(90, -(-90 // limit))}


def test_movement_pages_follow_the_history(spark, small_root):
    tx = read_tables(spark, small_root, "transactions")[0].where(
        "transaction_type = 'in' and year(transaction_date) = 2025").collect()
    newest = sorted(tx, key=lambda r: (r.transaction_date, r.transaction_id), reverse=True)
    got = assortment.movement_list_page(spark, small_root, movement_type=" IN", page=3, limit=9)
    got = sorted(got.collect(), key=lambda r: r.row_number)
    assert [r.transaction_id for r in got] == [r.transaction_id for r in newest[18:27]]
    assert {r.total for r in got} == {len(tx)} and got[0].row_number == 19
