"""Jobs that write: reruns, round trips and day-by-day replay."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from stocklens.operators import ledger as led
from stocklens.operators import sales as sal
from stocklens.plans import catalog, jobs
from stocklens.schemas import STORED_TABLES
from stocklens.sources.tables import read_tables, table_path


def test_posting_rerun_posts_nothing_twice(spark, small_root, scratch_dir):
    requests, tx, history = read_tables(spark, small_root, "movement_requests", "transactions",
                                        "stock_history")
    first = jobs.run_post_movement_requests(spark, small_root, f"{scratch_dir}/0")
    for run in (1, 2):
        again = jobs.run_post_movement_requests(spark, f"{scratch_dir}/{run - 1}",
                                                f"{scratch_dir}/{run}", requests=requests)
        assert spark.read.parquet(again["outcomes"]).count() == 0
    posted = spark.read.parquet(first["outcomes"]).where(F.col("outcome") == "posted").count()
    ledger = read_tables(spark, f"{scratch_dir}/2", "transactions")[0]
    assert spark.read.parquet(first["transactions"]).count() == posted  # its own rows only
    assert spark.read.parquet(again["transactions"]).count() == 0
    assert ledger.count() == tx.count() + posted
    assert ledger.select("transaction_id").distinct().count() == ledger.count()
    kept = ["history_id", "created_at"]
    assert history.select(*kept).exceptAll(
        spark.read.parquet(again["stock_history"]).select(*kept)).count() == 0


def test_replay_by_day_equals_one_run(spark, small_root, scratch_dir):
    requests, products, tx = read_tables(spark, small_root, "movement_requests", "products",
                                         "transactions")
    day = F.to_date("received_at")
    last = sorted(r[0] for r in requests.select(day).distinct().collect())[3]
    few = requests.where(day <= F.lit(last))
    summary = jobs.run_daily_ledger_replay(spark, small_root, f"{scratch_dir}/replay",
                                           requests=few).orderBy("run_date").collect()
    one = led.replay_summary(led.post_movement_requests(few, products, tx), products)
    assert [tuple(r) for r in summary] == [tuple(r) for r in one.orderBy("run_date").collect()]


def test_export_reads_back_unchanged(spark, small_root, scratch_dir):
    path = jobs.run_export_inventory_report(spark, small_root, scratch_dir)
    jobs.run_export_inventory_report(spark, small_root, scratch_dir)
    back = (spark.read.schema(jobs.EXPORT_SCHEMA)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))
    products, categories = read_tables(spark, small_root, "products", "categories")
    from stocklens.operators.catalog import inventory_report
    from stocklens.operators.common import ts_lit

    expected = inventory_report(products, categories).select(
        "product_id", "sku", "product_name", "category_name", "current_stock", "stock_status",
        "stock_value", ts_lit("2026-01-01 00:00:00").alias("generated_at"))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    with open(next(__import__("glob").iglob(f"{path}/part-*.json")), encoding="utf-8") as fh:
        json.loads(fh.readline())


def test_load_job_refuses_second_load(spark, odd_root, scratch_dir):
    catalog.run_load_inventory_tables(spark, odd_root, scratch_dir)
    import pytest

    with pytest.raises(RuntimeError):
        catalog.run_load_inventory_tables(spark, odd_root, scratch_dir)
    catalog.run_load_inventory_tables(spark, odd_root, scratch_dir, force=True)


def test_load_keeps_whole_refused_rows(spark, odd_root, scratch_dir):
    source, target = f"{scratch_dir}/source", f"{scratch_dir}/loaded"
    for name in STORED_TABLES:
        df = read_tables(spark, odd_root, name)[0]
        if name == "products":  # names removed for this test
            nameless = F.col("product_id") % 10 == 1
            broken = df.where(nameless).count()
            df = df.withColumn("product_name", F.when(~nameless, F.col("product_name")))
        df.write.parquet(table_path(source, name))
    report, paths = catalog.run_load_inventory_tables(spark, source, target)
    rows = {r.table_name: r for r in report.collect()}
    assert all(r.rows_loaded + r.rows_rejected == r.rows_read for r in rows.values())
    assert rows["products"].rows_rejected == broken > 0
    for name, counts in rows.items():
        stored, loaded = (read_tables(spark, root, name)[0] for root in (source, target))
        refused = spark.read.parquet(paths[f"refused_{name}"])
        assert loaded.count() == counts.rows_loaded
        assert refused.where(F.size("broken_rules") == 0).count() == 0
        both = loaded.unionAll(refused.drop("broken_rules"))
        assert both.exceptAll(stored).count() == stored.exceptAll(both).count() == 0, name


def test_daily_sales_is_forecast_input(spark, small_root, scratch_dir):
    path = jobs.run_daily_sales(spark, small_root, scratch_dir)
    written = spark.read.parquet(path)
    assert written.select("sales_id").distinct().count() == written.count()
    (tx,) = read_tables(spark, small_root, "transactions")
    total = sal.out_movements(tx).agg(F.sum("quantity")).first()[0]
    assert written.agg(F.sum("quantity_sold")).first()[0] == total


def test_approximate_queries_within_bounds(spark, small_root):
    tx, products, categories = read_tables(spark, small_root, "transactions", "products",
                                           "categories")
    exact = {r.category_name: r for r in sal.category_sales(tx, products, categories).collect()}
    approx = {r.category_name: r for r in
              sal.approx_category_sales(tx, products, categories).collect()}
    assert set(exact) == set(approx)
    for name, e in exact.items():
        a = approx[name]
        assert a.total_quantity_sold == e.total_quantity_sold
        assert a.transaction_count == e.transaction_count
        assert a.products_count <= a.transaction_count
        if e.products_count <= 100:
            assert a.products_count == e.products_count
        assert abs(a.products_count - e.products_count) <= 0.05 * e.products_count
    per = {r.product_id: r.quantity_sold for r in sal.product_sales(tx).collect()}
    q = sum(per.values())
    got = {r.product_id: r for r in sal.approx_top_selling_products(tx).collect()}
    assert all(pid in got for pid, v in per.items() if v >= 0.01 * q)
    for pid, r in got.items():
        assert per[pid] >= 0.005 * q
        assert abs(r.quantity_sold - per[pid]) <= 0.005 * q
        assert r.quantity_sold <= per[pid] + 0.005 * q


def test_heavy_hitters_with_tiny_summaries(spark, small_root):
    (tx,) = read_tables(spark, small_root, "transactions")
    per = {r.product_id: r.quantity_sold for r in sal.product_sales(tx).collect()}
    q = sum(per.values())
    got = {r.product_id: r.quantity_sold
           for r in sal.approx_top_selling_products(tx.repartition(16), capacity=3,
                                                    report_share=0.0).collect()}
    for pid, est in got.items():
        assert per[pid] - q / 4 <= est <= per[pid]
