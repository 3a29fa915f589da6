"""Alert rules, reconciliation and alert requests."""

from __future__ import annotations

import datetime as dt
import json

from stocklens.operators import alerts as al

T0 = dt.datetime(2025, 6, 1, 8, 0, 0)
ALERT_SCHEMA = ("alert_id long, product_id long, alert_type string, message string, "
                "severity string, is_read boolean, is_resolved boolean, created_at timestamp, "
                "resolved_at timestamp, resolved_by long")
REQ_SCHEMA = ("seq long, received_at timestamp, actor_id long, action string, alert_id string, "
              "body string")


def _alerts(spark, rows):
    return spark.createDataFrame(
        [(aid, pid, typ, f"alert {aid}", "low", False, resolved, T0, None, None)
         for aid, pid, typ, resolved in rows], ALERT_SCHEMA)


def _requests(spark, rows):
    return spark.createDataFrame(
        [(seq, T0 + dt.timedelta(minutes=seq), actor, action, aid,
          None if body is None else json.dumps(body)) for seq, actor, action, aid, body in rows],
        REQ_SCHEMA)


def test_low_stock_grades(spark):
    products = spark.createDataFrame(
        [(1, "Bolt", 0, 10), (2, "Nut", 5, 10), (3, "Gear", 6, 10), (4, "Cog", -2, 4),
         (5, "Pin", None, 4), (6, "Cam", 11, 10)],
        "product_id long, product_name string, current_stock int, reorder_level int")
    got = {r.product_id: (r.severity, r.message) for r in al.low_stock_alerts(products).collect()}
    assert got == {1: ("critical", "Bolt is low on stock (0 left, reorder at 10)"),
                   2: ("high", "Nut is low on stock (5 left, reorder at 10)"),
                   3: ("medium", "Gear is low on stock (6 left, reorder at 10)"),
                   4: ("high", "Cog is low on stock (-2 left, reorder at 4)")}


def _summary(spark, rows):
    return spark.createDataFrame(
        rows, "product_id long, product_name string, at_risk boolean, "
              "estimated_days_to_stockout double")


def test_reconcile_four_cases(spark):
    alerts = _alerts(spark, [(10, 1, "predicted_stockout", False),
                             (11, 1, "predicted_stockout", False),
                             (12, 2, "predicted_stockout", False),
                             (13, 3, "predicted_stockout", True),
                             (14, 4, "low_stock", False)])
    summary = _summary(spark, [(1, "A", True, 4.5), (2, "B", False, 40.0), (3, "C", True, 12.0),
                               (4, "D", False, None), (5, "E", True, 20.0)])
    got = {r.product_id: (r.action, r.alert_id, r.severity, r.message)
           for r in al.reconcile_stockout_alerts(alerts, summary, 30).collect()}
    assert got == {
        1: ("refresh", 10, "critical", "A may stock out in 4.5 days (forecast window: 30 days)"),
        2: ("resolve", 12, "low", "alert 12"),
        3: ("insert", None, "high", "C may stock out in 12 days (forecast window: 30 days)"),
        5: ("insert", None, "medium", "E may stock out in 20 days (forecast window: 30 days)")}
    nxt = al.apply_stockout_changes(alerts, al.reconcile_stockout_alerts(alerts, summary, 30),
                                    "2026-01-01 00:00:00")
    again = al.reconcile_stockout_alerts(nxt, summary, 30).collect()
    assert {r.action for r in again} == {"refresh"}
    ids = [r.alert_id for r in nxt.collect()]
    assert len(ids) == len(set(ids)) == 7


def test_request_sequences(spark):
    alerts = _alerts(spark, [(1, 5, "low_stock", False), (2, 5, "low_stock", True),
                             (3, None, "overstock", False)])
    req = _requests(spark, [
        (1, 9, "read", " 1 ", None), (2, 9, "read", "1", None), (3, 9, "resolve", "1", None),
        (4, 9, "resolve", "1", None), (5, 9, "delete", "1", None), (6, 9, "read", "1", None),
        (7, 9, "resolve", "2", None), (8, 9, "delete", "abc", None), (9, 9, "delete", "7", None),
        (10, 9, "resolve", "3", None), (11, 9, "delete", "3", None),
        (11, 9, "delete", "3", None), (12, 9, "delete", "3", None)])
    got = {r.seq: r.outcome for r in al.alert_actions(req, alerts).collect()}
    assert got == {1: "read", 2: "read", 3: "resolved", 4: "already_resolved", 5: "deleted",
                   6: "not_found", 7: "already_resolved", 8: "invalid_id", 9: "not_found",
                   10: "resolved", 11: "deleted", 12: "not_found"}


def test_create_rules(spark):
    products = spark.createDataFrame([(5, True), (6, False)], "product_id long, is_active boolean")
    req = _requests(spark, [
        (1, 9, "create", None, {"alert_type": "low_stock", "message": "  check bin \n"}),
        (2, 9, "create", None, {"alert_type": "bogus", "message": "x"}),
        (3, 9, "create", None, {"alert_type": "overstock", "message": ""}),
        (4, 9, "create", None, {"alert_type": "overstock", "message": "m", "product_id": 6}),
        (5, 9, "create", None, {"alert_type": "overstock", "message": "m", "product_id": "5",
                                "severity": "CRITICAL"}),
        (6, 9, "create", None, {"alert_type": "overstock", "message": "m", "product_id": 0,
                                "severity": "high"}),
    ])
    got = {r.seq: (r.outcome, r.product_id, r.message, r.severity)
           for r in al.create_alerts(req, products).collect()}
    assert got == {1: ("created", None, "check bin", "medium"),
                   2: ("invalid_type", None, None, None),
                   3: ("missing_required", None, None, None),
                   4: ("product_not_found", None, None, None),
                   5: ("created", 5, "m", "medium"),
                   6: ("created", None, "m", "high")}
