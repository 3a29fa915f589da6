"""Declared schemas of the stored tables and the request streams.

Ids are bigint, counts int, money decimal(10,2), times UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
TS, D = T.TimestampType(), T.DateType()
MONEY = T.DecimalType(10, 2)
PCT = T.DecimalType(5, 2)


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


CATEGORIES = _struct(
    ("category_id", L, False), ("category_name", S, False), ("description", S, True),
    ("created_at", TS, True))

USERS = _struct(
    ("user_id", L, False), ("full_name", S, False), ("email", S, False), ("role", S, True),
    ("phone", S, True), ("is_active", B, True), ("created_at", TS, True), ("updated_at", TS, True),
    ("last_login", TS, True))

PRODUCTS = _struct(
    ("product_id", L, False), ("sku", S, False), ("product_name", S, False),
    ("description", S, True), ("category_id", L, True), ("unit_price", MONEY, False),
    ("cost_price", MONEY, True), ("current_stock", I, True), ("reorder_level", I, True),
    ("reorder_quantity", I, True), ("unit_of_measure", S, True), ("is_active", B, True),
    ("created_by", L, True), ("created_at", TS, True), ("updated_at", TS, True))

TRANSACTIONS = _struct(
    ("transaction_id", L, False), ("product_id", L, False), ("transaction_type", S, False),
    ("quantity", I, False), ("unit_price", MONEY, True), ("total_amount", MONEY, True),
    ("reference_number", S, True), ("notes", S, True), ("transaction_date", TS, True),
    ("created_by", L, True))

STOCK_HISTORY = _struct(
    ("history_id", L, False), ("product_id", L, False), ("date", D, False),
    ("opening_stock", I, True), ("closing_stock", I, True), ("stock_in", I, True),
    ("stock_out", I, True), ("created_at", TS, True))

SALES_DATA = _struct(
    ("sales_id", L, False), ("product_id", L, False), ("sale_date", D, False),
    ("quantity_sold", I, False), ("revenue", MONEY, True), ("created_at", TS, True))

FORECASTS = _struct(
    ("forecast_id", L, False), ("product_id", L, False), ("forecast_date", D, False),
    ("predicted_demand", MONEY, True), ("confidence_lower", MONEY, True),
    ("confidence_upper", MONEY, True), ("model_accuracy", PCT, True), ("generated_at", TS, True))

ALERTS = _struct(
    ("alert_id", L, False), ("product_id", L, True), ("alert_type", S, False),
    ("message", S, False), ("severity", S, True), ("is_read", B, True), ("is_resolved", B, True),
    ("created_at", TS, True), ("resolved_at", TS, True), ("resolved_by", L, True))

MOVEMENT_REQUESTS = _struct(
    ("seq", L, False), ("received_at", TS, False), ("requested_at", TS, False),
    ("actor_id", L, False), ("transaction_type", S, False), ("body", S, False))

PRODUCT_REQUESTS = _struct(
    ("seq", L, False), ("received_at", TS, False), ("actor_id", L, False), ("action", S, False),
    ("product_id", S, True), ("body", S, True))

ALERT_REQUESTS = _struct(
    ("seq", L, False), ("received_at", TS, False), ("actor_id", L, False), ("action", S, False),
    ("alert_id", S, True), ("body", S, True))

USER_REQUESTS = _struct(
    ("seq", L, False), ("received_at", TS, False), ("actor_id", L, False), ("action", S, False),
    ("user_id", S, True), ("body", S, True))

STORED_TABLES = {
    "categories": CATEGORIES,
    "users": USERS,
    "products": PRODUCTS,
    "transactions": TRANSACTIONS,
    "sales_data": SALES_DATA,
    "stock_history": STOCK_HISTORY,
    "forecasts": FORECASTS,
    "alerts": ALERTS,
}

REQUEST_TABLES = {
    "movement_requests": MOVEMENT_REQUESTS,
    "product_requests": PRODUCT_REQUESTS,
    "alert_requests": ALERT_REQUESTS,
    "user_requests": USER_REQUESTS,
}

# Kept by the purchasing side; the jobs here only read it.
LEAD_TIMES = _struct(
    ("product_id", L, False), ("supplier_name", S, True), ("lead_time_days", I, True),
    ("updated_at", TS, True))

ALL_TABLES = {**STORED_TABLES, **REQUEST_TABLES, "lead_times": LEAD_TIMES}

# Allowed enum values of the table definitions.
ROLES = ("admin", "manager", "staff")
MOVEMENT_TYPES = ("in", "out", "adjustment")
ALERT_TYPES = ("low_stock", "predicted_stockout", "overstock", "reorder_point")
SEVERITIES = ("low", "medium", "high", "critical")
