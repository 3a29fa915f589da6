"""Alert rules, the alert work list and the upkeep of alert requests.

Requests act on alerts in ``seq`` order. The outcome of a read, resolve or
delete depends only on earlier requests for the same alert, and on them only
through two per-alert facts: the first request that deleted it and the
first one that resolved it. Both are grouped minima (partially aggregated,
so a much-requested alert does not skew a task), joined back to the
requests; no per-alert sequential pass is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.parsing import Field, js_number, js_number_of_text, parse_body, positive_whole
from stocklens.functions.rounding import two_decimal_text
from stocklens.functions.text import js_trim
from stocklens.operators.common import distinct_requests, small, ts_lit
from stocklens.schemas import ALERT_TYPES, SEVERITIES

ALERT_COLUMNS = ["alert_id", "product_id", "alert_type", "message", "severity", "is_read",
                 "is_resolved", "created_at", "resolved_at", "resolved_by"]


# ------------------------------------------------------------------ rules

def low_stock_severity(stock: Column, level: Column) -> Column:
    """How empty a product at or below its reorder level is."""
    return (F.when(stock == 0, "critical").when(stock <= F.floor(level / F.lit(2.0)), "high")
            .otherwise("medium"))


def low_stock_alerts(products: DataFrame) -> DataFrame:
    """A low-stock alert for every product at or below its reorder level
    (active or not), graded by how empty it is."""
    stock, level = F.col("current_stock"), F.col("reorder_level")
    severity = low_stock_severity(stock, level)
    message = F.concat(F.col("product_name"), F.lit(" is low on stock ("), stock.cast("string"),
                       F.lit(" left, reorder at "), level.cast("string"), F.lit(")"))
    return products.where(stock <= level).select(
        "product_id", F.lit("low_stock").alias("alert_type"), severity.alias("severity"),
        message.alias("message"))


def predicted_stockout_alerts(summary: DataFrame, days: int = 30) -> DataFrame:
    """Alert rows for products flagged at risk, graded by days of cover."""
    est = F.col("estimated_days_to_stockout")
    severity = F.when(est <= 7, "critical").when(est <= 15, "high").otherwise("medium")
    message = F.concat(F.col("product_name"), F.lit(" may stock out in "), two_decimal_text(est),
                       F.lit(f" days (forecast window: {int(days)} days)"))
    return summary.where(F.col("at_risk")).select(
        "product_id", F.lit("predicted_stockout").alias("alert_type"),
        severity.alias("severity"), message.alias("message"))


def open_stockout_alerts(alerts: DataFrame) -> DataFrame:
    """Per product, the open predicted-stockout alert with the lowest id."""
    return (alerts.where((F.col("alert_type") == "predicted_stockout")
                         & (F.col("is_resolved") == F.lit(False))
                         & F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.min_by(F.struct("alert_id", "severity", "message"), "alert_id").alias("_o"))
            .select("product_id", F.col("_o.alert_id").alias("open_id"),
                    F.col("_o.severity").alias("open_severity"),
                    F.col("_o.message").alias("open_message")))


def reconcile_stockout_alerts(alerts: DataFrame, summary: DataFrame,
                              days: int = 30) -> DataFrame:
    """Changes that bring predicted-stockout alerts in line with the
    forecast: insert, refresh or resolve, one row per changed product.
    ``summary`` holds forecast rows of active products only, so alerts of
    inactive products are never touched."""
    wanted = predicted_stockout_alerts(summary, days).select(
        "product_id", F.col("severity").alias("new_severity"),
        F.col("message").alias("new_message"))
    flags = summary.select("product_id", "at_risk")
    j = (flags.join(wanted, "product_id", "left")
         .join(open_stockout_alerts(alerts), "product_id", "left"))
    action = (F.when(F.col("at_risk") & F.col("open_id").isNull(), "insert")
              .when(F.col("at_risk"), "refresh")
              .when(F.col("open_id").isNotNull(), "resolve"))
    out = j.select("product_id", action.alias("action"), F.col("open_id").alias("alert_id"),
                   F.when(F.col("at_risk"), F.col("new_severity"))
                   .otherwise(F.col("open_severity")).alias("severity"),
                   F.when(F.col("at_risk"), F.col("new_message"))
                   .otherwise(F.col("open_message")).alias("message"))
    return out.where(F.col("action").isNotNull())


def apply_stockout_changes(alerts: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Next alerts table after :func:`reconcile_stockout_alerts`. Inserted
    alerts get the current maximum id plus their product id."""
    now = ts_lit(as_of)
    upd = (changes.where(F.col("action").isin("refresh", "resolve"))
           .select("alert_id", F.col("action").alias("_act"),
                   F.col("severity").alias("_sev"), F.col("message").alias("_msg")))
    j = alerts.join(upd, "alert_id", "left")
    refresh, resolve = F.col("_act") == "refresh", F.col("_act") == "resolve"
    updated = j.select(
        "alert_id", "product_id", "alert_type",
        F.when(refresh, F.col("_msg")).otherwise(F.col("message")).alias("message"),
        F.when(refresh, F.col("_sev")).otherwise(F.col("severity")).alias("severity"),
        F.when(F.col("_act").isNotNull(), F.lit(False)).otherwise(F.col("is_read"))
        .alias("is_read"),
        F.when(resolve, F.lit(True)).otherwise(F.col("is_resolved")).alias("is_resolved"),
        "created_at",
        F.when(resolve, now).otherwise(F.col("resolved_at")).alias("resolved_at"),
        "resolved_by")
    base = alerts.agg(F.coalesce(F.max("alert_id"), F.lit(0))).scalar()
    ins = changes.where(F.col("action") == "insert")
    inserted = ins.select(
        (base + F.col("product_id")).alias("alert_id"), "product_id",
        F.lit("predicted_stockout").alias("alert_type"), "message", "severity",
        F.lit(False).alias("is_read"), F.lit(False).alias("is_resolved"),
        now.alias("created_at"), F.lit(None).cast("timestamp").alias("resolved_at"),
        F.lit(None).cast("bigint").alias("resolved_by"))
    return updated.select(*ALERT_COLUMNS).unionByName(inserted.select(*ALERT_COLUMNS))


# -------------------------------------------------------------- work list

def _names(products: DataFrame, users: DataFrame):
    prod = products.select("product_id", "product_name", "sku")
    usr = small(users.select(F.col("user_id").alias("resolved_by"),
                             F.col("full_name").alias("resolved_by_name")))
    return prod, usr


def alert_feed(alerts: DataFrame, products: DataFrame, users: DataFrame, alert_type=None,
               severity=None, unread: bool = False, unresolved: bool = True) -> DataFrame:
    """Alert list with product and resolver names; a filter value that is
    not exactly an allowed value is ignored, a false flag means no filter."""
    cond = F.lit(True)
    if alert_type in ALERT_TYPES:
        cond = cond & (F.col("alert_type") == alert_type)
    if severity in SEVERITIES:
        cond = cond & (F.col("severity") == severity)
    if unread:
        cond = cond & (F.col("is_read") == F.lit(False))
    if unresolved:
        cond = cond & (F.col("is_resolved") == F.lit(False))
    prod, usr = _names(products, users)
    df = alerts.where(cond).join(prod, "product_id", "left").join(usr, "resolved_by", "left")
    return df.select("alert_id", "product_id", "product_name", "sku", "alert_type", "message",
                     "severity", "is_read", "is_resolved", "created_at", "resolved_by_name")


def requested_alert_ids(alert_requests: DataFrame) -> DataFrame:
    t = js_trim(F.col("alert_id"))
    return (alert_requests.where(t.rlike(r"^[0-9]+$"))
            .select(t.try_cast("bigint").alias("alert_id"))
            .where(F.col("alert_id") > 0).distinct())


def alert_lookup(alerts: DataFrame, products: DataFrame, users: DataFrame,
                 alert_requests: DataFrame) -> DataFrame:
    """Every column of the alerts named by pending requests, plus names."""
    prod, usr = _names(products, users)
    df = (alerts.join(requested_alert_ids(alert_requests), "alert_id", "left_semi")
          .join(prod.drop("sku"), "product_id", "left").join(usr, "resolved_by", "left"))
    return df.select(*ALERT_COLUMNS, "product_name", "resolved_by_name")


# ------------------------------------------------------------ requests

def parse_alert_requests(requests: DataFrame, actions) -> DataFrame:
    """Distinct requests of the given actions with the parsed alert id."""
    req = distinct_requests(requests).where(F.col("action").isin(*actions))
    return req.withColumn("parsed_id", positive_whole(js_number_of_text(F.col("alert_id"))))


def create_alerts(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Validate alert creation requests; no de-duplication."""
    req = distinct_requests(requests).where(F.col("action") == "create")
    v = parse_body(F.col("body"))
    typ, msg, sev, pid = (Field(v, "alert_type"), Field(v, "message"), Field(v, "severity"),
                          Field(v, "product_id"))
    pid_num = js_number(pid)
    wants_product = ~pid.falsy
    active = (products.where(F.col("is_active")).select(F.col("product_id").alias("_pid"))
              .withColumn("_found", F.lit(True)))
    parsed = req.select(
        "seq", "received_at", "actor_id",
        F.when(typ.falsy | msg.falsy, "missing_required")
        .when(~(typ.is_string & typ.text.isin(*ALERT_TYPES)), "invalid_type").alias("_reason"),
        wants_product.alias("_wants"),
        F.when(wants_product, positive_whole(pid_num)).alias("_pid"),
        typ.text.alias("_type"), js_trim(msg.text).alias("_msg"),
        F.when(sev.is_string & sev.text.isin(*SEVERITIES), sev.text)
        .otherwise(F.lit("medium")).alias("_sev"))
    j = parsed.join(active, "_pid", "left")
    outcome = (F.when(F.col("_reason").isNotNull(), F.col("_reason"))
               .when(F.col("_wants") & F.col("_found").isNull(), "product_not_found")
               .otherwise("created"))
    created = outcome == "created"
    return j.select(
        "seq", "received_at", "actor_id", outcome.alias("outcome"),
        F.when(created, F.col("_pid")).alias("product_id"),
        F.when(created, F.col("_type")).alias("alert_type"),
        F.when(created, F.col("_msg")).alias("message"),
        F.when(created, F.col("_sev")).alias("severity"))


def alert_actions(requests: DataFrame, alerts: DataFrame,
                  actions=("read", "resolve", "delete")) -> DataFrame:
    """Outcomes of read, resolve and delete requests in ``seq`` order.

    A delete removes the alert for every later request; a resolve is
    refused when the alert is stored resolved or an earlier request resolved
    it (resolving does not change ``is_read``).
    """
    req = parse_alert_requests(requests, actions)
    stored = alerts.select(F.col("alert_id").alias("parsed_id"),
                           F.col("is_resolved").alias("_stored_resolved"),
                           F.lit(True).alias("_exists"))
    j = req.join(stored, "parsed_id", "left")
    valid = j.where(F.col("parsed_id").isNotNull() & F.col("_exists").isNotNull())
    firsts = (valid.groupBy("parsed_id")
              .agg(F.min(F.when(F.col("action") == "delete", F.col("seq"))).alias("_del"),
                   F.min(F.when(F.col("action") == "resolve", F.col("seq"))).alias("_res")))
    j = j.join(firsts, "parsed_id", "left")
    gone = F.col("_exists").isNull() | (F.col("_del") < F.col("seq"))
    act = F.col("action")
    outcome = (F.when(F.col("parsed_id").isNull(), "invalid_id")
               .when(gone, "not_found")
               .when(act == "delete", "deleted")
               .when(act == "read", "read")
               .when(F.col("_stored_resolved") | (F.col("_res") < F.col("seq")),
                     "already_resolved")
               .otherwise("resolved"))
    resolved = outcome == "resolved"
    return j.select(
        "seq", "received_at", "actor_id", "action", F.col("parsed_id").alias("alert_id"),
        outcome.alias("outcome"),
        F.when(resolved, F.col("actor_id")).alias("resolved_by"),
        F.when(resolved, F.col("received_at")).alias("resolved_at"))


def mark_alerts_read(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    return alert_actions(requests, alerts, ("read",)).select("seq", "alert_id", "outcome")


def resolve_alerts(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    return alert_actions(requests, alerts, ("resolve",)).select(
        "seq", "alert_id", "outcome", "resolved_by", "resolved_at")


def delete_alerts(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    return alert_actions(requests, alerts, ("delete",)).select("seq", "alert_id", "outcome")


def apply_alert_outcomes(alerts: DataFrame, actions: DataFrame, created: DataFrame) -> DataFrame:
    """Next alerts table from the outcomes of read, resolve, delete and
    create requests. New alerts get the current maximum id plus their seq,
    so a rerun over the same inputs gives the same ids."""
    done = actions.where(F.col("outcome").isin("read", "resolved", "deleted"))
    per_alert = (done.groupBy("alert_id")
                 .agg(F.max(F.col("outcome") == "deleted").alias("_deleted"),
                      F.max(F.col("outcome") == "read").alias("_read"),
                      F.max_by(F.struct("resolved_by", "resolved_at"),
                               F.when(F.col("outcome") == "resolved", F.col("seq")))
                      .alias("_res")))
    j = alerts.join(per_alert, "alert_id", "left").where(
        F.col("_deleted").isNull() | ~F.col("_deleted"))
    resolved = F.col("_res.resolved_at").isNotNull()
    kept = j.select(
        "alert_id", "product_id", "alert_type", "message", "severity",
        F.when(F.col("_read"), F.lit(True)).otherwise(F.col("is_read")).alias("is_read"),
        F.when(resolved, F.lit(True)).otherwise(F.col("is_resolved")).alias("is_resolved"),
        "created_at",
        F.when(resolved, F.col("_res.resolved_at")).otherwise(F.col("resolved_at"))
        .alias("resolved_at"),
        F.when(resolved, F.col("_res.resolved_by")).otherwise(F.col("resolved_by"))
        .alias("resolved_by"))
    base = alerts.agg(F.coalesce(F.max("alert_id"), F.lit(0))).scalar()
    new = created.where(F.col("outcome") == "created")
    inserted = new.select(
        (base + F.col("seq")).alias("alert_id"), "product_id", "alert_type",
        "message", "severity", F.lit(False).alias("is_read"), F.lit(False).alias("is_resolved"),
        F.col("received_at").alias("created_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
        F.lit(None).cast("bigint").alias("resolved_by"))
    return kept.select(*ALERT_COLUMNS).unionByName(inserted.select(*ALERT_COLUMNS))


def alert_request_outcomes(requests: DataFrame, alerts: DataFrame,
                           products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcomes of all alert requests: (all outcomes, id actions, creates)."""
    actions = alert_actions(requests, alerts)
    created = create_alerts(requests, products)
    outcomes = actions.select("seq", "action", "alert_id", "outcome").unionByName(
        created.select("seq", F.lit("create").alias("action"),
                       F.lit(None).cast("bigint").alias("alert_id"), "outcome"))
    return outcomes, actions, created
