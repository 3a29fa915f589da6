"""Audit log: the values that applied requests changed, field by field.

Every accepted request is spread into the fields that it set. The old value of a field is
what the last earlier request for it left, else the stored one; a request that set
what was there already leaves no entry. Played over the old tables in order of ``seq``,
the log gives the new ones.

Values are kept as text, as one column holds numbers, flags and names. A deleted row has
an entry of action ``delete`` for each field that had a value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.operators import alerts as al
from stocklens.operators import products as prd
from stocklens.operators import users as usr
from stocklens.operators.common import materialize

LOGGED = {
    "product": ("product_id", ["sku", "product_name", "description", "category_id", "unit_price",
                               "cost_price", "current_stock", "reorder_level", "reorder_quantity",
                               "unit_of_measure", "is_active"]),
    "user": ("user_id", ["full_name", "email", "role", "phone", "is_active"]),
    "alert": ("alert_id", ["product_id", "alert_type", "message", "severity", "is_read",
                           "is_resolved", "resolved_by"]),
}


def _fields(df: DataFrame, entity: str, action: Column | str, values: dict[str, Column],
            given: dict[str, Column] | None = None) -> DataFrame:
    """One row per field that each row of ``df`` sets; those not ``given`` are left out."""
    given = given or {}
    entries = F.array(*[F.when(given.get(name, F.lit(True)), F.struct(
        F.lit(name).alias("field"), F.struct(value.cast("string").alias("text")).alias("value")))
        for name, value in values.items()])
    who = [F.col(c) if c in df.columns else F.lit(None) for c in ("actor_id", "received_at")]
    return df.select(
        F.col("seq").cast("long").alias("seq"), F.lit(entity).alias("entity"),
        F.col(LOGGED[entity][0]).alias("entity_id"),
        (F.lit(action) if isinstance(action, str) else action).alias("action"),
        who[0].cast("long").alias("changed_by"), who[1].cast("timestamp").alias("changed_at"),
        F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_e")).select(
        "*", "_e.field", "_e.value").drop("_e")


def _all(entity: str, **other: Column) -> dict[str, Column]:
    return {c: other.get(c, F.col(c)) for c in LOGGED[entity][1]}


def product_fields(created: DataFrame, patched: DataFrame, retired: DataFrame,
                   products: DataFrame) -> DataFrame:
    """What accepted create, update and delete requests set."""
    base = products.agg(F.coalesce(F.max("product_id"), F.lit(0))).scalar()
    made = created.where("outcome = 'created'").withColumn("product_id", base + F.col("seq"))
    return (_fields(made, "product", "create", _all("product", is_active=F.lit(True)))
            .unionByName(_fields(patched.where("outcome = 'updated'"), "product", "update",
                                 {k: prd.patched_value(k) for k in prd.PATCH_FIELDS},
                                 {k: F.col(f"has_{k}") for k in prd.PATCH_FIELDS}))
            .unionByName(_fields(retired.where("outcome = 'deactivated'"), "product", "deactivate",
                                 {"is_active": F.lit(False)})))


def user_fields(decided: DataFrame) -> DataFrame:
    """What accepted user requests set; see :func:`stocklens.operators.users.apply_requests`."""
    made = F.col("outcome").isin("created", "upsert_insert")
    changes = usr.user_changes(decided).join(decided.select("seq", "actor_id"), "seq")
    action = (F.when(made, "create").when(F.col("outcome") == "deactivated", "deactivate")
              .otherwise("update"))
    return _fields(changes, "user", action,
                   _all("user", full_name=F.col("person.full_name"), phone=F.col("person.phone")),
                   {"full_name": F.col("person.full_name").isNotNull(), "email": made,
                    "role": F.col("role").isNotNull(), "phone": F.col("person").isNotNull(),
                    "is_active": F.col("is_active").isNotNull()})


def alert_fields(actions: DataFrame, created: DataFrame, alerts: DataFrame) -> DataFrame:
    """What accepted alert requests set; a deletion sets every field to null."""
    base = alerts.agg(F.coalesce(F.max("alert_id"), F.lit(0))).scalar()
    made = created.where("outcome = 'created'").withColumn("alert_id", base + F.col("seq"))
    off, none = F.lit(False), F.lit(None)
    return (_fields(made, "alert", "create", _all("alert", is_read=off, is_resolved=off, resolved_by=none))
            .unionByName(_fields(actions.where("outcome = 'read'"), "alert", "update",
                                 {"is_read": F.lit(True)}))
            .unionByName(_fields(actions.where("outcome = 'resolved'"), "alert", "update",
                                 {"is_resolved": F.lit(True), "resolved_by": F.col("resolved_by")}))
            .unionByName(_fields(actions.where("outcome = 'deleted'"), "alert", "delete",
                                 {c: none for c in LOGGED["alert"][1]})))


def audit_log(changes: list[DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """The log of ``changes``, given the tables that they were applied to by entity."""
    key = F.concat_ws(":", "entity", "entity_id", "field").alias("_key")
    new = materialize(reduce(DataFrame.unionByName, changes).withColumn("_key", key))
    before = []
    for entity, table in stored.items():
        id_column = LOGGED[entity][0]
        touched = new.where(F.col("entity") == entity).select(
            F.col("entity_id").alias(id_column)).distinct()
        before.append(_fields(table.join(touched, id_column, "left_semi").withColumn("seq", F.lit(-1)),
                              entity, "stored", _all(entity)))
    known = reduce(DataFrame.unionByName, before).withColumn("_key", key).unionByName(new)
    old = usr.last_before(new.select("_key", "seq"), known, "_key", ["value"]).withColumnRenamed(
        "value", "_old")
    return new.join(old, ["_key", "seq"]).select(
        "seq", "entity", "entity_id", "action", "field", F.col("_old.text").alias("old_value"),
        F.col("value.text").alias("new_value"), "changed_by", "changed_at").where(
        "not (old_value <=> new_value)")


def applied_changes(product_requests: DataFrame, user_requests: DataFrame, alert_requests: DataFrame,
                    products: DataFrame, users: DataFrame, alerts: DataFrame,
                    categories: DataFrame) -> DataFrame:
    """The log of all three request streams, each applied to its table."""
    created, patched, retired = prd.decide_requests(product_requests, products, categories)
    actions = materialize(al.alert_actions(alert_requests, alerts))
    new_alerts = materialize(al.create_alerts(alert_requests, products))
    return audit_log(
        [product_fields(created, patched, retired, products),
         user_fields(usr.apply_requests(user_requests, users)),
         alert_fields(actions, new_alerts, alerts)],
        {"product": products, "user": users, "alert": alerts})
