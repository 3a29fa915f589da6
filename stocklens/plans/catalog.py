"""Catalogue and user upkeep queries and jobs, and load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators import products as prd
from stocklens.operators import quality as qa
from stocklens.operators import users as usr
from stocklens.operators.audit import applied_changes
from stocklens.operators.common import materialize
from stocklens.schemas import REQUEST_TABLES, STORED_TABLES
from stocklens.session import path_exists, run_folder
from stocklens.sources.sinks import write_stored, write_table
from stocklens.sources.tables import read_table, read_tables, table_path


def validate_products(spark: SparkSession, root: str) -> DataFrame:
    return prd.validate_products(read_table(spark, root, "product_requests"))


def insert_products(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Create requests only: writes the next products table and the refused
    requests under ``out_dir`` (a fresh folder by default)."""
    requests, products, categories = read_tables(spark, root, "product_requests", "products",
                                                 "categories")
    out_dir = out_dir or run_folder(spark, "insert_products")
    out = materialize(prd.insert_products(requests, products, categories))
    write_stored(products.unionByName(prd.new_product_rows(out, products)), out_dir, "products")
    write_table(out.where(F.col("outcome") != "created").select("seq", "outcome")
                .join(requests.dropDuplicates(["seq"]), "seq"), f"{out_dir}/product_quarantine")
    return out.select("seq", "outcome", "sku", "product_name", "category_id", "unit_price",
                      "cost_price", "current_stock", "reorder_level", "reorder_quantity",
                      "unit_of_measure")


def patch_products(spark: SparkSession, root: str) -> DataFrame:
    out = prd.patch_products(*read_tables(spark, root, "product_requests", "products",
                                          "categories"))
    return out.select("seq", "product_id", "outcome",
                      *[F.col(f"has_{k}").alias(f"sets_{k}") for k in prd.PATCH_FIELDS])


def deactivate_products(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delete requests only: writes the next products table."""
    requests, products = read_tables(spark, root, "product_requests", "products")
    out = materialize(prd.deactivate_products(requests, products))
    write_stored(prd.apply_deactivations(products, out),
                 out_dir or run_folder(spark, "deactivate_products"), "products")
    return out.select("seq", "product_id", "outcome")


def apply_product_requests(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue upkeep job; returns one outcome row per request."""
    outcomes, _ = run_apply_product_requests(spark, root, run_folder(spark, "catalogue_upkeep"))
    return outcomes


def run_apply_product_requests(spark: SparkSession, root: str,
                               out_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """Apply create, update and delete requests in arrival order; write the
    next products table and the refused requests with their outcome."""
    requests, products, categories = read_tables(spark, root, "product_requests", "products",
                                                 "categories")
    created, patched, retired = prd.decide_requests(requests, products, categories)
    nxt = prd.apply_deactivations(prd.apply_patches(products, patched), retired)
    nxt = nxt.unionByName(prd.new_product_rows(created, products).select(*prd.PRODUCT_COLUMNS))
    outcomes = (created.select("seq", F.lit("create").alias("action"),
                               F.lit(None).cast("bigint").alias("product_id"), "outcome")
                .unionByName(patched.select("seq", F.lit("update").alias("action"),
                                            "product_id", "outcome"))
                .unionByName(retired.select("seq", F.lit("delete").alias("action"),
                                            "product_id", "outcome")))
    paths = {
        "products": write_stored(nxt, out_dir, "products"),
        "quarantine": write_table(
            outcomes.where(~F.col("outcome").isin("created", "updated", "deactivated")),
            f"{out_dir}/product_quarantine"),
    }
    return outcomes, paths


def audit_trail(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the audit log of all product, user and alert requests under ``out_dir`` (a
    fresh folder by default): who changed which field of what, from which value to which."""
    log = applied_changes(*read_tables(spark, root, "product_requests", "user_requests",
                                       "alert_requests", "products", "users", "alerts", "categories"))
    return spark.read.parquet(write_table(log, f"{out_dir or run_folder(spark, 'audit')}/audit_log"))


def unique_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return prd.unique_key_conflicts(*read_tables(spark, root, "product_requests", "products",
                                                 "user_requests", "users"))


def _write_users(spark: SparkSession, out_dir: str | None, users: DataFrame) -> None:
    write_stored(users, out_dir or run_folder(spark, "users"), "users")


def insert_users(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Registrations only: writes the next users table under ``out_dir`` (a
    fresh folder by default), as do the three queries below."""
    requests, users = read_tables(spark, root, "user_requests", "users")
    out = materialize(usr.insert_users(requests, users))
    _write_users(spark, out_dir, users.unionByName(usr.new_user_rows(
        usr.registered_rows(out), users)))
    return out.select("seq", "outcome", "full_name", "email", "role")


def upsert_users(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    requests, users = read_tables(spark, root, "user_requests", "users")
    out = materialize(usr.upsert_users(requests, users))
    _write_users(spark, out_dir, usr.next_users(users, None, out))
    return out.select("email", "action", "user_id", "full_name", "role", "phone", "is_active")


def change_user_roles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    requests, users = read_tables(spark, root, "user_requests", "users")
    out = materialize(usr.user_request_outcomes(requests, users, ("set_role",)))
    _write_users(spark, out_dir, usr.next_users(users, out))
    return out.select("seq", F.col("target_id").alias("user_id"), "outcome",
                      F.when(F.col("outcome") == "changed", F.col("role")).alias("new_role"))


def deactivate_users(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    requests, users = read_tables(spark, root, "user_requests", "users")
    out = materialize(usr.user_request_outcomes(requests, users, ("deactivate",)))
    _write_users(spark, out_dir, usr.next_users(users, out))
    return out.select("seq", F.col("target_id").alias("user_id"), "outcome")


def apply_user_requests(spark: SparkSession, root: str) -> DataFrame:
    outcomes, _ = run_apply_user_requests(spark, root, run_folder(spark, "user_upkeep"))
    return outcomes


def run_apply_user_requests(spark: SparkSession, root: str,
                            out_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """Apply registrations, role changes, deactivations and upserts in arrival
    order. Writes the next users table and the refused requests."""
    requests, users = read_tables(spark, root, "user_requests", "users")
    decided = usr.apply_requests(requests, users)
    outcomes = decided.select("seq", "action", F.coalesce("changed_id", "target_id").alias("user_id"),
                              "outcome")
    paths = {
        "users": write_stored(usr.users_after(decided, users), out_dir, "users"),
        "quarantine": write_table(outcomes.where(decided["changed_id"].isNull()),
                                  f"{out_dir}/user_quarantine"),
    }
    return outcomes, paths


CLUSTER_BY = {"transactions": ("product_id", "transaction_date"),
              "sales_data": ("product_id", "sale_date"),
              "stock_history": ("product_id", "date"),
              "forecasts": ("product_id", "forecast_date")}


def _stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in STORED_TABLES}


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return qa.constraint_violations(_stored(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return qa.table_row_counts({n: read_table(spark, root, n) for n in [*STORED_TABLES, *REQUEST_TABLES]})


def load_inventory_tables(spark: SparkSession, root: str) -> DataFrame:
    report, _ = run_load_inventory_tables(spark, root, run_folder(spark, "load"))
    return report


def run_load_inventory_tables(spark: SparkSession, root: str, target: str,
                              force: bool = False) -> tuple[DataFrame, dict[str, str]]:
    """Load job: typed scans, rows breaking the definitions quarantined with
    their rules, the rest written as typed tables under ``target``, which
    every query can then read as its folder.

    The whole refused rows of each table, with the rules they break, go to
    ``quarantine/<table>.parquet``, and the list of all broken rules to
    ``quarantine/violations.parquet``. Loads only when ``target`` holds no
    products yet, unless ``force``. References are checked against the parent
    tables as read.
    """
    tables = _stored(spark, root)
    products_path = table_path(target, "products")
    if not force and path_exists(spark, products_path):
        if not spark.read.parquet(products_path).isEmpty():
            raise RuntimeError(f"{products_path} already holds products; pass force=True")
    violations = materialize(qa.constraint_violations(tables))
    quarantine = f"{target}/quarantine"
    paths = {"quarantine": write_table(violations, table_path(quarantine, "violations"))}
    reports = []
    for name, df in tables.items():
        bad = (violations.where(F.col("table_name") == name).groupBy("row_id")
               .agg(F.collect_set(F.struct("column_name", "rule")).alias("broken_rules")))
        is_bad = F.col(qa.FIRST_COLUMN[name]).eqNullSafe(F.col("row_id"))
        loaded = df.join(bad, is_bad, "left_anti")
        if name in CLUSTER_BY:
            # Files of the time series come out sorted by product and day, so
            # Parquet row-group statistics skip files for product lookups.
            loaded = loaded.sortWithinPartitions(*CLUSTER_BY[name])
        paths[name] = write_table(loaded, table_path(target, name))
        refused = write_table(df.join(bad, is_bad).drop("row_id"), table_path(quarantine, name))
        paths[f"refused_{name}"] = refused
        rejected = spark.read.parquet(refused).agg(F.count(F.lit(1))).scalar()
        reports.append(df.agg(F.count(F.lit(1)).alias("rows_read"))
                       .select(F.lit(name).alias("table_name"), "rows_read",
                               (F.col("rows_read") - rejected).alias("rows_loaded"),
                               rejected.alias("rows_rejected")))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report, paths
