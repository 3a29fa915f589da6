"""The stock ledger: request validation, guarded posting, balances and
daily snapshots.

Posting is sequential per product: requests apply in ``seq`` order starting
from ``current_stock``, an ``out`` larger than the balance is refused, and a
reference already posted for the product and type is refused. A refused
request moves nothing and does not use up its reference, so neither a plain
cumulative sum nor de-duplicating first gives the right answer.

The plan keeps almost all of this in Spark:

1. Per-row rules (malformed body, unknown or inactive product, reference
   already in the stored ledger) are column expressions and joins.
2. Assuming every first use of a reference posts, the running balance is a
   two-level prefix sum: per-(product, seq bucket) totals, a prefix over the
   buckets, then a running sum inside each bucket. A hot product is split
   across buckets, so no task holds a whole product.
3. A product whose balance under that assumption never goes below zero is
   exact as computed. For the others, everything before the first overdraw
   is exact too; only the requests from that point on go through a
   sequential fold, streamed over Arrow batches of a product-sorted
   partition with the balance and used references carried across batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.parsing import (Field, cents, leading_decimal_text, parse_body,
                                         positive_int, stage_fields)
from stocklens.functions.text import blank_to_null, js_trim
from stocklens.operators.common import distinct_requests, materialize, ship_by_value

OUTCOMES = ("invalid", "product_not_found", "insufficient_stock", "duplicate_reference",
            "posted")
TARGET_BUCKETS = 1024


# ---------------------------------------------------------------- validation

def parse_movements(requests: DataFrame) -> DataFrame:
    """One row per distinct request with its parsed values and the first
    failing rule (``reject_reason``), NULL when the body is well formed."""
    return parse_movements_rows(distinct_requests(requests))


def parse_movements_rows(requests: DataFrame) -> DataFrame:
    """Parsed values and first failing rule of every request row, copies
    included (for streams, where copies are dropped by state)."""
    req, f = stage_fields(requests,
                          ("product_id", "quantity", "unit_price", "reference_number", "notes"))
    pid, qty, price = f["product_id"], f["quantity"], f["unit_price"]
    ref, notes = f["reference_number"], f["notes"]
    parsed_pid = positive_int(pid.text)
    parsed_qty = positive_int(qty.text).try_cast("int")
    price_text = leading_decimal_text(price.text)
    parsed_price = cents(price_text)
    reason = (F.when(pid.missing | qty.missing, "missing_required")
              .when(parsed_pid.isNull(), "invalid_product_id")
              .when(parsed_qty.isNull(), "invalid_quantity")
              .when(~price.missing & parsed_price.isNull(), "invalid_unit_price"))
    return req.select(
        "seq", "received_at", "requested_at", "actor_id", "transaction_type",
        F.when(parsed_pid.isNotNull(), parsed_pid).alias("product_id"),
        parsed_qty.alias("quantity"),
        F.when(~price.missing, parsed_price).alias("unit_price"),
        F.when(~ref.falsy, blank_to_null(ref.text)).alias("reference_number"),
        notes.present_text.alias("notes"),
        reason.alias("reject_reason"))


def validate_movements(requests: DataFrame) -> DataFrame:
    return parse_movements(requests).select("seq", "transaction_type", "product_id", "quantity",
                                            "unit_price", "reference_number", "reject_reason")


def with_active_product(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Requests with a well-formed product id, split into those naming an
    existing active product (admitted) and the rest."""
    req = distinct_requests(requests)
    pid = positive_int(Field(parse_body(F.col("body")), "product_id").text)
    named = req.select("seq", pid.alias("product_id")).where(F.col("product_id").isNotNull())
    active = (products.where(F.col("is_active")).select("product_id")
              .withColumn("admitted", F.lit(True)))
    return (named.join(active, "product_id", "left")
            .select("seq", "product_id", F.coalesce("admitted", F.lit(False)).alias("admitted")))


def reference_key(ref: Column) -> Column:
    """References compare ignoring case and edge blanks."""
    return F.lower(js_trim(ref))


def posted_references(tx: DataFrame) -> DataFrame:
    """Distinct (product, type, reference) already used in the ledger;
    repeats are combined map-side before the exchange."""
    return (tx.where(F.col("reference_number").isNotNull())
            .select("product_id", "transaction_type",
                    reference_key(F.col("reference_number")).alias("ref_key"))
            .where(F.col("ref_key") != "").distinct())


def duplicate_references(requests: DataFrame, tx: DataFrame) -> DataFrame:
    """Requests whose reference is already posted for the same product and
    type. Requests are not compared with each other."""
    parsed = parse_movements(requests).where(
        F.col("product_id").isNotNull() & F.col("reference_number").isNotNull())
    keyed = parsed.withColumn("ref_key", F.lower("reference_number"))
    hits = keyed.join(posted_references(tx), ["product_id", "transaction_type", "ref_key"],
                      "left_semi")
    return hits.select("seq", "product_id", "transaction_type", "reference_number")


# ------------------------------------------------------------ running sums

def seq_buckets(df: DataFrame, order_col: str, target: int = TARGET_BUCKETS,
                rows_per_bucket: int = 1_000_000) -> Column:
    """Bucket number of ``order_col`` such that buckets follow its order.

    The width comes from the column's range and the row count: at least
    ``target`` buckets, and more as the table grows, so that a bucket holds
    about ``rows_per_bucket`` rows of the whole table. A key spread over
    the range (a hot product) is cut into that many pieces.
    """
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                    F.count(F.lit(1)).alias("n")).first()
    lo = int(bounds["lo"] or 0)
    hi = int(bounds["hi"] or 0)
    buckets = max(int(target), int(bounds["n"] or 0) // max(1, int(rows_per_bucket)) + 1)
    width = max(1, (hi - lo) // buckets + 1)
    return F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("long")


def running_sums(df: DataFrame, keys: list[str], order_col: str, sums: dict[str, str],
                 bucket: Column, tasks: int | None = None) -> DataFrame:
    """Add inclusive running sums (new column: summed column) per ``keys`` in ``order_col``
    order, computed in two levels so that one key never lands whole in a task: bucket
    totals, a prefix over buckets, then sums within buckets. These are dealt to ``tasks``
    tasks, if given."""
    b = df.withColumn("_b", bucket)
    totals = b.groupBy(*keys, "_b").agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_b", *[
        F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in sums])
    within = (Window.partitionBy(*keys, "_b").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if tasks:
        b = b.repartition(tasks, *keys, "_b")
    return b.join(offsets, [*keys, "_b"]).select(*df.columns, *[
        (F.col(f"_{name}") + F.sum(c).over(within)).cast("long").alias(name)
        for name, c in sums.items()])


def running_sum(df: DataFrame, key: str, order_col: str, value_col: str, out_col: str,
                bucket: Column) -> DataFrame:
    """Inclusive running sum of one column per ``key``, as in :func:`running_sums`."""
    return running_sums(df, [key], order_col, {out_col: value_col}, bucket)


def running_balance(tx: DataFrame) -> DataFrame:
    """Ledger-implied stock per product in posting (id) order from 0;
    adjustments are left out as their effect on stock is undefined."""
    moves = tx.where(F.col("transaction_type").isin("in", "out")).select(
        "transaction_id", "product_id", "transaction_type", "quantity",
        F.when(F.col("transaction_type") == "in", F.col("quantity"))
        .otherwise(-F.col("quantity")).cast("long").alias("_signed"))
    bal = running_sum(moves, "product_id", "transaction_id", "_signed", "closing_stock",
                      seq_buckets(moves, "transaction_id"))
    return bal.select("transaction_id", "product_id", "transaction_type", "quantity",
                      (F.col("closing_stock") - F.col("_signed")).alias("opening_stock"),
                      "closing_stock")


# ---------------------------------------------------------------- posting

def total_amount() -> Column:
    """Price times quantity; NULL without a price or when it does not fit."""
    return (F.col("unit_price") * F.col("quantity")).try_cast("decimal(10,2)")


def malformed() -> Column:
    """Parsed requests that cannot be posted: a failed rule, an unknown
    movement type, or an amount that the ledger's column cannot hold."""
    return (F.col("reject_reason").isNotNull()
            | ~F.coalesce(F.col("transaction_type"), F.lit("")).isin("in", "out")
            | (F.col("unit_price").isNotNull() & total_amount().isNull()))


def _fold_tail(batches):
    """Sequential rules for the requests of one product from its first
    overdraw on. Rows arrive sorted by (product_id, seq); state carries over
    batch boundaries, and only the current product's state is held."""
    import numpy as np
    import pandas as pd

    current = None
    balance = 0
    used: set = set()
    for pdf in batches:
        n = len(pdf)
        outcome = np.empty(n, dtype=object)
        opening = np.full(n, np.nan)
        closing = np.full(n, np.nan)
        pids = pdf["product_id"].to_numpy()
        types = pdf["transaction_type"].to_numpy()
        qtys = pdf["quantity"].to_numpy()
        refs = pdf["ref_key"].to_numpy()
        known = pdf["known_used"].to_numpy()
        starts = pdf["start_balance"].to_numpy()
        for i in range(n):
            if pids[i] != current:
                current, balance, used = pids[i], int(starts[i]), set()
            q = int(qtys[i])
            ref = refs[i]
            if types[i] == "out" and q > balance:
                outcome[i] = "insufficient_stock"
            elif ref is not None and (known[i] or (types[i], ref) in used):
                outcome[i] = "duplicate_reference"
            else:
                outcome[i] = "posted"
                opening[i] = balance
                balance = balance + q if types[i] == "in" else balance - q
                closing[i] = balance
                if ref is not None:
                    used.add((types[i], ref))
        yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "outcome": outcome,
                            "opening_stock": pd.array(opening, dtype="Int64"),
                            "closing_stock": pd.array(closing, dtype="Int64")})


_FOLD_SCHEMA = "seq long, outcome string, opening_stock long, closing_stock long"


def post_movements(parsed: DataFrame, products: DataFrame, tx: DataFrame,
                   bucket_target: int = TARGET_BUCKETS) -> DataFrame:
    """Outcome of every parsed request, in the rules' order: invalid,
    product_not_found, insufficient_stock, duplicate_reference, posted.

    ``parsed`` is the output of :func:`parse_movements`. Posted rows carry
    opening and closing stock, ``total_amount`` and a new ``transaction_id``
    (the ledger's current maximum plus ``seq``, so ids are unique without a
    global numbering).
    """
    parsed = materialize(parsed)
    base = parsed.withColumn("_bad", malformed())
    stock = (products.where(F.col("is_active"))
             .select("product_id", F.coalesce("current_stock", F.lit(0)).cast("long")
                     .alias("_start"), F.lit(True).alias("_active")))
    base = base.join(stock, "product_id", "left")
    decided = base.where(F.col("_bad") | F.col("_active").isNull()).select(
        "seq", F.when(F.col("_bad"), "invalid").otherwise("product_not_found").alias("outcome"),
        F.lit(None).cast("long").alias("opening_stock"),
        F.lit(None).cast("long").alias("closing_stock"))

    cand = (base.where(~F.col("_bad") & F.col("_active").isNotNull())
            .select("seq", "product_id", "transaction_type", "quantity", "_start",
                    F.lower("reference_number").alias("ref_key")))
    # Only requests with a reference join on it: the others would all share
    # one key per product and type.
    by_ref = ["product_id", "transaction_type", "ref_key"]
    referring = cand.where(F.col("ref_key").isNotNull())
    stored = posted_references(tx).withColumn("_stored", F.lit(True))
    firsts = referring.groupBy(*by_ref).agg(F.min("seq").alias("_first_seq"))
    referring = (referring.join(stored, by_ref, "left").join(firsts, by_ref)
                 .withColumn("_stored", F.coalesce("_stored", F.lit(False))))
    cand = referring.unionByName(cand.where(F.col("ref_key").isNull())
                                 .withColumn("_stored", F.lit(False))
                                 .withColumn("_first_seq", F.lit(None).cast("long")))
    # A request is a "primary" when it is the first use of its reference
    # (or has none); only primaries may post under the fast-path assumption.
    primary = F.col("ref_key").isNull() | (~F.col("_stored") & (F.col("seq") == F.col("_first_seq")))
    signed = (F.when(F.col("transaction_type") == "in", F.col("quantity"))
              .otherwise(-F.col("quantity")).cast("long"))
    cand = cand.withColumn("_primary", primary).withColumn(
        "_signed", F.when(F.col("_primary"), signed).otherwise(F.lit(0).cast("long")))
    cand = running_sum(cand, "product_id", "seq", "_signed", "_cum",
                       seq_buckets(parsed.select("seq"), "seq", bucket_target))
    cand = materialize(cand.withColumn("_after", F.col("_start") + F.col("_cum"))
                       .withColumn("_before", F.col("_after") - F.col("_signed")))
    overdraw = F.col("_primary") & (F.col("_after") < 0)
    breaks = (cand.where(overdraw).groupBy("product_id")
              .agg(F.min("seq").alias("_break")))
    cand = cand.join(breaks, "product_id", "left")

    exact = cand.where(F.col("_break").isNull() | (F.col("seq") < F.col("_break")))
    out_too_big = (F.col("transaction_type") == "out") & (F.col("quantity") > F.col("_before"))
    fast = exact.select(
        "seq",
        F.when(F.col("_primary"), "posted").when(out_too_big, "insufficient_stock")
        .otherwise("duplicate_reference").alias("outcome"),
        F.when(F.col("_primary"), F.col("_before")).alias("opening_stock"),
        F.when(F.col("_primary"), F.col("_after")).alias("closing_stock"))

    tail = cand.where(F.col("seq") >= F.col("_break")).select(
        "product_id", "seq", "transaction_type", "quantity", "ref_key",
        (F.col("_stored") | (F.col("ref_key").isNotNull()
                             & (F.col("_first_seq") < F.col("_break")))).alias("known_used"),
        F.col("_before").alias("_row_before"))
    start = (tail.groupBy("product_id")
             .agg(F.min_by("_row_before", "seq").alias("start_balance")))
    tail = tail.join(start, "product_id").drop("_row_before")
    folded = (tail.repartition("product_id").sortWithinPartitions("product_id", "seq")
              .mapInPandas(_fold_tail, _FOLD_SCHEMA))

    outcomes = decided.unionByName(fast).unionByName(folded)
    base_id = tx.agg(F.coalesce(F.max("transaction_id"), F.lit(0))).scalar()
    result = parsed.join(outcomes, "seq").withColumn("_base_id", base_id)
    posted = F.col("outcome") == "posted"
    return result.select(
        "seq", "received_at", "requested_at", "actor_id", "product_id", "transaction_type",
        "quantity", "unit_price", "reference_number", "notes", "outcome",
        F.col("opening_stock").cast("int").alias("opening_stock"),
        F.col("closing_stock").cast("int").alias("closing_stock"),
        F.when(posted, total_amount()).alias("total_amount"),
        F.when(posted, F.col("_base_id") + F.col("seq")).alias("transaction_id"))


OUTCOME_COLUMNS = ["seq", "product_id", "transaction_type", "quantity", "unit_price",
                   "reference_number", "outcome", "opening_stock", "closing_stock",
                   "total_amount", "transaction_id"]


def post_movement_requests(requests: DataFrame, products: DataFrame,
                           tx: DataFrame) -> DataFrame:
    """Validate and post movement requests; one outcome row per request."""
    return post_movements(parse_movements(requests), products, tx)


def post_stock_in(requests: DataFrame, products: DataFrame, tx: DataFrame) -> DataFrame:
    """Post receipts only: stock-in requests cannot overdraw, so every
    product takes the fast path; the rules are otherwise the same."""
    return post_movement_requests(requests.where(F.col("transaction_type") == "in"),
                                  products, tx)


# ------------------------------------------------- products and snapshots

def ledger_rows(outcomes: DataFrame) -> DataFrame:
    """Posted outcomes as ledger rows, dated by the movement's own time."""
    return outcomes.where(F.col("outcome") == "posted").select(
        "transaction_id", "product_id", "transaction_type", "quantity", "unit_price",
        "total_amount", "reference_number", "notes",
        F.col("requested_at").alias("transaction_date"),
        F.col("actor_id").alias("created_by"))


def apply_stock_levels(products: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each product's stock set to the closing balance of its last posting."""
    last = (outcomes.where(F.col("outcome") == "posted").groupBy("product_id")
            .agg(F.max_by("closing_stock", "seq").alias("_last")))
    return (products.select("product_id", "current_stock").join(last, "product_id", "left")
            .select("product_id",
                    F.when(F.col("_last").isNotNull(), F.col("_last"))
                    .otherwise(F.col("current_stock")).cast("int").alias("current_stock"),
                    F.col("_last").isNotNull().alias("changed")))


def next_products(products: DataFrame, outcomes: DataFrame, as_of_col: str = "received_at"):
    """The products table with stock levels applied; touched products get
    ``updated_at`` from their last posting."""
    last = (outcomes.where(F.col("outcome") == "posted").groupBy("product_id")
            .agg(F.max_by("closing_stock", "seq").alias("_last"),
                 F.max(as_of_col).alias("_touched")))
    joined = products.join(last, "product_id", "left")
    return joined.withColumns({
        "current_stock": F.coalesce(F.col("_last").cast("int"), F.col("current_stock")),
        "updated_at": F.coalesce(F.col("_touched"), F.col("updated_at")),
    }).select(*products.columns)


def daily_stock_history(outcomes: DataFrame) -> DataFrame:
    """Per product and UTC day of the movement: opening of the first
    posting, sums in and out, closing of the last posting."""
    posted = outcomes.where(F.col("outcome") == "posted")
    qty_in = F.when(F.col("transaction_type") == "in", F.col("quantity")).otherwise(0)
    qty_out = F.when(F.col("transaction_type") == "out", F.col("quantity")).otherwise(0)
    return (posted.groupBy("product_id", F.to_date("requested_at").alias("date"))
            .agg(F.min_by("opening_stock", "seq").cast("int").alias("opening_stock"),
                 F.sum(qty_in).cast("bigint").alias("stock_in"),
                 F.sum(qty_out).cast("bigint").alias("stock_out"),
                 F.max_by("closing_stock", "seq").cast("int").alias("closing_stock")))


def new_history_id(product_id: Column, date: Column) -> Column:
    """Ids for new snapshot rows: unique per product and day, far above the
    stored ids."""
    day = F.datediff(date, F.lit("1970-01-01").cast("date"))
    return (F.lit(5_000_000_000_000_000) + product_id * F.lit(100_000) + day).cast("bigint")


def merge_stock_history(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert daily snapshots on (product, day): keep the stored opening,
    add in and out, take the new closing; new days are inserted. Stored rows
    keep their id and ``created_at``, new rows get the time of the run."""
    s = history.select("product_id", "date", "history_id",
                       F.col("opening_stock").alias("_so"), F.col("stock_in").alias("_si"),
                       F.col("stock_out").alias("_sx"), F.col("closing_stock").alias("_sc"), "created_at",
                       F.lit(True).alias("_stored"))
    d = delta.select("product_id", "date", F.col("opening_stock").alias("_do"),
                     F.col("stock_in").alias("_di"), F.col("stock_out").alias("_dx"),
                     F.col("closing_stock").alias("_dc"), F.lit(True).alias("_delta"))
    j = s.join(d, ["product_id", "date"], "full_outer")
    both = F.col("_stored").isNotNull() & F.col("_delta").isNotNull()
    only_stored = F.col("_delta").isNull()
    return j.select(
        "product_id", "date",
        F.when(only_stored | both, F.col("_so")).otherwise(F.col("_do")).cast("int")
        .alias("opening_stock"),
        F.when(both, F.col("_si") + F.col("_di")).when(only_stored, F.col("_si"))
        .otherwise(F.col("_di")).cast("bigint").alias("stock_in"),
        F.when(both, F.col("_sx") + F.col("_dx")).when(only_stored, F.col("_sx"))
        .otherwise(F.col("_dx")).cast("bigint").alias("stock_out"),
        F.when(only_stored, F.col("_sc")).otherwise(F.col("_dc")).cast("int")
        .alias("closing_stock"),
        F.coalesce(F.col("history_id"), new_history_id(F.col("product_id"), F.col("date")))
        .alias("history_id"),
        F.when(F.col("_stored").isNull(), F.current_timestamp())
        .otherwise(F.col("created_at")).alias("created_at"))


def replay_summary(outcomes: DataFrame, products: DataFrame) -> DataFrame:
    """Per UTC received day: counts by outcome and the catalogue's total
    stock after the day (starting total plus posted movements so far)."""
    signed = (F.when(F.col("outcome") != "posted", F.lit(0))
              .when(F.col("transaction_type") == "in", F.col("quantity"))
              .otherwise(-F.col("quantity"))).cast("bigint")
    counts = [F.count(F.when(F.col("outcome") == o, 1)).cast("bigint").alias(o)
              for o in OUTCOMES]
    per_day = (outcomes.groupBy(F.to_date("received_at").alias("run_date"))
               .agg(*counts, F.sum(signed).alias("_moved")))
    start = products.agg(F.coalesce(F.sum("current_stock"), F.lit(0)).cast("bigint")).scalar()
    # One row per day: the window below runs over the calendar, not the data.
    w = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = per_day.withColumn("_start", start)
    return days.select("run_date", "posted", "invalid", "product_not_found",
                       "insufficient_stock", "duplicate_reference",
                       (F.col("_start") + F.sum("_moved").over(w)).cast("bigint")
                       .alias("total_stock"))


ship_by_value(__name__)
