"""Retail customer feature table: one row per customer over an 18-month
window of orders, built from per-order and per-item aggregates.

Every part is a grouped aggregate keyed by ``customer_id`` (or by order or
item first, then by customer), so the parts are hash-partitioned alike and
join to the customer table without further reshuffling. Per-key "latest"
choices use grouped ``min`` over structs, which combine map-side: the
walk-in placeholder customer, which holds a few percent of all orders, is
spread over every task instead of one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import nps_class
from marketlens.operators.relational import (
    descending_date,
    descending_number,
    descending_time,
    first_per_key,
    nulls_last,
)

MONEY_SUM = "DECIMAL(28,2)"
HOME_COUNTRY = "IN"
WINDOW_MONTHS = 18

# Order types kept out of the customer table: franchise, marketplace, trial,
# wholesale and service orders.
EXCLUDED_ORDER_TYPES = ["bulk_franchise", "marketplace", "trial_followup", "home_trial", "trial_service",
                        "wholesale", "franchise_counter", "shop_in_shop", "service_visit"]
# Return statuses that mean the return never happened.
VOID_RETURN_STATUSES = ["return_rejected", "customer_cancelled", "cancelled", "rejected_handover_pending"]
LOYALTY = "loyalty_service"
PRESCRIPTION_LENS = "prescription_lens"
CANCELLED = "cancel"
DISCOUNT_PARTS = ["bogo", "store_credit", "voucher", "wallet", "wallet_plus", "automatic"]


def window_bounds(end: str | dt.date, months: int = WINDOW_MONTHS) -> tuple[Column, Column]:
    """(start, end) of the window ``(end - months, end]`` as date literals."""
    e = F.lit(end if isinstance(end, dt.date) else dt.date.fromisoformat(end))
    return F.add_months(e, -months), e


def in_window(ts: str, end: str | dt.date, months: int = WINDOW_MONTHS) -> Column:
    start, stop = window_bounds(end, months)
    d = F.to_date(F.col(ts))
    return (d > start) & (d <= stop)


def _sum(c: Column | str, dtype: str = MONEY_SUM) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(dtype)


# ---------------------------------------------------------------- item base

def exchange_order_ids(returns: DataFrame) -> DataFrame:
    """Distinct replacement-order ids issued for exchanges."""
    return (returns.where(F.col("exchange_order_id").isNotNull())
            .select(F.col("exchange_order_id").alias("order_id")).distinct())


def loyalty_order_ids(items: DataFrame) -> DataFrame:
    """Distinct orders holding at least one loyalty-service item."""
    return items.where(F.col("classification") == LOYALTY).select("order_id").distinct()


def base_rows(orders: DataFrame, items: DataFrame, returns: DataFrame, end: str | dt.date,
              months: int = WINDOW_MONTHS, country: str = HOME_COUNTRY) -> DataFrame:
    """In-scope items of in-window home-country orders, with order columns kept
    for the later parts (cancel type, creation time, item discount)."""
    o = orders.where(
        in_window("created_at", end, months)
        & F.col("order_type").isNotNull() & ~F.col("order_type").isin(EXCLUDED_ORDER_TYPES)
        & F.col("inventory_status").isNotNull() & (F.lower("inventory_status") != "pre")
        & (F.col("include_flag") == 1) & (F.col("country") == country)
    ).select("order_id", "customer_id", F.to_date("created_at").alias("order_date"),
             F.col("created_at").alias("order_created_at"), "order_type", "cancel_type")
    i = items.where(F.col("classification") != LOYALTY).select(
        "item_id", "order_id", "product_id", "net_revenue", "gross_revenue", "discount")
    exch = exchange_order_ids(returns).withColumn("_exch", F.lit(1))
    return (o.join(i, "order_id", "inner").join(exch, "order_id", "left")
            .withColumn("exchange_flag", F.coalesce(F.col("_exch"), F.lit(0)).cast("int"))
            .drop("_exch"))


def order_item_base(orders: DataFrame, items: DataFrame, returns: DataFrame,
                    end: str | dt.date, months: int = WINDOW_MONTHS) -> DataFrame:
    """One row per in-scope item: customer, order, day, type, revenue and exchange flag."""
    return base_rows(orders, items, returns, end, months).select(
        "customer_id", "order_id", "item_id", "order_date", "order_type", "net_revenue",
        "gross_revenue", "exchange_flag")


def regular_customer_rows(base: DataFrame) -> DataFrame:
    """Regular rows (not a replacement order) of known customers."""
    return base.where((F.col("exchange_flag") == 0) & F.col("customer_id").isNotNull())


# ---------------------------------------------------------------- returns

def latest_returns(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Latest valid return event per item with its refund and QC outcome.

    Void statuses, prescription lenses and excluded order types drop first.
    A cancelled order gives no returned item and a refund of 0.
    """
    o = orders.select("order_id", F.col("order_type").alias("_otype"), "cancel_type",
                      F.col("net_revenue").alias("_order_net"), F.lit(True).alias("_has_order"))
    rows = (returns.where((F.col("classification") != PRESCRIPTION_LENS)
                          & ~F.col("status").isin(VOID_RETURN_STATUSES))
            .join(o, "order_id", "left")
            .where(F.col("_otype").isNull() | ~F.col("_otype").isin(EXCLUDED_ORDER_TYPES)))
    payload = ["return_id", "order_id", "inventory_type", "cancel_type", "_order_net", "_has_order"]
    latest = first_per_key(rows, ["item_id"],
                           [descending_time("created_at"), F.col("status"), F.col("return_id"),
                            F.col("order_id"), F.col("inventory_type")], payload)
    cancelled = F.coalesce(F.col("cancel_type") == CANCELLED, F.lit(False))
    qc = F.lower("inventory_type")
    return latest.select(
        "item_id", "return_id", "order_id",
        F.when(~cancelled, F.col("item_id")).alias("return_item_id"),
        F.when(F.col("_has_order").isNull(), None).when(cancelled, F.lit(0).cast("decimal(18,2)"))
        .otherwise(F.col("_order_net")).cast("decimal(18,2)").alias("refund_amount"),
        F.when(qc.contains("bad"), "Bad Inventory").when(qc.contains("good"), "Good Inventory")
        .otherwise("other").alias("qc_status"))


# ---------------------------------------------------------------- support

def order_touches(cases: DataFrame) -> DataFrame:
    return cases.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum("touches").alias("_order_touches"))


def customer_touches(cases: DataFrame) -> DataFrame:
    return cases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("touches").alias("_customer_touches"))


def ticket_contacts(base: DataFrame, cases: DataFrame) -> DataFrame:
    """Support touches per customer through their regular items' orders (an
    order's total once per item), else the touches logged against the customer."""
    by_orders = (regular_customer_rows(base).select("customer_id", "order_id")
                 .join(order_touches(cases), "order_id", "left")
                 .groupBy("customer_id").agg(F.sum("_order_touches").alias("_by_orders")))
    return by_orders.join(customer_touches(cases), "customer_id", "left").select(
        "customer_id",
        F.coalesce("_by_orders", "_customer_touches").cast("bigint").alias("ticket_contacts"))


def csat_answers(cases: DataFrame, orders: DataFrame) -> DataFrame:
    """Yes/no satisfaction answers with the customer of the case's order."""
    answers = (cases.where(F.col("order_id").isNotNull() & F.col("csat").isNotNull())
               .select("order_id", F.explode("csat").alias("_a"))
               .select("order_id", F.col("_a.answer").alias("answer"),
                       F.col("_a.responded_at").alias("responded_at"))
               .withColumn("_lower", F.lower("answer"))
               .where(F.col("_lower").isin("yes", "no")))
    cust = orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return answers.join(cust, "order_id", "inner")


def latest_csat(cases: DataFrame, orders: DataFrame) -> DataFrame:
    """Latest yes/no answer per customer; at equal times 'no' wins."""
    rows = csat_answers(cases, orders)
    out = first_per_key(rows, ["customer_id"],
                        [nulls_last("responded_at"), descending_time("responded_at"),
                         F.col("_lower"), F.col("answer")],
                        ["answer", "responded_at"])
    return out.select("customer_id", F.col("answer").alias("latest_csat"), "responded_at")


def mean_csat(cases: DataFrame, orders: DataFrame) -> DataFrame:
    """Yes share of yes/no answers per customer, rounded half up to 4 places."""
    rows = csat_answers(cases, orders)
    out = rows.groupBy("customer_id").agg(
        F.count_if(F.col("_lower") == "yes").alias("yes_answers"),
        F.count_if(F.col("_lower") == "no").alias("no_answers"))
    share = F.col("yes_answers").cast("decimal(20,0)") / (
        F.col("yes_answers") + F.col("no_answers")).cast("decimal(20,0)")
    return out.withColumn("avg_csat", F.round(share, 4).cast("double"))


# ---------------------------------------------------------------- NPS

def order_nps(orders: DataFrame, end: str | dt.date, months: int = WINDOW_MONTHS) -> DataFrame:
    """One score per uncancelled in-window order: the highest primary-source
    score, else the highest secondary one, with its latest answer day.

    Worked out inside each order's answer array, so it needs no shuffle.
    """
    kept = orders.where(in_window("created_at", end, months)
                        & (F.col("cancel_type").isNull() | (F.col("cancel_type") != CANCELLED)))

    def scored(source: str) -> Column:
        return F.filter("survey_answers", lambda a: a["score"].isNotNull() & (a["source"] == source))

    chosen = F.when(F.size(scored("primary")) > 0, scored("primary")).otherwise(scored("secondary"))
    rows = kept.select("order_id", "customer_id", "created_at", chosen.alias("_c")).where(
        F.coalesce(F.size("_c"), F.lit(0)) > 0)
    top = F.array_max(F.transform("_c", lambda a: a["score"]))
    rows = rows.withColumn("nps_score", top.cast("int"))
    day = F.array_max(F.transform(F.filter("_c", lambda a: a["score"] == F.col("nps_score")),
                                  lambda a: a["responded_on"]))
    return rows.select("order_id", "customer_id", "nps_score", day.alias("response_date"),
                       nps_class("nps_score").alias("nps_class"), "created_at")


def latest_nps(orders: DataFrame, items: DataFrame, returns: DataFrame,
               end: str | dt.date, months: int = WINDOW_MONTHS) -> DataFrame:
    """Most recent order score per customer over regular orders without loyalty items."""
    rows = (order_nps(orders, end, months).where(F.col("customer_id").isNotNull())
            .join(exchange_order_ids(returns), "order_id", "left_anti")
            .join(loyalty_order_ids(items), "order_id", "left_anti"))
    out = first_per_key(rows, ["customer_id"],
                        [nulls_last("response_date"), descending_date("response_date"),
                         descending_time("created_at"), descending_number("order_id")],
                        ["nps_score", "response_date"])
    return out.select("customer_id", F.col("nps_score").alias("recent_nps"), "response_date")


# ---------------------------------------------------------------- summaries

def order_summary(base: DataFrame) -> DataFrame:
    """Per-customer order totals over regular items.

    Items are first summed per order (one row per order), then orders per
    customer, so distinct-order counts need no distinct aggregation.
    """
    per_order = regular_customer_rows(base).groupBy("customer_id", "order_id").agg(
        F.max("order_date").alias("order_date"), F.first("order_type").alias("order_type"),
        F.sum("net_revenue").alias("net"), F.sum("gross_revenue").alias("gross"),
        F.count(F.lit(1)).alias("n"))
    return per_order.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_type") == "online").alias("online_orders"),
        F.count_if(F.col("order_type") != "online").alias("offline_orders"),
        _sum("net").alias("net_sales"), _sum("gross").alias("gross_sales"),
        F.sum("n").cast("bigint").alias("items"))


def returned_items(latest: DataFrame) -> DataFrame:
    """Items whose latest return counts, with its refund and quality check."""
    return latest.where(F.col("return_item_id").isNotNull()).select(
        "order_id", F.col("return_item_id").alias("item_id"), "refund_amount", "qc_status")


def exchanged_items(returns: DataFrame) -> DataFrame:
    return returns.where(F.col("exchange_order_id").isNotNull()).select("order_id", "item_id")


def return_summary(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Per-customer returned, refunded and QC-failed items, regular and all rows.

    Each base row is one item and each item has at most one latest return,
    so distinct-item counts are row counts.
    """
    rows = (base.where(F.col("customer_id").isNotNull())
            .select("customer_id", "order_id", "item_id", "exchange_flag")
            .join(returned_items(latest), ["order_id", "item_id"], "inner"))
    reg = F.col("exchange_flag") == 0
    bad = F.col("qc_status") == "Bad Inventory"
    refunded = F.coalesce(F.col("refund_amount") > 0, F.lit(False))
    return rows.groupBy("customer_id").agg(
        F.count_if(reg).alias("returned_items"),
        _sum(F.when(reg, F.col("refund_amount"))).alias("refund_amount"),
        F.count_if(reg & bad).alias("qc_fail_items"),
        F.count_if(reg & refunded).alias("refunded_items"),
        F.count(F.lit(1)).alias("returned_items_all"),
        F.count_if(bad).alias("qc_fail_items_all"),
        F.count_if(refunded).alias("refunded_items_all"))


def cancellation_summary(base_with_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per-customer cancelled orders, items and amounts over regular orders
    with a cancel record and no loyalty item."""
    rows = (regular_customer_rows(base_with_orders).where(F.col("cancel_type") == CANCELLED)
            .join(loyalty_order_ids(items), "order_id", "left_anti"))
    per_order = rows.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("net_revenue").alias("net"),
        F.sum("gross_revenue").alias("gross"))
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("cancelled_orders"), F.sum("n").cast("bigint").alias("cancelled_items"),
        _sum("net").alias("cancelled_net"), _sum("gross").alias("cancelled_gross"))


def discount_summary(base_with_orders: DataFrame) -> DataFrame:
    """Per-customer net discount and discount components over regular items."""
    rows = regular_customer_rows(base_with_orders).where(F.col("discount").isNotNull())
    d = F.col("discount")
    net = d["grand_total"] + d["shipping"] + d["tax"] - d["total_after_discount"]
    return rows.groupBy("customer_id").agg(
        _sum(net).alias("net_discount"), *[_sum(d[p]).alias(p) for p in DISCOUNT_PARTS])


def exchange_summary(base: DataFrame, returns: DataFrame) -> DataFrame:
    """Per-customer count of regular items that were exchanged."""
    rows = regular_customer_rows(base).join(exchanged_items(returns), ["order_id", "item_id"], "left_semi")
    return rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("exchanged_items"))


def customer_location(orders: DataFrame, stores: DataFrame, end: str | dt.date,
                      months: int = WINDOW_MONTHS) -> DataFrame:
    """City and metro flag per customer from the store, else the postal code,
    of their latest in-window order with a known city."""
    o = orders.where(in_window("created_at", end, months) & F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", "created_at", "store_id", "postal_code")
    by_store = (stores.select(
        "store_id", F.col("city").alias("_s_city"), F.col("metropolitan").alias("_s_metro")))
    by_postal = (stores.where(F.col("postal_code").isNotNull()).select(
        "postal_code", F.col("store_id").alias("_p_store"), F.col("city").alias("_p_city"),
        F.col("metropolitan").alias("_p_metro")))
    rows = (o.join(by_store, "store_id", "left").join(by_postal, "postal_code", "left")
            .withColumns({"city": F.coalesce("_s_city", "_p_city"),
                          "_metro": F.coalesce("_s_metro", "_p_metro")})
            .where(F.col("city").isNotNull()))
    rows = rows.withColumn("location_type", F.when(F.col("_metro") == "Yes", "Metro")
                           .otherwise("Non-Metro"))
    return first_per_key(rows, ["customer_id"],
                         [descending_time("created_at"), F.col("order_id"),
                          F.col("_p_store").isNotNull(), F.col("_p_store")],
                         ["city", "location_type"])


# ---------------------------------------------------------------- customer table

CUSTOMER_360_COLUMNS = [
    "customer_id", "last_order_date", "orders", "online_orders", "offline_orders", "net_sales",
    "gross_sales", "items", "ticket_contacts", "avg_csat", "recent_nps", "returned_items",
    "refund_amount", "qc_fail_items", "refunded_items", "returned_items_all", "qc_fail_items_all",
    "refunded_items_all", "cancelled_orders", "cancelled_items", "cancelled_net", "cancelled_gross",
    "net_discount", *DISCOUNT_PARTS, "exchanged_items", "city", "location_type",
]


def item_table(base: DataFrame, items: DataFrame, returns: DataFrame, latest: DataFrame, cases: DataFrame) -> DataFrame:
    """The item base with each item's return, exchange, order touches and loyalty orders beside it.

    Everything is looked up by order, which is how the base is already spread over
    the tasks, so its rows stay where they are until they are summed.
    """
    back = returned_items(latest).groupBy("order_id").agg(F.map_from_entries(F.collect_list(
        F.struct("item_id", F.struct("refund_amount", "qc_status")))).alias("_returns"))
    exchanged = exchanged_items(returns).groupBy("order_id").agg(F.collect_set("item_id").alias("_exchanged"))
    loyal = loyalty_order_ids(items).withColumn("loyal", F.lit(True))
    rows = base.where(F.col("customer_id").isNotNull())
    for looked_up in (back, exchanged, order_touches(cases), loyal):
        rows = rows.join(looked_up, "order_id", "left")
    return rows.withColumn("_return", F.try_element_at("_returns", "item_id")).select(
        *base.columns, "loyal", "_order_touches", "_return.*", F.col("_return").isNotNull().alias("returned"),
        F.coalesce(F.array_contains("_exchanged", F.col("item_id")), F.lit(False)).alias("exchanged"))


def item_totals(rows: DataFrame) -> DataFrame:
    """All item sums of a customer, from one grouping by order and one by customer.

    An order is either regular or a replacement as a whole. Sums over kinds of
    items that a customer has none of are null.
    """
    regular = F.col("exchange_flag") == 0
    cancelled = regular & (F.col("cancel_type") == CANCELLED) & F.col("loyal").isNull()
    returned, exchanged = F.col("returned"), regular & F.col("exchanged")
    bad = returned & (F.col("qc_status") == "Bad Inventory")
    refunded = returned & F.coalesce(F.col("refund_amount") > 0, F.lit(False))
    discounted, d = regular & F.col("discount").isNotNull(), F.col("discount")
    counts = {"items": regular, "returned_items": regular & returned, "qc_fail_items": regular & bad,
              "refunded_items": regular & refunded, "returned_items_all": returned, "qc_fail_items_all": bad,
              "refunded_items_all": refunded, "cancelled_items": cancelled,
              "exchanged_items": exchanged}
    sums = {"net_sales": (regular, F.col("net_revenue")), "gross_sales": (regular, F.col("gross_revenue")),
            "refund_amount": (regular & returned, F.col("refund_amount")),
            "cancelled_net": (cancelled, F.col("net_revenue")), "cancelled_gross": (cancelled, F.col("gross_revenue")),
            "net_discount": (discounted, d["grand_total"] + d["shipping"] + d["tax"] - d["total_after_discount"]),
            **{part: (discounted, d[part]) for part in DISCOUNT_PARTS}}
    per_order = rows.groupBy("customer_id", "order_id").agg(
        F.max("order_date").alias("order_date"), F.first("order_type").alias("order_type"),
        F.sum(F.when(regular, F.col("_order_touches"))).alias("touches"),
        *[F.count_if(kind).alias(name) for name, kind in counts.items()],
        *[F.sum(F.when(kind, value)).alias(name) for name, (kind, value) in sums.items()])
    sold, online = F.col("items") > 0, F.col("order_type") == "online"
    totals = per_order.groupBy("customer_id").agg(
        F.max(F.when(sold, F.col("order_date"))).alias("last_order_date"), F.count_if(sold).alias("orders"),
        F.count_if(sold & online).alias("online_orders"), F.count_if(sold & ~online).alias("offline_orders"),
        F.count_if(F.col("cancelled_items") > 0).alias("cancelled_orders"), F.sum("touches").alias("_by_orders"),
        *[F.sum(name).alias(name) for name in counts], *[_sum(name).alias(name) for name in sums])
    parts = {"returned_items_all": ["returned_items", "qc_fail_items", "refunded_items", "qc_fail_items_all", "refunded_items_all"],
             "cancelled_items": ["cancelled_orders"], "exchanged_items": []}
    absent = {c: F.when(F.col(part) > 0, F.col(c)) for part, columns in parts.items() for c in (part, *columns)}
    return totals.where("orders > 0").withColumns(absent)


def customer_360(orders: DataFrame, items: DataFrame, returns: DataFrame, cases: DataFrame,
                 stores: DataFrame, end: str | dt.date, months: int = WINDOW_MONTHS) -> DataFrame:
    """The customer feature table: everything summed from items, joined with touches
    logged against the customer, satisfaction, NPS and location."""
    base = base_rows(orders, items, returns, end, months)
    parts = [
        customer_touches(cases),
        mean_csat(cases, orders).select("customer_id", "avg_csat"),
        latest_nps(orders, items, returns, end, months).select("customer_id", "recent_nps"),
        customer_location(orders, stores, end, months),
    ]
    out = item_totals(item_table(base, items, returns, latest_returns(returns, orders), cases))
    for p in parts:
        out = out.join(p, "customer_id", "left")
    contacts = F.coalesce("_by_orders", "_customer_touches").cast("bigint")
    return out.withColumn("ticket_contacts", contacts).select(*CUSTOMER_360_COLUMNS)


def nps_band(recent_nps: Column | str) -> Column:
    """Unknown without a score, else Promoter (9+), Passive (7-8) or Detractor."""
    nps = F.col(recent_nps) if isinstance(recent_nps, str) else recent_nps
    return (F.when(nps.isNull(), "Unknown").when(nps >= 9, "Promoter").when(nps >= 7, "Passive")
            .otherwise("Detractor"))


def behaviour_flags(customers: DataFrame) -> DataFrame:
    """NPS class, repeat and online flags, detractor status, location and satisfaction."""
    cls = nps_band("recent_nps")
    return customers.select(
        "customer_id", cls.alias("nps_class"),
        F.when(F.col("orders") != 1, 1).otherwise(0).alias("repeat_flag"),
        F.when(F.col("online_orders") > 0, 1).otherwise(0).alias("online_flag"),
        F.when(cls == "Detractor", "Detractor").otherwise("Non-Detractor").alias("detractor_flag"),
        F.coalesce("location_type", F.lit("Non-Metro")).alias("location_type"),
        F.coalesce("avg_csat", F.lit(0.0)).alias("satisfaction"))


RATIO_COLUMNS = ["net_total_discount", "asp", "refund_per_sales", "return_items_frac",
                 "contacts_per_order", "qc_fail_per_return", "items_per_order",
                 "cancelled_orders_frac", "exchange_items_frac", "discount_per_sales"]


def behaviour_ratios(customers: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per-customer ratios on zero-filled measures; x/0 gives 0, rounding is
    half to even at 2 places (``asp`` at 0 places). ``carry`` columns pass through."""
    numeric = [f.name for f in customers.schema.fields
               if f.name != "customer_id" and f.name not in carry and f.dataType.typeName() in
               ("long", "integer", "double", "decimal")]
    c = customers.select("customer_id", *carry,
                         *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in numeric])
    c = c.withColumns({"net_sales": F.greatest("net_sales", F.lit(0.0)),
                       "gross_sales": F.greatest("gross_sales", F.lit(0.0))})

    def ratio(a: Column | str, b: Column | str, digits: int = 2) -> Column:
        num = F.col(a) if isinstance(a, str) else a
        den = F.col(b) if isinstance(b, str) else b
        scale = float(10 ** digits)
        return F.when(den == 0, F.lit(0.0)).otherwise(F.rint(num / den * F.lit(scale)) / F.lit(scale))

    ntd = F.greatest(F.col("net_discount") - F.col("bogo"), F.lit(0.0))
    asp_num = F.col("net_sales") - F.col("refund_amount") - F.col("cancelled_net")
    asp_den = F.col("items") - F.col("returned_items") - F.col("cancelled_items")
    return c.select(
        "customer_id", *carry, ntd.alias("net_total_discount"),
        F.greatest(ratio(asp_num, asp_den, 0), F.lit(0.0)).alias("asp"),
        ratio("refund_amount", "net_sales").alias("refund_per_sales"),
        ratio("returned_items", "items").alias("return_items_frac"),
        ratio("ticket_contacts", "orders").alias("contacts_per_order"),
        ratio("qc_fail_items_all", "returned_items_all").alias("qc_fail_per_return"),
        ratio("items", "orders").alias("items_per_order"),
        ratio("cancelled_orders", "orders").alias("cancelled_orders_frac"),
        ratio("exchanged_items", "items").alias("exchange_items_frac"),
        F.when((F.col("gross_sales") == 0) & (ntd > 0), F.lit(1.0))
        .otherwise(ratio(ntd, "gross_sales")).alias("discount_per_sales"))
