"""Retail sales by customer cohort and by product, and what to offer a customer next.

All three start from the item base of the customer feature table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import null_safe_divide, sum_or_zero
from marketlens.plans.customers import CANCELLED, MONEY_SUM, regular_customer_rows
from marketlens.session import stored

WALK_IN = "0000000000"  # stands for all customers who left no number
DISCONTINUED = "Discontinued"
BROADCAST_PAIRS = 4_000_000  # pairs of like products; about 200 MB in an executor
COMPARED_PER_TASK = 4_000_000  # pairs of an ordered product and one like it


def uncancelled(base: DataFrame) -> DataFrame:
    return base.where(F.col("cancel_type").isNull() | (F.col("cancel_type") != CANCELLED))


def known_customers(base: DataFrame) -> DataFrame:
    """Regular rows of customers who left a number."""
    return regular_customer_rows(base).where(F.col("customer_id") != WALK_IN)


def cohort_retention(base: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Customers by month of first order, followed month by month up to ``last``.

    Orders before ``first`` don't count. Months without orders have their row too.
    """
    months = (uncancelled(known_customers(base)).where(F.col("order_date").between(F.lit(first), F.lit(last)))
              .groupBy("customer_id", F.trunc("order_date", "month").alias("month"), "order_id")
              .agg(F.sum("net_revenue").alias("net"))
              .groupBy("customer_id", "month").agg(F.count("*").alias("orders"), F.sum("net").alias("net")))
    start = F.min("month").over(Window.partitionBy("customer_id"))  # a row for each month of a customer
    active = months.withColumn("cohort_month", start).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("orders"), F.sum("net").alias("net_sales"))
    # From here on, tables have a row for each cohort and month.
    cohorts = active.where(F.col("month") == F.col("cohort_month")).select("cohort_month", F.col("active_customers").alias("customers"))
    steps = F.sequence(F.lit(0), F.months_between(F.trunc(F.lit(last), "month"), "cohort_month").cast("int"))
    rows = (cohorts.withColumn("months_since", F.explode(steps))
            .withColumn("month", F.add_months("cohort_month", F.col("months_since")))
            .join(active, ["cohort_month", "month"], "left").na.fill(0))
    so_far = F.sum("net_sales").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return rows.select("cohort_month", "months_since", "customers", "active_customers", "orders",
                       F.col("net_sales").cast(MONEY_SUM).alias("net_sales"),
                       null_safe_divide("active_customers", "customers").alias("retention"),
                       (so_far.cast("double") / F.col("customers")).alias("sales_to_date"))


def unit_costs(products: DataFrame, after: dt.date, last: dt.date) -> DataFrame:
    """Mean sale cost per product over both ledgers, from the entries dated after ``after`` up to ``last``."""
    line = F.col("line")
    return (products.select("product_id", F.explode("cost_lines").alias("line"))
            .where((line.remark == "sale") & (line.currency == "INR") & line.cost.isNotNull()
                   & (line.entry_date > F.lit(after)) & (line.entry_date <= F.lit(last)))
            .groupBy("product_id").agg(F.avg(line.cost.cast("double")).alias("unit_cost")))


def product_profit(base: DataFrame, latest_returns: DataFrame, products: DataFrame, after: dt.date, last: dt.date) -> DataFrame:
    """Sales less returns and unit costs per product, with return rate and margin.

    A replacement counts as a sale, and the item that it replaces as returned.
    Products without a cost have no profit.
    """
    returned = latest_returns.select("item_id", F.lit(True).alias("returned"))
    money = F.col("net_revenue")
    sums = (uncancelled(base).select("item_id", "product_id", "net_revenue").join(returned, "item_id", "left")
            .groupBy("product_id").agg(
                F.count("*").alias("items"), F.count("returned").alias("returned_items"),
                sum_or_zero(money, MONEY_SUM).alias("net_sales"),
                sum_or_zero(F.when(F.col("returned"), money), MONEY_SUM).alias("returned_sales")))
    kept = (F.col("net_sales") - F.col("returned_sales")).cast("double")
    rows = (sums.join(products.select("product_id", "brand", "classification"), "product_id", "left")
            .join(unit_costs(products, after, last), "product_id", "left").withColumn("kept", kept)
            .withColumn("profit", F.col("kept") - F.col("unit_cost") * (F.col("items") - F.col("returned_items"))))
    return rows.select("product_id", "brand", "classification", "items", "returned_items", "net_sales", "returned_sales",
                       null_safe_divide("returned_items", "items").alias("return_rate"), "unit_cost", "profit",
                       null_safe_divide("profit", "kept").alias("margin"))


def product_likeness(sets: DataFrame, products: DataFrame) -> DataFrame:
    """Likeness (cosine) of each product to every product on offer that the same customers ordered.

    A product on offer is also paired with itself. ``of_product`` is the number of customers of ``product``.
    """
    pairs = stored(sets.select("customers", "products", F.posexplode("products").alias("at", "product"))
                   .select("customers", "product", F.explode(F.expr("slice(products, at + 1, size(products))")).alias("other"))
                   .groupBy("product", "other").agg(F.sum("customers").alias("both")))  # product <= other: sets are sorted
    alone = pairs.where("product = other")
    turned = pairs.where("product <> other").select(F.col("other").alias("product"), F.col("product").alias("other"), "both")
    offered = products.where(~F.coalesce(F.col("range_type") == DISCONTINUED, F.lit(False)))
    return (pairs.union(turned)
            .join(alone.select("product", F.col("both").alias("of_product")), "product")
            .join(alone.select("other", F.col("both").alias("of_other")), "other")
            .join(offered.select(F.col("product_id").alias("other")), "other")
            .select("product", "other", "of_product", (F.col("both") / F.sqrt(F.col("of_product") * F.col("of_other"))).alias("likeness")))


def product_recommendations(base: DataFrame, products: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` products that each customer hasn't ordered, by their likeness to those ordered.

    Two products are alike if the same customers order both (cosine). Customers
    with the same products share one list, so likeness and lists are worked out
    once for each different set of products, which goes by its first buyer. Sets
    are dealt out by buyer and meet the likeness table where they are, so scores
    aren't shuffled unless that table is too large to broadcast.
    """
    bought = stored(known_customers(base).groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    sets = stored(bought.groupBy("products").agg(F.count("*").alias("customers"), F.min("customer_id").alias("buyer")))
    alike = stored(product_likeness(sets, products))
    pairs, compared = alike.agg(F.count("*"), F.sum("of_product")).first()
    likeness = alike.select("product", "other", "likeness")
    scores = (sets.repartition((compared or 0) // COMPARED_PER_TASK + 1, "buyer")
              .select("buyer", F.explode("products").alias("product"))
              .join(F.broadcast(likeness) if pairs <= BROADCAST_PAIRS else likeness, "product")
              .groupBy("buyer", "other").agg(F.round(F.sum("likeness"), 6).alias("score"),
                                             F.bool_or(F.col("product") == F.col("other")).alias("ordered"))
              .where("score > 0 and not ordered"))
    rank = F.row_number().over(Window.partitionBy("buyer").orderBy(F.desc("score"), "other"))
    best = scores.withColumn("rank", rank).where(F.col("rank") <= most)
    return (bought.join(sets.select("products", "buyer"), "products").select("customer_id", "buyer").join(best, "buyer")
            .select("customer_id", "rank", F.col("other").alias("product_id"), "score"))
