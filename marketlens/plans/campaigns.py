"""Read-outs of marketing campaigns that were tried on part of the customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.distributions import normal_p_value
from marketlens.plans.customers import MONEY_SUM, regular_customer_rows

WALK_IN = "0000000000"
OFFERED, CONTROL = "voucher", "control"


def voucher_groups(customer_id: str = "customer_id"):
    """The test group of a customer: ids ending in an even digit were offered the voucher."""
    return F.when(F.substring(customer_id, -1, 1).isin("0", "2", "4", "6", "8"), OFFERED).otherwise(CONTROL)


def voucher_campaign_test(base: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Buyers, sales and voucher use of the offered and the control group from
    ``first_day`` to ``last_day``, with the two-sided p-value of the difference
    between their shares of buyers.

    ``base`` holds the item rows of the customer table with their discounts. The
    audience are known customers who bought before the campaign; walk-ins share one
    id and stay out. Both groups are returned, also when they are empty.
    """
    in_campaign = F.col("order_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    orders = (regular_customer_rows(base).where(F.col("customer_id") != WALK_IN)
              .groupBy("customer_id", "order_id").agg(
                  F.min("order_date").alias("first"), F.max(in_campaign).alias("bought"),
                  F.sum(F.when(in_campaign, F.col("net_revenue"))).alias("sales"),
                  F.sum(F.when(in_campaign, F.col("discount.voucher"))).alias("voucher")))
    earliest = F.min("first").over(Window.partitionBy("customer_id"))
    audience = orders.withColumn("earliest", earliest).where(F.col("earliest") < F.lit(first_day).cast("date"))
    counted = audience.groupBy(voucher_groups().alias("test_group")).agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct(F.when(F.col("bought"), F.col("customer_id"))).alias("buyers"),
        F.countDistinct(F.when(F.col("bought"), F.col("order_id"))).alias("orders"),
        F.sum("sales").alias("net_sales"), F.sum("voucher").alias("voucher_amount"))
    both = base.sparkSession.createDataFrame([(OFFERED,), (CONTROL,)], "test_group STRING")
    groups = both.join(counted, "test_group", "left").select(
        "test_group", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("customers", "buyers", "orders")],
        *[F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("net_sales", "voucher_amount")])
    rates = groups.withColumns({
        "buyer_rate": F.try_divide(F.col("buyers").cast("double"), "customers"),
        "sales_per_customer": F.try_divide(F.col("net_sales").cast("double"), "customers")})
    pair = Window.partitionBy(F.lit(1))  # two rows
    offered, control = F.col("test_group") == OFFERED, F.col("test_group") == CONTROL
    share = F.try_divide(F.sum("buyers").over(pair).cast("double"), F.sum("customers").over(pair))
    # 1/n1 + 1/n2 is null where a group is empty.
    inverse = (F.try_divide(F.lit(1.0), F.max(F.when(offered, F.col("customers"))).over(pair))
               + F.try_divide(F.lit(1.0), F.max(F.when(control, F.col("customers"))).over(pair)))
    uplift = (F.max(F.when(offered, F.col("buyer_rate"))).over(pair)
              - F.max(F.when(control, F.col("buyer_rate"))).over(pair))
    tested = rates.withColumns({"rate_uplift": uplift, "_error": F.sqrt(share * (1 - share) * inverse)})
    return tested.withColumn("p_value", normal_p_value(F.try_divide("rate_uplift", "_error"))).drop("_error")
