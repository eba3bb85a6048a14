"""Campaign test, price changes and stored scoring on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens import catalog
from marketlens.plans import campaigns as cp
from marketlens.plans import pricing as pr
from marketlens.plans import profiling as pf

BASE = ("customer_id STRING, order_id BIGINT, order_date DATE, net_revenue DECIMAL(18,2), exchange_flag INT, "
        "discount STRUCT<voucher: DECIMAL(18,2)>")


def item(customer, order, day, revenue="10", voucher=None, exchange=0):
    return (customer, order, dt.date.fromisoformat(day), Decimal(revenue), exchange,
            (None if voucher is None else Decimal(voucher),))


def test_voucher_campaign_counts_each_group(spark):
    rows = [item("12", 1, "2025-05-31"), item("12", 2, "2025-06-01", "30", "5"), item("12", 2, "2025-06-01", "20"),
            item("14", 3, "2025-05-01"), item("14", 4, "2025-07-01"),
            item("16", 5, "2025-06-02"),  # new in the campaign: not in the audience
            item("11", 6, "2025-01-01"), item("13", 7, "2025-01-01"), item("13", 8, "2025-06-30", exchange=1),
            item("0000000000", 9, "2025-01-01"), item(None, 10, "2025-01-01")]
    got = {r.test_group: r for r in cp.voucher_campaign_test(
        spark.createDataFrame(rows, BASE), "2025-06-01", "2025-06-30").collect()}
    offered, control = got["voucher"], got["control"]
    assert tuple(offered)[1:8] == (2, 1, 1, Decimal("50.00"), Decimal("5.00"), 0.5, 25.0)
    assert tuple(control)[1:8] == (2, 0, 0, Decimal("0.00"), Decimal("0.00"), 0.0, 0.0)
    z = 0.5 / math.sqrt(0.25 * 0.75 * (1 / 2 + 1 / 2))
    for row in (offered, control):
        assert row.rate_uplift == 0.5 and row.p_value == pytest.approx(math.erfc(z / math.sqrt(2)))


def test_voucher_campaign_without_customers(spark):
    got = cp.voucher_campaign_test(spark.createDataFrame([], BASE), "2025-06-01", "2025-06-30").collect()
    assert sorted(map(tuple, got)) == [(g, 0, 0, 0, Decimal("0.00"), Decimal("0.00"), None, None, None, None)
                                       for g in ("control", "voucher")]


def test_price_changes(spark):
    def sold(product, day, price, units):
        return product, dt.date(2025, 6, day), Decimal(price), units

    units = spark.createDataFrame(
        [sold(1, 1, "100", 4), sold(1, 3, "100", 2), sold(1, 4, "150", 1), sold(1, 5, "150", 2), sold(1, 6, "0", 9),
         sold(1, 7, "100", 3), sold(2, 1, "100", 4)],
        "product_id BIGINT, order_date DATE, price DECIMAL(18,2), units BIGINT")
    fits = spark.createDataFrame([(1, -1.5)], "product_id BIGINT, elasticity DOUBLE")
    got = sorted(pr.price_change_effect(units, fits).collect())
    assert [(r.run, r.first_day.day, r.price, r.previous_price, r.units_per_day, r.previous_units_per_day,
             r.price_change, r.units_change, r.observed_elasticity, r.fitted_elasticity) for r in got] == [
        (2, 4, 150, 100, 1.5, 3.0, 0.5, -0.5, -1.0, -1.5), (3, 6, 0, 150, 9.0, 1.5, -1.0, 5.0, -5.0, -1.5),
        (4, 7, 100, 0, 3.0, 9.0, None, 3 / 9 - 1, None, -1.5)]


def test_scoring_uses_the_stored_model_only(spark, sf0001, scratch):
    folder = f"{scratch}/model"
    scored = catalog.profile_scoring(spark, sf0001, model_folder=folder)
    rows = {r.customer_id: r for r in scored.collect()}
    assert rows and all(0 <= r.score <= 100 for r in rows.values())
    weights = pf._weights(spark.read.option("header", True).schema(
        "feature STRING, importance DOUBLE, rank INT").csv(f"{folder}/weights"))
    assert sum(weights.values()) == pytest.approx(1) and min(weights.values()) >= 0
    one = next(iter(rows))
    alone = pf.score_with_stored_model(catalog.customer_360(spark, sf0001).where(F.col("customer_id") == one), folder)
    assert alone.collect() == [rows[one]]
