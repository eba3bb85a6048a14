"""Pricing jobs: SQL definitions run in DuckDB, the t distribution against
known values, the profit formula, and the trend model on series built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens import catalog
from marketlens.functions.distributions import t_quantile, t_two_sided_p
from marketlens.operators.forecast import fit_and_predict
from marketlens.plans import pricing as pr

PRICING_QUERIES = [
    "pricing_candidates", "daily_units", "average_cost", "sales_calendar", "forecast_holdout",
    "naive_forecast", "backtest_folds", "backtest_metrics", "forecast_errors", "demand_baseline",
    "price_runs", "current_price", "price_elasticity", "price_conflicts",
]


def test_t_distribution_known_values():
    p = t_two_sided_p(np.array([2.0, 1.0, 3.0, 0.0]), np.array([10.0, 1.0, 2.0, 5.0]))
    expected = [0.0733880347, 0.5, 1 - 3 / np.sqrt(11), 1.0]
    assert np.allclose(p, expected, atol=1e-8)
    q = t_quantile(0.975, np.array([10.0, 1.0, 2.0, 30.0]))
    assert np.allclose(q, [2.2281388520, 12.7062047362, 4.3026527297, 2.0422724563], atol=1e-6)


def test_inference_matches_ols_formulas(spark):
    rng = np.random.default_rng(3)
    rows = []
    for pid, slope in ((1, -1.5), (2, 0.3)):
        for i in range(40):
            price = float(np.exp(rng.uniform(3, 5)))
            trend = float(np.exp(2 + slope * np.log(price) + rng.normal(0, 0.2)))
            rows.append((pid, dt.date(2024, 1, 1) + dt.timedelta(days=i), price, 1, trend, trend))
    # Constant price: slope undefined, so no inference row.
    rows += [(3, dt.date(2024, 1, 1) + dt.timedelta(days=i), 10.0, 1, 1.0 + i, 1.0 + i) for i in range(5)]
    base = spark.createDataFrame(
        rows, "product_id BIGINT, order_date DATE, price DOUBLE, units BIGINT, trend DOUBLE, yhat DOUBLE"
    ).withColumn("price", F.col("price").cast("decimal(18,2)"))
    fits = pr.price_elasticity(base)
    inf = {r.product_id: r for r in pr.elasticity_inference(base, fits).collect()}
    assert set(inf) == {1, 2}
    for pid in (1, 2):
        pts = [(np.log(float(round(p, 2))), np.log(t)) for q, _, p, _, t, _ in rows if q == pid]
        x, y = np.array(pts).T
        xc, yc = x - x.mean(), y - y.mean()
        slope = (xc @ yc) / (xc @ xc)
        resid = yc - slope * xc
        se = np.sqrt(resid @ resid / (len(x) - 2) / (xc @ xc))
        assert inf[pid].se == pytest.approx(se, rel=1e-9)
        q = t_quantile(0.975, np.array([len(x) - 2.0]))[0]
        assert inf[pid].ci_low == pytest.approx(slope - q * se, rel=1e-9)
        assert inf[pid].p_value == pytest.approx(t_two_sided_p(np.array([slope / se]),
                                                               np.array([len(x) - 2.0]))[0])
    const = fits.where("product_id = 3").first()
    assert const.elasticity is None and const.r2 is None and const.n == 5


def test_profit_formula_example(spark):
    optimal = spark.createDataFrame(
        [(1, 100.0, -2.0, 40.0, 95.0), (2, 50.0, -1.0, 10.0, None)],
        "product_id BIGINT, current_price DOUBLE, elasticity DOUBLE, avg_cost DOUBLE, optimal_price DOUBLE")
    current = spark.createDataFrame([(1, 10.0), (2, 3.0)], "product_id BIGINT, mean_trend DOUBLE")
    rows = pr.profit_uplift(optimal, current).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.new_units == pytest.approx(11.0)
    assert r.profit_before == pytest.approx(600.0)
    assert r.profit_after == pytest.approx(605.0)
    assert r.gain_frac == pytest.approx(5 / 600)


def test_optimal_price_formula(spark):
    current = spark.createDataFrame([(1, 100.0, 10.0), (2, 80.0, 5.0), (3, 70.0, 1.0)],
                                    "product_id BIGINT, price DOUBLE, mean_trend DOUBLE")
    fits = spark.createDataFrame([(1, -2.0), (2, 0.0), (3, -1.0)], "product_id BIGINT, elasticity DOUBLE")
    inference = spark.createDataFrame([(1, -3.0, -1.0), (2, -1.0, 1.0), (3, -2.0, 0.5)],
                                      "product_id BIGINT, ci_low DOUBLE, ci_high DOUBLE")
    costs = spark.createDataFrame([(1, 40.0), (2, 10.0)], "product_id BIGINT, avg_cost DOUBLE")
    out = {r.product_id: r for r in pr.optimal_price(current, fits, inference, costs).collect()}
    assert out[1].optimal_price == pytest.approx(95.0)
    assert out[1].lb_price == pytest.approx(100 * (-4) / -6 + 20)
    assert out[1].ub_price == pytest.approx(100 * (-2) / -2 + 20)
    assert out[1].is_valid is True
    assert out[2].optimal_price is None and out[2].is_valid is False
    assert out[3].avg_cost is None and out[3].optimal_price is None and out[3].is_valid is False


def test_trend_model_recovers_slope_and_week():
    days = np.arange(np.datetime64("2024-01-01"), np.datetime64("2024-10-01"))
    t = np.arange(len(days), dtype=float)
    y = 40 + 0.05 * t + 6 * np.sin(2 * np.pi * t / 7)
    y[10:15] = np.nan
    future = np.arange(days[0], days[-1] + np.timedelta64(21, "D"))
    out = fit_and_predict(days, y, future, 0.05, 10.0)
    assert len(out) == len(days) + 20
    fitted = out["yhat"].to_numpy()[: len(days)]
    ok = ~np.isnan(y)
    assert np.sqrt(np.mean((fitted[ok] - y[ok]) ** 2)) < 0.5
    assert out["trend"].iloc[-1] == pytest.approx(40 + 0.05 * (len(future) - 1), rel=0.02)
    assert (out["yhat_upper"] >= out["yhat"]).all() and (out["yhat_lower"] <= out["yhat"]).all()


def test_tuning_picks_a_grid_point_per_product(spark):
    rng = np.random.default_rng(5)
    rows = []
    for pid in (7, 8):
        for i in range(260):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
            y = None if i % 17 == 3 else int(max(0, round(20 + 0.02 * i * pid + 3 * np.sin(i) + rng.normal())))
            rows.append((pid, day, y))
    # A short series has no backtest fold and keeps the default flexibility.
    rows += [(9, dt.date(2024, 1, 1) + dt.timedelta(days=i), 5 + i % 3) for i in range(40)]
    calendar = spark.createDataFrame(rows, "product_id BIGINT, ds DATE, y BIGINT")
    holdout = pr.forecast_holdout(calendar)
    scores = pr.grid_scores(holdout).collect()
    assert {(r.product_id, r.grid_index) for r in scores} == {(p, g) for p in (7, 8) for g in range(25)}
    tuned = pr.tune_forecast(holdout)
    per = tuned.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("ds").alias("last"),
        F.first("grid_index", ignorenulls=True).alias("grid"),
        F.first("changepoint_scale").alias("cps")).collect()
    per = {r.product_id: r for r in per}
    assert per[7].n == 260 + 20 and per[7].grid is not None
    assert per[9].grid is None and per[9].cps == pr.DEFAULT_CHANGEPOINT_SCALE
    best = {r.product_id: r for r in pr.best_params(pr.grid_scores(holdout)).collect()}
    for pid in (7, 8):
        low = min(r.rmse for r in scores if r.product_id == pid)
        assert best[pid].rmse == pytest.approx(low)


def test_recommendations_keep_every_candidate(spark, sf001):
    rec = catalog.price_recommendations(spark, sf001)
    cands = catalog.pricing_candidates(spark, sf001)
    assert sorted(r.product_id for r in rec.select("product_id").collect()) == sorted(
        r.product_id for r in cands.select("product_id").collect())
    # Every candidate has a tuned model, also those that sold few items.
    assert rec.where(F.col("changepoint_scale").isNull() | F.col("test_rmse").isNull()).count() == 0
    assert cands.where(~F.col("forecast")).count() > 0
