"""Pricing: from item sales and the daily price snapshot to a recommended
price per product.

Flow: candidate products with enough price variation -> units per product,
day and price -> a dense daily sales calendar -> a 20-day holdout -> a demand
trend per product (the tuned trend model in the full job, a seven-row moving
average as the fixed stand-in) -> runs of one price and the current run ->
log-log elasticity of the trend on price with its t-based interval -> the
profit-maximising price under a constant-elasticity demand curve.

Scale notes. Item rows are the only large input. They are reduced to one row
per (product, day) with partial aggregation *before* any join with prices,
so the price join and everything after it works on product x calendar-day
sized tables: a product holding a third of all items is still at most one
row per day. Per-product windows (runs, moving averages, holdout ranks) and
the grouped model fits therefore see at most one calendar of rows each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.distributions import t_critical, t_p_value
from marketlens.operators.forecast import TrendModels, fit_and_predict
from marketlens.operators.relational import first_per_key
from marketlens.session import materialise

MONEY_SUM = "DECIMAL(28,2)"

PRICING_START = "2023-06-01"
PRICING_END = "2025-06-30"
# Item days after this date count as the recent (last 30 days) sales.
RECENT_AFTER = "2025-05-31"
CANDIDATE_CLASS = "eyeframe"
# Order types whose items do not count towards candidate volume.
EXCLUDED_ORDER_TYPES = (
    "bulk_franchise", "marketplace", "trial_followup", "home_trial", "trial_service",
    "wholesale", "franchise_counter", "shop_in_shop", "service_visit",
)
PRICED_RANGE_TYPES = ("Core", "Continuity", "Sizing")
# A product needs this many distinct prices in the window to estimate a slope.
PRICE_COUNTS = (4, 5)
FORECAST_MIN_ITEMS = 8800

COST_LEDGERS = (1, 2)
COST_REMARK = "sale"
COST_CURRENCY = "INR"

HOLDOUT_DAYS = 20
FOLD_HORIZON = 20
FOLD_PERIOD = 10
# Initial training span of a backtest: long when the series has enough rows.
LONG_INITIAL_DAYS, SHORT_INITIAL_DAYS, LONG_INITIAL_MIN_ROWS = 200, 150, 230
MOVING_AVERAGE_ROWS = 7
# The last price run is the current one only when it is longer than this.
CURRENT_RUN_MIN_ROWS = 10
MIN_FIT_ROWS = 3
CONFIDENCE = 0.95

# Flexibility grid searched per product: slope-change prior scales by
# seasonality prior scales, in grid order (ties go to the earlier point).
CHANGEPOINT_SCALES = (0.001, 0.01, 0.1, 0.3, 0.5)
SEASONALITY_SCALES = (0.01, 0.1, 1.0, 5.0, 10.0)
DEFAULT_CHANGEPOINT_SCALE = 0.05
DEFAULT_SEASONALITY_SCALE = 10.0


def _ts(day: str) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def _item_days(order_items: DataFrame, start: str, end: str) -> DataFrame:
    """Items created on days ``start`` to ``end`` (inclusive), with their day.

    The window is stated on the raw timestamp so the Parquet scan can skip
    row groups outside it.
    """
    in_window = (F.col("created_at") >= _ts(start)) & (
        F.col("created_at") < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz"))
    return order_items.where(in_window).withColumn("item_day", F.to_date("created_at"))


def day_prices(price_history: DataFrame) -> DataFrame:
    """Distinct non-null (product, day, price) rows of the daily price snapshot.

    A day carrying two prices keeps both: an item sold that day counts once
    at each price, as the snapshot cannot say which one applied. Use
    :func:`price_conflicts` to quarantine such days first.
    """
    return (price_history.where(F.col("price").isNotNull())
            .select("product_id", F.col("snapshot_date").alias("item_day"), "price")
            .distinct())


def price_conflicts(price_history: DataFrame) -> DataFrame:
    """Days of each product's snapshot span that cannot give a single price.

    ``missing``: no row; ``conflict``: two or more distinct prices;
    ``null_price``: rows with only null prices. Clean days give no row.
    """
    per_day = price_history.groupBy("product_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("price")).alias("prices"))
    span = price_history.groupBy("product_id").agg(
        F.min("snapshot_date").alias("_first"), F.max("snapshot_date").alias("_last"))
    days = span.select("product_id", F.explode(F.sequence("_first", "_last")).alias("snapshot_date"))
    joined = days.join(per_day, ["product_id", "snapshot_date"], "left")
    n_prices = F.size(F.coalesce("prices", F.array().cast("array<decimal(18,2)>")))
    issue = (F.when(F.col("rows").isNull(), "missing")
             .when(n_prices >= 2, "conflict")
             .when(n_prices == 0, "null_price"))
    return joined.select(
        "product_id", "snapshot_date", issue.alias("issue"),
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        F.coalesce("prices", F.array().cast("array<decimal(18,2)>")).alias("prices"),
    ).where(F.col("issue").isNotNull())


def single_day_prices(price_history: DataFrame) -> DataFrame:
    """The snapshot without its conflicting days: at most one price per product and day."""
    prices = day_prices(price_history)
    conflicts = price_conflicts(price_history).where(F.col("issue") == "conflict").select(
        "product_id", F.col("snapshot_date").alias("item_day"))
    return prices.join(conflicts, ["product_id", "item_day"], "left_anti")


# ---------------------------------------------------------------- candidates and series

def pricing_candidates(order_items: DataFrame, retail_orders: DataFrame, products: DataFrame,
                       prices: DataFrame, start: str = PRICING_START, end: str = PRICING_END,
                       recent_after: str = RECENT_AFTER,
                       min_items: int = FORECAST_MIN_ITEMS) -> DataFrame:
    """Products of the candidate class with 4 or 5 prices in the window.

    ``prices`` is :func:`day_prices` (or :func:`single_day_prices`). Volume
    share is each product's share of all eligible item-price rows, taken
    before products are filtered; ``forecast`` marks those over ``min_items``.
    """
    kept_orders = retail_orders.where(
        F.col("order_type").isNotNull() & ~F.col("order_type").isin(*EXCLUDED_ORDER_TYPES)
    ).select("order_id")
    items = (_item_days(order_items, start, end)
             .where(F.col("classification") == CANDIDATE_CLASS)
             .select("order_id", "product_id", "item_day", "net_revenue")
             .join(kept_orders, "order_id", "left_semi"))
    per_day = items.groupBy("product_id", "item_day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("net_revenue").alias("_sales"))
    priced = per_day.join(prices, ["product_id", "item_day"])
    recent = F.col("item_day") > F.lit(recent_after).cast("date")
    per_product = priced.groupBy("product_id").agg(
        F.sum("_n").cast("bigint").alias("items"),
        F.count_distinct("price").alias("distinct_prices"),
        F.sum("_sales").cast(MONEY_SUM).alias("net_sales"),
        F.coalesce(F.sum(F.when(recent, F.col("_n"))), F.lit(0)).cast("bigint").alias("items_30d"),
        F.sum(F.when(recent, F.col("_sales"))).cast(MONEY_SUM).alias("sales_30d"),
    )
    # One-row total, joined on a constant key; its size is fixed at one row.
    total = per_product.agg(F.sum("items").alias("_total")).withColumn("_k", F.lit(1))
    shared = per_product.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").withColumn(
        "volume_share", F.try_divide(F.col("items") * F.lit(100.0), F.col("_total")))
    ranges = products.select("product_id", "range_type")
    return (shared.join(ranges, "product_id")
            .where(F.col("range_type").isin(*PRICED_RANGE_TYPES)
                   & F.col("distinct_prices").isin(*PRICE_COUNTS))
            .select("product_id", "range_type", "items", "distinct_prices", "net_sales",
                    "items_30d", "sales_30d", "volume_share",
                    (F.col("items") > F.lit(min_items)).alias("forecast")))


def daily_units(order_items: DataFrame, prices: DataFrame, candidates: DataFrame,
                start: str = PRICING_START, end: str = PRICING_END) -> DataFrame:
    """Items per candidate product, day and price (all order types and classes)."""
    keep = candidates.select("product_id").distinct()
    items = (_item_days(order_items, start, end).select("product_id", "item_day")
             .join(keep, "product_id", "left_semi"))
    per_day = items.groupBy("product_id", "item_day").agg(F.count(F.lit(1)).alias("units"))
    return per_day.join(prices, ["product_id", "item_day"]).select(
        "product_id", F.col("item_day").alias("order_date"), "price", "units")


def average_cost(products: DataFrame, candidates: DataFrame, since: str = RECENT_AFTER) -> DataFrame:
    """Mean recent sale cost per candidate product over both cost ledgers."""
    line = F.col("_line")
    lines = (products.join(candidates.select("product_id"), "product_id", "left_semi")
             .select("product_id", F.explode("cost_lines").alias("_line"))
             .where(line["ledger"].isin(*COST_LEDGERS) & (line["remark"] == COST_REMARK)
                    & (line["currency"] == COST_CURRENCY)
                    & (line["entry_date"] > F.lit(since).cast("date"))
                    & line["cost"].isNotNull()))
    return lines.groupBy("product_id").agg(
        F.avg(line["cost"]).cast("double").alias("avg_cost"), F.count(F.lit(1)).alias("lines"))


def sales_calendar(units: DataFrame) -> DataFrame:
    """One row per product and day from its first to last sale; ``y`` is null on gap days."""
    daily = units.groupBy("product_id", F.col("order_date").alias("ds")).agg(
        F.sum("units").cast("bigint").alias("y"))
    span = daily.groupBy("product_id").agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    days = span.select("product_id", F.explode(F.sequence("_first", "_last")).alias("ds"))
    return days.join(daily, ["product_id", "ds"], "left")


def forecast_holdout(calendar: DataFrame, test_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Split each product's calendar: its latest ``test_days`` rows are the test period."""
    w = Window.partitionBy("product_id").orderBy(F.col("ds").desc())
    return calendar.withColumn(
        "split", F.when(F.row_number().over(w) <= test_days, "test").otherwise("train"))


def moving_average_forecast(calendar: DataFrame, rows: int = MOVING_AVERAGE_ROWS) -> DataFrame:
    """The stand-in forecast: mean of the non-null ``y`` over each calendar row and
    the ``rows - 1`` rows before it (null when all are null); trend = the same value."""
    w = Window.partitionBy("product_id").orderBy("ds").rowsBetween(-(rows - 1), 0)
    return calendar.select("product_id", "ds", F.avg("y").over(w).alias("yhat")).withColumn(
        "trend", F.col("yhat"))


def backtest_folds(holdout: DataFrame, horizon: int = FOLD_HORIZON,
                   period: int = FOLD_PERIOD) -> DataFrame:
    """Rolling-origin cutoffs per product over its training rows.

    The first cutoff is ``horizon`` days before the last training day, then
    every ``period`` days earlier while an initial span (200 days, or 150 for
    series under 230 rows) remains before it. Fold 1 is the latest cutoff.
    """
    train = holdout.where(F.col("split") == "train").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    initial = F.when(F.col("_n") >= LONG_INITIAL_MIN_ROWS, LONG_INITIAL_DAYS).otherwise(
        SHORT_INITIAL_DAYS)
    top = F.date_sub("_last", horizon)
    floor_day = F.date_add("_first", initial)
    spans = train.select("product_id", top.alias("_top"), floor_day.alias("_floor")).where(
        F.col("_top") >= F.col("_floor"))
    steps = F.floor(F.datediff("_top", "_floor") / F.lit(period)).cast("int")
    folds = spans.select("product_id", "_top", F.explode(F.sequence(F.lit(0), steps)).alias("_i"))
    cutoff = F.date_sub("_top", F.col("_i") * F.lit(period))
    return folds.select(
        "product_id", (F.col("_i") + 1).cast("int").alias("fold"), cutoff.alias("cutoff"),
        F.date_add(cutoff, 1).alias("test_start"), F.date_add(cutoff, horizon).alias("test_end"))


def backtest_metrics(calendar: DataFrame, folds: DataFrame, horizon: int = FOLD_HORIZON,
                     rows: int = MOVING_AVERAGE_ROWS) -> DataFrame:
    """Error by horizon of the moving-average forecast made at each fold's cutoff."""
    at_cutoff = moving_average_forecast(calendar, rows).where(F.col("yhat").isNotNull()).select(
        "product_id", F.col("ds").alias("cutoff"), F.col("yhat").alias("_f"))
    made = folds.join(at_cutoff, ["product_id", "cutoff"])
    pairs = (made.select("product_id", "cutoff", "_f",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
             .withColumn("ds", F.date_add("cutoff", F.col("horizon")))
             .join(calendar.where(F.col("y").isNotNull()).select("product_id", "ds", "y"),
                   ["product_id", "ds"]))
    err = F.col("_f") - F.col("y")
    return pairs.groupBy("product_id", "horizon").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.col("y") > 0, F.abs(err) / F.col("y"))).alias("mape"),
    ).withColumn("horizon", F.col("horizon").cast("int"))


def naive_forecast(holdout: DataFrame) -> DataFrame:
    """Previous row's ``y`` as the forecast, within each product and split."""
    w = Window.partitionBy("product_id", "split").orderBy("ds")
    return (holdout.withColumn("yhat", F.lag("y").over(w))
            .where(F.col("y").isNotNull() & F.col("yhat").isNotNull())
            .select("product_id", "ds", "split", "y", "yhat"))


def _split_errors(prefix: str, split: str, with_mape: bool) -> list[Column]:
    on = (F.col("_src") == F.lit(prefix)) & (F.col("split") == split)
    err = F.col("_yhat") - F.col("y")
    rmse = F.sqrt(F.avg(F.when(on, err * err)))
    mean_y = F.avg(F.when(on, F.col("y").cast("double")))
    name = f"{'naive_' if prefix == 'naive' else ''}{split}"
    cols = [rmse.alias(f"{name}_rmse")]
    if with_mape:
        cols.append(F.avg(F.when(on & (F.col("y") > 0), F.abs(err) / F.col("y"))).alias(f"{name}_mape"))
    cols.append(F.when(mean_y != 0, rmse / mean_y).alias(f"{name}_ratio"))
    return cols


def forecast_errors(holdout: DataFrame, forecast: DataFrame, naive: DataFrame) -> DataFrame:
    """Train and test RMSE, MAPE and RMSE / mean(y) per product, for a forecast
    (floored at 0) and for the naive previous-day baseline (no MAPE)."""
    floor0 = F.when(F.col("yhat") < 0, F.lit(0.0)).otherwise(F.col("yhat").cast("double"))
    model = (holdout.join(forecast.select("product_id", "ds", "yhat"), ["product_id", "ds"])
             .where(F.col("y").isNotNull() & F.col("yhat").isNotNull())
             .select("product_id", "split", "y", floor0.alias("_yhat"), F.lit("model").alias("_src")))
    base = naive.select("product_id", "split", "y", floor0.alias("_yhat"), F.lit("naive").alias("_src"))
    both = model.unionByName(base)
    return both.groupBy("product_id").agg(
        *_split_errors("model", "train", True), *_split_errors("model", "test", True),
        *_split_errors("naive", "train", False), *_split_errors("naive", "test", False))


def demand_baseline(units: DataFrame, forecast: DataFrame) -> DataFrame:
    """Units and price of each sale row with the demand trend and forecast of its day."""
    f = forecast.select("product_id", F.col("ds").alias("order_date"),
                        F.col("trend").cast("double").alias("trend"),
                        F.col("yhat").cast("double").alias("yhat"))
    return units.join(f, ["product_id", "order_date"]).select(
        "product_id", "order_date", "price", "units", "trend", "yhat")


# ---------------------------------------------------------------- prices and elasticity

def _numbered_runs(units: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("order_date", "price")
    prev = F.lag("price").over(w)
    changed = F.when(prev.isNotNull() & ~F.col("price").eqNullSafe(prev), 1).otherwise(0)
    running = Window.partitionBy("product_id").orderBy("order_date", "price").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (units.withColumn("_chg", changed)
            .withColumn("run", (F.lit(1) + F.sum("_chg").over(running)).cast("int")).drop("_chg"))


def price_runs(units: DataFrame) -> DataFrame:
    """Number runs of one price over each product's rows ordered by day, then price."""
    return _numbered_runs(units).select("product_id", "order_date", "price", "run")


def price_change_effect(units: DataFrame, fits: DataFrame) -> DataFrame:
    """How daily units moved at each real price change, beside the fitted elasticity.

    One row per product and price run except its first. Units per day count only
    days with a sale. A ratio whose divisor is 0 is null.
    """
    runs = _numbered_runs(units).groupBy("product_id", "run").agg(
        F.min("order_date").alias("first_day"), F.max("price").alias("price"),
        (F.sum("units").cast("double") / F.countDistinct("order_date")).alias("units_per_day"))
    before = Window.partitionBy("product_id").orderBy("run")
    changes = runs.withColumns({"previous_price": F.lag("price").over(before),
                                "previous_units_per_day": F.lag("units_per_day").over(before)}).where("run > 1")

    def change(now: str, earlier: str) -> Column:
        return F.try_divide(F.col(now).cast("double"), F.col(earlier).cast("double")) - 1

    changes = changes.withColumns({"price_change": change("price", "previous_price"),
                                   "units_change": change("units_per_day", "previous_units_per_day")})
    fitted = fits.select("product_id", F.col("elasticity").alias("fitted_elasticity"))
    return changes.join(fitted, "product_id", "left").select(
        "product_id", "run", "first_day", "price", "previous_price", "units_per_day", "previous_units_per_day",
        "price_change", "units_change", F.try_divide("units_change", "price_change").alias("observed_elasticity"),
        "fitted_elasticity")


def current_price(runs: DataFrame, baseline: DataFrame,
                  min_rows: int = CURRENT_RUN_MIN_ROWS) -> DataFrame:
    """The current price run: the last run when longer than ``min_rows``, else the
    one before it whatever its length (the last when it is the only run)."""
    rows = runs.join(baseline, ["product_id", "order_date", "price"])
    per_run = rows.groupBy("product_id", "run").agg(
        F.max("price").alias("price"), F.count(F.lit(1)).alias("rows"),
        F.avg("trend").alias("mean_trend"), F.avg("yhat").alias("mean_yhat"),
        F.avg(F.col("units").cast("double")).alias("mean_units"))
    last = per_run.groupBy("product_id").agg(
        F.max("run").alias("_last"), F.max_by("rows", "run").alias("_last_rows"))
    chosen = (F.when(F.col("_last_rows") > min_rows, F.col("_last"))
              .when(F.col("_last") > 1, F.col("_last") - 1).otherwise(F.col("_last")))
    pick = last.select("product_id", chosen.alias("run"))
    return per_run.join(pick, ["product_id", "run"]).select(
        "product_id", "run", "price", "rows", "mean_trend", "mean_yhat", "mean_units")


def _log_points(baseline: DataFrame) -> DataFrame:
    return baseline.where((F.col("trend") > 0) & (F.col("price") > 0)).select(
        "product_id", F.ln(F.col("price").cast("double")).alias("x"), F.ln("trend").alias("y"))


def price_elasticity(baseline: DataFrame, min_rows: int = MIN_FIT_ROWS) -> DataFrame:
    """Least-squares slope of ln(trend) on ln(price) per product, with R² and adjusted R².

    ``regr_*`` aggregates are single-pass and combine map-side.
    """
    pts = _log_points(baseline)
    fit = pts.groupBy("product_id").agg(
        F.regr_slope("y", "x").alias("elasticity"), F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"), F.count(F.lit(1)).alias("n"))
    fit = fit.where(F.col("n") >= min_rows)
    adj = F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * (F.col("n") - 1) / (F.col("n") - 2)
    return fit.select("product_id", "elasticity",
                      F.when(F.col("elasticity").isNotNull(), F.col("intercept")).alias("intercept"),
                      F.when(F.col("elasticity").isNotNull(), F.col("r2")).alias("r2"),
                      F.when(F.col("elasticity").isNotNull(), adj).alias("adj_r2"), "n")


def elasticity_inference(baseline: DataFrame, fits: DataFrame,
                         confidence: float = CONFIDENCE) -> DataFrame:
    """Standard error, two-sided p-value and interval of each non-null elasticity.

    Sums of squares come from ``regr_sxx``/``regr_syy``/``regr_sxy``; the t
    distribution (absent from Spark SQL) is a vectorised Pandas UDF over one
    row per product.
    """
    sums = _log_points(baseline).groupBy("product_id").agg(
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"))
    rows = fits.where(F.col("elasticity").isNotNull()).select("product_id", "elasticity", "n").join(
        sums, "product_id")
    resid = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    resid = F.when(resid < 0, F.lit(0.0)).otherwise(resid)
    dof = (F.col("n") - 2).cast("double")
    se = F.sqrt(resid / dof / F.col("sxx"))
    rows = rows.withColumns({"se": se, "_dof": dof})
    ok = F.col("se") > 0
    rows = rows.withColumn("t", F.when(ok, F.col("elasticity") / F.col("se")))
    rows = rows.withColumn("_q", F.when(ok, t_critical(0.5 + confidence / 2.0, F.col("_dof"))))
    return rows.select(
        "product_id", "se", "t", t_p_value("t", "_dof").alias("p_value"),
        (F.col("elasticity") - F.col("_q") * F.col("se")).alias("ci_low"),
        (F.col("elasticity") + F.col("_q") * F.col("se")).alias("ci_high"))


def _best_price(p0: Column, e: Column, c: Column) -> Column:
    """argmax over p of (p - c) * demand(p) for demand ~ p0 * (1 + e * (p - p0) / p0)."""
    return F.when(e.isNotNull() & (e != 0) & c.isNotNull(),
                  p0 * (e - F.lit(1.0)) / (F.lit(2.0) * e) + c / F.lit(2.0))


def optimal_price(current: DataFrame, fits: DataFrame, inference: DataFrame,
                  costs: DataFrame) -> DataFrame:
    """Profit-maximising price per product, and the same at both interval ends."""
    rows = (current.select("product_id", F.col("price").cast("double").alias("current_price"))
            .join(fits.select("product_id", "elasticity"), "product_id", "left")
            .join(inference.select("product_id", "ci_low", "ci_high"), "product_id", "left")
            .join(costs.select("product_id", "avg_cost"), "product_id", "left"))
    p0, c = F.col("current_price"), F.col("avg_cost")
    valid = F.coalesce((F.col("elasticity") < 0) & (F.col("ci_high") < 0), F.lit(False))
    return rows.select(
        "product_id", "current_price", "elasticity", "avg_cost",
        _best_price(p0, F.col("elasticity"), c).alias("optimal_price"),
        _best_price(p0, F.col("ci_low"), c).alias("lb_price"),
        _best_price(p0, F.col("ci_high"), c).alias("ub_price"),
        valid.alias("is_valid"))


def profit_uplift(optimal: DataFrame, current: DataFrame) -> DataFrame:
    """Units and profit at the optimal price against the current price."""
    rows = optimal.where(F.col("optimal_price").isNotNull()).join(
        current.select("product_id", F.col("mean_trend").alias("base_units")), "product_id")
    p0, p1, e, c, base = (F.col(n) for n in ("current_price", "optimal_price", "elasticity",
                                             "avg_cost", "base_units"))
    rows = rows.withColumn("change", F.try_divide(p1 - p0, p0))
    rows = rows.withColumns({
        "new_units": base * (F.lit(1.0) + e * F.col("change")),
        "profit_before": (p0 - c) * base,
    })
    rows = rows.withColumn("profit_after", (p1 - c) * F.col("new_units"))
    rows = rows.withColumn("gain", F.col("profit_after") - F.col("profit_before"))
    return rows.select(
        "product_id", "change", "base_units", "new_units", "profit_before", "profit_after", "gain",
        F.when(F.col("profit_before") != 0, F.col("gain") / F.col("profit_before")).alias("gain_frac"))


def best_params(scores: DataFrame) -> DataFrame:
    """Per product, the grid point with the lowest backtest error (ties: grid order)."""
    return first_per_key(scores.where(F.col("rmse").isNotNull()), ["product_id"],
                         [F.col("rmse"), F.col("grid_index")],
                         ["grid_index", "changepoint_scale", "seasonality_scale", "rmse", "folds"])


# ---------------------------------------------------------------- trend model

FORECAST_SCHEMA = ("product_id BIGINT, ds DATE, y BIGINT, trend DOUBLE, weekly DOUBLE, "
                   "yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE, "
                   "changepoint_scale DOUBLE, seasonality_scale DOUBLE")


def _days(values: pd.Series) -> np.ndarray:
    return pd.to_datetime(values).to_numpy().astype("datetime64[D]")


def _forecast_group(horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        days = _days(pdf["ds"])
        y = pd.to_numeric(pdf["y"]).astype(float).to_numpy()
        cps = float(pdf["changepoint_scale"].iloc[0])
        sps = float(pdf["seasonality_scale"].iloc[0])
        out_days = np.arange(days.min(), days.max() + np.timedelta64(horizon + 1, "D"))
        pred = fit_and_predict(days, y, out_days, cps, sps)
        actual = pd.Series(pdf["y"].to_numpy(), index=days).reindex(out_days)
        pred.insert(0, "y", actual.to_numpy())
        pred.insert(0, "ds", out_days.astype("datetime64[D]").astype(object))
        pred.insert(0, "product_id", pdf["product_id"].iloc[0])
        pred["changepoint_scale"] = cps
        pred["seasonality_scale"] = sps
        pred["y"] = pd.array(pred["y"], dtype="Int64")
        return pred
    return run


def trend_forecast(series: DataFrame, params: DataFrame | None = None, horizon: int = FOLD_HORIZON,
                   changepoint_scale: float = DEFAULT_CHANGEPOINT_SCALE,
                   seasonality_scale: float = DEFAULT_SEASONALITY_SCALE) -> DataFrame:
    """Fit the additive trend-plus-weekly model per product on its non-null ``y``
    and predict every day of its series plus ``horizon`` days beyond it.

    ``params`` (product_id, changepoint_scale, seasonality_scale) sets each
    product's flexibility; products without a row use the defaults. Each
    product's series is one group: groups are bounded by the calendar, so the
    job scales with the number of products.
    """
    rows = series.select("product_id", "ds", "y")
    if params is None:
        rows = rows.withColumns({"changepoint_scale": F.lit(float(changepoint_scale)),
                                 "seasonality_scale": F.lit(float(seasonality_scale))})
    else:
        rows = rows.join(params.select("product_id", "changepoint_scale", "seasonality_scale"),
                         "product_id", "left").na.fill(
            {"changepoint_scale": float(changepoint_scale),
             "seasonality_scale": float(seasonality_scale)})
    return rows.groupBy("product_id").applyInPandas(_forecast_group(horizon), FORECAST_SCHEMA)


SCORE_SCHEMA = ("product_id BIGINT, grid_index INT, changepoint_scale DOUBLE, "
                "seasonality_scale DOUBLE, rmse DOUBLE, folds BIGINT")


def _score_group(horizon: int):
    grid = np.array([(c, s) for c in CHANGEPOINT_SCALES for s in SEASONALITY_SCALES], float)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        days = _days(pdf["ds"])
        y = pd.to_numeric(pdf["y"]).astype(float).to_numpy()
        sold = ~np.isnan(y)
        errors, folds = [], 0
        for cutoff in _days(pd.Series(pdf["cutoffs"].iloc[0])):
            known, ahead = sold & (days <= cutoff), sold & (days > cutoff) & (days <= cutoff + np.timedelta64(horizon, "D"))
            if known.sum() > 1 and ahead.any():
                folds += 1
                errors.append(TrendModels(days[known], y[known], *grid.T).predict_all(days[ahead]) - y[ahead])
        rmse = np.sqrt(np.mean(np.hstack(errors) ** 2, axis=1)) if errors else np.full(len(grid), np.nan)
        return pd.DataFrame({"product_id": pdf["product_id"].iloc[0], "grid_index": np.arange(len(grid)),
                             "changepoint_scale": grid[:, 0], "seasonality_scale": grid[:, 1], "rmse": rmse, "folds": folds})
    return run


def grid_scores(holdout: DataFrame, horizon: int = FOLD_HORIZON, period: int = FOLD_PERIOD) -> DataFrame:
    """Backtest RMSE of every grid point per product over its rolling-origin folds.

    Each product is one group holding one training series and its fold cutoffs.
    A fold's matrices are built once and serve all grid points.
    """
    train = holdout.where(F.col("split") == "train").select("product_id", "ds", "y")
    cutoffs = backtest_folds(holdout, horizon, period).groupBy("product_id").agg(
        F.collect_list("cutoff").alias("cutoffs"))
    return train.join(cutoffs, "product_id").groupBy("product_id").applyInPandas(_score_group(horizon), SCORE_SCHEMA)


def tune_forecast(holdout: DataFrame, horizon: int = FOLD_HORIZON, period: int = FOLD_PERIOD) -> DataFrame:
    """Pick each product's grid point by lowest backtest RMSE, refit on its
    training rows and forecast the whole series plus ``horizon`` days.

    Products without a usable fold keep the default flexibility.
    """
    best = best_params(grid_scores(holdout, horizon, period))
    train = holdout.where(F.col("split") == "train")
    # Predict over every calendar day (test days included) from the
    # train-only fit: extend by the holdout length plus the horizon.
    span = holdout.groupBy("product_id").agg(F.max("ds").alias("_end"))
    full = trend_forecast(train, best, horizon=HOLDOUT_DAYS + horizon)
    out = (full.join(span, "product_id")
           .where(F.col("ds") <= F.date_add("_end", horizon))
           .drop("_end", "y")
           .join(holdout.select("product_id", "ds", "y", "split"), ["product_id", "ds"], "left")
           .join(best.select("product_id", "grid_index", F.col("rmse").alias("backtest_rmse")),
                 "product_id", "left"))
    return out.select("product_id", "ds", "y", F.coalesce("split", F.lit("future")).alias("split"),
                      "trend", "weekly", "yhat", "yhat_lower", "yhat_upper",
                      "changepoint_scale", "seasonality_scale", "grid_index", "backtest_rmse")


# ---------------------------------------------------------------- whole job

def price_recommendations(order_items: DataFrame, retail_orders: DataFrame, products: DataFrame,
                          price_history: DataFrame, start: str = PRICING_START,
                          end: str = PRICING_END, recent_after: str = RECENT_AFTER,
                          min_items: int = FORECAST_MIN_ITEMS) -> DataFrame:
    """Recommended price per candidate product, with expected profit and fit statistics.

    Conflicting snapshot days are quarantined before prices are joined.
    Every candidate gets the tuned trend model, however few items it sold. The small per-day tables (units, forecasts) are materialised
    once, since every later step reads them.
    """
    prices = single_day_prices(price_history)
    candidates = materialise(pricing_candidates(order_items, retail_orders, products, prices,
                                                start, end, recent_after, min_items))
    units = materialise(daily_units(order_items, prices, candidates, start, end))
    calendar = sales_calendar(units)
    holdout = forecast_holdout(calendar)
    forecast = materialise(tune_forecast(holdout).where(F.col("split") != "future").select(
        "product_id", "ds", "trend", "yhat", "changepoint_scale", "seasonality_scale"))
    baseline = materialise(demand_baseline(units, forecast))
    current = current_price(price_runs(units), baseline)
    fits = price_elasticity(baseline)
    inference = elasticity_inference(baseline, fits)
    costs = average_cost(products, candidates, recent_after)
    optimal = optimal_price(current, fits, inference, costs)
    uplift = profit_uplift(optimal, current)
    errors = forecast_errors(holdout, forecast, naive_forecast(holdout))
    model = forecast.groupBy("product_id").agg(
        F.first("changepoint_scale", ignorenulls=True).alias("changepoint_scale"),
        F.first("seasonality_scale", ignorenulls=True).alias("seasonality_scale"))
    return (candidates.select("product_id", "range_type", "items", "distinct_prices",
                              "volume_share", "items_30d", "sales_30d")
            .join(model, "product_id", "left")
            .join(current.select("product_id", F.col("run").alias("current_run"),
                                 F.col("rows").alias("current_run_rows")), "product_id", "left")
            .join(optimal, "product_id", "left")
            .join(fits.select("product_id", "intercept", "r2", "adj_r2", F.col("n").alias("fit_rows")),
                  "product_id", "left")
            .join(inference, "product_id", "left")
            .join(uplift, "product_id", "left")
            .join(errors.select("product_id", "train_rmse", "test_rmse", "test_mape", "test_ratio",
                                "naive_test_rmse", "naive_test_ratio"), "product_id", "left"))
