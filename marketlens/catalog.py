"""Named jobs over a folder of input tables.

Each function takes ``(spark, base)`` where ``base`` is the folder holding the
input Parquet tables, reads what it needs with declared schemas and returns
the result DataFrame. Report dates default to ``AS_OF``; pass another date to
run for a different day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import campaigns as cp
from marketlens.plans import customers as cu
from marketlens.plans import hotel_accounts as ha
from marketlens.plans import hotel_quality as hq
from marketlens.plans import hotel_reports as hr
from marketlens.plans import lookalike as la
from marketlens.plans import pricing as pr
from marketlens.plans import profiling as pf
from marketlens.plans import report_history as rh
from marketlens.plans import sales_analysis as sa
from marketlens.plans import segments as sg
from marketlens.operators.stats import stratified_split
from marketlens.session import materialise, new_folder
from marketlens.sources.keyed import KeyedTable
from marketlens.sources.sinks import write_csv
from marketlens.tables import Tables

AS_OF = "2025-07-01"


# ---------------------------------------------------------------- hotel reports

def daily_sales(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hr.daily_sales(t.hotel_bookings, t.hotels)


def daily_visits(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hr.daily_visits(t.hotel_visits, t.hotels)


def pnl_detail(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return hr.pnl_detail(t.hotel_bookings, t.hotels, as_of)


def city_bookings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hr.city_bookings(t.hotel_bookings, t.hotels)


def city_visits(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hr.city_visits(t.hotel_visits, t.hotels)


def nps_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hr.nps_counts(t.guest_surveys, t.hotels)


def rating_production(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hr.rating_production(t.hotel_bookings, t.hotels)


def nps_by_period(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hr.nps_by_period(hr.nps_counts(t.guest_surveys, t.hotels))


def city_conversion(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return hr.city_conversion(hr.city_bookings(t.hotel_bookings, t.hotels),
                              hr.city_visits(t.hotel_visits, t.hotels), as_of)


def cluster_snapshot(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return hr.cluster_snapshot(t.hotel_bookings, t.hotel_visits, t.hotels, as_of)


def rating_run_rate(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hr.rating_run_rate(hr.rating_production(t.hotel_bookings, t.hotels))


# ---------------------------------------------------------------- feed checks

def booking_upsert(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Current bookings: the feed merged into the table in ``folder`` or a new one."""
    table = hq.booking_table(spark, folder or new_folder(spark, "bookings"))
    table.merge(Tables(spark, base).hotel_bookings)
    return table.read().drop("status")


def booking_restatement(spark: SparkSession, base: str, load_start: str = "2025-06-24") -> DataFrame:
    """Bookings ingested before ``load_start`` are stored; later ones are merged in as one load."""
    feed, late = Tables(spark, base).hotel_bookings, F.col("ingested_at") >= F.lit(load_start).cast("timestamp_ntz")
    table = hq.booking_table(spark, new_folder(spark, "bookings"))
    for load in (feed.where(~late), feed.where(late)):
        table.merge(load)
    return hq.booking_restatement(*map(table.read, table.versions()))


def _quarantined(spark: SparkSession, checked: DataFrame) -> DataFrame:
    """Write clean and failing rows to a table each, and read the failing ones back."""
    store = new_folder(spark, "checked")
    hq.split_checked(checked, f"{store}/clean", f"{store}/quarantine")
    return spark.read.parquet(f"{store}/quarantine")


def booking_validation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return _quarantined(spark, hq.booking_checks(t.hotel_bookings, t.hotels)).select(
        "booking_id", "brand", "hotel_id", "booking_date", "reason")


def survey_validation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return _quarantined(spark, hq.survey_checks(t.guest_surveys, t.hotels)).select(
        "response_id", "brand", "hotel_id", "response_date", "score", "reason")


def booked_travelled_nights(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return hq.booked_travelled_nights(Tables(spark, base).hotel_bookings, as_of)


def inactive_hotels(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return hq.inactive_hotels(t.hotels, t.hotel_bookings, t.hotel_visits, as_of)


def hotel_scorecard(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return ha.hotel_scorecard(t.hotels, t.hotel_bookings, t.hotel_visits, t.guest_surveys, as_of)


def month_to_date_growth(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return ha.month_to_date_growth(daily_sales(spark, base), as_of)


def report_history(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Store the reports of all days, run yesterday again, and sum up what is stored."""
    store, today = new_folder(spark, "reports"), dt.date.fromisoformat(as_of)
    yesterday = today - dt.timedelta(days=1)
    rh.run_reports(spark, base, store, today)
    rh.run_reports(spark, base, store, today, yesterday, yesterday)
    return rh.stored_totals(spark, store)


def landed_visit_files(spark: SparkSession, base: str) -> DataFrame:
    return hq.landed_visit_files(Tables(spark, base).hotel_visits)


def late_survey_gap(spark: SparkSession, base: str) -> DataFrame:
    return hq.late_survey_gap(Tables(spark, base).guest_surveys)


def hotel_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return hq.hotel_key_conflicts(Tables(spark, base).hotels)


def sales_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hq.sales_reconciliation(t.hotel_bookings, hr.daily_sales(t.hotel_bookings, t.hotels))


# ---------------------------------------------------------------- customer feature table

WINDOW_END = "2025-06-30"


def order_item_base(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, base)
    return cu.order_item_base(t.retail_orders, t.order_items, t.order_returns, end)


def latest_returns(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cu.latest_returns(t.order_returns, t.retail_orders)


def ticket_contacts(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, base)
    rows = cu.base_rows(t.retail_orders, t.order_items, t.order_returns, end)
    return cu.ticket_contacts(rows, t.service_cases)


def latest_csat(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cu.latest_csat(t.service_cases, t.retail_orders)


def mean_csat(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cu.mean_csat(t.service_cases, t.retail_orders)


def order_nps(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    return cu.order_nps(Tables(spark, base).retail_orders, end).drop("created_at")


def latest_nps(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, base)
    return cu.latest_nps(t.retail_orders, t.order_items, t.order_returns, end)


def order_summary(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, base)
    return cu.order_summary(cu.base_rows(t.retail_orders, t.order_items, t.order_returns, end))


def return_summary(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, base)
    rows = cu.base_rows(t.retail_orders, t.order_items, t.order_returns, end)
    return cu.return_summary(rows, cu.latest_returns(t.order_returns, t.retail_orders))


def cancellation_summary(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, base)
    rows = cu.base_rows(t.retail_orders, t.order_items, t.order_returns, end)
    return cu.cancellation_summary(rows, t.order_items)


def discount_summary(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, base)
    return cu.discount_summary(cu.base_rows(t.retail_orders, t.order_items, t.order_returns, end))


def exchange_summary(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, base)
    rows = cu.base_rows(t.retail_orders, t.order_items, t.order_returns, end)
    return cu.exchange_summary(rows, t.order_returns)


def customer_location(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, base)
    return cu.customer_location(t.retail_orders, t.stores, end)


def customer_360(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, base)
    return cu.customer_360(t.retail_orders, t.order_items, t.order_returns, t.service_cases, t.stores, end)


def behaviour_flags(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    return cu.behaviour_flags(customer_360(spark, base, end))


def behaviour_ratios(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    return cu.behaviour_ratios(customer_360(spark, base, end))


# ---------------------------------------------------------------- sales analysis

def _item_rows(spark: SparkSession, base: str, end: str, months: int = cu.WINDOW_MONTHS) -> DataFrame:
    t = Tables(spark, base)
    return cu.base_rows(t.retail_orders, t.order_items, t.order_returns, end, months)


def cohort_retention(spark: SparkSession, base: str, first: str = "2023-06-01", end: str = WINDOW_END) -> DataFrame:
    """Cohorts of the customers who first ordered from ``first`` up to ``end``."""
    start, last = dt.date.fromisoformat(first), dt.date.fromisoformat(end)
    months = 12 * (last.year - start.year) + last.month - start.month + 1
    return sa.cohort_retention(_item_rows(spark, base, end, months), start, last)


def product_profit(spark: SparkSession, base: str, after: str = "2023-12-30", end: str = WINDOW_END) -> DataFrame:
    """Profit of the eighteen months up to ``end``, with the costs entered after ``after``."""
    t = Tables(spark, base)
    return sa.product_profit(_item_rows(spark, base, end), cu.latest_returns(t.order_returns, t.retail_orders), t.products,
                             dt.date.fromisoformat(after), dt.date.fromisoformat(end))


def product_recommendations(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    return sa.product_recommendations(_item_rows(spark, base, end), Tables(spark, base).products)


# ---------------------------------------------------------------- customer profiling

def _matrix(spark: SparkSession, base: str, end: str) -> DataFrame:
    return pf.behaviour_matrix(customer_360(spark, base, end))


def behaviour_matrix(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    return _matrix(spark, base, end)


def approx_winsor_bounds(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    return pf.approx_winsor_bounds(customer_360(spark, base, end))


def stratified_holdout(spark: SparkSession, base: str, end: str = WINDOW_END, seed: int = 7) -> DataFrame:
    return pf.stratified_holdout(_matrix(spark, base, end), seed)


def _fitted_pca(spark: SparkSession, base: str, end: str):
    matrix = materialise(_matrix(spark, base, end))
    return matrix, pf.fit_pca(matrix)


def behaviour_pca_variance(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    matrix, model = _fitted_pca(spark, base, end)
    return pf.pca_variance(matrix, model)


def pca_loadings(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    _, model = _fitted_pca(spark, base, end)
    return pf.pca_loadings(spark, model)


def behaviour_kmeans(spark: SparkSession, base: str, end: str = WINDOW_END, seed: int = 11) -> DataFrame:
    matrix, model = _fitted_pca(spark, base, end)
    return pf.kmeans_clusters(pf.pca_scores(matrix, model), seed=seed).select("customer_id", "cluster")


def cluster_index(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    rows = _matrix(spark, base, end).withColumn("_class", pf.digit_class("customer_id"))
    return pf.cluster_index(rows, "_class")


def _forest(spark: SparkSession, base: str, end: str, seed: int):
    matrix = materialise(pf.planted_label(_matrix(spark, base, end)))
    split = stratified_split(matrix, "customer_id", "label", 0.7, seed)
    model = pf.fit_forest(split.where(F.col("split") == "train"))
    return split, model


def profile_classifier(spark: SparkSession, base: str, end: str = WINDOW_END, seed: int = 7,
                       model_path: str | None = None) -> DataFrame:
    """Predicted classes; the forest and its accuracy are stored in ``model_path`` or a new folder."""
    split, model = _forest(spark, base, end, seed)
    rows = materialise(pf.predict(model, split).select("customer_id", "split", "label", "predicted"))
    pf.store_forest(model, rows, "label", model_path or new_folder(spark, "classifier"))
    return rows


def feature_importance(spark: SparkSession, base: str, end: str = WINDOW_END, seed: int = 7,
                       csv_path: str | None = None) -> DataFrame:
    _, model = _forest(spark, base, end, seed)
    out = pf.feature_importance(spark, model)
    if csv_path:
        write_csv(out, csv_path)
    return out


def classification_metrics(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    c = F.col("customer_id")
    rows = _matrix(spark, base, end).select(
        F.when(F.substring(c, -2, 1).isin("7", "8", "9"), "test").otherwise("train").alias("split"),
        pf.digit_class(c).alias("actual"), pf.digit_sum_class(c).alias("predicted"))
    return pf.classification_metrics(rows)


def customer_score(spark: SparkSession, base: str, end: str = WINDOW_END,
                   csv_path: str | None = None) -> DataFrame:
    matrix = materialise(_matrix(spark, base, end))
    if csv_path:
        write_csv(pf.score_bounds(matrix), csv_path)
    return pf.customer_score(matrix)


def profile_labels(spark: SparkSession, base: str, end: str = WINDOW_END) -> DataFrame:
    scored = customer_score(spark, base, end).withColumn("class", pf.digit_class("customer_id"))
    return pf.profile_labels(scored, "class").select("customer_id", "class", "score", "profile",
                                                     "profile_name")


PREVIOUS_WINDOW_END = "2024-12-31"


def profile_upsert(spark: SparkSession, base: str, end: str = WINDOW_END,
                   previous_end: str = PREVIOUS_WINDOW_END, folder: str | None = None) -> DataFrame:
    """Customer locations of two windows, merged one after the other into the table in ``folder`` or a new one."""
    t = Tables(spark, base)
    table = KeyedTable(spark, folder or new_folder(spark, "locations"), ["customer_id"])
    for day in (previous_end, end):
        table.merge(cu.customer_location(t.retail_orders, t.stores, day))
    return table.read().select("customer_id", "city", "location_type", "status")


def customer_profiling(spark: SparkSession, base: str, end: str = WINDOW_END, seed: int = 7,
                       store: str | None = None) -> DataFrame:
    """Profiles of the window up to ``end``, merged into those in ``store`` or a new one."""
    store = store or new_folder(spark, "profiling")
    pf.run_profiling(customer_360(spark, base, end), store, seed)
    return pf.profile_table(spark, store).read()


def profile_changes(spark: SparkSession, base: str, end: str = WINDOW_END,
                    previous_end: str = PREVIOUS_WINDOW_END, seed: int = 7) -> DataFrame:
    """Two profiling runs on one store: what the second changed."""
    store = new_folder(spark, "profiling")
    for day in (previous_end, end):
        pf.run_profiling(customer_360(spark, base, day), store, seed)
    return pf.profile_changes(spark, store)


def profile_scoring(spark: SparkSession, base: str, end: str = WINDOW_END,
                    trained_end: str = PREVIOUS_WINDOW_END, model_folder: str | None = None) -> DataFrame:
    """Customers of the window up to ``end``, scored by the model of the window up to
    ``trained_end``, which is stored in ``model_folder`` or a folder of this run."""
    folder = model_folder or new_folder(spark, "scoring-model")
    pf.store_scoring_model(customer_360(spark, base, trained_end), folder)
    return pf.score_with_stored_model(customer_360(spark, base, end), folder)


def voucher_campaign_test(spark: SparkSession, base: str, end: str = WINDOW_END, first_day: str = "2025-06-01",
                          last_day: str = "2025-06-30") -> DataFrame:
    t = Tables(spark, base)
    return cp.voucher_campaign_test(cu.base_rows(t.retail_orders, t.order_items, t.order_returns, end),
                                    first_day, last_day)


# ---------------------------------------------------------------- segments and look-alike

def lifetime_features(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return sg.lifetime_features(Tables(spark, base).customer_snapshot, as_of)


def lifetime_matrix(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return sg.lifetime_matrix(lifetime_features(spark, base, as_of))


def cluster_summary(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    rows = lifetime_features(spark, base, as_of).withColumn(
        "_cluster", (F.substring("customer_id", -1, 1).cast("int") % 4).cast("string"))
    return sg.cluster_summary(rows, "_cluster")


def value_tiers(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    rows = lifetime_features(spark, base, as_of).withColumn(
        "cluster", (F.substring("customer_id", -1, 1).cast("int") % 4).cast("int"))
    return sg.value_tiers(rows).select("customer_id", "segment", "cluster", "tier", "tier_code")


def segment_clustering(spark: SparkSession, base: str, as_of: str = AS_OF, seed: int = 5,
                       summary_path: str | None = None) -> DataFrame:
    return sg.segment_clustering(lifetime_features(spark, base, as_of), seed, summary_path=summary_path)


def buyer_cohorts(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    shares = [f"share_{c}" for c in la.PRODUCT_CATEGORIES]
    return la.buyer_cohorts(sg.lifetime_features(Tables(spark, base).customer_snapshot, as_of, columns=shares))


def _lookalike(spark: SparkSession, base: str, as_of: str) -> la.Lookalike:
    return la.Lookalike(lifetime_features(spark, base, as_of))


def cohort_densities(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return _lookalike(spark, base, as_of).densities()


def binned_cohort_densities(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    job = _lookalike(spark, base, as_of)
    return la.binned_cohort_densities(job.values, job.stats)


def divergence_weights(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return _lookalike(spark, base, as_of).weights()


def target_centre(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    job = _lookalike(spark, base, as_of)
    return la.target_centre(job.stats, job.weights())


def lookalike_similarity(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return la.lookalike_similarity(_lookalike(spark, base, as_of).scored())


def lookalike_scores(spark: SparkSession, base: str, as_of: str = AS_OF,
                     centres_path: str | None = None) -> DataFrame:
    """Scores per customer; the buyer centres are written beside them, to ``centres_path``
    or else to a folder of this run under the shared checkpoint folder."""
    centres_path = centres_path or new_folder(spark, "lookalike-centres")
    return la.lookalike_scores(_lookalike(spark, base, as_of).scored(centres_path))


def lookalike_audience(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return la.lookalike_audience(lookalike_similarity(spark, base, as_of))


# ---------------------------------------------------------------- pricing

PRICING_END = pr.PRICING_END


def _candidates(t: Tables, end: str) -> DataFrame:
    return pr.pricing_candidates(t.order_items, t.retail_orders, t.products,
                                 pr.day_prices(t.price_history), end=end,
                                 recent_after=_days_before(end, 30))


def _days_before(day: str, days: int) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(days=days)).isoformat()


def pricing_candidates(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    return _candidates(Tables(spark, base), end)


def _units(t: Tables, end: str) -> DataFrame:
    return pr.daily_units(t.order_items, pr.day_prices(t.price_history), _candidates(t, end), end=end)


def daily_units(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    return _units(Tables(spark, base), end)


def average_cost(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    t = Tables(spark, base)
    return pr.average_cost(t.products, _candidates(t, end), since=_days_before(end, 30))


def sales_calendar(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    return pr.sales_calendar(_units(Tables(spark, base), end))


def forecast_holdout(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    return pr.forecast_holdout(sales_calendar(spark, base, end))


def trend_forecast(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    return pr.trend_forecast(sales_calendar(spark, base, end))


def backtest_folds(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    return pr.backtest_folds(forecast_holdout(spark, base, end))


def backtest_metrics(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    calendar = sales_calendar(spark, base, end)
    return pr.backtest_metrics(calendar, pr.backtest_folds(pr.forecast_holdout(calendar)))


def tune_forecast(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    return pr.tune_forecast(forecast_holdout(spark, base, end))


def naive_forecast(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    return pr.naive_forecast(forecast_holdout(spark, base, end))


def forecast_errors(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    calendar = sales_calendar(spark, base, end)
    holdout = pr.forecast_holdout(calendar)
    return pr.forecast_errors(holdout, pr.moving_average_forecast(calendar), pr.naive_forecast(holdout))


def _baseline(t: Tables, end: str) -> DataFrame:
    units = _units(t, end)
    return pr.demand_baseline(units, pr.moving_average_forecast(pr.sales_calendar(units)))


def demand_baseline(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    return _baseline(Tables(spark, base), end)


def price_runs(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    return pr.price_runs(daily_units(spark, base, end))


def price_change_effect(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    return pr.price_change_effect(daily_units(spark, base, end), price_elasticity(spark, base, end))


def _current(t: Tables, end: str) -> DataFrame:
    return pr.current_price(pr.price_runs(_units(t, end)), _baseline(t, end))


def current_price(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    return _current(Tables(spark, base), end)


def price_elasticity(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    return pr.price_elasticity(_baseline(Tables(spark, base), end))


def elasticity_inference(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    baseline = _baseline(Tables(spark, base), end)
    return pr.elasticity_inference(baseline, pr.price_elasticity(baseline))


def _optimal(t: Tables, end: str) -> DataFrame:
    baseline = _baseline(t, end)
    fits = pr.price_elasticity(baseline)
    costs = pr.average_cost(t.products, _candidates(t, end), since=_days_before(end, 30))
    return pr.optimal_price(_current(t, end), fits, pr.elasticity_inference(baseline, fits), costs)


def optimal_price(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    return _optimal(Tables(spark, base), end)


def profit_uplift(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    t = Tables(spark, base)
    return pr.profit_uplift(_optimal(t, end), _current(t, end))


def price_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return pr.price_conflicts(Tables(spark, base).price_history)


def price_recommendations(spark: SparkSession, base: str, end: str = PRICING_END) -> DataFrame:
    t = Tables(spark, base)
    return pr.price_recommendations(t.order_items, t.retail_orders, t.products, t.price_history,
                                    end=end, recent_after=_days_before(end, 30))
