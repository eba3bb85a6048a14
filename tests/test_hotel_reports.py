"""Hotel reports and feed checks against their SQL definitions, run in DuckDB
over the same Parquet tables."""

from __future__ import annotations

import pytest

from marketlens import catalog
from tests.oracle import assert_same, oracle_text

HOTEL_QUERIES = [
    "daily_sales", "daily_visits", "pnl_detail", "city_bookings", "city_visits", "nps_counts",
    "rating_production", "nps_by_period", "city_conversion", "cluster_snapshot", "rating_run_rate",
    "booking_upsert", "booking_validation", "landed_visit_files", "late_survey_gap",
    "hotel_key_conflicts", "sales_reconciliation",
]


@pytest.mark.parametrize("name", HOTEL_QUERIES)
def test_matches_sql(spark, sf001, name):
    df = getattr(catalog, name)(spark, sf001)
    assert_same(df, sf001, oracle_text(name))


@pytest.mark.parametrize("name", HOTEL_QUERIES)
def test_odd_rows_match_sql(spark, odd, name):
    df = getattr(catalog, name)(spark, odd)
    assert_same(df, odd, oracle_text(name))
