"""Declared schemas of the input tables and a reader that applies them.

Every job reads through :func:`read_table`, so a changed upstream type fails
loudly at the scan instead of silently changing sums or join keys. Ids that
look numeric but are text (hotel ids, customer phone numbers) stay text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

MONEY = "DECIMAL(18,2)"

SCHEMAS: dict[str, str] = {
    "hotels": (
        "master_code STRING, hotel_id_a STRING, hotel_id_b STRING, hotel_name STRING, city STRING, "
        "state STRING, city_tier STRING, city_type STRING, cluster STRING, star_rating INT, chain STRING, "
        "price_bucket STRING, segment STRING, rating_band STRING, flag_le_1000 INT, flag_gs INT, "
        "flag_alt_accommodation INT"
    ),
    "hotel_bookings": (
        "booking_id BIGINT, brand STRING, hotel_id STRING, hotel_name STRING, booking_date DATE, "
        "checkin DATE, checkout DATE, rooms INT, adults INT, bookings BIGINT, room_nights BIGINT, "
        f"gmv {MONEY}, gross_revenue {MONEY}, selling_price {MONEY}, fee {MONEY}, wallet_amount {MONEY}, "
        "pay_mode STRING, ingested_at TIMESTAMP_NTZ"
    ),
    "hotel_visits": (
        "file_name STRING, loaded_at TIMESTAMP_NTZ, brand STRING, channel STRING, hotel_ref STRING, "
        "visit_date DATE, visits BIGINT, orders BIGINT"
    ),
    "guest_surveys": (
        "response_id BIGINT, brand STRING, hotel_id STRING, responded_at TIMESTAMP_NTZ, score INT, "
        "comment STRING, received_at TIMESTAMP_NTZ"
    ),
    "stores": "store_id STRING, postal_code STRING, city STRING, metropolitan STRING",
    "retail_orders": (
        "order_id BIGINT, customer_id STRING, created_at TIMESTAMP_NTZ, order_type STRING, "
        "inventory_status STRING, order_state STRING, country STRING, include_flag INT, "
        f"net_revenue {MONEY}, gross_revenue {MONEY}, store_id STRING, postal_code STRING, "
        "cancel_type STRING, "
        "survey_answers ARRAY<STRUCT<source: STRING, score: INT, responded_on: DATE>>"
    ),
    "order_items": (
        "item_id BIGINT, order_id BIGINT, product_id BIGINT, brand STRING, classification STRING, "
        f"created_at TIMESTAMP_NTZ, net_revenue {MONEY}, gross_revenue {MONEY}, "
        f"discount STRUCT<grand_total: {MONEY}, shipping: {MONEY}, tax: {MONEY}, "
        f"total_after_discount: {MONEY}, bogo: {MONEY}, store_credit: {MONEY}, voucher: {MONEY}, "
        f"wallet: {MONEY}, wallet_plus: {MONEY}, automatic: {MONEY}, gift_card: {MONEY}>"
    ),
    "order_returns": (
        "return_id BIGINT, order_id BIGINT, item_id BIGINT, exchange_order_id BIGINT, status STRING, "
        "inventory_type STRING, classification STRING, created_at TIMESTAMP_NTZ"
    ),
    "service_cases": (
        "case_id BIGINT, order_id BIGINT, customer_id STRING, opened_at TIMESTAMP_NTZ, channel STRING, "
        "touches BIGINT, csat ARRAY<STRUCT<answer: STRING, responded_at: TIMESTAMP_NTZ>>"
    ),
    "customer_snapshot": (
        "customer_id STRING, ingested_at TIMESTAMP_NTZ, segment STRING, acquisition_date DATE, "
        "membership STRING, membership_start DATE, gross_orders BIGINT, item_count BIGINT, "
        "frequency BIGINT, order_value DOUBLE, basket_size DOUBLE, return_share DOUBLE, "
        + ", ".join(f"category_{i} BIGINT" for i in range(16))
        + ", online_orders BIGINT, online_orders_30d BIGINT, offline_orders BIGINT, "
        "offline_orders_30d BIGINT, sessions BIGINT, sessions_30d BIGINT, store_visits BIGINT, "
        "store_visits_30d BIGINT, eye_tests BIGINT, eye_tests_30d BIGINT, eye_tests_12m BIGINT, "
        "recency_bucket STRING, age_bucket STRING, gender STRING, location STRING"
    ),
    "products": (
        "product_id BIGINT, brand STRING, classification STRING, range_type STRING, launched_on DATE, "
        f"cost_lines ARRAY<STRUCT<ledger: INT, cost: {MONEY}, currency: STRING, remark: STRING, "
        "entry_date: DATE>>"
    ),
    "price_history": f"product_id BIGINT, snapshot_date DATE, price {MONEY}",
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base``: a Parquet file or folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, base).hotels``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
