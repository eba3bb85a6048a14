"""Daily hotel reports for two brands: sales, visits, P&L detail, city
production, guest NPS and rating-band production, plus the period views
computed on top of them.

Shape of every report: current feed rows -> one equi-join to the hotel
dimension on (brand, hotel id) -> defaults for missing attributes -> one
grouped sum. The dimension is reshaped once so both brands' ids sit in one
``hotel_id`` column; a brand id carried by two hotel rows matches both and
multiplies the feed row, as the reports always have.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import day_from_file_name, null_safe_divide, strip_prefix
from marketlens.operators.relational import (
    drop_null_keys,
    group_sums,
    latest_per_key,
)

MONEY_SUM = "DECIMAL(28,2)"
SALES_MEASURES = {
    "bookings": "BIGINT", "room_nights": "BIGINT", "gmv": MONEY_SUM,
    "gross_revenue": MONEY_SUM, "selling_price": MONEY_SUM, "fee": MONEY_SUM,
}
CITY_MEASURES = {k: v for k, v in SALES_MEASURES.items() if k != "bookings"}
PNL_MEASURES = {**SALES_MEASURES, "wallet_amount": MONEY_SUM}

# Defaults of the sales and visit reports for hotels missing from the dimension.
SALES_DEFAULTS = {"price_bucket": "Others", "segment": "Independent", "cluster": "NA"}
# Defaults of the city reports.
CITY_DEFAULTS = {"city_tier": "Tier 3", "city_type": "Business", "cluster": "F"}
# Defaults of the seven-day P&L detail.
PNL_DEFAULTS = {"city": "NA", "star_rating": 0, "city_tier": "Tier 3", "chain": "0"}
# Rating band of bookings whose hotel has none.
UNRATED_BAND = "<=2"

HOTEL_ATTRS = ["master_code", "hotel_name", "city", "state", "city_tier", "city_type", "cluster",
               "star_rating", "chain", "price_bucket", "segment", "rating_band", "flag_le_1000",
               "flag_gs", "flag_alt_accommodation"]


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


# ---------------------------------------------------------------- inputs

def current_bookings(bookings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest version of each booking: greatest ``ingested_at`` per ``booking_id``.

    Exact repeated rows collapse to one. ``columns`` names what the caller needs,
    by default all; the others are never read. Computed as a grouped max over a
    struct, which combines map-side, so re-sent bookings never gather in one task.
    """
    if columns is not None:
        bookings = bookings.select("booking_id", "ingested_at", *columns)
    return latest_per_key(bookings, ["booking_id"], ["ingested_at"])


def versions_touching(bookings: DataFrame, first: Column, last: Column) -> DataFrame:
    """All versions of the bookings that have some version dated from ``first`` to ``last``.

    No other booking can have its current version in those days.
    """
    inside = bookings.where(F.col("booking_date").between(first, last))
    return bookings.join(inside.select("booking_id").distinct(), "booking_id", "left_semi")


def bookings_between(bookings: DataFrame, first: Column, last: Column, columns: Sequence[str]) -> DataFrame:
    """Current bookings with a date from ``first`` to ``last``."""
    rows = current_bookings(versions_touching(bookings, first, last), ["booking_date", *columns])
    return rows.where(F.col("booking_date").between(first, last))


def hotel_dimension(hotels: DataFrame, attrs: Sequence[str] = HOTEL_ATTRS) -> DataFrame:
    """Hotels keyed by (brand, hotel_id): brand A by ``hotel_id_a``, B by ``hotel_id_b``.

    Null ids are dropped. A hotel appears at most once per brand, but one id
    may belong to several hotels.
    """
    sides = F.explode(F.array(
        F.struct(F.lit("A").alias("brand"), F.col("hotel_id_a").alias("hotel_id")),
        F.struct(F.lit("B").alias("brand"), F.col("hotel_id_b").alias("hotel_id"))))
    return (hotels.select(sides.alias("_k"), *attrs)
            .select("_k.brand", "_k.hotel_id", *attrs)
            .where(F.col("hotel_id").isNotNull()))


def match_hotels(fact: DataFrame, hotels: DataFrame, attrs: Sequence[str],
                 how: str = "left", id_col: str = "hotel_id") -> DataFrame:
    """Join feed rows to the hotel attributes ``attrs`` of their brand's id (exact text)."""
    dim = (hotel_dimension(hotels, attrs).withColumnRenamed(
        "hotel_id", id_col))
    clash = [a for a in attrs if a in fact.columns]
    return fact.drop(*clash).join(dim, ["brand", id_col], how)


def current_visit_lines(visits: DataFrame) -> DataFrame:
    """Rows of the latest load of each landed visit file (greatest ``loaded_at``).

    The per-file maximum is one row per file; the rows are kept with a
    semi-join, so a file with many lines is never gathered in one task.
    """
    latest = visits.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
    return visits.join(latest, ["file_name", "loaded_at"], "left_semi")


def clean_visit_lines(visits: DataFrame) -> DataFrame:
    """Current visit lines, dated and with brand ids cleaned.

    Day is ``visit_date``, else the date in the file name. Web refs lose their
    six-character prefix. Rows whose id is null or empty are dropped.
    """
    lines = current_visit_lines(visits)
    hotel_id = F.when(F.col("channel") == "web", strip_prefix("hotel_ref", 6)).otherwise(
        F.col("hotel_ref"))
    return (lines
            .withColumns({"visit_date": F.coalesce(F.col("visit_date"), day_from_file_name("file_name")),
                          "hotel_id": hotel_id})
            .where(F.col("hotel_id").isNotNull() & (F.col("hotel_id") != "")))


def valid_responses(surveys: DataFrame) -> DataFrame:
    """One row per response id with a score from 0 to 10, dated by ``responded_at``."""
    return (surveys.where(F.col("score").between(0, 10))
            .dropDuplicates(["response_id"])
            .withColumn("response_date", F.to_date("responded_at")))


def with_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


# ---------------------------------------------------------------- daily reports

def daily_sales(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Bookings, room nights and money per booking date, brand, price bucket,
    segment and cluster. Unmatched hotels take the defaults."""
    keys = ["booking_date", "brand", "price_bucket", "segment", "cluster"]
    rows = match_hotels(current_bookings(bookings, ["booking_date", "brand", "hotel_id", *SALES_MEASURES]),
                        hotels, ["price_bucket", "segment", "cluster"])
    rows = with_defaults(rows, SALES_DEFAULTS)
    return group_sums(rows, keys, SALES_MEASURES).select(*keys, *SALES_MEASURES)


def daily_visits(visits: DataFrame, hotels: DataFrame) -> DataFrame:
    """Visits and orders per day, brand, price bucket, segment and cluster."""
    keys = ["visit_date", "brand", "price_bucket", "segment", "cluster"]
    rows = match_hotels(clean_visit_lines(visits), hotels, ["price_bucket", "segment", "cluster"])
    rows = with_defaults(rows, SALES_DEFAULTS)
    return group_sums(rows, keys, {"visits": "BIGINT", "orders": "BIGINT"}).select(
        *keys, "visits", "orders")


def pnl_detail(bookings: DataFrame, hotels: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Seven-day P&L detail per matched hotel, day and stay attributes."""
    day = as_date(as_of)
    keys = ["booking_date", "brand", "master_code", "hotel_name", "city", "star_rating",
            "city_tier", "chain", "cluster", "price_bucket", "segment", "pay_mode"]
    recent = bookings_between(bookings, F.lit(day - dt.timedelta(days=7)), F.lit(day - dt.timedelta(days=1)),
                              ["brand", "hotel_id", "pay_mode", *PNL_MEASURES])
    attrs = ["master_code", "hotel_name", "city", "star_rating", "city_tier", "chain", "cluster",
             "price_bucket", "segment"]
    rows = match_hotels(recent, hotels, attrs, how="inner")
    rows = drop_null_keys(with_defaults(rows, PNL_DEFAULTS), keys)
    return group_sums(rows, keys, PNL_MEASURES).select(*keys, *PNL_MEASURES)


def city_bookings(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Room nights and money per day, brand and geography; rows without city or state drop."""
    keys = ["booking_date", "brand", "city", "state", "city_tier", "city_type", "cluster"]
    rows = match_hotels(current_bookings(bookings, ["booking_date", "brand", "hotel_id", *CITY_MEASURES]), hotels,
                        ["city", "state", "city_tier", "city_type", "cluster"])
    rows = drop_null_keys(with_defaults(rows, CITY_DEFAULTS), keys)
    return group_sums(rows, keys, CITY_MEASURES).select(*keys, *CITY_MEASURES)


def city_visits(visits: DataFrame, hotels: DataFrame) -> DataFrame:
    """Visits per day, brand and geography; rows without city or state drop."""
    keys = ["visit_date", "brand", "city", "state", "city_tier", "city_type", "cluster"]
    rows = match_hotels(clean_visit_lines(visits), hotels,
                        ["city", "state", "city_tier", "city_type", "cluster"])
    rows = drop_null_keys(with_defaults(rows, CITY_DEFAULTS), keys)
    return group_sums(rows, keys, {"visits": "BIGINT"}).select(*keys, "visits")


def nps_counts(surveys: DataFrame, hotels: DataFrame) -> DataFrame:
    """Promoters (9-10), passives (7-8), detractors (0-6) and responses per
    response day, brand and hotel category. Unmatched responses drop."""
    keys = ["response_date", "brand", "price_bucket", "segment", "flag_le_1000", "flag_gs",
            "flag_alt_accommodation"]
    rows = match_hotels(valid_responses(surveys), hotels,
                        ["price_bucket", "segment", "flag_le_1000", "flag_gs",
                         "flag_alt_accommodation"], how="inner")
    rows = drop_null_keys(rows, keys)
    s = F.col("score")
    return rows.groupBy(*keys).agg(
        F.count_if(s >= 9).alias("promoters"),
        F.count_if(s.between(7, 8)).alias("passives"),
        F.count_if(s <= 6).alias("detractors"),
        F.count(F.lit(1)).alias("responses"))


def rating_production(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Room nights per day, brand and review-rating band; unrated in '<=2'."""
    keys = ["booking_date", "brand", "rating_band"]
    rows = match_hotels(current_bookings(bookings, ["booking_date", "brand", "hotel_id", "room_nights"]),
                        hotels, ["rating_band"])
    rows = rows.withColumn("rating_band", F.coalesce("rating_band", F.lit(UNRATED_BAND)))
    return group_sums(rows, keys, {"room_nights": "BIGINT"}).select(*keys, "room_nights")


# ---------------------------------------------------------------- period views

def nps_by_period(counts: DataFrame) -> DataFrame:
    """NPS per day, Monday week and month, overall ('All') and per segment.

    Each count row is fanned out to its three periods and two categories and
    summed once, so there is one aggregation instead of six unions.
    """
    d = F.col("response_date")
    def period(kind: str, start):
        return F.named_struct(F.lit("period_type"), F.lit(kind), F.lit("period_start"), start)

    periods = F.explode(F.array(period("day", d),
                                period("week", F.to_date(F.date_trunc("week", d))),
                                period("month", F.trunc(d, "month"))))
    fanned = (counts.select(periods.alias("_p"), "brand",
                            F.explode(F.array(F.lit("All"), F.col("segment"))).alias("category"),
                            "promoters", "passives", "detractors", "responses")
              .select("_p.*", "brand", "category", "promoters", "passives", "detractors", "responses"))
    keys = ["period_type", "period_start", "brand", "category"]
    out = group_sums(fanned, keys, {c: "BIGINT" for c in
                                    ["promoters", "passives", "detractors", "responses"]})
    return (out.where(F.col("responses") > 0)
            .withColumn("nps", F.lit(100.0) * (F.col("promoters") - F.col("detractors"))
                        / F.col("responses")))


GEO_LEVELS = ["cluster", "city_tier", "city_type", "city", "state"]


def city_conversion(city_booking_rows: DataFrame, city_visit_rows: DataFrame,
                    as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Room nights, visits and room nights per hundred visits for each value of
    each geography level over the ``days`` days before ``as_of``."""
    day = as_date(as_of)
    lo, hi = F.lit(day - dt.timedelta(days=days)), F.lit(day - dt.timedelta(days=1))
    b = city_booking_rows.where(F.col("booking_date").between(lo, hi)).select(
        *GEO_LEVELS, "room_nights", F.lit(0).cast("bigint").alias("visits"))
    v = city_visit_rows.where(F.col("visit_date").between(lo, hi)).select(
        *GEO_LEVELS, F.lit(0).cast("bigint").alias("room_nights"), "visits")
    levels = F.explode(F.array(*[F.struct(F.lit(g).alias("level"), F.col(g).cast("string").alias("value"))
                                 for g in GEO_LEVELS]))
    fanned = b.unionByName(v).select(levels.alias("_l"), "room_nights", "visits").select(
        "_l.*", "room_nights", "visits")
    out = group_sums(fanned, ["level", "value"], {"room_nights": "BIGINT", "visits": "BIGINT"})
    return out.withColumn("conversion", F.lit(100.0) * null_safe_divide("room_nights", "visits"))


CLUSTERS = ["A", "B", "C", "D"]


def cluster_snapshot(bookings: DataFrame, visits: DataFrame, hotels: DataFrame,
                     as_of: str | dt.date, clusters: Sequence[str] = CLUSTERS) -> DataFrame:
    """Production of each cluster for the last seven days and for yesterday."""
    day = as_date(as_of)
    d7, d1 = F.lit(day - dt.timedelta(days=7)), F.lit(day - dt.timedelta(days=1))
    b = match_hotels(bookings_between(bookings, d7, d1, ["brand", "hotel_id", "room_nights", "gmv"]),
                     hotels, ["cluster"], how="inner").select(
        "cluster", F.col("booking_date").alias("day"), "room_nights", "gmv",
        F.lit(None).cast("bigint").alias("visits"), F.lit(None).cast("bigint").alias("orders"))
    v = match_hotels(clean_visit_lines(visits).where(F.col("visit_date").between(d7, d1)),
                     hotels, ["cluster"], how="inner").select(
        "cluster", F.col("visit_date").alias("day"), F.lit(None).cast("bigint").alias("room_nights"),
        F.lit(None).cast(MONEY_SUM).alias("gmv"), "visits", "orders")
    rows = b.unionByName(v).where(F.col("cluster").isin(list(clusters)))
    one = F.col("day") == d1

    def s(c, cond=None, t="BIGINT"):
        x = F.col(c) if cond is None else F.when(cond, F.col(c))
        return F.coalesce(F.sum(x), F.lit(0).cast(t)).cast(t)

    agg = rows.groupBy("cluster").agg(
        s("room_nights").alias("room_nights_7d"), s("gmv", t=MONEY_SUM).alias("gmv_7d"),
        s("visits").alias("visits_7d"), s("orders").alias("orders_7d"),
        s("room_nights", one).alias("room_nights_1d"), s("gmv", one, MONEY_SUM).alias("gmv_1d"),
        s("visits", one).alias("visits_1d"), s("orders", one).alias("orders_1d"))
    spark = bookings.sparkSession
    names = spark.createDataFrame([(c,) for c in clusters], "cluster STRING")
    out = names.join(agg, "cluster", "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0).cast(MONEY_SUM if c.startswith("gmv") else "BIGINT"))
            for c in agg.columns if c != "cluster"}
    out = out.withColumns(zero)
    return out.withColumns({
        "gmv_per_room_night_7d": null_safe_divide("gmv_7d", "room_nights_7d"),
        "orders_per_visit_7d": null_safe_divide("orders_7d", "visits_7d"),
    })


def rating_run_rate(rating_rows: DataFrame) -> DataFrame:
    """Room nights per active day by month, brand and rating band."""
    rows = rating_rows.withColumn("month_start", F.trunc("booking_date", "month"))
    active = rows.groupBy("month_start", "brand").agg(
        F.count_distinct("booking_date").alias("active_days"))
    sums = group_sums(rows, ["month_start", "brand", "rating_band"], {"room_nights": "BIGINT"})
    return (sums.join(active, ["month_start", "brand"], "inner")
            .withColumn("room_nights_per_day", F.col("room_nights") / F.col("active_days"))
            .select("month_start", "brand", "rating_band", "room_nights", "active_days",
                    "room_nights_per_day"))
