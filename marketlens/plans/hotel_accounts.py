"""Comparisons of hotel production over time, for account managers and monthly reviews."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import null_safe_divide, sum_or_zero
from marketlens.plans.hotel_reports import (
    MONEY_SUM,
    as_date,
    bookings_between,
    clean_visit_lines,
    hotel_dimension,
    valid_responses,
)

SCORED = {"room_nights": "BIGINT", "gmv": MONEY_SUM, "visits": "BIGINT", "responses": "BIGINT", "balance": "BIGINT"}


def hotel_scorecard(hotels: DataFrame, bookings: DataFrame, visits: DataFrame, surveys: DataFrame,
                    as_of: str | dt.date, days: int = 90) -> DataFrame:
    """Production, visits, conversion and NPS of every hotel in the ``days`` days before
    ``as_of``, beside the ``days`` days before these.

    The feeds are summed by hotel id before they meet the hotels, so an id that two
    hotels share counts for both.
    """
    end = as_date(as_of)
    first, last = (F.lit(end - dt.timedelta(days=n)) for n in (2 * days, 1))
    listing = ["brand", "hotel_id"]
    sold = bookings_between(bookings, first, last, [*listing, "room_nights", "gmv"]).select(
        *listing, F.col("booking_date").alias("day"), "room_nights", "gmv")
    seen = clean_visit_lines(visits).select(*listing, F.col("visit_date").alias("day"), "visits")
    balance = F.when(F.col("score") >= 9, 1).when(F.col("score") <= 6, -1).otherwise(0)
    asked = valid_responses(surveys).select(*listing, F.col("response_date").alias("day"), F.lit(1).alias("responses"),
                                            balance.alias("balance"))
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (sold, seen, asked))
    recent = F.col("day") >= F.lit(end - dt.timedelta(days=days))
    sums = [F.sum(F.when(period, F.col(c))).alias(prefix + c)
            for prefix, period in (("", recent), ("previous_", ~recent)) for c in SCORED]
    by_id = facts.where(F.col("day").between(first, last)).groupBy(*listing).agg(*sums)
    by_hotel = (hotel_dimension(hotels, ["master_code"]).where("hotel_id <> ''").join(by_id, listing)
                .groupBy("master_code").agg(*[sum_or_zero(F.col(p + c), kind).alias(p + c)
                                              for p in ("", "previous_") for c, kind in SCORED.items()]))
    rows = hotels.select("master_code", "hotel_name").join(by_hotel, "master_code", "left").na.fill(0)

    def both(name: str, value: str, divisor: str) -> list[Column]:
        return [(100 * null_safe_divide(p + value, p + divisor)).alias(p + name) for p in ("", "previous_")]

    return rows.select("master_code", "hotel_name", "room_nights", "previous_room_nights",
                       (null_safe_divide("room_nights", "previous_room_nights") - 1).alias("room_nights_growth"),
                       "gmv", "previous_gmv", "visits", "previous_visits", *both("conversion", "room_nights", "visits"),
                       "responses", "previous_responses", *both("nps", "balance", "responses"))


def month_to_date_growth(sales: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Room nights and money of the month so far, against the same days of the month
    before and of the same month a year earlier, by brand and category.

    ``sales`` has the rows of the daily sales report. A shorter month counts up to its end.
    """
    last = as_date(as_of) - dt.timedelta(days=1)
    month = F.lit(last.replace(day=1))

    def inside(months: int) -> Column:
        start = F.add_months(month, -months)
        return F.col("booking_date").between(start, F.least(F.date_add(start, last.day - 1), F.last_day(start)))

    periods = {"": inside(0), "_last_month": inside(1), "_last_year": inside(12)}
    levels = F.array(F.struct(F.lit("all").alias("level"), F.lit("All").alias("value")),
                     *[F.struct(F.lit(c).alias("level"), F.col(c).alias("value")) for c in ("price_bucket", "segment", "cluster")])
    rows = (sales.where(reduce(Column.__or__, periods.values()))
            .withColumn("brand", F.explode(F.array("brand", F.lit("All")))).withColumn("_at", F.explode(levels)))
    measures = {"room_nights": "BIGINT", "gmv": MONEY_SUM}
    sums = rows.groupBy("brand", "_at.level", "_at.value").agg(
        *[sum_or_zero(F.when(period, F.col(c)), kind).alias(c + name) for c, kind in measures.items() for name, period in periods.items()])
    growth = [(null_safe_divide(c, f"{c}_last_{p}") - 1).alias(f"{c}_growth_{p}") for c in measures for p in ("month", "year")]
    return sums.select("*", *growth)
