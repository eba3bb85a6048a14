"""The daily run of the hotel reports: all reports in one history table, one folder per day.

A run covers a range of days. It replaces what the table holds for those days and
leaves all other days as they are, so a day can be run again at any time. Each
report has a struct column of its own, so it is read without the others' columns,
and one write stores them all.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import hotel_reports as hr
from marketlens.sources.sinks import append_history, publish_snapshot, replace_table
from marketlens.tables import Tables

# Measure by which a stored report is summed up.
TOTALS = {"daily_sales": "room_nights", "daily_visits": "visits", "city_bookings": "room_nights",
          "city_visits": "visits", "nps_counts": "responses", "rating_production": "room_nights"}
DAY = {"daily_visits": "visit_date", "city_visits": "visit_date", "nps_counts": "response_date"}


def history(spark: SparkSession, store: str, day: dt.date | None = None) -> DataFrame:
    """The history table, or one day of it; for one day, no other day's folder is listed."""
    folder = f"{store}/daily"
    rows = spark.read.option("basePath", folder).parquet(folder if day is None else f"{folder}/report_date={day}")
    return rows.where("report is not null")


def stored_report(spark: SparkSession, store: str, report: str, day: dt.date | None = None) -> DataFrame:
    """The stored rows of one report, for all days or one."""
    return history(spark, store, day).where(F.col("report") == report).select("report_date", f"{report}.*")


def replace_days(reports: dict[str, DataFrame], store: str, first: dt.date | None = None,
                 last: dt.date | None = None) -> None:
    """Store the reports' rows from ``first`` to ``last`` in place of all rows of these days.

    Without a range, the rows replace the whole history. Rows without a day aren't
    stored. Each day of a range gets an empty row too, so that days which have lost
    all their rows are replaced like any other.
    """
    parts = []
    for name, report in reports.items():
        day = F.col(DAY.get(name, "booking_date"))
        parts.append(report.select(day.alias("report_date"), "brand", F.lit(name).alias("report"),
                                   F.struct(*[c for c in report.columns if c != DAY.get(name, "booking_date")]).alias(name)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("report_date is not null")
    spark = rows.sparkSession
    if first is not None:
        days = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("report_date"))
        rows = rows.where(F.col("report_date").between(F.lit(first), F.lit(last))).unionByName(days, allowMissingColumns=True)
    # A fixed number of tasks: days are small, so Spark would join them into a few long tasks.
    rows = rows.repartition(spark.sparkContext.defaultParallelism, "report_date").sortWithinPartitions("report_date", "report", "brand")
    if first is None:
        rows.write.mode("overwrite").partitionBy("report_date").parquet(f"{store}/daily")
    else:
        append_history(rows, f"{store}/daily", ["report_date"])


def run_reports(spark: SparkSession, base: str, store: str, as_of: dt.date, first: dt.date | None = None,
                last: dt.date | None = None) -> None:
    """Store every daily report for a range of days or for all, the seven-day detail, and the frozen city view of ``as_of``."""
    t = Tables(spark, base)
    bookings = t.hotel_bookings if first is None else hr.versions_touching(t.hotel_bookings, F.lit(first), F.lit(last))
    city_visits = hr.city_visits(t.hotel_visits, t.hotels)
    replace_days({
        "daily_sales": hr.daily_sales(bookings, t.hotels), "daily_visits": hr.daily_visits(t.hotel_visits, t.hotels),
        "city_bookings": hr.city_bookings(bookings, t.hotels), "city_visits": city_visits,
        "nps_counts": hr.nps_counts(t.guest_surveys, t.hotels), "rating_production": hr.rating_production(bookings, t.hotels),
    }, store, first, last)
    replace_table(hr.pnl_detail(t.hotel_bookings, t.hotels, as_of), f"{store}/pnl_detail")
    cities = hr.city_conversion(hr.city_bookings(t.hotel_bookings, t.hotels), city_visits, as_of)
    publish_snapshot(cities.withColumns({"as_of": F.lit(as_of), "view": F.lit("city_conversion")}), f"{store}/frozen")


def stored_totals(spark: SparkSession, store: str) -> DataFrame:
    """Rows and total of every report, day and brand in the store."""
    measure = F.coalesce(*[F.col(f"{name}.{column}") for name, column in TOTALS.items()])
    return history(spark, store).groupBy("report", "report_date", "brand").agg(
        F.count("*").alias("row_count"), F.sum(measure).cast("bigint").alias("total"))
