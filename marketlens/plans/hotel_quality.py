"""Checks and audits of the hotel feeds: current booking versions, row
validation with reasons, landed-file supersession, late survey answers,
duplicate dimension ids and report-to-feed reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import day_from_file_name, sum_or_zero
from marketlens.operators.relational import latest_per_key
from marketlens.plans.hotel_reports import (
    MONEY_SUM,
    clean_visit_lines,
    current_bookings,
    hotel_dimension,
    valid_responses,
)
from marketlens.sources.keyed import KeyedTable


def booking_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The table of current bookings: the newest ``ingested_at`` wins for each booking."""
    return KeyedTable(spark, folder, ["booking_id"], ["ingested_at"])


def booking_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sales of the days and brands that a load changed, before and after its merge.

    ``before`` and ``after`` are the booking table's versions around the merge.
    A booking that moved counts as changed on its new day and touches its old one.
    """
    day = ["booking_date", "brand"]
    loaded = F.col("status") != "kept"
    changed = after.where(loaded).select("booking_id", F.lit(True).alias("_touched"))

    def rows(table: DataFrame, touched: Column, new: Column, replaced: Column, side: int) -> DataFrame:
        def here(c: str, at: int) -> Column:
            return (F.col(c) if at == side else F.lit(None)).alias(f"{c}_{at}")

        return table.select(*day, touched.alias("touched"), new.cast("long").alias("new"), replaced.cast("long").alias("changed"),
                            *[here(c, at) for c in ("room_nights", "gmv") for at in (0, 1)])

    no = F.lit(False)
    found = rows(before.join(changed, "booking_id", "left"), F.coalesce("_touched", no), no, no, 0).unionByName(
        rows(after, loaded, F.col("status") == "new", F.col("status") == "replaced", 1))

    return found.groupBy(*day).agg(
        F.max("touched").alias("_touched"), F.sum("new").alias("new_bookings"), F.sum("changed").alias("changed_bookings"),
        sum_or_zero("room_nights_0", "bigint").alias("room_nights_before"), sum_or_zero("room_nights_1", "bigint").alias("room_nights_after"),
        sum_or_zero("gmv_0", MONEY_SUM).alias("gmv_before"), sum_or_zero("gmv_1", MONEY_SUM).alias("gmv_after")).where("_touched").drop("_touched")


# Validation reasons in the order they are tested; a row gets the first that applies.
BOOKING_REASONS = ["missing_hotel", "unknown_hotel", "negative_amount", "bad_stay"]


def booking_checks(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Current bookings with a ``reason`` column: the first failed check, or null."""
    known = (
        hotel_dimension(hotels, []).distinct().withColumn("_known", F.lit(True)))
    rows = current_bookings(bookings).join(known, ["brand", "hotel_id"], "left")
    hid = F.col("hotel_id")
    reason = (F.when(hid.isNull() | (F.trim(hid) == ""), "missing_hotel")
              .when(F.col("_known").isNull(), "unknown_hotel")
              .when((F.col("gmv") < 0) | (F.col("selling_price") < 0), "negative_amount")
              .when(F.col("checkout") < F.col("checkin"), "bad_stay"))
    return rows.withColumn("reason", reason).drop("_known")


def landed_visit_files(visits: DataFrame) -> DataFrame:
    """Per file name: its current load, line counts and superseded lines."""
    loads = visits.groupBy("file_name", "loaded_at").agg(
        F.count(F.lit(1)).alias("lines"), F.min("brand").alias("brand"),
        F.min("channel").alias("channel"))
    per_file = loads.groupBy("file_name").agg(
        F.max(F.struct("loaded_at", "lines", "brand", "channel")).alias("_cur"),
        F.count(F.lit(1)).alias("loads"), F.sum("lines").alias("_all"))
    return per_file.select(
        "file_name", day_from_file_name("file_name").alias("file_day"),
        F.col("_cur.brand").alias("brand"), F.col("_cur.channel").alias("channel"),
        F.col("_cur.loaded_at").alias("loaded_at"), F.col("_cur.lines").alias("lines"),
        "loads", (F.col("_all") - F.col("_cur.lines")).alias("superseded_lines"))


def late_survey_gap(surveys: DataFrame) -> DataFrame:
    """Share of valid answers received on or after the second day after the
    response day: those a next-morning daily run misses."""
    rows = valid_responses(surveys)
    cutoff = F.date_add("response_date", 2).cast("timestamp_ntz")
    out = rows.groupBy("response_date", "brand").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("received_at") >= cutoff).alias("late_responses"))
    return out.withColumn("late_share", F.col("late_responses") / F.col("responses"))


def hotel_key_conflicts(hotels: DataFrame) -> DataFrame:
    """Brand ids carried by two or more hotel rows, with the rows' master codes."""
    dim = hotel_dimension(hotels, ["master_code"])
    return (dim.groupBy("brand", "hotel_id")
            .agg(F.count(F.lit(1)).alias("hotel_rows"),
                 F.array_sort(F.collect_list("master_code")).alias("master_codes"))
            .where(F.col("hotel_rows") >= 2))


def sales_reconciliation(bookings: DataFrame, report: DataFrame) -> DataFrame:
    """Feed totals against daily-sales report totals per day and brand."""
    feed = current_bookings(bookings, ["booking_date", "brand", "gmv", "room_nights"]).groupBy("booking_date", "brand").agg(
        F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY_SUM).alias("feed_gmv"),
        F.coalesce(F.sum("room_nights"), F.lit(0)).cast("bigint").alias("feed_room_nights"))
    rep = report.groupBy("booking_date", "brand").agg(
        F.sum("gmv").cast(MONEY_SUM).alias("report_gmv"),
        F.sum("room_nights").cast("bigint").alias("report_room_nights"))
    out = feed.join(rep, ["booking_date", "brand"], "left").withColumns({
        "report_gmv": F.coalesce("report_gmv", F.lit(0).cast(MONEY_SUM)),
        "report_room_nights": F.coalesce("report_room_nights", F.lit(0).cast("bigint")),
    })
    return out.select(
        "booking_date", "brand", "feed_gmv", "report_gmv",
        (F.col("report_gmv") - F.col("feed_gmv")).cast(MONEY_SUM).alias("gmv_excess"),
        "feed_room_nights", "report_room_nights",
        (F.col("report_room_nights") - F.col("feed_room_nights")).alias("room_nights_excess"))


def survey_checks(surveys: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per answer with a ``reason`` why the NPS report can't count it, or null."""
    attrs = ["price_bucket", "segment", "flag_le_1000", "flag_gs", "flag_alt_accommodation"]
    complete = F.lit(True)
    for a in attrs:
        complete = complete & F.col(a).isNotNull()
    known = hotel_dimension(hotels, attrs).groupBy("brand", "hotel_id").agg(F.max(complete).alias("_complete"))
    rows = surveys.dropDuplicates(["response_id"]).join(known, ["brand", "hotel_id"], "left")
    reason = (F.when(~F.coalesce(F.col("score").between(0, 10), F.lit(False)), "invalid_score")
              .when(F.coalesce(F.trim("hotel_id"), F.lit("")) == "", "missing_hotel")
              .when(F.col("_complete").isNull(), "unknown_hotel")
              .when(~F.col("_complete"), "incomplete_hotel"))
    return rows.withColumns({"reason": reason, "response_date": F.to_date("responded_at")}).drop("_complete")


def split_checked(checked: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write rows that passed their checks to the clean table and the others, with the reason, to quarantine."""
    checked.where("reason is null").drop("reason").write.mode("overwrite").parquet(clean_path)
    checked.where("reason is not null").write.mode("overwrite").parquet(quarantine_path)


def booked_travelled_nights(bookings: DataFrame, as_of: str) -> DataFrame:
    """Room nights sold on each day beside room nights stayed that night, per brand, before ``as_of``."""
    end = F.lit(as_of).cast("date")
    rows = current_bookings(bookings, ["booking_date", "brand", "checkin", "checkout", "rooms", "room_nights"]).where(
        F.col("booking_date") < end)
    last = F.least(F.date_sub("checkout", 1), F.date_sub(end, 1))
    nights = F.when(last >= F.col("checkin"), F.sequence("checkin", last))
    none = F.lit(0).cast("bigint")
    booked = rows.select(F.col("booking_date").alias("day"), "brand", F.col("room_nights").alias("booked"), none.alias("travelled"))
    stayed = rows.select(F.explode(nights).alias("day"), "brand", none.alias("booked"), F.col("rooms").alias("travelled"))
    return booked.unionByName(stayed).groupBy("day", "brand").agg(
        F.coalesce(F.sum("booked"), none).alias("booked_room_nights"),
        F.coalesce(F.sum("travelled"), none).alias("travelled_room_nights"))


def inactive_hotels(hotels: DataFrame, bookings: DataFrame, visits: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Listings without a booking in the ``days`` days before ``as_of``, with their last booking and recent visits."""
    end = F.lit(as_of).cast("date")
    last = (current_bookings(bookings, ["booking_date", "brand", "hotel_id"]).where(F.col("booking_date") < end)
            .groupBy("brand", "hotel_id").agg(F.max("booking_date").alias("last_booking_date")))
    seen = (clean_visit_lines(visits).where((F.col("visit_date") < end) & (F.col("visit_date") >= F.date_sub(end, days)))
            .groupBy("brand", "hotel_id").agg(F.sum("visits").alias("visits_30d")))
    listings = hotel_dimension(hotels, ["master_code", "hotel_name"]).where("hotel_id <> ''")
    rows = listings.join(last, ["brand", "hotel_id"], "left").join(seen, ["brand", "hotel_id"], "left")
    idle = F.datediff(end, "last_booking_date")
    return rows.where(idle.isNull() | (idle > days)).select(
        "brand", "master_code", "hotel_id", "hotel_name", "last_booking_date", idle.alias("days_since_booking"),
        F.coalesce("visits_30d", F.lit(0)).cast("bigint").alias("visits_30d"))
