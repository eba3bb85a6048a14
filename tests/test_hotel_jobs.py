"""Hotel jobs on a few rows, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from marketlens.plans import hotel_quality as hq
from marketlens.plans import hotel_reports as hr
from marketlens.plans import report_history as rh
from marketlens.tables import SCHEMAS


def table(spark, name: str, rows: list[dict]):
    """Rows of an input table; columns that a row doesn't give are null."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(f"2025-06-{text}")


def booking(number, booked, sent, **more):
    return {"booking_id": number, "brand": "A", "hotel_id": "1", "booking_date": day(booked), "checkin": day(booked),
            "checkout": day(booked), "rooms": 1, "bookings": 1, "room_nights": 1,
            "ingested_at": dt.datetime(2025, 6, int(sent)), **more}


HOTELS = [{"master_code": "m1", "hotel_id_a": "1", "hotel_name": "One", "price_bucket": "<=1000", "segment": "Chain",
           "cluster": "A", "flag_le_1000": 1, "flag_gs": 0, "flag_alt_accommodation": 0},
          {"master_code": "m2", "hotel_id_a": "2", "hotel_id_b": "", "hotel_name": "Two"}]


def test_sales_use_the_latest_version_of_each_booking(spark):
    rows = [booking(1, "10", 10, room_nights=5), booking(1, "11", 12, room_nights=2), booking(1, "11", 12, room_nights=2),
            booking(2, "11", 11, room_nights=3, hotel_id="unknown")]
    got = hr.daily_sales(table(spark, "hotel_bookings", rows), table(spark, "hotels", HOTELS)).collect()
    assert sorted((r.booking_date, r.room_nights, r.bookings) for r in got) == [(day("11"), 2, 1), (day("11"), 3, 1)]


def test_nights_sold_and_stayed(spark):
    rows = [booking(1, "27", 27, checkin=day("29"), checkout=dt.date(2025, 7, 3), rooms=2, room_nights=8),
            booking(2, "29", 29, room_nights=1), booking(3, "29", 29, checkin=day("30"), checkout=day("28"))]
    got = hq.booked_travelled_nights(table(spark, "hotel_bookings", rows), "2025-07-01").collect()
    assert sorted(tuple(r) for r in got) == [
        (day("27"), "A", 8, 0), (day("29"), "A", 2, 2), (day("30"), "A", 0, 2)]


def test_hotels_without_recent_bookings(spark):
    hotels, visits = table(spark, "hotels", HOTELS), [
        {"file_name": "f", "loaded_at": dt.datetime(2025, 6, 30), "brand": "A", "channel": "all", "hotel_ref": "2",
         "visit_date": day(d), "visits": 4} for d in ("01", "30")]
    bookings = table(spark, "hotel_bookings", [booking(1, "01", 1), booking(2, "01", 1, hotel_id="2", booking_date=dt.date(2025, 5, 31))])
    got = hq.inactive_hotels(hotels, bookings, table(spark, "hotel_visits", visits), "2025-07-01").collect()
    assert [tuple(r) for r in got] == [("A", "m2", "2", "Two", dt.date(2025, 5, 31), 31, 8)]


def test_survey_answers_fail_with_the_first_reason(spark):
    answers = [(1, "1", 9), (2, "1", None), (3, " ", 11), (4, "  ", 5), (5, "9", 5), (6, "2", 5), (6, "2", 5)]
    rows = [{"response_id": i, "brand": "A", "hotel_id": h, "score": s} for i, h, s in answers]
    got = {r.response_id: r.reason for r in hq.survey_checks(table(spark, "guest_surveys", rows), table(spark, "hotels", HOTELS)).collect()}
    assert got == {1: None, 2: "invalid_score", 3: "invalid_score", 4: "missing_hotel", 5: "unknown_hotel", 6: "incomplete_hotel"}


def test_a_rerun_replaces_its_days_only(spark, scratch):
    def report(rows):
        return {"r": spark.createDataFrame([(day(d), b, n) for d, b, n in rows],
                                           "booking_date date, brand string, room_nights bigint")}

    def stored(only=None):
        return sorted((r.report_date.day, r.brand, r.room_nights) for r in rh.stored_report(spark, scratch, "r", only).collect())

    rh.replace_days(report([("01", "A", 1), ("02", "A", 2), ("02", "B", 3)]), scratch)
    assert stored() == [(1, "A", 1), (2, "A", 2), (2, "B", 3)]
    for _ in range(2):  # the second day changes and loses a brand; the first is outside the run
        rh.replace_days(report([("01", "A", 9), ("02", "A", 5)]), scratch, day("02"), day("02"))
        assert stored() == [(1, "A", 1), (2, "A", 5)]
        assert stored(day("02")) == [(2, "A", 5)]
    rh.replace_days(report([]), scratch, day("02"), day("03"))  # no rows are left in these days
    assert stored() == [(1, "A", 1)]


def test_daily_run_stores_all_reports(spark, scratch):
    place = {"city": "Pune", "state": "MH", "city_tier": "Tier 1", "city_type": "Metro", "cluster": "A",
             "star_rating": 3, "chain": "Own"}
    tables = {"hotels": [hotel | place for hotel in HOTELS],
              "hotel_bookings": [booking(1, "29", 29, room_nights=5, pay_mode="prepaid"), booking(2, "29", 29, pay_mode="prepaid"),
                                 booking(1, "30", 30, room_nights=2, pay_mode="prepaid")],
              "hotel_visits": [{"file_name": "f", "loaded_at": dt.datetime(2025, 6, 30), "brand": "A", "channel": "all",
                                "hotel_ref": "2", "visit_date": day("30"), "visits": 4, "orders": 1}],
              "guest_surveys": [{"response_id": 1, "brand": "A", "hotel_id": "1", "score": 9,
                                 "responded_at": dt.datetime(2025, 6, 29, 8), "received_at": dt.datetime(2025, 6, 30)}]}
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{scratch}/in/{name}.parquet")

    def totals():
        return {(r.report, r.report_date.day): (r.brand, r.row_count, r.total)
                for r in rh.stored_totals(spark, f"{scratch}/out").collect()}

    expected = {("daily_sales", 29): ("A", 1, 1), ("daily_sales", 30): ("A", 1, 2), ("city_bookings", 29): ("A", 1, 1),
                ("city_bookings", 30): ("A", 1, 2), ("rating_production", 29): ("A", 1, 1),
                ("rating_production", 30): ("A", 1, 2), ("daily_visits", 30): ("A", 1, 4), ("city_visits", 30): ("A", 1, 4),
                ("nps_counts", 29): ("A", 1, 1)}
    for span in [(), (day("30"), day("30")), (day("29"), day("29"))]:
        rh.run_reports(spark, f"{scratch}/in", f"{scratch}/out", dt.date(2025, 7, 1), *span)
        assert totals() == expected
    assert spark.read.parquet(f"{scratch}/out/pnl_detail").agg({"room_nights": "sum"}).first()[0] == 3
    assert spark.read.parquet(f"{scratch}/out/frozen/as_of=2025-07-01").count() > 0


def test_a_load_restates_the_days_it_touches(spark, scratch):
    table_of_bookings = hq.booking_table(spark, scratch)
    money = {"gmv": Decimal(10)}
    stored = [booking(1, "10", 10, **money), booking(2, "11", 11, **money), booking(3, "12", 12, **money), booking(6, "20", 20)]
    load = [booking(1, "13", 24, room_nights=4, gmv=Decimal(40)), booking(2, "11", 24, room_nights=2, gmv=Decimal(5)),
            booking(2, "11", 24, room_nights=2, gmv=Decimal(5)), booking(4, "11", 24, **money),
            booking(6, "21", 19), booking(5, "23", 24, room_nights=9), booking(5, "24", 25)]
    assert table_of_bookings.merge(table(spark, "hotel_bookings", stored)) == {"new": 4, "replaced": 0, "kept": 0}
    assert table_of_bookings.merge(table(spark, "hotel_bookings", load)) == {"new": 2, "replaced": 2, "kept": 2}
    got = hq.booking_restatement(table_of_bookings.read(1), table_of_bookings.read(2)).collect()
    assert sorted((r.booking_date.day, *r[2:]) for r in got) == [
        (10, 0, 0, 1, 0, 10, 0), (11, 1, 1, 1, 3, 10, 15), (13, 0, 1, 0, 4, 0, 40), (24, 1, 0, 0, 1, 0, 0)]
    # Loading the same rows again changes nothing.
    assert table_of_bookings.merge(table(spark, "hotel_bookings", load)) == {"new": 0, "replaced": 0, "kept": 6}


def test_an_unfinished_version_is_not_read(spark, scratch):
    bookings = hq.booking_table(spark, scratch)
    bookings.merge(table(spark, "hotel_bookings", [booking(1, "10", 10)]))
    Path(scratch, "version=2").mkdir()  # what a merge leaves that was ended midway
    assert bookings.versions() == [1] and bookings.read().count() == 1
    bookings.merge(table(spark, "hotel_bookings", [booking(2, "10", 10)]))
    assert bookings.versions() == [1, 3] and bookings.read().count() == 2
