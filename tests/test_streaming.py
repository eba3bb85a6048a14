"""Streaming jobs on a few arriving rows, against the batch reports over all rows so far."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from marketlens.plans import hotel_reports as hr
from marketlens.streaming import rollups
from tests.test_hotel_jobs import HOTELS, booking, table


def forget_last_batch(checkpoint: str) -> None:
    """Leave the checkpoint as if the last batch had been stopped just before its end."""
    commits = [p for p in Path(checkpoint, "commits").iterdir() if p.name.isdigit()]
    last = max(commits, key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


def same_rows(got, expected) -> bool:
    return sorted(map(str, got.collect())) == sorted(map(str, expected.select(*got.columns).collect()))


def test_daily_sales_follow_late_and_moved_bookings(spark, scratch):
    hotels = table(spark, "hotels", HOTELS)
    arrivals = [
        [booking(1, "10", 10, room_nights=5), booking(2, "11", 11), booking(2, "11", 11)],
        [booking(1, "12", 13, room_nights=2), booking(3, "11", 12, hotel_id="2")],  # the tenth loses its only booking
        [booking(1, "10", 9, room_nights=7), booking(2, "12", 14, brand="B")],  # an older version comes late
    ]
    seen = []
    for rows in arrivals:
        seen += rows
        table(spark, "hotel_bookings", rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        for _ in range(2):  # the second start repeats the last batch
            rollups.keep_arrivals(spark, "hotel_bookings", f"{scratch}/landing", f"{scratch}/kept", f"{scratch}/c1").awaitTermination()
            rollups.start_daily_sales(spark, f"{scratch}/kept", hotels, f"{scratch}/store", f"{scratch}/c2").awaitTermination()
            assert same_rows(rollups.stored_daily_sales(spark, f"{scratch}/store"),
                             hr.daily_sales(table(spark, "hotel_bookings", seen), hotels))
            assert spark.read.parquet(f"{scratch}/kept").count() == len(seen)
            forget_last_batch(f"{scratch}/c2")


def test_nps_counts_each_answer_once(spark, scratch):
    hotels = table(spark, "hotels", HOTELS)

    def answer(number, day, score, hotel="1"):
        return {"response_id": number, "brand": "A", "hotel_id": hotel, "score": score,
                "responded_at": dt.datetime(2025, 6, day, 9), "received_at": dt.datetime(2025, 6, 30)}

    seen = []
    for rows in ([answer(1, 10, 9), answer(1, 10, 9), answer(2, 11, None)], [answer(1, 10, 9), answer(3, 10, 2), answer(4, 12, 7)]):
        seen += rows
        table(spark, "guest_surveys", rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        for _ in range(2):
            rollups.start_nps_counts(spark, f"{scratch}/landing", hotels, f"{scratch}/store", f"{scratch}/c").awaitTermination()
            assert same_rows(rollups.stored_nps_counts(spark, f"{scratch}/store"),
                             hr.nps_counts(table(spark, "guest_surveys", seen), hotels))
            forget_last_batch(f"{scratch}/c")
