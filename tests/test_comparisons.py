"""Hotel comparisons and sales analyses on a few rows, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

import pytest

from marketlens.plans import customers as cu
from marketlens.plans import hotel_accounts as ha
from marketlens.plans import hotel_reports as hr
from marketlens.plans import sales_analysis as sa
from tests.test_hotel_jobs import HOTELS, booking, table


def test_scorecard_counts_shared_ids_for_both_hotels(spark):
    hotels = [*HOTELS, {"master_code": "m3", "hotel_id_a": "9", "hotel_id_b": "1", "hotel_name": "Three"},
              {"master_code": "m4", "hotel_id_a": "1", "hotel_name": "Four"}]
    before, early = dt.date(2025, 3, 31), dt.date(2025, 1, 1)  # the last day of the earlier period; the day before it
    bookings = [booking(1, "30", 30, room_nights=6, gmv=Decimal(60)), booking(2, "30", 30, booking_date=before, room_nights=4),
                booking(3, "30", 30, booking_date=early, room_nights=50), booking(4, "30", 30, hotel_id="", room_nights=50)]
    visits = [{"file_name": "f", "loaded_at": dt.datetime(2025, 6, 30), "brand": "B", "channel": "app", "hotel_ref": "1",
               "visit_date": day, "visits": n} for day, n in ((dt.date(2025, 4, 2), 8), (before, 2))]
    answers = [{"response_id": i, "brand": "A", "hotel_id": "1", "score": s, "responded_at": dt.datetime(2025, 6, 1)}
               for i, s in enumerate((9, 10, 7, 6, 11, None))]
    got = {r.master_code: r for r in ha.hotel_scorecard(
        table(spark, "hotels", hotels), table(spark, "hotel_bookings", bookings), table(spark, "hotel_visits", visits),
        table(spark, "guest_surveys", answers), "2025-07-01").collect()}
    assert sorted(got) == ["m1", "m2", "m3", "m4"]
    for code in ("m1", "m4"):
        assert tuple(got[code])[2:] == (6, 4, 0.5, 60, 0, 0, 0, None, None, 4, 0, 25.0, None)
    assert tuple(got["m2"])[2:] == (0, 0, None, 0, 0, 0, 0, None, None, 0, 0, None, None)
    assert (got["m3"].visits, got["m3"].previous_visits, got["m3"].conversion) == (8, 2, 0.0)


def test_month_to_date_against_shorter_months(spark):
    days = {dt.date(2024, 3, 30): 2, dt.date(2024, 3, 31): 100, dt.date(2025, 2, 28): 4, dt.date(2025, 3, 1): 1,
            dt.date(2025, 3, 30): 5, dt.date(2025, 3, 31): 100, dt.date(2025, 1, 30): 100}
    rows = [booking(i, "30", 30, booking_date=day, room_nights=n) for i, (day, n) in enumerate(days.items())]
    rows.append(booking(99, "30", 30, booking_date=dt.date(2025, 3, 2), brand="B", room_nights=3))
    sales = hr.daily_sales(table(spark, "hotel_bookings", rows), table(spark, "hotels", HOTELS))
    got = {(r.brand, r.level, r.value): tuple(r)[3:6] + tuple(r)[9:11]
           for r in ha.month_to_date_growth(sales, "2025-03-31").collect()}
    assert got["A", "all", "All"] == (6, 4, 2, 0.5, 2.0) == got["A", "price_bucket", "<=1000"]
    assert got["B", "all", "All"] == (3, 0, 0, None, None)
    assert got["All", "all", "All"] == (9, 4, 2, 1.25, 3.5)
    for brand in ("A", "B", "All"):
        for level in ("price_bucket", "segment", "cluster"):
            assert sum(v[0] for k, v in got.items() if k[:2] == (brand, level)) == got[brand, "all", "All"][0]


def base_rows(spark, sold, exchanged=()):
    """Item base of (customer, order, day, product, revenue, cancel type)."""
    orders = {o: {"order_id": o, "customer_id": c, "created_at": dt.datetime.fromisoformat(day), "order_type": "store",
                  "inventory_status": "regular", "include_flag": 1, "country": "IN", "cancel_type": cancel}
              for c, o, day, _, _, cancel in sold}
    items = [{"item_id": i, "order_id": o, "product_id": p, "classification": "eyeframe",
              "net_revenue": None if net is None else Decimal(net)} for i, (_, o, _, p, net, _) in enumerate(sold)]
    returns = [{"exchange_order_id": o} for o in exchanged]
    return cu.base_rows(table(spark, "retail_orders", list(orders.values())), table(spark, "order_items", items),
                        table(spark, "order_returns", returns), "2025-06-30", 25)


def test_cohorts_are_followed_month_by_month(spark):
    base = base_rows(spark, [
        ("a", 1, "2025-04-30", 1, 10, None), ("a", 1, "2025-04-30", 2, None, None), ("b", 2, "2025-04-01", 1, 20, "partial_cancel"),
        ("a", 3, "2025-06-01", 1, 5, None), ("a", 4, "2025-06-30", 1, 5, None), ("c", 5, "2025-03-01", 1, 9, "cancel"),
        ("c", 6, "2025-06-02", 1, None, None), ("d", 7, "2025-05-01", 1, 9, None),  # order 7 replaces another
        ("0000000000", 8, "2025-05-01", 1, 9, None), (None, 9, "2025-05-01", 1, 9, None),
        ("b", 10, "2023-05-31", 1, 9, None)], exchanged=[7])
    got = sa.cohort_retention(base, dt.date(2023, 6, 1), dt.date(2025, 6, 30)).collect()
    assert sorted((r.cohort_month.month, *r[1:]) for r in got) == [
        (4, 0, 2, 2, 2, 30, 1.0, 15.0), (4, 1, 2, 0, 0, 0, 0.0, 15.0), (4, 2, 2, 1, 2, 10, 0.5, 20.0),
        (6, 0, 1, 1, 1, 0, 1.0, 0.0)]


def test_profit_takes_returns_and_mean_costs(spark):
    def cost(value, day="2025-01-01", remark="sale", currency="INR"):
        return 1, None if value is None else Decimal(value), currency, remark, dt.date.fromisoformat(day)

    base = base_rows(spark, [("a", 1, "2025-05-01", 1, 100, None), ("a", 1, "2025-05-01", 1, 50, None), (None, 2, "2025-05-01", 1, 30, None),
                             ("a", 3, "2025-05-01", 1, 70, "cancel"), ("a", 4, "2025-05-01", 2, None, None)])
    products = table(spark, "products", [{"product_id": 1, "brand": "x", "classification": "eyeframe", "cost_lines": [
        cost(10), cost(10), cost(40), cost(None), cost(99, "2023-12-30"), cost(99, remark="other"), cost(99, currency="USD")]}])
    returned = spark.createDataFrame([(1,), (77,)], "item_id bigint")
    got = {r.product_id: tuple(r)[1:] for r in sa.product_profit(
        base, returned, products, dt.date(2023, 12, 30), dt.date(2025, 6, 30)).collect()}
    assert got[1] == ("x", "eyeframe", 3, 1, 180, 50, pytest.approx(1 / 3), 20.0, 90.0, pytest.approx(90 / 130))
    assert got[2] == (None, None, 1, 0, 0, 0, 0.0, None, None, None)


@pytest.mark.parametrize("broadcast", [True, False])
def test_recommendations_against_plain_sums(spark, monkeypatch, capsys, broadcast):
    if not broadcast:
        monkeypatch.setattr(sa, "BROADCAST_PAIRS", 0)
        monkeypatch.setattr(sa, "COMPARED_PER_TASK", 2)
    baskets = {"a": [1, 2, 2], "b": [1, 2, 3], "c": [2, 3, 4], "d": [1], "e": [1], "f": [5], "g": [1, 4], "h": [6, 1]}
    sold = [(c, n, "2025-05-01", p, 1, None) for n, (c, ps) in enumerate(baskets.items()) for p in ps]
    sold += [("0000000000", 90, "2025-05-01", p, 1, None) for p in (1, 5)]
    kinds = {1: "Core", 2: None, 3: "Core", 4: "Discontinued", 5: "Core"}  # 6 isn't in the catalogue
    products = table(spark, "products", [{"product_id": p, "range_type": kind} for p, kind in kinds.items()])
    owners = {p: {c for c, ps in baskets.items() if p in ps} for p in range(1, 7)}
    expected = {}
    for c, ps in baskets.items():
        scores = {q: round(sum(len(owners[p] & owners[q]) / math.sqrt(len(owners[p]) * len(owners[q])) for p in set(ps)), 6)
                  for q in (1, 2, 3, 5) if q not in ps}
        best = sorted((-s, q) for q, s in scores.items() if s > 0)[:2]
        expected |= {(c, at): (q, -s) for at, (s, q) in enumerate(best, 1)}
    recommended = sa.product_recommendations(base_rows(spark, sold), products, most=2)
    got = recommended.collect()
    assert {(r.customer_id, r["rank"]): (r.product_id, r.score) for r in got} == expected and len(got) == len(expected)
    assert expected["d", 1] == expected["e", 1] and ("f", 1) not in expected
    if broadcast:
        recommended.explain()
        assert not re.search(r"Exchange hashpartitioning\([^)]*other", capsys.readouterr().out)  # scores stay where they are
