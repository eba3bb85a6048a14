"""Customer feature table on a few rows, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.plans import customers as cu
from tests.test_hotel_jobs import table

END = "2025-06-30"


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def order(number, customer, created, **more):
    return {"order_id": number, "customer_id": customer, "created_at": day(created), "order_type": "store",
            "inventory_status": "regular", "include_flag": 1, "country": "IN"} | more


def item(number, in_order, net, gross, **more):
    return {"item_id": number, "order_id": in_order, "product_id": 1, "classification": "eyeframe",
            "net_revenue": net and Decimal(net), "gross_revenue": gross and Decimal(gross)} | more


def back(number, in_order, of_item, created, **more):
    return {"return_id": number, "order_id": in_order, "item_id": of_item, "created_at": day(created),
            "classification": "eyeframe", "status": "received"} | more


def discount(**parts):
    names = ["grand_total", "shipping", "tax", "total_after_discount", *cu.DISCOUNT_PARTS, "gift_card"]
    return tuple(None if parts.get(n) is None else Decimal(parts[n]) for n in names)


def answer(source, score, on=None):
    return source, score, on and dt.date.fromisoformat(on)


@pytest.fixture(scope="module")
def shop(spark):
    """Made-up orders of customers a and b, and of others who have no regular order."""
    orders = [
        order(1, "a", "2025-03-01", order_type="online", net_revenue=Decimal(100), postal_code="100", survey_answers=[
            answer("primary", 7, "2025-03-09"), answer("primary", 9, "2025-03-05"), answer("secondary", 10, "2025-03-20")]),
        order(2, "a", "2025-04-01", net_revenue=Decimal(30), store_id="s1", postal_code="100", survey_answers=[
            answer("primary", None, "2025-06-01"), answer("secondary", 3), answer("secondary", 3, "2025-04-10")]),
        order(3, "a", "2025-04-05", net_revenue=Decimal(0), survey_answers=[answer("primary", 1, "2025-06-01")]),  # replaces item 11
        order(4, "a", "2025-05-01", cancel_type="cancel", survey_answers=[answer("primary", 10, "2025-06-02")]),
        order(5, "a", "2025-05-02", cancel_type="cancel"),
        order(6, "a", "2023-12-30"),  # the day before the window
        order(7, "a", "2025-06-01", order_type="wholesale"),
        order(8, "b", "2023-12-31", store_id="unknown", postal_code="100"),  # the first day
        order(9, "c", "2025-05-01"),  # replaces an item of an unknown order
        order(10, None, "2025-05-01"),
        order(11, "d", "2025-05-01", country="US"), order(12, "d", "2025-05-01", inventory_status="PRE"),
        order(13, "d", "2025-07-01"), order(14, "d", "2025-05-01", include_flag=None),
    ]
    items = [
        item(11, 1, 40, 50, discount=discount(grand_total=10, shipping=1, tax=2, total_after_discount=5, bogo=3, gift_card=9)),
        item(12, 1, 60, 70, discount=discount(grand_total=10, tax=2, total_after_discount=5, bogo=1)),
        item(21, 2, 30, 35), item(31, 3, None, None, discount=discount(bogo=50)), item(41, 4, 20, 25),
        item(51, 5, 5, 6), item(52, 5, 1, 1, classification="loyalty_service"), item(61, 6, 900, 900),
        item(71, 7, 900, 900), item(81, 8, None, None), *(item(10 * o, o, 900, 900) for o in range(9, 15)),
    ]
    replaced = back(1, 1, 11, "2025-04-02", exchange_order_id=3, inventory_type="GOOD - resaleable")
    returns = [
        replaced, replaced, back(2, 1, 11, "2025-04-01", inventory_type="bad"),
        back(3, 1, 12, "2025-04-03", inventory_type="Bad inventory"),
        back(3, 1, 12, "2025-04-04", inventory_type="good", status="customer_cancelled"),
        back(4, 3, 31, "2025-05-01", inventory_type="bad, not good"), back(5, 4, 41, "2025-05-03"),
        back(6, 2, 21, "2025-05-03", classification="prescription_lens"),
        back(7, 99, 990, "2025-05-01", exchange_order_id=9),
    ]
    early, late = day("2025-01-01"), day("2025-03-03")
    cases = [
        {"order_id": 1, "customer_id": "a", "touches": 2, "csat": [("Yes", late), (" Yes", day("2025-05-05")), ("no", late), ("maybe", late)]},
        {"order_id": 1, "touches": 3}, {"order_id": 2, "touches": None}, {"order_id": 3, "touches": 100},
        {"order_id": 6, "csat": [("YES", early), (None, None)]}, {"customer_id": "a", "touches": 77},
        {"customer_id": "b", "touches": 3}, {"customer_id": "b", "touches": 4}, {"customer_id": " b", "touches": 50},
    ]
    stores = [{"store_id": "s1", "postal_code": "200", "city": "Pune", "metropolitan": "Yes"},
              {"store_id": "s2", "postal_code": "100", "metropolitan": "Yes"},
              {"store_id": "s3", "postal_code": "100", "city": "Agra", "metropolitan": "No"}]
    return [table(spark, name, rows) for name, rows in (
        ("retail_orders", orders), ("order_items", items), ("order_returns", returns), ("service_cases", cases), ("stores", stores))]


@pytest.fixture(scope="module")
def customers(spark, shop):
    whole = cu.customer_360(*shop, END)
    return spark.createDataFrame(whole.collect(), whole.schema)


def test_customer_table(customers):
    got = {r.customer_id: r.asDict() for r in customers.collect()}
    assert sorted(got) == ["a", "b"]
    assert got["a"] == {
        "customer_id": "a", "last_order_date": dt.date(2025, 5, 2), "orders": 4, "online_orders": 1, "offline_orders": 3,
        "net_sales": 155, "gross_sales": 186, "items": 5,
        "ticket_contacts": 10,  # five for each of the two items of order 1
        "avg_csat": 0.6667, "recent_nps": 3,
        "returned_items": 2, "refund_amount": 200, "qc_fail_items": 1, "refunded_items": 2,
        "returned_items_all": 3, "qc_fail_items_all": 2, "refunded_items_all": 2,
        "cancelled_orders": 1, "cancelled_items": 1, "cancelled_net": 20, "cancelled_gross": 25,
        "net_discount": 8, "bogo": 4, "store_credit": None, "voucher": None, "wallet": None, "wallet_plus": None,
        "automatic": None, "exchanged_items": 1, "city": "Pune", "location_type": "Metro"}
    known = {"customer_id": "b", "last_order_date": dt.date(2023, 12, 31), "orders": 1, "online_orders": 0, "offline_orders": 1,
             "items": 1, "ticket_contacts": 7, "city": "Agra", "location_type": "Non-Metro"}
    assert got["b"] == dict.fromkeys(customers.columns) | known


def test_parts_agree_with_the_customer_table(shop, customers):
    orders, items, returns, cases, _ = shop
    base, latest = cu.base_rows(orders, items, returns, END), cu.latest_returns(returns, orders)
    whole = {r.customer_id: r.asDict() for r in customers.collect()}
    for part in (cu.order_summary(base), cu.return_summary(base, latest), cu.cancellation_summary(base, items),
                 cu.discount_summary(base), cu.exchange_summary(base, returns), cu.ticket_contacts(base, cases)):
        rows = {r.customer_id: r.asDict() for r in part.collect() if r.customer_id in whole}
        assert "a" in rows
        assert all(whole[c][name] == value for c, row in rows.items() for name, value in row.items())


def test_latest_answers_and_scores(shop):
    orders, items, returns, cases, _ = shop
    assert [tuple(r) for r in cu.latest_csat(cases, orders).collect()] == [("a", "no", day("2025-03-03"))]
    scores = {r.order_id: (r.nps_score, r.response_date, r.nps_class) for r in cu.order_nps(orders, END).collect()}
    assert scores == {1: (9, dt.date(2025, 3, 5), "Promoter"), 2: (3, dt.date(2025, 4, 10), "Detractor"),
                      3: (1, dt.date(2025, 6, 1), "Detractor")}
    assert [tuple(r) for r in cu.latest_nps(orders, items, returns, END).collect()] == [("a", 3, dt.date(2025, 4, 10))]


def test_latest_returns(shop):
    got = {r.item_id: tuple(r)[1:] for r in cu.latest_returns(shop[2], shop[0]).collect()}
    assert got == {11: (1, 1, 11, 100, "Good Inventory"), 12: (3, 1, 12, 100, "Bad Inventory"), 31: (4, 3, 31, 0, "Bad Inventory"),
                   41: (5, 4, None, 0, "other"), 990: (7, 99, 990, None, "other")}


def test_ratios(customers):
    got = {r.customer_id: tuple(r)[1:] for r in cu.behaviour_ratios(customers).collect()}
    # The selling price of a would be (155 - 200 - 20) / 2, which is below 0.
    assert got == {"a": (4.0, 0.0, 1.29, 0.4, 2.5, 0.67, 1.25, 0.25, 0.2, 0.02), "b": (0.0, 0.0, 0.0, 0.0, 7.0, 0.0, 1.0, 0.0, 0.0, 0.0)}


def test_ratios_round_halves_to_even_and_discount_without_sales_is_whole(customers):
    changed = customers.where("customer_id = 'a'").withColumns({
        "orders": F.lit(8), "ticket_contacts": F.lit(1), "items": F.lit(3), "gross_sales": F.lit(Decimal(-5))})
    row = cu.behaviour_ratios(changed).first()
    assert (row.contacts_per_order, row.items_per_order, row.discount_per_sales) == (0.12, 0.38, 1.0)


def test_flags(customers):
    got = {r.customer_id: tuple(r)[1:] for r in cu.behaviour_flags(customers).collect()}
    assert got == {"a": ("Detractor", 1, 1, "Detractor", "Metro", 0.6667), "b": ("Unknown", 0, 0, "Non-Detractor", "Non-Metro", 0.0)}
