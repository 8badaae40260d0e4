"""Device credit and product pairs on rows made up for the tests, with one customer and one order that hold most rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from tallyspark.operators.shop.affinity import products_bought_together, revenue_by_last_device
from tallyspark.sources.shop import Shop


def shop(spark, orders=(), sessions=(), items=()) -> Shop:
    return Shop(
        None, None,
        spark.createDataFrame(orders, "order_id long, customer_id long, order_date date, status string, total_amount decimal(10,2)"),
        spark.createDataFrame(items, "item_id long, order_id long, product_id long"),
        spark.createDataFrame(sessions, "session_id long, customer_id long, session_date date, device string"),
    )


def test_orders_are_credited_to_the_last_session_before_them(spark):
    draw, first = random.Random(4), dt.date(2025, 1, 1)
    customers = [1] * 8 + [2, 3, None]
    sessions = [(i, draw.choice(customers), first + dt.timedelta(draw.randrange(90)), draw.choice(["mobile", "Mobile", "desktop"])) for i in range(600)]
    orders = [(i, draw.choice([1, 1, 2, 3, 4]), first + dt.timedelta(draw.randrange(-5, 90)), draw.choice(["delivered", "delivered", "Delivered"]), Decimal(i) / 100) for i in range(200)]
    expected: dict = {}
    for _, customer, day, status, amount in orders:
        if status != "delivered":
            continue
        last = max(((s[2], s[0], s[3]) for s in sessions if s[1] == customer and s[2] <= day), default=(None, None, None))
        found = expected.setdefault(last[2], [0, Decimal(0), []])
        found[0], found[1] = found[0] + 1, found[1] + amount
        found[2] += [(day - last[0]).days] if last[0] else []
    got = {r.device: (r.orders, r.revenue, r.avg_days) for r in revenue_by_last_device(shop(spark, orders, sessions)).collect()}
    assert got == {d: (n, total, pytest.approx(sum(days) / len(days)) if days else None) for d, (n, total, days) in expected.items()}


@pytest.mark.parametrize("at_once", [7, 1000])
def test_all_pairs_of_an_order_are_counted_once(spark, at_once):
    draw = random.Random(6)
    lines = [(0, p) for p in range(60)] + [(draw.randrange(1, 40), draw.randrange(70)) for _ in range(200)]
    baskets: dict[int, set] = {}
    for order, product in lines:
        baskets.setdefault(order, set()).add(product)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    alone = Counter(p for b in baskets.values() for p in b)
    rows = products_bought_together(shop(spark, items=[(i, *line) for i, line in enumerate(lines)]), at_once).collect()
    assert {(r.product_a, r.product_b): tuple(r)[2:] for r in rows} == {(a, b): (n, alone[a], alone[b]) for (a, b), n in pairs.items()}
    assert len(rows) == len(pairs)
