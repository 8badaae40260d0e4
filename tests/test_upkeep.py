"""Stock for open orders and merged accounts, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

from tallyspark.plans import jobs
from tallyspark.sources import schemas
from tallyspark.sources.store import TableStore


def write(spark, folder: str, name: str, rows: list[dict]) -> None:
    schema = schemas.RAW_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_stock_goes_to_the_oldest_orders_first(spark, scratch_dir):
    # Product 1 is on most lines, product 9 is unknown, product 3 has a negative stock.
    draw, first = random.Random(3), dt.date(2025, 1, 1)
    stock = {1: 150, 2: None, 3: -4, 4: 20}
    orders = [
        {"order_id": i, "customer_id": i % 7, "order_date": first + dt.timedelta(draw.randrange(30)), "total_amount": Decimal(1),
         "status": draw.choice(["pending", "processing", None, "Pending", "shipped"]), "shipped_date": draw.choice([None, None, None, first])}
        for i in range(120)
    ]
    items = [
        {"item_id": i, "order_id": draw.randrange(110), "product_id": draw.choice([1, 1, 1, 1, 2, 3, 4, 9]), "quantity": draw.randrange(-1, 5), "unit_price": Decimal(1)}
        for i in range(300)
    ]
    write(spark, scratch_dir, "shop_orders", orders)
    write(spark, scratch_dir, "order_items", items + items[:20])
    write(spark, scratch_dir, "products", [{"product_id": p, "product_name": "p", "category": "c", "price": Decimal(1), "stock_qty": n} for p, n in stock.items()])
    for name in ("customers", "user_sessions"):
        write(spark, scratch_dir, name, [])

    left = {p: max(n or 0, 0) for p, n in stock.items()}
    waiting = {o["order_id"]: o for o in orders if o["shipped_date"] is None and (o["status"] or "pending") in ("pending", "processing")}
    ordered, reserved, lines = Counter(), Counter(), {}
    for i in sorted((i for i in items if i["order_id"] in waiting), key=lambda i: (waiting[i["order_id"]]["order_date"], i["order_id"], i["item_id"])):
        asked = max(i["quantity"], 0)
        taken = lines[i["item_id"]] = min(asked, left.get(i["product_id"], 0))
        if taken:
            left[i["product_id"]] -= taken
        ordered[i["order_id"]] += asked
        reserved[i["order_id"]] += taken

    def verdict(order: int) -> str:
        if not ordered[order]:
            return "nothing ordered"
        return "complete" if reserved[order] == ordered[order] else "partial" if reserved[order] else "none"

    store = TableStore(os.path.join(scratch_dir, "out"))
    got = {r.order_id: tuple(r)[1:] for r in jobs.dispatch_open_orders(spark, scratch_dir, store).collect()}
    assert got == {n: (o["customer_id"], o["order_date"], ordered[n], reserved[n], verdict(n)) for n, o in waiting.items()}
    assert {v[-1] for v in got.values()} == {"nothing ordered", "complete", "partial", "none"}
    assert {r.item_id: r.reserved for r in store.read_stored(spark, "reserved_lines").collect()} == lines
    assert {r.product_id: r.stock_left for r in store.read_stored(spark, "stock_left").collect()} == left


def test_customers_of_one_email_become_one_account(spark, scratch_dir):
    day, folder = dt.date(2025, 1, 1), os.path.join(scratch_dir, "in")
    emails = {5: "Ä@x.org", 3: " ä@X.org\t", 8: "ä@x.org", 4: "b@x.org", 6: " ", 7: ""}
    write(spark, folder, "customers", [{"customer_id": i, "name": "n", "email": e, "signup_date": day} for i, e in emails.items()])
    buyers = [5, 3, 8, 8, 4, 7, None, 99]
    write(spark, folder, "shop_orders", [{"order_id": i, "customer_id": c, "order_date": day, "total_amount": Decimal("1.10")} for i, c in enumerate(buyers)])
    write(spark, folder, "user_sessions", [{"session_id": i, "customer_id": c, "session_date": day, "duration_mins": Decimal(1), "device": "tablet"} for i, c in enumerate([8, None, 6])])

    store = TableStore(os.path.join(scratch_dir, "out"))
    expected = {(3, 3, 4, 1, Decimal("4.40")), (4, 1, 1, 0, Decimal("1.10")), (6, 1, 0, 1, Decimal(0)), (7, 1, 1, 0, Decimal("1.10"))}
    assert {tuple(r) for r in jobs.merge_customer_accounts(spark, folder, store).collect()} == expected
    written = {name: store.read_stored(spark, name) for name in ("customers", "shop_orders", "user_sessions")}
    assert {r.order_id: r.customer_id for r in written["shop_orders"].collect()} == dict(enumerate([3, 3, 3, 3, 4, 7, None, 99]))
    assert {tuple(r) for r in store.read_stored(spark, "merged_ids").collect()} == {(5, 3), (8, 3)}

    # Merging what was written changes nothing.
    again = os.path.join(scratch_dir, "again")
    for name, rows in written.items():
        rows.write.parquet(os.path.join(again, f"{name}.parquet"))
    second = TableStore(os.path.join(scratch_dir, "second"))
    assert {(r.customer_id, r.merged, r.orders) for r in jobs.merge_customer_accounts(spark, again, second).collect()} == {(i, 1, n) for i, _, n, _, _ in expected}
    for name, rows in written.items():
        assert sorted(map(str, second.read_stored(spark, name).collect())) == sorted(map(str, rows.collect()))
