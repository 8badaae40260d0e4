"""Upkeep of the shop's records: stock given to open orders, and accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.ids import running_sum
from tallyspark.functions.text import strip_blanks
from tallyspark.sources.shop import Shop


def open_orders(shop: Shop) -> DataFrame:
    """Orders that wait for dispatch: not shipped, and pending or processing."""
    return shop.orders.filter("shipped_date is null and status in ('pending', 'processing')")


def reserved_lines(shop: Shop) -> DataFrame:
    """Lines of open orders with the units ``ordered`` and those ``reserved`` for them from stock.

    Lines are served by order date, order and line. Each takes its quantity, or
    what is left of its product. Negative quantities and stocks count as 0, as
    does the stock of an unknown product. What earlier lines took is a running
    sum per product, so a product that most orders contain is spread over
    several tasks.
    """
    lines = shop.order_items.select("order_id", "item_id", "product_id", F.greatest("quantity", F.lit(0)).cast("long").alias("ordered"))
    waiting = lines.join(open_orders(shop).select("order_id", "order_date"), "order_id")
    asked = running_sum(waiting, "ordered", ["order_date", "order_id", "item_id"], ["product_id"], name="asked")
    stock = shop.products.select("product_id", F.greatest("stock_qty", F.lit(0)).cast("long").alias("stock"))
    left = F.coalesce("stock", F.lit(0)) - (F.col("asked") - F.col("ordered"))
    return asked.join(stock, "product_id", "left").select(
        "order_id", "item_id", "product_id", "ordered", F.greatest(F.least("ordered", left), F.lit(0)).cast("long").alias("reserved")
    )


def stock_left(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Stock of every product after the units reserved in ``lines``."""
    taken = lines.groupBy("product_id").agg(F.sum("reserved").alias("reserved"))
    stock = F.greatest("stock_qty", F.lit(0)).cast("long")
    return products.join(taken, "product_id", "left").select("product_id", (stock - F.coalesce("reserved", F.lit(0))).alias("stock_left"))


def dispatch_verdicts(shop: Shop, lines: DataFrame) -> DataFrame:
    """One row per open order: units ordered and reserved, and whether it can go out complete."""
    units = lines.groupBy("order_id").agg(F.sum("ordered").alias("ordered"), F.sum("reserved").alias("reserved"))
    ordered, reserved = (F.coalesce(c, F.lit(0)) for c in ("ordered", "reserved"))
    verdict = (
        F.when(ordered == 0, "nothing ordered").when(reserved == ordered, "complete").when(reserved == 0, "none").otherwise("partial")
    )
    return open_orders(shop).join(units, "order_id", "left").select(
        "order_id", "customer_id", "order_date", ordered.alias("units_ordered"), reserved.alias("units_reserved"), verdict.alias("verdict")
    )


def account_ids(customers: DataFrame) -> DataFrame:
    """For each customer_id the smallest one registered under the same email, as ``kept_id``.

    Emails are equal whatever their letter case and the blanks and tabs around
    them. A customer without an email keeps an account of its own.
    """
    email = F.lower(strip_blanks("email"))
    # No stripped email starts with a tab, so these names meet no other.
    account = F.when(email != "", email).otherwise(F.concat(F.lit("\t"), F.col("customer_id")))
    named = customers.select("customer_id", account.alias("account"))
    kept = named.groupBy("account").agg(F.min("customer_id").alias("kept_id"))
    return named.join(kept, "account").groupBy("customer_id").agg(F.min("kept_id").alias("kept_id"))


def under_kept_ids(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with each merged customer_id replaced by the one kept; other ids, and NULL, stay."""
    moved = rows.join(merged.select("customer_id", "kept_id"), "customer_id", "left")
    return moved.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(rows.columns)


def account_totals(customers: DataFrame, ids: DataFrame, orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per account: customers rows merged in it, its orders, sessions and money spent.

    ``customers`` are all rows as registered, ``ids`` the result of
    :func:`account_ids`; orders and sessions already stand under the ids kept.
    """
    merged = customers.join(ids, "customer_id").groupBy(F.col("kept_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("merged"))
    bought = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spent"))
    visits = sessions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sessions"))
    return merged.join(bought, "customer_id", "left").join(visits, "customer_id", "left").select(
        "customer_id", "merged", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("sessions", F.lit(0)).alias("sessions"),
        F.coalesce("spent", F.lit(0)).cast("decimal(22,2)").alias("total_spent"),
    )
