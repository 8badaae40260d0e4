"""What belongs together in the shop: orders and the sessions before them, products of one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.ids import running_max
from tallyspark.sources.shop import Shop

#: Products of one order that meet in one task; larger orders are split.
PRODUCTS_AT_ONCE = 1000


def revenue_by_last_device(shop: Shop) -> DataFrame:
    """Delivered orders, their revenue and the days since the session, per device of the last session before the order.

    An order's session is the customer's latest on or before its date, on one
    date that with the largest id. Orders without one have device NULL.

    Orders and sessions are laid out together by customer and date, and every
    order takes the running maximum of the sessions before it. A customer with
    very many sessions is spread over several tasks.
    """
    session = F.struct("session_date", "session_id", "device")
    none = F.lit(None).cast("struct<session_date:date,session_id:bigint,device:string>")
    sessions = shop.sessions.filter("customer_id is not null").select(
        "customer_id", F.col("session_date").alias("day"), F.lit(0).alias("is_order"), F.col("session_id").alias("id"), session.alias("session"), F.lit(None).cast("decimal(10,2)").alias("amount")
    )
    orders = shop.orders.filter("status = 'delivered'").select(
        "customer_id", F.col("order_date").alias("day"), F.lit(1).alias("is_order"), F.col("order_id").alias("id"), none.alias("session"), F.col("total_amount").alias("amount")
    )
    credited = running_max(sessions.unionByName(orders), "session", ["day", "is_order", "id"], ["customer_id"], name="last").filter("is_order = 1")
    return credited.groupBy(F.col("last.device").alias("device")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"),
        F.avg(F.date_diff("day", "last.session_date")).alias("avg_days"),
    )


def products_bought_together(shop: Shop, at_once: int = PRODUCTS_AT_ONCE) -> DataFrame:
    """Distinct orders that hold both products, for every two products that share an order, and the orders of each.

    An order with more than ``at_once`` products is cut into blocks by a hash of
    the product, and each block meets each other block in a task of its own.
    """
    lines = shop.order_items.select("order_id", "product_id").distinct()
    blocks = F.ceil(F.count(F.lit(1)) / at_once).cast("int")
    large = lines.groupBy("order_id").agg(blocks.alias("blocks")).filter("blocks > 1")
    dealt = lines.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own, met = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = dealt.select("order_id", F.col("product_id").alias("product_a"), own.alias("block_a"), met.alias("block_b"))
    second = dealt.select("order_id", F.col("product_id").alias("product_b"), own.alias("block_b"), met.alias("block_a"))
    pairs = first.join(second, ["order_id", "block_a", "block_b"]).filter("product_a < product_b").groupBy("product_a", "product_b")
    orders = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return (
        pairs.agg(F.count(F.lit(1)).alias("orders_together"))
        .join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b")
    )
