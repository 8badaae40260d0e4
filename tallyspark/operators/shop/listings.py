"""Shop listings: filtered, sorted and top-k views of single tables.

Every function takes a :class:`~tallyspark.sources.shop.Shop` bundle (loaded
with declared defaults, so a NULL status already reads 'pending') and returns
a lazy DataFrame. Filters are plain column predicates on stored columns, so
they reach the Parquet scan as pushed filters. Top-k requests compile to
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
meet in the final merge, so no full sort or shuffle of the table happens.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.sources.shop import Shop

PREVIEW_TABLES = ("customers", "products", "shop_orders", "order_items")


def _as_date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def table_preview(shop: Shop, n: int = 5) -> DataFrame:
    """First ``n`` rows by key of each core table, one output row per table row.

    row_text is the row as JSON text in column order (NULL fields kept).
    """
    tables = shop.as_dict()
    parts = []
    for name in PREVIEW_TABLES:
        df = tables[name]
        key = df.columns[0]
        top = df.orderBy(F.col(key).asc()).limit(n)
        parts.append(
            top.select(
                F.lit(name).alias("table_name"),
                F.col(key).cast(T.LongType()).alias("row_key"),
                F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_text"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def customers_by_signup(shop: Shop, newest_first: bool = True) -> DataFrame:
    """All customers ordered by signup date."""
    order = F.col("signup_date").desc() if newest_first else F.col("signup_date").asc()
    return shop.customers.select("customer_id", "name", "city", "signup_date").orderBy(order, "customer_id")


def orders_by_status(shop: Shop, status: str = "pending") -> DataFrame:
    """Orders whose status text equals ``status`` exactly, newest first."""
    return (
        shop.orders.filter(F.col("status") == status)
        .select("order_id", "customer_id", "total_amount", "order_date")
        .orderBy(F.col("order_date").desc(), "order_id")
    )


def order_status_count(shop: Shop) -> DataFrame:
    """Number of orders per distinct status text."""
    return shop.orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count")).orderBy("status")


def products_in_price_range(shop: Shop, low: Decimal | int = 1000, high: Decimal | int = 5000) -> DataFrame:
    """Products with low <= price <= high, cheapest first."""
    return (
        shop.products.filter(F.col("price").between(F.lit(Decimal(low)), F.lit(Decimal(high))))
        .select("product_id", "product_name", "category", "price")
        .orderBy("price", "product_id")
    )


def top_orders(shop: Shop, k: int = 10) -> DataFrame:
    """The k largest orders by amount; the smaller order_id wins a tie at the cut."""
    return (
        shop.orders.select("order_id", "customer_id", "total_amount", "status")
        .orderBy(F.col("total_amount").desc(), F.col("order_id").asc())
        .limit(k)
    )


def high_value_deliveries(
    shop: Shop, since: dt.date | str = "2025-01-01", above: Decimal | int = 10000
) -> DataFrame:
    """Delivered orders on or after ``since`` with amount strictly above ``above``."""
    return (
        shop.orders.filter(
            (F.col("status") == "delivered")
            & (F.col("order_date") >= _as_date(since))
            & (F.col("total_amount") > F.lit(Decimal(above)))
        )
        .select("order_id", "customer_id", "total_amount", "order_date")
        .orderBy(F.col("total_amount").desc(), "order_id")
    )


def customers_matching(
    shop: Shop, pattern: str = "%@gmail.com", column: str = "email", ignore_case: bool = False
) -> DataFrame:
    """Customers whose ``column`` matches a LIKE pattern, by name."""
    target = F.col(column)
    cond = target.ilike(pattern) if ignore_case else target.like(pattern)
    return (
        shop.customers.filter(cond)
        .select("customer_id", "name", "email", "city")
        .orderBy(F.col("name").asc_nulls_last(), "customer_id")
    )


def unshipped_orders(shop: Shop) -> DataFrame:
    """Orders without a shipped date, any status, oldest first."""
    return (
        shop.orders.filter(F.col("shipped_date").isNull())
        .select("order_id", "customer_id", "order_date", "status", "total_amount")
        .orderBy("order_date", "order_id")
    )


def discounted_prices(shop: Shop, rate: Decimal | str = Decimal("0.20")) -> DataFrame:
    """Every product with a percentage discount; each amount rounded to cents on its own."""
    r = F.lit(Decimal(str(rate)))
    price = F.col("price")
    money = T.DecimalType(12, 2)
    return shop.products.select(
        "product_id",
        "product_name",
        "category",
        price.alias("original_price"),
        F.round(price * (F.lit(Decimal(1)) - r), 2).cast(money).alias("discounted_price"),
        F.round(price * r, 2).cast(money).alias("you_save"),
    ).orderBy(F.col("original_price").desc(), "product_id")


def priority_label(amount: Column, levels: int = 3) -> Column:
    """Priority of an order amount: three levels (CRITICAL, URGENT, NORMAL) or two."""
    if levels == 3:
        return (
            F.when(amount > Decimal(20000), "CRITICAL")
            .when(amount.between(Decimal(5000), Decimal(20000)), "URGENT")
            .otherwise("NORMAL")
        )
    if levels == 2:
        return F.when(amount > Decimal(10000), "URGENT").otherwise("NORMAL")
    raise ValueError("levels must be 2 or 3")


def order_priorities(
    shop: Shop, levels: int = 3, since: dt.date | str = "2025-01-01", k: int = 5
) -> DataFrame:
    """The k largest unshipped orders since a date, each with a priority label."""
    return (
        shop.orders.filter(F.col("shipped_date").isNull() & (F.col("order_date") >= _as_date(since)))
        .orderBy(F.col("total_amount").desc(), F.col("order_id").asc())
        .limit(k)
        .select(
            "order_id", "customer_id", "order_date", "status", "total_amount",
            priority_label(F.col("total_amount"), levels).alias("priority"),
        )
    )
