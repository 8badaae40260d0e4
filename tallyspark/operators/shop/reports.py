"""Shop sales, customer and session reports.

Plan shape shared by these reports: the fact tables (orders, order lines,
sessions) are aggregated to one row per join key *before* any join, so a
customer or product with a third of all rows costs one partial aggregate per
map task instead of a hot join partition. Joins then meet one-row-per-key
tables; a side proven small is broadcast. Money stays decimal, and shown
ratios use exact half-away-from-zero rounding.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.ids import number_rows
from tallyspark.functions.numeric import round_ratio
from tallyspark.sources.shop import Shop

M20 = T.DecimalType(20, 2)
M22 = T.DecimalType(22, 2)
DELIVERED = "delivered"


def _as_date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def _month(c: str) -> Column:
    return F.date_format(F.col(c), "yyyy-MM")


def _delivered(shop: Shop) -> DataFrame:
    return shop.orders.filter(F.col("status") == DELIVERED)


def _orders_per_customer(orders: DataFrame) -> DataFrame:
    """One row per customer_id: order count and amount."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").alias("amount")
    )


def delivered_revenue_summary(shop: Shop) -> DataFrame:
    """One row over delivered orders: count, revenue, average (2 places) and largest."""
    agg = _delivered(shop).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast(M20).alias("total_revenue"),
        F.max("total_amount").alias("largest_order"),
    )
    return agg.select(
        "total_orders",
        "total_revenue",
        round_ratio("total_revenue", "total_orders", 2, num_scale=2).alias("avg_order_value"),
        "largest_order",
    )


def _line_facts(shop: Shop) -> DataFrame:
    """Order lines (one per item_id) of known products, with their line total."""
    lines = shop.order_items.select(
        "item_id", "order_id", "product_id", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("line_total"),
    )
    return lines


def category_revenue(shop: Shop) -> DataFrame:
    """Per product category: distinct orders with a line in it and line revenue."""
    per_order = (
        _line_facts(shop)
        .join(shop.products.select("product_id", "category"), "product_id")
        .groupBy("category", "order_id")
        .agg(F.sum("line_total").alias("rev"))
    )
    return (
        per_order.groupBy("category")
        .agg(F.count(F.lit(1)).alias("orders_containing"), F.sum("rev").cast(M22).alias("category_revenue"))
        .orderBy(F.col("category_revenue").desc(), "category")
    )


def monthly_orders(shop: Shop) -> DataFrame:
    """Order count and amount per 'yyyy-MM' month, all statuses."""
    return (
        shop.orders.groupBy(_month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("num_orders"), F.sum("total_amount").cast(M20).alias("monthly_revenue"))
        .orderBy("month")
    )


def active_cities(shop: Shop, more_than: int = 2) -> DataFrame:
    """Cities with more than ``more_than`` orders, counting customers who ordered."""
    per_customer = _orders_per_customer(shop.orders)
    return (
        per_customer.join(shop.customers.select("customer_id", "city"), "customer_id")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("n_orders").cast("long").alias("total_orders"))
        .filter(F.col("total_orders") > more_than)
        .orderBy(F.col("total_orders").desc(), F.col("city").asc_nulls_last())
    )


def device_conversion(shop: Shop, min_sessions: int = 5, avg_above: Decimal | int = 15) -> DataFrame:
    """Per device text: sessions, mean duration, conversions and conversion rate.

    Kept when a device has at least ``min_sessions`` sessions and its exact
    mean duration is strictly above ``avg_above`` (compared as sum > bound x
    count, so no rounding happens before the test).
    """
    agg = shop.sessions.groupBy("device").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("duration_mins").alias("_dur"),
        F.sum(F.when(F.col("converted"), 1).otherwise(0)).cast("long").alias("conversions"),
    )
    bound = F.lit(Decimal(str(avg_above)))
    return (
        agg.filter((F.col("total_sessions") >= min_sessions) & (F.col("_dur") > bound * F.col("total_sessions")))
        .select(
            "device",
            "total_sessions",
            round_ratio("_dur", "total_sessions", 2, num_scale=2, precision=10).alias("avg_duration"),
            "conversions",
            round_ratio(F.col("conversions") * 100, "total_sessions", 1, precision=10).alias("conversion_rate_pct"),
        )
        .orderBy(F.col("conversion_rate_pct").desc(), "device")
    )


def order_rank_per_customer(shop: Shop) -> DataFrame:
    """Number each customer's orders from the largest amount down (ties by order_id).

    Uses the skew-safe numbering, so one customer with a huge order history
    is split over several tasks.
    """
    numbered = number_rows(
        shop.orders.select("customer_id", "order_id", "order_date", "total_amount"),
        order=[F.col("total_amount").desc(), F.col("order_id").asc()],
        group=["customer_id"],
        name="rank_within_customer",
    )
    return numbered.select(
        "customer_id", "order_id", "order_date", "total_amount",
        F.col("rank_within_customer").cast("int").alias("rank_within_customer"),
    ).orderBy("customer_id", "rank_within_customer")


def revenue_month_over_month(shop: Shop) -> DataFrame:
    """Delivered revenue per month against the previous month that has delivered orders."""
    monthly = _delivered(shop).groupBy(_month("order_date").alias("month")).agg(
        F.sum("total_amount").cast(M20).alias("revenue")
    )
    # One row per month: a window over the whole (tiny) aggregate is fine.
    w = Window.orderBy("month")
    return (
        monthly.withColumn("prev_month", F.lag("revenue").over(w))
        .withColumn("absolute_change", (F.col("revenue") - F.col("prev_month")).cast(T.DecimalType(21, 2)))
        .withColumn(
            "pct_change",
            round_ratio(F.col("absolute_change") * 100, "prev_month", 1, num_scale=2, den_scale=2, precision=10),
        )
        .select("month", "revenue", "prev_month", "absolute_change", "pct_change")
        .orderBy("month")
    )


def tier_of(spend: Column) -> Column:
    """Customer tier of a delivered spend: VIP, High Value, Active or Never Purchased."""
    return (
        F.when(spend > Decimal(30000), "VIP")
        .when(spend > Decimal(10000), "High Value")
        .when(spend > Decimal(0), "Active")
        .otherwise("Never Purchased")
    )


def customer_spend(shop: Shop) -> DataFrame:
    """Delivered spend of every customers row (0 when none)."""
    spend = _orders_per_customer(_delivered(shop))
    return shop.customers.select("customer_id").join(spend, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("amount"), F.lit(Decimal("0.00"))).cast(M20).alias("spend")
    )


def customer_tiers(shop: Shop) -> DataFrame:
    """Customers, revenue and revenue share per spend tier."""
    per_tier = customer_spend(shop).groupBy(tier_of(F.col("spend")).alias("tier")).agg(
        F.count(F.lit(1)).alias("num_customers"), F.sum("spend").cast(M20).alias("tier_revenue")
    )
    # At most four rows: the grand total over an unpartitioned window is free.
    total = F.sum("tier_revenue").over(Window.partitionBy())
    return per_tier.select(
        "tier",
        "num_customers",
        "tier_revenue",
        round_ratio(F.col("tier_revenue") * 100, total, 1, num_scale=2, den_scale=2, precision=10).alias(
            "revenue_share_pct"
        ),
    ).orderBy(F.col("tier_revenue").desc(), "tier")


def order_ranks(shop: Shop, k: int = 15) -> DataFrame:
    """Rank and dense rank by amount of the first k orders in (amount desc, order_id).

    Every order with a larger amount than a top-k row is itself in the top k,
    so ranking inside the k rows gives the global ranks.
    """
    top = shop.orders.orderBy(F.col("total_amount").desc(), F.col("order_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_amount").desc())
    return top.select(
        "order_id", "customer_id", "total_amount",
        F.rank().over(w).cast("int").alias("rank"),
        F.dense_rank().over(w).cast("int").alias("dense_rank"),
    ).orderBy(F.col("total_amount").desc(), "order_id")


def _sessions_per_customer(shop: Shop) -> DataFrame:
    return shop.sessions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("pages_viewed").cast("long").alias("total_pages"),
        F.sum("duration_mins").alias("_dur"),
    )


def session_funnel(shop: Shop) -> DataFrame:
    """Per customer with sessions: activity against delivered orders."""
    delivered = _orders_per_customer(_delivered(shop))
    return (
        _sessions_per_customer(shop)
        .join(shop.customers.select("customer_id", "name", "city"), "customer_id")
        .join(delivered, "customer_id", "left")
        .select(
            "customer_id", "name", "city", "total_sessions", "total_pages",
            round_ratio("_dur", "total_sessions", 2, num_scale=2, precision=10).alias("avg_duration"),
            F.coalesce(F.col("n_orders"), F.lit(0)).cast("long").alias("total_orders"),
            F.coalesce(F.col("amount"), F.lit(Decimal("0.00"))).cast(M20).alias("total_spent"),
        )
        .withColumn(
            "orders_per_100_sessions",
            round_ratio(F.col("total_orders") * 100, "total_sessions", 1, precision=10),
        )
        .orderBy(F.col("total_sessions").desc(), F.col("orders_per_100_sessions").asc(), "customer_id")
    )


def orders_with_customers(shop: Shop) -> DataFrame:
    """Every order of a known customer with the customer's name and city, newest first."""
    return (
        shop.orders.join(shop.customers.select("customer_id", "name", "city"), "customer_id")
        .select(
            "order_id", F.col("name").alias("customer_name"), "city", "order_date", "status", "total_amount"
        )
        .orderBy(F.col("order_date").desc(), "order_id")
    )


def order_receipts(shop: Shop) -> DataFrame:
    """One receipt line per order line with customer, order and product details.

    Orders meet their customers first (one row per order, so a customer with
    many orders adds order rows, not line rows, to that join), then the lines.
    """
    orders = shop.orders.select("order_id", "customer_id", "order_date", "status").join(
        shop.customers.select("customer_id", F.col("name").alias("customer")), "customer_id"
    )
    return (
        _line_facts(shop)
        .join(orders, "order_id")
        .join(shop.products.select("product_id", "product_name", "category"), "product_id")
        .select(
            "item_id", "customer", "order_id", "order_date", "status", "product_name", "category",
            "quantity", "unit_price", F.col("line_total").cast(T.DecimalType(21, 2)).alias("line_total"),
        )
        .orderBy("order_id", F.col("category").asc_nulls_last(), "item_id")
    )


def customers_without_orders(shop: Shop) -> DataFrame:
    """Customers with no order of any status, by signup date."""
    return (
        shop.customers.join(shop.orders.select("customer_id"), "customer_id", "left_anti")
        .select("customer_id", "name", "email", "city", "signup_date")
        .orderBy("signup_date", "customer_id")
    )


def products_never_ordered(shop: Shop) -> DataFrame:
    """Products on no order line at all, by category."""
    return (
        shop.products.join(shop.order_items.select("product_id"), "product_id", "left_anti")
        .select("product_id", "product_name", "category", "price", "stock_qty")
        .orderBy("category", "product_id")
    )


def customer_revenue(shop: Shop) -> DataFrame:
    """Every customer with order count and amount over all statuses, zeros kept."""
    per_customer = _orders_per_customer(shop.orders)
    return (
        shop.customers.select("customer_id", "name", "city")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id", "name", "city",
            F.coalesce(F.col("n_orders"), F.lit(0)).cast("long").alias("total_orders"),
            F.coalesce(F.col("amount"), F.lit(Decimal("0.00"))).cast(M20).alias("total_spent"),
        )
        .orderBy(F.col("total_spent").desc(), "customer_id")
    )


def best_selling_products(shop: Shop, k: int = 5) -> DataFrame:
    """The k products with the most units sold (ties to the smaller product_id)."""
    per_product = _line_facts(shop).groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"), F.sum("line_total").cast(M22).alias("total_revenue")
    )
    return (
        per_product.join(shop.products.select("product_id", "product_name", "category", "price"), "product_id")
        .orderBy(F.col("units_sold").desc(), F.col("product_id").asc())
        .limit(k)
        .select("product_id", "product_name", "category", "price", "units_sold", "total_revenue")
    )


def city_sales(shop: Shop) -> DataFrame:
    """Per customer city: ordering customers, orders, revenue and average order value."""
    per_customer = _orders_per_customer(shop.orders)
    return (
        per_customer.join(shop.customers.select("customer_id", "city"), "customer_id")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("num_customers"),
            F.sum("n_orders").cast("long").alias("num_orders"),
            F.sum("amount").cast(M20).alias("total_revenue"),
        )
        .withColumn("avg_order_value", round_ratio("total_revenue", "num_orders", 2, num_scale=2))
        .orderBy(F.col("total_revenue").desc(), F.col("city").asc_nulls_last())
    )


def customer_baskets(shop: Shop, since: dt.date | str = "2025-01-01") -> DataFrame:
    """Per customer, delivered lines since a date: distinct products, items and spend.

    Lines are first reduced to one row per (customer, product), which makes
    the distinct count a plain count and keeps the final shuffle small.
    """
    orders = _delivered(shop).filter(F.col("order_date") >= _as_date(since)).select("order_id", "customer_id")
    products = shop.products.select("product_id")
    per_product = (
        _line_facts(shop)
        .join(products, "product_id", "left_semi")
        .join(orders, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").alias("qty"), F.sum("line_total").alias("spent"))
    )
    return (
        per_product.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_products_bought"),
            F.sum("qty").cast("long").alias("total_items"),
            F.sum("spent").cast(M22).alias("total_spent"),
        )
        .join(shop.customers.select("customer_id", F.col("name").alias("customer"), "city"), "customer_id")
        .select("customer_id", "customer", "city", "distinct_products_bought", "total_items", "total_spent")
        .orderBy(F.col("total_spent").desc(), "customer_id")
    )


def session_audit(shop: Shop) -> DataFrame:
    """Match customers with session owners; label orphaned sessions and idle customers."""
    owners = shop.sessions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("session_count"))
    c = shop.customers.select(F.col("customer_id").alias("customer_table_id"), "name")
    s = owners.select(F.col("customer_id").alias("session_table_cust_id"), "session_count")
    joined = c.join(s, F.col("customer_table_id") == F.col("session_table_cust_id"), "full")
    count = F.coalesce(F.col("session_count"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("customer_table_id").isNull(), "Orphaned session")
        .when(count == 0, "Customer with no sessions")
        .otherwise("Matched")
    )
    return joined.select(
        "customer_table_id", "name", "session_table_cust_id", count.alias("session_count"),
        status.alias("audit_status"),
    ).orderBy("audit_status", F.col("name").asc_nulls_last(), "customer_table_id", "session_table_cust_id")


def customer_conversion(shop: Shop, fan_out: bool = True) -> DataFrame:
    """Customers with sessions, labelled Converted when they have a delivered order.

    With ``fan_out`` the spend is multiplied by the session count, reproducing
    the figure a sessions x orders join produces; without it the spend is
    the plain delivered total.
    """
    sessions = shop.sessions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_sessions"))
    delivered = _orders_per_customer(_delivered(shop))
    spent = F.coalesce(F.col("amount"), F.lit(Decimal("0.00")))
    if fan_out:
        spent = spent * F.col("total_sessions")
    orders = F.coalesce(F.col("n_orders"), F.lit(0)).cast("long")
    return (
        sessions.join(shop.customers.select("customer_id", "name", "city"), "customer_id")
        .join(delivered, "customer_id", "left")
        .select(
            "customer_id", "name", "city", "total_sessions", orders.alias("total_orders"),
            spent.cast(M22).alias("total_spent"),
            F.when(orders > 0, "Converted").otherwise("Not Converted").alias("customer_status"),
        )
        .orderBy(F.col("total_sessions").desc(), "customer_id")
    )


def approx_city_buyers(shop: Shop, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per city (HyperLogLog++ sketches).

    Orders are first reduced to their distinct customers (partial on the map
    side, so a customer with many orders sends one row per task), and that
    shuffle's partitioning on customer_id serves the join with customers.
    Sketches are then merged map-side, so the last shuffle carries one small
    sketch per city and task.
    """
    return (
        shop.orders.select("customer_id").distinct()
        .join(shop.customers.select("customer_id", "city"), "customer_id")
        .groupBy("city")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    )


def category_monthly_revenue(shop: Shop) -> DataFrame:
    """Line revenue and units per product category and order month, all statuses.

    Lines are reduced per (order, product) category first, then meet the
    orders (one row per order) for the month.
    """
    lines = (
        _line_facts(shop)
        .join(shop.products.select("product_id", "category"), "product_id")
        .groupBy("order_id", "category")
        .agg(F.sum("quantity").alias("qty"), F.sum("line_total").alias("rev"))
    )
    return (
        lines.join(shop.orders.select("order_id", _month("order_date").alias("month")), "order_id")
        .groupBy("category", "month")
        .agg(F.sum("qty").cast("long").alias("units"), F.sum("rev").cast(M22).alias("revenue"))
        .orderBy("category", "month")
    )


def order_total_check(shop: Shop) -> DataFrame:
    """Each order's stated total against the exact sum of its lines, also where one side is missing."""
    lines = shop.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("quantity") * F.col("unit_price")).alias("total")
    )
    orders = shop.orders.select("order_id", "total_amount", F.lit(True).alias("known"))
    joined = orders.join(lines, "order_id", "full").withColumn(
        "lines_total", F.coalesce("total", F.lit(0)).cast("decimal(22,2)")
    )
    difference = (F.col("total_amount") - F.col("lines_total")).cast("decimal(23,2)")
    return joined.select(
        "order_id", "total_amount", F.coalesce("n", F.lit(0)).cast("long").alias("line_count"), "lines_total",
        difference.alias("difference"),
        F.when(F.col("known").isNull(), "no order").when(F.col("n").isNull(), "no lines")
        .when(difference == 0, "equal").otherwise("different").alias("verdict"),
    )


def signup_retention(shop: Shop) -> DataFrame:
    """Per signup month and months since: customers with delivered orders, their share and revenue."""
    def months(day: str) -> Column:
        return F.year(day) * 12 + F.month(day)

    # One row per customer and month, so that a customer with many orders joins as few rows.
    spent = (
        shop.orders.filter(F.col("status") == "delivered")
        .groupBy("customer_id", months("order_date").alias("order_month"))
        .agg(F.sum("total_amount").alias("spent"))
    )
    people = shop.customers.select(
        "customer_id", F.date_format("signup_date", "yyyy-MM").alias("cohort_month"), months("signup_date").alias("signup_month")
    )
    cohorts = people.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = (
        people.join(spent, "customer_id")
        .groupBy("cohort_month", (F.col("order_month") - F.col("signup_month")).alias("months_since"))
        .agg(F.count_distinct("customer_id").alias("active_customers"), F.sum("spent").cast("decimal(22,2)").alias("revenue"))
    )
    return active.join(cohorts, "cohort_month").select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "revenue",
    ).orderBy("cohort_month", "months_since")
