"""Shop queries over a table location: read the shop tables, run one report.

Each function takes a session and the folder holding the shop tables and
returns the lazy result with the report's default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.shop import affinity, listings, reports
from tallyspark.sources.shop import read_shop


def table_preview(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.listings.table_preview`."""
    return listings.table_preview(read_shop(spark, location))


def customers_by_signup(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.listings.customers_by_signup`."""
    return listings.customers_by_signup(read_shop(spark, location))


def orders_by_status(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.listings.orders_by_status`."""
    return listings.orders_by_status(read_shop(spark, location))


def order_status_count(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.listings.order_status_count`."""
    return listings.order_status_count(read_shop(spark, location))


def products_in_price_range(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.listings.products_in_price_range`."""
    return listings.products_in_price_range(read_shop(spark, location))


def top_orders(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.listings.top_orders`."""
    return listings.top_orders(read_shop(spark, location))


def high_value_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.listings.high_value_deliveries`."""
    return listings.high_value_deliveries(read_shop(spark, location))


def customers_matching(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.listings.customers_matching`."""
    return listings.customers_matching(read_shop(spark, location))


def unshipped_orders(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.listings.unshipped_orders`."""
    return listings.unshipped_orders(read_shop(spark, location))


def discounted_prices(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.listings.discounted_prices`."""
    return listings.discounted_prices(read_shop(spark, location))


def order_priorities(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.listings.order_priorities`."""
    return listings.order_priorities(read_shop(spark, location))


def delivered_revenue_summary(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.delivered_revenue_summary`."""
    return reports.delivered_revenue_summary(read_shop(spark, location))


def category_revenue(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.category_revenue`."""
    return reports.category_revenue(read_shop(spark, location))


def monthly_orders(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.monthly_orders`."""
    return reports.monthly_orders(read_shop(spark, location))


def active_cities(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.active_cities`."""
    return reports.active_cities(read_shop(spark, location))


def device_conversion(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.device_conversion`."""
    return reports.device_conversion(read_shop(spark, location))


def order_rank_per_customer(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.order_rank_per_customer`."""
    return reports.order_rank_per_customer(read_shop(spark, location))


def revenue_month_over_month(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.revenue_month_over_month`."""
    return reports.revenue_month_over_month(read_shop(spark, location))


def customer_tiers(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.customer_tiers`."""
    return reports.customer_tiers(read_shop(spark, location))


def order_ranks(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.order_ranks`."""
    return reports.order_ranks(read_shop(spark, location))


def session_funnel(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.session_funnel`."""
    return reports.session_funnel(read_shop(spark, location))


def orders_with_customers(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.orders_with_customers`."""
    return reports.orders_with_customers(read_shop(spark, location))


def order_receipts(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.order_receipts`."""
    return reports.order_receipts(read_shop(spark, location))


def customers_without_orders(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.customers_without_orders`."""
    return reports.customers_without_orders(read_shop(spark, location))


def products_never_ordered(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.products_never_ordered`."""
    return reports.products_never_ordered(read_shop(spark, location))


def customer_revenue(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.customer_revenue`."""
    return reports.customer_revenue(read_shop(spark, location))


def best_selling_products(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.best_selling_products`."""
    return reports.best_selling_products(read_shop(spark, location))


def city_sales(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.city_sales`."""
    return reports.city_sales(read_shop(spark, location))


def customer_baskets(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.customer_baskets`."""
    return reports.customer_baskets(read_shop(spark, location))


def session_audit(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.session_audit`."""
    return reports.session_audit(read_shop(spark, location))


def customer_conversion(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.customer_conversion`."""
    return reports.customer_conversion(read_shop(spark, location))


def approx_city_buyers(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.approx_city_buyers`."""
    return reports.approx_city_buyers(read_shop(spark, location))


def category_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.reports.category_monthly_revenue`."""
    return reports.category_monthly_revenue(read_shop(spark, location))


def order_priorities_two_levels(spark: SparkSession, location: str) -> DataFrame:
    """The five largest unshipped orders since 2025, labelled URGENT or NORMAL."""
    return listings.order_priorities(read_shop(spark, location), levels=2)


def customers_matching_ignore_case(spark: SparkSession, location: str) -> DataFrame:
    """Customers with a gmail.com address in any letter case."""
    return listings.customers_matching(read_shop(spark, location), ignore_case=True)


def order_total_check(spark: SparkSession, location: str) -> DataFrame:
    """Stated order totals that their lines do or do not add up to."""
    return reports.order_total_check(read_shop(spark, location))


def signup_retention(spark: SparkSession, location: str) -> DataFrame:
    """How many customers of each signup month still have orders later on."""
    return reports.signup_retention(read_shop(spark, location))


def revenue_by_last_device(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.affinity.revenue_by_last_device`."""
    return affinity.revenue_by_last_device(read_shop(spark, location))


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.shop.affinity.products_bought_together`."""
    return affinity.products_bought_together(read_shop(spark, location))
