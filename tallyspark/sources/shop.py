"""The shop tables as one bundle, with declared defaults applied on load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.schemas import SHOP_DEFAULTS
from tallyspark.sources.tables import read_table

SHOP_TABLES = ("customers", "products", "shop_orders", "order_items", "user_sessions")


@dataclass(frozen=True)
class Shop:
    """The five shop tables. ``order_items`` holds one row per item_id."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    sessions: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "shop_orders": self.orders,
            "order_items": self.order_items,
            "user_sessions": self.sessions,
        }


def fill_defaults(df: DataFrame, table: str) -> DataFrame:
    """Give NULL (or absent) columns their declared default value."""
    defaults = SHOP_DEFAULTS.get(table, {})
    cols = []
    for name in df.columns:
        if name in defaults:
            cols.append(F.coalesce(F.col(name), F.lit(defaults[name])).alias(name))
        else:
            cols.append(F.col(name))
    out = df.select(*cols)
    for name, value in defaults.items():
        if name not in df.columns:
            out = out.withColumn(name, F.lit(value))
    return out


def distinct_items(order_items: DataFrame) -> DataFrame:
    """Collapse exact repeats of an order line (same item_id) to one row.

    Repeats are whole-row copies, so keeping any one is exact. The aggregate is
    partial on the map side, so even a heavily repeated item_id sends at most
    one row per map task through the shuffle.
    """
    return order_items.dropDuplicates(["item_id"])


def shop_from_frames(frames: dict[str, DataFrame]) -> Shop:
    """Bundle already loaded frames, applying defaults and item de-duplication."""
    return Shop(
        customers=frames["customers"],
        products=fill_defaults(frames["products"], "products"),
        orders=fill_defaults(frames["shop_orders"], "shop_orders"),
        order_items=distinct_items(frames["order_items"]),
        sessions=fill_defaults(frames["user_sessions"], "user_sessions"),
    )


def read_shop(spark: SparkSession, location: str) -> Shop:
    """Read the shop tables from ``location`` with declared schemas and defaults."""
    return shop_from_frames({name: read_table(spark, location, name) for name in SHOP_TABLES})
