"""Table maintenance queries over a table location: load, validate, migrate, write."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import checkpoint_dir
from tallyspark.sources import loading, schemas
from tallyspark.sources.shop import SHOP_TABLES
from tallyspark.sources.store import TableStore
from tallyspark.sources.tables import read_table


def load_appointments(spark: SparkSession, location: str) -> DataFrame:
    """Write typed appointments, quarantine unparsable rows, count removed repeats; the table as written."""
    store = scratch_store(spark)
    loading.run_load_appointments(spark, location, store)
    return store.read(spark, "appointments", schemas.APPOINTMENTS)


def load_clinic_dimensions(spark: SparkSession, location: str) -> DataFrame:
    """Write the five typed dimension tables; patients as written."""
    store = scratch_store(spark)
    loading.run_load_clinic_dimensions(spark, location, store)
    return store.read(spark, "patients", schemas.PATIENTS)


def load_shop_tables(spark: SparkSession, location: str) -> DataFrame:
    """Write the five shop tables with declared defaults; orders as written."""
    store = scratch_store(spark)
    loading.run_load_shop_tables(spark, location, store)
    return store.read(spark, "shop_orders", schemas.SHOP_ORDERS)


def _raw(spark: SparkSession, location: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, location, name) for name in names}


def validate_shop_tables(spark: SparkSession, location: str) -> DataFrame:
    """Every declared-rule violation in the raw shop tables; valid and invalid rows are stored apart."""
    frames = _raw(spark, location, SHOP_TABLES)
    return loading.run_validation(spark, scratch_store(spark), frames, loading.validate_shop_tables(frames))


def validate_clinic_tables(spark: SparkSession, location: str) -> DataFrame:
    """Declared-rule violations in the raw appointments and clinic dimensions."""
    return loading.validate_clinic_tables(
        _raw(spark, location, ("appointments", "patients", "doctors", "clinics", "departments", "cities"))
    )


def migrate_appointments(spark: SparkSession, location: str) -> DataFrame:
    """Copy appointments into the new schema (repeats kept), report refused rows; the table as written."""
    store = scratch_store(spark)
    loading.run_migrate_appointments(spark, location, store)
    return store.read(spark, "appointments_v2", schemas.APPOINTMENTS)


def scratch_store(spark: SparkSession) -> TableStore:
    """A fresh table folder under the shared checkpoint folder."""
    return TableStore(os.path.join(checkpoint_dir(spark), "tables-" + uuid.uuid4().hex))


def write_shop_tables(spark: SparkSession, location: str) -> DataFrame:
    """Products written without their stock column (overwrite), read back: stock takes its default."""
    store = scratch_store(spark)
    products = read_table(spark, location, "products").drop("stock_qty")
    loading.write_table(spark, store, "products", products, mode="overwrite")
    return store.read(spark, "products", schemas.PRODUCTS)
