"""Loading, validation, migration and writing of tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.sqltext import sql_names, sql_text
from tallyspark.plans import intake_queries, table_queries
from tallyspark.sources import loading, schemas
from tallyspark.sources.store import TableStore
from tallyspark.sources.validation import Rules, validate_table

from oracle import assert_same, duck

TABLE_SQL = sql_names("tallyspark.sources")


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", TABLE_SQL)
def test_matches_expected_sql(spark, sf001, con, name):
    fn = getattr(table_queries, name, None) or getattr(intake_queries, name)
    assert_same(fn(spark, sf001), con, sql_text("tallyspark.sources", name))


def test_rules_fire_on_planted_violations(spark):
    # Rows made up for the test, each breaking one declared rule.
    customers = spark.createDataFrame(
        [(1, "Ann", "a@x.io", "Oslo", None), (2, "B" * 101, "a@x.io", None, None), (2, "Cy", None, "c" * 81, None)],
        "customer_id long, name string, email string, city string, signup_date date",
    )
    rules = Rules(not_null=("email",), max_length={"name": 100, "city": 80}, primary_key="customer_id", unique=("email",))
    got = {(r.key, r.rule) for r in validate_table("customers", customers, rules).collect()}
    assert got == {
        ("1", "unique:email"), ("2", "unique:email"), ("2", "length:name"), ("2", "not_null:email"),
        ("2", "length:city"), ("2", "primary_key:customer_id"),
    }
    orders = spark.createDataFrame([(10, 1), (11, 7), (12, None)], "order_id long, customer_id long")
    fk = Rules(foreign_keys={"customer_id": (customers, "customer_id")})
    assert {(r.key, r.rule) for r in validate_table("shop_orders", orders, fk).collect()} == {
        ("11", "foreign_key:customer_id")
    }


def test_store_overwrite_is_atomic_and_append_is_exactly_once(spark, scratch_dir):
    store = TableStore(os.path.join(scratch_dir, "tables"))
    first = spark.createDataFrame([(1, "a")], "k long, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "k long, v string")
    schema = first.schema
    assert store.read(spark, "t", schema).count() == 0
    store.overwrite(spark, "t", first)
    assert store.append(spark, "t", second, batch="b1") == 2
    assert store.append(spark, "t", second, batch="b1") == 0
    assert sorted(r.k for r in store.read(spark, "t", schema).collect()) == [1, 2, 3]
    store.overwrite(spark, "t", second)
    assert sorted(r.k for r in store.read(spark, "t", schema).collect()) == [2, 3]


def test_write_table_fills_defaults(spark, scratch_dir):
    store = TableStore(os.path.join(scratch_dir, "tables"))
    orders = spark.createDataFrame([(1, 5, None)], "order_id long, customer_id long, status string")
    loading.write_table(spark, store, "shop_orders", orders, mode="overwrite")
    row = store.read(spark, "shop_orders", schemas.SHOP_ORDERS).collect()[0]
    assert row.status == "pending" and row.total_amount is None


def test_load_and_migration_jobs(spark, sf001, scratch_dir):
    store = TableStore(os.path.join(scratch_dir, "tables"))
    counts = loading.run_load_appointments(spark, sf001, store)
    raw_rows = spark.read.parquet(os.path.join(sf001, "appointments.parquet")).count()
    typed = store.read(spark, "appointments", schemas.APPOINTMENTS)
    assert typed.count() == counts["rows_written"]
    assert typed.select("appointment_id").distinct().count() == counts["rows_written"]
    assert counts["rows_written"] + counts["rows_rejected"] + counts["repeats_removed"] == raw_rows
    first = loading.run_migrate_appointments(spark, sf001, store)
    assert first["already_migrated"] == 0 and first["rows_copied"] + first["rows_refused"] == raw_rows
    again = loading.run_migrate_appointments(spark, sf001, store)
    assert again["already_migrated"] == 1


def test_quarantine_keeps_unparsable_rows(spark):
    raw = spark.read.schema(schemas.RAW_APPOINTMENTS).parquet(
        os.path.join(os.environ["TEST_DATA_DIR"], "odd", "appointments.parquet")
    )
    bad = raw.withColumn("appointment_date", F.lit("31/02/2024"))
    loaded = loading.load_appointments(bad)
    assert loaded.table.count() == 0
    assert loaded.rejects.filter(F.col("reason") == "unparsable appointment_date").count() == raw.count()


def test_metrics_over_loaded_tables_equal_metrics_over_the_raw_extract(spark, sf001, scratch_dir):
    from tallyspark.operators.clinic import metrics
    from tallyspark.sources.clinic import read_clinic, read_stored_clinic

    store = TableStore(os.path.join(scratch_dir, "loaded"))
    loading.run_load_appointments(spark, sf001, store)
    loading.run_load_clinic_dimensions(spark, sf001, store)
    loaded = read_stored_clinic(spark, store)
    raw = read_clinic(spark, sf001)
    assert sorted(metrics.doctor_metrics(loaded).collect()) == sorted(metrics.doctor_metrics(raw).collect())
    assert sorted(metrics.patient_summary(loaded).collect()) == sorted(metrics.patient_summary(raw).collect())


def test_valid_rows_are_kept_apart_and_counted(spark):
    from tallyspark.sources.validation import split_valid

    # Rows made up for the test: order 11 points at no customer, order 12 has no amount.
    customers = spark.createDataFrame([(1, "Ann")], "customer_id long, name string")
    orders = spark.createDataFrame([(10, 1, 5.0), (11, 7, 5.0), (12, 1, None)],
                                   "order_id long, customer_id long, total_amount double")
    rules = Rules(not_null=("total_amount",), foreign_keys={"customer_id": (customers, "customer_id")})
    violations = validate_table("shop_orders", orders, rules)
    valid, invalid = split_valid(orders, violations, "shop_orders")
    assert [r.order_id for r in valid.collect()] == [10]
    assert sorted(r.order_id for r in invalid.collect()) == [11, 12]
    counts = {(r.table_name, r.rule): r.violations for r in loading.violation_counts(violations).collect()}
    assert counts == {("shop_orders", "not_null:total_amount"): 1, ("shop_orders", "foreign_key:customer_id"): 1}


def test_a_row_without_a_key_is_not_valid(spark):
    """The rows are made up."""
    from tallyspark.sources.validation import split_valid

    rows = spark.createDataFrame([(None, 1), (1, 1), (2, 1)], "id long, n int")
    broken = spark.createDataFrame([("t", None, "not_null:id"), ("t", "2", "check:n"), ("u", "1", "check:n")], "table_name string, key string, rule string")
    valid, invalid = split_valid(rows, broken, "t")
    assert [r.id for r in valid.collect()] == [1] and {r.id for r in invalid.collect()} == {None, 2}
