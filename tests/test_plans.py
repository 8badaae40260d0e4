"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

from __future__ import annotations

from tallyspark.operators.clinic import metrics
from tallyspark.operators.clinic.star import Slice
from tallyspark.operators.shop import reports
from tallyspark.sources.clinic import read_clinic
from tallyspark.sources.shop import read_shop


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_dates_are_pushed_into_the_appointment_scan(spark, sf001):
    df = metrics.city_metrics(read_clinic(spark, sf001), Slice(start="2025-01-01", end="2025-03-31"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(appointment_date), GreaterThanOrEqual(appointment_date,2025-01-01)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.customer_tiers(read_shop(spark, sf001)))
    orders_scan = [line for line in plan.splitlines() if "shop_orders.parquet" in line][0]
    assert "ReadSchema: struct<customer_id:bigint,status:string,total_amount:decimal(10,2)>" in orders_scan


def test_no_python_evaluation_in_reports(spark, sf001):
    shop = read_shop(spark, sf001)
    clinic = read_clinic(spark, sf001)
    for df in (reports.session_funnel(shop), reports.city_sales(shop), metrics.doctor_metrics(clinic),
               metrics.patient_summary(clinic)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_fact_aggregates_are_partial_before_the_shuffle(spark, sf001):
    plan = _plan(metrics.doctor_metrics(read_clinic(spark, sf001)))
    assert "partial_sum" in plan or "partial_count" in plan
