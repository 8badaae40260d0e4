"""Approximate aggregates stay within 5% of the exact answers on every row."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tallyspark.operators.clinic import approx
from tallyspark.operators.clinic.star import star
from tallyspark.operators.shop import reports
from tallyspark.sources.clinic import read_clinic
from tallyspark.sources.shop import read_shop


def _close(a, b, rel=0.05):
    return abs(a - b) <= rel * abs(b) + 1e-9


def test_city_buyers(spark, sf001):
    shop = read_shop(spark, sf001)
    exact = {r.city: r.num_customers for r in reports.city_sales(shop).collect()}
    for r in reports.approx_city_buyers(shop).collect():
        assert _close(r.approx_customers, exact[r.city])


def test_distinct_patients(spark, sf001):
    clinic = read_clinic(spark, sf001)
    exact = {
        (r.city_name, r.month): r.n
        for r in clinic.visits().join(clinic.cities, "city_id")
        .groupBy("city_name", F.date_format("appointment_date", "yyyy-MM").alias("month"))
        .agg(F.countDistinct("patient_id").alias("n")).collect()
    }
    got = approx.approx_distinct_patients(clinic).collect()
    assert len(got) == len(exact)
    for r in got:
        assert _close(r.approx_patients, exact[(r.city_name, r.month)])


def test_wait_quantiles(spark, sf001):
    clinic = read_clinic(spark, sf001)
    waits = {}
    for r in star(clinic).filter("appointment_status = 'Completed'").select("department_name", "wait_time_minutes").collect():
        waits.setdefault(r.department_name, []).append(r.wait_time_minutes)

    def exact(values, q):
        values = sorted(values)
        return values[max(math.ceil(q * len(values)) - 1, 0)]

    for r in approx.approx_wait_quantiles(clinic).collect():
        values = waits[r.department_name]
        assert r.n == len(values)
        assert _close(r.p50_wait, exact(values, 0.5))
        assert _close(r.p90_wait, exact(values, 0.9))
