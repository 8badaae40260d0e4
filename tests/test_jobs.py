"""Whole jobs: their tables equal the single queries; intake publishing is exactly-once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.clinic import metrics
from tallyspark.operators.clinic.star import Slice, star
from tallyspark.operators.shop import reports
from tallyspark.plans import jobs
from tallyspark.plans.intake_queries import DEFAULT_NOW
from tallyspark.sources import schemas
from tallyspark.sources.clinic import read_clinic
from tallyspark.sources.shop import read_shop
from tallyspark.sources.store import TableStore


def test_dashboard_tables_match_single_queries(spark, sf001, scratch_dir):
    store = TableStore(os.path.join(scratch_dir, "tables"))
    counts = {r.table_name: r.row_count for r in jobs.clinic_dashboard_refresh(spark, sf001, store).collect()}
    assert len(counts) == 16
    clinic = read_clinic(spark, sf001)
    assert counts["doctor_metrics"] == metrics.doctor_metrics(clinic).count()
    assert counts["patient_summary"] == metrics.patient_summary(clinic).count()
    assert counts["kpi_snapshot"] == 1
    stored = store.read_stored(spark, "city_metrics")
    assert sorted(stored.collect()) == sorted(metrics.city_metrics(clinic).collect())


def test_dashboard_stores_only_what_its_tables_need(spark, sf0001, scratch_dir):
    """Columns that no report reads are neither shuffled nor written with every appointment."""
    store = TableStore(os.path.join(scratch_dir, "tables"))
    assert jobs.clinic_dashboard_refresh(spark, sf0001, store).count() == 16
    rows = store.read_stored(spark, "dashboard_star")
    assert rows.columns == list(jobs.DASHBOARD_COLUMNS)
    assert rows.count() == star(read_clinic(spark, sf0001)).count()


def test_dashboard_on_an_empty_slice_writes_nothing(spark, sf001, scratch_dir):
    store = TableStore(os.path.join(scratch_dir, "tables"))
    out = jobs.clinic_dashboard_refresh(spark, sf001, store, Slice(city="No Such City"))
    assert out.count() == 0
    assert not store.exists(spark, "kpi_snapshot")


def test_shop_nightly_matches_single_reports(spark, sf001, scratch_dir):
    store = TableStore(os.path.join(scratch_dir, "tables"))
    counts = {r.table_name: r.row_count for r in jobs.shop_nightly_reports(spark, sf001, store).collect()}
    shop = read_shop(spark, sf001)
    assert counts["customer_tiers"] == reports.customer_tiers(shop).count()
    assert counts["session_audit"] == reports.session_audit(shop).count()
    assert store.read_stored(spark, "shop_violations").count() > 0


def test_intake_job_is_exactly_once(spark, sf001, scratch_dir):
    store = TableStore(os.path.join(scratch_dir, "tables"))
    first = sorted(jobs.process_intake_job(spark, sf001, store, DEFAULT_NOW, "b1").collect())
    patients = store.read(spark, "patients", schemas.RAW_PATIENTS).count()
    appointments = store.read(spark, "appointments", schemas.APPOINTMENTS).count()
    again = sorted(jobs.process_intake_job(spark, sf001, store, DEFAULT_NOW, "b1").collect())
    assert first == again
    assert store.read(spark, "patients", schemas.RAW_PATIENTS).count() == patients
    assert store.read(spark, "appointments", schemas.APPOINTMENTS).count() == appointments
    accepted_bookings = sum(1 for r in first if r.accepted and r.form in ("booking", "existing_booking"))
    assert appointments == accepted_bookings
    quarantined = store.read_stored(spark, "intake_quarantine").count()
    assert quarantined == sum(1 for r in first if not r.accepted)


def test_second_batch_continues_the_ids(spark, sf001, scratch_dir):
    store = TableStore(os.path.join(scratch_dir, "tables"))
    requests = spark.read.parquet(os.path.join(sf001, "intake_requests.parquet"))
    first_half = requests.filter("request_id <= 250")
    second_half = requests.filter("request_id > 250")
    one = jobs.process_intake_job(spark, sf001, store, DEFAULT_NOW, "first", first_half).collect()
    two = jobs.process_intake_job(spark, sf001, store, DEFAULT_NOW, "second", second_half).collect()
    whole = {r.request_id: r for r in jobs.process_intake_job(
        spark, sf001, TableStore(os.path.join(scratch_dir, "whole")), DEFAULT_NOW, "all", requests).collect()}
    for r in one + two:
        w = whole[r.request_id]
        assert (r.accepted, r.reason, r.entity_id, r.patient_id) == (w.accepted, w.reason, w.entity_id, w.patient_id)


class StoppingStore(TableStore):
    """A store whose process stops just before it appends to ``table``."""

    table = ""

    def append(self, spark, name, df, batch=None):
        if name == self.table:
            raise KeyboardInterrupt(name)
        return super().append(spark, name, df, batch)


@pytest.mark.parametrize("table", ["intake_outcomes", "patients", "intake_quarantine"])
def test_stopped_batch_restarts_after_another_one(spark, sf0001, scratch_dir, table):
    requests = spark.read.parquet(os.path.join(sf0001, "intake_requests.parquet"))
    middle = requests.count() // 2
    halves = {"a": requests.filter(F.col("request_id") <= middle), "b": requests.filter(F.col("request_id") > middle)}
    stopping = type("Stopping", (StoppingStore,), {"table": table})(scratch_dir)
    with pytest.raises(KeyboardInterrupt):
        jobs.process_intake_job(spark, sf0001, stopping, DEFAULT_NOW, "a", halves["a"])
    store = TableStore(scratch_dir)
    results = [r for b in ("b", "a") for r in jobs.process_intake_job(
        spark, sf0001, store, DEFAULT_NOW, b, halves[b]).collect()]
    assert sorted(r.request_id for r in results) == sorted(r.request_id for r in requests.collect())
    for forms, name, key in ((("doctor",), "doctors", "doctor_id"),
                             (("booking", "existing_booking"), "appointments", "appointment_id")):
        stored = sorted(r[0] for r in store.read_stored(spark, name).select(key).collect())
        assert stored == sorted(r.entity_id for r in results if r.accepted and r.form in forms)
        assert len(set(stored)) == len(stored)
    patients = [r[0] for r in store.read_stored(spark, "patients").select("patient_id").collect()]
    assert len(set(patients)) == len(patients)
    refused = store.read_stored(spark, "intake_quarantine").collect()
    assert sorted(r.request_id for r in refused) == sorted(r.request_id for r in results if not r.accepted)
