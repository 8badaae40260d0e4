"""Intake queries over a table location: one batch of forms applied to the current tables.

Each query applies the forms it is about as a batch, which appends the accepted
rows and keeps the rejected forms with their reasons, and returns what became
of every form. ``store`` names where the new rows go; without one that is a new
folder under the shared checkpoint folder. The same forms applied again to one
store add nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.clinic import intake
from tallyspark.plans.jobs import process_intake_job
from tallyspark.plans.table_queries import scratch_store
from tallyspark.sources.store import TableStore
from tallyspark.sources.tables import read_table

# The moment the batch is applied when a query is run without one.
DEFAULT_NOW = dt.datetime(2026, 1, 1, 0, 0, 0)


def targets_at(spark: SparkSession, location: str) -> intake.IntakeTargets:
    """The tables a batch adds to, as stored under ``location``."""
    return intake.IntakeTargets(
        patients=read_table(spark, location, "patients"),
        doctors=read_table(spark, location, "doctors"),
        clinics=read_table(spark, location, "clinics"),
        departments=read_table(spark, location, "departments"),
        cities=read_table(spark, location, "cities"),
        appointments=read_table(spark, location, "appointments"),
    )


def _requests(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "intake_requests")


def assign_request_ids(spark: SparkSession, location: str) -> DataFrame:
    """Ids that the accepted patient forms will get."""
    return intake.assign_request_ids(_requests(spark, location), read_table(spark, location, "patients"))


def _applied(spark: SparkSession, location: str, store: TableStore | None, batch: str, requests: DataFrame, resolve_patient_forms: bool = False) -> DataFrame:
    """The stored outcome of ``requests`` after their rows were appended."""
    store = store or scratch_store(spark)
    return process_intake_job(spark, location, store, DEFAULT_NOW, batch, requests, resolve_patient_forms)


def register_patients(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Add the patients of the patient forms."""
    forms = intake.only_form(_requests(spark, location), "patient")
    return intake.registered_patients(_applied(spark, location, store, "patient-forms", forms))


def register_doctors(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Add the doctors of the doctor forms."""
    forms = intake.only_form(_requests(spark, location), "doctor")
    return intake.registered_doctors(_applied(spark, location, store, "doctor-forms", forms))


def resolve_patients(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Find the patient of each named request, or add one."""
    forms = intake.named_requests(_requests(spark, location))
    return intake.resolved_patients(_applied(spark, location, store, "named-requests", forms, resolve_patient_forms=True))


def book_by_name(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Add the appointments of bookings by name and city, and the patients that these create."""
    forms = intake.only_form(_requests(spark, location), "booking")
    return intake.booked(_applied(spark, location, store, "bookings", forms))


def book_existing(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Add the appointments of bookings for existing patients."""
    forms = intake.only_form(_requests(spark, location), "existing_booking")
    return intake.booked(_applied(spark, location, store, "existing-bookings", forms))


def eligible_doctors(spark: SparkSession, location: str) -> DataFrame:
    """Doctors that each booking request may choose."""
    return intake.eligible_doctors(_requests(spark, location), read_table(spark, location, "doctors"))


def process_intake_batch(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Apply every form in arrival order."""
    return intake.batch_report(_applied(spark, location, store, "all-forms", _requests(spark, location)))


def intake_quarantine(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Apply every form and return the rejected ones with the first reason that applies, for correction."""
    store = store or scratch_store(spark)
    _applied(spark, location, store, "all-forms", _requests(spark, location))
    name = F.when(F.col("form") == "doctor", F.col("doctor_name")).otherwise(F.col("patient_name"))
    return store.read_batch(spark, "intake_quarantine", "all-forms").select("request_id", "form", name.alias("name"), "reason")
