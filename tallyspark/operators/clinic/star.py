"""The appointment star and the dashboard slice.

A *slice* picks a city name, a department name (or 'All' for either) and an
inclusive date range. The star joins each appointment to its patient and
doctor and to the clinic, department and city the appointment itself names.
The inner joins also drop appointments whose keys match no dimension row.

Plan: the date range is applied to the appointments before anything else
(it reaches the Parquet scan), and the slice's city and department filters to
the small dimension tables. Spark ships a dimension to all executors if its size,
measured while the query runs, allows it; otherwise the join is shuffled and hot
keys are split.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir
from tallyspark.sources.clinic import Clinic

ALL = "All"


@dataclass(frozen=True)
class Slice:
    """City name, department name (``'All'`` disables either) and inclusive dates."""

    city: str = ALL
    department: str = ALL
    start: dt.date | str | None = None
    end: dt.date | str | None = None


WHOLE = Slice()

STAR_COLUMNS = (
    "appointment_id", "appointment_booked_at", "appointment_scheduled_at", "appointment_date",
    "patient_id", "doctor_id", "clinic_id", "department_id", "city_id", "appointment_channel",
    "patient_type", "appointment_hour", "day_of_week", "month_name", "lead_days", "consultation_fee",
    "appointment_status", "wait_time_minutes", "consultation_duration_minutes", "satisfaction_score",
    "no_show_risk_score", "is_peak_slot",
    "patient_name", "gender", "date_of_birth", "birth_text", "patient_segment", "chronic_flag",
    "doctor_name", "seniority_level", "years_experience", "popularity_score",
    "clinic_name", "rooms_count", "department_name", "base_fee", "city_name", "province", "traffic_index",
)


def star(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """Appointments of the slice joined to their five dimensions."""
    cities = clinic.cities.select("city_id", "city_name", "province", "traffic_index")
    if s.city != ALL:
        cities = cities.filter(F.col("city_name") == s.city)
    departments = clinic.departments.select("department_id", "department_name", "base_fee")
    if s.department != ALL:
        departments = departments.filter(F.col("department_name") == s.department)
    clinics = clinic.clinics.select("clinic_id", "clinic_name", "rooms_count")
    doctors = clinic.doctors.select(
        "doctor_id", "doctor_name", "seniority_level", "years_experience", "popularity_score"
    )
    patients = clinic.patients.select(
        "patient_id", "patient_name", "gender", "date_of_birth", "birth_text", "patient_segment", "chronic_flag"
    )
    joined = (
        clinic.visits(s.start, s.end)
        .join(cities, "city_id")
        .join(departments, "department_id")
        .join(clinics, "clinic_id")
        .join(doctors, "doctor_id")
        .join(patients, "patient_id")
    )
    return joined.select(*STAR_COLUMNS)


def star_once(clinic: Clinic, s: Slice, *columns: str) -> DataFrame:
    """``columns`` of the slice's star rows, read and joined once and kept in the shared checkpoint folder.

    For reports that look at the same rows in several ways.
    """
    checkpoint_dir(clinic.appointments.sparkSession)
    return star(clinic, s).select(*columns).checkpoint()


def appointment_slice(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """One row per appointment of the slice with the main star attributes."""
    return star(clinic, s).select(
        "appointment_id", "appointment_date", "appointment_hour", "appointment_status", "patient_type",
        "consultation_fee", "wait_time_minutes", "satisfaction_score", "patient_name", "doctor_name",
        "clinic_name", "department_name", "city_name",
    )


def appointment_detail(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """Sliced star rows with month, one-hot status flags and realized revenue."""
    status = F.col("appointment_status")

    def flag(value: str):
        return F.when(status == value, 1).otherwise(0).cast("int")

    return star(clinic, s).select(
        "appointment_id",
        F.date_format("appointment_date", "yyyy-MM").alias("month"),
        "appointment_status",
        flag("Completed").alias("is_completed"),
        flag("Cancelled").alias("is_cancelled"),
        flag("No-show").alias("is_no_show"),
        flag("Scheduled").alias("is_scheduled"),
        F.when(status == "Completed", F.col("consultation_fee")).otherwise(F.lit(0.0)).alias("realized_revenue"),
        "city_name", "traffic_index", "clinic_name", "department_name", "doctor_name", "seniority_level",
        "years_experience", "popularity_score", "patient_segment", "chronic_flag",
    )
