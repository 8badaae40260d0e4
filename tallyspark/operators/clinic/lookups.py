"""Choices for the dashboard filters and id/name lists of the clinic dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.clinic.star import WHOLE, Slice, star
from tallyspark.session import checkpoint_dir
from tallyspark.sources.clinic import Clinic


def filter_options(clinic: Clinic) -> DataFrame:
    """Every city and department name with its first and last appointment date.

    The star is reduced to one row per name before meeting the (tiny)
    dimension lists, so the fact side never joins row by row.
    """
    rows = star(clinic, WHOLE)

    def spans(dimension: str, table: DataFrame, name_col: str) -> DataFrame:
        seen = rows.groupBy(F.col(name_col).alias("name")).agg(
            F.min("appointment_date").alias("first_date"), F.max("appointment_date").alias("last_date")
        )
        names = table.select(F.col(name_col).alias("name")).distinct()
        return names.join(seen, "name", "left").select(
            F.lit(dimension).alias("dimension"), "name", "first_date", "last_date"
        )

    return spans("city", clinic.cities, "city_name").unionByName(
        spans("department", clinic.departments, "department_name")
    ).orderBy("dimension", "name")


def dimension_lookups(clinic: Clinic) -> DataFrame:
    """One row per city, clinic, department and doctor: id, name and parent id."""
    none = F.lit(None).cast("long")
    parts = [
        clinic.cities.select(F.lit("city").alias("dimension"), F.col("city_id").alias("id"),
                             F.col("city_name").alias("name"), none.alias("parent_id")),
        clinic.clinics.select(F.lit("clinic"), F.col("clinic_id"), F.col("clinic_name"), F.col("city_id")),
        clinic.departments.select(F.lit("department"), F.col("department_id"), F.col("department_name"), none),
        clinic.doctors.select(F.lit("doctor"), F.col("doctor_id"), F.col("doctor_name"), F.col("clinic_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.orderBy("dimension", "name", "id")


def slice_choices(clinic: Clinic, s: Slice = Slice(start="2025-01-01", end="2025-06-30")) -> DataFrame:
    """Pick lists of a booking form, limited to what occurs in the slice.

    Clinics are listed per city and doctors per city, clinic and department. A
    department that has no doctor at a clinic offers all of that clinic's
    doctors. The star is reduced to its different combinations first.
    """
    checkpoint_dir(clinic.appointments.sparkSession)
    place = ["city_name", "clinic_name", "department_name"]
    rows = star(clinic, s).select(*place, "doctor_name", "patient_segment", "appointment_channel").distinct().checkpoint()

    def choices(picker: str, value: str, found: DataFrame, keys: list[str]) -> DataFrame:
        named = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in place]
        return found.select(F.lit(picker).alias("picker"), *named, F.col(value).alias("value")).distinct()

    doctors = rows.select(*place, "doctor_name")
    offered = rows.select("city_name", "clinic_name").distinct().withColumn(
        "department_name", F.explode(rows.agg(F.collect_set("department_name")).scalar())
    )
    instead = offered.join(doctors, place, "left_anti").join(doctors.drop("department_name"), ["city_name", "clinic_name"])
    parts = [
        choices("department", "department_name", rows, []),
        choices("segment", "patient_segment", rows, []),
        choices("channel", "appointment_channel", rows, []),
        choices("clinic", "clinic_name", rows, ["city_name"]),
        choices("doctor", "doctor_name", doctors.unionByName(instead), place),
    ]
    out = choices("city", "city_name", rows, [])
    for part in parts:
        out = out.unionByName(part)
    return out
