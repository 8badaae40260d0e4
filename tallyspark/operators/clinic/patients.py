"""Patients over time, and patients recorded twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import strip_blanks
from tallyspark.sources.clinic import Clinic


def _month_text(month: Column) -> Column:
    """'yyyy-MM' of a month counted from year 0."""
    return F.format_string("%04d-%02d", F.floor(month / 12).cast("int"), month % 12 + 1)


def visit_streaks(clinic: Clinic) -> DataFrame:
    """Unbroken runs of months with completed visits, per patient, and the months missed after each.

    Visits are reduced to one row per patient and month first, so a patient's
    window holds a row for each month at most, however many visits there are.
    """
    number = F.year("appointment_date") * 12 + F.month("appointment_date") - 1
    months = clinic.visits().filter("appointment_status = 'Completed'").groupBy("patient_id", number.alias("month")).agg(F.count(F.lit(1)).alias("visits"))
    patient = Window.partitionBy("patient_id")
    # Successive months are as far from their place in the patient's list as each other.
    streaks = (
        months.withColumn("streak", F.col("month") - F.row_number().over(patient.orderBy("month")))
        .groupBy("patient_id", "streak")
        .agg(F.min("month").alias("first"), F.max("month").alias("last"), F.sum("visits").alias("visits"))
    )
    missed = F.lead("first").over(patient.orderBy("first")) - F.col("last") - 1
    return streaks.select(
        "patient_id",
        _month_text(F.col("first")).alias("first_month"),
        _month_text(F.col("last")).alias("last_month"),
        (F.col("last") - F.col("first") + 1).cast("int").alias("months"),
        "visits",
        missed.cast("int").alias("months_missed"),
    )


def _named_patients(clinic: Clinic) -> DataFrame:
    """Patients with a name, by which bookings find them, and their number of appointments."""
    name = F.lower(strip_blanks("patient_name"))
    patients = clinic.patients.select("patient_id", "city_id", name.alias("name")).filter("name != ''")
    visits = clinic.appointments.select("appointment_id", "patient_id").dropDuplicates(["appointment_id"]).groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits"))
    return patients.join(visits, "patient_id", "left").withColumn("visits", F.coalesce("visits", F.lit(0)))


def possible_duplicate_patients(clinic: Clinic) -> DataFrame:
    """Names that several patients of a city share, the one that bookings choose, and the appointments under the others."""
    groups = _named_patients(clinic).groupBy(F.col("name").alias("match_name"), "city_id").agg(
        F.count(F.lit(1)).alias("patients"), F.max("patient_id").alias("keep_patient_id"), F.sum("visits").alias("appointments"),
        F.max_by("visits", "patient_id").alias("kept"),
    )
    return groups.filter("patients > 1").select(
        "match_name", "city_id", "patients", "keep_patient_id", "appointments", (F.col("appointments") - F.col("kept")).alias("appointments_elsewhere")
    )


def similar_patients(clinic: Clinic) -> DataFrame:
    """Names in one city that a single typing slip turns into each other, with their patients and appointments.

    A slip adds, leaves out or replaces one character, or swaps two neighbours.
    Two such names become equal when the right character is taken out of one or
    both, so names are joined on what is left of them without one character:
    all pairs are found, and few others are compared. Which characters were
    taken, and from where, tells whether one slip is enough.
    """
    names = _named_patients(clinic).groupBy("city_id", "name").agg(F.count(F.lit(1)).alias("patients"), F.sum("visits").alias("appointments"))
    # Place 0 takes nothing out. Long names are joined by a hash of what is left.
    places = names.select("city_id", "name", F.explode(F.sequence(F.lit(0), F.char_length("name"))).alias("place"))
    left = F.when(F.col("place") == 0, F.col("name")).otherwise(
        F.concat(F.substring("name", F.lit(1), F.col("place") - 1), F.substring("name", F.col("place") + 1, F.char_length("name")))
    )
    cut = places.select("city_id", F.xxhash64(left).alias("left"), "name", "place", F.when(F.col("place") > 0, F.substring("name", F.col("place"), F.lit(1))).alias("taken"))
    a, b = (cut.select("city_id", "left", *[F.col(c).alias(f"{c}_{side}") for c in ("name", "place", "taken")]) for side in "ab")
    whole = F.least("place_a", "place_b") == 0
    replaced = F.col("place_a") == F.col("place_b")
    swapped = (F.abs(F.col("place_a") - F.col("place_b")) == 1) & (F.col("taken_a") == F.col("taken_b"))
    pairs = a.join(b, ["city_id", "left"]).filter((F.col("name_a") < F.col("name_b")) & (whole | replaced | swapped)).select("city_id", "name_a", "name_b").distinct()
    sides = [names.select("city_id", *[F.col(c).alias(f"{c}_{side}") for c in ("name", "patients", "appointments")]) for side in "ab"]
    return (
        pairs.join(sides[0], ["city_id", "name_a"])
        .join(sides[1], ["city_id", "name_b"])
        .select("city_id", "name_a", "name_b", "patients_a", "patients_b", "appointments_a", "appointments_b")
    )
