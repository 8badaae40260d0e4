"""Network views: tracked cities, their clinics and doctors, and network-wide leaders.

These ignore the dashboard slice. Appointments are counted by the keys they
carry (city_id, clinic_id, doctor_id, department_id) after exact repeats are
collapsed. Each fact aggregate is reduced to one row per key before it meets
the dimension tables, so idle clinics and doctors join in with zeros and the
fact side never takes part in a row-by-row join.

Map placement (a spread of points around each city) is expressed as
columns: a consecutive row index from the skew-safe numbering, then sine and
cosine of the index angle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.ids import number_rows
from tallyspark.session import checkpoint_dir
from tallyspark.sources.clinic import Clinic

# The tracked cities shown on the network map, with their map coordinates
# (city_name, latitude, longitude).
TRACKED_CITIES = (
    ("Corvella", 12.40, 44.10),
    ("Dunmarsh", 13.25, 45.80),
    ("Eastwyn", 14.05, 46.35),
    ("Falloway", 12.90, 47.20),
    ("Glenhaven", 13.60, 44.75),
)


def tracked_cities(spark: SparkSession, rows=TRACKED_CITIES) -> DataFrame:
    """The coordinates table as a DataFrame (city_name, lat, lon)."""
    return spark.createDataFrame(list(rows), "city_name string, lat double, lon double")


GRAIN = ["city_id", "clinic_id", "doctor_id", "department_id"]


def visit_grain(clinic: Clinic) -> DataFrame:
    """One row per (city, clinic, doctor, department) of the appointments: counts and fee sums.

    Every network view rolls this small table up instead of aggregating the
    fact table again; views that roll it up several ways checkpoint it first
    (see :func:`shared_grain`), so the appointments are scanned, parsed and
    de-duplicated once.
    """
    status = F.col("appointment_status")
    done = status == "Completed"
    return clinic.visits().groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.sum(F.when(done, F.col("consultation_fee").cast(T.DecimalType(24, 6)))).alias("_revenue"),
        F.sum(F.when(done, 1).otherwise(0)).cast("long").alias("completed"),
        F.sum(F.when(status == "No-show", 1).otherwise(0)).cast("long").alias("no_shows"),
    )


def shared_grain(clinic: Clinic) -> DataFrame:
    """The visit grain written to the shared checkpoint folder, for plans that read it several times.

    Column pruning gives each branch of a plan its own trimmed copy of an
    aggregate, which defeats exchange reuse; a checkpoint of the (small)
    grain makes every branch read the same stored rows instead.
    """
    checkpoint_dir(clinic.appointments.sparkSession)
    return visit_grain(clinic).checkpoint(eager=True)


def _visit_totals(grain: DataFrame, key: str) -> DataFrame:
    """Appointments, revenue, completed and no-shows per value of ``key``."""
    return grain.groupBy(key).agg(
        F.sum("appointments").cast("long").alias("appointments"),
        F.coalesce(F.sum("_revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.sum("completed").cast("long").alias("completed"),
        F.sum("no_shows").cast("long").alias("no_shows"),
    )


def _zero(c: str, kind: str = "long"):
    return F.coalesce(F.col(c), F.lit(0).cast(kind)).alias(c)


def _no_show_share():
    return F.coalesce(F.try_divide(F.col("no_shows").cast("double"), F.col("appointments").cast("double")), F.lit(0.0))


def _tracked(clinic: Clinic, coords: DataFrame) -> DataFrame:
    """cities rows whose name is in ``coords``, with lat and lon."""
    return clinic.cities.select("city_id", "city_name").join(coords, "city_name")


def network_cities(clinic: Clinic, coords: DataFrame) -> DataFrame:
    """Per tracked city: clinics, doctors, patients, appointments, revenue and marker sizes."""
    cities = _tracked(clinic, coords)
    clinics = clinic.clinics.select("clinic_id", "city_id")
    clinic_counts = clinics.groupBy("city_id").agg(F.count(F.lit(1)).alias("clinics_count"))
    doctor_counts = (
        clinic.doctors.select("clinic_id").join(clinics, "clinic_id")
        .groupBy("city_id").agg(F.count(F.lit(1)).alias("doctors_count"))
    )
    patient_counts = clinic.patients.groupBy("city_id").agg(F.count(F.lit(1)).alias("patients_count"))
    visits = _visit_totals(visit_grain(clinic), "city_id").select("city_id", "appointments", "revenue")
    out = (
        cities.join(clinic_counts, "city_id", "left")
        .join(doctor_counts, "city_id", "left")
        .join(patient_counts, "city_id", "left")
        .join(visits, "city_id", "left")
        .select(
            "city_id", "city_name", _zero("clinics_count"), _zero("doctors_count"), _zero("patients_count"),
            _zero("appointments"), _zero("revenue", "double"), "lat", "lon",
        )
    )
    return out.select(
        "*",
        (F.greatest(F.col("doctors_count"), F.lit(1)) * 6).cast("long").alias("marker_size"),
        F.greatest(F.col("appointments") * 10, F.lit(5000)).cast("long").alias("radius"),
    ).orderBy(F.col("revenue").desc(), "city_name")


def _spread(df: DataFrame, order: list, turns: float, base: float, step: float, cycle: int) -> DataFrame:
    """Place row i of n at angle turns*pi*i/n and distance base + step*(i mod cycle) from its city."""
    numbered = number_rows(df, order, name="_i").withColumn("_i", F.col("_i") - 1)
    n = df.agg(F.count(F.lit(1)).cast("double")).scalar()
    angle = F.lit(turns * math.pi) * F.col("_i") / n
    dist = F.lit(base) + F.lit(step) * (F.col("_i") % cycle)
    return (
        numbered.withColumn("lat", F.col("lat") + dist * F.sin(angle))
        .withColumn("lon", F.col("lon") + dist * F.cos(angle))
        .drop("_i")
    )


def network_clinics(clinic: Clinic, coords: DataFrame) -> DataFrame:
    """Every clinic of the tracked cities, idle ones too, with band, heat weight and map spot."""
    cities = _tracked(clinic, coords)
    visits = _visit_totals(visit_grain(clinic), "clinic_id")
    rows = (
        clinic.clinics.select("clinic_id", "clinic_name", "city_id")
        .join(cities, "city_id")
        .join(visits, "clinic_id", "left")
        .select(
            "clinic_id", "clinic_name", "city_name", _zero("appointments"), _zero("revenue", "double"),
            (_no_show_share() * 100.0).alias("no_show_pct"), "lat", "lon",
        )
    )
    rev = F.col("revenue")
    rows = rows.select(
        "clinic_id", "clinic_name", "city_name", "appointments", "revenue", "no_show_pct",
        F.when(rev < 50000, "red").when(rev < 100000, "orange").otherwise("green").alias("band"),
        F.greatest(F.col("appointments"), F.lit(1)).cast("long").alias("heat_weight"),
        "lat", "lon",
    )
    return _spread(rows, [F.col("revenue").desc(), F.col("clinic_name"), F.col("clinic_id")], 2.0, 0.12, 0.03, 4)


def network_doctors(clinic: Clinic, coords: DataFrame) -> DataFrame:
    """Every doctor of the tracked cities with department, city, no-show percentage and map spot."""
    cities = _tracked(clinic, coords)
    clinics = clinic.clinics.select("clinic_id", "city_id").join(cities, "city_id")
    visits = _visit_totals(visit_grain(clinic), "doctor_id")
    rows = (
        clinic.doctors.select("doctor_id", "doctor_name", "clinic_id", "department_id")
        .join(clinics, "clinic_id")
        .join(clinic.departments.select("department_id", "department_name"), "department_id", "left")
        .join(visits, "doctor_id", "left")
        .select(
            "doctor_id", "doctor_name", "department_name", "city_name",
            (_no_show_share() * 100.0).alias("no_show_pct"), "lat", "lon",
        )
    )
    return _spread(rows, [F.col("doctor_name"), F.col("doctor_id")], 4.0, 0.05, 0.015, 5)


def network_highlights_of(cities: DataFrame) -> DataFrame:
    """City with the most clinics, revenue and patients (ties to the smaller name)."""
    parts = []
    for measure, col in (("clinics", "clinics_count"), ("revenue", "revenue"), ("patients", "patients_count")):
        best = cities.agg(
            F.min_by(F.struct("city_name", F.col(col).cast("double").alias("v")),
                     F.struct((-F.col(col)).alias("k"), F.col("city_name"))).alias("b"),
            F.count(F.lit(1)).alias("n"),
        )
        parts.append(best.filter(F.col("n") > 0).select(
            F.lit(measure).alias("measure"), F.col("b.city_name").alias("city_name"), F.col("b.v").alias("value")
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def network_highlights(clinic: Clinic, coords: DataFrame) -> DataFrame:
    """The tracked city with the most clinics, the most revenue and the most patients."""
    return network_highlights_of(network_cities(clinic, coords))


def _leader(candidates: DataFrame, category: str, value: str, order: list) -> DataFrame:
    """The first candidate in ``order`` (name, value), or 'n/a' when there are none."""
    best = candidates.agg(
        F.min_by(F.struct("name", F.col(value).cast("double").alias("value")), F.struct(*order)).alias("b")
    )
    return best.select(
        F.lit(category).alias("category"),
        F.coalesce(F.col("b.name"), F.lit("n/a")).alias("name"),
        F.coalesce(F.col("b.value"), F.lit(0.0)).alias("value"),
    )


def top_performers(clinic: Clinic) -> DataFrame:
    """Top city by revenue, best doctor by completed visits then no-show share, busiest department."""
    grain = shared_grain(clinic)
    cities = clinic.cities.select("city_id", F.col("city_name").alias("name")).join(
        _visit_totals(grain, "city_id"), "city_id", "left"
    ).select("name", _zero("revenue", "double"))
    doctors = clinic.doctors.select("doctor_id", F.col("doctor_name").alias("name")).join(
        _visit_totals(grain, "doctor_id"), "doctor_id", "left"
    ).select("name", _zero("completed"), _no_show_share().alias("share"))
    departments = clinic.departments.select("department_id", F.col("department_name").alias("name")).join(
        _visit_totals(grain, "department_id"), "department_id", "left"
    ).select("name", _zero("appointments"))
    return (
        _leader(cities, "city", "revenue", [(-F.col("revenue")).alias("a"), F.col("name")])
        .unionByName(_leader(doctors, "doctor", "completed",
                             [(-F.col("completed")).alias("a"), F.col("share"), F.col("name")]))
        .unionByName(_leader(departments, "department", "appointments",
                             [(-F.col("appointments")).alias("a"), F.col("name")]))
    )


def city_detail(clinic: Clinic, city: str | None = None) -> DataFrame:
    """Per city (or one named city): doctors, patients, revenue and busiest department."""
    cities = clinic.cities.select("city_id", "city_name")
    if city is not None:
        cities = cities.filter(F.col("city_name") == city)
    clinics = clinic.clinics.select("clinic_id", "city_id")
    doctors = (
        clinic.doctors.select("clinic_id").join(clinics, "clinic_id")
        .groupBy("city_id").agg(F.count(F.lit(1)).alias("doctors_count"))
    )
    patients = clinic.patients.groupBy("city_id").agg(F.count(F.lit(1)).alias("patients_count"))
    grain = shared_grain(clinic)
    revenue = _visit_totals(grain, "city_id").select("city_id", "revenue")
    per_department = (
        grain.groupBy("city_id", "department_id").agg(F.sum("appointments").alias("n"))
        .join(clinic.departments.select("department_id", "department_name"), "department_id")
    )
    # One row per (city, department): the window below sees at most #departments rows per city.
    pick = Window.partitionBy("city_id").orderBy(F.col("n").desc(), "department_name")
    best = (
        per_department.withColumn("_r", F.row_number().over(pick)).filter(F.col("_r") == 1)
        .select("city_id", F.col("department_name").alias("best_department"))
    )
    return (
        cities.join(doctors, "city_id", "left")
        .join(patients, "city_id", "left")
        .join(revenue, "city_id", "left")
        .join(best, "city_id", "left")
        .select(
            "city_name", _zero("doctors_count"), _zero("patients_count"), _zero("revenue", "double"),
            F.coalesce(F.col("best_department"), F.lit("n/a")).alias("best_department"),
        )
        .orderBy(F.col("revenue").desc(), "city_name")
    )
