"""Dashboard metrics over a slice of the appointment star.

Shared measures, computed in one aggregate pass per grouping:

* appointments -- star rows
* completed    -- rows with status 'Completed'
* revenue      -- consultation fees of Completed rows (0 when none)
* no_show_rate and completion_rate -- shares of *all* rows, Scheduled and
  Cancelled included
* avg_wait     -- mean wait of Completed rows, NULL when there are none

Fee and wait sums run through decimals, so totals do not depend on how the
partial aggregates of different tasks are combined. Every grouped metric is a
hash aggregate with a map-side partial step; a doctor holding a tenth of all
appointments costs one partial row per task, not a hot partition.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.joins import join_null_safe
from tallyspark.functions.numeric import exact_avg, exact_sum, round_half_away
from tallyspark.operators.clinic.star import WHOLE, Slice, star, star_once
from tallyspark.session import checkpoint_dir
from tallyspark.sources.clinic import Clinic

COMPLETED, NO_SHOW = "Completed", "No-show"

# Weekday order used by the weekly views: Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _is(status: str) -> Column:
    return F.col("appointment_status") == status


def measure_aggs(extra: tuple[Column, ...] = ()) -> list[Column]:
    """Aggregate expressions behind the shared measures (internal names start with '_')."""
    done = _is(COMPLETED)
    return [
        F.count(F.lit(1)).alias("appointments"),
        F.sum(F.when(done, 1).otherwise(0)).cast("long").alias("completed"),
        F.coalesce(exact_sum(F.when(done, F.col("consultation_fee"))), F.lit(0.0)).alias("revenue"),
        F.sum(F.when(_is(NO_SHOW), 1).otherwise(0)).cast("long").alias("_no_shows"),
        exact_sum(F.when(done, F.col("wait_time_minutes"))).alias("_wait"),
        *extra,
    ]


def no_show_rate() -> Column:
    return F.try_divide(F.col("_no_shows").cast("double"), F.col("appointments").cast("double"))


def completion_rate() -> Column:
    return F.try_divide(F.col("completed").cast("double"), F.col("appointments").cast("double"))


def avg_wait() -> Column:
    return F.try_divide(F.col("_wait"), F.col("completed").cast("double"))


def month_of(c: str = "appointment_date") -> Column:
    return F.date_format(F.col(c), "yyyy-MM")


def day_order(c: str = "day_of_week") -> Column:
    """1 for Monday to 7 for Sunday; NULL for any other text."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col(c)).cast("int")


def grouped(rows: DataFrame, keys: list[Column | str], extra: tuple[Column, ...] = ()) -> DataFrame:
    """Shared measures per group of ``keys``."""
    return rows.groupBy(*keys).agg(*measure_aggs(extra))


def kpi_snapshot_of(rows: DataFrame) -> DataFrame:
    """One row of headline measures over ``rows`` (zeros and NULLs when empty)."""
    return rows.agg(*measure_aggs()).select(
        "appointments",
        F.col("revenue").alias("realized_revenue"),
        no_show_rate().alias("no_show_rate"),
        completion_rate().alias("completion_rate"),
        avg_wait().alias("avg_wait_time"),
    )


def kpi_snapshot(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """Appointments, realized revenue, no-show rate, completion rate and average wait."""
    return kpi_snapshot_of(star(clinic, s))


def monthly_metrics_of(rows: DataFrame) -> DataFrame:
    return (
        grouped(rows, [month_of().alias("month")])
        .select("month", "appointments", "completed", "revenue", no_show_rate().alias("no_show_rate"))
        .orderBy("month")
    )


def monthly_metrics(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """Appointments, completed visits, revenue and no-show rate per month."""
    return monthly_metrics_of(star(clinic, s))


def city_metrics_of(rows: DataFrame) -> DataFrame:
    return (
        grouped(rows, ["city_name"])
        .select(
            "city_name", "appointments", "completed", "revenue",
            no_show_rate().alias("no_show_rate"), avg_wait().alias("avg_wait"),
        )
        .orderBy(F.col("revenue").desc(), "city_name")
    )


def city_metrics(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """Shared measures per city of the slice, by revenue."""
    return city_metrics_of(star(clinic, s))


def department_metrics_of(rows: DataFrame) -> DataFrame:
    return (
        grouped(rows, ["department_name"], (exact_avg(F.col("consultation_fee")).alias("avg_fee"),))
        .select(
            "department_name", "appointments", "completed", no_show_rate().alias("no_show_rate"),
            "avg_fee", "revenue", completion_rate().alias("utilization_rate"),
        )
        .orderBy(F.col("revenue").desc(), "department_name")
    )


def department_metrics(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """Volume, completion, no-shows, average fee, revenue and utilization per department."""
    return department_metrics_of(star(clinic, s))


def clinic_metrics_of(rows: DataFrame) -> DataFrame:
    return (
        grouped(rows, ["city_name", "clinic_name"])
        .select(
            "city_name", "clinic_name", "appointments", "completed", "revenue",
            no_show_rate().alias("no_show_rate"), avg_wait().alias("avg_wait"),
            completion_rate().alias("completion_rate"),
        )
        .orderBy(F.col("revenue").desc(), "city_name", "clinic_name")
    )


def clinic_metrics(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """Shared measures per (city, clinic name); namesake clinics in a city merge."""
    return clinic_metrics_of(star(clinic, s))


def no_show_by_cohort_of(rows: DataFrame, k: int = 10) -> DataFrame:
    return (
        grouped(rows, ["patient_type", "department_name"])
        .select("patient_type", "department_name", no_show_rate().alias("no_show_rate"), "appointments")
        .orderBy(F.col("no_show_rate").desc(), "patient_type", "department_name")
        .limit(k)
    )


def no_show_by_cohort(clinic: Clinic, s: Slice = WHOLE, k: int = 10) -> DataFrame:
    """The k (patient type, department) cohorts with the highest no-show rate."""
    return no_show_by_cohort_of(star(clinic, s), k)


def no_show_by_hour_of(rows: DataFrame) -> DataFrame:
    return (
        grouped(rows, ["appointment_hour"])
        .select("appointment_hour", no_show_rate().alias("no_show_rate"), "appointments")
        .orderBy("appointment_hour")
    )


def no_show_by_hour(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """No-show rate and volume per appointment hour."""
    return no_show_by_hour_of(star(clinic, s))


def status_mix_of(rows: DataFrame) -> DataFrame:
    return rows.groupBy("appointment_status").agg(F.count(F.lit(1)).alias("size")).orderBy("appointment_status")


def status_mix(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """Row count per appointment status text."""
    return status_mix_of(star(clinic, s))


DOCTOR_KEYS = ["doctor_name", "department_name", "city_name", "seniority_level"]


def doctor_metrics_of(rows: DataFrame) -> DataFrame:
    return (
        grouped(rows, DOCTOR_KEYS, (exact_avg(F.col("satisfaction_score")).alias("avg_satisfaction"),))
        .select(
            *DOCTOR_KEYS, "appointments", "completed", no_show_rate().alias("no_show_rate"), "revenue",
            "avg_satisfaction", avg_wait().alias("avg_wait"), completion_rate().alias("completion_rate"),
        )
        .orderBy(F.col("revenue").desc(), *DOCTOR_KEYS)
    )


def doctor_metrics(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """Shared measures plus satisfaction per (doctor name, department, city, seniority)."""
    return doctor_metrics_of(star(clinic, s))


def _for_doctor(rows: DataFrame, doctor: str | None) -> DataFrame:
    return rows if doctor is None else rows.filter(F.col("doctor_name") == doctor)


def doctor_monthly(clinic: Clinic, s: Slice = WHOLE, doctor: str | None = None) -> DataFrame:
    """Revenue, no-show rate and volume per doctor name and month."""
    rows = _for_doctor(star(clinic, s), doctor)
    return (
        grouped(rows, ["doctor_name", month_of().alias("month")])
        .select("doctor_name", "month", "revenue", no_show_rate().alias("no_show_rate"), "appointments")
        .orderBy("doctor_name", "month")
    )


def search_doctors_in(metrics: DataFrame, text: str = "", department: str | None = None, k: int = 12) -> DataFrame:
    """Doctor metrics rows whose name contains a case-insensitive regex match of ``text``."""
    pattern = text.strip()
    out = metrics
    if pattern:
        out = out.filter(F.col("doctor_name").rlike("(?i)" + pattern))
    if department is not None:
        out = out.filter(F.col("department_name") == department)
    return out.orderBy(F.col("revenue").desc(), *DOCTOR_KEYS).limit(k)


def search_doctors(
    clinic: Clinic, s: Slice = WHOLE, text: str = "", department: str | None = None, k: int = 12
) -> DataFrame:
    """Top k doctor metrics rows by revenue whose name matches ``text``."""
    return search_doctors_in(doctor_metrics_of(star(clinic, s)), text, department, k)


def doctor_profile(clinic: Clinic, s: Slice = WHOLE, doctor: str | None = None) -> DataFrame:
    """Per doctor name: its top-revenue metrics row, appointment count and no-show band."""
    metrics = doctor_metrics_of(_for_doctor(star(clinic, s), doctor))
    # Windows here run over the aggregated metrics (one row per doctor key).
    by_name = Window.partitionBy("doctor_name")
    best = by_name.orderBy(F.col("revenue").desc(), "department_name", "city_name", "seniority_level")
    rate = F.col("no_show_rate")
    return (
        metrics.withColumn("total_patients", F.sum("appointments").over(by_name).cast("long"))
        .withColumn("_pick", F.row_number().over(best))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
        .withColumn("band", F.when(rate < 0.10, "low").when(rate < 0.20, "medium").otherwise("high"))
        .orderBy(F.col("revenue").desc(), "doctor_name")
    )


def doctor_weekly(clinic: Clinic, s: Slice = WHOLE, doctor: str | None = None) -> DataFrame:
    """Appointments per doctor name and weekday, Monday first; empty days omitted."""
    rows = _for_doctor(star(clinic, s), doctor)
    return (
        rows.groupBy("doctor_name", "day_of_week")
        .agg(F.count(F.lit(1)).alias("appointments"))
        .select("doctor_name", "day_of_week", day_order().alias("day_order"), "appointments")
        .orderBy("doctor_name", "day_order")
    )


def weekday_metrics_of(rows: DataFrame) -> DataFrame:
    return (
        grouped(rows, ["day_of_week"])
        .select("day_of_week", day_order().alias("day_order"), "appointments", no_show_rate().alias("no_show_rate"))
        .orderBy("day_order")
    )


def weekday_metrics(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """Appointments and no-show rate per weekday, Monday first."""
    return weekday_metrics_of(star(clinic, s))


def _today(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def patient_summary(clinic: Clinic, s: Slice = WHOLE, today: dt.date | str = "2026-01-01") -> DataFrame:
    """Per patient of the slice: visits by type, no-shows, last visit, age and risk flags."""
    return patient_summary_of(star(clinic, s), clinic.patients, today)


def patient_summary_of(rows: DataFrame, patients: DataFrame, today: dt.date | str = "2026-01-01") -> DataFrame:
    per_patient = rows.groupBy("patient_id").agg(
        F.max("appointment_date").alias("last_appointment"),
        F.sum(F.when(F.col("patient_type") == "New", 1).otherwise(0)).cast("long").alias("new_visits"),
        F.sum(F.when(F.col("patient_type") == "Returning", 1).otherwise(0)).cast("long").alias("returning_visits"),
        F.sum(F.when(_is(NO_SHOW), 1).otherwise(0)).cast("long").alias("no_show_count"),
        F.count(F.lit(1)).alias("total_appointments"),
    )
    people = patients.select("patient_id", "patient_name", "date_of_birth", "birth_text")
    # The cast cuts towards zero, so a birth date just after ``today`` gives 0.
    age = F.coalesce((F.datediff(_today(today), F.col("date_of_birth")) / F.lit(365.25)).cast("int"), F.lit(0))
    risky = (F.col("no_show_count") >= 2) | (F.col("no_show_count") * 100 >= F.col("total_appointments") * 34)
    return (
        per_patient.join(people, "patient_id")
        .select(
            "patient_id", "patient_name", F.col("birth_text").alias("date_of_birth"), "last_appointment",
            "new_visits", "returning_visits", "no_show_count", "total_appointments", age.alias("age"),
            F.when(F.col("returning_visits") > 0, "Returning").otherwise("New").alias("patient_type_label"),
            F.when(risky, "High Risk").otherwise("Stable").alias("high_risk_flag"),
        )
        .orderBy(F.col("last_appointment").desc(), "patient_name", "patient_id")
    )


def patient_roster(
    clinic: Clinic, s: Slice = WHOLE, today: dt.date | str = "2026-01-01", label: str = "All"
) -> DataFrame:
    """Patient summary filtered to New, Returning or All, with the count of high-risk rows."""
    summary = patient_summary(clinic, s, today)
    if label != "All":
        summary = summary.filter(F.col("patient_type_label") == label)
    # The total is a scalar subquery over the same rows, not a whole-table window.
    total = summary.agg(F.count_if(F.col("high_risk_flag") == "High Risk").cast("long")).scalar()
    return summary.select(
        "patient_id", "patient_name", "age", "patient_type_label", "last_appointment", "high_risk_flag",
        total.alias("high_risk_total"),
    )


def recent_bookings(clinic: Clinic, k: int = 8) -> DataFrame:
    """The k star rows with the largest appointment ids, unsliced."""
    return (
        star(clinic, WHOLE)
        .orderBy(F.col("appointment_id").desc())
        .limit(k)
        .select(
            "appointment_id", "appointment_scheduled_at", "patient_name", "city_name", "clinic_name",
            "department_name", "doctor_name", "appointment_status",
        )
    )


def revenue_growth_of(monthly: DataFrame) -> DataFrame:
    """Growth from the first to the last month, plus peak and latest month by completed visits."""
    agg = monthly.agg(
        F.count(F.lit(1)).alias("_months"),
        F.min_by("revenue", "month").alias("_first"),
        F.max_by("revenue", "month").alias("_last"),
        F.min_by(F.struct("month", "completed"), F.struct((-F.col("completed")).alias("c"), F.col("month"))).alias("_peak"),
        F.max_by(F.struct("month", "completed"), "month").alias("_latest"),
    )
    growth = F.when(
        (F.col("_months") >= 2) & (F.col("_first") > 0), F.col("_last") / F.col("_first") - F.lit(1.0)
    ).otherwise(F.lit(0.0))
    return agg.select(
        growth.alias("growth"),
        F.col("_peak.month").alias("peak_month"),
        F.col("_peak.completed").alias("peak_completed"),
        F.col("_latest.month").alias("latest_month"),
        F.col("_latest.completed").alias("latest_completed"),
    )


def revenue_growth(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """One row: revenue growth over the slice's months, peak and latest month."""
    return revenue_growth_of(monthly_metrics_of(star(clinic, s)))


def utilization_summary(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """One row: total revenue, unweighted mean department utilization and fee, average wait."""
    rows = star_once(clinic, s, "department_name", "appointment_status", "consultation_fee", "wait_time_minutes")
    departments = department_metrics_of(rows).agg(
        exact_avg(F.col("utilization_rate"), 15).alias("avg_utilization"),
        exact_avg(F.col("avg_fee"), 15).alias("avg_fee"),
    )
    kpi = kpi_snapshot_of(rows)
    return kpi.select(
        F.col("realized_revenue").alias("total_revenue"),
        departments.select("avg_utilization").scalar().alias("avg_utilization"),
        departments.select("avg_fee").scalar().alias("avg_fee"),
        F.col("avg_wait_time").alias("avg_wait"),
    )


def doctor_peer_benchmark_of(metrics: DataFrame) -> DataFrame:
    """Each doctor metrics row against its department peers (itself included)."""
    exact = F.col("no_show_rate").cast(T.DecimalType(38, 15))
    best_first = F.struct(
        F.col("revenue").isNull(), -F.col("revenue"), "doctor_name", "city_name", "seniority_level", F.col("revenue").alias("own_revenue")
    )
    peers = metrics.groupBy("department_name").agg(
        (F.sum(exact) / F.count(F.lit(1))).cast(T.DecimalType(38, 15)).alias("mean"),
        F.min(best_first).alias("top"),
        F.count(F.lit(1)).alias("peer_count"),
    )
    # Rate and mean are compared at the same precision, so doctors at the mean are not above it.
    peer_mean = F.when(exact == F.col("mean"), F.col("no_show_rate")).otherwise(F.col("mean").cast("double"))
    return join_null_safe(metrics, peers, ["department_name"]).select(
        *DOCTOR_KEYS, "no_show_rate", "avg_satisfaction", "revenue",
        peer_mean.alias("peer_no_show_rate"),
        F.col("top.doctor_name").alias("top_peer"),
        F.col("top.own_revenue").alias("top_peer_revenue"),
        "peer_count",
    )


def doctor_peer_benchmark(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """Mean peer no-show rate and the top peer by revenue for every doctor metrics row."""
    checkpoint_dir(clinic.appointments.sparkSession)
    # One row per doctor is kept, so that comparing doctors does not read the appointments again.
    return doctor_peer_benchmark_of(doctor_metrics_of(star(clinic, s)).checkpoint())


def money_text(value: Column) -> Column:
    """'PKR 1.24M', 'PKR 12.3K' or 'PKR 950', rounding half away from zero; NULL reads as 0."""
    v = F.coalesce(value, F.lit(0.0)).cast(T.DecimalType(38, 6))
    millions = F.round(v / F.lit(Decimal(1_000_000)), 2).cast(T.DecimalType(38, 2)).cast("string")
    thousands = F.round(v / F.lit(Decimal(1_000)), 1).cast(T.DecimalType(38, 1)).cast("string")
    whole = F.round(v, 0).cast(T.DecimalType(38, 0)).cast("string")
    return F.concat(
        F.lit("PKR "),
        F.when(v >= 1_000_000, F.concat(millions, F.lit("M")))
        .when(v >= 1_000, F.concat(thousands, F.lit("K")))
        .otherwise(whole),
    )


def percent_text(rate: Column) -> Column:
    """Rate as a percentage with one decimal and '%'; NULL reads as 0.0%."""
    pct = round_half_away(F.coalesce(rate, F.lit(0.0)) * F.lit(100.0), 1).cast(T.DecimalType(38, 1))
    return F.concat(pct.cast("string"), F.lit("%"))


def kpi_report_of(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        F.format_number(F.coalesce(F.col("appointments"), F.lit(0)), 0).alias("appointments_text"),
        money_text(F.col("realized_revenue")).alias("revenue_text"),
        percent_text(F.col("no_show_rate")).alias("no_show_text"),
        percent_text(F.col("completion_rate")).alias("completion_text"),
    )


def kpi_report(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """Display-ready text of the KPI snapshot."""
    return kpi_report_of(kpi_snapshot(clinic, s))


def department_monthly_utilization(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """Per department and month: appointments, completed visits, utilization (completion) rate and revenue.

    Shows whether the weakest department of the utilization warnings is
    improving month by month.
    """
    return (
        grouped(star(clinic, s), ["department_name", month_of().alias("month")])
        .select(
            "department_name", "month", "appointments", "completed",
            completion_rate().alias("utilization_rate"), "revenue",
        )
        .orderBy("department_name", "month")
    )


def double_booked_slots(clinic: Clinic) -> DataFrame:
    """Times at which one doctor has two or more appointments that were not cancelled."""
    return (
        clinic.visits().filter(~F.col("appointment_status").eqNullSafe("Cancelled"))
        .groupBy("doctor_id", "appointment_scheduled_at")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.size(F.collect_set("patient_id")).cast("long").alias("patients"),
            F.sort_array(F.collect_list("appointment_id")).alias("appointment_ids"),
        )
        .filter("bookings >= 2")
    )


#: Appointments whose patients are told apart in one task of the cube.
CUBE_ROWS_PER_TASK = 100_000


def kpi_cube(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    """Key figures for every city, department and month, each alone, combined and in total; NULL stands for all.

    The star is read once and reduced to one row per patient and finest level.
    Each of these rows notes at which of the eight levels it is the patient's
    first, so that distinct patients add up like the other measures. The cube is
    then made from one row per finest level, however many patients there are.
    """
    levels = ["city_name", "department_name", "month"]
    visits = grouped(star(clinic, s), ["city_name", "department_name", month_of().alias("month"), "patient_id"])
    # The number of tasks follows the rows, so that what one of them sorts does not grow with the tables.
    visits = visits.repartition(max(8, clinic.appointments.count() // CUBE_ROWS_PER_TASK), "patient_id")
    # Numbered as in grouping_id(): a bit is set for each column that is summed over. In these orders three sorts do for all.
    orders = {0b111: (0, 1, 2, 0), 0b011: (0, 1, 2, 1), 0b001: (0, 1, 2, 2), 0b101: (1, 2, 0, 1), 0b100: (1, 2, 0, 2),
              0b110: (2, 0, 1, 1), 0b010: (2, 0, 1, 2)}
    firsts = {0: F.lit(1)}
    for level, (*order, kept) in orders.items():
        names = [levels[i] for i in order]
        place = F.row_number().over(Window.partitionBy("patient_id", *names[:kept]).orderBy(*names[kept:]))
        firsts[level] = F.when(place == 1, 1).otherwise(0)
    new = [f"_new_{level}" for level in range(8)]
    sums = [
        F.sum("appointments").alias("appointments"),
        F.sum("completed").alias("completed"),
        exact_sum(F.col("revenue")).alias("revenue"),
        F.sum("_no_shows").alias("_no_shows"),
        exact_sum(F.col("_wait")).alias("_wait"),
        *[F.sum(n).alias(n) for n in new],
    ]
    finest = visits.select("*", *[firsts[level].alias(n) for level, n in enumerate(new)]).groupBy(*levels).agg(*sums)
    totals = finest.cube(*levels).agg(F.grouping_id().alias("_level"), *sums)
    patients = F.element_at(F.array(*new), (F.col("_level") + 1).cast("int"))
    rates = (no_show_rate().alias("no_show_rate"), completion_rate().alias("completion_rate"), avg_wait().alias("avg_wait"))
    return totals.filter("appointments > 0").select(*levels, "appointments", patients.alias("patients"), "completed", "revenue", *rates)
