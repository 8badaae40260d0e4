"""Threshold rules over the dashboard metrics: warnings, recommendations, alerts.

Every rule list returns rows of (position, kind, rule, subject, value,
critical, message). A rule's candidate is picked from a metric table that is
already aggregated (a handful of rows), so picking the best or worst row is a
top-1 sort over that small table. Fired rules are numbered 1, 2, ... in rule
order. Ties pick the smaller name (the earlier hour).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.clinic import metrics as m
from tallyspark.operators.clinic.star import WHOLE, Slice, star_once
from tallyspark.sources.clinic import Clinic


def _top1(df: DataFrame, *order: Column) -> DataFrame:
    return df.orderBy(*order).limit(1)


def _rule(
    order: int,
    source: DataFrame,
    rule: str,
    subject: Column,
    value: Column,
    critical: Column,
    fires: Column,
    message: Column,
) -> DataFrame:
    return source.select(
        F.lit(order).alias("_order"),
        F.lit(rule).alias("rule"),
        subject.cast("string").alias("subject"),
        value.cast("double").alias("value"),
        critical.cast("boolean").alias("critical"),
        message.alias("message"),
        fires.alias("_fires"),
    )


def _signals(kind: str, candidates: list[DataFrame]) -> DataFrame:
    out = candidates[0]
    for c in candidates[1:]:
        out = out.unionByName(c)
    # At most a few rows: numbering them with a global window is free.
    fired = out.filter(F.col("_fires"))
    return fired.select(
        F.row_number().over(Window.orderBy("_order")).cast("int").alias("position"),
        F.lit(kind).alias("kind"),
        "rule", "subject", "value", "critical", "message",
    ).orderBy("position")


# --- overview ---------------------------------------------------------------

def overview_warnings_of(kpi: DataFrame, monthly: DataFrame, cities: DataFrame) -> DataFrame:
    """No-show rate high; completed visits fell last month; worst city no-show rate high."""
    rate = F.col("no_show_rate")
    last_two = monthly.orderBy(F.col("month").desc()).limit(2)
    drop = last_two.agg(
        F.max_by(F.struct("month", "completed"), "month").alias("latest"),
        F.min_by("completed", "month").alias("before"),
        F.count(F.lit(1)).alias("n"),
    )
    worst_city = _top1(cities, rate.desc(), F.col("city_name"))
    return _signals("warning", [
        _rule(1, kpi, "no_show_high", F.lit("all"), rate, F.lit(True), F.coalesce(rate >= 0.14, F.lit(False)),
              F.lit("No-show rate is high across the slice")),
        _rule(2, drop, "completed_drop", F.col("latest.month"), F.col("latest.completed"), F.lit(False),
              (F.col("n") == 2) & (F.col("latest.completed") < F.col("before")),
              F.concat(F.lit("Completed visits fell in "), F.col("latest.month"))),
        _rule(3, worst_city, "city_no_show", F.col("city_name"), rate, F.lit(False), rate >= 0.12,
              F.concat(F.col("city_name"), F.lit(" has the highest no-show rate"))),
    ])


def overview_recommendations_of(kpi: DataFrame, cities: DataFrame) -> DataFrame:
    """Reminders when no-shows are high; protect the top-revenue city."""
    rate = F.col("no_show_rate")
    top_city = _top1(cities, F.col("revenue").desc(), F.col("city_name"))
    return _signals("recommendation", [
        _rule(1, kpi, "reminders", F.lit("all"), rate, F.lit(False), F.coalesce(rate >= 0.12, F.lit(False)),
              F.lit("Send appointment reminders a day ahead to cut no-shows")),
        _rule(2, top_city, "protect_top_city", F.col("city_name"), F.col("revenue"), F.lit(False), F.lit(True),
              F.concat(F.col("city_name"), F.lit(" earns the most: keep its doctors and rooms available"))),
    ])


def _slice_tables(clinic: Clinic, s: Slice) -> DataFrame:
    """The star columns that the rules look at, read once."""
    return star_once(
        clinic, s, "appointment_date", "appointment_hour", "appointment_status", "patient_type", "consultation_fee",
        "wait_time_minutes", "city_name", "department_name", "clinic_name",
    )


def overview_warnings(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    rows = _slice_tables(clinic, s)
    return overview_warnings_of(m.kpi_snapshot_of(rows), m.monthly_metrics_of(rows), m.city_metrics_of(rows))


def overview_recommendations(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    rows = _slice_tables(clinic, s)
    return overview_recommendations_of(m.kpi_snapshot_of(rows), m.city_metrics_of(rows))


# --- utilization ------------------------------------------------------------

def _weakest_department(departments: DataFrame) -> DataFrame:
    return _top1(departments, F.col("utilization_rate").asc(), F.col("department_name"))


def _clinic_pick(clinics: DataFrame, weakest: bool) -> DataFrame:
    if weakest:
        return _top1(clinics, F.col("completion_rate").asc(), F.col("revenue").asc(), "clinic_name", "city_name")
    return _top1(clinics, F.col("completion_rate").desc(), F.col("revenue").desc(), "clinic_name", "city_name")


def utilization_warnings_of(kpi: DataFrame, departments: DataFrame, clinics: DataFrame) -> DataFrame:
    """Weakest department; weakest clinic; long average wait."""
    util, comp, wait = F.col("utilization_rate"), F.col("completion_rate"), F.col("avg_wait_time")
    return _signals("warning", [
        _rule(1, _weakest_department(departments), "weakest_department", F.col("department_name"), util,
              util < 0.60, F.lit(True),
              F.concat(F.col("department_name"), F.lit(" has the lowest utilization"))),
        _rule(2, _clinic_pick(clinics, True), "weakest_clinic", F.col("clinic_name"), comp, F.lit(False), F.lit(True),
              F.concat(F.col("clinic_name"), F.lit(" completes the smallest share of visits"))),
        _rule(3, kpi, "long_wait", F.lit("all"), wait, F.lit(False), F.coalesce(wait >= 18, F.lit(False)),
              F.lit("Average wait is long")),
    ])


def utilization_recommendations_of(departments: DataFrame, clinics: DataFrame) -> DataFrame:
    """Redesign the weakest department; copy the best clinic."""
    util, comp = F.col("utilization_rate"), F.col("completion_rate")
    return _signals("recommendation", [
        _rule(1, _weakest_department(departments), "redesign_department", F.col("department_name"), util,
              F.lit(False), F.lit(True),
              F.concat(F.lit("Rework scheduling in "), F.col("department_name"))),
        _rule(2, _clinic_pick(clinics, False), "copy_best_clinic", F.col("clinic_name"), comp, F.lit(False),
              F.lit(True), F.concat(F.lit("Copy the routines of "), F.col("clinic_name"))),
    ])


def utilization_warnings(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    rows = _slice_tables(clinic, s)
    return utilization_warnings_of(m.kpi_snapshot_of(rows), m.department_metrics_of(rows), m.clinic_metrics_of(rows))


def utilization_recommendations(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    rows = _slice_tables(clinic, s)
    return utilization_recommendations_of(m.department_metrics_of(rows), m.clinic_metrics_of(rows))


# --- no-shows ---------------------------------------------------------------

def _worst_hour(hours: DataFrame) -> DataFrame:
    return _top1(hours, F.col("no_show_rate").desc(), F.col("appointment_hour"))


def _worst_cohort(cohorts: DataFrame) -> DataFrame:
    return _top1(cohorts, F.col("no_show_rate").desc(), "patient_type", "department_name")


def _cohort_name() -> Column:
    return F.concat(F.col("patient_type"), F.lit(" / "), F.col("department_name"))


def no_show_warnings_of(kpi: DataFrame, cohorts: DataFrame, hours: DataFrame) -> DataFrame:
    """Worst off-peak hour; worst cohort; high overall rate."""
    rate, hour = F.col("no_show_rate"), F.col("appointment_hour")
    return _signals("warning", [
        _rule(1, _worst_hour(hours), "worst_hour", hour, rate, rate >= 0.20, (hour <= 9) | (hour >= 17),
              F.concat(F.lit("Hour "), hour.cast("string"), F.lit(" has the highest no-show rate"))),
        _rule(2, _worst_cohort(cohorts), "worst_cohort", _cohort_name(), rate, F.lit(False), F.lit(True),
              F.concat(_cohort_name(), F.lit(" misses the most appointments"))),
        _rule(3, kpi, "overall_rate", F.lit("all"), rate, F.lit(False), F.coalesce(rate >= 0.13, F.lit(False)),
              F.lit("Overall no-show rate is high")),
    ])


def no_show_recommendations_of(cohorts: DataFrame, hours: DataFrame) -> DataFrame:
    """Reminders at the worst hour; a waitlist for the worst cohort's department."""
    rate, hour = F.col("no_show_rate"), F.col("appointment_hour")
    return _signals("recommendation", [
        _rule(1, _worst_hour(hours), "hour_reminders", hour, rate, F.lit(False), F.lit(True),
              F.concat(F.lit("Add reminder calls before the "), hour.cast("string"), F.lit(":00 slots"))),
        _rule(2, _worst_cohort(cohorts), "waitlist", F.col("department_name"), rate, F.lit(False), F.lit(True),
              F.concat(F.lit("Keep a waitlist to refill "), F.col("department_name"), F.lit(" slots"))),
    ])


def no_show_warnings(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    rows = _slice_tables(clinic, s)
    return no_show_warnings_of(m.kpi_snapshot_of(rows), m.no_show_by_cohort_of(rows), m.no_show_by_hour_of(rows))


def no_show_recommendations(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    rows = _slice_tables(clinic, s)
    return no_show_recommendations_of(m.no_show_by_cohort_of(rows), m.no_show_by_hour_of(rows))


# --- doctors ----------------------------------------------------------------

def _doctor_subject() -> Column:
    return F.concat_ws(" / ", "doctor_name", "department_name", "city_name", "seniority_level")


def doctor_warnings_of(bench: DataFrame) -> DataFrame:
    """Per doctor row: no-show rate above the peer mean; satisfaction below 4.0."""
    above = F.col("no_show_rate") > F.col("peer_no_show_rate")
    low = F.col("avg_satisfaction").isNotNull() & (F.col("avg_satisfaction") < 4.0)
    rows = bench.select(
        _doctor_subject().alias("subject"),
        F.inline(F.array(
            F.struct(F.lit(1).alias("o"), F.lit("above_peer").alias("rule"), F.col("no_show_rate").alias("value"),
                     F.lit(False).alias("critical"), above.alias("fires"),
                     F.lit("No-show rate is above the department peer mean").alias("message")),
            F.struct(F.lit(2).alias("o"), F.lit("low_satisfaction").alias("rule"),
                     F.col("avg_satisfaction").alias("value"), F.lit(True).alias("critical"), low.alias("fires"),
                     F.lit("Patient satisfaction is below 4 out of 5").alias("message")),
        )),
        F.when(above, 1).otherwise(0).alias("_before"),
    )
    return rows.filter(F.col("fires")).select(
        F.when(F.col("o") == 1, 1).otherwise(F.col("_before") + 1).cast("int").alias("position"),
        F.lit("warning").alias("kind"), "rule", "subject", F.col("value").cast("double").alias("value"),
        "critical", "message",
    )


def doctor_recommendations_of(bench: DataFrame) -> DataFrame:
    """Per doctor row: always a coaching note and a benchmark against the top peer."""
    return bench.select(
        F.inline(F.array(
            F.struct(F.lit(1).alias("position"), F.lit("coaching").alias("rule"),
                     F.col("no_show_rate").alias("value"),
                     F.lit("Review reminder follow-up with the care team").alias("message")),
            F.struct(F.lit(2).alias("position"), F.lit("benchmark").alias("rule"),
                     F.col("top_peer_revenue").alias("value"),
                     F.concat(F.lit("Compare schedules with "), F.col("top_peer"), F.lit(", the top peer by revenue")).alias("message")),
        )),
        _doctor_subject().alias("subject"),
    ).select(
        F.col("position").cast("int").alias("position"), F.lit("recommendation").alias("kind"), "rule", "subject",
        F.col("value").cast("double").alias("value"), F.lit(False).alias("critical"), "message",
    )


def doctor_warnings(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    return doctor_warnings_of(m.doctor_peer_benchmark(clinic, s))


def doctor_recommendations(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    return doctor_recommendations_of(m.doctor_peer_benchmark(clinic, s))


# --- headline alerts ----------------------------------------------------------

def dashboard_alerts_of(kpi: DataFrame, cities: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Top-revenue city; overall no-show rate above 25%; worst cohort above 25%."""
    rate = F.col("no_show_rate")
    return _signals("alert", [
        _rule(1, _top1(cities, F.col("revenue").desc(), F.col("city_name")), "top_city", F.col("city_name"),
              F.col("revenue"), F.lit(False), F.lit(True),
              F.concat(F.col("city_name"), F.lit(" leads revenue"))),
        _rule(2, kpi, "overall_rate", F.lit("all"), rate, F.lit(False), F.coalesce(rate > 0.25, F.lit(False)),
              F.lit("No-shows are above a quarter of appointments")),
        _rule(3, _worst_cohort(cohorts), "cohort_rate", _cohort_name(), rate, F.lit(False), rate > 0.25,
              F.concat(_cohort_name(), F.lit(" no-shows are above a quarter of appointments"))),
    ])


def dashboard_alerts(clinic: Clinic, s: Slice = WHOLE) -> DataFrame:
    rows = _slice_tables(clinic, s)
    return dashboard_alerts_of(m.kpi_snapshot_of(rows), m.city_metrics_of(rows), m.no_show_by_cohort_of(rows))
