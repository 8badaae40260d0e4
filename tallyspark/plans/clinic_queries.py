"""Clinic dashboard queries over a table location.

Each function reads the raw clinic extract from ``location`` and runs one
metric over the whole star (every city, every department, all dates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.clinic import approx, capacity, lookups, metrics, network, patients, signals, star
from tallyspark.sources.clinic import read_clinic


def appointment_slice(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.star.appointment_slice`."""
    return star.appointment_slice(read_clinic(spark, location))


def appointment_detail(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.star.appointment_detail`."""
    return star.appointment_detail(read_clinic(spark, location))


def filter_options(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.lookups.filter_options`."""
    return lookups.filter_options(read_clinic(spark, location))


def dimension_lookups(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.lookups.dimension_lookups`."""
    return lookups.dimension_lookups(read_clinic(spark, location))


def kpi_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.kpi_snapshot`."""
    return metrics.kpi_snapshot(read_clinic(spark, location))


def monthly_metrics(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.monthly_metrics`."""
    return metrics.monthly_metrics(read_clinic(spark, location))


def city_metrics(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.city_metrics`."""
    return metrics.city_metrics(read_clinic(spark, location))


def department_metrics(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.department_metrics`."""
    return metrics.department_metrics(read_clinic(spark, location))


def clinic_metrics(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.clinic_metrics`."""
    return metrics.clinic_metrics(read_clinic(spark, location))


def no_show_by_cohort(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.no_show_by_cohort`."""
    return metrics.no_show_by_cohort(read_clinic(spark, location))


def no_show_by_hour(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.no_show_by_hour`."""
    return metrics.no_show_by_hour(read_clinic(spark, location))


def status_mix(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.status_mix`."""
    return metrics.status_mix(read_clinic(spark, location))


def doctor_metrics(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.doctor_metrics`."""
    return metrics.doctor_metrics(read_clinic(spark, location))


def doctor_monthly(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.doctor_monthly`."""
    return metrics.doctor_monthly(read_clinic(spark, location))


def search_doctors(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.search_doctors`."""
    return metrics.search_doctors(read_clinic(spark, location))


def doctor_profile(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.doctor_profile`."""
    return metrics.doctor_profile(read_clinic(spark, location))


def doctor_weekly(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.doctor_weekly`."""
    return metrics.doctor_weekly(read_clinic(spark, location))


def weekday_metrics(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.weekday_metrics`."""
    return metrics.weekday_metrics(read_clinic(spark, location))


def patient_summary(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.patient_summary`."""
    return metrics.patient_summary(read_clinic(spark, location))


def patient_roster(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.patient_roster`."""
    return metrics.patient_roster(read_clinic(spark, location))


def revenue_growth(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.revenue_growth`."""
    return metrics.revenue_growth(read_clinic(spark, location))


def utilization_summary(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.utilization_summary`."""
    return metrics.utilization_summary(read_clinic(spark, location))


def doctor_peer_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.doctor_peer_benchmark`."""
    return metrics.doctor_peer_benchmark(read_clinic(spark, location))


def kpi_report(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.kpi_report`."""
    return metrics.kpi_report(read_clinic(spark, location))


def recent_bookings(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.recent_bookings`."""
    return metrics.recent_bookings(read_clinic(spark, location))


def network_cities(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.network.network_cities` (tracked cities by default)."""
    return network.network_cities(read_clinic(spark, location), network.tracked_cities(spark))


def network_clinics(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.network.network_clinics`."""
    return network.network_clinics(read_clinic(spark, location), network.tracked_cities(spark))


def network_doctors(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.network.network_doctors`."""
    return network.network_doctors(read_clinic(spark, location), network.tracked_cities(spark))


def network_highlights(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.network.network_highlights`."""
    return network.network_highlights(read_clinic(spark, location), network.tracked_cities(spark))


def top_performers(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.network.top_performers`."""
    return network.top_performers(read_clinic(spark, location))


def city_detail(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.network.city_detail` (every city)."""
    return network.city_detail(read_clinic(spark, location))


def overview_warnings(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.signals.overview_warnings`."""
    return signals.overview_warnings(read_clinic(spark, location))


def overview_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.signals.overview_recommendations`."""
    return signals.overview_recommendations(read_clinic(spark, location))


def utilization_warnings(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.signals.utilization_warnings`."""
    return signals.utilization_warnings(read_clinic(spark, location))


def utilization_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.signals.utilization_recommendations`."""
    return signals.utilization_recommendations(read_clinic(spark, location))


def no_show_warnings(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.signals.no_show_warnings`."""
    return signals.no_show_warnings(read_clinic(spark, location))


def no_show_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.signals.no_show_recommendations`."""
    return signals.no_show_recommendations(read_clinic(spark, location))


def doctor_warnings(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.signals.doctor_warnings`."""
    return signals.doctor_warnings(read_clinic(spark, location))


def doctor_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.signals.doctor_recommendations`."""
    return signals.doctor_recommendations(read_clinic(spark, location))


def dashboard_alerts(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.signals.dashboard_alerts`."""
    return signals.dashboard_alerts(read_clinic(spark, location))


def approx_wait_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.approx.approx_wait_quantiles`."""
    return approx.approx_wait_quantiles(read_clinic(spark, location))


def approx_distinct_patients(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.approx.approx_distinct_patients`."""
    return approx.approx_distinct_patients(read_clinic(spark, location))


def department_monthly_utilization(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.department_monthly_utilization`."""
    return metrics.department_monthly_utilization(read_clinic(spark, location))


def sliced_city_metrics(spark: SparkSession, location: str) -> DataFrame:
    """City metrics of general medicine in Corvella for the first half of 2025."""
    chosen = star.Slice("Corvella", "General Medicine", "2025-01-01", "2025-06-30")
    return metrics.city_metrics(read_clinic(spark, location), chosen)


def double_booked_slots(spark: SparkSession, location: str) -> DataFrame:
    """Doctors' times that hold more than one appointment."""
    return metrics.double_booked_slots(read_clinic(spark, location))


def doctor_free_slots(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.capacity.doctor_free_slots`."""
    return capacity.doctor_free_slots(read_clinic(spark, location))


def clinic_room_load(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.capacity.clinic_room_load`."""
    return capacity.clinic_room_load(read_clinic(spark, location))


def kpi_cube(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.metrics.kpi_cube`."""
    return metrics.kpi_cube(read_clinic(spark, location))


def visit_streaks(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.patients.visit_streaks`."""
    return patients.visit_streaks(read_clinic(spark, location))


def similar_patients(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.patients.similar_patients`."""
    return patients.similar_patients(read_clinic(spark, location))


def possible_duplicate_patients(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.patients.possible_duplicate_patients`."""
    return patients.possible_duplicate_patients(read_clinic(spark, location))


def slice_choices(spark: SparkSession, location: str) -> DataFrame:
    """See :func:`tallyspark.operators.clinic.lookups.slice_choices`."""
    return lookups.slice_choices(read_clinic(spark, location))
