"""Reports read the appointments once, however many metrics they combine."""

from __future__ import annotations

import pytest

from tallyspark.operators.clinic import metrics, signals
from tallyspark.sources.clinic import Clinic, read_clinic

REPORTS = [
    signals.overview_warnings, signals.overview_recommendations, signals.utilization_warnings, signals.utilization_recommendations,
    signals.no_show_warnings, signals.no_show_recommendations, signals.doctor_warnings, signals.doctor_recommendations,
    signals.dashboard_alerts, metrics.utilization_summary, metrics.doctor_peer_benchmark,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_one_pass_over_the_appointments(spark, sf0001, report):
    clinic = read_clinic(spark, sf0001)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    appointments = clinic.appointments.mapInArrow(counted, clinic.appointments.schema)
    others = {k: getattr(clinic, k) for k in ("patients", "doctors", "clinics", "departments", "cities")}
    report(Clinic(appointments, **others)).collect()
    assert read.value == clinic.appointments.count()
