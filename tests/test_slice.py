"""Slice filters on hand-made appointments: inclusive bounds, 'All', unknown names, repeats."""

from __future__ import annotations

import dataclasses

from tallyspark.operators.clinic import metrics
from tallyspark.operators.clinic.star import Slice, appointment_slice
from tallyspark.sources import schemas
from tallyspark.sources.clinic import Clinic, read_clinic


def _clinic(spark):
    base = dict(
        appointment_booked_at="2024-01-01 08:00:00", appointment_scheduled_at="2024-01-02T09:00:00",
        patient_id=1, doctor_id=1, clinic_id=1, department_id=1, city_id=1, appointment_channel="App",
        patient_type="New", appointment_hour=9, day_of_week="Tuesday", month_name="January", lead_days=1,
        consultation_fee=1000.0, appointment_status="Completed", wait_time_minutes=10.0,
        consultation_duration_minutes=5.0, satisfaction_score=None, no_show_risk_score=0.1, is_peak_slot=0,
    )
    rows = []
    # Appointment data made up for the test: rows on both bounds, one outside,
    # an exact repeat, an unparsable date and a row in the other city.
    for i, day, city in [(1, "2024-01-01", 1), (2, "2024-01-31", 1), (3, "2024-02-01", 1), (3, "2024-02-01", 1),
                         (4, "31/01/2024", 1), (5, "2024-01-15", 2)]:
        r = dict(base, appointment_id=i, appointment_date=day, city_id=city)
        rows.append(tuple(r[f.name] for f in schemas.RAW_APPOINTMENTS.fields))
    appts = spark.createDataFrame(rows, schemas.RAW_APPOINTMENTS)
    return Clinic(
        appointments=appts,
        patients=spark.createDataFrame([(1, "P", "1990-01-01", "1990-01-01")],
                                       "patient_id long, patient_name string, date_of_birth string, birth_text string")
        .selectExpr("patient_id", "patient_name", "'F' as gender", "cast(date_of_birth as date) as date_of_birth",
                    "birth_text", "1 as city_id", "'Urban Families' as patient_segment", "0 as chronic_flag"),
        doctors=spark.createDataFrame([(1, "Dr. A", "Senior", 10, 90.0)],
                                      "doctor_id long, doctor_name string, seniority_level string, years_experience int, popularity_score double"),
        clinics=spark.createDataFrame([(1, "Clinic", 5)], "clinic_id long, clinic_name string, rooms_count int"),
        departments=spark.createDataFrame([(1, "Cardiology", 100.0)], "department_id long, department_name string, base_fee double"),
        cities=spark.createDataFrame([(1, "North", "P", 1.0), (2, "South", "P", 1.0)],
                                     "city_id long, city_name string, province string, traffic_index double"),
    )


def test_bounds_are_inclusive_and_repeats_collapse(spark):
    clinic = _clinic(spark)
    ids = sorted(r.appointment_id for r in appointment_slice(clinic, Slice(start="2024-01-01", end="2024-01-31")).collect())
    assert ids == [1, 2, 5]
    ids = sorted(r.appointment_id for r in appointment_slice(clinic, Slice(city="North")).collect())
    assert ids == [1, 2, 3]


def test_typed_tables_filter_the_same_way(spark):
    clinic = _clinic(spark)
    typed = dataclasses.replace(clinic, appointments=clinic.visits(), raw=False)
    s = Slice(start="2024-01-01", end="2024-01-31")
    assert sorted(r.appointment_id for r in appointment_slice(typed, s).collect()) == [1, 2, 5]


def test_empty_slice_gives_one_zero_row(spark):
    row = metrics.kpi_snapshot(_clinic(spark), Slice(department="Nowhere")).collect()
    assert len(row) == 1
    assert (row[0].appointments, row[0].realized_revenue, row[0].no_show_rate, row[0].avg_wait_time) == (0, 0.0, None, None)


def test_double_booked_slots(spark, sf001):
    visits = read_clinic(spark, sf001).visits().filter("appointment_status != 'Cancelled'")
    slots: dict = {}
    for r in visits.select("doctor_id", "appointment_scheduled_at", "appointment_id", "patient_id").collect():
        slots.setdefault((r[0], r[1]), []).append((r[2], r[3]))
    expected = {
        k: (len(v), len({p for _, p in v}), sorted(a for a, _ in v)) for k, v in slots.items() if len(v) > 1
    }
    got = {
        (r.doctor_id, r.appointment_scheduled_at): (r.bookings, r.patients, r.appointment_ids)
        for r in metrics.double_booked_slots(read_clinic(spark, sf001)).collect()
    }
    assert got == expected
