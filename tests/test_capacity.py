"""Free hours and room load on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from tallyspark.operators.clinic.capacity import clinic_room_load, doctor_free_slots
from tallyspark.sources.clinic import Clinic

VISIT = "appointment_id long, doctor_id long, clinic_id long, appointment_date date, appointment_hour int, appointment_status string, appointment_scheduled_at timestamp_ntz, wait_time_minutes double, consultation_duration_minutes double"


def small_clinic(spark, visits: list[tuple], rooms: dict[int, int]) -> Clinic:
    doctors = spark.createDataFrame([(1, "A", 1, 1), (2, "A", 2, 1)], "doctor_id long, doctor_name string, clinic_id long, department_id long")
    clinics = spark.createDataFrame(list(rooms.items()), "clinic_id long, rooms_count int")
    return Clinic(spark.createDataFrame(visits, VISIT), doctors, doctors, clinics, doctors, doctors, raw=False)


def test_free_and_taken_slots_fill_the_week(spark):
    day, at = dt.date(2025, 12, 1), dt.datetime(2025, 12, 1)
    taken = [(1, 1, day, 9, "Scheduled"), (2, 1, day, 9, "Completed"), (3, 1, day, 10, "Cancelled"), (4, 1, dt.date(2025, 12, 7), 18, "No-show"), (5, 1, dt.date(2025, 12, 8), 9, "Scheduled"), (6, 1, day, 8, "Scheduled")]
    rows = doctor_free_slots(small_clinic(spark, [(i, d, 1, on, h, s, at, 0.0, 0.0) for i, d, on, h, s in taken], {1: 1})).collect()
    free = {(r.doctor_id, r.appointment_date, r.appointment_hour) for r in rows}
    assert len(rows) == len(free) == 140 - 2
    assert (1, day, 9) not in free and (1, dt.date(2025, 12, 7), 18) not in free and (1, day, 10) in free


def test_room_load_equals_a_count_minute_by_minute(spark):
    """One busy clinic holds most visits; whole minutes, so that every minute can be counted."""
    draw, base = random.Random(2), dt.datetime(2025, 3, 1, 23, 0)
    spans = [(1 if i % 5 else 2, draw.randrange(300), draw.randrange(0, 20), draw.randrange(0, 40)) for i in range(400)]
    rows = [(i, 1, c, base.date(), 9, "Completed", base + dt.timedelta(minutes=s), float(w), float(d)) for i, (c, s, w, d) in enumerate(spans)]
    odd = [(900, 1, 2, base.date(), 9, "Completed", base, None, 5.0), (901, 1, 2, base.date(), 9, "Completed", base, 1.0, float("nan")), (902, 1, 2, base.date(), 9, "Cancelled", base, 1.0, 500.0)]
    rooms = {1: 19, 2: 3, 3: 1}
    got = {r.clinic_id: tuple(r)[2:] for r in clinic_room_load(small_clinic(spark, rows + odd, rooms)).collect()}
    for clinic, most in rooms.items():
        busy = [sum(c == clinic and s + w <= minute < s + w + d for c, s, w, d in spans) for minute in range(400)]
        peak = max(busy)
        assert got[clinic] == (peak, base + dt.timedelta(minutes=busy.index(peak)) if peak else None, sum(b > most for b in busy))
