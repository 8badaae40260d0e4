"""The intake batch against a one-request-at-a-time simulation."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from tallyspark.operators.clinic import intake
from tallyspark.plans.intake_queries import DEFAULT_NOW, targets_at

from conftest import data_root

SENIORITY = {"Junior", "Mid-level", "Senior"}


def _strip(s):
    return None if s is None else s.strip(" \t")


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def simulate(location: str, forms=("patient", "doctor", "booking", "existing_booking")):
    """Apply the requests one by one in request_id order; returns {request_id: outcome}."""
    def read(name):
        return pd.read_parquet(os.path.join(location, f"{name}.parquet"))

    patients = [(int(r.patient_id), r.patient_name, _none(r.city_id)) for r in read("patients").itertuples()]
    doctors = {int(r.doctor_id): (int(r.clinic_id), int(r.department_id), float(r.consultation_fee))
               for r in read("doctors").itertuples()}
    clinic_city = {int(r.clinic_id): int(r.city_id) for r in read("clinics").itertuples()}
    cities = {int(c) for c in read("cities").city_id}
    departments = {int(d) for d in read("departments").department_id}

    def place_or_time(r):
        """Reason to refuse the clinic, department or time of a booking."""
        clinic, department, hour = _none(r.clinic_id), _none(r.department_id), _none(r.appointment_hour)
        if clinic is None or int(clinic) not in clinic_city:
            return "unknown clinic"
        if department is None or int(department) not in departments:
            return "unknown department"
        if _none(r.scheduled_date) is None or hour is None or not 0 <= hour <= 23:
            return "bad time"
        return None

    appts = read("appointments")
    seen = {int(p) for p in appts.patient_id}
    next_patient = max(p[0] for p in patients) if patients else 0
    next_doctor = max(doctors) if doctors else 0
    next_appt = int(appts.appointment_id.max()) if len(appts) else 0
    reqs = read("intake_requests").sort_values("request_id")
    out = {}
    for r in reqs.itertuples():
        form = r.form
        if form not in forms:
            continue
        rid = int(r.request_id)
        name = _none(r.patient_name)
        if form == "patient":
            s = _strip(name)
            if not s:
                out[rid] = dict(form=form, accepted=False, reason="blank name", entity_id=None, patient_id=None)
                continue
            next_patient += 1
            patients.append((next_patient, s, _none(r.city_id)))
            out[rid] = dict(form=form, accepted=True, reason=None, entity_id=next_patient, patient_id=None)
        elif form == "doctor":
            fee = _none(r.consultation_fee)
            reason = None
            if not _strip(_none(r.doctor_name)):
                reason = "blank name"
            elif fee is None or fee < 500:
                reason = "low fee"
            elif _none(r.seniority_level) not in SENIORITY:
                reason = "unknown seniority"
            if reason:
                out[rid] = dict(form=form, accepted=False, reason=reason, entity_id=None, patient_id=None)
                continue
            next_doctor += 1
            doctors[next_doctor] = (int(r.clinic_id), int(r.department_id), float(fee))
            out[rid] = dict(form=form, accepted=True, reason=None, entity_id=next_doctor, patient_id=None)
        else:
            doc = _none(r.doctor_id)
            doc = None if doc is None else int(doc)
            if form == "booking":
                s = _strip(name)
                city = _none(r.city_id)
                reason = None
                if not s:
                    reason = "blank name"
                elif doc not in doctors:
                    reason = "unknown doctor"
                elif city is None or int(city) not in cities:
                    reason = "unknown city"
                else:
                    reason = place_or_time(r)
                if reason:
                    out[rid] = dict(form=form, accepted=False, reason=reason, entity_id=None, patient_id=None)
                    continue
                key = s.lower()
                matches = [p[0] for p in patients
                           if p[1] is not None and _strip(p[1]).lower() == key and p[2] == city]
                if matches:
                    pid = max(matches)
                else:
                    next_patient += 1
                    pid = next_patient
                    patients.append((pid, s, city))
                ptype = "Returning" if bool(_none(r.is_returning)) else "New"
                risk = 0.07 if ptype == "Returning" else 0.12
            else:
                matches = [p[0] for p in patients if name is not None and p[1] == name]
                reason = None
                if not matches:
                    reason = "unknown patient"
                elif doc not in doctors:
                    reason = "unknown doctor"
                else:
                    reason = place_or_time(r)
                if reason:
                    out[rid] = dict(form=form, accepted=False, reason=reason, entity_id=None, patient_id=None)
                    continue
                pid = min(matches)
                ptype = "Returning" if pid in seen else "New"
                risk = 0.08 if ptype == "Returning" else 0.12
            next_appt += 1
            seen.add(pid)
            clinic = int(r.clinic_id)
            out[rid] = dict(form=form, accepted=True, reason=None, entity_id=next_appt, patient_id=pid,
                            patient_type=ptype, risk=risk, fee=doctors[doc][2], clinic_id=clinic,
                            department_id=int(r.department_id),
                            city_id=int(r.city_id) if form == "booking" else clinic_city[clinic])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_equals_one_at_a_time(spark, folder):
    location = os.path.join(data_root(), folder)
    expected = simulate(location)
    got = intake.process_intake_batch(
        spark.read.parquet(os.path.join(location, "intake_requests.parquet")), targets_at(spark, location), DEFAULT_NOW
    ).collect()
    assert len(got) == len(expected)
    for row in got:
        e = expected[row.request_id]
        assert (row.form, row.accepted, row.reason, row.entity_id, row.patient_id) == (
            e["form"], e["accepted"], e["reason"], e["entity_id"], e["patient_id"]
        ), (row, e)


@pytest.mark.parametrize("form,fn", [("booking", intake.book_by_name), ("existing_booking", intake.book_existing)])
def test_bookings_alone_match_simulation(spark, sf001, form, fn):
    expected = simulate(sf001, forms=(form,))
    got = fn(spark.read.parquet(os.path.join(sf001, "intake_requests.parquet")), targets_at(spark, sf001),
             DEFAULT_NOW).collect()
    assert len(got) == len(expected)
    for row in got:
        e = expected[row.request_id]
        assert row.accepted == e["accepted"] and row.reason == e["reason"]
        if row.accepted:
            assert row.appointment_id == e["entity_id"] and row.patient_id == e["patient_id"]
            assert row.patient_type == e["patient_type"] and row.no_show_risk_score == e["risk"]
            assert row.consultation_fee == e["fee"] and row.city_id == e["city_id"]
            assert row.clinic_id == e["clinic_id"] and row.department_id == e["department_id"]
            assert row.appointment_status == "Scheduled"
            assert row.lead_days == max((row.appointment_date - DEFAULT_NOW.date()).days, 0)
            assert row.is_peak_slot == (1 if row.appointment_hour in (10, 11, 15, 16) else 0)
            assert row.appointment_scheduled_at == dt.datetime.combine(row.appointment_date, dt.time(row.appointment_hour))


def test_registration_alone(spark, sf001):
    requests = spark.read.parquet(os.path.join(sf001, "intake_requests.parquet"))
    expected = simulate(sf001, forms=("patient",))
    rows = intake.register_patients(requests, targets_at(spark, sf001), DEFAULT_NOW).collect()
    for row in rows:
        e = expected[row.request_id]
        assert row.accepted == e["accepted"] and row.patient_id == e["entity_id"]
        if row.accepted:
            assert row.phone == ("03" + str(row.patient_id).zfill(9))[:11]
            assert row.email == f"{row.patient_name.lower().replace(' ', '.')}.{row.patient_id}@patients.example"
    expected = simulate(sf001, forms=("doctor",))
    rows = intake.register_doctors(requests, targets_at(spark, sf001), DEFAULT_NOW).collect()
    for row in rows:
        e = expected[row.request_id]
        assert (row.accepted, row.reason, row.doctor_id) == (e["accepted"], e["reason"], e["entity_id"])


def test_small_batch_edge_cases(spark):
    # Requests made up for the test: a repeated new name, a blank name, an
    # unknown doctor and an existing-patient booking of a patient registered
    # earlier in the same batch.
    schema = "request_id long, form string, submitted_at timestamp_ntz, patient_name string, city_id long, " \
             "is_returning boolean, doctor_name string, seniority_level string, consultation_fee double, " \
             "clinic_id long, department_id long, doctor_id long, scheduled_date date, appointment_hour int"
    t = dt.datetime(2025, 12, 1)
    d = dt.date(2025, 12, 20)
    rows = [
        (1, "booking", t, " Ada  Lane ", 1, False, None, None, None, 1, 1, 10, d, 10),
        (2, "booking", t, "ada  lane", 1, True, None, None, None, 1, 1, 10, d, 11),
        (3, "booking", t, " \t ", 1, False, None, None, None, 1, 1, 10, d, 9),
        (4, "booking", t, "Bo Pike", 1, False, None, None, None, 1, 1, 99, d, 9),
        (5, "existing_booking", t, "Ada  Lane", None, None, None, None, None, 1, 1, 10, d, 12),
        (6, "doctor", t, None, None, None, "Dr. New", "Junior", 400.0, 1, 1, None, None, None),
        (7, "doctor", t, None, None, None, "Dr. New", "Senior", 900.0, 1, 1, None, None, None),
        (8, "existing_booking", t, "Ada  Lane", None, None, None, None, None, 1, 1, 11, d, 12),
        (9, "booking", t, "Zed", 1, None, None, None, None, 2, 1, 10, d, 12),
        (10, "booking", t, "Zed", 1, None, None, None, None, 1, None, 10, d, 12),
        (11, "existing_booking", t, "Zed", None, None, None, None, None, 1, 1, 10, d, 24),
        (12, "booking", t, "Zed", 1, None, None, None, None, 1, 1, 10, None, 12),
        (13, "complaint", t, "Zed", 1, None, None, None, None, None, None, None, None, None),
    ]
    requests = spark.createDataFrame(rows, schema)
    targets = intake.IntakeTargets(
        patients=spark.createDataFrame([(5, "Zed", 1)], "patient_id long, patient_name string, city_id long"),
        doctors=spark.createDataFrame([(10, 1, 1, 1500.0)],
                                      "doctor_id long, clinic_id long, department_id long, consultation_fee double"),
        clinics=spark.createDataFrame([(1, 1)], "clinic_id long, city_id long"),
        departments=spark.createDataFrame([(1,)], "department_id long"),
        cities=spark.createDataFrame([(1,)], "city_id long"),
        appointments=spark.createDataFrame([], "appointment_id long, patient_id long"),
    )
    out = {r.request_id: r for r in intake.process_intake_batch(requests, targets, DEFAULT_NOW).collect()}
    assert (out[1].accepted, out[1].patient_id, out[1].entity_id) == (True, 6, 1)
    assert (out[2].accepted, out[2].patient_id, out[2].entity_id) == (True, 6, 2)
    assert (out[3].accepted, out[3].reason) == (False, "blank name")
    assert (out[4].accepted, out[4].reason) == (False, "unknown doctor")
    assert (out[5].accepted, out[5].patient_id, out[5].entity_id) == (True, 6, 3)
    assert (out[6].accepted, out[6].reason) == (False, "low fee")
    assert (out[7].accepted, out[7].entity_id) == (True, 11)
    assert (out[8].accepted, out[8].entity_id) == (True, 4)
    assert [out[i].reason for i in (9, 10, 11, 12, 13)] == [
        "unknown clinic", "unknown department", "bad time", "bad time", "unknown form"
    ]
    existing = {r.request_id: r for r in intake.book_existing(requests, targets, DEFAULT_NOW).collect()}
    # Alone, existing bookings cannot see patients created by the name bookings.
    assert existing[5].reason == "unknown patient"
    full = intake.intake_outcomes(requests, targets, DEFAULT_NOW)[0]
    types = {r.request_id: r.patient_type for r in full.filter("form = 'existing_booking'").collect()}
    assert types[5] == "Returning" and types[8] == "Returning"
