"""Visit streaks, misspelt names and the cube of key figures on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from tallyspark.operators.clinic import metrics, patients
from tallyspark.operators.clinic.star import star
from tallyspark.sources.clinic import Clinic, read_clinic


def test_streaks_equal_a_walk_over_the_months(spark):
    draw = random.Random(8)
    rows = [(i, draw.choice([1, 1, 1, 2, 3]), dt.date(2023 + draw.randrange(3), draw.randint(1, 12), draw.randint(1, 28)), draw.choice(["Completed", "No-show"])) for i in range(60)]
    frame = spark.createDataFrame(rows, "appointment_id long, patient_id long, appointment_date date, appointment_status string")
    expected = set()
    for patient in (1, 2, 3):
        days = [d for _, p, d, s in rows if p == patient and s == "Completed"]
        months, streaks = sorted({d.year * 12 + d.month for d in days}), []
        for month in months:
            if streaks and streaks[-1][-1] == month - 1:
                streaks[-1].append(month)
            else:
                streaks.append([month])
        for streak, after in zip(streaks, [*streaks[1:], None]):
            name = ["{}-{:02}".format((m - 1) // 12, (m - 1) % 12 + 1) for m in (streak[0], streak[-1])]
            visits = sum(d.year * 12 + d.month in streak for d in days)
            expected.add((patient, *name, len(streak), visits, after[0] - streak[-1] - 1 if after else None))
    assert {tuple(r) for r in patients.visit_streaks(Clinic(frame, frame, frame, frame, frame, frame, raw=False)).collect()} == expected


def one_slip(a: str, b: str) -> bool:
    """Whether some single slip turns ``a`` into ``b``."""
    letters = set(a + b)
    made = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    made |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
    return b in made | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}


def test_all_names_one_slip_apart_are_found(spark):
    draw = random.Random(9)
    names = ["".join(draw.choices("abé", k=draw.randint(0, 5))) for _ in range(150)] + ["x" * 300, "x" * 299 + "y", " Ab\t", None]
    people = spark.createDataFrame([(i, i % 2, n) for i, n in enumerate(names)], "patient_id long, city_id long, patient_name string")
    visits = spark.createDataFrame([(1, 0), (1, 0), (2, 0), (3, 5)], "appointment_id long, patient_id long")
    rows = patients.similar_patients(Clinic(visits, people, people, people, people, people, raw=False)).collect()
    held: dict[tuple, list[int]] = {}
    for i, name in enumerate(names):
        if name and (name := name.strip(" \t").lower()):
            held.setdefault((i % 2, name), []).append(i)
    count = {k: (len(v), 2 * (0 in v) + (5 in v)) for k, v in held.items()}
    expected = set()
    for (city, a), (other, b) in combinations(sorted(held), 2):
        if city == other and one_slip(a, b):
            (pa, va), (pb, vb) = count[city, a], count[city, b]
            expected.add((city, a, b, pa, pb, va, vb))
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_cube_reads_the_appointments_once_and_holds_the_single_reports(spark, sf0001):
    clinic = read_clinic(spark, sf0001)
    cube = metrics.kpi_cube(clinic)
    assert cube._jdf.queryExecution().optimizedPlan().toString().count("Relation [appointment_id#") == 1
    rows = cube.collect()
    cities = {r.city_name: (r.appointments, r.completed, r.revenue) for r in rows if r.city_name and not r.department_name and not r.month}
    assert cities == {r.city_name: (r.appointments, r.completed, r.revenue) for r in metrics.city_metrics(clinic).collect()}
    total = next(r for r in rows if not (r.city_name or r.department_name or r.month))
    for level in ("city_name", "department_name", "month"):
        assert sum(r.appointments for r in rows if r[level] and sum(x is not None for x in r[:3]) == 1) == total.appointments


def test_cube_counts_patients_once_per_level_without_multiplying_them(spark, sf0001):
    clinic = read_clinic(spark, sf0001)
    cube = metrics.kpi_cube(clinic)
    # Levels are expanded from rows per city, department and month, which no longer name a patient.
    expand = next(line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line)
    assert "patient_id" not in expand
    seen = {}
    for r in star(clinic).selectExpr("city_name", "department_name", "date_format(appointment_date, 'yyyy-MM')", "patient_id").collect():
        for mask in range(8):
            seen.setdefault(tuple(v if mask >> i & 1 else None for i, v in enumerate(r[:3])), set()).add(r.patient_id)
    assert {tuple(r[:3]): r.patients for r in cube.collect()} == {k: len(v) for k, v in seen.items()}
