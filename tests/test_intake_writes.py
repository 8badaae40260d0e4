"""What the intake queries append and set aside, and closing a day after stops."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyspark.operators.clinic.metrics import city_metrics
from tallyspark.plans import intake_queries, jobs
from tallyspark.sources.clinic import read_clinic
from tallyspark.sources.store import TableStore


def ids(store: TableStore, spark, table: str, key: str) -> list:
    return sorted(r[0] for r in store.read_stored(spark, table).select(key).collect())


@pytest.mark.parametrize(
    "query,table,key",
    [("register_patients", "patients", "patient_id"), ("register_doctors", "doctors", "doctor_id"), ("book_by_name", "appointments", "appointment_id"), ("book_existing", "appointments", "appointment_id")],
)
def test_accepted_forms_are_appended_once_and_others_kept(spark, sf0001, scratch_dir, query, table, key):
    store = TableStore(scratch_dir)
    for _ in range(2):
        rows = getattr(intake_queries, query)(spark, sf0001, store).collect()
        assert ids(store, spark, table, key) == sorted(r[key] for r in rows if r.accepted)
        refused = store.read_stored(spark, "intake_quarantine").select("request_id", "reason").collect()
        assert sorted(map(tuple, refused)) == sorted((r.request_id, r.reason) for r in rows if not r.accepted)


def write_forms(spark, folder: str, patients: list[tuple], forms: list[tuple], source: str) -> None:
    """Made-up patients and patient forms beside the other clinic tables of ``source``."""
    for name in ("doctors", "clinics", "departments", "cities", "appointments"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).limit(5).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for name, rows, named in (("patients", patients, ["patient_id", "patient_name", "city_id"]), ("intake_requests", forms, ["request_id", "form", "patient_name", "city_id"])):
        schema = spark.read.parquet(os.path.join(source, f"{name}.parquet")).schema
        full = [tuple(dict(zip(named, row)).get(field.name) for field in schema) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_named_requests_find_or_add_one_patient(spark, sf0001, scratch_dir):
    folder, store = os.path.join(scratch_dir, "in"), TableStore(os.path.join(scratch_dir, "out"))
    patients = [(4, "Ann Lee", 1), (7, " ann lee\t", 1), (9, "Ann Lee", 2)]
    forms = [(1, "patient", "ANN LEE", 1), (2, "booking", "Bo", 1), (3, "patient", "  ", 1), (4, "patient", " bo ", 1), (5, "patient", "Bo", 2), (6, "patient", "Cy", None), (7, "doctor", None, None)]
    write_forms(spark, folder, patients, forms, sf0001)
    rows = [tuple(r) for r in intake_queries.resolve_patients(spark, folder, store).collect()]
    assert rows == [(1, True, 7, False), (2, True, 10, True), (3, False, None, None), (4, True, 10, True), (5, True, 11, True)]
    assert ids(store, spark, "patients", "patient_id") == [10, 11]


class Stopping(TableStore):
    """A store whose process stops just before it replaces or appends to ``table``."""

    table = ""

    def _commit(self, spark, name, *args):
        if name == self.table:
            raise KeyboardInterrupt(name)
        return super()._commit(spark, name, *args)


def test_a_day_is_closed_once_whatever_stops_it(spark, sf0001, scratch_dir):
    now, store = dt.datetime(2026, 1, 1), TableStore(scratch_dir)
    for table in ("intake_outcomes", "appointments", "dashboard_star", "city_metrics"):
        stopping = type("StoppingAt", (Stopping,), {"table": table})(scratch_dir)
        with pytest.raises(KeyboardInterrupt):
            jobs.clinic_day_close(spark, sf0001, stopping, now, "day")
    closed = sorted(jobs.clinic_day_close(spark, sf0001, store, now, "day").collect())
    assert closed == sorted(jobs.clinic_day_close(spark, sf0001, store, now, "day").collect())
    before = {r.city_name: r for r in city_metrics(read_clinic(spark, sf0001)).collect()}
    assert all(r.appointments - r.added == (before[r.city_name].appointments if r.city_name in before else 0) for r in closed)
    assert sum(r.added for r in closed) == len(ids(store, spark, "appointments", "appointment_id")) > 0
    assert {r.city_name: r.appointments for r in closed} == {r.city_name: r.appointments for r in store.read_stored(spark, "city_metrics").collect()}
