"""Daily figures after changes equal those made anew; the rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tallyspark.plans.daily_figures import refresh_daily_figures
from tallyspark.sources.store import TableStore

SCHEMA = "appointment_id long, doctor_id long, appointment_date date, appointment_status string, consultation_fee double"


class Stopping(TableStore):
    """A store whose process stops before the new version becomes the current one."""

    def overwrite(self, spark, name, df):
        if name == "daily_version":
            raise KeyboardInterrupt(name)
        return super().overwrite(spark, name, df)


def figures(rows: dict[int, tuple]) -> dict[tuple, tuple]:
    out: dict[tuple, list] = {}
    for doctor, day, status, fee in rows.values():
        own = out.setdefault((doctor, day), [0, 0, 0, 0.0])
        own[0] += 1
        own[1] += status == "Completed"
        own[2] += status == "No-show"
        own[3] += fee * (status == "Completed")
    return {k: tuple(v) for k, v in out.items()}


def test_refresh_equals_figures_made_anew(spark, scratch_dir):
    draw, first = random.Random(3), dt.date(2025, 5, 1)
    visit = lambda: (draw.choice([1, 1, 2, 3]), first + dt.timedelta(draw.randrange(12)), draw.choice(["Completed", "No-show", "Scheduled"]), draw.randrange(100) / 4)
    old = {i: visit() for i in range(40)}
    new = {i: v for i, v in old.items() if i % 5} | {i: visit() for i in (*range(1, 9), *range(60, 70))}
    frame = lambda rows: spark.createDataFrame([(i, *v) for i, v in rows.items()], SCHEMA)
    store = TableStore(scratch_dir)
    assert {r.change for r in refresh_daily_figures(spark, store, frame(old)).collect()} == {"new"}
    with pytest.raises(KeyboardInterrupt):
        refresh_daily_figures(spark, Stopping(scratch_dir), frame(new))
    rows = {(r.doctor_id, r.appointment_date): r for r in refresh_daily_figures(spark, store, frame(new)).collect()}
    before, after = figures(old), figures(new)
    assert set(rows) == set(before) | set(after)
    touched = {v[:2] for i in old.keys() | new.keys() if old.get(i) != new.get(i) for v in (old.get(i), new.get(i)) if v}
    for key, row in rows.items():
        assert tuple(row)[2:6] == after.get(key, (0, 0, 0, 0.0))
        assert row.change == ("removed" if key not in after else "new" if key not in before else "changed" if key in touched else "unchanged")
    again = refresh_daily_figures(spark, store, frame(new)).collect()
    assert {r.change for r in again} == {"unchanged"} and len(again) == len(after)
