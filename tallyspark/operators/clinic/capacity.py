"""Room for more visits: free hours of doctors, rooms of clinics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.ids import running_sum
from tallyspark.sources.clinic import Clinic
from tallyspark.sources.tables import parse_date_text

#: The hours that the booking form offers.
HOURS = range(9, 19)


def doctor_free_slots(clinic: Clinic, first_day: dt.date = dt.date(2025, 12, 1), days: int = 7) -> DataFrame:
    """The hours of ``days`` days from ``first_day`` on that no appointment takes, for every doctor.

    Cancelled appointments take no hour, nor do those without a valid date. The
    date range is applied to the appointments first, so only the slots taken in
    it are compared with the calendar.
    """
    last_day = first_day + dt.timedelta(days - 1)
    day = F.col("appointment_date")
    rows = clinic.appointments.filter("appointment_status != 'Cancelled'")
    if clinic.raw:
        # Valid dates are 'yyyy-MM-dd' texts, which order like dates.
        rows = rows.filter(day.between(first_day.isoformat(), last_day.isoformat()))
        day = parse_date_text(day)
    taken = rows.select("doctor_id", day.alias("appointment_date"), "appointment_hour").filter(F.col("appointment_date").between(first_day, last_day)).distinct()
    calendar = F.sequence(F.lit(first_day), F.lit(last_day))
    slots = clinic.doctors.select("doctor_id", "doctor_name", "clinic_id", "department_id", F.explode(calendar).alias("appointment_date"))
    slots = slots.withColumn("appointment_hour", F.explode(F.lit(list(HOURS))))
    keys = ["doctor_id", "appointment_date", "appointment_hour"]
    return slots.join(taken, keys, "left_anti").select(*keys, "doctor_name", "clinic_id", "department_id")


_EPOCH = dt.datetime(1970, 1, 1)


def _seconds(moment: str) -> Column:
    """Seconds from 1970 to a local time, which has no zone."""
    m = F.col(moment)
    return F.unix_date(m.cast("date")).cast("long") * 86400 + F.hour(m) * 3600 + F.minute(m) * 60 + F.second(m)


def clinic_room_load(clinic: Clinic) -> DataFrame:
    """Most visits at the same time in each clinic, when that was first so, and the minutes with more visits than rooms.

    A completed visit holds a room from the end of the wait on, for its
    duration. Starts and ends are summed per clinic and moment, and the running
    sum over the moments is the number of rooms in use; a busy clinic's moments
    are spread over several tasks.
    """
    wait, duration = (F.col(c).cast("double") for c in ("wait_time_minutes", "consultation_duration_minutes"))
    finite = [F.abs(c) < float("inf") for c in (wait, duration)]
    visits = clinic.visits().filter("appointment_status = 'Completed'").filter(finite[0] & finite[1] & (duration > 0))
    start = _seconds("appointment_scheduled_at") + F.round(wait * 60).cast("long")
    held = visits.select("clinic_id", start.alias("start"), (start + F.round(duration * 60).cast("long")).alias("end"))
    turn = F.inline(F.array(*[F.struct(F.col(c).alias("moment"), F.lit(n).alias("change")) for c, n in (("start", 1), ("end", -1))]))
    changes = held.select("clinic_id", turn).groupBy("clinic_id", "moment").agg(F.sum("change").alias("change")).filter("change != 0")
    rooms = clinic.clinics.select("clinic_id", "rooms_count")
    loads = running_sum(changes, "change", ["moment"], ["clinic_id"], name="visits").join(rooms, "clinic_id")
    # Each stretch above the number of rooms counts from its first moment, taken off, to its last, added.
    over = (F.col("visits") > F.col("rooms_count")).cast("int")
    before = (F.col("visits") - F.col("change") > F.col("rooms_count")).cast("int")
    peaks = loads.groupBy("clinic_id").agg(
        F.max(F.struct("visits", (-F.col("moment")).alias("before"))).alias("peak"), F.sum(F.col("moment") * (before - over)).alias("seconds_over")
    )
    return rooms.join(peaks, "clinic_id", "left").select(
        "clinic_id",
        "rooms_count",
        F.coalesce("peak.visits", F.lit(0)).cast("long").alias("peak_visits"),
        (F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=-F.col("peak.before"))).alias("peak_at"),
        (F.coalesce("seconds_over", F.lit(0)) / 60).cast("double").alias("minutes_over"),
    )
