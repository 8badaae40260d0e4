"""The clinic tables as one bundle: raw extract parsing and typed dimensions."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources import schemas
from tallyspark.sources.tables import parse_date_text, parse_local_time_text, read_table

def appointment_parse_error() -> Column:
    """Reason a raw appointments row cannot be typed, or NULL when it can."""
    return (
        F.when(parse_date_text("appointment_date").isNull(), F.lit("unparsable appointment_date"))
        .when(parse_local_time_text("appointment_booked_at").isNull(), F.lit("unparsable appointment_booked_at"))
        .when(parse_local_time_text("appointment_scheduled_at").isNull(), F.lit("unparsable appointment_scheduled_at"))
    )


def parse_appointments(raw: DataFrame) -> DataFrame:
    """Typed appointments plus ``parse_error`` (NULL when every date and time parsed).

    booked and scheduled times accept 'yyyy-MM-dd HH:mm:ss' and
    'yyyy-MM-ddTHH:mm:ss' and become naive local timestamps; the date must
    be 'yyyy-MM-dd'.
    """
    booked = parse_local_time_text("appointment_booked_at")
    scheduled = parse_local_time_text("appointment_scheduled_at")
    day = parse_date_text("appointment_date")
    error = appointment_parse_error()
    cols = []
    for field in schemas.APPOINTMENTS.fields:
        if field.name == "appointment_booked_at":
            cols.append(booked.alias(field.name))
        elif field.name == "appointment_scheduled_at":
            cols.append(scheduled.alias(field.name))
        elif field.name == "appointment_date":
            cols.append(day.alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return raw.select(*cols, error.alias("parse_error"))


def parse_patients(raw: DataFrame) -> DataFrame:
    """Typed patients: birth date parsed leniently, original text kept as birth_text."""
    cols = []
    for field in schemas.PATIENTS.fields:
        if field.name == "date_of_birth":
            cols.append(parse_date_text(F.col("date_of_birth")).alias("date_of_birth"))
        elif field.name == "birth_text":
            cols.append(F.col("date_of_birth").alias("birth_text"))
        else:
            cols.append(F.col(field.name))
    return raw.select(*cols)


def _date_text(value: dt.date | str) -> str:
    return value.isoformat() if isinstance(value, dt.date) else dt.date.fromisoformat(value).isoformat()


@dataclass(frozen=True)
class Clinic:
    """Clinic tables. ``appointments`` may still hold exact repeats when ``raw``."""

    appointments: DataFrame
    patients: DataFrame
    doctors: DataFrame
    clinics: DataFrame
    departments: DataFrame
    cities: DataFrame
    raw: bool = True

    def visits(self, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
        """Typed appointments, one row per appointment_id, optionally within [start, end].

        On a raw extract the date bounds are first applied to the
        'yyyy-MM-dd' text, where they order like dates and reach the Parquet
        scan as pushed filters; rows are then parsed, unparsable rows dropped,
        and exact repeats collapsed -- after the range filter, so the
        de-duplicating shuffle only carries rows of the range.
        """
        df = self.appointments
        if self.raw:
            # Text that parses is exactly 'yyyy-MM-dd', where text order is date
            # order, so these bounds are exact for every row the parse keeps.
            text = F.col("appointment_date")
            if start is not None:
                df = df.filter(text >= _date_text(start))
            if end is not None:
                df = df.filter(text <= _date_text(end))
            df = parse_appointments(df).filter(F.col("parse_error").isNull()).drop("parse_error")
            return df.dropDuplicates(["appointment_id"])
        bounds: list[Column] = []
        if start is not None:
            bounds.append(F.col("appointment_date") >= F.lit(dt.date.fromisoformat(_date_text(start))))
        if end is not None:
            bounds.append(F.col("appointment_date") <= F.lit(dt.date.fromisoformat(_date_text(end))))
        for b in bounds:
            df = df.filter(b)
        return df


def read_clinic(spark: SparkSession, location: str) -> Clinic:
    """Read the raw clinic extract and dimensions from ``location`` (lazy)."""
    return Clinic(
        appointments=read_table(spark, location, "appointments"),
        patients=parse_patients(read_table(spark, location, "patients")),
        doctors=read_table(spark, location, "doctors"),
        clinics=read_table(spark, location, "clinics"),
        departments=read_table(spark, location, "departments"),
        cities=read_table(spark, location, "cities"),
        raw=True,
    )


def read_stored_clinic(spark: SparkSession, store) -> Clinic:
    """Clinic tables written by the load jobs into a :class:`~tallyspark.sources.store.TableStore`.

    The appointments there are typed and free of repeats, so the star reads
    them with no parsing and no de-duplicating shuffle.
    """
    return Clinic(
        appointments=store.read(spark, "appointments", schemas.APPOINTMENTS),
        patients=store.read(spark, "patients", schemas.PATIENTS),
        doctors=store.read(spark, "doctors", schemas.DOCTORS),
        clinics=store.read(spark, "clinics", schemas.CLINICS),
        departments=store.read(spark, "departments", schemas.DEPARTMENTS),
        cities=store.read(spark, "cities", schemas.CITIES),
        raw=False,
    )
