"""Batch intake of form submissions: patients, doctors and bookings.

A batch of forms must give the same result as applying the forms one at a
time in request_id order, each seeing what the earlier ones added. The
sequence is re-expressed as set operations:

* new ids (patients, doctors, appointments) are consecutive after the
  table's maximum in request_id order; they come from the skew-safe
  numbering, never from a single-task window;
* "did an earlier form already create this patient?" is a per-key minimum
  (aggregate) or, for name-and-city resolution, a running maximum of the
  created ids in request order (the skew-safe running aggregate), so a name
  submitted thousands of times is not gathered into one task;
* rejected forms take no id.

The result has one row per request with every derived column; the public
functions pick the columns their form produces.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.ids import assign_ids, running_max
from tallyspark.functions.joins import join_null_safe
from tallyspark.functions.text import is_blank, strip_blanks
from tallyspark.sources.schemas import SENIORITY_LEVELS

# Experience (years) and popularity given to a newly registered doctor by seniority.
SENIORITY_DEFAULTS = {"Junior": (2, 68.0), "Mid-level": (6, 79.0), "Senior": (12, 91.0)}
MIN_DOCTOR_FEE = 500.0
FORMS = ("patient", "doctor", "booking", "existing_booking")
PEAK_HOURS = (10, 11, 15, 16)
PATIENT_EMAIL_DOMAIN = "patients.example"
NEW_PATIENT_BIRTH_DATE = dt.date(1990, 1, 1)
# Stored no-show risk of a new booking: by name (New, Returning) and for existing patients.
BOOKING_RISK = {"New": 0.12, "Returning": 0.07}
EXISTING_BOOKING_RISK = {"New": 0.12, "Returning": 0.08}


@dataclass(frozen=True)
class IntakeTargets:
    """Current contents of the tables a batch adds to (only ids and keys are read)."""

    patients: DataFrame
    doctors: DataFrame
    clinics: DataFrame
    departments: DataFrame
    cities: DataFrame
    appointments: DataFrame


def _ts(now: dt.datetime | str) -> Column:
    value = now if isinstance(now, dt.datetime) else dt.datetime.fromisoformat(now)
    return F.lit(value).cast("timestamp_ntz")


def _prepared(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", "form", "patient_name", "city_id", "is_returning", "doctor_name", "seniority_level",
        "consultation_fee", "clinic_id", "department_id", "doctor_id", "scheduled_date", "appointment_hour",
        strip_blanks("patient_name").alias("_name"),
        is_blank("patient_name").alias("_blank"),
        F.lower(strip_blanks("patient_name")).alias("_key"),
    )


def patient_email(name: Column, patient_id: Column) -> Column:
    """lower-cased name with dots for spaces, '.', the id, '@' and the patients domain."""
    return F.concat(
        F.replace(F.lower(name), F.lit(" "), F.lit(".")), F.lit("."), patient_id.cast("string"),
        F.lit("@" + PATIENT_EMAIL_DOMAIN),
    )


def patient_phone(patient_id: Column) -> Column:
    """'03' followed by the id padded to nine digits, cut to eleven characters."""
    return F.substring(F.concat(F.lit("03"), F.lpad(patient_id.cast("string"), 9, "0")), 1, 11)


# --- doctors ------------------------------------------------------------------------


def _doctor_outcomes(req: DataFrame, targets: IntakeTargets) -> DataFrame:
    forms = req.filter(F.col("form") == "doctor").drop("doctor_id")
    name = strip_blanks("doctor_name")
    fee = F.col("consultation_fee")
    reason = (
        F.when(is_blank("doctor_name"), "blank name")
        .when(fee.isNull() | (fee < MIN_DOCTOR_FEE), "low fee")
        .when(~F.coalesce(F.col("seniority_level").isin(*SENIORITY_LEVELS), F.lit(False)), "unknown seniority")
    )
    forms = forms.withColumn("reason", reason)
    accepted = assign_ids(
        forms.filter(F.col("reason").isNull()).select("request_id"), targets.doctors, "doctor_id", ["request_id"]
    )
    years = F.col("seniority_level")
    exp = F.lit(None).cast("int")
    pop = F.lit(None).cast("double")
    for level, (y, p) in SENIORITY_DEFAULTS.items():
        exp = F.when(years == level, F.lit(y)).otherwise(exp)
        pop = F.when(years == level, F.lit(p)).otherwise(pop)
    return forms.join(accepted, "request_id", "left").select(
        "request_id", "form", "reason",
        F.col("doctor_id").alias("entity_id"),
        F.col("doctor_id").alias("new_doctor_id"),
        name.alias("new_doctor_name"),
        "clinic_id", "department_id", "seniority_level",
        exp.cast("int").alias("years_experience"),
        pop.cast("double").alias("popularity_score"),
        "consultation_fee",
    )


def _doctor_lookup(targets: IntakeTargets, doctors_made: DataFrame) -> DataFrame:
    """Fees of existing and newly registered doctors with the request that created them (NULL if existing)."""
    existing = targets.doctors.select(
        "doctor_id", F.col("consultation_fee").alias("doctor_fee"), F.lit(None).cast("long").alias("created_by")
    )
    made = doctors_made.filter(F.col("reason").isNull()).select(
        F.col("new_doctor_id").alias("doctor_id"), F.col("consultation_fee").alias("doctor_fee"),
        F.col("request_id").alias("created_by"),
    )
    return existing.unionByName(made).withColumn("_doctor_found", F.lit(True))


def _with_references(bookings: DataFrame, doctors: DataFrame, targets: IntakeTargets) -> DataFrame:
    """Look up the doctor, clinic, department and city a booking form names.

    A doctor counts only if they existed or were registered by an earlier form.
    """
    clinics = targets.clinics.select(
        "clinic_id", F.col("city_id").alias("_clinic_city"), F.lit(True).alias("_clinic_found")
    )
    departments = targets.departments.select("department_id").distinct().withColumn("_department_found", F.lit(True))
    cities = targets.cities.select("city_id").distinct().withColumn("_city_found", F.lit(True))
    earlier = F.col("created_by").isNull() | (F.col("created_by") < F.col("request_id"))
    return (
        bookings.join(doctors, "doctor_id", "left")
        .withColumn("_doctor_known", F.col("_doctor_found").isNotNull() & earlier)
        .join(clinics, "clinic_id", "left")
        .join(departments, "department_id", "left")
        .join(cities, "city_id", "left")
    )


def _booking_reason(earlier: Column) -> Column:
    """Reason to refuse a booking's clinic, department or time; ``earlier`` holds the reasons that go first."""
    hour = F.col("appointment_hour")
    bad_time = F.col("scheduled_date").isNull() | hour.isNull() | ~hour.between(0, 23)
    return F.coalesce(
        earlier,
        F.when(F.col("_clinic_found").isNull(), "unknown clinic")
        .when(F.col("_department_found").isNull(), "unknown department")
        .when(bad_time, "bad time"),
    )


# --- the whole batch ---------------------------------------------------------------


def intake_outcomes(
    requests: DataFrame, targets: IntakeTargets, now: dt.datetime | str, resolve_patient_forms: bool = False
) -> tuple[DataFrame, DataFrame]:
    """One row per request with its outcome and every derived column, plus the new patient rows.

    ``resolve_patient_forms`` makes patient forms find an existing patient
    by (name, city) instead of always creating one.
    """
    req = _prepared(requests)
    today = F.to_date(_ts(now))

    doctors_made = _doctor_outcomes(req, targets)
    lookup = _doctor_lookup(targets, doctors_made)

    # Patient forms.
    pforms = req.filter(F.col("form") == "patient").withColumn(
        "reason", F.when(F.col("_blank"), "blank name")
    )

    # Bookings by name and city.
    bookings = _with_references(req.filter(F.col("form") == "booking"), lookup, targets)
    bookings = bookings.withColumn("reason", _booking_reason(
        F.when(F.col("_blank"), "blank name")
        .when(~F.col("_doctor_known"), "unknown doctor")
        .when(F.col("_city_found").isNull(), "unknown city")
    ))

    # Who creates a patient: every accepted patient form (or, when resolving,
    # the first form of a new key), and an accepted booking that is the first
    # event of a (name, city) key no existing patient has.
    keys = ["_key", "city_id"]
    # Only patients whose (name, city) key occurs in the batch can match: cut
    # the patients table down to those keys before aggregating it.
    batch_keys = req.filter(F.col("form").isin("patient", "booking")).select(*keys).distinct()
    keyed_patients = targets.patients.select(
        "patient_id", F.lower(strip_blanks("patient_name")).alias("_key"), "city_id"
    )
    existing_keys = (
        keyed_patients.join(batch_keys, keys, "left_semi")
        .groupBy(*keys).agg(F.max("patient_id").alias("_found"))
    )
    events = pforms.filter(F.col("reason").isNull()).select(
        "request_id", *keys, "_name", F.lit("patient").alias("_kind"), "is_returning"
    ).unionByName(
        bookings.filter(F.col("reason").isNull()).select(
            "request_id", *keys, "_name", F.lit("booking").alias("_kind"), F.lit(None).cast("boolean").alias("is_returning")
        )
    )
    firsts = events.groupBy(*keys).agg(F.min("request_id").alias("_first"))
    # NULL cities form their own key, as in a one-by-one pass.
    events = join_null_safe(events, firsts, keys)
    events = join_null_safe(events, existing_keys, keys, "left")
    first_of_new_key = F.col("_found").isNull() & (F.col("request_id") == F.col("_first"))
    if resolve_patient_forms:
        creates = first_of_new_key
    else:
        creates = (F.col("_kind") == "patient") | first_of_new_key
    events = events.withColumn("_creates", creates)

    created = assign_ids(
        events.filter(F.col("_creates")).select("request_id"), targets.patients, "patient_id", ["request_id"],
        name="_created_id",
    )
    events = events.join(created, "request_id", "left")
    # Latest patient created for the key up to this request (ids grow with request_id).
    events = running_max(events, "_created_id", ["request_id"], group=keys, name="_latest")
    events = events.withColumn("_resolved", F.coalesce(F.col("_latest"), F.col("_found")))

    # New patient rows (name trimmed, case kept).
    new_patients = events.filter(F.col("_creates")).select(
        F.col("request_id").alias("_by"),
        F.col("_created_id").alias("patient_id"),
        F.col("_name").alias("patient_name"),
        F.lit("Not Specified").alias("gender"),
        F.lit(NEW_PATIENT_BIRTH_DATE).alias("date_of_birth"),
        "city_id",
        F.when((F.col("_kind") == "patient") & F.coalesce(F.col("is_returning"), F.lit(False)), "Returning Care")
        .otherwise("Urban Families").alias("patient_segment"),
        patient_email(F.col("_name"), F.col("_created_id")).alias("email"),
        patient_phone(F.col("_created_id")).alias("phone"),
        today.alias("registered_on"),
        F.lit(0).alias("chronic_flag"),
    )

    # Bookings of existing patients, found by exact name among the patients
    # that exist or were created by an earlier form (lowest id wins).
    batch_names = req.filter(F.col("form") == "existing_booking").select("patient_name").distinct()
    by_name_existing = (
        targets.patients.select("patient_id", "patient_name")
        .join(batch_names, "patient_name", "left_semi")
        .groupBy("patient_name").agg(F.min("patient_id").alias("_name_found"))
    )
    by_name_new = new_patients.groupBy("patient_name").agg(
        F.min("_by").alias("_name_first_by"), F.min_by("patient_id", "_by").alias("_name_new_id")
    )
    ebook = (
        _with_references(req.filter(F.col("form") == "existing_booking"), lookup, targets)
        .join(by_name_existing, "patient_name", "left")
        .join(by_name_new, "patient_name", "left")
    )
    match = F.coalesce(
        F.col("_name_found"),
        F.when(F.col("_name_first_by") < F.col("request_id"), F.col("_name_new_id")),
    )
    ebook = ebook.withColumn("_resolved", match).withColumn("reason", _booking_reason(
        F.when(F.col("_resolved").isNull(), "unknown patient").when(~F.col("_doctor_known"), "unknown doctor")
    ))

    # All bookings together: appointment ids and returning status.
    booked_cols = [
        "request_id", "form", "reason", "_resolved", "doctor_id", "clinic_id", "department_id",
        "_city", "doctor_fee", "scheduled_date", "appointment_hour", "is_returning",
    ]
    resolved_bookings = bookings.join(
        events.select("request_id", "_resolved", F.col("_created_id").alias("_booking_created")), "request_id", "left"
    )
    # A booking by name is for the city on the form, one of an existing patient for the clinic's city.
    all_bookings = resolved_bookings.withColumn("_city", F.col("city_id")).select(*booked_cols).unionByName(
        ebook.withColumn("_city", F.col("_clinic_city")).select(*booked_cols)
    )
    accepted = all_bookings.filter(F.col("reason").isNull())
    appointment_ids = assign_ids(
        accepted.select("request_id"), targets.appointments, "appointment_id", ["request_id"]
    )
    first_in_batch = accepted.groupBy(F.col("_resolved").alias("_pid")).agg(F.min("request_id").alias("_first_booking"))
    # Only the batch's patients matter: reduce the fact table to them before de-duplicating.
    batch_patients = accepted.select(F.col("_resolved").alias("_pid")).distinct()
    had_visits = (
        targets.appointments.select(F.col("patient_id").alias("_pid"))
        .join(batch_patients, "_pid", "left_semi")
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    all_bookings = (
        all_bookings.join(appointment_ids, "request_id", "left")
        .join(first_in_batch, F.col("_resolved") == F.col("_pid"), "left").drop("_pid")
        .join(had_visits, F.col("_resolved") == F.col("_pid"), "left").drop("_pid")
    )
    returning_existing = F.coalesce(F.col("_seen"), F.lit(False)) | (F.col("request_id") > F.col("_first_booking"))
    patient_type = (
        F.when(F.col("form") == "booking",
               F.when(F.coalesce(F.col("is_returning"), F.lit(False)), "Returning").otherwise("New"))
        .otherwise(F.when(returning_existing, "Returning").otherwise("New"))
    )
    risk = (
        F.when(F.col("form") == "booking",
               F.when(F.col("_ptype") == "Returning", BOOKING_RISK["Returning"]).otherwise(BOOKING_RISK["New"]))
        .otherwise(F.when(F.col("_ptype") == "Returning", EXISTING_BOOKING_RISK["Returning"])
                   .otherwise(EXISTING_BOOKING_RISK["New"]))
    )
    d, h = F.col("scheduled_date"), F.col("appointment_hour")
    ok = F.col("reason").isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    all_bookings = all_bookings.withColumn("_ptype", patient_type)
    booking_rows = all_bookings.select(
        "request_id", "form", "reason",
        keep(F.col("appointment_id")).alias("entity_id"),
        keep(F.col("appointment_id")).alias("appointment_id"),
        keep(F.col("_resolved")).alias("patient_id"),
        keep(F.col("doctor_id")).alias("doctor_id"),
        keep(F.col("clinic_id")).alias("clinic_id"),
        keep(F.col("department_id")).alias("department_id"),
        keep(F.col("_city")).alias("city_id"),
        keep(d.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), h)).alias("appointment_scheduled_at"),
        keep(_ts(now)).alias("appointment_booked_at"),
        keep(d).alias("appointment_date"),
        keep(h).alias("appointment_hour"),
        keep(F.date_format(d, "EEEE")).alias("day_of_week"),
        keep(F.date_format(d, "MMMM")).alias("month_name"),
        keep(F.greatest(F.datediff(d, today), F.lit(0))).cast("int").alias("lead_days"),
        keep(F.col("_ptype")).alias("patient_type"),
        keep(F.col("doctor_fee")).alias("consultation_fee"),
        keep(risk).cast("double").alias("no_show_risk_score"),
        keep(F.when(h.isin(*PEAK_HOURS), 1).otherwise(0)).cast("int").alias("is_peak_slot"),
        keep(F.lit("Scheduled")).alias("appointment_status"),
    )

    patient_rows = pforms.join(
        new_patients.select(F.col("_by").alias("request_id"), "patient_id", "email", "phone", "patient_segment",
                            F.col("patient_name").alias("new_patient_name"), "registered_on"),
        "request_id", "left",
    ).join(
        events.select("request_id", F.col("_resolved").alias("_pf_resolved"), F.col("_creates"),
                      F.col("_found").isNull().alias("_key_new")),
        "request_id", "left",
    )
    patient_rows = patient_rows.select(
        "request_id", "form", "reason",
        F.col("patient_id").alias("entity_id"),
        F.when(F.col("reason").isNull(), F.col("_pf_resolved")).alias("resolved_patient_id"),
        F.coalesce(F.col("_creates"), F.lit(False)).alias("created"),
        F.col("_key_new").alias("key_was_new"),
        F.col("patient_id").alias("new_patient_id"),
        "new_patient_name", "email", "phone", "patient_segment",
        F.when(F.col("patient_id").isNotNull(), F.col("city_id")).alias("new_patient_city_id"),
        "registered_on",
    )

    doctor_rows = doctors_made.select(
        "request_id", "form", "reason", "entity_id", "new_doctor_id",
        F.when(F.col("reason").isNull(), F.col("new_doctor_name")).alias("new_doctor_name"),
        F.when(F.col("reason").isNull(), F.col("clinic_id")).alias("new_doctor_clinic_id"),
        F.when(F.col("reason").isNull(), F.col("department_id")).alias("new_doctor_department_id"),
        F.when(F.col("reason").isNull(), F.col("seniority_level")).alias("seniority_level"),
        F.when(F.col("reason").isNull(), F.col("years_experience")).alias("years_experience"),
        F.when(F.col("reason").isNull(), F.col("popularity_score")).alias("popularity_score"),
        F.when(F.col("reason").isNull(), F.col("consultation_fee")).alias("new_doctor_fee"),
        F.when(F.col("reason").isNull(), today).alias("join_date"),
    )

    unknown = req.filter(~F.coalesce(F.col("form").isin(*FORMS), F.lit(False))).select(
        "request_id", "form", F.lit("unknown form").alias("reason")
    )
    out = (
        booking_rows.unionByName(patient_rows, allowMissingColumns=True)
        .unionByName(doctor_rows, allowMissingColumns=True)
        .unionByName(unknown, allowMissingColumns=True)
    )
    # Which booking created a patient (for resolution reports).
    out = out.join(
        resolved_bookings.select("request_id", F.col("_booking_created").isNotNull().alias("_bk_created")),
        "request_id", "left",
    )
    return out.withColumn("accepted", F.col("reason").isNull()).withColumn(
        "created", F.coalesce(F.col("created"), F.col("_bk_created"), F.lit(False))
    ).drop("_bk_created"), new_patients.drop("_by")


# --- public operators -----------------------------------------------------------------

BOOKING_COLUMNS = (
    "request_id", "accepted", "reason", "appointment_id", "patient_id", "doctor_id", "clinic_id", "department_id",
    "city_id", "appointment_scheduled_at", "appointment_date", "appointment_hour", "day_of_week", "month_name",
    "lead_days", "patient_type", "consultation_fee", "no_show_risk_score", "is_peak_slot", "appointment_status",
)


def only_form(requests: DataFrame, form: str) -> DataFrame:
    """The requests of one form."""
    return requests.filter(F.col("form") == form)


def registered_patients(outcomes: DataFrame) -> DataFrame:
    """What became of the patient forms."""
    return outcomes.select(
        "request_id", "accepted", "reason", F.col("new_patient_id").alias("patient_id"),
        F.col("new_patient_name").alias("patient_name"), "email", "phone", "patient_segment",
        F.col("new_patient_city_id").alias("city_id"), "registered_on",
    ).orderBy("request_id")


def register_patients(requests: DataFrame, targets: IntakeTargets, now: dt.datetime | str) -> DataFrame:
    """Patient forms as new patients with derived email, phone and segment; blank names refused."""
    return registered_patients(intake_outcomes(only_form(requests, "patient"), targets, now)[0])


def assign_request_ids(requests: DataFrame, patients: DataFrame) -> DataFrame:
    """Consecutive patient ids for accepted patient forms, in arrival order."""
    forms = requests.filter((F.col("form") == "patient") & ~is_blank("patient_name")).select("request_id")
    return assign_ids(forms, patients, "patient_id", ["request_id"], name="new_id").orderBy("request_id")


def registered_doctors(outcomes: DataFrame) -> DataFrame:
    """What became of the doctor forms."""
    return outcomes.select(
        "request_id", "accepted", "reason", F.col("new_doctor_id").alias("doctor_id"),
        F.col("new_doctor_name").alias("doctor_name"), F.col("new_doctor_clinic_id").alias("clinic_id"),
        F.col("new_doctor_department_id").alias("department_id"), "seniority_level", "years_experience",
        "popularity_score", F.col("new_doctor_fee").alias("consultation_fee"), "join_date",
    ).orderBy("request_id")


def register_doctors(requests: DataFrame, targets: IntakeTargets, now: dt.datetime | str) -> DataFrame:
    """Doctor forms as new doctors with seniority-derived experience and popularity."""
    return registered_doctors(intake_outcomes(only_form(requests, "doctor"), targets, now)[0])


def named_requests(requests: DataFrame) -> DataFrame:
    """Forms that name a patient and a city, as patient forms: resolution looks at nothing else."""
    return requests.filter(F.col("form").isin("patient", "booking") & F.col("city_id").isNotNull()).withColumns(
        {"form": F.lit("patient"), "is_returning": F.lit(None).cast("boolean")}
    )


def resolved_patients(outcomes: DataFrame) -> DataFrame:
    """The patient found or created for each named request."""
    return outcomes.select(
        "request_id", "accepted",
        F.col("resolved_patient_id").alias("patient_id"),
        F.when(F.col("accepted"), F.col("key_was_new")).alias("created"),
    ).orderBy("request_id")


def resolve_patients(requests: DataFrame, targets: IntakeTargets, now: dt.datetime | str) -> DataFrame:
    """Find or create a patient per named request by (trimmed lower-case name, city)."""
    return resolved_patients(intake_outcomes(named_requests(requests), targets, now, resolve_patient_forms=True)[0])


def booked(outcomes: DataFrame) -> DataFrame:
    """What became of the booking forms."""
    return outcomes.select(*BOOKING_COLUMNS).orderBy("request_id")


def book_by_name(requests: DataFrame, targets: IntakeTargets, now: dt.datetime | str) -> DataFrame:
    """Bookings for named patients: resolve or create the patient, check everything the form names."""
    return booked(intake_outcomes(only_form(requests, "booking"), targets, now)[0])


def book_existing(requests: DataFrame, targets: IntakeTargets, now: dt.datetime | str) -> DataFrame:
    """Bookings for patients found by exact name; Returning when they have any earlier visit."""
    return booked(intake_outcomes(only_form(requests, "existing_booking"), targets, now)[0])


def batch_report(outcomes: DataFrame) -> DataFrame:
    """One row per request: accepted or not, and the id it created."""
    return outcomes.select(
        "request_id", "form", "accepted", "reason", "entity_id",
        F.when(F.col("form").isin("booking", "existing_booking"), F.col("patient_id")).alias("patient_id"),
    ).orderBy("request_id")


def process_intake_batch(requests: DataFrame, targets: IntakeTargets, now: dt.datetime | str) -> DataFrame:
    """Every form of the batch, applied as if one at a time in request_id order."""
    return batch_report(intake_outcomes(requests, targets, now)[0])


def eligible_doctors(requests: DataFrame, doctors: DataFrame) -> DataFrame:
    """Doctors a booking may choose: same clinic and department, else every doctor of the clinic.

    Whether a (clinic, department) pair has doctors is decided on the small
    doctors table first, so each request joins only the doctors it returns.
    """
    forms = requests.filter(
        F.col("form").isin("booking", "existing_booking") & F.col("clinic_id").isNotNull()
    ).select("request_id", "clinic_id", "department_id")
    docs = doctors.select("doctor_id", "doctor_name", "consultation_fee", "clinic_id", "department_id")
    served = docs.select("clinic_id", "department_id").distinct().withColumn("_served", F.lit(True))
    forms = forms.join(served, ["clinic_id", "department_id"], "left")
    same = forms.filter(F.col("_served").isNotNull()).join(docs, ["clinic_id", "department_id"])
    fallback = forms.filter(F.col("_served").isNull()).drop("department_id").join(docs, "clinic_id")
    cols = ["request_id", "doctor_id", "doctor_name", "consultation_fee"]
    return same.select(*cols, F.lit(True).alias("same_department")).unionByName(
        fallback.select(*cols, F.lit(False).alias("same_department"))
    ).orderBy("request_id", "doctor_id")
