"""Declared schemas of every table the library reads or writes.

``RAW_*`` schemas describe extracts as they arrive (dates and times as text);
the others are the typed tables the operators work on.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# --- books -----------------------------------------------------------------
BOOKS_READ = struct(
    ("book_id", L), ("title", S), ("author", S), ("category", S), ("pages", I),
    ("date_finished", DATE), ("rating", T.DecimalType(3, 1)), ("notes", S),
)

# --- shop ------------------------------------------------------------------
CUSTOMERS = struct(("customer_id", L), ("name", S), ("email", S), ("city", S), ("signup_date", DATE))
PRODUCTS = struct(("product_id", L), ("product_name", S), ("category", S), ("price", MONEY), ("stock_qty", I))
SHOP_ORDERS = struct(
    ("order_id", L), ("customer_id", L), ("order_date", DATE), ("status", S),
    ("total_amount", MONEY), ("shipped_date", DATE),
)
ORDER_ITEMS = struct(("item_id", L), ("order_id", L), ("product_id", L), ("quantity", I), ("unit_price", MONEY))
USER_SESSIONS = struct(
    ("session_id", L), ("customer_id", L), ("session_date", DATE), ("pages_viewed", I),
    ("duration_mins", T.DecimalType(6, 2)), ("device", S), ("converted", B),
)

# Values the shop tables take when a column is absent or NULL.
SHOP_DEFAULTS = {
    "products": {"stock_qty": 0},
    "shop_orders": {"status": "pending"},
    "user_sessions": {"pages_viewed": 1, "converted": False},
}

# --- clinic ----------------------------------------------------------------
CITIES = struct(("city_id", L), ("city_name", S), ("province", S), ("traffic_index", D))
DEPARTMENTS = struct(("department_id", L), ("department_name", S), ("base_fee", D))
CLINICS = struct(("clinic_id", L), ("city_id", L), ("clinic_name", S), ("rooms_count", I))
DOCTORS = struct(
    ("doctor_id", L), ("clinic_id", L), ("department_id", L), ("doctor_name", S), ("gender", S),
    ("seniority_level", S), ("years_experience", I), ("consultation_fee", D),
    ("popularity_score", D), ("join_date", DATE),
)
RAW_PATIENTS = struct(
    ("patient_id", L), ("patient_name", S), ("gender", S), ("date_of_birth", S), ("city_id", L),
    ("patient_segment", S), ("email", S), ("phone", S), ("registered_on", DATE), ("chronic_flag", I),
)
PATIENTS = struct(
    ("patient_id", L), ("patient_name", S), ("gender", S), ("date_of_birth", DATE), ("birth_text", S),
    ("city_id", L), ("patient_segment", S), ("email", S), ("phone", S), ("registered_on", DATE),
    ("chronic_flag", I),
)

_APPOINTMENT_TAIL = (
    ("patient_id", L), ("doctor_id", L), ("clinic_id", L), ("department_id", L), ("city_id", L),
    ("appointment_channel", S), ("patient_type", S), ("appointment_hour", I), ("day_of_week", S),
    ("month_name", S), ("lead_days", I), ("consultation_fee", D), ("appointment_status", S),
    ("wait_time_minutes", D), ("consultation_duration_minutes", D), ("satisfaction_score", D),
    ("no_show_risk_score", D), ("is_peak_slot", I),
)
RAW_APPOINTMENTS = struct(
    ("appointment_id", L), ("appointment_booked_at", S), ("appointment_scheduled_at", S),
    ("appointment_date", S), *_APPOINTMENT_TAIL,
)
APPOINTMENTS = struct(
    ("appointment_id", L), ("appointment_booked_at", TS), ("appointment_scheduled_at", TS),
    ("appointment_date", DATE), *_APPOINTMENT_TAIL,
)

INTAKE_REQUESTS = struct(
    ("request_id", L), ("form", S), ("submitted_at", TS), ("patient_name", S), ("city_id", L),
    ("is_returning", B), ("doctor_name", S), ("seniority_level", S), ("consultation_fee", D),
    ("clinic_id", L), ("department_id", L), ("doctor_id", L), ("scheduled_date", DATE),
    ("appointment_hour", I),
)

# Enumerations the clinic tables declare.
APPOINTMENT_STATUSES = ("Scheduled", "Completed", "Cancelled", "No-show")
PATIENT_TYPES = ("New", "Returning")
SENIORITY_LEVELS = ("Junior", "Mid-level", "Senior")

RAW_SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "user_sessions": USER_SESSIONS,
    "cities": CITIES,
    "departments": DEPARTMENTS,
    "clinics": CLINICS,
    "doctors": DOCTORS,
    "patients": RAW_PATIENTS,
    "appointments": RAW_APPOINTMENTS,
    "intake_requests": INTAKE_REQUESTS,
    "books_read": BOOKS_READ,
}
