"""Load jobs: raw extracts in, typed tables out, with quarantine and checks.

Each loader is a pure DataFrame transformation (used by the queries and the
tests); the ``run_*`` functions add the writes to a :class:`TableStore`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources import schemas
from tallyspark.sources.clinic import appointment_parse_error, parse_appointments, parse_patients
from tallyspark.sources.shop import SHOP_TABLES, fill_defaults
from tallyspark.sources.store import TableStore
from tallyspark.sources.tables import read_table
from tallyspark.sources.validation import Rules, split_valid, union_all, validate_table

# --- appointments -----------------------------------------------------------


@dataclass(frozen=True)
class LoadedAppointments:
    """Typed rows (one per appointment_id) and raw rows refused with a reason."""

    table: DataFrame
    rejects: DataFrame


def load_appointments(raw: DataFrame) -> LoadedAppointments:
    """Parse the raw extract, quarantine unparsable rows, collapse exact repeats."""
    parsed = parse_appointments(raw)
    good = parsed.filter(F.col("parse_error").isNull()).drop("parse_error")
    rejects = raw.withColumn("reason", appointment_parse_error()).filter(F.col("reason").isNotNull())
    return LoadedAppointments(table=good.dropDuplicates(["appointment_id"]), rejects=rejects)


def run_load_appointments(spark: SparkSession, location: str, store: TableStore) -> dict[str, int]:
    """Write typed appointments and their quarantine; report counts."""
    raw = read_table(spark, location, "appointments")
    loaded = load_appointments(raw)
    written = store.overwrite(spark, "appointments", loaded.table)
    rejected = store.overwrite(spark, "appointments_rejects", loaded.rejects)
    parsed_rows = raw.count() - rejected
    counts = {"rows_written": written, "rows_rejected": rejected, "repeats_removed": parsed_rows - written}
    store.overwrite(spark, "appointments_load", spark.createDataFrame([counts], ", ".join(f"{c} long" for c in counts)))
    return counts


# --- clinic dimensions ------------------------------------------------------

CLINIC_DIMENSION_SCHEMAS = {
    "cities": schemas.CITIES,
    "clinics": schemas.CLINICS,
    "departments": schemas.DEPARTMENTS,
    "doctors": schemas.DOCTORS,
}


def load_clinic_dimensions(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Typed clinic dimensions; patients get a leniently parsed birth date plus birth_text."""
    out = {name: read_table(spark, location, name, schema) for name, schema in CLINIC_DIMENSION_SCHEMAS.items()}
    out["patients"] = parse_patients(read_table(spark, location, "patients"))
    return out


def run_load_clinic_dimensions(spark: SparkSession, location: str, store: TableStore) -> dict[str, int]:
    return {name: store.overwrite(spark, name, df) for name, df in load_clinic_dimensions(spark, location).items()}


# --- shop -----------------------------------------------------------------------


def load_shop_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The five shop tables with declared defaults and order-line repeats collapsed."""
    out = {}
    for name in SHOP_TABLES:
        df = fill_defaults(read_table(spark, location, name), name)
        if name == "order_items":
            df = df.dropDuplicates(["item_id"])
        out[name] = df
    return out


def conform(df: DataFrame, name: str) -> DataFrame:
    """Columns of table ``name`` in declared order and types; absent ones take defaults (else NULL)."""
    schema = schemas.RAW_SCHEMAS[name]
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        source = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(source.cast(f.dataType).alias(f.name))
    return fill_defaults(df.select(*cols), name)


def write_table(
    spark: SparkSession, store: TableStore, name: str, df: DataFrame, mode: str = "overwrite", batch: str | None = None
) -> int:
    """Write ``df`` as table ``name``: 'overwrite' replaces atomically, 'append' adds a batch."""
    rows = conform(df, name)
    if mode == "overwrite":
        return store.overwrite(spark, name, rows)
    if mode == "append":
        return store.append(spark, name, rows, batch)
    raise ValueError("mode must be 'overwrite' or 'append'")


def run_load_shop_tables(spark: SparkSession, location: str, store: TableStore, mode: str = "overwrite") -> dict[str, int]:
    return {
        name: write_table(spark, store, name, df, mode) for name, df in load_shop_tables(spark, location).items()
    }


# --- validation rules -------------------------------------------------------------


def shop_rules(frames: dict[str, DataFrame]) -> dict[str, Rules]:
    """Declared rules of the shop tables (foreign keys point at ``frames``)."""
    return {
        "customers": Rules(
            not_null=("name", "email", "signup_date"),
            max_length={"name": 100, "email": 150, "city": 80},
            primary_key="customer_id",
            unique=("email",),
        ),
        "products": Rules(
            max_length={"product_name": 150, "category": 60},
            checks={"price": F.col("price") > 0},
            primary_key="product_id",
        ),
        "shop_orders": Rules(
            not_null=("customer_id", "order_date", "total_amount"),
            max_length={"status": 30},
            primary_key="order_id",
            foreign_keys={"customer_id": (frames["customers"], "customer_id")},
        ),
        "order_items": Rules(
            checks={"quantity": F.col("quantity") > 0},
            primary_key="item_id",
            foreign_keys={
                "order_id": (frames["shop_orders"], "order_id"),
                "product_id": (frames["products"], "product_id"),
            },
        ),
        "user_sessions": Rules(
            max_length={"device": 20},
            primary_key="session_id",
            foreign_keys={"customer_id": (frames["customers"], "customer_id")},
        ),
    }


def validate_shop_tables(frames: dict[str, DataFrame]) -> DataFrame:
    """Every declared-rule violation in the shop tables."""
    rules = shop_rules(frames)
    return union_all([validate_table(name, frames[name], rules[name]) for name in SHOP_TABLES])


def book_rules() -> Rules:
    """Declared rules of the reading log."""
    return Rules(
        max_length={"title": 200, "author": 100, "category": 50},
        checks={"pages": F.col("pages") > 0, "rating": F.col("rating").between(0, 5)},
    )


APPOINTMENT_NOT_NULL = tuple(
    f.name for f in schemas.RAW_APPOINTMENTS.fields if f.name != "satisfaction_score"
)


def clinic_rules(frames: dict[str, DataFrame]) -> dict[str, Rules]:
    """Declared rules of the appointments table and the clinic dimensions."""
    return {
        "appointments": Rules(
            not_null=APPOINTMENT_NOT_NULL,
            one_of={"patient_type": schemas.PATIENT_TYPES, "appointment_status": schemas.APPOINTMENT_STATUSES},
            primary_key="appointment_id",
            foreign_keys={
                "patient_id": (frames["patients"], "patient_id"),
                "doctor_id": (frames["doctors"], "doctor_id"),
                "clinic_id": (frames["clinics"], "clinic_id"),
                "department_id": (frames["departments"], "department_id"),
                "city_id": (frames["cities"], "city_id"),
            },
        ),
        "clinics": Rules(foreign_keys={"city_id": (frames["cities"], "city_id")}),
        "doctors": Rules(
            foreign_keys={
                "clinic_id": (frames["clinics"], "clinic_id"),
                "department_id": (frames["departments"], "department_id"),
            }
        ),
        "patients": Rules(foreign_keys={"city_id": (frames["cities"], "city_id")}),
    }


CLINIC_TABLES = ("appointments", "clinics", "doctors", "patients")


def validate_clinic_tables(frames: dict[str, DataFrame]) -> DataFrame:
    """Declared-rule violations in appointments and the clinic dimensions."""
    rules = clinic_rules(frames)
    return union_all([validate_table(name, frames[name], rules[name]) for name in CLINIC_TABLES])


def violation_counts(violations: DataFrame) -> DataFrame:
    """Number of violations per table and rule."""
    return violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def run_validation(
    spark: SparkSession, store: TableStore, frames: dict[str, DataFrame], violations: DataFrame
) -> DataFrame:
    """Write the violations, their counts per table and rule, and each table's valid and invalid rows apart."""
    store.overwrite(spark, "violations", violations)
    found = store.read(spark, "violations", violations.schema)
    store.overwrite(spark, "violation_counts", violation_counts(found))
    for name, df in frames.items():
        valid, invalid = split_valid(df, found, name)
        store.overwrite(spark, f"{name}_valid", valid)
        store.overwrite(spark, f"{name}_invalid", invalid)
    return found


# --- migration ----------------------------------------------------------------


@dataclass(frozen=True)
class Migration:
    """Rows copied into the new appointments schema and rows its rules refuse."""

    rows: DataFrame
    refused: DataFrame


def migrate_appointments(typed: DataFrame) -> Migration:
    """Copy every row by position into the declared 22 columns; refuse rows the new enums reject.

    Repeats are kept: the migration copies, it does not clean.
    """
    positional = typed.select(*typed.columns[: len(schemas.APPOINTMENTS.fields)]).toDF(
        *[f.name for f in schemas.APPOINTMENTS.fields]
    )
    rows = positional.select(*[F.col(f.name).cast(f.dataType) for f in schemas.APPOINTMENTS.fields])
    ok = F.col("appointment_status").isin(*schemas.APPOINTMENT_STATUSES) & F.col("patient_type").isin(
        *schemas.PATIENT_TYPES
    )
    ok = F.coalesce(ok, F.lit(False))
    refused = rows.filter(~ok).select(
        "appointment_id",
        F.when(~F.coalesce(F.col("appointment_status").isin(*schemas.APPOINTMENT_STATUSES), F.lit(False)),
               F.lit("check:appointment_status")).otherwise(F.lit("check:patient_type")).alias("reason"),
    )
    return Migration(rows=rows.filter(ok), refused=refused)


def typed_appointments_with_repeats(raw: DataFrame) -> DataFrame:
    """Parsed appointments, unparsable rows dropped, repeats kept."""
    return parse_appointments(raw).filter(F.col("parse_error").isNull()).drop("parse_error")


def run_migrate_appointments(spark: SparkSession, location: str, store: TableStore) -> dict[str, int]:
    """Migrate into ``store`` unless it already holds the migrated table."""
    if store.exists(spark, "appointments_v2"):
        return {"rows_copied": 0, "rows_refused": 0, "already_migrated": 1}
    migration = migrate_appointments(typed_appointments_with_repeats(read_table(spark, location, "appointments")))
    # The refused rows go first: committing the new table is the switch, after which nothing runs again.
    refused = store.overwrite(spark, "appointments_v2_refused", migration.refused)
    copied = store.overwrite(spark, "appointments_v2", migration.rows)
    return {"rows_copied": copied, "rows_refused": refused, "already_migrated": 0}
