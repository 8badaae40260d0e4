"""Whole jobs: load once, compute every report, write each as a table.

Each job reads the raw tables once, materialises the shared intermediate
(the typed star of the slice, the loaded shop tables) to the table store,
then derives every report from that stored copy. The stored copy cuts the
lineage (a lost executor recomputes from it, not from the raw extract) and
means the fact table is parsed and de-duplicated once per run, not once per
report.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import books
from tallyspark.operators.clinic import intake, metrics as m, risk, signals
from tallyspark.operators.clinic.star import WHOLE, Slice, star
from tallyspark.operators.shop import reports, upkeep
from tallyspark.sources import loading, schemas
from tallyspark.sources.clinic import Clinic, parse_patients, read_clinic
from tallyspark.sources.shop import Shop, read_shop
from tallyspark.sources.store import TableStore
from tallyspark.sources.tables import read_table
from tallyspark.sources.validation import broken_row_rules


# Report tables a job writes at the same time. Each report is a small Spark
# job; submitting several from driver threads keeps the executors busy
# instead of waiting on one job's scheduling round-trips at a time.
PARALLEL_WRITES = 4


def _summary(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count long")


def write_all(spark: SparkSession, store: TableStore, tables: dict[str, DataFrame]) -> dict[str, int]:
    """Overwrite every table of ``tables`` (a few at a time); returns rows written per table."""
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = {name: pool.submit(store.overwrite, spark, name, df) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


# --- clinic dashboard -----------------------------------------------------------


#: Star columns that the dashboard's tables are computed from.
DASHBOARD_COLUMNS = (
    "appointment_id", "appointment_date", "appointment_hour", "day_of_week", "appointment_status", "patient_type",
    "consultation_fee", "wait_time_minutes", "satisfaction_score", "patient_id", "doctor_name", "seniority_level",
    "clinic_name", "department_name", "city_name",
)


def clinic_dashboard_refresh(
    spark: SparkSession, location: str, store: TableStore, s: Slice = WHOLE, today: dt.date | str = "2026-01-01"
) -> DataFrame:
    """Write every metric, roster and signal table of one slice; one summary row per table."""
    return write_dashboard(spark, read_clinic(spark, location), store, s, today)


def write_dashboard(
    spark: SparkSession, clinic: Clinic, store: TableStore, s: Slice = WHOLE, today: dt.date | str = "2026-01-01"
) -> DataFrame:
    """Write every dashboard table of ``clinic``; one summary row per table.

    The slice's star rows are written once, with the columns that the metrics
    need, and every metric is computed from that copy; warnings are then derived from the metrics as written. An empty
    slice writes nothing and returns no rows.
    """
    visits = star(clinic, s).select(*DASHBOARD_COLUMNS)
    store.overwrite(spark, "dashboard_star", visits)
    rows = store.read(spark, "dashboard_star", visits.schema)
    if rows.limit(1).count() == 0:
        return _summary(spark, {})
    doctors = m.doctor_metrics_of(rows)
    metrics = {
        "kpi_snapshot": m.kpi_snapshot_of(rows),
        "monthly_metrics": m.monthly_metrics_of(rows),
        "city_metrics": m.city_metrics_of(rows),
        "department_metrics": m.department_metrics_of(rows),
        "clinic_metrics": m.clinic_metrics_of(rows),
        "no_show_by_cohort": m.no_show_by_cohort_of(rows),
        "no_show_by_hour": m.no_show_by_hour_of(rows),
        "status_mix": m.status_mix_of(rows),
        "weekday_metrics": m.weekday_metrics_of(rows),
        "doctor_metrics": doctors,
        "patient_summary": m.patient_summary_of(rows, clinic.patients, today),
    }
    counts = write_all(spark, store, metrics)
    kpi, monthly, cities, departments, clinics, cohorts, hours, doctors = (
        store.read_stored(spark, name)
        for name in ("kpi_snapshot", "monthly_metrics", "city_metrics", "department_metrics", "clinic_metrics",
                     "no_show_by_cohort", "no_show_by_hour", "doctor_metrics")
    )
    derived = {
        "doctor_peer_benchmark": m.doctor_peer_benchmark_of(doctors),
        "overview_warnings": signals.overview_warnings_of(kpi, monthly, cities),
        "utilization_warnings": signals.utilization_warnings_of(kpi, departments, clinics),
        "no_show_warnings": signals.no_show_warnings_of(kpi, cohorts, hours),
        "dashboard_alerts": signals.dashboard_alerts_of(kpi, cities, cohorts),
    }
    return _summary(spark, counts | write_all(spark, store, derived))


# --- shop nightly ------------------------------------------------------------------


SHOP_REPORTS = (
    "delivered_revenue_summary", "category_revenue", "monthly_orders", "revenue_month_over_month", "customer_tiers",
    "customer_revenue", "city_sales", "best_selling_products", "device_conversion", "session_funnel",
    "session_audit", "customer_conversion",
)


def shop_nightly_reports(spark: SparkSession, location: str, store: TableStore) -> DataFrame:
    """Load and validate the shop tables, then write every sales, customer, session and audit report."""
    raw = {name: read_table(spark, location, name) for name in schemas.RAW_SCHEMAS if name in loading.SHOP_TABLES}
    violations = loading.validate_shop_tables(raw)
    store.overwrite(spark, "shop_violations", violations)
    store.overwrite(spark, "shop_violation_counts", loading.violation_counts(store.read_stored(spark, "shop_violations")))
    write_all(spark, store, loading.load_shop_tables(spark, location))
    shop = Shop(
        customers=store.read(spark, "customers", schemas.CUSTOMERS),
        products=store.read(spark, "products", schemas.PRODUCTS),
        orders=store.read(spark, "shop_orders", schemas.SHOP_ORDERS),
        order_items=store.read(spark, "order_items", schemas.ORDER_ITEMS),
        sessions=store.read(spark, "user_sessions", schemas.USER_SESSIONS),
    )
    return _summary(spark, write_all(spark, store, {name: getattr(reports, name)(shop) for name in SHOP_REPORTS}))


# --- shop upkeep -----------------------------------------------------------------------


def dispatch_open_orders(spark: SparkSession, location: str, store: TableStore) -> DataFrame:
    """Give the stock on hand to open orders, oldest first; one row per open order.

    Writes the units reserved for each order line (``reserved_lines``) and what
    is left of each product (``stock_left``). Orders that cannot go out
    complete keep what they took.
    """
    shop = read_shop(spark, location)
    store.overwrite(spark, "reserved_lines", upkeep.reserved_lines(shop))
    lines = store.read_stored(spark, "reserved_lines")
    store.overwrite(spark, "stock_left", upkeep.stock_left(shop.products, lines))
    return upkeep.dispatch_verdicts(shop, lines)


def merge_customer_accounts(spark: SparkSession, location: str, store: TableStore) -> DataFrame:
    """Merge customers registered under one email; one row per account.

    Writes the customers kept, all orders and all sessions under the ids kept,
    and which id went into which (``merged_ids``). The written tables can be
    merged again, which changes nothing.
    """
    customers, orders, sessions = (read_table(spark, location, name) for name in ("customers", "shop_orders", "user_sessions"))
    store.overwrite(spark, "account_ids", upkeep.account_ids(customers))
    ids = store.read_stored(spark, "account_ids")
    merged = ids.filter("customer_id != kept_id")
    write_all(spark, store, {
        "merged_ids": merged,
        "customers": customers.join(merged, "customer_id", "left_anti"),
        "shop_orders": upkeep.under_kept_ids(orders, merged),
        "user_sessions": upkeep.under_kept_ids(sessions, merged),
    })
    return upkeep.account_totals(customers, ids, store.read_stored(spark, "shop_orders"), store.read_stored(spark, "user_sessions"))


# --- reading log ------------------------------------------------------------------------


BOOK_REPORTS = (
    "books_top_rated", "books_by_category", "books_by_length", "books_finished_in", "books_category_or_rating",
)


def reading_log_reports(spark: SparkSession, location: str, store: TableStore) -> DataFrame:
    """Set aside books that break a declared rule, with the rules; write the five reports of the others."""
    log = read_table(spark, location, "books_read")
    checked = log.withColumn("broken_rules", broken_row_rules(loading.book_rules()))
    store.overwrite(spark, "rejected_books", checked.filter(F.size("broken_rules") > 0))
    accepted = checked.filter(F.size("broken_rules") == 0).drop("broken_rules")
    counts = write_all(spark, store, {name: getattr(books, name)(accepted) for name in BOOK_REPORTS})
    return _summary(spark, counts | {"rejected_books": store.read_stored(spark, "rejected_books").count()})


# --- no-show model -----------------------------------------------------------------------


def no_show_model_job(
    spark: SparkSession,
    location: str,
    model_path: str,
    store: TableStore,
    params: risk.ForestParams = risk.ForestParams(),
    trained: tuple[PipelineModel, DataFrame] | None = None,
    model_saved: bool = False,
) -> DataFrame:
    """Features, split, training, evaluation; stores the model, the metrics and the importances.

    ``trained`` passes a (model, split) already fitted on the same tables with
    the same settings, so a process that has trained once does not train again;
    ``model_saved`` says that model is already stored at ``model_path``.
    """
    if trained is None:
        features = risk.no_show_features(read_clinic(spark, location))
        store.overwrite(spark, "no_show_split", risk.stratified_split(features))
        split = store.read(spark, "no_show_split", risk.stratified_split(features).schema)
        model = risk.train_no_show_model(split.filter(~F.col("is_test")), params)
    else:
        model, split = trained
        store.overwrite(spark, "no_show_split", split)
    if not model_saved:
        model.write().overwrite().save(model_path)
    store.overwrite(spark, "no_show_scores", risk.hold_out_scores(model, split))
    evaluation = risk.evaluate_no_show_model(store.read_stored(spark, "no_show_scores"))
    store.overwrite(spark, "no_show_metrics", evaluation)
    store.overwrite(spark, "no_show_importance", risk.feature_importance(spark, model))
    counts = split.agg(
        F.count_if(~F.col("is_test")).alias("train_rows"), F.count_if(F.col("is_test")).alias("test_rows")
    )
    stored = store.read(spark, "no_show_metrics", evaluation.schema)
    return counts.select(
        "train_rows", "test_rows",
        stored.select("accuracy").scalar().alias("accuracy"),
        stored.select("f1").scalar().alias("f1"),
        stored.select("roc_auc").scalar().alias("roc_auc"),
    )


def score_scheduled_appointments(
    spark: SparkSession, location: str, model_path: str, store: TableStore
) -> DataFrame:
    """Score every Scheduled appointment with the stored model; write the scores with the model used."""
    model = PipelineModel.load(model_path)
    scored = risk.scheduled_scores(model, read_clinic(spark, location)).withColumn(
        "model_path", F.lit(os.path.abspath(model_path) if "://" not in model_path else model_path)
    )
    store.overwrite(spark, "scheduled_scores", scored)
    return store.read(spark, "scheduled_scores", scored.schema).drop("model_path")


# --- intake ---------------------------------------------------------------------------------


def process_intake_job(
    spark: SparkSession,
    location: str,
    store: TableStore,
    now: dt.datetime | str,
    batch: str,
    requests: DataFrame | None = None,
    resolve_patient_forms: bool = False,
) -> DataFrame:
    """Apply one batch of forms: append accepted rows, quarantine rejects, return every request's outcome.

    The outcome is stored first, and its commit decides the batch's ids.
    Publishing reads the stored rows, and every append is keyed by ``batch``.
    So a restart after a stop neither skips nor repeats a form, and running a
    published batch again adds nothing. A batch that stopped before it was
    published is published before another one takes ids, which continue after
    the base tables and all earlier batches. ``requests`` defaults to the
    intake_requests table at ``location``. One batch runs at a time.
    """
    staged = store.batches(spark, "intake_outcomes")
    published = set(store.batches(spark, "intake_quarantine"))
    for earlier in staged:
        if earlier not in published:
            _publish_intake(spark, store, earlier)
    if batch not in staged:
        if requests is None:
            requests = read_table(spark, location, "intake_requests")
        targets = _intake_targets(spark, location, store)
        outcome, new_patients = intake.intake_outcomes(requests, targets, now, resolve_patient_forms)
        store.overwrite(spark, f"intake_new_patients_{batch}", new_patients)
        store.overwrite(spark, f"intake_forms_{batch}", requests)
        store.append(spark, "intake_outcomes", outcome, batch)
        _publish_intake(spark, store, batch)
    return store.read_batch(spark, "intake_outcomes", batch)


def _intake_targets(spark: SparkSession, location: str, store: TableStore) -> intake.IntakeTargets:
    """The tables a batch adds to: their base rows plus every row earlier batches appended."""
    def current(name: str, keys: list[str]) -> DataFrame:
        base = read_table(spark, location, name).select(*keys)
        if not store.exists(spark, name):
            return base
        return base.unionByName(store.read_stored(spark, name).select(*keys))

    return intake.IntakeTargets(
        patients=current("patients", ["patient_id", "patient_name", "city_id"]),
        doctors=current("doctors", ["doctor_id", "consultation_fee"]),
        clinics=read_table(spark, location, "clinics"),
        departments=read_table(spark, location, "departments"),
        cities=read_table(spark, location, "cities"),
        appointments=current("appointments", ["appointment_id", "patient_id"]),
    )


def _publish_intake(spark: SparkSession, store: TableStore, batch: str) -> None:
    """Append the stored outcome of ``batch`` to the target tables; the quarantine comes last."""
    outcome = store.read_batch(spark, "intake_outcomes", batch)
    new_patients = store.read_stored(spark, f"intake_new_patients_{batch}")
    ok = F.col("accepted")
    # Patients keep birth dates as 'yyyy-MM-dd' text, like the patients extract.
    store.append(spark, "patients", new_patients.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RAW_PATIENTS.fields]
    ), batch)
    store.append(spark, "doctors", outcome.filter(ok & (F.col("form") == "doctor")).select(
        F.col("new_doctor_id").alias("doctor_id"), F.col("new_doctor_clinic_id").alias("clinic_id"),
        F.col("new_doctor_department_id").alias("department_id"), F.col("new_doctor_name").alias("doctor_name"),
        F.lit("Not Specified").alias("gender"), "seniority_level", "years_experience",
        F.col("new_doctor_fee").alias("consultation_fee"), "popularity_score", "join_date",
    ), batch)
    store.append(spark, "appointments", outcome.filter(ok & F.col("form").isin("booking", "existing_booking")).select(
        "appointment_id", "appointment_booked_at", "appointment_scheduled_at", "appointment_date", "patient_id",
        "doctor_id", "clinic_id", "department_id", "city_id", F.lit("App").alias("appointment_channel"),
        "patient_type", "appointment_hour", "day_of_week", "month_name", "lead_days", "consultation_fee",
        "appointment_status", F.lit(0.0).alias("wait_time_minutes"),
        F.lit(0.0).alias("consultation_duration_minutes"), F.lit(None).cast("double").alias("satisfaction_score"),
        "no_show_risk_score", "is_peak_slot",
    ), batch)
    reasons = outcome.filter(~ok).select("request_id", "reason")
    forms = store.read_stored(spark, f"intake_forms_{batch}")
    store.append(spark, "intake_quarantine", forms.join(reasons, "request_id"), batch)


# --- closing the day -----------------------------------------------------------------------


def grown_clinic(spark: SparkSession, location: str, store: TableStore) -> Clinic:
    """The clinic tables at ``location`` with the rows that intake batches appended to ``store``."""
    base = read_clinic(spark, location)
    return Clinic(
        appointments=base.visits().unionByName(store.read(spark, "appointments", schemas.APPOINTMENTS)),
        patients=parse_patients(read_table(spark, location, "patients").unionByName(store.read(spark, "patients", schemas.RAW_PATIENTS))),
        doctors=base.doctors.unionByName(store.read(spark, "doctors", schemas.DOCTORS)),
        clinics=base.clinics,
        departments=base.departments,
        cities=base.cities,
        raw=False,
    )


def clinic_day_close(
    spark: SparkSession, location: str, store: TableStore, now: dt.datetime | str, batch: str, today: dt.date | str = "2026-01-01"
) -> DataFrame:
    """Apply the day's forms, rebuild the dashboard over the grown tables, and return its city view.

    Per city: appointments, those ``added`` by this batch, ``upcoming`` (still
    scheduled), completed, revenue and no_show_rate. The forms are applied as
    in :func:`process_intake_job`, so after a stop at any point the same call
    goes on where it has to and returns the same rows, and a closed day can be
    closed again without adding anything.
    """
    process_intake_job(spark, location, store, now, batch)
    write_dashboard(spark, grown_clinic(spark, location, store), store, today=today)
    added = store.read_batch(spark, "appointments", batch).select("appointment_id", F.lit(1).alias("is_new"))
    rows = store.read_stored(spark, "dashboard_star").join(added, "appointment_id", "left")
    extra = (F.count("is_new").alias("added"), F.count_if(F.col("appointment_status") == "Scheduled").alias("upcoming"))
    return m.grouped(rows, ["city_name"], extra).select(
        "city_name", "appointments", "added", "upcoming", "completed", "revenue", m.no_show_rate().alias("no_show_rate")
    )
