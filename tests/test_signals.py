"""Every signal rule firing and not firing, on hand-made metric tables."""

from __future__ import annotations

from tallyspark.operators.clinic import signals


def _kpi(spark, rate, wait=10.0):
    return spark.createDataFrame([(100, 5000.0, rate, 0.7, wait)],
                                 "appointments long, realized_revenue double, no_show_rate double, "
                                 "completion_rate double, avg_wait_time double")


def _cities(spark, rows):
    return spark.createDataFrame(rows, "city_name string, revenue double, no_show_rate double")


def _monthly(spark, rows):
    return spark.createDataFrame(rows, "month string, appointments long, completed long, revenue double, "
                                       "no_show_rate double")


def test_overview_warnings(spark):
    cities = _cities(spark, [("B", 10.0, 0.12), ("A", 20.0, 0.12)])
    monthly = _monthly(spark, [("2025-01", 10, 8, 1.0, 0.1), ("2025-02", 10, 7, 1.0, 0.1)])
    got = signals.overview_warnings_of(_kpi(spark, 0.14), monthly, cities).collect()
    assert [(r.position, r.rule, r.subject, r.critical) for r in got] == [
        (1, "no_show_high", "all", True), (2, "completed_drop", "2025-02", False), (3, "city_no_show", "A", False)
    ]
    quiet_cities = _cities(spark, [("A", 20.0, 0.1199)])
    flat = _monthly(spark, [("2025-01", 10, 7, 1.0, 0.1), ("2025-02", 10, 7, 1.0, 0.1)])
    assert signals.overview_warnings_of(_kpi(spark, 0.1399), flat, quiet_cities).count() == 0


def test_overview_recommendations(spark):
    cities = _cities(spark, [("B", 20.0, 0.1), ("A", 20.0, 0.1)])
    got = signals.overview_recommendations_of(_kpi(spark, 0.12), cities).collect()
    assert [(r.rule, r.subject) for r in got] == [("reminders", "all"), ("protect_top_city", "A")]
    got = signals.overview_recommendations_of(_kpi(spark, 0.11), cities).collect()
    assert [(r.position, r.rule) for r in got] == [(1, "protect_top_city")]


def test_utilization_rules(spark):
    departments = spark.createDataFrame([("X", 0.59), ("Y", 0.80)], "department_name string, utilization_rate double")
    clinics = spark.createDataFrame([("C1", "K", 0.7, 10.0), ("C2", "K", 0.7, 20.0)],
                                    "clinic_name string, city_name string, completion_rate double, revenue double")
    got = signals.utilization_warnings_of(_kpi(spark, 0.1, wait=18.0), departments, clinics).collect()
    assert [(r.rule, r.subject, r.critical) for r in got] == [
        ("weakest_department", "X", True), ("weakest_clinic", "C1", False), ("long_wait", "all", False)
    ]
    ok_departments = spark.createDataFrame([("X", 0.60)], "department_name string, utilization_rate double")
    got = signals.utilization_warnings_of(_kpi(spark, 0.1, wait=17.9), ok_departments, clinics).collect()
    assert [(r.rule, r.critical) for r in got] == [("weakest_department", False), ("weakest_clinic", False)]
    got = signals.utilization_recommendations_of(departments, clinics).collect()
    assert [(r.rule, r.subject) for r in got] == [("redesign_department", "X"), ("copy_best_clinic", "C2")]


def test_no_show_rules(spark):
    hours = spark.createDataFrame([(9, 0.2), (12, 0.2), (17, 0.1)], "appointment_hour int, no_show_rate double")
    cohorts = spark.createDataFrame([("New", "Z", 0.3), ("New", "A", 0.3)],
                                    "patient_type string, department_name string, no_show_rate double")
    got = signals.no_show_warnings_of(_kpi(spark, 0.13), cohorts, hours).collect()
    assert [(r.rule, r.subject, r.critical) for r in got] == [
        ("worst_hour", "9", True), ("worst_cohort", "New / A", False), ("overall_rate", "all", False)
    ]
    midday = spark.createDataFrame([(12, 0.3), (9, 0.2)], "appointment_hour int, no_show_rate double")
    got = signals.no_show_warnings_of(_kpi(spark, 0.1), cohorts, midday).collect()
    assert [r.rule for r in got] == ["worst_cohort"]
    got = signals.no_show_recommendations_of(cohorts, midday).collect()
    assert [(r.rule, r.subject) for r in got] == [("hour_reminders", "12"), ("waitlist", "A")]


def test_doctor_rules(spark):
    bench = spark.createDataFrame(
        [("D1", "Dep", "C", "Senior", 0.2, 3.9, 100.0, 0.1, "D2", 200.0, 2),
         ("D2", "Dep", "C", "Junior", 0.1, None, 200.0, 0.1, "D2", 200.0, 2)],
        "doctor_name string, department_name string, city_name string, seniority_level string, "
        "no_show_rate double, avg_satisfaction double, revenue double, peer_no_show_rate double, top_peer string, "
        "top_peer_revenue double, peer_count long",
    )
    got = sorted((r.subject, r.position, r.rule, r.critical) for r in signals.doctor_warnings_of(bench).collect())
    assert got == [("D1 / Dep / C / Senior", 1, "above_peer", False), ("D1 / Dep / C / Senior", 2, "low_satisfaction", True)]
    recs = signals.doctor_recommendations_of(bench).collect()
    assert len(recs) == 4 and {r.rule for r in recs} == {"coaching", "benchmark"}


def test_dashboard_alerts(spark):
    cities = _cities(spark, [("A", 20.0, 0.1)])
    cohorts = spark.createDataFrame([("New", "A", 0.2501)], "patient_type string, department_name string, no_show_rate double")
    got = signals.dashboard_alerts_of(_kpi(spark, 0.25), cities, cohorts).collect()
    assert [(r.position, r.rule) for r in got] == [(1, "top_city"), (2, "cohort_rate")]
