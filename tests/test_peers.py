"""Doctors against their department's mean, on rows with stated answers."""

from __future__ import annotations

from tallyspark.operators.clinic.metrics import doctor_peer_benchmark_of

SCHEMA = (
    "doctor_name string, department_name string, city_name string, seniority_level string, "
    "no_show_rate double, avg_satisfaction double, revenue double"
)


def test_equal_peers_and_a_lone_doctor_are_not_above_the_mean(spark):
    rows = [("alone", "D1", "X", "Junior", 1 / 3, 4.5, 5.0)]
    rows += [(f"equal{i}", "D2", "X", "Junior", 0.1, 4.5, float(i)) for i in range(3)]
    rows += [("low", "D3", "X", "Junior", 0.1, None, 9.0), ("high", "D3", "X", "Junior", 0.3, None, 9.0)]
    found = doctor_peer_benchmark_of(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doctor_name for r in found if r.no_show_rate > r.peer_no_show_rate} == {"high"}
    assert {(r.department_name, r.top_peer, r.top_peer_revenue, r.peer_count) for r in found} == {
        ("D1", "alone", 5.0, 1), ("D2", "equal2", 2.0, 3), ("D3", "high", 9.0, 2),
    }
