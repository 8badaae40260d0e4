"""Approximate clinic aggregates: sketch-based quantiles and distinct counts.

Both run as a single hash aggregate whose partial step builds a sketch per
group on each task (a quantile summary, a HyperLogLog++ register set), so
the shuffle carries one small sketch per group and task instead of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.clinic.star import WHOLE, star
from tallyspark.sources.clinic import Clinic


def approx_wait_quantiles(clinic: Clinic, accuracy: int = 10_000) -> DataFrame:
    """Per department over Completed visits: exact count, approximate median and 90th percentile wait."""
    rows = star(clinic, WHOLE).filter(F.col("appointment_status") == "Completed")
    q = F.percentile_approx("wait_time_minutes", [0.5, 0.9], accuracy)
    return rows.groupBy("department_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "department_name", "n", F.col("_q")[0].alias("p50_wait"), F.col("_q")[1].alias("p90_wait")
    )


def approx_distinct_patients(clinic: Clinic, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per city and month (HyperLogLog++)."""
    month = F.date_format(F.col("appointment_date"), "yyyy-MM")
    return (
        clinic.visits()
        .join(clinic.cities.select("city_id", "city_name"), "city_id")
        .groupBy("city_name", month.alias("month"))
        .agg(F.approx_count_distinct("patient_id", rsd).alias("approx_patients"))
    )
