"""Stored daily figures per doctor, brought up to date from the appointments that changed.

Each refresh compares the appointments with those that the stored figures were
made from, turns every added, changed or deleted one into signed amounts for
its doctor and day, and adds these to the stored figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.store import TableStore

KEYS = ("doctor_id", "appointment_date")
_FIGURES = "doctor_id long, appointment_date date, appointments long, completed long, no_shows long, revenue decimal(24,6)"
_ROWS = "appointment_id long, visit struct<doctor_id:bigint,appointment_date:date,appointment_status:string,consultation_fee:decimal(24,6)>"


def _amounts(visit: str, sign: int) -> Column:
    """What one appointment adds to its doctor's day, or takes from it."""
    status, fee = F.col(f"{visit}.appointment_status"), F.coalesce(f"{visit}.consultation_fee", F.lit(0))
    done = F.coalesce(status == "Completed", F.lit(False))
    return F.struct(
        *[F.col(f"{visit}.{k}").alias(k) for k in KEYS],
        F.lit(sign).alias("appointments"),
        F.when(done, sign).otherwise(0).alias("completed"),
        F.when(F.coalesce(status == "No-show", F.lit(False)), sign).otherwise(0).alias("no_shows"),
        F.when(done, fee * sign).otherwise(F.lit(0)).cast("decimal(24,6)").alias("revenue"),
    )


def refresh_daily_figures(spark: SparkSession, store: TableStore, appointments: DataFrame) -> DataFrame:
    """Bring the stored figures in line with ``appointments`` (one row per appointment_id).

    Returns one row per doctor and day that has appointments now or had some
    before: its figures now, and ``change``, which is 'new', 'removed',
    'changed' or 'unchanged'. Days without appointments leave the stored
    figures (table ``daily_figures_<version>``). Everything is written under a
    new version, which one last small write makes the current one: a refresh
    that stops before it has changed nothing, and one that is repeated finds no
    change.
    """
    version = store.read_stored(spark, "daily_version").first()[0] if store.exists(spark, "daily_version") else 0
    known = store.read(spark, f"daily_appointments_{version}", spark.createDataFrame([], _ROWS).schema)
    figures = store.read(spark, f"daily_figures_{version}", spark.createDataFrame([], _FIGURES).schema)

    fee = F.col("consultation_fee").cast("decimal(24,6)").alias("consultation_fee")
    store.overwrite(spark, f"daily_appointments_{version + 1}", appointments.select("appointment_id", F.struct(*KEYS, "appointment_status", fee).alias("visit")))
    current = store.read_stored(spark, f"daily_appointments_{version + 1}").withColumnRenamed("visit", "now")
    differing = known.withColumnRenamed("visit", "before").join(current, "appointment_id", "full").filter(~F.col("before").eqNullSafe(F.col("now")))
    signed = differing.select(F.explode(F.array(F.when(F.col("before").isNotNull(), _amounts("before", -1)), F.when(F.col("now").isNotNull(), _amounts("now", 1)))).alias("part"))
    names = ("appointments", "completed", "no_shows", "revenue")
    changes = signed.filter("part is not null").select("part.*").groupBy(*KEYS).agg(*[F.sum(n).alias(f"{n}_change") for n in names])

    def now(name: str) -> Column:
        return (F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_change", F.lit(0))).cast("decimal(24,6)" if name == "revenue" else "long")

    change = (
        F.when(now("appointments") == 0, "removed").when(F.col("appointments").isNull(), "new")
        .when(F.col("appointments_change").isNotNull(), "changed").otherwise("unchanged")
    )
    refreshed = figures.join(changes, list(KEYS), "full").select(*KEYS, *[now(n).alias(n) for n in names], change.alias("change"))
    store.overwrite(spark, f"daily_changes_{version + 1}", refreshed)
    refreshed = store.read_stored(spark, f"daily_changes_{version + 1}")
    store.overwrite(spark, f"daily_figures_{version + 1}", refreshed.filter("change != 'removed'").drop("change"))
    store.overwrite(spark, "daily_version", spark.createDataFrame([(version + 1,)], "version int"))
    return refreshed.withColumn("revenue", F.col("revenue").cast("double"))
