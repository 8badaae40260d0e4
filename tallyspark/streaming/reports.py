"""Incremental reports over tables that arrive as a stream of files.

Each report reads a folder of Parquet files with ``readStream`` (new files
are picked up as they land), keeps its running aggregate in Spark's state
store and writes the current result to a table after every micro-batch.
The checkpoint folder records which files were processed and the state, so
a restarted query resumes exactly where it stopped: nothing is skipped and
nothing is counted twice. ``availableNow`` processes whatever has arrived
and stops, which is how a scheduled job drives it.

Appointments may repeat (exact copies, possibly far apart in time), so the
appointment report de-duplicates on appointment_id in state before
aggregating. Late rows for old months are simply added to their month: the
aggregate has no watermark, because months are few and must stay open.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.numeric import exact_sum
from tallyspark.sources import schemas
from tallyspark.sources.clinic import appointment_parse_error
from tallyspark.sources.store import TableStore

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def appointment_monthly_kpis(stream: DataFrame) -> DataFrame:
    """Monthly appointments, completed, revenue and no-show rate, each appointment counted once."""
    parsed = stream.filter(appointment_parse_error().isNull())
    unique = parsed.dropDuplicates(["appointment_id"])
    status = F.col("appointment_status")
    return unique.groupBy(F.substring("appointment_date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.sum(F.when(status == "Completed", 1).otherwise(0)).cast("long").alias("completed"),
        F.coalesce(exact_sum(F.when(status == "Completed", F.col("consultation_fee"))), F.lit(0.0)).alias("revenue"),
        (F.sum(F.when(status == "No-show", 1).otherwise(0)) / F.count(F.lit(1))).alias("no_show_rate"),
    )


def session_device_totals(stream: DataFrame) -> DataFrame:
    """Running sessions, conversions and duration per device text."""
    return stream.groupBy("device").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum(F.when(F.col("converted"), 1).otherwise(0)).cast("long").alias("conversions"),
        F.sum("duration_mins").cast(T.DecimalType(20, 2)).alias("total_duration"),
    )


def order_monthly_totals(stream: DataFrame) -> DataFrame:
    """Running order count and amount per month of order_date, late orders included."""
    return stream.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.sum("total_amount").cast(T.DecimalType(20, 2)).alias("monthly_revenue"),
    )


def run_to_table(
    spark: SparkSession,
    result: DataFrame,
    store: TableStore,
    table: str,
    checkpoint: str,
) -> DataFrame:
    """Drive ``result`` over every file available now; keep its latest full state as ``table``.

    Complete mode re-emits the whole (small, one row per group) result each
    batch; the sink replaces the table atomically, so readers always see the
    state after some whole batch.
    """
    def publish(batch: DataFrame, _epoch: int) -> None:
        store.overwrite(batch.sparkSession, table, batch)

    query = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read(spark, table, result.schema)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (the seen appointment ids) in RocksDB unless a provider is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def appointment_stream_kpis(
    spark: SparkSession, folder: str, store: TableStore, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    use_rocksdb_state(spark)
    stream = _stream(spark, folder, schemas.RAW_APPOINTMENTS, files_per_batch)
    return run_to_table(spark, appointment_monthly_kpis(stream), store, "appointment_stream_kpis",
                        os.path.join(checkpoint, "appointment_stream_kpis"))


def session_device_stream(
    spark: SparkSession, folder: str, store: TableStore, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    stream = _stream(spark, folder, schemas.USER_SESSIONS, files_per_batch)
    return run_to_table(spark, session_device_totals(stream), store, "session_device_stream",
                        os.path.join(checkpoint, "session_device_stream"))


def order_stream_monthly(
    spark: SparkSession, folder: str, store: TableStore, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    stream = _stream(spark, folder, schemas.SHOP_ORDERS, files_per_batch)
    return run_to_table(spark, order_monthly_totals(stream), store, "order_stream_monthly",
                        os.path.join(checkpoint, "order_stream_monthly"))
