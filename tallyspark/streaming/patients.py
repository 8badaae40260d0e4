"""A stream of appointments watched for patients who miss a second one."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tallyspark.sources import schemas
from tallyspark.sources.store import TableStore
from tallyspark.sources.tables import parse_date_text
from tallyspark.streaming.reports import _stream, use_rocksdb_state

ALERT = "patient_id long, no_shows long, alert_date date, last_no_show date"


class MissedVisits(StatefulProcessor):
    """Per patient the ids of missed appointments, and their number, two earliest dates and latest date.

    These do not depend on the order of arrival, and a repeated appointment is
    known by its id, however late it comes again.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "appointment_id long", "known boolean")
        self.missed = handle.getValueState("missed", "no_shows long, first date, second date, last date")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        count, first, second, last = self.missed.get() if self.missed.exists() else (0, None, None, None)
        before = count
        for batch in rows:
            for appointment, day in zip(batch["appointment_id"].tolist(), batch["day"].tolist()):
                if self.seen.containsKey((appointment,)):
                    continue
                self.seen.updateValue((appointment,), (True,))
                first, second = sorted(d for d in (first, second, day) if d)[:2] if first else (day, None)
                count, last = count + 1, max(last or day, day)
        if count > before:
            self.missed.update((count, first, second, last))
            if count > 1:
                yield pd.DataFrame({"patient_id": [key[0]], "no_shows": [count], "alert_date": [second], "last_no_show": [last]})

    def close(self) -> None:
        pass


def missed_visit_alerts(stream: DataFrame) -> DataFrame:
    """An updated row for a patient whenever a second or later missed appointment arrives.

    Appointments without a valid date are left out. Only missed ones reach the state.
    """
    missed = stream.filter("appointment_status = 'No-show'").select("patient_id", "appointment_id", parse_date_text("appointment_date").alias("day"))
    return missed.filter("day is not null").groupBy("patient_id").transformWithStateInPandas(
        statefulProcessor=MissedVisits(), outputStructType=ALERT, outputMode="Update", timeMode="None"
    )


def high_risk_patient_stream(spark: SparkSession, folder: str, store: TableStore, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Patients with two missed appointments and more, after all files that lie in ``folder`` now.

    Every micro-batch appends its updates under its own number, so one that runs
    again after a stop adds nothing. A patient's number of missed appointments
    only grows: the row with the largest is the latest.
    """
    use_rocksdb_state(spark)

    def publish(batch: DataFrame, epoch: int) -> None:
        store.append(batch.sparkSession, "high_risk_patients", batch, f"epoch-{epoch}")

    query = (
        missed_visit_alerts(_stream(spark, folder, schemas.RAW_APPOINTMENTS, files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(checkpoint, "high_risk_patient_stream"))
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    updates = store.read(spark, "high_risk_patients", spark.createDataFrame([], ALERT).schema)
    latest = updates.groupBy("patient_id").agg(F.max(F.struct("no_shows", "alert_date", "last_no_show")).alias("latest"))
    return latest.select("patient_id", "latest.*")
