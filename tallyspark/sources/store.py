"""Parquet tables with atomic replace and exactly-once appends.

Plain Parquet folders cannot be replaced atomically, and a job that dies
half-way through an append leaves part files behind. A lakehouse format
(Delta Lake, Iceberg) solves this; where none is installed, this module uses
the smallest scheme that gives the same guarantees with Spark's own writers:

* data of each write goes to a fresh folder ``data/g=<generation>/b=<batch>``;
* only after that write has committed, a one-row JSON commit record is
  written to ``commits/g=<generation>/b=<batch>``;
* readers take the committed batches of the newest committed generation.

An overwrite starts a new generation, so readers switch from the old rows to
the new ones in one step (the commit record) and never see a mix. An append
adds a batch to the current generation; a batch id that is already committed
is skipped, so re-running a batch after a failure adds nothing twice.
Uncommitted folders left by a failed run are never read.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Commit state this process has read or written, per (root, table), so that a
# job reads back its own tables without listing their commits again. Writers
# always read the records afresh: another process may have committed since.
_known: dict[tuple[str, str], tuple[int | None, list[str]]] = {}

_COMMIT_SCHEMA = T.StructType([
    T.StructField("rows", T.LongType()),
    T.StructField("g", T.LongType()),
    T.StructField("b", T.StringType()),
])


@dataclass(frozen=True)
class TableStore:
    """A folder of tables written with commit records."""

    root: str

    def _table(self, name: str) -> str:
        return os.path.join(self.root, name)

    def commits(self, spark: SparkSession, name: str) -> DataFrame:
        """Commit records of ``name``: rows, generation g, batch b."""
        path = os.path.join(self._table(name), "commits")
        try:
            return spark.read.schema(_COMMIT_SCHEMA).json(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], _COMMIT_SCHEMA)

    def _live(self, spark: SparkSession, name: str) -> tuple[int | None, list[str]]:
        """Newest committed generation and its committed batch ids (a tiny driver-side list)."""
        key = (self.root, name)
        if key not in _known:
            _known[key] = self._read_live(spark, name)
        return _known[key]

    def _refreshed(self, spark: SparkSession, name: str) -> tuple[int | None, list[str]]:
        """Like ``_live``, from the records as they are now."""
        _known.pop((self.root, name), None)
        return self._live(spark, name)

    def _read_live(self, spark: SparkSession, name: str) -> tuple[int | None, list[str]]:
        records = self.commits(spark, name)
        newest = records.agg(F.max("g")).scalar()
        rows = records.filter(F.col("g") == newest).select("g", "b").collect()
        if not rows:
            return None, []
        return rows[0]["g"], sorted(r["b"] for r in rows)

    def exists(self, spark: SparkSession, name: str) -> bool:
        return self._live(spark, name)[0] is not None

    def batches(self, spark: SparkSession, name: str) -> list[str]:
        """Ids of the batches committed to ``name`` since its last overwrite."""
        return self._refreshed(spark, name)[1]

    def read_batch(self, spark: SparkSession, name: str, batch: str) -> DataFrame:
        """Rows that batch ``batch`` added to ``name``."""
        generation, batches = self._live(spark, name)
        if batch not in batches:
            raise ValueError(f"table {name} has no committed batch {batch}")
        return spark.read.parquet(os.path.join(self._table(name), "data", f"g={generation}", f"b={batch}"))

    def read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        """Current rows of ``name`` (empty with ``schema`` when never written)."""
        generation, batches = self._live(spark, name)
        if generation is None:
            return spark.createDataFrame([], schema)
        paths = [os.path.join(self._table(name), "data", f"g={generation}", f"b={b}") for b in batches]
        return spark.read.schema(schema).parquet(*paths)

    def read_stored(self, spark: SparkSession, name: str) -> DataFrame:
        """Current rows of ``name`` under the schema stored in its files."""
        generation, batches = self._live(spark, name)
        if generation is None:
            raise ValueError(f"table {name} has no committed rows")
        paths = [os.path.join(self._table(name), "data", f"g={generation}", f"b={b}") for b in batches]
        return spark.read.parquet(*paths)

    def _commit(self, spark: SparkSession, name: str, generation: int, batch: str, df: DataFrame) -> int:
        data = os.path.join(self._table(name), "data", f"g={generation}", f"b={batch}")
        df.write.mode("overwrite").parquet(data)
        rows = spark.read.parquet(data).count()
        record = spark.createDataFrame([(rows,)], "rows long")
        record.coalesce(1).write.mode("overwrite").json(
            os.path.join(self._table(name), "commits", f"g={generation}", f"b={batch}")
        )
        current, batches = _known.get((self.root, name), (None, []))
        _known[(self.root, name)] = (generation, sorted(batches + [batch]) if current == generation else [batch])
        return rows

    def overwrite(self, spark: SparkSession, name: str, df: DataFrame) -> int:
        """Replace the table's rows atomically; returns the number of rows written."""
        generation, _ = self._refreshed(spark, name)
        nxt = 0 if generation is None else generation + 1
        return self._commit(spark, name, nxt, "initial", df)

    def append(self, spark: SparkSession, name: str, df: DataFrame, batch: str | None = None) -> int:
        """Add rows as batch ``batch``; a batch already committed adds nothing.

        Returns the number of rows this call added (0 when skipped).
        """
        generation, batches = self._refreshed(spark, name)
        batch = batch or uuid.uuid4().hex
        if generation is None:
            generation = 0
        elif batch in batches:
            return 0
        return self._commit(spark, name, generation, batch, df)
