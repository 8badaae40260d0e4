"""Reading tables under their declared schemas.

A *location* is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a single file or a folder of part files). Reading always
supplies the declared schema, so Spark never infers types and a column that
drifts in an extract fails loudly instead of silently changing type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.sources.schemas import RAW_SCHEMAS


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location``."""
    return os.path.join(location, f"{name}.parquet")


def read_table(
    spark: SparkSession, location: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Scan one table with its declared schema.

    The scan is lazy; later filters and projections are pushed into the
    Parquet reader by Catalyst.
    """
    declared = schema or RAW_SCHEMAS.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(location, name))


_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_date_text(col: F.Column | str) -> F.Column:
    """'yyyy-MM-dd' text to a date; anything else (or an impossible day) gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_DATE_TEXT), c.try_cast(T.DateType()))


def parse_local_time_text(col: F.Column | str) -> F.Column:
    """'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss' text to a naive local timestamp, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_TIME_TEXT), c.try_cast(T.TimestampNTZType()))
