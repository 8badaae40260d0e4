"""Rows made in Python: conversations gathered from their messages, and functions applied to each row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_rows(make: Callable[[dict], dict], schema: T.StructType, at_once: int = 256):
    """Arrow function that makes one row of ``schema`` from each input row, as dictionaries."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Conversations vary in length, so results leave in small groups.
            for at in range(0, batch.num_rows, at_once):
                yield pa.RecordBatch.from_pylist([make(r) for r in batch.slice(at, at_once).to_pylist()], arrow)

    return run


def gathered_turns(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of (turn, role, text).

    Turns are in order, null first; equal ones by role, then text. Repeated
    messages stay. Other columns are not read.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    return messages.groupBy(conv_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
