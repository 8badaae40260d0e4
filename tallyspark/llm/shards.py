"""Global shuffle of a corpus into equal shards, in two passes over external storage.

First pass: records are scattered by a seeded hash into buckets that fit in
memory. Second pass: each bucket is put in a fixed order, shuffled by
Fisher-Yates with its own seed, and written. Reading the buckets one after
another gives a uniform random order of the whole corpus, which is cut into
shards whose row counts differ by one at most.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark.llm.storage import stored

#: Bytes of whole rows in one bucket, about; the task that shuffles it holds a few copies.
BUCKET_BYTES = 8 * 1024 * 1024
ROW_OVERHEAD = 16


def fisher_yates(n: int, draw: random.Random) -> list[int]:
    """A uniform random order of 0 .. n-1."""
    order = list(range(n))
    for last in range(n - 1, 0, -1):
        other = draw.randrange(last + 1)
        order[last], order[other] = order[other], order[last]
    return order


def _shuffle_bucket(seed: int, schema: pa.Schema):
    def shuffle(bucket: pa.Table) -> pa.Table:
        number = bucket.column("bucket")[0].as_py()
        # Rows arrive in any order; sorting first makes the result repeatable.
        ordered = pc.sort_indices(bucket, sort_keys=[("tie", "ascending")])
        order = pc.take(ordered, pa.array(fisher_yates(bucket.num_rows, random.Random(f"{seed}/{number}"))))
        columns = {
            "bucket": bucket.column("bucket"),
            "place": pa.array(range(bucket.num_rows), pa.int64()),
            "record": bucket.column("record").take(order),
        }
        return pa.table(columns).cast(schema)

    return shuffle


def row_bytes(rows: DataFrame) -> F.Column:
    """About how many bytes a row takes: the length of its texts and binaries, the JSON form of nested values, and eight for others."""
    total = F.lit(ROW_OVERHEAD)
    for field in rows.schema:
        column = F.col(f"`{field.name}`")
        nested = isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType))
        column = F.to_json(F.struct(column.alias("value"))) if nested else column
        sized = nested or isinstance(field.dataType, (T.StringType, T.BinaryType))
        total += F.coalesce(F.octet_length(column), F.lit(0)) if sized else F.lit(8)
    return total.cast("long")


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Every input row once, with its ``shard`` (0 to ``shards`` - 1) and ``slot`` in it.

    The whole row is returned as the struct ``record``, so no column name can
    clash. Slots run from 0 without gaps, and shards hold equally many rows, up
    to one. The order depends on the seed and the rows alone: another run or
    cluster gives the same. Null ids and texts and repeated rows are ordinary
    rows. With fewer rows than shards some shards stay empty; an empty table
    gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    buckets = max(1, -(-(docs.agg(F.sum(row_bytes(docs))).first()[0] or 0) // bucket_bytes))
    scattered = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"),
        F.xxhash64(F.lit(seed), F.col(id_col), text).alias("tie"),
    ).withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed + 1), "tie"), F.lit(buckets)))
    schema = T.StructType(
        [
            T.StructField("bucket", T.LongType()),
            T.StructField("place", T.LongType()),
            T.StructField("record", scattered.schema["record"].dataType),
        ]
    )
    shuffled = stored(
        scattered.groupBy("bucket").applyInArrow(_shuffle_bucket(seed, to_arrow_schema(schema)), schema), "shuffled-buckets"
    )
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that Spark knows its size: usually no record has to move for the join.
    starts = stored(
        shuffled.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "bucket",
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
            F.sum("rows").over(Window.partitionBy()).alias("total"),
        ),
        "bucket-starts",
    )
    at, total, n = F.col("start") + F.col("place"), F.col("total"), F.lit(shards).cast("long")
    shard = F.call_function("div", (at + 1) * n - 1, total)
    return (
        shuffled.join(starts, "bucket")
        .select("record", at.alias("at"), total, shard.alias("shard"))
        .select("record", F.col("shard").cast("int").alias("shard"), (F.col("at") - F.call_function("div", F.col("shard") * total, n)).alias("slot"))
    )
