"""Mixing sources to target weights.

Every source gets a budget of tokens. Its documents take hash-random keys and
are range-sorted by them; distributed prefix sums of the token counts show
where the budget is used up, and the order is cut there. A budget above the
source's own size repeats the whole source first (epochs).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark.functions.joins import join_null_safe
from tallyspark.llm.storage import stored


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Token budget per source: ``source``, ``source_size``, ``target``.

    ``sizes`` has a row per source with its ``source_size``. Sources in code
    point order, null last, take ``weights`` in turn, over and over, and divide
    ``share`` times the total size by weight. No target exceeds ``most`` times
    its source's size; what is cut off goes to the others by weight. Sources
    are then full in the order of their limit per weight, so the level at which
    the rest shares is found by running sums in that order.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1)
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    every = Window.partitionBy()
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(by_level), F.lit(0.0))
    sharing = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(by_level), F.lit(0.0))
    levels = limited.withColumn("level", F.col("limit") / F.col("weight"))
    levels = levels.withColumn("offer", left / sharing).withColumn("place", F.count("level").over(by_level))
    # The first source whose offer stays below its own limit sets the level for itself and all after it.
    common = F.min(F.when(F.col("offer") < F.col("level"), F.struct("place", "offer"))).over(every)["offer"]
    target = F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def _running_totals(schema: pa.Schema):
    """Tokens before each row among the rows of its source in this task; rows arrive sorted by source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, source, total = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            before = []
            for name, size in zip(batch.column("source").to_pylist(), batch.column("size").to_pylist()):
                if name != source:
                    source, total = name, 0
                before.append(total)
                total += size
            columns = {
                "block": pa.array([block] * batch.num_rows, pa.int64()),
                "before": pa.array(before, pa.int64()),
                "source": batch.column("source"),
                "size": batch.column("size"),
                "record": batch.column("record"),
            }
            yield from pa.table(columns).cast(schema).to_batches()

    return run


def mix_sources(
    docs: DataFrame,
    size_col: str,
    source_col: str = "source",
    id_col: str = "doc_id",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each row, cut at its source's exact budget.

    Returns ``record`` (the whole input row as a struct, so that no column name
    can clash), ``source_size``, ``target``, ``copies`` (times the whole row is
    taken) and ``part`` (tokens taken from one further copy). Only the document
    at which a source's budget runs out has a part, so a source's taken tokens
    equal its target, rounded to whole tokens. ``size_col`` holds the token
    counts; null counts as 0, and rows of size 0 are taken as often as the
    source has full epochs. Null is a source of its own. Repeated rows count
    each time. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"),
        F.col(source_col).alias("source"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
        F.col(id_col).alias("id"),
    )
    order = [F.col("source"), F.col("key"), F.col("id"), F.col("size")]
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("before", T.LongType()),
            T.StructField("source", keyed.schema["source"].dataType),
            T.StructField("size", T.LongType()),
            T.StructField("record", keyed.schema["record"].dataType),
        ]
    )
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    summed = stored(
        keyed.repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(_running_totals(to_arrow_schema(schema)), schema),
        "mix-ranges",
    )
    blocks = summed.groupBy("source", "block").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("source", "block", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("held").alias("source_size")), weights, share, most)
    budgets = join_null_safe(starts, targets, ["source"])
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.call_function("div", budget, F.col("source_size"))).otherwise(F.lit(0))
    left = budget - F.col("epochs") * F.col("source_size") - F.col("start") - F.col("before")
    taken = F.greatest(F.lit(0), F.least("size", left))
    whole = (F.col("size") > 0) & (F.col("more") == F.col("size"))
    return (
        join_null_safe(summed, budgets, ["source", "block"])
        .withColumn("epochs", epochs)
        .withColumn("more", taken)
        .select(
            "record",
            "source_size",
            "target",
            (F.col("epochs") + whole.cast("long")).alias("copies"),
            F.when(whole, F.lit(0)).otherwise(F.col("more")).alias("part"),
        )
    )
