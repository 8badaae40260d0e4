"""Consecutive numbering of rows, distributed and safe under skew.

``row_number()`` over an unpartitioned window moves every row into a single
task, and over a window partitioned by a hot key it moves that key's rows
into a single task. The helpers here number rows without either:

1. range-partition the rows on (group, order) -- Spark samples the keys, so a
   group holding a third of the rows is cut into several contiguous ranges;
2. sort within partitions and stamp each row with
   ``monotonically_increasing_id`` (partition index in the high bits,
   position in the low 33 bits);
3. checkpoint to the shared checkpoint folder, freezing the partitioning and
   the stamps (and cutting the lineage, so a lost executor cannot re-run
   the sampling and shift the ranges);
4. aggregate a tiny table of per-(group, partition) counts, turn it into
   offsets with a window over at most #partitions rows per group, and join
   it back.

The order columns must form a total order within a group (end them with a
unique key) so the numbering is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.joins import join_null_safe
from tallyspark.session import checkpoint_dir

_POS_BITS = 33


def _sort_exprs(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` within each ``group``.

    Equivalent to ``row_number().over(Window.partitionBy(*group).orderBy(*order))``
    but never gathers a group (or the whole table, when ``group`` is empty)
    into one task.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    group = list(group)
    sort = [F.col(g) for g in group] + _sort_exprs(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright(F.col("_pos"), _POS_BITS))
    )
    keys = group + ["_part"]
    blocks = staged.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return (
        join_null_safe(staged, blocks, keys)
        .withColumn(name, (F.col("_pos") - F.col("_first") + F.col("_before") + 1))
        .drop("_pos", "_part", "_first", "_rows", "_before")
    )


def assign_ids(
    new_rows: DataFrame,
    existing: DataFrame,
    id_col: str,
    order: Sequence[Column | str],
    name: str | None = None,
) -> DataFrame:
    """Give ``new_rows`` consecutive ids after the largest ``id_col`` of ``existing``.

    Numbering follows ``order`` (arrival order); the first new row gets
    max + 1, or 1 when ``existing`` is empty. The maximum is a scalar
    subquery, evaluated once and inlined into the projection.
    """
    target = name or id_col
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    numbered = number_rows(new_rows, order, name="_seq")
    return numbered.withColumn(target, (base + F.col("_seq")).cast("long")).drop("_seq")


def running_max(
    df: DataFrame,
    value: str,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    name: str = "running_max",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = max of ``value`` over the rows up to and including this one.

    Same result as ``max(value)`` over a window partitioned by ``group`` and
    ordered by ``order`` (unbounded preceding to current row), computed
    without sending a whole group to one task: the range-partitioned blocks
    of a group each take a local running maximum, and the maximum of the
    earlier blocks (a window over at most #partitions rows per group) is
    folded in.
    """
    return _running(df, value, order, group, name, partitions, F.max, F.greatest)


def running_sum(
    df: DataFrame,
    value: str,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    name: str = "running_sum",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the rows up to and including this one, as :func:`running_max` does."""
    return _running(df, value, order, group, name, partitions, F.sum, lambda before, own: F.coalesce(before, F.lit(0)) + own)


def _running(
    df: DataFrame,
    value: str,
    order: Sequence[Column | str],
    group: Sequence[str],
    name: str,
    partitions: int | None,
    total: Callable[[Column | str], Column],
    fold: Callable[[Column, Column], Column],
) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    group = list(group)
    sort = [F.col(g) for g in group] + _sort_exprs(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright(F.col("_pos"), _POS_BITS))
    )
    keys = group + ["_part"]
    local = Window.partitionBy(*keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    blocks = staged.groupBy(*keys).agg(total(value).alias("_block"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", total("_block").over(earlier)).drop("_block")
    return (
        join_null_safe(staged.withColumn("_local", total(value).over(local)), blocks, keys)
        .withColumn(name, fold(F.col("_before"), F.col("_local")))
        .drop("_pos", "_part", "_before", "_local")
    )
