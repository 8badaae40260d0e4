"""Exact rounding, skew-safe numbering and running maxima against plain Python."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.functions.ids import assign_ids, number_rows, running_max
from tallyspark.functions.numeric import round_ratio


def _half_away(num: Decimal, den: Decimal, places: int) -> Decimal:
    q = Decimal(1).scaleb(-places)
    value = (num / den).quantize(q, rounding=ROUND_HALF_UP) if den else None
    return value


def test_round_ratio_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    rows = [(Decimal(rng.randint(-10**9, 10**9)) / 100, rng.randint(1, 5000)) for _ in range(400)]
    # Exact ties: an odd number of cents over 2.
    rows += [(Decimal("12345.67"), 2), (Decimal("-12345.67"), 2), (Decimal("0.05"), 10), (Decimal("1.00"), 0)]
    df = spark.createDataFrame(rows, "num decimal(20,2), den long")
    got = df.select("num", "den", round_ratio("num", "den", 2, num_scale=2).alias("r")).collect()
    for row in got:
        expected = None if row.den == 0 else (row.num / Decimal(row.den)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert row.r == expected, row


def test_number_rows_matches_window_with_a_hot_group(spark):
    rng = random.Random(3)
    # A third of the rows share one key.
    rows = [(0 if i % 3 == 0 else rng.randint(1, 50), rng.randint(0, 10**6), i) for i in range(6000)]
    df = spark.createDataFrame(rows, "g long, v long, id long")
    got = number_rows(df, [F.col("v").desc(), F.col("id")], group=["g"], name="rn", partitions=16)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id"))
    expected = df.withColumn("rn", F.row_number().over(w))
    assert sorted(got.select("id", "rn").collect()) == sorted(expected.select("id", "rn").collect())


def test_number_rows_keeps_null_groups(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (1, 3)], "g long, id long")
    got = {r.id: r.rn for r in number_rows(df, ["id"], group=["g"], name="rn").collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_assign_ids_starts_after_max_or_at_one(spark):
    new = spark.createDataFrame([(30,), (10,), (20,)], "request_id long")
    existing = spark.createDataFrame([(7,), (41,)], "id long")
    got = {r.request_id: r.id for r in assign_ids(new, existing, "id", ["request_id"]).collect()}
    assert got == {10: 42, 20: 43, 30: 44}
    empty = spark.createDataFrame([], "id long")
    got = {r.request_id: r.id for r in assign_ids(new, empty, "id", ["request_id"]).collect()}
    assert got == {10: 1, 20: 2, 30: 3}


def test_running_max_matches_pandas(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["a", "a", "a", "b", "c"]), i, rng.choice([None, rng.randint(0, 100)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    got = {r.t: r.m for r in running_max(df, "v", ["t"], group=["g"], name="m", partitions=12).collect()}
    best: dict[str, int | None] = {}
    for g, t, v in sorted(rows, key=lambda r: r[1]):
        if v is not None and (best.get(g) is None or v > best[g]):
            best[g] = v
        assert got[t] == best.get(g)
