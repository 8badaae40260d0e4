"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once.

    Spark plans a null-safe equality as an ordinary hash or sort-merge join.
    """
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    joined = left.alias("_l").join(right.alias("_r"), cond, how)
    rest = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    if how in ("left_semi", "left_anti"):
        return joined.select("_l.*")
    return joined.select(*[F.col(f"_l.{c}") for c in left.columns], *rest)
